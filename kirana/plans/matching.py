"""Matching by name: one spelling for each city, and the catalog document most like each shop product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.text import normalize_status, strip_unicode

# Names of more distinct words than this are compared pair by pair; shorter ones meet on shared word sets.
SHORT_NAME = 8


def standard_cities(customers: DataFrame) -> DataFrame:
    """Each customer's city in the spelling that most customers have; NULL if it is missing or blank.

    Runs of white space become one space, and a word that stands three or more times in a row is kept once. Cities equal
    but for case are one; of equally frequent spellings the last by code point wins.
    """
    spelled = (customers.where(F.col("city").isNotNull()).groupBy("city").agg(F.count("*").alias("n"))
               .withColumn("words", F.split(F.regexp_replace(strip_unicode("city"), r"(?U)\s+", " "), " "))
               .withColumn("folded", F.transform("words", F.lower)))

    def repeated(i: Column) -> Column:
        """Whether word ``i`` continues a run of three or more."""
        two_back, back, here, ahead = [F.get("folded", i + k) for k in (-2, -1, 0, 1)]
        return F.coalesce(here == back, F.lit(False)) & (
            F.coalesce(here == two_back, F.lit(False)) | F.coalesce(here == ahead, F.lit(False)))

    tidy = (spelled.withColumn("tidy", F.array_join(F.filter("words", lambda w, i: ~repeated(i)), " "))
            .where(F.col("tidy") != ""))
    standard = (tidy.groupBy(F.lower("tidy").alias("key"), "tidy").agg(F.sum("n").alias("n"))
                .groupBy("key").agg(F.max(F.struct("n", "tidy")).getField("tidy").alias("standard")))
    names = tidy.select("city", F.lower("tidy").alias("key")).join(standard, "key").select("city", "standard")
    return customers.join(names, "city", "left").select("source_customer_id", F.col("standard").alias("city"))


def name_words(name: str) -> Column:
    """The distinct words of a name, sorted: runs of letters and digits of any script, in lower case."""
    words = F.regexp_extract_all(name, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def _half_sets(words: str) -> Column:
    """All subsets of at least half of ``words``, each as one text."""
    none = F.array(F.array()).cast("array<array<string>>")
    every = F.aggregate(words, none, lambda sets, w: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.array(w)))))
    return F.transform(F.filter(every, lambda s: 2 * F.size(s) >= F.size(words)), lambda s: F.array_join(s, " "))


def _long_pairs(products: DataFrame, documents: DataFrame) -> DataFrame:
    """Similarity of the names that share one of the first words which a similar pair must share."""
    def by_word(names: DataFrame, words: str) -> DataFrame:
        return names.withColumn("word", F.explode(F.slice(words, F.lit(1), F.floor(F.size(words) / 2).cast("int") + 1)))

    shared = F.size(F.array_intersect("words", "document_words"))
    return by_word(products, "words").join(by_word(documents, "document_words"), "word").select(
        "source_product_id", "catalog_product_id",
        (shared / (F.size("words") + F.size("document_words") - shared)).alias("similarity"))


def match_products(products: DataFrame, catalog: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """The catalog document whose name shares most words with each product's name, of all words in either.

    ``min_similarity`` is at least 0.5, so a similar pair shares at least half the words of both names. For each such
    set of words only the shortest name holding it (then the smallest ID) can be the best match, so one row for each set
    stands for the whole catalog and no pairs are formed. Names of many words have too many sets and are compared in
    pairs. Names without words match nothing.
    """
    if min_similarity < 0.5:
        raise ValueError("min_similarity must be at least 0.5")
    named = products.select("source_product_id", name_words("product_name").alias("words")).where(F.size("words") > 0).distinct()
    documents = (catalog.select("product_id", name_words("name").alias("document_words")).where(F.size("document_words") > 0)
                 .groupBy("document_words").agg(F.min("product_id").alias("catalog_product_id")))
    n, m = F.size("words"), F.size("document_words")
    best = (documents.where(m <= SHORT_NAME)
            .select(F.explode(_half_sets("document_words")).alias("shared"), F.struct(m.alias("size"), "catalog_product_id").alias("d"))
            .groupBy("shared").agg(F.min("d").alias("d")))
    common = F.size(F.split("shared", " "))
    short = (named.where(n <= SHORT_NAME).select("source_product_id", n.alias("n"), F.explode(_half_sets("words")).alias("shared"))
             .join(best, "shared")
             .select("source_product_id", "d.catalog_product_id", (common / (F.col("n") + F.col("d.size") - common)).alias("similarity")))
    # A name of at most half as many words cannot be similar to a long one.
    long = (_long_pairs(named.where(n > SHORT_NAME), documents.where(2 * m > SHORT_NAME))
            .unionByName(_long_pairs(named.where((n <= SHORT_NAME) & (2 * n > SHORT_NAME)), documents.where(m > SHORT_NAME))))
    closest = F.min(F.struct((-F.col("similarity")).alias("distance"), "catalog_product_id"))
    return (short.unionByName(long).where(F.col("similarity") >= min_similarity)
            .groupBy("source_product_id").agg(closest.alias("c"))
            .select("source_product_id", "c.catalog_product_id", (-F.col("c.distance")).alias("similarity")))


def product_sales_and_reviews(products: DataFrame, sales: DataFrame, matches: DataFrame, catalog: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Each shop product's sales and returns beside the reviews of the catalog product that ``matches`` gives it.

    A review that a repeated document or a submitted review states again counts once. Sales and reviews are summed for each
    product before they meet. Of several rows of one product, the smallest name and category count.
    """
    named = products.groupBy("source_product_id").agg(F.min(F.struct("product_name", "category")).alias("p"))
    returned = F.count(F.when(normalize_status("status") == "Returned", 1))
    sold = sales.groupBy("source_product_id").agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"),
                                                  (returned / F.count("*")).alias("returned_share"))
    embedded = catalog.select("product_id", F.explode("reviews").alias("r")).select("product_id", "r.user_id", "r.rating", "r.comment", "r.date")
    submitted = new_reviews.select("product_id", "user_id", "rating", "comment", F.date_format("review_time", "yyyy-MM-dd").alias("date"))
    reviewed = (embedded.unionByName(submitted).distinct().groupBy(F.col("product_id").alias("catalog_product_id"))
                .agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating")))
    none = lambda c: F.coalesce(c, F.lit(0))
    return (named.join(sold, "source_product_id", "left")
            .join(matches.select("source_product_id", "catalog_product_id"), "source_product_id", "left").join(reviewed, "catalog_product_id", "left")
            .select("source_product_id", "p.product_name", "p.category", none("sales").alias("sales"), none("units").cast("long").alias("units"),
                    none("revenue").cast("decimal(38,2)").alias("revenue"), "returned_share", "catalog_product_id", none("reviews").alias("reviews"), "avg_rating"))
