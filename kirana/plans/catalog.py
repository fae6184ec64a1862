"""Queries and updates on the nested product catalog.

Documents carry embedded reviews (an array of records), tags (an array of
text) and specifications (a map). Reads explode arrays only where a query
needs one row per element; aggregates run with map-side combining, so a
product with hundreds of reviews is not gathered in one task. Updates never
modify a snapshot in place: they produce the next snapshot.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.text import strip_unicode
from kirana.operators.nested import grouped_new_reviews, unheld_reviews, reviews_position_rows
from kirana.operators.ranking import top_k_with_ties

SCALAR_FIELDS = ["product_id", "name", "category", "subcategory", "price", "stock", "warranty_months",
                 "created_at", "updated_at"]


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """One row per document: scalar fields and the sizes of its nested fields."""
    return catalog.select(
        *SCALAR_FIELDS,
        F.when(F.col("reviews").isNotNull(), F.size("reviews")).cast("int").alias("n_reviews"),
        F.when(F.col("tags").isNotNull(), F.size("tags")).cast("int").alias("n_tags"),
        F.when(F.col("specifications").isNotNull(), F.size("specifications")).cast("int").alias("n_spec_keys"),
    )


def find_products(catalog: DataFrame, category: str = "Electronics", max_price: float = 50000) -> DataFrame:
    """Name, price and stock of documents in ``category`` (exact) priced strictly below ``max_price``."""
    return (catalog.where((F.col("category") == F.lit(category)) & F.col("price").isNotNull()
                          & (F.col("price") < F.lit(max_price)))
            .select("name", "price", "stock"))


def review_rows(catalog: DataFrame) -> DataFrame:
    """One row per embedded review with its document's ID, name and category."""
    return catalog.select("product_id", "name", "category", F.explode("reviews").alias("r"))


def top_rated_products(catalog: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Products whose mean review rating (documents sharing an ID pooled) is at least ``min_rating``.

    The name is the smallest among the product's documents that have reviews.
    """
    return (review_rows(catalog)
            .groupBy("product_id")
            .agg(F.min("name").alias("name"), F.avg(F.col("r.rating").cast("double")).alias("avg_rating"))
            .where(F.col("avg_rating") >= F.lit(min_rating))
            .select("product_id", "name", "avg_rating"))


def category_price_summary(catalog: DataFrame) -> DataFrame:
    """Per category: mean of non-null prices and number of documents, highest mean first."""
    return (catalog.groupBy("category")
            .agg(F.avg(F.col("price").cast("double")).alias("avg_price"), F.count(F.lit(1)).alias("product_count"))
            .orderBy(F.col("avg_price").desc_nulls_last()))


def flatten_reviews(catalog: DataFrame) -> DataFrame:
    """One row per embedded review in array order, with the review date parsed."""
    return (catalog.select("product_id", "name", "category", F.posexplode("reviews").alias("pos", "r"))
            .select("product_id", "name", "category", (F.col("pos") + 1).cast("int").alias("position"),
                    "r.user_id", "r.username", "r.rating", "r.comment",
                    F.try_to_date(F.col("r.date"), "yyyy-MM-dd").alias("review_date")))


def review_rating_histogram(catalog: DataFrame) -> DataFrame:
    """Reviews per (category, rating) with their share of the category's reviews."""
    counts = (review_rows(catalog).groupBy("category", F.col("r.rating").alias("rating"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    # At most (categories x ratings) rows reach this window.
    total = F.sum("reviews").over(Window.partitionBy("category"))
    return counts.withColumn("share", (F.col("reviews") / total).cast("double"))


def top_reviewers(catalog: DataFrame, k: int = 100) -> DataFrame:
    """Reviewers with the most embedded reviews; ties at the k-th place are kept."""
    per_user = (review_rows(catalog).where(F.col("r.user_id").isNotNull())
                .groupBy(F.col("r.user_id").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("product_id").alias("products"),
                     F.avg(F.col("r.rating").cast("double")).alias("avg_rating")))
    return top_k_with_ties(per_user, [], "reviews", k, tie_key=["user_id"]).select(
        "user_id", "reviews", "products", "avg_rating", "rank")


def spec_key_coverage(catalog: DataFrame) -> DataFrame:
    """Per (category, specification key): documents holding it, their share, distinct values."""
    docs = catalog.groupBy("category").agg(F.count(F.lit(1)).alias("_docs"))
    keys = (catalog.select("category", F.explode("specifications").alias("spec_key", "v"))
            .groupBy("category", "spec_key")
            .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("v").alias("distinct_values")))
    return (keys.join(docs, keys["category"].eqNullSafe(docs["category"]), "inner").drop(docs["category"])
            .select("category", "spec_key", "documents", (F.col("documents") / F.col("_docs")).cast("double")
                    .alias("share"), "distinct_values"))


def tag_counts_by_category(catalog: DataFrame) -> DataFrame:
    """Documents carrying each tag, per category (a tag repeated in one document counts once)."""
    return (catalog.select("category", F.explode(F.array_distinct("tags")).alias("tag"))
            .groupBy("category", "tag").agg(F.count(F.lit(1)).alias("documents")))


def products_without_reviews(catalog: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Products none of whose documents holds a review and that no submitted review names."""
    per_product = (catalog.groupBy("product_id")
                   .agg(F.min(F.struct("name", "category")).alias("_first"), F.count(F.lit(1)).alias("documents"),
                        F.max(F.coalesce(F.size("reviews"), F.lit(0))).alias("_most")))
    reviewed = new_reviews.select("product_id").distinct()
    return (per_product.where(F.col("_most") <= 0)
            .join(reviewed, "product_id", "left_anti")
            .select("product_id", F.col("_first.name").alias("name"), F.col("_first.category").alias("category"),
                    "documents"))


# How a condition on a specification compares, in the order in which it is looked for in "ram >= 32".
COMPARISONS = {"<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b, "=": lambda a, b: a == b, "<": lambda a, b: a < b,
               ">": lambda a, b: a > b}
_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def _stated_values(text: Column) -> Column:
    """The values that a specification states: the strings and numbers of a JSON array, or else the text itself."""
    parsed = F.try_parse_json(text)
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    plain = F.filter(elements, lambda e: F.schema_of_variant(e).rlike("^(STRING|BIGINT|DOUBLE|DECIMAL.*)$"))
    return F.when(F.schema_of_variant(parsed).startswith("ARRAY"), F.transform(plain, lambda e: F.variant_get(e, "$", "string"))).otherwise(F.array(text))


def find_by_specification(catalog: DataFrame, conditions: list[str]) -> DataFrame:
    """Documents of which a specification meets a condition such as ``"ram >= 32"``, one row for each of both.

    A number is compared with the first number in the text, so units and codes do not matter; other values are compared
    as text without case and outer white space. A JSON array matches if one of its strings or numbers does.
    """
    def matching(condition: str) -> Column:
        sign = next(c for c in COMPARISONS if f" {c} " in condition)
        key, value = condition.split(f" {sign} ", 1)
        held = F.try_element_at("specifications", F.lit(key))
        if re.fullmatch(_NUMBER, value.strip()):
            wanted, given = F.lit(float(value)), lambda v: F.regexp_substr(v, F.lit(_NUMBER)).cast("double")
        else:
            wanted, given = F.lower(strip_unicode(F.lit(value))), lambda v: F.lower(strip_unicode(v))
        found = F.exists(_stated_values(held), lambda v: F.coalesce(COMPARISONS[sign](given(v), wanted), F.lit(False)))
        return F.when(found, F.struct(F.lit(condition).alias("condition"), held.alias("spec_value")))

    return (catalog.select("product_id", "name", "price", F.explode(F.array_compact(F.array(*map(matching, conditions)))).alias("m"))
            .select("m.condition", "product_id", "name", "price", "m.spec_value"))


PRICE_BANDS = [("under_500", None, 500), ("500_to_4999", 500, 5000), ("5000_to_49999", 5000, 50000),
               ("50000_plus", 50000, None)]


def price_band(price: str = "price"):
    """Band label of a price; NULL prices are 'unpriced'."""
    p = F.col(price)
    expr = F.when(p.isNull(), F.lit("unpriced"))
    for label, lo, hi in PRICE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (p >= F.lit(lo))
        if hi is not None:
            cond = cond & (p < F.lit(hi))
        expr = expr.when(cond, F.lit(label))
    return expr


def price_band_distribution(catalog: DataFrame) -> DataFrame:
    """Documents and stock per (category, price band)."""
    return (catalog.groupBy("category", price_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("stock").cast("long").alias("stock")))


def fashion_size_availability(catalog: DataFrame, key: str = "sizes_available") -> DataFrame:
    """Documents offering each size, read from the JSON array text held under ``key``.

    Unparsable text counts once under size NULL; a size repeated in one array counts once.
    """
    raw = catalog.where(F.map_contains_key("specifications", F.lit(key))).select(
        "category", F.from_json(F.col("specifications")[key], T.ArrayType(T.StringType())).alias("sizes"))
    sizes = F.when(F.col("sizes").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct("sizes"))
    return (raw.select("category", F.explode(sizes).alias("size"))
            .groupBy("category", "size").agg(F.count(F.lit(1)).alias("documents")))


def reviews_per_month(catalog: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Monthly review count and mean rating per category, embedded and submitted reviews together.

    Submitted reviews are first combined per (product, month), so a product with
    very many new reviews is one row per month when it meets the documents.
    """
    embedded = (review_rows(catalog)
                .select("category", F.trunc(F.try_to_date(F.col("r.date"), "yyyy-MM-dd"), "month").alias("month"),
                        F.col("r.rating").alias("rating"))
                .where(F.col("month").isNotNull())
                .groupBy("category", "month")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c")))
    submitted = (new_reviews
                 .groupBy("product_id", F.trunc(F.to_date("review_time"), "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c")))
    matched = (submitted.join(catalog.select("product_id", "category"), "product_id", "inner")
               .select("category", "month", "n", "s", "c"))
    both = embedded.unionByName(matched)
    return (both.groupBy("category", "month")
            .agg(F.sum("n").cast("long").alias("reviews"), F.sum("s").alias("_s"), F.sum("c").alias("_c"))
            .select("category", "month", "reviews",
                    F.when(F.col("_c") > 0, F.col("_s").cast("double") / F.col("_c")).alias("avg_rating")))


def current_versions(catalog: DataFrame) -> DataFrame:
    """The current document per product ID: latest updated_at (NULL lowest), then created_at, then stock."""
    order = F.struct("updated_at", "created_at", "stock")
    doc = F.struct(*[F.col(c) for c in catalog.columns])
    return (catalog.groupBy("product_id")
            .agg(F.max_by(doc, order).alias("d"), F.count(F.lit(1)).alias("versions"))
            .select("d.*", "versions"))


def current_versions_summary(current: DataFrame) -> DataFrame:
    """Result rows of the current-version job."""
    return current.select("product_id", "name", "category", "price", "stock", "updated_at",
                          F.when(F.col("reviews").isNotNull(), F.size("reviews")).cast("int").alias("n_reviews"),
                          "versions")


def append_reviews(catalog: DataFrame, new_reviews: DataFrame, idempotent: bool = False) -> DataFrame:
    """The next catalog snapshot with submitted reviews appended to matching documents.

    Each review goes to every document with exactly its product_id, after the
    existing reviews, ordered by review_time, user_id, rating, comment (NULLs
    first). A NULL review array counts as empty; unmatched reviews change nothing.
    With ``idempotent``, exact repeats among the submitted reviews count once and a
    review is skipped when the document already holds an equal element (user_id,
    rating, comment, date; NULL equals NULL), so replaying a batch changes nothing.
    """
    columns, keys = catalog.columns, ["product_id"]
    if idempotent:
        keys.append("_version")
        catalog = catalog.withColumn("_version", F.xxhash64("reviews"))
        new_reviews = unheld_reviews(new_reviews, catalog, "_version")
    existing = F.coalesce(F.col("reviews"), F.array().cast(catalog.schema["reviews"].dataType))
    merged = F.when(F.col("_new").isNull(), F.col("reviews")).otherwise(F.concat(existing, "_new"))
    return (catalog.join(grouped_new_reviews(new_reviews, keys), keys, "left")
            .withColumn("reviews", merged).select(*columns))


def review_positions(catalog: DataFrame) -> DataFrame:
    """Result rows of the append jobs: one row per review element with its 1-based position."""
    return reviews_position_rows(catalog)


def review_term_ratings(docs: DataFrame, new_reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Words of review comments with the number of reviews that use them and those reviews' mean rating.

    Words are runs of letters of any script, in lower case; a review counts once for each of its words.
    """
    embedded = docs.select(F.explode("reviews").alias("r")).select("r.rating", "r.comment")
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(r"(\p{L}+)"), F.lit(1)), F.lower))
    return (embedded.unionByName(new_reviews.select("rating", "comment"))
            .select("rating", F.explode(words).alias("word"))
            .groupBy("word").agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"))
            .where(F.col("reviews") >= min_reviews))


def documents(catalog: DataFrame) -> DataFrame:
    """The documents with their specifications as a list of entries in key order."""
    return catalog.withColumn("specifications", F.sort_array(F.map_entries("specifications")))
