"""Search the product catalog by words: an index is written once, and searches are answered from it alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.plans.matching import name_words


def word_index(catalog: DataFrame) -> DataFrame:
    """``word, weight, product_id, name`` for each word that a product has in any of its documents, reviews apart.

    Words are those of names, categories, tags and specifications. A word weighs ln(products / products that have it), so
    rare words count most. Documents of one ID are one product, with the smallest of their names.
    """
    texts = F.array_compact(F.concat(F.array("name", "category", "subcategory"), F.coalesce("tags", F.array()), F.coalesce(F.map_values("specifications"), F.array())))
    words = (catalog.select("product_id", F.array_join(texts, " ").alias("text")).select("product_id", F.explode(name_words("text")).alias("word")).distinct())
    products = catalog.groupBy("product_id").agg(F.min("name").alias("name"))
    total = products.count()
    weights = words.groupBy("word").agg(F.ln(F.lit(total) / F.count("*")).alias("weight"))
    return words.join(weights, "word").join(products, "product_id").select("word", "weight", "product_id", "name")


def search_index(index: DataFrame, searches: list[str], k: int = 10) -> DataFrame:
    """The ``k`` products that have the words of each search with the highest total weight, ties by smaller ID.

    ``index`` is a stored ``word_index`` sorted by word, so only parts with the words asked for are read.
    """
    asked = index.sparkSession.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select("search", F.explode(name_words("search")).alias("word"))
    wanted = [r[0] for r in asked.select("word").distinct().collect()]
    scores = (index.where(F.col("word").isin(wanted)).join(F.broadcast(asked), "word")
              .groupBy("search", "product_id").agg(F.min("name").alias("name"), F.round(F.sum("weight"), 6).alias("score")).where(F.col("score") > 0))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("search", "rank", "product_id", "name", "score")
