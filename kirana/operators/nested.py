"""Operators on nested catalog documents: arrays of reviews, maps of specifications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.schemas import REVIEW


def review_element(user_id: Column, rating: Column, comment: Column, when: Column) -> Column:
    """A review element in the stored shape: the submitter as ``user_id``, no username, date text."""
    return F.struct(
        user_id.cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("username"),
        rating.cast("int").alias("rating"),
        comment.cast("string").alias("comment"),
        F.date_format(when, "yyyy-MM-dd").alias("date"),
    ).cast(REVIEW)


def grouped_new_reviews(new_reviews: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Submitted reviews as one sorted array of review elements, ``_new``, for each value of ``keys``.

    Elements are ordered by review_time, user_id, rating, comment (NULLs first).
    Each product's new reviews become one array because they become one field of
    its document; the reviews are combined map-side before the shuffle.
    """
    element = review_element(F.col("user_id"), F.col("rating"), F.col("comment"), F.col("review_time"))
    keyed = new_reviews.select(*keys, F.struct("review_time", "user_id", "rating", "comment", element.alias("element")).alias("s"))
    return (keyed.groupBy(*keys).agg(F.array_sort(F.collect_list("s")).alias("_sorted"))
            .select(*keys, F.transform("_sorted", lambda x: x["element"]).alias("_new")))


def unheld_reviews(new_reviews: DataFrame, catalog: DataFrame, version: str) -> DataFrame:
    """The submitted reviews, without exact repeats, that each document of their product does not hold yet.

    ``version`` tells the documents of one product apart. A review is held if the document has one with equal user_id,
    rating, comment and date, NULL equalling NULL.
    """
    fields = ["user_id", "rating", "comment", "date"]
    submitted = (new_reviews.dropDuplicates(["product_id", "user_id", "rating", "comment", "review_time"])
                 .withColumn("date", F.date_format("review_time", "yyyy-MM-dd"))
                 .join(catalog.select("product_id", version).distinct(), "product_id"))
    held = catalog.select("product_id", version, F.explode("reviews").alias("r")).select(
        "product_id", version, *[f"r.{c}" for c in fields])
    n, h = submitted.alias("n"), held.alias("h")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("product_id", version, *fields)]
    return n.join(h, same, "left_anti").drop("date")


def reviews_position_rows(catalog: DataFrame) -> DataFrame:
    """One row per review element: product_id, 1-based position and the element's fields."""
    return (catalog.select("product_id", F.posexplode("reviews").alias("pos", "r"))
            .select("product_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "r.user_id", "r.username", "r.rating", "r.comment", "r.date"))
