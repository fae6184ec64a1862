"""Prices at a moment: what a product cost when it was reviewed, and how many products were reduced at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.asof import as_of_join
from kirana.operators.ranking import global_positions


def review_prices(reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """Each submitted review with the price that its product had then, and since when; NULL before the first price.

    ``prices`` are the periods of ``history.price_history``. A period ends where the next one starts, so the latest start holds.
    """
    since = prices.select("product_id", "price", F.col("valid_from").alias("price_since"))
    return as_of_join(reviews.select("product_id", "user_id", "rating", "review_time"), since, "product_id", "review_time", "price_since",
                      ["price", "price_since"])


def peak_reduced_products(prices: DataFrame, max_days: int = 30) -> DataFrame:
    """For each day, the most products that stood at a reduced price at one moment, and the first such moment.

    A price below the one before is reduced until it changes, for ``max_days`` at most. Days run from the first price
    period to the last one that starts.

    Starts count 1 and ends -1. Their running sum over time is the number of reduced products, so no two periods ever meet.
    """
    reduced = F.coalesce(F.col("price") < F.col("previous_price"), F.lit(False))
    ends = F.least("valid_to", F.col("valid_from") + F.expr(f"INTERVAL '{max_days * 24}' HOUR"))
    change = lambda at, by, starts: F.struct(at.alias("at"), by.alias("change"), F.lit(starts).alias("starts"))
    changes = (prices.select(F.explode(F.array(change(F.col("valid_from"), reduced.cast("long"), True),
                                               change(F.when(reduced, ends), F.lit(-1).cast("long"), False))).alias("c"))
               .select("c.*").where(F.col("at").isNotNull())
               .groupBy("at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts")))
    running = global_positions(changes, ["at"], weight="change", out="products")
    # From here on there is one row for each day.
    days = running.groupBy(F.to_date("at").alias("day")).agg(
        F.max(F.struct("products", (-F.unix_micros("at")).alias("before"))).alias("most"), F.max_by("products", "at").alias("closing"),
        F.min("at").alias("first"), F.max("starts").alias("starts"))
    calendar = days.where("starts").agg(F.min("day").alias("a"), F.max("day").alias("b")).where(F.col("a").isNotNull()) \
        .select(F.explode(F.sequence("a", "b")).alias("day"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    midnight = F.col("day").cast("timestamp")
    opening = F.when(F.col("first") == midnight, F.lit(-1)).otherwise(F.coalesce(F.last("closing", ignorenulls=True).over(earlier), F.lit(0)))
    most = F.coalesce(F.col("most.products"), F.lit(-1))
    return (calendar.join(days, "day", "left").withColumn("opening", opening)
            .select("day", F.greatest("opening", most).alias("products"),
                    F.when(F.col("opening") >= most, midnight).otherwise(F.timestamp_micros(-F.col("most.before"))).alias("peak_at")))
