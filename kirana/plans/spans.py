"""Distinct customers of any span of months from stored summaries.

Counts of distinct customers cannot be added up, but theta sketches can: each month keeps one, of a fixed largest size,
and their unions and intersections answer for any months without reading the sales again.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches hold up to 2^15 customers exactly. Beyond that the standard error is 0.6%, that of ``shared`` as a share of
# the customers of both spans together.
SKETCH_SIZE = 15

Span = tuple[dt.date, dt.date]


def monthly_customers(sales: DataFrame) -> DataFrame:
    """``month, customers``: a sketch of the customers of each month. Repeated sales change nothing."""
    return (sales.groupBy(F.trunc("transaction_date", "month").alias("month"))
            .agg(F.theta_sketch_agg("source_customer_id", SKETCH_SIZE).alias("customers")))


def quarter_pairs(summaries: DataFrame) -> list[tuple[Span, Span]]:
    """Every two calendar quarters with sales, the earlier one first; a span is its first and last month."""
    starts = sorted(r[0] for r in summaries.select(F.trunc("month", "quarter")).distinct().collect())
    return list(combinations([(q, q.replace(month=q.month + 2)) for q in starts], 2))


def customers_shared(summaries: DataFrame, pairs: list[tuple[Span, Span]]) -> DataFrame:
    """Estimated customers of both spans of each pair, and of those with a sale in both, from ``monthly_customers``."""
    spark = summaries.sparkSession
    spans = spark.createDataFrame(sorted({s for pair in pairs for s in pair}), "first date, last date")
    months = spans.select("first", "last", F.explode(F.sequence("first", "last", F.expr("INTERVAL '1' MONTH"))).alias("month"))
    # One sketch for each span: few rows, each of at most 256 KB.
    merged = summaries.join(months, "month").groupBy("first", "last").agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
    asked = spark.createDataFrame([(*a, *b) for a, b in pairs], "a_from date, a_to date, b_from date, b_to date")
    for side in "ab":
        own = merged.select(F.col("first").alias(f"{side}_from"), F.col("last").alias(f"{side}_to"), F.col("customers").alias(side))
        asked = asked.join(own, [f"{side}_from", f"{side}_to"], "left")
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return asked.select("a_from", "a_to", "b_from", "b_to", count(F.col("a")).alias("customers_a"), count(F.col("b")).alias("customers_b"),
                        count(F.theta_intersection("a", "b")).alias("shared"))
