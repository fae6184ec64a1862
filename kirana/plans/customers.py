"""Customer analytics over the orders table (one order per customer per day).

A customer has at most one order per calendar day, so per-customer windows
(gaps, sessions) hold at most one row per day of the data's span, however large
the customer. Global orderings (percentile ranks, RFM scores) never use an
unpartitioned window; they use ``global_positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.text import normalize_status, strip_unicode
from kirana.operators.ranking import global_positions, materialize, top_k_with_ties

MONEY = "decimal(38,2)"


def latest_order_day(orders: DataFrame):
    """The latest order date overall (one scalar)."""
    return orders.agg(F.max("order_date").alias("d")).first()["d"]


def customer_lifetime_summary(orders: DataFrame) -> DataFrame:
    """Per customer with orders: first and last order day, orders, total and mean order value."""
    return (orders.groupBy("source_customer_id")
            .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                 F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY).alias("total_spent"))
            .withColumn("avg_order_value", F.col("total_spent").cast("double") / F.col("orders")))


def churn_candidates(orders: DataFrame, min_orders: int = 3, inactive_days: int = 90) -> DataFrame:
    """Customers with at least ``min_orders`` orders and none in the last ``inactive_days`` of the data."""
    ref = latest_order_day(orders)
    per = (orders.groupBy("source_customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order_date"),
                F.sum("total_amount").cast(MONEY).alias("spend")))
    days = F.datediff(F.lit(ref), F.col("last_order_date"))
    return (per.where((F.col("orders") >= min_orders) & (days > inactive_days))
            .select("source_customer_id", "orders", "last_order_date", days.cast("int").alias("days_inactive"),
                    "spend"))


def _with_gaps(orders: DataFrame) -> DataFrame:
    w = Window.partitionBy("source_customer_id").orderBy("order_date")
    return orders.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Per customer with two or more orders: mean, shortest and longest days between consecutive orders."""
    return (_with_gaps(orders).groupBy("source_customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("gap").cast("double").alias("avg_gap_days"),
                 F.min("gap").cast("int").alias("min_gap_days"), F.max("gap").cast("int").alias("max_gap_days"))
            .where(F.col("orders") >= 2))


def purchase_sessions(orders: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Buying sessions: a new session starts when more than ``max_gap_days`` pass without an order."""
    w = Window.partitionBy("source_customer_id").orderBy("order_date")
    starts = _with_gaps(orders).withColumn(
        "new", F.when(F.col("gap").isNull() | (F.col("gap") > max_gap_days), 1).otherwise(0))
    sessions = starts.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (sessions.groupBy("source_customer_id", "session")
            .agg(F.min("order_date").alias("session_start"), F.max("order_date").alias("session_end"),
                 F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY).alias("amount"))
            .drop("session"))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Total order value per customer."""
    return orders.groupBy("source_customer_id").agg(F.sum("total_amount").cast(MONEY).alias("spend"))


def spend_percentile_rank(orders: DataFrame) -> DataFrame:
    """Each customer's spend with its percent rank and cumulative distribution among all customers.

    Spend values are counted first, then running counts over the sorted values
    give, per value, the customers strictly below and at or below it.
    """
    spend = materialize(customer_spend(orders))
    values = spend.groupBy("spend").agg(F.count(F.lit(1)).alias("_n"))
    pos = global_positions(values, ["spend"], weight="_n", out="_upto")
    n = pos.agg(F.max("_upto")).first()[0] or 0
    denom = F.lit(max(n - 1, 1)).cast("double")
    ranks = pos.select(
        "spend",
        (F.when(F.lit(n) <= 1, F.lit(0.0)).otherwise((F.col("_upto") - F.col("_n")) / denom)).alias("percent_rank"),
        (F.col("_upto") / F.lit(max(n, 1)).cast("double")).alias("cume_dist"))
    return spend.join(ranks, "spend", "inner").select("source_customer_id", "spend", "percent_rank", "cume_dist")


def rfm_scores(orders: DataFrame, groups: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``groups`` (higher is better), in near-equal groups.

    Each measure numbers the customers 1..n over a total order (ties by source
    ID) with ``global_positions``; score = 1 + floor(groups * (row - 1) / n).
    """
    per = materialize(orders.groupBy("source_customer_id")
                      .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                           F.sum("total_amount").cast(MONEY).alias("monetary")))
    ref, n = per.agg(F.max("_last"), F.count(F.lit(1))).first()
    per = per.withColumn("recency_days", F.datediff(F.lit(ref), F.col("_last")).cast("int")).drop("_last")

    def score(df: DataFrame, order, name: str) -> DataFrame:
        ranked = global_positions(df, [order, F.col("source_customer_id").asc()], out="_row")
        return ranked.withColumn(name, (F.floor(F.lit(groups) * (F.col("_row") - 1) / F.lit(max(n, 1))) + 1)
                                 .cast("int")).drop("_row")

    out = score(per, F.col("recency_days").desc(), "r_score")
    out = score(out, F.col("frequency").asc(), "f_score")
    out = score(out, F.col("monetary").asc(), "m_score")
    return out.select("source_customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                      "m_score")


def top_customers_per_city(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-spending customers of each city (trimmed, lower-cased), ties kept."""
    spend = customer_spend(orders)
    cities = customers.select("source_customer_id", F.lower(strip_unicode("city")).alias("city"))
    joined = spend.join(cities, "source_customer_id", "inner")
    return top_k_with_ties(joined, ["city"], "spend", k, tie_key=["source_customer_id"]).select(
        "city", "source_customer_id", "spend", "rank")


def registration_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per registration-month cohort and months since registration: customers who ordered."""
    reg = (customers.where(F.col("registration_date").isNotNull())
           .select("source_customer_id", F.trunc("registration_date", "month").alias("cohort")))
    sizes = reg.groupBy("cohort").agg(F.count_distinct("source_customer_id").alias("cohort_size"))
    active_months = orders.select("source_customer_id", F.trunc("order_date", "month").alias("m")).distinct()
    months = ((F.year("m") - F.year("cohort")) * 12 + (F.month("m") - F.month("cohort"))).cast("int")
    active = (active_months.join(reg.distinct(), "source_customer_id", "inner")
              .groupBy("cohort", months.alias("months_since"))
              .agg(F.count_distinct("source_customer_id").alias("active_customers")))
    return active.join(sizes, "cohort", "inner").select("cohort", "months_since", "active_customers",
                                                         "cohort_size")


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Per month: ordering customers, those who had ordered in an earlier month, and their share."""
    cm = orders.select("source_customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = cm.groupBy("source_customer_id").agg(F.min("month").alias("_first"))
    return (cm.join(first, "source_customer_id", "inner")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum(F.when(F.col("month") > F.col("_first"), 1).otherwise(0)).cast("long").alias("returning"))
            .withColumn("rate", (F.col("returning") / F.col("customers")).cast("double")))


def cancelled_revenue_share(sales: DataFrame, customers: DataFrame, voided=("Cancelled", "Returned")) -> DataFrame:
    """Per customer with items: share of item revenue from sales marked cancelled or returned.

    Sales are summed per customer before the semi join with known customers.
    """
    is_void = normalize_status("status").isin(list(voided))
    per = (sales.groupBy("source_customer_id")
           .agg(F.coalesce(F.sum("subtotal"), F.lit(0)).cast(MONEY).alias("total"),
                F.coalesce(F.sum(F.when(is_void, F.col("subtotal"))), F.lit(0)).cast(MONEY).alias("voided")))
    known = customers.select("source_customer_id").distinct()
    return (per.join(known, "source_customer_id", "left_semi")
            .withColumn("share", F.when(F.col("total") != 0, F.col("voided").cast("double") / F.col("total").cast("double"))))
