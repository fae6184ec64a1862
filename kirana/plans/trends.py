"""Time and category trends over orders, items and cleaned sales.

Daily and monthly series are aggregated first; windows then run over at most one
row per day or month of the data's span, never over the fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.text import normalize_status
from kirana.operators.ranking import exact_median, top_k_with_ties
from kirana.plans.reports import year_range

MONEY = "decimal(38,2)"


def _span(df: DataFrame, column: str):
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def calendar(spark, start: dt.date, end: dt.date, step: str = "1 day", name: str = "day") -> DataFrame:
    """One row per day (or month) from ``start`` to ``end``; empty when there is no span."""
    if start is None or end is None:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr(f"interval {step}"))).alias(name))


def daily_revenue_moving_average(orders: DataFrame, days: int = 7) -> DataFrame:
    """Daily order revenue with its trailing ``days``-day total and mean over calendar days."""
    daily = (orders.groupBy(F.col("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))
    lo, hi = _span(orders, "order_date")
    cal = calendar(orders.sparkSession, lo, hi)
    filled = (cal.join(daily, "day", "left")
              .select("day", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")))
    # One row per calendar day of the span reaches this window.
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return (filled.withColumn("revenue_7d", F.sum("revenue").over(w).cast(MONEY))
            .withColumn("avg_7d", F.col("revenue_7d").cast("double") / F.lit(days)))


def month_over_month_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and the relative change."""
    monthly = (orders.groupBy(F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("total_amount").alias("revenue")))
    lo, hi = _span(monthly, "month")
    cal = calendar(orders.sparkSession, lo, hi, "1 month", "month")
    filled = cal.join(monthly, "month", "left").select(
        "month", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
    # One row per calendar month of the span reaches this window.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return (filled.withColumn("prev_revenue", prev.cast(MONEY))
            .withColumn("growth", F.when(F.col("prev_revenue") != 0,
                                         (F.col("revenue") - F.col("prev_revenue")).cast("double")
                                         / F.col("prev_revenue").cast("double"))))


def median_order_value_by_month(orders: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum order total per month."""
    monthly = orders.select(F.trunc("order_date", "month").alias("month"), "total_amount")
    return exact_median(monthly, "total_amount", ["month"]).select(
        "month", F.col("n").alias("orders"), F.col("median").cast("decimal(20,3)").alias("median_amount"),
        F.col("least").cast("decimal(18,2)").alias("min_amount"), F.col("most").cast("decimal(18,2)").alias("max_amount"))


def _per_product_month(items: DataFrame, products: DataFrame, where: Column | None = None) -> DataFrame:
    """Item revenue and count per (category, month), summed per product first to absorb hot products."""
    base = items.where(F.col("product_id").isNotNull())
    if where is not None:
        base = base.where(where)
    per = (base.groupBy("product_id", F.trunc("order_date", "month").alias("month"))
           .agg(F.sum("subtotal").alias("revenue"), F.count(F.lit(1)).alias("items")))
    return per.join(products.select("product_id", "category"), "product_id", "inner")


def revenue_rollup_category_month(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue by (category, month), with category subtotals and a grand total."""
    per = _per_product_month(items, products)
    rolled = (per.rollup("category", "month")
              .agg(F.sum("items").cast("long").alias("items"), F.sum("revenue").cast(MONEY).alias("revenue"),
                   F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "category", "month", "items", "revenue")


def category_month_pivot(items: DataFrame, products: DataFrame, year: int = 2024) -> DataFrame:
    """Item revenue of ``year``: one row per category, one column per month, and the total."""
    per = _per_product_month(items, products, year_range("order_date", year))
    sums = per.groupBy("category", F.month("month").alias("m")).agg(F.sum("revenue").alias("r"))
    wide = sums.groupBy("category").pivot("m", list(range(1, 13))).agg(F.first("r"))
    months = [F.col(str(m)).cast(MONEY).alias(f"m{m:02d}") for m in range(1, 13)]
    total = sum((F.coalesce(F.col(str(m)), F.lit(0)) for m in range(1, 13)), F.lit(0)).cast(MONEY)
    return wide.select("category", *months, total.alias("total"))


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each category; ties kept, NULL revenue last."""
    per = (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.sum("quantity").cast("long").alias("quantity"), F.sum("subtotal").cast(MONEY).alias("revenue")))
    joined = per.join(products.select("product_id", "source_product_id", "product_name", "category"),
                      "product_id", "inner")
    return top_k_with_ties(joined, ["category"], "revenue", k, tie_key=["product_id"]).select(
        "category", "source_product_id", "product_name", "quantity", "revenue", "rank")


def status_mix_by_month(sales: DataFrame) -> DataFrame:
    """Cleaned sales per month and normalized status, with their amount."""
    return (sales.groupBy(F.trunc("transaction_date", "month").alias("month"),
                          normalize_status("status").alias("status_norm"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("subtotal").cast(MONEY).alias("amount")))


def lag_days(sales: DataFrame) -> Column:
    """Whole days from the sale date (midnight UTC) to arrival, floored."""
    secs = F.unix_seconds(F.col("received_at")) - F.unix_seconds(F.to_timestamp(F.col("transaction_date")))
    return F.floor(secs / F.lit(86400)).cast("int")


def late_arrival_report(sales: DataFrame, late_after: int = 2) -> DataFrame:
    """Per sale month: rows, rows arriving more than ``late_after`` days late, worst lag, late amount."""
    t = sales.withColumn("_lag", lag_days(sales))
    late = F.col("_lag") > late_after
    return (t.groupBy(F.trunc("transaction_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"),
                 F.max("_lag").cast("int").alias("max_lag_days"),
                 F.coalesce(F.sum(F.when(late, F.col("subtotal"))), F.lit(0)).cast(MONEY).alias("late_amount")))


def late_sales_restatement(sales: DataFrame, grace_days: int = 5) -> DataFrame:
    """Per month: revenue known at close (next month's first day plus ``grace_days``) versus final."""
    month = F.trunc("transaction_date", "month")
    close = F.to_timestamp(F.date_add(F.add_months(month, 1), grace_days))
    known = F.col("received_at") < close
    return (sales.groupBy(month.alias("month"))
            .agg(F.coalesce(F.sum(F.when(known, F.col("subtotal"))), F.lit(0)).cast(MONEY).alias("known_amount"),
                 F.coalesce(F.sum("subtotal"), F.lit(0)).cast(MONEY).alias("final_amount"),
                 F.sum(F.when(~known, 1).otherwise(0)).cast("long").alias("late_rows"))
            .withColumn("restated", (F.col("final_amount") - F.col("known_amount")).cast(MONEY))
            .select("month", "known_amount", "final_amount", "restated", "late_rows"))


def price_deviation_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """How charged unit prices depart from each product's cleaned list price.

    Sales are counted per (product, unit price) first, so a best-selling product
    reaches the product join as a few rows per distinct price.
    """
    per_price = (sales.where(F.col("unit_price").isNotNull())
                 .groupBy("source_product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n")))
    joined = per_price.join(products.select("source_product_id", F.col("price").alias("list_price")),
                            "source_product_id", "inner")
    disc = F.try_divide((F.col("list_price") - F.col("unit_price")).cast("double"), F.col("list_price").cast("double"))
    return (joined.groupBy("source_product_id", "list_price")
            .agg(F.sum("_n").cast("long").alias("sales"),
                 F.min("unit_price").alias("min_unit_price"), F.max("unit_price").alias("max_unit_price"),
                 (F.sum(disc * F.col("_n")) / F.sum("_n")).alias("_avg"),
                 F.sum(F.when(F.col("unit_price") < F.col("list_price"), F.col("_n")).otherwise(0)).cast("long")
                 .alias("below_list"))
            .select("source_product_id", "list_price", "sales", "min_unit_price", "max_unit_price",
                    F.when(F.col("list_price").isNotNull() & (F.col("list_price") != 0), F.col("_avg"))
                    .cast("double").alias("avg_discount"), "below_list"))


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per sale month (HyperLogLog++), with the exact sales count."""
    return (sales.groupBy(F.trunc("transaction_date", "month").alias("month"))
            .agg(F.approx_count_distinct("source_customer_id", rsd).cast("long").alias("customers"),
                 F.count(F.lit(1)).alias("sales")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile order totals per month (mergeable sketches)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])]))


def top_products_by_units(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units sold.

    Units are summed per product with map-side combining (exact, so within any
    error bound), then Spark keeps a top k per partition and merges them.
    """
    per = sales.groupBy("source_product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
    return per.orderBy(F.col("units").desc(), F.col("source_product_id")).limit(k)


def stratified_sample(sales: DataFrame, products: DataFrame, fraction: float = 0.01, seed: int = 7,
                      unmatched: str = "Unmatched") -> DataFrame:
    """A repeatable sample with the same fraction from every product category.

    Each row is kept when a hash of its content and ``seed``, scaled to [0, 1),
    falls below ``fraction``: independent per row, and the same rows for the same
    seed whatever the partitioning (unlike ``rand``).
    """
    strata = products.groupBy("source_product_id").agg(F.min("category").alias("stratum"))
    joined = sales.join(strata, "source_product_id", "left").withColumn(
        "stratum", F.coalesce("stratum", F.lit(unmatched)))
    cols = ["transaction_id", "source_customer_id", "source_product_id", "quantity", "unit_price",
            "transaction_date", "status", "subtotal", "received_at"]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return joined.where(u < F.lit(fraction)).select(
        "stratum", "transaction_id", "source_customer_id", "source_product_id", "quantity", "unit_price",
        "transaction_date", "subtotal", "received_at")


def stock_cover(products: DataFrame, sales: DataFrame, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at the pace of the last ``days`` days of sales.

    The pace is NULL-free units of all customers up to the latest sale date; a product that did not sell has no cover.
    """
    last = sales.agg(F.max("transaction_date")).first()[0]
    sold = (sales.where(F.col("transaction_date") > F.date_sub(F.lit(last).cast("date"), days))
            .groupBy("source_product_id").agg(F.sum("quantity").alias("units_sold")))
    return (products.join(sold, "source_product_id", "left")
            .select("source_product_id", "product_name", "category", "stock_quantity",
                    F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"))
            .withColumn("days_of_cover", F.when(F.col("units_sold") > 0, F.col("stock_quantity").cast("double") * days / F.col("units_sold"))))


def unusual_sales_days(sales: DataFrame, products: DataFrame, weeks: int = 8, factor: float = 2, min_difference: int = 5) -> DataFrame:
    """Each category's number of sales per day, the median of that weekday in the ``weeks`` before, and whether they differ much.

    Much is at least ``min_difference`` sales and at least ``factor`` times as many or few. A category's first days have too little
    before them and are left out. Days without sales count 0.
    """
    category = products.groupBy("source_product_id").agg(F.min("category").alias("category"))
    counts = (sales.groupBy("source_product_id", F.col("transaction_date").alias("day")).agg(F.count("*").alias("n"))
              .join(category, "source_product_id", "left")
              .groupBy(F.coalesce("category", F.lit("Unmatched")).alias("category"), "day").agg(F.sum("n").alias("n")))
    # From here on there is one row for each category and day.
    spans = counts.groupBy("category").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    latest = F.max("last").over(Window.partitionBy())  # one row for each category
    calendar = spans.withColumn("last", latest).select("category", "first", F.explode(F.sequence("first", "last")).alias("day"))
    in_time = Window.partitionBy("category").orderBy("day")
    filled = calendar.join(counts, ["category", "day"], "left").withColumn("sales", F.coalesce("n", F.lit(0)))
    before = F.array_sort(F.array(*[F.lag("sales", 7 * w).over(in_time) for w in range(1, weeks + 1)]))
    expected = (before[(weeks - 1) // 2] + before[weeks // 2]) / 2
    far = ((F.abs(F.col("sales") - F.col("expected")) >= min_difference)
           & ((F.col("sales") >= factor * F.col("expected")) | (F.col("sales") <= F.col("expected") / factor)))
    return (filled.withColumn("expected", expected.cast("double")).where(F.datediff("day", "first") >= 7 * weeks)
            .select("category", "day", "sales", "expected", far.alias("unusual")))
