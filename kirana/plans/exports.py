"""Partitioned exports and incremental merges of loaded data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.ranking import assign_dense_keys, store
from kirana.plans import etl
from kirana.plans.reports import full_name
from kirana.sources.feeds import Feeds

MONEY = "decimal(38,2)"


def export_partitioned_sales(sales: DataFrame, target: str) -> None:
    """Write cleaned sales partitioned by sale year and month.

    Dynamic partition overwrite replaces only the partitions present in
    ``sales``; other partitions of the folder stay as they are. Rows are
    clustered by partition before writing, and a large month is spread over several tasks.
    """
    out = (sales.withColumn("year", F.year("transaction_date")).withColumn("month", F.month("transaction_date"))
           .hint("rebalance", "year", "month"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(target))


def partition_summary(spark: SparkSession, target: str) -> DataFrame:
    """Rows and amount per (year, month) partition of an exported folder, read back."""
    return (spark.read.parquet(target).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("subtotal"), F.lit(0)).cast(MONEY).alias("amount"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "rows", "amount"))


def incremental_order_merge(spark: SparkSession, feeds: Feeds, target: str,
                            cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load sales received before ``cutoff``, then merge later arrivals into the orders.

    Existing orders keep their IDs; customer-days first seen after the cutoff get
    new IDs above every existing one. Rows equal in every column share their
    arrival time, so exact repeats never straddle the cutoff and deduplicating
    each side suffices. Writes the first orders, the merged orders and the items
    of both loads below ``target``; returns the merged orders.
    """
    customers, products = store(etl.clean_customers(feeds.customers)), store(etl.clean_products(feeds.products))
    etl.validate_sources(customers, products)
    keyed, products = etl.keyed_customers(customers), store(etl.keyed_products(products))
    before = F.col("received_at") < F.lit(cutoff)
    first_sales = store(etl.clean_sales(feeds.sales.where(before)))
    first_days = store(etl.customer_days(first_sales, keyed, ["customer_id"]))
    etl.build_orders(first_sales, keyed, days=first_days).write.parquet(f"{target}/orders_first")
    orders1 = spark.read.parquet(f"{target}/orders_first")
    etl.build_order_items(first_sales, orders1, products, days=first_days).write.parquet(f"{target}/order_items")

    late_sales = store(etl.clean_sales(feeds.sales.where(~before)))
    late_days = store(etl.customer_days(late_sales, customers))
    day = ["source_customer_id", "order_date"]
    # Orders and items of the first load are numbered from 1 without gaps.
    orders, items = first_days.agg(F.count(F.lit(1)), F.coalesce(F.sum("lines"), F.lit(0))).first()
    # Stored, as numbering reads the rows twice.
    new_days = store(late_days.drop("lines").join(orders1, day, "left_anti"))
    fresh = assign_dense_keys(new_days, "order_id", day, start=orders + 1).withColumn("in_first_load", F.lit(False))
    late = F.coalesce(late_days["total_amount"], F.lit(0))
    existing = orders1.join(late_days, day, "left").select(
        "order_id", *day, (orders1["total_amount"] + late).cast("decimal(18,2)").alias("total_amount"), F.lit(True).alias("in_first_load"))
    existing.unionByName(fresh).write.parquet(f"{target}/orders_merged")
    merged_orders = spark.read.parquet(f"{target}/orders_merged")
    heads = merged_orders.select("order_id", *day)
    etl.build_order_items(late_sales, heads, products, start=items + 1, days=late_days).write.mode("append").parquet(f"{target}/order_items")
    return merged_orders


def order_documents(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One self-contained document for each order, with its customer's name and email and its items embedded.

    Items are sorted by product name, category, quantity, price and subtotal, NULLs first; equal items are all kept.
    Source IDs are unique in ``customers`` and ``products``.
    """
    item = F.struct("product_name", "category", "quantity", "unit_price", "subtotal")
    orders = (sales.join(products.select("source_product_id", "product_name", "category"), "source_product_id", "left")
              .groupBy("source_customer_id", F.col("transaction_date").alias("order_date"))
              .agg(F.coalesce(F.sum("subtotal"), F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
                   F.sort_array(F.collect_list(item)).alias("items")))
    buyers = customers.select("source_customer_id", full_name().alias("customer_name"), "email")
    return orders.join(buyers, "source_customer_id").select(
        "source_customer_id", "customer_name", "email", "order_date", "total_amount",
        F.lit(etl.ORDER_STATUS).alias("status"), "items")
