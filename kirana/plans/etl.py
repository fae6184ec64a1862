"""The batch ETL: clean three feeds, key them, build orders and items, count quality.

Every function maps DataFrames to DataFrames. Source IDs are checked for
uniqueness before keys are assigned, because a source ID that names two
different cleaned rows cannot map to one surrogate key.

Skew: one corporate customer may hold a large share of all sales. Sales are
therefore aggregated to customer-days before they meet the customer table, and
items are attached to orders on (customer, day), a key with far less skew;
adaptive execution splits what skew remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions.dates import parse_mixed_date
from kirana.functions.text import (
    normalize_category,
    normalize_phone,
    parse_decimal_text,
    parse_integer_text,
)
from kirana.operators.cleaning import dedupe_rows, impute_median, null_tokens_all
from kirana.operators.keys import assign_surrogate_keys, require_unique
from kirana.operators.ranking import STORED_COMPRESSION, add_bucket_offsets, gather_key_buckets, store, with_key_buckets
from kirana.sources.feeds import Feeds

ORDER_STATUS = "Pending"

CUSTOMER_COLUMNS = ["source_customer_id", "first_name", "last_name", "email", "phone", "city", "registration_date"]
PRODUCT_COLUMNS = ["source_product_id", "product_name", "category", "price", "stock_quantity"]
SALES_COLUMNS = ["transaction_id", "source_customer_id", "source_product_id", "quantity", "unit_price",
                 "transaction_date", "status", "subtotal", "received_at"]


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def nulled_feed(raw: DataFrame) -> DataFrame:
    """The feed with missing-value tokens nulled in every text column."""
    return null_tokens_all(raw, _text_columns(raw))


def clean_customers(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Dedupe, require an email, normalize phone and registration date; keep the source ID and the columns ``also``.

    Exact repeats are removed after missing tokens are nulled (missing equals
    missing). Email, names and city are kept exactly as given.
    """
    return customers_of(dedupe_rows(nulled_feed(raw)), also)


def customers_of(unique: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Cleaned customers from a feed without missing tokens and repeated rows."""
    return customer_fields(unique.where(F.col("email").isNotNull()), also)


def customer_fields(nulled: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The customer columns of a feed whose missing tokens are nulled, and the columns ``also``."""
    return nulled.select(
        F.col("customer_id").alias("source_customer_id"),
        "first_name", "last_name", "email",
        normalize_phone("phone").alias("phone"),
        "city",
        parse_mixed_date("registration_date").alias("registration_date"),
        *also,
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Dedupe, impute missing prices with the exact median, zero-fill stock, normalize category."""
    return products_of(dedupe_rows(nulled_feed(raw)))


def products_of(unique: DataFrame) -> DataFrame:
    """Cleaned products from a feed without missing tokens and repeated rows."""
    t = unique.select(
        F.col("product_id").alias("source_product_id"),
        "product_name",
        normalize_category("category").alias("category"),
        parse_decimal_text("price", 12, 2).alias("price"),
        F.coalesce(parse_integer_text("stock_quantity"), F.lit(0)).alias("stock_quantity"),
    )
    return impute_median(t, "price", scale=2)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Dedupe, parse the date, require customer, product and date, add the line subtotal.

    A re-sent transaction (same ID, other status or arrival time) stays a separate row.
    """
    return parse_sales(dedupe_rows(nulled_feed(raw)))


def parse_sales(nulled: DataFrame) -> DataFrame:
    """Typed sales from token-nulled raw rows: parsed date and numbers, required keys, subtotal.

    Used by the batch cleaning (after deduplication) and by the streaming jobs
    (after their stateful deduplication).
    """
    return loadable_sales(typed_sales(nulled))


def typed_sales(nulled: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every token-nulled raw row with its date and numbers parsed, and the columns ``also``."""
    return nulled.select(
        "transaction_id",
        F.col("customer_id").alias("source_customer_id"),
        F.col("product_id").alias("source_product_id"),
        parse_integer_text("quantity").alias("quantity"),
        parse_decimal_text("unit_price", 12, 2).alias("unit_price"),
        parse_mixed_date("transaction_date").alias("transaction_date"),
        "status",
        F.col("received_at").cast("timestamp").alias("received_at"),
        *also,
    )


def loadable_sales(typed: DataFrame) -> DataFrame:
    """The typed sales that name a customer, a product and a valid date, with their subtotals."""
    named = typed.where(F.col("source_customer_id").isNotNull() & F.col("source_product_id").isNotNull()
                        & F.col("transaction_date").isNotNull())
    subtotal = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,2)")
    return named.withColumn("subtotal", subtotal).select(*SALES_COLUMNS)


def keyed_customers(customers: DataFrame, start: int | Column = 1) -> DataFrame:
    """Cleaned customers with a dense surrogate ``customer_id``."""
    return assign_surrogate_keys(customers, "customer_id", CUSTOMER_COLUMNS, start).select(
        "customer_id", *CUSTOMER_COLUMNS)


def keyed_products(products: DataFrame, start: int | Column = 1) -> DataFrame:
    """Cleaned products with a dense surrogate ``product_id``."""
    return assign_surrogate_keys(products, "product_id", PRODUCT_COLUMNS, start).select(
        "product_id", *PRODUCT_COLUMNS)


def customer_days(sales: DataFrame, customers: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per (known customer, sale day) with the summed subtotals, line count and the customer's columns ``also``.

    Sales are combined to customer-days before the join with customers, so a
    customer with a very large share of sales is a few hundred rows by then.
    Subtotals sum ignoring NULL, and to 0 when all are NULL.
    """
    days = (sales.groupBy("source_customer_id", "transaction_date")
            .agg(F.coalesce(F.sum("subtotal"), F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
                 F.count(F.lit(1)).alias("lines")))
    known = customers.select("source_customer_id", *also)
    joined = (days.join(known, "source_customer_id") if also
              else days.join(known.distinct(), "source_customer_id", "left_semi"))
    return joined.withColumnRenamed("transaction_date", "order_date")


def build_orders(sales: DataFrame, customers_keyed: DataFrame, status: str = ORDER_STATUS,
                 start: int | Column = 1, days: DataFrame | None = None) -> DataFrame:
    """One order per known customer per sale day, with the day's summed subtotals.

    ``customers_keyed`` carries ``customer_id``. Cancelled and returned sales count
    like any other; every order gets ``status``. ``days`` are the sales' ``customer_days`` with ``customer_id``, if already stored.
    """
    if days is None:
        # Stored, as numbering reads the rows twice.
        days = store(customer_days(sales, customers_keyed, ["customer_id"]))
    keyed = assign_surrogate_keys(days.drop("lines"), "order_id", ["source_customer_id", "order_date"], start)
    return keyed.select("order_id", "customer_id", "source_customer_id", "order_date", "total_amount",
                        F.lit(status).alias("status"))


def build_order_items(sales: DataFrame, orders: DataFrame, products_keyed: DataFrame,
                      start: int | Column = 1, days: DataFrame | None = None) -> DataFrame:
    """One item per cleaned sale that has an order; unknown products give NULL product keys.

    Repeated products within an order are not merged. ``orders`` holds one order for a customer-day. Orders and sales
    of a customer-day are sorted into one bucket, where each sale takes the order's key and its own number at once, so
    the sales are shuffled once for both. The buckets must be counted before the numbers are final: from the ``lines`` of
    ``days``, one row for each customer-day that has an order and sales, or else from the items, which are then stored.
    With ``days``, source product IDs must be unique, so that every line is one item.
    """
    day = ["source_customer_id", "transaction_date"]
    kept = ["transaction_id", "source_product_id", "product_id", "quantity", "unit_price", "subtotal"]
    prods = products_keyed.select(F.col("source_product_id").alias("_sp"), "product_id")
    lines = (sales.join(prods, sales["source_product_id"] == prods["_sp"], "left")
             .withColumn("source_product_id", F.col("_sp")).select(*day, *kept))
    heads = orders.select("source_customer_id", F.col("order_date").alias("transaction_date"), F.col("order_id").alias("_head"))
    dealt = gather_key_buckets(with_key_buckets(lines.unionByName(heads, allowMissingColumns=True), day), day)
    order = [F.col("_head").desc_nulls_last(), *kept]
    items = (dealt.withColumn("order_id", F.first("_head").over(Window.partitionBy("_kb", "_kh", *day).orderBy(*order)))
             .where(F.col("_head").isNull() & F.col("order_id").isNotNull())
             .withColumn("_krn", F.row_number().over(Window.partitionBy("_kb").orderBy("_kh", *day, *order)))
             .drop("_kh", "_head"))
    if days is None:
        items, counts = store(items), None
    else:
        counts = with_key_buckets(days, ["source_customer_id", "order_date"]).groupBy("_kb").agg(F.sum("lines").alias("_kn"))
    numbered = add_bucket_offsets(items, "order_item_id", start, counts)
    return numbered.select("order_item_id", "order_id", "transaction_id", "source_customer_id", F.col("transaction_date").alias("order_date"),
                           "source_product_id", "product_id", "quantity", "unit_price", "subtotal")


@dataclass(frozen=True)
class Model:
    """The cleaned feeds and the four loaded tables of one batch."""

    customers_clean: DataFrame
    products_clean: DataFrame
    sales_clean: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame


def validate_sources(customers_clean: DataFrame, products_clean: DataFrame) -> None:
    """Fail if a source customer or product ID names more than one cleaned row."""
    require_unique(customers_clean, "source_customer_id", "customers")
    require_unique(products_clean, "source_product_id", "products")


def build_model(feeds: Feeds, validate: bool = True) -> Model:
    """Clean, validate and key the feeds. The cleaned feeds and the orders are stored once, for all that read them."""
    customers_clean = store(clean_customers(feeds.customers))
    products_clean = store(clean_products(feeds.products))
    if validate:
        validate_sources(customers_clean, products_clean)
    sales_clean = store(clean_sales(feeds.sales))
    customers = keyed_customers(customers_clean)
    products = keyed_products(products_clean)
    orders = store(build_orders(sales_clean, customers))
    items = build_order_items(sales_clean, orders, products)
    return Model(customers_clean, products_clean, sales_clean, customers, products, orders, items)


QUALITY_METRICS = [
    "Customers records read",
    "Products records read",
    "Sales records read",
    "Customer duplicates removed",
    "Product duplicates removed",
    "Sales duplicates removed",
    "Customers loaded",
    "Products loaded",
    "Orders loaded",
    "Order items loaded",
]


def unique_feeds(feeds: Feeds, folder: str) -> tuple[Feeds, dict[str, int]]:
    """The feeds without missing tokens and repeated rows, stored below ``folder``, and the first six quality counts.

    Each feed is read and shuffled once. Its repeats are counted while they are removed, in a column of their own, and
    only that column is read to add them up. Sales are stored typed (see ``typed_sales``), so that they are parsed once.
    """
    for name, raw in vars(feeds).items():
        unique = nulled_feed(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        if name == "sales":
            unique = typed_sales(unique, ["_copies"])
        unique.write.option("compression", STORED_COMPRESSION).parquet(f"{folder}/{name}")
    return stored_feeds(feeds, folder)


def stored_feeds(feeds: Feeds, folder: str) -> tuple[Feeds, dict[str, int]]:
    """What ``unique_feeds`` stored below ``folder``, and its counts."""
    stored, counts = [], []
    for name, raw in vars(feeds).items():
        reader, path = raw.sparkSession.read, f"{folder}/{name}"
        read, kept = reader.schema("_copies long").parquet(path).agg(F.coalesce(F.sum("_copies"), F.lit(0)), F.count(F.lit(1))).first()
        stored.append(raw.sparkSession.read.schema((typed_sales(raw) if name == "sales" else raw).schema).parquet(path))
        counts.append((read, read - kept))
    read, repeated = zip(*counts)
    return Feeds(*stored), dict(zip(QUALITY_METRICS, (*read, *repeated)))


def quality_report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The load counts by name as a table, in the order of ``QUALITY_METRICS``; those that are not known are left out."""
    rows = [(i, name, counts[name]) for i, name in enumerate(QUALITY_METRICS, 1) if name in counts]
    return spark.createDataFrame(rows, "position int, metric string, value long")
