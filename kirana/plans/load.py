"""Loading the four tables into a target folder, restartably.

Layout of a target::

    <target>/customers/run_id=<run>/part-*.parquet     (also products, orders, order_items)
    <target>/_load_log/                                 JSON lines: run start, table commits, run end
    <target>/_reports/run_id=<run>/                     the quality report of each run

A run first checks source IDs (before any write), records its key offsets, then
writes customers, products, orders and order items in that order. Each table
write goes to the run's own partition folder with overwrite, and only after it
completes is a commit record appended to the log. Readers take committed runs
only, so a write that stopped part-way is never visible, and a restarted run
skips the tables already committed and rewrites the rest with the same key
offsets, ending exactly as one uninterrupted run. A new run appends every table
again with keys above all committed keys.

Surrogate keys are dense numbers assigned from hash buckets (see
``operators.ranking.assign_dense_keys``), so re-running a table write gives the
same keys. Orders and items are built from the customers and products read back
from the target, never from a recomputation that could differ.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.keys import foreign_key_violations, primary_key_violations
from kirana.operators.ranking import STORED_COMPRESSION
from kirana.plans import etl
from kirana.schemas import TABLE_KEYS
from kirana.session import new_work_dir
from kirana.sources.feeds import Feeds
from kirana.sources.tables import path_exists, stored_bytes

TABLES = ["customers", "products", "orders", "order_items"]
# Name in the quality report of the rows loaded into each table.
LOADED = dict(zip(TABLES, etl.QUALITY_METRICS[6:]))

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("event", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("customers_base", T.LongType()), T.StructField("products_base", T.LongType()),
    T.StructField("orders_base", T.LongType()), T.StructField("order_items_base", T.LongType()),
    T.StructField("at", T.TimestampType()),
    # Where the run stored its feeds, and how many rows it had read for them.
    T.StructField("feeds", T.StringType()), T.StructField("feed_rows", T.LongType()),
    # Where the run stored the customer-days of its orders, and the size of these files.
    T.StructField("days", T.StringType()), T.StructField("days_bytes", T.LongType()),
])


def _log_path(target: str) -> str:
    return f"{target.rstrip('/')}/_load_log"


def read_log(spark: SparkSession, target: str) -> list:
    """All log records of a target (a few rows per run)."""
    path = _log_path(target)
    if not path_exists(spark, path):
        return []
    return spark.read.schema(LOG_SCHEMA).json(path).collect()


def _append_log(spark: SparkSession, target: str, **fields) -> None:
    row = {f.name: fields.get(f.name) for f in LOG_SCHEMA.fields}
    row["at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(target))


def committed_runs(log: list, table: str) -> list[str]:
    """Runs whose write of ``table`` completed."""
    return sorted({r["run_id"] for r in log if r["event"] == "commit" and r["table_name"] == table})


def read_loaded(spark: SparkSession, target: str, table: str, run_id: str | None = None) -> DataFrame | None:
    """Committed rows of one loaded table (optionally of one run), or None if there are none."""
    log = read_log(spark, target)
    runs = committed_runs(log, table)
    if run_id is not None:
        runs = [r for r in runs if r == run_id]
    if not runs:
        return None
    df = spark.read.option("basePath", f"{target}/{table}").parquet(
        *[f"{target}/{table}/run_id={r}" for r in runs])
    return df.drop("run_id")


def max_committed_key(spark: SparkSession, target: str, table: str) -> int:
    """The largest committed surrogate key of a table, 0 when empty."""
    df = read_loaded(spark, target, table)
    if df is None:
        return 0
    return df.agg(F.max(TABLE_KEYS[table]).alias("m")).first()["m"] or 0


def _write_table(df: DataFrame, target: str, table: str, run_id: str) -> None:
    df.write.mode("overwrite").parquet(f"{target}/{table}/run_id={run_id}")


def _rows_read(counts: dict[str, int]) -> int:
    return sum(counts[name] for name in etl.QUALITY_METRICS[:3])


def _feeds_of_run(spark: SparkSession, feeds: Feeds, start: Row) -> tuple[Feeds, dict[str, int]] | None:
    """The feeds that a run stored before it stopped, with their counts, or None if they are no longer whole."""
    if not start["feeds"] or not all(path_exists(spark, f"{start['feeds']}/{name}") for name in vars(feeds)):
        return None
    stored = etl.stored_feeds(feeds, start["feeds"])
    return stored if _rows_read(stored[1]) == start["feed_rows"] else None


def _days_of_run(spark: SparkSession, log: list, run_id: str) -> DataFrame | None:
    """The customer-days that a run stored before it stopped, or None if there are none or they are no longer whole."""
    for r in log:
        if r["run_id"] == run_id and r["event"] == "days" and path_exists(spark, r["days"]) and stored_bytes(spark, r["days"]) == r["days_bytes"]:
            return spark.read.parquet(r["days"])
    return None


def run_etl(spark: SparkSession, feeds: Feeds, target: str, run_id: str | None = None) -> DataFrame:
    """Load the feeds into ``target`` and return the quality report of the run.

    With ``run_id`` of an unfinished run, the run is resumed: committed tables
    are skipped, the rest are rewritten with the run's recorded key offsets, from
    the feeds and customer-days that the run has stored, as long as these are whole.
    The quality report is written also when the run fails.
    """
    log = read_log(spark, target)
    started = [r for r in log if r["run_id"] == run_id and r["event"] == "start"] if run_id else []
    committed: dict[str, int] = {}
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    stored = _feeds_of_run(spark, feeds, started[0]) if started else None
    folder = new_work_dir(spark, "unique-feeds")
    feeds, counts = stored or etl.unique_feeds(feeds, folder)
    try:
        customers_clean = etl.customers_of(feeds.customers)
        if not stored:  # a run records its feeds only after this check
            etl.validate_sources(customers_clean, feeds.products.withColumnRenamed("product_id", "source_product_id"))
        if started:
            bases = {t: started[0][f"{t}_base"] for t in TABLES}
            committed = {r["table_name"]: r["rows"] for r in log
                         if r["run_id"] == run_id and r["event"] == "commit"}
        else:
            bases = {t: max_committed_key(spark, target, t) for t in TABLES}
            _append_log(spark, target, run_id=run_id, event="start", feeds=folder, feed_rows=_rows_read(counts),
                        **{f"{t}_base": bases[t] for t in TABLES})
        sales_clean = etl.loadable_sales(feeds.sales)
        days = _days_of_run(spark, log, run_id) if stored else None
        for table in TABLES:
            if table in committed:
                continue
            if table == "customers":
                df = etl.keyed_customers(customers_clean, bases["customers"] + 1)
            elif table == "products":
                df = etl.keyed_products(etl.products_of(feeds.products), bases["products"] + 1)
            else:
                customers = read_loaded(spark, target, "customers", run_id)
                if days is None:  # stored for both tables: items are numbered by the line counts of the days
                    path = f"{folder}/order_days"
                    etl.customer_days(sales_clean, customers, ["customer_id"]).write.option("compression", STORED_COMPRESSION).parquet(path)
                    _append_log(spark, target, run_id=run_id, event="days", days=path, days_bytes=stored_bytes(spark, path))
                    days = spark.read.parquet(path)
                if table == "orders":
                    df = etl.build_orders(sales_clean, customers, start=bases["orders"] + 1, days=days)
                else:
                    orders = read_loaded(spark, target, "orders", run_id)
                    products = read_loaded(spark, target, "products", run_id)
                    df = etl.build_order_items(sales_clean, orders, products, start=bases["order_items"] + 1, days=days)
            _write_table(df, target, table, run_id)
            rows = spark.read.parquet(f"{target}/{table}/run_id={run_id}").count()  # reads file footers only
            _append_log(spark, target, run_id=run_id, event="commit", table_name=table, rows=rows)
            committed[table] = rows
        _append_log(spark, target, run_id=run_id, event="finish")
    finally:
        report = etl.quality_report(spark, counts | {LOADED[t]: n for t, n in committed.items()})
        report.withColumn("complete", F.lit(len(committed) == len(TABLES))).write.mode("overwrite").parquet(
            f"{target}/_reports/run_id={run_id}")
    return spark.read.parquet(f"{target}/_reports/run_id={run_id}").select("position", "metric", "value")


def unfinished_runs(log: list) -> list[str]:
    """Runs that started and did not finish, oldest first."""
    started = {r["run_id"] for r in log if r["event"] == "start"}
    finished = {r["run_id"] for r in log if r["event"] == "finish"}
    return sorted(started - finished)


def resume_etl(spark: SparkSession, feeds: Feeds, target: str) -> DataFrame:
    """Finish the oldest unfinished run of ``target``, or start a new run if none is unfinished."""
    pending = unfinished_runs(read_log(spark, target))
    return run_etl(spark, feeds, target, run_id=pending[0] if pending else None)


def table_counts(spark: SparkSession, target: str) -> DataFrame:
    """Committed row count per loaded table."""
    parts = []
    for t in TABLES:
        df = read_loaded(spark, target, t)
        n = 0 if df is None else df.count()
        parts.append((t, n))
    return spark.createDataFrame(parts, "table_name string, row_count long")


def audit_keys(spark: SparkSession, target: str) -> DataFrame:
    """Primary and foreign key violations of the four loaded tables."""
    t = {name: read_loaded(spark, target, name) for name in TABLES}
    checks = []
    for name in TABLES:
        checks.append(primary_key_violations(t[name], TABLE_KEYS[name])
                      .select(F.lit(f"{name}.{TABLE_KEYS[name]}").alias("check_name"),
                              F.lit("primary").alias("kind"), "violations"))
    fks = [("orders", "customer_id", "customers", "customer_id", False),
           ("order_items", "order_id", "orders", "order_id", False),
           ("order_items", "product_id", "products", "product_id", True)]
    for child, fk, parent, pk, null_ok in fks:
        checks.append(foreign_key_violations(t[child], fk, t[parent], pk, null_ok)
                      .select(F.lit(f"{child}.{fk}").alias("check_name"), F.lit("foreign").alias("kind"),
                              "violations"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def loaded_lines(spark: SparkSession, target: str) -> DataFrame:
    """The loaded order items with their customer, order and product, joined on the loaded keys."""
    t = {name: read_loaded(spark, target, name) for name in TABLES}
    orders = t["orders"].join(t["customers"].select("customer_id", "email"), "customer_id")
    return (t["order_items"].select("order_id", "product_id", "quantity", "unit_price", "subtotal")
            .join(orders.select("order_id", "email", "order_date", "total_amount"), "order_id")
            .join(t["products"].select("product_id", "product_name", "category"), "product_id", "left")
            .select("email", "order_date", "total_amount", "product_name", "category", "quantity", "unit_price", "subtotal"))
