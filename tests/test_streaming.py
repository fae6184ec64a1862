"""Streaming jobs must end where the batch computation of the same result ends."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from kirana import jobs
from kirana.functions.text import normalize_status
from kirana.plans import catalog, etl
from kirana.sources.feeds import load_catalog_docs, load_feeds, load_new_reviews
from tests.oracle import assert_same_rows


def test_sales_ingest_matches_batch_orders(spark, small_dir):
    got = jobs.stream_sales_ingest(spark, small_dir).collect()
    feeds = load_feeds(spark, small_dir)
    days = etl.customer_days(etl.clean_sales(feeds.sales), etl.clean_customers(feeds.customers))
    want = days.select("source_customer_id", "order_date", "total_amount", F.lit("Pending"), "lines").collect()
    assert_same_rows(got, want)


def test_running_spend_matches_batch(spark, small_dir):
    got = jobs.stream_customer_running_spend(spark, small_dir).collect()
    sales = etl.clean_sales(load_feeds(spark, small_dir).sales)
    want = (sales.groupBy("source_customer_id")
            .agg(F.count(F.lit(1)), F.coalesce(F.sum("subtotal"), F.lit(0)).cast("decimal(38,2)"),
                 F.max("received_at"))).collect()
    assert_same_rows(got, want)


def test_daily_revenue_matches_batch(spark, small_dir):
    got = jobs.stream_daily_revenue_watermark(spark, small_dir).collect()
    sales = etl.clean_sales(load_feeds(spark, small_dir).sales)
    late = F.col("received_at") >= F.to_timestamp(F.date_add("transaction_date", 4))
    want = (sales.groupBy("transaction_date")
            .agg(F.sum(F.when(~late, 1).otherwise(0)),
                 F.coalesce(F.sum(F.when(~late, F.col("subtotal"))), F.lit(0)).cast("decimal(38,2)"),
                 F.sum(F.when(late, 1).otherwise(0)))).collect()
    assert_same_rows(got, want)


def test_transaction_dedupe_matches_brute_force(spark, small_dir):
    got = jobs.stream_transaction_dedupe(spark, small_dir).collect()
    raw = load_feeds(spark, small_dir).sales.toPandas()
    ties = ["status", "customer_id", "product_id", "quantity", "unit_price", "transaction_date"]
    raw = raw.sort_values(["transaction_id", "received_at", *ties], na_position="first", kind="mergesort")
    kept = []
    for _, g in raw.groupby("transaction_id", sort=False):
        last = None
        for row in g.itertuples(index=False):
            t = pd.Timestamp(row.received_at)
            if last is None or t > last + dt.timedelta(days=7):
                kept.append(tuple(row))
                last = t
    assert_same_rows(got, kept)


def test_status_upsert_matches_batch(spark, small_dir):
    got = jobs.transaction_status_upsert(spark, small_dir).collect()
    raw = etl.nulled_feed(load_feeds(spark, small_dir).sales)
    want = (raw.groupBy("transaction_id")
            .agg(F.max("received_at").alias("r"), F.min("received_at"), F.count_distinct("received_at"),
                 F.max_by(normalize_status("status"), "received_at").alias("s"))
            .select("transaction_id", "s", "r", "min(received_at)", "count(DISTINCT received_at)")).collect()
    assert_same_rows(got, want)


def test_review_stream_matches_batch_append(spark, small_dir):
    got = jobs.stream_review_appends(spark, small_dir).collect()
    nxt = catalog.append_reviews(load_catalog_docs(spark, small_dir), load_new_reviews(spark, small_dir))
    assert_same_rows(got, catalog.review_positions(nxt).collect())
