"""Laws of jobs whose result is not fixed row by row: bounds, determinism, failures, quality."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kirana import jobs
from kirana.functions.dates import DATE_FORMATS, parse_mixed_date
from kirana.operators.keys import DuplicateSourceKeyError
from kirana.plans import catalog, etl, load, trends
from kirana.sources.feeds import load_feeds


def test_load_fails_before_writing_when_source_ids_conflict(spark, data_root):
    # The odd tables repeat source IDs on differing rows.
    with pytest.raises(DuplicateSourceKeyError):
        jobs.build_orders(spark, os.path.join(data_root, "odd")).collect()


def test_approx_distinct_within_five_percent(spark, small_dir):
    got = {r["month"]: (r["customers"], r["sales"]) for r in jobs.approx_distinct_customers_by_month(spark, small_dir).collect()}
    sales = etl.clean_sales(load_feeds(spark, small_dir).sales)
    exact = (sales.groupBy(F.trunc("transaction_date", "month").alias("month"))
             .agg(F.count_distinct("source_customer_id").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        est, n = got[r["month"]]
        assert n == r["n"]
        assert abs(est - r["d"]) <= 0.05 * r["d"]


def test_order_value_quantiles_are_actual_values_near_their_rank(spark, small_dir):
    got = jobs.approx_order_value_quantiles(spark, small_dir).collect()
    orders = jobs._orders(spark, small_dir)
    by_month = {}
    for r in orders.select(F.trunc("order_date", "month").alias("m"), "total_amount").collect():
        by_month.setdefault(r["m"], []).append(r["total_amount"])
    for r in got:
        vals = sorted(by_month[r["month"]])
        n = len(vals)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, f"{v} is not an order total of {r['month']}"
            assert min(abs(i - q * n) for i in positions) <= 0.01 * n + 1


def test_stratified_sample_is_repeatable_and_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = jobs.stratified_sample_sales(spark, d)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.stratified_sample_sales(spark, d).collect()))
    feeds = load_feeds(spark, d)
    sales = etl.clean_sales(feeds.sales)
    cols = [c for c in a.columns if c != "stratum"]
    available = Counter(tuple(r) for r in sales.select(*cols).collect())
    for row, n in Counter(tuple(r[c] for c in cols) for r in rows).items():
        assert n <= available[row]
    strata = etl.clean_products(feeds.products).groupBy("source_product_id").agg(F.min("category").alias("s"))
    sizes = {r["s"]: r["n"] for r in sales.join(strata, "source_product_id", "left")
             .groupBy(F.coalesce("s", F.lit("Unmatched")).alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    picked = {}
    for r in rows:
        picked[r["stratum"]] = picked.get(r["stratum"], 0) + 1
    for s, n in sizes.items():
        assert abs(picked.get(s, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 1


def test_rating_model_beats_median_baseline(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pred = jobs.review_rating_from_text(spark, d).alias("p")
    actual = jobs.load_new_reviews(spark, d).where(F.col("comment").isNotNull() & F.col("rating").isNotNull())
    train = (jobs._catalog(spark, d).select(F.explode("reviews").alias("r"))
             .where(F.col("r.rating").isNotNull() & F.col("r.comment").isNotNull()))
    median = train.agg(F.percentile(F.col("r.rating"), 0.5)).first()[0]
    joined = actual.join(pred, ["product_id", "user_id", "review_time"])
    mae = joined.agg(F.avg(F.abs(F.col("predicted") - F.col("rating")))).first()[0]
    base = actual.agg(F.avg(F.abs(F.lit(median) - F.col("rating")))).first()[0]
    assert mae <= 0.85 * base


def test_dense_keys_do_not_depend_on_partitioning(spark, small_dir):
    feeds = load_feeds(spark, small_dir)
    cust = etl.clean_customers(feeds.customers)
    runs = []
    for n in (1, 3, 16):
        keyed = etl.keyed_customers(cust.repartition(n))
        runs.append(sorted((r["source_customer_id"], r["customer_id"]) for r in keyed.collect()))
    assert runs[0] == runs[1] == runs[2]
    ids = [k for _, k in runs[0]]
    assert sorted(ids) == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("table", ["customers", "orders"])
def test_load_stopped_from_outside_ends_like_one_run(spark, small_dir, tmp_path, monkeypatch, table):
    feeds, write = load_feeds(spark, small_dir), load._write_table

    def stopped(df, target, name, run_id):
        write(df.limit(2) if name == table else df, target, name, run_id)
        if name == table:
            raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(load, "_write_table", stopped)
        with pytest.raises(InterruptedError):
            load.run_etl(spark, feeds, f"{tmp_path}/stopped")
    jobs.resume_etl_after_stop(spark, small_dir, f"{tmp_path}/stopped")
    load.run_etl(spark, feeds, f"{tmp_path}/whole")
    for name in load.TABLES:
        a, b = (load.read_loaded(spark, f"{tmp_path}/{t}", name) for t in ("stopped", "whole"))
        assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()


def test_zero_list_price_gives_no_discount(spark):
    # Made-up prices.
    sales = spark.createDataFrame([("p", 5.0), ("q", 5.0)], "source_product_id string, unit_price double")
    products = spark.createDataFrame([("p", 0.0), ("q", 10.0)], "source_product_id string, price double")
    assert {r.source_product_id: r.avg_discount for r in trends.price_deviation_by_product(sales, products).collect()} == {"p": None, "q": 0.5}


def test_jobs_that_need_no_unique_products_run_on_odd_tables(spark, data_root):
    assert jobs.registration_cohort_retention(spark, os.path.join(data_root, "odd")).count() > 0
    with pytest.raises(DuplicateSourceKeyError):
        jobs.incremental_order_merge(spark, os.path.join(data_root, "odd"))


def test_audit_finds_no_violations(spark, small_dir):
    assert all(r["violations"] == 0 for r in jobs.audit_keys(spark, small_dir).collect())


def test_review_words_of_invented_comments(spark):
    # Made-up reviews.
    docs = spark.createDataFrame([([(5, "Good good, GOOD!"), (1, "Été-bad good")],), (None,)], "reviews array<struct<rating:int,comment:string>>")
    new = spark.createDataFrame([(None, "été 漢字"), (3, None)], "rating int, comment string")
    got = {tuple(r) for r in catalog.review_term_ratings(docs, new, 1).collect()}
    assert got == {("good", 2, 3.0), ("été", 2, 1.0), ("bad", 1, 1.0), ("漢字", 1, None)}


def test_stock_cover_of_invented_products(spark):
    # Made-up stock and sales.
    products = spark.createDataFrame([("a", "A", "x", 10), ("b", "B", "x", 5), ("c", "C", None, 7)], "source_product_id string, product_name string, category string, stock_quantity int")
    sales = spark.sql("SELECT * FROM VALUES ('a', DATE'2024-12-31', 3), ('a', DATE'2024-10-03', 1), ('a', DATE'2024-10-02', 50), ('b', DATE'2024-12-30', NULL) AS t(source_product_id, transaction_date, quantity)")
    got = {r.source_product_id: (r.units_sold, r.days_of_cover) for r in trends.stock_cover(products, sales).collect()}
    assert got == {"a": (4, 225.0), "b": (0, None), "c": (0, None)}


def test_quality_report_counts_what_was_read_dropped_and_loaded(spark, small_dir, tmp_path):
    """The ten counts from the feeds themselves, for the report alone and for a load."""
    feeds = load_feeds(spark, small_dir)
    raws = [feeds.customers, feeds.products, feeds.sales]
    read = [r.count() for r in raws]
    sales, customers = etl.clean_sales(feeds.sales), etl.clean_customers(feeds.customers)
    known = {r[0] for r in customers.select("source_customer_id").collect()}
    lines = [(r[0], r[1]) for r in sales.select("source_customer_id", "transaction_date").collect() if r[0] in known]
    want = [*read, *[n - len(set(map(tuple, etl.nulled_feed(r).collect()))) for n, r in zip(read, raws)],
            customers.count(), etl.clean_products(feeds.products).count(), len(set(lines)), len(lines)]
    assert min(want[3:6]) > 0
    for report in (jobs.quality_report(spark, small_dir), jobs.run_etl(spark, small_dir, str(tmp_path))):
        assert [tuple(r) for r in report.orderBy("position").collect()] == list(zip(range(1, 11), etl.QUALITY_METRICS, want))
    assert load.table_counts(spark, str(tmp_path)).collect() == [(t, n) for t, n in zip(load.TABLES, want[6:])]


def test_tables_of_a_model_are_not_computed_from_the_feeds_again(spark, small_dir):
    m = jobs.model(spark, small_dir)
    for table in (m.sales_clean, m.orders, m.items):
        assert not [f for f in table.inputFiles() if "_raw" in f]


def test_repurchase_scores_are_not_computed_from_the_feeds_again(spark, small_dir):
    assert not [f for f in jobs.repurchase_prediction(spark, small_dir).inputFiles() if "_raw" in f]


def test_dates_are_read_as_if_every_layout_were_tried(spark):
    # Invented texts, most of them no dates.
    parts = ["1", "01", "13", "31", "2024", "02024", "24", "+2024", "-2024", "", " 2"]
    texts = [(f"{a}{s}{b}{t}{c}",) for a in parts for b in parts for c in parts for s in "-/" for t in "-/"]
    every = F.coalesce(*[F.try_to_date("text", layout) for layout in DATE_FORMATS])
    read = spark.createDataFrame(texts, "text string").select(every.alias("want"), parse_mixed_date("text").alias("got"),
                                                              parse_mixed_date(F.lit("5.1.2024"), ["d.M.yyyy"]).alias("other"))
    assert read.where("want IS NOT NULL").count() > 50
    assert read.where("NOT (want <=> got) OR other IS NULL").isEmpty()
