"""Loads compute their inputs once, however many steps read them."""

from __future__ import annotations

from pathlib import Path

import pytest

from kirana import jobs
from kirana.plans import etl, exports, load
from kirana.sources.feeds import Feeds, load_feeds


def _counted(df):
    """The rows of ``df``, and a counter of how often one of them is computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_orders_compute_the_sales_once(spark):
    sales = spark.sql("SELECT concat('C', id % 7) AS source_customer_id, date_add(DATE'2024-01-01', int(id % 5)) AS transaction_date,"
                      " CAST(1.5 AS decimal(18,2)) AS subtotal FROM range(100)")
    customers = spark.sql("SELECT concat('C', id) AS source_customer_id, id + 1 AS customer_id FROM range(6)")
    counted, seen = _counted(sales)
    orders = etl.build_orders(counted, customers).collect()
    assert sorted(o.order_id for o in orders) == list(range(1, 31))
    assert all(o.source_customer_id == f"C{o.customer_id - 1}" for o in orders)
    assert seen.value == 100


def test_incremental_merge_computes_the_sales_once_for_each_load(spark, small_dir, tmp_path):
    feeds = load_feeds(spark, small_dir)
    counted, seen = _counted(feeds.sales)
    exports.incremental_order_merge(spark, Feeds(feeds.customers, feeds.products, counted), str(tmp_path / "merged"))
    assert seen.value == 2 * feeds.sales.count()


def test_incremental_merge_computes_the_days_of_each_load_once(spark, small_dir, tmp_path, monkeypatch):
    feeds, target, days, computed = load_feeds(spark, small_dir), str(tmp_path / "merged"), etl.customer_days, []

    def watched(*args):
        found, seen = _counted(days(*args))
        computed.append((days(*args), seen))
        return found

    monkeypatch.setattr(etl, "customer_days", watched)
    merged = exports.incremental_order_merge(spark, feeds, target)
    assert len(computed) == 2 and all(seen.value == found.count() > 0 for found, seen in computed)
    # Both tables are numbered without gaps over the two loads, and every item is in the order of its customer and day.
    items = spark.read.parquet(f"{target}/order_items")
    assert sorted(o.order_id for o in merged.select("order_id").collect()) == list(range(1, merged.count() + 1))
    assert sorted(i.order_item_id for i in items.select("order_item_id").collect()) == list(range(1, items.count() + 1))
    assert items.join(merged, ["order_id", "source_customer_id", "order_date"]).count() == items.count()
    assert items.count() == sum(found.agg({"lines": "sum"}).first()[0] for found, _ in computed)


def test_items_get_the_same_numbers_from_the_lines_of_their_days(spark):
    # Made-up sales, some of them twice or without a quantity; C4 is no customer, P2 no product, and two products have no ID.
    sales = spark.sql("SELECT concat('T', id) AS transaction_id, concat('C', id % 5) AS source_customer_id, concat('P', id % 3) AS source_product_id,"
                      " IF(id % 4 = 0, NULL, int(id)) AS quantity, CAST(2 AS decimal(12,2)) AS unit_price,"
                      " date_add(DATE'2024-01-01', int(id % 7)) AS transaction_date, CAST(id AS decimal(18,2)) AS subtotal FROM range(90)")
    sales = sales.unionByName(sales.where("quantity < 20"))
    customers = spark.sql("SELECT * FROM VALUES ('C0', 1L), ('C1', 2L), ('C2', 3L), ('C3', 4L), (NULL, 5L) AS t(source_customer_id, customer_id)")
    products = spark.sql("SELECT * FROM VALUES ('P0', 1L), ('P1', 2L), (NULL, 3L), (NULL, 4L) AS t(source_product_id, product_id)")
    orders = etl.build_orders(sales, customers)
    numbered = etl.build_order_items(sales, orders, products, 5, etl.customer_days(sales, customers))
    assert sorted(numbered.collect(), key=str) == sorted(etl.build_order_items(sales, orders, products, 5).collect(), key=str)


def test_items_of_invented_sales_are_joined_and_numbered_once(spark):
    # Made-up sales; C6 is no customer, P4 no product.
    sales = spark.sql("SELECT concat('T', id) AS transaction_id, concat('C', id % 7) AS source_customer_id, concat('P', id % 5) AS source_product_id,"
                      " int(id) AS quantity, CAST(2 AS decimal(12,2)) AS unit_price, date_add(DATE'2024-01-01', int(id % 3)) AS transaction_date,"
                      " 'Completed' AS status, CAST(2 * id AS decimal(18,2)) AS subtotal, current_timestamp() AS received_at FROM range(210)")
    customers = spark.sql("SELECT concat('C', id) AS source_customer_id, id + 1 AS customer_id FROM range(6)")
    products = spark.sql("SELECT concat('P', id) AS source_product_id, id + 1 AS product_id FROM range(4)")
    orders = etl.build_orders(sales.unionByName(sales.limit(1)), customers, start=50)
    items = etl.build_order_items(sales, orders, products, start=11)
    assert items.inputFiles() and all("kirana-stored" in f for f in items.inputFiles())
    keys = {(o.source_customer_id, o.order_date): o.order_id for o in orders.collect()}
    got = items.collect()
    assert sorted(i.order_item_id for i in got) == list(range(11, 191))
    assert sorted(int(i.transaction_id[1:]) for i in got) == [n for n in range(210) if n % 7 != 6]
    for i in got:
        n = int(i.transaction_id[1:])
        assert i.order_id == keys[f"C{n % 7}", i.order_date]
        assert (i.source_product_id, i.product_id) == ((f"P{n % 5}", n % 5 + 1) if n % 5 < 4 else (None, None))
        assert (i.quantity, i.subtotal) == (n, 2 * n)


def test_load_writes_the_items_without_storing_them_first(spark, small_dir, tmp_path, monkeypatch):
    read, write = {}, load._write_table

    def watched(df, target, table, run_id):
        read[table] = df.inputFiles()
        write(df, target, table, run_id)

    monkeypatch.setattr(load, "_write_table", watched)
    target = str(tmp_path / "target")
    load.run_etl(spark, load_feeds(spark, small_dir), target)
    assert any("unique-feeds" in f and "/sales/" in f for f in read["order_items"])
    items = load.read_loaded(spark, target, "order_items")
    assert sorted(i.order_item_id for i in items.select("order_item_id").collect()) == list(range(1, items.count() + 1))


def test_resumed_load_reads_the_feeds_that_the_stopped_one_stored(spark, small_dir, tmp_path, monkeypatch):
    feeds, target = load_feeds(spark, small_dir), str(tmp_path / "target")
    rows = feeds.sales.count()
    counted, seen = _counted(feeds.sales)
    feeds = Feeds(feeds.customers, feeds.products, counted)

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(load, "_write_table", stopped)
        load.run_etl(spark, feeds, target)
    report = load.resume_etl(spark, feeds, target)
    assert seen.value == rows == report.where("position = 3").first()["value"]


@pytest.mark.parametrize("whole", [True, False])
def test_resumed_load_goes_on_from_the_days_of_the_stopped_one(spark, small_dir, tmp_path, monkeypatch, whole):
    feeds, target, days, write, computed = load_feeds(spark, small_dir), str(tmp_path / "target"), etl.customer_days, load._write_table, []

    def stopped(df, target, table, run_id):
        if table == "orders":
            raise InterruptedError
        write(df, target, table, run_id)

    monkeypatch.setattr(etl, "customer_days", lambda *args: computed.append(args) or days(*args))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(load, "_write_table", stopped)
        load.run_etl(spark, feeds, target)
    if not whole:
        stored = next(r["days"] for r in load.read_log(spark, target) if r["event"] == "days")
        next(Path(stored.removeprefix("file:")).glob("part-*")).unlink()
    report = {r.metric: r.value for r in load.resume_etl(spark, feeds, target).collect()}
    assert len(computed) == (1 if whole else 2)
    once = {r.metric: r.value for r in load.run_etl(spark, feeds, str(tmp_path / "once")).collect()}
    assert report == once and once["Order items loaded"] > 0


def test_order_documents_are_written_compressed(spark, small_dir, tmp_path):
    assert jobs.export_order_documents(spark, small_dir, str(tmp_path / "documents")).count() > 0
    assert all(f.name.endswith(".json.gz") for f in (tmp_path / "documents").glob("part-*"))
