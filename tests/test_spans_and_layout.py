"""As-of joins, spans from summaries, clustered files and differences against plain computations of the same."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kirana import jobs
from kirana.operators.asof import as_of_join
from kirana.operators.differences import apply_changes, changed_rows, unequal_parts
from kirana.plans import catalog
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_as_of_join_spreads_a_hot_key(spark, partitions):
    rng = random.Random(4)
    key = lambda: rng.choice(["hot"] * 6 + ["a", "b", "only asked", None])
    left = [(key(), rng.choice([None, *range(50)]), i) for i in range(400)]
    right = [(k, rng.choice([None, *range(0, 50, 3)]), rng.choice([None, 1, 2]), rng.randrange(9)) for k in [key() for _ in range(60)] if k != "only asked"]
    want = []
    for k, t, i in left:
        held = [(u, x is not None, x or 0, x, y) for j, u, x, y in right if j == k is not None and None not in (t, u) and u <= t]
        want.append((k, t, i, *(max(held)[3:] if held else (None, None))))
    a = spark.createDataFrame(left, "k string, t int, i int")
    b = spark.createDataFrame(right, "k string, since int, x int, y int")
    got = as_of_join(a, b, "k", "t", "since", ["x", "y"], partitions)
    assert got.columns == ["k", "t", "i", "x", "y"]
    assert_same_rows(got.collect(), want)
    assert as_of_join(a, b.limit(0), "k", "t", "since", ["x"], partitions).where("x IS NULL").count() == len(left)


def test_spans_estimate_exact_customers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    months = {}
    for month, customer in jobs.clean_sales(spark, folder).select(F.trunc("transaction_date", "month"), "source_customer_id").distinct().collect():
        months.setdefault(month, set()).add(customer)
    of = lambda first, last: set().union(*(c for m, c in months.items() if first <= m <= last))
    rows = jobs.customers_shared_between_periods(spark, folder).collect()
    quarters = {m.replace(month=(m.month - 1) // 3 * 3 + 1) for m in months}
    assert {(r.a_from, r.b_from) for r in rows} == set(combinations(sorted(quarters), 2))
    for r in rows:
        a, b = of(r.a_from, r.a_to), of(r.b_from, r.b_to)
        assert abs(r.customers_a - len(a)) <= 0.05 * len(a) and abs(r.customers_b - len(b)) <= 0.05 * len(b)
        assert abs(r.shared - len(a & b)) <= 0.05 * len(a | b)
    first, last = min(months), max(months)
    whole, = jobs.customers_shared_between_periods(spark, folder, [((first, last), (last.replace(year=2090), last.replace(year=2090)))]).collect()
    assert abs(whole.customers_a - len(of(first, last))) <= 0.05 * whole.customers_a and whole.customers_b == whole.shared == 0


def test_look_ups_by_either_column_read_few_files(spark, data_root, tmp_path):
    folder, target = f"{data_root}/sf0.01", str(tmp_path / "sales")
    rows = jobs.sales_lookup_layout(spark, folder, target).collect()
    sales = jobs.clean_sales(spark, folder)
    stored = spark.read.parquet(target)
    assert stored.select(sales.columns).exceptAll(sales).isEmpty() and sales.exceptAll(stored.select(sales.columns)).isEmpty()
    total = sales.count()
    assert total > 10_000
    files = stored.groupBy(F.input_file_name()).agg(F.count("*"), F.min("source_customer_id"), F.max("source_customer_id"),
                                                    F.min("transaction_date").cast("string"), F.max("transaction_date").cast("string")).collect()
    for name, low in (("source_customer_id", 2), ("transaction_date", 4)):
        own = [r for r in rows if r.column_name == name]
        assert sum(r.sales for r in own) == total
        for r in own:
            assert r.read_share == sum(f[1] for f in files if f[low] <= r.value <= f[low + 1]) / total >= r.sales / total
            assert r.read_share < 0.25 or r.sales > total / 10


def test_only_small_parts_with_a_difference_are_compared(spark):
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("x"), F.lit(None).cast("string").alias("y"))
    after = rows.where("k <> '17'").withColumn("y", F.when(F.col("k") == "5", "new")).unionByName(spark.createDataFrame([("new", 1, None)], rows.schema))
    assert max(df.count() for df in unequal_parts(rows, after, "k")) < 10
    changes = changed_rows(rows, after, "k")
    assert sorted(map(tuple, changes.collect())) == [("17", "removed", [], None, None), ("5", "changed", ["y"], 5, "new"), ("new", "added", [], 1, None)]
    assert apply_changes(rows, changes, "k").exceptAll(after).isEmpty()
    assert changed_rows(rows, rows, "k").isEmpty()


def test_changes_bring_the_copy_up_to_date(spark, small_dir, tmp_path):
    jobs.customer_changes_between_dates(spark, small_dir, target=str(tmp_path))
    end, updated = [spark.read.parquet(f"{tmp_path}/{name}") for name in ("end", "updated")]
    assert end.exceptAll(updated).isEmpty() and updated.exceptAll(end).isEmpty()


def test_specifications_compare_numbers_and_texts(spark):
    specs = {"a": "6.8 inches", "b": "RAM-12", "c": '["M", 8, "10.5", null, {"x": 99}]', "d": '["M", 8', "e": " VELORA\t", "f": None, "g": "none", "h": "[]"}
    docs = spark.createDataFrame([("P", "n", None, specs), ("Q", "n", None, None)], "product_id string, name string, price decimal(12,2), specifications map<string,string>")
    met = ["a = 6.8", "a < 7", "b >= 12", "c = 8", "c > 10", "c = m", "d = 8", "e = velora", "g > a"]
    unmet = ["a > 6.8", "c > 11", "c = 99", "f = 1", "g = 1", "h = 1", "z = 1", "d = m", "h < z"]
    assert [r.condition for r in catalog.find_by_specification(docs, met + unmet).collect()] == met


def test_mean_prices_are_not_rounded(spark):
    docs = spark.createDataFrame([("a", p) for p in (1, 1, 2)], "category string, price int").withColumn("price", F.col("price").cast("decimal(12,2)"))
    assert catalog.category_price_summary(docs).first().avg_price == 4 / 3
