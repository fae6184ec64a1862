"""Top matches against the full product of small invented tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.llm import vector_search
from kirana.llm.vector_search import top_matches


@pytest.mark.parametrize("block", [8192, 7])
def test_matches_the_full_product(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "STEP_ROWS", 30)
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.1, (700, 12)).astype(np.float32)
    x[50:80] = x[50]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(700, None, 1), (720, [None, 1.0], 1), (740, [float("nan")] * 12, 1), (760, [float("inf")] * 12, 1), (780, [], 1), (800, [0.5], 1), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(3)
    valid = [(i, np.floor(64 * np.pad(np.array(v, np.float32).astype(float), (0, 12 - len(v)))).astype(int)) for i, v, _ in rows if i is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]
    want = []
    for q, a in valid:
        if q % 20 == 0:
            best = sorted((-int(a @ b), i) for i, b in valid if i != q)[:20]
            want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    got = top_matches(table, table.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    twice = table.where("vec_id in (20, 40)")
    assert top_matches(table, twice.unionByName(twice.withColumn("vec_id", F.lit(20)))).groupBy("query_id").count().orderBy("query_id").collect() == [(20, 60), (40, 20)]
    assert top_matches(table.limit(0), table.limit(0)).count() == 0
    assert top_matches(table.where("vec_id < 5"), table.where("vec_id < 1")).count() == 4


def test_large_components_and_short_queries(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(0, 1e7, (60, 12))).astype(np.float32).astype(float)
    x[3] *= 1e20  # so large that its scores have no 64-bit number
    rows = [(i, v.tolist()[: 5 if i % 20 == 0 else 12]) for i, v in enumerate(x)]
    whole = {i: [64 * int(c) for c in v] for i, v in rows}
    most = 2**63 - 1
    want = []
    for q in (0, 20, 40):
        best = sorted((-max(-most, min(most, sum(a * b for a, b in zip(whole[q], w)))), i) for i, w in whole.items() if i != q)[:20]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_matches(table, table.where("vec_id % 20 = 0")).collect())) == want
