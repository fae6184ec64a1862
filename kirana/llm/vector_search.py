"""Exact top matches of many query vectors by inner product, with MaxScore.

A component of a query is a term, and its column of the other vectors is the term's posting list. For each query the
terms are split by the largest score they can add: the essential ones are read for every vector; the others together
cannot lift a vector over the k-th best score so far, so they are only looked up where the essential part is high
enough, and only while the vector stays competitive.

Queries are dealt into blocks and vectors into shards. Every block meets every shard in a task of its own, so neither the
driver nor any task holds all of either.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries in a block and vectors in a shard, some 4 MB each at 64 components.
BLOCK_ROWS, SHARD_ROWS = 8192, 8192
#: Vectors searched at once; what they score is a bound for the next ones.
STEP_ROWS = 2048
#: Terms looked up between two checks of what is still competitive.
PROBE = 8
#: Sums up to these are exact in doubles and in 64-bit integers.
LARGEST_DOUBLE_SUM, LARGEST_SUM = 1 << 52, 1 << 62
MOST = (1 << 63) - 1


def quantised(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale x component) of each valid vector, and its row. Shorter vectors end in zeros.

    A vector is not valid if it is null or has a null or non-finite component.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), np.diff(vectors.offsets.to_numpy()), 0)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    first = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    valid = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    valid[row[~np.isfinite(values)]] = False
    out[row, np.arange(len(row)) - first[row]] = values
    return np.floor(scale * out[valid]), np.flatnonzero(valid)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with each of ``b``, whole numbers of any size; beyond 64 bits the nearest that fits."""
    a, b = (x.astype(np.float64) for x in (a, b))
    bound = np.abs(a) @ np.abs(b).T
    with np.errstate(invalid="ignore"):
        products = a.astype(np.int64) @ b.astype(np.int64).T
    for i, j in np.argwhere(bound >= LARGEST_SUM):
        exact = sum(int(x) * int(y) for x, y in zip(a[i], b[j]))
        products[i, j] = max(-MOST, min(MOST, exact))
    return products


class Shard:
    """Posting lists of a batch of vectors with the bounds of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.lists = ids, np.ascontiguousarray(vectors.T)
        self.high, self.low = vectors.max(axis=0), vectors.min(axis=0)

    def search(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all vectors that score ``least`` or more."""
        query = np.pad(query, (0, max(0, len(self.lists) - len(query))))[: len(self.lists)]
        if np.abs(query) @ np.maximum(np.abs(self.high), np.abs(self.low)) >= LARGEST_DOUBLE_SUM:
            scores = exact_products(query[None], self.lists.T)[0]
            rows = np.flatnonzero(scores >= least)
            return rows, scores[rows]
        bound = np.where(query > 0, query * self.high, query * self.low)
        order = np.argsort(-bound)
        after = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # the most that terms from here on can add
        essential = int(np.argmax(np.maximum.accumulate(after[::-1])[::-1] < max(least, 1e-9))) if least > 0 else len(order)
        terms = order[:essential]
        scores = query[terms] @ self.lists[terms]
        rows = np.flatnonzero(scores + after[essential] >= least)
        scores = scores[rows]
        for k in range(essential, len(order), PROBE):
            terms = order[k : k + PROBE]
            scores = scores + query[terms] @ self.lists[terms[:, None], rows]
            good = scores + after[min(k + PROBE, len(order))] >= least
            rows, scores = rows[good], scores[good]
        return rows, scores.astype(np.int64)


def meet_in_cells(queries: DataFrame, vectors: DataFrame, block_rows: int, shard_rows: int, search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str) -> DataFrame:
    """``search(queries, vectors)`` for each block of queries and shard of vectors, dealt by a hash of their ``id``."""
    blocks, shards = -(-queries.count() // block_rows) or 1, -(-vectors.count() // shard_rows) or 1
    deal = lambda x, own, n, other, m: x.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    cell = ["block", "shard"]
    return deal(queries, "block", blocks, "shard", shards).groupBy(*cell).cogroup(deal(vectors, "shard", shards, "block", blocks).groupBy(*cell)) \
        .applyInArrow(search, schema)


def _valid(table: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    vectors, rows = quantised(table["vector"].chunk(0) if len(table) else pa.array([], pa.list_(pa.float64())), scale)
    return table["id"].to_numpy()[rows].astype(np.int64), vectors if vectors.size else np.zeros((len(rows), 1))


def _search(k: int, scale: float):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        (own, wanted), (ids, held) = _valid(queries, scale), _valid(vectors, scale)
        order = np.lexsort((*wanted.T[::-1], own))  # rows that repeat an id have the same order in every cell
        own, wanted = own[order], wanted[order]
        number = np.arange(len(own)) - np.searchsorted(own, own)
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
        for at in range(0, len(ids), STEP_ROWS):
            shard = Shard(ids[at : at + STEP_ROWS], held[at : at + STEP_ROWS])
            for i, query in enumerate(wanted):
                scores, of = best[i]
                found, new = shard.search(query, scores[-1] if len(scores) == k else -np.inf)
                other = shard.ids[found] != own[i]
                if other.any():
                    scores, of = np.concatenate([scores, new[other]]), np.concatenate([of, shard.ids[found[other]]])
                    top = np.lexsort((of, -scores))[:k]
                    best[i] = scores[top], of[top]
        counts = [len(s) for s, _ in best]
        joined = [np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in ([of for _, of in best], [s for s, _ in best])]
        return pa.table(dict(zip(["number", "query_id", "vec_id", "score"], [np.repeat(number, counts), np.repeat(own, counts), *joined])))

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64, id_column: str = "vec_id",
                vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of ``vectors`` for each row of ``queries``, ties to smaller ids.

    Components become floor(``scale`` x component), so scores are exact integers; one beyond
    64 bits becomes the nearest that fits. Rows with a null id or vector, or a
    null or non-finite component, take no part; nor does a vector for the query of the same id. A query that is there
    twice is answered twice. Other columns are not read.
    """
    pick = lambda x: x.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).dropna()
    found = meet_in_cells(pick(queries), pick(vectors), BLOCK_ROWS, SHARD_ROWS, _search(k, scale), "number long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
