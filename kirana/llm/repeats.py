"""Find windows of a text that occurred earlier, over a whole corpus, with bounded tasks.

Each map task first settles what it can see itself: among the equal windows of one batch all but the earliest are
repeats. Only the earliest go to the shuffle, so a passage held by a third of all documents sends one row per batch,
not one per document. Windows travel in runs: one row holds the hashes of consecutive windows under a common key, and
two windows are equal when key and hash are, 128 bits together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of windows: shared key, document, first position, number of windows, and their hashes (none if settled).
RUNS = "key long, doc_id long, text_hash long, start long, windows long, hashes binary"
SPANS = "doc_id long, text_hash long, start long, windows long"
#: Windows compared at once in one task.
MERGE_WINDOWS = 2_000_000


def identified(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", row: bool = False) -> DataFrame:
    """``doc_id``, ``text`` and ``text_hash``, which tells rows apart that share an id; with ``row`` also a struct of all
    columns but the text."""
    others = [F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_column]).alias("row")] if row else []
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                            F.xxhash64(F.col(text_column).cast("string")).alias("text_hash"), *others)


def _first_of_group(columns: list[np.ndarray]) -> np.ndarray:
    """Where rows sorted by these columns start a new group."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def later(key: np.ndarray, hashes: np.ndarray, doc: np.ndarray, text: np.ndarray, start: np.ndarray,
          within: bool) -> np.ndarray:
    """True for each window that also occurs earlier: in a document of smaller id or, with ``within``, in the order
    of id and position. The same place of a row that is there twice is one occurrence."""
    # Only windows that occur more than once need an order.
    both = key * np.uint64(0x9E3779B97F4A7C15) ^ hashes
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    shared = np.zeros(len(order) + 1, bool)
    shared[1:-1] = same
    some = order[shared[1:] | shared[:-1]]
    out = np.zeros(len(key), bool)
    if len(some):
        some = some[np.lexsort((start[some], text[some], doc[some], hashes[some], key[some]))]
        new = _first_of_group([key[some], hashes[some]])
        first = some[np.flatnonzero(new)[np.cumsum(new) - 1]]
        out[some] = doc[some] != doc[first]
        if within:
            out[some] |= (text[some] != text[first]) | (start[some] != start[first])
    return out


def runs(key: np.ndarray, hashes: np.ndarray, doc: np.ndarray, text: np.ndarray, start: np.ndarray,
         settled: np.ndarray) -> pa.RecordBatch:
    """Rows of ``RUNS`` for windows in order of document and position."""
    step = np.ones(len(start), np.int64)
    step[1:] = start[1:] - start[:-1]
    new = _first_of_group([np.where(settled, np.uint64(0), key), doc, text, settled])
    at = np.flatnonzero(new | (step != 1))
    ends = np.append(at[1:], len(start))
    sent = np.where(settled[at], 0, ends - at)
    offsets = np.concatenate([[0], np.cumsum(sent)]) * 8
    data = hashes[~settled].tobytes()
    # Settled runs only pass through the shuffle, spread evenly.
    keys = np.where(settled[at], doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), key[at])
    binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(doc[at]), pa.array(text[at]), pa.array(start[at]),
                                       pa.array(ends - at), binary.cast(pa.binary())],
                                      names=["key", "doc_id", "text_hash", "start", "windows", "hashes"])


def _merged(table: pa.Table, within: bool) -> pa.RecordBatch:
    column = lambda name: table[name].combine_chunks().to_numpy(zero_copy_only=False)
    counts, settled = column("windows"), np.asarray(pc.binary_length(table["hashes"])) == 0
    doc, text, start = column("doc_id"), column("text_hash"), column("start")
    sent = np.where(settled, 0, counts)
    row = np.repeat(np.arange(len(counts)), sent)
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sent) - sent, sent)
    key = column("key").view(np.uint64)[row]
    found = later(key, hashes, doc[row], text[row], place, within)
    row, place = row[found], place[found]
    new = _first_of_group([row]) if len(row) else np.zeros(0, bool)
    new[1:] |= place[1:] != place[:-1] + 1
    at = np.flatnonzero(new)
    lengths = np.diff(np.append(at, len(row)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([a[settled], b])) for a, b in
         ((doc, doc[row[at]]), (text, text[row[at]]), (start, place[at]), (counts, lengths))],
        names=["doc_id", "text_hash", "start", "windows"])


def repeated_spans(found: DataFrame, within: bool) -> DataFrame:
    """Runs of windows that occurred earlier, from all rows of ``RUNS``: ``doc_id, text_hash, start, windows``."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        windows = 0
        for batch in batches:
            held.append(batch)
            windows += int(pc.sum(batch["windows"]).as_py() or 0)
            if windows >= MERGE_WINDOWS:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table["key"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if cut:
                    yield _merged(table.slice(0, cut), within)
                    held = table.slice(cut).to_batches()
                    windows = int(pc.sum(table.slice(cut)["windows"]).as_py())
        if held:
            yield _merged(pa.Table.from_batches(held), within)

    return found.repartition("key").sortWithinPartitions("key").mapInArrow(merge, SPANS)


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """All columns of ``identified`` documents with ``spans``, an array of (start, windows), null where nothing repeats."""
    each = spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    a, b = documents.alias("a"), each.alias("b")
    return a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash")), "left") \
        .select("a.*", "b.spans")


def covered(spans: list[dict] | None, length: int, size: int) -> np.ndarray:
    """True for each of ``length`` positions that lies in a window of the spans."""
    out = np.zeros(length, bool)
    for s in spans or ():
        out[s["start"] : s["start"] + s["windows"] + size - 1] = True
    return out
