"""Remove passages that an earlier document holds already.

A window is ``size`` consecutive words. Two passes read the corpus. The first counts, in a count-min sketch per batch,
the anchor of each window: the ten-word run in it whose hash is smallest. Equal windows have equal anchors, so the
merged sketch never gives a window fewer occurrences than it has, and neighbouring windows mostly share an anchor,
which makes the sketch some twenty times smaller. The second pass groups exactly those windows that the sketch holds
to be repeated. No repeated window is lost; a full sketch costs time, not results.

Windows meet under their anchor. Around a line that very many texts share, windows differ but have one anchor; the sketch
tells which anchors are that frequent, and their windows are dealt by their own hash as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm import repeats
from kirana.llm.words import WINDOW_BASES, hashed_words, mixed, parts, stretch_hashes
from kirana.session import ensure_checkpoint_dir

WINDOW = 50
ANCHOR_WORDS = 10
#: Bytes of text whose windows are counted and compared at once in one task.
BATCH_BYTES = 8 << 20
BLOCK_CELLS = 1 << 16
CELLS = pa.list_(pa.struct([("cell", pa.int64()), ("count", pa.int64())]))
#: Two rows of 2^29 cells are a table of 128 MB, the largest that is sent to the executors.
MOST_BITS = 29
#: An anchor counted this often, up to twice for each batch, and four times as often as others may be frequent. Of such
#: cells of the sketch, the fullest are told apart, 8 MB of them at most.
FREQUENT, MOST_FREQUENT = 64, 1 << 20


def window_anchors(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window and the smallest hash of a run of ``ANCHOR_WORDS`` words (or ``size``) in it."""
    run = min(ANCHOR_WORDS, size)
    counts = np.maximum(np.diff(first) - size + 1, 0)
    at = np.arange(int(counts.sum())) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    begin = np.arange(len(words) - run + 1)
    least, width, span = stretch_hashes(words, begin, begin + run, WINDOW_BASES[0]), size - run + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return at, np.minimum(least[at], least[at + width - span])


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << bits) - 1)
    return anchors & mask, (anchors >> np.uint64(64 - bits)) + np.uint64(1 << bits)


def repeated_cells(documents: DataFrame, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit table of two sketch rows, 1 where the merged count is two or more; and the sorted numbers of frequent cells."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BATCH_BYTES):
            words, first = hashed_words(batch, "text")
            at, anchors = window_anchors(words, first, size)
            new = np.ones(len(at), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
            cells = np.sort(np.concatenate(_cells(anchors[new], bits)))
            third = np.zeros(len(cells), bool)
            third[2:] = cells[2:] == cells[:-2]
            cells = cells[~third]  # two are as good as more
            blocks = (cells >> np.uint64(16)).astype(np.int64)
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            inner = (cells & np.uint64(0xFFFF)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array(blocks[starts]), pa.array([x.tobytes() for x in np.split(inner, starts[1:])] if len(starts) else [], pa.binary())], names=["block", "cells"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = None, np.zeros(BLOCK_CELLS, np.int32)

        def row() -> pa.RecordBatch:
            full = np.flatnonzero(counts >= max(FREQUENT, 4 * counts.mean()))
            frequent = [{"cell": now * BLOCK_CELLS + c, "count": n} for c, n in zip(full.tolist(), counts[full].tolist())]
            return pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(counts >= 2).tobytes()], pa.binary()), pa.array([frequent], CELLS)], names=["block", "bits", "frequent"])

        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"].to_pylist()):
                if block != now:
                    if now is not None:
                        yield row()
                    now, counts = block, np.zeros(BLOCK_CELLS, np.int32)
                np.add.at(counts, np.frombuffer(cells, np.uint16), 1)
        if now is not None:
            yield row()

    table = np.zeros((2 << bits) // 8, np.uint8)
    merged = documents.select("text").mapInArrow(count, "block long, cells binary").repartition("block").sortWithinPartitions("block") \
        .mapInArrow(merge, "block long, bits binary, frequent array<struct<cell:long,count:long>>").checkpoint()
    for block, cells in merged.select("block", "bits").toLocalIterator():  # at most 2^(bits - 15) rows of 8 KB
        table[block * BLOCK_CELLS // 8 :][: BLOCK_CELLS // 8] = np.frombuffer(cells, np.uint8)
    fullest = merged.select(F.explode("frequent").alias("f")).select("f.*").orderBy(F.desc("count"), "cell").limit(MOST_FREQUENT).toArrow()
    return table, np.sort(fullest["cell"].to_numpy()).astype(np.uint64)


def candidate_runs(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """``repeats.RUNS`` of all windows that may be repeated, for ``repeats.identified`` documents."""
    spark = documents.sparkSession
    length = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(16, int(length // 16).bit_length()))  # some eight cells for each anchor
    sketch = spark.sparkContext.broadcast(repeated_cells(documents, size, bits))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent = sketch.value
        for batch in parts(batches, "text", BATCH_BYTES):
            words, first = hashed_words(batch, "text")
            at, anchors = window_anchors(words, first, size)
            twice = np.ones(len(at), bool)
            for cells in _cells(anchors, bits):
                twice &= (table[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
            row = np.repeat(np.arange(batch.num_rows), np.maximum(np.diff(first) - size + 1, 0))
            twice &= batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)[row]
            at, anchors, row = at[twice], anchors[twice], row[twice]
            if len(at):
                doc, text = (batch[c].fill_null(0).to_numpy(zero_copy_only=False)[row] for c in ("doc_id", "text_hash"))
                hashes, start = stretch_hashes(words, at, at + size, WINDOW_BASES[1]), at - first[row]
                often = np.ones(len(at), bool)
                for cells in _cells(anchors, bits):
                    often &= np.searchsorted(frequent, cells, "right") > np.searchsorted(frequent, cells)
                anchors = np.where(often, mixed(anchors ^ mixed(hashes)), anchors)
                yield repeats.runs(anchors, hashes, doc, text, start, repeats.later(anchors, hashes, doc, text, start, False))

    return documents.mapInArrow(compare, repeats.RUNS)


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Each document without the words of windows that also start in a document of smaller id.

    Words are runs of anything but ASCII white space; windows are judged on the texts as given. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by single spaces, one row for each row given; other
    columns are not read. A null text has no words. Texts of fewer than ``size`` words have no window and stay. A
    document with a null id is kept whole and removes nothing elsewhere. Rows that share an id never remove each
    other's words.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = repeats.identified(documents, id_column, text_column)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BATCH_BYTES):
            n, removed, texts = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                words = (text or b"").split()
                n.append(len(words))
                if spans:
                    gone = repeats.covered(spans, len(words), size)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(n[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return repeats.with_spans(documents, repeats.repeated_spans(candidate_runs(documents, size), within=False)).mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
