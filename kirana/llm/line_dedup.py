"""Remove lines that an earlier place of the corpus holds already, by overlapping windows of three lines.

One repeated line says little: headings and list marks recur in clean text. Three in a row are a copied block. Windows
overlap, so the covered positions of repeated windows merge into the whole block, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm import repeats
from kirana.llm.words import hashed_words, parts, split_words, window_hashes

WINDOW = 3
BATCH_BYTES = 8 << 20
NEWLINE = b"\n"


def _line_windows(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes, the row and the first line of each window; lines are runs of anything but line ends."""
    found = []
    for which in (0, 1):
        lines, first = hashed_words(batch, "text", NEWLINE, which=which)
        hashes, at = window_hashes(lines, first, size, which)
        found.append(hashes)
    row = np.repeat(np.arange(batch.num_rows), np.maximum(np.diff(first) - size + 1, 0))
    return found[0], found[1], row, at - first[row]


def repeated_line_windows(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Runs of windows that occurred earlier, in order of id and position, for ``repeats.identified`` documents."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BATCH_BYTES):
            key, hashes, row, start = _line_windows(batch, size)
            known = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)[row]
            key, hashes, row, start = key[known], hashes[known], row[known], start[known]
            if len(key):
                doc, text = (batch[c].fill_null(0).to_numpy(zero_copy_only=False)[row] for c in ("doc_id", "text_hash"))
                yield repeats.runs(key, hashes, doc, text, start, repeats.later(key, hashes, doc, text, start, True))

    return repeats.repeated_spans(documents.mapInArrow(compare, repeats.RUNS), within=True)


def remove_repeated_lines(documents: DataFrame, size: int = WINDOW, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Each document without the lines of windows that occurred earlier.

    A window is ``size`` consecutive lines of one document that are not empty; its occurrences are ordered by document
    id and position, and all but the first lose their lines. Returns every column of ``documents`` with
    the text cut, and ``n_lines`` and ``n_removed``, one row for each row given; columns that are named like these two are
    replaced. A text that loses nothing is returned as it is, a null as null; else the kept lines are
    joined by single line ends. Texts of fewer than ``size`` lines have no window and stay. A document with a null id
    is kept whole and removes nothing elsewhere. Rows equal in id and text count as one document, so both stay.
    """
    given = documents.drop("n_lines", "n_removed")
    documents = repeats.identified(given, id_column, text_column, row=True)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BATCH_BYTES):
            counts = split_words(batch["text"], NEWLINE).counts
            removed, texts = np.zeros(batch.num_rows, np.int64), batch["text"].to_pylist()
            for i in np.flatnonzero(batch["spans"].is_valid().to_numpy(zero_copy_only=False)):
                lines = [x for x in texts[i].split("\n") if x]
                gone = repeats.covered(batch["spans"][int(i)].as_py(), len(lines), size)
                removed[i] = gone.sum()
                texts[i] = "\n".join(x for x, g in zip(lines, gone.tolist()) if not g)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed)],
                                             names=["row", "text", "n_lines", "n_removed"])

    marked = repeats.with_spans(documents, repeated_line_windows(documents, size)).select("text", "doc_id", "text_hash", "spans", "row")
    kept = marked.mapInArrow(keep, marked.select("row", "text").schema.add("n_lines", "long").add("n_removed", "long"))
    return kept.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in given.columns], "n_lines", "n_removed")
