"""Exact token counts of a corpus for every context limit, from one histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.llm.tokens import encoder
from kirana.llm.words import parts

BATCH_BYTES = 1 << 19


def length_histogram(documents: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """``tokens, documents``: how many documents have each encoded length.

    Whole texts are encoded, without special tokens; null and empty texts have length 0. Each batch counts its own
    lengths, so the shuffle carries one row for each length and batch. ``tokenizer`` is the path of a vocabulary file
    that every executor can read.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BATCH_BYTES):
            tokens, documents = np.unique(encoder(tokenizer).lengths(batch["text"]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(documents)], names=["tokens", "documents"])

    return documents.select(F.col(text_column).cast("string").alias("text")) \
        .mapInArrow(count, "tokens long, documents long").groupBy("tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context of ``tokens`` tokens holds, for each length that occurs.

    ``documents_within`` and ``tokens_within`` count the documents that fit and their tokens, ``share_within`` is the
    quantile of the length, ``documents_beyond`` is the suffix sum of longer documents, and ``tokens_truncated`` the
    total after cutting every document to the limit. A limit between two lengths holds what the shorter one holds,
    plus one token for each longer document and step. The running sums go over distinct lengths, never documents.
    """
    up_to = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, 0)
    beyond = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = histogram.withColumns({
        "documents_within": F.sum("documents").over(up_to),
        "tokens_within": F.sum(F.col("tokens") * F.col("documents")).over(up_to),
        "documents_beyond": F.coalesce(F.sum("documents").over(beyond), F.lit(0)),
    })
    return sums.withColumns({
        "share_within": F.col("documents_within") / (F.col("documents_within") + F.col("documents_beyond")),
        "tokens_truncated": F.col("tokens_within") + F.col("tokens") * F.col("documents_beyond"),
    })


def length_quantile(limits: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed; None without documents."""
    return limits.where(F.col("share_within") >= share).agg(F.min("tokens")).first()[0]
