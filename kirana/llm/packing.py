"""Pack documents into training sequences under several limits at once.

Tokens, segments and loss-bearing tokens are three sizes of one item, and a sequence is a bin with three capacities.
The next item is the one whose sizes point most in the direction of what the bin has left: the largest dot product.
When nothing fits any more, a document is cut to fill the bin.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.tokens import encoder
from kirana.llm.words import parts

BATCH_BYTES = 1 << 19
#: Documents considered for one bin at a time; bounds the work of each choice.
POOL = 2048
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass
class Document:
    doc_id: int | None
    ids: np.ndarray
    prompt: int  #: leading ids that bear no loss


class Packer:
    """Fills sequences one after the other; documents wait in a pool until placed whole or in pieces."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pool: list[tuple[Document, int]] = []  # with the first id not placed yet
        self.rows: list[tuple] = []

    def add(self, documents: Iterable[Document]) -> None:
        for document in documents:
            self.pool.append((document, 0))
            if len(self.pool) >= POOL:
                self._fill(keep=POOL // 4)

    def finish(self) -> None:
        self._fill(keep=0)

    @staticmethod
    def _loss(document: Document, start: int, end: int) -> int:
        return max(0, end - max(start, document.prompt))

    def _longest(self, document: Document, start: int, left: np.ndarray) -> int:
        """How many ids from ``start`` on the bin can take."""
        free = max(0, min(document.prompt, len(document.ids)) - start)
        return int(min(len(document.ids) - start, left[0], free + left[2]))

    def _fill(self, keep: int) -> None:
        pool = self.pool
        sizes = np.array([(len(d.ids) - s, 1, self._loss(d, s, len(d.ids))) for d, s in pool], float).reshape(-1, 3)
        live = np.ones(len(pool), bool)
        waiting = len(pool)
        total = sizes[:, 0].sum()
        while waiting and (waiting > keep and total >= self.limits.tokens or not keep):
            left, pieces = self.capacity.copy(), []
            while left[0] > 0 and left[1] > 0 and waiting:
                fits = live & (sizes <= left).all(axis=1)
                direction = left / self.capacity**2
                if fits.any():
                    k = int(np.argmax(np.where(fits, sizes @ direction, -1)))
                else:
                    k = int(np.argmax(np.where(live, sizes[:, 0], -1)))
                document, start = pool[k]
                n = self._longest(document, start, left)
                if n <= 0:
                    break
                pieces.append((document, start, start + n))
                left -= (n, 1, self._loss(document, start, start + n))
                total -= n
                if start + n == len(document.ids):
                    live[k] = False
                    waiting -= 1
                else:
                    pool[k] = (document, start + n)
                    sizes[k] = len(document.ids) - start - n, 1, self._loss(document, start + n, len(document.ids))
            self._close(pieces)
        self.pool = [x for x, l in zip(pool, live) if l]

    def _close(self, pieces: list[tuple[Document, int, int]]) -> None:
        """Write a sequence. One that is not full is cut at powers of two, which need no padding."""
        used = sum(end - start for _, start, end in pieces)
        room = self.limits.tokens if used == self.limits.tokens else 1 << (used.bit_length() - 1)
        offset = 0
        for document, start, end in pieces:
            while start < end:
                n = min(end - start, room - offset)
                self.rows.append((document.doc_id, start, n, document.ids[start : start + n].tobytes(), len(document.ids), self.next_id, offset))
                start, offset, used = start + n, offset + n, used - n
                if offset == room:
                    self.next_id, offset = self.next_id + 1, 0
                    room = 1 << (used.bit_length() - 1) if used else room


def pack_documents(documents: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """Pieces of documents with their place in a sequence, ``PIECES``; every id lies in exactly one piece.

    A document is the ids of its text followed by ``end_id``; a null text is empty. With ``prompt_column``, the ids of
    that text go before and bear no loss. ``ids`` holds a piece as little-endian 32-bit integers, ``start`` counts the
    document's ids before it, ``offset`` the sequence's. A sequence that cannot be filled has a power of two of tokens,
    so at most a few short sequences remain for each task. Tasks pack what they read, without a shuffle; other columns
    are not read, and rows that share an id are packed one by one.
    """
    columns = [F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")]
    if prompt_column:
        columns.append(F.col(prompt_column).cast("string").alias("prompt"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

        def rows() -> pa.RecordBatch:
            out, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, schema.types)], schema=schema)

        def read(batch: pa.RecordBatch) -> Iterator[Document]:
            ids, first = encoder(tokenizer).encode(batch["text"])
            before, begins = encoder(tokenizer).encode(batch["prompt"]) if prompt_column else (ids[:0], np.zeros(len(first), np.int64))
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                prompt = before[begins[i] : begins[i + 1]]
                yield Document(doc_id, np.concatenate([prompt, ids[first[i] : first[i + 1]], [end_id]]).astype("<u4"), len(prompt))

        for batch in parts(batches, "text", BATCH_BYTES):
            packer.add(read(batch))
            yield rows()
        packer.finish()
        yield rows()

    return documents.select(*columns).mapInArrow(pack, PIECES)
