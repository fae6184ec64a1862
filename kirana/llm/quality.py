"""Classify documents as good or junk by boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.training import labelled_sample
from kirana.llm.words import BASES, BLANKS, PIECE_BYTES, _byte_values, parts, split_words, stretch_hashes

#: Bytes counted together, each as a share of the text.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"#$%&*@^~_=+", b"|<>[]{}\\/", b"()'\"-:;", b"\n", bytes(range(0x80, 0x100)))
_CLASS = np.array([np.isin(np.arange(256), list(c)) for c in CLASSES])
FEATURES = len(CLASSES) + 9
#: The classifier learns from at most this many documents.
TRAINING_ROWS = 8_000


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each text; a null or empty text has zeros only."""
    out = [np.zeros((0, FEATURES), np.float32)]
    for batch in parts([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", PIECE_BYTES):
        words = split_words(batch["text"])
        hashes = stretch_hashes(_byte_values(BLANKS, False, 0)[words.data], words.starts, words.ends, BASES[0])
        sizes, counts = words.ends - words.starts, words.counts
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        length = np.diff(bounds)

        def total(values: np.ndarray, first: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])

        text = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((hashes, text))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        again = lambda k: np.concatenate([np.zeros(min(k, len(hashes)), bool), hashes[k:] == hashes[:-k]])
        capital = _CLASS[0][words.data[words.starts]]
        loud = _CLASS[0][words.data[np.maximum(words.ends - 2, words.starts)]]
        long = np.zeros(len(counts))
        if len(sizes):
            long[counts > 0] = np.maximum.reduceat(sizes, words.first[:-1][counts > 0])
        by_byte = [total(c[words.data], bounds) / np.maximum(length, 1) for c in _CLASS]
        by_word = [total(v, words.first) / np.maximum(counts, 1) for v in (sizes, fresh, again(1), again(2), capital, loud)]
        out.append(np.stack([*by_byte, *by_word, np.log1p(length), np.log1p(counts), long], axis=1).astype(np.float32))
    return np.concatenate(out)


@dataclass
class Trees:
    """Complete binary trees of one depth as arrays: node k has the children 2k + 1 and 2k + 2."""

    start: float
    feature: np.ndarray  #: trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  #: trees x leaves

    def margin(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)] if len(x) else 0
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, trees: int = 80, depth: int = 4,
              rate: float = 0.15, bins: int = 64, penalty: float = 2.0) -> Trees:
    """Gradient boosting for the log loss; splits are searched in histograms of binned values.

    Without rows, every probability is one half.
    """
    inner, n = 2**depth - 1, len(x)
    weight = np.ones(n) if weight is None or not n else weight / weight.mean()
    share = ((y * weight).sum() + 1) / (n + 2)
    out = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)))
    if not n:
        return out
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])).astype(np.float32) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    margin = np.full(n, out.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            base, width = 2**level - 1, 2**level
            at = (node - base) * bins
            gain = np.zeros((len(edges), width, bins))
            for f, b in enumerate(binned):
                g = np.bincount(at + b, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(at + b, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                value = lambda g, h: g * g / (h + penalty)
                gain[f] = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain[f, :, len(edges[f]) :] = 0
            best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
            for k, (f, b) in enumerate(zip(best // bins, best % bins)):
                if gain[f, k, b] > 1e-6:
                    out.feature[t, base + k], out.threshold[t, base + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.leaf[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        margin += out.leaf[t][leaf]
    return out


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = statistics(batch["text"])
        yield pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES).cast(pa.list_(pa.float32())), batch["label"], batch["weight"]], names=["x", "label", "weight"])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                text_column: str = "text", rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted to a bounded sample of the labelled documents, see ``labelled_sample``; only their statistics reach the driver."""
    sample = labelled_sample(documents, labels, label, rows, id_column, text_column).mapInArrow(_described, "x array<float>, label int, weight double").toArrow()
    x = np.concatenate([np.zeros(0, np.float32), *(c.flatten().to_numpy() for c in sample["x"].chunks)]).reshape(-1, FEATURES)
    return fit_trees(x, sample["label"].to_numpy().astype(float), sample["weight"].to_numpy())


def quality_score(model: Trees, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good; a null text scores like an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(statistics(texts)))

    return score(text.cast("string"))
