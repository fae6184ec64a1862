"""Score documents for toxicity by averaged vectors of words and their parts.

A word's vector is the mean of vectors for the whole word and for its runs of four and five letters, so a misspelling
that was never seen shares most of its vector with the word it hides. A document is the mean of its words, and a
softmax layer turns that into two classes. Vectors and layer are trained together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.training import labelled_sample
from kirana.llm.words import NOT_ALPHANUMERIC, _byte_values, hashed_words, parts, split_words, stretch_hashes

BUCKET_BITS = 20
PART_SIZES = (4, 5)
_PART_BASE = 0x8CB92BA72F3D8DD7
BATCH_BYTES = 2 << 20
#: The classifier learns from at most this many documents.
TRAINING_ROWS = 6_000


def _subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the parts of each word with its ends marked, and the number of parts before each word."""
    raw = np.frombuffer(b"".join(b"<%s>" % w for w in words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    begin = np.cumsum(sizes) - sizes
    values, starts, ends, owner = _byte_values(b"", False, 1)[raw], [begin], [begin + sizes], [np.arange(len(words))]
    for size in PART_SIZES:
        counts = np.where(sizes > size, sizes - size + 1, 0)  # the whole word is in already
        at = np.arange(int(counts.sum())) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
        starts.append(at)
        ends.append(at + size)
        owner.append(np.repeat(np.arange(len(words)), counts))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    hashes = stretch_hashes(values, np.concatenate(starts), np.concatenate(ends), _PART_BASE)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


def _bag(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of a batch, the word number of each word, and the number of words before each text."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    hashes, first = hashed_words(batch, "text", NOT_ALPHANUMERIC, True)
    _, one, place = np.unique(hashes, return_index=True, return_inverse=True)
    words = split_words(texts, NOT_ALPHANUMERIC, True)
    raw = words.data.tobytes()
    return [raw[a:b].lower() for a, b in zip(words.starts[one].tolist(), words.ends[one].tolist())], place, first


def _means(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of each stretch of rows; 0 for an empty one."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    count = np.maximum(np.diff(first), 1)
    return np.diff(sums[first], axis=0) / (count if values.ndim == 1 else count[:, None])


@dataclass
class SubwordModel:
    """``weight``: what the softmax layer makes of each bucket's vector, the toxic class less the other."""

    weight: np.ndarray
    bias: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        words, place, first = _bag(texts)
        parts_of, before = _subwords(words)
        return 1 / (1 + np.exp(-np.clip(_means(_means(self.weight[parts_of], before)[place], first) + self.bias, -60, 60)))


def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text and how often it has them."""
    for batch in parts(batches, "text", BATCH_BYTES):
        words, place, first = _bag(batch["text"])
        pairs, times = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(first)) * len(words) + place, return_counts=True)
        text, word = np.divmod(pairs, max(len(words), 1))
        bounds = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(words, pa.binary()).take(pa.array(word))), pa.ListArray.from_arrays(bounds, pa.array(times)),
                                          batch["label"], batch["weight"]], names=["words", "times", "label", "weight"])


def fit_subwords(bags: pa.Table, size: int = 2, rounds: int = 60, rate: float = 0.12, least: int = 3, decay: float = 1e-5,
                 seed: int = 7) -> SubwordModel:
    """Vectors of ``size`` numbers and a softmax layer, trained on the log loss with Adam.

    ``bags`` has rows of ``word_counts``; their ``weight`` says how often each text counts. Parts in words of fewer than
    ``least`` texts count towards the mean but teach nothing. Without texts, every probability is one half.
    """
    n = len(bags)
    if not n:
        return SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    bags = bags.combine_chunks()
    held, times = bags["words"].chunk(0), bags["times"].chunk(0).flatten().to_numpy()
    y, weight = bags["label"].to_numpy().astype(float), bags["weight"].to_numpy()
    text = np.repeat(np.arange(n), np.diff(held.offsets.to_numpy()))
    held = held.flatten().dictionary_encode()
    words, word = held.dictionary.to_pylist(), held.indices.to_numpy()
    share = times / np.maximum(np.bincount(text, times, n), 1)[text]
    buckets, before = _subwords(words)
    owner = np.repeat(np.arange(len(words)), np.diff(before))
    part_share = 1 / np.diff(before)[owner]
    common = np.bincount(buckets, np.bincount(word, minlength=len(words))[owner], 1 << BUCKET_BITS)[buckets] >= least
    owner, part_share = owner[common], part_share[common]
    used, part = np.unique(buckets[common], return_inverse=True)

    rng = np.random.default_rng(seed)
    vectors, layer, bias = rng.normal(0, 0.1, (len(used), size)), rng.normal(0, 1, (size, 2)), np.zeros(2)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, layer, bias)]
    target = np.stack([1 - y, y], axis=1)
    counts = (weight / weight.mean())[:, None] / n
    aside = np.arange(n) % 5 == 0  # for the scale of the margins
    scale = 50.0  # one word in fifty decides

    def gathered(to: np.ndarray, rows: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(to, c * weight, n) for c in rows.T], axis=1)

    for t in range(1, rounds + 1):
        by_word = gathered(owner, vectors[part], part_share, len(words))
        by_text = scale * gathered(text, by_word[word], share, n)
        margin = by_text @ layer + bias
        p = np.exp(margin - margin.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) * counts * ~aside[:, None]
        back = scale * gathered(word, (error @ layer.T)[text], share, len(words))
        slopes = (gathered(part, back[owner], part_share, len(used)) + decay * vectors, by_text.T @ error + decay * layer, error.sum(axis=0))
        for value, slope, (m, v) in zip((vectors, layer, bias), slopes, moments):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    # Sixty rounds order the texts well but leave the margins flat; two numbers, fitted to the texts set aside, put them
    # on the scale of the log loss.
    counts = counts * aside[:, None]
    x = np.stack([margin[:, 1] - margin[:, 0], np.ones(n)], axis=1)
    steep = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ steep, -30, 30)))
        curve = (x * (counts * np.maximum(p * (1 - p), 0.01)[:, None])).T @ x + 1e-3 * np.eye(2)
        steep += np.clip(np.linalg.solve(curve, x.T @ (counts[:, 0] * (y - p)) - 1e-3 * (steep - (1, 0))), -0.5, 0.5)
    steep[0] = max(steep[0], 0.1)
    out = np.zeros(1 << BUCKET_BITS, np.float32)
    out[used] = steep[0] * scale * vectors @ (layer[:, 1] - layer[:, 0])
    return SubwordModel(out, float(steep[0] * (bias[1] - bias[0]) + steep[1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
                 text_column: str = "text", rows: int = TRAINING_ROWS) -> SubwordModel:
    """A model fitted to a bounded sample of the labelled documents, see ``labelled_sample``; only their counted words reach the driver."""
    sample = labelled_sample(documents, labels, label, rows, id_column, text_column)
    return fit_subwords(sample.mapInArrow(word_counts, "words array<binary>, times array<long>, label int, weight double").toArrow())


def toxicity_score(model, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null text scores like an empty one.

    ``model`` is a broadcast of a ``SubwordModel``; its size is fixed.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = parts([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", BATCH_BYTES)
        return pa.array(np.concatenate([np.zeros(0), *(model.value.probability(b["text"]) for b in batches)]))

    return score(text.cast("string"))
