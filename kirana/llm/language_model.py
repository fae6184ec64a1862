"""Score texts with a bigram model of the corpus, kept as tries of Elias-Fano sequences.

The corpus is dealt into chunks of documents, and the space of words and word pairs into slices. Each chunk sends its
distinct keys with their counts to the slices. A slice adds up the counts of all chunks, which makes it one part of the
model, and answers each chunk for the keys it sent. So the model may be larger than any machine's memory, no machine
holds all of it, and a frequent word costs each chunk one key.

Words are answered with exact counts. Pairs are looked up in a trie of two levels, contexts and their successors, with
the evidence for each pair quantised to two bytes. The chunk completes the smoothed probability of a word w after u:

    (n(u, w) + STRENGTH * p(w)) / (n(u) + STRENGTH),    p(w) = (n(w) + 0.1) / (N + 0.1 * (V + 1))
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.words import BLANKS, hashed_words, mixed, parts

#: How many observations of a context the plain word frequencies weigh; chosen on held-out texts.
STRENGTH = 500.0
#: Text of one chunk; its tokens are held as numbers of eight bytes in a few arrays.
CHUNK_BYTES = 8 << 20
END, START = np.uint64(1), np.uint64(2)
#: A pair's key: its slice in the highest bits, then context and successor. The slice says sixteen more bits of the
#: context and four of the successor, so each is told apart by 34 bits.
CONTEXT_BITS, SUCCESSOR_BITS = 18, 30
SLICE_BITS = 64 - CONTEXT_BITS - SUCCESSOR_BITS
#: Counts that two bytes can stand for: all up to 2^15, then steps of a thousandth up to 2^62, more than any corpus has.
#: Rounding down keeps sums below one.
LEVELS = np.concatenate([np.arange(2**15 + 1), np.floor(2**15 * 1.001 ** np.arange(1, 2**15))])


class EliasFano:
    """A sorted sequence of distinct integers: low bits as they are, high bits as gaps in a bit vector."""

    def __init__(self, low: np.ndarray, high: np.ndarray, low_bytes: int):
        self.low, self.high, self.low_bytes = low, high, low_bytes
        zeros = 8 - np.bitwise_count(high).astype(np.int64)
        self.zeros = np.concatenate([[0], np.cumsum(zeros)])  # before each byte

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bytes = max(0, ((top // max(n, 1)).bit_length() + 4) // 8)  # whole bytes keep look-ups simple
        low = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(n, 8)[:, :low_bytes]
        high = (values >> np.uint64(8 * low_bytes)).astype(np.int64) if low_bytes < 8 else np.zeros(n, np.int64)
        bits = np.zeros((int(high[-1]) if n else 0) + n + 1, np.uint8)
        bits[high + np.arange(n)] = 1
        return cls(np.ascontiguousarray(low), np.packbits(bits), low_bytes)

    def _after_zero(self, k: np.ndarray) -> np.ndarray:
        """Ones before the k-th zero (from 0), which is where values with larger high bits begin."""
        byte = np.minimum(np.searchsorted(self.zeros, k, "right") - 1, len(self.high) - 1)
        left, place = k - self.zeros[byte], np.full(len(k), 8)
        value = self.high[byte]
        for bit in range(7, -1, -1):  # from the highest: the zero after which none are left
            zero = (value >> np.uint8(bit) & 1) == 0
            place = np.where(zero & (left == 0) & (place == 8), 7 - bit, place)
            left = left - zero
        return 8 * byte + place - k

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1, by successor search among those that share its high bits."""
        if not len(self.low):
            return np.full(len(values), -1)
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        inside = high < self.zeros[-1]
        begin = np.where(high > 0, self._after_zero(np.maximum(np.minimum(high, self.zeros[-1]) - 1, 0)), 0)
        end = np.minimum(np.where(inside, self._after_zero(np.minimum(high, self.zeros[-1] - 1)), len(self.low)), len(self.low))
        last = end
        wanted = values & np.uint64((1 << 8 * self.low_bytes) - 1)
        while (open_ := begin < end).any():
            middle = np.minimum((begin + end) // 2, len(self.low) - 1)
            less = self._lows(middle) < wanted
            begin, end = np.where(open_ & less, middle + 1, begin), np.where(open_ & ~less, middle, end)
        at = np.minimum(begin, len(self.low) - 1)
        return np.where((begin < last) & (self._lows(at) == wanted), at, -1)

    def _lows(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), np.uint8)
        out[:, : self.low_bytes] = self.low[at]
        return out.view("<u8").ravel()


class Trie:
    """Contexts, their successors, and a code for each pair; levels are files mapped into memory.

    A successor is stored relative to the number of its context, so the whole level is one rising sequence.
    """

    def __init__(self, folder: str):
        def level(name: str) -> EliasFano:
            low, high = (np.load(os.path.join(folder, f"{name}-{part}.npy"), mmap_mode="r") for part in ("low", "high"))
            return EliasFano(low, high, low.shape[1])

        self.contexts, self.successors = level("contexts"), level("successors")
        self.codes = np.load(os.path.join(folder, "codes.npy"), mmap_mode="r")

    @staticmethod
    def write(folder: str, keys: np.ndarray, counts: np.ndarray) -> None:
        """``keys``: sorted, context above successor."""
        contexts, number = np.unique(keys >> np.uint64(SUCCESSOR_BITS), return_inverse=True)
        successors = (number.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | (keys & np.uint64((1 << SUCCESSOR_BITS) - 1))
        for name, values in (("contexts", contexts), ("successors", successors)):
            level = EliasFano.encode(values)
            np.save(os.path.join(folder, f"{name}-low.npy"), level.low)
            np.save(os.path.join(folder, f"{name}-high.npy"), level.high)
        np.save(os.path.join(folder, "codes.npy"), (np.searchsorted(LEVELS, counts, "right") - 1).astype(np.uint16))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key; 0 for pairs that the model does not hold."""
        number = self.contexts.find(keys >> np.uint64(SUCCESSOR_BITS))
        at = self.successors.find((np.maximum(number, 0).astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | (keys & np.uint64((1 << SUCCESSOR_BITS) - 1)))
        found = (number >= 0) & (at >= 0)
        out = np.zeros(len(keys), np.uint16)
        out[found] = self.codes[at[found]]
        return out


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end for each text, the token before each, and the number of tokens before each text."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for batch in table.select(["text"]).to_batches():
        words, first = hashed_words(batch, "text", BLANKS, True)
        found.append(np.insert(words, first[1:], END))
        counts.append(np.diff(first) + 1)
    tokens, first = np.concatenate(found), np.cumsum(np.concatenate(counts))
    before = np.concatenate([tokens[:1], tokens[:-1]])
    before[first[:-1]] = START
    return tokens, before, first


def _pair_keys(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A frequent context is spread over sixteen slices by its successor."""
    successor = mixed(tokens)
    piece = mixed(before * np.uint64(16) + (successor >> np.uint64(60))) >> np.uint64(64 - SLICE_BITS)
    context = before >> np.uint64(20) & np.uint64((1 << CONTEXT_BITS) - 1)
    return piece << np.uint64(64 - SLICE_BITS) | context << np.uint64(SUCCESSOR_BITS) | successor & np.uint64((1 << SUCCESSOR_BITS) - 1)


def _counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, how often the learned tokens have them, and the place of each token's key."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place[learned], minlength=len(distinct)).astype(np.uint32), place


REQUESTS = "chunk int, pairs boolean, slice int, keys binary, counts binary"
ANSWERS = "chunk int, pairs boolean, slice int, answers binary"


def _requests(slice_bits: int):
    def ask(table: pa.Table) -> pa.Table:
        tokens, before, first = _tokens(table)
        learned = np.repeat(table["learned"].to_numpy(), np.diff(first))
        rows = []
        for pairs, keys in ((False, tokens), (True, _pair_keys(tokens, before))):
            distinct, counts, _ = _counted(keys, learned)
            pieces = (distinct >> np.uint64(64 - slice_bits)).astype(np.int64)
            cuts = np.searchsorted(pieces, np.arange((1 << slice_bits) + 1))
            width = 7 if pairs else 8  # what a pair's slice says already stays out
            sent = np.ascontiguousarray(distinct).view(np.uint8).reshape(-1, 8)[:, :width]
            rows += [(table["chunk"][0].as_py(), pairs, k, sent[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.int32(), pa.binary(), pa.binary()))], names=["chunk", "pairs", "slice", "keys", "counts"])

    return ask


def _read_keys(sent: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(sent) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(sent, np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def _answer(table: pa.Table) -> pa.Table:
    """One slice of the model: the sum over all chunks, and an answer for each chunk."""
    pairs = table["pairs"][0].as_py()
    asked = [_read_keys(k, 7 if pairs else 8) for k in table["keys"].to_pylist()]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(place, np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()]), len(keys)).astype(np.int64)
    if pairs:
        # Several values of the key's slice bits may share this slice; each has a trie of its own.
        codes = np.zeros(len(keys), np.uint16)
        inner = keys & np.uint64((1 << 64 - SLICE_BITS) - 1)
        outer = keys >> np.uint64(64 - SLICE_BITS)
        cuts = [0, *(np.flatnonzero(np.diff(outer)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            with tempfile.TemporaryDirectory() as folder:
                held = counts[a:b] > 0
                Trie.write(folder, inner[a:b][held], counts[a:b][held])
                codes[a:b] = Trie(folder).look_up(inner[a:b])
        answers = codes[place]
    else:
        answers = counts[place]
    cuts = np.cumsum([0, *map(len, asked)])
    out = pa.array([answers[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
    return table.select(["chunk", "pairs", "slice"]).append_column("answers", out)


def _scores(tokens_learned: int, vocabulary: int, texts_learned: int, strength: float):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, before, first = _tokens(texts)
        order = np.lexsort((answers["slice"].to_numpy(), answers["pairs"].to_numpy()))
        raw, pairs = answers["answers"].to_pylist(), answers["pairs"].to_pylist()
        join = lambda kind, dtype: np.frombuffer(b"".join(raw[i] for i in order if pairs[i] == kind), dtype)
        distinct, place = np.unique(tokens, return_inverse=True)
        count = join(False, np.int64)[place] if len(tokens) else np.zeros(0)
        plain = (count + 0.1) / (tokens_learned + 0.1 * (vocabulary + 1))
        _, place = np.unique(_pair_keys(tokens, before), return_inverse=True)
        evidence = LEVELS[join(True, np.uint16)[place]] if len(tokens) else np.zeros(0)
        context = np.concatenate([count[:1], count[:-1]]).astype(float)
        context[first[:-1]] = texts_learned
        smoothed = (np.minimum(evidence, context) + strength * plain) / (context + strength)
        total = lambda v: np.add.reduceat(v, first[:-1])  # every text has its end at least
        return pa.Table.from_arrays([texts["doc_id"], texts["learned"], pa.array(np.diff(first)), pa.array(total((count > 0).astype(np.int64))), pa.array(total(np.log10(plain))), pa.array(total(np.log10(smoothed)))],
                                    names=["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    return score


def learned_totals(documents: DataFrame) -> tuple[int, int, int]:
    """Tokens, distinct tokens and texts among the rows with ``learned``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", CHUNK_BYTES):
            words = np.append(hashed_words(batch, "text", BLANKS, True)[0], END)
            distinct = np.unique(words)
            pieces = (distinct >> np.uint64(52)).astype(np.int64)
            at = np.flatnonzero(np.diff(pieces, prepend=-1))
            tokens = np.zeros(len(at), np.int64)
            tokens[0] = len(words) - 1 + batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(pieces[at]), pa.array([x.tobytes() for x in np.split(distinct, at[1:])], pa.binary()), pa.array(tokens), pa.array(np.where(np.arange(len(at)) == 0, batch.num_rows, 0))], names=["piece", "words", "tokens", "texts"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, distinct, tokens, texts = None, [], 0, 0, 0
        size = lambda: len(np.unique(np.concatenate(held))) if held else 0
        for batch in batches:
            tokens, texts = tokens + sum(batch["tokens"].to_pylist()), texts + sum(batch["texts"].to_pylist())
            for piece, words in zip(batch["piece"].to_pylist(), batch["words"].to_pylist()):
                if piece != now:
                    distinct, now, held = distinct + size(), piece, []
                held.append(np.frombuffer(words, np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (tokens, distinct + size(), texts)], names=["tokens", "vocabulary", "texts"])

    sent = documents.where("learned").select("text").mapInArrow(count, "piece long, words binary, tokens long, texts long")
    merged = sent.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, "tokens long, vocabulary long, texts long")
    return tuple(x or 0 for x in merged.agg(F.sum("tokens"), F.sum("vocabulary"), F.sum("texts")).first())


def language_model_scores(documents: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text",
                          strength: float = STRENGTH) -> DataFrame:
    """Score every document with a model of those for which ``learned`` is true.

    Tokens are runs of anything but ASCII white space, with A to Z in lower case, and one end for each text; a null text
    is its end alone. Returns ``doc_id, learned, n_tokens, n_known`` (tokens that the model has seen), ``train_tokens``,
    ``base_score`` (log10 probability by word frequencies) and ``score`` (by word pairs), one row for each row given.
    Other columns are not read. A null in ``learned`` is false. With nothing learned, all words are equally unlikely.
    """
    known = F.coalesce(learned, F.lit(False)).alias("learned")
    named = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), known)
    size = named.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    tokens, vocabulary, texts = learned_totals(named)
    chunks = int(size // CHUNK_BYTES) + 1
    chunked = named.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "learned",
                           F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk"))
    slice_bits = min(SLICE_BITS, max(3, chunks.bit_length()))
    asked = chunked.groupBy("chunk").applyInArrow(_requests(slice_bits), REQUESTS)
    answers = asked.groupBy("pairs", "slice").applyInArrow(_answer, ANSWERS)
    scored = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")) \
        .applyInArrow(_scores(tokens, vocabulary, texts, strength), "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
