"""Words and windows of words of whole Arrow batches as 64-bit hashes, without a Python loop over words.

A text column is one buffer of UTF-8 bytes. A table of 256 entries says for each byte which value it adds to
its word's hash, or that it separates words; every byte of a multi-byte letter is above 0x7F, so rules that name
ASCII separators only hold byte by byte. Running sums of (byte value x power of an odd base), modulo 2^64, give the
hash of any stretch by one subtraction and one multiplication. Windows of words are hashed from their words alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words: space and \x09 to \x0D.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII but digits and lower-case letters, for texts lower-cased beforehand.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Bytes of text hashed at once.
PIECE_BYTES = 1 << 19

BASES = (0x9E3779B97F4A7C15 | 1, 0xD6E8FEB86659FD93)
WINDOW_BASES = (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=32)
def _steps(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to 1023 of the base, and of its 1024th power."""
    low, high = np.full(1024, base, np.uint64), np.full(1024, pow(base, 1024, 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return np.multiply.accumulate(low), np.multiply.accumulate(high)


def rising_powers(base: int, length: int) -> np.ndarray:
    """base^0 to base^(length - 1), modulo 2^64."""
    low, high = _steps(base)
    blocks = -(-length // 1024)
    top = high[:blocks]
    if blocks > 1024:
        top = np.concatenate([high * np.uint64(pow(base, k << 20, 1 << 64)) for k in range(-(-blocks // 1024))])[:blocks]
    return (top[:, None] * low).ravel()[:length]


def powers_at(base: int, at: np.ndarray, length: int) -> np.ndarray:
    """base^at for places below ``length``, without a table of that length where 2^20 places are enough."""
    if length > 1 << 20:
        return rising_powers(base, length)[at]
    low, high = _steps(base)
    return high[at >> 10] * low[at & 1023]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair of bounds; equal stretches hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * rising_powers(base, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers_at(pow(base, -1, 1 << 64), starts, len(values) + 1))


@lru_cache(maxsize=16)
def _byte_values(separators: bytes, lower: bool, seed: int) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(maxsize=16)
def _is_word(separators: bytes, lower: bool) -> np.ndarray:
    keep = np.ones(256, bool)
    keep[list(separators)] = False
    if lower:
        keep[0x41:0x5B] = keep[0x61:0x7B]
    return keep


@dataclass
class Words:
    """Words of a batch of texts, in order. ``first`` has one entry more than the texts."""

    data: np.ndarray  #: the batch's bytes
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: number of words before each text

    def hashes(self, separators: bytes, lower: bool, which: int = 0) -> np.ndarray:
        return stretch_hashes(_byte_values(separators, lower, which)[self.data], self.starts, self.ends, BASES[which])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the bounds of each; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, separators: bytes = BLANKS, lower: bool = False) -> Words:
    """The maximal runs of bytes that are no separators, within each text."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _is_word(separators, lower)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[:-1]
    begins[cuts] = inside[cuts]  # a word never reaches over the end of its text
    ends = ~inside
    ends[0] = False
    ends[1:] &= inside[:-1]
    cuts = bounds[1:]
    ends[cuts[cuts > 0]] = inside[cuts[cuts > 0] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends), np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, first: np.ndarray, size: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` consecutive words within one text, and each window's first word."""
    counts = np.diff(first)
    here = np.maximum(counts - size + 1, 0)
    total = int(here.sum())
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(total) + np.repeat(first[:-1] - (np.cumsum(here) - here), here)
    return stretch_hashes(words, at, at + size, WINDOW_BASES[which]), at


def parts(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; one longer text is a batch of its own."""
    for batch in batches:
        if batch.num_rows:
            sums = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + size, "right")))
                yield batch.slice(at, end - at)
                at = end


def hashed_words(batch: pa.RecordBatch, column: str, separators: bytes = BLANKS, lower: bool = False,
                 which: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of the batch, and the number of words before each text (one entry more than the texts).

    Works through pieces that fit a processor's cache, which is several times faster than one pass.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for piece in parts([batch], column, PIECE_BYTES):
        words = split_words(piece[column], separators, lower)
        hashes.append(words.hashes(separators, lower, which))
        counts.append(words.counts)
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))
