"""Token ids of whole Arrow batches, encoding each distinct word once.

A tokenizer that drops white space encodes a text as its words one after the other, so a worker encodes a word when it
first meets it and copies the ids afterwards. Tokenizers that keep white space encode whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from kirana.llm.words import BASES, BLANKS, _byte_values, split_words, stretch_hashes

WORD_BPE = "word_bpe_49k.json"
#: Distinct words remembered by one worker, some 20 MB.
MOST_WORDS = 500_000
#: Punctuation that always starts a new token after a letter.
_MARKS = b".,!?:;#$%&*"
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARK = np.isin(np.arange(256), list(_MARKS))
_LOWER = np.where(np.isin(np.arange(256), range(0x41, 0x5B)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def tokenizer_path(folder: str | None = None, name: str = WORD_BPE) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("ab  cd\n ef") == ids("ab") + ids("cd") + ids("ef")
        self.by_mark = all(ids(f"Ab{chr(m)}") == ids("ab") + ids(chr(m)) for m in _MARKS)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        if suffix:
            self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of each word."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(words), 256):
            some = words[k : k + 256]
            if self.closes.any() and all(map(str.isalpha, some)):  # one text for all is twice as fast
                found = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
                ends = np.flatnonzero(self.closes[found]) + 1
                if len(ends) == len(some) and ends[-1] == len(found):
                    ids.append(found)
                    sizes.append(np.diff(ends, prepend=0))
                    continue
            each = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ids.append(np.array([i for e in each for i in e], np.uint32))
            sizes.append(np.array([len(e) for e in each], np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Index of each word in the memory of known words, learning the new ones."""
        hashes = stretch_hashes(_byte_values(BLANKS, False, 0)[data], starts, ends, BASES[0])
        distinct, one, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MOST_WORDS:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist())]
            letters = np.fromiter(map(str.isalpha, words), bool, len(words))
            order = np.argsort(~letters, kind="stable")
            ids, sizes = self._encoded([words[i] for i in order])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(max(len(ids), len(self.ids)), np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            at, size = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
            at[order], size[order] = self.used + np.cumsum(sizes) - sizes, sizes
            self.used += len(ids)
            self.at, self.size = np.insert(self.at, place[new], at), np.insert(self.size, place[new], size)
            self.known = np.insert(self.known, place[new], distinct[new])
            place = np.searchsorted(self.known, distinct)
        return place[back]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids before each text (one entry more than the texts).

        A null is an empty text. No special tokens are added.
        """
        place, first = self._word_places(texts)
        if place is None:
            each = [e.ids for e in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return np.array([i for e in each for i in e], np.uint32), np.cumsum([0, *map(len, each)])
        sizes, at = self.size[place], self.at[place]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(at - before[:-1], sizes) + np.arange(before[-1])], before[first]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        place, first = self._word_places(texts)
        if place is None:
            return np.diff(self.encode(texts)[1])
        return np.diff(np.concatenate([[0], np.cumsum(self.size[place])])[first])

    def _word_places(self, texts: pa.Array) -> tuple[np.ndarray | None, np.ndarray]:
        if not self.by_word:
            return None, np.zeros(0, np.int64)
        words = split_words(texts)
        data, starts, ends = words.data, words.starts, words.ends
        first = words.first
        if self.by_mark and b"<|" not in data.tobytes():  # special tokens are told apart by case
            data = _LOWER[data]
            cuts = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
            first = np.searchsorted(starts, np.append(words.starts, len(data) + 1))[first]
        return self._places(data, starts, ends), first


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, which Spark uses for many tasks."""
    return Encoder(path)
