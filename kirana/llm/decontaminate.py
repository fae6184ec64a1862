"""Find and remove passages of benchmark items in training documents.

The items become suffix automata over words: a state for each class of word sequences that end at the same places.
Reading a document word by word, an automaton holds the longest stretch that some item contains and ends here. Stretches
of a window or more are hits. Most words never reach it: only where each two neighbouring words also stand together in an
item can a match lie.

Automata are built once, in parallel, each from some half a megabyte of items, and kept as a few sorted arrays, some ten
bytes for each byte of text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.words import NOT_ALPHANUMERIC, hashed_words, mixed, parts, split_words
from kirana.session import ensure_checkpoint_dir

WINDOW = 10
BATCH_BYTES = 4 << 20
#: Text of items in one automaton, and the number of automata that search together. A larger benchmark takes more passes.
AUTOMATON_BYTES, AUTOMATA = 1 << 19, 16
_TABLE_BITS = 22


class _States:
    """A suffix automaton while it grows."""

    def __init__(self, items: Iterable[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._copy(last, known, word)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            after = self.next[last][word]
            self.link[new] = after if self.length[after] == self.length[last] + 1 else self._copy(last, after, word)
        return new

    def _copy(self, last: int, state: int, word: int) -> int:
        """Split ``state``: its sequences that are no longer than those of ``last`` and ``word`` get a state of their own."""
        new = len(self.next)
        self.next.append(dict(self.next[state]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[state])
        self.link[state] = new
        while last != -1 and self.next[last].get(word) == state:
            self.next[last][word] = new
            last = self.link[last]
        return new


@dataclass
class SuffixAutomaton:
    """All stretches of words of some items, and which items hold each window, as arrays."""

    words: np.ndarray  #: distinct hashes of words in ascending order; a word is its place here
    moves: np.ndarray  #: state x 2^32 + word, ascending
    to: np.ndarray  #: the state after each move
    link: np.ndarray  #: the state of the longest suffix that ends elsewhere too
    length: np.ndarray  #: words of the longest stretch of each state
    nearest: np.ndarray  #: the first state with windows among a state and its suffixes, or -1
    window_state: np.ndarray  #: state, size and item of each window, by ascending state
    window_size: np.ndarray
    window_item: np.ndarray

    @classmethod
    def of(cls, items: list[np.ndarray], window: int) -> SuffixAutomaton:
        words = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
        items = [np.searchsorted(words, item).tolist() for item in items]
        states = _States(items)
        windows = set()
        for item, own in enumerate(items):
            size, state = min(window, len(own)), 0
            for i, word in enumerate(own):
                state = states.next[state][word]
                if i + 1 >= size:
                    at = state
                    while states.length[states.link[at]] >= size:
                        at = states.link[at]
                    windows.add((at, size, item))
        of_window = np.array(sorted(windows), np.int32).reshape(-1, 3).T.copy()
        link, length = np.array(states.link, np.int32), np.array(states.length, np.int32)
        nearest = np.full(len(link), -1, np.int32)
        nearest[of_window[0]] = of_window[0]
        for state in np.argsort(length, kind="stable")[1:].tolist():
            if nearest[state] < 0:
                nearest[state] = nearest[link[state]]
        sizes = np.fromiter(map(len, states.next), np.int64, len(link))
        moves = np.repeat(np.arange(len(link), dtype=np.uint64) << np.uint64(32), sizes)
        moves += np.fromiter((w for n in states.next for w in n), np.uint64, len(moves))
        to = np.fromiter((t for n in states.next for t in n.values()), np.int32, len(moves))
        order = np.argsort(moves)
        return cls(words, moves[order], to[order], link, length, nearest, *of_window)

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int, set[int]]]:
        """(start, end, items) for the longest window that ends at each word."""
        place = np.searchsorted(self.words, hashes)
        place[place == len(self.words)] = 0
        known = self.words[place] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        moves, to, link, length, nearest, window_state = map(memoryview, (self.moves, self.to, self.link, self.length, self.nearest, self.window_state))
        state = size = 0
        for i, (word, here) in enumerate(zip(place.tolist(), known.tolist())):
            while here:
                k = bisect_left(moves, (state << 32) + word)
                if k < len(moves) and moves[k] == (state << 32) + word:
                    state, size = to[k], size + 1
                    break
                state = link[state]  # every known word leads on from the first state
                size = length[state]
            if not here:
                state = size = 0
            found, longest, at = set(), 0, nearest[state]
            while at >= 0:
                k = bisect_left(window_state, at)
                while k < len(window_state) and window_state[k] == at:
                    if self.window_size[k] <= size:
                        found.add(int(self.window_item[k]))
                        longest = max(longest, int(self.window_size[k]))
                    k += 1
                at = nearest[link[at]]
            if found:
                yield i + 1 - longest, i + 1, found


class Matcher:
    """Some automata with tables that pass over text without a match."""

    def __init__(self, automata: list[tuple[SuffixAutomaton, list[str | None]]], pairs: np.ndarray, single: np.ndarray, shortest: int):
        self.automata, self.pairs, self.single, self.shortest = automata, pairs, single, shortest

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, set[str | None]]]:
        """(first word, word after, items) of windows found in the texts of a batch, words counted over the batch."""
        together = np.zeros(len(hashes) + 1, bool)  # with the word before
        if len(hashes) > 1:
            together[1:-1] = _in_table(self.pairs, _pairs(hashes))
        together[first] = False
        bounds = np.flatnonzero(np.diff(together.astype(np.int8), prepend=0))
        starts, ends = bounds[::2] - 1, bounds[1::2]
        long = ends - starts >= self.shortest
        alone = np.flatnonzero(_in_table(self.single, hashes)) if self.single.any() else np.zeros(0, np.int64)
        for starts, ends in ((starts[long], ends[long]), (alone, alone + 1)):
            for start, end in zip(starts.tolist(), ends.tolist()):
                for automaton, names in self.automata:
                    for a, b, items in automaton.hits(hashes[start:end]):
                        yield start + a, start + b, {names[i] for i in items}


def _pairs(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] + np.uint64(3) * words[1:])


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[hashes >> np.uint64(64 - _TABLE_BITS)]


def _build(window: int):
    """An automaton, its items and what the tables need, as one row for each part of the benchmark."""

    def build(rows: pa.Table) -> pa.Table:
        hashes, first = hashed_words(pa.RecordBatch.from_arrays([rows["text"].combine_chunks()], names=["text"]), "text", NOT_ALPHANUMERIC, True)
        items = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        automaton = SuffixAutomaton.of(items, window)
        pairs = [np.zeros(0, np.uint64), *(_pairs(w) for w in items if len(w) > 1)]
        single = [np.zeros(0, np.uint64), *(w for w in items if len(w) == 1 or window == 1)]
        row = {f.name: getattr(automaton, f.name).tobytes() for f in fields(automaton)} | {k: np.unique(np.concatenate(x)).tobytes() for k, x in (("pairs", pairs), ("single", single))}
        return pa.table({k: pa.array([v], pa.binary()) for k, v in row.items()} | {
            "items": pa.array([rows["item"].to_pylist()], pa.list_(pa.string())), "shortest": pa.array([min([window, *(len(w) for w in items if len(w) > 1)])], pa.int64())})

    return build


_ARRAYS = dict.fromkeys(("words", "moves", "pairs", "single"), np.uint64)
_ROW = ", ".join(f"{name} binary" for name in [*(f.name for f in fields(SuffixAutomaton)), "pairs", "single"]) + ", items array<string>, shortest long"


def _matchers(benchmark: DataFrame, window: int, id_column: str, text_column: str) -> Iterator[tuple[Matcher, bool]]:
    """A matcher for each ``AUTOMATA`` parts of the distinct items, and whether it is the last."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // AUTOMATON_BYTES) or 1
    dealt = items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(count)))
    for at in range(0, count, AUTOMATA):
        pairs, single, automata, shortest = np.zeros(1 << _TABLE_BITS, bool), np.zeros(1 << _TABLE_BITS, bool), [], window
        for row in dealt.where(F.col("part").between(at, at + AUTOMATA - 1)).groupBy("part").applyInArrow(_build(window), _ROW).toLocalIterator():
            read = lambda name: np.frombuffer(row[name], _ARRAYS.get(name, np.int32))
            automata.append((SuffixAutomaton(*(read(f.name) for f in fields(SuffixAutomaton))), row["items"]))
            for table, name in ((pairs, "pairs"), (single, "single")):
                table[read(name) >> np.uint64(64 - _TABLE_BITS)] = True
            shortest = min(shortest, row["shortest"])
        yield Matcher(automata, pairs, single, shortest), at + AUTOMATA >= count


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_covered: float = 1.0,
                              id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id",
                              item_text_column: str = "text") -> DataFrame:
    """Each document without the words that lie in a window of a benchmark item.

    Words are runs of letters, digits and anything beyond ASCII, with A to Z in lower case. A window is ``window``
    consecutive words of an item, or the whole item if it has fewer; an item without words has none. Returns every column
    of ``documents`` with the text cut, and ``n_words``, ``n_hit`` and ``items`` (sorted ids of the items found, as
    strings; an item with a null id counts as a hit but is not listed), one row for each row given. If more than the
    share ``most_covered`` of a document's words is hit, the whole text goes. A null text has no words and stays null.
    Columns of ``documents`` named like the three new ones are replaced.
    """
    spark, added = documents.sparkSession, ["n_words", "n_hit", "items"]
    ensure_checkpoint_dir(spark)
    given = documents.drop(*added)
    kept = F.struct(*[F.col(f"`{c}`") for c in given.columns])
    state = given.select(kept.alias("row"), F.col(text_column).cast("string").alias("text"),
                         F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    for matcher, last in _matchers(benchmark, window, item_id_column, item_text_column):
        search = _search(spark.sparkContext.broadcast(matcher), most_covered if last else None)
        if last:
            state = state.mapInArrow(search, state.drop("spans").schema.add("n_words", "long").add("n_hit", "long"))
        else:
            state = state.mapInArrow(search, state.schema).checkpoint()
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in given.columns]
    return state.select(*columns, "n_words", "n_hit", "items")


def _search(matcher, most_covered: float | None):
    """A pass that adds the spans and items found; with ``most_covered``, it is the last and cuts all spans."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text", BATCH_BYTES):
            hashes, first = hashed_words(batch, "text", NOT_ALPHANUMERIC, True)
            spans, found = batch["spans"].to_pylist(), batch["items"].to_pylist()
            for start, end, names in matcher.value.search(hashes, first):
                i = int(np.searchsorted(first, start, "right")) - 1
                spans[i] = spans[i] or []
                spans[i].append({"start": start - first[i], "end": end - first[i]})
                found[i] = list({*(found[i] or ()), *(n for n in names if n is not None)})
            if most_covered is None:
                yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(spans, batch["spans"].type), pa.array(found, batch["items"].type)], schema=batch.schema)
            else:
                yield _cut(batch, np.diff(first), spans, found, most_covered)

    return search


def _cut(batch: pa.RecordBatch, counts: np.ndarray, spans: list[list[dict] | None], found: list[list[str] | None], most_covered: float) -> pa.RecordBatch:
    texts, hit = batch["text"], np.zeros(batch.num_rows, np.int64)
    touched = [i for i, s in enumerate(spans) if s]
    if touched:
        texts = texts.to_pylist()
        for i in touched:
            covered = np.zeros(counts[i] + 1, bool)
            for s in spans[i]:
                covered[s["start"] : s["end"]] = True
            hit[i] = covered.sum()
            texts[i] = "" if hit[i] > most_covered * counts[i] else _without(texts[i], covered)
        texts = pa.array(texts, pa.string())
    return pa.RecordBatch.from_arrays([batch["row"], texts, pa.array([sorted(x or ()) for x in found], batch["items"].type), pa.array(counts, pa.int64()), pa.array(hit)],
                                      names=["row", "text", "items", "n_words", "n_hit"])


def _without(text: str, covered: np.ndarray) -> str:
    """The text without the stretches from the first to the last word of each covered run."""
    words = split_words(pa.array([text]), NOT_ALPHANUMERIC, True)
    raw, out, at = text.encode(), [], 0
    for start, end in np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0)).reshape(-1, 2).tolist():
        out.append(raw[at : words.starts[start]])
        at = int(words.ends[end - 1])
    return b"".join([*out, raw[at:]]).decode()
