"""Passage and line deduplication against plain brute-force versions."""

import random
import re

import pytest

from kirana.llm import substring_dedup
from kirana.llm.line_dedup import remove_repeated_lines
from kirana.llm.repeats import identified
from kirana.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, words string, spans int"


def made_up_texts(seed: int) -> list[tuple]:
    """Texts invented for the test: random words with shared passages, copies, odd white space, nulls and empties."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bb", "ccc", "é", "漢字", "x,", "Y"]) + str(rng.randrange(40))
    shared = [[word() for _ in range(rng.randrange(8, 70))] for _ in range(4)]
    rows = []
    for i in range(60):
        words = [word() for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        rows.append((i, "".join(w + rng.choice([" ", "\n", "\t ", " ", "\x0b"]) for w in words), "same", 1))
    rows += [(60, None, None, None), (61, "", "x", None), (62, "z " * 300, "x", 2), (63, "z " * 200, "x", 2)]
    rows += [(64, rows[3][1], "copy", 1), (64, rows[3][1], "copy", 1), (3, rows[5][1], "same id", 1), (None, rows[5][1], "no id", 1)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size, frequent", [(12, 64), (50, 64), (12, 2)])
def test_passages_match_brute_force(spark, monkeypatch, size, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    rows = made_up_texts(size)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _, _ in rows]
    least = {}
    for (i, *_), w in zip(rows, words):
        for at in range(len(w) - size + 1):
            if i is not None:
                least[tuple(w[at : at + size])] = min(i, least.get(tuple(w[at : at + size]), i))
    want = []
    for (i, *_), w in zip(rows, words):
        gone = {k for at in range(len(w) - size + 1) if i is not None and least[tuple(w[at : at + size])] < i for k in range(at, at + size)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), size).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(x[2] for x in want) > 100


def test_lines_match_brute_force(spark):
    rng = random.Random(5)
    line = lambda: rng.choice(["one", "two", " three", "vier é", "\t"]) + str(rng.randrange(5))
    block = [line() for _ in range(7)]
    rows = [(i, "\n".join([line() for _ in range(rng.randrange(6))] + block[rng.randrange(5) :] + [""] * rng.randrange(2) + [line()]), None, 0) for i in range(50)]
    rows += [(50, None, None, None), (51, "", None, None), (52, "\n\n", None, None), (53, "ab\n" * 9, None, 1), (None, rows[1][1], None, 1), (7, rows[7][1], None, 1), (7, rows[8][1], None, 1)]
    lines = [[x for x in (t or "").split("\n") if x] for _, t, *_ in rows]
    first = {}
    hashes = {(r.doc_id, r.text): r.h for r in spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id", "text", "xxhash64(text) h").collect()}
    for (i, t, *_), x in zip(rows, lines):
        for at in range(len(x) - 2):
            if i is not None:
                key, here = tuple(x[at : at + 3]), (i, hashes[i, t], at)
                first[key] = min(here, first.get(key, here))
    want = []
    for (i, t, *_), x in zip(rows, lines):
        gone = {k for at in range(len(x) - 2) if i is not None and first[tuple(x[at : at + 3])] != (i, hashes[i, t], at) for k in range(at, at + 3)}
        want.append((i, "\n".join(y for k, y in enumerate(x) if k not in gone) if gone else t, None, len(x), len(gone)))
    table = spark.createDataFrame([(*r[:2], None, 5) for r in rows], "doc_id long, text string, row string, n_removed int")
    got = remove_repeated_lines(table.repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_windows_around_a_common_line_are_spread(spark):
    """A line that every text holds gives its neighbourhood one anchor, but not one task."""
    rng = random.Random(9)
    some = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(40))
    line = some()
    rows = [(i, f"{some()} {line} {some()}") for i in range(2000)]
    rows[7] = (7, rows[1500][1])
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(50)
    runs = substring_dedup.candidate_runs(identified(documents)).groupBy("key").sum("windows").collect()
    assert sum(r[1] for r in runs) > 50_000 and max(r[1] for r in runs) < 1000
    assert [(r.doc_id, r.n_removed) for r in remove_repeated_passages(documents).where("n_removed > 0").collect()] == [(1500, 120)]


def test_very_long_texts(spark):
    once = " ".join(map(str, range(400_000)))
    rows = spark.createDataFrame([(1, once), (2, "x " + once[: 2_000_000]), (3, once[-300:])], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(rows).collect()}
    words = len(once[:2_000_000].split())
    assert got == {1: (400_000, 0), 2: (words + 1, words - (once[1_999_999] != " " and once[2_000_000] != " ")), 3: (43, 0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == remove_repeated_lines(none).count() == 0
