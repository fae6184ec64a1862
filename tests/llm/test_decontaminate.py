"""Benchmark passages against a search for each window in each document."""

import random
import re

import pytest

from kirana.llm import decontaminate
from kirana.llm.decontaminate import remove_benchmark_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("several", [False, True])
def test_hits_match_brute_force(spark, monkeypatch, several):
    if several:
        monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", 500)
        monkeypatch.setattr(decontaminate, "AUTOMATA", 2)
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "Bé", "c3", "d'e", "漢"]) + rng.choice(["", "x", "y"])
    items = [(i, " ".join(word() for _ in range(rng.choice([2, 4, 9, 10, 11, 15, 30])))) for i in range(30)]
    items += [(30, "only"), (31, None), (32, ""), (33, "...")] + items[:1] + [(None, "no id here"), (34, items[4][1])]
    docs = []
    for i in range(80):
        text = [word() for _ in range(rng.randrange(40))]
        if i % 2:
            text.insert(rng.randrange(len(text) + 1), (rng.choice(items)[1] or "").upper())
        docs.append((i, ", ".join(text), i, "old"))
    docs += [(80, None, 1, None), (81, "", 1, None), (None, "so no  id here!", 1, None), (4, docs[5][1], 1, None), (4, docs[5][1], 1, None)]
    windows = {}
    for i, text in items:
        w = words_of(text)
        for at in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[at : at + 10]), set()).add(i)
    want = []
    for i, text, n, _ in docs:
        w, hit, found = words_of(text), set(), set()
        for at in range(len(w)):
            for size in range(1, 11):
                if at + size <= len(w) and (ids := windows.get(tuple(w[at : at + size]))):
                    hit |= set(range(at, at + size))
                    found |= ids
        want.append((i, n, len(w), len(hit), sorted(map(str, found - {None})), [x for k, x in enumerate(w) if k not in hit]))
    got = remove_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string, row int, items string"), spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "text", "row", "n_words", "n_hit", "items"]
    rows = [(r.doc_id, r.row, r.n_words, r.n_hit, r["items"], words_of(r.text)) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert 20 < sum(r[3] > 0 for r in rows) < len(rows)


def test_much_covered_documents_go_whole_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(1, "x one two three four y"), (2, "one two three four a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "One two, three four")], "item_id long, text string")
    assert {r.doc_id: r.text.split() for r in remove_benchmark_passages(docs, items, most_covered=0.5).collect()} == {1: [], 2: list("abcdef")}
    assert remove_benchmark_passages(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in remove_benchmark_passages(docs, items.limit(0)).collect()} == {0}
