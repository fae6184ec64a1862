"""The ready-made queries against plain versions of what they return, on small invented tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kirana.llm import queries
from kirana.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    word = lambda: rng.choice(["Ash", "birch", "cedar", "élm", "fir,", "Gum"]) + str(rng.randrange(60))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.choice([6, 12, 20]))) for i in range(12)]
    passage = text(60)
    rows = [(i, f"{text(rng.randrange(80))} {rng.choice([passage, items[i % 12][1], ''])} {text(5)}") for i in range(90)]
    rows += [(90, None), (91, ""), (92, rows[3][1]), (93, rows[3][1] + " more"), (94, "only three words"), (95, "only three words")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, dict(rows), dict(items)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates(spark, folder):
    path, rows, _ = folder
    sets = {}
    for i, text in rows.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in rows}
    for a in rows:
        for b in rows:
            if sets[a] and a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicates(spark, path).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in rows}
    assert not got[92][2] and not got[95][2]


def test_benchmark_hits(spark, folder):
    path, rows, items = folder
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    want = {}
    for i, text in rows.items():
        own, hit, found = words(text), set(), set()
        for item, of in items.items():
            w = words(of)
            size = min(10, len(w))
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)}
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        want[i] = (len(own), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    assert {r[0]: tuple(r[1:]) for r in queries.benchmark_hits(spark, path).collect()} == want
    assert sum(w[4] for w in want.values()) > 20


def test_passages_removed(spark, folder):
    path, rows, _ = folder
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows.items()}
    first = {}
    for i, w in sorted(words.items()):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(w), len(gone), digest(" ".join(x for j, x in enumerate(w) if j not in gone)))
    assert {r[0]: tuple(r[1:]) for r in queries.passages_removed(spark, path).collect()} == want
    assert sum(w[1] > 0 for w in want.values()) > 10


def test_packed_sequences(spark, folder):
    path, rows, _ = folder
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in rows.items()}
    next_id, filled = dict.fromkeys(rows, 0), {}
    for r in queries.packed_sequences(spark, path).orderBy("doc_id", "start").collect():
        assert r.start == next_id[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        next_id[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert next_id == {i: len(x) for i, x in ids.items()}
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1].tolist()] and sum(n for _, n in pieces) <= 2048


def test_held_out_documents_go_by_their_id(spark, folder):
    path, rows, _ = folder
    assert {r.doc_id: r.held_out for r in queries.text_probabilities(spark, path).collect()} == {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in rows}
