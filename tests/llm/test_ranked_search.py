"""Ranked documents against scores computed one by one."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kirana.llm import ranked_search
from kirana.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plainly(documents, queries, k):
    held = [(i, Counter(terms(t))) for i, t in documents]
    n, all_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    out = []
    for item in {q for q, _ in queries}:
        wanted = {t for q, text in queries if q == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in wanted}
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * n // max(1, all_terms)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("documents_at_once, first", [(16_384, 256), (30, 2)])
def test_finds_what_all_scores_give(spark, monkeypatch, documents_at_once, first):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", documents_at_once)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 3000)
    rng = np.random.default_rng(1)
    vocabulary = [f"{a}{b}" for a in ("Gar", "él", "to", "x9", "ÄB") for b in ("", "a", "den", "7", "É", "ion")]
    chance = 1 / np.arange(1, 31)
    text = lambda size: " ".join(rng.choice(vocabulary, size, p=chance / chance.sum()))
    documents = [(i, text(int(rng.integers(0, 60)))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, " -- "), (303, documents[5][1]), (5, documents[5][1]), (None, "garden garden"), (304, text(150_000))]
    queries = [(i, text(int(rng.integers(1, 40)))) for i in range(40)] + [(40, None), (41, "!"), (42, "nowhere"), (3, "x9den"), (3, "x9den"), (None, "garden")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, doc_id string")
    got = rank_documents(docs, asked, 20)
    assert sorted(map(tuple, got.collect()), key=str) == plainly(documents, queries, 20)
    assert rank_documents(docs.limit(0), asked, 20).count() == rank_documents(docs, asked.limit(0), 20).count() == 0
