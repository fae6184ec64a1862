"""The language model against plain dictionaries, and its sequences against sorted lists."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.llm import language_model
from kirana.llm.language_model import EliasFano, Trie, language_model_scores


@pytest.mark.parametrize("top", [5, 1000, 2**30, 2**47])
def test_sequence_finds_what_it_holds(top):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, top, 3000).astype(np.uint64))
    asked = np.concatenate([values, rng.integers(0, 2 * top, 3000).astype(np.uint64), np.array([0, top], np.uint64)])
    want = [values.tolist().index(x) if x in set(values.tolist()) else -1 for x in asked.tolist()]
    assert EliasFano.encode(values).find(asked).tolist() == want
    assert EliasFano.encode(values[:0]).find(asked[:3]).tolist() == [-1] * 3


def test_trie_keeps_counts(tmp_path):
    keys = np.unique(np.random.default_rng(2).integers(0, 2**48, 5000).astype(np.uint64) & np.uint64(0x000FC00FFFFF))
    counts = np.arange(len(keys)) + 1
    counts[-3:] = 800_000, 20_000_000, 10**15
    Trie.write(str(tmp_path), keys, counts)
    codes = Trie(str(tmp_path)).look_up(np.concatenate([keys, keys + np.uint64(1 << 20)]))
    held = language_model.LEVELS[codes[: len(keys)]]
    assert (held <= counts).all() and (held >= counts / 1.002).all() and (held[:-3] == counts[:-3]).all()
    assert not codes[len(keys):][~np.isin(keys + np.uint64(1 << 20), keys)].any()


def test_successors_of_a_frequent_word_are_told_apart():
    successors = np.unique(np.random.default_rng(3).integers(0, 2**64, 2_000_000, np.uint64))
    keys = language_model._pair_keys(successors, np.full(len(successors), successors[0]))
    assert len(np.unique(keys)) > len(successors) - 500


def test_scores_match_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 4000)
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["The", "cat", "é", "sat.", f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(60)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, " \n"), (None, "the cat"), (7, "same id"), (8, rows[8][1])]
    learned = lambda i: i is not None and i % 10 != 0
    texts = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t in rows]
    words, pairs = Counter(), Counter()
    for (i, _), t in zip(rows, texts):
        if learned(i):
            words.update(t)
            pairs.update(zip([0, *t], t))
    n, v, d = sum(words.values()), len(words), sum(learned(i) for i, _ in rows)
    plain = lambda w: (words[w] + 0.1) / (n + 0.1 * (v + 1))
    want = []
    for (i, _), t in zip(rows, texts):
        score = 0
        for u, w in zip([0, *t], t):
            context = d if u == 0 else words[u]
            score += math.log10((pairs[u, w] + 500 * plain(w)) / (context + 500))
        want.append((i, learned(i), len(t), sum(words[w] > 0 for w in t), n, sum(math.log10(plain(w)) for w in t), score))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    got = language_model_scores(table, F.col("doc_id") % 10 != 0).collect()
    for a, b in zip(sorted(got, key=lambda r: (str(r[0]), r[6])), sorted(want, key=lambda r: (str(r[0]), r[6]))):
        assert tuple(a[:5]) == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)
    assert len(got) == len(want)
    assert language_model_scores(table.limit(0), F.lit(True)).count() == 0
    assert language_model_scores(table, F.lit(False)).count() == len(rows)
