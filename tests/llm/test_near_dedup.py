"""Near-duplicate groups against all pairs of small invented tables."""

import random
import re

import pytest

from kirana.llm import near_dedup
from kirana.llm.components import components
from kirana.llm.near_dedup import near_duplicate_groups


def root(up, x):
    while up[x] != x:
        x = up[x]
    return x


@pytest.mark.parametrize("similarity,most", [(0.8, 1_000_000), (0.85, 20_000)])
def test_groups_match_all_pairs(spark, monkeypatch, similarity, most):
    monkeypatch.setattr(near_dedup, "REGION_SHINGLES", most)
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(5000)}é"
    rows = []
    for _ in range(30):
        base = [word() for _ in range(rng.choice([3, 5, 12, 80, 300]))]
        for _ in range(rng.choice([1, 2, 3, 40])):
            text = list(base)
            for _ in range(rng.randrange(1 + len(text) // 40)):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rng.shuffle(rows)
    rows = [(i, t, "x") for i, t in enumerate(rows)]
    rows += [(900, rows[0][1].upper(), None), (901, None, None), (902, "", None), (903, " \n", None), (None, rows[0][1], None), (5, rows[9][1], None), (5, rows[9][1], None)]
    sets = []
    for _, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    up = list(range(len(rows)))
    for i in range(len(rows)):
        for k in range(i):
            if None not in (rows[i][0], rows[k][0]) and sets[i] and sets[k] and 100 * len(sets[i] & sets[k]) >= round(100 * similarity) * len(sets[i] | sets[k]):
                up[root(up, i)] = root(up, k)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root(up, i)] = min(r[0], least.get(root(up, i), r[0]))
    want = [(r[0], len(sets[i]), least.get(root(up, i))) for i, r in enumerate(rows)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3), similarity).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == sorted(want, key=str)
    assert len({(r.doc_id, r.text_hash) for r in got if r["first"] and r.doc_id is not None}) == len(least)


def test_pairs_in_a_crowd_of_one_template(spark, monkeypatch):
    """All texts share a template and are just under the similarity to each other, but for fifty true pairs."""
    monkeypatch.setattr(near_dedup, "REGION_SHINGLES", 3000)
    rng = random.Random(9)
    template = [f"t{i}" for i in range(400)]

    def changed(text, places, mark):
        return [f"{mark}{i}" if i in places else w for i, w in enumerate(text)]

    rows = []
    for i in range(250):
        text = changed(template, set(rng.sample(range(5, 390, 10), 5)), f"a{i}x")
        rows.append((i, " ".join(text)))
        if i < 50:
            rows.append((1000 + i, " ".join(changed(text, set(range(20, 380, 60)), f"b{i}x"))))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    up = {i: i for i in sets}
    for i in sets:
        for k in sets:
            if i < k and 100 * len(sets[i] & sets[k]) >= 85 * len(sets[i] | sets[k]):
                up[max(root(up, i), root(up, k))] = min(root(up, i), root(up, k))
    want = {i: root(up, i) for i in sets}
    assert all(want[i] == want[1000 + i] for i in range(50)) and len(set(want.values())) > 150
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 0.85).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_long_chain_and_empty_table(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 200), (300, 250), (250, 300)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(101)} | {(250, 250), (300, 250)}
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
