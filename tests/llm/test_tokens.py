"""Encoding, packing and token counts, checked by encoding whole texts and by an exact round trip."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kirana.llm.packing import Limits, pack_documents
from kirana.llm.token_counts import context_limits, length_histogram, length_quantile
from kirana.llm.tokens import Encoder, tokenizer_path

# Invented texts with odd cases: combining marks, special tokens as text, contractions, other scripts, null.
ODD = ["It's THE end, isn't it?", "áb,c", "<|endoftext|> x <|ENDOFTEXT|>", None, "", " \n\t", "漢字 かな 12,5% e.g.", "x<|endoftext|>,y", "ΑΣ ΣΑΣ. ı İ", "é,è;a...b!!", " a b", "##$$ A$$$ an,&&&"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_whole_texts(name):
    encoder = Encoder(tokenizer_path(name=name))
    for texts in (ODD, ODD[:2] + ODD[3:], ["The,THE the."] * 3):
        ids, first = encoder.encode(pa.array(texts, pa.string()))
        want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == want
        assert encoder.lengths(pa.array(texts, pa.string())).tolist() == [len(w) for w in want]


def documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["the", "Thing,", "ouble"]) for _ in range(rng.choice([0, 3, 40, 300, 900, 5000])))) for i in range(150)]
    return rows + [(1000 + i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (7, "same id")]


@pytest.mark.parametrize("limits", [Limits(), Limits(512, 5, 300)])
def test_pieces_give_back_every_document(spark, limits):
    rows = documents(spark)
    frame = spark.createDataFrame([(i, t, "a prompt here", 1) for i, t in rows], "doc_id long, text string, prompt string, ids int").repartition(2)
    prompt = None if limits == Limits() else "prompt"
    pieces = pack_documents(frame, tokenizer_path(), limits, prompt_column=prompt).collect()
    encoder = Encoder(tokenizer_path())
    ids = lambda t: encoder.tokenizer.encode(t or "", add_special_tokens=False).ids
    lead = ids("a prompt here") if prompt else []
    want = Counter((i, tuple([*lead, *ids(t), 1])) for i, t in rows if i not in (7, None))
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        parts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        assert p.length == len(p.ids) // 4 > 0
    assert Counter((i, tuple(x for _, ids in sorted(p) for x in ids)) for i, p in parts.items() if i not in (7, None)) == want
    for each in sequences.values():
        each.sort(key=lambda p: p.offset)
        total = sum(p.length for p in each)
        assert [p.offset for p in each] == np.cumsum([0, *(p.length for p in each)])[:-1].tolist()
        assert total == limits.tokens or total & (total - 1) == 0 and total < limits.tokens
        assert len(each) <= limits.segments
        assert sum(max(0, p.start + p.length - max(p.start, len(lead))) for p in each) <= limits.loss_tokens
    if limits == Limits():
        assert sum(sum(p.length for p in s) < 2048 for s in sequences.values()) <= 22  # eleven for each task


def test_limits_match_sums_over_documents(spark):
    rows = documents(spark)
    lengths = [len(Encoder(tokenizer_path()).tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    limits = context_limits(length_histogram(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path()))
    for r in limits.collect():
        within = [n for n in lengths if n <= r.tokens]
        assert (r.documents, r.documents_within, r.tokens_within) == (lengths.count(r.tokens), len(within), sum(within))
        assert r.documents_beyond == len(lengths) - len(within)
        assert r.tokens_truncated == sum(min(n, r.tokens) for n in lengths)
    assert length_quantile(limits, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert context_limits(length_histogram(spark.createDataFrame([], "text string"), tokenizer_path())).count() == 0
