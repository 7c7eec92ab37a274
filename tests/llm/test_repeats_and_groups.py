"""Duplicate removal against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from tessera.llm import near_dedup, passage_dedup, repeats, suffix_dedup

SCHEMA = "doc_id bigint, text string, kept string"


def _texts(seed: int = 1) -> list[str | None]:
    """Made-up words: copies, near copies, shared passages, a periodic text, odd white space and nulls."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeénost") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    one = [rng.choice(words) for _ in range(300)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    near = [" ".join(w if rng.random() > 0.01 else "x" for w in one) for _ in range(12)]
    own = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(12)]
    return [None, "", " \n ", "one two", "One  two", " ".join(one), " ".join(one), *near, *own,
            *(f"{a} {passage}\n{b}" for a, b in zip(own, own[1:])), "ab " * 300, "é" * 350, passage.upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _covered(texts: list, length: int) -> list[list[bool]]:
    times = Counter(tuple(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if times[tuple(t[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        out.append(gone)
    return out


def _check_bytes(docs):
    texts = [(text or "").encode() for text in _texts()]
    got = {row.other.doc_id: row for row in suffix_dedup.remove_repeated_bytes(docs).collect()}
    for i, (data, gone) in enumerate(zip(texts, _covered(texts, 200))):
        kept = bytes(b for b, out in zip(data, gone) if not out)
        runs = sum(out and not before for out, before in zip(gone, [False, *gone]))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
        assert got[i].other.kept == "clash"


def test_repeated_bytes(docs):
    _check_bytes(docs)


def test_repeated_bytes_of_frequent_anchors(docs, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_STRETCHES", 3)
    _check_bytes(docs)


def test_repeated_passages(docs):
    texts = [(text or "").encode().split() for text in _texts()]
    got = {row.other.doc_id: row for row in passage_dedup.remove_repeated_passages(docs).collect()}
    for i, (words, gone) in enumerate(zip(texts, _covered(texts, 35))):
        kept = b" ".join(w for w, out in zip(words, gone) if not out).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), sum(gone), kept)


@pytest.mark.parametrize("block, percent", [(2_000, 85), (4, 85), (2_000, 80)])
def test_near_duplicates(docs, monkeypatch, block, percent):
    monkeypatch.setattr(near_dedup, "GROUP_BLOCK", block)
    sets = []
    for text in _texts():
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    first = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    first[i] = first[j] = min(first[i], first[j])
    got = {row.doc_id: row for row in near_dedup.near_duplicates(docs, percent).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(sets))] == [
        (len(own), first[i], first[i] == i) for i, own in enumerate(sets)]


def test_corpus_keeps_one_of_near_copies(spark):
    """Made-up texts of 200 words; four changed words leave 176 of 216 shingles in common, 81 percent."""
    words = [f"w{i}" for i in range(200)]
    changed = ["x" if i in (30, 70, 110, 150) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
