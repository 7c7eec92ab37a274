"""The quality classifier on small made-up texts: held-out accuracy, features against a plain version, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tessera.llm import quality_model


def _rows(rng: random.Random) -> list[tuple[int, str, int]]:
    """Prose of invented words, and noise: upper case, signs after words, or one word over and over."""
    rows = []
    for i in range(600):
        words = ["".join(rng.choices(["ka", "lo", "mi", "ra", "st", "en"], k=rng.randrange(1, 4))) for _ in range(60)]
        good = i % 3 > 0
        if not good:
            kind = rng.randrange(3)
            words = [w.upper() + "!!" for w in words] if kind == 0 else [w + "###" for w in words] if kind == 1 else words[:1] * 60
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = _rows(random.Random(4))
    docs = spark.createDataFrame([(i, text, i) for i, text, _ in rows] + [(900, None, 0), (901, "", 0), (902, " \n", 0), (903, "Mika " * 400_000, 0)],
                                 "doc_id bigint, text string, score bigint")
    labels = spark.createDataFrame([(i, q if i % 7 else None) for i, _, q in rows if i % 5] + [(900, 1), (5000, 0)], "doc_id bigint, quality int")
    model = quality_model.train(docs, labels)
    found = {row.doc_id: row.score for row in quality_model.score(docs, model).collect()}
    assert len(found) == len(rows) + 4 and all(0 <= x <= 1 for x in found.values())
    held = [(found[i] >= 0.5) == bool(q) for i, _, q in rows if i % 5 == 0]
    assert sum(held) >= 0.97 * len(held)
    assert found[900] == found[901] == found[902] and found[903] < 0.5
    again = quality_model.train(docs.repartition(7), labels)
    assert np.allclose(again.weights, model.weights, atol=1e-5)


def test_scores_are_those_of_the_bags():
    """Scoring by word gives what the averaged shares of all buckets give."""
    texts = pa.array(["one two  two three", "", None, "ünë\tЖук 漢字", "x"])
    weights = np.random.default_rng(1).normal(size=quality_model.BUCKETS)
    model = quality_model.QualityModel(weights, 0.25)
    expected = [1 / (1 + np.exp(-0.25 - share @ model.weights[bucket])) for bucket, share in quality_model._bags(texts)]
    assert np.allclose(np.concatenate(list(model.scores(texts))), expected)


def test_features_of_a_word():
    buckets, first = quality_model._buckets(["ab", "c", "ab"])
    assert np.diff(first).tolist() == [1 + 3 + 3 + 2, 1 + 2 + 2 + 1, 9]
    assert sorted(buckets[:9]) == sorted(buckets[15:])


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality_model.train(docs, none)
    assert quality_model.score(docs, model).first().score == 0.5
    assert quality_model.score(docs.limit(0), model).count() == 0
