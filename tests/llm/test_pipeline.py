"""The stages of the corpus pipeline, one by one and together, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(seed: int, sentences: int = 14) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ra", "sten", "ulo"], k=rng.randrange(1, 5))) for _ in range(11 * sentences)]
    return " ".join(" ".join(words[i:i + 11]).capitalize() + "." for i in range(0, len(words), 11))


@pytest.fixture(scope="module")
def documents(spark):
    texts = {1: _prose(1), 2: _prose(2), 3: _prose(2) + " One more end.", 4: "Home | Shop | Help\n" * 30, 5: None,
             6: _prose(6) + " " + _prose(60, 5), 7: _prose(7) + " " + _prose(60, 5), 8: _prose(8, 3) + " " + _prose(80, 5)}
    rows = [(i, text, "en", "x", len(text or "")) for i, text in texts.items()] + [(None, _prose(9), None, None, None)] * 2
    return spark.createDataFrame(rows + rows[:1] * 2, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", _prose(80, 5))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _texts(df) -> list[tuple]:
    return sorted(((row.doc_id or 0, row.text) for row in df.collect()), key=str)


def test_line_rules(spark, documents, folder):
    kept = pipeline.clean_lines(spark, documents, folder)
    assert kept.columns == documents.columns
    assert [i for i, _ in _texts(kept)] == [0, 0, 1, 1, 1, 2, 3, 6, 7, 8]


def test_near_copies_and_rows_delivered_twice(spark, documents, folder):
    kept = pipeline.keep_one_of_near_copies(spark, documents, folder)
    assert kept.columns == documents.columns
    assert [i for i, _ in _texts(kept)] == [0, 1, 2, 4, 5, 6, 7, 8]


def test_repeated_text(spark, documents, folder):
    once = documents.where("doc_id in (1, 6, 7)").dropDuplicates(["doc_id"])
    left = pipeline.remove_repeats(spark, once, folder)
    assert left.columns == documents.columns
    found = dict(_texts(left))
    assert found[1] == _prose(1) and all(_prose(i).startswith(found[i]) and len(found[i]) > len(_prose(i)) - 9 for i in (6, 7))


def test_benchmark_copies(spark, documents, folder):
    assert [i for i, _ in _texts(pipeline.remove_benchmark_copies(spark, documents, folder))] == [0, 0, 1, 1, 1, 2, 3, 4, 5, 6, 7]


def test_whole_pipeline(spark, documents, folder):
    """Every clean document is packed with its text, however often it was delivered."""
    packed = pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id or 0 for row in packed) == [0, 1, 2, 6, 7]
    assert all(row.length > 50 for row in packed)
    assert [name for name, _ in pipeline.STAGES][-1] == "sequence packing"
