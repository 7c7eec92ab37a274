"""Periodic runs of words on small made-up rows, against a plain search of every period."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm import word_runs


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // 4 + 1):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            extended = start and words[start - 1] == words[start + period - 1]
            if end - start >= max(6, 4 * period) and not extended:
                found.setdefault((start, end), period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _texts(rng: random.Random) -> list[str | None]:
    texts: list[str | None] = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "a " * 5000, "a b " * 700 + "c"]
    for _ in range(300):
        words: list[str] = []
        for _ in range(rng.randrange(5)):
            unit = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.randrange(1, 7))]
            words += unit * rng.randrange(1, 9) + unit[:rng.randrange(len(unit) + 1)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[-3:]


def test_runs_and_collapsed_texts(spark):
    texts = _texts(random.Random(5))
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, runs string")
    rows = {row.doc_id: row for row in word_runs.collapse_runs(docs.coalesce(2)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 5000, 1)] if i == 6 else [(0, 1400, 2)] if i == 7 else _plain_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in rows[i].runs] == runs
        assert (rows[i].n_words, rows[i].collapsed) == (len(words), " ".join(w for at, w in enumerate(words) if at not in gone))


def test_strongest_run(spark):
    schema = "runs array<struct<start: bigint, length: bigint, period: bigint>>"
    rows = [([(0, 9, 2), (20, 18, 4), (50, 9, 2)],), ([(5, 12, 3), (5, 8, 2), (3, 40, 10)],), ([],), ([(7, 12, 3), (7, 8, 2)],)]
    best = spark.createDataFrame(rows, schema).select(word_runs.strongest("runs").alias("run")).collect()
    assert [row.run and tuple(row.run) for row in best] == [(0, 9, 2), (3, 40, 10), None, (7, 8, 2)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert word_runs.collapse_runs(docs).agg(F.count("*")).first()[0] == 0
