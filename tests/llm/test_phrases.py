"""Collocations of small made-up texts, against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import phrases


def _expected(rows: list[tuple], least: int, best: int) -> list[tuple]:
    times: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    times[lang or "und"][tuple(words[i:i + size])] += 1
    found = []
    for lang, count in times.items():
        frequent = {phrase: a for phrase, a in count.items() if a >= least}
        scored = []
        for phrase, a in frequent.items():
            around = [b for other, b in frequent.items() if len(other) > len(phrase) and b >= a
                      and any(other[i:i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))]
            if len(phrase) < 2 or around:
                continue
            n = total[lang]
            score, k = min((1000 * a * n // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize(("least", "best"), [(3, 40), (8, 1000)])
def test_phrases(spark, least, best):
    rng = random.Random(least)
    words = ["the", "of", "The", "é", "ÉA", "new", "york", "city", "a.b", "x\ty"] + [f"w{i}" for i in range(30)]
    rows: list[tuple] = [(None, None), (None, "Alone"), ("xa", ""), ("xa", " . ,\n"), ("yo", "same " * 300), (None, "in New York City, in new york city " * 9)]
    for i in range(240):
        text = "".join(rng.choice(words[:rng.choice([3, 9, 40])]) + rng.choice("     \n,.\t!") for _ in range(rng.randrange(90)))
        rows += [(rng.choice(["xa", "yo", None]), text)] * rng.choice([1, 1, 3])
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id bigint, lang string, text string, n bigint")
    got = sorted(tuple(row) for row in phrases.collocations(docs.repartition(5), least, best).collect())
    assert got == _expected(rows, least, best)
    assert {row[0] for row in got} == {"xa", "yo", "und"}


def test_exact_scores_of_large_counts(spark):
    """1000 times the product of both counts passes 64 bits where a phrase occurs a billion times."""
    counts = spark.createDataFrame([(3000000007, 9000000000000001, 3000000011, 3000000019)], "a bigint, n bigint, l bigint, r bigint")
    assert counts.selectExpr(phrases.SCORE_SQL).first()[0] == 1000 * 3000000007 * 9000000000000001 // (3000000011 * 3000000019)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    assert phrases.collocations(docs).count() == 0
