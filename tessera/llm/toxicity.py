"""Severity grades of toxic text by cumulative-link ordinal regression.

One weight per feature serves all grades; ordered thresholds cut the weighted
sum into grades. Features are words and word beginnings, so that an inflected
insult counts like its stem.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import blocks, letter_words, sums_by_text

STEM_SIZES = (4, 5, 6)
#: Labelled documents that the regression is fitted on, at most.
FIT_ROWS = 20_000
#: Features with the strongest tie to toxic documents that the model weighs.
FIT_FEATURES = 5_000
#: A feature is weighed if this many toxic documents have it, and they are most of those that do.
MIN_TOXIC_DOCS = 3
MIN_TOXIC_SHARE = 0.5
_STEPS, _RATE, _PENALTY = 400, 0.1, 1e-4


@dataclass
class SeverityModel:
    """Feature weights and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text the probabilities that its grade is above 0, 1, and so on."""
        weigh = self.weights.get
        for block in blocks(texts):
            words, codes, cuts = letter_words(block)
            own = np.array([sum(weigh(feature, 0.0) for feature in word_features(word)) for word in words])
            yield from _sigmoid(sums_by_text(own[codes], cuts)[:, None] - self.thresholds)


def word_features(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [f"{word}$", *(word[:size] for size in STEM_SIZES if len(word) >= size)]


def _found_by_text(texts: pa.Array, features_of: Callable[[str], list]) -> Iterator[list]:
    """For each text what ``features_of`` gives for its words, asked once for each distinct word of a block."""
    for block in blocks(texts):
        words, codes, cuts = letter_words(block)
        own = [features_of(word) if word else [] for word in words]
        marked = np.array([bool(x) for x in own], bool)[codes]
        for start, end in pairwise(cuts.tolist()):
            yield [x for code in codes[start:end][marked[start:end]].tolist() for x in own[code]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_thresholds(rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, grades: np.ndarray,
                   n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely proportional-odds model of a sparse count matrix."""
    top = int(grades.max())
    weights, first, gaps = np.zeros(n_features), np.array([1.0]), np.zeros(top - 1)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, first, gaps)]
    for step in range(1, _STEPS + 1):
        cuts = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        score = np.bincount(rows, counts * weights[columns], len(grades))
        upper, lower = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        likely = np.maximum(upper - lower, 1e-12)
        by_score = (1 - upper - lower) / len(grades)
        by_cut = (np.bincount(grades, -upper * (1 - upper) / likely, top + 1)[:top]
                  + np.bincount(grades, lower * (1 - lower) / likely, top + 1)[1:]) / len(grades)
        after = np.cumsum(by_cut[::-1])[::-1]
        slopes = (np.bincount(columns, counts * by_score[rows], n_features) + _PENALTY * weights,
                  after[:1], after[1:] * np.exp(gaps))
        for value, slope, (mean, square) in zip((weights, first, gaps), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            value -= _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights, np.concatenate([first, first + np.cumsum(np.exp(gaps))])


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> SeverityModel | None:
    """Fit on at most about ``fit_rows`` labelled documents, chosen by hash.

    ``labels`` says ``toxic`` 0 or 1. Toxic documents whose marked words are
    more than those of the median one get grade 2, the others grade 1. Returns
    None if the labels hold no toxic or no clean text.
    """
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # the few chosen labels travel to the texts, not the texts to them
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(set(own)) for own in _found_by_text(batch.column("text"), word_features)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                             ["toxic", "features"])

    toxic = F.sum("toxic")
    tied = (sample.select(F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(features, "toxic int, features array<string>")
            .select("toxic", F.explode("features").alias("feature")).groupBy("feature")
            .agg(toxic.alias("toxic_docs"), (toxic / F.count("*")).alias("share"))
            .where((F.col("toxic_docs") >= MIN_TOXIC_DOCS) & (F.col("share") >= MIN_TOXIC_SHARE))
            .orderBy(F.desc(F.col("toxic_docs") * F.col("share")), "feature").limit(FIT_FEATURES))
    place = {row.feature: i for i, row in enumerate(tied.collect())}
    shared = docs.sparkSession.sparkContext.broadcast(place)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_place = shared.value
        for batch in batches:
            found = list(_found_by_text(batch.column("text"), lambda word: [known_place[x] for x in word_features(word)
                                                                            if x in known_place]))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))],
                                             ["toxic", "found"])

    data = (sample.select(F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(marked, "toxic int, found array<int>").toPandas())
    grades = data["toxic"].to_numpy(np.int64)
    if not place or grades.min() == grades.max():
        return None
    size = data["found"].map(len).to_numpy(np.int64)
    grades = grades * np.where(size > np.median(size[grades == 1]), 2, 1)
    cells, counts = np.unique(np.repeat(np.arange(len(data)), size) * len(place) + np.concatenate(data["found"].to_list()).astype(np.int64),
                              return_counts=True)
    weights, thresholds = fit_thresholds(cells // len(place), cells % len(place), counts.astype(float), grades, len(place))
    return SeverityModel(dict(zip(place, weights.tolist())), thresholds)


def grade(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """``doc_id``, ``severity`` (the expected grade), ``toxic_probability`` and ``toxic`` (whether that is over a half).

    Every whole text is graded; null counts as empty. Without a model nothing is toxic and the numbers are null.
    """
    if model is None:
        null = F.lit(None).cast("double")
        return docs.select("doc_id", null.alias("severity"), null.alias("toxic_probability"), F.lit(False).alias("toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array(list(shared.value.above(batch.column("text")))).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0]),
                                              pa.array(above[:, 0] > 0.5)],
                                             ["doc_id", "severity", "toxic_probability", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, severity double, toxic_probability double, toxic boolean")
