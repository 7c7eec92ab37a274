"""Language identification by known words, backing off to shorter character n-grams.

A word seen in training speaks for each language by its log frequency there. An
unseen word is judged by its longest character n-grams that training has seen.
The model is two sorted arrays of hashes, each beside one row of evidence per hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import blocks, letter_words, sums_by_text
from tessera.session import fresh_dir

UNKNOWN = "und"
NGRAM_SIZES = (4, 3, 2, 1)
#: Documents of each language that teach the model, at most about; it keeps every word and n-gram of theirs.
FIT_ROWS = 5_000
#: What one occurrence is worth before anything is seen.
_PRIOR = 0.5
#: Spark's ``xxhash64`` starts from this seed.
_SEED = 42
_BLOCK_BYTES = 2 << 20


def _hashes(parts: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(part, _SEED) for part in parts], np.uint64).view(np.int64)


class Evidence:
    """Log frequencies of hashed words or n-grams, relative to their mean over the languages."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        order = np.argsort(keys)
        logs = np.log((counts[order] + _PRIOR) / totals)
        self.keys = keys[order]
        self.logs = (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and the evidence of those."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), self.logs
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, self.logs[at[known]]


class LanguageModel:
    """What words say for each language."""

    def __init__(self, languages: list[str], words: Evidence, ngrams: Evidence):
        self.languages, self.words, self.ngrams = languages, words, ngrams

    def evidence(self, words: list[str]) -> np.ndarray:
        """One row for each word; zeros if none of its letters are known."""
        table = np.zeros((len(words), len(self.languages)), np.float32)
        known, found = self.words.of(_hashes(words))
        table[known] = found
        unseen = np.flatnonzero(~known)
        for size in NGRAM_SIZES:
            parts = [[words[i][at:at + size] for at in range(len(words[i]) - size + 1)] for i in unseen]
            owner = np.repeat(np.arange(len(unseen)), [len(own) for own in parts])
            known, found = self.ngrams.of(_hashes([part for own in parts for part in own]))
            cuts = np.searchsorted(owner[known], np.arange(len(unseen) + 1))
            seen = np.diff(cuts)
            table[unseen] = sums_by_text(found, cuts) / np.maximum(1, seen)[:, None]
            unseen = unseen[seen == 0]
        return table

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """Language and its probability for each text."""
        for block in blocks(texts, _BLOCK_BYTES):
            words, codes, cuts = letter_words(block)
            lettered = sums_by_text(np.array([word != "" for word in words], float)[codes], cuts) > 0
            for score, has_letters in zip(sums_by_text(self.evidence(words)[codes].astype(float), cuts), lettered):
                if not has_letters or not self.languages:
                    yield UNKNOWN, 0.0
                    continue
                odds = np.exp(score - score.max())
                yield self.languages[int(score.argmax())], float(odds.max() / odds.sum())


def train(docs: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Count the words and n-grams of about ``fit_rows`` documents of each ``lang``, or of all where there are fewer.

    Documents are drawn by a hash of their text. Rows without text or ``lang`` teach nothing.
    """
    spark = docs.sparkSession
    docs = docs.select("lang", "text").dropna()
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    languages, columns = sorted(sizes), [f"in_{i}" for i in range(len(sizes))]
    if not languages:
        none = Evidence(np.zeros(0, np.int64), np.zeros((0, 1)), np.ones(1))
        return LanguageModel([], none, none)
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, fit_rows / sizes[lang])]), F.col("lang"))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    words = drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    root = fresh_dir(spark, "language-counts")
    (words.groupBy("word").agg(*[F.count_if(F.col("lang") == name).alias(column)
                                 for name, column in zip(languages, columns)]).write.parquet(f"{root}/words"))
    counts = spark.read.parquet(f"{root}/words")
    length = F.length("word")
    grams = F.flatten(F.array(*[
        F.transform(F.when(length >= size, F.sequence(F.lit(1), length - size + 1)).otherwise(F.array().cast("array<int>")),
                    lambda at, size=size: F.substring("word", at, F.lit(size))) for size in NGRAM_SIZES]))
    ngrams = (counts.select(F.explode(grams).alias("ngram"), *columns).groupBy("ngram")
              .agg(*[F.sum(column).alias(column) for column in columns]))
    totals = np.array([total or 0 for total in counts.agg(*[F.sum(column) for column in columns]).first()], float) + 1

    def evidence(rows: DataFrame, key: str) -> Evidence:
        table = rows.select(F.xxhash64(key).alias("key"), *columns).toArrow()
        return Evidence(table["key"].to_numpy(), np.stack([table[column].to_numpy() for column in columns], axis=1), totals)

    return LanguageModel(languages, evidence(counts, "word"), evidence(ngrams, "ngram"))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every whole ``text``.

    A text that is null or has no letters is ``und`` with score 0; equal scores go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.predict(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([y for _, y in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
