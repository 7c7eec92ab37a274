"""Quality scores from learned subword embeddings.

Each word, and each of its character n-grams, has a hashed vector. A document is
the average over its words, and a softmax turns that into the odds of good
quality. Vectors and softmax are learned together by stochastic gradient descent.
Case and punctuation stay in the words, and a word beside itself is marked,
because they tell noise from prose.

Between the average and the odds all is linear, so a fitted model comes down to
one weight per bucket, and a document's score to the mean weight of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.repeats import U64, PrefixHashes, mix
from tessera.llm.words import blocks, sums_by_text

#: Vectors for all words and n-grams; those with equal hashes share one.
BUCKETS = 1 << 16
NGRAM_SIZES = (1, 2, 3)
#: Labelled documents that the model is fitted on, at most about.
FIT_ROWS = 6_000
_DIMS, _EPOCHS, _BATCH, _RATE = 8, 8, 32, 8.0
#: Follows a word that stands beside itself.
_AGAIN = "↻"


def _buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and its n-grams, blanks at its ends included, and where those of each word start."""
    signs = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = np.flatnonzero(signs == 32)
    hashes, place = PrefixHashes(mix(signs.astype(U64) + U64(1))), np.arange(len(signs))
    word = np.searchsorted(blank, place, side="right") - 1
    close = np.append(blank, len(signs))[word + 1]
    found, of_word = [hashes.of(blank[:-1], blank[1:] + 1)], [np.arange(len(words))]
    for size in NGRAM_SIZES:
        start = np.flatnonzero(place + size - 1 <= close)
        start = start[(start + size <= len(signs)) & (word[start] < len(words))]
        found.append(hashes.of(start, start + size))
        of_word.append(word[start])
    of_word = np.concatenate(of_word)
    order = np.argsort(of_word, kind="stable")
    return ((np.concatenate(found) % U64(BUCKETS)).astype(np.int64)[order],
            np.searchsorted(of_word[order], np.arange(len(words) + 1)))


def _worded(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the code of each word in turn, and where each text's words start and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    worded = pc.not_equal(flat, "")
    cuts = np.concatenate([[0], np.cumsum(worded.to_numpy(zero_copy_only=False))])[lists.offsets.to_numpy()]
    coded = flat.filter(worded).dictionary_encode()
    codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    again[cuts[:-1][cuts[:-1] < len(codes)]] = False
    return [*words, _AGAIN], np.where(again, len(words), codes), cuts


def _bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text and their shares, which add up to 1."""
    for block in blocks(texts):
        words, codes, cuts = _worded(block)
        buckets, first = _buckets(words)
        for start, end in zip(cuts[:-1], cuts[1:]):
            own, times = np.unique(codes[start:end], return_counts=True)
            size = first[own + 1] - first[own]
            at = np.repeat(first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
            share = np.bincount(buckets[at], np.repeat(times / size, size)) / max(1, end - start)
            yield np.flatnonzero(share), share[share > 0]


def fit_weights(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """One weight per bucket, and a bias, that give the log odds of label 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, _DIMS)) / _DIMS
    out, bias = np.zeros((_DIMS, 2)), np.zeros(2)
    steps = _EPOCHS * -(-len(bags) // _BATCH)
    step = 0
    for _ in range(_EPOCHS):
        order = rng.permutation(len(bags))
        for begin in range(0, len(bags), _BATCH):
            chosen = order[begin:begin + _BATCH]
            size = np.array([len(bags[i][0]) for i in chosen])
            row = np.repeat(np.arange(len(chosen)), size)
            bucket, share = (np.concatenate([bags[i][part] for i in chosen]) for part in (0, 1))
            seen, column = np.unique(bucket, return_inverse=True)
            shares = np.zeros((len(chosen), len(seen)))
            shares[row, column] = share
            hidden = shares @ vectors[seen]
            odds = np.exp(hidden @ out + bias)
            error = odds / odds.sum(axis=1, keepdims=True) - np.eye(2)[labels[chosen]]
            rate = _RATE * (1 - step / steps) / len(chosen)
            back = error @ out.T
            out -= rate * hidden.T @ error
            bias -= rate * error.sum(axis=0)
            vectors[seen] -= rate * shares.T @ back
            step += 1
    return vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


class QualityModel:
    """Log odds of good quality: a ``bias`` and the mean weight of a text's words."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Probabilities of label 1, block by block."""
        for block in blocks(texts):
            words, codes, cuts = _worded(block)
            buckets, first = _buckets(words)
            own = sums_by_text(self.weights[buckets].astype(float), first) / np.diff(first)
            yield 0.5 * (1 + np.tanh(0.5 * (self.bias + sums_by_text(own[codes], cuts) / np.maximum(1, np.diff(cuts)))))


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on about ``fit_rows`` labelled documents at most, chosen by hash.

    ``labels`` says ``quality`` 0 or 1 for a ``doc_id``; of repeated ones the higher counts. Null texts and labels teach
    nothing. Without any label every score is a half.
    """
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    share = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = list(_bags(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("quality"), pa.array([bucket for bucket, _ in bags], pa.list_(pa.int32())),
                 pa.array([share for _, share in bags], pa.list_(pa.float32()))], ["place", "quality", "buckets", "shares"])

    # only the few chosen labels travel to the texts
    rows = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
            .select(F.xxhash64("doc_id", "text").alias("place"), "quality", "text")
            .mapInArrow(digest, "place bigint, quality int, buckets array<int>, shares array<float>").toArrow().sort_by("place"))
    columns = [[row.values.to_numpy() for row in rows.column(name)] for name in ("buckets", "shares")]
    return QualityModel(*fit_weights(list(zip(*columns)), rows.column("quality").to_numpy()))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every whole ``text``.

    A text that is null or has no words gets the bias of the model alone. Every row is scored by its own text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0), *shared.value.scores(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
