"""Finding passages of a fixed length that occur twice or more in a corpus.

Each passage (window) of ``length`` symbols has an anchor: of all its runs of
``gram`` symbols the one with the least hash. Equal windows have equal anchors,
and consecutive windows mostly share one, so they go together as one stretch.
An anchor that occurs once has no repeated window. Of the others, each different
stretch goes as a string to the task of its anchor, from two of its places if it
has as many, and the task compares the windows of all its strings. So the strings
sent do not grow with the number of copies. Where an anchor has too many different
stretches for one task, those are cut into windows, which are dealt out by a hash
of the whole window and compared in the same way.

Hashes are 64-bit polynomials. They choose what to compare; only windows whose
strings are found equal count as repeated. Further copies of a stretch are told
by its hash and its anchor's together, 128 bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.llm.words import blocks
from tessera.session import fresh_dir

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
#: Windows hashed at a time; their places fill the last bits of the keys that rank them.
_CHUNK = 1 << 19
_PLACES = U64((1 << 21) - 1)
#: Strings of one anchor that a task compares; those of anchors with more are dealt out as single windows.
ANCHOR_STRETCHES = 2_000
#: Strings that one comparison takes together.
BUCKET_STRETCHES = 4_000
_FOUND = "key bigint, start bigint, windows bigint, anchor bigint, whole bigint"


@dataclass(frozen=True)
class PassageKind:
    """What passages are made of.

    ``symbols`` gives a block of texts as 64-bit symbol values and the cuts
    between texts; ``strings`` gives the stretches from ``start`` to ``end`` of
    one text, both as bytes; ``repeated`` takes such stretches with their numbers of
    windows and tells of all windows, in order, which occur more than once.
    """

    length: int
    gram: int
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    strings: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]]
    repeated: Callable[[list[bytes], np.ndarray], np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


class PrefixHashes:
    """The hash of any run of symbols, from the hashes of all prefixes."""

    _powers = np.ones((2, 1), U64)

    def __init__(self, values: np.ndarray):
        if len(values) >= self._powers.shape[1]:
            bases = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], U64)
            steps = np.repeat(bases, 1 << len(values).bit_length(), axis=1)
            steps[:, 0] = 1
            PrefixHashes._powers = np.multiply.accumulate(steps, axis=1)
        self._up, self._down = self._powers
        self._sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * self._up[:len(values)], out=self._sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[:len(self._sums)][start])


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    return np.minimum(x[:done - width], x[width - done:]) if done < width else x


def stretches(values: np.ndarray, cuts: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, start in it, number of windows, anchor and whole hash of each stretch of a block."""
    width = length - gram + 1
    text_of = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    for first in range(0, len(values) - length + 1, _CHUNK):
        part = values[first:first + _CHUNK + length - 1]
        n = len(part) - length + 1
        hashes = PrefixHashes(part)
        grams = hashes.of(slice(0, len(part) - gram + 1), slice(gram, None))
        anchor_at = _sliding_least((grams & ~_PLACES) | np.arange(len(grams), dtype=U64), width) & _PLACES
        text = text_of[first:first + n]
        inside = np.arange(first, first + n) + length <= cuts[text + 1]
        edge = (anchor_at[1:] != anchor_at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        start = np.concatenate([[0], np.flatnonzero(edge) + 1])
        end = np.append(start[1:], n)
        start, end = start[inside[start]], end[inside[start]]
        place = anchor_at[start].astype(np.int64)
        # the anchor's place in the stretch counts too: equal windows have it at equal places
        whole = hashes.of(start, end + length - 1) ^ mix((place - start).astype(U64) + U64(1))
        yield text[start], start + first - cuts[text[start]], end - start, grams[place], whole


def _found_batch(key, start, windows, anchor, whole) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(start), pa.array(windows), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
        ["key", "start", "windows", "anchor", "whole"])


def _all_stretches(docs: DataFrame, kind: PassageKind) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch.column("key").to_numpy(), 0
            for block in blocks(batch.column("text")):
                values, cuts = kind.symbols(block)
                for text, *rest in stretches(values, cuts, kind.length, kind.gram):
                    yield _found_batch(keys[done + text], *rest)
                done += len(block)

    return docs.mapInArrow(find, _FOUND)


def _with_repeated_anchors(found: DataFrame, path: str) -> DataFrame:
    """Stretches whose anchor occurs twice or more.

    The anchors are written to ``path`` first: both sides of the join are then
    dealt anew, so that Spark can split the rows of a frequent anchor.
    """
    found.groupBy("anchor").count().where("count > 1").select("anchor").write.parquet(path)
    return found.join(found.sparkSession.read.parquet(path), "anchor")


def _two_places(rows: DataFrame, group: list[str], place: list[str]) -> DataFrame:
    """The first and the last place of each group (one row if they are the same), and ``times``, its number of rows."""
    at = F.struct(*place)
    ends = rows.groupBy(*group).agg(F.count("*").alias("times"), F.min(at).alias("first"), F.max(at).alias("last"))
    return ends.select(*group, "times", F.inline(F.array_distinct(F.array("first", "last"))))


def _strings(texts: DataFrame, places: DataFrame, on: list[str], kind: PassageKind) -> DataFrame:
    """The string at each of ``places`` (``start``, ``windows``, ``anchor``, ``whole``) in the ``text`` with equal ``on``."""
    marks = places.groupBy(*on).agg(F.collect_list(F.struct("start", "windows", "anchor", "whole")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column("text"), batch.column("marks")):
                start, windows = (own.values.field(name).to_numpy() for name in ("start", "windows"))
                strings = kind.strings(text.as_buffer().to_pybytes(), start, start + windows + kind.length - 1)
                yield pa.RecordBatch.from_arrays(
                    [own.values.field("anchor"), own.values.field("whole"), own.values.field("windows"), pa.array(strings, pa.binary())],
                    ["anchor", "whole", "windows", "text"])

    return texts.join(marks, on).select("text", "marks").mapInArrow(cut, "anchor bigint, whole bigint, windows bigint, text binary")


def _single_windows(strings: DataFrame, kind: PassageKind) -> DataFrame:
    """The hash of every window of each string, and its ``start`` there."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values, cuts = kind.symbols(batch.column("text"))
            windows = batch.column("windows").to_numpy()
            row = np.repeat(np.arange(len(windows)), windows)
            start = np.arange(len(row)) - (np.cumsum(windows) - windows)[row]
            at = cuts[row] + start
            window = PrefixHashes(values).of(at, at + kind.length).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor").take(pa.array(row)), batch.column("whole").take(pa.array(row)), pa.array(start), pa.array(window)],
                ["anchor", "whole", "start", "window"])

    return strings.mapInArrow(cut, "anchor bigint, whole bigint, start bigint, window bigint")


def _compared(strings: DataFrame, kind: PassageKind) -> DataFrame:
    """The place of the ``first`` and the ``last`` repeated window in each string that has any."""
    buckets = max(1, math.ceil(strings.count() / BUCKET_STRETCHES))

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        windows = bucket["windows"].to_numpy()
        repeated = kind.repeated(bucket["text"].to_list(), windows)
        row = np.repeat(np.arange(len(windows)), windows)[repeated]
        place = np.flatnonzero(repeated) - (np.cumsum(windows) - windows)[row]
        rows, first = np.unique(row, return_index=True)
        last = np.append(first[1:], len(row)) - 1
        return pd.DataFrame({"anchor": bucket["anchor"].to_numpy()[rows], "whole": bucket["whole"].to_numpy()[rows],
                             "first": place[first], "last": place[last]})

    return (strings.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
            .applyInPandas(compare, "anchor bigint, whole bigint, first bigint, last bigint"))


def _compared_by_window(strings: DataFrame, kind: PassageKind, path: str) -> DataFrame:
    """As ``_compared``, for anchors with too many strings for one task."""
    _single_windows(strings, kind).write.parquet(path)
    windows = strings.sparkSession.read.parquet(path)
    owner = [F.col("anchor").alias("of_anchor"), F.col("whole").alias("of_whole")]
    places = _two_places(windows, ["window"], ["anchor", "whole", "start"]).where("times > 1").select(
        *owner, "start", F.lit(1).cast("bigint").alias("windows"), F.col("window").alias("anchor"), F.col("window").alias("whole"))
    single = _strings(strings.select(*owner, "text"), places, ["of_anchor", "of_whole"], kind)
    single.write.parquet(f"{path}-strings")
    repeated = _compared(strings.sparkSession.read.parquet(f"{path}-strings"), kind).select(F.col("anchor").alias("window")).distinct()
    return (windows.join(repeated, "window").groupBy("anchor", "whole")
            .agg(F.min("start").alias("first"), F.max("start").alias("last")))


def repeated_spans(docs: DataFrame, kind: PassageKind) -> DataFrame:
    """Spans of symbols covered by windows that also start anywhere else in ``docs``.

    ``docs`` has a ``key`` for each text (rows with equal key have equal text)
    and the ``text``. Returns ``key`` and ``spans``, an array of ``start`` and
    ``end`` that may overlap; texts without a repeated window are left out.
    All windows of a stretch hold its anchor, so the repeated ones cover it without a gap.
    """
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "repeats")
    _with_repeated_anchors(_all_stretches(docs, kind), f"{root}/anchors").write.parquet(f"{root}/marks")
    marks = spark.read.parquet(f"{root}/marks")
    places = _two_places(marks, ["anchor", "whole"], ["key", "start", "windows"])
    _strings(docs, places, ["key"], kind).write.parquet(f"{root}/strings")
    strings = spark.read.parquet(f"{root}/strings")
    # few anchors can have this many strings; their list is written so that Spark knows its size before the join
    (strings.groupBy("anchor").count().where(F.col("count") > ANCHOR_STRETCHES).select("anchor").write.parquet(f"{root}/frequent"))
    frequent = spark.read.parquet(f"{root}/frequent")
    (_compared(strings.join(frequent, "anchor", "left_anti"), kind)
     .unionByName(_compared_by_window(strings.join(frequent, "anchor", "left_semi"), kind, f"{root}/windows"))
     .groupBy("anchor", "whole").agg(F.min("first").alias("first"), F.max("last").alias("last")).write.parquet(f"{root}/repeated"))
    # written as well, so that Spark can split the rows of a stretch that very many texts share
    repeated = spark.read.parquet(f"{root}/repeated")
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + kind.length).alias("end"))
    return marks.join(repeated, ["anchor", "whole"]).groupBy("key").agg(F.collect_list(span).alias("spans"))


def distinct_strings(strings: list[bytes], windows: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, Callable]:
    """Each different string once, its windows and how often it occurs, and a
    function that turns answers for their windows into answers for all."""
    code_of: dict[bytes, int] = {}
    code = np.array([code_of.setdefault(string, len(code_of)) for string in strings], np.int64)
    _, sample = np.unique(code, return_index=True)
    count = windows[sample]
    first = np.cumsum(count) - count

    def for_all(answers: np.ndarray) -> np.ndarray:
        return answers[np.repeat(first[code] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())]

    return list(code_of), count, np.bincount(code, minlength=len(code_of)), for_all


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in any of the (start, end) rows."""
    steps = np.bincount(spans[:, 0], minlength=size + 1) - np.bincount(spans[:, 1], minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def with_spans(docs: DataFrame, kind: PassageKind) -> DataFrame:
    """The ``text`` of each row, null as empty, its ``other`` columns, and the ``spans`` that repeat, null if none does."""
    other = F.struct(*[F.col(name) for name in docs.columns if name != "text"])
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), other.alias("other"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return keyed.join(repeated_spans(keyed.select("key", "text"), kind), "key", "left").drop("key")


def map_with_spans(docs: DataFrame, kind: PassageKind, cut: Callable[[bytes, np.ndarray | None], tuple], columns: str) -> DataFrame:
    """``other`` and the ``columns`` that ``cut`` makes of each text and its spans, as (start, end) rows or None."""
    made = T.StructType.fromDDL(columns)
    types = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                edges = np.stack([spans.values.field(name).to_numpy() for name in ("start", "end")], axis=1) if spans.is_valid else None
                rows.append(cut(text.as_buffer().to_pybytes(), edges))
            values = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column("other"), *(pa.array(x, t.type) for x, t in zip(values, types))],
                                             ["other", *types.names])

    found = with_spans(docs, kind).select("other", "text", "spans")
    return found.mapInArrow(run, T.StructType([found.schema["other"], *made.fields]))
