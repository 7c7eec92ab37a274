"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark items and documents are reduced to lower-case words joined by single
spaces. A passage of ``WINDOW`` words of an item always holds one of the item's
consecutive seeds of half that length, so the automaton needs the seeds alone.
It reads each document once; each match is extended as far as document and item
agree, and kept if a whole window does.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Benchmark text that one automaton holds; a larger benchmark takes several passes over each document.
PATTERN_BYTES = 1 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A to Z and blanks all ASCII but letters and digits.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_RUNS = pa.list_(pa.struct([("item_id", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))


def fold_words(text: str | None) -> list[bytes]:
    """Words of digits, lower-cased A to Z and all characters above ASCII; null has none."""
    return (text or "").encode().translate(_FOLD).split()


class Benchmark:
    """Finds passages of benchmark items in lists of folded words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self._window, self._items = window, [(item_id, fold_words(text)) for item_id, text in items]
        half, seeds = (window + 1) // 2, defaultdict(list)
        for item, (_, own) in enumerate(self._items):
            size = half if len(own) >= window else len(own)
            for at in range(0, len(own) - size + 1, size) if own else ():
                seeds[b" ".join(own[at:at + size])].append((item, at))
        self._automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self._automaton.add_word(f" {seed.decode()} ", (seed.count(b" ") + 1, places))
        if seeds:
            self._automaton.make_automaton()

    def runs(self, text: list[bytes]) -> Iterator[tuple[str | None, int, int]]:
        """Item id, first and last word of each longest passage that the text shares with an item."""
        if not len(self._automaton):
            return
        joined, starts, seen = f" {b' '.join(text).decode()} ", None, {}
        for end, (size, places) in self._automaton.iter(joined):
            if starts is None:
                starts = np.cumsum([1, *(len(word.decode()) + 1 for word in text)])
            at = int(np.searchsorted(starts, end + 1)) - size
            for item, place in places:
                if seen.get((item, at - place), -1) >= at:
                    continue
                item_id, own = self._items[item]
                first, last = at, at + size
                while first and first - at + place and text[first - 1] == own[first - 1 - at + place]:
                    first -= 1
                while last < len(text) and last - at + place < len(own) and text[last] == own[last - at + place]:
                    last += 1
                seen[item, at - place] = last - 1
                if last - first >= min(self._window, len(own)):
                    yield item_id, first, last - 1


def contaminated() -> Column:
    """Verdict over the columns of ``benchmark_hits``: a twentieth of the words or more are in hits."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def _covered(runs: list[dict], n_words: int) -> np.ndarray:
    steps = np.zeros(n_words + 1, np.int64)
    for run in runs:
        steps[run["first"]] += 1
        steps[run["last"] + 1] -= 1
    return np.cumsum(steps[:-1]) > 0


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """Where whole documents repeat ``window`` consecutive words of a benchmark item.

    Items with fewer words count when they occur whole; texts without words, or
    null, neither hit nor are hit. Returns per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words in hits), ``item_ids`` (distinct, sorted as
    strings; null ids are left out) and ``spans`` (``start`` and ``end`` of each
    hit in characters of the original text).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / pattern_bytes))

    def search(shared, final: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Benchmark(shared.value, window)
            for batch in batches:
                texts, rows = batch.column("text").to_pylist(), []
                for text, found in zip(texts, batch.column("runs").to_pylist()):
                    folded = fold_words(text)
                    found = found + [dict(zip(("item_id", "first", "last"), x)) for x in finder.runs(folded)]
                    rows.append((len(folded), found))
                if not final:
                    yield batch.set_column(2, "runs", pa.array([found for _, found in rows], _RUNS))
                    continue
                hits = [_covered(found, n) if found else None for n, found in rows]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"),
                    pa.array([n for n, _ in rows], pa.int64()),
                    pa.array([0 if hit is None else int(hit.sum()) for hit in hits], pa.int64()),
                    pa.array([sorted({x["item_id"] for x in found} - {None}) for _, found in rows], pa.list_(pa.string())),
                    pa.array([[] if hit is None else _spans(text, hit) for text, hit in zip(texts, hits)],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "n_words", "n_hit", "item_ids", "spans"])
        return run

    out = docs.select("doc_id", "text", F.array().cast("array<struct<item_id:string,first:bigint,last:bigint>>").alias("runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part])
        final = k == passes - 1
        out = out.mapInArrow(search(shared, final), (
            f"doc_id {kind}, n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start:bigint,end:bigint>>"
            if final else out.schema))
    return out


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Characters from the first to the last word of each run of hit words."""
    places = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.reshape(-1, 2)]
