"""Periodic runs of words, found in a grammar of the texts.

Re-Pair turns word ids into a grammar: neighbouring symbols that occur together
more than once become a new symbol, frequent pairs first, until no pair
repeats. Here every pass replaces all pairs that are more frequent than those
they overlap. What is left of each text is then joined two by two. A run lies
across the boundary of the smallest symbol that holds it, so the boundary of
each symbol is searched once, and what is found holds wherever the symbol
occurs. Runs that a symbol cuts short lie inside the whole run and fall away.

Stretches are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.repeats import U64, PrefixHashes, mix
from tessera.llm.words import blocks

#: A run repeats its period this often, and has this many words, at least.
TIMES, LEAST_WORDS = 4, 6
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _firsts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _repeated_pairs(symbols: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace, and of all that repeat, among the pairs at ``live``.

    A pair that repeats is replaced where it is more frequent than those it overlaps.
    """
    codes = symbols[live] * (symbols.max() + 1) + symbols[live + 1]
    numbers, _ = pd.factorize(codes)
    times = np.bincount(numbers)[numbers]
    live, codes, times = live[times > 1], codes[times > 1], times[times > 1]
    # equally frequent pairs go by a hash, or neighbours would wait for each other pass after pass
    weight = (times << 24) | (mix(codes.view(U64)) >> U64(40)).astype(np.int64) | 1
    # of the overlapping pairs in a stretch of equal symbols, every second one counts
    place = np.arange(len(live))
    beside = live[1:] == live[:-1] + 1
    same = np.concatenate([[False], beside & (codes[1:] == codes[:-1])])
    weight[(place - np.maximum.accumulate(np.where(same, 0, place))) % 2 == 1] = 0
    before = np.concatenate([[0], np.where(beside, weight[:-1], 0)])
    after = np.concatenate([np.where(beside, weight[1:], 0), [0]])
    return live[(weight > before) & (weight >= after)], live


def _neighbour_pairs(text_of: np.ndarray) -> np.ndarray:
    """Places of the first, third, ... symbol of each text that has a next one."""
    place, together = np.arange(len(text_of)), text_of[1:] == text_of[:-1]
    first = np.concatenate([[True], ~together])
    return np.flatnonzero(((place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0)[:-1] & together)


def grammar(words: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The symbols that Re-Pair makes of word ids, pass by pass, until one is left for each text.

    Yields the number of each occurrence's symbol, counted from 0 in each pass,
    and where the occurrence starts, is joined, and ends. Pairs never cross texts.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    live = np.flatnonzero(text_of[1:] == text_of[:-1])
    repeats = True
    while len(symbols) > 1:
        if repeats:
            at, live = _repeated_pairs(symbols, live)
            repeats = len(at) > 0
        if not repeats:
            at = _neighbour_pairs(text_of)
            if not len(at):
                return
        base = symbols.max() + 1
        made, _ = pd.factorize(symbols[at] * base + symbols[at + 1])
        yield made, starts[at], starts[at + 1], starts[at + 2]
        symbols[at] = base + made
        stay, fresh, again = np.ones(len(symbols), bool), np.zeros(len(symbols), bool), np.zeros(len(symbols), bool)
        stay[at + 1], fresh[at], again[live] = False, True, True
        symbols, text_of, starts = symbols[stay], text_of[stay], starts[np.append(stay, True)]
        # from now on a pair can repeat only if it did so far, or has a new symbol
        fresh, again = fresh[stay], again[stay]
        live = np.flatnonzero((again[:-1] | fresh[:-1] | fresh[1:]) & (text_of[1:] == text_of[:-1]))


def _same_length(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """For how many words, ``most`` at most, the text goes on alike from ``a`` and ``b``, forward or backward."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        size = (low + high + 1) // 2
        if step > 0:
            alike = hashes.of(a, a + size) == hashes.of(b, b + size)
        else:
            alike = hashes.of(a - size, a) == hashes.of(b - size, b)
        low, high = np.where(alike, size, low), np.where(alike, high, size - 1)
    return low


def _crossing(words: np.ndarray, hashes: PrefixHashes, left: np.ndarray, middle: np.ndarray,
              right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbol, start, end and period of the runs across the ``middle`` of each symbol, within the symbol.

    A run of four periods has two of them on one side of the middle, so the
    words there equal those one period further on.
    """
    periods = np.where(right - left >= LEAST_WORDS, (right - left) // TIMES, 0)
    symbol = np.repeat(np.arange(len(left)), periods)
    period = np.arange(len(symbol)) - _firsts(periods)[symbol] + 1
    found = []
    for side in (0, 1):
        start = middle[symbol] - 2 * period * side
        near = (start >= left[symbol]) & (start + 2 * period <= right[symbol])
        near = np.flatnonzero(near)
        near = near[words[start[near]] == words[start[near] + period[near]]]
        a, p, own = start[near], period[near], symbol[near]
        alike = hashes.of(a, a + p) == hashes.of(a + p, a + 2 * p)
        a, p, own = a[alike], p[alike], own[alike]
        end = a + p + _same_length(hashes, a, a + p, right[own] - a - p, 1)
        begin = a - _same_length(hashes, a, a + p, a - left[own], -1)
        whole = (end - begin >= np.maximum(LEAST_WORDS, TIMES * p)) & (begin < middle[own]) & (end > middle[own])
        found.append((own[whole], begin[whole], end[whole], p[whole]))
    own, begin, end, p = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((p, end, begin, own))
    own, begin, end, p = own[order], begin[order], end[order], p[order]
    # a multiple of the smallest period gives the same stretch again
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    return own[new], begin[new], end[new], p[new]


def find_runs(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in texts given as word ids, by start and then period.

    A run is a stretch with that period, of ``TIMES`` periods and ``LEAST_WORDS`` words or more, that no neighbouring
    word of the text extends.
    """
    hashes = PrefixHashes(mix(words.astype(U64) + U64(1)))
    pieces = [np.zeros((3, 0), np.int64)]
    for made, left, middle, right in grammar(words, text_of):
        _, sample = np.unique(made, return_index=True)
        own, begin, end, period = _crossing(words, hashes, left[sample], middle[sample], right[sample])
        if not len(own):
            continue
        times = np.bincount(made)
        occurrence = np.argsort(made, kind="stable")
        run = np.repeat(np.arange(len(own)), times[own])
        which = np.arange(len(run)) - _firsts(times[own])[run] + _firsts(times)[own[run]]
        shift = left[occurrence[which]] - left[sample][own[run]]
        pieces.append(np.stack([begin[run] + shift, end[run] + shift, period[run]]))
    begin, end, period = np.concatenate(pieces, axis=1)
    order = np.lexsort((-end, begin, period))
    begin, end, period = begin[order], end[order], period[order]
    reach = end + period * (len(words) + 1)
    whole = np.ones(len(reach), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    begin, end, period = begin[whole], end[whole], period[whole]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def _collapse_block(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    worded = pc.not_equal(flat, "")
    coded = flat.filter(worded).dictionary_encode()
    cuts = np.concatenate([[0], np.cumsum(worded.to_numpy(zero_copy_only=False))])[offsets]
    words = coded.indices.to_numpy()
    begin, end, period = find_runs(words, np.repeat(np.arange(len(texts)), np.diff(cuts)))
    steps = np.bincount(begin + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    stay = np.cumsum(steps[:len(words)]) == 0
    left = np.concatenate([[0], np.cumsum(stay)])[cuts]
    kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), coded.dictionary.take(coded.indices.filter(pa.array(stay))))
    text = np.searchsorted(cuts, begin, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(begin - cuts[text]), pa.array(end - begin), pa.array(period)], fields=list(_RUN))
    bounds = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return pa.array(np.diff(cuts), pa.int64()), pa.ListArray.from_arrays(bounds, runs), pc.binary_join(kept, " ")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of each whole ``text`` and the text ``collapsed`` to one period of each run.

    Words are what ASCII white space parts. Each run has its ``start`` (counted from 0), ``length`` and smallest
    ``period`` in words; runs stand by start, then period. A word goes if any run holds it after its first period; the
    others are joined by single spaces. A null text has no words. Every row is judged alone, repeated ones too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(block)), *_collapse_block(block)],
                                                 ["doc_id", "n_words", "runs", "collapsed"])
                done += len(block)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def strongest(runs: str) -> Column:
    """The run that repeats its period most often, by exact fractions; of equals the first, then the shorter period."""
    def order(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return (F.when(more != 0, -F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                .otherwise(F.signum(a["period"] - b["period"])).cast("int"))

    return F.get(F.array_sort(runs, order), F.lit(0))
