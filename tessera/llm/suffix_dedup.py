"""Removal of repeated byte strings by a hash-compared suffix sort.

Suffixes that may repeat are merge-sorted. Two of them are compared by a binary
search for the length of their common beginning, each step one comparison of
prefix hashes, and then by the next byte. Neighbours that share a whole string
are compared byte by byte before they count.
"""

from __future__ import annotations

import hashlib
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.repeats import U64, PassageKind, PrefixHashes, covered, distinct_strings, map_with_spans

LENGTH = 200
_GRAM = 50
_BYTE_VALUES = np.random.default_rng(2024).integers(0, 1 << 63, 256, dtype=U64)


def _bytes(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = [text.as_buffer() for text in block]
    cuts = np.cumsum([0, *(len(text) for text in texts)])
    return _BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)], cuts


def _strings(data: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    return [data[a:b] for a, b in zip(start.tolist(), end.tolist())]


class SuffixOrder:
    """Compares suffixes of one buffer by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self._data, self._length = data, length
        self._hashes = PrefixHashes(_BYTE_VALUES[data])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of each pair, ``length`` at most."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self._length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._hashes.of(a, a + middle) == self._hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.common(a, b)
        differ = at < self._length
        at = np.minimum(at, self._length - 1)
        return differ & (self._data[a + at] < self._data[b + at])

    def sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes and their groups, which share the first half of a string.

        Suffixes of different groups can't match; all groups are merge-sorted side by side.
        """
        groups = self._hashes.of(suffixes, suffixes + self._length // 2)
        order = np.argsort(groups, kind="stable")
        suffixes, groups = suffixes[order], groups[order]
        first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        size = np.diff(np.append(first, len(groups)))
        base, run = np.repeat(first, size), 1
        stop = base + np.repeat(size, size)
        while run < size.max(initial=0):
            open_ = np.flatnonzero(stop - base > run)
            place = open_ - base[open_]
            left = place // run % 2 == 0
            other = base[open_] + (place // run + np.where(left, 1, -1)) * run
            low = np.minimum(other, stop[open_])
            start, high = low, np.minimum(other + run, stop[open_])
            own = suffixes[open_]
            while (searching := low < high).any():
                middle = np.where(searching, (low + high) // 2, open_)
                sibling = suffixes[middle]
                # a suffix of the left run stands before its equals in the right one
                before = self.less(np.where(left, sibling, own), np.where(left, own, sibling)) == left
                before &= searching
                low, high = np.where(before, middle + 1, low), np.where(searching & ~before, middle, high)
            merged = suffixes.copy()
            merged[np.where(left, open_, open_ - run) + low - start] = own
            suffixes, run = merged, 2 * run
        return suffixes, groups

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether whole strings are equal, byte by byte."""
        strings = np.lib.stride_tricks.sliding_window_view(self._data, self._length)
        return np.concatenate([(strings[a[i:i + 50_000]] == strings[b[i:i + 50_000]]).all(axis=1)
                               for i in range(0, len(a), 50_000)] or [np.zeros(0, bool)])


def _repeated(length: int):
    def repeated(strings: list[bytes], windows: np.ndarray) -> np.ndarray:
        distinct, count, times, for_all = distinct_strings(strings, windows)
        order = SuffixOrder(np.frombuffer(b"".join(distinct), np.uint8), length)
        size = count + length - 1
        suffixes = np.repeat(np.cumsum(size) - size - np.cumsum(count) + count, count) + np.arange(count.sum())
        found = np.zeros(size.sum(), bool)
        ranked, groups = order.sort(suffixes)
        same = np.flatnonzero(groups[1:] == groups[:-1])
        same = same[order.common(ranked[same], ranked[same + 1]) == length]
        same = same[order.equal(ranked[same], ranked[same + 1])]
        found[ranked[same]] = found[ranked[same + 1]] = True
        return for_all(found[suffixes] | np.repeat(times > 1, count))

    return repeated


def _cut(data: bytes, spans: np.ndarray | None) -> tuple[int, int, int, str, str]:
    if spans is None:
        return len(data), 0, 0, hashlib.sha256(data).hexdigest(), data.decode()
    gone = covered(spans, len(data))
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, gram: int = _GRAM) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in ``docs``.

    Whole texts are judged as UTF-8 and as they came; no string crosses texts.
    Null texts count as empty, and repeated rows remove each other. Returns
    ``other`` (the row without its text), ``n_bytes``, ``n_removed``,
    ``n_spans`` (longest removed runs), ``kept_sha256`` of the bytes left, and
    ``kept``, their text without the rest of any character that was cut.
    """
    kind = PassageKind(length, gram, _bytes, _strings, _repeated(length))
    return map_with_spans(docs, kind, _cut, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string")
