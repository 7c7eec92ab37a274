"""Removal of repeated word passages by super-k-mer partitioning.

Consecutive windows of words that share a minimiser travel as one packed string
to the minimiser's bucket, where sorting the windows counts them exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tessera.llm.repeats import U64, PassageKind, covered, distinct_strings, map_with_spans

WORDS = 35
_GRAM = 10


def word_values(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word that ASCII white space parts, and the cuts between texts."""
    lists = pc.ascii_split_whitespace(block.cast(pa.string()))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    worded = pc.not_equal(flat, "")
    words = flat.filter(worded).dictionary_encode()
    values = np.array([xxhash.xxh64_intdigest(word) for word in words.dictionary.to_pylist()], U64)
    cuts = np.concatenate([[0], np.cumsum(worded.to_numpy(zero_copy_only=False))])[offsets]
    return values[words.indices.to_numpy()], cuts


def _packed(data: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    words = data.split()
    return [b" ".join(words[a:b]) for a, b in zip(start.tolist(), end.tolist())]


def _repeated(length: int):
    def repeated(strings: list[bytes], windows: np.ndarray) -> np.ndarray:
        distinct, count, times, for_all = distinct_strings(strings, windows)
        number: dict[bytes, int] = {}
        words = np.array([number.setdefault(word, len(number)) for string in distinct for word in string.split()], np.int32)
        size = count + length - 1
        start = np.repeat(np.cumsum(size) - size - np.cumsum(count) + count, count) + np.arange(count.sum())
        rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(words, length)[start])
        _, code, found = np.unique(rows.view(f"V{4 * length}").ravel(), return_inverse=True, return_counts=True)
        return for_all((found[code] > 1) | np.repeat(times > 1, count))

    return repeated


def _cut(data: bytes, spans: np.ndarray | None) -> tuple[int, int, str]:
    words = data.split()
    if spans is None:
        return len(words), 0, b" ".join(words).decode()
    gone = covered(spans, len(words))
    return len(words), int(gone.sum()), b" ".join(word for word, out in zip(words, gone.tolist()) if not out).decode()


def remove_repeated_passages(docs: DataFrame, length: int = WORDS, gram: int = _GRAM) -> DataFrame:
    """Remove every word covered by a passage of ``length`` words that also starts anywhere else in ``docs``.

    Words are what ASCII white space parts, unchanged; whole texts are judged
    as they came and no passage crosses texts. Null texts have no words, and
    repeated rows remove each other. Returns ``other`` (the row without its
    text), ``n_words``, ``n_removed`` and ``kept``, the other words joined by single spaces.
    """
    kind = PassageKind(length, gram, word_values, _packed, _repeated(length))
    return map_with_spans(docs, kind, _cut, "n_words bigint, n_removed bigint, kept string")
