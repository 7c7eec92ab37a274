"""Texts in blocks of bounded size, and their words as codes into a list of distinct words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of at most ``most_bytes`` of text, or one longer text, in order."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def letter_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case runs of letters, the code of each word in turn, and where each text's words start and end.

    The empty word stands beside the others and means nothing.
    """
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")
    parts = pc.split_pattern(spaced, " ")
    words = parts.flatten().dictionary_encode()
    cuts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), cuts


def sums_by_text(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` that belong to each text."""
    if len(cuts) < 2:
        return np.zeros((0, *values.shape[1:]))
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return total[cuts[1:]] - total[cuts[:-1]]
