"""Scalar expressions used across the jobs. All are JVM-side and code-generated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def unit_hash(seed: int | str, *cols: str | Column) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and row identity.

    It depends only on the values, never on partitioning or row order, so a
    sample or split drawn with it is the same on any cluster layout.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(str(seed)), *exprs)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def scale_to_int(col: str | Column, factor: float) -> Column:
    """Multiply, then truncate toward zero to a long (1000 x 2.01 gives 2009)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(factor)).cast("long")


def relative_loss(base: str | Column, now: str | Column) -> Column:
    """(base - now) / base, null when base is null or 0."""
    b = F.col(base) if isinstance(base, str) else base
    n = F.col(now) if isinstance(now, str) else now
    return F.try_divide((b - n).cast("double"), b.cast("double"))


def threshold_label(col: str | Column, cut: float, below: str, rest: str) -> Column:
    """``below`` when the value is under ``cut``, else ``rest``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < F.lit(cut), F.lit(below)).when(c.isNotNull(), F.lit(rest))


def cut_bins(col: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Half-open bins ``[edges[i], edges[i+1])`` labelled ``labels[i]``; outside is null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def ordinal_encode(col: str | Column, mapping: Mapping[str, int]) -> Column:
    """Map levels through a dictionary by exact match; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), c)


def plain_decimal(col: str | Column) -> Column:
    """Double from text that is a plain decimal number (sign, digits, optional
    point and digits); anything else, including empty text, is null."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    return F.when(ok, c.try_cast("double"))


def decimal_comma_number(col: str | Column) -> Column:
    """Double from text written with a decimal comma (``15,6686``); else null."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(r"^-?[0-9]+(,[0-9]+)?\z")
    return F.when(ok, F.translate(c, ",", ".").try_cast("double"))


def within_tolerance(pred: str | Column, label: str | Column, tol: float) -> Column:
    """1 when ``label - tol <= pred <= label + tol`` (ends included), else 0."""
    p = F.col(pred) if isinstance(pred, str) else pred
    y = F.col(label) if isinstance(label, str) else label
    return F.when(p.between(y - F.lit(tol), y + F.lit(tol)), 1).otherwise(0)


def round_half_away(col: str | Column) -> Column:
    """Round to the nearest integer, halves away from zero (Spark's ``round``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0)
