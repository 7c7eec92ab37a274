"""Repeatable samples, splits and folds driven by a row hash.

Every draw is a function of (seed, key), so the same seed gives the same rows
under any partitioning or file order. For exact sizes the row at the cut is
found first and every row is compared with it, so no row is moved. Folds rank
rows by their hash with the range-partitioned running count in ``prefix``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import unit_hash
from tessera.operators.order_stats import row_at
from tessera.operators.prefix import DEFAULT_ROWS_PER_RANGE, running_totals


def hash_rank(df: DataFrame, key: str, seed: int, strata: Sequence[str] = (),
              rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``_u`` (the row's hash in [0, 1)) and ``_rank`` (1-based order of
    (``_u``, key) within ``strata``). ``key`` must be unique."""
    hashed = df.withColumn("_u", unit_hash(seed, key)).withColumn("_one", F.lit(1))
    ranked = running_totals(hashed, ["_u", key], ["_one"], strata, rows_per_range=rows_per_range)
    return ranked.withColumnRenamed("_one_cum", "_rank").drop("_one")


def sample_fraction(df: DataFrame, key: str, p: float, seed: int) -> DataFrame:
    """Keep each row when its hash is below ``p``."""
    return df.where(unit_hash(seed, key) < F.lit(p))


def exact_count(n: int, fraction: float) -> int:
    """ceil(fraction * n), computed on the decimal value of ``fraction``."""
    return math.ceil(Fraction(str(fraction)) * n)


def _up_to(order: Column, key: str, cut: tuple | None) -> Column:
    """Whether a row stands at the ``cut`` row or before it."""
    if cut is None:
        return F.lit(False)
    return (order < F.lit(cut[0])) | ((order == F.lit(cut[0])) & (F.col(key) <= F.lit(cut[1])))


def first_by_hash(df: DataFrame, key: str, seed: int, size: int, rows: int) -> Column:
    """Whether a row is among the ``size`` first of all ``rows`` rows in the order of their hashes."""
    if size <= 0 or rows <= size:
        return F.lit(size > 0)
    near, spread = size / rows, 4 / math.sqrt(rows)
    hashed = df.select(key, unit_hash(seed, key).alias("_u"))
    return _up_to(unit_hash(seed, key), key, row_at(hashed, "_u", key, size, near - spread, near + spread))


def near_lowest(df: DataFrame, place: str, size: int) -> DataFrame:
    """The rows that can be among the ``size`` with the lowest 64-bit hashes ``place``, and few others.

    Sorting what is left sends little to the driver, however many partitions there are.
    """
    rows = max(1, df.count())
    share = size / rows + 4 / math.sqrt(rows)
    while share < 1:
        near = df.where(F.col(place) < F.lit(int((share - 0.5) * 2 ** 64)))
        if near.count() >= size:
            return near
        share *= 2
    return df


def holdout_split(df: DataFrame, key: str, test_size: float, seed: int,
                  labels: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Add ``split``: exactly ceil(test_size * n) rows get the test label."""
    n = df.count()
    test = first_by_hash(df, key, seed, exact_count(n, test_size), n)
    return df.withColumn("split", F.when(test, F.lit(labels[1])).otherwise(F.lit(labels[0])))


def stratum_quotas(counts: dict, fraction: float) -> dict:
    """Largest-remainder quotas: they sum to ceil(fraction * n) and each stratum
    gets floor or ceil of fraction * n_c (remainders ranked, ties by stratum)."""
    f = Fraction(str(fraction))
    total = math.ceil(f * sum(counts.values()))
    base = {c: math.floor(f * n) for c, n in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(f * counts[c] - base[c]), str(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, strata: str, test_size: float, seed: int) -> DataFrame:
    """Add ``split`` so each stratum sends floor or ceil of its share to test and
    the test set has exactly ceil(test_size * n) rows."""
    counts = {r[0]: r[1] for r in df.groupBy(strata).count().collect()}
    test = F.lit(False)
    for stratum, quota in stratum_quotas(counts, test_size).items():
        own = F.col(strata).eqNullSafe(F.lit(stratum))
        test |= own & first_by_hash(df.where(own), key, seed, quota, counts[stratum])
    return df.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def assign_folds(df: DataFrame, key: str, k: int, seed: int, strata: str | None = None,
                 rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each stratum fold sizes differ by at most 1."""
    ranked = hash_rank(df, key, seed, [strata] if strata else [], rows_per_range)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_u", "_rank")


def three_way_split(df: DataFrame, key: str, test_size: float, val_size: float, seed: int) -> DataFrame:
    """Add ``split``: ceil(test_size * n) test rows, then ceil(val_size * m) of the
    remaining m as validation, the rest train; all in one hash order."""
    n = df.count()
    n_test = exact_count(n, test_size)
    n_val = exact_count(n - n_test, val_size)
    split = (F.when(first_by_hash(df, key, seed, n_test, n), F.lit("test"))
             .when(first_by_hash(df, key, seed, n_test + n_val, n), F.lit("validation"))
             .otherwise(F.lit("train")))
    return df.withColumn("split", split)


def hash_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """The ``size`` rows with the lowest hashes and their ``_rank``; the rows of a smaller sample are those with
    ``_rank`` up to its size, so samples nest."""
    return hash_rank(df.where(first_by_hash(df, key, seed, size, df.count())), key, seed)


def ordered_split(df: DataFrame, order: str, train_fraction: Fraction) -> DataFrame:
    """Add ``split``: the first floor(train_fraction * n) rows by ``order``, a unique number, train."""
    n = df.count()
    k = math.floor(Fraction(train_fraction) * n)
    cut = None
    if k > 0:
        share, error = float(train_fraction), 0.001
        near = df.approxQuantile(order, [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
        cut = row_at(df, order, order, k, *near)
    train = F.lit(False) if cut is None else F.col(order) <= F.lit(cut[1])
    return df.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))
