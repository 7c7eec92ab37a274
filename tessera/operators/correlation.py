"""Pearson correlation with pairwise null handling and constant-column guards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """r over rows where both are present; null for fewer than two rows or a
    constant side (regression sums skip incomplete pairs)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]],
                      a_name: str = "col_a", b_name: str = "col_b") -> DataFrame:
    """One row per (a, b) pair with the pair count and r, all in one aggregate."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ya, xb = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"_n{i}"), pearson(ya, xb).alias(f"_r{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(a).alias(a_name), F.lit(b).alias(b_name),
                        F.col(f"_n{i}").alias("pairs"), F.col(f"_r{i}").alias("r"))
               for i, (a, b) in enumerate(pairs)]
    return one.select(F.inline(F.array(*structs)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair of ``cols``, diagonal included. Each unordered pair is
    aggregated once and emitted in both orders, so r(a, b) = r(b, a) exactly."""
    upper = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(upper):
        ya, xb = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"_n{i}"), pearson(ya, xb).alias(f"_r{i}")]
    one = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(upper):
        for x, y in ((a, b), (b, a)) if a != b else ((a, b),):
            structs.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"),
                                    F.col(f"_n{i}").alias("pairs"), F.col(f"_r{i}").alias("r")))
    return one.select(F.inline(F.array(*structs)))
