"""Exact quantiles and cut rows without a task that holds all values.

Quantiles come from counts per distinct value and running totals over ranges of
values. The row at a given place is looked for in a narrow band around where it
should lie: what is below the band is counted, and only the band is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.prefix import DEFAULT_ROWS_PER_RANGE, running_totals
from tessera.session import work_root


def quantiles(df: DataFrame, groups: Sequence[str], value: str, shares: Sequence[float] = (0.25, 0.5, 0.75),
              rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """``groups``, ``rows`` and ``quantiles`` of the non-null values of each group.

    A quantile lies at place share * (rows - 1), between two values in proportion. Groups without values are left out.
    """
    work_root(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_v"))
              .agg(F.count("*").alias("_n")).checkpoint())
    totals = counts.groupBy(*[F.col(name).alias(f"_g_{name}") for name in groups]).agg(F.sum("_n").alias("rows"))
    same = [F.col(name).eqNullSafe(F.col(f"_g_{name}")) for name in groups] or [F.lit(True)]
    ranked = running_totals(counts, ["_v"], ["_n"], groups, rows_per_range=rows_per_range)
    placed = ranked.join(totals, same)

    def value_at(place):
        """The value of the row at a place counted from 0."""
        return F.max(F.when((F.col("_n_cum") - F.col("_n") <= place) & (place < F.col("_n_cum")), F.col("_v")))

    found = placed.groupBy(*groups).agg(F.first("rows").alias("rows"), *[
        value_at(side(F.lit(share) * (F.col("rows") - 1))).alias(f"_{name}{i}")
        for i, share in enumerate(shares) for name, side in (("low", F.floor), ("high", F.ceil))])
    between = [F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (
        F.lit(share) * (F.col("rows") - 1) - F.floor(F.lit(share) * (F.col("rows") - 1))) for i, share in enumerate(shares)]
    return found.select(*groups, "rows", F.array(*between).alias("quantiles"))


def row_at(df: DataFrame, order: str, key: str, place: int, low: float, high: float) -> tuple | None:
    """(``order``, ``key``) of the row at ``place``, counted from 1, in that order.

    It is looked for between ``low`` and ``high``, a band that widens until it holds the row. Returns None if there are fewer rows.
    """
    rows = df.select(F.col(order).cast("double").alias("_o"), F.col(key).alias("_k"))
    while True:
        band = (F.col("_o") >= low) & (F.col("_o") <= high)
        total, least, most, below, inside = rows.where("_o is not null").agg(
            F.count("*"), F.min("_o"), F.max("_o"), F.count_if(F.col("_o") < low), F.count_if(band)).first()
        if place > total:
            return None
        if below < place <= below + inside:
            at = F.struct("_o", "_k")
            return tuple(rows.where(band).orderBy("_o", "_k").limit(place - below).agg(F.max(at)).first()[0])
        width = 16 * max(high - low, (most - least) / 1e6)
        low, high = (max(least, low - width), high) if place <= below else (low, min(most, high + width))
