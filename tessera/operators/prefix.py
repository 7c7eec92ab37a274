"""Exact running totals and ranks without moving every row to one task.

Rows are cut into ranges of the order column (at approximate quantiles, so the
ranges hold similar numbers of rows). Each range is summed, the small table of
range totals gives each range its starting offset, and a window partitioned by
range finishes the job. Ranks, running counts and curves are therefore exact,
while no task sorts more than about ``rows_per_range`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_RANGE = 2_000_000


def _range_ids(df: DataFrame, order_col: str, n: int, rows_per_range: int) -> DataFrame:
    ranges = max(1, math.ceil(n / rows_per_range))
    if ranges == 1:
        return df.withColumn("_range", F.lit(0.0))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * ranges))))
    splits = [-math.inf, *cuts, math.inf]
    tmp = df.withColumn("_ord_d", F.col(order_col).cast("double"))
    return Bucketizer(splits=splits, inputCol="_ord_d", outputCol="_range",
                      handleInvalid="keep").transform(tmp).drop("_ord_d")


def running_totals(df: DataFrame, order: Sequence[str], sums: Sequence[str],
                   groups: Sequence[str] = (), descending: bool = False,
                   rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                   suffix: str = "_cum") -> DataFrame:
    """Add ``<col><suffix>``: the running total of each of ``sums`` in ``order``
    (first column numeric; later columns only break ties) within ``groups``,
    the current row included. ``order`` must be unique within a group."""
    first = order[0]
    n = df.count()
    keyed = _range_ids(df, first, n, rows_per_range)
    if descending:
        keyed = keyed.withColumn("_range", -F.col("_range"))
    ordering = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    totals = keyed.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_range", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    joined = keyed.join(offsets, [*groups, "_range"], "inner")
    within = Window.partitionBy(*groups, "_range").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = joined.select("*", *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"{c}{suffix}")
                               for c in sums])
    return out.drop("_range", *[f"_o_{c}" for c in sums])
