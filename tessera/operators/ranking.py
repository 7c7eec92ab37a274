"""Ranking of aggregated groups and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: Sequence[Column], n: int | None = None,
              rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` and keep the first ``n``.

    ``order`` must break every tie. With ``n`` the sort is a distributed top-k
    (each partition keeps its best ``n``) and only those rows are numbered, so no
    task ever sees more than ``n`` rows per input partition. Without ``n`` the
    input must already be small, such as one row per group of a low-cardinality key.
    """
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_groups_by_distinct(df: DataFrame, by: str, distinct_col: str, n: int | None,
                           count_name: str) -> DataFrame:
    """Distinct ``distinct_col`` per ``by`` group (null is a group), ranked by
    count descending then ``by`` ascending with null last, first ``n`` kept.

    ``count_distinct`` aggregates on (group, value) first, so a hot value is
    collapsed map-side before any shuffle.
    """
    counts = df.groupBy(by).agg(F.count_distinct(distinct_col).alias(count_name))
    order = [F.col(count_name).desc(), F.col(by).asc_nulls_last()]
    return rank_rows(counts, order, n).select(by, count_name, "rank")
