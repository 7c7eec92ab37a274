"""Exact quantiles and splits of made-up numbers, against NumPy and sorting."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import unit_hash
from tessera.operators import sampling
from tessera.operators.order_stats import quantiles, row_at


@pytest.mark.parametrize("rows_per_range", [40, 1_000_000])
def test_quantiles(spark, rows_per_range):
    rng = np.random.default_rng(5)
    groups = {"one": rng.normal(size=501), "ties": rng.integers(0, 5, 300).astype(float), "single": np.array([3.5]), "two": np.array([1.0, 2.0])}
    rows = [(name, float(x)) for name, own in groups.items() for x in own] + [("one", None), ("none", None), (None, 7.0)]
    found = quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", (0.0, 0.25, 0.5, 0.9, 1.0), rows_per_range).collect()
    assert {row.g for row in found} - {None} == set(groups)
    for row in found:
        if row.g:
            assert row.rows == len(groups[row.g])
            assert np.allclose(row.quantiles, np.quantile(groups[row.g], [0, 0.25, 0.5, 0.9, 1]))


def test_row_at_widens_its_band(spark):
    df = spark.range(100).select((F.col("id") % 10).alias("o"), "id")
    assert row_at(df, "o", "id", 25, 7.0, 7.5) == (2.0, 42)
    assert row_at(df, "o", "id", 100, 0.0, 0.1) == (9.0, 99) and row_at(df, "o", "id", 101, 0.0, 0.1) is None


def _by_split(df) -> dict[str, set]:
    found: dict[str, set] = {}
    for row in df.collect():
        found.setdefault(row.split, set()).add(row.id)
    return found


def test_splits_take_the_first_rows_by_hash(spark):
    df = spark.range(997).withColumn("kind", F.when(F.col("id") % 10 > 0, F.col("id") % 3))
    order = [row.id for row in df.orderBy(unit_hash(3, "id"), "id").collect()]
    assert _by_split(sampling.holdout_split(df, "id", 0.2, 3))["test"] == set(order[:200])
    three = _by_split(sampling.three_way_split(df, "id", 0.25, 0.1, 3))
    assert three["test"] == set(order[:250]) and three["validation"] == set(order[250:325])
    strata = _by_split(sampling.stratified_split(df, "id", "kind", 0.2, 3))["test"]
    assert len(strata) == 200
    for kind, size in df.groupBy("kind").count().collect():
        own = [row.id for row in df.where(F.col("kind").eqNullSafe(F.lit(kind))).collect()]
        taken = strata & set(own)
        assert math.floor(0.2 * size) <= len(taken) <= math.ceil(0.2 * size)
        assert taken == set(sorted(own, key=order.index)[:len(taken)])
    assert [row.id for row in sampling.hash_sample(df, "id", 30, 3).orderBy("_rank").collect()] == order[:30]


@pytest.mark.parametrize("rows", [0, 1, 7, 500])
def test_ordered_split(spark, rows):
    df = spark.range(rows).select((F.col("id") * F.col("id")).alias("id"))
    found = _by_split(sampling.ordered_split(df, "id", Fraction(6, 7)))
    assert found.get("train", set()) == {i * i for i in range(6 * rows // 7)}


def test_splits_move_no_wide_rows(spark):
    df = spark.range(300).withColumn("pixels", F.sequence(F.lit(0), F.lit(50)))
    plan = sampling.holdout_split(df, "id", 0.2, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
