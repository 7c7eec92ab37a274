"""Credit jobs: DuckDB checks for exact summaries and invariants for splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.sampling import stratum_quotas
from tessera.plans import credit as K
from tests.compare import assert_same, duck

SQL_CASES = [
    (K.class_balance, K.CLASS_BALANCE_SQL),
    (K.target_correlations, K.TARGET_CORRELATIONS_SQL),
    (K.feature_auc, K.FEATURE_AUC_SQL),
    (K.pay0_roc, K.PAY0_ROC_SQL),
    (K.pay0_pr_curve, K.PAY0_PR_CURVE_SQL),
    (K.pay0_threshold_sweep, K.PAY0_THRESHOLD_SWEEP_SQL),
    (K.status_moves, K.STATUS_MOVES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir, sql), rel=1e-9)


def test_stratified_split_sizes(spark, sf001):
    df = K.accounts(spark, sf001)
    split = K.split_accounts(df)
    split2 = K.split_accounts(df.repartition(7, "AGE"))
    rows = split.select("ID", K.LABEL, "split").collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for c in (0, 1):
        n_c = sum(1 for r in rows if r[K.LABEL] == c)
        t_c = sum(1 for r in test if r[K.LABEL] == c)
        assert abs(t_c - 0.2 * n_c) < 1
    assert {r["ID"] for r in test} == {r["ID"] for r in split2.where("split = 'test'").collect()}
    other = K.split_accounts(df, seed=7).where("split = 'test'").select("ID").collect()
    assert {r["ID"] for r in other} != {r["ID"] for r in test}


def test_fold_sizes_per_class(spark, sf001):
    folds = K.fold_assignment(spark, sf001).join(K.accounts(spark, sf001), "ID")
    sizes = folds.groupBy(K.LABEL, "fold").count().collect()
    for c in (0, 1):
        counts = [r["count"] for r in sizes if r[K.LABEL] == c]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_quotas_largest_remainder():
    q = stratum_quotas({0: 7, 1: 3}, 0.25)
    assert sum(q.values()) == math.ceil(2.5)
    assert q == {0: 2, 1: 1}


def test_running_totals_ranges_match_single(spark):
    from tessera.operators.prefix import running_totals
    # made-up scores with ties, computed with many small ranges and with one range
    rows = [(i, float(i % 17), 1) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, s double, one int")
    a = running_totals(df, ["s", "id"], ["one"], rows_per_range=40).collect()
    b = running_totals(df, ["s", "id"], ["one"]).collect()
    assert sorted((r["id"], r["one_cum"]) for r in a) == sorted((r["id"], r["one_cum"]) for r in b)
    expect = {r[0]: k + 1 for k, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert all(expect[r["id"]] == r["one_cum"] for r in a)
    d = running_totals(df, ["s", "id"], ["one"], descending=True, rows_per_range=40).collect()
    expect_d = {r[0]: k + 1 for k, r in enumerate(sorted(rows, key=lambda r: (-r[1], -r[0])))}
    assert all(expect_d[r["id"]] == r["one_cum"] for r in d)


def test_split_balance_adds_up(spark, sf001):
    rows = {r.split: r for r in K.split_balance(spark, sf001).collect()}
    classes = {r.label: r.rows for r in K.class_balance(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"].positives + rows["test"].positives == classes[1]
    assert rows["train"].negatives + rows["test"].negatives == classes[0]
    assert abs(rows["test"].positives - 0.2 * classes[1]) < 1
    assert rows["test"].neg_per_pos == rows["test"].negatives / rows["test"].positives
