"""Meter jobs: DuckDB checks for parsing and profiles, NumPy checks for
clustering, projection and silhouette."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tessera.plans import meter_exports
from tessera.plans import meters as M
from tests.compare import assert_same, duck

SQL_CASES = [
    (M.load_ingest, M.LOAD_INGEST_SQL),
    (M.year_coverage, M.YEAR_COVERAGE_SQL),
    (M.idle_by_year, M.IDLE_BY_YEAR_SQL),
    (M.active_readings, M.ACTIVE_READINGS_SQL),
    (M.normalized_profiles, M.NORMALIZED_PROFILES_SQL),
    (M.day_calendar, M.DAY_CALENDAR_SQL),
    (M.gap_report, M.GAP_REPORT_SQL),
    (meter_exports.export_ingest, meter_exports.EXPORT_INGEST_SQL),
    (meter_exports.peak_shares, meter_exports.PEAK_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir, sql), rel=1e-9)


def test_day_curves_against_pandas(spark, sf001):
    got = M.day_curves(spark, sf001).toPandas()
    act = M.active_readings(spark, sf001).toPandas()
    act["day"] = (act.reading_ts - pd.Timedelta(minutes=15)).dt.date
    assert len(got) == act.groupby(["meter_id", "day"]).ngroups
    sample = got.iloc[: min(20, len(got))]
    lookup = {(r.meter_id, r.reading_ts): r.load_kw for r in act.itertuples()}
    for r in sample.itertuples():
        base = pd.Timestamp(r.day)
        for i in (1, 48, 96):
            v = lookup.get((r.meter_id, base + pd.Timedelta(minutes=15 * i)))
            x = r.curve[i - 1]
            missing = x is None or np.isnan(x)
            assert (missing and v is None) or x == pytest.approx(v)
        assert r.readings == sum(not (x is None or np.isnan(x)) for x in r.curve)


def _check_fixed_point(vectors: np.ndarray, labels: np.ndarray, k: int):
    centres = np.array([vectors[labels == j].mean(axis=0) for j in range(k)])
    d = ((vectors[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert all((labels == j).sum() > 0 for j in range(k))
    assert np.array_equal(np.argmin(d, axis=1), labels)


def test_profile_clusters_fixed_point(spark, sf001):
    vec = M.profile_vectors(spark, sf001).toPandas().set_index("meter_id")
    got = M.profile_clusters(spark, sf001).toPandas().set_index("meter_id")
    X = np.vstack(vec.profile.to_numpy())
    k = min(6, len(vec))
    labels = got.loc[vec.index, "cluster"].to_numpy()
    _check_fixed_point(X, labels, k)


def test_day_clusters_fixed_point(spark, sf001):
    got = M.day_clusters(spark, sf001).toPandas()
    curves = M.day_curves(spark, sf001).toPandas()
    meter = got.meter_id.iloc[0]
    days = curves[(curves.meter_id == meter) & (curves.readings == 96)].set_index("day")
    X = np.vstack(days.loc[got.day].curve.to_numpy()).astype(float)
    _check_fixed_point(X, got.cluster.to_numpy(), min(3, len(got)))
    assert np.allclose(got["mean"], X.mean(axis=1)) and np.allclose(got["std"], X.std(axis=1))


def test_pca_matches_numpy(spark, sf001):
    vec = M.profile_vectors(spark, sf001).toPandas().set_index("meter_id")
    got = M.profile_pca(spark, sf001).toPandas().set_index("meter_id")
    X = np.vstack(vec.profile.to_numpy())
    Xc = X - X.mean(axis=0)
    w, v = np.linalg.eigh(np.cov(Xc, rowvar=False))
    order = np.argsort(w)[::-1]
    for j, col in enumerate(["pc1", "pc2"]):
        axis = v[:, order[j]]
        axis = axis if axis[np.argmax(np.abs(axis))] > 0 else -axis
        assert np.allclose(got.loc[vec.index, col].to_numpy(), Xc @ axis, atol=1e-6)
    assert got.var_ratio1.iloc[0] == pytest.approx(w[order[0]] / w.sum(), rel=1e-6)


def test_k_sweep_laws(spark, sf001):
    got = M.k_sweep(spark, sf001, ks=range(2, 5), seeds=2).toPandas()
    n = M.profile_vectors(spark, sf001).count()
    assert sorted(got.k) == [k for k in (2, 3, 4) if k <= n]
    assert (got.second_inertia >= got.inertia).all()
    assert got.silhouette.between(-1, 1).all()


def test_gaps_against_every_quarter_hour(spark, sf001):
    readings = M.load_ingest(spark, sf001).toPandas()
    gaps = M.gap_report(spark, sf001).toPandas()
    missing = gaps.groupby("meter_id").missing.sum()
    step = pd.Timedelta(minutes=15)
    for meter, own in readings.groupby("meter_id"):
        every = pd.date_range(own.reading_ts.min(), own.reading_ts.max(), freq=step)
        assert len(own) + missing.get(meter, 0) == len(every)
    absent = {(gap.meter_id, at) for gap in gaps.itertuples() for at in pd.date_range(gap.gap_start, gap.gap_end, freq=step)}
    assert len(absent) == gaps.missing.sum() and not absent & set(zip(readings.meter_id, readings.reading_ts))


def test_day_types(spark, sf001):
    days = M.day_clusters(spark, sf001).toPandas()
    curves = M.day_curves(spark, sf001).where(f"meter_id = '{days.meter_id[0]}'").toPandas().set_index("day").curve
    for row in M.day_cluster_load(spark, sf001).collect():
        own = days[days.cluster == row.cluster]
        assert row.members == sorted(own.day) and row.days == len(own)
        assert row.mean_load == pytest.approx(own["mean"].mean()) == pytest.approx(np.mean(row.mean_curve))
        assert row.sd_load == pytest.approx(own["mean"].std(ddof=0))
        assert np.allclose(row.mean_curve, np.mean(np.vstack(curves.loc[row.members]).astype(float), axis=0))


def test_cluster_profiles(spark, sf001):
    clusters = M.profile_clusters(spark, sf001).toPandas()
    vectors = M.profile_vectors(spark, sf001).toPandas().set_index("meter_id").profile
    rows = M.cluster_profiles(spark, sf001).collect()
    assert {row.cluster: row.members for row in rows} == clusters.groupby("cluster").meter_id.apply(sorted).to_dict()
    assert all(row.size == len(row.members) and np.allclose(row.mean_curve, np.mean(np.vstack(vectors.loc[row.members]), axis=0)) for row in rows)


def test_export_quarantine(spark):
    """Made-up lines, one for each reason, and a file sent twice in another column order."""
    lines = [("a", 1, '"";"MT_1";"MT_2";""'), ("a", 2, '"2014-01-01 00:15:00";1,5;n/a;3'), ("a", 3, '"2014-01-01 00:30:00";1,5'),
             ("a", 4, ""), ("a", 5, '"2014-02-30 00:15:00";1;2;3'), ("a", 6, '"2014-01-01 00:45:00"; 7;8;'), ("b", 2, '"2014-01-01 00:15:00";1'),
             ("c", 1, '"";"MT_2";"MT_1"'), ("c", 2, "2014-01-01 00:15:00;2,25;1,50"), ("c", 3, '"2014-01-01 00:45:00";8,5;7')]
    table, quarantine = meter_exports.parse_exports(spark.createDataFrame(lines, "source_file string, line_number int, line string"))
    assert sorted((row.meter_id, row.reading_ts.minute, row.load_kw) for row in table.collect()) == [("MT_1", 15, 1.5), ("MT_1", 45, 7.0), ("MT_2", 15, 2.25)]
    found = sorted((row.source_file or "", row.line_number or 0, row.meter_id or "", row.reason.split()[0]) for row in quarantine.collect())
    assert found == [("", 0, "MT_2", "loads"), ("a", 2, "", "load"), ("a", 2, "MT_2", "unreadable"), ("a", 3, "", "number"), ("a", 4, "", "number"),
                     ("a", 5, "", "no"), ("a", 6, "", "load"), ("a", 6, "MT_1", "unreadable"), ("b", 2, "", "file")]


def test_exports_are_dealt_to_tasks_by_their_text(spark, monkeypatch):
    """A made-up export of 40 lines with 3 loads each; equal readings still meet."""
    lines = [(f"file{i % 2}", 1 + i // 2, ";" + ";".join(f'"MT_{m}"' for m in range(3)) if i < 2 else f'"2014-01-06 {i // 2:02}:15:00";1,5;2;0')
             for i in range(42)]
    monkeypatch.setattr(meter_exports, "TASK_CHARACTERS", 50)
    table, _ = meter_exports.parse_exports(spark.createDataFrame(lines, "source_file string, line_number int, line string"))
    assert table.count() == 60
    assert table.rdd.getNumPartitions() == -(-sum(len(line) for *_, line in lines) // 50)
