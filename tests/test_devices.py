"""Device readings jobs checked against DuckDB and against exact recomputation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.prefix import running_totals
from tessera.plans import devices as D
from tests.compare import assert_same, duck

SQL_CASES = [
    (D.country_devices, D.DEVICES_PER_COUNTRY_SQL, "devices"),
    (D.red_lcd_countries, D.RED_LCD_DEVICES_PER_COUNTRY_SQL, "devices"),
    (D.dead_battery_countries, D.DEAD_BATTERY_DEVICES_PER_COUNTRY_SQL, "devices"),
    (D.mac_top_countries, D.MAC_DEVICES_PER_COUNTRY_SQL, "devices"),
    (D.lcd_devices, D.DEVICES_PER_LCD_SQL, "devices"),
    (D.sensor_pads_poland, D.SENSOR_PADS_IN_POLAND_SQL, None),
    (D.hot_humid_readings, D.HOT_HUMID_READINGS_SQL, None),
    (D.warm_country_means, D.WARM_COUNTRY_MEANS_SQL, None),
    (D.high_co2_readings, D.HIGH_CO2_READINGS_SQL, "c02_level"),
    (D.co2_watchlist, D.CO2_WATCHLIST_SQL, None),
    (D.battery_co2_listing, D.BATTERY_CO2_LISTING_SQL, "c02_level"),
    (D.warm_tuples, D.WARM_TUPLES_SQL, None),
    (D.describe, D.DESCRIBE_READINGS_SQL, None),
    (D.column_info, D.COLUMN_PROFILE_SQL, None),
    (D.numeric_correlations, D.NUMERIC_CORRELATIONS_SQL, None),
    (D.country_health, D.COUNTRY_HEALTH_SQL, None),
    (D.density_grid, D.PAIR_DENSITY_SQL, None),
    (D.alarm_episodes, D.ALARM_EPISODES_SQL, None),
]


@pytest.mark.parametrize("job,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir, sql), rel=1e-9, ordered_by=ordered)


def test_sample_fraction_bounds_and_repeatable(spark, sf001):
    df = D.readings(spark, sf001)
    n = df.count()
    s1 = D.sample_fraction(df, 0.8, 7)
    s2 = D.sample_fraction(df.repartition(5), 0.8, 7)
    k = s1.count()
    assert abs(k - 0.8 * n) <= 4 * math.sqrt(n * 0.8 * 0.2)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
    assert s1.exceptAll(df).count() == 0
    per_dev = (df.groupBy("device_id").count().join(
        s1.groupBy("device_id").agg(F.count(F.lit(1)).alias("kept")), "device_id", "left")
        .fillna(0, ["kept"]).collect())
    for r in per_dev:
        assert abs(r["kept"] - 0.8 * r["count"]) <= 4 * math.sqrt(r["count"] * 0.16) + 1e-9


def test_sample_keeps_copies_independently(spark):
    # made-up rows: one row repeated 400 times
    df = spark.createDataFrame([(1, "a")] * 400, "id long, name string")
    k = D.sample_fraction(df, 0.5, 3).count()
    assert 0 < k < 400 and abs(k - 200) <= 4 * math.sqrt(100)


def test_approx_country_devices_within_bound(spark, sf001):
    est = {r["cca3"]: r["devices_est"] for r in D.approx_country_devices(spark, sf001).collect()}
    exact = {r["cca3"]: r["devices"] for r in
             D.readings(spark, sf001).groupBy("cca3").agg(F.count_distinct("device_id").alias("devices")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_within_bound(spark, sf001):
    got = D.approx_co2_quantiles(spark, sf001).collect()
    values = {}
    for r in D.readings(spark, sf001).where("c02_level is not null").select("cca3", "c02_level").collect():
        values.setdefault(r["cca3"], []).append(r["c02_level"])
    assert {r["cca3"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["cca3"]])
        n = len(vals)
        assert r["n"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            v = r[name]
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= math.ceil(q * n) + 0.01 * n
            assert at_or_below >= math.ceil(q * n) - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_ingest_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(D.feed_ingest(spark, data_dir), duck(data_dir, D.FEED_INGEST_SQL), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_status(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(D.latest_status(spark, data_dir), duck(data_dir, D.LATEST_STATUS_SQL))


def test_alarm_episodes_in_time_ranges(spark, sf001, monkeypatch):
    """Episodes stay whole when running totals are cut into many time ranges."""
    whole = D.alarm_episodes(spark, sf001).toPandas()
    monkeypatch.setattr(D, "running_totals", lambda *args: running_totals(*args, rows_per_range=500))
    assert_same(D.alarm_episodes(spark, sf001), whole)
