"""Electricity meter loads: parsing decimal-comma text, yearly coverage, idle
meters, time-of-day profiles, day curves, k-means clusterings of meters and of
one meter's days, calendar explanations and a 2-D projection.

Timestamps mark the END of a 15-minute interval: a day runs from 00:15 to
00:00 of the next date, so one step is subtracted before a day or year is read.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import (day_label, day_name, interval_day, month_name, season,
                                        time_of_day, weekday_index)
from tessera.functions.columns import decimal_comma_number
from tessera.operators.clustering import (assign, inertia_pair, kmeans_fit, relabel_by_centre,
                                          silhouettes)
from tessera.operators.embeddings import tsne
from tessera.sources.tables import read_table

TABLE = "meter_loads"
SLOTS = 96
STEP_MINUTES = 15
SPAN_START, SPAN_END = "2013-01-01 00:15:00", "2015-01-01 00:00:00"
IDLE_START, IDLE_END = "2013-01-01 00:15:00", "2014-01-01 00:00:00"


def raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def parse_loads(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per meter and stamp whose valid texts agree, quarantined rows).

    A text is valid when it is an optional minus, digits and optionally one
    decimal comma with digits. Repeats of a reading collapse; repeats that
    disagree are quarantined together with unreadable texts.
    """
    parsed = df.withColumn("load_kw", decimal_comma_number("load_text"))
    unreadable = parsed.where(F.col("load_kw").isNull()).select(
        "meter_id", "reading_ts", "load_text", F.lit("unreadable load text").alias("reason"))
    per_stamp = (parsed.where(F.col("load_kw").isNotNull()).groupBy("meter_id", "reading_ts")
                 .agg(F.min("load_kw").alias("_lo"), F.max("load_kw").alias("_hi")))
    table = per_stamp.where(F.col("_lo") == F.col("_hi")).select(
        "meter_id", "reading_ts", F.col("_lo").alias("load_kw"))
    conflicts = per_stamp.where(F.col("_lo") != F.col("_hi")).select(
        "meter_id", "reading_ts",
        F.concat_ws(" / ", F.col("_lo").cast("string"), F.col("_hi").cast("string")).alias("load_text"),
        F.lit("conflicting repeated reading").alias("reason"))
    return table, unreadable.unionByName(conflicts)


def load_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long parsed load table: one number per meter and stamp."""
    return parse_loads(raw_loads(spark, data_dir))[0]


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable load texts and conflicting repeated readings."""
    return parse_loads(raw_loads(spark, data_dir))[1]


def write_load_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the parsed table and the quarantine. Both are overwritten as a
    whole, so rerunning after a stop never duplicates rows."""
    table, quarantine = parse_loads(raw_loads(spark, data_dir))
    table.write.mode("overwrite").parquet(f"{out_dir}/loads")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return f"{out_dir}/loads", f"{out_dir}/quarantine"


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quarter-hour stamps per year across meters, and days = stamps / 96."""
    df = raw_loads(spark, data_dir).withColumn("year", F.year(interval_day("reading_ts")))
    return (df.groupBy("year").agg(F.count_distinct("reading_ts").alias("stamps"))
            .select(F.col("year").cast("int").alias("year"), "stamps",
                    (F.col("stamps") / SLOTS).alias("days")))


def idle_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters with readings per year, and those whose mean load that year is 0."""
    per_meter = (load_ingest(spark, data_dir).withColumn("year", F.year(interval_day("reading_ts")))
                 .groupBy("year", "meter_id").agg(F.avg("load_kw").alias("_mean")))
    return per_meter.groupBy("year").agg(
        F.count(F.lit(1)).alias("meters"),
        F.count_if(F.col("_mean") == 0).alias("idle_meters")).select(
        F.col("year").cast("int").alias("year"), "meters", "idle_meters")


def active_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """2013-2014 readings of meters whose 2013 mean load is not exactly 0."""
    loads = load_ingest(spark, data_dir)
    span = loads.where(F.col("reading_ts").between(_ts(SPAN_START), _ts(SPAN_END)))
    idle = (span.where(F.col("reading_ts").between(_ts(IDLE_START), _ts(IDLE_END)))
            .groupBy("meter_id").agg(F.avg("load_kw").alias("_m")).where(F.col("_m") == 0)
            .select("meter_id"))
    return span.join(idle, "meter_id", "left_anti").select("meter_id", "reading_ts", "load_kw")


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last missing stamp, and their number, of every unbroken run of missing
    quarter-hours between a meter's first and last reading. Stamps between the
    quarter-hours don't count as readings."""
    at = F.col("reading_ts")
    on_time = load_ingest(spark, data_dir).where((F.minute(at) % STEP_MINUTES == 0) & (F.date_trunc("minute", at) == at))
    following = F.lead("reading_ts").over(Window.partitionBy("meter_id").orderBy("reading_ts"))

    def slot(ts):
        return F.hour(ts) * 4 + (F.minute(ts) / STEP_MINUTES).cast("int")

    step = F.expr(f"INTERVAL {STEP_MINUTES} MINUTES")
    steps = F.date_diff("next", at) * SLOTS + slot(F.col("next")) - slot(at)
    return (on_time.select("meter_id", "reading_ts", following.alias("next")).withColumn("missing", (steps - 1).cast("bigint"))
            .where("missing > 0").select("meter_id", (at + step).alias("gap_start"), (F.col("next") - step).alias("gap_end"), "missing"))


def day_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 96-slot load vector per meter and day; element i is the reading at
    day + i x 15 minutes, null when absent."""
    return _curves(active_readings(spark, data_dir))


def _curves(df: DataFrame) -> DataFrame:
    start = F.col("reading_ts") - F.expr(f"INTERVAL {STEP_MINUTES} MINUTES")
    slot = (F.hour(start) * 4 + F.minute(start) / 15 + 1).cast("int")
    per_day = (df.select("meter_id", interval_day("reading_ts").alias("day"), slot.alias("_i"), "load_kw")
               .groupBy("meter_id", "day")
               .agg(F.map_from_entries(F.collect_list(F.struct("_i", "load_kw"))).alias("_m")))
    curve = F.transform(F.sequence(F.lit(1), F.lit(SLOTS)), lambda i: F.try_element_at(F.col("_m"), i))
    return (per_day.select("meter_id", "day", curve.alias("curve"))
            .withColumn("readings", F.size(F.filter("curve", lambda x: x.isNotNull())).cast("int")))


def normalized_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load per meter and time of day, and that mean over the meter's
    mean of slot means (null when that is 0)."""
    per_slot = (active_readings(spark, data_dir).withColumn("slot", time_of_day("reading_ts"))
                .groupBy("meter_id", "slot").agg(F.avg("load_kw").alias("avg_load")))
    mean_of_means = F.avg("avg_load").over(Window.partitionBy("meter_id"))
    return per_slot.select("meter_id", "slot", "avg_load",
                           F.try_divide(F.col("avg_load"), mean_of_means).alias("profile"))


def profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(meter_id, profile) for meters with all 96 slot profiles present, as a
    96-element array in slot-text order."""
    prof = normalized_profiles(spark, data_dir)
    vec = (prof.groupBy("meter_id")
           .agg(F.array_sort(F.collect_list(F.struct("slot", "profile"))).alias("_p"),
                F.count("profile").alias("_n")))
    return (vec.where(F.col("_n") == SLOTS)
            .select("meter_id", F.transform("_p", lambda s: s["profile"]).alias("profile")))


def _cluster_count(n: int, k: int) -> int:
    return max(1, min(k, n))


def profile_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Six k-means clusters of meters by normalized profile shape (an exact
    Lloyd fixed point refined from the best of ten k-means|| starts)."""
    vec = profile_vectors(spark, data_dir).cache()
    n = vec.count()
    centres = relabel_by_centre(kmeans_fit(vec, "profile", _cluster_count(n, k)))
    return assign(vec, "profile", centres).select("meter_id", "cluster")


def cluster_profiles(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Size, sorted members and per-slot mean curve of each meter cluster."""
    vec = profile_vectors(spark, data_dir).cache()
    n = vec.count()
    centres = relabel_by_centre(kmeans_fit(vec, "profile", _cluster_count(n, k)))
    clustered = assign(vec, "profile", centres)
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list("meter_id")).alias("members"),
        _mean_curve("profile").alias("mean_curve"))


def _mean_curve(curve: str):
    return F.array(*[F.avg(F.col(curve)[i]) for i in range(SLOTS)])


def k_sweep(spark: SparkSession, data_dir: str, ks: range = range(2, 21), seeds: int = 10) -> DataFrame:
    """inertia, second-nearest inertia and silhouette of a k-means fixed point for
    each k. All clusterings are scored by one blocked silhouette pass."""
    vec = profile_vectors(spark, data_dir).cache()
    n = vec.count()
    rows, cols = [], []
    labeled = vec
    for k in [k for k in ks if k <= n]:
        centres = relabel_by_centre(kmeans_fit(vec, "profile", k, seeds=tuple(range(seeds))))
        a, b = inertia_pair(vec, "profile", centres)
        rows.append((k, a, b))
        labeled = assign(labeled, "profile", centres, f"_k{k}")
        cols.append(f"_k{k}")
    if not rows:
        return spark.createDataFrame([], "k int, inertia double, second_inertia double, silhouette double")
    labeled = labeled.withColumn("_labels", F.array(*cols))
    sil = {int(r["labeling"]): r["silhouette"]
           for r in silhouettes(labeled, "meter_id", "profile", "_labels").collect()}
    out = [(k, a, b, float(sil.get(i, 0.0))) for i, (k, a, b) in enumerate(rows)]
    vec.unpersist()
    return spark.createDataFrame(out, "k int, inertia double, second_inertia double, silhouette double")


def profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each meter's centred profile on the first two principal
    axes (each signed so its largest-magnitude element is positive), with the
    variance share of each axis."""
    vec = profile_vectors(spark, data_dir).cache()
    v = vec.select("meter_id", array_to_vector("profile").alias("_v"))
    model = PCA(k=2, inputCol="_v", outputCol="_pc").fit(v)
    pc = model.pc.toArray()
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    mean = np.asarray(v.agg(Summarizer.mean(F.col("_v"))).first()[0].toArray())
    ratio = model.explainedVariance.toArray()

    def coord(j: int):
        centred = F.zip_with("profile", F.array(*[F.lit(float(m)) for m in mean]), lambda a, b: a - b)
        prod = F.zip_with(centred, F.array(*[F.lit(float(x)) for x in pc[:, j]]), lambda a, b: a * b)
        return F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + x)

    return vec.select("meter_id", coord(0).alias("pc1"), coord(1).alias("pc2"),
                      F.lit(float(ratio[0])).alias("var_ratio1"), F.lit(float(ratio[1])).alias("var_ratio2"))


def profile_tsne(spark: SparkSession, data_dir: str, perplexity: float = 30.0) -> DataFrame:
    """Each meter on a two-dimensional map that keeps similar daily curves together."""
    return tsne(profile_vectors(spark, data_dir).cache(), "meter_id", "profile", perplexity=perplexity)


def busiest_meter(readings: DataFrame) -> str | None:
    """The meter with the most complete days, ties to the smallest id."""
    days = readings.groupBy("meter_id", interval_day("reading_ts").alias("day")).count().where(F.col("count") == SLOTS)
    row = days.groupBy("meter_id").count().orderBy(F.desc("count"), "meter_id").first()
    return row["meter_id"] if row else None


def _curve_stats(curve: str):
    mean = F.aggregate(curve, F.lit(0.0), lambda acc, x: acc + x) / F.size(curve)
    var = F.aggregate(F.transform(curve, lambda x: (x - mean) * (x - mean)), F.lit(0.0),
                      lambda acc, x: acc + x) / F.size(curve)
    return mean, F.sqrt(var)


def _typed_days(spark: SparkSession, data_dir: str, meter_id: str | None, k: int) -> DataFrame:
    """``day``, ``curve`` and ``cluster`` of one meter's complete days, in ``k`` k-means clusters of raw curves."""
    readings = active_readings(spark, data_dir)
    meter = meter_id or busiest_meter(readings)
    days = _curves(readings.where(F.col("meter_id") == F.lit(meter))).where(F.col("readings") == SLOTS).cache()
    n = days.count()
    if n == 0:
        return days.withColumn("cluster", F.lit(0))
    return assign(days, "curve", relabel_by_centre(kmeans_fit(days, "curve", _cluster_count(n, k))))


def day_clusters(spark: SparkSession, data_dir: str, meter_id: str | None = None,
                 k: int = 3) -> DataFrame:
    """One meter's complete days in k = 3 k-means clusters of raw curves, with
    each day's mean and population standard deviation."""
    mean, std = _curve_stats("curve")
    return _typed_days(spark, data_dir, meter_id, k).select("meter_id", "day", "cluster", mean.alias("mean"), std.alias("std"))


def day_cluster_load(spark: SparkSession, data_dir: str, meter_id: str | None = None, k: int = 3) -> DataFrame:
    """Days, mean curve, and mean and population standard deviation of the daily load of each day type."""
    load = _curve_stats("curve")[0]
    return (_typed_days(spark, data_dir, meter_id, k).withColumn("load", load).groupBy("cluster").agg(
        F.count("*").alias("days"), F.array_sort(F.collect_list("day")).alias("members"), F.avg("load").alias("mean_load"),
        F.stddev_pop("load").alias("sd_load"), _mean_curve("curve").alias("mean_curve")))


def calendar_columns(day: str = "day") -> list:
    return [day_label(day).alias("label"), day_name(day).alias("day_name"),
            weekday_index(day).cast("int").alias("weekday_index"), month_name(day).alias("month_name"),
            F.year(day).cast("int").alias("year"), season(day).alias("season")]


def day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day present in the loads with its label, weekday, month, year and season."""
    days = raw_loads(spark, data_dir).select(interval_day("reading_ts").alias("day")).distinct()
    return days.select("day", *calendar_columns("day"))


def day_cluster_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustered days counted by year, weekday, month and season per cluster."""
    days = day_clusters(spark, data_dir)
    dims = F.array(
        F.struct(F.lit("year").alias("dimension"), F.year("day").cast("string").alias("level")),
        F.struct(F.lit("weekday").alias("dimension"), day_name("day").alias("level")),
        F.struct(F.lit("month").alias("dimension"), month_name("day").alias("level")),
        F.struct(F.lit("season").alias("dimension"),
                 F.concat_ws("-", F.year("day").cast("string"), season("day").cast("string")).alias("level")))
    return (days.select("cluster", F.inline(dims)).groupBy("cluster", "dimension", "level")
            .agg(F.count(F.lit(1)).alias("days")))


# -- reference SQL over a view named meter_loads ----------------------------------------

_PARSED = """(SELECT meter_id, reading_ts, min(v) AS load_kw FROM (
    SELECT meter_id, reading_ts, CAST(replace(load_text, ',', '.') AS DOUBLE) AS v FROM meter_loads
    WHERE regexp_full_match(load_text, '-?[0-9]+(,[0-9]+)?')) p
  GROUP BY meter_id, reading_ts HAVING min(v) = max(v))"""

LOAD_INGEST_SQL = f"SELECT * FROM {_PARSED} t"

YEAR_COVERAGE_SQL = """
SELECT CAST(year(reading_ts - INTERVAL 15 MINUTE) AS INTEGER) AS year, count(DISTINCT reading_ts) AS stamps,
  count(DISTINCT reading_ts) / 96.0 AS days FROM meter_loads GROUP BY 1"""

IDLE_BY_YEAR_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, count(*) AS meters, count(*) FILTER (WHERE m = 0) AS idle_meters FROM (
  SELECT year(reading_ts - INTERVAL 15 MINUTE) AS year, meter_id, avg(load_kw) AS m FROM {_PARSED} t GROUP BY 1, 2) y
GROUP BY year"""

GAP_REPORT_SQL = f"""
SELECT meter_id, reading_ts + INTERVAL 15 MINUTE AS gap_start, following - INTERVAL 15 MINUTE AS gap_end,
  date_diff('minute', reading_ts, following) // 15 - 1 AS missing
FROM (SELECT meter_id, reading_ts, lead(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS following
  FROM {_PARSED} t WHERE minute(reading_ts) % 15 = 0 AND date_trunc('minute', reading_ts) = reading_ts) n
WHERE following > reading_ts + INTERVAL 15 MINUTE"""

_ACTIVE = f"""(SELECT meter_id, reading_ts, load_kw FROM {_PARSED} t
  WHERE reading_ts BETWEEN TIMESTAMP '{SPAN_START}' AND TIMESTAMP '{SPAN_END}'
    AND meter_id NOT IN (SELECT meter_id FROM {_PARSED} i
      WHERE reading_ts BETWEEN TIMESTAMP '{IDLE_START}' AND TIMESTAMP '{IDLE_END}'
      GROUP BY meter_id HAVING avg(load_kw) = 0))"""

ACTIVE_READINGS_SQL = f"SELECT * FROM {_ACTIVE} a"

NORMALIZED_PROFILES_SQL = f"""
SELECT meter_id, slot, avg_load, CASE WHEN avg(avg_load) OVER (PARTITION BY meter_id) <> 0
  THEN avg_load / avg(avg_load) OVER (PARTITION BY meter_id) END AS profile
FROM (SELECT meter_id, strftime(reading_ts, '%H:%M:%S') AS slot, avg(load_kw) AS avg_load FROM {_ACTIVE} a GROUP BY 1, 2) s"""

DAY_CALENDAR_SQL = """
SELECT day, lower(strftime(day, '%a')) || '-' || strftime(day, '%Y-%m-%d') AS label, strftime(day, '%A') AS day_name,
  CAST(isodow(day) - 1 AS INTEGER) AS weekday_index, strftime(day, '%B') AS month_name, CAST(year(day) AS INTEGER) AS year,
  CAST((month(day) % 12 + 3) // 3 AS INTEGER) AS season
FROM (SELECT DISTINCT CAST(reading_ts - INTERVAL 15 MINUTE AS DATE) AS day FROM meter_loads) d"""
