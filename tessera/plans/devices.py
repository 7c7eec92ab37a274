"""Device readings: distinct-device rankings, filtered listings, profiles,
correlations, densities, a health report, samples and approximate summaries.

The readings table is IoT data as landed from JSON. One gateway device sends a
large share of all rows, so every distinct count aggregates on (group, device)
first: the hot device collapses map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import unit_hash
from tessera.operators.correlation import pair_correlations
from tessera.operators.prefix import running_totals
from tessera.operators.profile import column_profile, describe_columns, pair_density
from tessera.operators.ranking import rank_rows, top_groups_by_distinct
from tessera.session import fresh_dir
from tessera.sources.readings_json import (READING_COLUMNS, parse_reading_lines, quarantined_lines,
                                           valid_readings)
from tessera.sources.tables import read_table

TABLE = "device_readings"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


# -- distinct devices per group, ranked -------------------------------------------------

def country_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per country code; the 100 countries with the most."""
    return top_groups_by_distinct(readings(spark, data_dir), "cca3", "device_id", 100, "devices")


def red_lcd_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per country among readings whose display shows red; top 100."""
    df = readings(spark, data_dir).where(F.col("lcd") == "red")
    return top_groups_by_distinct(df, "cca3", "device_id", 100, "devices")


def dead_battery_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per country that reported an empty battery; top 100."""
    df = readings(spark, data_dir).where(F.col("battery_level") == 0)
    return top_groups_by_distinct(df, "cca3", "device_id", 100, "devices")


def mac_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five countries with the most distinct device-mac devices."""
    df = readings(spark, data_dir).where(F.col("device_name").contains("device-mac"))
    return top_groups_by_distinct(df, "cca3", "device_id", 5, "devices")


def lcd_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per display colour (null is a colour), ranked."""
    return top_groups_by_distinct(readings(spark, data_dir), "lcd", "device_id", None, "devices")


def sensor_pads_poland(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sensor-pad devices located in Poland (case-sensitive name match)."""
    df = readings(spark, data_dir).where(
        (F.col("cca3") == "POL") & F.col("device_name").contains("sensor-pad"))
    return df.groupBy("cca3").agg(F.count_distinct("device_id").alias("devices"))


# -- filtered listings -----------------------------------------------------------------

def hot_humid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that are both hot (temp > 30) and humid (humidity > 70)."""
    return readings(spark, data_dir).where((F.col("temp") > 30) & (F.col("humidity") > 70))


def warm_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count, mean temperature and mean humidity per country over warm readings."""
    return (readings(spark, data_dir).where(F.col("temp") > 25).groupBy("cca3")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"),
                 F.avg("humidity").alias("avg_humidity")))


def high_co2_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and CO2 level of readings above 1400, highest first."""
    return (readings(spark, data_dir).where(F.col("c02_level") > 1400)
            .select("cca3", "c02_level").orderBy(F.col("c02_level").desc()))


def co2_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device name, country and CO2 level of readings above 1300."""
    return (readings(spark, data_dir).where(F.col("c02_level") > 1300)
            .select("device_name", "cca3", "c02_level"))


def battery_co2_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery, CO2 and name of readings with battery above 6, by CO2 ascending."""
    return (readings(spark, data_dir).where(F.col("battery_level") > 6)
            .select("battery_level", "c02_level", "device_name")
            .orderBy(F.col("c02_level").asc_nulls_last()))


def warm_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm readings as positional records (_1 temp, _2 name, _3 id, _4 country)."""
    return (readings(spark, data_dir).where(F.col("temp") > 25)
            .select(F.col("temp").alias("_1"), F.col("device_name").alias("_2"),
                    F.col("device_id").alias("_3"), F.col("cca3").alias("_4")))


# -- profiles --------------------------------------------------------------------------

def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sd, min and max of every readings column."""
    return describe_columns(readings(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and null counts of every readings column, with the table's shape."""
    return column_profile(readings(spark, data_dir))


NUMERIC_COLUMNS = ["device_id", "latitude", "longitude", "temp", "humidity",
                   "battery_level", "c02_level", "timestamp"]


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of CO2 level and of battery level with every other numeric column."""
    pairs = [(t, c) for t in ("c02_level", "battery_level") for c in NUMERIC_COLUMNS if c != t]
    return pair_correlations(readings(spark, data_dir), pairs, "target", "column")


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 x 10 grid counts for each pair of battery, CO2, humidity and temperature."""
    return pair_density(readings(spark, data_dir),
                        ["battery_level", "c02_level", "humidity", "temp"], 10)


def country_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country devices, alert devices, distinct readings and mean conditions.

    Exact repeats are removed first (the shuffle spreads over all columns, so the
    hot gateway device does not land in one task); the rest is a per-device
    aggregate, pre-combined map-side, and a small per-country aggregate.
    """
    distinct_rows = readings(spark, data_dir).dropDuplicates()
    per_device = distinct_rows.groupBy("cca3", "device_id").agg(
        F.max((F.col("lcd") == "red").cast("int")).alias("_red"),
        F.max((F.col("battery_level") == 0).cast("int")).alias("_dead"),
        F.max(F.col("device_name").contains("sensor-pad").cast("int")).alias("_pad"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("temp").alias("_t_sum"), F.count("temp").alias("_t_n"),
        F.sum("humidity").alias("_h_sum"), F.count("humidity").alias("_h_n"),
        F.max("c02_level").alias("_c02"))
    return per_device.groupBy("cca3").agg(
        F.count(F.lit(1)).alias("devices"),
        F.coalesce(F.sum("_red"), F.lit(0)).cast("long").alias("red_devices"),
        F.coalesce(F.sum("_dead"), F.lit(0)).cast("long").alias("dead_battery_devices"),
        F.coalesce(F.sum("_pad"), F.lit(0)).cast("long").alias("sensor_pad_devices"),
        F.sum("_rows").alias("readings"),
        F.try_divide(F.sum("_t_sum").cast("double"), F.sum("_t_n")).alias("avg_temp"),
        F.try_divide(F.sum("_h_sum").cast("double"), F.sum("_h_n")).alias("avg_humidity"),
        F.max("_c02").alias("max_c02"))


# -- samples and approximate summaries -------------------------------------------------

def sample_fraction(df: DataFrame, p: float, seed: int) -> DataFrame:
    """Keep each row, every repeated copy included, independently with chance p.

    Identical rows are counted (a partial aggregate, so repeats collapse
    map-side) and copy i of a row is kept when the hash of (seed, row, i) is
    below p. The draw depends only on the rows, never on partitioning.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
                            .alias("_copy"))
    return copies.where(unit_hash(seed, *cols, "_copy") < F.lit(p)).select(*cols)


def sample_readings(spark: SparkSession, data_dir: str, p: float = 0.8,
                    seed: int = 42) -> DataFrame:
    """Repeatable 80 percent sample of the readings."""
    return sample_fraction(readings(spark, data_dir), p, seed)


def approx_country_devices(spark: SparkSession, data_dir: str,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per country, mergeable across
    partitions and fixed in memory per group."""
    return (readings(spark, data_dir).groupBy("cca3")
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices_est")))


def approx_co2_quantiles(spark: SparkSession, data_dir: str,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate CO2 quartiles and 95th percentile per country from a bounded
    quantile sketch (rank error about n / accuracy); each value occurs in the group."""
    q = F.percentile_approx("c02_level", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (readings(spark, data_dir).where(F.col("c02_level").isNotNull()).groupBy("cca3")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("cca3", "n", *[F.col("_q")[i].alias(name)
                                   for i, name in enumerate(["q25", "q50", "q75", "q95"])]))


# -- JSON feed ingest --------------------------------------------------------------------

def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reading_lines(read_table(spark, data_dir, "device_feed"), "line",
                               ("source_file", "line_number"))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the raw JSON feed: one row per distinct valid record."""
    return valid_readings(parsed_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that give no reading, with file, line number, text and reason."""
    return quarantined_lines(parsed_feed(spark, data_dir))


def write_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the typed readings and the quarantined lines. Each output is
    replaced whole through Spark's commit protocol, so a rerun after a stop
    neither loses nor repeats records."""
    parsed = parsed_feed(spark, data_dir).cache()
    valid_readings(parsed).write.mode("overwrite").parquet(f"{out_dir}/readings")
    quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    parsed.unpersist()
    return f"{out_dir}/readings", f"{out_dir}/quarantine"


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last reading of every device, from the landed readings and the raw feed together.

    All fields come from the reading with the largest timestamp, however late it arrived; of several, from the smallest
    by the other fields, null last. ``readings`` counts distinct readings. A device that sends a large share of all rows
    is reduced before the shuffle.
    """
    rows = readings(spark, data_dir).select(*READING_COLUMNS).unionByName(feed_ingest(spark, data_dir)).distinct()
    fields = ["device_name", "cca3", "temp", "humidity", "battery_level", "c02_level", "lcd"]
    null_last = [part for name in fields for part in (F.col(name).isNull().alias(f"no_{name}"), name)]
    # the complement turns the order of timestamps around without an overflow
    last = F.min(F.struct(F.bitwise_not("timestamp").alias("latest"), *null_last, "timestamp")).alias("last")
    return rows.groupBy("device_id").agg(last, F.count("*").alias("readings")).select(
        "device_id", *[f"last.{name}" for name in (*fields, "timestamp")], "readings")


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a device's display stayed red, from the landed readings and the raw feed together.

    A moment is a distinct timestamp of a device, red if any of its readings is. Each moment is numbered by the moments
    before it that are not red: those of one episode share that number with the moment that ends it, so one aggregate
    gives the episode and its end. Running totals are cut into time ranges, so a device with very many readings is no
    single task.
    """
    fields = ["device_id", "timestamp", "lcd", "c02_level"]
    rows = readings(spark, data_dir).select(*fields).unionByName(feed_ingest(spark, data_dir).select(*fields))
    red = F.col("lcd") == "red"
    path = f"{fresh_dir(spark, 'device-moments')}/moments"
    (rows.where("lcd is not null").groupBy("device_id", "timestamp")
     .agg(F.max(red).alias("red"), F.max(F.when(red, F.col("c02_level"))).alias("c02"))
     .withColumn("calm", (~F.col("red")).cast("bigint")).write.parquet(path))
    counted = running_totals(spark.read.parquet(path), ["timestamp"], ["calm"], ["device_id"])
    at_red = F.when(F.col("red"), F.col("timestamp"))
    return (counted.groupBy("device_id", (F.col("calm_cum") - F.col("calm")).alias("calm_before"))
            .agg(F.min(at_red).alias("start_ts"), F.max(at_red).alias("end_ts"),
                 F.max(F.when(~F.col("red"), F.col("timestamp"))).alias("cleared_ts"),
                 F.count_if("red").alias("moments"), F.max("c02").alias("max_c02"))
            .where("moments > 0").drop("calm_before"))


# -- reference SQL over a view named device_readings ------------------------------------

def _ranked_sql(where: str, limit: int | None, key: str = "cca3") -> str:
    cut = f"LIMIT {limit}" if limit else ""
    return f"""
SELECT {key}, devices, CAST(row_number() OVER (ORDER BY devices DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {key}, count(DISTINCT device_id) AS devices FROM device_readings {where} GROUP BY {key}) g
ORDER BY devices DESC, {key} ASC NULLS LAST {cut}"""


DEVICES_PER_COUNTRY_SQL = _ranked_sql("", 100)
RED_LCD_DEVICES_PER_COUNTRY_SQL = _ranked_sql("WHERE lcd = 'red'", 100)
DEAD_BATTERY_DEVICES_PER_COUNTRY_SQL = _ranked_sql("WHERE battery_level = 0", 100)
MAC_DEVICES_PER_COUNTRY_SQL = _ranked_sql("WHERE device_name LIKE '%device-mac%'", 5)
DEVICES_PER_LCD_SQL = _ranked_sql("", None, "lcd")

SENSOR_PADS_IN_POLAND_SQL = """
SELECT cca3, count(DISTINCT device_id) AS devices FROM device_readings
WHERE cca3 = 'POL' AND device_name LIKE '%sensor-pad%' GROUP BY cca3"""

HOT_HUMID_READINGS_SQL = "SELECT * FROM device_readings WHERE temp > 30 AND humidity > 70"

WARM_COUNTRY_MEANS_SQL = """
SELECT cca3, count(*) AS readings, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity
FROM device_readings WHERE temp > 25 GROUP BY cca3"""

HIGH_CO2_READINGS_SQL = """
SELECT cca3, c02_level FROM device_readings WHERE c02_level > 1400 ORDER BY c02_level DESC"""

CO2_WATCHLIST_SQL = """
SELECT device_name, cca3, c02_level FROM device_readings WHERE c02_level > 1300"""

BATTERY_CO2_LISTING_SQL = """
SELECT battery_level, c02_level, device_name FROM device_readings
WHERE battery_level > 6 ORDER BY c02_level ASC NULLS LAST"""

WARM_TUPLES_SQL = """
SELECT temp AS _1, device_name AS _2, device_id AS _3, cca3 AS _4 FROM device_readings WHERE temp > 25"""

_STRING_COLUMNS = {"device_name", "ip", "cca2", "cca3", "cn", "scale", "lcd"}

DESCRIBE_READINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, "
    + ("CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, "
       if c in _STRING_COLUMNS else
       f"avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev, ")
    + f"CAST(min({c}) AS VARCHAR) AS min, CAST(max({c}) AS VARCHAR) AS max FROM device_readings"
    for c in READING_COLUMNS)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, {i + 1} AS position, "
    f"'{'string' if c in _STRING_COLUMNS else ('double' if c in ('latitude', 'longitude') else 'bigint')}' AS data_type, "
    f"count({c}) AS non_null, count(*) - count({c}) AS nulls, count(*) > count({c}) AS has_nulls, "
    f"count(*) AS table_rows FROM device_readings"
    for i, c in enumerate(READING_COLUMNS))

NUMERIC_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, '{c}' AS column, regr_count({t}, {c}) AS pairs, "
    f"CASE WHEN regr_sxx({t}, {c}) * regr_syy({t}, {c}) > 0 "
    f"THEN regr_sxy({t}, {c}) / sqrt(regr_sxx({t}, {c}) * regr_syy({t}, {c})) END AS r "
    f"FROM device_readings"
    for t in ("c02_level", "battery_level") for c in NUMERIC_COLUMNS if c != t)

COUNTRY_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_readings)
SELECT cca3, count(DISTINCT device_id) AS devices,
       count(DISTINCT CASE WHEN lcd = 'red' THEN device_id END) AS red_devices,
       count(DISTINCT CASE WHEN battery_level = 0 THEN device_id END) AS dead_battery_devices,
       count(DISTINCT CASE WHEN device_name LIKE '%sensor-pad%' THEN device_id END) AS sensor_pad_devices,
       count(*) AS readings, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity,
       max(c02_level) AS max_c02
FROM d GROUP BY cca3"""

_DENSITY_COLUMNS = ["battery_level", "c02_level", "humidity", "temp"]


def _density_bin(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN b.hi_{c} = b.lo_{c} THEN 1 "
            f"ELSE least(CAST(floor(10 * ({c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c})) AS INTEGER) + 1, 10) END")


PAIR_DENSITY_SQL = (
    "WITH b AS (SELECT " + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _DENSITY_COLUMNS)
    + " FROM device_readings), g AS (SELECT " + ", ".join(f"{_density_bin(c)} AS b_{c}" for c in _DENSITY_COLUMNS)
    + " FROM device_readings, b)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{c}' AS col_b, b_{a} AS bin_a, b_{c} AS bin_b, count(*) AS rows "
        f"FROM g WHERE b_{a} IS NOT NULL AND b_{c} IS NOT NULL GROUP BY b_{a}, b_{c}"
        for i, a in enumerate(_DENSITY_COLUMNS) for c in _DENSITY_COLUMNS[i + 1:]))

_JSON_FIELDS = [("device_id", "int"), ("device_name", "str"), ("ip", "str"), ("cca2", "str"), ("cca3", "str"),
                ("cn", "str"), ("latitude", "num"), ("longitude", "num"), ("scale", "str"), ("temp", "int"),
                ("humidity", "int"), ("battery_level", "int"), ("c02_level", "int"), ("lcd", "str"),
                ("timestamp", "int")]


def _json_field(name: str, kind: str) -> str:
    t = f"json_type(line, '$.{name}')"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.{name}') AS BIGINT) END AS {name}"
    if kind == "num":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.{name}') AS DOUBLE) "
                f"END AS {name}")
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(line, '$.{name}') END AS {name}"


# The feed SQL reads a view named device_feed.
FEED_INGEST_SQL = (
    "SELECT DISTINCT * FROM (SELECT " + ", ".join(_json_field(n, k) for n, k in _JSON_FIELDS)
    + " FROM device_feed WHERE json_valid(line) AND json_type(line) = 'OBJECT') p "
    "WHERE device_id IS NOT NULL AND timestamp IS NOT NULL")

LATEST_STATUS_SQL = f"""
SELECT device_id, device_name, cca3, temp, humidity, battery_level, c02_level, lcd, timestamp, readings FROM (
  SELECT *, count(*) OVER (PARTITION BY device_id) AS readings, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC,
    device_name NULLS LAST, cca3 NULLS LAST, temp NULLS LAST, humidity NULLS LAST, battery_level NULLS LAST, c02_level NULLS LAST,
    lcd NULLS LAST) AS place
  FROM (SELECT {", ".join(READING_COLUMNS)} FROM device_readings UNION SELECT {", ".join(READING_COLUMNS)} FROM ({FEED_INGEST_SQL}) f) r) p
WHERE place = 1"""

ALARM_EPISODES_SQL = f"""
WITH moments AS (
  SELECT device_id, timestamp, bool_or(lcd = 'red') AS red, max(CASE WHEN lcd = 'red' THEN c02_level END) AS c02
  FROM (SELECT device_id, timestamp, lcd, c02_level FROM device_readings
        UNION ALL SELECT device_id, timestamp, lcd, c02_level FROM ({FEED_INGEST_SQL}) f) r
  WHERE lcd IS NOT NULL GROUP BY device_id, timestamp),
placed AS (
  SELECT *, lead(timestamp) OVER d AS next_ts, row_number() OVER d - row_number() OVER (PARTITION BY device_id, red ORDER BY timestamp) AS run
  FROM moments WINDOW d AS (PARTITION BY device_id ORDER BY timestamp))
SELECT e.device_id, start_ts, end_ts, p.next_ts AS cleared_ts, moments, max_c02
FROM (SELECT device_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS moments, max(c02) AS max_c02
      FROM placed WHERE red GROUP BY device_id, run) e
JOIN placed p ON p.device_id = e.device_id AND p.timestamp = e.end_ts"""
