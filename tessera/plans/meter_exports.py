"""Wide load exports, one column per meter, turned into the long table of meter readings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import interval_day
from tessera.functions.columns import decimal_comma_number
from tessera.session import fresh_dir
from tessera.sources.delimited import fields
from tessera.sources.tables import read_table

TABLE = "meter_exports"
#: Characters of exported lines whose loads meet in one task; about a million loads.
TASK_CHARACTERS = 2 ** 23
STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def with_headers(lines: DataFrame) -> DataFrame:
    """The fields of each line after the first of its file, with the ``names`` on that first line (null if it is missing)
    and the ``reason`` to refuse the whole line."""
    split = lines.select("source_file", "line_number", "line", fields("line", ";").alias("row"))
    headers = (lines.where("line_number = 1").groupBy("source_file").agg(F.min("line").alias("header"))
               .select("source_file", fields("header", ";").alias("names")))
    stamp = F.when(F.col("row")[0].rlike(STAMP), F.col("row")[0].try_cast("timestamp_ntz"))
    return (split.where("line_number > 1").join(headers, "source_file", "left").withColumn("reading_ts", stamp)
            .withColumn("reason", F.when(F.col("names").isNull(), "file without a header line")
                        .when(F.size("row") != F.size("names"), "number of fields differs from the header")
                        .when(F.col("reading_ts").isNull(), "no real time stamp")))


def parse_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one ``load_kw`` per meter and stamp, quarantined lines and loads).

    Each file names its meters on line 1, in an order of its own. The quarantine says where a refused line or load
    stands and why; readings whose loads disagree are there once, without a place, and give no row in the table.
    """
    judged = with_headers(lines)
    load = F.arrays_zip(F.slice("names", 2, F.size("names")).alias("meter_id"), F.slice("row", 2, F.size("row")).alias("load_text"))
    loads = (judged.where("reason is null").select("source_file", "line_number", "reading_ts", F.inline(load))
             .withColumn("load_kw", decimal_comma_number("load_text"))
             .withColumn("reason", F.when(F.col("meter_id") == "", "load without a meter id")
                         .when(F.col("load_kw").isNull(), "unreadable load text")))
    # compressed lines hold many loads, so tasks are cut by text; dealt first, equal readings are never gathered before they meet
    tasks = math.ceil((lines.agg(F.sum(F.length("line"))).first()[0] or 1) / TASK_CHARACTERS)
    readings = (loads.where("reason is null").select("meter_id", "reading_ts", "load_kw")
                .repartition(max(tasks, lines.sparkSession.sparkContext.defaultParallelism), "meter_id", "reading_ts")
                .groupBy("meter_id", "reading_ts")
                .agg(F.min("load_kw").alias("load_kw"), F.max("load_kw").alias("most")))
    disagree = readings.where("load_kw <> most").select(
        "meter_id", "reading_ts", F.concat_ws(" / ", "load_kw", "most").alias("text"), F.lit("loads disagree").alias("reason"))
    place = ["source_file", "line_number"]
    refused = (judged.where("reason is not null").select(*place, F.col("line").alias("text"), "reason")
               .unionByName(loads.where("reason is not null").select(
                   *place, "meter_id", "reading_ts", F.col("load_text").alias("text"), "reason"), allowMissingColumns=True)
               .unionByName(disagree, allowMissingColumns=True))
    return (readings.where("load_kw = most").drop("most"),
            refused.select(*place, "meter_id", "reading_ts", "text", "reason"))


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load per meter and stamp from all delivered exports."""
    return parse_exports(read_table(spark, data_dir, TABLE))[0]


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused lines and loads of the exports with their place and reason, and readings that disagree."""
    return parse_exports(read_table(spark, data_dir, TABLE))[1]


def write_export_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the long table to ``loads`` and the quarantine beside it; a rerun replaces both."""
    table, quarantine = parse_exports(read_table(spark, data_dir, TABLE))
    table.write.mode("overwrite").parquet(f"{out_dir}/loads")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's quarter-hour of highest total load, ties to the earliest, and every meter's share of that load.

    A stamp ends its quarter-hour, so midnight belongs to the day before. Loads are added as exact decimals.
    """
    path = f"{fresh_dir(spark, 'meter-peaks')}/loads"
    export_ingest(spark, data_dir).withColumn("day", interval_day("reading_ts")).write.parquet(path)
    loads = spark.read.parquet(path)
    totals = loads.groupBy("day", "reading_ts").agg(F.sum(F.col("load_kw").cast("decimal(38,15)")).alias("total"))
    highest = F.min_by(F.struct("reading_ts", "total"), F.struct((-F.col("total")).alias("least"), "reading_ts"))
    peaks = totals.groupBy("day").agg(highest.alias("peak")).select(
        "day", F.col("peak.reading_ts").alias("peak_ts"), F.col("peak.total").cast("double").alias("total_kw"))
    own = (loads.join(peaks, "day").groupBy("day", "meter_id", "peak_ts", "total_kw")
           .agg(F.max(F.when(F.col("reading_ts") == F.col("peak_ts"), F.col("load_kw"))).alias("load_kw"), F.max("load_kw").alias("own_peak_kw")))
    return own.select("day", "meter_id", "peak_ts", "total_kw", "load_kw",
                      F.try_divide("load_kw", "total_kw").alias("share"), "own_peak_kw")


# -- reference SQL over a view named meter_exports --------------------------------------

_FIELDS = "list_transform(string_split({}, ';'), lambda x: regexp_replace(x, '^\"((?s).*)\"$', '\\1'))"

EXPORT_INGEST_SQL = f"""
WITH headers AS (SELECT DISTINCT source_file, {_FIELDS.format('line')} AS names FROM meter_exports WHERE line_number = 1),
rows AS (SELECT source_file, {_FIELDS.format('line')} AS fields FROM meter_exports WHERE line_number > 1),
loads AS (SELECT TRY_CAST(fields[1] AS TIMESTAMP) AS reading_ts, unnest(names[2:]) AS meter_id, unnest(fields[2:]) AS load_text
  FROM rows JOIN headers USING (source_file) WHERE len(names) = len(fields)
    AND regexp_full_match(fields[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT meter_id, reading_ts, min(CAST(replace(load_text, ',', '.') AS DOUBLE)) AS load_kw FROM loads
WHERE reading_ts IS NOT NULL AND meter_id <> '' AND regexp_full_match(load_text, '-?[0-9]+(,[0-9]+)?')
GROUP BY meter_id, reading_ts
HAVING min(CAST(replace(load_text, ',', '.') AS DOUBLE)) = max(CAST(replace(load_text, ',', '.') AS DOUBLE))"""

PEAK_SHARES_SQL = f"""
WITH loads AS (SELECT *, CAST(reading_ts - INTERVAL 15 MINUTES AS DATE) AS day FROM ({EXPORT_INGEST_SQL}) e),
totals AS (SELECT day, reading_ts, sum(CAST(load_kw AS DECIMAL(38,12))) AS total FROM loads GROUP BY day, reading_ts),
peaks AS (SELECT day, reading_ts AS peak_ts, CAST(total AS DOUBLE) AS total_kw FROM totals
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY total DESC, reading_ts) = 1)
SELECT day, meter_id, peak_ts, total_kw, max(load_kw) FILTER (reading_ts = peak_ts) AS load_kw,
  CASE WHEN total_kw <> 0 THEN max(load_kw) FILTER (reading_ts = peak_ts) / total_kw END AS share, max(load_kw) AS own_peak_kw
FROM loads JOIN peaks USING (day) GROUP BY day, meter_id, peak_ts, total_kw"""
