"""Delimited text: fields of a line, files with quoted fields, and sheets whose names stand on the second line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for an empty field while a file is read, so that it stays apart from a quoted empty text.
_NO_TEXT = "\ufdd0"


def fields(line: str | Column, separator: str) -> Column:
    """The fields of a line. Every separator counts; one pair of double quotes around a field is taken off."""
    return F.transform(F.split(line, f"\\Q{separator}\\E", -1), lambda x: F.when(
        (F.length(x) > 1) & x.startswith('"') & x.endswith('"'), F.substring(x, F.lit(2), F.length(x) - 2)).otherwise(x))


def read_quoted(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """All rows of delimited files with a header line, every column as text.

    Double quotes may hold separators, line breaks and doubled quotes; a backslash is an ordinary character and white
    space stays. An empty field is null, two double quotes are an empty text. A column without a name is called after
    its place, ``_c0`` first. A quoted line break can stand anywhere, so each file is read by one task: deliver large
    tables as many files.
    """
    return spark.read.csv(path, sep=separator, header=True, multiLine=True, lineSep="\n", quote='"', escape='"',
                          nullValue=_NO_TEXT, emptyValue="", inferSchema=False, mode="FAILFAST")


def read_sheets(spark: SparkSession, path: str, columns: Sequence[str], separator: str = ",") -> DataFrame:
    """Rows of sheets that have a banner on line 1 and their column names on line 2, as text.

    Each file's own second line says which field is which, with blanks turned into underscores; ``columns`` are
    returned, null where a field is empty or a file lacks the column.
    """
    # numbered in reading order: a file's first block starts with its lines 1 and 2
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    first = lines.where("block = 0").groupBy("file").agg((F.min("place") + 1).alias("second"))
    named = lines.join(first, "file").where(F.col("place") == F.col("second")).select(
        "file", "second", F.transform(fields("value", separator), lambda x: F.translate(x, " ", "_")).alias("names"))
    rows = lines.join(named, "file").where((F.col("block") > 0) | (F.col("place") > F.col("second")))
    return rows.select(fields("value", separator).alias("row"), "names").select(*[
        F.nullif(F.get("row", F.array_position("names", F.lit(name)).cast("int") - 1), F.lit("")).alias(name) for name in columns])
