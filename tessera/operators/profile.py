"""Column profiles: shape, null counts, descriptive statistics, quantiles, box
plots, histograms, 2-D densities and level shares.

Every profile is a single aggregate (or two) over the whole table that returns a
long result with one row per column or bin, so cost is one scan whatever the width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.order_stats import quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def _long_rows(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate of per-column structs into one row per struct."""
    return df.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-null and null counts per column, with the table's row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            (F.col("_rows") > F.col(f"_nn{i}")).alias("has_nulls"),
            F.col("_rows").alias("table_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _long_rows(one, structs)


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample sd, min and max of each column, strings included.

    Numeric columns compare numerically; string columns by code point and get
    null mean and sd. min and max are returned as text.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_n{i}"))
        if is_numeric(f.dataType):
            aggs.append(F.avg(c).alias(f"_m{i}"))
            aggs.append(F.stddev_samp(c).alias(f"_s{i}"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"_m{i}"))
            aggs.append(F.lit(None).cast("double").alias(f"_s{i}"))
        aggs.append(F.min(c).alias(f"_lo{i}"))
        aggs.append(F.max(c).alias(f"_hi{i}"))
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.col(f"_n{i}").alias("count"),
            F.col(f"_m{i}").cast("double").alias("mean"),
            F.col(f"_s{i}").cast("double").alias("stddev"),
            _as_text(F.col(f"_lo{i}"), f.dataType).alias("min"),
            _as_text(F.col(f"_hi{i}"), f.dataType).alias("max"),
        )
        for i, f in enumerate(fields)
    ]
    return _long_rows(one, structs)


def numeric_describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample sd, min and max of numeric columns, as doubles."""
    aggs = []
    for i, name in enumerate(cols):
        c = F.col(f"`{name}`")
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}"),
                 F.stddev_samp(c).alias(f"_s{i}"), F.min(c).alias(f"_lo{i}"),
                 F.max(c).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("column"), F.col(f"_n{i}").alias("count"),
                 F.col(f"_m{i}").cast("double").alias("mean"),
                 F.col(f"_s{i}").cast("double").alias("stddev"),
                 F.col(f"_lo{i}").cast("double").alias("min"),
                 F.col(f"_hi{i}").cast("double").alias("max"))
        for i, name in enumerate(cols)
    ]
    return _long_rows(one, structs)


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample sd, min, interpolated quartiles and max per column.

    Quartiles interpolate linearly between order statistics at p(n - 1), like
    pandas; a column without values has none.
    """
    aggs = []
    for i, name in enumerate(cols):
        c = F.col(f"`{name}`").cast("double")
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}"),
                 F.stddev_samp(c).alias(f"_s{i}"), F.min(c).alias(f"_lo{i}"),
                 F.max(c).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("column"), F.col(f"_n{i}").alias("count"),
                 F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
                 F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
        for i, name in enumerate(cols)
    ]
    quartiles = quantiles(melt(df, [], cols, cast="double"), ["column"], "value").drop("rows")
    return _long_rows(one, structs).join(quartiles, "column", "left").select(
        "column", "count", "mean", "std", "min", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))], "max")


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str = "column",
         value: str = "value", cast: str | None = None) -> DataFrame:
    """Wide to long: one row per input row and column; nulls are kept."""
    pairs = [F.struct(F.lit(c).alias(var),
                      (F.col(f"`{c}`").cast(cast) if cast else F.col(f"`{c}`")).alias(value))
             for c in cols]
    return df.select(*ids, F.inline(F.array(*pairs)))


def box_stats(long_df: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """Box-plot numbers per group of a long (groups..., value) table.

    q1, median, q3 interpolate at p(n - 1); whiskers are the furthest values
    inside q1 - 1.5 iqr and q3 + 1.5 iqr; outliers count values beyond them.
    Quartiles per group first, then the fences joined back.
    """
    vals = long_df.where(F.col(value).isNotNull())
    quart = quantiles(vals, groups, value).select(*groups, "rows", *[
        F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    fences = quart.select(*groups, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col(value).cast("double")
    tails = (vals.join(fences, list(groups), "inner")
             .groupBy(*groups)
             .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
                  F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
                  F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers")))
    return quart.join(tails, list(groups), "inner")


def fetch_min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Minimum and maximum of each column in one aggregate (a handful of scalars)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(f"`{c}`")).alias(f"lo{i}"), F.max(F.col(f"`{c}`")).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def equal_width_bin(col: str | Column, lo, hi, bins: int) -> Column:
    """Bin number 1..bins of equal-width bins over [lo, hi]; the maximum lands in
    the last bin, a constant column in bin 1, a null value gives null."""
    c = F.col(col) if isinstance(col, str) else col
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(c.isNotNull(), F.lit(1))
    raw = F.floor((F.lit(bins) * (c - F.lit(lo))) / F.lit(hi - lo)).cast("int") + 1
    return F.when(c.isNotNull(), F.least(raw, F.lit(bins)))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins per column, empty bins included.

    The bounds are one small aggregate; binning and counting are a second scan
    with map-side partial counts.
    """
    spark = df.sparkSession
    bounds = fetch_min_max(df, cols)
    binned = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 equal_width_bin(F.col(f"`{c}`"), *bounds[c], bins).alias("bin"))
        for c in cols])))
    counts = binned.where(F.col("bin").isNotNull()).groupBy("column", "bin").agg(
        F.count(F.lit(1)).alias("rows"))
    frame_rows = []
    for c in cols:
        lo, hi = bounds[c]
        for b in range(1, bins + 1):
            if lo is None:
                edge_lo = edge_hi = None
            else:
                width = (float(hi) - float(lo)) / bins
                edge_lo = float(lo) + (b - 1) * width
                edge_hi = float(hi) if b == bins else float(lo) + b * width
            frame_rows.append((c, b, edge_lo, edge_hi))
    frame = spark.createDataFrame(frame_rows, "column string, bin int, lo double, hi double")
    return (frame.join(F.broadcast(counts), ["column", "bin"], "left")
            .select("column", "bin", "lo", "hi",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts of rows on a bins x bins grid for every column pair (a before b in
    ``cols``), over rows where both values are present; only non-empty cells."""
    bounds = fetch_min_max(df, cols)
    binned = df.select(*[equal_width_bin(F.col(f"`{c}`"), *bounds[c], bins).alias(f"_b{i}")
                         for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      F.col(f"_b{i}").alias("bin_a"), F.col(f"_b{j}").alias("bin_b"))
             for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    cells = binned.select(F.inline(F.array(*pairs)))
    return (cells.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("rows")))


def level_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per level of each column (as text) and the share of the column's
    non-null rows. Nulls are not a level."""
    long_df = melt(df, [], cols, "column", "level", cast="string").where(F.col("level").isNotNull())
    counts = long_df.groupBy("column", "level").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column"))
    return counts.select("column", "level", "rows", (F.col("rows") / total).alias("share"))


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, non-null level as stored) of string columns."""
    long_df = melt(df, [], cols, "column", "level").where(F.col("level").isNotNull())
    return long_df.groupBy("column", "level").agg(F.count(F.lit(1)).alias("rows"))
