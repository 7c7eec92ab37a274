"""Credit-card accounts and next-month default: class balance, correlations,
single-column ROC analysis, stratified splits and folds, and tree-model searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.correlation import pair_correlations
from tessera.operators.metrics import auc, pr_points, roc_points, threshold_sweep
from tessera.operators.ranking import rank_rows
from tessera.operators.sampling import assign_folds, stratified_split
from tessera.sources.delimited import read_sheets
from tessera.sources.tables import read_table

TABLE = "credit_accounts"
KEY = "ID"
LABEL = "default_payment_next_month"
SEED = 42
FEATURES = (["LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE", "PAY_0"]
            + [f"PAY_{i}" for i in range(2, 7)] + [f"BILL_AMT{i}" for i in range(1, 7)]
            + [f"PAY_AMT{i}" for i in range(1, 7)])

#: Columns of an account sheet: amounts may need 64 bits, the others are small.
SHEET_TYPES = {name: "int" if name.startswith(("SEX", "EDU", "MAR", "AGE", "PAY_")) and "AMT" not in name else "bigint"
               for name in [KEY, *[name for name in FEATURES if name != "PAY_1"]]} | {LABEL: "int"}


def sheet_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Typed account rows from sheets with a banner above the column names; an empty field is null."""
    return read_sheets(spark, path, list(SHEET_TYPES)).select(*[
        F.col(name).cast(kind).alias(name) for name, kind in SHEET_TYPES.items()])


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per default class, their share and non-defaulters per defaulter."""
    counts = accounts(spark, data_dir).groupBy(F.col(LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    ratio = counts.agg(
        F.sum("rows").alias("_n"),
        F.try_divide(F.sum(F.when(F.col("label") == 0, F.col("rows"))).cast("double"),
                     F.sum(F.when(F.col("label") == 1, F.col("rows")))).alias("neg_per_pos"))
    return (counts.withColumn("_k", F.lit(1))
            .join(F.broadcast(ratio.withColumn("_k", F.lit(1))), "_k")
            .select("label", "rows", (F.col("rows") / F.col("_n")).alias("share"), "neg_per_pos"))


def status_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often accounts move from one repayment status to another in a month, and how often a latest move ends in default.

    One account makes five moves; keeping a status is one too. One pass counts all of them.
    """
    months = ["PAY_6", "PAY_5", "PAY_4", "PAY_3", "PAY_2", "PAY_0"]
    moves = F.array(*[F.struct(F.col(a).cast("int").alias("from_status"), F.col(b).cast("int").alias("to_status"),
                               F.lit(b == months[-1]).alias("last")) for a, b in zip(months, months[1:])])
    pairs = (accounts(spark, data_dir).select(LABEL, F.inline(moves)).groupBy("from_status", "to_status")
             .agg(F.count("*").alias("moves"), F.count_if("last").alias("latest"),
                  F.avg(F.when(F.col("last"), (F.col(LABEL) == 1).cast("double"))).alias("default_rate")))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return pairs.select("from_status", "to_status", "moves", share.alias("share"), "latest", "default_rate")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, defaulters and non-defaulters on each side of the stratified split, and their ratio."""
    df = split_accounts(accounts(spark, data_dir))
    counts = df.groupBy("split").agg(F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives"),
                                     F.count_if(F.col(LABEL) == 0).alias("negatives"))
    both = spark.createDataFrame([("train",), ("test",)], "split string").join(counts, "split", "left").fillna(0)
    return both.withColumn("neg_per_pos", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by Pearson r with the default label (nulls last, ties by name)."""
    r = pair_correlations(accounts(spark, data_dir), [(c, LABEL) for c in FEATURES],
                          "column", "_label").select("column", "r")
    return rank_rows(r, [F.col("r").desc_nulls_last(), F.col("column").asc()]).select(
        "column", "r", "rank")


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each column used alone as a default score."""
    long_df = accounts(spark, data_dir).select(F.col(LABEL).alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("_s")) for c in FEATURES])))
    return auc(long_df, "_y", "_s", ["column"]).select("column", "rows", "positives", "auc")


def _pay0(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts(spark, data_dir).where(F.col("PAY_0").isNotNull())


def pay0_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the latest repayment status as a default score."""
    return roc_points(_pay0(spark, data_dir), LABEL, "PAY_0").select(
        F.col("threshold").cast("int").alias("threshold"), "tp", "fp", "tpr", "fpr")


def pay0_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of PAY_0 > t for t in -2..8."""
    return threshold_sweep(_pay0(spark, data_dir), LABEL, "PAY_0", list(range(-2, 9)), "int")


def pay0_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of PAY_0 >= t at every distinct t, marking the t nearest zero."""
    return pr_points(_pay0(spark, data_dir), LABEL, "PAY_0").select(
        F.col("threshold").cast("int").alias("threshold"), "precision", "recall", "nearest_zero")


def split_accounts(df: DataFrame, seed: int = SEED) -> DataFrame:
    """80/20 split keeping the default rate equal in train and test."""
    return stratified_split(df, KEY, LABEL, 0.2, seed)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's split: train or test."""
    return split_accounts(accounts(spark, data_dir)).select(KEY, "split")


def fold_assignment(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stratified cross-validation fold of each training account."""
    train = split_accounts(accounts(spark, data_dir)).where(F.col("split") == "train")
    return assign_folds(train, KEY, k, SEED, LABEL).select(KEY, "fold")


# -- reference SQL over a view named credit_accounts -----------------------------------

CLASS_BALANCE_SQL = f"""
SELECT label, rows, rows / sum(rows) OVER () AS share,
  (sum(CASE WHEN label = 0 THEN rows END) OVER ())::DOUBLE / (sum(CASE WHEN label = 1 THEN rows END) OVER ()) AS neg_per_pos
FROM (SELECT {LABEL} AS label, count(*) AS rows FROM credit_accounts GROUP BY 1) c"""

TARGET_CORRELATIONS_SQL = 'SELECT "column", r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, "column") AS INTEGER) AS rank FROM (' + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CASE WHEN regr_sxx({c}, {LABEL}) * regr_syy({c}, {LABEL}) > 0 THEN "
    f"regr_sxy({c}, {LABEL}) / sqrt(regr_sxx({c}, {LABEL}) * regr_syy({c}, {LABEL})) END AS r FROM credit_accounts"
    for c in FEATURES) + ") t"

FEATURE_AUC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, sum(pos + neg) AS rows, sum(pos) AS positives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    sum(pos * (coalesce(neg_below, 0) + 0.5 * neg))::DOUBLE / (sum(pos) * sum(neg)) END AS auc
FROM (SELECT s, pos, neg, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
      FROM (SELECT {c} AS s, count(*) FILTER (WHERE {LABEL} = 1) AS pos, count(*) FILTER (WHERE {LABEL} <> 1) AS neg
            FROM credit_accounts WHERE {c} IS NOT NULL GROUP BY {c}) g) w"""
    for c in FEATURES)

PAY0_ROC_SQL = f"""
SELECT threshold, tp, fp, tp::DOUBLE / nullif(sum(pos) OVER (), 0) AS tpr, fp::DOUBLE / nullif(sum(neg) OVER (), 0) AS fpr
FROM (SELECT threshold, pos, neg,
        sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
        sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
      FROM (SELECT PAY_0 AS threshold, count(*) FILTER (WHERE {LABEL} = 1) AS pos,
                   count(*) FILTER (WHERE {LABEL} <> 1) AS neg
            FROM credit_accounts WHERE PAY_0 IS NOT NULL GROUP BY PAY_0) g) c"""

PAY0_PR_CURVE_SQL = f"""
SELECT threshold, tp::DOUBLE / (tp + fp) AS precision, tp::DOUBLE / nullif(sum(pos) OVER (), 0) AS recall,
  threshold = first(threshold ORDER BY abs(threshold), threshold) OVER () AS nearest_zero
FROM (SELECT threshold, pos,
        sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
        sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
      FROM (SELECT PAY_0 AS threshold, count(*) FILTER (WHERE {LABEL} = 1) AS pos,
                   count(*) FILTER (WHERE {LABEL} <> 1) AS neg
            FROM credit_accounts WHERE PAY_0 IS NOT NULL GROUP BY PAY_0) g) c"""

PAY0_THRESHOLD_SWEEP_SQL = f"""
SELECT threshold, tp, fp, tn, fn,
  (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
  (r + coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0)) / 2 AS balanced_accuracy
FROM (SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r
      FROM (SELECT t.threshold,
              count(*) FILTER (WHERE {LABEL} = 1 AND PAY_0 > t.threshold) AS tp,
              count(*) FILTER (WHERE {LABEL} = 0 AND PAY_0 > t.threshold) AS fp,
              count(*) FILTER (WHERE {LABEL} = 0 AND PAY_0 <= t.threshold) AS tn,
              count(*) FILTER (WHERE {LABEL} = 1 AND PAY_0 <= t.threshold) AS fn
            FROM credit_accounts, (SELECT CAST(range AS INTEGER) AS threshold FROM range(-2, 9)) t
            WHERE PAY_0 IS NOT NULL GROUP BY t.threshold) c) m"""

STATUS_MOVES_SQL = f"""
WITH m AS ({" UNION ALL ".join(
    f"SELECT {a} AS from_status, {b} AS to_status, {b == 'PAY_0'} AS last, {LABEL} AS label FROM credit_accounts"
    for a, b in [("PAY_6", "PAY_5"), ("PAY_5", "PAY_4"), ("PAY_4", "PAY_3"), ("PAY_3", "PAY_2"), ("PAY_2", "PAY_0")])})
SELECT from_status, to_status, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
  count(*) FILTER (last) AS latest, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) FILTER (last) AS default_rate
FROM m GROUP BY from_status, to_status"""
