"""Handwritten-digit images: validation and reshaping, ordered and random
splits, nested samples, exact and approximate nearest neighbours, a k sweep,
random forests on raw pixels and on principal components, and landmark
embeddings (multidimensional scaling, t-SNE and locally linear)."""

from __future__ import annotations

import logging
import math
import time
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA, StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.embeddings import locally_linear, slices, tsne
from tessera.operators.neighbours import kept_neighbours, knn_join, neighbour_votes
from tessera.operators.sampling import hash_sample, ordered_split, three_way_split
from tessera.sources.tables import read_table

TABLE = "digit_images"
KEY = "row_id"
SIDE = 28
PIXELS = SIDE * SIDE
SEED = 42
FOREST_TREES = 100
FOREST_DEPTH = 10
LOG = logging.getLogger(__name__)
TRAINING_SECONDS: dict[str, float] = {}


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def invalid_reason(label: str = "label", pixels: str = "pixels"):
    """Why a row is malformed, or null for a valid image."""
    bad_pixel = F.exists(pixels, lambda x: x.isNull() | (x < 0) | (x > 255))
    return (F.when(F.col(label).isNull() | ~F.col(label).between(0, 9), F.lit("label missing or outside 0..9"))
            .when(F.col(pixels).isNull() | (F.size(pixels) != PIXELS), F.lit(f"pixel count is not {PIXELS}"))
            .when(bad_pixel, F.lit("pixel missing or outside 0..255")))


def validate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with pixels, quarantined rows with row_id and reason)."""
    tagged = df.withColumn("reason", invalid_reason())
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()).select(KEY, "reason"))


def to_grid(pixels: str = "pixels"):
    """28 rows of 28: grid[r][c] = pixels[28 r + c]."""
    return F.transform(F.sequence(F.lit(0), F.lit(SIDE - 1)),
                       lambda r: F.slice(pixels, r * SIDE + 1, SIDE))


def valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(images(spark, data_dir))[0]


def image_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images as 28 x 28 grids."""
    return valid_images(spark, data_dir).select(KEY, "label", to_grid().alias("grid"))


def image_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed images with the reason each was refused."""
    return validate(images(spark, data_dir))[1]


def write_validated(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the validated grids and the quarantine (each overwritten whole)."""
    valid, bad = validate(images(spark, data_dir))
    valid.select(KEY, "label", to_grid().alias("grid")).write.mode("overwrite").parquet(f"{out_dir}/images")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return f"{out_dir}/images", f"{out_dir}/quarantine"


def split_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images with ``split``: the first six sevenths by row_id train."""
    return ordered_split(valid_images(spark, data_dir), KEY, Fraction(6, 7))


def ordered_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_images(spark, data_dir).select(KEY, "split")


def nested_samples(spark: SparkSession, data_dir: str, small: int = 3000, large: int = 10000,
                   seed: int = SEED) -> DataFrame:
    """A repeatable sample of min(10000, n) images, the first min(3000, n) of
    them (by the same hash order) flagged as the smaller sample."""
    ranked = hash_sample(valid_images(spark, data_dir).select(KEY), KEY, large, seed)
    return ranked.select(KEY, (F.col("_rank") <= small).alias("in_small"))


def _bytes(pixels: str = "pixels"):
    """Pixels of valid images less 128: they fit a byte each and keep their differences."""
    return F.transform(pixels, lambda x: (x - 128).cast("tinyint"))


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", _bytes()).drop("pixels")


def knn_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The exact k nearest training images of every test image."""
    df = _vectors(split_images(spark, data_dir)).cache()
    train = df.where(F.col("split") == "train").withColumnRenamed("label", "train_label")
    test = df.where(F.col("split") == "test")
    nn = knn_join(test, train, KEY, KEY, "features", k, carry=["train_label"])
    return nn.select(F.col("query_id").alias("test_id"), F.col("rank").cast("int").alias("rank"),
                     F.col("neighbour_id").alias("train_id"), "train_label", "distance")


def knn_classify(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Test digits classified by an equal-weight vote of their k nearest images."""
    nn = knn_neighbours(spark, data_dir, k).withColumnRenamed("test_id", "query_id")
    votes = neighbour_votes(nn, "train_label", [k])
    truth = valid_images(spark, data_dir).select(F.col(KEY).alias("query_id"), "label")
    return votes.join(truth, "query_id").select(F.col("query_id").alias("test_id"), "label", "prediction",
                                                "vote_share")


def knn_k_sweep(spark: SparkSession, data_dir: str, max_k: int = 99, seed: int = SEED) -> DataFrame:
    """Validation accuracy of k-NN for k = 1..99 on a seeded test/validation/train split."""
    df = _vectors(three_way_split(valid_images(spark, data_dir), KEY, 0.25, 0.1, seed)).cache()
    train = df.where(F.col("split") == "train")
    val = df.where(F.col("split") == "validation")
    top = min(max_k, train.count())
    nn = knn_join(val, train, KEY, KEY, "features", top, carry=["label"])
    votes = neighbour_votes(nn, "label", list(range(1, top + 1)))
    truth = val.select(F.col(KEY).alias("query_id"), F.col("label").alias("_truth"))
    acc = (votes.join(truth, "query_id").groupBy("k")
           .agg(F.avg((F.col("prediction") == F.col("_truth")).cast("double")).alias("val_accuracy")))
    best = acc.agg(F.max("val_accuracy").alias("_b"))
    return (acc.withColumn("_k1", F.lit(1)).join(F.broadcast(best.withColumn("_k1", F.lit(1))), "_k1")
            .select(F.col("k").cast("int").alias("k"), "val_accuracy",
                    (F.col("val_accuracy") == F.col("_b")).alias("best")))


def _forest(features: str) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features, labelCol="label", numTrees=FOREST_TREES,
                                  maxDepth=FOREST_DEPTH, seed=SEED, maxMemoryInMB=1024)


def _timed_fit(estimator, df: DataFrame, name: str):
    start = time.perf_counter()
    model = estimator.fit(df)
    seconds = time.perf_counter() - start
    TRAINING_SECONDS[name] = seconds
    LOG.info("%s trained in %.2f s", name, seconds)
    return model, seconds


def _pixel_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    df = split_images(spark, data_dir)
    return df.select(KEY, "label", "split", array_to_vector(F.col("pixels").cast("array<double>")).alias("_px"))


def forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of a 100-tree forest trained on the ordered train split;
    the training time is recorded in TRAINING_SECONDS['raw']."""
    df = _pixel_vectors(spark, data_dir).cache()
    model, _ = _timed_fit(_forest("_px"), df.where(F.col("split") == "train"), "raw")
    return (model.transform(df.where(F.col("split") == "test"))
            .select(KEY, "label", F.col("prediction").cast("int").alias("prediction")))


def _variance_ratios(train: DataFrame) -> np.ndarray:
    model = PCA(k=PIXELS, inputCol="_px", outputCol="_pc").fit(train)
    return model.explainedVariance.toArray()


def components_for(ratios: np.ndarray, keep: float = 0.95) -> int:
    cum = np.cumsum(ratios)
    return int(np.searchsorted(cum, keep - 1e-12) + 1)


def pca_variance(spark: SparkSession, data_dir: str, keep: float = 0.95) -> DataFrame:
    """Variance share and running total of each principal component of the
    training pixels, up to the first reaching 95 percent."""
    train = _pixel_vectors(spark, data_dir).where(F.col("split") == "train")
    ratios = _variance_ratios(train)
    m = components_for(ratios, keep)
    cum = np.cumsum(ratios)
    rows = [(i + 1, float(ratios[i]), float(cum[i])) for i in range(m)]
    return spark.createDataFrame(rows, "component int, variance_ratio double, cumulative double")


def pca_forest_comparison(spark: SparkSession, data_dir: str, keep: float = 0.95) -> DataFrame:
    """Forest accuracy and training time on raw pixels and on centred pixels
    projected onto the components keeping 95 percent of variance."""
    df = _pixel_vectors(spark, data_dir).cache()
    train = df.where(F.col("split") == "train")
    test = df.where(F.col("split") == "test")
    centre = StandardScaler(withMean=True, withStd=False, inputCol="_px", outputCol="_c").fit(train)
    pca = PCA(k=PIXELS, inputCol="_c", outputCol="_all").fit(centre.transform(train))
    m = components_for(pca.explainedVariance.toArray(), keep)
    first = VectorSlicer(inputCol="_all", outputCol="_pc", indices=list(range(m)))
    reduced = first.transform(pca.transform(centre.transform(df))).select("label", "split", "_pc").cache()
    rows = []
    for name, frame, col, n_feat in (("raw", df, "_px", PIXELS), ("reduced", reduced, "_pc", m)):
        model, seconds = _timed_fit(_forest(col), frame.where(F.col("split") == "train"), name)
        scored = model.transform(frame.where(F.col("split") == "test"))
        acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        rows.append((name, n_feat, float(acc), float(seconds)))
    return spark.createDataFrame(rows, "variant string, features int, accuracy double, train_seconds double")


def approx_neighbours(spark: SparkSession, data_dir: str, k: int = 10, dims: int = 40,
                      candidates: int = 50) -> DataFrame:
    """Approximate k nearest training images: candidates are searched on the
    first principal components (a fraction of the pixel dimensions), then
    re-ranked by their true pixel distance."""
    df = split_images(spark, data_dir).select(KEY, "split", _bytes().alias("_p"), array_to_vector(F.col("pixels").cast("array<double>")).alias("_px"))
    train = df.where(F.col("split") == "train")
    d = min(dims, PIXELS)
    centre = StandardScaler(withMean=True, withStd=False, inputCol="_px", outputCol="_c").fit(train)
    pca = PCA(k=d, inputCol="_c", outputCol="_pc").fit(centre.transform(train))
    low = pca.transform(centre.transform(df)).select(KEY, "split", "_p",
                                                     vector_to_array("_pc").alias("features")).cache()
    cands = knn_join(low.where(F.col("split") == "test"), low.where(F.col("split") == "train"),
                     KEY, KEY, "features", candidates)
    px = low.select(KEY, "_p")
    pairs = (cands.select("query_id", "neighbour_id")
             .join(px.withColumnRenamed(KEY, "query_id").withColumnRenamed("_p", "_q"), "query_id")
             .join(px.withColumnRenamed(KEY, "neighbour_id"), "neighbour_id"))
    dist = F.sqrt(F.aggregate(F.zip_with("_q", "_p", lambda a, b: F.pow(a.cast("double") - b, F.lit(2))), F.lit(0.0),
                              lambda acc, x: acc + x))
    w = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    ranked = pairs.select("query_id", "neighbour_id", dist.alias("distance")).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        F.col("query_id").alias("test_id"), F.col("rank").cast("int").alias("rank"),
        F.col("neighbour_id").alias("train_id"), "distance")


def _mds_project(landmarks: np.ndarray, mean_sq: np.ndarray, pinv_t: np.ndarray):
    def run(batches):
        for pdf in slices(batches):
            X = np.vstack(pdf["_f"].to_numpy()).astype(np.float64)
            d2 = ((X ** 2).sum(1)[:, None] + (landmarks ** 2).sum(1)[None, :] - 2 * X @ landmarks.T)
            coords = -0.5 * (d2 - mean_sq[None, :]) @ pinv_t
            yield pd.DataFrame({KEY: pdf[KEY].to_numpy(), "label": pdf["label"].to_numpy(),
                                "x": coords[:, 0], "y": coords[:, 1]})
    return run


def mds_embedding(spark: SparkSession, data_dir: str, landmarks: int = 500, seed: int = SEED) -> DataFrame:
    """Two-dimensional landmark MDS of every valid image: classical scaling of
    the distances among hashed landmark images, then each image placed from its
    distances to the landmarks by distance-based triangulation. Only the
    landmark set (a fixed number of rows) is brought to the driver."""
    df = valid_images(spark, data_dir).select(KEY, "label", F.col("pixels").cast("array<double>").alias("_f"))
    marks = hash_sample(df, KEY, landmarks, seed).orderBy("_rank").select("_f").collect()
    L = np.array([r["_f"] for r in marks], dtype=np.float64)
    d2 = (L ** 2).sum(1)[:, None] + (L ** 2).sum(1)[None, :] - 2 * L @ L.T
    n = len(L)
    J = np.eye(n) - np.ones((n, n)) / n
    B = -0.5 * J @ d2 @ J
    w, v = np.linalg.eigh(B)
    order = np.argsort(w)[::-1][:2]
    lam = np.clip(w[order], 1e-12, None)
    pinv_t = v[:, order] / np.sqrt(lam)
    mean_sq = d2.mean(axis=0)
    return df.mapInPandas(_mds_project(L, mean_sq, pinv_t), f"{KEY} long, label int, x double, y double")


def tsne_embedding(spark: SparkSession, data_dir: str, perplexity: float = 30.0) -> DataFrame:
    """Every valid image on a two-dimensional map that keeps similar images together."""
    return tsne(valid_images(spark, data_dir), KEY, "pixels", ["label"], perplexity, seed=SEED)


def lle_embedding(spark: SparkSession, data_dir: str, neighbours: int = 5) -> DataFrame:
    """Every valid image in two dimensions, rebuilt by its five nearest images as in pixel space."""
    return locally_linear(valid_images(spark, data_dir), KEY, "pixels", ["label"], neighbours, seed=SEED)


def lle_embedding_quality(spark: SparkSession, data_dir: str, neighbours: int = 5) -> DataFrame:
    """How many of each image's five nearest images by pixels are also among its five nearest on the embedded map."""
    map_ = lle_embedding(spark, data_dir, neighbours).select(KEY, "x", "y").cache()
    images = _vectors(valid_images(spark, data_dir).select(KEY, "pixels"))
    places = map_.select(KEY, F.array("x", "y").alias("place"))
    return map_.join(kept_neighbours(images, "features", places, "place", KEY, neighbours), KEY)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test images that also occur in training, pixel for pixel, with the first such training image."""
    df = split_images(spark, data_dir)
    train = df.where("split = 'train'").groupBy("pixels").agg(
        F.count("*").alias("copies"), F.min(F.struct(KEY, "label")).alias("first"))
    test = df.where("split = 'test'").select(F.col(KEY).alias("test_id"), F.col("label").alias("test_label"), "pixels")
    return test.join(train, "pixels").select("test_id", "test_label", "copies", F.col(f"first.{KEY}").alias("train_id"),
                                             F.col("first.label").alias("train_label"))
