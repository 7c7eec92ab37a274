"""Credit model jobs: laws of the searches, ensembles and tree summaries, and
the k-NN search recomputed by brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.sampling import near_lowest


def test_few_rows_are_sorted_for_the_lowest_hashes(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("place")).cache()
    near = near_lowest(rows, "place", 500)
    assert near.count() < 2000
    assert near.orderBy("place").limit(500).collect() == rows.orderBy("place").limit(500).collect()
    assert near_lowest(rows, "place", 30_000).count() == 20_000
