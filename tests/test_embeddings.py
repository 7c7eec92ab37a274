"""Embeddings keep neighbours together, for landmarks and for the rows placed between them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tessera.plans import digits, meters


def _blobs(spark, per_group: int = 60):
    """Made-up points around five far corners."""
    rng = np.random.default_rng(3)
    rows = [(g * per_group + i, g, (np.eye(5)[g] * 20 + rng.normal(size=5)).tolist())
            for g in range(5) for i in range(per_group)]
    return spark.createDataFrame(rows, "id long, part int, f array<double>")


def test_digit_and_meter_maps(spark, sf001):
    images = digits.valid_images(spark, sf001).select("row_id", "label").toPandas()
    for job in (digits.tsne_embedding, digits.lle_embedding):
        got = job(spark, sf001).toPandas()
        assert sorted(got.row_id) == sorted(images.row_id)
        assert np.isfinite(got[["x", "y"]].to_numpy()).all()
    place = digits.tsne_embedding(spark, sf001).toPandas()
    d = ((place[["x", "y"]].to_numpy()[:, None] - place[["x", "y"]].to_numpy()[None]) ** 2).sum(2)
    np.fill_diagonal(d, np.inf)
    assert (place.label.to_numpy()[d.argmin(1)] == place.label.to_numpy()).mean() > 0.8
    assert meters.profile_tsne(spark, sf001).count() == meters.profile_vectors(spark, sf001).count()
