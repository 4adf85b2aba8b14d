"""The curve that turns margins into toxicity scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventflow.llm import toxicity


def test_calibration_rises_and_has_any_number_of_points(spark):
    """Made-up margins whose share of toxic documents rises with them."""
    pick = np.random.default_rng(1)
    margin = pick.uniform(-1, 1, 4000)
    rows = [(i, float(m), int(pick.random() < (m + 1) / 2)) for i, m in enumerate(margin)]
    table = spark.createDataFrame(rows, "doc_id long, margin double, toxic int")
    at, probability = toxicity.calibration(table.select("doc_id", "margin"), table.select("doc_id", "toxic"))
    assert (np.diff(at) > 0).all() and (np.diff(probability) >= 0).all()
    assert np.abs(np.interp(margin, at, probability) - (margin + 1) / 2).mean() < 0.05
    at, probability = np.arange(600.0), np.arange(600.0) / 600
    found = table.select("margin", toxicity._on_curve(F.col("margin") * 700, at, probability).alias("score")).collect()
    assert all(abs(r["score"] - np.interp(700 * r["margin"], at, probability)) < 1e-9 for r in found)
