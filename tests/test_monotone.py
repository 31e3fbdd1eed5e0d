"""Monotone fits over many ranges equal a fit in one piece."""

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression

from quarry.operators.monotone import monotone_fit
from quarry.plans.samples import sample_isotonic_regression
from tests.conftest import duck


def steps(fit):
    return sorted((r["boundary"], r["prediction"]) for r in fit.collect())


def single_fit(spark, x, y):
    model = IsotonicRegression(featuresCol="x").fit(spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, label double"))
    return sorted(zip(model.boundaries.toArray(), model.predictions.toArray()))


@pytest.mark.parametrize("shape", ["rising", "falling", "noisy"])
def test_ranges_give_the_same_steps(spark, shape):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=600), 2)
    y = {"rising": x, "falling": -x, "noisy": x + rng.normal(size=600)}[shape]
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    assert np.allclose(steps(monotone_fit(rows, "x", "y", range_rows=60)), single_fit(spark, x, y))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_sample_fit(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = duck(root, "SELECT features[1]::DOUBLE AS x, target FROM samples WHERE target IS NOT NULL AND features[1] IS NOT NULL AND NOT isnan(features[1])")
    assert np.allclose(steps(sample_isotonic_regression(spark, root)), single_fit(spark, rows.x, rows.target))


def test_no_rows(spark):
    assert steps(monotone_fit(spark.createDataFrame([], "x double, y double"), "x", "y")) == []
