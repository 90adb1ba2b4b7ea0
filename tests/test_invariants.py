"""Invariants and brute-force checks of the model-side operators."""

import io
import tarfile

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import DoubleType, StructField, StructType

from casewise.operators import models


def _schema(*fields):
    return StructType([StructField(name, kind) for name, kind in fields])


def test_logistic_matches_newton_solve(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    y = (x @ np.array([1.5, -1.0, 0.5]) + rng.normal(size=300) > 0).astype(float)
    df = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)],
                               _schema(("features", VectorUDT()), ("label", DoubleType())))
    c = 4.0
    model = models.fit_logistic(df, c, n_rows=300)
    xb = np.hstack([x, np.ones((300, 1))])
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = c * xb.T @ (p - y) + np.r_[w[:3], 0.0]
        hess = c * (xb.T * (p * (1 - p))) @ xb + np.diag([1.0, 1.0, 1.0, 0.0])
        w -= np.linalg.solve(hess, grad)
    assert np.allclose(model.coefficients.toArray(), w[:3], rtol=1e-3, atol=1e-4)
    assert model.intercept == pytest.approx(w[3], rel=1e-3, abs=1e-4)


def _tar(members, truncate=False):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        d = tarfile.TarInfo("data")
        d.type = tarfile.DIRTYPE
        tar.addfile(d)
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    raw = buf.getvalue()
    return raw[: len(raw) // 2] if truncate else raw


def test_tasks_of_a_fit_do_not_follow_the_table(spark):
    cores = spark.sparkContext.defaultParallelism
    assert models.fit_tasks(spark, 1000) == 1
    assert models.fit_tasks(spark, 10 ** 8) == models.fit_tasks(spark, 10 ** 9) == 4 * cores
