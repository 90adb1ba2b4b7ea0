"""Classifiers on the feature vector: L2 logistic regression and a Gini random forest.

Both are MLlib estimators.  Logistic regression minimises
``0.5 * |w|^2 + C * sum(logloss)`` with an unpenalised intercept: MLlib's
objective is ``mean(logloss) + regParam / 2 * |w|^2``, so ``regParam`` is
``1 / (C * n)`` with n the rows of each fit.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MLLIB_MAX_DEPTH = 30
# Training rows worth a task of their own; a small table then needs no merging of results in each iteration.
TASK_ROWS = 50_000


def fit_tasks(spark: SparkSession, rows: int) -> int:
    """Tasks for one iterative fit on ``rows``: one for ``TASK_ROWS``, up to four for each core.

    Every iteration sends a result of each task to the driver, so their number must not follow the table.
    """
    return max(1, min(-(-rows // TASK_ROWS), 4 * spark.sparkContext.defaultParallelism))


def fit_logistic(train: DataFrame, c: float, n_rows: int | None = None, max_iter: int = 500,
                 features: str = "features", label: str = "label",
                 tol: float = 1e-10) -> LogisticRegressionModel:
    n = n_rows if n_rows is not None else train.count()
    train = train.coalesce(fit_tasks(train.sparkSession, n))
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
        family="binomial")
    return lr.fit(train)


def packed_rows(train: DataFrame) -> tuple[DataFrame, int]:
    """Training rows in as few partitions as ``TASK_ROWS`` allows, and how many fits may then run at once.

    MLlib draws a forest's bootstrap samples per partition, so their number is part
    of what fixes such a forest; it depends on the number of rows alone.
    """
    parts = max(1, -(-train.count() // TASK_ROWS))
    return train.repartition(parts, "case_id"), max(2, train.sparkSession.sparkContext.defaultParallelism // parts)


def clamp_depth(depth: int) -> int:
    if depth > MLLIB_MAX_DEPTH:
        warnings.warn(f"tree depth {depth} exceeds MLlib's limit; using {MLLIB_MAX_DEPTH}",
                      stacklevel=2)
        return MLLIB_MAX_DEPTH
    return depth


def forest(num_trees: int = 100, max_depth: int = 50, bootstrap: bool = False,
           min_split: int = 2, seed: int = 0, features: str = "features",
           label: str = "label") -> RandomForestClassifier:
    """Gini forest trying sqrt(p) features per split.  A split needs ``min_split``
    rows in the parent; MLlib bounds the children instead, with ceil(min_split / 2)."""
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=num_trees,
        maxDepth=clamp_depth(max_depth), bootstrap=bootstrap, impurity="gini",
        featureSubsetStrategy="sqrt", minInstancesPerNode=max(1, math.ceil(min_split / 2)),
        subsamplingRate=1.0, seed=seed, maxBins=64, cacheNodeIds=True)


def fit_forest(train: DataFrame, **kwargs) -> RandomForestClassificationModel:
    return forest(**kwargs).fit(train)


def score(model, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``prob`` (probability of class 1) and ``prediction`` (1 when prob > threshold)."""
    out = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns]
    return out.select(*keep, prob.alias("prob")).withColumn(
        "prediction", (F.col("prob") > threshold).cast("int"))


def logistic_weights(model: LogisticRegressionModel, names: Sequence[str]) -> list[tuple[str, float]]:
    coef = model.coefficients.toArray().tolist()
    return [*zip(names, coef), ("intercept", float(model.intercept))]


def forest_importances(model: RandomForestClassificationModel,
                       names: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray().tolist()
    return list(zip(names, imp))


def forest_importance_spread(model: RandomForestClassificationModel,
                             names: Sequence[str]) -> list[tuple[str, float]]:
    """Standard deviation of each slot's importance across the trees."""
    per_tree = np.array([tree.featureImportances.toArray() for tree in model.trees])
    return list(zip(names, per_tree.std(axis=0).tolist()))
