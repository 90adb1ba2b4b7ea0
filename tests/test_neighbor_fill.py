"""Gaps filled from neighbours equal a plain NumPy loop over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.operators.neighbor_fill import fill_from_neighbors
from casewise.session import stored


def by_loop(values, train, k, max_iter, tol):
    gaps = np.isnan(values)
    now = np.where(gaps, np.nanmean(values[train], axis=0), values)
    order = [c for c in np.argsort(gaps[train].sum(axis=0), kind="stable") if gaps[train][:, c].any()]
    bound = tol * np.nanmax(np.abs(values[train]))
    for _ in range(max_iter):
        before = now.copy()
        for c in order:
            donors = np.flatnonzero(train & ~gaps[:, c])
            others = [o for o in range(values.shape[1]) if o != c]
            new = {}
            for i in np.flatnonzero(gaps[:, c]):
                d = np.round(np.sqrt(((now[donors][:, others] - now[i, others]) ** 2).sum(axis=1)), 9)
                new[i] = now[donors[np.argsort(d, kind="stable")[:k]], c].mean()
            for i, v in new.items():
                now[i, c] = v
        if np.abs(now - before)[train].sum(axis=1).max() < bound:
            break
    return now


@pytest.mark.parametrize("slice_rows", [1000, 16])
def test_fill_equals_loop(spark, slice_rows):
    rng = np.random.default_rng(5)
    values = np.column_stack([rng.integers(0, 2, 120), rng.normal(0, 9, 120).round(1), rng.normal(3, 20, 120).round(1)])
    values[60:90] = values[:30]
    values[rng.random(120) < 0.15, 1] = np.nan
    values[rng.random(120) < 0.25, 2] = np.nan
    train = np.arange(120) % 4 > 0
    rows = [(f"{i:03d}", bool(t), *[None if np.isnan(x) else float(x) for x in v])
            for i, (t, v) in enumerate(zip(train, values))]
    df = spark.createDataFrame(rows, "id string, learn boolean, a double, b double, c double")
    got = fill_from_neighbors(df, ["a", "b", "c"], "id", F.col("learn"), max_iter=3, tol=1e-3,
                              slice_rows=slice_rows).orderBy("id").collect()
    assert [r["id"] for r in got] == [r[0] for r in rows]
    assert np.allclose([[r["a"], r["b"], r["c"]] for r in got], by_loop(values, train, 5, 3, 1e-3))


def test_column_without_values_becomes_zero(spark):
    df = spark.createDataFrame([("x", None, 1.0), ("y", None, None)], "id string, a double, b double")
    got = fill_from_neighbors(df, ["a", "b"], "id", F.lit(True), max_iter=3).orderBy("id").collect()
    assert [tuple(r) for r in got] == [("x", 0.0, 1.0), ("y", 0.0, 1.0)]


def test_a_loop_of_joins_keeps_a_small_size_estimate(spark):
    rows = spark.range(5).select("id", F.col("id").alias("x"))
    for _ in range(40):
        rows = stored(rows.join(rows.select("id", F.col("x").alias("y")), "id").select("id", (F.col("x") + F.col("y")).alias("x")), "loop")
    assert rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 40
    assert rows.where("id = 1").first()["x"] == 2 ** 40


def test_rounds_that_go_in_circles_end_as_if_all_were_run(spark):
    rows = [("a", 0.0, 0.0), ("b", 1.0, 5.0), ("c", 4.0, 1.0), ("d", None, None), ("e", 9.0, 9.0)]
    cases = spark.createDataFrame(rows, "case_id string, x double, y double")
    fill = lambda n: fill_from_neighbors(cases, ["x", "y"], "case_id", F.lit(True), k=2, tol=0.0, max_iter=n, rounds_col="rounds")
    many, few = (sorted(map(tuple, fill(n).collect())) for n in (100, 3))
    assert {r[3] for r in many} == {100} and {r[3] for r in few} == {3}
    states = [[r[:3] for r in map(tuple, fill(n).orderBy("case_id").collect())] for n in (4, 5)]
    assert [r[:3] for r in many] in states
