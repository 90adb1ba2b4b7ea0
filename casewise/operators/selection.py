"""Profiling and feature selection: null counts, sparsity, correlation and class scores.

Each score is one aggregate pass over the rows, pre-aggregated on every
partition before the shuffle; the results are per-feature tables small enough
that ranking and pruning them is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)

def _present(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, n_present, n_missing) for every column; NaN counts as missing."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(_present(f).cast("long")).alias(f"p{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.coalesce(F.col(f"p{i}"), F.lit(0)).alias("n_present"))
        for i, f in enumerate(fields)]))
    out = wide.select("_n", pairs.alias("_p")).select("_p.*", "_n")
    return out.select("column_name", F.col("n_present").cast("bigint"),
                      (F.col("_n") - F.col("n_present")).cast("bigint").alias("n_missing"))


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.NumericType)


def sparse_column_decisions(df: DataFrame, profile: DataFrame, key: str,
                            always_keep: Sequence[str], min_numeric: int = 200,
                            min_other: int = 5000) -> DataFrame:
    """(column_name, numeric, n_present, kept) for every column but the key."""
    spark = df.sparkSession
    kinds = spark.createDataFrame([(f.name, is_numeric(f)) for f in df.schema.fields if f.name != key],
                                  "column_name string, numeric boolean")
    joined = kinds.join(profile.select("column_name", "n_present"), "column_name", "inner")
    n = F.col("n_present")
    rule = (n >= min_numeric) & (F.col("numeric") | (n >= min_other))
    kept = F.col("column_name").isin(list(always_keep)) | rule
    return joined.select("column_name", "numeric", "n_present", kept.alias("kept"))


def _pair_sums(cols: Sequence[str], shifts: Sequence[float]):
    """Per-partition pairwise-complete sums as flat p*p arrays (NumPy Gram matrices)."""
    p = len(cols)

    def run(batches):
        n = np.zeros((p, p))
        sx = np.zeros((p, p))
        sxx = np.zeros((p, p))
        sxy = np.zeros((p, p))
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=np.float64, na_value=np.nan) - np.asarray(shifts)
            m = (~np.isnan(x)).astype(np.float64)
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        yield pd.DataFrame({"n": [n.ravel()], "sx": [sx.ravel()], "sxx": [sxx.ravel()],
                            "sxy": [sxy.ravel()]})
    return run


def abs_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, abs_corr, n_pairs) for every ordered pair, each over the rows
    where both are present; null with fewer than two rows or zero variance.

    One pass: every partition multiplies its presence-masked, mean-centred
    values into p x p sums, and only those sums are shuffled and added.
    """
    cols = list(cols)
    p = len(cols)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = values.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    shifts = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    schema = "n array<double>, sx array<double>, sxx array<double>, sxy array<double>"
    partial = values.mapInPandas(_pair_sums(cols, shifts), schema)
    flat = partial.select(F.posexplode(F.arrays_zip("n", "sx", "sxx", "sxy")).alias("pos", "v"))
    sums = flat.groupBy("pos").agg(*[F.sum(f"v.{k}").alias(k) for k in ("n", "sx", "sxx", "sxy")])
    # pos = i * p + j holds sums over rows where both i and j are present:
    # sx[i, j] sums x_i, sxx[i, j] sums x_i^2, sxy[i, j] sums x_i * x_j.
    ij = sums.select((F.col("pos") / p).cast("int").alias("i"), (F.col("pos") % p).alias("j"),
                     "n", "sx", "sxx", "sxy")
    ji = ij.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("sx").alias("sy"),
                   F.col("sxx").alias("syy"))
    both = ij.join(ji, ["i", "j"], "inner")
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    eps = 1e-10
    ok = (n >= 2) & (vx > eps * (F.col("sxx") + 1e-300)) & (vy > eps * (F.col("syy") + 1e-300))
    r = F.when(ok & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        ok, F.least(F.lit(1.0), F.abs(cov) / F.sqrt(vx * vy)))
    names = F.array(*[F.lit(c) for c in cols])
    return both.select(F.element_at(names, F.col("i") + 1).alias("feature_a"),
                       F.element_at(names, F.col("j") + 1).alias("feature_b"),
                       r.alias("abs_corr"), n.cast("bigint").alias("n_pairs"))


def top_correlated(corr: DataFrame, label: str, k: int = 13) -> DataFrame:
    """The k features most correlated with the label, label included, with 1-based position."""
    rows = (corr.filter(F.col("feature_b") == label)
            .orderBy(F.col("abs_corr").desc_nulls_last(), F.col("feature_a").asc())
            .limit(k).collect())
    spark = corr.sparkSession
    return spark.createDataFrame(
        [(r["feature_a"], r["abs_corr"], i + 1) for i, r in enumerate(rows)],
        "feature string, abs_corr double, position int")


def prune_collinear(top: DataFrame, corr: DataFrame, profile: DataFrame, label: str,
                    threshold: float = 0.8) -> DataFrame:
    """(feature, n_missing, kept): a feature is dropped when another listed feature
    correlates above the threshold and has strictly fewer missing values."""
    listed = top.select("feature").join(
        profile.select(F.col("column_name").alias("feature"), "n_missing"), "feature", "inner")
    a = listed.select(F.col("feature").alias("fa"), F.col("n_missing").alias("ma"))
    b = listed.select(F.col("feature").alias("fb"), F.col("n_missing").alias("mb"))
    pairs = corr.select(F.col("feature_a").alias("fa"), F.col("feature_b").alias("fb"), "abs_corr")
    beaten = (pairs.join(a, "fa").join(b, "fb")
              .filter((F.col("fa") != F.col("fb")) & (F.col("abs_corr") > threshold)
                      & (F.col("mb") < F.col("ma")))
              .select(F.col("fa").alias("feature")).distinct().withColumn("_drop", F.lit(True)))
    out = listed.join(beaten, "feature", "left")
    kept = (F.col("feature") == label) | F.col("_drop").isNull()
    return out.select("feature", "n_missing", kept.alias("kept"))


def mutual_information(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(feature, mutual_info, n_values): exact discrete mutual information in nats;
    null is a value of its own."""
    long = df.select(F.col(label).alias("_y"),
                     *[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        ["_y"], list(features), "feature", "value")
    cells = long.groupBy("feature", "value", "_y").agg(F.count(F.lit(1)).alias("n_vy"))
    # With c for the counts of values, labels and pairs among n rows, the information is
    # log n + (sum of c log c over pairs - over values - over labels) / n.
    weight = lambda c: F.sum(F.col(c) * F.log(F.col(c).cast("double")))
    values = cells.groupBy("feature", "value").agg(F.sum("n_vy").alias("n_v"), weight("n_vy").alias("pairs"))
    values = values.groupBy("feature").agg(
        F.sum("n_v").alias("n"), F.sum("pairs").alias("pairs"), weight("n_v").alias("values"),
        F.count(F.lit(1)).alias("n_values"))
    labels = (cells.groupBy("feature", "_y").agg(F.sum("n_vy").alias("n_y"))
              .groupBy("feature").agg(weight("n_y").alias("labels")))
    information = F.log("n") + (F.col("pairs") - F.col("values") - F.col("labels")) / F.col("n")
    return values.join(labels, "feature").select(
        "feature", F.greatest(F.lit(0.0), information).alias("mutual_info"), "n_values")


def anova_f(df: DataFrame, dictionary: DataFrame, features: Sequence[str],
            label: str) -> DataFrame:
    """(feature, f_score, n_rows): one-way ANOVA F of each feature's codes across label classes."""
    long = df.select(F.col(label).alias("_y"),
                     *[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        ["_y"], list(features), "feature", "value").filter(F.col("value").isNotNull())
    coded = long.join(dictionary, ["feature", "value"], "inner")
    groups = coded.groupBy("feature", "_y").agg(
        F.count(F.lit(1)).alias("n_g"), F.avg(F.col("code").cast("double")).alias("m_g"),
        F.var_pop(F.col("code").cast("double")).alias("v_g"))
    w = Window.partitionBy("feature")
    total = F.sum("n_g").over(w)
    grand = F.sum(F.col("n_g") * F.col("m_g")).over(w) / total
    staged = groups.select("feature", "n_g", "m_g", "v_g", total.alias("n"), grand.alias("m"))
    agg = staged.groupBy("feature").agg(
        F.count(F.lit(1)).alias("g"), F.first("n").alias("n"),
        F.sum(F.col("n_g") * F.pow(F.col("m_g") - F.col("m"), 2)).alias("ssb"),
        F.sum(F.col("n_g") * F.col("v_g")).alias("ssw"))
    ok = (F.col("g") >= 2) & (F.col("n") > F.col("g")) & (F.col("ssw") > 0)
    f = (F.col("ssb") / (F.col("g") - 1)) / (F.col("ssw") / (F.col("n") - F.col("g")))
    return agg.select("feature", F.when(ok, f).alias("f_score"),
                      F.col("n").cast("bigint").alias("n_rows"))


def fuse_ranks(mi: DataFrame, fs: DataFrame) -> DataFrame:
    """0-based positions under each score (descending, ties by name) and their sum."""
    joined = mi.select("feature", "mutual_info").join(fs.select("feature", "f_score"), "feature",
                                                       "full")
    rows = joined.collect()
    by_mi = sorted(rows, key=lambda r: (-(r["mutual_info"] if r["mutual_info"] is not None
                                         else float("-inf")), r["feature"]))
    by_f = sorted(rows, key=lambda r: (r["f_score"] is None,
                                       -(r["f_score"] or 0.0), r["feature"]))
    rank_mi = {r["feature"]: i for i, r in enumerate(by_mi)}
    rank_f = {r["feature"]: i for i, r in enumerate(by_f)}
    out = [(r["feature"], r["mutual_info"], rank_mi[r["feature"]], r["f_score"],
            rank_f[r["feature"]], rank_mi[r["feature"]] + rank_f[r["feature"]]) for r in rows]
    return mi.sparkSession.createDataFrame(
        out, "feature string, mutual_info double, rank_mutual_info int, f_score double, "
             "rank_f int, rank int")


def select_best(fused: DataFrame, k: int, forced: Sequence[str]) -> DataFrame:
    rows = fused.orderBy("rank", "feature").limit(k).collect()
    chosen = [(r["feature"], False) for r in rows]
    names = {r[0] for r in chosen}
    chosen += [(f, True) for f in forced if f not in names]
    return fused.sparkSession.createDataFrame(chosen, "feature string, forced boolean")
