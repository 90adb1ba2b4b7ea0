"""Jobs that profile the cleaned table and select numeric and categorical features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import presets
from casewise.operators import encoding, selection
from casewise.plans.cleaning import cleaned_cases

ALWAYS_KEEP = (presets.LABEL, *presets.FORCED_CATEGORICALS)
CATS = list(presets.CATEGORICAL_FEATURES)
TOP_K = 13
CAT_K = 10


def _cleaned(spark: SparkSession, store: str) -> DataFrame:
    return cleaned_cases(spark, store).persist()


def column_null_profile(spark: SparkSession, store: str) -> DataFrame:
    return selection.null_profile(cleaned_cases(spark, store))


def _decisions(df: DataFrame) -> DataFrame:
    return selection.sparse_column_decisions(df, selection.null_profile(df), presets.KEY,
                                             ALWAYS_KEEP)


def drop_sparse_columns(spark: SparkSession, store: str) -> DataFrame:
    return _decisions(cleaned_cases(spark, store))


def _corr_columns(df: DataFrame) -> list[str]:
    kept = {r["column_name"] for r in _decisions(df).filter("kept AND numeric").collect()}
    cols = [f.name for f in df.schema.fields
            if f.name in kept and f.name not in presets.COORDINATES and f.name != presets.LABEL]
    return [*cols, presets.LABEL]


def _corr(df: DataFrame) -> DataFrame:
    return selection.abs_correlations(df, _corr_columns(df))


def abs_correlation_matrix(spark: SparkSession, store: str) -> DataFrame:
    return _corr(_cleaned(spark, store))


def top_label_correlations(spark: SparkSession, store: str) -> DataFrame:
    return selection.top_correlated(_corr(_cleaned(spark, store)), presets.LABEL, TOP_K)


def _pruned(df: DataFrame) -> DataFrame:
    corr = _corr(df).persist()
    top = selection.top_correlated(corr, presets.LABEL, TOP_K)
    return selection.prune_collinear(top, corr, selection.null_profile(df), presets.LABEL)


def prune_collinear_features(spark: SparkSession, store: str) -> DataFrame:
    return _pruned(_cleaned(spark, store))


def numeric_feature_list(df: DataFrame) -> DataFrame:
    pruned = _pruned(df)
    order = {r["feature"]: r["position"]
             for r in selection.top_correlated(_corr(df), presets.LABEL, TOP_K).collect()}
    kept = sorted((r["feature"] for r in pruned.filter("kept").collect()
                   if r["feature"] != presets.LABEL), key=lambda f: order.get(f, 0))
    rows = [(f, "correlation") for f in kept] + [(c, "forced") for c in presets.COORDINATES]
    return df.sparkSession.createDataFrame(rows, "feature string, source string")


def select_numeric_features(spark: SparkSession, store: str) -> DataFrame:
    return numeric_feature_list(_cleaned(spark, store))


def categorical_mutual_information(spark: SparkSession, store: str) -> DataFrame:
    return selection.mutual_information(cleaned_cases(spark, store), CATS, presets.LABEL)


def categorical_anova_f(spark: SparkSession, store: str) -> DataFrame:
    df = _cleaned(spark, store)
    return selection.anova_f(df, encoding.code_dictionary(df, CATS), CATS, presets.LABEL)


def _fused(df: DataFrame) -> DataFrame:
    mi = selection.mutual_information(df, CATS, presets.LABEL)
    fs = selection.anova_f(df, encoding.code_dictionary(df, CATS), CATS, presets.LABEL)
    return selection.fuse_ranks(mi, fs)


def fused_feature_ranks(spark: SparkSession, store: str) -> DataFrame:
    return _fused(_cleaned(spark, store))


def select_categorical_features(spark: SparkSession, store: str) -> DataFrame:
    return selection.select_best(_fused(_cleaned(spark, store)), CAT_K,
                                 presets.FORCED_CATEGORICALS)
