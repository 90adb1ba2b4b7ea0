"""Jobs for the split, the categorical codes and the preprocessing of the model vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import presets
from casewise.operators import encoding, imputation, split
from casewise.operators.neighbor_fill import fill_from_neighbors
from casewise.plans.cleaning import cleaned_cases
from casewise.session import stored

CATS = list(presets.CATEGORICAL_FEATURES)
ONEHOT = list(presets.FORCED_CATEGORICALS)
NUMERIC = list(presets.MODEL_NUMERIC_FEATURES)
SEED = 0


def split_cases(spark: SparkSession, store: str, folds: int | None = None,
                seed: int = SEED) -> DataFrame:
    """The model's columns of cleaned cases with ``split`` (and ``fold`` for training rows when asked).

    Every fitted statistic reads them again, so both the cases and their split are written once.
    """
    cases = stored(cleaned_cases(spark, store).select(presets.KEY, presets.LABEL, *CATS, *NUMERIC), "model-cases")
    return stored(split.stratified_split(cases, presets.LABEL, presets.KEY, seed=seed, folds=folds), "split-cases")


def stratified_split(spark: SparkSession, store: str) -> DataFrame:
    return split_cases(spark, store).select("case_id", presets.LABEL, "split")


def stratified_folds(spark: SparkSession, store: str, k: int = 5) -> DataFrame:
    df = split_cases(spark, store, folds=k).filter(F.col("split") == "train")
    return df.select("case_id", presets.LABEL, "fold")


def category_code_dictionary(spark: SparkSession, store: str) -> DataFrame:
    return encoding.code_dictionary(cleaned_cases(spark, store), CATS)


def label_encode_categoricals(spark: SparkSession, store: str) -> DataFrame:
    cleaned = cleaned_cases(spark, store)
    coded = encoding.label_encode(cleaned.select("case_id", *CATS),
                                  encoding.code_dictionary(cleaned, CATS), CATS)
    return coded.select("case_id", *[F.col(f"{f}_code").cast("int") for f in CATS])


def impute_mode(spark: SparkSession, store: str) -> DataFrame:
    df = split_cases(spark, store)
    modes = encoding.fit_modes(df.filter(encoding.is_train()), CATS)
    return encoding.apply_modes(df, modes).select("case_id", *CATS)


def standardize_numeric(spark: SparkSession, store: str) -> DataFrame:
    df = split_cases(spark, store)
    stats = encoding.fit_standardizer(df.filter(encoding.is_train()), NUMERIC)
    return df.select("case_id", *[encoding.standardized(f, *stats[f]).alias(f"{f}_z")
                                  for f in NUMERIC])


@dataclass
class ModelInputs:
    """Cases with split, label and feature vector, and the fitted preprocessing."""

    frame: DataFrame
    spec: encoding.FeatureSpec

    @property
    def slot_names(self) -> list[str]:
        return [name for name, _ in self.spec.slots()]


def model_inputs(spark: SparkSession, store: str, folds: int | None = None) -> ModelInputs:
    """Split cases, fit preprocessing on training rows and build the vectors.

    The frame is persisted because it feeds many fits.  The split positions
    behind it come from a checkpoint, so a recomputed partition is identical.
    """
    df = split_cases(spark, store, folds=folds)
    spec = encoding.fit_features(df, CATS, ONEHOT, NUMERIC)
    cols = ["case_id", "split", F.col(presets.LABEL).alias("label")]
    if folds is not None:
        cols.append("fold")
    frame = spec.transform(df).select(*cols, "features")
    return ModelInputs(frame.persist(), spec)


def one_hot_encode(spark: SparkSession, store: str) -> DataFrame:
    df = split_cases(spark, store)
    train = df.filter(encoding.is_train())
    modes = encoding.fit_modes(train, CATS)
    filled = encoding.apply_modes(df, modes)
    cats = encoding.fit_categories(filled.filter(encoding.is_train()), ONEHOT)
    parts = []
    for f in ONEHOT:
        arr = F.array(*[F.lit(c) for c in cats[f]]) if cats[f] else F.array().cast("array<string>")
        exploded = filled.select("case_id", F.lit(f).alias("feature"), F.col(f).alias("_v"),
                                 F.explode(arr).alias("category"))
        parts.append(exploded.select(
            "case_id", "feature", "category",
            F.col("_v").eqNullSafe(F.col("category")).cast("int").alias("indicator")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encoded_feature_names(spark: SparkSession, store: str) -> DataFrame:
    df = split_cases(spark, store)
    spec = encoding.fit_features(df, CATS, ONEHOT, NUMERIC)
    rows = [(i, name, feat) for i, (name, feat) in enumerate(spec.slots())]
    return spark.createDataFrame(rows, "position int, name string, feature string")


def align_feature_blocks(spark: SparkSession, store: str) -> DataFrame:
    """Categorical code block joined to the standardised numeric block on the key."""
    codes = label_encode_categoricals(spark, store)
    numeric = standardize_numeric(spark, store)
    return codes.join(numeric, "case_id", "inner")


def impute_categorical_forest(spark: SparkSession, store: str) -> DataFrame:
    """Categorical gaps of the cleaned table filled by the iterative forest imputer."""
    df = cleaned_cases(spark, store).select("case_id", *CATS)
    return imputation.impute_categorical_forest(df, CATS, "case_id")


def numeric_filled_cases(spark: SparkSession, store: str) -> DataFrame:
    """Split cases with the numeric gaps filled from the nearest training rows, and the ``rounds`` that took."""
    df = split_cases(spark, store).select("case_id", "split", F.col(presets.LABEL).alias("label"),
                                          *CATS, *NUMERIC)
    return fill_from_neighbors(df, NUMERIC, "case_id", encoding.is_train(), rounds_col="rounds")


def impute_numeric_knn(spark: SparkSession, store: str) -> DataFrame:
    """Numeric gaps filled from the five nearest training rows; test rows take the same steps."""
    return numeric_filled_cases(spark, store).select("case_id", "split", *NUMERIC)


def impute_numeric_knn_rounds(spark: SparkSession, store: str) -> DataFrame:
    """The filled numeric features of every case, and how many rounds they took to settle."""
    return numeric_filled_cases(spark, store).select("case_id", "split", *NUMERIC, "rounds")


def fit_preprocessor(spark: SparkSession, store: str) -> DataFrame:
    """Model vectors after the fitted chain: mode fill and one-hot for categoricals,
    iterative neighbour fill then scaling for numerics."""
    filled = numeric_filled_cases(spark, store)
    spec = encoding.fit_features(filled, CATS, ONEHOT, NUMERIC)
    return spec.transform(filled).select("case_id", "split", "label",
                                         vector_to_array("features").alias("features"))
