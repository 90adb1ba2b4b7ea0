"""Categorical codes, mode fill, standardisation, one-hot slots and the feature vector.

Every fitted step learns a few statistics from training rows (one aggregate),
collects only those statistics, and applies them as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.operators.ordering import positions


def is_train():
    """Rows of the training split."""
    return F.col("split") == "train"


def long_values(df: DataFrame, features: Sequence[str], key: str | None = None) -> DataFrame:
    """Unpivot text features to (key?, feature, value) rows."""
    ids = [key] if key else []
    casted = df.select(*ids, *[F.col(f).cast("string").alias(f) for f in features])
    return casted.unpivot(ids, list(features), "feature", "value")


def code_dictionary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, code, value): 0-based code of each distinct non-null value in code-point order."""
    values = long_values(df, features).filter(F.col("value").isNotNull()).distinct()
    ranked = positions(values, ["feature"], [F.col("value").asc()], "_pos")
    return ranked.select("feature", (F.col("_pos") - 1).cast("int").alias("code"), "value")


def label_encode(df: DataFrame, dictionary: DataFrame, features: Sequence[str],
                 suffix: str = "_code") -> DataFrame:
    """Add ``<feature>_code`` columns from the dictionary; nulls stay null."""
    out = df
    for f in features:
        lut = dictionary.filter(F.col("feature") == f).select(
            F.col("value").alias(f"_v_{f}"), F.col("code").alias(f"{f}{suffix}"))
        out = out.join(lut, F.col(f).cast("string") == F.col(f"_v_{f}"), "left").drop(f"_v_{f}")
    return out


def fit_modes(train: DataFrame, features: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null training value per feature, the smallest on a tie."""
    counts = (long_values(train, features).filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("neg"), "value")).alias("b"))
    found = {r["feature"]: r["b"]["value"] for r in best.collect()}
    return {f: found.get(f) for f in features}


def apply_modes(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    return df.withColumns({
        f: F.coalesce(F.col(f).cast("string"), F.lit(v)) if v is not None else F.col(f)
        for f, v in modes.items()
    })


def fit_standardizer(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population standard deviation of present values (std 0 becomes 1)."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = train.agg(*aggs).collect()[0]
    stats = {}
    for f in features:
        mean = row[f"m_{f}"] if row[f"m_{f}"] is not None else 0.0
        std = row[f"s_{f}"]
        stats[f] = (mean, std if std else 1.0)
    return stats


def standardized(col: str, mean: float, std: float) -> Column:
    """(x - mean) / std, and 0 for a missing x."""
    return F.coalesce((F.col(col).cast("double") - F.lit(mean)) / F.lit(std), F.lit(0.0))


def fit_categories(train: DataFrame, features: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null training values per feature, in code-point order."""
    values = long_values(train, features).filter(F.col("value").isNotNull()).distinct()
    found: dict[str, list[str]] = {f: [] for f in features}
    for r in values.collect():
        found[r["feature"]].append(r["value"])
    return {f: sorted(v, key=lambda s: s.encode("utf-8")) for f, v in found.items()}


@dataclass
class FeatureSpec:
    """Fitted preprocessing: mode fills, one-hot categories and standardisation."""

    modes: dict[str, str | None]
    categories: dict[str, list[str]]
    scaling: dict[str, tuple[float, float]]
    onehot_features: list[str] = field(default_factory=list)
    numeric_features: list[str] = field(default_factory=list)

    def slots(self) -> list[tuple[str, str]]:
        """(name, feature) of every vector slot: one-hot slots, then numeric features."""
        out = [(f"{f}_{c}", f) for f in self.onehot_features for c in self.categories[f]]
        out += [(f, f) for f in self.numeric_features]
        return out

    def transform(self, df: DataFrame, vector_col: str = "features") -> DataFrame:
        """Adds the feature vector, laid out as ``slots()``.

        Each one-hot feature becomes one category index (a hash lookup, as text
        features can have very many categories; unseen and missing values take an
        extra index past the known ones), MLlib's one-hot encoder turns it into a
        sparse block whose size comes from the column metadata, and the blocks and
        scaled numbers are assembled into one sparse vector.  Every step stays in the JVM.
        """
        filled = apply_modes(df, self.modes)
        coded = [f for f in self.onehot_features if self.categories[f]]
        index_cols = [f"_ix_{f}" for f in coded]
        staged = filled.withColumns({f"_z_{f}": standardized(f, *self.scaling[f]) for f in self.numeric_features})
        stages = []
        for f, index in zip(coded, index_cols):
            known = self.categories[f]
            staged = StringIndexerModel.from_labels(known, f, index, handleInvalid="keep").transform(staged).withMetadata(
                index, {"ml_attr": {"type": "nominal", "num_vals": len(known) + 1}})
        if coded:
            stages.append(OneHotEncoder(inputCols=index_cols, outputCols=[f"_oh_{f}" for f in coded], dropLast=True))
        parts = [f"_oh_{f}" for f in coded] + [f"_z_{f}" for f in self.numeric_features]
        stages.append(VectorAssembler(inputCols=parts, outputCol=vector_col))
        out = Pipeline(stages=stages).fit(staged).transform(staged)
        return out.drop(*index_cols, *parts)


def fit_features(df: DataFrame, categorical: Sequence[str], onehot: Sequence[str],
                 numeric: Sequence[str]) -> FeatureSpec:
    """Fit mode fill on ``categorical``, one-hot on ``onehot`` and scaling on ``numeric``,
    all from the rows whose ``split`` is 'train'."""
    train = df.filter(is_train())
    modes = fit_modes(train, categorical)
    cats = fit_categories(apply_modes(train, modes), onehot)
    scaling = fit_standardizer(train, numeric)
    return FeatureSpec(modes, cats, scaling, list(onehot), list(numeric))
