"""Jobs that put the risk model to use: the queue of open cases, its reasons, and a test back in time."""

from __future__ import annotations

import datetime
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import presets
from casewise.operators import clean, current, encoding, models, ranking
from casewise.operators.neighbors import sparse_entries
from casewise.operators.ordering import positions
from casewise.plans import features
from casewise.plans.cleaning import cleaned_cases
from casewise.plans.models import fitted_logistic
from casewise.session import scratch_path, stored
from casewise.sources import archives as arc
from casewise.sources import datasets, tables

#: Months that are fitted at the same time.
MONTHS_AT_ONCE = 4
#: The column that each one-hot or numeric feature of the model comes from.
MODEL_FEATURES = (*presets.FORCED_CATEGORICALS, *presets.MODEL_NUMERIC_FEATURES)


def save_risk_model(spark: SparkSession, store: str, path: str) -> None:
    """Fit the logistic risk model and keep it with its preprocessing and mean training scores in ``path``."""
    inputs, model = fitted_logistic(spark, store)
    train = inputs.frame.where("split = 'train'").select(F.col("case_id"), "features")
    scores = feature_scores(train, inputs.spec, model).agg(*(F.avg(f).alias(f) for f in MODEL_FEATURES)).first()
    model.save(f"{path}/model")
    kept = {"spec": asdict(inputs.spec), "mean_scores": scores.asDict()}
    spark.createDataFrame([(json.dumps(kept),)], "kept string").coalesce(1).write.parquet(f"{path}/preprocessing")


def load_risk_model(spark: SparkSession, path: str) -> tuple[encoding.FeatureSpec, LogisticRegressionModel, dict[str, float]]:
    """Preprocessing, model and mean training score of every feature."""
    kept = json.loads(spark.read.parquet(f"{path}/preprocessing").first()["kept"])
    return encoding.FeatureSpec(**kept["spec"]), LogisticRegressionModel.load(f"{path}/model"), kept["mean_scores"]


def feature_scores(cases: DataFrame, spec: encoding.FeatureSpec, model: LogisticRegressionModel) -> DataFrame:
    """Weight times value for every case, summed over the slots of each feature.

    Vectors are mostly zeros, so their other entries are joined to a table of weights.
    """
    slots = [(n, feature, float(w)) for n, ((_, feature), w) in enumerate(zip(spec.slots(), model.coefficients.toArray()))]
    weights = cases.sparkSession.createDataFrame(slots, "slot int, feature string, weight double")
    slot, value, _ = sparse_entries(F.col("features"))
    entries = cases.select("case_id", F.inline_outer(F.arrays_zip(slot.alias("slot"), value.alias("x")))).join(weights, "slot", "left")
    return entries.groupBy("case_id").agg(*(
        F.coalesce(F.sum(F.when(F.col("feature") == f, F.col("weight") * F.col("x"))), F.lit(0.0)).alias(f)
        for f in MODEL_FEATURES))


def newest_versions(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of every case among the case table and the records of the archives.

    An archive record is dated by its file's arrival.  On equal dates the table wins,
    then the record that stands last.
    """
    cols = [*(c for c in clean.CLEAN_INPUT_COLUMNS if c != "case_id"), "country"]
    place = lambda *parts: F.struct(*(p.alias(f"p{n}") for n, p in enumerate(parts))).alias("place")
    lines = tables.case_lines(spark, store).select(
        "case_id", place(F.col("updated_at"), F.lit(1), F.lit(0).cast("long"), F.lit(""), F.lit(0).cast("long")),
        F.lit("table").alias("origin"), *cols)
    drops = tables.case_archives(spark, store)
    records = arc.typed_records(arc.raw_records(arc.parse_archives(drops))).where("case_id is not null").join(
        drops.select("archive_id", "received_at"), "archive_id")
    records = records.select(
        "case_id", place(F.col("received_at"), F.lit(0), F.col("archive_id").cast("long"), F.col("member"),
                         F.col("record_no").cast("long")), F.lit("archive").alias("origin"), *cols)
    return current.latest_versions(lines.unionByName(records), version="place").drop("place")


def open_cases(spark: SparkSession, store: str) -> DataFrame:
    """Cases whose newest version has no outcome, ready for the model."""
    newest = newest_versions(spark, store).where("outcome is null and sex is not null and age is not null "
                                                 "and date_confirmation is not null")
    cleaned = clean.clean_cases(newest, tables.term_map(spark, store))
    return cleaned.join(newest.select("case_id", "origin", "country"), "case_id")


def _scored_open_cases(spark: SparkSession, store: str, model_dir: str | None):
    if model_dir is None:
        model_dir = scratch_path(spark, "risk-model")
        save_risk_model(spark, store, model_dir)
    spec, model, means = load_risk_model(spark, model_dir)
    return spec, model, means, models.score(model, spec.transform(open_cases(spark, store)))


def triage_open_cases(spark: SparkSession, store: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Open cases in order of their predicted risk of death, written as a new queue in ``out_dir``.

    ``model_dir`` holds a model kept by ``save_risk_model``; without one it is fitted anew.
    """
    scored = _scored_open_cases(spark, store, model_dir)[-1].select("case_id", "origin", "age_band", "sex", "country", "prob")
    queue = positions(scored, [], [F.desc("prob"), F.asc("case_id")], "queue_position").drop("queue_position_total")
    out_dir = out_dir or scratch_path(spark, "triage")
    number = max(datasets.finished(spark, out_dir, "queue"), default=-1) + 1
    datasets.write_once(queue, out_dir, "queue", number)
    return spark.read.parquet(datasets.finished(spark, out_dir, "queue")[number])


def explain_open_cases(spark: SparkSession, store: str, model_dir: str | None = None) -> DataFrame:
    """How far each feature of an open case raises or lowers its odds of death against the mean training case."""
    spec, model, means, scored = _scored_open_cases(spark, store, model_dir)
    scores = feature_scores(scored, spec, model)
    factors = F.array(*(F.struct((-F.exp(F.col(f) - means[f])).alias("below"), F.lit(f).alias("feature")) for f in MODEL_FEATURES))
    return scores.select("case_id", F.posexplode(F.array_sort(factors)).alias("place", "factor")).select(
        "case_id", "factor.feature", (-F.col("factor.below")).alias("odds_factor"), (F.col("place") + 1).alias("position"))


def known_cases(spark: SparkSession, store: str, moment: datetime.date) -> DataFrame:
    """Cleaned eligible cases as they were known when ``moment`` began, confirmed before it."""
    lines = tables.case_lines(spark, store).where(F.col("ingested_at") < F.lit(moment).cast("timestamp_ntz"))
    cols = [c for c in clean.CLEAN_INPUT_COLUMNS if c != "case_id"]
    latest = current.latest_versions(lines.select("case_id", "updated_at", *cols))
    cases = clean.clean_cases(current.eligible(latest), tables.term_map(spark, store))
    return cases.where(F.col("date_confirmation") < F.lit(moment))


def backtest_logistic_by_month(spark: SparkSession, store: str, c: float = presets.LOGISTIC_C) -> DataFrame:
    """Each month's cases scored by a model fitted on what was known when the month began.

    Categories, means and deviations come from the fitting cases alone.  A month
    without fitting cases of both labels has no row.
    """
    now = stored(cleaned_cases(spark, store).withColumn("month", F.trunc("date_confirmation", "month")).where(
        "month is not null"), "month-cases")
    months = [r["month"] for r in now.select("month").distinct().orderBy("month").collect()]

    def score_month(month: datetime.date) -> DataFrame | None:
        fitting = stored(known_cases(spark, store, month), "known-cases")
        labels = {r[presets.LABEL]: r["count"] for r in fitting.groupBy(presets.LABEL).count().collect()}
        if len(labels) < 2:
            return None
        train = fitting.withColumn("split", F.lit("train"))
        spec = encoding.fit_features(train, features.CATS, features.ONEHOT, features.NUMERIC)
        n = sum(labels.values())
        model = models.fit_logistic(spec.transform(train).withColumnRenamed(presets.LABEL, "label").select("label", "features"),
                                    c, n_rows=n)
        test = spec.transform(now.where(F.col("month") == month)).withColumnRenamed(presets.LABEL, "label")
        return models.score(model, test.select("case_id", "month", "label", "features")).select(
            "case_id", "month", "label", "prob", "prediction", F.lit(n).cast("long").alias("n_train"))

    with ThreadPoolExecutor(max_workers=MONTHS_AT_ONCE) as pool:
        parts = [part for part in pool.map(score_month, months) if part is not None]
    if not parts:
        return spark.createDataFrame([], "month date, n_train bigint, n_test bigint, pos_rate double, mean_prob double, "
                                         "accuracy double, average_precision double")
    scored = stored(reduce(DataFrame.unionByName, parts), "month-scores")
    right = (F.col("label") == F.col("prediction")).cast("double")
    rates = scored.groupBy("month", "n_train").agg(F.count("*").alias("n_test"), F.avg("label").alias("pos_rate"),
                                                   F.avg("prob").alias("mean_prob"), F.avg(right).alias("accuracy"))
    return rates.join(ranking.average_precision(scored, ["month"]), "month")
