"""Reports over the logged triage scores: accuracy, errors, curves, ranks and risk bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import presets
from casewise.operators import groups, metrics, ranking
from casewise.operators import scores as score_ops
from casewise.operators.clean import binary_label, bucket_age, normalize_outcome
from casewise.plans.cleaning import current_cases, eligible_current
from casewise.sources import tables

RUN_MODEL_SPLIT = ("run_id", "model", "split")
RUN_MODEL = ("run_id", "model")


def case_labels(spark: SparkSession, store: str) -> DataFrame:
    """Observed fatality label of every eligible current case."""
    df = eligible_current(spark, store, ["outcome"])
    df = normalize_outcome(df, tables.term_map(spark, store))
    return df.select("case_id", binary_label(F.col("outcome_norm")).alias("label"))


def labelled_scores(spark: SparkSession, store: str) -> DataFrame:
    return score_ops.labelled_scores(tables.triage_scores(spark, store), case_labels(spark, store))


def _test_scores(spark: SparkSession, store: str) -> DataFrame:
    return labelled_scores(spark, store).filter(F.col("split") == "test")


def accuracy_by_model(spark: SparkSession, store: str) -> DataFrame:
    return metrics.accuracy(labelled_scores(spark, store), RUN_MODEL_SPLIT)


def confusion_matrix_by_model(spark: SparkSession, store: str) -> DataFrame:
    return metrics.confusion_matrix(labelled_scores(spark, store), RUN_MODEL_SPLIT)


def classification_report_by_model(spark: SparkSession, store: str) -> DataFrame:
    return metrics.classification_report(labelled_scores(spark, store), RUN_MODEL_SPLIT)


def mse_by_model(spark: SparkSession, store: str) -> DataFrame:
    return metrics.mean_squared_error(labelled_scores(spark, store), RUN_MODEL_SPLIT)


def rmse_interval_by_model(spark: SparkSession, store: str) -> DataFrame:
    return metrics.rmse_interval(labelled_scores(spark, store), RUN_MODEL_SPLIT)


def balanced_accuracy_by_model(spark: SparkSession, store: str) -> DataFrame:
    return metrics.balanced_accuracy(labelled_scores(spark, store), RUN_MODEL_SPLIT)


def prevalence_by_model(spark: SparkSession, store: str) -> DataFrame:
    return metrics.prevalence(labelled_scores(spark, store), RUN_MODEL_SPLIT)


def compare_models(spark: SparkSession, store: str) -> DataFrame:
    return metrics.compare_models(labelled_scores(spark, store), RUN_MODEL_SPLIT)


def roc_curve_by_model(spark: SparkSession, store: str) -> DataFrame:
    return ranking.roc_curve(_test_scores(spark, store), RUN_MODEL)


def pr_curve_by_model(spark: SparkSession, store: str) -> DataFrame:
    return ranking.precision_recall_curve(_test_scores(spark, store), RUN_MODEL)


def average_precision_by_model(spark: SparkSession, store: str) -> DataFrame:
    return ranking.average_precision(_test_scores(spark, store), RUN_MODEL)


def score_average_rank(spark: SparkSession, store: str) -> DataFrame:
    ranked = ranking.average_rank(_test_scores(spark, store).select(
        "run_id", "model", "case_id", "prob"), RUN_MODEL)
    return ranked.select("run_id", "model", "case_id", "prob", "rank")


def score_percentile_rank(spark: SparkSession, store: str) -> DataFrame:
    ranked = ranking.percentile_rank(_test_scores(spark, store).select(
        "run_id", "model", "case_id", "prob"), RUN_MODEL)
    return ranked.select("run_id", "model", "case_id", "prob", "rank_pct")


def _binned(spark: SparkSession, store: str, bins: int = 5) -> DataFrame:
    test = _test_scores(spark, store).select("run_id", "model", "case_id", "prob", "label")
    return ranking.risk_bins(test, RUN_MODEL, presets.KEY, bins)


def risk_bins(spark: SparkSession, store: str) -> DataFrame:
    return _binned(spark, store).select("run_id", "model", "case_id", "prob", "label", "bin")


def risk_bin_summary(spark: SparkSession, store: str) -> DataFrame:
    return ranking.bin_summary(_binned(spark, store), RUN_MODEL)


def risk_bin_threshold_rates(spark: SparkSession, store: str) -> DataFrame:
    return ranking.bin_threshold_rates(_binned(spark, store), RUN_MODEL)


def approx_risk_deciles(spark: SparkSession, store: str) -> DataFrame:
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return ranking.approx_quantiles(_test_scores(spark, store), RUN_MODEL, qs)


def error_rates_by_patient_group(spark: SparkSession, store: str) -> DataFrame:
    """Missed deaths, false alarms and calibration of every model by age band, sex and country."""
    patients = bucket_age(current_cases(spark, store, ["age", "sex", "country"]), tables.term_map(spark, store))
    attributes = ["age_band", "sex", "country"]
    scored = _test_scores(spark, store).join(patients.select("case_id", *attributes), "case_id")
    return groups.error_rates(scored, RUN_MODEL, attributes)
