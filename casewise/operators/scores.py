"""Logged model scores joined to observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = ("score_id", "run_id", "model", "split", "case_id", "prob", "predicted",
                 "scored_at")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Drop failed scores, then keep one row per (run, model, case): the latest write,
    the smallest score id on a tie.  Retries collapse map-side before the shuffle."""
    ok = scores.select(*SCORE_COLUMNS).filter(F.col("prob").isNotNull())
    best = F.max(F.struct(F.col("scored_at"), (-F.col("score_id")).alias("_neg_id"),
                          "score_id", "split", "prob", "predicted")).alias("_b")
    out = ok.groupBy("run_id", "model", "case_id").agg(best)
    return out.select("run_id", "model", "case_id", "_b.score_id", "_b.split", "_b.prob",
                      "_b.predicted")


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of known, eligible cases with their observed label.

    ``labels`` has one row per case: ``case_id`` and ``label``.
    """
    kept = latest_scores(scores)
    joined = kept.join(labels.select("case_id", "label"), "case_id", "inner")
    return joined.select("score_id", "run_id", "model", "split", "case_id", "label",
                         F.col("predicted").cast("int").alias("prediction"), "prob")
