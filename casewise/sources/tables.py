"""Parquet tables of a case store.

A case store is a folder holding one Parquet dataset per table, named
``<table>.parquet``: ``case_lines`` (every delivered case version),
``term_map`` (spelling lookups), ``triage_scores`` (logged model scores) and
``case_archives`` (raw file drops).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read table ``name`` of the case store at ``store``."""
    return spark.read.parquet(os.path.join(store, f"{name}.parquet"))


def case_lines(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "case_lines")


def term_map(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "term_map")


def triage_scores(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "triage_scores")


def case_archives(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "case_archives")
