"""Exact lookups against a term table; Spark picks the join by the table's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def terms_of_kind(term_map: DataFrame, kind: str) -> DataFrame:
    return term_map.filter(F.col("kind") == kind).select("term", "canonical")


def map_terms(
    df: DataFrame,
    source_col: str,
    term_map: DataFrame,
    kind: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the canonical of the exact ``source_col`` term, else the value itself."""
    lut = (terms_of_kind(term_map, kind).withColumnRenamed("term", "_lk_term")
           .withColumnRenamed("canonical", "_lk_canonical"))
    joined = df.join(lut, F.col(source_col) == F.col("_lk_term"), "left")
    return joined.withColumn(
        out_col, F.coalesce(F.col("_lk_canonical"), F.col(source_col))
    ).drop("_lk_term", "_lk_canonical")
