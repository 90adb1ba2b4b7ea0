"""Jobs that run the streaming maintenance over a case store's delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.session import scratch_path
from casewise.sources import current_table, tables
from casewise.streaming import current_cases, outcome_counts


def delivered_rows(spark: SparkSession, store: str) -> DataFrame:
    """The store's ``case_lines`` as a stream, whether the table is one file or a folder of files."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/case_lines.parquet")
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(table).isDirectory():
        return current_cases.case_line_stream(spark, f"{store}/case_lines.parquet", "*")
    return current_cases.case_line_stream(spark, store, "case_lines.parquet")


def stream_current_cases(spark: SparkSession, store: str) -> DataFrame:
    """Stream every delivered row into a fresh current table and return the table."""
    work = scratch_path(spark, "current-cases")
    stream = delivered_rows(spark, store)
    query = current_cases.start(stream, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return current_table.read(spark, f"{work}/table")


def stream_outcome_counts(spark: SparkSession, store: str) -> DataFrame:
    work = scratch_path(spark, "outcome-counts")
    stream = delivered_rows(spark, store)
    query = outcome_counts.start(stream, tables.term_map(spark, store), f"{work}/counts",
                                 f"{work}/checkpoint")
    query.awaitTermination()
    return outcome_counts.read_counts(spark, f"{work}/counts")
