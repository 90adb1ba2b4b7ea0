"""Streaming maintenance equals the batch current table, across batches and restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from casewise.plans import cleaning, streams
from casewise.sources import current_table, tables
from casewise.streaming import current_cases, outcome_counts
from helpers import assert_same_rows


def _write_parts(spark, store, folder, which, parts=4):
    """Write some of the delivered rows as files, in arrival order (small test table)."""
    lines = tables.case_lines(spark, store)
    ordered = lines.withColumn("_b", F.ntile(parts).over(Window.orderBy("ingested_at", "case_id")))
    for b in which:
        ordered.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(
            os.path.join(folder, f"part{b}"))


def test_stream_restarts_give_batch_result(spark, data_dir):
    store = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="casewise-stream-test-")
    src = os.path.join(work, "src")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    counts, ckpt2 = os.path.join(work, "counts"), os.path.join(work, "ckpt2")
    lut = tables.term_map(spark, store)
    # Three runs over the same checkpoints: half the files, the rest after a
    # stop, then a rerun with nothing new.
    for which in ([1, 2], [3, 4], []):
        _write_parts(spark, store, src, which)
        stream = current_cases.case_line_stream(spark, src + "/*", max_files=1)
        current_cases.start(stream, table, ckpt, merge_every=3).awaitTermination()
        stream = current_cases.case_line_stream(spark, src + "/*", max_files=1)
        outcome_counts.start(stream, lut, counts, ckpt2).awaitTermination()
    got = current_table.read(spark, table).collect()
    cols = list(current_cases.STREAM_COLUMNS)
    expected = cleaning.refresh_case_table(spark, store).select(*cols).collect()
    assert_same_rows(got, expected)

    norm = cleaning.normalize_outcomes(spark, store).join(
        cleaning.refresh_case_table(spark, store).select("case_id", "country"), "case_id")
    want = norm.groupBy("country", "outcome_norm").agg(F.count(F.lit(1)).alias("n_cases")).collect()
    assert_same_rows(outcome_counts.read_counts(spark, counts).select(
        "country", "outcome_norm", "n_cases").collect(), want)


def test_streams_read_a_table_of_several_files(spark, data_dir, tmp_path):
    store = os.path.join(data_dir, "sf0.001")
    lines = tables.case_lines(spark, store)
    lines.repartition(3).write.parquet(str(tmp_path / "case_lines.parquet"))
    tables.term_map(spark, store).write.parquet(str(tmp_path / "term_map.parquet"))
    for job in (streams.stream_current_cases, streams.stream_outcome_counts):
        assert_same_rows(job(spark, str(tmp_path)).collect(), job(spark, store).collect())
