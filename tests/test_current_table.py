"""Upkeep of the current case table: upserts, late and repeated rows, restarts, failed writes."""

import os

from pyspark.sql import functions as F

from casewise.sources import current_table, datasets


def _rows(spark, rows):
    """Made-up case versions: (case, day of the version, day of arrival, outcome)."""
    data = spark.createDataFrame(rows, "case_id string, u int, i int, outcome string")
    day = "cast(date_add(date'2020-03-01', {}) as timestamp_ntz)"
    return data.select("case_id", F.expr(day.format("u")).alias("updated_at"),
                       F.expr(day.format("i")).alias("ingested_at"), "outcome")


def _outcomes(spark, table):
    return {r["case_id"]: r["outcome"] for r in current_table.read(spark, table).collect()}


def test_refresh_takes_only_new_arrivals(spark, tmp_path):
    table = str(tmp_path / "table")
    first = [("a", 1, 2, "stable"), ("b", 5, 6, "died"), ("b", 5, 6, "died")]
    current_table.upsert_arrivals(_rows(spark, first), table)
    assert _outcomes(spark, table) == {"a": "stable", "b": "died"}
    current_table.upsert_arrivals(_rows(spark, first), table)
    assert _outcomes(spark, table) == {"a": "stable", "b": "died"}
    # A newer version of a, a late older version of b, and a case without an outcome.
    more = [("a", 7, 8, "recovered"), ("b", 3, 9, "stable"), ("c", 1, 9, None)]
    current_table.upsert_arrivals(_rows(spark, first + more), table)
    assert _outcomes(spark, table) == {"a": "recovered", "b": "died", "c": None}
    third = datasets.finished(spark, table, "upsert")[2]
    assert {r["case_id"] for r in spark.read.parquet(third).collect()} == {"a", "b", "c"}
    # What arrived before the table's newest arrival is not read again.
    current_table.upsert_arrivals(_rows(spark, first), table)
    assert spark.read.parquet(datasets.finished(spark, table, "upsert")[3]).count() == 0


def test_merged_table_replaces_earlier_upserts(spark, tmp_path):
    table = str(tmp_path / "table")
    for number in range(5):
        rows = [("a", number, number, str(number)), (f"only {number}", 1, 1, "stable")]
        for _ in range(2):  # the second run stands for a replay after a restart
            current_table.upsert(_rows(spark, rows), table, number, merge_every=2)
    assert sorted(datasets.finished(spark, table, "merged")) == [1, 3]
    assert _outcomes(spark, table) == {"a": "4", **{f"only {n}": "stable" for n in range(5)}}


def test_unfinished_dataset_is_ignored_and_written_again(spark, tmp_path):
    table = str(tmp_path / "table")
    current_table.upsert(_rows(spark, [("a", 1, 1, "stable")]), table, 0)
    # What a write that failed half-way leaves behind.
    _rows(spark, [("a", 9, 9, "broken")]).write.parquet(f"{table}/upsert-1-failed")
    os.remove(f"{table}/upsert-1-failed/_SUCCESS")
    assert _outcomes(spark, table) == {"a": "stable"}
    current_table.upsert(_rows(spark, [("a", 2, 2, "died")]), table, 1)
    assert _outcomes(spark, table) == {"a": "died"}
