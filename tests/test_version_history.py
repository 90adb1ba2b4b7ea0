"""The maintained history of case versions."""

import datetime

from casewise.sources import version_history

SCHEMA = "case_id string, updated_at timestamp_ntz, ingested_at timestamp_ntz, age string, latitude double, outcome string"


def at(day):
    return datetime.datetime(2020, 5, day)


VERSIONS = [
    ("a", at(1), at(1), "40", float("nan"), None), ("a", at(9), at(9), "40", float("nan"), "died"),
    ("a", at(5), at(12), "41", None, None), ("b", at(2), at(3), None, 1.0, "x"), ("b", at(2), at(3), None, 1.0, "x"),
    ("b", at(6), at(6), None, 1.0, "x"),
]
HISTORY = [
    ("a", 1, at(1), at(5), None), ("a", 2, at(5), at(9), "age,latitude"), ("a", 3, at(9), None, "age,latitude,outcome"),
    ("b", 1, at(2), at(6), None), ("b", 2, at(6), None, ""),
]


def history(spark, folder):
    rows = version_history.read(spark, folder).select("case_id", "version", "updated_at", "valid_to", "changed_columns")
    return [tuple(r) for r in rows.orderBy("case_id", "version").collect()]


def test_late_versions_split_spans_in_any_order_of_arrival(spark, tmp_path):
    together, apart = str(tmp_path / "together"), str(tmp_path / "apart")
    version_history.upsert(spark.createDataFrame(VERSIONS, SCHEMA), together, 0)
    for number, row in enumerate(reversed(VERSIONS)):
        version_history.upsert(spark.createDataFrame([row], SCHEMA), apart, number, merge_every=4)
    assert history(spark, together) == history(spark, apart) == HISTORY


def test_new_arrivals_are_added_and_reruns_change_nothing(spark, tmp_path):
    folder = str(tmp_path / "history")
    rows = spark.createDataFrame(VERSIONS, SCHEMA)
    version_history.upsert_arrivals(rows.where("ingested_at < '2020-05-10'"), folder)
    assert len(history(spark, folder)) == 4
    for _ in range(2):
        version_history.upsert_arrivals(rows, folder)
        assert history(spark, folder) == HISTORY


def test_delivered_rows_are_shuffled_once(spark, tmp_path):
    folder = str(tmp_path / "history")
    rows = spark.createDataFrame(VERSIONS, SCHEMA)
    version_history.upsert(rows, folder, 0)
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert (shuffles(version_history.spans(rows)), shuffles(version_history.read(spark, folder))) == (1, 0)
