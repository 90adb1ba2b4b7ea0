"""Numbered Parquet datasets in one folder, on any file system Spark can write to.

Every attempt to write a dataset takes a folder of its own, and counts only once
Spark has marked it as complete.  So nothing is overwritten, a failed write leaves
the earlier datasets as they are, and writing a finished number again does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def finished(spark: SparkSession, folder: str, kind: str) -> dict[int, str]:
    """Paths of the complete datasets of a kind, by number."""
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{kind}-*/_SUCCESS")
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks)
    paths = sorted(mark.getPath().getParent().toString() for mark in found or [])
    return {int(path.rsplit("/", 1)[1].split("-")[1]): path for path in paths}


def write_once(rows: DataFrame, folder: str, kind: str, number: int) -> None:
    """Write ``rows`` as dataset ``number`` of a kind, unless it is complete already."""
    if number not in finished(rows.sparkSession, folder, kind):
        rows.write.parquet(f"{folder}/{kind}-{number}-{uuid.uuid4().hex}")
