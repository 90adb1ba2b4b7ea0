"""The current case table: a maintained table with the newest version of every case.

An upsert adds one dataset with the newest delivered version of the cases it
touches, so its cost follows what arrived.  Every ``MERGE_EVERY`` upserts the table
is merged into one dataset, and later reads start from there; folders older than the
newest merged one may be deleted once no reader uses them.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.current import latest_versions
from casewise.sources import datasets

MERGE_EVERY = 20


def parts(spark: SparkSession, table_dir: str) -> list[str]:
    """The newest merged dataset and the upserts after it."""
    merged = datasets.finished(spark, table_dir, "merged")
    newest = max(merged, default=-1)
    upserts = datasets.finished(spark, table_dir, "upsert")
    return [merged[n] for n in merged if n == newest] + [upserts[n] for n in upserts if n > newest]


def read(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per case: its newest version among all upserts."""
    found = parts(spark, table_dir)
    if not found:
        raise FileNotFoundError(f"no current case table in {table_dir}")
    rows = spark.read.parquet(*found)
    return rows if len(found) == 1 else latest_versions(rows)


def upsert(rows: DataFrame, table_dir: str, number: int, merge_every: int = MERGE_EVERY) -> None:
    """Merge delivered versions into the table as upsert ``number``, counted from 0.

    Older versions and repeated rows change nothing, nor does an upsert that is
    run again.
    """
    datasets.write_once(latest_versions(rows), table_dir, "upsert", number)
    if (number + 1) % merge_every == 0:
        datasets.write_once(read(rows.sparkSession, table_dir), table_dir, "merged", number)


def upsert_arrivals(rows: DataFrame, table_dir: str, arrival: str = "ingested_at") -> None:
    """Upsert what arrived since the last upsert.

    The table's newest arrival is the restart point.  Rows of that very moment, and
    rows without an arrival time, are taken again, which changes nothing.
    """
    spark = rows.sparkSession
    numbers = datasets.finished(spark, table_dir, "upsert")
    if numbers:
        last = read(spark, table_dir).agg(F.max(arrival).cast("string")).first()[0]
        if last is not None:
            since = F.lit(last).cast(rows.schema[arrival].dataType)
            rows = rows.where(F.col(arrival).isNull() | (F.col(arrival) >= since))
    upsert(rows, table_dir, max(numbers, default=-1) + 1)
