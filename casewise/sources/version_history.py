"""Every version of every case, with the time span in which it was valid.

The history is a maintained table like the current case table: an upsert adds one
dataset with the whole history of the cases that it touches.  So a version that
arrives late splits the span it falls into, and a rerun writes what was there.
Readers take each case from its newest dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.sources import current_table, datasets

ARRIVAL = "ingested_at"
KEYS = ("case_id", "updated_at", ARRIVAL)
ADDED = ("version", "valid_to", "changed_columns", "upsert")


def spans(versions: DataFrame) -> DataFrame:
    """Number each case's distinct versions, date them and name what each one changed.

    Rows with equal case and ``updated_at`` are copies and count once.  Each delivered
    row is shuffled once: all steps work on whole cases.
    """
    others = [c for c in versions.columns if c not in ("case_id", "updated_at")]
    single = versions.repartition("case_id").groupBy("case_id", "updated_at").agg(F.min(F.struct(*others)).alias("row")).select(
        "case_id", "updated_at", "row.*")
    order = Window.partitionBy("case_id").orderBy("updated_at")
    compared = sorted(c for c in others if c != ARRIVAL)
    before = F.lag(F.struct(*compared)).over(order)
    named = single.withColumn("before", before).withColumns({
        "version": F.row_number().over(order), "valid_to": F.lead("updated_at").over(order)})
    changes = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in compared]
    changed = F.when(F.col("version") > 1, F.array_join(F.array(*changes), ","))
    return named.withColumn("changed_columns", changed).drop("before")


def read(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions of all cases; ``valid_to`` is null for the last one of a case."""
    parts = current_table.parts(spark, table_dir)
    rows = spark.read.parquet(*parts)
    if len(parts) == 1:  # a dataset holds each case once
        return rows
    newest = F.max("upsert").over(Window.partitionBy("case_id"))
    return rows.withColumn("newest", newest).where("upsert = newest").drop("newest")


def upsert(rows: DataFrame, table_dir: str, number: int, merge_every: int = current_table.MERGE_EVERY) -> None:
    """Add delivered versions as upsert ``number``, counted from 0; order and repeats don't matter."""
    spark = rows.sparkSession
    if datasets.finished(spark, table_dir, "upsert"):
        known = read(spark, table_dir).join(rows.select("case_id"), "case_id", "left_semi")
        rows = rows.unionByName(known.drop(*ADDED))
    datasets.write_once(spans(rows).withColumn("upsert", F.lit(number)), table_dir, "upsert", number)
    if (number + 1) % merge_every == 0:
        datasets.write_once(read(spark, table_dir), table_dir, "merged", number)


def upsert_arrivals(rows: DataFrame, table_dir: str) -> None:
    """Add what arrived since the last upsert; rows of that very moment are taken again."""
    spark = rows.sparkSession
    numbers = datasets.finished(spark, table_dir, "upsert")
    if numbers:
        last = read(spark, table_dir).agg(F.max(ARRIVAL).cast("string")).first()[0]
        if last is not None:
            rows = rows.where(F.col(ARRIVAL).isNull() | (F.col(ARRIVAL) >= F.lit(last).cast(rows.schema[ARRIVAL].dataType)))
    upsert(rows, table_dir, max(numbers, default=-1) + 1)
