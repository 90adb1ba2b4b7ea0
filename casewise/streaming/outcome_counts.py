"""Running counts of current cases per country and normalised outcome.

Each micro-batch is one upsert into a table with the newest version of every case,
and the cases of that table are counted again.  So a newer version moves its case
from the old group to the new one, and late or repeated rows change nothing.  The
upserts and the counts are datasets numbered by the batch; a replayed batch finds
its own, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewise.functions.lookup import map_terms
from casewise.sources import current_table, datasets


def start(stream: DataFrame, term_map: DataFrame, counts_dir: str, checkpoint: str, *,
          available_now: bool = True) -> StreamingQuery:
    spark = stream.sparkSession
    cases_dir = f"{counts_dir}/cases"

    def merge(batch: DataFrame, number: int) -> None:
        if number > 0 and not any(number - 1 in datasets.finished(spark, cases_dir, kind) for kind in ("upsert", "merged")):
            raise FileNotFoundError(f"the cases after batch {number - 1} are missing in {cases_dir}")
        current_table.upsert(batch, cases_dir, number)
        counts = current_table.read(spark, cases_dir).groupBy("country", "outcome_norm").agg(
            F.count(F.lit(1)).alias("n_cases"))
        datasets.write_once(counts, counts_dir, "counts", number)

    rows = map_terms(stream.select("case_id", "updated_at", "country", "outcome"), "outcome", term_map,
                     "outcome", "outcome_norm").drop("outcome")
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Counts after the latest completed batch; none before the first."""
    finished = datasets.finished(spark, counts_dir, "counts")
    if not finished:
        return spark.createDataFrame([], "country string, outcome_norm string, n_cases bigint")
    return spark.read.parquet(finished[max(finished)])
