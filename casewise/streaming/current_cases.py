"""Current case table maintained from a stream of delivered case rows.

Each micro-batch is one upsert into the table, numbered by the batch, so a batch
replayed after a restart changes nothing.  The stream keeps no state of its own:
late rows with an older version and exact repeats lose when the table is read or
merged.  Progress lives in the checkpoint folder, so a restart resumes where it
stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casewise.sources import current_table

STREAM_COLUMNS = ("case_id", "updated_at", "ingested_at", "outcome", "age", "sex", "country",
                  "date_confirmation")


def start(stream: DataFrame, table_dir: str, checkpoint: str, *, available_now: bool = True,
          cols: Sequence[str] = STREAM_COLUMNS,
          merge_every: int = current_table.MERGE_EVERY) -> StreamingQuery:
    """Start the upsert stream; ``available_now`` processes what has arrived, then stops."""
    def upsert(batch: DataFrame, number: int) -> None:
        current_table.upsert(batch, table_dir, number, merge_every)

    writer = (stream.select(*cols).writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def case_line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     max_files: int | None = None) -> DataFrame:
    """Case rows as a stream of the Parquet files in ``folder`` whose names match ``pattern``."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
