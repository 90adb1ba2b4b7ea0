"""Running totals in a global order without funnelling a group into one task.

A window ``partitionBy(group).orderBy(...)`` sends each group to one task, and
a window with no partition sends everything to one task.  Score tables have few
groups (a run and a model) holding millions of rows, and a single tie group may
hold a third of them, so ranks, bins and curves use this helper instead:

1. range-partition the rows by (group, order), so every task holds a slice of
   the global order and slices are balanced by sampling;
2. checkpoint the slices, which fixes the slice of every row even if a task
   is re-run after an executor is lost;
3. take running totals inside each (slice, group) with a window, whose
   partitions are bounded by the slice size;
4. add the totals of the earlier slices of the same group, read from a small
   (slice, group) table of at most ``slices + groups`` rows.

The order must be total within a group (end it with a unique key), so the
result is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.session import cut_lineage

_PID = "_slice"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, Column],
    num_slices: int | None = None,
) -> DataFrame:
    """Add, for every name in ``values``, the inclusive running sum of its column
    within each group in ``order``; also adds ``<name>_total``, the group sum."""
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input is read twice, to sample range bounds and to shuffle; keep it
    # until the slices are written.
    staged = df.withColumns({f"_v_{k}": v for k, v in values.items()}).persist()
    ranged = staged.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
    ranged = cut_lineage(ranged.withColumn(_PID, F.spark_partition_id()))
    staged.unpersist()

    within = Window.partitionBy(_PID, *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_c_{k}": F.sum(f"_v_{k}").over(within) for k in values})

    stats = ranged.groupBy(_PID, *group_cols).agg(
        *[F.sum(f"_v_{k}").alias(f"_s_{k}") for k in values])
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = stats.select(
        F.col(_PID).alias(f"_k{_PID}"),
        *[F.col(g).alias(f"_k_{g}") for g in group_cols],
        *[F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values],
        *[F.sum(f"_s_{k}").over(whole).alias(f"{k}_total") for k in values],
    )
    if not group_cols:
        offsets = F.broadcast(offsets)  # one row for each slice
    on = F.col(_PID) == F.col(f"_k{_PID}")
    for g in group_cols:
        on = on & F.col(g).eqNullSafe(F.col(f"_k_{g}"))
    joined = local.join(offsets, on, "inner")
    sums = [(F.col(f"_c_{k}") + F.col(f"_o_{k}")).alias(k) for k in values]
    totals = [F.col(f"{k}_total") for k in values]
    return joined.select(*df.columns, *sums, *totals)


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    num_slices: int | None = None,
) -> DataFrame:
    """1-based position of each row within its group, plus ``<name>_total`` (group size)."""
    return running_totals(df, group_cols, order, {name: F.lit(1).cast("bigint")}, num_slices)
