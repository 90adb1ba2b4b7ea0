"""Numeric gaps filled from the nearest training rows, round after round.

Gaps start at the training mean.  Each round then refills every incomplete
column, from fewest to most gaps, with the mean of the k nearest training rows
(Euclidean over the other columns, unscaled) among those where the column is
observed.  Rounds stop once none of them changes a training row by more than
``tol`` times the largest observed magnitude, or after ``max_iter``; columns with
equally many gaps go in the order given.

A fill depends only on which values a row has, so the rounds run on the
distinct incomplete rows (*profiles*); rows to fill and rows to learn from move
together.  Complete training rows never change: they are reduced to distinct
vectors once, sliced by value along one column for every column to fill, and
kept.  A profile looks in the slice of its own value first; the distance found
there bounds which other slices can hold anything nearer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.tasks import ship_with_tasks
from casewise.session import cut_lineage, stored

ship_with_tasks(__name__)

DIGITS = 9
SLICE_ROWS = 8192
MOST_SLICES = 1000


@dataclass
class Slices:
    """Value ranges of one column; a range with many rows is split into blocks."""

    column: str
    bounds: list[float]
    blocks: list[int]

    def at(self, value: Column) -> Column:
        """Slice of a value."""
        if not self.bounds:
            return F.lit(0)
        return F.size(F.filter(F.array(*[F.lit(b) for b in self.bounds]), lambda b: b <= value))

    def blocks_of(self, part: Column) -> Column:
        """All block numbers of a slice."""
        counts = F.array(*[F.lit(n) for n in self.blocks])
        return F.sequence(F.lit(0), F.element_at(counts, part + 1) - 1)

    def block(self, part: Column, *row: str) -> Column:
        """Block of a donor row in its slice."""
        counts = F.array(*[F.lit(n) for n in self.blocks])
        return F.pmod(F.xxhash64(*row), F.element_at(counts, part + 1)).cast("int")


def _slices(donors: DataFrame, column: str, slice_rows: int) -> Slices:
    n = donors.count()
    wanted = min(MOST_SLICES, -(-n // slice_rows))
    bounds = []
    if wanted > 1:
        found = donors.approxQuantile(column, [i / wanted for i in range(1, wanted)], 0.1 / wanted)
        bounds = sorted(set(found))
    slices = Slices(column, bounds, [1] * (len(bounds) + 1))
    for r in donors.groupBy(slices.at(F.col(column)).alias("part")).count().collect():
        slices.blocks[r["part"]] = max(1, -(-r["count"] // slice_rows))
    return slices


def _nearest(k: int, others: Sequence[str]):
    """Best k donors of every query in one block: (distance, donor, value), ties to the smaller donor."""
    def search(queries: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"pid": [], "distance": [], "donor": [], "value": []}
        if len(queries) and len(donors):
            donors = donors.sort_values("donor")
            names, values = donors["donor"].to_numpy(), donors["value"].to_numpy()
            known = donors[list(others)].to_numpy(dtype=np.float64)
            for pid, row in zip(queries["pid"], queries[list(others)].to_numpy(dtype=np.float64)):
                distance = np.round(np.sqrt(((known - row) ** 2).sum(axis=1)), DIGITS)
                best = np.argsort(distance, kind="stable")[:k]
                found["pid"].extend([pid] * len(best))
                found["distance"].extend(distance[best])
                found["donor"].extend(names[best])
                found["value"].extend(values[best])
        return pd.DataFrame({name: pd.Series(column, dtype=object if name == "donor" else None)
                             for name, column in found.items()})
    return search


def _search(queries: DataFrame, donors: DataFrame, others: Sequence[str], k: int) -> DataFrame:
    keys = ["part", "block"]
    return queries.groupBy(*keys).cogroup(donors.groupBy(*keys)).applyInPandas(
        _nearest(k, others), "pid long, distance double, donor string, value double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """(pid, best): the k nearest donors of every profile over all blocks searched."""
    ordered = F.array_sort(F.collect_list(F.struct("distance", "donor", "value")))
    return found.groupBy("pid").agg(F.slice(ordered, 1, k).alias("best"))


def _fill(profiles: DataFrame, fixed: DataFrame, slices: Slices, col: str, cols: Sequence[str],
          k: int) -> DataFrame:
    """Profiles with the gaps of one column refilled."""
    others = [c for c in cols if c != col]
    here = F.col(slices.column)
    moving = (profiles.where(F.col(f"observed_{col}"))
              .select(F.explode("donors").alias("donor"), F.col(col).alias("value"), *others)
              .withColumn("part", slices.at(here)))
    donors = fixed.unionByName(moving.withColumn("block", slices.block(F.col("part"), "donor")))
    queries = profiles.where(~F.col(f"observed_{col}")).select("pid", *others).withColumn(
        "part", slices.at(here))
    best = _best(_search(queries.withColumn("block", F.explode(slices.blocks_of(F.col("part")))),
                         donors, others, k), k)
    if slices.bounds:
        # Rounded distances may be half a unit short, so the reach is a unit longer.
        reach = F.when(F.size("best") == k, F.element_at("best", -1)["distance"] + 10.0 ** -DIGITS
                       ).otherwise(F.lit(float("inf")))
        far = queries.join(best.select("pid", reach.alias("reach")), "pid", "left").fillna(
            {"reach": float("inf")})
        near = F.sequence(slices.at(here - F.col("reach")), slices.at(here + F.col("reach")))
        far = far.withColumn("home", F.col("part")).withColumn("part", F.explode(near)).where(
            "part <> home").withColumn("block", F.explode(slices.blocks_of(F.col("part"))))
        farther = _search(far.select("pid", *others, "part", "block"), donors, others, k)
        best = _best(best.select("pid", F.inline("best")).unionByName(farther), k)
    total = F.aggregate("best", F.lit(0.0), lambda acc, d: acc + d["value"])
    means = best.select("pid", (total / F.size("best")).alias("mean"))
    return profiles.join(means, "pid", "left").withColumn(col, F.coalesce("mean", col)).drop("mean")


def _settle(profiles: DataFrame, steps: dict[str, tuple[DataFrame, Slices]], cols: Sequence[str],
            k: int, max_iter: int, bound: float) -> tuple[DataFrame, int]:
    """Profiles after the last round, and the number of rounds.

    A round depends only on the values before it.  Values that were there before
    therefore come back in a circle, and the last round's are known at once.
    """
    change = sum((F.abs(F.col(c) - F.col(f"before_{c}")) for c in steps), F.lit(0.0))
    learnt = F.when(F.size("donors") > 0, change)
    mark = F.sum(F.xxhash64("pid", *cols).cast("decimal(38)"))
    after: list[DataFrame] = []
    seen: dict[object, int] = {}
    for number in range(1, max_iter + 1):
        profiles = profiles.withColumns({f"before_{c}": F.col(c) for c in steps})
        for col, (fixed, slices) in steps.items():
            profiles = stored(_fill(profiles, fixed, slices, col, cols, k), "numeric-fill")
        moved, values = profiles.agg(F.max(learnt), mark).first()
        if (moved or 0.0) < bound:
            return profiles, number
        after.append(profiles)
        if values in seen:
            circle = number - seen[values]
            return after[seen[values] + (max_iter - number) % circle - 1], max_iter
        seen[values] = number
    return profiles, max_iter


def fill_from_neighbors(df: DataFrame, cols: Sequence[str], key: str, train: Column, *, k: int = 5,
                        max_iter: int = 100, tol: float = 1e-3,
                        slice_rows: int = SLICE_ROWS, rounds_col: str | None = None) -> DataFrame:
    """``df`` with the gaps of ``cols`` filled, as doubles; observed values never change.

    ``rounds_col`` names a column to add with the number of rounds that were run.

    Only rows where ``train`` holds are learnt from.  With fewer than k of them
    to choose from, all count; a column without any observed one becomes 0, and
    a single column has no others to compare, so its gaps take the mean.
    """
    cols = list(cols)
    number = {c: F.col(c).cast("double") for c in cols}
    rows = df.withColumns(number)
    learnt = rows.where(train)
    stats = learnt.agg(*[F.avg(c).alias(f"mean_{c}") for c in cols],
                       *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"gaps_{c}") for c in cols],
                       *[F.max(F.abs(c)).alias(f"top_{c}") for c in cols]).first()
    means = {c: stats[f"mean_{c}"] or 0.0 for c in cols}
    todo = sorted((c for c in cols if stats[f"gaps_{c}"]), key=lambda c: stats[f"gaps_{c}"])
    bound = tol * max((stats[f"top_{c}"] or 0.0 for c in cols), default=0.0)

    # The k smallest keys of equal training rows are all that ties can ask for.
    first = Window.partitionBy(*cols).orderBy(key)
    named = learnt.select(F.col(key).cast("string").alias(key), *cols).withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= k).drop("place")
    gap = " or ".join(f"`{c}` is null" for c in cols)
    known = cut_lineage(named.where(f"not ({gap})").withColumnRenamed(key, "donor"))
    shapes = rows.where(gap).select(*cols, F.lit(None).cast("string").alias("donor")).distinct().unionByName(
        named.where(gap).withColumnRenamed(key, "donor"))
    profiles = cut_lineage(
        shapes.groupBy(*cols).agg(F.collect_list("donor").alias("donors"))
        .withColumn("pid", F.monotonically_increasing_id())
        .withColumns({f"observed_{c}": F.col(c).isNotNull() for c in cols})
        .withColumns({f"given_{c}": F.col(c) for c in cols}).fillna(means, subset=cols))

    steps = {}
    for col in todo if len(cols) > 1 else []:
        others = [c for c in cols if c != col]
        spread = known.agg(*[F.stddev_pop(c).alias(c) for c in others]).first()
        slices = _slices(known, max(others, key=lambda c: spread[c] or 0.0), slice_rows)
        fixed = known.select("donor", F.col(col).alias("value"), *others).withColumn(
            "part", slices.at(F.col(slices.column)))
        steps[col] = (fixed.withColumn("block", slices.block(F.col("part"), "donor"))
                      .repartition("part", "block").persist(), slices)
    rounds = 0
    if steps:
        profiles, rounds = _settle(profiles, steps, cols, k, max_iter, bound)
    for fixed, _ in steps.values():
        fixed.unpersist()

    filled = profiles.select(*[F.col(f"given_{c}") for c in cols], *[F.col(c).alias(f"filled_{c}") for c in cols])
    same = [F.col(c).eqNullSafe(F.col(f"given_{c}")) for c in cols]
    mended = rows.where(gap).join(filled, same, "left").withColumns(
        {c: F.col(f"filled_{c}") for c in cols}).select(*df.columns)
    out = rows.where(f"not ({gap})").select(*df.columns).unionByName(mended)
    return out.withColumn(rounds_col, F.lit(rounds)) if rounds_col else out
