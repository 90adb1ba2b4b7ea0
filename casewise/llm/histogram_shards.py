"""Shards of equal bytes by histogram sort.

Documents are ordered by a key made of a hash of their text and a hash of their
id.  The key ranges of the shards are found by counting, not by sampling: every
round counts the exact bytes below a set of candidate boundaries in all
partitions, and places the next candidates around each wanted total, until
every boundary is close enough.  Then the rows move once.

Equal texts share a shard.  Texts whose copies fill a good part of a shard are few:
they are put whole into the shards first, and the ranges fill what room is left.
The copies of any other text are neighbours in the order, and a boundary between
shards moves to the nearer end of them.  Only copies that no shard has room for
are split, by the id part of the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BITS = 24
KEY_BITS = 62


def order_key(text: Column, doc_id: Column) -> Column:
    """62 bits: a hash of the text, then ``ID_BITS`` of a hash of the id."""
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + ID_BITS), ID_BITS)
    return upper.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def totals_below(sized: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted ``probes``, and in all."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            slot = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            np.add.at(size, slot, batch["size"].to_numpy())
            rows += np.bincount(slot, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pd.DataFrame({"slot": used, "size": size[used], "n": rows[used]})

    counted = (sized.mapInPandas(count, "slot long, size long, n long")
               .groupBy("slot").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).toPandas())
    out = np.zeros((2, len(probes) + 1), np.int64)
    out[:, counted["slot"]] = counted[["size", "n"]].to_numpy().T
    return tuple(out.cumsum(axis=1))


def find_splitters(sized: DataFrame, wanted: np.ndarray, allowed: float, probes_each: int = 32) -> np.ndarray:
    """Keys that cut ``sized`` (key, size) so that ``wanted`` bytes, in ascending order, lie below each.

    A boundary is settled once the size below it is ``allowed`` bytes or less from
    the wanted one, or no key lies between its two nearest candidates; it is then
    the nearer of them.
    """
    low = np.zeros(len(wanted), np.int64)
    high = np.full(len(wanted), (1 << KEY_BITS) - 1, np.int64)
    best = np.zeros(len(wanted), np.int64)
    error = np.full(len(wanted), np.inf)
    still = np.arange(len(wanted))
    while len(still):
        steps = np.arange(1, probes_each + 1, dtype=object)
        width = high[still].astype(object) - low[still]
        probes = np.unique(np.concatenate([
            (low[still] + (width * s // (probes_each + 1))).astype(np.int64) for s in steps] + [low[still], high[still]]))
        size, rows = (x[:-1] for x in totals_below(sized, probes))
        for i in still:
            above = min(int(np.searchsorted(size, wanted[i], side="right")), len(probes) - 1)
            below = max(above - 1, 0)
            for j in (below, above):
                if abs(size[j] - wanted[i]) < error[i]:
                    best[i], error[i] = probes[j], abs(size[j] - wanted[i])
            low[i], high[i] = probes[below], probes[above]
            if error[i] <= allowed or rows[above] - rows[below] <= 1 or high[i] - low[i] <= 1:
                error[i] = -1
        still = still[error[still] >= 0]
    return best


def pack_copies(groups: pd.DataFrame, shards: int, room: float) -> tuple[dict[int, int], np.ndarray]:
    """Give each group (text, size) a shard with room for all of it, largest groups first.

    Returns the shard of each packed text and the room left in every shard.  A
    group for which no shard has room is left out.
    """
    free = np.full(shards, room)
    homes = {}
    for group in groups.sort_values(["size", "text"], ascending=[False, True]).itertuples():
        shard = int(free.argmax())
        if group.size <= free[shard]:
            homes[int(group.text)] = shard
            free[shard] -= group.size
    return homes, free


def move_to_text_edges(sized: DataFrame, splitters: np.ndarray, wanted: np.ndarray, largest: float) -> np.ndarray:
    """Move each boundary that cuts copies of a text to the nearer end of them, if they have at most ``largest`` bytes."""
    start = splitters >> ID_BITS << ID_BITS
    end = start + (1 << ID_BITS)
    probes = np.unique(np.concatenate([start, end]))
    below = totals_below(sized, probes)[0]
    at_start, at_end = (below[np.searchsorted(probes, x)] for x in (start, end))
    nearer = np.where(wanted - at_start <= at_end - wanted, start, end)
    return np.where(at_end - at_start <= largest, nearer, splitters)


def shard_by_bytes(docs: DataFrame, shards: int, slice_bytes: int = 256 << 20, tolerance: float = 0.002,
                   packed_share: float = 0.02, id_col: str = "doc_id", text_col: str = "text",
                   overhead: int = 16) -> DataFrame:
    """Add ``size``, ``shard`` from 0 and ``slot``, the gapless place within the shard.

    A document's size is its UTF-8 bytes plus ``overhead``; a null text has no
    bytes and counts as an empty one.  Equal texts share a shard unless no shard
    has room for them all.  Shards differ by ``tolerance`` of a shard, or by the
    document or the copies on the boundary where those are larger; copies that
    fill over ``packed_share`` of a shard are placed first, so they never stand on
    one.  Large shards are written in slices of about ``slice_bytes``, so that no
    task holds a shard.  Columns of ``docs`` with the names of the new ones are
    replaced.  Rows equal in id and text stay together.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + overhead
    key = order_key(F.coalesce(text_col, F.lit("")), F.col(id_col))
    sized = docs.select(key.alias("key"), size.alias("size")).persist(StorageLevel.MEMORY_AND_DISK)
    total = int(sized.agg(F.sum("size")).first()[0] or 0)
    room = total / shards
    slices = max(1, -(-total // (shards * slice_bytes)))

    # At most shards / packed_share groups are that large.
    text = F.shiftright("key", ID_BITS)
    copies = (sized.groupBy(text.alias("text")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
              .where((F.col("n") > 1) & (F.col("size") > packed_share * room)).select("text", "size").toPandas())
    homes, free = pack_copies(copies, shards, room)
    loose = sized.where(~text.isin(list(homes))) if homes else sized

    wanted = np.cumsum(np.repeat(free / slices, slices))
    splitters = find_splitters(loose, wanted[:-1], tolerance * room / slices)
    ends = np.append(splitters, 1 << KEY_BITS).reshape(shards, slices)
    if shards > 1:
        ends[:-1, -1] = move_to_text_edges(loose, ends[:-1, -1], wanted[slices - 1:-1:slices], packed_share * room)
    starts = np.append(0, ends[:-1, -1])
    splitters = np.clip(ends, starts[:, None], ends[:, -1:]).ravel()[:-1]

    packed = np.array(sorted(homes), np.int64)
    packed_shard = np.array([homes[t] for t in sorted(homes)], np.int64)

    @F.pandas_udf("int")
    def slice_of(keys: pd.Series) -> pd.Series:
        keys = keys.to_numpy()
        found = np.searchsorted(splitters, keys, side="right")
        if len(packed):
            at = np.minimum(np.searchsorted(packed, keys >> ID_BITS), len(packed) - 1)
            own = packed_shard[at] * slices + (keys & (1 << ID_BITS) - 1) % slices
            found = np.where(packed[at] == keys >> ID_BITS, own, found)
        return pd.Series(found.astype(np.int32))

    counted = sized.select(slice_of("key").alias("slice")).groupBy("slice").count().toPandas()
    sized.unpersist()
    rows = np.zeros(shards * slices, np.int64)
    rows[counted["slice"]] = counted["count"]
    rows = rows.reshape(shards, slices)
    first_slot = (rows.cumsum(axis=1) - rows).ravel()

    @F.pandas_udf("long")
    def slots_before(slice_: pd.Series) -> pd.Series:
        return pd.Series(first_slot[slice_.to_numpy()])

    kept = docs.drop("size", "shard", "slot")
    placed = docs.select(F.struct(*(f"`{c}`" for c in kept.columns)).alias("row"), F.col(id_col).alias("id"),
                         size.alias("size"), key.alias("key")).withColumn("slice", slice_of("key"))
    placed = placed.withColumn("before", slots_before("slice")).repartition(shards * slices, "slice")
    order = Window.partitionBy("slice").orderBy("key", "id")
    return placed.select("row.*", "size", (F.col("slice") / slices).cast("int").alias("shard"),
                         (F.row_number().over(order) - 1 + F.col("before")).alias("slot"))
