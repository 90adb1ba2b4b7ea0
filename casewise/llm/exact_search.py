"""Exact top-k inner products by a three-phase uniform threshold.

The components of the vectors are cut into ``lists`` column groups.  Each group
scores a candidate separately, and the inner product is the sum of its group
scores.

1. Every block of candidates names the best ``k`` of each group's list and adds
   up their sums.  The k-th best sum seen anywhere is a safe cutoff: no result
   can be lower.
2. The cutoff goes to every block.  A sum that reaches the cutoff has a group
   score of at least cutoff / lists, so only such entries are collected.  A group
   score that wasn't collected is bounded by that threshold and by its list's ends.
   These bounds give each entry a least and a greatest sum; the k-th best least sum
   can raise the cutoff, and an entry whose greatest sum is below it goes.
3. The sums of the remaining entries are resolved exactly and ranked.

All group scores of a candidate lie in one block, so only the winners of each
block move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm.vector_blocks import (best_of_each_row, pack_vectors, rank_neighbours,
                                        same_width, unpack)

QUERY_PACK = 512
CANDIDATE_PACK = 2048
FOUND = "query_id long, vec_id long, score double"


def group_scores(queries: np.ndarray, candidates: np.ndarray, lists: int) -> list[np.ndarray]:
    columns = np.array_split(np.arange(queries.shape[1]), lists)
    return [queries[:, c] @ candidates[:, c].T for c in columns]


def local_lists(batches: Iterator[pd.DataFrame], k: int, lists: int) -> Iterator[pd.DataFrame]:
    """Phase 1: sums of the candidates that lead one of the block's lists."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            query_ids, queries = unpack(row.query_ids, row.queries)
            ids, candidates = unpack(row.ids, row.vectors)
            scores = group_scores(*same_width(queries, candidates), lists)
            own = query_ids[:, None] == ids
            leads = np.zeros(own.shape, bool)
            for score in scores:
                score = np.where(own, -np.inf, score)
                top = np.argpartition(-score, min(k, len(ids)) - 1, axis=1)[:, :k]
                np.put_along_axis(leads, top, True, axis=1)
            q, c = np.nonzero(leads & ~own)
            total = sum(score[q, c] for score in scores)
            keep = best_of_each_row(q, total, ids[c], k)
            yield pd.DataFrame({"query_id": query_ids[q[keep]], "vec_id": ids[c[keep]], "score": total[keep]})


def open_entries(scores: list[np.ndarray], own: np.ndarray, cutoff: np.ndarray, k: int) -> np.ndarray:
    """Phase 2: which (query, candidate) entries of a block can be among the best ``k``, by collected scores alone."""
    lists = len(scores)
    collected, least, greatest = np.zeros(own.shape, bool), 0.0, 0.0
    for score in scores:
        seen = score * lists >= cutoff
        collected |= seen
        least = least + np.where(seen, score, score.min(axis=1, keepdims=True))
        greatest = greatest + np.where(seen, score, np.minimum(score.max(axis=1, keepdims=True), cutoff / lists))
    collected &= ~own
    if own.shape[1] >= k:
        best = np.partition(np.where(collected, least, -np.inf), -k, axis=1)[:, -k, None]
        cutoff = np.maximum(cutoff, best)
    return collected & (greatest >= cutoff)


def reach_cutoff(batches: Iterator[pd.DataFrame], k: int, lists: int) -> Iterator[pd.DataFrame]:
    """Phases 2 and 3: collect and bound entries, then resolve the sums of those still open."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            query_ids, queries = unpack(row.query_ids, row.queries)
            ids, candidates = unpack(row.ids, row.vectors)
            scores = group_scores(*same_width(queries, candidates), lists)
            cutoff = np.frombuffer(row.cutoffs, np.float64)[:, None]
            q, c = np.nonzero(open_entries(scores, query_ids[:, None] == ids, cutoff, k))
            total = sum(score[q, c] for score in scores)
            reached = total >= cutoff[q, 0]
            q, c, total = q[reached], c[reached], total[reached]
            keep = best_of_each_row(q, total, ids[c], k)
            yield pd.DataFrame({"query_id": query_ids[q[keep]], "vec_id": ids[c[keep]], "score": total[keep]})


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, lists: int = 2,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs have ``id_col`` (whole number) and ``vector_col`` (array of
    numbers); other columns are ignored.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id.  A candidate with the
    query's own id is not its neighbour.  Rows with a null id, and vectors that
    are null or hold a null or non-finite component, take no part; a shorter
    vector counts as ending in zeros.  A repeated candidate row is a candidate
    each time; a repeated query id is searched once, with its smallest vector.
    Scores are exact for whole-number components while sums stay below 2^53.
    """
    spark = vectors.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = lambda df: df.select(F.lit(0).alias("key"), F.col(id_col).alias("id"), F.lit(0.0).alias("extra"),
                                 F.col(vector_col).cast("array<double>").alias("vector"))
    candidates = (pack_vectors(plain(vectors), CANDIDATE_PACK)
                  .select(F.pmod(F.xxhash64("ids"), F.lit(slots)).alias("slot"), "ids", "vectors"))
    wanted = plain(queries).groupBy("key", "id", "extra").agg(F.min("vector").alias("vector"))

    def pairs(asked: DataFrame) -> DataFrame:
        """Every pack of queries beside every pack of candidates."""
        packs = pack_vectors(asked, QUERY_PACK).select(
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"),
            F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("extras").alias("cutoffs"))
        return candidates.join(packs, "slot").drop("slot")

    local = pairs(wanted).mapInPandas(lambda b: local_lists(b, k, lists), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (local.select("query_id", "score").withColumn("n", F.row_number().over(order))
               .where(F.col("n") <= k).groupBy("query_id")
               .agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff")))
    cut = (wanted.join(cutoffs, F.col("id") == F.col("query_id"), "left")
           .select("key", "id", F.coalesce("cutoff", F.lit(float("-inf"))).alias("extra"), "vector"))
    found = pairs(cut).mapInPandas(lambda b: reach_cutoff(b, k, lists), FOUND)
    return rank_neighbours(found, k)


def quantise(vector: F.Column, steps: int = 256) -> F.Column:
    """Each component x as the whole number floor(steps * x); non-finite ones stay as they are."""
    # Beyond 2^53 every double is whole already, and floor() would leave the range of a long.
    return F.transform(vector.cast("array<double>"), lambda x: F.when(
        F.abs(x * steps) < F.lit(2.0 ** 53), F.floor(x * steps).cast("double")).otherwise(x * steps))
