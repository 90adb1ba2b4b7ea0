"""Approximate nearest neighbours by cosine over balanced posting lists.

Centroids come from a balanced hierarchical clustering of a bounded sample and
stay in memory with a neighbour graph.  Every vector joins the list of its
nearest centroid; a vector near a boundary also joins the other lists that are
almost as near.  A query walks the graph to its nearest centroids, keeps the
lists whose centroid is within a distance ratio of the nearest one, and scores
every vector of those lists exactly.

How many lists that takes depends on the table: the more vectors, the more lists
their neighbours are spread over.  So the true neighbours of some queries are
found by comparing them with all vectors, and every query searches as many lists
as those need for the wanted recall.

Lists are stored as packs of bounded size, so a list that holds a third of all
vectors is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm.vector_blocks import (best_of_each_row, pack_vectors, rank_neighbours,
                                        same_width, to_matrix, unpack)
from casewise.session import cut_lineage

PACK_ROWS = 1024
PART_ROWS = 8192
FOUND = "query_id long, vec_id long, score double"
NEAR = 1e-6  # centroids nearer than this count as equally near


@dataclass
class PostingIndex:
    """Unit-length centroids, each one's neighbours in the graph, and where walks start."""

    centroids: np.ndarray
    graph: np.ndarray
    entries: np.ndarray


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in steps that neither overflow nor underflow; zero rows stay."""
    matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny)


def balanced_centroids(points: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Halve groups along their main direction at the median until they have ``leaf_rows`` or fewer."""
    leaves, stack = [], [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        group = points[rows]
        if len(rows) <= leaf_rows:
            leaves.append(group.mean(axis=0))
            continue
        centred = group - group.mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = np.argsort(centred @ direction, kind="stable")
        half = len(rows) // 2
        stack += [rows[order[half:]], rows[order[:half]]]
    return unit(np.array(leaves))


def fit_index(sample: np.ndarray, leaf_rows: int, degree: int = 24, entries: int = 16) -> PostingIndex:
    """Cluster the distinct sample vectors and link each centroid to its nearest ones.

    Each centroid is also linked to the next leaf of the clustering, which keeps
    the graph in one piece.
    """
    points = np.unique(unit(sample), axis=0)
    centroids = balanced_centroids(points, leaf_rows)
    n = len(centroids)
    near = np.empty((n, min(degree, n)), np.int64)
    for s in range(0, n, 1024):
        near[s:s + 1024] = np.argsort(-(centroids[s:s + 1024] @ centroids.T), axis=1, kind="stable")[:, :degree]
    ring = (np.arange(n)[:, None] + [1, -1]) % n
    starts = np.unique(np.linspace(0, n - 1, min(entries, n)).astype(int))
    return PostingIndex(centroids, np.hstack([near, ring]), starts)


def walk(index: PostingIndex, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first walks over the centroid graph, one for each row of unit ``points``.

    Returns the ``beam`` nearest centroids met, nearest first, and their distances.
    A walk long enough to meet as many links as there are centroids compares with
    all of them instead.
    """
    n, beam = len(points), min(beam, len(index.centroids))
    if beam * index.graph.shape[1] >= len(index.centroids):
        far = np.sqrt(np.maximum(0, 2 - 2 * points @ index.centroids.T))
        ids = np.argsort(far, axis=1, kind="stable")[:, :beam]
        return ids, np.take_along_axis(far, ids, 1)
    distance = lambda rows, ids: np.sqrt(np.maximum(
        0, 2 - 2 * np.einsum("nd,nkd->nk", points[rows], index.centroids[ids])))
    seen = np.zeros((n, len(index.centroids)), bool)
    seen[:, index.entries] = True
    ids = np.full((n, beam + len(index.entries)), -1)
    far = np.full(ids.shape, np.inf)
    ids[:, :len(index.entries)] = index.entries
    far[:, :len(index.entries)] = distance(np.arange(n), np.broadcast_to(index.entries, (n, len(index.entries))))
    order = np.argsort(far, axis=1, kind="stable")[:, :beam]
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    expanded = ids < 0
    active = np.arange(n)
    while len(active):
        nearest = np.argmin(np.where(expanded[active], np.inf, far[active]), axis=1)
        expanded[active, nearest] = True
        reached = index.graph[ids[active, nearest]]
        reached = np.sort(reached, axis=1)
        fresh = ~seen[active[:, None], reached]
        fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
        seen[active[:, None], reached] = True
        new = np.where(fresh, distance(active, reached), np.inf)
        all_ids = np.hstack([ids[active], reached])
        all_far = np.hstack([far[active], new])
        done = np.hstack([expanded[active], ~fresh])
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        ids[active] = np.take_along_axis(all_ids, order, 1)
        far[active] = np.take_along_axis(all_far, order, 1)
        expanded[active] = np.take_along_axis(done, order, 1) | ~np.isfinite(far[active])
        active = active[~expanded[active].all(axis=1)]
    return ids, far


def nearest_lists(index: PostingIndex, points: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) for up to ``most`` lists of each unit point, none over ``ratio`` times as far as the nearest."""
    points = same_width(points, index.centroids)[0][:, :index.centroids.shape[1]]
    ids, far = walk(index, points, most)
    row, column = np.nonzero((far <= np.maximum(far[:, :1], NEAR) * ratio) & (ids >= 0))
    return row, ids[row, column]


def assign_lists(rows: DataFrame, index: PostingIndex, ratio: float, most: int) -> DataFrame:
    """Rows of (id, vector) once for each of their lists, as (key, id, extra, vector).

    A row joins its nearest centroid's list and up to ``most`` - 1 others whose
    centroid is at most ``ratio`` times as far.  Zero vectors join none.
    """
    held = rows.sparkSession.sparkContext.broadcast((index.centroids, index.graph, index.entries))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PostingIndex(*held.value)
        step = min(1024, max(1, (1 << 17) // most))  # bounds the copies held at once
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                matrix = to_matrix(batch.column("vector"))
                good = np.flatnonzero(np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1))
                row, list_ids = nearest_lists(index, unit(matrix[good]), ratio, most)
                taken = batch.take(pa.array(good[row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list_ids, pa.int64()), taken.column("id"), taken.column("vector")],
                    ["key", "id", "vector"])

    return (rows.where("id is not null and vector is not null")
            .mapInArrow(assign, "key long, id long, vector array<double>")
            .select("key", "id", F.lit(0.0).alias("extra"), "vector"))


def spread_lists(rows: DataFrame) -> DataFrame:
    """Rows of each list next to each other; a list with over ``PART_ROWS`` rows is dealt out to several tasks.

    Only the sizes of the lists are collected, whose number does not follow the table.
    Ranges of lists would need samples from every task on the driver.
    """
    parts = rows.groupBy("key").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    dealt = rows.join(F.broadcast(parts), "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    return dealt.repartition("key", "part").sortWithinPartitions("key", "id").drop("part", "parts")


def score_lists(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The best ``k`` of each query in each pack, with exact cosines."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            query_ids, queries = unpack(row.query_ids, row.queries)
            ids, vectors = unpack(row.ids, row.vectors)
            queries, vectors = same_width(unit(queries), unit(vectors))
            rough = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
            line = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            found = []
            for i, query in enumerate(queries):
                # The matrix product rounds equal vectors differently; the row sums below do not.
                near = np.flatnonzero((rough[i] >= line[i] - 1e-9) & (rough[i] > -np.inf))
                score = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query_ids[i]), ids[near[best]], score[best]))
            query_id, vec_id, score = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})


def true_neighbours(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """(query_id, vec_id, score, vector): the ``k`` nearest of all ``rows`` for a few unit ``queries``."""
    context = rows.sparkSession.sparkContext
    held = context.broadcast((ids, queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = held.value
        best = None  # query, id, score and vector of the best so far
        for whole in batches:
            for start in range(0, len(whole), 4096):
                batch = whole.slice(start, 4096)
                vec_ids, matrix = batch.column("id").to_numpy(), to_matrix(batch.column("vector"))
                asked, points = same_width(queries, unit(matrix))
                score = np.where(query_ids[:, None] == vec_ids, -np.inf, asked @ points.T)
                top = np.argpartition(-score, min(k, len(vec_ids)) - 1, axis=1)[:, :k]
                row, column = np.repeat(np.arange(len(queries)), top.shape[1]), top.ravel()
                new = row, vec_ids[column], score[row, column], matrix[column]
                if best:
                    vectors = np.vstack(same_width(best[3], new[3]))
                    new = *(np.concatenate(pair) for pair in zip(best[:3], new[:3])), vectors
                keep = best_of_each_row(new[0], new[2], new[1], k)
                best = tuple(part[keep] for part in new)
        if best:
            row, vec_ids, score, vectors = (part[best[2] > -np.inf] for part in best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[row]), pa.array(vec_ids), pa.array(score), pa.array(list(vectors), pa.list_(pa.float64()))],
                ["query_id", "vec_id", "score", "vector"])

    # One task for each core: every task returns k rows for each query.
    found = rows.coalesce(context.defaultParallelism).mapInArrow(compare, FOUND + ", vector array<double>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def lists_needed(index: PostingIndex, true: pa.Table, ids: np.ndarray, queries: np.ndarray, recall: float,
                 copies: int, copy_ratio: float, probes: int, probe_ratio: float) -> tuple[int, float]:
    """``probes`` and ``probe_ratio``, raised until searches find the share ``recall`` of the ``true`` neighbours."""
    if not len(true):
        return probes, probe_ratio
    n = len(index.centroids)
    neighbour, held_by = nearest_lists(index, unit(to_matrix(true["vector"].combine_chunks())), copy_ratio, copies)
    order = np.argsort(ids)
    query = order[np.searchsorted(ids, true["query_id"].to_numpy(), sorter=order)][neighbour]
    centres = same_width(queries, index.centroids)[0][:, :index.centroids.shape[1]]
    lists, far = walk(index, centres, n)
    ratios = np.take_along_axis(far / np.maximum(far[:, :1], NEAR), np.argsort(lists, axis=1), 1)
    ratio = np.full(len(true), np.inf)
    np.minimum.at(ratio, neighbour, ratios[query, held_by])
    # The ratio may lose half of what may be missed, the number of lists the rest.
    probe_ratio = max(probe_ratio, float(np.quantile(ratio, (1 + recall) / 2, method="higher")) * (1 + 1e-6))
    while True:
        searched = np.zeros((len(queries), n), bool)
        searched[nearest_lists(index, queries, probe_ratio, probes)] = True
        found = np.unique(neighbour[searched[query, held_by]])
        if len(found) >= recall * len(true) or probes >= n:
            return probes, probe_ratio
        probes = min(n, probes * 5 // 4 + 1)


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int, list_rows: int = 256,
                      sample_rows: int = 20_000, copies: int = 4, copy_ratio: float = 1.05,
                      probes: int = 96, probe_ratio: float = 1.3, recall: float = 0.95, tested: int = 256,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest candidates found for every query, by cosine.

    The index is fitted on about ``sample_rows`` vectors chosen by a hash of
    their id; lists have about ``list_rows`` vectors, and no fewer than eight of
    the sample.  ``copies`` and ``copy_ratio`` bound the lists a vector joins.
    A query searches ``probes`` lists within ``probe_ratio``, or more and farther
    ones where the true neighbours of ``tested`` queries need them for ``recall``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  A candidate with the query's own id is not its neighbour.
    Null and zero vectors, vectors with a null or non-finite component and rows
    with a null id take no part.  Repeated rows of one id count once, with the
    smallest vector.
    """
    usable = ("id is not null and exists(vector, x -> x != 0) and "
              "forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    plain = lambda df: df.select(F.col(id_col).cast("long").alias("id"),
                                 F.col(vector_col).cast("array<double>").alias("vector")).where(
        usable).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = cut_lineage(plain(vectors))
    total = rows.count()
    share = min(1.0, sample_rows / max(total, 1))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select("vector")
    sample = to_matrix(chosen.toArrow().column(0).combine_chunks()) if total else np.zeros((0, 1))
    sample = sample[np.isfinite(sample).all(axis=1) & (sample != 0).any(axis=1)]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_index(sample, max(8, round(list_rows * share)))

    lists = spread_lists(assign_lists(rows, index, copy_ratio, copies))
    asked = plain(queries)
    some = asked.orderBy(F.xxhash64("id"), "id").limit(tested).toArrow()
    if len(some):
        ids, points = some["id"].to_numpy(), unit(to_matrix(some["vector"].combine_chunks()))
        true = true_neighbours(rows, ids, points, k).toArrow()
        probes, probe_ratio = lists_needed(index, true, ids, points, recall, copies, copy_ratio, probes, probe_ratio)
    asked = spread_lists(assign_lists(asked, index, probe_ratio, probes))
    pairs = pack_vectors(lists, PACK_ROWS).select("key", "ids", "vectors").join(
        pack_vectors(asked, PACK_ROWS).select(
            "key", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "key").drop("key")
    found = pairs.mapInPandas(lambda b: score_lists(b, k), FOUND)
    return rank_neighbours(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
