"""Vectors packed into blocks, so that a task scores matrices instead of rows.

A pack is one row holding the ids and the components of up to a few thousand
vectors that stood next to each other in a partition.  Packing moves no data.
Joining packs of queries with packs of candidates gives each task small matrix
products; query-candidate pairs never exist as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PACK = "key long, ids binary, extras binary, vectors binary"


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """Rows of components as doubles; shorter vectors end in zeros, null components are NaN."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def pack_vectors(rows: DataFrame, pack_rows: int) -> DataFrame:
    """Pack ``rows`` of (key long, id long, extra double, vector array<double>).

    A pack holds one key and at most ``pack_rows`` rows; sort a partition by key
    first where keys matter.  Null vectors and vectors with a null or non-finite
    component are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch.column("vector"))
            good = np.isfinite(matrix).all(axis=1) & batch.column("vector").is_valid().to_numpy(zero_copy_only=False)
            matrix = matrix[good]
            keys, ids, extras = (batch.column(c).to_numpy(zero_copy_only=False)[good] for c in ("key", "id", "extra"))
            breaks = np.flatnonzero(np.diff(keys)) + 1
            packs = [(s + i, min(s + i + pack_rows, e))
                     for s, e in zip([0, *breaks], [*breaks, len(keys)])
                     for i in range(0, e - s, pack_rows)]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([int(keys[s]) for s, _ in packs], pa.int64()),
                "ids": pa.array([ids[s:e].tobytes() for s, e in packs], pa.binary()),
                "extras": pa.array([extras[s:e].astype(np.float64).tobytes() for s, e in packs], pa.binary()),
                "vectors": pa.array([matrix[s:e].tobytes() for s, e in packs], pa.binary()),
            })

    ready = rows.select(F.col("key").cast("long"), F.col("id").cast("long"),
                        F.col("extra").cast("double"), F.col("vector").cast("array<double>"))
    return ready.where("key is not null and id is not null and vector is not null").mapInArrow(pack, PACK)


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with the wider one's width; missing components count as zero."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (a, b))


def best_of_each_row(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of every row, ties to the smaller id."""
    order = np.lexsort((ids, -score, row))
    sorted_rows = row[order]
    first = np.searchsorted(sorted_rows, sorted_rows)
    return order[np.arange(len(order)) - first < k]


def rank_neighbours(found: DataFrame, k: int) -> DataFrame:
    """Number each query's best ``k`` rows of (query_id, vec_id, score) from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
