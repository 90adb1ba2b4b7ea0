"""Stratified train/test split and cross-validation folds by a portable hash.

Within each label class, cases are ordered by ``h(key + ':' + seed)`` then key.
The first ``t_c`` cases of class c are test, where the test total is
``ceil(test_size * n)`` shared among classes by largest remainder (ties to the
smaller class value).  Training cases keep the same order, and their fold is
their 0-based position among training cases modulo k.  Positions come from the
range-partitioned running totals, so a class may hold any share of the rows.
Only the key and the label are ordered; the other columns join afterwards.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.hashing import seeded_hash
from casewise.operators.ordering import positions


def test_quotas(class_counts: dict[int, int], test_size: float = 0.2) -> dict[int, int]:
    """Test rows per class: floor shares, then the rest by largest remainder."""
    frac = Fraction(str(test_size))
    n = sum(class_counts.values())
    total = math.ceil(frac * n)
    quotas = {c: math.floor(frac * m) for c, m in class_counts.items()}
    remainders = sorted(class_counts, key=lambda c: (-(frac * class_counts[c] - quotas[c]), c))
    for c in remainders[: total - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, seed: int = 0,
                     test_size: float = 0.2, folds: int | None = None) -> DataFrame:
    """Adds ``split`` ('train' or 'test'), and ``fold`` for training rows when ``folds`` is given.

    ``key`` must be unique.
    """
    order = [seeded_hash(F.col(key), seed).asc(), F.col(key).asc()]
    ranked = positions(df.select(key, label), [label], order, "_pos")
    sizes = ranked.groupBy(label).agg(F.max("_pos_total").alias("n")).collect()
    quotas = test_quotas({r[label]: r["n"] for r in sizes}, test_size)
    quota = F.lit(0)
    for c, t in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(t)).otherwise(quota)
    ranked = ranked.drop("_pos_total").withColumn("_quota", quota)
    out = ranked.withColumn("split", F.when(F.col("_pos") <= F.col("_quota"), "test").otherwise("train"))
    if folds is not None:
        out = out.withColumn(
            "fold", F.when(F.col("split") == "train",
                           ((F.col("_pos") - F.col("_quota") - 1) % folds).cast("int")))
    return df.join(out.drop(label, "_pos", "_quota"), key)
