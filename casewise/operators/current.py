"""Current case versions and the eligibility filters.

A case may be delivered several times: interim and final versions with
different ``updated_at``, and exact copies.  The current table keeps, per case,
the version with the greatest ``updated_at``.  It is one hash-partitioned
aggregate on the key with a map-side partial step, so copies collapse before
the shuffle and the result does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise import presets


def latest_versions(
    df: DataFrame, key: str = presets.KEY, version: str = "updated_at"
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, columns unchanged."""
    others = [c for c in df.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_latest")
    out = df.groupBy(key).agg(latest)
    return out.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [version, *others]]).select(
        *df.columns
    )


def exclude_values(
    df: DataFrame, col: str = "outcome", values: Sequence[str] = presets.JUNK_OUTCOMES
) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values`` exactly; nulls pass."""
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def require_present(df: DataFrame, cols: Iterable[str] = presets.REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-null."""
    return df.dropna(how="any", subset=list(cols))


def eligible(
    current: DataFrame,
    required: Iterable[str] = presets.REQUIRED_COLUMNS,
    rejected: Sequence[str] = presets.JUNK_OUTCOMES,
) -> DataFrame:
    """Current cases with the required columns present and no junk outcome."""
    return exclude_values(require_present(current, required), "outcome", rejected)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)
