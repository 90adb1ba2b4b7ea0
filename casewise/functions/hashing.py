"""Portable hash used for splits, folds and permutations.

``h(x)`` is the first eight hex digits of the MD5 of the UTF-8 text ``x``,
read as an unsigned 32-bit integer.  It is the same in any engine that has
MD5, so a split can be reproduced outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(text: Column) -> Column:
    """Unsigned 32-bit hash of a string column (null stays null)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_hash(key: Column, seed) -> Column:
    """``h(key + ':' + seed)``."""
    return portable_hash(F.concat(key.cast("string"), F.lit(":"), F.lit(str(seed))))
