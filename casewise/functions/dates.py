"""Day-first date parsing, date parts and day gaps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text must be day.month.year with 1-2, 1-2 and 4 ASCII digits.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def parse_day_first(text: Column) -> Column:
    """Parse ``d.m.yyyy`` text into a date; anything else, or no real date, is null."""
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, "d.M.yyyy"))


def date_part_columns(col: str) -> list[Column]:
    """Year, month, day of month and day of week (Monday 0) of a date column."""
    c = F.col(col)
    return [
        F.year(c).alias(f"{col}_year"),
        F.month(c).alias(f"{col}_month"),
        F.dayofmonth(c).alias(f"{col}_day"),
        F.weekday(c).alias(f"{col}_dayofweek"),
    ]


def date_parts(cols: Iterable[str]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out.extend(date_part_columns(c))
    return out


def day_gaps(pairs: Sequence[tuple[str, str, str]]) -> list[Column]:
    """``difference_<a>_<b>`` = date a minus date b in days for (a_name, b_name, a_col, b_col)."""
    return [
        F.datediff(F.col(a_col), F.col(b_col)).alias(f"difference_{a}_{b}")
        for a, b, a_col, b_col in pairs
    ]
