"""Outcomes by condition, by patient group, over time and by day."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.operators.ordering import running_totals


def fatality_by_item(cases: DataFrame, lists: dict[str, str], label: str = "label") -> DataFrame:
    """Deaths among cases with and without each item of their free-text lists.

    ``lists`` maps a kind to its text column, whose items are separated by comma,
    semicolon or colon and compared in lower case without outer white space.  Only
    pairs of case and named item are counted; the cases without an item are the rest.
    """
    n, deaths = cases.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0))).first()

    def items(column: str) -> Column:
        parts = F.transform(F.split(column, "[,;:]"), lambda x: F.btrim(F.lower(x), F.lit(" \t\r\n")))
        return F.array_distinct(F.filter(parts, lambda x: x != ""))

    named = reduce(DataFrame.unionByName, (
        cases.select(label, F.lit(kind).alias("kind"), F.explode(items(column)).alias("condition")) for kind, column in lists.items()))
    counts = named.groupBy("kind", "condition").agg(F.count("*").alias("n_with"), F.sum(label).cast("long").alias("deaths_with"))
    rest = counts.withColumns({"n_without": n - F.col("n_with"), "deaths_without": deaths - F.col("deaths_with")})
    return rest.withColumn("relative_risk", F.when(
        (F.col("n_without") > 0) & (F.col("deaths_without") > 0),
        F.col("deaths_with") / F.col("n_with") / (F.col("deaths_without") / F.col("n_without"))))


def error_rates(scored: DataFrame, groups: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Missed deaths, false alarms and calibration under each attribute; null is a value like any other."""
    pairs = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes))
    rows = scored.select(*groups, "label", "prob", F.coalesce(F.col("prediction") == 1, F.lit(False)).alias("alarm"),
                         F.inline(pairs))
    share = lambda actual, wrong: F.avg(F.when(F.col("label") == actual, wrong.cast("double")))
    return rows.groupBy(*groups, "attribute", "value").agg(
        F.count("*").alias("n"), F.sum("label").cast("long").alias("deaths"), F.avg("label").alias("death_rate"),
        F.avg("prob").alias("mean_prob"), share(1, ~F.col("alarm")).alias("missed_rate"),
        share(0, F.col("alarm")).alias("false_alarm_rate"))


def risk_over_time(ends: DataFrame, group: str) -> DataFrame:
    """Risk of death and chance of recovery by day, with unresolved cases as at risk until they end.

    ``ends`` has one row per case: its group, ``day`` and ``kind`` (death, recovery or
    null).  Cases are counted by group and day first, so a window holds days, not cases.
    """
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    days = ends.groupBy(group, "day").agg(count("death").alias("deaths"), count("recovery").alias("recoveries"),
                                          F.count(F.when(F.col("kind").isNull(), 1)).alias("unresolved"))
    by_day = Window.partitionBy(group).orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("at_risk", F.sum(F.col("deaths") + F.col("recoveries") + F.col("unresolved")).over(later))
    # A day on which everyone left has no later days, so its logarithm (null) is never needed.
    stayed = F.log(1 - (F.col("deaths") + F.col("recoveries")) / F.col("at_risk"))
    left = F.exp(F.coalesce(F.sum(stayed).over(earlier), F.lit(0.0)))
    days = days.withColumn("left", left)
    risk = lambda kind: F.sum(F.col("left") * F.col(kind) / F.col("at_risk")).over(by_day)
    return days.select(group, "day", "at_risk", "deaths", "recoveries", "unresolved", risk("deaths").alias("death_risk"),
                       risk("recoveries").alias("recovery_risk"))


def load_by_day(stays: DataFrame, group: str) -> DataFrame:
    """Patients in hospital after each day on which a stay of (group, begins, ends or null) begins or ends.

    ``in_hospital_max`` counts stays without an end, ``in_hospital_min`` leaves them out.
    """
    stays = stays.where("ends is null or ends >= begins")
    moves = F.array(F.struct(F.col("begins").alias("day"), F.lit(1).alias("admitted"), F.lit(0).alias("departed"),
                             F.col("ends").isNotNull().cast("int").alias("closed")),
                    F.struct(F.col("ends").alias("day"), F.lit(0).alias("admitted"), F.lit(1).alias("departed"),
                             F.lit(0).alias("closed")))
    days = stays.select(group, F.inline(moves)).where("day is not null").groupBy(group, "day").agg(
        *(F.sum(c).cast("long").alias(c) for c in ("admitted", "departed", "closed")))
    totals = running_totals(days, [group], [F.col("day").asc()], {
        "in_hospital_min": F.col("closed") - F.col("departed"), "in_hospital_max": F.col("admitted") - F.col("departed")})
    return totals.select(group, "day", "admitted", "departed", "in_hospital_min", "in_hospital_max")
