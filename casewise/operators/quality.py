"""Validation of current case records against the rules the modelling relies on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise import presets
from casewise.functions.dates import parse_day_first
from casewise.functions.lookup import terms_of_kind


def _known(df: DataFrame, col: str, term_map: DataFrame, kind: str, flag: str) -> DataFrame:
    terms = terms_of_kind(term_map, kind).select(
        F.col("term").alias(f"_t_{flag}"), F.lit(True).alias(flag))
    return df.join(terms, F.col(col) == F.col(f"_t_{flag}"), "left").drop(f"_t_{flag}")


def _text(c: str):
    v = F.col(c)
    return F.when(F.isnan(v), F.lit("NaN")).otherwise(v.cast("string"))


def validation_report(current: DataFrame, term_map: DataFrame,
                      junk: Sequence[str] = presets.JUNK_OUTCOMES,
                      canonical: Sequence[str] = presets.CANONICAL_OUTCOMES) -> DataFrame:
    """(case_id, check, value) for every failed check; one pass over the cases."""
    df = current.select("case_id", "outcome", "age", "date_confirmation", "latitude", "longitude")
    df = _known(df, "outcome", term_map, "outcome", "_outcome_known")
    df = _known(df, "age", term_map, "age", "_age_known")
    o, a, d = F.col("outcome"), F.col("age"), F.col("date_confirmation")
    lat, lon = F.col("latitude"), F.col("longitude")
    is_junk = o.isin(list(junk))
    checks = [
        ("junk_outcome", is_junk, o),
        ("unmapped_outcome", o.isNotNull() & F.col("_outcome_known").isNull()
         & ~o.isin(list(canonical)) & ~is_junk, o),
        ("unmapped_age", a.isNotNull() & F.col("_age_known").isNull(), a),
        ("bad_confirmation_date", d.isNotNull() & parse_day_first(d).isNull(), d),
        ("bad_coordinates",
         (lat.isNotNull() & (F.isnan(lat) | (lat < -90) | (lat > 90)))
         | (lon.isNotNull() & (F.isnan(lon) | (lon < -180) | (lon > 180))),
         F.concat_ws(",", F.coalesce(_text("latitude"), F.lit("")),
                     F.coalesce(_text("longitude"), F.lit("")))),
    ]
    entries = F.array(*[F.struct(F.lit(name).alias("check"), F.coalesce(cond, F.lit(False)).alias("failed"),
                                 value.alias("value")) for name, cond, value in checks])
    out = df.select("case_id", F.explode(entries).alias("_c")).filter("_c.failed")
    return out.select("case_id", F.col("_c.check").alias("check"), F.col("_c.value").alias("value"))
