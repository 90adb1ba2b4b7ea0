"""The cleaned modelling table.

All cleaning is one projection over the eligible current cases: lookups of
outcome and age spellings (broadcast joins against the small term table),
day-first date parsing, date parts, day gaps, evidence flags and the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise import presets
from casewise.functions.dates import date_parts, day_gaps, parse_day_first
from casewise.functions.lookup import map_terms


def normalize_outcome(df: DataFrame, term_map: DataFrame, col: str = "outcome",
                      out_col: str = "outcome_norm") -> DataFrame:
    """Map outcome spellings to canonical outcomes by exact lookup; others pass through."""
    return map_terms(df, col, term_map, "outcome", out_col)


def bucket_age(df: DataFrame, term_map: DataFrame, col: str = "age",
               out_col: str = "age_band") -> DataFrame:
    """Map age text to ten-year bands by exact lookup; others pass through."""
    return map_terms(df, col, term_map, "age", out_col)


def binary_label(outcome_norm: Column, positive: str = presets.POSITIVE_OUTCOME) -> Column:
    """1 when the normalised outcome equals ``positive`` exactly, else 0 (null gives 0)."""
    return outcome_norm.eqNullSafe(F.lit(positive)).cast("int")


def parse_dates(df: DataFrame, cols=tuple(presets.DATE_COLUMNS.values())) -> DataFrame:
    """Replace each text date column by its parsed day-first date."""
    return df.withColumns({c: parse_day_first(F.col(c)) for c in cols})


def gap_columns(pairs=presets.GAP_PAIRS, names=presets.DATE_COLUMNS) -> list[Column]:
    return day_gaps([(a, b, names[a], names[b]) for a, b in pairs])


def _present(c: str) -> Column:
    return F.col(c).isNotNull()


def _true(c: str) -> Column:
    return F.coalesce(F.col(c).cast("boolean"), F.lit(False))


def evidence_flag_columns() -> dict[str, Column]:
    """Four never-null 0/1 flags; dates must already be parsed."""
    symptoms = _present("date_onset_symptoms") | _present("symptoms")
    chronic = _true("chronic_disease_binary") | _present("chronic_disease")
    travel = (_present("travel_history_dates") | _true("travel_history_binary")
              | _present("travel_history_location"))
    return {
        "symptoms_binary": symptoms.cast("int"),
        "chronic_disease_binary": chronic.cast("int"),
        "symptom_disease_binary": (symptoms | chronic).cast("int"),
        "travel_history_binary": travel.cast("int"),
    }


def nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


CLEAN_INPUT_COLUMNS = (
    "case_id", "age", "sex", "latitude", "longitude", "symptoms", "chronic_disease",
    "travel_history_location", "chronic_disease_binary", "travel_history_binary", "outcome",
    *presets.DATE_COLUMNS.values(),
)


def clean_cases(eligible_cases: DataFrame, term_map: DataFrame) -> DataFrame:
    """Cleaned modelling table from eligible current cases."""
    df = eligible_cases.select(*CLEAN_INPUT_COLUMNS)
    df = normalize_outcome(df, term_map)
    df = bucket_age(df, term_map)
    df = parse_dates(df)
    dates = list(presets.DATE_COLUMNS.values())
    flags = evidence_flag_columns()
    return df.select(
        "case_id",
        "age_band",
        "sex",
        nan_to_null("latitude").alias("latitude"),
        nan_to_null("longitude").alias("longitude"),
        "symptoms",
        "chronic_disease",
        "travel_history_location",
        *dates,
        *date_parts(dates),
        *gap_columns(),
        *[v.alias(k) for k, v in flags.items()],
        binary_label(F.col("outcome_norm")).alias(presets.LABEL),
    )
