"""Jobs that build current, eligible and cleaned case tables, and simple rates over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise import presets
from casewise.functions.dates import date_parts, parse_day_first
from casewise.operators import clean, current, groups
from casewise.session import scratch_path
from casewise.sources import current_table, datasets, tables, version_history

CURRENT_COLUMNS = (
    "case_id", "updated_at", "ingested_at", "age", "sex", "country", "latitude", "longitude",
    "date_onset_symptoms", "date_admission_hospital", "date_confirmation", "symptoms",
    "travel_history_dates", "travel_history_location", "chronic_disease_binary",
    "chronic_disease", "outcome", "date_death_or_discharge", "travel_history_binary",
)


def current_cases(spark: SparkSession, store: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Latest version per case of the chosen ``case_lines`` columns."""
    lines = tables.case_lines(spark, store)
    if cols is not None:
        keep = ["case_id", "updated_at", *[c for c in cols if c not in ("case_id", "updated_at")]]
        lines = lines.select(*keep)
    return current.latest_versions(lines)


def eligible_current(spark: SparkSession, store: str, cols: Sequence[str] | None = None) -> DataFrame:
    needed = None if cols is None else list(dict.fromkeys([*presets.REQUIRED_COLUMNS, *cols]))
    return current.eligible(current_cases(spark, store, needed))


def cleaned_cases(spark: SparkSession, store: str) -> DataFrame:
    return clean.clean_cases(
        eligible_current(spark, store, clean.CLEAN_INPUT_COLUMNS), tables.term_map(spark, store)
    )


def refresh_case_table(spark: SparkSession, store: str, table_dir: str | None = None) -> DataFrame:
    """Bring the current case table in ``table_dir`` up to date and return it.

    Rows delivered since the last refresh are upserted by case; a rerun on the same
    input changes nothing.  Without a folder the table is built anew in scratch space.
    """
    table_dir = table_dir or scratch_path(spark, "case-table")
    current_table.upsert_arrivals(tables.case_lines(spark, store).select(*CURRENT_COLUMNS), table_dir)
    return current_table.read(spark, table_dir)


HISTORY_COLUMNS = ("case_id", "version", "updated_at as valid_from", "valid_to", "ingested_at", "changed_columns", "age", "sex",
                   "country", "date_confirmation", "outcome", "date_death_or_discharge")


def case_version_history(spark: SparkSession, store: str, table_dir: str | None = None) -> DataFrame:
    """Bring the history of all case versions in ``table_dir`` up to date and return it.

    Like ``refresh_case_table``, it adds what arrived since the last run, and builds
    the table anew in scratch space when no folder is given.
    """
    table_dir = table_dir or scratch_path(spark, "case-history")
    version_history.upsert_arrivals(tables.case_lines(spark, store), table_dir)
    return version_history.read(spark, table_dir).selectExpr(*HISTORY_COLUMNS)


def eligible_cases(spark: SparkSession, store: str) -> DataFrame:
    cols = ["case_id", "updated_at", "outcome", "sex", "age", "date_confirmation"]
    return eligible_current(spark, store, cols).select(*cols)


def exclude_junk_outcomes(spark: SparkSession, store: str) -> DataFrame:
    lines = tables.case_lines(spark, store).select("case_id", "updated_at", "outcome")
    return current.exclude_values(lines, "outcome", presets.JUNK_OUTCOMES)


MODEL_COLUMNS = (
    "case_id", "age", "sex", "latitude", "longitude", "date_onset_symptoms",
    "date_admission_hospital", "date_confirmation", "symptoms", "travel_history_dates",
    "travel_history_location", "chronic_disease_binary", "chronic_disease",
    "date_death_or_discharge", "travel_history_binary",
)


def drop_identifier_columns(spark: SparkSession, store: str) -> DataFrame:
    """Eligible cases without outcome, identifier, place and timestamp columns."""
    return eligible_current(spark, store, MODEL_COLUMNS).select(*MODEL_COLUMNS)


def normalize_outcomes(spark: SparkSession, store: str) -> DataFrame:
    df = current_cases(spark, store, ["outcome"])
    return clean.normalize_outcome(df, tables.term_map(spark, store)).select(
        "case_id", "outcome", "outcome_norm")


def bucket_ages(spark: SparkSession, store: str) -> DataFrame:
    df = current_cases(spark, store, ["age"])
    return clean.bucket_age(df, tables.term_map(spark, store)).select("case_id", "age", "age_band")


DATES = tuple(presets.DATE_COLUMNS.values())


def _parsed_current(spark: SparkSession, store: str) -> DataFrame:
    return clean.parse_dates(current_cases(spark, store, DATES).select("case_id", *DATES))


def parse_case_dates(spark: SparkSession, store: str) -> DataFrame:
    return _parsed_current(spark, store).select("case_id", *DATES)


def case_date_parts(spark: SparkSession, store: str) -> DataFrame:
    return _parsed_current(spark, store).select("case_id", *date_parts(DATES))


def case_date_gaps(spark: SparkSession, store: str) -> DataFrame:
    return _parsed_current(spark, store).select("case_id", *clean.gap_columns())


def fatality_label(spark: SparkSession, store: str) -> DataFrame:
    df = eligible_current(spark, store, ["outcome"])
    df = clean.normalize_outcome(df, tables.term_map(spark, store))
    return df.select("case_id", "outcome_norm",
                     clean.binary_label(F.col("outcome_norm")).alias(presets.LABEL))


def evidence_flags(spark: SparkSession, store: str) -> DataFrame:
    cols = ["symptoms", "chronic_disease", "chronic_disease_binary", "travel_history_dates",
            "travel_history_binary", "travel_history_location", "date_onset_symptoms"]
    df = clean.parse_dates(eligible_current(spark, store, cols),
                           ["date_onset_symptoms", "travel_history_dates"])
    flags = clean.evidence_flag_columns()
    return df.select("case_id", *[v.alias(k) for k, v in flags.items()])


def clean_case_table(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned modelling table of eligible cases."""
    return cleaned_cases(spark, store)


def write_clean_case_table(spark: SparkSession, store: str, out_path: str) -> None:
    """Write the cleaned table to ``out_path``, which must not exist yet."""
    cleaned_cases(spark, store).write.parquet(out_path)


def columns_by_type(spark: SparkSession, store: str) -> DataFrame:
    """Role of every column of the cleaned table, read from its schema."""
    schema = cleaned_cases(spark, store).schema
    rows = [(f.name, column_role(f)) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, role string")


def column_role(field: T.StructField) -> str:
    if field.name == presets.KEY:
        return "key"
    if field.name == presets.LABEL:
        return "label"
    if field.name in presets.COORDINATES:
        return "coordinate"
    if isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    if isinstance(field.dataType, T.NumericType):
        return "numeric"
    return "categorical"


def fatality_rate_by_age_band_sex(spark: SparkSession, store: str) -> DataFrame:
    df = eligible_current(spark, store, ["outcome", "age", "sex"])
    lut = tables.term_map(spark, store)
    df = clean.bucket_age(clean.normalize_outcome(df, lut), lut)
    return (
        df.groupBy("age_band", "sex")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum(clean.binary_label(F.col("outcome_norm"))).cast("bigint").alias("deaths"))
        .withColumn("fatality_rate", F.col("deaths") / F.col("n"))
    )


def fatality_rate_by_country_month(spark: SparkSession, store: str) -> DataFrame:
    """Rates by country and confirmation month; the grouping pre-aggregates map-side,
    so a country holding a large share of rows costs no more than any other."""
    df = eligible_current(spark, store, ["outcome", "country", "date_confirmation"])
    df = clean.normalize_outcome(df, tables.term_map(spark, store))
    month = F.trunc(parse_day_first(F.col("date_confirmation")), "month").alias("month")
    return (
        df.groupBy("country", month)
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum(clean.binary_label(F.col("outcome_norm"))).cast("bigint").alias("deaths"))
        .withColumn("fatality_rate", F.col("deaths") / F.col("n"))
    )


def fatality_by_condition(spark: SparkSession, store: str) -> DataFrame:
    """Fatality of eligible cases with and without each symptom and chronic disease that any of them names."""
    df = eligible_current(spark, store, ["outcome", "symptoms", "chronic_disease"])
    df = clean.normalize_outcome(df, tables.term_map(spark, store)).withColumn("label", clean.binary_label(F.col("outcome_norm")))
    return groups.fatality_by_item(df, {"symptom": "symptoms", "chronic_disease": "chronic_disease"})


def death_risk_over_time(spark: SparkSession, store: str) -> DataFrame:
    """Risk of death by days since confirmation and age band; unresolved cases count until they were last seen."""
    lut = tables.term_map(spark, store)
    df = current_cases(spark, store, ["age", "outcome", "date_confirmation", "date_death_or_discharge"])
    df = clean.bucket_age(clean.normalize_outcome(df, lut), lut)
    end = F.coalesce(parse_day_first(F.col("date_death_or_discharge")), F.to_date("updated_at"))
    kind = (F.when(F.col("outcome_norm") == presets.POSITIVE_OUTCOME, "death")
            .when(F.col("outcome_norm").isin("Recovered", "Discharged"), "recovery"))
    ends = df.select("age_band", F.datediff(end, parse_day_first(F.col("date_confirmation"))).alias("day"), kind.alias("kind"))
    return groups.risk_over_time(ends.where("day >= 0"), "age_band")


def hospital_load_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Patients in hospital by country, on every day on which a stay begins or ends."""
    df = current_cases(spark, store, ["country", "date_admission_hospital", "date_death_or_discharge"])
    stays = df.select("country", parse_day_first(F.col("date_admission_hospital")).alias("begins"),
                      parse_day_first(F.col("date_death_or_discharge")).alias("ends"))
    return groups.load_by_day(stays.where("begins is not null"), "country")


def days_to_outcome_quantiles_approx(spark: SparkSession, store: str) -> DataFrame:
    df = eligible_current(spark, store, ["outcome", "date_confirmation", "date_death_or_discharge"])
    df = clean.normalize_outcome(df, tables.term_map(spark, store))
    gap = F.datediff(parse_day_first(F.col("date_death_or_discharge")),
                     parse_day_first(F.col("date_confirmation")))
    df = df.select("outcome_norm", gap.alias("gap")).filter(F.col("gap").isNotNull())
    q = F.percentile_approx("gap", [0.5, 0.9], 10000)
    return (
        df.groupBy("outcome_norm")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("outcome_norm", "n", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"))
    )


def approx_distinct_cases_by_country(spark: SparkSession, store: str) -> DataFrame:
    """HyperLogLog++ sketch per country, merged across partitions; rsd 1%."""
    lines = tables.case_lines(spark, store).select("country", "case_id")
    return lines.groupBy("country").agg(
        F.approx_count_distinct("case_id", rsd=0.01).cast("bigint").alias("approx_cases"))


def case_validation_report(spark: SparkSession, store: str) -> DataFrame:
    from casewise.operators.quality import validation_report

    cur = current_cases(spark, store, ["outcome", "age", "date_confirmation", "latitude",
                                       "longitude"])
    return validation_report(cur, tables.term_map(spark, store))


def refresh_with_report(spark: SparkSession, store: str, out_dir: str) -> None:
    """Refresh the current case table in ``out_dir`` and add a new list of its records that fail validation."""
    from casewise.operators.quality import validation_report

    cases = refresh_case_table(spark, store, f"{out_dir}/current_cases")
    earlier = datasets.finished(spark, out_dir, "quarantine")
    datasets.write_once(validation_report(cases, tables.term_map(spark, store)), out_dir, "quarantine",
                        max(earlier, default=-1) + 1)
