"""Reports by condition, patient group, day since confirmation and calendar day, on hand-made cases."""

import datetime

import pytest

from casewise.operators import groups


def test_conditions_count_once_a_case_and_others_are_the_rest(spark):
    cases = spark.createDataFrame([
        (1, "Fever, cough;fever", None), (0, " cough\n", "asthma"), (1, None, "asthma:  "), (0, "fièvre,,", "")],
        "label int, symptoms string, chronic string")
    found = groups.fatality_by_item(cases, {"symptom": "symptoms", "chronic_disease": "chronic"}).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("symptom", "fever", 1, 1, 3, 1, 3.0), ("symptom", "cough", 2, 1, 2, 1, 1.0),
        ("symptom", "fièvre", 1, 0, 3, 2, 0.0), ("chronic_disease", "asthma", 2, 1, 2, 1, 1.0)], key=str)


def test_error_rates_cover_every_row_under_each_attribute(spark):
    rows = [("m", 1, 1, 0.9, "x", None), ("m", 1, 0, 0.2, "x", "a"), ("m", 1, None, 0.1, "x", "a"), ("m", 0, 1, 0.6, "y", "a")]
    scored = spark.createDataFrame(rows, "model string, label int, prediction int, prob double, sex string, country string")
    found = {(r.attribute, r.value): r for r in groups.error_rates(scored, ["model"], ["sex", "country"]).collect()}
    assert {k: (r.n, r.deaths, r.missed_rate, r.false_alarm_rate) for k, r in found.items()} == {
        ("sex", "x"): (3, 3, pytest.approx(2 / 3), None), ("sex", "y"): (1, 0, None, 1.0),
        ("country", None): (1, 1, 0.0, None), ("country", "a"): (3, 2, 1.0, 1.0)}
    assert found["sex", "x"].mean_prob == pytest.approx(0.4)


def test_unresolved_cases_are_at_risk_until_they_end(spark):
    ends = spark.createDataFrame([("b", 1, "death"), ("b", 2, None), ("b", 3, "death"), (None, 0, "recovery")],
                                 "band string, day int, kind string")
    found = [tuple(r) for r in groups.risk_over_time(ends, "band").orderBy("band", "day").collect()]
    assert found == [(None, 0, 1, 0, 1, 0, 0.0, 1.0), ("b", 1, 3, 1, 0, 0, pytest.approx(1 / 3), 0.0),
                     ("b", 2, 2, 0, 0, 1, pytest.approx(1 / 3), 0.0), ("b", 3, 1, 1, 0, 0, pytest.approx(1.0), 0.0)]


def test_hospital_load_counts_open_stays_apart(spark):
    day = lambda n: datetime.date(2020, 3, n)
    stays = [("x", day(1), day(4)), ("x", day(1), None), ("x", day(2), day(2)), ("x", day(5), day(3)), (None, day(9), None)]
    found = groups.load_by_day(spark.createDataFrame(stays, "country string, begins date, ends date"), "country")
    assert [tuple(r) for r in found.orderBy("country", "day").collect()] == [
        (None, day(9), 1, 0, 0, 1), ("x", day(1), 2, 0, 1, 2), ("x", day(2), 1, 1, 1, 2), ("x", day(4), 0, 1, 0, 1)]
