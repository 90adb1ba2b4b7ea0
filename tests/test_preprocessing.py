"""Preprocessing operators on small made-up rows with known answers."""

import math
from collections import Counter

import pytest

from casewise.operators import encoding, selection, split


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [("a", "male", 1.0), ("b", "Female", 3.0), ("c", "male", None), ("d", "Female", 5.0), ("e", None, math.nan)],
        "case_id string, sex string, height double")


def test_mode_fill_takes_smallest_of_tied_values(rows):
    modes = encoding.fit_modes(rows, ["sex"])
    assert modes == {"sex": "Female"}
    filled = {r["case_id"]: r["sex"] for r in encoding.apply_modes(rows, modes).collect()}
    assert filled == {"a": "male", "b": "Female", "c": "male", "d": "Female", "e": "Female"}


def test_standardized_values(rows):
    present = rows.where("case_id <> 'e'")
    mean, std = encoding.fit_standardizer(present, ["height"])["height"]
    assert (mean, std) == (3.0, pytest.approx(math.sqrt(8 / 3)))
    z = {r[0]: r[1] for r in present.select("case_id", encoding.standardized("height", mean, std)).collect()}
    assert z == {"a": pytest.approx(-2 / std), "b": 0.0, "c": 0.0, "d": pytest.approx(2 / std)}
    constant = encoding.fit_standardizer(rows.where("case_id = 'a'"), ["height"])
    assert constant == {"height": (1.0, 1.0)}


def test_codes_keep_missing_values_missing(rows):
    dictionary = encoding.code_dictionary(rows, ["sex"])
    coded = {r["case_id"]: r["sex_code"] for r in encoding.label_encode(rows, dictionary, ["sex"]).collect()}
    assert coded == {"a": 1, "b": 0, "c": 1, "d": 0, "e": None}


def test_null_profile_and_sparse_columns(rows):
    profile = selection.null_profile(rows)
    assert {tuple(r) for r in profile.collect()} == {("case_id", 5, 0), ("sex", 4, 1), ("height", 3, 2)}

    def kept(*always, **least):
        found = selection.sparse_column_decisions(rows, profile, "case_id", always, **least).collect()
        return {r["column_name"] for r in found if r["kept"]}

    assert kept(min_numeric=3, min_other=5) == {"height"}
    assert kept(min_numeric=4, min_other=4) == {"sex"}
    assert kept("sex", min_numeric=4, min_other=5) == {"sex"}


def test_folds_are_balanced_within_each_class(spark):
    cases = spark.createDataFrame([(f"c{i}", int(i % 4 == 0)) for i in range(101)], "case_id string, label int")
    placed = split.stratified_split(cases, "label", "case_id", folds=5).collect()
    assert Counter(r["split"] for r in placed) == {"test": 21, "train": 80}
    assert all((r["fold"] is None) == (r["split"] == "test") for r in placed)
    for label in (0, 1):
        sizes = Counter(r["fold"] for r in placed if r["label"] == label and r["fold"] is not None)
        assert sorted(sizes) == list(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_split_cases_are_read_back_and_not_derived_again(spark, data_dir):
    from casewise.plans.features import split_cases

    files = split_cases(spark, f"{data_dir}/sf0.001").inputFiles()
    assert files and all("split-cases" in name for name in files)


def test_categories_are_looked_up_and_not_searched(spark):
    ages = ["", *(f"age {i:04d}" for i in range(900))]
    spec = encoding.FeatureSpec({"age": "", "sex": None}, {"age": ages, "sex": ["f", "m"]}, {"x": (1.0, 2.0)}, ["age", "sex"], ["x"])
    rows = spark.createDataFrame([("age 0899", "m", 5.0), (None, None, None), ("new", "f", 1.0)], "age string, sex string, x double")
    out = spec.transform(rows)
    assert [{int(i): v for i, v in zip(r.features.indices, r.features.values) if v} if hasattr(r.features, "indices")
            else r.features for r in out.collect()] == [{900: 1.0, 902: 1.0, 903: 2.0}, {0: 1.0}, {901: 1.0}]
    assert "array_position" not in out._jdf.queryExecution().optimizedPlan().toString()
