"""Small hand-made cases with known answers."""

import datetime

import pytest
from pyspark.sql import functions as F

from casewise.functions.dates import parse_day_first
from casewise.functions.hashing import seeded_hash
from casewise.operators import  selection, split

PROBS = [.05, .10, .20, .20, .40, .55, .60, .60, .80, .95]
LABELS = [0, 0, 0, 1, 0, 0, 1, 1, 0, 1]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(str(i + 1).zfill(2), "m", "test", y, int(p > 0.5), p)
            for i, (p, y) in enumerate(zip(PROBS, LABELS))]
    return spark.createDataFrame(rows, "case_id string, model string, split string, label int, "
                                       "prediction int, prob double")


def test_day_first_dates(spark):
    df = spark.createDataFrame([("05.03.2020",), ("5.3.2020",), ("31.02.2020",),
                                ("01.02.2020 - 05.02.2020",), ("2020-03-05",), (" 5.3.2020",)], "s string")
    got = [r[0] for r in df.select(parse_day_first(F.col("s"))).collect()]
    d = datetime.date(2020, 3, 5)
    assert got == [d, d, None, None, None, None]


def test_portable_hash(spark):
    df = spark.createDataFrame([("age",)], "k string")
    assert df.select(seeded_hash(F.col("k"), 0)).first()[0] == 3459739304
    assert df.select(seeded_hash(F.col("k"), 1)).first()[0] == 2510151676


def test_test_quotas_by_largest_remainder():
    assert split.test_quotas({0: 8, 1: 2}) == {0: 2, 1: 0}
    q = split.test_quotas({0: 13, 1: 9})
    assert sum(q.values()) == 5 and q == {0: 3, 1: 2}
    assert split.test_quotas({0: 11, 1: 4}) == {0: 2, 1: 1}


def test_correlation_mutual_information_and_f(spark):
    x = [0, 0, 0, 1, 1, 2, 2, 2]
    y = [0, 0, 0, 0, 1, 1, 1, 1]
    df = spark.createDataFrame([(str(i), str(a), b, float(a)) for i, (a, b) in enumerate(zip(x, y))],
                               "case_id string, x string, y int, xn double")
    corr = {(r[0], r[1]): r[2] for r in selection.abs_correlations(df, ["xn", "y"]).collect()}
    assert corr[("xn", "y")] == pytest.approx(0.866025, abs=1e-6)
    assert corr[("y", "y")] == 1.0
    mi = selection.mutual_information(df, ["x"], "y").first()
    assert mi["mutual_info"] == pytest.approx(0.519860, abs=1e-6)
    from casewise.operators.encoding import code_dictionary
    f = selection.anova_f(df, code_dictionary(df, ["x"]), ["x"], "y").first()
    assert f["f_score"] == pytest.approx(18.0)


def test_collinear_pruning_is_order_free(spark):
    top = spark.createDataFrame([("a",), ("b",), ("c",)], "feature string")
    corr = spark.createDataFrame(
        [("a", "b", .9), ("b", "a", .9), ("b", "c", .9), ("c", "b", .9), ("a", "c", .7), ("c", "a", .7)],
        "feature_a string, feature_b string, abs_corr double")
    prof = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "column_name string, n_missing long")
    kept = {r["feature"]: r["kept"] for r in selection.prune_collinear(top, corr, prof, "y").collect()}
    assert kept == {"a": True, "b": False, "c": False}
