import numpy as np
import pytest

from casewise.llm import queries
from casewise.llm.exact_search import exact_top_k, open_entries, quantise
from casewise.llm.posting_search import fit_index, nearest_by_cosine, unit, walk
from pyspark.sql import functions as F


def brute_force(rows, score, k, every=50):
    """Best k others of every 50th vector, ties to the smaller id."""
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], float)
    out = {}
    for i in range(len(ids)):
        if ids[i] % every == 0:
            s = score(matrix, matrix[i])
            order = [j for j in np.lexsort((ids, -s)) if ids[j] != ids[i]][:k]
            out[int(ids[i])] = [(int(ids[j]), float(s[j])) for j in order]
    return out


def lists_of(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
    return out


def stored(spark, store):
    rows = spark.read.parquet(f"{store}/embeddings.parquet").select("vec_id", "embedding").collect()
    return [(r.vec_id, r.embedding) for r in rows if r.embedding is not None
            and None not in r.embedding and np.isfinite(r.embedding).all()]


def cosine(matrix, query):
    return (unit(matrix) * unit(query[None])).sum(axis=1)


def test_inner_products_equal_brute_force(spark, store):
    rows = [(i, np.floor(256 * np.array(v, float))) for i, v in stored(spark, store)]
    expected = brute_force(rows, lambda m, q: m @ q, 5)
    assert lists_of(queries.highest_inner_products(spark, store)) == expected


@pytest.mark.parametrize("lists", [1, 2, 5])
def test_ties_and_signs(spark, lists):
    rng = np.random.default_rng(1)
    # Few distinct values, so many candidates tie; a third of all rows are one vector.
    rows = [(i, (rng.integers(-2, 3, 7) if i % 3 else np.ones(7)).astype(float).tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = lists_of(exact_top_k(df, df.where("vec_id % 50 = 0"), 4, lists=lists))
    assert found == brute_force(rows, lambda m, q: m @ q, 4)


def test_collected_entries_are_eliminated():
    # One query, five candidates, two lists; the cutoff of 10 collects scores from 5 on.
    scores = [np.array([[9.0, 8.0, 5.0, 6.0, 1.0]]), np.array([[9.0, 7.0, 4.0, 0.0, 2.0]])]
    own = np.zeros((1, 5), bool)
    # The two best sums are known to be 18 and 15; 5 + 5 and 6 + 5 can't reach them.
    assert open_entries(scores, own, np.array([[10.0]]), 2).tolist() == [[True, True, False, False, False]]
    assert open_entries(scores, own, np.array([[10.0]]), 4).tolist() == [[True, True, True, True, False]]
    own[0, 0] = True
    assert open_entries(scores, own, np.array([[10.0]]), 1).tolist() == [[False, True, False, False, False]]
    assert open_entries(scores, own, np.array([[-np.inf]]), 9).sum() == 4


ODD = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
       (None, [1.0, 1.0]), (5, [3.0]), (6, [0.0, 0.0]), (50, [1.0, 2.0]), (50, [1.0, 2.0])]


def test_odd_vectors(spark):
    df = spark.createDataFrame(ODD, "vec_id long, embedding array<double>").withColumn("key", F.lit("x"))
    asked = df.where("vec_id % 50 = 0")
    found = lists_of(exact_top_k(df, asked, 9))
    assert found == {0: [(50, 5.0), (50, 5.0), (5, 3.0), (6, 0.0)], 50: [(0, 5.0), (5, 3.0), (6, 0.0)]}
    near = lists_of(nearest_by_cosine(df, asked, 9))
    assert {q: [i for i, _ in v] for q, v in near.items()} == {0: [50, 5], 50: [0, 5]}
    none = df.where("vec_id < 0")
    assert exact_top_k(none, none, 3).count() == 0
    assert nearest_by_cosine(none, none, 3).count() == 0


def test_quantise(spark):
    df = spark.createDataFrame([([0.5, -0.001, 1e300, None],)], "v array<double>")
    assert df.select(quantise(F.col("v"))).first()[0] == [128.0, -1.0, 1e300 * 256, None]


def test_posting_lists_find_most_neighbours(spark, store):
    rows = stored(spark, store)
    expected = brute_force(rows, cosine, 5)
    found = lists_of(queries.similar_vectors(spark, store))
    hits = sum(len({i for i, _ in expected[q]} & {i for i, _ in found.get(q, [])}) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))
    matrix = dict(rows)
    for query, near in found.items():
        for i, score in near:
            assert score == pytest.approx(cosine(np.array([matrix[i]], float), np.array(matrix[query], float))[0], abs=1e-12)


def test_recall_holds_where_neighbours_spread_over_many_lists(spark):
    matrix = np.random.default_rng(4).normal(size=(6000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = lists_of(nearest_by_cosine(df, df.where("vec_id % 10 = 0"), 5, list_rows=8, probes=8, probe_ratio=1.01))
    expected = brute_force(rows, cosine, 5, every=10)
    hits = sum(len({i for i, _ in expected[q]} & {i for i, _ in found.get(q, [])}) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_copies_of_one_vector_rank_by_id(spark):
    rng = np.random.default_rng(2)
    same = rng.normal(size=8).tolist()
    rows = [(i, same if i % 3 == 0 else rng.normal(size=8).tolist()) for i in range(4000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = lists_of(nearest_by_cosine(df, df.where("vec_id in (0, 3000)"), 5, list_rows=64))
    assert [i for i, _ in found[0]] == [3, 6, 9, 12, 15]
    assert [i for i, _ in found[3000]] == [0, 3, 6, 9, 12]


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rows = [(i, [1.0, i / 10]) for i in range(8)] + [(1, [1.0, 0.1])] * 20 + [(2, [None, 1.0]), (3, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = lists_of(nearest_by_cosine(df, df.where("vec_id = 0"), 5))
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5]


def test_search_sends_no_samples_of_the_lists_to_the_driver(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(200, 4)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    plan = nearest_by_cosine(df, df.where("vec_id = 0"), 5)._jdf.queryExecution().toString()
    assert "hashpartitioning" in plan and "rangepartitioning" not in plan


def test_walks_reach_the_nearest_centroid():
    points = np.random.default_rng(3).normal(size=(3000, 12))
    index = fit_index(points, 10)
    wanted = unit(points[:500])
    ids, far = walk(index, wanted, 16)
    exact = np.argmax(wanted @ index.centroids.T, axis=1)
    assert (ids[:, 0] == exact).mean() > 0.95
    assert (np.diff(far, axis=1) >= 0).all()
