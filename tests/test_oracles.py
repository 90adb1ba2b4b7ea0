"""Jobs compared with their reference SQL, run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from casewise.plans import cleaning, features, oracles, scores
from helpers import assert_same_rows

JOBS = {**{n: getattr(cleaning, n) for n in dir(cleaning)},
        **{n: getattr(scores, n) for n in dir(scores)},
        **{n: getattr(features, n) for n in dir(features)}}
SQL = oracles.all_sql()


def duck(store, sql):
    con = duckdb.connect()
    for t in ("case_lines", "term_map", "triage_scores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(store, t)}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, store, name):
    df = JOBS[name](spark, store)
    expected, cols = duck(store, SQL[name])
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
