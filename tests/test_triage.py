"""The queue of open cases, its reasons, and what a month's model may know."""

import datetime
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casewise.plans import triage


@pytest.fixture(scope="module")
def small_store(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_a_kept_model_ranks_open_cases_and_its_reasons_add_up(spark, small_store, tmp_path):
    model = str(tmp_path / "model")
    triage.save_risk_model(spark, small_store, model)
    queue = triage.triage_open_cases(spark, small_store, model, str(tmp_path / "queue")).orderBy("queue_position").collect()
    assert [r.queue_position for r in queue] == list(range(1, len(queue) + 1))
    assert [r.prob for r in queue] == sorted((r.prob for r in queue), reverse=True)
    factors = defaultdict(list)
    for r in triage.explain_open_cases(spark, small_store, model).collect():
        factors[r.case_id].append((r.position, r.odds_factor))
    assert set(factors) == {r.case_id for r in queue}
    base = [r.prob / (1 - r.prob) / math.prod(f for _, f in factors[r.case_id]) for r in queue]
    assert base == pytest.approx([base[0]] * len(base))
    for own in factors.values():
        assert [f for _, f in sorted(own)] == sorted((f for _, f in own), reverse=True) and len(own) == 7


def test_later_arrivals_do_not_reach_an_earlier_month(spark, small_store, tmp_path):
    month = datetime.date(2020, 8, 1)
    lines = spark.read.parquet(f"{small_store}/case_lines.parquet")
    late = F.col("ingested_at") >= F.lit(month).cast("timestamp_ntz")
    # Made up: everything that arrives later says that the patient died.
    lines.withColumn("outcome", F.when(late, "died").otherwise(F.col("outcome"))).write.parquet(f"{tmp_path}/case_lines.parquet")
    spark.read.parquet(f"{small_store}/term_map.parquet").write.parquet(f"{tmp_path}/term_map.parquet")
    known = [sorted(map(str, triage.known_cases(spark, store, month).collect())) for store in (small_store, str(tmp_path))]
    assert known[0] == known[1] and known[0]
