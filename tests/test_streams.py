"""Each stream, run over a whole table, ends in the state of its batch query."""

from __future__ import annotations

import os

import pytest

from compare import diff, spark_rows
from seagrid.plans import  watch
from seagrid.streaming import jobs as streams


def test_stream_watch_plans_each_run_once(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    runs = streams.stream_watch(spark, base).select("dag_id", "execution_date")
    assert runs.count() == runs.distinct().count() > 0
    logged = spark.read.parquet(os.path.join(base, "dag_runs.parquet")).select("dag_id", "execution_date")
    assert runs.join(logged, ["dag_id", "execution_date"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_watch_in_one_batch_plans_the_batch_runs(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = spark_rows(streams.stream_watch(spark, base).select("dag_id", "execution_date", "run_id", "id"))
    want = spark_rows(watch.plan_triggers(spark, base))
    assert got == want, diff(got, want)
