"""Properties of the physical plans that the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seagrid.functions.ranks import group_row_numbers
from seagrid.plans import ingest, pixels, watch


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_pixel_box_reaches_the_scan(spark, base):
    plan = _plan(pixels.mosaic_grid(spark, base))
    assert "GreaterThanOrEqual(lon,-84.0)" in plan and "LessThanOrEqual(lat,30.0)" in plan


def test_scans_read_only_needed_columns(spark, base):
    plan = _plan(watch.area_lookup(spark, base))
    assert "ReadSchema: struct<id:bigint,area_id:int>" in plan
    mask = _plan(pixels.mask_pixels(spark, base))
    assert "ReadSchema: struct<scene_id:bigint,l2_flags:bigint>" in mask


def test_watch_filters_reach_the_scan(spark, base):
    plan = _plan(watch.next_files(spark, base))
    assert "PushedFilters: [Or(IsNull(status_id),In(status_id, [1,2,3]))" in plan
    assert "WindowGroupLimit" in plan


def test_new_files_are_checked_by_semi_join(spark, base):
    plan = _plan(ingest.ingest_scenes(spark, base))
    assert "LeftSemi" in plan


def test_rows_of_one_group_are_numbered_in_many_tasks(spark, monkeypatch):
    rows, kept = spark.range(3000).withColumn("k", F.lit("hot")), []
    checkpoint = type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda df, *a: kept.append(checkpoint(df, *a)) or kept[-1])
    assert group_row_numbers(rows, ["k"], [F.col("id")], partitions=8).where("pos <> id + 1").isEmpty()
    sizes = [r[1] for r in kept[0].groupBy("_pid").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000


def test_duplicate_partners_are_ranked_before_the_shuffle(spark, base):
    plan = _plan(watch.check_duplicates(spark, base))
    assert "WindowGroupLimit" in plan
