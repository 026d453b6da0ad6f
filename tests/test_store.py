"""The metric point store and the catalog's history, on small tables made up for the tests."""

from __future__ import annotations

import os

from compare import spark_rows
from seagrid.operators import store
from seagrid.operators.catalog import status_changes
from seagrid.operators.series import check_series_config
from seagrid.operators.store import current_points, plan_compaction
from seagrid.plans.store import compact_point_store_job, refresh_point_store, refresh_point_store_job
from seagrid.sinks.points import read_store
from seagrid.sources.tables import read_table

LOADS = "batch_id bigint, source string, finished_at timestamp"
POINTS = "batch_id bigint, metric string, ts timestamp, value double"


def _tables(spark):
    loads = spark.sql("""SELECT * FROM VALUES
        (1L, 'a', timestamp'2020-01-01'), (2L, 'a', timestamp'2020-01-02'), (3L, 'a', NULL),
        (4L, 'b', NULL), (5L, 'b', timestamp'2020-01-03'), (6L, 'c', NULL) AS t(batch_id, source, finished_at)""")
    points = spark.sql("""SELECT batch_id, metric, timestamp'2020-01-01' AS ts, CAST(value AS double) AS value FROM VALUES
        (1L, 'm', '1'), (1L, 'gone', '1'), (2L, 'm', '2'), (2L, 'n', '2'), (3L, 'm', '3'), (5L, 'm', 'NaN'),
        (6L, 'm', '6'), (9L, 'm', '9')
        AS t(batch_id, metric, value)""")
    return loads, points


def test_newest_finished_load_replaces_earlier_ones(spark):
    got = {(r.metric, str(r.value), r.batch_id) for r in current_points(*_tables(spark)).collect()}
    assert got == {("m", "nan", 5), ("n", "2.0", 2)}


def test_points_are_only_shuffled_to_meet_a_long_list_of_loads(spark, monkeypatch):
    loads, points = _tables(spark)
    points = points.union(spark.sql("SELECT NULL, 'm', timestamp'2020-01-01', 7D")).union(points)  # a lost load, and copies
    short = current_points(loads, points)
    monkeypatch.setattr(store, "is_small", lambda listed: False)
    long = current_points(loads, points)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (short, long)]
    assert ["strategy=broadcast" in plan for plan in plans] == [True, False]
    assert spark_rows(short) == spark_rows(long) == {("m", "2020-01-01T00:00:00", "NaN", 5): 1, ("n", "2020-01-01T00:00:00", 2.0, 2): 1}


def test_compaction_keeps_current_and_running_loads(spark):
    got = {tuple(r) for r in plan_compaction(*_tables(spark)).collect()}
    assert got == {(1, "a", 2, 0, "drop"), (2, "a", 2, 1, "keep"), (3, "a", 1, 0, "keep"), (4, "b", 0, 0, "drop"),
                   (5, "b", 1, 1, "keep"), (6, "c", 1, 0, "keep"), (9, None, 1, 0, "drop")}


def test_a_compacted_store_gives_the_same_points_and_drops_no_more(spark, scratch):
    loads, points = _tables(spark)
    loads.write.parquet(f"{scratch}/in/point_batches.parquet")
    points.write.parquet(f"{scratch}/in/stored_points.parquet")
    compact_point_store_job(spark, f"{scratch}/in", f"{scratch}/out")
    kept = read_store(spark, f"{scratch}/out")
    assert {r.batch_id for r in kept[0].collect()} == {2, 3, 5, 6}
    assert sorted(map(str, current_points(*kept).collect())) == sorted(map(str, current_points(loads, points).collect()))
    assert plan_compaction(*kept).where("outcome = 'drop'").count() == 0


def test_refreshing_twice_changes_nothing_more(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    changed = refresh_point_store_job(spark, base, scratch)
    assert spark_rows(changed) == spark_rows(refresh_point_store(spark, base)) and changed.count() > 0
    assert refresh_point_store_job(spark, base, scratch).count() == 0
    archive = read_table(spark, base, "point_batches"), read_table(spark, base, "stored_points")
    loads, points = read_store(spark, scratch, archive)
    before = spark_rows(current_points(loads, points).drop("batch_id"))
    compact_point_store_job(spark, base, scratch)
    kept = read_store(spark, scratch)
    assert spark_rows(current_points(*kept).drop("batch_id")) == before and kept[0].count() < loads.count()
    assert refresh_point_store_job(spark, base, scratch).count() == 0


def test_empty_store(spark):
    loads, points = spark.createDataFrame([], LOADS), spark.createDataFrame([], POINTS)
    assert current_points(loads, points).count() == 0 and plan_compaction(loads, points).count() == 0


def test_status_changes_pass_over_missing_versions_and_equal_nulls(spark):
    rows = [(1, 7, None, 1), (2, 7, None, 1), (4, 7, 1, 1), (5, 7, 1, None), (6, 7, 1, None), (3, 8, 1, 1)]
    got = status_changes(spark.createDataFrame(rows, "version bigint, id bigint, status_id int, proc_counter bigint")
                         .selectExpr("*", "timestamp'2020-01-01' AS last_processed")).drop("last_processed")
    assert {tuple(r) for r in got.collect()} == {
        (7, 1, None, None, None, None, 1), (7, 4, 2, None, 1, 1, 1), (7, 5, 4, 1, 1, 1, None), (8, 3, None, None, 1, None, 1)}


def test_series_config_names_missing_and_unnamed_files(spark):
    config = spark.createDataFrame(
        [("z", "ab", "/d", ["x", "x", None], ["{roi_upper}_p", None], "{directory}/{prod}_{timescale}_{loc}", ""),
         ("B", "ab", "/d", ["x", "y"], ["AB_p"], "{directory}/{prod}_{timescale}_{loc}", "")],
        "config string, roi string, directory string, subregions array<string>, product_formats array<string>, "
        "file_format string, metric_format string")
    lines = spark.createDataFrame([("/d/AB_p_daily_y", 1), ("/d/ab_p_daily_x", 1), ("/d/ab_p_daily_x", 2)],
                                  "path string, line_no int")
    got = {(r.path, r.kind, tuple(r.configs)) for r in check_series_config(config, lines).collect()}
    assert got == {("/d/AB_p_daily_x", "missing", ("B", "z")), ("/d/ab_p_daily_x", "unnamed", ())}
