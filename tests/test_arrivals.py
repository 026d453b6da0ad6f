"""Jobs over new files and started runs: what they write, what readers see, and that reruns repeat nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from seagrid.functions.ids import reserve_ids
from seagrid.operators import runs as rn
from seagrid.operators import series as se
from seagrid.plans import arrivals, ingest, pixels, runs, watch
from seagrid.sinks.store import committed_path, read_committed, read_part
from seagrid.sources.files import read_text_lines
from seagrid.sources.tables import SCHEMAS, read_table

T1, T2, T3 = (dt.datetime(2026, 1, d) for d in (2, 3, 4))


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_new_files_are_checked_and_start_their_runs_in_one_commit(spark, base, scratch):
    assert arrivals.ingest_and_watch_job(spark, base, scratch, T1)
    assert not arrivals.ingest_and_watch_job(spark, base, scratch, T1)
    path = f"{scratch}/arrivals/batch=20260102T000000"
    results = read_part(spark, path, "results")
    assert spark_rows(results) == spark_rows(arrivals.ingest_and_watch(spark, base))
    scenes = results.where("filepath LIKE '/data/s3/%'").toPandas()
    assert len(scenes) and 8 not in set(scenes.status_id) and scenes.n_triggered.sum() > 0
    catalog = watch.current_catalog(spark, base, scratch)
    n_new = read_part(spark, path, "new_files").count()
    assert n_new and catalog.count() == catalog.select("id").distinct().count() == read_table(spark, base, "file_catalog").count() + n_new

    assert arrivals.ingest_and_watch_job(spark, base, scratch, T2)  # the next run finds nothing new and starts nothing again
    later = f"{scratch}/arrivals/batch=20260103T000000"
    assert read_part(spark, later, "new_files").count() == 0 and read_part(spark, later, "runs").count() == 0
    watch.run_watch_job(spark, base, scratch, T3)
    planned = watch.run_log(spark, base, scratch)
    assert planned.count() == planned.select("dag_id", "execution_date").distinct().count()


def test_scenes_registered_by_another_job_are_not_lost(spark, base, scratch):
    ingest.ingest_scenes_job(spark, base, scratch, "t1")
    new = read_committed(spark, f"{scratch}/catalog_appends", "batch").select("id")
    watch.run_watch_job(spark, base, scratch, T1)
    seen = watch.current_catalog(spark, base, scratch).join(new, "id").where("product_id = 36").toPandas()
    assert len(seen) and 8 not in set(seen.status_id)


def test_reserved_ids_never_overlap(spark, scratch):
    assert [reserve_ids(spark, scratch, first, n) for first, n in ((11, 5), (11, 3), (100, 0), (11, 2))] == [11, 16, 100, 100]


def test_maps_of_started_runs_are_made_once_and_found_by_their_path(spark, base, scratch):
    done = runs.run_chl_maps_job(spark, base, scratch, "t1").toPandas()
    assert (done.outcome == "made").any()
    rows = read_committed(spark, f"{scratch}/catalog_appends", "batch", SCHEMAS["file_catalog"]).toPandas()
    made = done[done.outcome == "made"]
    assert sorted(rows.date_time) == sorted(made.execution_date) and rows.id.is_unique
    for row in rows.head(3).itertuples():
        n = made[made.execution_date == row.date_time].n_cells.iloc[0]
        assert spark.read.parquet(row.filepath).count() == n
    assert spark_rows(runs.run_chl_maps_job(spark, base, scratch, "t1")) == spark_rows(runs.run_chl_maps(spark, base))
    again = runs.run_chl_maps_job(spark, base, scratch, "t2").toPandas()
    assert not (again.outcome == "made").any()
    assert (again.outcome == "exists").sum() == (done.outcome.isin(["exists", "made"])).sum()


def test_region_series_files_are_read_without_bad_rows(spark, base, scratch):
    folder = pixels.build_region_series_job(spark, base, scratch, "t1")
    assert folder == committed_path(spark, f"{scratch}/region_series/batch=t1")
    lines = read_text_lines(spark, folder, recursive=True, name_glob="*.csv")
    rows = se.read_timeseries_csv(lines)
    want = pixels.build_region_series(spark, base)
    assert rows.where("bad").count() == 0 and rows.count() == want.count() > 0
    assert lines.select("path").distinct().count() == want.select("region").distinct().count()
    assert spark_rows(rows.select("time", "mean", "climatology", "anomaly")) == spark_rows(
        want.select(F.unix_timestamp(F.col("date").cast("timestamp")).cast("double"), "mean", "climatology", "anomaly"))


def _catalog(spark, rows):
    day = dt.datetime(2024, 5, 1)
    filled = [(i, p, a, day + dt.timedelta(days=d), f"/f{i}", h, None, 1, None, None, None, None) for i, p, a, d, h in rows]
    return spark.createDataFrame(filled, SCHEMAS["file_catalog"])


def test_failed_runs_owe_products_in_their_own_area(spark):
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    started = spark.createDataFrame(
        [("s3_chl_fl", day, "a"), ("s3_chl_ok", day, "b"), ("wv_map_fl", day, "c"), ("s3_chl_FL", day, "d"), ("other", day, "e")],
        SCHEMAS["dag_runs"])
    areas = spark.createDataFrame([(1, "fl"), (2, "ok"), (3, "ok")], SCHEMAS["area_names"])
    catalog = _catalog(spark, [(1, 49, 1, 0, None), (2, 50, 2, 0, None), (3, 49, 3, 0, None), (4, 37, 1, 1, None)])
    rules = spark.createDataFrame([("*", "*", "full", "disk full"), ("*", "*", "gone", "no such file")],
                                  "dag_glob string, task_glob string, key string, literal string")
    # Made-up log lines: the run's own instant in another time zone, and another run.
    logs = spark.createDataFrame(
        [("s3_chl_fl", "t", "2024-05-01T02:00:00+02:00", 1, 1, "x disk full"),
         ("s3_chl_fl", "t", "2024-05-01T02:00:00+00:00", 1, 1, "no such file")], SCHEMAS["task_logs"])
    found = {r.dag_id: (r.area_name, r.missing, r.errors) for r in rn.failed_runs(started, catalog, areas, rules, logs).collect()}
    assert found == {"s3_chl_fl": ("fl", [50], ["full"]), "wv_map_fl": ("fl", [37, 38, 39], [])}


def test_staleness_goes_through_added_stages(spark):
    catalog = _catalog(spark, [
        (5, 36, 7, 0, "new"), (2, 49, 12, 0, "a"), (3, 50, 1, 0, "b"), (4, 60, 1, 0, "c"),  # all later than the scene
        (6, 36, 7, 1, "x"), (7, 49, 12, 1, "y"), (9, 36, 7, 1, "x"), (8, 50, 1, 1, "z")])  # 9 is a copy of 6
    found = {r.id: (r.wave, r.causes) for r in rn.stale_products(catalog, (*rn.STAGES, (60, (50,), "own"))).collect()}
    assert found == {2: (1, [5]), 3: (2, [5]), 4: (3, [5])}
