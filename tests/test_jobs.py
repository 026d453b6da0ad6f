"""Jobs that write: reruns write nothing twice, and streams restarted mid-way end where the batch
queries end."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from seagrid.operators import series as se
from seagrid.plans import ingest, series, watch
from seagrid.sinks.points import read_points, write_points
from seagrid.sinks.store import committed, read_committed, read_once, write_once
from seagrid.sources.tables import read_table, stream_table
from seagrid.streaming import jobs as streams


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_watch_job_rerun_writes_nothing_twice(spark, base, tmp_path):
    out = str(tmp_path / "watch")
    first = watch.run_watch_job(spark, base, out, dt.datetime(2026, 1, 2))
    assert first["runs"] and first["catalog"]
    again = watch.run_watch_job(spark, base, out, dt.datetime(2026, 1, 2))
    assert not again["runs"] and not again["catalog"] and not again["results"]
    later = watch.run_watch_job(spark, base, out, dt.datetime(2026, 1, 3))
    assert later["runs"]
    runs = read_committed(spark, f"{out}/runs", "batch")
    assert runs.count() == runs.select("dag_id", "execution_date").distinct().count()
    planned_first = read_once(spark, f"{out}/runs/batch=20260102T000000").count()
    assert planned_first == watch.plan_triggers(spark, base).count()
    v2 = read_once(spark, f"{out}/catalog/version=20260103T000000")
    assert v2.count() == read_table(spark, base, "file_catalog").count()


def test_ingest_jobs_register_each_file_once(spark, base, tmp_path):
    out = str(tmp_path / "ingest")
    result, wrote = ingest.ingest_directory_job(spark, base, out, "t1")
    n_loaded = result.where(F.col("outcome") == "loaded").count()
    assert wrote
    _, wrote_again = ingest.ingest_directory_job(spark, base, out, "t1")
    assert not wrote_again
    result2, _ = ingest.ingest_directory_job(spark, base, out, "t2")
    assert result2.where(F.col("outcome") == "loaded").count() == 0
    appended = read_committed(spark, f"{out}/catalog_appends", "batch")
    assert appended.count() == n_loaded
    ids = [r["id"] for r in appended.collect()]
    top = read_table(spark, base, "file_catalog").agg(F.max("id")).first()[0]
    assert sorted(ids) == list(range(top + 1, top + 1 + n_loaded))


def _split_table(spark, base, name, folder, cond):
    """Write a table as two part files: rows where cond holds, and the others."""
    df = read_table(spark, base, name)
    df.where(cond).coalesce(1).write.parquet(f"{folder}/part_a")
    df.where(~cond).coalesce(1).write.parquet(f"{folder}/part_b")


def _arrive(src, dst, part):
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(f"{src}/{part}"):
        if f.endswith(".parquet"):
            os.link(f"{src}/{part}/{f}", f"{dst}/{part}-{f}")


def test_point_stream_survives_restart_with_split_files(spark, base, tmp_path):
    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    _split_table(spark, base, "series_lines", staged, F.col("line_no") % 3 == 0)
    root, ckpt = str(tmp_path / "run"), str(tmp_path / "ckpt")
    for part in ("part_a", "part_b"):
        _arrive(staged, live, part)
        q = streams.points_stream(stream_table(spark, live, "series_lines"), "series", root, ckpt)
        q.awaitTermination()
    got = streams.current_points(spark, root, "series")
    assert spark_rows(got) == spark_rows(series.load_series(spark, base))


def test_watch_stream_starts_each_run_once(spark, base, tmp_path):
    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    _split_table(spark, base, "file_catalog", staged, F.col("id") % 2 == 0)
    tables = [read_table(spark, base, n) for n in ("area_names", "watch_config", "dir_listing", "file_metadata",
                                                  "dag_runs")]
    empty = read_table(spark, base, "file_catalog").limit(0)
    root, ckpt = str(tmp_path / "run"), str(tmp_path / "ckpt")
    for part in ("part_a", "part_b"):
        _arrive(staged, live, part)
        q = streams.watch_stream(stream_table(spark, live, "file_catalog"), empty, *tables, root, ckpt)
        q.awaitTermination()
    runs = spark.read.parquet(f"{root}/runs")
    assert runs.count() == runs.select("dag_id", "execution_date").distinct().count() > 0
    existing = tables[-1].select("dag_id", "execution_date")
    assert runs.join(existing, ["dag_id", "execution_date"]).count() == 0


def test_series_rejects_and_points_job(spark, base, tmp_path):
    out = str(tmp_path / "pts")
    series.load_series_job(spark, base, out)
    series.load_series_job(spark, base, out)
    pts = read_points(spark, f"{out}/points", "series")
    assert pts.count() == se.load_series(read_table(spark, base, "series_lines")).count()


def test_event_json_round_trip(spark, base):
    events = watch.event_json(spark, base)
    parsed = events.select("id", F.from_json("event", "what string, when double, data string, tags string").alias("e"))
    got = {r["id"]: (r["e"]["what"], r["e"]["data"], r["e"]["when"]) for r in parsed.collect()}
    checked = watch.validate_files(spark, base).where(F.col("status_id") != 1)
    cat = read_table(spark, base, "file_catalog").select("id", (F.unix_micros("date_time") / 1e6).alias("t"))
    times = {r["id"]: r["t"] for r in cat.collect()}
    want = {r["id"]: ("file_check_failed", f"id={r['id']} status={r['status_id']}", times[r["id"]])
            for r in checked.collect()}
    assert got.keys() == want.keys() and len(got) > 0
    for k, (what, data, when) in got.items():
        assert (what, data) == want[k][:2] and abs(when - want[k][2]) < 1e-3


def test_l3_stream_survives_restart_with_split_scenes(spark, base, tmp_path):
    from seagrid.plans import pixels

    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    _split_table(spark, base, "pixels", staged, F.col("lat") > 26.0)
    catalog = read_table(spark, base, "file_catalog")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in ("part_a", "part_b"):
        _arrive(staged, live, part)
        streams.l3_stream(stream_table(spark, live, "pixels"), catalog, out, ckpt).awaitTermination()
    assert spark_rows(streams.l3_cells(spark, out)) == spark_rows(pixels.mosaic_grid(spark, base))


def test_unfinished_attempt_is_ignored_and_kept(spark, tmp_path):
    path = str(tmp_path / "out/batch=t1")
    leftover = f"{path}/attempt=crashed"
    spark.range(5).write.parquet(leftover)          # a write that stopped before its commit
    assert not committed(spark, path)
    assert write_once(spark.range(3), path)
    assert not write_once(spark.range(7), path)
    assert read_once(spark, path).count() == 3
    assert read_committed(spark, str(tmp_path / "out"), "batch").count() == 3
    assert os.path.isdir(leftover)


def test_ingest_stream_survives_restart(spark, base, tmp_path):
    from seagrid.operators import ingest as ing

    staged, live = str(tmp_path / "staged"), str(tmp_path / "live")
    _split_table(spark, base, "dir_listing", staged, F.length("path") % 2 == 0)
    catalog = read_table(spark, base, "file_catalog")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in ("part_a", "part_b"):
        _arrive(staged, live, part)
        streams.ingest_stream(stream_table(spark, live, "dir_listing"), catalog, ing.load_table(spark), out,
                              ckpt).awaitTermination()
    got = streams.ingest_outcomes(spark, out)
    assert spark_rows(got) == spark_rows(ingest.ingest_directory(spark, base))


def test_a_new_load_replaces_points(spark, tmp_path):
    root = str(tmp_path / "points")
    first = spark.sql("SELECT * FROM VALUES ('a', timestamp'2020-01-01', 1D), ('b', timestamp'2020-01-01', 2D) "
                      "AS t(metric, ts, value)")
    write_points(first, root, "s")
    write_points(first.where("metric = 'a'").withColumn("value", F.lit(5.0)), root, "s")
    assert [(r["metric"], r["value"]) for r in read_points(spark, root, "s").collect()] == [("a", 5.0)]


def test_jobs_with_one_tag_register_all_files_and_the_watch_sees_them(spark, base, tmp_path):
    from seagrid.plans import ingest

    out = str(tmp_path / "out")
    before = watch.current_catalog(spark, base, out).count()
    files, _ = ingest.ingest_directory_job(spark, base, out, "t")
    scenes, _ = ingest.ingest_scenes_job(spark, base, out, "t")
    loaded = files.where("outcome = 'loaded'").count() + scenes.where("outcome = 'loaded'").count()
    after = watch.current_catalog(spark, base, out)
    assert loaded > 0 and after.count() == before + loaded == after.select("id").distinct().count()


def test_an_interrupted_commit_is_repeated(spark, tmp_path):
    path = tmp_path / "out"
    path.mkdir()
    (path / "_COMMITTED").touch()
    assert not committed(spark, str(path))
    assert write_once(spark.range(3), str(path)) and read_once(spark, str(path)).count() == 3


def test_many_appended_rows_get_dense_ids(spark):
    from seagrid.functions.ids import assign_ids

    rows = spark.range(200_000, numPartitions=7).select(
        F.sha2(F.col("id").cast("string"), 256).alias("filepath"), F.repeat(F.lit("x"), 50).alias("extra"))
    ids = assign_ids(rows, "filepath", 11).agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert tuple(ids) == (11, 200_010, 200_000)


def test_a_stream_refuses_the_output_of_another_checkpoint(spark, tmp_path):
    out = str(tmp_path / "out")
    streams.bind_output(spark, out, str(tmp_path / "one"))
    streams.bind_output(spark, out, str(tmp_path / "one"))
    with pytest.raises(ValueError):
        streams.bind_output(spark, out, str(tmp_path / "two"))
