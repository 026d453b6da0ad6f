"""File sources over small folders written by the tests."""

from __future__ import annotations

import hashlib
import json
import os

from seagrid.sources.files import (list_files, read_area_geojson, read_logs, read_region_maps, read_text_lines,
                                   region_list)


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(text)


def test_read_text_lines_numbers_lines_across_splits(spark, tmp_path):
    big = "".join(f"line {i} {'x' * (i % 37)}\n" for i in range(1, 5001))
    _write(str(tmp_path / "big.txt"), big)
    _write(str(tmp_path / "small.txt"), "a\n\nc")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_text_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 4
        got = {(os.path.basename(r["path"]), r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.txt", i + 1): t for i, t in enumerate(big.split("\n")[:-1])}
    want.update({("small.txt", 1): "a", ("small.txt", 2): "", ("small.txt", 3): "c"})
    assert got == want


def test_read_logs_tree(spark, tmp_path):
    _write(str(tmp_path / "logs/dag_a/task_1/2020-01-01T00:00:00+00:00/1.log"), "start\nERROR x\n")
    _write(str(tmp_path / "logs/dag_a/task_1/2020-01-01T00:00:00+00:00/2.log"), "retry\n")
    _write(str(tmp_path / "logs/dag_b/t/2020-01-02T00:00:00+00:00/1.log"), "only\n")
    _write(str(tmp_path / "logs/dag_b/t/notes.txt"), "not a log\n")
    got = sorted(tuple(r) for r in read_logs(spark, str(tmp_path / "logs")).collect())
    assert got == [("dag_a", "task_1", "2020-01-01T00:00:00+00:00", 1, 1, "start"),
                   ("dag_a", "task_1", "2020-01-01T00:00:00+00:00", 1, 2, "ERROR x"),
                   ("dag_a", "task_1", "2020-01-01T00:00:00+00:00", 2, 1, "retry"),
                   ("dag_b", "t", "2020-01-02T00:00:00+00:00", 1, 1, "only")]


def test_list_files_with_and_without_hash(spark, tmp_path):
    _write(str(tmp_path / "in/a.zip"), b"abc", "wb")
    _write(str(tmp_path / "in/sub/b.zip"), b"", "wb")
    _write(str(tmp_path / "in/c.part"), b"zz", "wb")
    plain = {os.path.basename(r["path"]): r["length"] for r in list_files(spark, str(tmp_path / "in"), "*.zip").collect()}
    assert plain == {"a.zip": 3, "b.zip": 0}
    hashed = {os.path.basename(r["path"]): r["content_hash"]
              for r in list_files(spark, str(tmp_path / "in"), "*.zip", with_hash=True).collect()}
    assert hashed["a.zip"] == "sha256:" + hashlib.sha256(b"abc").hexdigest()


def test_read_area_geojson_bbox(spark, tmp_path):
    feature = {"type": "Feature", "properties": {"name": "box"},
               "geometry": {"type": "Polygon", "coordinates": [[[-86.0, 31.0], [-78.0, 31.0], [-78.0, 23.0],
                                                                [-86.0, 23.0], [-86.0, 31.0]]]}}
    _write(str(tmp_path / "area.geojson"), json.dumps(feature, indent=2))
    r = read_area_geojson(spark, str(tmp_path / "area.geojson")).first()
    assert tuple(r) == ("box", -86.0, 23.0, -78.0, 31.0)


def test_read_region_maps(spark, tmp_path):
    for name, (w, n, e, s) in {"FL": (-84.0, 30.0, -80.0, 24.0), "PIN": (-83.5, 29.5, -82.0, 27.5)}.items():
        xml = (f"<graph id=\"g\"><node id=\"mosaic\"><operator>Mosaic</operator><parameters>"
               f"<westBound>{w}</westBound><northBound>{n}</northBound><eastBound>{e}</eastBound>"
               f"<southBound>{s}</southBound><pixelSizeX>300</pixelSizeX></parameters></node>"
               f"<node id=\"bands\"><parameters><targetBand>chl</targetBand></parameters></node></graph>")
        _write(str(tmp_path / f"maps/map_{name}_S3_OLCI.xml"), xml)
    maps = read_region_maps(spark, str(tmp_path / "maps"))
    assert region_list(maps) == (("FL", -84.0, 30.0, -80.0, 24.0), ("PIN", -83.5, 29.5, -82.0, 27.5))
    assert {r["px"] for r in maps.collect()} == {300.0}
