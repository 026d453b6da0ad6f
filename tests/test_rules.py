"""Edge rows of the data rules, as small literal tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from seagrid.operators import buoys as bu
from seagrid.operators import catalog as cat
from seagrid.operators import integrity as integ
from seagrid.operators import series as se
from seagrid.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 5, 1, 12, 0, 0)


def _catalog(spark, rows):
    """Catalog rows from dicts; unnamed columns are null."""
    names = [f.name for f in SCHEMAS["file_catalog"].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["file_catalog"])


def _listing(spark, rows):
    return spark.createDataFrame([(p, n, T0, h) for p, n, h in rows], SCHEMAS["dir_listing"])


def _no_metadata(spark):
    return spark.createDataFrame([], SCHEMAS["file_metadata"])


# ---------------------------------------------------------------- buoy files

# A daily buoy file made up for the test: banner, rule, three half-hour rows, then a blank-dated
# line that ends the data and trailing junk.
BUOY_FILE = [
    "buoy one, half-hourly means",
    "day and time, then eleven readings",
    "=====",
    "03/14/2019 00:00:00    12.50    8.25   201.5   22.10   0   1   22.05   50.10   35.20  27.10000  94.20000",
    "",
    "03/14/2019 00:30:00    13.75    7.50   202.0   22.00   1   0   21.95   50.00   35.10  27.10010  94.20010",
    "03/14/2019 01:00:00   -99.9     7.00   203.0   21.90   0   0   21.90   49.90   35.00  27.10020  94.20020",
    "           00:00:00     1.0      1.0     1.0     1.0   0   0    1.0     1.0     1.0   1.0      1.0",
    "junk after the end",
]


def _buoy_lines(spark, path="/data/buoys/b1/b1.20190314.raw", lines=BUOY_FILE):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(lines)], SCHEMAS["buoy_lines"])


def test_buoy_rows_after_banner_until_blank_date(spark):
    rows = bu.read_buoy_text(_buoy_lines(spark)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [4, 6, 7]
    assert all(r["good"] for r in rows)
    assert rows[0]["ts"] == dt.datetime(2019, 3, 14, 0, 0) and rows[0]["east"] == 12.5 and rows[2]["east"] == -99.9
    s = bu.buoy_load_summary(_buoy_lines(spark)).first()
    assert (s["n_lines"], s["n_data"], s["n_good"], s["n_points"], s["n_sentinel"]) == (9, 3, 3, 33, 1)
    assert s["has_marker"] and s["day"] == dt.date(2019, 3, 14)


def test_buoy_file_without_rule_or_data(spark):
    no_rule = _buoy_lines(spark, lines=BUOY_FILE[:2] + BUOY_FILE[3:4])
    assert bu.read_buoy_text(no_rule).count() == 0
    empty = _buoy_lines(spark, lines=BUOY_FILE[:3])
    s = bu.buoy_load_summary(empty).first()
    assert (s["n_data"], s["n_points"], s["first_ts"]) == (0, 0, None)


def test_buoy_points_are_named_by_buoy_and_field(spark):
    pts = bu.load_buoys(_buoy_lines(spark))
    assert pts.count() == 33
    got = {r["metric"] for r in pts.collect()}
    assert "buoys.b1.water_temp" in got and "buoys.b1.lon" in got and len(got) == 11


# ---------------------------------------------------------------- series dialects

def _series(spark, lines, path="/data/ts/fk/chlor_a/FK_chlor_a_daily_LK.csv"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(lines)], SCHEMAS["series_lines"])


def test_series_dialects(spark):
    with_header = ["# made-up station series", "time,mean,climatology,anomaly", "86400.5,1.5,1.0,0.5", "",
                   "172800,NaN,1.0,nan", "# inside comment", "259200,x,1,1"]
    rows = {r["line_no"]: r for r in se.read_timeseries_csv(_series(spark, with_header)).collect()}
    assert sorted(rows) == [3, 5, 7]
    assert rows[3]["time"] == 86400.5 and not rows[3]["bad"]
    assert math.isnan(rows[5]["mean"]) and not rows[5]["bad"] and rows[7]["bad"]
    blank_header = ["Time, mean , climatology, anomaly", "10, 1, 2, 3"]
    r = se.read_timeseries_csv(_series(spark, blank_header)).first()
    assert (r["time"], r["mean"], r["anomaly"], r["bad"]) == (10.0, 1.0, 3.0, False)
    no_header = ["10 1 2 3", "20\t4  5 6"]
    got = sorted(tuple(x) for x in se.read_timeseries_csv(_series(spark, no_header)).select("time", "mean", "anomaly").collect())
    assert got == [(10.0, 1.0, 3.0), (20.0, 4.0, 6.0)]


def test_series_points_round_half_away_from_zero(spark):
    pts = se.load_series(_series(spark, ["time,mean,climatology,anomaly", "2.5,1,2,3", "0.4,4,5,6"]))
    got = {(r["metric"], r["ts"]) for r in pts.collect()}
    assert ("regions.fk.roi.LK.chlor_a.mean", dt.datetime(1970, 1, 1, 0, 0, 3)) in got
    assert ("regions.fk.roi.LK.chlor_a.anomaly", dt.datetime(1970, 1, 1, 0, 0, 0)) in got


def test_series_rows_without_a_usable_time_are_rejected(spark):
    lines = _series(spark, ["time,mean,climatology,anomaly", "NaN,1,2,3", "10,1,2,3", "1e300,1,2,3", "20,x,2,3"])
    assert sorted(r["line_no"] for r in se.series_rejects(lines).collect()) == [2, 4, 5]
    assert se.load_series(lines).count() == 3


# ---------------------------------------------------------------- catalog checks

def test_size_tolerance_is_strict_and_junk_sizes_pass(spark):
    rows, listing = [], []
    for i, (stored, on_disk) in enumerate([("1000", 1050), ("1000", 1051), ("1000", 949), ("NA", 5), ("None", 5),
                                           ("", 5), (None, 5), ("  1000 ", 1000), ("1e3", 5)]):
        rows.append({"id": i, "product_id": 6, "area_id": 1, "date_time": T0 + dt.timedelta(days=i),
                     "filepath": f"/f/{i}", "n_bytes": stored})
        listing.append((f"/f/{i}", on_disk, None))
    rows.append({"id": 99, "product_id": 6, "area_id": 1, "date_time": T0 - dt.timedelta(days=1), "filepath": "/missing",
                 "n_bytes": "1"})
    v = {r["id"]: (r["present"], r["size_ok"], r["status_id"])
         for r in integ.validate_files(_catalog(spark, rows), _listing(spark, listing), _no_metadata(spark)).collect()}
    assert v[0] == (True, True, 1) and v[1] == (True, False, 6) and v[2] == (True, False, 6)
    assert all(v[i] == (True, True, 1) for i in (3, 4, 5, 6, 7, 8))
    assert v[99] == (False, True, 8)


def test_duplicate_groups_of_one_two_three_and_five(spark):
    rows, listing = [], []
    lp = [None, T0, T0 + dt.timedelta(hours=1), None, T0]
    next_id = 1
    groups = {}
    for size in (1, 2, 3, 5):
        ids = []
        for k in range(size):
            rows.append({"id": next_id, "product_id": 36, "area_id": 12, "date_time": T0 + dt.timedelta(days=size),
                         "filepath": f"/g{size}/{k}", "multihash": None if k % 2 else "h", "last_processed": lp[k]})
            listing.append((f"/g{size}/{k}", 10, None))
            ids.append(next_id)
            next_id += 1
        groups[size] = ids
    res = {r["id"]: (r["partner_id"], r["dup_kind"], r["status_id"])
           for r in integ.validated(_catalog(spark, rows), _listing(spark, listing), _no_metadata(spark))
           .select("id", "partner_id", "dup_kind", F.col("new_status").alias("status_id")).collect()}
    # brute force: order by last_processed (nulls first) then id; partner = last other row
    for size, ids in groups.items():
        members = sorted(((lp[k], i) for k, i in enumerate(ids)), key=lambda t: (t[0] is not None, t[0] or T0, t[1]))
        order = [i for _, i in members]
        for k, i in enumerate(ids):
            others = [j for j in order if j != i]
            want = others[-1] if others else None
            assert res[i][0] == want
            if want is None:
                assert res[i][1:] == ("none", 1)
            else:
                same = (k % 2) == (ids.index(want) % 2)
                assert res[i][1:] == (("exact", 7) if same else ("conflict", 1))


def test_null_status_is_selected_and_failed_status_is_not(spark):
    rows = [{"id": i, "product_id": 36, "area_id": 12, "date_time": T0, "filepath": f"/s/{i}", "status_id": s}
            for i, s in enumerate([None, 1, 2, 3, 6, 7, 8])]
    watches = spark.createDataFrame([("w", [36, 36], ["d"], ["fl"])], SCHEMAS["watch_config"])
    got = sorted(r["id"] for r in cat.select_watched(_catalog(spark, rows), watches).collect())
    assert got == [0, 1, 2, 3]


def test_whole_names_include_a_final_newline(spark):
    from seagrid.functions.columns import glob_to_regex

    got = spark.sql("SELECT 'a*c' AS g, explode(array('abc', 'abc\\n', 'a\\nc')) AS s").select(
        F.regexp_like("s", glob_to_regex(F.col("g")))).collect()
    assert [r[0] for r in got] == [True, False, True]
