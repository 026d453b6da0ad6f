"""Operators on small rows built here, each checked against a brute-force answer in Python."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from seagrid.functions.columns import (glob_to_regex, merge_options, parse_datetime, product_from_path,
                                       retired_path, round_epoch)
from seagrid.functions.joins import bounded_broadcast
from seagrid.functions.ranks import group_row_numbers
from seagrid.operators import catalog as cat
from seagrid.operators import ingest as ing
from seagrid.operators import integrity as integ
from seagrid.operators import pixels as px
from seagrid.operators import points as pt
from seagrid.operators import series as se

UTC = dt.timezone.utc


# ---------------------------------------------------------------- metadata synonyms

# Metadata dumps made up for the test: two copies of one image that differ only in the
# file date, file title and image id lines, and two unrelated texts.
SYN_A = "BANDS=8\nNITF_FDT=20200301101500\nNITF_FTITLE=SCENE-A.NTF\nNITF_IID2=SCENE-A-1"
SYN_B = "BANDS=8\nNITF_FDT=20210417083000\nNITF_FTITLE=SCENE-B.NTF\nNITF_IID2=SCENE-B-7"
PLAIN = "BANDS=4\nCLOUDS=12"
OTHER = "BANDS=4\nCLOUDS=57"


def _synonym(spark, a, b, len_a=100, len_b=100):
    df = spark.createDataFrame([(a, len_a, b, len_b)], "a string, la bigint, b string, lb bigint")
    col = integ.synonymous(F.col("a"), F.col("la"), F.lit(True), F.col("b"), F.col("lb"), F.lit(True))
    return df.select(col.alias("s")).first()["s"]


def test_identical_metadata_are_synonyms(spark):
    assert _synonym(spark, PLAIN, PLAIN) is True


def test_metadata_differing_in_allowed_keys_are_synonyms(spark):
    assert _synonym(spark, SYN_A, SYN_B) is True


def test_different_metadata_are_not_synonyms(spark):
    assert _synonym(spark, PLAIN, OTHER) is False


def test_synonym_size_rule_is_signed_and_null_info_fails(spark):
    assert _synonym(spark, SYN_A, SYN_B, len_a=100, len_b=101) is True
    assert _synonym(spark, SYN_A, SYN_B, len_a=100, len_b=102) is False
    assert _synonym(spark, SYN_A, SYN_B, len_a=102, len_b=100) is True
    assert _synonym(spark, None, SYN_B) is False


# ---------------------------------------------------------------- group order without a one-task window

def test_group_row_numbers_split_a_hot_group(spark):
    rows = [("hot", i % 7, i) for i in range(3000)] + [("cold", 1, 5000 + i) for i in range(5)] + \
           [(None, 2, 9000), (None, 1, 9001)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    got = group_row_numbers(df, ["k"], [F.col("t").asc(), F.col("id").asc()], "pos", partitions=8)
    out = {r["id"]: r["pos"] for r in got.collect()}
    expect = {}
    for key in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        expect.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert out == expect


def test_order_group_counts_and_nulls(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [Row(id=1, product_id=36, date_time=t, area_id=12, last_processed=None),
            Row(id=2, product_id=36, date_time=t, area_id=12, last_processed=t),
            Row(id=3, product_id=36, date_time=t, area_id=12, last_processed=None),
            Row(id=4, product_id=None, date_time=t, area_id=12, last_processed=None)]
    schema = "id bigint, product_id int, date_time timestamp, area_id int, last_processed timestamp"
    got = {r["id"]: (r["pos"], r["n_in_group"]) for r in integ.order_group(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (1, 3), 3: (2, 3), 2: (3, 3), 4: (1, 1)}


# ---------------------------------------------------------------- column helpers

def test_round_epoch_halves_away_from_zero(spark):
    vals = [2.5, -0.5, 1.4999, float("nan"), None, 1e300]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_epoch(F.col("x"))).collect()]
    assert got == [3, -1, 1, None, None, None]


def test_parse_datetime_needs_layout_and_real_dates(spark):
    rows = [("01/02/2020", "03:04:05"), ("02/30/2020", "00:00:00"), ("1/2/2020", "03:04:05"), ("", "00:00:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(parse_datetime(F.col("d"), F.col("t"))).collect()]
    assert got[0].replace(tzinfo=None) == dt.datetime(2020, 1, 2, 3, 4, 5) and got[1:] == [None, None, None]


def test_product_from_path_and_retired_path(spark):
    df = spark.createDataFrame([("/OC/{roi_upper}dbv2_chlor_a", "/a/b.txt"), ("/SST/FKdb_sst4", "x")],
                               "f string, p string")
    got = df.select(product_from_path(F.col("f"), "v2"), product_from_path(F.col("f")),
                    retired_path(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [("chlor_a", None, "/data/trash/.-a.-b.txt"), (None, "sst4", "/data/trash/x")]


def test_glob_to_regex_keeps_other_characters_literal(spark):
    globs = ["s3_chl_*", "a.b*", "x[1]*", r"odd\E*", "*"]
    names = ["s3_chl_fl", "s3xchl_fl", "a.bc", "axbc", "x[1]y", "x1y", r"odd\Ez", ""]
    df = spark.createDataFrame([(g, n) for g in globs for n in names], "g string, n string")
    got = {(r["g"], r["n"]) for r in df.where(F.regexp_like("n", glob_to_regex(F.col("g")))).collect()}
    import fnmatch
    want = {(g, n) for g in globs for n in names
            if fnmatch.fnmatchcase(n, g.replace("[", "[[]").replace("?", "[?]"))}
    assert got == want


def test_merge_options_right_side_wins(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"}, {"b": "3", "c": "4"})],
                               "d map<string,string>, o map<string,string>")
    assert df.select(merge_options(F.col("d"), F.col("o"))).first()[0] == {"a": "1", "b": "3", "c": "4"}


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(5)
    big = spark.range(50)
    plan_small = small.join(bounded_broadcast(small, max_rows=10), "id")._jdf.queryExecution().analyzed().toString()
    plan_big = big.join(bounded_broadcast(big, max_rows=10), "id")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan_small.lower() and "broadcast" not in plan_big.lower()


# ---------------------------------------------------------------- series text

def test_drop_comment_rows_and_split_nan(spark):
    lines = spark.createDataFrame([("p", 1, "# c"), ("p", 2, "  "), ("p", 3, "time,mean"), ("p", 4, "1, NaN"),
                                   ("p", 5, "  #x"), ("p", 6, "2,3")], "path string, line_no int, line string")
    assert [r["line_no"] for r in se.drop_comment_rows(lines).orderBy("line_no").collect()] == [3, 4, 6]
    rows = spark.createDataFrame([(1, float("nan")), (2, 3.0), (3, None)], "line_no int, mean double")
    flagged = {r["line_no"]: r["mean_is_nan"] for r in se.split_nan(rows).collect()}
    assert flagged == {1: True, 2: False, 3: False}
    assert [r["line_no"] for r in se.split_nan(rows, keep_nan=False).orderBy("line_no").collect()] == [2, 3]


def test_normalize_time(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "Time double, mean double")
    assert se.normalize_time(df).columns == ["time", "mean"]
    try:
        se.normalize_time(spark.createDataFrame([(1.0,)], "t double"))
        raise AssertionError("expected a missing time column to be refused")
    except ValueError:
        pass


def test_expand_series_config_removes_repeats(spark):
    schema = ("config string, roi string, directory string, subregions array<string>, product_formats array<string>, "
              "file_format string, metric_format string")
    cfg = spark.createDataFrame([(
        "c", "ab", "/data/ab", ["n1", "n2", "n1"], ["/x/{roi_upper}_turbidity", "/y/{roi_upper}_salt_{roi_upper}_2", "/z/plain"],
        "{directory}{prod}.{timescale}.{loc}.txt", "sea.{roi_lower}.{loc}.{product_name}")], schema)
    got = {(r.path, r.metric_prefix) for r in se.expand_series_config(cfg).collect()}
    assert got == {(f"/data/ab{p}.daily.{loc}.txt", name and f"sea.ab.{loc}.{name}") for loc in ("n1", "n2") for p, name in (
        ("/x/AB_turbidity", "turbidity"), ("/y/AB_salt_AB_2", "salt_{roi_upper}_2"), ("/z/plain", None))}


def test_series_points_from_config_prefixes(spark):
    lines = spark.createDataFrame([("/any/a.csv", 1, "time,mean,climatology,anomaly"), ("/any/a.csv", 2, "10,1,2,3"),
                                   ("/any/b.csv", 1, "10 1 2 3")], "path string, line_no int, line string")
    prefixes = spark.createDataFrame([("/any/a.csv", "m.a")], "path string, metric_prefix string")
    got = sorted((r["metric"], r["value"]) for r in se.load_series(lines, prefixes).collect())
    assert got == [("m.a.anomaly", 3.0), ("m.a.climatology", 2.0), ("m.a.mean", 1.0)]


# ---------------------------------------------------------------- points and events

def test_melt_points(spark):
    df = spark.createDataFrame([("x", 1, 1.5, None)], "name string, t int, a double, b float")
    got = pt.melt_points(df, F.concat(F.lit("s."), F.col("name")), ["a", "b"],
                         F.timestamp_seconds(F.col("t")), ["name"]).collect()
    assert sorted((r["metric"], r["value"], r["name"]) for r in got if r["value"] is not None) == [("s.x.a", 1.5, "x")]
    assert len(got) == 2


def test_flatten_metric_map_list_and_default_time(spark):
    t = dt.datetime(2020, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([({"m1": Row(value=1.0, ts=t), "m2": Row(value=2.0, ts=None)},)],
                               "metrics map<string,struct<value:double,ts:timestamp>>")
    got = {r["metric"]: r for r in pt.flatten_metric_map(df).collect()}
    assert got["m1"]["ts"].replace(tzinfo=None) == dt.datetime(2020, 1, 1) and got["m2"]["ts"] is not None
    lst = spark.createDataFrame([([Row(metric="a", ts=t, value=3)],)], "points array<struct<metric:string,ts:timestamp,value:int>>")
    assert [(r["metric"], r["value"]) for r in pt.flatten_metric_list(lst).collect()] == [("a", 3.0)]
    zero = spark.createDataFrame([(dt.datetime(1970, 1, 1, tzinfo=UTC),)], "ts timestamp")
    assert zero.select(pt.default_time(F.col("ts"), zero_is_missing=True)).first()[0].year >= 2024


def test_event_json_leaves_out_nulls_and_escapes(spark):
    df = spark.createDataFrame([("a \"quoted\" thing", 5.0, None, "t1"), ("b", None, "d", None)],
                               "what string, when double, data string, tags string")
    ev = [json.loads(r["event"]) for r in pt.event_json(df).collect()]
    assert ev[0] == {"what": 'a "quoted" thing', "when": 5.0, "tags": "t1"}
    assert set(ev[1]) == {"what", "when", "data"} and ev[1]["when"] > 1.6e9


def test_latest_point_skips_nan(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    df = spark.createDataFrame([("m", t1, 1.0), ("m", t2, float("nan"))], "metric string, ts timestamp, value double")
    r = pt.latest_point(df).first()
    assert r["n_points"] == 2 and r["last_value"] == 1.0 and r["last_value_ts"] == t1


# ---------------------------------------------------------------- gates, ingest, pixels

def test_status_and_area_gates(spark):
    df = spark.createDataFrame([(1, 1, "fl", ["fl"]), (2, 7, "fl", ["fl"]), (3, 3, "FL", ["fl"]),
                                (4, None, None, ["fl"]), (5, 2, "oka", None)],
                               "id int, status_id int, area_name string, area_names array<string>")
    assert sorted(r["id"] for r in cat.status_gate(df).collect()) == [1, 3, 5]
    assert sorted(r["id"] for r in cat.area_gate(df).collect()) == [1, 2]


def test_distinct_config_acts_as_set(spark):
    df = spark.createDataFrame([("w", [36, 36, None, 49])], "watch string, product_ids array<int>")
    assert sorted(r["product_id"] for r in cat.distinct_config(df, "watch", "product_ids", "product_id").collect()) == [36, 49]


def test_reject_identical(spark):
    files = spark.createDataFrame([("/a", "h1", False), ("/b", "h2", False), ("/c", None, False), ("/d", "h1", True)],
                                  "path string, content_hash string, duplicates_ok boolean")
    catalog = spark.createDataFrame([("h1",), (None,)], "multihash string")
    assert sorted(r["path"] for r in ing.reject_identical(files, catalog).collect()) == ["/b", "/c", "/d"]
    assert ing.reject_identical(files, catalog, nohash=True).count() == 4


def test_valid_range(spark):
    vals = [0.001, 0.0011, 99.9, 100.0, float("nan"), None, -1.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(px.valid_range(F.col("v"))).collect()]
    assert [None if math.isnan(g) else g for g in got] == [None, 0.0011, 99.9, None, None, None, None]


def test_region_edges(spark):
    # FL box: west -84 inclusive, east -80 exclusive, south 24 exclusive, north 30 inclusive.
    pts = [(30.0, -84.0), (24.0, -82.0), (25.0, -80.0), (30.0000001, -82.0)]
    df = spark.createDataFrame([(1, la, lo, 0) for la, lo in pts], "scene_id bigint, lat double, lon double, l2_flags bigint")
    r = px.clip_to_region(df).first()
    assert r["n_pixels"] == 4 and r["n_inside"] == 1


def test_project_xy_cells(spark):
    df = spark.createDataFrame([(30.0, -84.0), (29.999, -83.996)], "lat double, lon double")
    ix, iy = px.project_xy(F.col("lat"), F.col("lon"), F.lit(-84.0), F.lit(30.0))
    got = [tuple(r) for r in df.select(ix, iy).collect()]
    r = 6378137.0
    want = [(0, 0), (math.floor(r * 0.004 * math.pi / 180 / 300), math.floor(r * 0.001 * math.pi / 180 / 300))]
    assert got == want



def test_many_regions_use_binned_join_with_same_result(spark):
    import random

    rnd = random.Random(7)
    regions = []
    for i in range(40):
        w = rnd.uniform(-90, -70)
        s = rnd.uniform(15, 35)
        regions.append((f"R{i}", round(w, 2), round(s + rnd.uniform(0.5, 4), 2), round(w + rnd.uniform(0.5, 4), 2),
                        round(s, 2)))
    pix = [(i, rnd.uniform(14, 40), rnd.uniform(-92, -65)) for i in range(3000)]
    pix += [(5000 + i, r[2], r[1]) for i, r in enumerate(regions)]     # exactly on north-west corners
    pix += [(6000 + i, r[4], r[3]) for i, r in enumerate(regions)]     # on south-east corners (outside)
    df = spark.createDataFrame(pix, "scene_id bigint, lat double, lon double")
    got = sorted((r["scene_id"], r["r"]["region"]) for r in px.with_regions(df, tuple(regions)).collect())
    want = sorted((i, r[0]) for i, la, lo in pix for r in regions if r[1] <= lo < r[3] and r[4] < la <= r[2])
    assert len(regions) > px.INLINE_REGIONS and got == want


def test_partners_in_spread_groups_are_the_same(spark, data_root):
    import os

    from compare import spark_rows
    from seagrid.sources.tables import read_table

    catalog = read_table(spark, os.path.join(data_root, "sf0.01"), "file_catalog")
    one = F.col("product_id") == 36  # one huge group among many small ones
    catalog = catalog.withColumn("date_time", F.when(one, F.lit("2024-01-01").cast("timestamp")).otherwise(F.col("date_time")))
    columns = ["id", "partner_id", "partner_hash"]
    spread = spark_rows(integ.duplicate_partners(catalog, hot=2).select(*columns))
    assert spread == spark_rows(integ.duplicate_partners(catalog).select(*columns))
    hot = sorted(catalog.where(one & (F.col("area_id") == 12)).select("last_processed", "id").collect(),
                 key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    found = {r[0]: r[1] for r in spread}
    assert all(found[r.id] == hot[-1].id for r in hot[:-1]) and found[hot[-1].id] == hot[-2].id
