"""DuckDB SQL stating what the scene, ingest, lineage and pixel queries return, over the archive
tables as views. Used by the tests to check the Spark jobs against an independent formulation."""

from __future__ import annotations

import math

_SCENE_RE = (r"^S3(\pL)_OL_1_EFR____([0-9]{8}T[0-9]{6})_([0-9]{8}T[0-9]{6})_([0-9]{8}T[0-9]{6})_([0-9]{4})_"
             r"([0-9]{3})_([0-9]{3})_([0-9]{4})_([^_]+)_([^_]+)_([^_]+)_([0-9]{3})\.zip$")


def _part(i: int) -> str:
    """Field i of the name split on '_' (the fixed prefix holds seven parts)."""
    return f"string_split(name, '_')[{i}]"


def _t(i: int) -> str:
    return f"try_strptime({_part(i)}, '%Y%m%dT%H%M%S')"


_PARSED = f"""
raw AS (SELECT name, size, regexp_matches(name, '{_SCENE_RE}') AS re_ok, substr(name, 3, 1) AS sat, {_t(8)} AS t1,
               {_t(9)} AS t2, {_t(10)} AS t3, {_part(11)} AS g5, {_part(12)} AS g6, {_part(13)} AS g7,
               {_part(14)} AS g8, {_part(15)} AS g9, {_part(16)} AS g10, {_part(17)} AS g11,
               replace({_part(18)}, '.zip', '') AS g12 FROM scene_files),
parsed AS (
  SELECT name, size, coalesce(re_ok AND t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL, false) AS matched, * FROM raw),
scenes AS (
  SELECT name, size, matched,
         CASE WHEN matched THEN sat END AS sat_id, CASE WHEN matched THEN t1 END AS start_ts,
         CASE WHEN matched THEN t2 END AS end_ts, CASE WHEN matched THEN t3 END AS ingest_ts,
         CASE WHEN matched THEN CAST(g5 AS INTEGER) END AS duration, CASE WHEN matched THEN CAST(g6 AS INTEGER) END AS cycle,
         CASE WHEN matched THEN CAST(g7 AS INTEGER) END AS orbit, CASE WHEN matched THEN CAST(g8 AS INTEGER) END AS frame,
         CASE WHEN matched THEN g9 END AS proc_location, CASE WHEN matched THEN g10 END AS platform,
         CASE WHEN matched THEN g11 END AS timeliness, CASE WHEN matched THEN CAST(g12 AS INTEGER) END AS base_collection
  FROM parsed)
"""

PARSE_SCENE_NAME_SQL = f"""
WITH {_PARSED}
SELECT name, matched, sat_id, start_ts, end_ts, ingest_ts, duration, cycle, orbit, frame, proc_location, platform,
       timeliness, base_collection FROM scenes
"""

SEARCH_SCENES_SQL = f"""
WITH {_PARSED}
SELECT name, sat_id, start_ts, CAST(start_ts AS DATE) + 1 AS run_day, CAST(CAST(start_ts AS DATE) AS TIMESTAMP) AS window_start,
       CAST(CAST(start_ts AS DATE) + 1 AS TIMESTAMP) AS window_end
FROM scenes WHERE matched
"""

SCENE_GAPS_SQL = f"""
WITH {_PARSED},
d AS (SELECT DISTINCT sat_id, CAST(start_ts AS DATE) AS day FROM scenes WHERE matched),
s AS (SELECT sat_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY sat_id)
SELECT sat_id, day FROM s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.sat_id = s.sat_id AND d.day = s.day)
"""

INGEST_SCENES_SQL = f"""
WITH {_PARSED}
SELECT '/data/s3/' || s.name AS filepath,
       CASE WHEN NOT s.matched THEN 'bad_name'
            WHEN EXISTS (SELECT 1 FROM file_catalog c WHERE c.filepath = '/data/s3/' || s.name) THEN 'already'
            ELSE 'loaded' END AS outcome,
       CASE WHEN s.matched THEN CASE s.sat_id WHEN 'A' THEN 36 WHEN 'B' THEN 52 END END AS product_id,
       CASE WHEN s.matched THEN 12 END AS area_id, s.start_ts AS date_time,
       CASE WHEN s.matched THEN 's3_dl_v01' END AS provenance, CASE WHEN s.matched THEN CAST(s.size AS VARCHAR) END AS n_bytes
FROM scenes s WHERE s.name LIKE 'S3A\\_OL\\_1\\_EFR\\_\\_%.zip' ESCAPE '\\' OR s.name LIKE 'S3B\\_OL\\_1\\_EFR\\_\\_%.zip' ESCAPE '\\'
"""

_DIR_MATCHED = """loads(dir, prefix, suffix, product_id, area_id, rule) AS (VALUES
  ('/data/incoming/png_weekly/', 'chl_7d_', '.png', 43, 12, 'yday'),
  ('/data/incoming/png_weekly/', 'sst_7d_', '.png', 44, 12, 'yday'),
  ('/data/incoming/png_weekly/', 'abi_7d_', '.png', 45, 12, 'yday'),
  ('/data/incoming/png_weekly/', 'rgb_7d_', '.png', 46, 12, 'yday'),
  ('/data/incoming/ftp_drop/', 'drop_', '.zip', 6, 1, 'mtime')),
m AS (
  SELECT l.*, d.*, substr(l.path, length(d.dir) + 1) AS fname FROM dir_listing l JOIN loads d
  ON starts_with(l.path, d.dir) AND NOT contains(substr(l.path, length(d.dir) + 1), '/')
  WHERE starts_with(substr(l.path, length(d.dir) + 1), d.prefix) AND ends_with(l.path, d.suffix)
    AND length(substr(l.path, length(d.dir) + 1)) >= length(d.prefix) + length(d.suffix)),
t AS (
  SELECT *, CASE WHEN rule = 'mtime' THEN modification_time
                 WHEN regexp_full_match(substr(fname, length(prefix) + 1, 7), '[0-9]{7}')
                 THEN try_strptime(substr(fname, length(prefix) + 1, 7), '%Y%j') END AS date_time,
            EXISTS (SELECT 1 FROM file_catalog c WHERE c.filepath = m.path) AS have_path,
            EXISTS (SELECT 1 FROM file_catalog c WHERE c.multihash = m.content_hash) AS have_hash FROM m)
"""

INGEST_DIRECTORY_SQL = f"""
WITH {_DIR_MATCHED},
f AS (SELECT content_hash, min(path) AS first FROM t WHERE NOT have_path AND content_hash IS NOT NULL GROUP BY content_hash),
o AS (SELECT t.*, CASE WHEN have_path THEN 'already'
                       WHEN have_hash OR (f.first IS NOT NULL AND t.path > f.first) THEN 'identical' ELSE 'loaded' END AS outcome
      FROM t LEFT JOIN f ON f.content_hash = t.content_hash)
SELECT path, outcome, product_id, area_id, date_time, 3 AS status_id, 'dir_load_v1' AS provenance,
       CASE WHEN outcome = 'loaded' THEN content_hash END AS multihash,
       CASE WHEN outcome = 'loaded' THEN CAST(length AS VARCHAR) END AS n_bytes,
       CASE WHEN outcome = 'loaded' THEN '/data/trash/' || replace(path, '/', '.-') END AS retired_path
FROM o
"""

# ---------------------------------------------------------------- lineage

SKIP_EXISTING_SQL = """
WITH w AS (SELECT id, date_time, area_id, CASE product_id WHEN 36 THEN 49 ELSE 50 END AS wanted_product,
                  CASE product_id WHEN 36 THEN 'l2_proc_v2' ELSE 'l3_map_v1' END AS p
           FROM file_catalog WHERE product_id IN (36, 49) AND area_id = 12)
SELECT id, wanted_product, EXISTS (SELECT 1 FROM file_catalog c WHERE c.product_id = w.wanted_product
         AND c.date_time = w.date_time AND c.area_id = w.area_id AND c.provenance = w.p) AS exists,
       NOT EXISTS (SELECT 1 FROM file_catalog c WHERE c.product_id = w.wanted_product
         AND c.date_time = w.date_time AND c.area_id = w.area_id AND c.provenance = w.p) AS run
FROM w
"""

FIND_INPUTS_SQL = """
WITH r AS (SELECT DISTINCT dag_id, execution_date FROM dag_runs WHERE starts_with(dag_id, 's3_chl_')),
ra AS (SELECT r.*, a.id AS area_id FROM r LEFT JOIN area_names a ON a.short_name = substr(r.dag_id, 8)),
x AS (SELECT ra.dag_id, ra.execution_date,
        (SELECT count(*) FROM file_catalog c WHERE c.product_id = 36 AND c.date_time = ra.execution_date) AS n_l1,
        (SELECT min(id) FROM file_catalog c WHERE c.product_id = 36 AND c.date_time = ra.execution_date) AS l1,
        (SELECT count(*) FROM file_catalog c WHERE c.product_id = 49 AND c.date_time = ra.execution_date
           AND c.area_id = ra.area_id) AS n_l2,
        (SELECT min(id) FROM file_catalog c WHERE c.product_id = 49 AND c.date_time = ra.execution_date
           AND c.area_id = ra.area_id) AS l2 FROM ra)
SELECT dag_id, execution_date, n_l1, CASE WHEN n_l1 = 1 THEN l1 END AS l1_id, n_l2, CASE WHEN n_l2 = 1 THEN l2 END AS l2_id,
       n_l1 > 1 OR n_l2 > 1 AS conflict FROM x
"""

PAIR_INPUTS_SQL = """
SELECT i.id, count(m.id) AS n_met, min(m.id) AS met_id, count(m.id) >= 1 AS paired
FROM file_catalog i LEFT JOIN file_catalog m ON m.product_id = 14 AND m.date_time = i.date_time AND m.area_id = i.area_id
WHERE i.product_id = 11 GROUP BY i.id
"""

_APE = """
k AS (SELECT DISTINCT area_id, date_time FROM file_catalog WHERE product_id = 11 AND area_id IS NOT NULL
      AND date_time IS NOT NULL),
o AS (SELECT k.area_id, k.date_time, list_sort(list(DISTINCT c.product_id) FILTER (WHERE c.product_id IS NOT NULL)) AS present
      FROM k LEFT JOIN file_catalog c ON c.area_id = k.area_id AND c.date_time = k.date_time AND c.product_id IN (37, 38, 39)
      GROUP BY k.area_id, k.date_time),
ape AS (SELECT area_id, date_time, coalesce(present, []::INTEGER[]) AS present, len(coalesce(present, [])) = 3 AS all_exist
        FROM o)
"""

ALL_PRODUCTS_EXIST_SQL = f"WITH {_APE} SELECT * FROM ape"

PLAN_WV2_RUNS_SQL = f"""
WITH {_APE}, p AS ({PAIR_INPUTS_SQL})
SELECT i.id, p.met_id, i.area_id, i.date_time, list_sort(list_filter([37, 38, 39], lambda x: NOT list_contains(a.present, x)))
       AS missing
FROM file_catalog i JOIN p ON p.id = i.id JOIN ape a ON a.area_id = i.area_id AND a.date_time = i.date_time
WHERE i.product_id = 11 AND p.paired AND NOT a.all_exist
"""

LINEAGE_BACKLOG_SQL = """
WITH x AS (SELECT l.id, l.date_time,
   (SELECT count(*) FROM file_catalog c WHERE c.product_id = 49 AND c.area_id = 12 AND c.date_time = l.date_time) AS n_l2,
   (SELECT count(*) FROM file_catalog c WHERE c.product_id = 50 AND c.area_id = 12 AND c.date_time = l.date_time) AS n_l3
   FROM file_catalog l WHERE l.product_id = 36)
SELECT *, CASE WHEN n_l2 = 0 THEN 'l2_missing' WHEN n_l3 = 0 THEN 'l3_missing' ELSE 'complete' END AS stage FROM x
"""

# ---------------------------------------------------------------- pixels

_REGIONS = """regions(region, west, north, east, south) AS (VALUES ('FL', -84.0, 30.0, -80.0, 24.0),
  ('CHAR', -83.0, 27.5, -81.0, 25.5), ('FLBY', -82.0, 25.5, -80.0, 23.5), ('OKA', -81.0, 27.5, -79.5, 25.5),
  ('PIN', -83.5, 29.5, -82.0, 27.5))"""
_INSIDE = "p.lon >= r.west AND p.lon < r.east AND p.lat > r.south AND p.lat <= r.north"
_KEPT = "(p.l2_flags IS NOT NULL AND (p.l2_flags & 522) = 0)"

MASK_PIXELS_SQL = """
SELECT scene_id, count(*) AS n_pixels, sum(CASE WHEN l2_flags & 2 <> 0 THEN 1 ELSE 0 END) AS n_land,
       sum(CASE WHEN l2_flags & 8 <> 0 THEN 1 ELSE 0 END) AS n_glint, sum(CASE WHEN l2_flags & 512 <> 0 THEN 1 ELSE 0 END) AS n_cloud,
       sum(CASE WHEN l2_flags IS NULL THEN 1 ELSE 0 END) AS n_null_flags,
       sum(CASE WHEN l2_flags IS NOT NULL AND l2_flags & 522 = 0 THEN 1 ELSE 0 END) AS n_kept
FROM pixels GROUP BY scene_id
"""

ASSIGN_REGIONS_SQL = f"""
WITH {_REGIONS}
SELECT p.scene_id, r.region, count(*) AS n_inside, sum(CASE WHEN {_KEPT} THEN 1 ELSE 0 END) AS n_kept
FROM pixels p JOIN regions r ON {_INSIDE} GROUP BY p.scene_id, r.region
"""

CLIP_TO_REGION_SQL = """
SELECT scene_id, count(*) AS n_pixels, sum(CASE WHEN i THEN 1 ELSE 0 END) AS n_inside,
       min(lat) FILTER (WHERE i) AS min_lat, max(lat) FILTER (WHERE i) AS max_lat,
       min(lon) FILTER (WHERE i) AS min_lon, max(lon) FILTER (WHERE i) AS max_lon
FROM (SELECT *, coalesce(lon >= -84 AND lon < -80 AND lat > 24 AND lat <= 30, false) AS i FROM pixels) GROUP BY scene_id
"""

_M = "6378137.0 * ({x}) * pi() / 180.0"

_CELLS = f"""
{_REGIONS},
cells AS (
  SELECT r.region, CAST(timezone('UTC', c.date_time) AS DATE) AS date,
         CAST(floor(({_M.format(x='p.lon')} - {_M.format(x='r.west')}) / 300.0) AS INTEGER) AS ix,
         CAST(floor(({_M.format(x='r.north')} - {_M.format(x='p.lat')}) / 300.0) AS INTEGER) AS iy,
         CAST(p.chlor_a AS DOUBLE) AS chl
  FROM pixels p JOIN regions r ON {_INSIDE} JOIN file_catalog c ON c.id = p.scene_id
  WHERE {_KEPT} AND p.chlor_a IS NOT NULL AND lower(CAST(p.chlor_a AS VARCHAR)) <> 'nan' AND c.date_time IS NOT NULL),
grid AS (SELECT region, date, ix, iy, count(*) AS n, avg(chl) AS mean_chl FROM cells GROUP BY ALL),
checked AS (SELECT *, CASE WHEN mean_chl > 0.001 AND mean_chl < 100 THEN mean_chl ELSE 'NaN'::DOUBLE END AS chl,
                   mean_chl > 0.001 AND mean_chl < 100 AS valid FROM grid)
"""

MOSAIC_GRID_SQL = f"WITH {_CELLS} SELECT region, date, ix, iy, n, mean_chl FROM grid"

MAKE_L3_SQL = f"""
WITH {_CELLS},
done AS (SELECT DISTINCT r.region, CAST(timezone('UTC', c.date_time) AS DATE) AS date FROM file_catalog c
         JOIN area_names a ON a.id = c.area_id JOIN regions r ON lower(r.region) = a.short_name WHERE c.product_id = 50)
SELECT k.region, k.date, k.ix, k.iy, k.n, k.chl, k.valid FROM checked k
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.region = k.region AND d.date = k.date)
"""


def _grid(w, n, e, s):
    r = 6378137.0
    return (math.ceil((r * e * math.pi / 180.0 - r * w * math.pi / 180.0) / 300.0)
            * math.ceil((r * n * math.pi / 180.0 - r * s * math.pi / 180.0) / 300.0))


_SIZES = ", ".join(f"('{k}', {_grid(*b)})" for k, b in {
    "FL": (-84.0, 30.0, -80.0, 24.0), "CHAR": (-83.0, 27.5, -81.0, 25.5), "FLBY": (-82.0, 25.5, -80.0, 23.5),
    "OKA": (-81.0, 27.5, -79.5, 25.5), "PIN": (-83.5, 29.5, -82.0, 27.5)}.items())

L3_COVERAGE_SQL = f"""
WITH {_CELLS}, sizes(region, n_grid) AS (VALUES {_SIZES})
SELECT k.region, k.date, count(*) AS n_cells, sum(CASE WHEN valid THEN 1 ELSE 0 END) AS n_valid, s.n_grid,
       sum(CASE WHEN valid THEN 1 ELSE 0 END) / s.n_grid AS coverage
FROM checked k JOIN sizes s ON s.region = k.region GROUP BY k.region, k.date, s.n_grid
"""

REGION_DAILY_MEANS_SQL = f"""
WITH {_CELLS}
SELECT 'regions.' || lower(region) || '.l3.chlor_a' AS metric, CAST(date AS TIMESTAMP) AS ts,
       coalesce(avg(chl) FILTER (WHERE valid), 'NaN'::DOUBLE) AS value, count(*) AS n_cells,
       sum(CASE WHEN valid THEN 1 ELSE 0 END) AS n_valid
FROM checked GROUP BY region, date
"""

MATCH_FILE_PATTERN_SQL = r"""
SELECT name, size FROM scene_files
WHERE regexp_full_match(name, 'S3A_OL_1_EFR__.*\.zip') OR regexp_full_match(name, 'S3B_OL_1_EFR__.*\.zip')
"""

MAP_SATELLITE_PRODUCT_SQL = f"""
WITH {_PARSED}
SELECT name, sat_id, CASE sat_id WHEN 'A' THEN 36 WHEN 'B' THEN 52 END AS product_id FROM scenes
WHERE matched AND (regexp_full_match(name, 'S3A_OL_1_EFR__.*[.]zip') OR regexp_full_match(name, 'S3B_OL_1_EFR__.*[.]zip'))
"""

REJECT_IDENTICAL_SQL = f"WITH {_DIR_MATCHED} SELECT path, content_hash FROM t WHERE content_hash IS NULL OR NOT have_hash"

READ_PIXELS_SQL = """
SELECT scene_id, lat, lon, chlor_a, l2_flags FROM pixels
WHERE lon >= -84.0 AND lon <= -79.5 AND lat >= 23.5 AND lat <= 30.0
"""

VALID_RANGE_SQL = f"WITH {_CELLS} SELECT region, date, ix, iy, mean_chl, chl, valid FROM checked"

ORACLE_SQL = {
    "match_file_pattern": MATCH_FILE_PATTERN_SQL,
    "map_satellite_product": MAP_SATELLITE_PRODUCT_SQL,
    "reject_identical": REJECT_IDENTICAL_SQL,
    "read_pixels": READ_PIXELS_SQL,
    "valid_range": VALID_RANGE_SQL,
    "parse_scene_name": PARSE_SCENE_NAME_SQL,
    "search_scenes": SEARCH_SCENES_SQL,
    "scene_gaps": SCENE_GAPS_SQL,
    "ingest_scenes": INGEST_SCENES_SQL,
    "ingest_directory": INGEST_DIRECTORY_SQL,
    "skip_existing": SKIP_EXISTING_SQL,
    "find_inputs": FIND_INPUTS_SQL,
    "pair_inputs": PAIR_INPUTS_SQL,
    "all_products_exist": ALL_PRODUCTS_EXIST_SQL,
    "plan_wv2_runs": PLAN_WV2_RUNS_SQL,
    "lineage_backlog": LINEAGE_BACKLOG_SQL,
    "mask_pixels": MASK_PIXELS_SQL,
    "assign_regions": ASSIGN_REGIONS_SQL,
    "clip_to_region": CLIP_TO_REGION_SQL,
    "mosaic_grid": MOSAIC_GRID_SQL,
    "make_l3": MAKE_L3_SQL,
    "l3_coverage": L3_COVERAGE_SQL,
    "region_daily_means": REGION_DAILY_MEANS_SQL,
}
