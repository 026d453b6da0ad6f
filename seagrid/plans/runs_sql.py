"""DuckDB SQL stating what the queries over runs, new files and regional series return. Used by the tests."""

from __future__ import annotations

from seagrid.plans.files_sql import (_CELLS, _INSIDE, _KEPT, _M, _REGIONS, FIND_INPUTS_SQL, INGEST_DIRECTORY_SQL,
                                     INGEST_SCENES_SQL)
from seagrid.plans.text_sql import _MATCH, COUNT_LOG_MATCHES_SQL
from seagrid.plans.watch_sql import RUN_WATCH_SQL

FAILED_RUNS_SQL = f"""
WITH owed(prefix, product) AS (VALUES ('s3_chl_', 49), ('s3_chl_', 50), ('wv_map_', 37), ('wv_map_', 38), ('wv_map_', 39)),
due AS (SELECT d.dag_id, d.execution_date, a.short_name AS area_name, a.id AS area_id, o.product
        FROM dag_runs d JOIN owed o ON starts_with(d.dag_id, o.prefix) JOIN area_names a ON d.dag_id = o.prefix || a.short_name),
missing AS (SELECT due.dag_id, due.execution_date, due.area_name, due.product FROM due
            LEFT JOIN file_catalog c ON c.product_id = due.product AND c.area_id = due.area_id AND c.date_time = due.execution_date
            GROUP BY ALL HAVING count(c.id) = 0),
errors AS (SELECT DISTINCT dag_id, CAST(run AS TIMESTAMPTZ) AS execution_date, key FROM ({COUNT_LOG_MATCHES_SQL}) WHERE n_lines > 0)
SELECT m.dag_id, m.execution_date, m.area_name, list_sort(list(DISTINCT m.product)) AS missing,
       coalesce(list_sort(list(DISTINCT e.key) FILTER (WHERE e.key IS NOT NULL)), []) AS errors
FROM missing m LEFT JOIN errors e ON e.dag_id = m.dag_id AND e.execution_date = m.execution_date GROUP BY 1, 2, 3
"""

STALE_PRODUCTS_SQL = """
WITH RECURSIVE made(product, source, area) AS (VALUES (49, 36, -1), (50, 49, 12), (37, 11, -2), (37, 14, -2), (38, 11, -2),
  (38, 14, -2), (39, 11, -2), (39, 14, -2), (40, 11, -2), (40, 14, -2)),
own AS (SELECT * FROM file_catalog c WHERE coalesce(multihash, '') = '' OR NOT EXISTS (
  SELECT 1 FROM file_catalog b WHERE b.multihash = c.multihash AND b.id < c.id AND b.product_id = c.product_id
  AND b.date_time = c.date_time AND b.area_id = c.area_id)),
newest AS (SELECT product_id, date_time, area_id, max(id) AS id FROM own GROUP BY 1, 2, 3),
edges AS (SELECT f.id, max(s.id) AS source FROM newest f JOIN made m ON m.product = f.product_id
          JOIN newest s ON s.product_id = m.source AND s.date_time = f.date_time
           AND (m.area = -1 OR m.area = s.area_id OR (m.area = -2 AND s.area_id = f.area_id))
          GROUP BY f.id, m.source),
stale(id, cause, wave) AS (SELECT id, source, 1 FROM edges WHERE source > id
                           UNION SELECT e.id, s.cause, s.wave + 1 FROM edges e JOIN stale s ON s.id = e.source)
SELECT n.id, n.product_id, n.area_id, n.date_time, max(s.wave) AS wave, list_sort(list(DISTINCT s.cause)) AS causes
FROM stale s JOIN newest n ON n.id = s.id GROUP BY 1, 2, 3, 4
"""

RUN_CHL_MAPS_SQL = f"""
WITH {_REGIONS},
work AS (SELECT f.dag_id, f.execution_date, f.l2_id, r.region, CASE
           WHEN EXISTS (SELECT 1 FROM file_catalog c WHERE c.product_id = 50 AND c.area_id = a.id
                        AND c.date_time = f.execution_date AND c.provenance = 'l3_map_v1') THEN 'exists'
           WHEN f.n_l2 = 0 THEN 'no_input' WHEN f.n_l2 > 1 THEN 'conflict' WHEN r.region IS NULL THEN 'no_region' END AS outcome
         FROM ({FIND_INPUTS_SQL}) f LEFT JOIN area_names a ON a.short_name = substr(f.dag_id, 8)
         LEFT JOIN regions r ON lower(r.region) = substr(f.dag_id, 8)),
cells AS (SELECT w.dag_id, w.execution_date, avg(CAST(p.chlor_a AS DOUBLE)) AS chl FROM work w JOIN regions r ON r.region = w.region
          JOIN pixels p ON p.scene_id = w.l2_id AND {_INSIDE}
          WHERE w.outcome IS NULL AND {_KEPT} AND p.chlor_a IS NOT NULL AND lower(CAST(p.chlor_a AS VARCHAR)) <> 'nan'
          GROUP BY 1, 2, floor(({_M.format(x='p.lon')} - {_M.format(x='r.west')}) / 300.0),
                   floor(({_M.format(x='r.north')} - {_M.format(x='p.lat')}) / 300.0)),
maps AS (SELECT dag_id, execution_date, count(*) AS n_cells, count(*) FILTER (WHERE chl > 0.001 AND chl < 100) AS n_valid,
                avg(chl) FILTER (WHERE chl > 0.001 AND chl < 100) AS mean_chl FROM cells GROUP BY 1, 2)
SELECT w.dag_id, w.execution_date, coalesce(w.outcome, CASE WHEN m.n_cells IS NULL THEN 'empty' ELSE 'made' END) AS outcome,
       w.l2_id, coalesce(m.n_cells, 0) AS n_cells, coalesce(m.n_valid, 0) AS n_valid, m.mean_chl
FROM work w LEFT JOIN maps m USING (dag_id, execution_date)
"""

BUILD_REGION_SERIES_SQL = f"""
WITH {_CELLS},
daily AS (SELECT region, date, avg(chl) FILTER (WHERE valid) AS mean FROM checked GROUP BY 1, 2),
usual AS (SELECT region, month(date) AS month, avg(mean) AS climatology FROM daily GROUP BY 1, 2)
SELECT d.region, d.date, coalesce(d.mean, 'NaN'::DOUBLE) AS mean, coalesce(u.climatology, 'NaN'::DOUBLE) AS climatology,
       coalesce(d.mean - u.climatology, 'NaN'::DOUBLE) AS anomaly
FROM daily d JOIN usual u ON u.region = d.region AND u.month = month(d.date)
"""

# The inner statement reads the tables by name; the enlarged ones take their place.
INGEST_AND_WATCH_SQL = f"""
WITH dropped AS MATERIALIZED ({INGEST_DIRECTORY_SQL}), scenes_in AS MATERIALIZED ({INGEST_SCENES_SQL}),
arrived AS MATERIALIZED (
  SELECT (SELECT max(id) FROM main.file_catalog) + row_number() OVER (ORDER BY encode(filepath)) AS id, * FROM (
    SELECT path AS filepath, product_id, area_id, date_time, status_id, provenance, multihash, n_bytes FROM dropped
    WHERE outcome = 'loaded'
    UNION ALL SELECT filepath, product_id, area_id, date_time, 3, provenance, NULL, n_bytes FROM scenes_in WHERE outcome = 'loaded')),
file_catalog AS MATERIALIZED (SELECT * FROM main.file_catalog UNION ALL BY NAME SELECT * FROM arrived),
dir_listing AS MATERIALIZED (
  SELECT * FROM main.dir_listing WHERE path NOT IN (SELECT filepath FROM arrived WHERE provenance = 's3_dl_v01')
  UNION ALL BY NAME SELECT filepath AS path, CAST(n_bytes AS BIGINT) AS length FROM arrived WHERE provenance = 's3_dl_v01')
SELECT w.watch, a.filepath, w.area_name, w.status_id, w.n_triggered FROM ({RUN_WATCH_SQL}) w JOIN arrived a ON a.id = w.id
"""

WEEKLY_COMPOSITES_SQL = f"""
WITH {_CELLS.replace('300.0', '1000.0')},
weeks AS (SELECT region, CAST(date_trunc('week', date) AS DATE) AS week, ix, iy, count(*) AS n_days, avg(mean_chl) AS mean
          FROM checked WHERE valid GROUP BY 1, 2, 3, 4),
full_weeks AS (SELECT *, avg(mean) OVER (PARTITION BY region, ix, iy, month(week)) AS normal FROM weeks)
SELECT *, CASE WHEN abs(mean - normal) < 1e-9 THEN 0 ELSE mean - normal END AS anomaly FROM full_weeks
"""

UNKNOWN_LOG_ERRORS_SQL = f"""
WITH {_MATCH},
errors AS (SELECT *, substr(line, instr(line, ' ERROR - ') + 9) AS message FROM task_logs t WHERE contains(line, ' ERROR - ')
  AND NOT EXISTS (SELECT 1 FROM matched k WHERE k.dag_id = t.dag_id AND k.task_id = t.task_id AND k.run = t.run
                  AND k.try_number = t.try_number AND contains(t.line, k.literal)))
SELECT trim(regexp_replace(regexp_replace(message, '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS pattern, count(*) AS n_lines,
       count(DISTINCT (dag_id, run)) AS n_runs, list_sort(list(DISTINCT dag_id)) AS dag_ids,
       min(TRY_CAST(run AS TIMESTAMPTZ)) AS first_run, max(TRY_CAST(run AS TIMESTAMPTZ)) AS last_run
FROM errors GROUP BY 1
"""

ORACLE_SQL = {
    "weekly_composites": WEEKLY_COMPOSITES_SQL,
    "failed_runs": FAILED_RUNS_SQL, "stale_products": STALE_PRODUCTS_SQL, "run_chl_maps": RUN_CHL_MAPS_SQL,
    "build_region_series": BUILD_REGION_SERIES_SQL, "ingest_and_watch": INGEST_AND_WATCH_SQL,
}
