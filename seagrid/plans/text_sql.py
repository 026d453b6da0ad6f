"""DuckDB SQL stating what the series, buoy and log queries return, over the archive tables as views.

Used by the tests to check the Spark jobs against an independent formulation.
"""

from __future__ import annotations

_WS = "' ' || chr(9)"
_NUM_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_NUM_RE}') THEN TRY_CAST({x} AS DOUBLE) "
            f"WHEN regexp_full_match({x}, '[+-]?[nN][aA][nN]') THEN 'NaN'::DOUBLE END)")


def _fields(x: str, comma: str) -> str:
    return (f"(CASE WHEN {comma} THEN list_transform(string_split({x}, ','), lambda s: trim(s, {_WS})) "
            f"ELSE string_split_regex(trim({x}, {_WS}), '[ \t]+') END)")


_ROWS = f"""
u AS (SELECT DISTINCT path, line_no, line FROM series_lines),
k AS (SELECT * FROM u WHERE trim(line, {_WS}) <> '' AND NOT starts_with(trim(line, {_WS}), '#')),
f AS (SELECT path, arg_min(line, line_no) AS fl, min(line_no) AS fno FROM k GROUP BY path),
d AS (SELECT path, fno, contains(fl, ',') AS comma, {_fields('fl', "contains(fl, ',')")} AS head FROM f),
d2 AS (SELECT *, {_num('head[1]')} IS NULL AS is_header FROM d),
d3 AS (SELECT path, fno, comma, is_header,
         CASE WHEN is_header THEN coalesce(list_position(head, 'time'), list_position(head, 'Time')) ELSE 1 END AS it,
         CASE WHEN is_header THEN list_position(head, 'mean') ELSE 2 END AS im,
         CASE WHEN is_header THEN list_position(head, 'climatology') ELSE 3 END AS ic,
         CASE WHEN is_header THEN list_position(head, 'anomaly') ELSE 4 END AS ia FROM d2),
r0 AS (SELECT k.path, k.line_no, {_fields('k.line', 'd3.comma')} AS fs, d3.it, d3.im, d3.ic, d3.ia
       FROM k JOIN d3 ON k.path = d3.path
       WHERE d3.it IS NOT NULL AND NOT (d3.is_header AND k.line_no = d3.fno)),
rows AS (SELECT path, line_no, {_num('fs[it]')} AS time, {_num('fs[im]')} AS mean, {_num('fs[ic]')} AS climatology,
                {_num('fs[ia]')} AS anomaly FROM r0),
ts_rows AS (SELECT *, (time IS NULL OR mean IS NULL OR climatology IS NULL OR anomaly IS NULL) AS bad FROM rows)
"""

READ_TIMESERIES_CSV_SQL = f"WITH {_ROWS} SELECT path, line_no, time, mean, climatology, anomaly, bad FROM ts_rows"

_SERIES_POINTS = f"""
{_ROWS},
named AS (
  SELECT *, string_split(path, '/') AS parts FROM ts_rows WHERE NOT bad),
keyed AS (
  SELECT *, parts[4] AS roi, parts[5] AS product, parts[6] AS fname FROM named
  WHERE len(parts) = 6 AND parts[1] = '' AND parts[2] = 'data' AND parts[3] = 'ts' AND parts[4] <> '' AND parts[5] <> ''),
located AS (
  SELECT *, regexp_extract(fname, '^.*_' || regexp_escape(product) || '_daily_(.*)[.]csv$', 1) AS loc,
            regexp_full_match(fname, '.*_' || regexp_escape(product) || '_daily_.*[.]csv') AS ok FROM keyed),
pts AS (
  SELECT 'regions.' || lower(roi) || '.roi.' || loc || '.' || product || '.' || f AS metric,
         to_timestamp(round(time)) AS ts, v AS value, path, line_no
  FROM (SELECT *, unnest(['mean', 'climatology', 'anomaly']) AS f, unnest([mean, climatology, anomaly]) AS v
        FROM located WHERE ok AND NOT isnan(time)))
"""

LOAD_SERIES_SQL = f"WITH {_SERIES_POINTS} SELECT metric, ts, arg_max(value, (line_no, path)) AS value FROM pts GROUP BY metric, ts"

LOAD_SUMMARY_SQL = f"""
WITH {_ROWS},
n AS (SELECT path, count(*) AS n_lines FROM u GROUP BY path),
s AS (SELECT path, count(*) AS n_data, sum(CASE WHEN bad THEN 1 ELSE 0 END) AS n_bad,
             sum(CASE WHEN NOT bad AND isnan(mean) THEN 1 ELSE 0 END) AS n_nan_mean,
             sum(CASE WHEN NOT bad THEN 3 ELSE 0 END) AS n_points,
             min(CASE WHEN NOT bad AND NOT isnan(time) THEN to_timestamp(round(time)) END) AS first_ts,
             max(CASE WHEN NOT bad AND NOT isnan(time) THEN to_timestamp(round(time)) END) AS last_ts
      FROM ts_rows GROUP BY path)
SELECT n.path, n.n_lines, coalesce(n_data, 0) AS n_data, coalesce(n_bad, 0) AS n_bad,
       coalesce(n_nan_mean, 0) AS n_nan_mean, coalesce(n_points, 0) AS n_points, first_ts, last_ts
FROM n LEFT JOIN s ON s.path = n.path
"""

_BUOY_FIELDS = ["east", "north", "oxygen", "water_temp", "tx", "ty", "tc_temp", "tc_cond", "tc_salt", "lat", "lon"]

_BUOY_ROWS = f"""
bu AS (SELECT DISTINCT path, line_no, line FROM buoy_lines),
bt AS (SELECT *, string_split_regex(trim(line, {_WS}), '[ \t]+') AS tok, trim(line, {_WS}) AS tl FROM bu),
bm AS (SELECT path, min(line_no) AS mk FROM bt WHERE contains(tok[1], '=====') GROUP BY path),
ba AS (SELECT bt.* FROM bt JOIN bm ON bm.path = bt.path WHERE bt.line_no > bm.mk),
be AS (SELECT path, min(line_no) AS en FROM ba WHERE tl <> '' AND regexp_matches(line, '^[ \t]') GROUP BY path),
bd AS (SELECT ba.* FROM ba LEFT JOIN be ON be.path = ba.path WHERE (be.en IS NULL OR ba.line_no < be.en) AND tl <> ''),
bp AS (SELECT path, line_no, len(tok) AS n,
         CASE WHEN regexp_full_match(tok[1], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
               AND regexp_full_match(tok[2], '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(tok[1] || ' ' || tok[2], '%m/%d/%Y %H:%M:%S') END AS ts0,
         {', '.join(f"{_num(f'tok[{i + 3}]')} AS v_{f}" for i, f in enumerate(_BUOY_FIELDS))} FROM bd),
bg AS (SELECT *, n = 13 AND ts0 IS NOT NULL AND {' AND '.join(f'v_{f} IS NOT NULL' for f in _BUOY_FIELDS)} AS good
       FROM bp),
buoy_rows AS (SELECT path, line_no, CASE WHEN good THEN ts0 END AS ts,
                {', '.join(f'CASE WHEN good THEN v_{f} END AS {f}' for f in _BUOY_FIELDS)}, good FROM bg)
"""

READ_BUOY_TEXT_SQL = f"WITH {_BUOY_ROWS} SELECT * FROM buoy_rows"

_BUOY_NAME = "split_part(string_split(path, '/')[-1], '.', 1)"

_BUOY_POINTS = f"""
{_BUOY_ROWS},
bpts AS (SELECT 'buoys.' || {_BUOY_NAME} || '.' || f AS metric, ts, v AS value, path, line_no
         FROM (SELECT *, unnest([{', '.join(repr(f) for f in _BUOY_FIELDS)}]) AS f,
                         unnest([{', '.join(_BUOY_FIELDS)}]) AS v FROM buoy_rows WHERE good))
"""

LOAD_BUOYS_SQL = f"WITH {_BUOY_POINTS} SELECT metric, ts, arg_max(value, (path, line_no)) AS value FROM bpts GROUP BY metric, ts"

BUOY_LOAD_SUMMARY_SQL = f"""
WITH {_BUOY_ROWS},
n AS (SELECT path, count(*) AS n_lines, bool_or(coalesce(contains(tok[1], '====='), false)) AS has_marker
      FROM bt GROUP BY path),
s AS (SELECT path, count(*) AS n_data, sum(CASE WHEN good THEN 1 ELSE 0 END) AS n_good, min(ts) AS first_ts,
             max(ts) AS last_ts,
             sum(CASE WHEN good AND ({' OR '.join(f'{f} = -99.9' for f in _BUOY_FIELDS)}) THEN 1 ELSE 0 END) AS n_sentinel
      FROM buoy_rows GROUP BY path),
j AS (SELECT n.*, s.n_data, s.n_good, s.first_ts, s.last_ts, s.n_sentinel,
             regexp_extract(string_split(n.path, '/')[-1], '^[^.]*[.]([0-9]{{8}})([.]|$)', 1) AS dtxt
      FROM n LEFT JOIN s ON s.path = n.path)
SELECT path, {_BUOY_NAME} AS buoy, CASE WHEN dtxt <> '' THEN CAST(try_strptime(dtxt, '%Y%m%d') AS DATE) END AS day,
       has_marker, n_lines, coalesce(n_data, 0) AS n_data, coalesce(n_good, 0) AS n_good,
       11 * coalesce(n_good, 0) AS n_points, first_ts, last_ts, coalesce(n_sentinel, 0) AS n_sentinel
FROM j
"""

EXPECTED_FILES_SQL = """
WITH p AS (SELECT DISTINCT string_split(path, '/') AS parts FROM buoy_lines),
f AS (SELECT DISTINCT parts[4] AS buoy,
             CAST(try_strptime(regexp_extract(parts[5], '^' || regexp_escape(parts[4]) || '[.]([0-9]{8})[.]raw$', 1),
                               '%Y%m%d') AS DATE) AS day
      FROM p WHERE len(parts) = 5 AND parts[1] = '' AND parts[2] = 'data' AND parts[3] = 'buoys' AND parts[4] <> ''),
g AS (SELECT * FROM f WHERE day IS NOT NULL),
s AS (SELECT buoy, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM g GROUP BY buoy)
SELECT s.buoy, s.day, '/data/buoys/' || s.buoy || '/' || s.buoy || '.' || strftime(s.day, '%Y%m%d') || '.raw' AS expected_path
FROM s WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.buoy = s.buoy AND g.day = s.day)
"""

LATEST_POINT_SQL = f"""
WITH {_SERIES_POINTS}, {_BUOY_POINTS},
allp AS (SELECT metric, ts, arg_max(value, (line_no, path)) AS value FROM pts GROUP BY metric, ts
         UNION ALL SELECT metric, ts, arg_max(value, (path, line_no)) AS value FROM bpts GROUP BY metric, ts)
SELECT metric, count(*) AS n_points, max(ts) AS last_ts, max(CASE WHEN NOT isnan(value) THEN ts END) AS last_value_ts,
       arg_max(value, ts) FILTER (WHERE NOT isnan(value)) AS last_value
FROM allp GROUP BY metric
"""

# ---------------------------------------------------------------- logs

_RULES = """
rf AS (SELECT regexp_replace(file_name, '[.]json$', '') AS dag_glob,
              TRY_CAST(TRY_CAST(body AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS m FROM rule_files),
rt AS (SELECT dag_glob, unnest(map_entries(m)) AS e FROM rf WHERE m IS NOT NULL),
rules AS (SELECT dag_glob, e.key AS task_glob, unnest(map_entries(e.value)) AS kv FROM rt),
rule_rows AS (SELECT dag_glob, task_glob, kv.key AS key, kv.value AS literal FROM rules)
"""

READ_LOG_RULES_SQL = f"WITH {_RULES} SELECT dag_glob, task_glob, key, literal FROM rule_rows"


def _like(glob: str) -> str:
    esc = f"replace(replace(replace({glob}, '\\', '\\\\'), '%', '\\%'), '_', '\\_')"
    return f"replace({esc}, '*', '%')"


_MATCH = f"""
{_RULES},
logs AS (SELECT DISTINCT dag_id, task_id, run, try_number FROM task_logs),
matched AS (SELECT l.*, r.dag_glob, r.task_glob, r.key, r.literal FROM logs l JOIN rule_rows r
            ON l.dag_id LIKE {_like('r.dag_glob')} ESCAPE '\\' AND l.task_id LIKE {_like('r.task_glob')} ESCAPE '\\'),
lines AS (SELECT DISTINCT dag_id, task_id, run, try_number, line_no, line FROM task_logs),
counted AS (
  SELECT m.dag_id, m.task_id, m.run, m.try_number, m.key,
         sum((SELECT count(*) FROM lines x WHERE x.dag_id = m.dag_id AND x.task_id = m.task_id AND x.run = m.run
              AND x.try_number = m.try_number AND contains(x.line, m.literal))) AS n_lines
  FROM matched m GROUP BY m.dag_id, m.task_id, m.run, m.try_number, m.key)
"""

MATCH_LOG_RULES_SQL = f"WITH {_MATCH} SELECT dag_id, task_id, run, try_number, dag_glob, task_glob, key FROM matched"

COUNT_LOG_MATCHES_SQL = f"WITH {_MATCH} SELECT dag_id, task_id, run, try_number, key, CAST(n_lines AS BIGINT) AS n_lines FROM counted"

MINE_LOGS_SQL = f"""
WITH {_MATCH}
SELECT 'logs.' || dag_id || '.' || task_id || '.' || key AS metric, CAST(run AS TIMESTAMPTZ) AS ts,
       CAST(sum(n_lines) AS DOUBLE) AS value
FROM counted GROUP BY dag_id, task_id, run, key
"""

DAILY_LOG_ERRORS_SQL = f"""
WITH {_MATCH}
SELECT CAST(timezone('UTC', CAST(run AS TIMESTAMPTZ)) AS DATE) AS day, key, count(*) AS n_logs,
       sum(CASE WHEN n_lines > 0 THEN 1 ELSE 0 END) AS n_hit_logs, CAST(sum(n_lines) AS BIGINT) AS n_lines
FROM counted GROUP BY ALL
"""

KEEP_LAST_N_RUNS_SQL = """
WITH r AS (SELECT DISTINCT dag_id, run FROM task_logs)
SELECT dag_id, run, CAST(dense_rank() OVER (PARTITION BY dag_id ORDER BY CAST(run AS TIMESTAMPTZ) DESC NULLS LAST) AS INTEGER)
       AS rank,
       dense_rank() OVER (PARTITION BY dag_id ORDER BY CAST(run AS TIMESTAMPTZ) DESC NULLS LAST) <= 2 AS keep
FROM r
"""

DROP_COMMENT_ROWS_SQL = f"WITH {_ROWS} SELECT path, line_no, line FROM k"

SPLIT_NAN_SQL = f"WITH {_ROWS} SELECT path, line_no, time, mean, isnan(mean) AS mean_is_nan FROM ts_rows WHERE NOT bad"

ROUND_EPOCH_SQL = f"""
WITH {_ROWS}
SELECT path, line_no, time,
       CASE WHEN NOT isnan(time) AND abs(round(time)) < 9.0e12 THEN CAST(round(time) AS BIGINT) END AS epoch
FROM ts_rows WHERE NOT bad
"""

MELT_POINTS_SQL = f"""
WITH {_SERIES_POINTS}, {_BUOY_POINTS}
SELECT metric, ts, value, path, line_no FROM pts UNION ALL SELECT metric, ts, value, path, line_no FROM bpts
"""

ROWS_AFTER_MARKER_SQL = f"WITH {_BUOY_ROWS} SELECT path, line_no, line FROM bd"

PARSE_DATETIME_SQL = f"WITH {_BUOY_ROWS} SELECT path, line_no, ts0 AS ts FROM bp"

SERIES_SQL = {
    "drop_comment_rows": DROP_COMMENT_ROWS_SQL,
    "split_nan": SPLIT_NAN_SQL,
    "round_epoch": ROUND_EPOCH_SQL,
    "melt_points": MELT_POINTS_SQL,
    "rows_after_marker": ROWS_AFTER_MARKER_SQL,
    "parse_datetime": PARSE_DATETIME_SQL,
    "read_timeseries_csv": READ_TIMESERIES_CSV_SQL,
    "load_series": LOAD_SERIES_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "read_buoy_text": READ_BUOY_TEXT_SQL,
    "load_buoys": LOAD_BUOYS_SQL,
    "buoy_load_summary": BUOY_LOAD_SUMMARY_SQL,
    "expected_files": EXPECTED_FILES_SQL,
    "latest_point": LATEST_POINT_SQL,
}

LOGS_SQL = {
}

SERIES_CONFIG_CHECK_SQL = """
WITH e AS (SELECT config, roi, directory, file_format, loc, unnest(product_formats) AS pf
           FROM (SELECT *, unnest(subregions) AS loc FROM series_config)),
named AS (SELECT replace(replace(replace(replace(file_format, '{directory}', directory),
            '{prod}', replace(pf, '{roi_upper}', upper(roi))), '{timescale}', 'daily'), '{loc}', loc) AS path, config
          FROM e WHERE loc IS NOT NULL AND pf IS NOT NULL)
SELECT path, 'missing' AS kind, list_sort(list(DISTINCT config)) AS configs FROM named
WHERE path NOT IN (SELECT path FROM series_lines) GROUP BY path
UNION ALL
SELECT DISTINCT path, 'unnamed', []::VARCHAR[] FROM series_lines WHERE path NOT IN (SELECT path FROM named)"""

ORACLE_SQL = {**SERIES_SQL, **LOGS_SQL, "series_config_check": SERIES_CONFIG_CHECK_SQL}
