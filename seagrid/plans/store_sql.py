"""DuckDB SQL stating what the point store queries return, over the archive tables as views."""

from seagrid.plans.text_sql import _BUOY_POINTS, _ROWS

POINT_STORE_CURRENT_SQL = """
SELECT metric, ts, value, batch_id FROM stored_points
WHERE batch_id IN (SELECT max(batch_id) FROM point_batches WHERE finished_at IS NOT NULL GROUP BY source)
QUALIFY row_number() OVER (PARTITION BY metric, ts ORDER BY batch_id DESC) = 1"""

COMPACT_POINT_STORE_SQL = f"""
WITH cur AS ({POINT_STORE_CURRENT_SQL}),
ids AS (SELECT batch_id FROM point_batches UNION SELECT batch_id FROM stored_points)
SELECT i.batch_id, b.source,
  (SELECT count(*) FROM stored_points p WHERE p.batch_id = i.batch_id) AS n_points,
  (SELECT count(*) FROM cur c WHERE c.batch_id = i.batch_id) AS n_current,
  CASE WHEN b.batch_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM point_batches o WHERE o.source = b.source AND o.finished_at IS NOT NULL AND o.batch_id > b.batch_id)
  THEN 'keep' ELSE 'drop' END AS outcome
FROM ids i LEFT JOIN point_batches b ON b.batch_id = i.batch_id"""

REFRESH_POINT_STORE_SQL = f"""
WITH {_ROWS}, {_BUOY_POINTS},
named AS (SELECT DISTINCT replace(replace(replace(replace(file_format, '{{directory}}', directory), '{{prod}}',
            replace(pf, '{{roi_upper}}', upper(roi))), '{{timescale}}', 'daily'), '{{loc}}', loc) AS path,
          CASE WHEN contains(pf, '{{roi_upper}}_') THEN replace(replace(replace(metric_format, '{{roi_lower}}', lower(roi)), '{{loc}}', loc),
            '{{product_name}}', substr(pf, instr(pf, '{{roi_upper}}_') + 12)) END AS prefix
          FROM (SELECT *, unnest(product_formats) AS pf FROM (SELECT *, unnest(subregions) AS loc FROM series_config))),
series_pts AS (SELECT path, line_no, prefix || '.' || f AS metric, to_timestamp(round(time)) AS ts, v AS value
  FROM (SELECT n.prefix, r.*, unnest(['mean', 'climatology', 'anomaly']) AS f, unnest([mean, climatology, anomaly]) AS v
        FROM ts_rows r JOIN named n ON n.path = r.path WHERE NOT bad AND NOT isnan(time) AND n.prefix IS NOT NULL)),
paths AS (SELECT path FROM series_lines WHERE path IN (SELECT path FROM named) UNION SELECT path FROM buoy_lines),
fresh AS (SELECT path, 1000000000 + row_number() OVER (ORDER BY encode(path)) AS batch_id FROM paths),
loaded AS (SELECT f.batch_id, p.metric, p.ts, arg_max(p.value, p.line_no) AS value
           FROM (SELECT path, line_no, metric, ts, value FROM series_pts UNION ALL SELECT path, line_no, metric, ts, value FROM bpts) p
           JOIN fresh f ON f.path = p.path GROUP BY 1, 2, 3),
before AS ({POINT_STORE_CURRENT_SQL}),
after AS (SELECT metric, ts, arg_max(value, batch_id) AS value FROM (
  SELECT metric, ts, value, batch_id FROM loaded UNION ALL
  SELECT metric, ts, value, batch_id FROM stored_points WHERE batch_id IN (
    SELECT max(batch_id) FROM point_batches WHERE finished_at IS NOT NULL AND source NOT IN (SELECT path FROM paths) GROUP BY source))
  GROUP BY 1, 2)
SELECT coalesce(b.metric, a.metric) AS metric, coalesce(b.ts, a.ts) AS ts,
       CASE WHEN b.metric IS NULL THEN 'new' WHEN a.metric IS NULL THEN 'gone' ELSE 'changed' END AS change,
       b.value AS old_value, a.value
FROM before b FULL JOIN after a ON a.metric = b.metric AND a.ts = b.ts
WHERE a.metric IS NULL OR b.metric IS NULL OR a.value IS DISTINCT FROM b.value"""

ORACLE_SQL = {"point_store_current": POINT_STORE_CURRENT_SQL, "compact_point_store": COMPACT_POINT_STORE_SQL,
              "refresh_point_store": REFRESH_POINT_STORE_SQL}
