"""DuckDB SQL stating what the catalog and watch queries return, over the archive tables as views.

Used by the tests to check the Spark jobs against an independent formulation.
"""

from __future__ import annotations

_WS = "' ' || chr(9)"


def _whole(x: str) -> str:
    """Text -> BIGINT when it is an optional sign and digits after trimming blanks."""
    t = f"trim({x}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


_CLAIMS = "(SELECT DISTINCT watch, unnest(product_ids) AS product_id FROM watch_config)"
_SELECTABLE = "(c.status_id IN (1, 2, 3) OR c.status_id IS NULL)"

SELECT_WATCHED_SQL = f"""
SELECT cl.watch, c.id, c.product_id, c.status_id
FROM file_catalog c JOIN {_CLAIMS} cl ON c.product_id = cl.product_id
WHERE {_SELECTABLE}
"""

NEXT_FILES_SQL = f"""
SELECT watch, id, rank FROM (
  SELECT cl.watch, c.id, CAST(row_number() OVER (PARTITION BY cl.watch ORDER BY c.proc_counter ASC NULLS FIRST,
         c.last_processed ASC NULLS FIRST, c.id) AS INTEGER) AS rank
  FROM file_catalog c JOIN {_CLAIMS} cl ON c.product_id = cl.product_id WHERE {_SELECTABLE})
WHERE rank <= 3
"""

AREA_LOOKUP_SQL = """
SELECT c.id, c.area_id, a.short_name AS area_name FROM file_catalog c LEFT JOIN area_names a ON a.id = c.area_id
"""

UNIQUE_CHECK_SQL = """
SELECT product_id, date_time, area_id, count(*) AS n_rows, list_sort(list(id)) AS ids,
       count(DISTINCT multihash) + max(CASE WHEN multihash IS NULL THEN 1 ELSE 0 END) AS n_hashes
FROM file_catalog GROUP BY product_id, date_time, area_id HAVING count(*) > 1
"""

CLAIMS_CHECK_SQL = f"""
WITH c AS (SELECT product_id, list_sort(list(DISTINCT watch)) AS watches FROM {_CLAIMS}
           WHERE product_id IS NOT NULL GROUP BY product_id),
     f AS (SELECT product_id, count(*) AS n_files FROM file_catalog WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT coalesce(c.product_id, f.product_id) AS product_id, coalesce(c.watches, []::VARCHAR[]) AS watches,
       CAST(len(coalesce(c.watches, [])) AS BIGINT) AS n_watches, len(coalesce(c.watches, [])) > 1 AS over_claimed,
       len(coalesce(c.watches, [])) = 0 AS unclaimed, coalesce(f.n_files, 0) AS n_files
FROM c FULL JOIN f ON c.product_id = f.product_id
"""

WATCH_BACKLOG_SQL = f"""
WITH s AS (SELECT cl.watch, c.* FROM file_catalog c JOIN {_CLAIMS} cl ON c.product_id = cl.product_id
           WHERE {_SELECTABLE})
SELECT w.watch, count(s.id) AS n_waiting,
       coalesce(sum(CASE WHEN coalesce(s.proc_counter, 0) = 0 AND s.id IS NOT NULL THEN 1 ELSE 0 END), 0) AS n_never,
       min(s.date_time) AS oldest, max(s.date_time) AS newest
FROM watch_config w LEFT JOIN s ON s.watch = w.watch GROUP BY w.watch
"""

PRESENCE_CHECK_SQL = """
SELECT c.id, c.filepath, l.path IS NOT NULL AS present, l.path IS NULL AS lost
FROM file_catalog c LEFT JOIN dir_listing l ON l.path = c.filepath
"""

SIZE_CHECK_SQL = f"""
SELECT c.id, {_whole('c.n_bytes')} AS db_bytes, l.length,
       coalesce(abs(CAST(l.length AS HUGEINT) - {_whole('c.n_bytes')}) * 20 > {_whole('c.n_bytes')}, false) AS wrong_size
FROM file_catalog c JOIN dir_listing l ON l.path = c.filepath
"""

HASH_CHECK_SQL = """
SELECT c.id, c.multihash AS stored, l.content_hash AS actual, coalesce(c.multihash = l.content_hash, false) AS hash_ok
FROM file_catalog c JOIN dir_listing l ON l.path = c.filepath
WHERE c.multihash IS NOT NULL AND c.multihash <> ''
"""

RECONCILE_LISTING_SQL = """
WITH c AS (SELECT filepath AS path, count(*) AS n FROM file_catalog WHERE filepath IS NOT NULL GROUP BY filepath)
SELECT coalesce(c.path, l.path) AS path, coalesce(c.n, 0) AS n_catalog_rows, l.path IS NOT NULL AS in_listing,
       CASE WHEN c.path IS NOT NULL AND l.path IS NOT NULL THEN 'ok' WHEN c.path IS NOT NULL THEN 'lost'
            ELSE 'orphan' END AS kind, l.length
FROM c FULL JOIN (SELECT path, length FROM dir_listing WHERE path IS NOT NULL) l ON l.path = c.path
"""

# Every catalog row with its facts (on disk, metadata) and its duplicate partner's facts.
_LINES = f"list_distinct(list_transform(string_split(x, chr(10)), lambda s: trim(s, {_WS})))"
_ALLOWED = "(starts_with(l, 'NITF_FDT') OR starts_with(l, 'NITF_FTITLE') OR starts_with(l, 'NITF_IID2'))"

_PAIRS = f"""
facts AS (
  SELECT c.*, l.path IS NOT NULL AS present, l.length AS disk_length, m.info
  FROM file_catalog c LEFT JOIN dir_listing l ON l.path = c.filepath LEFT JOIN file_metadata m ON m.filepath = c.filepath),
ordered AS (
  SELECT id, product_id, date_time, area_id,
         row_number() OVER g AS rn, count(*) OVER (PARTITION BY product_id, date_time, area_id) AS cnt
  FROM file_catalog WHERE product_id IS NOT NULL AND date_time IS NOT NULL AND area_id IS NOT NULL
  WINDOW g AS (PARTITION BY product_id, date_time, area_id ORDER BY last_processed ASC NULLS FIRST, id)),
partner AS (
  SELECT a.id, b.id AS partner_id FROM ordered a JOIN ordered b
    ON a.product_id = b.product_id AND a.date_time = b.date_time AND a.area_id = b.area_id
  WHERE a.cnt > 1 AND b.rn = CASE WHEN a.rn = a.cnt THEN a.cnt - 1 ELSE a.cnt END),
pairs AS (
  SELECT f.*, p.partner_id, g.multihash AS partner_hash, g.info AS partner_info, g.disk_length AS partner_length,
         g.present AS partner_present,
         {_LINES.replace('x', 'f.info')} AS la, {_LINES.replace('x', 'g.info')} AS lb
  FROM facts f LEFT JOIN partner p ON p.id = f.id LEFT JOIN facts g ON g.id = p.partner_id),
compared AS (
  SELECT *, list_concat(list_filter(la, lambda s: NOT list_contains(lb, s)), list_filter(lb, lambda s: NOT list_contains(la, s)))
            AS diff FROM pairs),
syn AS (
  SELECT *, coalesce(info IS NOT NULL AND partner_info IS NOT NULL AND present AND partner_present
                     AND partner_length - disk_length <= 1
                     AND len(list_filter(diff, lambda l: NOT {_ALLOWED})) = 0, false) AS synonym FROM compared),
valid AS (
  SELECT *,
    CASE WHEN partner_id IS NULL THEN 'none'
         WHEN multihash IS NOT DISTINCT FROM partner_hash THEN 'exact'
         WHEN product_id IN (11, 24) AND synonym THEN 'synonym' ELSE 'conflict' END AS dup_kind,
    NOT coalesce(present AND {_whole('n_bytes')} IS NOT NULL
                 AND abs(CAST(disk_length AS HUGEINT) - {_whole('n_bytes')}) * 20 > {_whole('n_bytes')}, false) AS size_ok
  FROM syn),
status AS (
  SELECT *, CAST(CASE WHEN dup_kind IN ('exact', 'synonym') THEN 7 WHEN NOT size_ok THEN 6 WHEN NOT present THEN 8
                      ELSE 1 END AS INTEGER) AS new_status FROM valid)
"""

VALIDATE_FILES_SQL = f"WITH {_PAIRS} SELECT id, present, size_ok, dup_kind, new_status AS status_id FROM status"

CHECK_DUPLICATES_SQL = f"WITH {_PAIRS} SELECT id, partner_id, dup_kind FROM status"

INFO_SYNONYMS_SQL = f"""
WITH {_PAIRS} SELECT id, partner_id, synonym FROM syn WHERE product_id IN (11, 24) AND partner_id IS NOT NULL
"""

METADATA_DIFF_SQL = f"""
WITH {_PAIRS}, k AS (
  SELECT id, partner_id, diff, list_sort(list_distinct(list_transform(diff, lambda l: split_part(l, '=', 1)))) AS keys
  FROM compared WHERE product_id IN (11, 24) AND partner_id IS NOT NULL AND info IS NOT NULL AND partner_info IS NOT NULL)
SELECT id, partner_id, CAST(len(diff) AS BIGINT) AS n_diff_lines, keys,
       len(list_filter(keys, lambda l: NOT {_ALLOWED})) = 0 AS only_allowed FROM k
"""

KEEP_LATEST_SQL = """
WITH r AS (
  SELECT id, first_value(id) OVER g AS keep_id, count(*) OVER (PARTITION BY product_id, date_time, area_id, multihash)
         AS n_copies
  FROM file_catalog
  WINDOW g AS (PARTITION BY product_id, date_time, area_id, multihash
               ORDER BY last_processed DESC NULLS LAST, id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT id, keep_id, id = keep_id AS keep, n_copies FROM r
"""

CATALOG_QUALITY_REPORT_SQL = f"""
WITH {_PAIRS}
SELECT s.product_id, a.short_name AS area_name, count(*) AS n_files,
       sum(CASE WHEN NOT present THEN 1 ELSE 0 END) AS n_lost, sum(CASE WHEN NOT size_ok THEN 1 ELSE 0 END) AS n_wrong_size,
       sum(CASE WHEN dup_kind = 'exact' THEN 1 ELSE 0 END) AS n_exact,
       sum(CASE WHEN dup_kind = 'synonym' THEN 1 ELSE 0 END) AS n_synonym,
       sum(CASE WHEN dup_kind = 'conflict' THEN 1 ELSE 0 END) AS n_conflict,
       sum(CASE WHEN new_status = 1 THEN 1 ELSE 0 END) AS n_ok,
       coalesce(sum(CASE WHEN present THEN disk_length END), 0) AS bytes_on_disk
FROM status s LEFT JOIN area_names a ON a.id = s.area_id GROUP BY s.product_id, a.short_name
"""

_RUN_ID = ("'trig__' || strftime(timezone('UTC', x), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(x) % 1000000 <> 0 "
           "THEN '.' || lpad(CAST(epoch_us(x) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00'")

TRIGGER_TIME_SQL = f"""
SELECT id, strftime(timezone('UTC', date_time), '%Y-%m-%d %H:%M:%S.%f') AS trigger_date, {_RUN_ID.replace('x', 'date_time')} AS run_id
FROM file_catalog WHERE date_time IS NOT NULL
"""

_PLAN = f"""
{_PAIRS},
sel AS (
  SELECT cl.watch, s.id, s.date_time, a.short_name AS area_name, s.new_status, w.dags, w.area_names
  FROM status s JOIN {_CLAIMS} cl ON s.product_id = cl.product_id JOIN watch_config w ON w.watch = cl.watch
  LEFT JOIN area_names a ON a.id = s.area_id
  WHERE s.status_id IN (1, 2, 3) OR s.status_id IS NULL),
trig AS (
  SELECT *, new_status = 1 AND area_name IS NOT NULL AND coalesce(list_contains(area_names, area_name), false) AS may
  FROM sel),
cand AS (
  SELECT DISTINCT watch, id, d || '_' || area_name AS dag_id, date_time AS execution_date
  FROM (SELECT *, unnest(list_distinct(dags)) AS d FROM trig WHERE may)),
fresh AS (
  SELECT * FROM cand WHERE NOT EXISTS (
    SELECT 1 FROM dag_runs r WHERE r.dag_id = cand.dag_id AND r.execution_date = cand.execution_date)),
planned AS (
  SELECT dag_id, execution_date, min({{'id': id, 'watch': watch}}) AS o FROM fresh GROUP BY dag_id, execution_date),
counts AS (SELECT o.watch AS watch, o.id AS id, count(*) AS n FROM planned GROUP BY o.watch, o.id)
"""

PLAN_TRIGGERS_SQL = f"""
WITH {_PLAN}
SELECT dag_id, execution_date, {_RUN_ID.replace('x', 'execution_date')} AS run_id, o.id AS id FROM planned
"""

RUN_WATCH_SQL = f"""
WITH {_PLAN}
SELECT t.watch, t.id, t.area_name, t.new_status AS status_id, coalesce(c.n, 0) AS n_triggered
FROM trig t LEFT JOIN counts c ON c.watch = t.watch AND c.id = t.id
"""

COUNT_TRIGGERED_SQL = f"""
WITH {_PLAN}
SELECT t.watch, t.id, coalesce(c.n, 0) AS n_triggered, coalesce(c.n, 0) = 0 AS skipped,
       CASE WHEN t.new_status <> 1 THEN 'status' WHEN NOT t.may THEN 'area'
            WHEN coalesce(c.n, 0) = 0 THEN 'exists' END AS reason
FROM trig t LEFT JOIN counts c ON c.watch = t.watch AND c.id = t.id
"""

UPDATE_CATALOG_SQL = f"""
WITH {_PAIRS},
hit AS (SELECT DISTINCT c.id FROM file_catalog c JOIN {_CLAIMS} cl ON c.product_id = cl.product_id
        WHERE {_SELECTABLE})
SELECT s.id, s.product_id, s.area_id, s.date_time, s.filepath, s.multihash, s.n_bytes,
       CASE WHEN h.id IS NOT NULL THEN s.new_status ELSE s.status_id END AS status_id,
       CASE WHEN h.id IS NOT NULL THEN TIMESTAMPTZ '2026-01-02 00:00:00+00' ELSE s.last_processed END AS last_processed,
       CASE WHEN h.id IS NOT NULL THEN coalesce(s.proc_counter, 0) + 1 ELSE s.proc_counter END AS proc_counter,
       s.last_ipfs_host, s.provenance
FROM status s LEFT JOIN hit h ON h.id = s.id
"""

TOP_K_SQL = f"""
SELECT id, product_id, proc_counter, last_processed FROM file_catalog c
WHERE {_SELECTABLE} AND product_id = 36
ORDER BY proc_counter ASC NULLS FIRST, last_processed ASC NULLS FIRST, id LIMIT 1
"""

SCAN_CATALOG_SQL = f"""
SELECT id, product_id, status_id, proc_counter, last_processed FROM file_catalog c WHERE {_SELECTABLE}
"""

ORDER_GROUP_SQL = """
SELECT id, product_id, date_time, area_id, last_processed,
       row_number() OVER (PARTITION BY product_id, date_time, area_id ORDER BY last_processed ASC NULLS FIRST, id) AS pos,
       count(*) OVER (PARTITION BY product_id, date_time, area_id) AS n_in_group
FROM file_catalog
"""

RETIRED_PATH_SQL = """
SELECT id, filepath, '/data/trash/' || replace(filepath, '/', '.-') AS retired_path FROM file_catalog
"""

STATUS_GATE_SQL = f"WITH {_PLAN} SELECT watch, id, new_status AS status_id FROM trig WHERE new_status IN (1, 2, 3)"

AREA_GATE_SQL = f"""
WITH {_PLAN}
SELECT watch, id, area_name FROM trig
WHERE area_name IS NOT NULL AND coalesce(list_contains(area_names, area_name), false)
"""

TRIGGER_RUNS_SQL = f"""
WITH {_PLAN}
SELECT dag_id, execution_date, {_RUN_ID.replace('x', 'execution_date')} AS run_id FROM planned
"""

WATCH_HISTORY_SQL = """
SELECT v.id, v.version, p.version AS prev_version, p.status_id AS old_status, v.status_id,
  p.proc_counter AS old_counter, v.proc_counter, v.last_processed
FROM (SELECT *, (SELECT max(o.version) FROM catalog_versions o WHERE o.id = c.id AND o.version < c.version) AS prev
      FROM catalog_versions c) v
LEFT JOIN catalog_versions p ON p.id = v.id AND p.version = v.prev
WHERE p.id IS NULL OR p.status_id IS DISTINCT FROM v.status_id OR p.proc_counter IS DISTINCT FROM v.proc_counter"""

ORACLE_SQL = {
    "watch_history": WATCH_HISTORY_SQL,
    "top_k": TOP_K_SQL,
    "scan_catalog": SCAN_CATALOG_SQL,
    "order_group": ORDER_GROUP_SQL,
    "retired_path": RETIRED_PATH_SQL,
    "status_gate": STATUS_GATE_SQL,
    "area_gate": AREA_GATE_SQL,
    "trigger_runs": TRIGGER_RUNS_SQL,
    "select_watched": SELECT_WATCHED_SQL,
    "next_files": NEXT_FILES_SQL,
    "area_lookup": AREA_LOOKUP_SQL,
    "unique_check": UNIQUE_CHECK_SQL,
    "claims_check": CLAIMS_CHECK_SQL,
    "watch_backlog": WATCH_BACKLOG_SQL,
    "presence_check": PRESENCE_CHECK_SQL,
    "size_check": SIZE_CHECK_SQL,
    "hash_check": HASH_CHECK_SQL,
    "reconcile_listing": RECONCILE_LISTING_SQL,
    "validate_files": VALIDATE_FILES_SQL,
    "check_duplicates": CHECK_DUPLICATES_SQL,
    "info_synonyms": INFO_SYNONYMS_SQL,
    "metadata_diff": METADATA_DIFF_SQL,
    "keep_latest": KEEP_LATEST_SQL,
    "catalog_quality_report": CATALOG_QUALITY_REPORT_SQL,
    "trigger_time": TRIGGER_TIME_SQL,
    "plan_triggers": PLAN_TRIGGERS_SQL,
    "run_watch": RUN_WATCH_SQL,
    "count_triggered": COUNT_TRIGGERED_SQL,
    "update_catalog": UPDATE_CATALOG_SQL,
}
