"""Catalog and watch jobs over an archive folder.

Each function taking ``(spark, base)`` reads the archive tables under ``base`` and returns the
result as a DataFrame. ``run_watch_job`` is the scheduled job that also writes its results back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.operators import catalog as cat
from seagrid.operators import integrity as integ
from seagrid.operators import triggers as trig
from seagrid.sinks.catalog import write_trigger_runs
from seagrid.sinks.store import committed_children, read_committed, read_latest, read_once, read_part, write_once
from seagrid.functions.columns import retired_path as retired_path_of
from seagrid.operators.points import event_json as event_json_of
from seagrid.operators.scenes import SCENE_PROVENANCE
from seagrid.sources.tables import CATALOG_COLUMNS, SCHEMAS, read_table, scan_catalog as scan_catalog_of

JOB_TIME = datetime(2026, 1, 2, 0, 0, 0)


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def scan_catalog(spark, base):
    """The watch queue scan: selectable files with the columns that order them, in order."""
    return scan_catalog_of(spark, base, ["id", "product_id", "status_id", "proc_counter", "last_processed"],
                           where=cat.selectable(), order_by=[F.col("product_id"), *cat.processing_order()])


def select_watched(spark, base):
    catalog, watches = _t(spark, base, "file_catalog", "watch_config")
    return cat.select_watched(catalog, watches)


def next_files(spark, base, n: int = 3):
    catalog, watches = _t(spark, base, "file_catalog", "watch_config")
    return cat.next_files(catalog, watches, n)


def top_k(spark, base, k: int = 1):
    """The single next file of the S3A L1 watch, as one poll takes it."""
    (catalog,) = _t(spark, base, "file_catalog")
    return cat.top_k(catalog, [36], k).select("id", "product_id", "proc_counter", "last_processed")


def area_lookup(spark, base):
    catalog, areas = _t(spark, base, "file_catalog", "area_names")
    return cat.area_lookup(catalog.select("id", "area_id"), areas)


def unique_check(spark, base):
    return cat.unique_check(read_table(spark, base, "file_catalog"))


def claims_check(spark, base):
    watches, catalog = _t(spark, base, "watch_config", "file_catalog")
    return cat.claims_check(watches, catalog)


def watch_backlog(spark, base):
    catalog, watches = _t(spark, base, "file_catalog", "watch_config")
    return cat.watch_backlog(catalog, watches)


def presence_check(spark, base):
    catalog, listing = _t(spark, base, "file_catalog", "dir_listing")
    return integ.presence_check(catalog, listing)


def size_check(spark, base):
    catalog, listing = _t(spark, base, "file_catalog", "dir_listing")
    return integ.size_check(catalog, listing)


def hash_check(spark, base):
    catalog, listing = _t(spark, base, "file_catalog", "dir_listing")
    return integ.hash_check(catalog, listing)


def reconcile_listing(spark, base):
    catalog, listing = _t(spark, base, "file_catalog", "dir_listing")
    return integ.reconcile_listing(catalog, listing)


def check_duplicates(spark, base):
    return integ.check_duplicates(*_t(spark, base, "file_catalog", "dir_listing", "file_metadata"))


def info_synonyms(spark, base):
    return integ.info_synonyms(*_t(spark, base, "file_catalog", "dir_listing", "file_metadata"))


def metadata_diff(spark, base):
    return integ.metadata_diff(*_t(spark, base, "file_catalog", "dir_listing", "file_metadata"))


def order_group(spark, base):
    return integ.order_group(read_table(spark, base, "file_catalog"))


def retired_path(spark, base):
    """Name each catalog file would get in the trash folder when retired."""
    c = read_table(spark, base, "file_catalog")
    return c.select("id", "filepath", retired_path_of(F.col("filepath")).alias("retired_path"))


def keep_latest(spark, base):
    return integ.keep_latest(read_table(spark, base, "file_catalog"))


def validate_files(spark, base):
    return integ.validate_files(*_t(spark, base, "file_catalog", "dir_listing", "file_metadata"))


def watch_history(spark: SparkSession, base: str) -> DataFrame:
    """How each file's status and processing counter changed over the catalog's versions."""
    return cat.status_changes(read_table(spark, base, "catalog_versions"))


def catalog_quality_report(spark, base):
    """Per (product, area name): files by validation outcome and bytes found on disk."""
    catalog, areas, listing, metadata = _t(spark, base, "file_catalog", "area_names", "dir_listing",
                                           "file_metadata")
    v = cat.area_lookup(integ.validated(catalog, listing, metadata), areas)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return v.groupBy("product_id", "area_name").agg(
        F.count("*").alias("n_files"), n(~F.col("present")).alias("n_lost"),
        n(~F.col("size_ok")).alias("n_wrong_size"), n(F.col("dup_kind") == "exact").alias("n_exact"),
        n(F.col("dup_kind") == "synonym").alias("n_synonym"),
        n(F.col("dup_kind") == "conflict").alias("n_conflict"), n(F.col("new_status") == 1).alias("n_ok"),
        F.coalesce(F.sum(F.when(F.col("present"), F.col("disk_length"))), F.lit(0)).cast("long")
        .alias("bytes_on_disk"))


def _selection(spark, base):
    return trig.watch_selection(*_t(spark, base, "file_catalog", "area_names", "watch_config", "dir_listing",
                                    "file_metadata"))


def status_gate(spark, base):
    """(watch, file) pairs whose checked status lets them trigger."""
    return cat.status_gate(_selection(spark, base), "new_status").select(
        "watch", "id", F.col("new_status").alias("status_id"))


def area_gate(spark, base):
    """(watch, file) pairs whose area name is in the watch's area list, whatever the status."""
    catalog, areas, watches = _t(spark, base, "file_catalog", "area_names", "watch_config")
    unchecked = catalog.withColumn("new_status", F.col("status_id"))
    return cat.area_gate(trig.selection_of(unchecked, areas, watches)).select("watch", "id", "area_name")


def trigger_runs(spark, base):
    """Run-log rows the watch appends for the runs it plans."""
    (runs,) = _t(spark, base, "dag_runs")
    return trig.trigger_runs(trig.plan_runs(_selection(spark, base), runs))


def event_json(spark, base):
    """One JSON event per catalog file that fails its checks (lost, wrong size, duplicate),
    stamped with the file's data time."""
    v = integ.validated(*_t(spark, base, "file_catalog", "dir_listing", "file_metadata"))
    failed = v.where(F.col("new_status") != integ.STATUS_STD)
    rows = failed.select(
        "id", F.lit("file_check_failed").alias("what"), F.unix_micros("date_time").alias("_us"),
        F.concat(F.lit("id="), F.col("id").cast("string"), F.lit(" status="), F.col("new_status").cast("string"))
        .alias("data"), F.concat(F.lit("product_"), F.col("product_id").cast("string")).alias("tags"))
    rows = rows.withColumn("when", F.col("_us") / F.lit(1e6))
    return event_json_of(rows, keep=["id"])


def trigger_time(spark, base):
    return trig.trigger_time(read_table(spark, base, "file_catalog"))


_WATCH_TABLES = ("file_catalog", "area_names", "watch_config", "dir_listing", "file_metadata", "dag_runs")


def plan_triggers(spark, base):
    return trig.plan_triggers(*_t(spark, base, *_WATCH_TABLES))


def run_watch(spark, base):
    return trig.run_watch(*_t(spark, base, *_WATCH_TABLES))


def count_triggered(spark, base):
    return trig.count_triggered(*_t(spark, base, *_WATCH_TABLES))


def update_catalog(spark, base, job_time: datetime = JOB_TIME):
    catalog, watches, listing, metadata = _t(spark, base, "file_catalog", "watch_config", "dir_listing",
                                             "file_metadata")
    return trig.update_catalog(catalog, watches, listing, metadata, job_time)


def job_tag(job_time: datetime) -> str:
    return job_time.strftime("%Y%m%dT%H%M%S")


def current_catalog(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Latest committed catalog version of the watch jobs, else the archive table, with the files registered since.

    Versions are partitioned by product_id, so a watch's product filter prunes whole folders."""
    versions = committed_children(spark, f"{out_root}/catalog", "version")
    arrivals = committed_children(spark, f"{out_root}/arrivals", "batch")
    if not versions and not arrivals:
        catalog = read_table(spark, base, "file_catalog")
    else:
        if versions[-1:] > arrivals[-1:]:
            latest = read_latest(spark, f"{out_root}/catalog")
        else:
            latest = read_part(spark, f"{out_root}/arrivals/batch={arrivals[-1]}", "catalog")
        catalog = latest.select([latest[f.name].cast(f.dataType).alias(f.name)
                                 for f in SCHEMAS["file_catalog"].fields])
    appended = read_committed(spark, f"{out_root}/catalog_appends", "batch", SCHEMAS["file_catalog"])
    if appended is None:
        return catalog
    return catalog.unionByName(appended.select(*catalog.columns).join(catalog.select("id"), "id", "left_anti"))


def run_log(spark: SparkSession, base: str, out_root: str, exclude: tuple = ()) -> DataFrame:
    """The archive's run log plus the runs that committed watch jobs have planned, except those of excluded tags."""
    runs = read_table(spark, base, "dag_runs")
    planned = read_committed(spark, f"{out_root}/runs", "batch", SCHEMAS["dag_runs"], exclude=exclude)
    if planned is not None:
        runs = runs.unionByName(planned.select(*runs.columns))
    for tag in committed_children(spark, f"{out_root}/arrivals", "batch"):
        runs = runs.unionByName(read_part(spark, f"{out_root}/arrivals/batch={tag}", "runs", SCHEMAS["dag_runs"]))
    return runs


def run_watch_job(spark: SparkSession, base: str, out_root: str, job_time: datetime = JOB_TIME) -> dict:
    """Scheduled watch over the whole backlog, with write-back.

    Outputs (all under ``out_root``, each folder written once per job time):
    ``runs/batch=T`` planned runs appended to the run log, ``catalog/version=T`` the new catalog
    version, ``results/batch=T`` one row per (watch, selected file). The run log seen by the job
    is the archive's run log plus committed batches of earlier job times, so a rerun with the
    same time re-derives the same plan and a later job never plans a run twice.
    """
    tag = job_tag(job_time)
    catalog = current_catalog(spark, base, out_root)
    areas, watches, listing, metadata = _t(spark, base, "area_names", "watch_config", "dir_listing", "file_metadata")
    runs = run_log(spark, base, out_root, exclude=(tag,))
    downloads = catalog.where(F.col("provenance") == SCENE_PROVENANCE).join(
        listing, F.col("filepath") == F.col("path"), "left_anti").join(
        read_table(spark, base, "file_catalog").select("id"), "id", "left_anti")
    listing = trig.with_downloads(listing, downloads)
    # Validate the catalog once; the selection and the new catalog version both read the result.
    checked_path = f"{out_root}/validated/batch={tag}"
    write_once(integ.validated(catalog, listing, metadata).select(*CATALOG_COLUMNS, "new_status"), checked_path)
    checked = read_once(spark, checked_path)
    sel = trig.selection_of(checked, areas, watches)
    sel_path = f"{out_root}/selection/batch={tag}"
    write_once(sel, sel_path)
    sel = read_once(spark, sel_path)
    planned = trig.plan_runs(sel, runs)
    wrote_runs = write_trigger_runs(planned, f"{out_root}/runs", tag)
    wrote_results = write_once(trig.watch_results(sel, planned), f"{out_root}/results/batch={tag}")
    wrote_catalog = write_once(trig.updated_of(checked, watches, job_time),
                               f"{out_root}/catalog/version={tag}", partition_by=["product_id"])
    return {"tag": tag, "runs": wrote_runs, "results": wrote_results, "catalog": wrote_catalog}
