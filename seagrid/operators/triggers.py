"""The file watch: validate selected files, plan downstream runs, count them, update the catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seagrid.functions.columns import run_id_text, trigger_date_text
from seagrid.functions.joins import bounded_broadcast
from seagrid.operators.catalog import VALID_STATUSES, area_allowed, area_lookup, selectable, watch_claims
from seagrid.operators.integrity import STATUS_STD, validated
from seagrid.sources.tables import CATALOG_COLUMNS


def trigger_time(catalog: DataFrame) -> DataFrame:
    """Trigger date text and run id of each file's runs (date_time taken as UTC)."""
    return (catalog.where(F.col("date_time").isNotNull())
            .select("id", trigger_date_text(F.col("date_time")).alias("trigger_date"),
                    run_id_text(F.col("date_time")).alias("run_id")))


def watch_selection(catalog: DataFrame, areas: DataFrame, watches: DataFrame,
                    listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per (watch, selected file) with the new status, area name and watch settings."""
    return selection_of(validated(catalog, listing, metadata), areas, watches)


def with_downloads(listing: DataFrame, files: DataFrame) -> DataFrame:
    """The storage listing with downloaded catalog files (filepath, n_bytes), which replace older entries of their paths.

    Downloads are registered as they arrive, mostly before the next listing is taken."""
    files = files.select(F.col("filepath").alias("path"), F.col("n_bytes").try_cast("bigint").alias("length"))
    return listing.join(files.select("path"), "path", "left_anti").unionByName(files, allowMissingColumns=True)


def selection_of(checked: DataFrame, areas: DataFrame, watches: DataFrame) -> DataFrame:
    """``watch_selection`` from already validated catalog rows (as ``validated`` returns them)."""
    v = checked.select("id", "product_id", "area_id", "date_time", "status_id", "new_status")
    v = area_lookup(v, areas)
    claims = watch_claims(watches).join(
        watches.select("watch", F.array_distinct("dags").alias("dags"), "area_names"), "watch")
    sel = v.where(selectable()).join(bounded_broadcast(claims), "product_id")
    # A checked file always leaves with status 1 or a failure code, so of the statuses that may
    # trigger (1, 2, 3) only 1 can occur here.
    may_trigger = F.col("new_status").isin(*VALID_STATUSES) & area_allowed()
    return sel.withColumn("may_trigger", may_trigger)


def _planned(sel: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs to start: each (dag_id, execution_date) once, owned by the smallest file id
    (then watch name), minus runs already in the run log."""
    cand = (sel.where("may_trigger")
            .select("watch", "id", "date_time", "area_name", F.explode("dags").alias("dag"))
            .select("watch", "id", F.concat_ws("_", "dag", "area_name").alias("dag_id"),
                    F.col("date_time").alias("execution_date")))
    existing = runs.select("dag_id", "execution_date")
    fresh = cand.join(existing, ["dag_id", "execution_date"], "left_anti")
    owner = fresh.groupBy("dag_id", "execution_date").agg(
        F.min(F.struct(F.col("id").alias("id"), F.col("watch").alias("watch"))).alias("_o"))
    return owner.select("dag_id", "execution_date", F.col("_o.id").alias("id"),
                        F.col("_o.watch").alias("watch"))


def plan_runs(sel: DataFrame, runs: DataFrame) -> DataFrame:
    """(dag_id, execution_date, run_id, id, watch) of the runs to start."""
    return _planned(sel, runs).withColumn("run_id", run_id_text(F.col("execution_date")))


def trigger_runs(planned: DataFrame) -> DataFrame:
    """Run-log rows (dag_id, execution_date, run_id) of planned runs, as appended to the log."""
    return planned.select("dag_id", "execution_date", "run_id")


def plan_triggers(catalog, areas, watches, listing, metadata, runs) -> DataFrame:
    sel = watch_selection(catalog, areas, watches, listing, metadata)
    return plan_runs(sel, runs).select("dag_id", "execution_date", "run_id", "id")


def watch_results(sel: DataFrame, planned: DataFrame) -> DataFrame:
    """Per (watch, selected file): new status, area name, runs planned and skip reason."""
    counts = planned.groupBy("watch", "id").agg(F.count("*").alias("_n"))
    j = sel.join(counts, ["watch", "id"], "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    reason = (F.when(F.col("new_status") != STATUS_STD, "status")
              .when(~F.col("may_trigger"), "area")
              .when(n == 0, "exists"))
    return j.select("watch", "id", "area_name", F.col("new_status").alias("status_id"),
                    n.alias("n_triggered"), (n == 0).alias("skipped"), reason.alias("reason"))


def run_watch(catalog, areas, watches, listing, metadata, runs) -> DataFrame:
    sel = watch_selection(catalog, areas, watches, listing, metadata)
    return watch_results(sel, plan_runs(sel, runs)).select(
        "watch", "id", "area_name", "status_id", "n_triggered")


def count_triggered(catalog, areas, watches, listing, metadata, runs) -> DataFrame:
    sel = watch_selection(catalog, areas, watches, listing, metadata)
    return watch_results(sel, plan_runs(sel, runs)).select(
        "watch", "id", "n_triggered", "skipped", "reason")


def update_catalog(catalog: DataFrame, watches: DataFrame, listing: DataFrame,
                   metadata: DataFrame, job_time: datetime) -> DataFrame:
    """New catalog version: every row selected by some watch gets its validation status,
    last_processed = job_time and proc_counter + 1 (once, however many watches select it);
    all other rows are copied unchanged."""
    return updated_of(validated(catalog, listing, metadata), watches, job_time)


def updated_of(checked: DataFrame, watches: DataFrame, job_time: datetime) -> DataFrame:
    """``update_catalog`` from already validated catalog rows (as ``validated`` returns them)."""
    claimed = bounded_broadcast(
        watch_claims(watches).select("product_id").distinct().withColumn("_claimed", F.lit(True)))
    v = checked.join(claimed, "product_id", "left")
    v = v.withColumn("_hit", F.coalesce("_claimed", F.lit(False)) & selectable())
    hit = F.col("_hit")
    t = F.lit(job_time).cast("timestamp")
    out = (v.withColumn("status_id", F.when(hit, F.col("new_status")).otherwise(F.col("status_id")))
           .withColumn("last_processed", F.when(hit, t).otherwise(F.col("last_processed")))
           .withColumn("proc_counter", F.when(hit, F.coalesce("proc_counter", F.lit(0)) + 1)
                       .otherwise(F.col("proc_counter")).cast("long")))
    return out.select(*CATALOG_COLUMNS)
