"""New files on their way into the watch: register what was dropped and downloaded, then check it and start its runs.

The job commits its tables together, so no reader sees files in the catalog whose runs are not in the run log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.ids import assign_ids, next_id, reserve_ids
from seagrid.operators import ingest as ing
from seagrid.operators import integrity as integ
from seagrid.operators import scenes as sc
from seagrid.operators import triggers as trig
from seagrid.plans.watch import JOB_TIME, current_catalog, run_log, job_tag
from seagrid.sinks.catalog import to_catalog_rows
from seagrid.sinks.store import committed, write_together
from seagrid.sources.tables import CATALOG_COLUMNS, read_table


def new_files(spark: SparkSession, base: str, catalog: DataFrame) -> DataFrame:
    """Catalog rows (without ids) of dropped files and downloaded scenes that the catalog does not have yet."""
    dropped = ing.ingest_directory(read_table(spark, base, "dir_listing"), catalog, ing.load_table(spark)).where(
        "outcome = 'loaded'").withColumnRenamed("path", "filepath")
    scenes = sc.ingest_scenes(read_table(spark, base, "scene_files"), catalog).where("outcome = 'loaded'")
    return to_catalog_rows(sc.union_loads(dropped.drop("outcome", "retired_path"), scenes.withColumn("status_id", F.lit(3)).drop(
        "outcome"))).drop("id")


def _watched(spark: SparkSession, base: str, catalog: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All files with their checks, and those that watches select. Downloads count as stored with the size they came with."""
    areas, watches, listing, metadata = (read_table(spark, base, t) for t in (
        "area_names", "watch_config", "dir_listing", "file_metadata"))
    listing = trig.with_downloads(listing, new.where(F.col("provenance") == sc.SCENE_PROVENANCE))
    checked = integ.validated(catalog.unionByName(new), listing, metadata)
    return checked, trig.selection_of(checked, areas, watches)


def _results(selected: DataFrame, planned: DataFrame, new: DataFrame) -> DataFrame:
    found = trig.watch_results(selected, planned).join(new.select("id", "filepath"), "id")
    return found.select("watch", "filepath", "area_name", "status_id", "n_triggered")


def ingest_and_watch(spark: SparkSession, base: str) -> DataFrame:
    """New files that a watch claims: status after their checks and how many runs each of them starts."""
    catalog = read_table(spark, base, "file_catalog")
    new = assign_ids(new_files(spark, base, catalog), "filepath", next_id(catalog)).select(*CATALOG_COLUMNS).checkpoint()
    _, selected = _watched(spark, base, catalog, new)
    return _results(selected, trig.plan_runs(selected, read_table(spark, base, "dag_runs")), new)


def ingest_and_watch_job(spark: SparkSession, base: str, out_root: str, job_time: datetime = JOB_TIME) -> bool:
    """The scheduled job: one commit ``arrivals/batch=T`` of the tables new_files, catalog, runs and results.

    It goes on from the latest catalog and run log of this job and of the watch job. A run that stopped has left nothing
    that readers see, and a rerun of a committed time does nothing; returns whether it wrote."""
    path = f"{out_root}/arrivals/batch={job_tag(job_time)}"
    if committed(spark, path):
        return False
    catalog = current_catalog(spark, base, out_root)
    new = assign_ids(new_files(spark, base, catalog), "filepath", 1).checkpoint()
    first = reserve_ids(spark, f"{out_root}/catalog_appends/reserved_ids", next_id(catalog), new.count())
    new = new.withColumn("id", F.col("id") + (first - 1)).select(*CATALOG_COLUMNS)
    checked, selected = _watched(spark, base, catalog, new)
    checked, selected = checked.select(*CATALOG_COLUMNS, "new_status").checkpoint(), selected.checkpoint()
    planned = trig.plan_runs(selected, run_log(spark, base, out_root)).checkpoint()
    return write_together({
        "new_files": new, "runs": trig.trigger_runs(planned), "results": _results(selected, planned, new),
        "catalog": trig.updated_of(checked, read_table(spark, base, "watch_config"), job_time),
    }, path, {"catalog": ["product_id"]})
