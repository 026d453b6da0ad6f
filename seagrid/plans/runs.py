"""Jobs over started processing runs: carrying them out, finding those that failed, and what has to be remade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.operators import logs as lg
from seagrid.operators import pixels as px
from seagrid.operators import runs as rn
from seagrid.sinks.catalog import append_catalog, batch_name, catalog_with_appends
from seagrid.sinks.store import committed_path, read_once, write_once
from seagrid.sources.tables import read_pixels, read_table


def failed_runs(spark: SparkSession, base: str) -> DataFrame:
    """Started runs whose products never arrived, with the known errors in their logs, so that they can be restarted."""
    runs, catalog, areas, rules, logs = (read_table(spark, base, t) for t in (
        "dag_runs", "file_catalog", "area_names", "rule_files", "task_logs"))
    return rn.failed_runs(runs, catalog, areas, lg.read_log_rules(rules), logs)


def stale_products(spark: SparkSession, base: str) -> DataFrame:
    """Products made before their newest input arrived, and in which order to remake them."""
    return rn.stale_products(read_table(spark, base, "file_catalog"))


def _work(spark: SparkSession, base: str, catalog: DataFrame) -> DataFrame:
    return rn.chl_run_work(read_table(spark, base, "dag_runs"), catalog, read_table(spark, base, "area_names")).checkpoint()


def run_chl_maps(spark: SparkSession, base: str) -> DataFrame:
    """What carrying out the started chlorophyll runs gives: outcome, scene and size of each run's map."""
    work = _work(spark, base, read_table(spark, base, "file_catalog"))
    return rn.chl_run_results(work, rn.chl_map_cells(work, read_pixels(spark, base, bbox=px.regions_bbox())))


def run_chl_maps_job(spark: SparkSession, base: str, out_root: str, tag: str) -> DataFrame:
    """Make and register the map of every started run that has none; returns the runs' outcomes.

    ``chl_runs/batch=T`` is the ledger of the work found, ``chl_maps/batch=T`` holds the cells, a folder per scene and
    region, whose path the catalog row of the map carries. Each step is committed before the next: a rerun of the same tag
    goes on where the last one stopped, and later tags find the maps catalogued."""
    appends, batch = f"{out_root}/catalog_appends", batch_name("chl_maps", tag)
    ledger, maps = f"{out_root}/chl_runs/batch={tag}", f"{out_root}/chl_maps/batch={tag}"
    catalog = catalog_with_appends(spark, read_table(spark, base, "file_catalog"), appends, exclude=(batch,))
    write_once(_work(spark, base, catalog), ledger)
    work = read_once(spark, ledger)
    write_once(rn.chl_map_cells(work, read_pixels(spark, base, bbox=px.regions_bbox())), maps, ["l2_id", "region"])
    cells = read_once(spark, maps, "ix int, iy int, n bigint, chl double, valid boolean, l2_id bigint, region string")
    made = work.where("outcome IS NULL").join(cells.select("l2_id", "region").distinct(), ["l2_id", "region"])
    append_catalog(spark, made.select(
        F.lit(px.L3_PRODUCT).alias("product_id"), "area_id", F.col("execution_date").alias("date_time"),
        F.concat(F.lit(f"{committed_path(spark, maps)}/l2_id="), F.col("l2_id").cast("string"), F.lit("/region="), "region")
        .alias("filepath"), F.lit(1).alias("status_id"), F.lit(rn.MAP_PROVENANCE).alias("provenance")), catalog, appends, batch)
    return rn.chl_run_results(work, cells)
