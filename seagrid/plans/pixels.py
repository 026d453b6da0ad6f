"""Pixel and L3 jobs over an archive folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from seagrid.operators import footprints as fp
from seagrid.operators import pixels as px
from seagrid.operators import resample as rs
from seagrid.sinks.catalog import append_catalog, batch_name, catalog_with_appends
from seagrid.sinks.store import committed_path, read_committed, read_once, write_next, write_once
from seagrid.sources.tables import read_pixels as read_pixels_of
from seagrid.sources.tables import read_table

WEEKLY_CELL_M = 1000.0


def _pixels(spark, base):
    """All pixels (for per-scene counts)."""
    return read_pixels_of(spark, base)


def _region_pixels(spark, base):
    """Pixels inside the box around all region maps; the box reaches the Parquet scan."""
    return read_pixels_of(spark, base, bbox=px.regions_bbox())


def read_pixels(spark, base):
    return _region_pixels(spark, base)


def mask_pixels(spark, base):
    return px.mask_pixels(_pixels(spark, base))


def assign_regions(spark, base):
    return px.assign_regions(_region_pixels(spark, base))


def clip_to_region(spark, base):
    return px.clip_to_region(_pixels(spark, base))


def scene_footprints(spark, base):
    """Which scenes cover the search area and the map regions, and how much of each."""
    return fp.coverage(fp.footprints(_pixels(spark, base)))


def mosaic_grid(spark, base):
    return px.mosaic_grid(_region_pixels(spark, base), read_table(spark, base, "file_catalog"))


def valid_range(spark, base):
    """Grid cells with their mean checked against the valid chlorophyll range."""
    return px.range_checked(mosaic_grid(spark, base)).select("region", "date", "ix", "iy", "mean_chl", "chl",
                                                             "valid")


def bicubic_maps(spark, base):
    """Daily maps by bicubic resampling instead of cell means."""
    return rs.bicubic_maps(_region_pixels(spark, base), read_table(spark, base, "file_catalog"))


def make_l3(spark, base):
    return px.make_l3(_region_pixels(spark, base), read_table(spark, base, "file_catalog"),
                      read_table(spark, base, "area_names"))


def _all_cells(spark, base):
    return px.range_checked(mosaic_grid(spark, base))


def l3_coverage(spark, base):
    return px.l3_coverage(_all_cells(spark, base))


def region_daily_means(spark, base):
    return px.region_daily_means(_all_cells(spark, base))


def weekly_composites(spark, base):
    """Weekly chlorophyll maps of 1 km cells with their anomaly, in which cloud gaps of single days close."""
    return px.weekly_composites(px.mosaic_grid(_region_pixels(spark, base), read_table(spark, base, "file_catalog"),
                                               cell=WEEKLY_CELL_M))


def weekly_composites_job(spark, base, out_root: str) -> str:
    """Store the weekly maps by region and week as the next version; readers of the latest one never see a map twice."""
    return write_next(weekly_composites(spark, base), f"{out_root}/weekly_composites", "version", ["region", "week"])


def build_region_series(spark, base):
    """Each region's daily chlorophyll with the climatology of its calendar month and the anomaly."""
    return px.region_series(px.daily_values(_all_cells(spark, base)))


def build_region_series_job(spark, base, out_root: str, tag: str) -> str:
    """Write the regional series as text files in the form of the station series, one per region; returns their folder.

    The files have a header and the columns time (unix seconds), mean, climatology and anomaly, by time."""
    path = f"{out_root}/region_series/batch={tag}"
    rows = build_region_series(spark, base).select(
        "region", F.unix_timestamp(F.col("date").cast("timestamp")).alias("time"), "mean", "climatology", "anomaly")
    write_once(rows.repartition("region").sortWithinPartitions("region", "time"), path, ["region"], "csv", header="true")
    return committed_path(spark, path)


def make_l3_job(spark, base, out_root: str, tag: str) -> dict:
    """Daily L3 maps: skip existing, write cells by region and date, register new maps.

    Cells go to ``l3/batch=T`` partitioned by region and date; one product-50 catalog row per new
    (region area, date) goes to the catalog appends, with the folder of the map's cells as its path. The catalog checked for
    existing maps includes earlier committed appends, so no map is written twice; a rerun of the
    same tag re-derives the same output and skips committed folders.
    """
    appends = f"{out_root}/catalog_appends"
    batch = batch_name("l3", tag)
    catalog = catalog_with_appends(spark, read_table(spark, base, "file_catalog"), appends, exclude=(batch,))
    areas = read_table(spark, base, "area_names")
    cells_path = f"{out_root}/l3/batch={tag}"
    write_once(px.make_l3(_region_pixels(spark, base), catalog, areas), cells_path, ["region", "date"])
    written = read_once(spark, cells_path)
    maps = written.select("region", "date").distinct().join(px.region_area_ids(areas), "region")
    rows = maps.select(
        F.lit(px.L3_PRODUCT).alias("product_id"), "area_id", F.col("date").cast("timestamp").alias("date_time"),
        F.concat(F.lit(f"{committed_path(spark, cells_path)}/region="), "region", F.lit("/date="),
                 F.col("date").cast("string")).alias("filepath"),
        F.lit(1).alias("status_id"), F.lit("l3_map_v1").alias("provenance"))
    wrote = append_catalog(spark, rows, catalog, appends, batch)
    return {"cells": cells_path, "catalog_rows": wrote}


def registered_maps(spark, out_root: str):
    return read_committed(spark, f"{out_root}/l3", "batch")
