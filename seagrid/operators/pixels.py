"""L2 pixel tables -> quality masking, region assignment, 300 m grid cells, daily L3 maps.

Regions are a fixed list of boxes, so a pixel's regions are found with an in-row filter over a
literal array (a Generate, no join). Cells are aggregated per scene first (sums and counts,
combined map-side), and only the much smaller per-scene cell table is joined with the catalog
to get the scene date, then re-aggregated per (region, date, cell). A scene holding a large share
of all pixels therefore never reaches a join or a single reducer as raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seagrid.functions.columns import metres, to_metres
from seagrid.functions.joins import bounded_broadcast

# Quality flag bits of l2_flags.
LAND, HIGLINT, CLDICE = 2, 8, 512
DROP_MASK = LAND | HIGLINT | CLDICE

# Region maps: name, west, north, east, south (degrees). Inside: west <= lon < east, south < lat <= north.
REGIONS = (
    ("FL", -84.0, 30.0, -80.0, 24.0),
    ("CHAR", -83.0, 27.5, -81.0, 25.5),
    ("FLBY", -82.0, 25.5, -80.0, 23.5),
    ("OKA", -81.0, 27.5, -79.5, 25.5),
    ("PIN", -83.5, 29.5, -82.0, 27.5),
)
CELL_M = 300.0
CHL_MIN, CHL_MAX = 0.001, 100.0
L3_PRODUCT = 50


def regions_bbox(regions=REGIONS) -> tuple[float, float, float, float]:
    """(west, south, east, north) of the box holding every region map."""
    return (min(r[1] for r in regions), min(r[4] for r in regions),
            max(r[3] for r in regions), max(r[2] for r in regions))


def kept(flags: Column | None = None, mask: int = DROP_MASK) -> Column:
    flags = F.col("l2_flags") if flags is None else flags
    return flags.isNotNull() & ((flags.bitwiseAND(F.lit(mask))) == 0)


def inside(lat: Column, lon: Column, west, north, east, south) -> Column:
    return (lon >= west) & (lon < east) & (lat > south) & (lat <= north)


def mask_pixels(pixels: DataFrame) -> DataFrame:
    """Per scene: pixels, pixels with each drop flag, null flags and kept pixels."""
    f = F.col("l2_flags")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return pixels.groupBy("scene_id").agg(
        F.count("*").alias("n_pixels"), n(f.bitwiseAND(F.lit(LAND)) != 0).alias("n_land"),
        n(f.bitwiseAND(F.lit(HIGLINT)) != 0).alias("n_glint"), n(f.bitwiseAND(F.lit(CLDICE)) != 0).alias("n_cloud"),
        n(f.isNull()).alias("n_null_flags"), n(kept()).alias("n_kept"))


def _regions_array(regions=REGIONS) -> Column:
    return F.array(*[F.struct(F.lit(r).alias("region"), F.lit(w).alias("west"), F.lit(n).alias("north"),
                              F.lit(e).alias("east"), F.lit(s).alias("south")) for r, w, n, e, s in regions])


# Up to this many region maps are tested per pixel against a literal list (no join at all); more
# are found through an equi-join on whole-degree bins, so the work per pixel stays constant.
INLINE_REGIONS = 32


def region_bins(spark, regions=REGIONS) -> DataFrame:
    """(_lat_bin, _lon_bin, r) for every whole-degree bin that a region box touches."""
    boxes = spark.range(1).select(F.explode(_regions_array(regions)).alias("r"))
    lat_bins = F.sequence(F.floor(F.col("r.south")).cast("int"), F.floor(F.col("r.north")).cast("int"))
    lon_bins = F.sequence(F.floor(F.col("r.west")).cast("int"), F.floor(F.col("r.east")).cast("int"))
    return (boxes.select("r", F.explode(lat_bins).alias("_lat_bin"))
            .select("r", "_lat_bin", F.explode(lon_bins).alias("_lon_bin")))


def with_regions(pixels: DataFrame, regions=REGIONS) -> DataFrame:
    """One row per (pixel, region containing it); columns of the region struct as ``r.*``.

    A pixel lies in one bin, and every region holding it touches that bin, so the binned join
    finds each (pixel, region) pair exactly once before the exact edge test."""
    lat, lon = F.col("lat"), F.col("lon")
    if len(regions) <= INLINE_REGIONS:
        # explode_outer plus a test on the generated column: a plain explode makes Spark infer a
        # non-empty filter that it pushes below, so the edge tests would run twice per pixel.
        hits = F.filter(_regions_array(regions),
                        lambda r: inside(lat, lon, r["west"], r["north"], r["east"], r["south"]))
        return pixels.select("*", F.explode_outer(hits).alias("r")).where(F.col("r").isNotNull())
    bins = bounded_broadcast(region_bins(pixels.sparkSession, regions))
    keyed = pixels.withColumn("_lat_bin", F.floor(lat).cast("int")).withColumn("_lon_bin", F.floor(lon).cast("int"))
    j = keyed.join(bins, ["_lat_bin", "_lon_bin"])
    r = F.col("r")
    return j.where(inside(lat, lon, r["west"], r["north"], r["east"], r["south"])).drop("_lat_bin", "_lon_bin")


def assign_regions(pixels: DataFrame, regions=REGIONS) -> DataFrame:
    """Per (scene, region): pixels inside and of those the kept ones."""
    r = with_regions(pixels.select("scene_id", "lat", "lon", "l2_flags"), regions)
    return r.groupBy("scene_id", F.col("r.region").alias("region")).agg(
        F.count("*").alias("n_inside"), F.sum(F.when(kept(), 1).otherwise(0)).cast("long").alias("n_kept"))


def clip_to_region(pixels: DataFrame, box=REGIONS[0]) -> DataFrame:
    """Per scene: pixels, pixels inside the box, and the bounds of the inside ones."""
    _, w, n, e, s = box
    ins = inside(F.col("lat"), F.col("lon"), w, n, e, s)
    return pixels.groupBy("scene_id").agg(
        F.count("*").alias("n_pixels"), F.sum(F.when(ins, 1).otherwise(0)).cast("long").alias("n_inside"),
        F.min(F.when(ins, F.col("lat"))).alias("min_lat"), F.max(F.when(ins, F.col("lat"))).alias("max_lat"),
        F.min(F.when(ins, F.col("lon"))).alias("min_lon"), F.max(F.when(ins, F.col("lon"))).alias("max_lon"))


def project_xy(lat: Column, lon: Column, west: Column, north: Column, cell: float = CELL_M) -> tuple[Column, Column]:
    """Cell indices on the equidistant cylindrical grid anchored at the region's NW corner."""
    ix = F.floor((to_metres(lon) - to_metres(west)) / F.lit(cell)).cast("int")
    iy = F.floor((to_metres(north) - to_metres(lat)) / F.lit(cell)).cast("int")
    return ix, iy


def scene_cells(pixels: DataFrame, regions=REGIONS, cell: float = CELL_M) -> DataFrame:
    """Per (scene, region, cell): count and chlorophyll sum of kept, valid pixels."""
    p = pixels.where(kept() & F.col("chlor_a").isNotNull() & ~F.isnan("chlor_a")).select(
        "scene_id", "lat", "lon", F.col("chlor_a").cast("double").alias("chl"))
    r = with_regions(p, regions)
    ix, iy = project_xy(F.col("lat"), F.col("lon"), F.col("r.west"), F.col("r.north"), cell)
    return (r.select("scene_id", F.col("r.region").alias("region"), ix.alias("ix"), iy.alias("iy"), "chl")
            .groupBy("scene_id", "region", "ix", "iy").agg(F.count("*").alias("n"), F.sum("chl").alias("s")))


def scene_dates(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("id").alias("scene_id"), F.to_date("date_time").alias("date")).where(
        F.col("date").isNotNull())


def combine_cells(cells: DataFrame) -> DataFrame:
    """(region, date, ix, iy, n, s) partial cells -> one row per cell with n and mean_chl."""
    agg = cells.groupBy("region", "date", "ix", "iy").agg(F.sum("n").alias("n"), F.sum("s").alias("_s"))
    return agg.select("region", "date", "ix", "iy", F.col("n").cast("long").alias("n"),
                      (F.col("_s") / F.col("n")).alias("mean_chl"))


def mosaic_grid(pixels: DataFrame, catalog: DataFrame, regions=REGIONS, cell: float = CELL_M) -> DataFrame:
    """Mean chlorophyll per (region, scene date, cell of 300 m); scenes of one date are combined.

    The catalog is first cut down to the scenes that have pixels (a semi join on the distinct
    scene ids, a one-column scan of the pixels), so the date table is one row per scene and can
    be broadcast to the per-scene cells instead of shuffling them by scene."""
    scenes = pixels.select("scene_id").distinct()
    dates = scene_dates(catalog).join(scenes, "scene_id", "left_semi")
    return combine_cells(scene_cells(pixels, regions, cell).join(dates, "scene_id"))


def valid_range(value: Column, low: float = CHL_MIN, high: float = CHL_MAX) -> Column:
    """The value when strictly inside (low, high), else NaN (null and NaN give NaN too)."""
    inside_range = F.coalesce((value > low) & (value < high), F.lit(False))
    return F.when(inside_range, value).otherwise(F.lit(float("nan")))


def range_checked(cells: DataFrame) -> DataFrame:
    """chl = mean_chl inside (0.001, 100), else NaN; valid = chl is not NaN."""
    return cells.withColumn("chl", valid_range(F.col("mean_chl"))).withColumn("valid", ~F.isnan("chl"))


def existing_l3(catalog: DataFrame, areas: DataFrame, regions=REGIONS) -> DataFrame:
    """(region, date) pairs whose L3 product is already catalogued for the region's area."""
    names = F.create_map(*[x for r in regions for x in (F.lit(r[0].lower()), F.lit(r[0]))])
    region_areas = bounded_broadcast(areas.select(F.col("id").alias("area_id"),
                                                  names[F.col("short_name")].alias("region"))
                                     .where(F.col("region").isNotNull()))
    return (catalog.where(F.col("product_id") == L3_PRODUCT).select("area_id", F.to_date("date_time").alias("date"))
            .join(region_areas, "area_id").select("region", "date").distinct())


def region_area_ids(areas: DataFrame, regions=REGIONS) -> DataFrame:
    names = F.create_map(*[x for r in regions for x in (F.lit(r[0].lower()), F.lit(r[0]))])
    return areas.select(names[F.col("short_name")].alias("region"), F.col("id").alias("area_id")).where(
        F.col("region").isNotNull())


def make_l3(pixels: DataFrame, catalog: DataFrame, areas: DataFrame, regions=REGIONS) -> DataFrame:
    """Range-checked cells of the (region, date) maps not yet catalogued."""
    cells = range_checked(mosaic_grid(pixels, catalog, regions))
    todo = cells.join(existing_l3(catalog, areas, regions), ["region", "date"], "left_anti")
    return todo.select("region", "date", "ix", "iy", "n", "chl", "valid")


def grid_size(regions=REGIONS) -> DataFrame | list:
    """(region, n_grid) of each region's full grid."""
    out = []
    for r, w, n, e, s in regions:
        nx = math.ceil((metres(e) - metres(w)) / CELL_M)
        ny = math.ceil((metres(n) - metres(s)) / CELL_M)
        out.append((r, nx * ny))
    return out


def l3_coverage(cells: DataFrame, regions=REGIONS) -> DataFrame:
    """Per (region, date): cells with data, valid cells, grid size and valid share."""
    sizes = F.create_map(*[x for r, g in grid_size(regions) for x in (F.lit(r), F.lit(g))])
    agg = cells.groupBy("region", "date").agg(F.count("*").alias("n_cells"),
                                              F.sum(F.col("valid").cast("long")).alias("n_valid"))
    g = sizes[F.col("region")].cast("long")
    return agg.select("region", "date", "n_cells", "n_valid", g.alias("n_grid"),
                      (F.col("n_valid") / g).cast("double").alias("coverage"))


def daily_values(cells: DataFrame) -> DataFrame:
    """Mean chlorophyll over the valid cells of each region and date (NaN without any), with the numbers of cells."""
    return cells.groupBy("region", "date").agg(
        F.coalesce(F.avg(F.when(F.col("valid"), F.col("chl"))), F.lit(float("nan"))).alias("value"),
        F.count("*").alias("n_cells"), F.sum(F.col("valid").cast("long")).alias("n_valid"))


def region_daily_means(cells: DataFrame) -> DataFrame:
    """Daily regional mean chlorophyll over valid cells as metric points."""
    return daily_values(cells).select(
        F.concat(F.lit("regions."), F.lower("region"), F.lit(".l3.chlor_a")).alias("metric"),
        F.col("date").cast("timestamp").alias("ts"), "value", "n_cells", "n_valid")


def region_series(daily: DataFrame) -> DataFrame:
    """Daily values with the climatology of their calendar month and the anomaly: region, date, mean, climatology, anomaly.

    The climatology is the mean over all days of that month in any year, each day weighing the same, cloudy ones left
    out. Where there is nothing to compare with, values are NaN, never null."""
    nan = F.lit(float("nan"))
    month = F.month("date").alias("_month")
    usual = daily.where(~F.isnan("value")).groupBy("region", month).agg(F.avg("value").alias("climatology"))
    rows = daily.select("region", "date", month, F.col("value").alias("mean")).join(usual, ["region", "_month"], "left")
    climatology = F.coalesce("climatology", nan)
    return rows.select("region", "date", "mean", climatology.alias("climatology"),
                       (F.col("mean") - climatology).alias("anomaly"))


def weekly_composites(daily: DataFrame) -> DataFrame:
    """Weekly maps from daily cells (region, date, ix, iy, mean_chl): region, week (its Monday), ix, iy, n_days, mean,
    normal and anomaly.

    Days weigh the same within a week. A cell's normal is the mean of its weeks that begin in the same calendar month of
    any year."""
    place = ["region", "ix", "iy"]
    valid = daily.where((F.col("mean_chl") > CHL_MIN) & (F.col("mean_chl") < CHL_MAX))
    weeks = valid.groupBy(*place, F.trunc("date", "week").alias("week")).agg(
        F.count("*").alias("n_days"), F.avg("mean_chl").alias("mean")).withColumn("_month", F.month("week"))
    normal = weeks.groupBy(*place, "_month").agg(F.avg("mean").alias("normal"))
    anomaly = F.col("mean") - F.col("normal")
    return weeks.join(normal, [*place, "_month"]).select(
        "region", "week", "ix", "iy", "n_days", "mean", "normal",
        F.when(F.abs(anomaly) < 1e-9, 0.0).otherwise(anomaly).alias("anomaly"))
