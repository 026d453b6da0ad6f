"""Bicubic resampling of pixels onto the region maps.

Pixels are first averaged on one grid for all regions, anchored at longitude and latitude 0. A map's cells lie at the
same distance from that grid's cells everywhere, so a map needs one set of 4 x 4 weights. Cells are dealt out in square
tiles that carry a border of their neighbours' cells; each tile is then worked out where it lies, without another shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seagrid.functions.columns import metres, to_metres
from seagrid.operators.pixels import CELL_M, REGIONS, kept, range_checked, scene_dates

TILE = 60  # cells along a tile's edge; with its border a tile has fewer than the 4096 rows that a window keeps at hand
ROW = 1 << 20  # more than a map has cells from west to east
SHARPNESS = -0.5  # of the cubic kernel; with this value it reproduces straight lines and parabolas


def cubic_weights(shift: float) -> list[float]:
    """Weights of the cells at -1, 0, 1 and 2 for a place `shift` (0 to 1) behind cell 0; they add up to 1."""
    a = SHARPNESS

    def weight(x: float) -> float:
        x = abs(x)
        return ((a + 2) * x - (a + 3)) * x * x + 1 if x <= 1 else ((x - 5) * x + 8) * x * a - 4 * a

    return [weight(k - shift) for k in (-1, 0, 1, 2)]


def common_cells(pixels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean chlorophyll of kept pixels per date and cell of the common grid: date, gx (east), gy (north), value."""
    rows = pixels.where(kept() & F.col("chlor_a").isNotNull() & ~F.isnan("chlor_a"))
    cells = rows.groupBy("scene_id", F.floor(to_metres(F.col("lon")) / CELL_M).alias("gx"),
                         F.floor(to_metres(F.col("lat")) / CELL_M).alias("gy")).agg(
        F.count("*").alias("n"), F.sum(F.col("chlor_a").cast("double")).alias("s"))
    return cells.join(scene_dates(catalog), "scene_id").groupBy("date", "gx", "gy").agg(
        (F.sum("s") / F.sum("n")).alias("value"))


def _stencil(region: tuple) -> Column:
    """How a region's map lies on the common grid: corner, size in cells, and the weights of a cell's 4 x 4 neighbours.

    A place lies in neighbour 0 or 1, the middle. Where it is 1, that axis is taken mirrored (`east` or `north` is -1): all
    maps then have their neighbours at -1 to 2 from the middle."""
    name, west, north, east, south = region
    x, y = metres(west) / CELL_M, metres(north) / CELL_M - 1
    across, down = cubic_weights(x % 1), cubic_weights(y % 1)
    mirrored = x % 1 >= 0.5, y % 1 >= 0.5
    across, down = across[::-1] if mirrored[0] else across, down[::-1] if mirrored[1] else down
    return F.struct(F.lit(name).alias("region"), F.lit(math.floor(x)).alias("x"), F.lit(math.floor(y)).alias("y"),
                    F.lit(math.ceil((metres(east) - metres(west)) / CELL_M)).alias("width"),
                    F.lit(math.ceil((metres(north) - metres(south)) / CELL_M)).alias("height"),
                    F.lit(-1 if mirrored[0] else 1).alias("east"), F.lit(-1 if mirrored[1] else 1).alias("north"),
                    F.array(*[F.lit(a * b) for b in down for a in across]).alias("weights"))


def bicubic_maps(pixels: DataFrame, catalog: DataFrame, regions=REGIONS, tile: int = TILE) -> DataFrame:
    """Daily maps by bicubic resampling: region, date, ix, iy, chl and valid, on the same cells as the averaged maps.

    A cell has a value where the common grid has one at its middle; neighbours without data count as having that value.
    Values outside the valid range are NaN."""
    stencils = F.array(*[_stencil(r) for r in regions])
    cells = common_cells(pixels, catalog).select("*", F.explode(stencils).alias("r"))
    # Place on the map of the cell that has this one as its neighbour 0; ix runs east, iy south.
    x, y = F.col("gx") - F.col("r.x"), F.col("r.y") - F.col("gy")
    cells = cells.select("date", "value", F.col("r.region").alias("region"), "r.width", "r.height", x.alias("x"),
                         y.alias("y")).where("x BETWEEN -1 AND width + 1 AND y BETWEEN -2 AND height")

    def tiles(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / tile), F.floor(high / tile)))

    key = ["region", "date", "tx", "ty"]
    dealt = cells.select("*", tiles(F.col("x") - 2, F.col("x") + 1).alias("tx")).select(
        "*", tiles(F.col("y") - 1, F.col("y") + 2).alias("ty")).select(*key, "x", "y", "value").repartition(*key)
    settings = F.create_map(*[c for r in regions for c in (F.lit(r[0]), _stencil(r))])
    r = settings[F.col("region")]
    # One number for both places, so that each neighbour is a fixed step away.
    placed = dealt.withColumn("at", F.col("x") * r["east"] - F.col("y") * r["north"] * ROW)
    order = Window.partitionBy(*key).orderBy("at")
    steps = [m * ROW + k for m in (-1, 0, 1, 2) for k in (-1, 0, 1, 2)]
    near = placed.select("*", *[F.max("value").over(order.rangeBetween(d, d)).alias(f"near{i}") for i, d in enumerate(steps) if d])
    own = near.withColumn("r", r).withColumn("ix", F.col("x") - (F.col("r.east") < 0).cast("int")).withColumn(
        "iy", F.col("y") + (F.col("r.north") < 0).cast("int")).where(
        (F.floor(F.col("ix") / tile) == F.col("tx")) & (F.floor(F.col("iy") / tile) == F.col("ty"))).where(
        "ix >= 0 AND ix < r.width AND iy >= 0 AND iy < r.height")
    # Differences from the middle: a cell without neighbours, or with equal ones, keeps its value to the last digit.
    more = sum(F.col("r.weights")[i] * F.coalesce(F.col(f"near{i}") - F.col("value"), F.lit(0.0)) for i, d in enumerate(steps) if d)
    return range_checked(own.withColumn("mean_chl", F.col("value") + more)).select(
        "region", "date", F.col("ix").cast("int").alias("ix"), F.col("iy").cast("int").alias("iy"), "chl", "valid")
