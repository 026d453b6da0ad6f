"""Bicubic maps against a plain version over whole arrays, also across the edges of tiles."""

import datetime as dt
import math

import numpy as np
import pytest

from seagrid.functions.columns import metres
from seagrid.operators import resample as rs
from seagrid.sources.tables import SCHEMAS

REGION = ("FL", -84.0, 30.0, -83.9, 29.9)


def _pixel(gx, gy, value, flags=0):
    """A pixel in the middle of a cell of the common grid."""
    degrees = [math.degrees((g + 0.5) * rs.CELL_M / 6378137.0) for g in (gx, gy)]
    return (1, degrees[1], degrees[0], value, flags)


def test_weights_reproduce_parabolas():
    for shift in (0.0, 0.3, 0.5, 0.99):
        w = rs.cubic_weights(shift)
        for power in (0, 1, 2):
            assert sum(a * k ** power for a, k in zip(w, (-1, 0, 1, 2))) == pytest.approx(shift ** power)


def test_maps_equal_a_plain_version_across_tiles(spark):
    rng = np.random.default_rng(5)
    x, y = metres(REGION[1]) / rs.CELL_M, metres(REGION[2]) / rs.CELL_M - 1
    x0, y0 = math.floor(x), math.floor(y)
    grid = {(x0 + a, y0 - b): float(np.float32(rng.uniform(1, 9))) for a in range(-4, 44) for b in range(-4, 44) if rng.random() < 0.9}
    pixels = [_pixel(*g, v) for g, v in grid.items()] + [_pixel(x0 + 5, y0 - 5, 500.0, 2), _pixel(x0 + 6, y0 - 5, float("nan"))]
    catalog = [(1, 49, 12, dt.datetime(2024, 5, 1, 10), "/f", None, None, 1, None, None, None, None)]
    found = rs.bicubic_maps(spark.createDataFrame(pixels, SCHEMAS["pixels"]), spark.createDataFrame(catalog, SCHEMAS["file_catalog"]),
                            (REGION,), tile=7)
    across, down = rs.cubic_weights(x % 1), rs.cubic_weights(y % 1)
    want = {}
    for ix in range(math.ceil((metres(REGION[3]) - metres(REGION[1])) / rs.CELL_M)):
        for iy in range(math.ceil((metres(REGION[2]) - metres(REGION[4])) / rs.CELL_M)):
            gx, gy = x0 + ix, y0 - iy
            middle = grid.get((gx + (x % 1 >= 0.5), gy + (y % 1 >= 0.5)))
            if middle is not None:
                want[ix, iy] = sum(across[k + 1] * down[m + 1] * grid.get((gx + k, gy + m), middle)
                                   for k in (-1, 0, 1, 2) for m in (-1, 0, 1, 2))
    rows = found.collect()
    assert {(r.ix, r.iy): r.chl for r in rows} == pytest.approx(want) and len(rows) == len(want) > 1000
    assert {r.date for r in rows} == {dt.date(2024, 5, 1)}
    plan = found._jdf.queryExecution().toString()
    assert plan.count("REPARTITION_BY_COL") and "Python" not in plan


def test_cells_are_not_multiplied_and_lone_ones_keep_their_value(spark):
    """Work and memory follow the cells: none is copied for each of its 16 neighbours and summed up again."""
    x0, y0 = math.floor(metres(REGION[1]) / rs.CELL_M), math.floor(metres(REGION[2]) / rs.CELL_M - 1)
    pixels = [_pixel(x0 + a, y0 - b, 100.0) for a in range(5, 35, 5) for b in range(5, 35, 5)]  # 100 is just out of range
    catalog = [(1, 49, 12, dt.datetime(2024, 5, 1, 10), "/f", None, None, 1, None, None, None, None)]
    found = rs.bicubic_maps(spark.createDataFrame(pixels, SCHEMAS["pixels"]), spark.createDataFrame(catalog, SCHEMAS["file_catalog"]),
                            (REGION,))
    assert [r.valid for r in found.collect()] == [False] * 36
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # pixels to cells of a scene, then of a day
