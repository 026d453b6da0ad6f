"""Footprints and their share of boxes, against shapes of known area and counted points."""

import os

import numpy as np
import pytest

from seagrid.operators import footprints as fp
from seagrid.sources.tables import SCHEMAS, read_table


def _inside(corners, points):
    """Whether each point lies in the convex polygon (counter-clockwise)."""
    ok = np.ones(len(points), bool)
    for a, b in zip(corners, np.roll(corners, -1, axis=0)):
        ok &= (b[0] - a[0]) * (points[:, 1] - a[1]) - (b[1] - a[1]) * (points[:, 0] - a[0]) >= -1e-12
    return ok


def test_hull_holds_all_points_and_consists_of_some():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 5, 50, 4000):
        points = rng.integers(0, 50, (n, 2)).astype(float) if n < 100 else rng.normal(size=(n, 2))
        corners = fp.hull(points)
        assert {tuple(c) for c in corners} <= {tuple(p) for p in points}
        assert len(corners) < 3 or _inside(corners, points).all()
    assert len(fp.hull(np.array([[0., 0.], [1., 1.], [3., 3.], [2., 2.]]))) == 2


def test_area_inside_a_box():
    triangle = np.array([[0., 0.], [4., 0.], [0., 4.]])
    assert fp.clipped_area(triangle, 0, 4, 4, 0) == pytest.approx(8)
    assert fp.clipped_area(triangle, 0, 1, 1, 0) == pytest.approx(1)
    assert fp.clipped_area(triangle, 1, 4, 4, 1) == pytest.approx(2)
    assert fp.clipped_area(triangle, 5, 9, 9, 5) == 0 == fp.clipped_area(triangle[:2], 0, 4, 4, 0)
    corners = fp.hull(np.random.default_rng(2).random((40, 2)))
    grid = np.stack(np.meshgrid(*[np.linspace(0.2005, 0.7995, 600)] * 2), -1).reshape(-1, 2)
    assert fp.clipped_area(corners, 0.2, 0.8, 0.8, 0.2) == pytest.approx(_inside(corners, grid).mean() * 0.36, abs=2e-3)


def test_many_polygons_at_once_give_the_areas_of_each():
    rng = np.random.default_rng(3)
    shapes = [fp.hull(np.round(rng.normal(0, 2, (n, 2)), places)) for n in (1, 2, 3, 9, 60) for places in (0, 9) for _ in range(9)]
    first = np.cumsum([0] + [len(s) for s in shapes[:-1]])
    for box in ((-1, 1, 1, -1), (-9, 9, 9, -9), (0, 2, 3, 1), (7, 9, 9, 7)):
        alone = [fp.clipped_area(s, *box)[0] for s in shapes]
        assert fp.clipped_area(np.concatenate(shapes), *box, first) == pytest.approx(alone, abs=1e-12)


def test_scenes_are_worked_on_in_batches(spark):
    """Most scenes are small, so no step may call Python once for each scene; null positions and lone pixels give no row."""
    rows = [(s, 26.0 + y, -83.0 + x, None, 0) for s in range(300) for x in (0, 1) for y in (0, 1)]
    rows += [(300, None, -82.0, None, 0), (300, 27.0, None, None, 0), (301, 27.0, -82.0, None, 0), (0, None, None, None, None)]
    found = fp.coverage(fp.footprints(spark.createDataFrame(rows, SCHEMAS["pixels"]).repartition(3)))
    plan = found._jdf.queryExecution().toString()
    assert "FlatMapGroups" not in plan and plan.count("MapInArrow") > 0
    shares = {(r.scene_id, r.area): r.share for r in found.collect()}
    assert shares == pytest.approx({(s, area): share for s in range(300) for area, share in (
        ("FL", 1 / 24), ("CHAR", 1 / 4), ("SEARCH", 1 / 64))})


def test_repeated_and_inner_pixels_change_nothing(spark, data_root):
    nan = float("nan")
    square = [(1, y, x, None, 0) for x in (-83.0, -81.0) for y in (26.0, 28.0)]
    odd = [(1, nan, -82.0, None, 0), (1, 95.0, -82.0, None, 0), (1, 27.0, 200.0, None, 0), (2, 25.0, -83.0, None, 0), (2, 26.0, -82.0, None, 0)]
    pixels = spark.createDataFrame(square + odd + square + [(1, 27.0, -82.0, None, 0)], SCHEMAS["pixels"])
    found = {(r.scene_id, r.area): r.share for r in fp.coverage(fp.footprints(pixels.repartition(4))).collect()}
    assert found == pytest.approx({(1, "FL"): 4 / 24, (1, "CHAR"): 3 / 4, (1, "PIN"): 0.5 / 3, (1, "SEARCH"): 4 / 64})
    assert fp.coverage(fp.footprints(pixels.where("scene_id = 3"))).count() == 0

    table = read_table(spark, os.path.join(data_root, "sf0.001"), "pixels")
    outlines = fp.footprints(table).toPandas()
    points = table.where("abs(lat) <= 90 and abs(lon) <= 180").toPandas().groupby("scene_id")
    assert len(outlines) == len(points)
    for row in outlines.itertuples():
        own = points.get_group(row.scene_id)[["lon", "lat"]].to_numpy()
        corners = np.column_stack([row.lons, row.lats])
        assert len(corners) < 3 or _inside(corners, own).all()
