"""Scene footprints: the convex hull of a scene's pixels, and how much of each map region it covers.

Every task reduces its pixels to one small hull per scene; the hull of these hulls is the scene's. So a scene with a
large share of all pixels is worked on by all tasks, and only corner points are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seagrid.operators.pixels import REGIONS

SEARCH_BOX = ("SEARCH", -86.0, 31.0, -78.0, 23.0)  # name, west, north, east, south
LEAST_SHARE = 1e-9
HELD_SCENES = 10_000  # hulls that a task keeps before it hands them on


def _begins(scene: np.ndarray) -> np.ndarray:
    """Where each scene's rows begin in a sorted column."""
    return np.flatnonzero(np.append(True, scene[1:] != scene[:-1])[:len(scene)])


def _outer(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which points are outside the octagon of their set's extreme points in eight directions: all others lie inside its hull.

    The sets follow each other; `first` has the first point of each."""
    x, y = np.ascontiguousarray(points.T)
    sizes = np.diff(first, append=len(x))
    corners = []
    for along in (x, x + y, y, y - x, -x, -x - y, -y, x - y):  # counter-clockwise
        extreme = np.flatnonzero(along == np.repeat(np.maximum.reduceat(along, first), sizes))
        corners.append(extreme[np.searchsorted(extreme, first)])
    inside, one_place = np.ones(len(x), bool), np.ones(len(first), bool)
    for a, b in zip(corners, corners[1:] + corners[:1]):
        dx, dy = x[b] - x[a], y[b] - y[a]
        same = (dx == 0) & (dy == 0)
        one_place &= same
        dx, dy, ax, ay, same = (np.repeat(v, sizes) for v in (dx, dy, x[a], y[a], same))
        inside &= (dx * (y - ay) - dy * (x - ax) > 0) | same
    return ~inside | np.repeat(one_place, sizes)


def hull(points: np.ndarray) -> np.ndarray:
    """Corners (x, y) of the convex hull, counter-clockwise; one or two points if all lie on a line."""
    ordered = sorted(set(map(tuple, points.tolist())))
    if len(ordered) < 3:
        return np.array(ordered)

    def chain(ordered: list[tuple[float, float]]) -> list[tuple[float, float]]:
        kept: list[tuple[float, float]] = []
        for p in ordered:
            while len(kept) > 1 and ((kept[-1][0] - kept[-2][0]) * (p[1] - kept[-2][1])
                                     <= (kept[-1][1] - kept[-2][1]) * (p[0] - kept[-2][0])):
                kept.pop()
            kept.append(p)
        return kept[:-1]

    return np.array(chain(ordered) + chain(ordered[::-1]))


def clipped_area(corners: np.ndarray, west: float, north: float, east: float, south: float, first=(0,)) -> np.ndarray:
    """Area of the part of each convex polygon inside a box. The polygons follow each other; `first` has their first corners.

    If every point of an outline that is outside the box moves to the nearest point of the box, the outline encloses just
    the part inside. So the area is a sum over edges, each cut where it crosses the lines of the box."""
    first, n = np.asarray(first, np.int64), len(corners)
    after = np.arange(1, n + 1)
    after[np.append(first[1:], n) - 1] = first
    (x, y), (dx, dy) = corners.T, (corners[after] - corners).T
    with np.errstate(divide="ignore", invalid="ignore"):  # an edge along a line of the box does not cross it
        cuts = np.stack([(west - x) / dx, (east - x) / dx, (south - y) / dy, (north - y) / dy])
    cuts = np.pad(np.sort(np.nan_to_num(cuts).clip(0, 1), axis=0), ((1, 1), (0, 0)), constant_values=((0, 1), (0, 0)))
    x, y = (x + cuts * dx).clip(west, east) - west, (y + cuts * dy).clip(south, north) - south
    twice = (x[:-1] * y[1:] - x[1:] * y[:-1]).sum(axis=0)
    return np.abs(np.bincount(np.repeat(np.arange(len(first)), np.diff(first, append=n)), twice, len(first))) / 2


def _outlines(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All corners of a batch of outlines, and where each outline begins."""
    lons, lats = batch.column("lons"), batch.column("lats")
    sizes = np.asarray(lons.value_lengths(), np.int64)
    return np.column_stack([lons.flatten(), lats.flatten()]), np.cumsum(sizes) - sizes


def footprints(pixels: DataFrame) -> DataFrame:
    """Corners of each scene's footprint: scene_id, lons, lats. Positions off the globe and NaN are left out."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            scene = np.asarray(batch.column("scene_id"))
            order = np.argsort(scene, kind="stable")
            scene, points = scene[order], np.column_stack([batch.column("lon"), batch.column("lat")])[order]
            outer = _outer(points, _begins(scene))
            scene, points = scene[outer], points[outer]
            first = _begins(scene)
            for key, own in zip(scene[first].tolist(), np.split(points, first[1:])):
                held[key] = hull(np.concatenate([held[key], own]) if key in held else own)
            if len(held) > HELD_SCENES:
                yield rows(held)
                held = {}
        yield rows(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            corners, first = _outlines(batch)
            yield rows(dict(zip(batch.column("scene_id").to_pylist(), map(hull, np.split(corners, first[1:])))))

    def rows(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, held.values())], dtype=np.int32)
        points = np.concatenate([np.zeros((0, 2)), *held.values()])
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), *[
            pa.ListArray.from_arrays(ends, np.ascontiguousarray(points[:, k])) for k in (0, 1)]], ["scene_id", "lons", "lats"])

    schema = "scene_id bigint, lons array<double>, lats array<double>"
    # NaN is greater than any number, so the limits leave it out.
    on_globe = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    parts = pixels.where(on_globe).select("scene_id", "lon", "lat").mapInArrow(reduce, schema).groupBy("scene_id").agg(
        F.collect_list(F.struct("lons", "lats")).alias("parts"))
    return parts.select("scene_id", F.flatten("parts.lons").alias("lons"), F.flatten("parts.lats").alias("lats")).mapInArrow(
        merge, schema)


def coverage(outlines: DataFrame, boxes=(*REGIONS, SEARCH_BOX)) -> DataFrame:
    """(scene_id, area, share of the box) for every footprint and box that overlap."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            corners, first = _outlines(batch)
            scene = np.asarray(batch.column("scene_id"))
            for name, west, north, east, south in boxes:
                share = clipped_area(corners, west, north, east, south, first) / ((east - west) * (north - south))
                found = share > LEAST_SHARE
                yield pa.RecordBatch.from_pydict({
                    "scene_id": scene[found], "area": pa.array([name] * int(found.sum()), pa.string()), "share": share[found]})

    return outlines.mapInArrow(measure, "scene_id bigint, area string, share double")
