"""Ingest jobs: scene names and drop directories registered in the catalog.

The ``(spark, base)`` functions return the per-file decisions. The ``*_job`` functions also
append the loaded rows to the catalog as one write-once batch per run tag; the catalog they
check against is the base table plus committed batches of other tags, so a rerun of the same
tag after a stop re-derives the same batch and never registers a file twice.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from seagrid.operators import ingest as ing
from seagrid.operators import scenes as sc
from seagrid.sinks.catalog import append_catalog, batch_name, catalog_with_appends
from seagrid.sources.tables import read_table


def parse_scene_name(spark, base):
    return sc.scene_fields(read_table(spark, base, "scene_files"))


def search_scenes(spark, base):
    return sc.search_scenes(read_table(spark, base, "scene_files"))


def scene_gaps(spark, base):
    return sc.scene_gaps(read_table(spark, base, "scene_files"))


def match_file_pattern(spark, base):
    """Downloaded files whose names match the Sentinel-3 A/B L1 scene globs."""
    return sc.match_file_pattern(read_table(spark, base, "scene_files")).select("name", "size")


def map_satellite_product(spark, base):
    """Catalog product of each parsed L1 scene, by its satellite letter."""
    p = sc.parse_scene_name(sc.match_file_pattern(read_table(spark, base, "scene_files")).select("name"))
    return p.where("matched").select("name", "sat_id", sc.map_satellite_product(F.col("sat_id")).alias("product_id"))


def reject_identical(spark, base):
    """Drop-directory files a load may register: content not already held by the catalog."""
    matched = ing.match_loads(read_table(spark, base, "dir_listing"), ing.load_table(spark))
    return ing.reject_identical(matched, read_table(spark, base, "file_catalog")).select("path", "content_hash")


def ingest_scenes(spark, base):
    return sc.ingest_scenes(read_table(spark, base, "scene_files"), read_table(spark, base, "file_catalog"))


def ingest_directory(spark, base):
    return ing.ingest_directory(read_table(spark, base, "dir_listing"), read_table(spark, base, "file_catalog"),
                                ing.load_table(spark))


def ingest_scenes_job(spark, base, out_root: str, tag: str):
    """Register both satellites' new L1 scenes as one catalog append (one batch per ``tag``)."""
    root = f"{out_root}/catalog_appends"
    batch = batch_name("scenes", tag)
    catalog = catalog_with_appends(spark, read_table(spark, base, "file_catalog"), root, exclude=(batch,))
    cand = sc.scene_candidates(read_table(spark, base, "scene_files"), catalog)
    loads = [cand.where((F.col("outcome") == "loaded") & (F.col("sat_id") == s)) for s in sc.SCENE_PRODUCTS]
    rows = sc.union_loads(*loads).drop("outcome", "sat_id")
    wrote = append_catalog(spark, rows, catalog, root, batch)
    return cand.drop("sat_id"), wrote


def ingest_directory_job(spark, base, out_root: str, tag: str):
    """Register loaded drop-directory files as one catalog append (one batch per ``tag``)."""
    root = f"{out_root}/catalog_appends"
    batch = batch_name("directory", tag)
    catalog = catalog_with_appends(spark, read_table(spark, base, "file_catalog"), root, exclude=(batch,))
    result = ing.ingest_directory(read_table(spark, base, "dir_listing"), catalog, ing.load_table(spark))
    rows = (result.where(F.col("outcome") == "loaded")
            .select(F.col("path").alias("filepath"), "product_id", "area_id", "date_time", "multihash",
                    "n_bytes", "status_id", "provenance"))
    wrote = append_catalog(spark, rows, catalog, root, batch)
    return result, wrote
