"""Sources over files in storage: directory listings, text files as numbered lines, task log
trees, GeoJSON search areas and XML region maps.

The archive tables (``tables.py``) are what these produce when the raw files are loaded: a
listing like ``dir_listing``, lines like ``series_lines`` / ``buoy_lines`` / ``task_logs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.functions.joins import CONFIG_ROW_LIMIT
from seagrid.session import configure
from seagrid.sinks.store import hadoop_fs


def list_files(spark: SparkSession, root: str, glob: str = "*", recursive: bool = True,
               with_hash: bool = False) -> DataFrame:
    """(path, length, modification_time[, content_hash]) of the files under ``root`` whose name
    matches ``glob``.

    File contents are not read unless ``with_hash`` is set (then content_hash = 'sha256:' + hex
    digest of the bytes): the binary-file source prunes the content column. File scans skip
    zero-length files, so those are taken from the file index the scan was planned from (which
    Spark keeps on the driver anyway) and stated with length 0 and their modification time."""
    configure(spark)
    src = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", str(recursive).lower()).load(root))
    path = F.regexp_replace("path", r"^file:(//)?", "")
    cols = [path.alias("path"), F.col("length").cast("long").alias("length"),
            F.col("modificationTime").alias("modification_time")]
    if with_hash:
        cols.append(F.concat(F.lit("sha256:"), F.sha2("content", 256)).alias("content_hash"))
    found = src.select(*cols)
    indexed = spark.createDataFrame([(p,) for p in src.inputFiles()], "path string").select(path.alias("path"))
    empty = indexed.join(found.select("path"), "path", "left_anti")
    empty_rows = [(p, 0, _mtime(spark, p)) for p in (r[0] for r in empty.toLocalIterator())]
    if not empty_rows:
        return found
    extra = spark.createDataFrame(empty_rows, "path string, length bigint, modification_time timestamp")
    if with_hash:
        extra = extra.withColumn("content_hash", F.concat(F.lit("sha256:"), F.sha2(F.lit(b""), 256)))
    return found.unionByName(extra)


def _mtime(spark: SparkSession, path: str) -> dt.datetime:
    fs, jpath = hadoop_fs(spark, path)
    ms = fs.getFileStatus(jpath).getModificationTime()
    return dt.datetime.fromtimestamp(ms / 1000.0, tz=dt.timezone.utc)


def read_text_lines(spark: SparkSession, paths: str | list[str], recursive: bool = False,
                    name_glob: str | None = None) -> DataFrame:
    """(path, line_no, line) of text files, line numbers 1-based and exact.

    Large files are read in splits by many tasks. Each split's lines arrive in file order, so a
    line's number is its position inside the split plus the lines of the file's earlier splits;
    the per-split counts (one row per split) give those offsets. No file is gathered into one
    task."""
    configure(spark)
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    df = reader.text(paths if isinstance(paths, list) else [paths])
    tagged = df.select(F.regexp_replace(F.col("_metadata.file_path"), r"^file:", "").alias("path"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_mid"), F.col("value").alias("line"))
    blocks = tagged.groupBy("path", "_block").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    j = tagged.join(blocks, ["path", "_block"])
    line_no = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return j.select("path", line_no.alias("line_no"), "line")


# Log tree layout: {root}/{dag_id}/{task_id}/{run}/{try_number}.log
LOG_PATH_RE = r"/([^/]+)/([^/]+)/([^/]+)/(\d+)\.log$"


def read_logs(spark: SparkSession, root: str) -> DataFrame:
    """Task log lines (dag_id, task_id, run, try_number, line_no, line) of a log tree.

    The tree is listed recursively rather than by a path pattern, since run folders are named by
    ISO times whose colons a path pattern cannot hold."""
    lines = read_text_lines(spark, root, recursive=True, name_glob="*.log")
    p = F.col("path")
    return lines.where(p.rlike(LOG_PATH_RE)).select(
        F.regexp_extract(p, LOG_PATH_RE, 1).alias("dag_id"), F.regexp_extract(p, LOG_PATH_RE, 2).alias("task_id"),
        F.regexp_extract(p, LOG_PATH_RE, 3).alias("run"),
        F.regexp_extract(p, LOG_PATH_RE, 4).cast("int").alias("try_number"), "line_no", "line")


def read_area_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Bounding box (name, west, south, east, north) of each GeoJSON polygon feature's outer ring."""
    configure(spark)
    df = spark.read.option("multiLine", "true").json(path)
    feats = (df.select(F.explode("features").alias("f")).select("f.*") if "features" in df.columns else df)
    name = F.col("properties.name") if "properties" in feats.columns else F.lit(None).cast("string")
    ring = F.get(F.col("geometry.coordinates"), 0)
    lons = F.transform(ring, lambda pt: F.get(pt, 0))
    lats = F.transform(ring, lambda pt: F.get(pt, 1))
    return feats.select(name.alias("name"), F.array_min(lons).alias("west"), F.array_min(lats).alias("south"),
                        F.array_max(lons).alias("east"), F.array_max(lats).alias("north"))


# Region map files: map_{REGION}_*.xml, one <parameters> element with the bounds and pixel size.
REGION_FILE_RE = r"map_([^_/]+)_[^/]*\.xml$"


def read_region_maps(spark: SparkSession, path: str) -> DataFrame:
    """(region, west, north, east, south, px) of the region map files under ``path``."""
    configure(spark)
    df = spark.read.format("xml").option("rowTag", "parameters").load(path)
    return (df.where(F.col("westBound").isNotNull())
            .select(F.regexp_extract(F.col("_metadata.file_path"), REGION_FILE_RE, 1).alias("region"),
                    F.col("westBound").cast("double").alias("west"), F.col("northBound").cast("double").alias("north"),
                    F.col("eastBound").cast("double").alias("east"), F.col("southBound").cast("double").alias("south"),
                    F.col("pixelSizeX").cast("double").alias("px")))


def region_list(maps: DataFrame) -> tuple:
    """Region maps as the (region, west, north, east, south) tuples the gridding takes.

    Region maps are configuration; more than ``CONFIG_ROW_LIMIT`` of them is refused rather
    than brought to the driver."""
    rows = maps.select("region", "west", "north", "east", "south").limit(CONFIG_ROW_LIMIT + 1).collect()
    if len(rows) > CONFIG_ROW_LIMIT:
        raise ValueError(f"more than {CONFIG_ROW_LIMIT} region maps")
    return tuple(tuple(r) for r in sorted(rows))
