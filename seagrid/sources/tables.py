"""Archive tables as Parquet, one file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.session import configure

CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("filepath", T.StringType()),
    T.StructField("multihash", T.StringType()),
    T.StructField("n_bytes", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("last_processed", T.TimestampType()),
    T.StructField("proc_counter", T.LongType()),
    T.StructField("last_ipfs_host", T.StringType()),
    T.StructField("provenance", T.StringType()),
])

CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

SCHEMAS = {
    "file_catalog": CATALOG_SCHEMA,
    "area_names": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("short_name", T.StringType())]),
    "watch_config": T.StructType([
        T.StructField("watch", T.StringType()),
        T.StructField("product_ids", T.ArrayType(T.IntegerType())),
        T.StructField("dags", T.ArrayType(T.StringType())),
        T.StructField("area_names", T.ArrayType(T.StringType()))]),
    "dir_listing": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("content_hash", T.StringType())]),
    "file_metadata": T.StructType([
        T.StructField("filepath", T.StringType()), T.StructField("info", T.StringType())]),
    "dag_runs": T.StructType([
        T.StructField("dag_id", T.StringType()), T.StructField("execution_date", T.TimestampType()),
        T.StructField("run_id", T.StringType())]),
    "series_lines": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType())]),
    "buoy_lines": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType())]),
    "task_logs": T.StructType([
        T.StructField("dag_id", T.StringType()), T.StructField("task_id", T.StringType()),
        T.StructField("run", T.StringType()), T.StructField("try_number", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]),
    "rule_files": T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())]),
    "scene_files": T.StructType([
        T.StructField("name", T.StringType()), T.StructField("size", T.LongType()),
        T.StructField("fetched_at", T.TimestampType())]),
    "pixels": T.StructType([
        T.StructField("scene_id", T.LongType()), T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()), T.StructField("chlor_a", T.FloatType()),
        T.StructField("l2_flags", T.LongType())]),
    "series_config": T.StructType([
        T.StructField("config", T.StringType()), T.StructField("roi", T.StringType()),
        T.StructField("directory", T.StringType()), T.StructField("subregions", T.ArrayType(T.StringType())),
        T.StructField("product_formats", T.ArrayType(T.StringType())),
        T.StructField("file_format", T.StringType()), T.StructField("metric_format", T.StringType())]),
    "catalog_versions": T.StructType([
        T.StructField("version", T.LongType()), T.StructField("id", T.LongType()),
        T.StructField("status_id", T.IntegerType()), T.StructField("proc_counter", T.LongType()),
        T.StructField("last_processed", T.TimestampType())]),
    "point_batches": T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("source", T.StringType()),
        T.StructField("finished_at", T.TimestampType())]),
    "stored_points": T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType())]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one archive table; columns are selected in their declared order and types.

    The declared schema is given to the reader, so no file footer is read to infer it (Parquet
    columns stored in a narrower type are widened on read)."""
    configure(spark)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(base, name))
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None):
    """Open a folder (or file pattern) of Parquet files of one archive table as a stream."""
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def scan_catalog(spark: SparkSession, base: str, columns: list[str] | None = None, where=None,
                 order_by: list | None = None) -> DataFrame:
    """Projected, filtered and optionally ordered read of the file catalog.

    The filter is applied before the projection so it reaches the Parquet scan (pushed filters
    and row-group skipping); only the named columns are read."""
    df = read_table(spark, base, "file_catalog")
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    if order_by:
        df = df.orderBy(*order_by)
    return df


PIXEL_COLUMNS = ["scene_id", "lat", "lon", "chlor_a", "l2_flags"]


def read_pixels(spark: SparkSession, base: str, columns: list[str] | None = None,
                bbox: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Pixel table, optionally limited to a (west, south, east, north) box.

    The box is a pair of range filters on lat and lon that Parquet uses to skip row groups,
    so pixels far outside every region map are not decoded."""
    df = read_table(spark, base, "pixels")
    if bbox is not None:
        w, s, e, n = bbox
        df = df.where((F.col("lon") >= w) & (F.col("lon") <= e) & (F.col("lat") >= s) & (F.col("lat") <= n))
    return df.select(*(columns or PIXEL_COLUMNS))
