"""Write-once table folders that are never deleted or overwritten.

Every job output goes to a folder named by something deterministic (a version tag, a batch id).
A write puts its files in a fresh sub-folder ``attempt=<id>`` and, once Spark has committed them,
renames a marker ``_COMMITTED`` naming that attempt into place (only if there is none, so two
writers cannot both commit). Readers take only the committed attempt; a rerun after a stop skips
committed folders and leaves an unfinished attempt where it is (it is never read), so outputs are
neither lost nor doubled and nothing written earlier is removed. Spark ignores files whose names
start with '_', so the marker never shows up as data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
ATTEMPT = "attempt"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """Name of the committed attempt folder under ``path`` (e.g. 'attempt=3f2a...'), or None."""
    fs, jpath = hadoop_fs(spark, path.rstrip("/") + "/" + MARKER)
    if not committed(spark, path):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine().strip()
    finally:
        stream.close()


def committed(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` has a marker; an empty one is left from a commit that was cut short."""
    fs, jpath = hadoop_fs(spark, path.rstrip("/") + "/" + MARKER)
    return bool(fs.exists(jpath)) and fs.getFileStatus(jpath).getLen() > 0


def committed_path(spark: SparkSession, path: str) -> str | None:
    """Folder holding the committed data of ``path``, or None when nothing is committed."""
    attempt = committed_attempt(spark, path)
    return None if attempt is None else f"{path.rstrip('/')}/{attempt}"


def mark(spark: SparkSession, path: str, attempt: str) -> bool:
    """Write the marker under another name and rename it, so that it is never seen half written."""
    fs, marker = hadoop_fs(spark, path.rstrip("/") + "/" + MARKER)
    _, draft = hadoop_fs(spark, f"{path.rstrip('/')}/{MARKER}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    left_empty = fs.exists(marker) and not committed(spark, path)
    options = gateway.new_array(rename, 1)
    options[0] = rename.valueOf("OVERWRITE" if left_empty else "NONE")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(marker.toUri(), fs.getConf())
    try:
        files.rename(draft, marker, options)
    except Exception:  # another writer committed first; its attempt stands
        if committed(spark, path):
            return False
        raise
    return True


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
               **options: str) -> bool:
    """Write ``df`` under ``path`` unless a committed copy is already there. Returns True if written."""
    spark = df.sparkSession
    if committed(spark, path):
        return False
    attempt = f"{ATTEMPT}={uuid.uuid4().hex}"
    w = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(f"{path.rstrip('/')}/{attempt}")
    return mark(spark, path, attempt)


def write_together(tables: dict[str, DataFrame], path: str, partition_by: dict[str, list[str]] | None = None) -> bool:
    """Write several tables under ``path`` with one commit: readers see all of them or none.

    A table that needs another one's rows can be made from ``read_once`` of an earlier step; nothing here is visible
    before the end."""
    spark = next(iter(tables.values())).sparkSession
    if committed(spark, path):
        return False
    attempt = f"{ATTEMPT}={uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").partitionBy(*(partition_by or {}).get(name, [])).parquet(
            f"{path.rstrip('/')}/{attempt}/{name}")
    return mark(spark, path, attempt)


def read_part(spark: SparkSession, path: str, name: str, schema=None) -> DataFrame:
    """One of the tables that ``write_together`` committed under ``path``."""
    data = committed_path(spark, path)
    if data is None:
        raise FileNotFoundError(f"nothing committed under {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data}/{name}")


def read_once(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The committed data of a folder written by ``write_once``."""
    data = committed_path(spark, path)
    if data is None:
        raise FileNotFoundError(f"nothing committed under {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(data)


def committed_children(spark: SparkSession, root: str, key: str) -> list[str]:
    """Values v of committed sub-folders ``root/key=v``, sorted."""
    fs, jpath = hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(key + "=") and committed(spark, st.getPath().toString()):
            out.append(name[len(key) + 1:])
    return sorted(out)


def read_committed(spark: SparkSession, root: str, key: str, schema=None, exclude: tuple = ()) -> DataFrame | None:
    """Union of the committed ``root/key=v`` folders (v not in exclude), with the column ``key``;
    None if there are none."""
    vals = [v for v in committed_children(spark, root, key) if v not in exclude]
    if not vals:
        return None
    paths = [committed_path(spark, f"{root.rstrip('/')}/{key}={v}") for v in vals]
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*paths)
    return df.drop(ATTEMPT) if ATTEMPT in df.columns else df


def read_latest(spark: SparkSession, root: str, key: str = "version") -> DataFrame | None:
    vals = committed_children(spark, root, key)
    if not vals:
        return None
    return read_once(spark, f"{root.rstrip('/')}/{key}={vals[-1]}")


def write_next(df: DataFrame, root: str, key: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next numbered folder ``root/key=n`` and return its path.

    ``read_latest`` then reads this one alone; if another writer takes the number first, the next one is tried."""
    while True:
        done = committed_children(df.sparkSession, root, key)
        path = f"{root.rstrip('/')}/{key}={int(done[-1]) + 1 if done else 1:09d}"
        if write_once(df, path, partition_by):
            return path
