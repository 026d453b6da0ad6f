"""Structured Streaming versions of the catalog, ingest, log, point and L3 jobs.

Each ``*_stream`` function starts a query over a streaming DataFrame and returns it; progress is
kept in the given checkpoint folder, so a restart continues where the last committed batch ended.
Per-row results (validation, ingest candidates, scene registration) are computed per micro-batch,
probing the large static tables only for the batch's keys, and written once per batch id.
Running totals (log counts, grid cells) are written as each micro-batch's partial counts, one
folder per batch id (written once; a replayed batch finds its folder committed), and summed when
read, so no streaming state grows with the number of keys.

The ``(spark, base)`` functions run one stream over an archive table with a run-once trigger in
a fresh folder under the session's checkpoint folder, and return the final state as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seagrid.functions.columns import outside_tolerance, parse_whole
from seagrid.operators import buoys as bu
from seagrid.operators import ingest as ing
from seagrid.operators import integrity as integ
from seagrid.operators import logs as lg
from seagrid.operators import pixels as px
from seagrid.operators import scenes as sc
from seagrid.operators import series as se
from seagrid.operators import triggers as trig
from seagrid.session import checkpoint_root
from seagrid.sinks.store import committed_attempt, hadoop_fs, mark
from seagrid.sinks.upserts import has_batches, read_batches, summed, write_batch
from seagrid.sources.tables import read_table, stream_table

LINE_BUCKETS = 64


def table_glob(base: str, name: str) -> str:
    """Path pattern matching one table file, usable as a file-stream source."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bind_output(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Refuse an output folder whose batches belong to another or a lost checkpoint.

    Batch numbers restart with a new checkpoint, so its batches would count as written already."""
    fs, path = hadoop_fs(spark, f"{checkpoint.rstrip('/')}/commits")
    owner = committed_attempt(spark, f"{out.rstrip('/')}_checkpoint")
    if owner is None:
        mark(spark, f"{out.rstrip('/')}_checkpoint", checkpoint)
    elif owner != checkpoint or has_batches(spark, out) and not fs.exists(path):
        raise ValueError(f"{out} was written with checkpoint {owner}; give this stream a new output folder")


def _batch_sink(df: DataFrame, fn, out: str, checkpoint: str, once: bool, mode: str = "update") -> StreamingQuery:
    bind_output(df.sparkSession, out, checkpoint)
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if once else w
    return w.start()


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- validation of new catalog rows

def validate_stream(catalog_stream: DataFrame, listing: DataFrame, out: str, checkpoint: str,
                    once: bool = True) -> StreamingQuery:
    """Presence and size check of each arriving catalog row against the (static) listing.

    Each micro-batch first cuts the listing down to the batch's paths (a semi join with the
    batch's paths as the small side), so a batch never shuffles the whole listing."""
    def per_batch(df, batch_id):
        rows = df.select("id", "filepath", "n_bytes").persist()
        near = listing.join(rows.select(F.col("filepath").alias("path")).distinct(), "path", "left_semi")
        j = integ.presence(rows, near)
        db = parse_whole(F.col("n_bytes"))
        wrong = F.col("present") & db.isNotNull() & outside_tolerance(F.col("disk_length"), db)
        write_batch(j.select("id", "present", (~F.coalesce(wrong, F.lit(False))).alias("size_ok")), out, batch_id)
        rows.unpersist()

    return _batch_sink(catalog_stream, per_batch, out, checkpoint, once, mode="append")


def stream_validate(spark, base):
    run = run_folder(spark, "validate")
    src = stream_table(spark, table_glob(base, "file_catalog"), "file_catalog")
    _finish(validate_stream(src, read_table(spark, base, "dir_listing"), f"{run}/out", f"{run}/ckpt"))
    return read_batches(spark, f"{run}/out").drop("_batch")


# ---------------------------------------------------------------- scenes and drop directories

def scenes_stream(scene_stream: DataFrame, catalog: DataFrame, out: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Registration decision of each arriving scene file; the catalog is probed only for the
    batch's paths."""
    def per_batch(df, batch_id):
        batch = df.persist()
        write_batch(sc.scene_candidates(batch, catalog).drop("sat_id"), out, batch_id)
        batch.unpersist()

    return _batch_sink(scene_stream, per_batch, out, checkpoint, once, mode="append")


def stream_scenes(spark, base):
    run = run_folder(spark, "scenes")
    src = stream_table(spark, table_glob(base, "scene_files"), "scene_files")
    _finish(scenes_stream(src, read_table(spark, base, "file_catalog"), f"{run}/out", f"{run}/ckpt"))
    return read_batches(spark, f"{run}/out").drop("_batch")


def ingest_stream(listing_stream: DataFrame, catalog: DataFrame, loads: DataFrame, out: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Matched files with their catalog flags, each file once; outcomes are resolved over the
    sink with ``ingest_outcomes`` (new files sharing content go to the smallest path). The
    catalog is probed only for the batch's paths and hashes."""
    def per_batch(df, batch_id):
        matched = ing.match_loads(df, loads).persist()
        write_batch(ing.catalog_flags(matched, catalog), out, batch_id)
        matched.unpersist()

    return _batch_sink(listing_stream, per_batch, out, checkpoint, once, mode="append")


def ingest_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return ing.resolve_outcomes(read_batches(spark, out).drop("_batch"))


def stream_ingest(spark, base):
    run = run_folder(spark, "ingest")
    src = stream_table(spark, table_glob(base, "dir_listing"), "dir_listing")
    _finish(ingest_stream(src, read_table(spark, base, "file_catalog"), ing.load_table(spark),
                          f"{run}/out", f"{run}/ckpt"))
    return ingest_outcomes(spark, f"{run}/out")


# ---------------------------------------------------------------- log counts

def log_counts_stream(log_stream: DataFrame, rules: DataFrame, out: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Per micro-batch: rule match counts of the batch's lines per (log, key), written once per
    batch id; a log's current counts are the sums over all batches (``log_counts``).

    Each batch is counted like the batch job: globs are matched once per distinct task name, not
    per line, and only hits are de-duplicated. No streaming state grows with the number of logs."""
    def per_batch(df, batch_id):
        batch = df.persist()
        write_batch(lg.count_log_matches(batch, rules), out, batch_id)
        batch.unpersist()

    return _batch_sink(log_stream, per_batch, out, checkpoint, once, mode="append")


LOG_COUNT_KEYS = [*lg.LOG_KEYS, "key"]
CELL_KEYS = ["region", "date", "ix", "iy"]


def log_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts per (log, key): the sum of the counts of every batch written so far."""
    d = summed(spark, out, LOG_COUNT_KEYS, ["n_lines"])
    return d.select(*LOG_COUNT_KEYS, F.col("n_lines").cast("long"))


def stream_log_counts(spark, base):
    run = run_folder(spark, "logcounts")
    src = stream_table(spark, table_glob(base, "task_logs"), "task_logs")
    rules = lg.read_log_rules(read_table(spark, base, "rule_files"))
    _finish(log_counts_stream(src, rules, f"{run}/out", f"{run}/ckpt"))
    return log_counts(spark, f"{run}/out")


# ---------------------------------------------------------------- series and buoy points

_POINT_KINDS = {
    "series": (lambda lines: se.series_points(se.read_timeseries_csv(lines)), ["line_no", "path"]),
    "buoys": (lambda lines: bu.buoy_points(bu.read_buoy_text(lines)), ["path", "line_no"]),
}


def points_stream(line_stream: DataFrame, kind: str, root: str, checkpoint: str, once: bool = True,
                  buckets: int = LINE_BUCKETS) -> StreamingQuery:
    """Lines of files arriving in any order and batch split.

    Each batch appends its lines to a line store (partitioned by a path bucket), then re-derives
    the points of the files it touched from all their stored lines, and writes them as that
    batch's point set for those files. The newest batch per file holds the file's current points.
    A batch reads back only the buckets its files fall in (partition pruning), so ``buckets``
    should grow with the store: each read is about 1/buckets of it per touched bucket.
    """
    to_points, _ = _POINT_KINDS[kind]
    lines_root, points_root = f"{root}/lines/{kind}", f"{root}/points/{kind}"

    def per_batch(df, batch_id):
        spark = df.sparkSession
        staged = df.withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(buckets))).persist()
        write_batch(staged, lines_root, batch_id, ["bucket"])
        touched = staged.select("path", "bucket").distinct()
        hit_buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        if not hit_buckets:
            staged.unpersist()
            return
        stored = read_batches(spark, lines_root).where(F.col("bucket").isin(hit_buckets))
        stored = stored.where(F.col("_batch") <= batch_id).join(touched.select("path"), "path", "left_semi")
        pts = to_points(stored.select("path", "line_no", "line"))
        write_batch(pts, points_root, batch_id)
        staged.unpersist()

    return _batch_sink(line_stream, per_batch, points_root, checkpoint, once, mode="append")


def current_points(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Deduplicated points of all files from their newest point sets."""
    _, order = _POINT_KINDS[kind]
    pts = read_batches(spark, f"{root}/points/{kind}")
    newest = pts.groupBy("path").agg(F.max("_batch").alias("_batch"))
    return se.latest_by_line(pts.join(newest, ["path", "_batch"]), order)


def stream_points(spark, base):
    """Series and buoy lines as two streams running side by side; their final point sets."""
    run = run_folder(spark, "points")
    kinds = (("series", "series_lines"), ("buoys", "buoy_lines"))
    started = [points_stream(stream_table(spark, table_glob(base, table), table), kind, run, f"{run}/ckpt/{kind}")
               for kind, table in kinds]
    for q in started:
        _finish(q)
    out = [current_points(spark, run, kind) for kind, _ in kinds]
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------- L3 grid cells

def l3_stream(pixel_stream: DataFrame, catalog: DataFrame, out: str, checkpoint: str,
              once: bool = True) -> StreamingQuery:
    """Per micro-batch: the batch's cell partials (pixel count and chlorophyll sum per region,
    scene date and 300 m cell), written once per batch id.

    Pixels are first combined per (scene, cell) and the scenes are dated through the catalog cut
    down to the batch's scene ids (a semi join with the batch as the small side), so a batch never
    shuffles the catalog and no streaming state grows with the number of maps. A map's current
    cells are the sums over all batches (``l3_cells``)."""
    def per_batch(df, batch_id):
        batch = df.persist()
        dates = px.scene_dates(catalog).join(batch.select("scene_id").distinct(), "scene_id", "left_semi")
        cells = px.scene_cells(batch).join(dates, "scene_id")
        part = cells.groupBy("region", "date", "ix", "iy").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        write_batch(part, out, batch_id)
        batch.unpersist()

    return _batch_sink(pixel_stream, per_batch, out, checkpoint, once, mode="append")


def l3_cells(spark: SparkSession, out: str) -> DataFrame:
    """Current cells of all maps: per (region, date, cell) the pixel count and mean chlorophyll
    over every batch written so far."""
    agg = summed(spark, out, CELL_KEYS, ["n", "s"])
    return agg.select(*CELL_KEYS, F.col("n").cast("long").alias("n"), (F.col("s") / F.col("n")).alias("mean_chl"))


def stream_l3(spark, base):
    run = run_folder(spark, "l3")
    src = stream_table(spark, table_glob(base, "pixels"), "pixels")
    _finish(l3_stream(src, read_table(spark, base, "file_catalog"), f"{run}/out", f"{run}/ckpt"))
    return l3_cells(spark, f"{run}/out")


# ---------------------------------------------------------------- the watch

def watch_stream(catalog_stream: DataFrame, base_catalog: DataFrame, areas, watches, listing, metadata, runs,
                 root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Run the watch on each batch of arriving catalog rows.

    Arriving rows are appended to a catalog store; the batch's rows are validated against the
    base catalog plus all rows seen so far, and their runs are planned against the run log plus
    the runs planned by earlier batches, so each run starts once. A row's checks depend only on
    itself and its duplicate group, so each batch validates just the groups its rows fall in: the
    work per batch follows the batch, not the size of the catalog."""
    cat_root, runs_root = f"{root}/catalog", f"{root}/runs"

    def per_batch(df, batch_id):
        spark = df.sparkSession
        df = df.persist()
        write_batch(df, cat_root, batch_id)
        seen = read_batches(spark, cat_root).where(F.col("_batch") <= batch_id).drop("_batch")
        catalog = base_catalog.unionByName(seen).dropDuplicates(["id"])
        arrived = df.select("id").distinct()
        groups = df.select(*integ.DUP_KEYS).distinct()
        touched = (catalog.join(groups, integ.DUP_KEYS, "left_semi")
                   .unionByName(catalog.join(arrived, "id", "left_semi")).dropDuplicates(["id"])).persist()
        sel = trig.watch_selection(touched, areas, watches, listing, metadata)
        sel = sel.join(arrived, "id", "left_semi")
        known = runs.select("dag_id", "execution_date")
        if has_batches(spark, runs_root):
            earlier = read_batches(spark, runs_root).where(F.col("_batch") < batch_id)
            known = known.unionByName(earlier.select("dag_id", "execution_date"))
        planned = trig.plan_runs(sel, known)
        write_batch(planned.select("dag_id", "execution_date", "run_id", "id", "watch"), runs_root, batch_id)
        touched.unpersist()
        df.unpersist()

    return _batch_sink(catalog_stream, per_batch, cat_root, checkpoint, once, mode="append")


def stream_watch(spark, base):
    """Runs started by the continuous watch when the whole catalog arrives as new rows."""
    run = run_folder(spark, "watch")
    src = stream_table(spark, table_glob(base, "file_catalog"), "file_catalog")
    empty = read_table(spark, base, "file_catalog").limit(0)
    tables = [read_table(spark, base, n) for n in ("area_names", "watch_config", "dir_listing", "file_metadata",
                                                  "dag_runs")]
    _finish(watch_stream(src, empty, *tables, run, f"{run}/ckpt"))
    return read_batches(spark, f"{run}/runs").select("dag_id", "execution_date", "run_id", "id", "watch")
