"""Daily buoy text files -> typed half-hour rows -> metric points, and file coverage reports.

A file is a banner ended by a '=====' rule, then data lines until the first line that begins with
a blank (empty date). Both cut points are per-file minima over a filtered subset of lines (marker
lines, blank-dated lines), joined back to the lines: no file is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seagrid.functions.columns import file_name, metric_name, parse_datetime, parse_number, strip_blanks
from seagrid.operators.points import melt_points
from seagrid.operators.series import distinct_lines, latest_by_line, unique_lines

BUOY_FIELDS = ("east", "north", "oxygen", "water_temp", "tx", "ty", "tc_temp", "tc_cond", "tc_salt",
               "lat", "lon")
MARKER = "====="
SENTINEL = -99.9
# /data/buoys/{B}/{B}.{yyyymmdd}.raw
BUOY_PATH_RE = r"^/data/buoys/([^/]+)/\1\.(\d{8})\.raw$"


def line_tokens(line):
    """Blank-separated fields of a line (runs of blanks count as one separator)."""
    return F.split(strip_blanks(line), r"[ \t]+", -1)


def rows_after_marker(lines: DataFrame, marker: str = MARKER, dedupe: bool = False) -> DataFrame:
    """(path, line_no, line) of the data section of each file.

    The section starts after the first line whose first token contains ``marker`` (files
    without one have no data) and ends before the first non-empty line that begins with a blank,
    i.e. has an empty date field. Empty lines inside the section are skipped. Both cut points
    are per-file minima over a filtered subset of the lines, joined back by path. Without
    ``dedupe`` repeated copies of a line stay (the cut points do not depend on them)."""
    u = unique_lines(lines) if dedupe else lines
    t = strip_blanks(F.col("line"))
    first_tok = F.get(line_tokens(F.col("line")), 0)
    markers = (u.where(first_tok.contains(marker)).groupBy("path").agg(F.min("line_no").alias("_marker")))
    after = u.join(markers, "path").where(F.col("line_no") > F.col("_marker"))
    blank_dated = (t != "") & F.col("line").rlike(r"^[ \t]")
    ends = after.where(blank_dated).groupBy("path").agg(F.min("line_no").alias("_end"))
    return (after.join(ends, "path", "left")
            .where((F.col("_end").isNull() | (F.col("line_no") < F.col("_end"))) & (t != ""))
            .select("path", "line_no", "line"))


def read_buoy_text(lines: DataFrame, dedupe: bool = False) -> DataFrame:
    """Typed rows of every file: ts and the 11 values (null unless the row is good), good flag."""
    d = rows_after_marker(lines, dedupe=dedupe).withColumn("_tok", line_tokens(F.col("line")))
    tok = F.col("_tok")
    ts = parse_datetime(F.get(tok, 0), F.get(tok, 1))
    vals = [parse_number(F.get(tok, i + 2)).alias(f) for i, f in enumerate(BUOY_FIELDS)]
    typed = d.select("path", "line_no", F.size(tok).alias("_n"), ts.alias("ts"), *vals)
    good = (F.col("_n") == 2 + len(BUOY_FIELDS)) & F.col("ts").isNotNull()
    for f in BUOY_FIELDS:
        good = good & F.col(f).isNotNull()
    typed = typed.withColumn("good", good)
    return typed.select("path", "line_no", F.when(F.col("good"), F.col("ts")).alias("ts"),
                        *[F.when(F.col("good"), F.col(f)).alias(f) for f in BUOY_FIELDS], "good")


def buoy_name(path):
    """File name up to its first '.'."""
    return F.substring_index(file_name(path), ".", 1)


def buoy_points(rows: DataFrame) -> DataFrame:
    """Points of the good rows (metric buoys.{buoy}.{field}), with their path and line_no."""
    prefix = metric_name(F.lit("buoys"), buoy_name(F.col("path")))
    return melt_points(rows, prefix, BUOY_FIELDS, F.col("ts"), ["path", "line_no"], keep_row=F.col("good"))


def load_buoys(lines: DataFrame) -> DataFrame:
    """One point per (metric, ts); the larger path, then larger line_no wins. Repeated copies of
    a line give identical points, merged by the final aggregate, so lines are not de-duplicated."""
    return latest_by_line(buoy_points(read_buoy_text(lines, dedupe=False)), ["path", "line_no"])


def buoy_rejects(lines: DataFrame) -> DataFrame:
    return read_buoy_text(lines).where(~F.col("good"))


def buoy_load_summary(lines: DataFrame) -> DataFrame:
    """Per file: marker, line counts, good rows, points, time range and sentinel rows.

    Lines stored twice count once (distinct line numbers), without shuffling the text."""
    first_tok = F.get(line_tokens(F.col("line")), 0)
    per_file = lines.groupBy("path").agg(
        F.count_distinct("line_no").alias("n_lines"),
        F.max(F.coalesce(first_tok.contains(MARKER), F.lit(False))).alias("has_marker"))
    rows = read_buoy_text(lines, dedupe=False)
    sentinel = F.lit(False)
    for f in BUOY_FIELDS:
        sentinel = sentinel | (F.col(f) == SENTINEL)
    stats = rows.groupBy("path").agg(
        F.count_distinct("line_no").alias("n_data"), distinct_lines(F.col("good")).alias("n_good"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        distinct_lines(F.col("good") & sentinel).alias("n_sentinel"))
    j = per_file.join(stats, "path", "left")
    fname = file_name(F.col("path"))
    day_txt = F.regexp_extract(fname, r"^[^.]*\.(\d{8})(\.|$)", 1)
    n_good = F.coalesce("n_good", F.lit(0)).cast("long")
    return j.select("path", buoy_name(F.col("path")).alias("buoy"),
                    F.when(day_txt != "", F.try_to_date(day_txt, "yyyyMMdd")).alias("day"),
                    "has_marker", F.col("n_lines").cast("long"),
                    F.coalesce("n_data", F.lit(0)).cast("long").alias("n_data"), n_good.alias("n_good"),
                    (n_good * len(BUOY_FIELDS)).alias("n_points"), "first_ts", "last_ts",
                    F.coalesce("n_sentinel", F.lit(0)).cast("long").alias("n_sentinel"))


def expected_files(lines: DataFrame) -> DataFrame:
    """Days without a file per buoy between its first and last file day."""
    files = (lines.select("path").distinct()
             .select(F.regexp_extract("path", BUOY_PATH_RE, 1).alias("buoy"),
                     F.try_to_date(F.regexp_extract("path", BUOY_PATH_RE, 2), "yyyyMMdd").alias("day"))
             .where((F.col("buoy") != "") & F.col("day").isNotNull()).distinct())
    spans = files.groupBy("buoy").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = spans.select("buoy", F.explode(F.sequence("d0", "d1")).alias("day"))
    missing = spine.join(files, ["buoy", "day"], "left_anti")
    return missing.select("buoy", "day", F.concat(F.lit("/data/buoys/"), F.col("buoy"), F.lit("/"), F.col("buoy"),
                                                  F.lit("."), F.date_format("day", "yyyyMMdd"),
                                                  F.lit(".raw")).alias("expected_path"))
