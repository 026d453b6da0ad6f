"""Region/station time-series text files -> wide rows -> metric points.

Files arrive as one row per text line (path, line_no, line). The only order-dependent part is
the dialect (delimiter and header), which comes from the first non-comment line of a file: it is
found with a per-file aggregate and joined back, so no file's lines are ever gathered or sorted
in one task, however large the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seagrid.functions.columns import epoch_to_ts, metric_name, parse_number, strip_blanks
from seagrid.functions.joins import bounded_broadcast
from seagrid.operators.points import melt_points

SERIES_FIELDS = ("mean", "climatology", "anomaly")
DEFAULT_NAMES = ("time",) + SERIES_FIELDS
TIME_NAMES = ("time", "Time")

# /data/ts/{roi}/{product}/{any}_{product}_daily_{loc}.csv
SERIES_PATH_RE = r"^/data/ts/([^/]+)/([^/]+)/[^/]*_\2_daily_([^/]*)\.csv$"


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no); repeated copies of a line are dropped."""
    return lines.dropDuplicates(["path", "line_no"])


def drop_comment_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that carry data or a header: not empty or blank, not starting with '#'."""
    t = strip_blanks(F.col(line_col))
    return lines.where((t != "") & ~t.startswith("#"))


def split_nan(rows: DataFrame, col: str = "mean", keep_nan: bool = True) -> DataFrame:
    """Flag rows whose ``col`` is NaN (masked by cloud or flags) in ``{col}_is_nan``.

    With ``keep_nan`` the rows stay and NaN values are sent on as values; without it they are
    dropped."""
    flag = F.coalesce(F.isnan(col), F.lit(False))
    out = rows.withColumn(f"{col}_is_nan", flag)
    return out if keep_nan else out.where(~F.col(f"{col}_is_nan"))


def normalize_time(df: DataFrame, names: tuple[str, ...] = TIME_NAMES) -> DataFrame:
    """Rename the time column of a wide table to 'time'; it may be called 'time' or 'Time'.

    Raises ValueError when none of ``names`` is a column."""
    for n in names:
        if n in df.columns:
            return df if n == "time" else df.withColumnRenamed(n, "time")
    raise ValueError(f"no time column among {list(names)} in {df.columns}")


def time_position(names: Column, candidates: tuple[str, ...] = TIME_NAMES) -> Column:
    """1-based position of the time column in a header array (first candidate found), else 0."""
    pos = F.lit(0)
    for n in reversed(candidates):
        p = F.array_position(names, n)
        pos = F.when(p > 0, p).otherwise(pos)
    return pos


def expand_series_config(config: DataFrame) -> DataFrame:
    """Series load settings -> (path, config, metric_prefix), one row per daily file, configuration and metric.

    ``config`` has the columns of the series_config table. Formats use the placeholders {directory}, {prod}, {timescale},
    {loc}, {roi_upper}, {roi_lower} and {product_name}. The product's name is what follows '{roi_upper}_' in its format;
    without it the file is known, but its metric_prefix is null."""
    e = (config.withColumn("loc", F.explode("subregions")).withColumn("product", F.explode("product_formats"))
         .withColumn("prod", F.replace("product", F.lit("{roi_upper}"), F.upper("roi"))))

    def fill(text: str, values: dict[str, Column]) -> Column:
        filled = F.col(text)
        for key, value in values.items():
            filled = F.replace(filled, F.lit("{" + key + "}"), value)
        return filled

    path = fill("file_format", {"directory": F.col("directory"), "prod": F.col("prod"), "timescale": F.lit("daily"),
                                "loc": F.col("loc")})
    name = F.get(F.split("product", r"\{roi_upper\}_", 2), 1)
    prefix = fill("metric_format", {"roi_lower": F.lower("roi"), "loc": F.col("loc"), "product_name": name})
    return e.select(path.alias("path"), "config", prefix.alias("metric_prefix")).where("path IS NOT NULL").distinct()


def check_series_config(config: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that are configured but not archived ('missing', with the configurations naming them), and archived files
    that no configuration names ('unnamed')."""
    named = expand_series_config(config).groupBy("path").agg(F.array_sort(F.collect_set("config")).alias("configs"))
    archived = lines.select("path").distinct().withColumn("_archived", F.lit(True))
    return named.join(archived, "path", "full").where("configs IS NULL OR _archived IS NULL").select(
        "path", F.when(F.col("_archived").isNull(), "missing").otherwise("unnamed").alias("kind"),
        F.coalesce("configs", F.array().cast("array<string>")).alias("configs"))


def _fields(line: Column, comma: Column) -> Column:
    by_comma = F.transform(F.split(line, ",", -1), strip_blanks)
    by_blank = F.split(strip_blanks(line), r"[ \t]+", -1)
    return F.when(comma, by_comma).otherwise(by_blank)


def read_timeseries_csv(lines: DataFrame, dedupe: bool = False) -> DataFrame:
    """Wide numeric rows (path, line_no, time, mean, climatology, anomaly, bad) of every file.

    With ``dedupe`` each (path, line_no) gives one row. Without it, repeated copies of a line give
    repeated rows; the dialect does not depend on copies, so callers that merge rows later (the
    point loads) skip the shuffle of all text lines that de-duplication takes."""
    kept = drop_comment_rows(unique_lines(lines) if dedupe else lines)
    first = kept.groupBy("path").agg(F.min(F.struct("line_no", "line")).alias("_f"))
    comma = F.col("_f.line").contains(",")
    head = _fields(F.col("_f.line"), comma)
    is_header = parse_number(head.getItem(0)).isNull()
    names = F.when(is_header, head).otherwise(F.array(*[F.lit(n) for n in DEFAULT_NAMES]))
    time_idx = time_position(names)
    dialect = first.select("path", comma.alias("_comma"), is_header.alias("_header"),
                           F.col("_f.line_no").alias("_head_no"), time_idx.alias("_i_time"),
                           *[F.array_position(names, f).alias(f"_i_{f}") for f in SERIES_FIELDS])
    rows = (kept.join(dialect, "path").where(F.col("_i_time") > 0)
            .where(~(F.col("_header") & (F.col("line_no") == F.col("_head_no")))))
    fields = _fields(F.col("line"), F.col("_comma"))

    def value(idx: str) -> Column:
        return F.when(F.col(idx) > 0, parse_number(F.get(fields, F.col(idx) - 1)))

    out = rows.select("path", "line_no", value("_i_time").alias("time"),
                      *[value(f"_i_{f}").alias(f) for f in SERIES_FIELDS])
    bad = F.lit(False)
    for c in DEFAULT_NAMES:
        bad = bad | F.col(c).isNull()
    return out.withColumn("bad", bad)


def series_points(rows: DataFrame, prefixes: DataFrame | None = None) -> DataFrame:
    """Good rows -> (metric, ts, value, path, line_no) before de-duplication.

    The metric prefix comes from the archive path layout, or, when ``prefixes`` (path,
    metric_prefix) from ``expand_series_config`` is given, from that table: then only configured
    files are loaded."""
    path = F.col("path")
    if prefixes is None:
        roi = F.regexp_extract(path, SERIES_PATH_RE, 1)
        product = F.regexp_extract(path, SERIES_PATH_RE, 2)
        loc = F.regexp_extract(path, SERIES_PATH_RE, 3)
        prefix = metric_name(F.lit("regions"), F.lower(roi), F.lit("roi"), loc, product)
        known = path.rlike(SERIES_PATH_RE)
    else:
        rows = rows.join(bounded_broadcast(prefixes.select("path", F.col("metric_prefix").alias("_mp"))), "path")
        prefix = F.col("_mp")
        known = F.lit(True)
    ts = epoch_to_ts(F.col("time"))
    return melt_points(rows, prefix, SERIES_FIELDS, ts, ["path", "line_no"],
                       keep_row=~F.col("bad") & known & ts.isNotNull())


def latest_by_line(points: DataFrame, order: list[str]) -> DataFrame:
    """One point per (metric, ts): the value of the row with the largest ``order`` key.

    An aggregate with map-side combining, so a metric with very many points does not land in
    one task."""
    return (points.groupBy("metric", "ts")
            .agg(F.max_by("value", F.struct(*order)).alias("value")))


def load_series(lines: DataFrame, prefixes: DataFrame | None = None) -> DataFrame:
    """Deduplicated metric points of all series files (the largest line_no wins).

    Repeated copies of a line give identical points, which the final per-(metric, ts) aggregate
    merges, so the raw lines are not de-duplicated first."""
    rows = read_timeseries_csv(lines, dedupe=False)
    return latest_by_line(series_points(rows, prefixes), ["line_no", "path"])


def series_rejects(lines: DataFrame) -> DataFrame:
    """Rows that give no point, as a field or the time is unusable, with their path and line number."""
    return read_timeseries_csv(lines).where(F.col("bad") | epoch_to_ts(F.col("time")).isNull())


def distinct_lines(cond) -> Column:
    """Number of distinct line numbers of the rows where ``cond`` holds (copies count once)."""
    return F.count_distinct(F.when(cond, F.col("line_no")))


def load_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, data rows, rejects, NaN means, points sent and time range covered.

    Lines stored twice count once; the counts are of distinct line numbers, so only
    (path, line_no) pairs are shuffled, never the text."""
    n_lines = lines.groupBy("path").agg(F.count_distinct("line_no").alias("n_lines"))
    rows = read_timeseries_csv(lines, dedupe=False)
    good = ~F.col("bad")
    ts = F.when(good, epoch_to_ts(F.col("time")))
    stats = rows.groupBy("path").agg(
        F.count_distinct("line_no").alias("n_data"), distinct_lines(F.col("bad")).alias("n_bad"),
        distinct_lines(good & F.isnan("mean")).alias("n_nan_mean"),
        distinct_lines(good).alias("_good"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    j = n_lines.join(stats, "path", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return j.select("path", z("n_lines").alias("n_lines"), z("n_data").alias("n_data"), z("n_bad").alias("n_bad"),
                    z("n_nan_mean").alias("n_nan_mean"), (z("_good") * len(SERIES_FIELDS)).alias("n_points"),
                    "first_ts", "last_ts")
