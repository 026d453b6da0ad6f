"""Time-series jobs over an archive folder: series files, buoy files and their points."""

from __future__ import annotations

from pyspark.sql import functions as F

from seagrid.functions.columns import parse_datetime as parse_datetime_of
from seagrid.functions.columns import round_epoch as round_epoch_of
from seagrid.operators import buoys as bu
from seagrid.operators import points as pt
from seagrid.operators import series as se
from seagrid.sinks.points import write_points
from seagrid.sinks.store import write_next
from seagrid.sources.tables import read_table


def read_timeseries_csv(spark, base):
    return se.read_timeseries_csv(read_table(spark, base, "series_lines"))


def drop_comment_rows(spark, base):
    """Series lines that carry a header or data (no comments, no empty lines), once each."""
    return se.drop_comment_rows(read_table(spark, base, "series_lines"))


def _good_series_rows(spark, base):
    return se.read_timeseries_csv(read_table(spark, base, "series_lines")).where(~F.col("bad"))


def split_nan(spark, base):
    """Good series rows with the flag telling a masked (NaN) mean."""
    return se.split_nan(_good_series_rows(spark, base)).select("path", "line_no", "time", "mean", "mean_is_nan")


def round_epoch(spark, base):
    """Whole epoch seconds of each good series row's time."""
    return _good_series_rows(spark, base).select("path", "line_no", "time",
                                                 round_epoch_of(F.col("time")).alias("epoch"))


def melt_points(spark, base):
    """Series and buoy rows melted into one point per field, before de-duplication."""
    s = se.series_points(se.read_timeseries_csv(read_table(spark, base, "series_lines")))
    b = bu.buoy_points(bu.read_buoy_text(read_table(spark, base, "buoy_lines")))
    return s.unionByName(b)


def rows_after_marker(spark, base):
    """The data section of each buoy file: after the banner rule, before the first blank date."""
    return bu.rows_after_marker(read_table(spark, base, "buoy_lines"))


def parse_datetime(spark, base):
    """Time of each buoy data line from its date and time fields (null when not a valid time)."""
    d = bu.rows_after_marker(read_table(spark, base, "buoy_lines"))
    tok = bu.line_tokens(F.col("line"))
    return d.select("path", "line_no", parse_datetime_of(F.get(tok, 0), F.get(tok, 1)).alias("ts"))


def load_series(spark, base):
    return se.load_series(read_table(spark, base, "series_lines"))


def load_summary(spark, base):
    return se.load_summary(read_table(spark, base, "series_lines"))


def read_buoy_text(spark, base):
    return bu.read_buoy_text(read_table(spark, base, "buoy_lines"))


def load_buoys(spark, base):
    return bu.load_buoys(read_table(spark, base, "buoy_lines"))


def buoy_load_summary(spark, base):
    return bu.buoy_load_summary(read_table(spark, base, "buoy_lines"))


def expected_files(spark, base):
    return bu.expected_files(read_table(spark, base, "buoy_lines"))


def latest_point(spark, base):
    pts = load_series(spark, base).unionByName(load_buoys(spark, base))
    return pt.latest_point(pts)


def series_config_check(spark, base):
    """Configured series files missing from the archive, and archived ones that no configuration names."""
    return se.check_series_config(read_table(spark, base, "series_config"), read_table(spark, base, "series_lines"))


def load_series_job(spark, base, out_root: str) -> dict:
    """All series files in one scan -> rejects and day-partitioned points, replacing the last load."""
    lines = read_table(spark, base, "series_lines")
    write_next(se.series_rejects(lines), f"{out_root}/rejects/source=series", "load")
    path = write_points(se.load_series(lines), f"{out_root}/points", "series")
    return {"points": path}


def load_buoys_job(spark, base, out_root: str) -> dict:
    """All buoy files -> rejects and day-partitioned points, replacing the last load."""
    lines = read_table(spark, base, "buoy_lines")
    write_next(bu.buoy_rejects(lines), f"{out_root}/rejects/source=buoys", "load")
    path = write_points(bu.load_buoys(lines), f"{out_root}/points", "buoys")
    return {"points": path}
