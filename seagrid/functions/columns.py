"""Column expressions shared by the jobs. All run JVM-side inside whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number text: decimal or exponent form, or NaN in any letter case.
NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
NAN_RE = r"^[+-]?[nN][aA][nN]$"
WHOLE_RE = r"^[+-]?\d+$"
BLANK_TRIM_RE = r"^[ \t]+|[ \t]+$"

EARTH_RADIUS_M = 6378137.0


def strip_blanks(col: Column) -> Column:
    """Remove spaces and tabs at both ends."""
    return F.regexp_replace(col, BLANK_TRIM_RE, "")


def parse_number(col: Column) -> Column:
    """Text -> double: decimal/exponent numbers and NaN (kept as NaN); anything else null."""
    return (F.when(col.rlike(NUMBER_RE), col.try_cast("double"))
            .when(col.rlike(NAN_RE), F.lit(float("nan"))))


def parse_whole(col: Column) -> Column:
    """Text with surrounding blanks -> bigint when it is an optional sign and digits only."""
    t = strip_blanks(col)
    return F.when(t.rlike(WHOLE_RE), t.try_cast("long"))


def outside_tolerance(actual: Column, stored: Column, fraction_den: int = 20) -> Column:
    """|actual - stored| > stored / fraction_den, in exact decimal arithmetic (5 % by default)."""
    a = actual.cast("decimal(38,0)")
    s = stored.cast("decimal(38,0)")
    return F.abs(a - s) * F.lit(fraction_den) > s


def round_epoch(seconds: Column) -> Column:
    """Seconds (double) -> whole seconds (bigint), halves away from zero; null for NaN, infinity
    and values beyond the timestamp range."""
    r = F.round(seconds, 0)
    return F.when(~F.isnan(seconds) & (F.abs(r) < 9.0e12), r.cast("long"))


def epoch_to_ts(seconds: Column) -> Column:
    """Seconds (double) -> UTC timestamp, rounded to whole seconds, halves away from zero."""
    return F.timestamp_seconds(round_epoch(seconds))


# Date and time layout of the buoy files: month/day/year hour:minute:second.
BUOY_DATE_RE = r"^\d{2}/\d{2}/\d{4}$"
BUOY_TIME_RE = r"^\d{2}:\d{2}:\d{2}$"
BUOY_TS_FORMAT = "MM/dd/yyyy HH:mm:ss"


def parse_datetime(date: Column, time: Column, fmt: str = BUOY_TS_FORMAT) -> Column:
    """Date text + time text -> UTC timestamp; null unless both have the fixed digit layout and
    name a real calendar time."""
    ok = date.rlike(BUOY_DATE_RE) & time.rlike(BUOY_TIME_RE)
    return F.when(ok, F.try_to_timestamp(F.concat_ws(" ", date, time), F.lit(fmt)))


def iso_to_ts(col: Column) -> Column:
    """ISO-8601 text with offset -> timestamp (null when it does not parse)."""
    return col.try_cast("timestamp")


def trigger_date_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff' in UTC, always six fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def run_id_text(ts: Column, prefix: str = "trig__") -> Column:
    """prefix + ISO time; fraction only when microseconds are not 0; '+00:00' offset."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1000000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))).otherwise(F.lit(""))
    return F.concat(F.lit(prefix), whole, frac, F.lit("+00:00"))


def glob_to_regex(glob: Column) -> Column:
    """Whole-name glob ('*' = any run of characters, all else literal) -> anchored Java regex."""
    quoted = F.transform(
        F.split(glob, r"\*", -1),
        lambda s: F.concat(F.lit(r"\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.concat(F.lit(r"\A(?s:"), F.array_join(quoted, ".*"), F.lit(r")\z"))


def glob_regex_text(glob: str) -> str:
    """Same as glob_to_regex, for a glob fixed in code."""
    parts = [r"\Q" + p.replace(r"\E", r"\E\\E\Q") + r"\E" for p in glob.split("*")]
    return r"\A(?s:" + ".*".join(parts) + r")\z"


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def retired_path(path: Column, trash_root: str = "/data/trash/") -> Column:
    """Retired-file name: trash root + path with every '/' replaced by '.-' (column only)."""
    return F.concat(F.lit(trash_root), F.replace(path, F.lit("/"), F.lit(".-")))


def metric_name(*parts: Column) -> Column:
    """Dotted metric path of the given parts (null parts are left out)."""
    return F.concat_ws(".", *parts)


def product_from_path(path_format: Column, db_version: Column | str = "") -> Column:
    """Product name in a series path format such as '/OC/{roi_upper}dbv2_chlor_a': the text
    after the first 'db{version}_' (up to a second one, if any); null when it is absent."""
    version = db_version if isinstance(db_version, Column) else F.lit(db_version)
    marker = F.concat(F.lit(r"\Qdb"), version, F.lit(r"_\E"))
    return F.get(F.split(path_format, marker, -1), 1)


def day_window(day: Column) -> tuple[Column, Column]:
    """Half-open UTC window [day - 1 00:00, day 00:00) of the daily run of ``day``."""
    return F.date_sub(day, 1).cast("timestamp"), day.cast("timestamp")


def merge_options(defaults: Column, overrides: Column) -> Column:
    """Map merge where the override's value wins for keys both name."""
    kept = F.map_filter(defaults, lambda k, v: ~F.array_contains(F.map_keys(overrides), k))
    return F.map_concat(kept, overrides)


def to_metres(deg: Column) -> Column:
    """Degrees -> equidistant cylindrical metres (sphere radius 6378137, origin 0)."""
    return F.lit(EARTH_RADIUS_M) * deg * F.lit(math.pi) / F.lit(180.0)


def metres(deg: float) -> float:
    return EARTH_RADIUS_M * deg * math.pi / 180.0
