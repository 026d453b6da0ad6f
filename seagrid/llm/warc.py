"""Web archives: writing pages as WARC records, reading them back, and ordering the captures of every URL.

Records are text, so Spark's text writer and reader do the storing. Every record begins with a line that names the
run by a random id; the reader splits files there, which no payload can imitate.
"""

from __future__ import annotations

import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.tables import read
from seagrid.session import checkpoint_root

LEAST = 100        # bytes; smaller payloads are stored again instead of being referred to
SALTS = 32         # parts of a group of equal payloads when it meets its smallest page
RANGE_ROWS = 100_000  # captures between two bounds, about
SAMPLED = 20            # rows of the sample for each bound
EPOCH = 1_577_836_800  # capture time of page 0; pages are one second apart
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # as the format wants of a revisit


def url_key(url: Column) -> Column:
    """Sortable form of a URL: host parts from the last to the first, then the path; '' for null."""
    host = F.lower(F.regexp_extract(url, r"^\w+://([^/:?#]*)", 1))
    path = F.regexp_replace(url, r"^\w+://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path), F.lit(""))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add payload, digest and refers_to: the smallest page_id with an equal payload of at least LEAST bytes."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("payload", payload).withColumn("digest", F.sha2("payload", 256))
    long = pages.where(F.octet_length("payload") >= LEAST).select(
        "page_id", "digest", F.pmod("page_id", F.lit(SALTS)).alias("salt"))
    first = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    first = first.withColumn("salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
    again = long.join(first, ["digest", "salt"]).where("page_id <> refers_to").select("page_id", "refers_to")
    return pages.join(again, "page_id", "left")


def write_archive(pages: DataFrame, path: str) -> str:
    """Write one record per page (page_id, url, html) as text files; returns the run's id, which `read_archive` needs."""
    run = str(uuid.uuid4())
    revisit = F.col("refers_to").isNotNull()
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        ("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit(""))),
        ("WARC-Date", F.date_format(F.timestamp_seconds(F.col("page_id") + EPOCH), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "refers_to", F.lit(">"))),
        ("WARC-Payload-Length", F.octet_length("payload").cast("string")),
        ("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.octet_length("payload").cast("string"))),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in fields]  # null where there is no value
    record = F.concat(F.lit(f"{_start(run)}"), F.concat_ws("", *lines), F.lit(END),
                      F.when(revisit, "").otherwise(F.col("payload")), F.lit(END))
    with_revisits(pages).select(record.alias("value")).write.option("lineSep", END).option(
        "compression", "gzip").text(path)
    return run


def _start(run: str) -> str:
    return f"WARC/1.1{END}WARC-Archive-Run: {run}{END}"


def read_archive(spark: SparkSession, path: str, run: str) -> DataFrame:
    """Records of an archive: page_id, url, captured_at, record_type, refers_to, payload_bytes, payload_digest, payload.

    Size and digest of a response are those of the payload as read; a revisit has them in its header.
    """
    rows = spark.read.option("lineSep", _start(run)).text(path).where("value <> ''")
    head = F.substring_index("value", END * 2, 1)
    rows = rows.select(head.alias("head"), F.expr(
        f"substring(value, length(substring_index(value, '{END * 2}', 1)) + 5)").alias("rest"))
    rows = rows.withColumn("payload", F.expr("substring(rest, 1, length(rest) - 4)"))

    def field(name: str, pattern: str = r"([^\r\n]*)") -> Column:
        return F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}", 1)

    response = field("WARC-Type") == "response"
    return rows.select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("bigint").alias("page_id"),
        field("WARC-Target-URI").alias("url"), F.to_timestamp(field("WARC-Date")).alias("captured_at"),
        field("WARC-Type").alias("record_type"),
        F.expr("try_cast(regexp_extract(head, 'WARC-Refers-To: <urn:page:(-?[0-9]+)>', 1) as bigint)")
        .alias("refers_to"),
        F.when(response, F.octet_length("payload")).otherwise(field("WARC-Payload-Length").try_cast("int"))
        .cast("bigint").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(field("WARC-Payload-Digest", "sha256:([0-9a-f]*)"))
        .alias("payload_digest"), "payload")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    runs = [r for r in runs if r]
    if not runs:
        return
    k = len(runs)
    at = [0] * k
    heads: list[tuple | None] = [r[0] for r in runs]

    def before(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    losers = [-1] * k
    winner = -1
    for leaf in range(k):  # play every run in; the first at a node waits there
        player, node = leaf, (leaf + k) // 2
        while node and losers[node] >= 0:
            if before(losers[node], player):
                losers[node], player = player, losers[node]
            node //= 2
        if node:
            losers[node] = player
        else:
            winner = player
    while heads[winner] is not None:
        yield heads[winner]
        at[winner] += 1
        heads[winner] = runs[winner][at[winner]] if at[winner] < len(runs[winner]) else None
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def order_captures(index: DataFrame) -> DataFrame:
    """Put captures (url_key, captured_at, page_id) in one global order of URL key and time.

    Every task sorts its own captures into a run and cuts it at common bounds; the runs between two bounds are merged.
    Returns page_id, `part` (number of the stretch between bounds) and `place` in it. Bounds come from a sample of the
    keys, so they also cut the history of a URL with very many captures.
    """
    rows = index.count()
    parts = rows // RANGE_ROWS + 4
    key = ["url_key", "captured_at", "page_id"]
    index = index.select("url_key", F.unix_micros("captured_at").alias("captured_at"), "page_id")
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(max(rows, 1))) < SAMPLED * parts  # a fixed share of the rows, by chance
    bounds = sorted(tuple(r) for r in index.where(drawn).collect())[SAMPLED::SAMPLED]

    def sort_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = sorted(zip(*(batch.column(c).to_pylist() for c in key)))
            cut: dict[int, list[tuple]] = {}
            for row in run:
                cut.setdefault(bisect_right(bounds, row), []).append(row)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(list(cut), pa.int32()),
                **{c: pa.array([[row[i] for row in rows] for rows in cut.values()],
                               pa.list_(pa.string() if i == 0 else pa.int64())) for i, c in enumerate(key)}})

    def merge(table: pa.Table) -> pa.Table:
        runs = [list(zip(*columns)) for columns in zip(*(table.column(c).to_pylist() for c in key))]
        pages = [row[2] for row in merge_runs(runs)]
        return pa.table({"page_id": pa.array(pages, pa.int64()), "part": pa.array([table["part"][0].as_py()] * len(pages),
                         pa.int32()), "place": pa.array(range(len(pages)), pa.int64())})

    return (index.mapInArrow(sort_run, "part int, url_key array<string>, captured_at array<bigint>, page_id array<bigint>")
            .groupBy("part").applyInArrow(merge, "page_id bigint, part int, place bigint"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and give each capture its place in the global order.

    Pages have no capture time of their own: they count as captured one second apart, in the order of page_id.
    """
    path = os.path.join(checkpoint_root(spark), f"warc-{uuid.uuid4()}")
    run = write_archive(read(spark, folder, "pages"), path)
    records = read_archive(spark, path, run).drop("payload").withColumn("url_key", url_key(F.col("url"))).checkpoint()
    places = order_captures(records)
    return records.join(places, "page_id").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "part", "place")
