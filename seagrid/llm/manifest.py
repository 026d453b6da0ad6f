"""Merkle manifest of a dataset: one root digest for all rows, and a proof per row that leads up to it.

Every row is a leaf of its source's tree; the roots of the sources are the leaves of one more tree. Built levels are
stored as rows of BLOCK nodes each, linked to the row above, so a proof of any row needs few steps even among billions.
A recursive query climbs these links for all rows at once: it gathers the siblings and folds the digest of the row as
it is now, which gives the root again only if nothing was changed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.ranks import group_row_numbers
from seagrid.llm.tables import read
from seagrid.session import checkpoint_root

ARITY = 3
STEPS = 5               # levels of the tree in a stored row
BLOCK = ARITY ** STEPS  # nodes that a stored row takes together
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*fields: Column) -> Column:
    """SHA-256 (32 bytes) over all fields: '-' for null, else length in bytes, ':' and value, so no two rows run together."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")),
                        F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _blocks(members: DataFrame, height: int) -> DataFrame:
    """Nodes (tree, n, place, digest) of one height taken together in rows of BLOCK, with the levels that lie above them.

    `levels` holds the digests of each level, one after the other; `digest` is the single node on top. The last row of
    a tree that fits into one row ends at its first single node; all others rise by STEPS levels.
    """
    blocks = members.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda m: F.lower(F.hex(m["digest"])))
        .alias("level0"))
    for j in range(1, STEPS + 1):
        below = F.col(f"level{j - 1}")
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / ARITY).cast("int")), lambda i: F.sha2(
            F.array_join(F.slice(below, i * ARITY + 1, ARITY), ""), 256))
        rises = below.isNotNull() & ((F.col("n") > BLOCK) | (F.size(below) > 1))
        blocks = blocks.withColumn(f"level{j}", F.when(rises, runs))
    levels = F.array_compact(F.array(*[F.unhex(F.array_join(f"level{j}", "")) for j in range(STEPS + 1)]))
    blocks = blocks.select("tree", "n", F.lit(height).alias("height"), "block", levels.alias("levels"))
    last, up = F.col("n") <= BLOCK, F.col("tree") - 1
    beside = F.when(~last, F.col("block")).when(F.col("tree") > 0, up)  # place among the nodes of the row above
    return blocks.select(
        "tree", "n", "height", "block", F.slice("levels", 1, F.size("levels") - 1).alias("levels"),
        F.element_at("levels", -1).alias("digest"), F.when(last, F.lit(0)).otherwise(F.col("tree")).alias("up_tree"),
        F.when(last, F.lit(0)).otherwise(F.lit(height + 1)).alias("up_height"),
        F.floor(beside / BLOCK).alias("up_block"), (beside % BLOCK).cast("int").alias("up_place"))


def _grow(members: DataFrame, folder: str) -> DataFrame:
    """Write the stored rows of whole trees below `folder`, height by height; returns them."""
    height = 0
    while True:
        path = f"{folder}/height={height:02d}"
        _blocks(members, height).write.parquet(path)
        built = members.sparkSession.read.parquet(path)
        members = built.where(F.col("n") > BLOCK).select(
            "tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"), "digest")
        if members.isEmpty():
            return members.sparkSession.read.schema(built.schema).parquet(f"{folder}/height=*")
        height += 1


CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT doc_id, leaf, now AS folded, CAST('' AS BINARY) AS proof, CAST(NULL AS BINARY) AS subroot,
         CAST(NULL AS BINARY) AS root, tree, 0 AS height, CAST(floor(place / {BLOCK}) AS BIGINT) AS block,
         CAST(place % {BLOCK} AS INT) AS place
  FROM {{leaves}}
  UNION ALL
  SELECT doc_id, leaf, up.folded, up.proof, subroot, root, tree, height, block, place
  FROM (
    SELECT c.doc_id, c.leaf,
           aggregate(
             transform(n.levels, (x, j) -> named_struct(
               'level', x, 'place', CAST(floor(c.place / power({ARITY}, j)) AS INT))),
             named_struct('folded', c.folded, 'proof', c.proof),
             (low, run) -> named_struct(
               'folded', unhex(sha2(lower(hex(concat(
                 substring(run.level, 32 * (run.place - run.place % {ARITY}) + 1, 32 * (run.place % {ARITY})),
                 low.folded,
                 substring(run.level, 32 * (run.place + 1) + 1, 32 * ({ARITY - 1} - run.place % {ARITY}))))), 256)),
               'proof', concat(
                 low.proof,
                 substring(run.level, 32 * (run.place - run.place % {ARITY}) + 1, 32 * (run.place % {ARITY})),
                 substring(run.level, 32 * (run.place + 1) + 1, 32 * ({ARITY - 1} - run.place % {ARITY})))
             )) AS up,
           CASE WHEN c.tree > 0 AND n.up_tree = 0 THEN n.digest ELSE c.subroot END AS subroot,
           CASE WHEN n.up_block IS NULL THEN n.digest END AS root,
           n.up_tree AS tree, n.up_height AS height, n.up_block AS block, n.up_place AS place
    FROM climb c JOIN {{nodes}} n ON c.tree = n.tree AND c.height = n.height AND c.block = n.block)
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(root)) AS root,
       sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, folded = root AS verified
FROM climb WHERE root IS NOT NULL
"""


def verify_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of `rows` (doc_id, source, leaf, now) and check every row against it.

    `leaf` is the digest (32 bytes) that the manifest records, `now` that of the row as found later. Returns doc_id,
    leaf, subroot (of the row's source), root, proof_sha256 (of all siblings on the way up), folded_root and verified.
    Sources are ordered by their bytes, a null source first and as a source of its own; leaves by doc_id, null first.
    Repeated rows are leaves of their own. No rows give no result.
    """
    spark = rows.sparkSession
    folder = os.path.join(checkpoint_root(spark), f"manifest-{uuid.uuid4()}")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # a climb has as many rows as the dataset at every step
    rows.select("doc_id", "source", "leaf", "now").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    group_row_numbers(rows.groupBy("source").agg(F.count("*").alias("n")), [], [F.col("source").asc_nulls_first()],
                      "tree").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    numbered = rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    group_row_numbers(numbered.drop("source", "of"), ["tree"], [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("now")],
                      "place").withColumn("place", F.col("place") - 1).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    below = _grow(leaves.select("tree", "n", "place", F.col("leaf").alias("digest")), f"{folder}/nodes/of=sources")
    tops = below.where("up_tree = 0").select(
        F.lit(0).cast("bigint").alias("tree"), F.lit(sources.count()).cast("bigint").alias("n"),
        (F.col("tree") - 1).alias("place"), "digest")
    above = _grow(tops, f"{folder}/nodes/of=all")
    return spark.sql(CLIMB, leaves=leaves, nodes=below.unionByName(above))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check all documents against their manifest after every second one (by a hash of its id) has lost its line breaks."""
    docs = read(spark, folder, "documents")
    fields = [F.col(c) for c in FIELDS]
    cut = F.replace("text", F.lit("\n"), F.lit(""))
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    return verify_rows(docs.select(
        "doc_id", "source", row_digest(*fields).alias("leaf"),
        F.when(changed, row_digest(*fields[:-1], cut)).otherwise(row_digest(*fields)).alias("now")))
