"""From raw documents to a training mix.

Each stage takes the documents that the stage before it kept and returns documents again, with the same columns; only
the last one adds a column. `run` writes every stage's result as Parquet below the folder that spark.checkpoint.dir
names, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.decontaminate import find_leaks
from seagrid.llm.jaccard import join_near
from seagrid.llm.language import identify
from seagrid.llm.mixing import draw
from seagrid.llm.substrings import drop_repeats
from seagrid.llm.tables import read
from seagrid.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and texts that look like none of the labelled languages."""
    accepted = identify(docs, F.lit(True)).where("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group with 80 % common 5-word shingles."""
    kept = join_near(docs, length=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document has; drop documents of which nothing is left.

    A text that loses words comes back as its remaining words, joined by one space; others stay as they are.
    """
    cut = drop_repeats(docs, carry=tuple(c for c in docs.columns if c != "doc_id"))
    shorter = F.col("n_removed") > 0
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .withColumn("n_chars", F.when(shorter, F.char_length("kept")).otherwise(F.col("n_chars")))
            .withColumn("text", F.when(shorter, F.col("kept")).otherwise(F.col("text"))).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = find_leaks(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that the sources have their target weights."""
    return draw(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    out = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4()}")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
