"""Reading the text tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seagrid.session import checkpoint_root

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One text table of the folder. Makes sure that the session has a folder for checkpoints, which most operators use."""
    checkpoint_root(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))
