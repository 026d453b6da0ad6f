"""Lineage jobs over an archive folder: each ``(spark, base)`` function returns its result."""

from __future__ import annotations

from seagrid.operators import lineage as lin
from seagrid.sources.tables import read_table


def skip_existing(spark, base):
    return lin.skip_existing(read_table(spark, base, "file_catalog"))


def find_inputs(spark, base):
    return lin.find_inputs(read_table(spark, base, "dag_runs"), read_table(spark, base, "file_catalog"),
                           read_table(spark, base, "area_names"))


def pair_inputs(spark, base):
    return lin.pair_inputs(read_table(spark, base, "file_catalog"))


def all_products_exist(spark, base):
    return lin.all_products_exist(read_table(spark, base, "file_catalog"))


def plan_wv2_runs(spark, base):
    return lin.plan_wv2_runs(read_table(spark, base, "file_catalog"))


def lineage_backlog(spark, base):
    return lin.lineage_backlog(read_table(spark, base, "file_catalog"))
