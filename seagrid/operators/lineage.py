"""Lineage over the catalog: which outputs exist, which inputs a run reads, what is still to do.

Every check is an equi-join of the catalog with an aggregate of the catalog on the matching key
(date, area, product); aggregating first keeps each join one row per key on the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seagrid.functions.joins import bounded_broadcast

S3A_L1, L2, L3, S3B_L1 = 36, 49, 50, 52
WV2_IMAGE, WV2_META = 11, 14
WV2_OUTPUTS = (37, 38, 39)
FL_AREA = 12

# Processing steps: input product -> (output product, provenance of the output).
STEPS = ((S3A_L1, L2, "l2_proc_v2"), (L2, L3, "l3_map_v1"))


def skip_existing(catalog: DataFrame, area_id: int = FL_AREA, steps=STEPS) -> DataFrame:
    """Work items (input rows of a step) and whether their output is already catalogued."""
    wanted = F.create_map(*[x for s in steps for x in (F.lit(s[0]), F.lit(s[1]))])
    prov = F.create_map(*[x for s in steps for x in (F.lit(s[0]), F.lit(s[2]))])
    items = (catalog.where(F.col("product_id").isin(*[s[0] for s in steps]) & (F.col("area_id") == area_id))
             .select("id", "date_time", "area_id", wanted[F.col("product_id")].alias("wanted_product"),
                     prov[F.col("product_id")].alias("_prov")))
    outputs = (catalog.where(F.col("product_id").isin(*[s[1] for s in steps]) & F.col("provenance").isNotNull())
               .select(F.col("product_id").alias("wanted_product"), "date_time", "area_id",
                       F.col("provenance").alias("_prov")).distinct().withColumn("_hit", F.lit(True)))
    j = items.join(outputs, ["wanted_product", "date_time", "area_id", "_prov"], "left")
    exists = F.coalesce("_hit", F.lit(False))
    return j.select("id", F.col("wanted_product").cast("int"), exists.alias("exists"), (~exists).alias("run"))


def _matches(catalog: DataFrame, product: int, keys: list[str], prefix: str) -> DataFrame:
    return (catalog.where((F.col("product_id") == product) & F.col("id").isNotNull())
            .where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
            .groupBy(*keys).agg(F.count("*").alias(f"n_{prefix}"), F.min("id").alias(f"_{prefix}_min")))


def find_inputs(runs: DataFrame, catalog: DataFrame, areas: DataFrame, dag_prefix: str = "s3_chl_") -> DataFrame:
    """Inputs of each started chlorophyll run: L1 by date (any area), L2 by date and area."""
    names = bounded_broadcast(areas.select(F.col("short_name").alias("_area"), F.col("id").alias("area_id")))
    r = (runs.where(F.col("dag_id").startswith(dag_prefix)).select("dag_id", "execution_date").distinct()
         .withColumn("_area", F.expr(f"substring(dag_id, {len(dag_prefix) + 1})")))
    r = r.join(names, "_area", "left")
    l1 = _matches(catalog, S3A_L1, ["date_time"], "l1").withColumnRenamed("date_time", "execution_date")
    l2 = (_matches(catalog, L2, ["date_time", "area_id"], "l2").withColumnRenamed("date_time", "execution_date"))
    j = r.join(l1, "execution_date", "left").join(l2, ["execution_date", "area_id"], "left")
    n1 = F.coalesce("n_l1", F.lit(0)).cast("long")
    n2 = F.coalesce("n_l2", F.lit(0)).cast("long")
    return j.select("dag_id", "execution_date", n1.alias("n_l1"),
                    F.when(n1 == 1, F.col("_l1_min")).alias("l1_id"), n2.alias("n_l2"),
                    F.when(n2 == 1, F.col("_l2_min")).alias("l2_id"), ((n1 > 1) | (n2 > 1)).alias("conflict"))


def pair_inputs(catalog: DataFrame) -> DataFrame:
    """Each image with its metadata file(s) of the same date and area."""
    met = _matches(catalog, WV2_META, ["date_time", "area_id"], "met")
    img = catalog.where(F.col("product_id") == WV2_IMAGE).select("id", "date_time", "area_id")
    j = img.join(met, ["date_time", "area_id"], "left")
    n = F.coalesce("n_met", F.lit(0)).cast("long")
    return j.select("id", n.alias("n_met"), F.col("_met_min").alias("met_id"), (n >= 1).alias("paired"))


def all_products_exist(catalog: DataFrame, outputs=WV2_OUTPUTS, image: int = WV2_IMAGE) -> DataFrame:
    """Per image (area, date): which classification outputs are catalogued, and whether all are."""
    keys = (catalog.where((F.col("product_id") == image) & F.col("area_id").isNotNull()
                          & F.col("date_time").isNotNull()).select("area_id", "date_time").distinct())
    found = (catalog.where(F.col("product_id").isin(*outputs))
             .select("area_id", "date_time", "product_id").distinct()
             .groupBy("area_id", "date_time").agg(F.array_sort(F.collect_set("product_id")).alias("_p")))
    j = keys.join(found, ["area_id", "date_time"], "left")
    present = F.coalesce("_p", F.array().cast("array<int>"))
    return j.select("area_id", "date_time", present.alias("present"),
                    (F.size(present) == len(outputs)).alias("all_exist"))


def plan_wv2_runs(catalog: DataFrame, outputs=WV2_OUTPUTS) -> DataFrame:
    """Paired images whose classification outputs are not all there yet."""
    pairs = pair_inputs(catalog).where("paired").select("id", "met_id")
    img = catalog.where(F.col("product_id") == WV2_IMAGE).select("id", "area_id", "date_time")
    ape = all_products_exist(catalog, outputs).where(~F.col("all_exist"))
    want = F.array(*[F.lit(p) for p in outputs])
    return (pairs.join(img, "id").join(ape, ["area_id", "date_time"])
            .select("id", "met_id", "area_id", "date_time",
                    F.array_sort(F.array_except(want, "present")).alias("missing")))


def lineage_backlog(catalog: DataFrame, area_id: int = FL_AREA) -> DataFrame:
    """For each S3A L1 row: how many L2 and L3 rows of the same time exist, and the missing stage."""
    def stage(product, name):
        return (catalog.where((F.col("product_id") == product) & (F.col("area_id") == area_id))
                .groupBy("date_time").agg(F.count("*").alias(name)))

    l1 = catalog.where(F.col("product_id") == S3A_L1).select("id", "date_time")
    j = l1.join(stage(L2, "_n2"), "date_time", "left").join(stage(L3, "_n3"), "date_time", "left")
    n2 = F.coalesce("_n2", F.lit(0)).cast("long")
    n3 = F.coalesce("_n3", F.lit(0)).cast("long")
    return j.select("id", "date_time", n2.alias("n_l2"), n3.alias("n_l3"),
                    F.when(n2 == 0, "l2_missing").when(n3 == 0, "l3_missing").otherwise("complete").alias("stage"))
