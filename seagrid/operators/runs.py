"""Started processing runs: what they owe, what they made, and which products are out of date."""

from __future__ import annotations

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seagrid.functions.columns import iso_to_ts
from seagrid.functions.joins import bounded_broadcast
from seagrid.operators.lineage import FL_AREA, L2, L3, S3A_L1, WV2_IMAGE, WV2_META, find_inputs
from seagrid.operators.logs import count_log_matches
from seagrid.operators.pixels import REGIONS, range_checked, scene_cells

CHL_RUNS = "s3_chl_"
MAP_PROVENANCE = "l3_map_v1"

# Products that a run must have catalogued for its area and time, by the beginning of its dag_id.
OWED = {CHL_RUNS: (49, 50), "wv_map_": (37, 38, 39)}

# Stages: product, products it is made from, and the inputs' area: a fixed one, 'own' or 'any'.
STAGES = (
    (L2, (S3A_L1,), "any"),
    (L3, (L2,), FL_AREA),
    *((output, (WV2_IMAGE, WV2_META), "own") for output in (37, 38, 39, 40)),
)


def failed_runs(runs: DataFrame, catalog: DataFrame, areas: DataFrame, rules: DataFrame, task_logs: DataFrame,
                owed: dict[str, tuple[int, ...]] = OWED) -> DataFrame:
    """Runs that lack a product they owe, with the missing products and the known errors in their logs.

    A product has arrived when the catalog has a row of it for the run's area and time, whatever its status. A run
    whose area name is unknown is not judged. Logs belong to a run by dag_id and instant, in any task and try."""
    prefix = "|".join(owed)
    dag = F.col("dag_id")
    products = F.create_map(*[x for k, v in owed.items() for x in (F.lit(k), F.array(*[F.lit(p) for p in v]))])
    started = runs.select(
        "dag_id", "execution_date", F.regexp_extract(dag, rf"^({prefix})(.*)$", 2).alias("area_name"),
        products[F.regexp_extract(dag, rf"^({prefix})", 1)].alias("owed")).where("owed IS NOT NULL").distinct()
    names = bounded_broadcast(areas.select(F.col("short_name").alias("area_name"), F.col("id").alias("area_id")))
    arrived = catalog.where(F.col("product_id").isin(*{p for v in owed.values() for p in v})).groupBy(
        "area_id", F.col("date_time").alias("execution_date")).agg(F.collect_set("product_id").alias("_found"))
    lacking = (started.join(names, "area_name").join(arrived, ["area_id", "execution_date"], "left")
               .groupBy("dag_id", "execution_date", "area_name", "owed")
               .agg(F.flatten(F.collect_list("_found")).alias("_found"))
               .withColumn("missing", F.array_sort(F.array_except("owed", "_found"))).where("size(missing) > 0"))
    errors = (count_log_matches(task_logs.where(dag.rlike(rf"^({prefix})")), rules).where("n_lines > 0")
              .groupBy("dag_id", iso_to_ts(F.col("run")).alias("execution_date"))
              .agg(F.array_sort(F.collect_set("key")).alias("errors")))
    return lacking.join(errors, ["dag_id", "execution_date"], "left").select(
        "dag_id", "execution_date", "area_name", "missing",
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"))


def chl_run_work(runs: DataFrame, catalog: DataFrame, areas: DataFrame, regions=REGIONS) -> DataFrame:
    """Every started chlorophyll run with its area, region, L2 scene and, where there is nothing to map, the outcome.

    Outcomes: 'exists' (the map is catalogued), 'no_input', 'conflict' (several scenes), 'no_region'."""
    names = F.create_map(*[x for r in regions for x in (F.lit(r[0].lower()), F.lit(r[0]))])
    area = bounded_broadcast(areas.select(F.col("short_name").alias("area_name"), F.col("id").alias("area_id")))
    done = catalog.where((F.col("product_id") == L3) & (F.col("provenance") == MAP_PROVENANCE)).select(
        "area_id", F.col("date_time").alias("execution_date")).distinct().withColumn("_done", F.lit(True))
    found = find_inputs(runs, catalog, areas, CHL_RUNS).select("dag_id", "execution_date", "n_l2", "l2_id").withColumn(
        "area_name", F.expr(f"substring(dag_id, {len(CHL_RUNS) + 1})"))
    found = found.join(area, "area_name", "left").join(done, ["area_id", "execution_date"], "left")
    region = names[F.col("area_name")]
    outcome = (F.when(F.col("_done"), "exists").when(F.col("n_l2") == 0, "no_input").when(F.col("n_l2") > 1, "conflict")
               .when(region.isNull(), "no_region"))
    return found.select("dag_id", "execution_date", "area_id", region.alias("region"), "l2_id", outcome.alias("outcome"))


def chl_map_cells(work: DataFrame, pixels: DataFrame, regions=REGIONS) -> DataFrame:
    """Range-checked cells of the maps still to make: (l2_id, region, ix, iy, n, chl, valid).

    Only pixels of the runs' own scenes are gridded; the runs are the small side of that join."""
    todo = work.where("outcome IS NULL").select(F.col("l2_id").alias("scene_id"), "region").distinct()
    cells = scene_cells(pixels.join(todo.select("scene_id").distinct(), "scene_id", "left_semi"), regions)
    cells = cells.join(todo, ["scene_id", "region"]).withColumn("mean_chl", F.col("s") / F.col("n"))
    return range_checked(cells).select(F.col("scene_id").alias("l2_id"), "region", "ix", "iy", "n", "chl", "valid")


def chl_run_results(work: DataFrame, cells: DataFrame) -> DataFrame:
    """Outcome of every run, with the numbers of cells and valid cells of its map and their mean."""
    maps = cells.groupBy("l2_id", "region").agg(
        F.count("*").alias("n_cells"), F.sum(F.col("valid").cast("long")).alias("n_valid"),
        F.avg(F.when(F.col("valid"), F.col("chl"))).alias("mean_chl"))
    made = work.join(maps, ["l2_id", "region"], "left")
    made = made.withColumn("outcome", F.coalesce("outcome", F.when(F.col("n_cells") > 0, "made").otherwise("empty")))

    return made.select("dag_id", "execution_date", "outcome", "l2_id", *[
        F.when(F.col("outcome") == "made", F.col(c)).otherwise(0).cast("long").alias(c) for c in ("n_cells", "n_valid")],
        F.when(F.col("outcome") == "made", F.col("mean_chl")).alias("mean_chl"))


def current_files(catalog: DataFrame) -> DataFrame:
    """The latest file (largest id) of each product, time and area; later copies of the same content do not count."""
    place = ["product_id", "date_time", "area_id"]
    known = F.col("multihash").isNotNull() & (F.col("multihash") != "")
    # A file without a known hash is content of its own.
    content = F.when(known, F.col("multihash")).otherwise(F.concat(F.lit("\0"), F.col("id").cast("string")))
    firsts = catalog.groupBy(*place, content.alias("_content")).agg(F.min("id").alias("id"))
    return firsts.groupBy(*place).agg(F.max("id").alias("id"))


def stale_products(catalog: DataFrame, stages=STAGES) -> DataFrame:
    """Files made before their newest input arrived, or from a file that is itself stale.

    Returns id, product_id, area_id, date_time, wave (1 can be remade at once, 2 after wave 1, ...) and causes: the ids
    of the newer inputs, here or further up. Stages are settings: each takes one step, after those it is made from."""
    spec = {product: (inputs, area) for product, inputs, area in stages}
    products = list(TopologicalSorter({p: inputs for p, (inputs, _) in spec.items()}).static_order())
    files = current_files(catalog.where(F.col("product_id").isin(*products)).select(
        "id", "product_id", "date_time", "area_id", "multihash")).checkpoint()
    judged: dict[int, DataFrame] = {}  # files of each product with wave and causes; wave 0: up to date
    for product in products:
        own = files.where(F.col("product_id") == product)
        if product not in spec:
            judged[product] = own.withColumn("wave", F.lit(0)).withColumn("causes", F.array().cast("array<bigint>"))
            continue
        inputs, area = spec[product]
        keys = ["date_time", "area_id"] if area == "own" else ["date_time"]
        sources = None
        for source in inputs:
            rows = judged[source] if area in ("own", "any") else judged[source].where(F.col("area_id") == area)
            newest = rows.groupBy(*keys).agg(F.max(F.struct("id", "wave", "causes")).alias("_in"))
            sources = newest if sources is None else sources.unionByName(newest)
        met = own.join(sources, keys)
        newer, stale = F.col("_in.id") > F.col("id"), F.col("_in.wave") > 0
        found = met.where(newer | stale).groupBy("id").agg(
            (F.max("_in.wave") + 1).alias("wave"), F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                F.concat("_in.causes", F.when(newer, F.array("_in.id")).otherwise(F.array().cast("array<bigint>")))))))
            .alias("causes"))
        judged[product] = own.join(found, "id", "left").select(
            *own.columns, F.coalesce("wave", F.lit(0)).alias("wave"),
            F.coalesce("causes", F.array().cast("array<bigint>")).alias("causes")).checkpoint()
    stale_files = [judged[p].where("wave > 0") for p in spec]
    out = stale_files[0]
    for rows in stale_files[1:]:
        out = out.unionByName(rows)
    return out.select("id", "product_id", "area_id", "date_time", "wave", "causes")
