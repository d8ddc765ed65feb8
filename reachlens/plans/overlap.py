"""How much of what describes one audience is found in another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.operators.joins import restrict_to
from reachlens.operators.sets import audience, membership
from reachlens.plans.apps import LEVEL_COLUMNS, app_catalog_from, device_bundles
from reachlens.plans.audiences import place_criterion
from reachlens.plans.common import tables
from reachlens.plans.geo import home_districts


def audience_overlap_profile(spark: SparkSession, root: str, seed: DataFrame | None = None,
                             candidate: DataFrame | None = None) -> DataFrame:
    """App categories and home districts of a seed audience, with the share of both audiences that has each.

    ``seed`` and ``candidate`` have an ``ifa`` column; by default they are the
    visitors of airports and of hotels.  ``found_share`` is the part of a
    section's labels that any candidate has.  Devices are labelled once, with
    their membership in both audiences beside them.
    """
    t = tables(spark, root)
    seed = place_criterion(t, "APT") if seed is None else audience(seed)
    candidate = place_criterion(t, "HTL") if candidate is None else audience(candidate)
    members = membership({"seed": seed, "candidate": candidate})
    catalog = app_catalog_from(t.app_master, t.app_levels, t.app_lifestages)
    names = F.array(*[F.struct(F.lit(f"app_l{level}").alias("section"), F.col(c).alias("label")) for level, c in LEVEL_COLUMNS.items()])
    apps = restrict_to(device_bundles(t.months()), members).join(catalog, "bundle").select("ifa", F.inline(names)).distinct()
    homes = home_districts(t.days(), t.area_cells).select("ifa", F.lit("home_district").alias("section"), F.col("district").alias("label"))
    held = apps.unionByName(homes).filter(F.col("label").isNotNull()).join(members, "ifa").groupBy("section", "label").agg(
        F.count_if("seed").alias("s"), F.count_if("candidate").alias("c"))
    sizes = members.agg(F.count_if("seed").alias("seeds"), F.count_if("candidate").alias("candidates"))
    shares = held.filter("s > 0").join(F.broadcast(sizes)).select(
        "section", "label", (F.col("s") / F.col("seeds")).alias("seed_share"),
        F.coalesce(F.try_divide("c", "candidates"), F.lit(0.0)).alias("candidate_share"))
    found = F.avg(F.when(F.col("candidate_share") > 0, 1.0).otherwise(0.0)).over(Window.partitionBy("section"))
    return shares.withColumn("found_share", found)
