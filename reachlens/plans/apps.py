"""Apps and behaviour: catalogue, top apps, categories, life stages and interest audiences.

A device's app use is reduced to distinct (device, bundle) pairs before it
meets the app catalogue, a fixed-size dimension joined by bundle.  A bundle
listed several times counts once per listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.text import same_text
from reachlens.functions.timeparts import hour_in_range, local_hour
from reachlens.operators.joins import cell_of, restrict_to
from reachlens.operators.reach import reach_by, top_k, top_n_per_group, top_n_where
from reachlens.operators.sets import audience_intersect
from reachlens.operators.views import elements, field_array
from reachlens.plans.common import profiled_audience, tables, valid_snap
from reachlens.sources.sinks import EXACT_CSV, for_partitioned_write, output_dir, write_csv

LEVEL_COLUMNS = {1: "app_l1_name", 2: "app_l2_name", 3: "app_l3_name"}


def app_catalog_from(master: DataFrame, levels: DataFrame, lifestages: DataFrame,
                     how: str = "left", distinct: bool = True) -> DataFrame:
    """bundle -> three category levels and life stage; one row per distinct catalogue listing.

    With ``distinct=False`` every catalogue row is kept, exact repeats included.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    return ((master.distinct() if distinct else master)
            .join(levels, "app_level_id", how)
            .join(lifestages, "app_lifestage_id", how)
            .select("bundle", "app_level_id", "app_lifestage_id", "app_l1_name", "app_l2_name", "app_l3_name",
                    "lifestage_name", "lifestage_type", "lifestage_status"))


def app_catalog(spark: SparkSession, root: str, how: str = "left") -> DataFrame:
    """The flattened app catalogue: each listing with category levels and life stage."""
    t = tables(spark, root)
    return app_catalog_from(t.app_master, t.app_levels, t.app_lifestages, how)


def _catalog(t) -> DataFrame:
    return app_catalog_from(t.app_master, t.app_levels, t.app_lifestages)


def device_bundles(snap: DataFrame, keep: Sequence[str] = ("ifa",)) -> DataFrame:
    """Distinct (keep..., bundle) of app elements with a bundle, for valid ids."""
    e = elements(valid_snap(snap), "app", ("bundle",), keep)
    return e.filter(F.col("bundle").isNotNull()).distinct()


def category_reach(bundles: DataFrame, catalog: DataFrame, levels: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Distinct devices per (level, category) from (ifa, bundle) pairs; unlisted apps count nowhere."""
    labelled = bundles.join(catalog, "bundle").select(
        "ifa", F.inline(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(LEVEL_COLUMNS[lv]).alias("category"))
                                  for lv in levels])))
    return reach_by(labelled.filter(F.col("category").isNotNull()), ["level", "category"])


def app_category_reach(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Distinct devices per app category at levels 1, 2 and 3, without uncatalogued apps."""
    t = tables(spark, root)
    return category_reach(device_bundles(t.months(periods)), _catalog(t))


def top_apps(spark: SparkSession, root: str, n: int = 10, l1: Sequence[str] | None = None,
             l2: Sequence[str] | None = None, periods: Sequence[str] | None = None) -> DataFrame:
    """Top ``n`` apps by distinct devices, optionally only through listings in chosen categories."""
    t = tables(spark, root)
    b = device_bundles(t.months(periods))
    if l1 or l2:
        cat = _catalog(t)
        cond = F.lit(False)
        if l1:
            cond = cond | F.col("app_l1_name").isin(*l1)
        if l2:
            cond = cond | F.col("app_l2_name").isin(*l2)
        b = restrict_to(b, cat.filter(cond).select("bundle").distinct(), "bundle")
    return top_k(reach_by(b, ["bundle"]), "reach", "bundle", n).select("rank", "bundle", "reach")


def top_apps_per_category(spark: SparkSession, root: str, n: int = 20,
                          periods: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` apps of highest reach inside each level-1 app category."""
    t = tables(spark, root)
    listed = (_catalog(t).select(F.col("app_l1_name").alias("category"), "bundle")
              .filter(F.col("category").isNotNull()).distinct())
    per_bundle = reach_by(device_bundles(t.months(periods)), ["bundle"])
    ranked = top_n_per_group(per_bundle.join(listed, "bundle"), ["category"], "reach", "bundle", n)
    return ranked.select("category", "rank", "bundle", "reach")


def lifestage_reach(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Distinct devices per life stage implied by app use, per (type, name) and per type."""
    t = tables(spark, root)
    stages = (_catalog(t).filter(F.col("lifestage_name").isNotNull())
              .select("bundle", "lifestage_type", "lifestage_name").distinct())
    used = device_bundles(t.months(periods)).join(stages, "bundle").select(
        "ifa", "lifestage_type", "lifestage_name").distinct()
    return (used.groupingSets([["lifestage_type", "lifestage_name"], ["lifestage_type"]],
                              "lifestage_type", "lifestage_name")
            .agg(F.count_distinct("ifa").alias("reach")))


def _listed_in(cat: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return cat.filter(F.col(column).isin(*values)).select("bundle").distinct()


def interest_audience(spark: SparkSession, root: str, categories: Sequence[str] = ("Finance",),
                      level: int = 1, periods: Sequence[str] | None = None) -> DataFrame:
    """Devices using any app listed in the given categories at ``level``."""
    t = tables(spark, root)
    wanted = _listed_in(_catalog(t), LEVEL_COLUMNS[level], categories)
    return restrict_to(device_bundles(t.months(periods)), wanted, "bundle").select("ifa").distinct()


def keyword_audience(spark: SparkSession, root: str, category: str = "Travel",
                     keywords: Sequence[str] = ("ride", "cab"), periods: Sequence[str] | None = None) -> DataFrame:
    """Devices with an app of a level-1 category whose lower-cased name contains any keyword."""
    t = tables(spark, root)
    wanted = _listed_in(_catalog(t), "app_l1_name", [category])
    e = elements(valid_snap(t.months(periods)), "app", ("bundle", "asn"), ("ifa",))
    name = F.lower(F.col("asn"))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | name.contains(k.lower())
    passing = e.filter(F.col("bundle").isNotNull() & F.col("asn").isNotNull() & hit)
    return restrict_to(passing, wanted, "bundle").select("ifa").distinct()


def lifestage_audience(spark: SparkSession, root: str, status: str = "parent",
                       names: Sequence[str] | None = None, exclude: Sequence[str] = ("New parent",),
                       periods: Sequence[str] | None = None) -> DataFrame:
    """Devices with an app whose life stage passes the test; exclusions drop app rows, not devices."""
    t = tables(spark, root)
    cat = _catalog(t).filter(F.col("lifestage_status") == status)
    if names:
        cat = cat.filter(F.col("lifestage_name").isin(*names))
    if exclude:
        cat = cat.filter(~F.col("lifestage_name").isin(*exclude))
    return restrict_to(device_bundles(t.months(periods)), cat.select("bundle").distinct(),
                       "bundle").select("ifa").distinct()


def multi_app_users(spark: SparkSession, root: str, at_least: int = 3,
                    periods: Sequence[str] | None = None) -> DataFrame:
    """Devices using at least ``at_least`` distinct catalogued apps."""
    t = tables(spark, root)
    listed = t.app_master.select("bundle").distinct()
    b = restrict_to(device_bundles(t.months(periods)), listed, "bundle")
    return b.groupBy("ifa").agg(F.count("*").alias("apps")).filter(F.col("apps") >= at_least)


def category_apps(spark: SparkSession, root: str, category: str = "Shopping",
                  periods: Sequence[str] | None = None) -> DataFrame:
    """Distinct app display names observed in one level-1 category, with their reach."""
    t = tables(spark, root)
    wanted = _listed_in(_catalog(t), "app_l1_name", [category])
    e = elements(valid_snap(t.months(periods)), "app", ("bundle", "asn"), ("ifa",))
    named = (restrict_to(e.filter(F.col("bundle").isNotNull()), wanted, "bundle")
             .select("ifa", F.trim("asn").alias("asn")).filter(F.col("asn").isNotNull() & (F.col("asn") != "")))
    return reach_by(named, ["asn"])


_COMPARE = {">": lambda v, x: v > x, ">=": lambda v, x: v >= x, "<": lambda v, x: v < x,
            "<=": lambda v, x: v <= x}


def usage_test(grain: str, op: str, threshold: float):
    """Row predicate: the row total, or any gps or app element's request count, compared with a threshold."""
    if op not in _COMPARE:
        raise ValueError(f"op must be one of {sorted(_COMPARE)}")
    cmp = _COMPARE[op]
    if grain == "row":
        return F.coalesce(cmp(F.col("brq_count"), F.lit(threshold)), F.lit(False))
    if grain in ("gps", "app"):
        return F.exists(field_array(grain, "brq_count"), lambda v: F.coalesce(cmp(v, F.lit(threshold)), F.lit(False)))
    raise ValueError("grain must be 'row', 'gps' or 'app'")


def usage_audience(spark: SparkSession, root: str, threshold: float = 400, categories: Sequence[str] = ("Games",),
                   periods: Sequence[str] | None = None, grain: str = "row", op: str = ">") -> DataFrame:
    """Heavy (or light) users of given app categories.

    A device qualifies when some row of the periods passes the usage test -
    the row's request total, or any location (``gps``) or app element's count,
    compared with ``threshold`` by ``op`` - and some row, possibly another,
    has an app listed under one of the level-1 ``categories``.
    """
    t = tables(spark, root)
    months = valid_snap(t.months(periods))
    heavy = months.filter(usage_test(grain, op, threshold)).select("ifa").distinct()
    wanted = _listed_in(_catalog(t), "app_l1_name", categories)
    users = restrict_to(device_bundles(months), wanted, "bundle").select("ifa").distinct()
    return audience_intersect([heavy, users])


PERSONA_SCHEMA = ("label string, reach bigint, rank int, section string")


def profile_sections(bundles: DataFrame, catalog: DataFrame, sections: Sequence[str],
                     top_n: int = 10) -> DataFrame:
    """(section, label, reach, rank) from distinct (ifa, bundle) pairs of an audience.

    Sections: 'app_l1', 'app_l2', 'app_l3' (category names), 'lifestage'
    (life-stage names) and 'top_app' (the ``top_n`` bundles of highest reach,
    catalogued or not, ties by bundle).  All sections come from one aggregation
    over an exploded (section, label) column, so the pairs are read once.
    """
    labels = {"app_l1": "app_l1_name", "app_l2": "app_l2_name", "app_l3": "app_l3_name",
              "lifestage": "lifestage_name", "top_app": "bundle"}
    labelled = bundles.join(catalog, "bundle", "left").select(
        "ifa", F.inline(F.array(*[F.struct(F.lit(s).alias("section"), F.col(labels[s]).alias("label"))
                                  for s in sections])))
    counted = reach_by(labelled.filter(F.col("label").isNotNull()), ["section", "label"])
    return top_n_where(counted, F.col("section") == "top_app", ["section"], "reach", "label", top_n).select(
        "section", "label", "reach", "rank")


def persona_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """App-category, top-app and life-stage profile of the geofence audience, one CSV per section."""
    t = tables(spark, root)
    aud = profiled_audience(t)
    bundles = restrict_to(device_bundles(t.months()), aud)
    report = profile_sections(bundles, _catalog(t), ("app_l1", "app_l2", "app_l3", "lifestage", "top_app"))
    path = f"{output_dir(spark, 'persona_report', out)}/sections"
    (for_partitioned_write(report, "section").write.mode("overwrite").partitionBy("section")
     .option("partitionOverwriteMode", "static").options(**EXACT_CSV).csv(path))
    back = spark.read.schema(PERSONA_SCHEMA).options(**EXACT_CSV).csv(path)
    return back.select("section", "label", "reach", "rank")


def daypart_persona(spark: SparkSession, root: str, district: str = "Nodipur", h1: int = 17,
                    h2: int = 19, offset: str = "+06:00") -> DataFrame:
    """App and life-stage profile of devices located in a district during local hours h1..h2.

    The hour belongs to the location element; the devices' apps are then taken
    from all their daily rows, at any hour.
    """
    t = tables(spark, root)
    days = valid_snap(t.days())
    cells = (t.area_cells.filter(same_text("district", district))
             .select(F.col("geohash").alias("cell")).distinct())
    locs = elements(days, "gps", ("geohash", "last_seen"), ("ifa",))
    located = (locs.filter(F.col("geohash").isNotNull()
                           & hour_in_range(local_hour("last_seen", offset), h1, h2))
               .select("ifa", cell_of("geohash", 6).alias("cell")))
    aud = restrict_to(located, cells, "cell").select("ifa").distinct()
    bundles = restrict_to(device_bundles(days), aud)
    report = profile_sections(bundles, _catalog(t), ("app_l1", "lifestage", "top_app"))
    return report.select("section", "label", "reach")
