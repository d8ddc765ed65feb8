"""Reports that describe an audience, or the market of a month or day, section by section.

A report reads its snapshots once: every value a row shows becomes a (device,
kind, value) fact, and repeated facts collapse before anything is shuffled, so
a busy id costs no more than its distinct values.  Only then do facts meet the
audience and the lookups that name categories, life stages and districts; the
market report, without an audience, labels them first and shuffles them once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.operators import sets
from reachlens.operators.joins import restrict_to
from reachlens.operators.reach import reach_by
from reachlens.operators.views import field_array
from reachlens.plans.apps import app_catalog_from
from reachlens.plans.carriers import churn_audience_export
from reachlens.plans.common import tables, valid_snap
from reachlens.sources.schemas import SCHEMAS
from reachlens.sources.sinks import output_dir, read_audience, read_csv, write_csv
from reachlens.sources.tables import scan_snapshots


def shown_values(snap: DataFrame, single: Mapping[str, Column], several: Mapping[str, Column],
                 keep: Sequence[str] = ("ifa",), repeats: bool = False) -> DataFrame:
    """Distinct (keep..., kind, value) of valid rows; ``several`` holds arrays of values.  NULL values are dropped.

    With ``repeats`` facts stay as often as they occur, for callers that
    collapse them later: that takes one shuffle less.
    """
    def fact(kind: str) -> Callable[[Column], Column]:
        return lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    facts = F.concat(F.array(*[fact(k)(v) for k, v in single.items()]),
                     *[F.transform(v, fact(k)) for k, v in several.items()])
    shown = valid_snap(snap).select(*keep, F.inline(facts)).filter(F.col("value").isNotNull())
    return shown if repeats else shown.distinct()


def with_labels(facts: DataFrame, labels: DataFrame, hidden: Sequence[str]) -> DataFrame:
    """``facts`` as (..., section, value), together with the labels that lookups give their values.

    ``labels`` has (kind, value, section, label).  Facts of a ``hidden`` kind
    only count through their labels.
    """
    pair = F.struct("section", F.col("label").alias("value"))
    named = labels.filter(F.col("label").isNotNull()).groupBy("kind", "value").agg(F.collect_set(pair).alias("labels"))
    own = F.array(F.struct(F.col("kind").alias("section"), "value"))
    shown = F.concat(F.when(F.col("kind").isin(*hidden), F.slice(own, 1, 0)).otherwise(own),
                     F.coalesce("labels", F.slice(own, 1, 0)))
    others = [c for c in facts.columns if c not in ("kind", "value")]
    return facts.join(named, ["kind", "value"], "left").select(*others, F.inline(shown))


PROFILE_SCHEMA = "section string, value string, reach bigint"


def audience_profile_report(spark: SparkSession, root: str, audience: str | None = None, out: str | None = None) -> DataFrame:
    """Who the devices of a delivered id list are: handsets, apps, life stages, districts, age, gender and affluence.

    ``audience`` is the path of an exported CSV list; by default the churners
    of a carrier are exported first and read from there.  The row of section
    ``size`` counts every id of the list, also those without a snapshot.  The
    report is written as CSV and read back.
    """
    t = tables(spark, root)
    path = output_dir(spark, "audience_profile_report", out)
    if audience is None:
        churn_audience_export(spark, t, out=f"{path}/audience")
        audience = f"{path}/audience/csv"
    members = sets.audience(read_audience(spark, audience))
    facts = shown_values(t.months(), {"vendor": F.col("device.device_vendor"), "handset": F.col("device.device_name")},
                         {"app": field_array("app", "bundle"),
                          "cell": F.transform(field_array("gps", "geohash"), lambda g: F.substring(g, 1, 6))})
    listings = app_catalog_from(t.app_master, t.app_levels, t.app_lifestages)
    labels = listings.select(F.lit("app").alias("kind"), F.col("bundle").alias("value"), F.inline(F.array(*[
        F.struct(F.lit(s).alias("section"), F.col(c).alias("label"))
        for s, c in {"app_l1": "app_l1_name", "lifestage": "lifestage_name"}.items()])))
    districts = t.area_cells.select(F.lit("cell").alias("kind"), F.col("geohash").alias("value"),
                                    F.lit("district").alias("section"), F.col("district").alias("label"))
    people = shown_values(t.demographics, {"age": F.col("age_label"), "gender": F.col("gender")}, {}).unionByName(
        shown_values(t.device_affluence, {"affluence": F.lower("final_affluence")}, {}))
    shown = with_labels(restrict_to(facts.unionByName(people), members), labels.unionByName(districts), hidden=("cell",))
    size = members.select("ifa", F.lit("size").alias("section"), F.lit(None).cast("string").alias("value"))
    write_csv(reach_by(shown.unionByName(size), ["section", "value"]), f"{path}/report")
    return read_csv(spark, f"{path}/report", PROFILE_SCHEMA)


# The sections of the market report and how many values each keeps.
MARKET_SECTIONS = {"vendor": 5, "model": 20, "app": 20, "lifestage": 10}


def period_market_report(spark: SparkSession, lake: str, periods: Sequence[str], app_master: str, app_lifestages: str,
                         dataset: str = "ids", country: str = "QZ", folder: str = "{}",
                         sections: Mapping[str, int] = MARKET_SECTIONS) -> DataFrame:
    """The handset vendors, models, apps and life stages of highest reach in each month or day.

    Months (yyyyMM) and days (yyyyMMdd) may be mixed; a period without a folder
    in the lake fails the report (see :func:`scan_snapshots`).  ``app_master``
    and ``app_lifestages`` are CSV files with a header.
    """
    kinds = [[p for p in periods if len(p) == 6], [p for p in periods if len(p) != 6]]
    snaps = [scan_snapshots(spark, lake, dataset, country, k, folder) for k in kinds if k]
    facts = sets.union_all([shown_values(s, {"vendor": F.col("device.device_vendor"), "model": F.col("device.device_model")},
                                         {"app": field_array("app", "asn"), "bundle": field_array("app", "bundle")},
                                         keep=("period", "ifa"), repeats=True) for s in snaps])
    stages = read_csv(spark, app_lifestages, SCHEMAS["app_lifestages"])
    labels = read_csv(spark, app_master, SCHEMAS["app_master"]).join(stages, "app_lifestage_id").select(
        F.lit("bundle").alias("kind"), F.col("bundle").alias("value"), F.lit("lifestage").alias("section"),
        F.col("lifestage_name").alias("label"))
    # The app lookups do not grow with the snapshots.  Broadcast, they label facts where these are read,
    # so that devices and values are shuffled once, to be counted.
    shown = with_labels(facts, F.broadcast(labels), hidden=("bundle",)).withColumn("value", F.trim("value"))
    reach = reach_by(shown.filter(~F.lower("value").isin("", "null")), ["period", "section", "value"])
    w = Window.partitionBy("period", "section").orderBy(F.desc("reach"), "value")
    kept = F.create_map(*[F.lit(x) for pair in sections.items() for x in pair])[F.col("section")]
    return (reach.withColumn("rank", F.row_number().over(w)).filter((F.col("rank") <= max(sections.values())) & (F.col("rank") <= kept))
            .select("period", "section", "rank", "value", "reach"))
