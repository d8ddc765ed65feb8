"""Demographics and audience building: profiles, affluence, segments, set operations, exports.

Audiences are one-column frames of distinct valid ids.  Profiles join an
audience to per-device attribute tables after both are reduced to distinct
(device, value) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.ids import valid_id
from reachlens.functions.labels import AFFLUENCE_TIERS, age_band, income_midpoint
from reachlens.functions.text import same_text
from reachlens.operators import sets
from reachlens.operators.joins import restrict_to
from reachlens.operators.reach import reach_by
from reachlens.plans.apps import _catalog, device_bundles
from reachlens.plans.common import literal_frame, profiled_audience, tables, valid_snap
from reachlens.sources.sinks import export_audience as write_audience
from reachlens.sources.sinks import export_split, output_dir


def affluence_reach(spark: SparkSession, root: str, tiers: Sequence[str] = AFFLUENCE_TIERS) -> DataFrame:
    """Reach of the geofence audience per affluence tier; a match in any month counts."""
    t = tables(spark, root)
    aud = profiled_audience(t)
    names = F.create_map(*[x for tier in tiers for x in (F.lit(tier.strip().lower()), F.lit(tier))])
    aff = (t.device_affluence.select("ifa", names[F.lower(F.trim("final_affluence"))].alias("tier"))
           .filter(F.col("tier").isNotNull()).distinct())
    counts = reach_by(restrict_to(aff, aud), ["tier"])
    all_tiers = literal_frame(spark, [(x,) for x in tiers], "tier string")
    return all_tiers.join(counts, "tier", "left").select(
        "tier", F.coalesce("reach", F.lit(0)).cast("long").alias("reach"))


def demographic_profile(spark: SparkSession, root: str, keep_unknown: bool = True,
                        periods: Sequence[str] | None = None) -> DataFrame:
    """Reach of the geofence audience per predicted (age band, gender), keeping or dropping unknowns."""
    t = tables(spark, root)
    aud = profiled_audience(t)
    demo = t.demographics
    if periods:
        demo = demo.filter(F.col("period").isin(*periods))
    pairs = demo.select("ifa", "age_label", "gender").distinct()
    if keep_unknown:
        prof = aud.join(pairs, "ifa", "left")
    else:
        prof = aud.join(pairs, "ifa", "inner").filter(F.col("age_label").isNotNull() & F.col("gender").isNotNull())
    return reach_by(prof, ["age_label", "gender"])


def age_band_reach(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Distinct devices per age band of the reported age in monthly snapshots."""
    t = tables(spark, root)
    rows = valid_snap(t.months(periods)).select("ifa", "period", age_band("user.age").alias("band"))
    return reach_by(rows, ["period", "band"])


# ---------------------------------------------------------------- criteria for segments

def place_criterion(t, prefix: str) -> DataFrame:
    pois = t.poi_master.filter(F.col("level_id").startswith(prefix)).select(F.col("unique_id").alias("poi_id"))
    hits = t.geofence_hits.filter(valid_id("dev_ifa"))
    return restrict_to(hits, pois, "poi_id").select(F.col("dev_ifa").alias("ifa")).distinct()


def affluence_criterion(t, tiers: Sequence[str]) -> DataFrame:
    want = [x.strip().lower() for x in tiers]
    return (t.device_affluence.filter(valid_id("ifa") & F.lower(F.trim("final_affluence")).isin(*want))
            .select("ifa").distinct())


def demographic_criterion(t, column: str, values: Sequence[str]) -> DataFrame:
    return t.demographics.filter(valid_id("ifa") & F.col(column).isin(*values)).select("ifa").distinct()


def interest_criterion(t, l1: Sequence[str]) -> DataFrame:
    listed = _catalog(t).filter(F.col("app_l1_name").isin(*l1)).select("bundle").distinct()
    return restrict_to(device_bundles(t.months()), listed, "bundle").select("ifa").distinct()


def price_below_criterion(t, price: float) -> DataFrame:
    return t.device_prices.filter(valid_id("ifa") & (F.col("price") < price)).select("ifa").distinct()


def build_segment(spark: SparkSession, root: str, all_of: dict | None = None, any_of: dict | None = None,
                  none_of: dict | None = None) -> DataFrame:
    """Audience from all-of, any-of and none-of criteria; each may be met by a different row.

    Criteria are given as ``{name: (kind, argument)}`` with kinds ``place``
    (POI code prefix), ``affluence`` (tiers), ``age`` (labels), ``gender``
    (values), ``interest`` (level-1 app categories) and ``price_below``.
    """
    t = tables(spark, root)
    if all_of is None and any_of is None and none_of is None:
        all_of = {"place": ("place", "FNB"), "affluence": ("affluence", ("High", "Ultra High"))}
        any_of = {"gender": ("gender", ("F",)), "age": ("age", ("25-34",))}
        none_of = {"cheap_handset": ("price_below", 250)}

    def resolve(spec: dict | None) -> dict[str, DataFrame]:
        out = {}
        for name, (kind, arg) in (spec or {}).items():
            if kind == "place":
                out[name] = place_criterion(t, arg)
            elif kind == "affluence":
                out[name] = affluence_criterion(t, arg)
            elif kind == "age":
                out[name] = demographic_criterion(t, "age_label", arg)
            elif kind == "gender":
                out[name] = demographic_criterion(t, "gender", arg)
            elif kind == "interest":
                out[name] = interest_criterion(t, arg)
            elif kind == "price_below":
                out[name] = price_below_criterion(t, arg)
            else:
                raise ValueError(f"unknown criterion kind {kind!r}")
        return out

    return sets.build_segment(resolve(all_of), resolve(any_of), resolve(none_of))


def audience_set_ops(spark: SparkSession, root: str, prefix_a: str = "FNB", prefix_b: str = "RET") -> DataFrame:
    """Union, intersection and difference of two place audiences as membership flags per device."""
    t = tables(spark, root)
    m = sets.membership({"in_a": place_criterion(t, prefix_a), "in_b": place_criterion(t, prefix_b)})
    return m.select("ifa", F.coalesce("in_a", F.lit(False)).alias("in_a"),
                    F.coalesce("in_b", F.lit(False)).alias("in_b"))


def audience_refresh(spark: SparkSession, root: str, cut: str = "2024-04-01", platform: str = "Android",
                     out: str | None = None) -> DataFrame:
    """Unite earlier deliveries with newly arrived visitors, keep one platform, write it split by platform.

    Rerunning with the same inputs overwrites the same audience.
    """
    t = tables(spark, root)
    hits = t.geofence_hits.filter(valid_id("dev_ifa"))
    tagged = hits.select(F.col("dev_ifa").alias("ifa"),
                         F.when(F.col("batch_date") < cut, F.lit("previous")).otherwise(F.lit("new")).alias("s"))
    src = tagged.groupBy("ifa").agg(F.bool_or(F.col("s") == "previous").alias("p"),
                                    F.bool_or(F.col("s") == "new").alias("n"))
    src = src.select("ifa", F.when(F.col("p") & F.col("n"), F.lit("both"))
                     .when(F.col("p"), F.lit("previous")).otherwise(F.lit("new")).alias("source"))
    on_platform = valid_snap(t.months()).filter(same_text("device.platform", platform)).select("ifa").distinct()
    kept = restrict_to(src, on_platform)
    path = output_dir(spark, "audience_refresh", out)
    export_split(kept.withColumn("platform", F.lit(platform)), "platform", f"{path}/by_platform")
    kept.write.mode("overwrite").parquet(f"{path}/audience")
    return spark.read.parquet(f"{path}/audience")


def sample_devices(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample of devices: an id is kept when a seeded 64-bit hash of it falls under the fraction.

    The decision depends only on the id and the seed, so it is the same in every
    run, period and partitioning, and on any superset of the data.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    t = tables(spark, root)
    h = F.xxhash64(F.col("ifa"), F.lit(seed))
    # Map the signed 64-bit hash to [0, 1); rows are filtered before the distinct, so only kept ids shuffle.
    u = (h.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return t.months().filter(valid_id("ifa") & (u < F.lit(fraction))).select("ifa").distinct()


def export_audience(spark: SparkSession, root: str, periods: Sequence[str] = ("202406",), n_files: int = 1,
                    out: str | None = None) -> DataFrame:
    """Export the distinct valid ids of chosen monthly snapshots under 'Mobile Device ID', verified."""
    t = tables(spark, root)
    ids = t.months(periods).filter(valid_id("ifa")).select("ifa").distinct()
    return write_audience(ids, output_dir(spark, "export_audience", out), n_files=n_files)


def survey_crosstab(answers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct respondents per (age band, gender, answer) from answers merged with profiles.

    ``answers`` has (respondent, answer); ``profiles`` has (respondent, gender, age).
    Repeated rows are removed before the merge; NULL answers are dropped.
    """
    a = answers.select("respondent", F.trim("answer").alias("answer")).filter(F.col("answer").isNotNull()).distinct()
    p = profiles.select("respondent", "gender", age_band("age").alias("band")).distinct()
    m = a.join(p, "respondent")
    return m.groupBy("band", "gender", "answer").agg(F.count_distinct("respondent").alias("respondents"))


def income_midpoints(df: DataFrame, income_col: str = "income") -> DataFrame:
    """Add the numeric ``midpoint`` of an income-bracket text column."""
    return df.withColumn("midpoint", income_midpoint(income_col))

