"""Carriers and usage: carrier share, line types, multi-SIM, usage tiers, churn and cohorts.

Per-row tests on the connection array (``exists``) are evaluated in the scan's
generated code, before any shuffle; per-device facts are then one
``groupBy('ifa')`` with boolean flags instead of chains of joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.ids import valid_id
from reachlens.functions.labels import FIXED_TIER_CUTS, FIXED_TIER_LABELS, age_band, fixed_tier, relative_tier
from reachlens.functions.text import carrier_name, norm_name, same_text
from reachlens.operators.joins import restrict_to
from reachlens.operators.reach import reach_by, top_n_where
from reachlens.operators.views import elements, field_array
from reachlens.plans.apps import _catalog, device_bundles
from reachlens.plans.common import tables, valid_snap
from reachlens.sources.sinks import export_audience, export_split, output_dir, read_csv, write_csv

# Carriers of the market, as named in request data.
DEFAULT_CARRIERS = ("Tarang", "Meghdoot", "Jolchobi", "Pakhi")


def _carrier_field(source: str) -> str:
    if source not in ("req", "mm"):
        raise ValueError("source must be 'req' or 'mm'")
    return f"{source}_carrier_name"


def carrier_share(spark: SparkSession, root: str, source: str = "req", periods: Sequence[str] | None = None,
                  aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Distinct devices per carrier (declared or IP-derived) and month; a device counts for each carrier."""
    t = tables(spark, root)
    field = _carrier_field(source)
    e = elements(valid_snap(t.months(periods)), "connection", (field,))
    named = e.select("ifa", "period", carrier_name(field, aliases).alias("carrier")).filter(
        F.col("carrier").isNotNull())
    return reach_by(named, ["period", "carrier"])


def _array_names(arr: str, field: str, fn) -> Column:
    """Distinct non-NULL normalised names of one field of an array column (per row)."""
    names = F.transform(field_array(arr, field), lambda v: fn(v))
    return F.array_distinct(F.filter(names, lambda v: v.isNotNull()))


def carrier_share_by_market(spark: SparkSession, root: str, cities: Sequence[str] | None = None,
                            carriers: Sequence[str] | None = None,
                            periods: Sequence[str] | None = None) -> DataFrame:
    """Declared-carrier reach within IP-located cities per month; city and carrier pair within a row."""
    t = tables(spark, root)
    rows = valid_snap(t.months(periods)).select(
        "ifa", "period",
        _array_names("maxmind", "city", norm_name).alias("cities"),
        _array_names("connection", "req_carrier_name", carrier_name).alias("carriers"))
    pairs = (rows.select("ifa", "period", F.explode("cities").alias("city"), "carriers")
             .select("ifa", "period", "city", F.explode("carriers").alias("carrier")))
    if cities:
        pairs = pairs.filter(F.col("city").isin(*[c.strip().lower() for c in cities]))
    if carriers:
        pairs = pairs.filter(F.col("carrier").isin(*[c.strip().lower() for c in carriers]))
    return reach_by(pairs, ["period", "city", "carrier"])


def connection_mix(spark: SparkSession, root: str, source: str = "req",
                   periods: Sequence[str] | None = None) -> DataFrame:
    """Distinct devices per network generation (declared) or line type (IP-derived), per month."""
    if source not in ("req", "mm"):
        raise ValueError("source must be 'req' or 'mm'")
    t = tables(spark, root)
    field = f"{source}_con_type_desc"
    e = elements(valid_snap(t.months(periods)), "connection", (field,))
    return reach_by(e.withColumnRenamed(field, "value"), ["period", "value"])


def cellular_carriers(snap: DataFrame) -> DataFrame:
    """(ifa, period, carriers): distinct IP-derived carriers on cellular connections."""
    e = elements(valid_snap(snap), "connection", ("mm_carrier_name", "mm_con_type_desc"))
    cell = e.filter(same_text("mm_con_type_desc", "Cellular")).select(
        "ifa", "period", norm_name("mm_carrier_name", ("",)).alias("c")).filter(F.col("c").isNotNull())
    return cell.groupBy("ifa", "period").agg(F.count_distinct("c").cast("int").alias("carriers"))


def multi_sim(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Devices using more than one cellular carrier in a month, counted by number of carriers."""
    t = tables(spark, root)
    per = cellular_carriers(t.months(periods)).filter(F.col("carriers") > 1)
    return per.groupBy("period", "carriers").agg(F.count("*").alias("devices"))


def wifi_cellular_overlap(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Reach of Wi-Fi users, cellular users and both; overall (state NULL) and per IP-located state."""
    t = tables(spark, root)

    def state(v: Column) -> Column:
        return F.when((F.trim(v) != "") & (F.lower(F.trim(v)) != "null"), F.trim(v))

    rows = valid_snap(t.months(periods)).select(
        "ifa",
        F.exists(field_array("connection", "req_con_type_desc"), lambda v: F.lower(F.trim(v)) == "wifi").alias("w"),
        F.exists(field_array("connection", "mm_con_type_desc"), lambda v: F.lower(F.trim(v)) == "cellular")
        .alias("c"),
        F.explode_outer(_array_names("maxmind", "state_name", state)).alias("state"))
    # A device's set of states is bounded by the states of the market.
    devices = rows.groupBy("ifa").agg(F.bool_or("w").alias("wifi"), F.bool_or("c").alias("cellular"),
                                      F.collect_set("state").alias("states"))
    overall = F.array(F.lit(None).cast("string"))
    return devices.select("wifi", "cellular", F.explode(F.concat(overall, "states")).alias("state")).groupBy("state").agg(
        F.count_if("wifi").alias("wifi"), F.count_if("cellular").alias("cellular"),
        F.count_if(F.col("wifi") & F.col("cellular")).alias("both"))


# Presets of (low, high, ultra) for relative usage tiers.
RELATIVE_TIER_PRESETS = {
    "connection_elements": (10, 100, 1500),
    "audience_connection_elements": (10, 502, 520),
    "device_rows": (70, 130, 390),
    "device_rows_cellular": (70, 100, 290),
}


def usage_tiers_relative(spark: SparkSession, root: str, grain: str = "element", low: float = 10,
                         high: float = 100, ultra: float = 1500,
                         periods: Sequence[str] | None = None) -> DataFrame:
    """Usage tiers relative to the mean request count, with distinct devices per tier.

    The mean is a scalar subquery inside the plan, not a number fetched to
    the driver and pasted back.
    """
    t = tables(spark, root)
    months = t.months(periods)
    if grain == "element":
        vals = elements(months, "connection", ("brq_count",), ("ifa",)).withColumnRenamed("brq_count", "x")
    elif grain == "row":
        vals = months.select("ifa", F.col("brq_count").alias("x"))
    else:
        raise ValueError("grain must be 'element' or 'row'")
    vals = vals.filter(F.col("x").isNotNull())
    mean = vals.agg(F.avg("x")).scalar()
    tiered = vals.filter(valid_id("ifa")).select("ifa", relative_tier(F.col("x"), mean, low, high, ultra).alias("tier"))
    return reach_by(tiered, ["tier"]).select("tier", "reach", mean.alias("mean"))


def usage_tiers_by_age(spark: SparkSession, root: str, low: float = 70, high: float = 130, ultra: float = 390,
                       periods: Sequence[str] | None = None) -> DataFrame:
    """Relative usage tiers of monthly device totals, with distinct devices per reported age band.

    The mean is over every non-NULL row total of the periods; each row gets a
    tier against it and the row's band from ``user.age``.
    """
    t = tables(spark, root)
    rows = t.months(periods).filter(F.col("brq_count").isNotNull())
    mean = rows.agg(F.avg("brq_count")).scalar()
    tiered = valid_snap(rows).select("ifa", age_band("user.age").alias("band"),
                                     relative_tier(F.col("brq_count"), mean, low, high, ultra).alias("tier"))
    return reach_by(tiered, ["band", "tier"]).select("band", "tier", "reach", mean.alias("mean"))


def usage_tiers_fixed(spark: SparkSession, root: str, cuts: Sequence[int] = FIXED_TIER_CUTS,
                      labels: Sequence[str] = FIXED_TIER_LABELS, periods: Sequence[str] | None = None) -> DataFrame:
    """Fixed usage tiers of monthly request totals, with distinct devices per month and tier."""
    t = tables(spark, root)
    rows = valid_snap(t.months(periods)).select("ifa", "period", fixed_tier("brq_count", cuts, labels).alias("tier"))
    return reach_by(rows, ["period", "tier"])


def request_stats_by_carrier(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Per declared carrier: element count and sum, min, max and mean of connection request counts."""
    t = tables(spark, root)
    e = elements(t.months(periods), "connection", ("req_carrier_name", "brq_count"), ())
    named = e.select(carrier_name("req_carrier_name").alias("carrier"), "brq_count").filter(
        F.col("carrier").isNotNull())
    return named.groupBy("carrier").agg(
        F.count("*").alias("elements"), F.sum("brq_count").alias("total"),
        F.min("brq_count").alias("min_requests"), F.max("brq_count").alias("max_requests"),
        F.avg("brq_count").alias("mean"))


def usage_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per period: count, mean, sample deviation, extremes and exact quartiles of row request totals.

    Exact percentiles keep a value-to-frequency map per group, so memory
    follows the number of distinct request counts, not the number of rows.
    """
    t = tables(spark, root)
    x = F.col("brq_count")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    agg = (t.months().filter(x.isNotNull()).groupBy("period")
           .agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min_value"), q.alias("q"), F.max(x).alias("max_value")))
    return agg.select("period", "n", "mean", "stddev", "min_value", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max_value")


# ---------------------------------------------------------------- churn

def _declared() -> Column:
    return field_array("connection", "req_carrier_name")


def _uses(carrier: str) -> Column:
    """The row has a connection declared on ``carrier``."""
    want = carrier.strip().lower()
    return F.exists(_declared(), lambda v: carrier_name(v) == want)


def _uses_other(carrier: str, rivals: Sequence[str] | None) -> Column:
    """The row has a connection on a rival (any other named carrier without ``rivals``)."""
    want = carrier.strip().lower()
    if rivals:
        rv = [r.strip().lower() for r in rivals]
        return F.exists(_declared(), lambda v: carrier_name(v).isin(*rv))
    return F.exists(_declared(), lambda v: carrier_name(v).isNotNull() & (carrier_name(v) != want))


def churners_from(months: DataFrame, carrier: str, before: Sequence[str], after: Sequence[str],
                  rivals: Sequence[str] | None = None) -> DataFrame:
    """Devices on ``carrier`` before, on a rival after, and never on ``carrier`` after."""
    rows = valid_snap(months.filter(F.col("period").isin(*before, *after)))
    is_before, is_after = F.col("period").isin(*before), F.col("period").isin(*after)
    flags = rows.select("ifa", (is_before & _uses(carrier)).alias("b"),
                        (is_after & _uses_other(carrier, rivals)).alias("r"),
                        (is_after & _uses(carrier)).alias("a"))
    dev = flags.groupBy("ifa").agg(F.bool_or("b").alias("b"), F.bool_or("r").alias("r"), F.bool_or("a").alias("a"))
    return dev.filter(F.col("b") & F.col("r") & ~F.col("a")).select("ifa")


def churn_destinations(spark: SparkSession, root: str, carrier: str = "Tarang",
                       before: Sequence[str] = ("202401", "202402"),
                       after: Sequence[str] = ("202405", "202406")) -> DataFrame:
    """Number of a carrier's churners seen on each other carrier after the baseline."""
    t = tables(spark, root)
    months = t.months()
    churners = churners_from(months, carrier, before, after)
    e = elements(valid_snap(months.filter(F.col("period").isin(*after))), "connection", ("req_carrier_name",), ("ifa",))
    used = (e.select("ifa", carrier_name("req_carrier_name").alias("rival"))
            .filter(F.col("rival").isNotNull() & (F.col("rival") != carrier.strip().lower())).distinct())
    return restrict_to(used, churners).groupBy("rival").agg(F.count("*").alias("churners"))


def churn_audience_export(spark: SparkSession, root: str, carrier: str = "Tarang",
                          before: Sequence[str] = ("202401", "202402"), after: Sequence[str] = ("202405", "202406"),
                          rivals: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """Churners of a carrier exported as an id list under 'Mobile Device ID', verified by reading back."""
    t = tables(spark, root)
    churners = churners_from(t.months(), carrier, before, after, rivals)
    return export_audience(churners, output_dir(spark, "churn_audience_export", out))


def carrier_switch_matrix(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Devices per (month, next month, from carrier, to carrier) of declared carriers.

    A device counts for A -> B when it used A in a month but no longer in the
    next calendar month, and B in that next month but not before.  A second SIM
    used in both months is no switch.
    """
    t = tables(spark, root)
    e = elements(valid_snap(t.months(periods)), "connection", ("req_carrier_name",))
    # A device's set of carriers is bounded by the carriers of the market.
    used = e.groupBy("ifa", "period").agg(F.collect_set(carrier_name("req_carrier_name")).alias("carriers"))
    nxt = F.date_format(F.add_months(F.to_date("period", "yyyyMM"), 1), "yyyyMM")
    before = used.select("ifa", "period", nxt.alias("next_period"), F.col("carriers").alias("old"))
    after = used.select("ifa", F.col("period").alias("next_period"), F.col("carriers").alias("new"))
    left = before.join(after, ["ifa", "next_period"]).select(
        "period", "next_period", F.explode(F.array_except("old", "new")).alias("from_carrier"),
        F.array_except("new", "old").alias("joined"))
    moves = left.select("period", "next_period", "from_carrier", F.explode("joined").alias("to_carrier"))
    return moves.groupBy("period", "next_period", "from_carrier", "to_carrier").agg(F.count("*").alias("devices"))


# ---------------------------------------------------------------- exports and cohorts

def carrier_split_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The geofence audience as one id list per carrier ('unknown' when the hit names none)."""
    t = tables(spark, root)
    hits = t.geofence_hits.filter(valid_id("dev_ifa"))
    pairs = hits.select(F.coalesce(norm_name("dev_carrier"), F.lit("unknown")).alias("carrier"),
                        F.col("dev_ifa").alias("ifa")).distinct()
    return export_split(pairs, "carrier", f"{output_dir(spark, 'carrier_split_export', out)}/lists")


COHORT_SCHEMA = ("period string, carrier string, section string, value string, reach bigint")


def cohort_device_months(months: DataFrame, carriers: Sequence[str]) -> DataFrame:
    """(ifa, period, carrier, sims) from one pass over the connection elements.

    Per device and month: the chosen carriers it declared (one row each) and
    the number of distinct IP-derived carriers on its cellular connections.
    """
    e = elements(valid_snap(months), "connection", ("req_carrier_name", "mm_carrier_name", "mm_con_type_desc"))
    names = F.create_map(*[x for c in carriers for x in (F.lit(c.strip().lower()), F.lit(c))])
    cellular = F.when(same_text("mm_con_type_desc", "Cellular"), norm_name("mm_carrier_name", ("",)))
    per = e.groupBy("ifa", "period").agg(
        F.collect_set(names[F.lower(F.trim("req_carrier_name"))]).alias("carriers"),
        F.count_distinct(cellular).cast("int").alias("sims"))
    return per.select("ifa", "period", F.explode("carriers").alias("carrier"), "sims")


def _sections(members: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """(period, carrier, ifa, section, value): one row per cohort member row and section."""
    return members.select("period", "carrier", "ifa", F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), value.cast("string").alias("value"))
        for section, value in values.items()])))


def carrier_cohort_report(spark: SparkSession, root: str, carriers: Sequence[str] = DEFAULT_CARRIERS,
                          periods: Sequence[str] | None = None, top_n: int = 10,
                          out: str | None = None) -> DataFrame:
    """Per carrier and month: size and reach by gender, age, affluence, app category, life stage,
    multi-SIM count and top apps, as one long table written as CSV."""
    t = tables(spark, root)
    months = t.months(periods)
    members = cohort_device_months(months, carriers)
    demo = t.demographics.select("ifa", "period", "gender", "age_label").distinct()
    aff = t.device_affluence.select("ifa", "period", F.lower("final_affluence").alias("affluence")).distinct()
    people = _sections(members.join(demo, ["ifa", "period"], "left").join(aff, ["ifa", "period"], "left"), {
        "size": F.lit(None), "gender": F.col("gender"), "age": F.col("age_label"), "affluence": F.col("affluence"),
        "multi_sim": F.when(F.col("sims") > 1, F.col("sims"))})
    people = people.filter((F.col("section") != "multi_sim") | F.col("value").isNotNull())
    used = device_bundles(months, keep=("ifa", "period")).join(members.drop("sims"), ["ifa", "period"])
    used = _sections(used.join(_catalog(t), "bundle", "left"), {
        "app_l1": F.col("app_l1_name"), "lifestage": F.col("lifestage_name"), "top_app": F.col("bundle")})
    counted = reach_by(people.unionByName(used.filter(F.col("value").isNotNull())),
                       ["period", "carrier", "section", "value"])
    report = top_n_where(counted, F.col("section") == "top_app", ["period", "carrier", "section"],
                         "reach", "value", top_n).drop("rank")
    path = f"{output_dir(spark, 'carrier_cohort_report', out)}/report"
    write_csv(report, path, n_files=1)
    return read_csv(spark, path, COHORT_SCHEMA)
