"""Travel: same-day and two-day hub travellers, next-day trips, trip frequency and flyers.

Days are a column, never a driver loop: presence is reduced to distinct
(device, day, place) rows, and "the next day" is a shifted date, so month ends
need no special cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.ids import valid_id
from reachlens.functions.timeparts import parse_local, period_day
from reachlens.operators.joins import cell_of, restrict_to
from reachlens.operators.views import elements
from reachlens.plans.common import gps_cells, literal_frame, tables, valid_snap
from reachlens.sources.sinks import export_audience, output_dir, stage_by_period, staged_periods

# The eight cities of the market; airports and bus terminals are named after them.
CITIES = ("Nodipur", "Shalbari", "Kashbon", "Tilagor", "Beliapara", "Jhumkona", "Moyna", "Ranga Char")


def _spokes(hub: str, kind: str) -> list[str]:
    return [f"{c} {kind}" for c in CITIES if f"{c} {kind}".lower() != hub.strip().lower()]


def place_visits(days: DataFrame, poi: DataFrame, places: Sequence[str], precision: int = 6) -> DataFrame:
    """Distinct (ifa, day, place): a gps cell of the day equals the cell of a POI named like the place."""
    names = literal_frame(days.sparkSession, [(p, p.strip().lower()) for p in places], "place string, key string")
    pcells = (poi.select(F.lower(F.trim("name")).alias("key"), cell_of("geohash9", precision).alias("cell"))
              .filter(F.length("cell") == precision).join(names, "key").select("place", "cell").distinct())
    seen = gps_cells(days, precision, keep=("ifa", "period"))
    return (seen.join(pcells, "cell").select("ifa", period_day("period").alias("day"), "place").distinct())


def hub_travellers(visits: DataFrame, hub: str, spokes: Sequence[str], window_days: int = 1) -> DataFrame:
    """(route, travellers): devices at the hub and a spoke within ``window_days`` consecutive days.

    The hub side is expanded to every day its visit window reaches (a bounded
    factor), then equi-joined to spoke visits on (ifa, day).
    """
    hub_days = visits.filter(F.col("place") == hub).select("ifa", "day")
    if window_days > 1:
        span = window_days - 1
        hub_days = hub_days.select("ifa", F.explode(F.sequence(F.date_sub("day", span), F.date_add("day", span)))
                                   .alias("day"))
    hub_days = hub_days.distinct()
    spoke_days = visits.filter(F.col("place").isin(*spokes)).select("ifa", "day", F.col("place").alias("route"))
    travelled = spoke_days.join(hub_days, ["ifa", "day"], "left_semi").select("route", "ifa")
    # Per route and over all routes in one aggregation; the grand total is the row with grouping id 1.
    counts = (travelled.groupingSets([["route"], []], "route")
              .agg(F.count_distinct("ifa").alias("travellers"), F.grouping_id().alias("_g"))
              .select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("route")).alias("route"),
                      "travellers"))
    routes = literal_frame(visits.sparkSession, [(s,) for s in spokes] + [("ALL",)], "route string")
    return routes.join(counts, "route", "left").select(
        "route", F.coalesce("travellers", F.lit(0)).cast("long").alias("travellers"))


def same_day_travellers(spark: SparkSession, root: str, hub: str = "Nodipur Airport",
                        spokes: Sequence[str] | None = None) -> DataFrame:
    """Devices at the hub airport and at a spoke airport on the same day, per route and overall."""
    spokes = list(spokes or _spokes(hub, "Airport"))
    t = tables(spark, root)
    visits = place_visits(t.days(), t.poi_master, [hub, *spokes])
    return hub_travellers(visits, hub, spokes, 1)


def window_travellers(spark: SparkSession, root: str, hub: str = "Nodipur Bus Terminal",
                      spokes: Sequence[str] | None = None, window_days: int = 2) -> DataFrame:
    """Devices at the hub bus terminal and a spoke within any ``window_days`` consecutive days."""
    spokes = list(spokes or _spokes(hub, "Bus Terminal"))
    t = tables(spark, root)
    visits = place_visits(t.days(), t.poi_master, [hub, *spokes])
    return hub_travellers(visits, hub, spokes, window_days)


def trip_days(days: DataFrame, origin: str, destination: str) -> DataFrame:
    """(ifa, day, there, back): trips that start on ``day`` and end the day after.

    ``there`` holds when the device was in ``origin`` on the day and in
    ``destination`` on the next, ``back`` for the other direction.  A gps element
    is in a city when its trimmed name equals the city's, in any case.  Each
    sighting counts for its own day and, as an arrival, for the day before, so
    one scan and one aggregation find both ends of a trip.
    """
    a, b = origin.strip().lower(), destination.strip().lower()
    e = elements(valid_snap(days), "gps", ("city",), ("ifa", "period"))
    seen = (e.select("ifa", period_day("period").alias("on"), F.lower(F.trim("city")).alias("city"))
            .filter(F.col("city").isin(a, b)))
    ends = seen.select("ifa", "city", F.inline(F.array(
        F.struct(F.col("on").alias("day"), F.lit(False).alias("arrival")),
        F.struct(F.date_sub("on", 1).alias("day"), F.lit(True).alias("arrival")))))

    def was(city: str, arrival: bool) -> Column:
        return F.bool_or((F.col("city") == city) & (F.col("arrival") == arrival))

    return (ends.groupBy("ifa", "day")
            .agg((was(a, False) & was(b, True)).alias("there"), (was(b, False) & was(a, True)).alias("back"))
            .filter(F.col("there") | F.col("back")))


def next_day_trips(spark: SparkSession, root: str, origin: str = "Nodipur",
                   destination: str = "Shalbari") -> DataFrame:
    """Directed trip days: device in the origin city on a day and in the destination the next day."""
    return trip_days(tables(spark, root).days(), origin, destination).filter("there").select("ifa", "day")


SEGMENTS = ("1", "2", "3+")


def trip_segment(n):
    return F.when(n >= 3, F.lit("3+")).otherwise(n.cast("string"))


def trip_frequency(spark: SparkSession, root: str, city_a: str = "Nodipur", city_b: str = "Shalbari",
                   both_ways: bool = True) -> DataFrame:
    """Travellers between two cities grouped by number of trip days: '1', '2' or '3+'."""
    trips = F.col("there").cast("int")
    if both_ways:
        trips = trips + F.col("back").cast("int")
    per = (trip_days(tables(spark, root).days(), city_a, city_b)
           .groupBy("ifa").agg(F.sum(trips).alias("n")).filter(F.col("n") > 0))
    seg = per.groupBy(trip_segment(F.col("n")).alias("segment")).agg(F.count("*").alias("devices"))
    all_segments = literal_frame(spark, [(s,) for s in SEGMENTS], "segment string")
    return all_segments.join(seg, "segment", "left").select(
        "segment", F.coalesce("devices", F.lit(0)).cast("long").alias("devices"))


def traveller_audience_export(spark: SparkSession, root: str, origin: str = "Nodipur",
                              destination: str = "Shalbari", days: Sequence[str] | None = None,
                              out: str | None = None) -> DataFrame:
    """Devices travelling origin -> destination on consecutive days, with trip-day counts and segments.

    Trip days are staged in one folder per day (re-running a day replaces
    only that day), the staged days are merged into per-device counts, and
    the ids are exported under 'Mobile Device ID' and verified by reading back.
    ``days`` (yyyy-MM-dd) limits which trip days are (re)computed.
    """
    t = tables(spark, root)
    base = output_dir(spark, "traveller_audience_export", out)
    trips = trip_days(t.days(), origin, destination).filter("there").select("ifa", "day")
    if days:
        trips = trips.filter(F.col("day").isin(*[F.to_date(F.lit(d)) for d in days]))
    stage_by_period(trips.select("ifa", F.date_format("day", "yyyy-MM-dd").alias("trip_day")),
                    f"{base}/staged", "trip_day", days or staged_periods(spark, f"{base}/staged", "trip_day"))
    staged = spark.read.schema("ifa string, trip_day string").parquet(f"{base}/staged")
    per = staged.groupBy("ifa").agg(F.count_distinct("trip_day").alias("trip_days"))
    per = per.select("ifa", "trip_days", trip_segment(F.col("trip_days")).alias("segment"))
    path = f"{base}/per_device"
    per.write.mode("overwrite").parquet(path)
    per = spark.read.parquet(path)
    export_audience(per, f"{base}/export")
    return per


def flyer_segments(spark: SparkSession, root: str, min_months: int = 2, prefix: str = "APT") -> DataFrame:
    """Airport visitors from geofence hits: 'frequent' if seen in ``min_months`` calendar months, else 'casual'."""
    t = tables(spark, root)
    airports = t.poi_master.filter(F.col("level_id").startswith(prefix)).select(F.col("unique_id").alias("poi_id"))
    hits = t.geofence_hits.filter(valid_id("dev_ifa") & parse_local("dev_datetime_local").isNotNull())
    hits = restrict_to(hits, airports, "poi_id").select(
        F.col("dev_ifa").alias("ifa"), F.substring("dev_datetime_local", 1, 7).alias("month")).distinct()
    per = hits.groupBy("ifa").agg(F.count("*").alias("months"))
    return per.select("ifa", "months", F.when(F.col("months") >= min_months, F.lit("frequent"))
                      .otherwise(F.lit("casual")).alias("segment"))
