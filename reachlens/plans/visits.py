"""Visits to places: brands that share visitors, audiences of events, and where visitors live and work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.ids import valid_id
from reachlens.functions.text import starts_with_any
from reachlens.functions.timeparts import hour_in_range, local_day, local_hour
from reachlens.operators.joins import cell_of
from reachlens.operators.views import elements
from reachlens.plans.common import gps_cells, tables, valid_snap
from reachlens.sources.sinks import export_audience, export_split, output_dir


def brand_sets(hits: DataFrame, poi: DataFrame, taxonomy: DataFrame, category: str | None = None) -> DataFrame:
    """(ifa, brands): each visitor's distinct brands in ascending order; POIs without a brand do not count."""
    if category:
        poi = poi.filter(F.col("level_id").startswith(category))
    brands = (poi.join(taxonomy.select("level_id", F.col("l4_name").alias("brand")).distinct(), "level_id")
              .filter(F.col("brand").isNotNull()).select(F.col("unique_id").alias("poi_id"), "brand").distinct())
    visits = hits.filter(valid_id("dev_ifa")).select(F.col("dev_ifa").alias("ifa"), "poi_id").distinct()
    return visits.join(brands, "poi_id").groupBy("ifa").agg(F.sort_array(F.collect_set("brand")).alias("brands"))


def brand_cross_visits(spark: SparkSession, root: str, category: str | None = None) -> DataFrame:
    """Pairs of brands with their common visitors, and how far these exceed chance (``lift``).

    Every device adds one to each pair of its brands, to each brand with
    itself, and to the total; so reach, overlap and total come from one
    aggregation, and the busiest id costs no more than the square of the
    number of brands.
    """
    t = tables(spark, root)
    sets = brand_sets(t.geofence_hits, t.poi_master, t.poi_taxonomy, category)
    pairs = F.expr("flatten(transform(brands, (a, i) -> transform(slice(brands, i + 1, size(brands)), "
                   "b -> struct(a AS brand_a, b AS brand_b))))")
    total = F.array(F.struct(F.lit(None).cast("string").alias("brand_a"), F.lit(None).cast("string").alias("brand_b")))
    counts = sets.select(F.inline(F.concat(pairs, total))).groupBy("brand_a", "brand_b").agg(F.count("*").alias("shared"))
    reach = counts.filter(F.col("brand_a") == F.col("brand_b"))
    n = counts.filter(F.col("brand_a").isNull()).select(F.col("shared").alias("n"))
    return (counts.filter(F.col("brand_a") < F.col("brand_b"))
            .join(reach.select("brand_a", F.col("shared").alias("reach_a")), "brand_a")
            .join(reach.select("brand_b", F.col("shared").alias("reach_b")), "brand_b").join(F.broadcast(n))
            .select("brand_a", "brand_b", "reach_a", "reach_b", "shared",
                    (F.col("shared").cast("double") * F.col("n") / (F.col("reach_a").cast("double") * F.col("reach_b"))).alias("lift")))


# Entertainment and sports venues, and the days on which they hold events.
EVENT_VENUES = ("ENT", "SPT")
EVENT_DATES = ("2024-03-29", "2024-04-05")


def attendance(hits: DataFrame, days: DataFrame, poi: DataFrame, schedule: DataFrame) -> DataFrame:
    """(ifa, poi_id, date, by_hit, by_location): devices at a scheduled venue, and which evidence shows it.

    A hit names the venue; a daily location counts within the venue's
    6-character cell.  Sightings are reduced to distinct cells of a day before
    they meet the schedule.
    """
    schedule = schedule.select("poi_id", "date").distinct()
    hit = (hits.filter(valid_id("dev_ifa")).select(F.col("dev_ifa").alias("ifa"), "poi_id", local_day("dev_datetime_local").alias("date"))
           .filter(F.col("date").isNotNull()).distinct().join(schedule, ["poi_id", "date"]))
    cells = poi.select(F.col("unique_id").alias("poi_id"), cell_of("geohash9", 6).alias("cell")).filter(F.length("cell") == 6)
    places = schedule.join(cells, "poi_id").withColumn("period", F.date_format("date", "yyyyMMdd"))
    seen = gps_cells(days, 6).distinct().join(places, ["period", "cell"])
    both = hit.select("ifa", "poi_id", "date", F.lit(True).alias("hit")).unionByName(
        seen.select("ifa", "poi_id", "date", F.lit(False).alias("hit")))
    return both.groupBy("ifa", "poi_id", "date").agg(F.bool_or("hit").alias("by_hit"), F.bool_or(~F.col("hit")).alias("by_location"))


def event_audience_export(spark: SparkSession, root: str, schedule: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Devices at event venues on event dates, with the number of events attended by each kind of evidence.

    ``schedule`` has (poi_id string, date date); by default every entertainment
    and sports venue on two dates.  Writes an id list for each venue and one
    for all venues, which is read back and checked.
    """
    t = tables(spark, root)
    if schedule is None:
        dates = F.explode(F.array(*[F.to_date(F.lit(d)) for d in EVENT_DATES]))
        schedule = t.poi_master.filter(starts_with_any("level_id", EVENT_VENUES)).select(F.col("unique_id").alias("poi_id"), dates.alias("date"))
    path = output_dir(spark, "event_audience_export", out)
    # The days of the schedule (a calendar-bounded list) limit what is read of the snapshots.
    days = [r[0] for r in schedule.select(F.date_format("date", "yyyyMMdd")).distinct().collect() if r[0]]
    attendance(t.geofence_hits, t.days(days), t.poi_master, schedule).write.mode("overwrite").parquet(f"{path}/attendance")
    att = spark.read.schema("ifa string, poi_id string, date date, by_hit boolean, by_location boolean").parquet(f"{path}/attendance")
    export_split(att.select("poi_id", "ifa"), "poi_id", f"{path}/venues")
    export_audience(att, f"{path}/all_venues")
    return att.groupBy("ifa").agg(F.count_if("by_hit").alias("hit_events"), F.count_if("by_location").alias("location_events"),
                                  F.count("*").alias("events"))


def home_and_work(days: DataFrame, area_cells: DataFrame) -> DataFrame:
    """(ifa, home, work): the thana of most night-time and of most working-hour sightings; NULL if there are none.

    Nights last from 20:00 to before 06:00 and working hours from 09:00 to
    before 18:00, local time.  Ties go to the first name.
    """
    seen = (elements(valid_snap(days), "gps", ("last_seen", "geohash"), ("ifa",))
            .filter(F.col("last_seen").isNotNull() & F.col("geohash").isNotNull()).distinct())
    areas = area_cells.select(F.col("geohash").alias("cell"), "thana")
    hour = local_hour("last_seen")
    counts = (seen.withColumn("cell", cell_of("geohash", 6)).join(areas, "cell").groupBy("ifa", "thana")
              .agg(F.count_if(hour_in_range(hour, 20, 5)).alias("night"), F.count_if(hour_in_range(hour, 9, 17)).alias("day")))
    first = {name: F.min(F.when(F.col(n) > 0, F.struct(-F.col(n), "thana")))["thana"].alias(name) for name, n in (("home", "night"), ("work", "day"))}
    return counts.groupBy("ifa").agg(*first.values())


def home_work_flows(spark: SparkSession, root: str) -> DataFrame:
    """Commuters: the number of devices per thana of home and thana of work."""
    t = tables(spark, root)
    return (home_and_work(t.days(), t.area_cells).filter(F.col("home").isNotNull() & F.col("work").isNotNull())
            .groupBy("home", "work").agg(F.count("*").alias("devices")))


def home_thanas(days: DataFrame, area_cells: DataFrame) -> DataFrame:
    """(ifa, district, thana): where most distinct night-time sightings of each device lie; ties go to the first name."""
    night = (elements(valid_snap(days), "gps", ("last_seen", "geohash"), ("ifa",))
             .filter(hour_in_range(local_hour("last_seen"), 20, 5) & F.col("geohash").isNotNull()).distinct())
    areas = area_cells.select(F.col("geohash").alias("cell"), "district", "thana")
    per = night.withColumn("cell", cell_of("geohash", 6)).join(areas, "cell").groupBy("ifa", "district", "thana").agg(F.count("*").alias("n"))
    return per.groupBy("ifa").agg(F.min(F.struct(-F.col("n"), "district", "thana")).alias("home")).select("ifa", "home.district", "home.thana")


def trade_area_report(spark: SparkSession, root: str, core_percent: int = 70) -> DataFrame:
    """Catchment of each place: the thanas where its visitors live, and which of them make up its core trade area.

    Thanas belong to the core, those with most visitors first, until they hold
    ``core_percent`` of the place's visitors.  Visitors without a known home do
    not count.  Each device has one home, so the busiest id adds one visitor to
    a place like any other.
    """
    t = tables(spark, root)
    places = t.poi_master.select(F.col("unique_id").alias("poi_id"))
    visits = (t.geofence_hits.filter(valid_id("dev_ifa")).select("poi_id", F.col("dev_ifa").alias("ifa")).distinct()
              .join(places, "poi_id", "left_semi"))
    counts = visits.join(home_thanas(t.days(), t.area_cells), "ifa").groupBy("poi_id", "district", "thana").agg(F.count("*").alias("visitors"))
    place = Window.partitionBy("poi_id")
    so_far = F.sum("visitors").over(place.orderBy(F.desc("visitors"), "district", "thana").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("visitors").over(place)
    return counts.select("poi_id", "district", "thana", "visitors", (F.col("visitors") / total).alias("share"),
                         (100 * (so_far - F.col("visitors")) < core_percent * total).alias("core"))
