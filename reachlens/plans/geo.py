"""Places and geography: POI reach, footfall, areas, cells and geofences.

Sightings (device, cell) are reduced to distinct keys before they meet the POI
or area catalogue, so a busy city-centre cell or a hot device id never fans out
through a join.  Catalogues are fixed-size dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.geo import cell_size_deg, haversine_m, metres_per_deg_lat, with_geohash
from reachlens.functions.ids import valid_id
from reachlens.functions.labels import fixed_tier
from reachlens.functions.text import carrier_name, norm_name, same_text, starts_with_any
from reachlens.functions.timeparts import hour_in_range, local_day, local_hour
from reachlens.operators.joins import cell_of, code_names, poi_levels, restrict_to, taxonomy_names
from reachlens.operators.reach import argmax_per_group, reach_by, top_k
from reachlens.operators.sets import union_all
from reachlens.operators.views import elements
from reachlens.plans.apps import app_catalog_from
from reachlens.plans.common import (gps_cells, literal_frame, period_grid, poi_cells,
                                    profiled_audience, tables, valid_snap)
from reachlens.sources.sinks import output_dir, read_csv, write_csv
from reachlens.sources.tables import present_periods, read_geofence_hits

AREA_LEVELS = ("division", "district", "thana")


# ---------------------------------------------------------------- POI catalogue

def poi_census(spark: SparkSession, root: str) -> DataFrame:
    """Number of POIs per taxonomy code at each category level, with the level's name."""
    t = tables(spark, root)
    lv = poi_levels(t.poi_master, t.poi_taxonomy)
    return lv.groupBy("level", "code").agg(F.min("name").alias("name"),
                                           F.count_distinct("unique_id").alias("pois"))


POI_REPORT_SCHEMA = ("period string, level int, code string, name string, reach bigint")


def poi_category_reach(months: DataFrame, poi: DataFrame, taxonomy: DataFrame, periods: Sequence[str],
                       precision: int = 6) -> DataFrame:
    """Distinct devices seen in the cells of POIs, per period and category code at levels 1-4.

    Every (period, level, code) of the catalogue appears, with reach 0 when no
    device was seen; codes are named from the taxonomy.  The POI catalogue is
    broadcast: it does not grow with the snapshots.
    """
    if precision not in (6, 7, 8):
        raise ValueError("precision must be 6, 7 or 8")
    places = poi_cells(poi, precision)
    codes = places.join(poi_levels(poi, taxonomy).select("unique_id", "level", "code"),
                        "unique_id").select("cell", "level", "code").distinct()
    # One partition holds all cells of a device and month, so its many codes are never shuffled, only their counts.
    # Repeats collapse before: a busy id brings no more rows than the catalogue has cells.
    sightings = restrict_to(gps_cells(months, precision), F.broadcast(places), "cell").distinct().repartition("period", "ifa")
    # Level by level, a task holds the codes of one level at a time.
    counts = union_all([reach_by(sightings.join(F.broadcast(codes.filter(F.col("level") == level)), "cell"),
                                 ["period", "level", "code"]) for level in (1, 2, 3, 4)])
    grid = period_grid(code_names(poi, taxonomy), periods)
    return (grid.join(counts, ["period", "level", "code"], "left")
            .select("period", "level", "code", "name", F.coalesce("reach", F.lit(0)).cast("long").alias("reach")))


def poi_category_reach_report(spark: SparkSession, root: str, periods: Sequence[str] | None = None,
                              precision: int = 6, out: str | None = None) -> DataFrame:
    """Monthly POI-category reach report at levels 1-4, written as CSV with a header.

    Requested periods must all have snapshot rows.  Returns the written report
    read back from ``out`` (a fresh shared folder when not given).
    """
    t = tables(spark, root)
    months = t.months(periods, check=periods is not None)
    if periods is None:
        periods = present_periods(months)
    report = poi_category_reach(months, t.poi_master, t.poi_taxonomy, list(periods), precision)
    path = f"{output_dir(spark, 'poi_category_reach_report', out)}/report"
    write_csv(report, path, n_files=1)
    return read_csv(spark, path, POI_REPORT_SCHEMA)


def poi_footfall(spark: SparkSession, root: str, precision: int = 6,
                 periods: Sequence[str] | None = None) -> DataFrame:
    """Per top-level POI code: (sighting, POI) matches counted with repeats, and distinct (POI, device) pairs."""
    t = tables(spark, root)
    e = elements(valid_snap(t.months(periods)), "gps", ("geohash",), ("ifa",))
    cells = (e.filter(F.col("geohash").isNotNull())
             .groupBy("ifa", cell_of("geohash", precision).alias("cell")).agg(F.count("*").alias("n")))
    # Every POI lies in one cell, so counting the POIs of each cell stands for listing their visitors.
    pois = (poi_cells(t.poi_master, precision).groupBy("cell", F.substring("level_id", 1, 3).alias("code"))
            .agg(F.count("*").alias("pois")))
    m = cells.join(pois, "cell").groupBy("code").agg(
        F.sum(F.col("n") * F.col("pois")).alias("matched"), F.sum("pois").alias("pairs"))
    codes = t.poi_master.select(F.substring("level_id", 1, 3).alias("code")).distinct()
    return codes.join(m, "code", "left").select(
        "code", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"))


def poi_visitors(spark: SparkSession, root: str, code_prefix: str = "RET", name_suffix: str | None = None,
                 precision: int = 7, periods: Sequence[str] | None = None,
                 blocked: Sequence[str] = ()) -> DataFrame:
    """Devices seen in the cells of a chosen kind of place (optional name suffix and block list)."""
    t = tables(spark, root)
    poi = t.poi_master.filter(F.col("level_id").startswith(code_prefix))
    if blocked:
        poi = poi.filter(~starts_with_any("level_id", blocked))
    if name_suffix:
        poi = poi.filter(F.lower(F.trim("name")).endswith(name_suffix.strip().lower()))
    cells = poi_cells(poi, precision).select("cell").distinct()
    seen = gps_cells(t.months(periods), precision, keep=("ifa",))
    return restrict_to(seen, cells, "cell").select("ifa").distinct()


def _hits_at_pois(t, hits: DataFrame | None = None) -> DataFrame:
    """Valid hits pre-counted per (ifa, poi_id) and joined to the POI catalogue (unknown POIs dropped)."""
    hits = (t.geofence_hits if hits is None else hits).filter(valid_id("dev_ifa"))
    per_poi = hits.groupBy(F.col("dev_ifa").alias("ifa"), "poi_id").agg(F.count("*").alias("n"))
    return per_poi.join(t.poi_master.select(F.col("unique_id").alias("poi_id"), "level_id"), "poi_id")


GEOFENCE_REPORT_SCHEMA = ("level int, code string, name string, reach bigint, hits bigint")


def geofence_category_report(spark: SparkSession, root: str, hit_paths: Sequence[str] | None = None,
                             hit_format: str = "parquet", out: str | None = None) -> DataFrame:
    """Distinct devices and hit rows per POI category at levels 1-4 from geofence hits, as CSV.

    Hits are read from all delivery shards (``hit_paths`` in ``hit_format``, Parquet or header CSV;
    default the hit table)
    with the declared schema, ``dev_ifa`` is renamed to ``ifa``, and hits join the
    catalogue by POI id; unknown POI ids are dropped.
    """
    t = tables(spark, root)
    shards = read_geofence_hits(spark, hit_paths, hit_format, rename=False) if hit_paths else None
    hits = _hits_at_pois(t, shards)
    lv = poi_levels(t.poi_master, t.poi_taxonomy).select(F.col("unique_id").alias("poi_id"), "level", "code")
    counts = hits.join(lv, "poi_id").groupBy("level", "code").agg(
        F.count_distinct("ifa").alias("reach"), F.sum("n").alias("hits"))
    grid = code_names(t.poi_master, t.poi_taxonomy)
    report = grid.join(counts, ["level", "code"], "left").select(
        "level", "code", "name", F.coalesce("reach", F.lit(0)).cast("long").alias("reach"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
    path = f"{output_dir(spark, 'geofence_category_report', out)}/report"
    write_csv(report, path, n_files=1)
    return read_csv(spark, path, GEOFENCE_REPORT_SCHEMA)


def top_places(spark: SparkSession, root: str, prefix: str = "FNB", by: str = "brand", k: int = 5) -> DataFrame:
    """Top ``k`` brands (level-4 names) or POIs by distinct visitors within one POI category."""
    t = tables(spark, root)
    hits = _hits_at_pois(t).filter(F.col("level_id").startswith(prefix))
    if by == "brand":
        names = taxonomy_names(t.poi_taxonomy).select("level_id", F.col("l4_name").alias("label"))
        labelled = hits.join(names, "level_id").filter(F.col("label").isNotNull())
    elif by == "poi":
        labelled = hits.withColumn("label", F.col("poi_id"))
    else:
        raise ValueError("by must be 'brand' or 'poi'")
    reach = reach_by(labelled, ["label"])
    return top_k(reach, "reach", "label", k).select("rank", "label", "reach")


def brands_visited(spark: SparkSession, root: str, prefix: str = "AUT", at_least: int = 1) -> DataFrame:
    """Per device, the number of distinct brands whose stores it visited in one POI category."""
    t = tables(spark, root)
    hits = _hits_at_pois(t).filter(F.col("level_id").startswith(prefix))
    names = taxonomy_names(t.poi_taxonomy).select("level_id", F.col("l4_name").alias("brand"))
    b = hits.join(names, "level_id").filter(F.col("brand").isNotNull())
    return (b.groupBy("ifa").agg(F.count_distinct("brand").alias("brands"))
            .filter(F.col("brands") >= at_least))


# ---------------------------------------------------------------- places by name and area

def place_name_reach(spark: SparkSession, root: str, source: str = "gps", field: str = "city",
                     names: Sequence[str] | None = None, periods: Sequence[str] | None = None) -> DataFrame:
    """Distinct devices per city or state name from device-reported (gps) or IP-derived (maxmind) locations."""
    if source not in ("gps", "maxmind") or field not in ("city", "state_name"):
        raise ValueError("source must be gps or maxmind; field city or state_name")
    t = tables(spark, root)
    e = elements(valid_snap(t.months(periods)), source, (field,))
    named = e.select("ifa", "period", norm_name(field).alias("name")).filter(F.col("name").isNotNull())
    if names:
        named = named.filter(F.col("name").isin(*[n.strip().lower() for n in names]))
    return reach_by(named, ["period", "name"])


def _area_cells(t) -> DataFrame:
    return t.area_cells.withColumnRenamed("geohash", "cell")


def area_reach(spark: SparkSession, root: str) -> DataFrame:
    """Reach of the geofence audience per division, district and thana, from monthly locations."""
    t = tables(spark, root)
    aud = profiled_audience(t)
    located = (gps_cells(t.months(), 6, keep=("ifa",)).join(_area_cells(t), "cell")
               .select("ifa", *AREA_LEVELS).distinct())
    areas = restrict_to(located, aud).select(
        "ifa", F.inline(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("area"))
                                  for lv in AREA_LEVELS])))
    return reach_by(areas, ["level", "area"])


# Default zones: groups of thanas of the main city and every thana of the port district.
DEFAULT_ZONES: dict[str, Sequence[str] | dict[str, str]] = {
    "central": [f"Nodipur Thana {i}" for i in range(1, 4)],
    "outer": [f"Nodipur Thana {i}" for i in range(4, 10)],
    "port": {"district": "Shalbari"},
}


def zone_audiences(spark: SparkSession, root: str, zones: Mapping[str, Sequence[str] | dict] | None = None,
                   periods: Sequence[str] | None = None) -> DataFrame:
    """Audiences of named zones, each a group of thanas (or a whole district); devices may be in several."""
    t = tables(spark, root)
    zones = dict(zones or DEFAULT_ZONES)
    rows, by_district = [], []
    for z, spec in zones.items():
        if isinstance(spec, dict):
            by_district.append((z, spec["district"]))
        else:
            rows.extend((z, th) for th in spec)
    cells = _area_cells(t)
    parts = []
    if rows:
        zt = literal_frame(spark, rows, "zone string, thana string")
        parts.append(cells.join(zt, "thana").select("zone", "cell"))
    if by_district:
        zd = literal_frame(spark, by_district, "zone string, district string")
        parts.append(cells.join(zd, "district").select("zone", "cell"))
    zone_cells = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    seen = gps_cells(t.months(periods), 6, keep=("ifa",))
    return seen.join(zone_cells.distinct(), "cell").select("zone", "ifa").distinct()


def area_breakdown(spark: SparkSession, root: str, level: str = "district", attribute: str = "device_vendor",
                   periods: Sequence[str] | None = None) -> DataFrame:
    """Reach per (area, attribute value), the area and the value each seen on any row of the device.

    Attributes: a handset field as stored (``device_vendor``, ``device_model``,
    ``major_os``, ``device_category``; NULL is a value), ``app_l1`` (level-1
    category of catalogued apps) or ``carrier`` (declared carrier, normalised).
    """
    if level not in AREA_LEVELS:
        raise ValueError(f"level must be one of {AREA_LEVELS}")
    t = tables(spark, root)
    months = valid_snap(t.months(periods))
    areas = (gps_cells(months, 6, keep=("ifa",)).join(_area_cells(t), "cell")
             .select("ifa", F.col(level).alias("area")).distinct())
    if attribute in ("device_vendor", "device_model", "major_os", "device_category"):
        values = months.select("ifa", F.col(f"device.{attribute}").alias("value")).distinct()
    elif attribute == "app_l1":
        cat = app_catalog_from(t.app_master, t.app_levels, t.app_lifestages)
        bundles = elements(months, "app", ("bundle",), ("ifa",)).filter(F.col("bundle").isNotNull()).distinct()
        values = (bundles.join(cat.select("bundle", F.col("app_l1_name").alias("value")), "bundle")
                  .filter(F.col("value").isNotNull()).select("ifa", "value").distinct())
    elif attribute == "carrier":
        conn = elements(months, "connection", ("req_carrier_name",), ("ifa",))
        values = (conn.select("ifa", carrier_name("req_carrier_name").alias("value"))
                  .filter(F.col("value").isNotNull()).distinct())
    else:
        raise ValueError("attribute must be device_vendor, device_model, major_os, device_category, app_l1 or carrier")
    return reach_by(areas.join(values, "ifa"), ["area", "value"])


# ---------------------------------------------------------------- cells

def _gps_points(snap: DataFrame, fields: Sequence[str]) -> DataFrame:
    return elements(valid_snap(snap), "gps", fields)


def cell_activity(spark: SparkSession, root: str, periods: Sequence[str] | None = None,
                  cells: Sequence[str] | None = None) -> DataFrame:
    """Distinct devices and summed location requests per 7-character geohash cell."""
    t = tables(spark, root)
    e = _gps_points(t.months(periods), ("geohash", "brq_count")).filter(F.col("geohash").isNotNull())
    e = e.withColumn("cell", cell_of("geohash", 7))
    if cells:
        e = e.filter(F.col("cell").isin(*cells))
    return e.groupBy("cell").agg(F.count_distinct("ifa").alias("reach"),
                                 F.sum(F.coalesce("brq_count", F.lit(0))).cast("long").alias("requests"))


def cell_dominant_tier(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Per 7-character cell, the usage tier(s) with the most devices, beside the cell's reach."""
    t = tables(spark, root)
    e = _gps_points(t.months(periods), ("geohash", "brq_count")).filter(F.col("geohash").isNotNull())
    keyed = e.select("ifa", cell_of("geohash", 7).alias("cell"), fixed_tier("brq_count").alias("tier")).distinct()
    reach = reach_by(keyed, ["cell"])
    per_tier = (keyed.filter(F.col("tier").isNotNull()).groupBy("cell", "tier")
                .agg(F.count("*").alias("devices")))
    best = argmax_per_group(per_tier, ["cell"], "devices")
    return best.join(reach, "cell").select("cell", "tier", "devices", "reach")


def poi_coverage(spark: SparkSession, root: str, min_devices: int = 5, periods: Sequence[str] | None = None,
                 code_prefix: str | None = None) -> DataFrame:
    """Busy 7-character cells split by whether a catalogued POI already lies in them."""
    t = tables(spark, root)
    busy = (reach_by(gps_cells(t.months(periods), 7, keep=("ifa",)), ["cell"], name="devices")
            .filter(F.col("devices") >= min_devices))
    poi = t.poi_master
    if code_prefix:
        poi = poi.filter(F.col("level_id").startswith(code_prefix))
    known = poi_cells(poi, 7).select("cell").distinct().withColumn("catalogued", F.lit(True))
    return busy.join(known, "cell", "left").select(
        "cell", "devices", F.coalesce("catalogued", F.lit(False)).alias("catalogued"))


def geohash_index(spark: SparkSession, root: str, precision: int = 7) -> DataFrame:
    """Geohash of every distinct geofence-hit coordinate at the chosen precision."""
    t = tables(spark, root)
    pts = (t.geofence_hits.select("dev_lat", "dev_lon")
           .filter(F.col("dev_lat").isNotNull() & F.col("dev_lon").isNotNull()
                   & ~F.isnan("dev_lat") & ~F.isnan("dev_lon")).distinct())
    return with_geohash(pts, "dev_lat", "dev_lon", precision)


# ---------------------------------------------------------------- geofence from raw locations

def poi_geometry(poi: DataFrame) -> DataFrame:
    """POIs whose trimmed latitude, longitude and radius parse as numbers."""
    lat = F.trim("latitude").try_cast("double")
    lon = F.trim("longitude").try_cast("double")
    rad = F.trim("radius").try_cast("double")
    return (poi.select("unique_id", lat.alias("lat"), lon.alias("lon"), rad.alias("radius"))
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("radius").isNotNull()
                    & ~F.isnan("lat") & ~F.isnan("lon") & ~F.isnan("radius") & (F.col("radius") >= 0)))


def covering_cells(places: DataFrame, precision: int) -> DataFrame:
    """Every geohash cell at ``precision`` that a place's radius circle can touch.

    The circle's bounding box (in degrees, widened with latitude) is cut into
    the grid of cells; longitudes wrap across the antimeridian and a box that
    reaches a pole covers every longitude.  Only the place side is expanded.
    """
    dlat_cell, dlon_cell = cell_size_deg(precision)
    n_lat, n_lon = round(180.0 / dlat_cell), round(360.0 / dlon_cell)
    m = metres_per_deg_lat()
    # Pad by a millimetre so points on the radius are never lost to rounding.
    dlat = (F.col("radius") + F.lit(0.001)) / F.lit(m)
    lat0, lat1 = F.col("lat") - dlat, F.col("lat") + dlat
    cos_edge = F.cos(F.radians(F.least(F.lit(90.0), F.greatest(F.abs(lat0), F.abs(lat1)))))
    polar = (lat1 >= 90) | (lat0 <= -90) | (cos_edge < F.lit(1e-9))
    dlon = dlat / cos_edge
    i0 = F.floor((F.greatest(lat0, F.lit(-90.0)) + 90) / dlat_cell).cast("long")
    i1 = F.least(F.floor((F.least(lat1, F.lit(90.0)) + 90) / dlat_cell).cast("long"), F.lit(n_lat - 1))
    j0 = F.when(polar | (dlon >= 180), F.lit(0)).otherwise(
        F.floor((F.col("lon") - dlon + 180) / dlon_cell)).cast("long")
    j1 = F.when(polar | (dlon >= 180), F.lit(n_lon - 1)).otherwise(
        F.floor((F.col("lon") + dlon + 180) / dlon_cell)).cast("long")
    grid = (places.withColumn("_i", F.explode(F.sequence(i0, i1)))
            .withColumn("_j", F.explode(F.transform(F.sequence(j0, j1), lambda j: F.pmod(j, F.lit(n_lon))))))
    centres = (grid.withColumn("_clat", (F.col("_i") + 0.5) * dlat_cell - 90)
               .withColumn("_clon", (F.col("_j") + 0.5) * dlon_cell - 180))
    return with_geohash(centres, "_clat", "_clon", precision, "cell").drop("_i", "_j", "_clat", "_clon").distinct()


def cell_level(radius: str, finest: int) -> Column:
    """The finest geohash length up to ``finest`` at which a circle spans at most nine rows of cells."""
    reach = {p: 4 * cell_size_deg(p)[0] * metres_per_deg_lat() for p in range(finest, 0, -1)}
    return F.coalesce(*[F.when(F.col(radius) <= metres, p) for p, metres in reach.items()], F.lit(1))


def geofence_join_from(points: DataFrame, places: DataFrame, precision: int = 6,
                       keys: Sequence[str] = ("ifa", "period")) -> DataFrame:
    """(keys..., unique_id, distance): closest point within each place's radius.

    Places are expanded to the cells that cover their circle, larger circles to
    coarser cells, so each place needs only tens of them.  Points meet them on
    an equi-join, once per cell length in use, and the exact great-circle
    distance decides.  The per-key minimum is a partial aggregation, so
    repeated points collapse before the shuffle.
    """
    places = places.withColumn("_level", cell_level("radius", precision))
    # At most ``precision`` numbers.
    levels = [r[0] for r in places.select("_level").distinct().collect()] or [precision]
    cov = union_all([covering_cells(places.filter(F.col("_level") == p).drop("_level"), p) for p in levels])
    pts = with_geohash(points, "latitude", "longitude", precision, "cell")
    if levels != [precision]:
        pts = pts.withColumn("cell", F.explode(F.array(*[cell_of("cell", p) for p in levels])))
    j = pts.join(cov, "cell")
    d = haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return (j.withColumn("distance", d).filter(F.col("distance") <= F.col("radius"))
            .groupBy(*keys, "unique_id").agg(F.min("distance").alias("distance")))


def geofence_join(spark: SparkSession, root: str, precision: int = 6) -> DataFrame:
    """Geofence hits derived from daily device locations: each device-day within a POI's radius."""
    t = tables(spark, root)
    pts = _gps_points(t.days(), ("latitude", "longitude")).select(
        "ifa", "period", F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"))
    pts = pts.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                     & ~F.isnan("latitude") & ~F.isnan("longitude"))
    return geofence_join_from(pts, poi_geometry(t.poi_master), precision).select(
        "ifa", "period", "unique_id", "distance")


def poi_radius_category_reach(spark: SparkSession, root: str, precision: int = 6) -> DataFrame:
    """Distinct devices per POI category at levels 1-4 from radius matches of daily locations.

    A device counts for a POI when one of its daily gps points lies within the
    POI's radius (great-circle metres); every category code of the catalogue
    appears, with reach 0 when nobody came.
    """
    t = tables(spark, root)
    pts = _gps_points(t.days(), ("latitude", "longitude")).select(
        "ifa", F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"))
    pts = pts.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                     & ~F.isnan("latitude") & ~F.isnan("longitude"))
    hits = geofence_join_from(pts, poi_geometry(t.poi_master), precision, keys=("ifa",))
    lv = poi_levels(t.poi_master, t.poi_taxonomy).select("unique_id", "level", "code")
    counts = reach_by(hits.select("ifa", "unique_id").join(lv, "unique_id"), ["level", "code"])
    return code_names(t.poi_master, t.poi_taxonomy).join(counts, ["level", "code"], "left").select(
        "level", "code", "name", F.coalesce("reach", F.lit(0)).cast("long").alias("reach"))


# ---------------------------------------------------------------- time of day and events

def hourly_poi_reach(spark: SparkSession, root: str, precision: int = 7) -> DataFrame:
    """Distinct devices per local hour of day and top-level POI code, by cell match of daily locations."""
    t = tables(spark, root)
    e = (_gps_points(t.days(), ("geohash", "last_seen"))
         .filter(F.col("geohash").isNotNull() & F.col("last_seen").isNotNull())
         .select("ifa", local_hour("last_seen").alias("hour"), cell_of("geohash", precision).alias("cell")).distinct())
    codes = poi_cells(t.poi_master, precision).select("cell", F.substring("level_id", 1, 3).alias("code")).distinct()
    return reach_by(e.join(codes, "cell"), ["hour", "code"])


# Default venue schedule: entertainment and sports venues on two event days.
DEFAULT_EVENT_PREFIXES = ("ENT", "SPT")
DEFAULT_EVENT_DATES = ("2024-03-29", "2024-04-05")


def event_attendees(spark: SparkSession, root: str, schedule: DataFrame | None = None) -> DataFrame:
    """Devices with a hit at a venue on one of its event dates; ``events`` = scheduled pairs attended.

    ``schedule`` has columns (poi_id string, date date); the default is every
    entertainment or sports venue on each default date.
    """
    t = tables(spark, root)
    if schedule is None:
        venues = t.poi_master.filter(starts_with_any("level_id", DEFAULT_EVENT_PREFIXES)).select(
            F.col("unique_id").alias("poi_id"))
        schedule = venues.withColumn("date", F.explode(F.array(*[F.to_date(F.lit(d)) for d in DEFAULT_EVENT_DATES])))
    hits = (t.geofence_hits.filter(valid_id("dev_ifa"))
            .select(F.col("dev_ifa").alias("ifa"), "poi_id", local_day("dev_datetime_local").alias("date"))
            .filter(F.col("date").isNotNull()).distinct())
    att = hits.join(schedule.select("poi_id", "date").distinct(), ["poi_id", "date"])
    return att.groupBy("ifa").agg(F.count("*").alias("events"))


def home_districts(days: DataFrame, area_cells: DataFrame, h1: int = 20, h2: int = 5, offset: str = "+06:00") -> DataFrame:
    """(ifa, district): the district of most night-time gps sightings of each device.

    Night is the local hours h1..h2 (wrapping past midnight, both whole hours
    included) of ``last_seen``; every sighting element counts, and ties go to
    the district name first in order.
    """
    e = (_gps_points(days, ("geohash", "last_seen"))
         .filter(F.col("geohash").isNotNull() & hour_in_range(local_hour("last_seen", offset), h1, h2))
         .select("ifa", cell_of("geohash", 6).alias("cell")))
    per = (e.join(area_cells.select(F.col("geohash").alias("cell"), "district"), "cell")
           .groupBy("ifa", "district").agg(F.count("*").alias("n")))
    return per.groupBy("ifa").agg(F.min(F.struct(-F.col("n"), "district"))["district"].alias("district"))


def home_area(spark: SparkSession, root: str, h1: int = 20, h2: int = 5, offset: str = "+06:00") -> DataFrame:
    """Devices per home district (see :func:`home_districts`)."""
    t = tables(spark, root)
    return home_districts(t.days(), t.area_cells, h1, h2, offset).groupBy("district").agg(F.count("*").alias("devices"))


# ---------------------------------------------------------------- location sets

def location_sets(spark: SparkSession, root: str, district: str = "Nodipur", h1: int = 8, h2: int = 20,
                  decimals: int = 4) -> DataFrame:
    """Per device, its distinct rounded coordinates in a district during local hours h1..h2.

    The set per device is bounded by the district's grid at ``decimals``
    places; it is built from distinct (device, lat, lon) rows.
    """
    t = tables(spark, root)
    cells = _area_cells(t).filter(same_text("district", district)).select("cell").distinct()
    e = _gps_points(t.days(), ("geohash", "latitude", "longitude", "last_seen"))
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    e = (e.filter(F.col("geohash").isNotNull() & lat.isNotNull() & lon.isNotNull()
                  & ~F.isnan(lat) & ~F.isnan(lon) & ~((lat == 0) & (lon == 0)))
         .filter(hour_in_range(local_hour("last_seen"), h1, h2))
         .withColumn("cell", cell_of("geohash", 6)))
    pts = (restrict_to(e, cells, "cell")
           .select("ifa", F.round(lat, decimals).alias("lat"), F.round(lon, decimals).alias("lon")).distinct())
    fmt = f"%.{decimals}f,%.{decimals}f"
    per = pts.groupBy("ifa").agg(F.array_sort(F.collect_list(F.struct("lat", "lon"))).alias("points"))
    text = F.concat(F.lit("["), F.array_join(
        F.transform("points", lambda p: F.format_string(fmt, p["lat"], p["lon"])), ";"), F.lit("]"))
    return per.select("ifa", "points", text.alias("points_text"))


def render_arrays(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn array columns into '[e1,e2]' text so that they fit in CSV."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.concat(F.lit("["), F.array_join(F.transform(c, lambda x: x.cast("string")), ","),
                                         F.lit("]")))
    return out

