"""Declared schemas of every input table.

Reading with a declared schema avoids a schema-inference pass over the files,
pins types (timestamps are UTC instants, coordinates floats), and lets the
parquet reader prune nested fields that a job does not use.  Struct fields are
matched by name, so the daily snapshot's different field order is fine.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


DEVICE = StructType(_s("device_vendor", "device_name", "device_manufacturer", "device_model",
                       "device_year_of_release", "platform", "major_os", "device_category"))
USER = StructType([StructField("gender", StringType()), StructField("yob", IntegerType()),
                   StructField("age", IntegerType())])


def _connection(daily: bool) -> StructType:
    fields = _s("mm_con_type_desc", "mm_carrier_name") + [StructField("req_con_type", IntegerType())]
    fields += _s("req_carrier_mnc", "req_carrier_name", "req_carrier_code", "req_carrier_mcc")
    fields += [StructField("brq_count", LongType()), StructField("first_seen", TimestampType()),
               StructField("last_seen", TimestampType())]
    fields += _s("user_agent", "req_con_type_desc")
    fields += [StructField("duration", FloatType()), StructField("ip", StringType())] if daily \
        else [StructField("ndays", LongType())]
    return StructType(fields)


def _app(daily: bool) -> StructType:
    fields = [StructField("bundle", StringType()), StructField("brq_count", LongType()),
              StructField("first_seen", TimestampType()), StructField("last_seen", TimestampType())]
    fields += _s("platform", "asn")
    fields += [StructField("duration", FloatType())] if daily else [StructField("ndays", LongType())]
    return StructType(fields)


def _location(daily: bool) -> StructType:
    fields = [StructField("geohash", StringType()), StructField("brq_count", LongType()),
              StructField("first_seen", TimestampType()), StructField("last_seen", TimestampType()),
              StructField("longitude", FloatType())]
    fields += _s("state_name", "city", "state")
    fields += [StructField("latitude", FloatType()), StructField("country", StringType())]
    fields += [StructField("duration", FloatType())] if daily else [StructField("ndays", LongType())]
    return StructType(fields)


def snapshot_schema(daily: bool) -> StructType:
    loc = ArrayType(_location(daily))
    return StructType([
        StructField("ifa", StringType()),
        StructField("period", StringType()),
        StructField("device", DEVICE),
        StructField("connection", ArrayType(_connection(daily))),
        StructField("app", ArrayType(_app(daily))),
        StructField("maxmind", loc),
        StructField("gps", loc),
        StructField("user", USER),
        StructField("brq_count", LongType()),
    ])


DEVICE_MONTHS = snapshot_schema(daily=False)
DEVICE_DAYS = snapshot_schema(daily=True)

GEOFENCE_HITS = StructType(
    _s("dev_ifa", "poi_id", "poi_name")
    + [StructField("dev_lat", DoubleType()), StructField("dev_lon", DoubleType()),
       StructField("distance", DoubleType())]
    + _s("dev_carrier", "dev_platform", "dev_datetime_local", "batch_date"))

POI_MASTER = StructType(_s("unique_id", "country", "user_id", "updated_date", "created_date", "level_id",
                           "affluence_id", "name", "latitude", "longitude", "radius", "geohash", "geohash9"))

POI_TAXONOMY = StructType(_s("level_id", "country", "user_id", "updated_date", "created_date",
                             "l1_name", "l2_name", "l3_name", "l4_name"))

APP_MASTER = StructType([StructField("bundle", StringType()), StructField("app_level_id", LongType()),
                         StructField("app_lifestage_id", LongType())])

APP_LEVELS = StructType([StructField("app_level_id", LongType())]
                        + _s("app_l1_name", "app_l2_name", "app_l3_name"))

APP_LIFESTAGES = StructType([StructField("app_lifestage_id", LongType())]
                            + _s("lifestage_name", "lifestage_type", "lifestage_status"))

AREA_CELLS = StructType(_s("geohash", "division", "district", "thana", "union"))

DEMOGRAPHICS = StructType(_s("ifa", "period") + [StructField("age_prediction", DoubleType())]
                          + _s("age_label", "gender"))

DEVICE_AFFLUENCE = StructType(_s("ifa", "period", "final_affluence"))

DEVICE_PRICES = StructType([
    StructField("ifa", StringType()),
    StructField("device", StructType(_s("device_vendor", "device_name", "device_model", "platform",
                                        "device_category"))),
    StructField("price", DoubleType()),
    StructField("pricegrade", IntegerType()),
])

SCHEMAS: dict[str, StructType] = {
    "device_months": DEVICE_MONTHS,
    "device_days": DEVICE_DAYS,
    "geofence_hits": GEOFENCE_HITS,
    "poi_master": POI_MASTER,
    "poi_taxonomy": POI_TAXONOMY,
    "app_master": APP_MASTER,
    "app_levels": APP_LEVELS,
    "app_lifestages": APP_LIFESTAGES,
    "area_cells": AREA_CELLS,
    "demographics": DEMOGRAPHICS,
    "device_affluence": DEVICE_AFFLUENCE,
    "device_prices": DEVICE_PRICES,
}
