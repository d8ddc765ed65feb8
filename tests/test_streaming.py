"""Streaming jobs: processing deliveries in parts and restarting gives the one-pass result."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from reachlens.sources.schemas import GEOFENCE_HITS
from reachlens.streaming import hits as streams


def _deliver(spark, root, path, dates):
    hits = spark.read.parquet(f"{root}/geofence_hits.parquet").filter(F.col("batch_date").isin(*dates))
    hits.withColumn("delivery", F.col("batch_date")).write.mode("append").partitionBy("delivery").parquet(path)


def test_footfall_and_growth_resume_without_double_counting(spark, odd, scratch):
    dates = sorted(r[0] for r in spark.read.parquet(f"{odd}/geofence_hits.parquet")
                   .select("batch_date").distinct().collect())
    half = len(dates) // 2
    deliveries = f"{scratch}/deliveries"
    _deliver(spark, odd, deliveries, dates[:half])
    foot_out, grow_out = f"{scratch}/foot", f"{scratch}/grow"
    streams.stream_poi_daily_footfall(spark, deliveries, foot_out, files_per_batch=50)
    streams.stream_audience_growth(spark, deliveries, grow_out, files_per_batch=50)
    # A second run with nothing new changes nothing; then the rest arrives and is picked up.
    streams.stream_poi_daily_footfall(spark, deliveries, foot_out, files_per_batch=50)
    _deliver(spark, odd, deliveries, dates[half:])
    foot = streams.stream_poi_daily_footfall(spark, deliveries, foot_out, files_per_batch=50)
    grow = streams.stream_audience_growth(spark, deliveries, grow_out, files_per_batch=50)

    all_at_once = f"{scratch}/once"
    _deliver(spark, odd, all_at_once, dates)
    foot1 = streams.stream_poi_daily_footfall(spark, all_at_once, f"{scratch}/foot1", files_per_batch=10_000)
    grow1 = streams.stream_audience_growth(spark, all_at_once, f"{scratch}/grow1", files_per_batch=10_000)
    assert sorted(map(tuple, foot.collect())) == sorted(map(tuple, foot1.collect()))
    assert sorted(map(tuple, grow.collect())) == sorted(map(tuple, grow1.collect()))
    assert foot.count() > 0 and grow.count() > 0


def test_late_and_repeated_hits(spark, scratch):
    """Made-up hits: a repeated row, a late one, one too late, and one without a usable time."""
    hits = [("a", "p1", "2024-01-05 10:00:00", "2024-01-06"), ("a", "p1", "2024-01-05 10:00:00", "2024-01-06"),
            ("a", "p2", "2024-01-04 09:00:00", "2024-01-20"), ("b", "p1", "2024-01-05 23:59:59", "2024-03-01"),
            ("b", "p1", "soon", "2024-03-01"), ("null", "p1", "2024-01-05 10:00:00", "2024-01-06")]
    rows = spark.createDataFrame(hits, "dev_ifa string, poi_id string, dev_datetime_local string, batch_date string")
    rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in GEOFENCE_HITS.fields]).write.parquet(f"{scratch}/deliveries")
    foot = streams.stream_poi_daily_footfall(spark, f"{scratch}/deliveries", f"{scratch}/foot")
    assert sorted(map(tuple, foot.collect())) == [("p1", dt.date(2024, 1, 5), 1, 1), ("p2", dt.date(2024, 1, 4), 1, 1)]
    grow = streams.stream_audience_growth(spark, f"{scratch}/deliveries", f"{scratch}/grow")
    assert sorted(map(tuple, grow.collect())) == [
        ("a", "2024-01-06", dt.datetime(2024, 1, 4, 9), 2), ("b", "2024-03-01", dt.datetime(2024, 1, 5, 23, 59, 59), 1)]


def test_growth_is_merged_every_few_batches_and_replays_change_nothing(spark, odd, scratch):
    dates = sorted(r[0] for r in spark.read.parquet(f"{odd}/geofence_hits.parquet").select("batch_date").distinct().collect())[:12]
    deliveries, out = f"{scratch}/deliveries", f"{scratch}/grow"
    _deliver(spark, odd, deliveries, dates)
    files = spark.read.parquet(deliveries).select(F.input_file_name()).distinct().count()
    grow = streams.stream_audience_growth(spark, deliveries, out, files_per_batch=-(-files // 6), merge_every=2)
    want = sorted(map(tuple, streams.stream_audience_growth(spark, deliveries, files_per_batch=10_000).collect()))
    assert sorted(map(tuple, grow.collect())) == want
    # All but the latest batches are read merged, one row for each device and POI.
    facts, upto, _ = streams.merged_growth(spark, out)
    last = max(int(p.name) for p in Path(f"{out}/checkpoint/commits").iterdir() if p.name.isdigit())
    assert last - upto < 2 <= upto
    assert facts.count() < spark.read.parquet(f"{out}/facts").count()
    # Without its commit, the last batch runs again.
    for name in (f"{last}", f".{last}.crc"):
        Path(f"{out}/checkpoint/commits/{name}").unlink()
    again = streams.stream_audience_growth(spark, deliveries, out, merge_every=2)
    assert Path(f"{out}/checkpoint/commits/{last}").exists()
    assert sorted(map(tuple, again.collect())) == want
