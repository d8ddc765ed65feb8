"""Writers and staged jobs: round trips, partial re-runs, resume and failure on missing periods."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reachlens.plans import geo, ingest, quality, travel
from reachlens.sources.sinks import (
    AUDIENCE_HEADER,
    ExportCheckError,
    export_audience,
    export_split,
    read_csv,
    stage_by_period,
    write_csv,
)
from reachlens.sources.tables import MissingPeriodError


def test_export_round_trip_keeps_every_id(spark, scratch):
    # Made-up ids for the test; repeats and the opt-out id appear once in the export.
    ids = ["a", "b", "b", "00000000-0000-0000-0000-000000000000", "c"]
    aud = spark.createDataFrame([(i,) for i in ids], "ifa string")
    back = export_audience(aud, f"{scratch}/ids", n_files=2)
    assert sorted(r.ifa for r in back.collect()) == sorted(set(ids))
    header = spark.read.text(f"{scratch}/ids/csv").filter(F.col("value") == AUDIENCE_HEADER).count()
    assert header == 2


def test_export_check_fails_on_wrong_count(spark, scratch):
    aud = spark.createDataFrame([("a",), ("b",)], "ifa string")
    with pytest.raises(ExportCheckError):
        export_audience(aud, f"{scratch}/ids", expected=3)


def test_export_split_one_folder_per_value(spark, scratch):
    df = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "a")], "carrier string, ifa string")
    back = export_split(df, "carrier", f"{scratch}/split")
    assert sorted(tuple(r) for r in back.collect()) == [("x", "a"), ("x", "b"), ("y", "a")]


# Ids and labels made up for the test: outer blanks, quotes, line breaks, a backslash, and empty text.
ODD_TEXTS = [" a", "a", "b ", "  ", "", 'q"uo"te', "line\nbreak", "back\\", "comma,", "NULL", "\ttab"]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_written_text_comes_back_as_stored(spark, scratch, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        ids = spark.createDataFrame([(x,) for x in ODD_TEXTS], "ifa string")
        assert sorted(r[0] for r in export_audience(ids, f"{scratch}/ids").collect()) == sorted(ODD_TEXTS)
        rows = [(x, None) for x in ODD_TEXTS] + [(None, "z")]
        write_csv(spark.createDataFrame(rows, "name string, other string"), f"{scratch}/report", n_files=1)
        back = [tuple(r) for r in read_csv(spark, f"{scratch}/report", "name string, other string").collect()]
        assert sorted(back, key=str) == sorted(rows, key=str)
        export_split(ids.selectExpr("ifa", "'x' AS list").union(ids.selectExpr("ifa", "'y'")), "list", f"{scratch}/lists")
        again = export_split(ids.selectExpr("ifa", "'x' AS list"), "list", f"{scratch}/lists")
        assert sorted(tuple(r) for r in again.collect()) == sorted(("x", x) for x in ODD_TEXTS)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_period_without_rows_loses_its_earlier_ones(spark, scratch):
    path, schema = f"{scratch}/stage", "ifa string, period string"
    stage_by_period(spark.createDataFrame([("a", "d1"), ("b", "d2")], schema), path)
    stage_by_period(spark.createDataFrame([], schema), path, periods=["d2", "d3"])
    assert [tuple(r) for r in spark.read.schema(schema).parquet(path).collect()] == [("a", "d1")]


def test_a_delivery_sent_again_replaces_all_its_rows(spark, sf001, scratch):
    hits = spark.read.parquet(f"{sf001}/geofence_hits.parquet").filter("batch_date IN ('2024-02-01', '2024-02-02')")
    hits.write.parquet(f"{scratch}/first")
    hits.filter("batch_date = '2024-02-01'").withColumn("dev_ifa", F.lit("null")).write.parquet(f"{scratch}/second")
    first = ingest.geofence_hits_ingest(spark, sf001, [f"{scratch}/first"], out=f"{scratch}/out")
    assert {str(r[0]) for r in first.select("batch_date").distinct().collect()} == {"2024-02-01", "2024-02-02"}
    again = ingest.geofence_hits_ingest(spark, sf001, [f"{scratch}/second"], out=f"{scratch}/out")
    assert {str(r[0]) for r in again.select("batch_date").distinct().collect()} == {"2024-02-02"}


def test_staging_replaces_only_rerun_periods(spark, scratch):
    path = f"{scratch}/stage"
    stage_by_period(spark.createDataFrame([("a", "d1"), ("b", "d2")], "ifa string, period string"), path)
    stage_by_period(spark.createDataFrame([("c", "d2")], "ifa string, period string"), path)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("ifa", "period").collect())
    assert rows == [("a", "d1"), ("c", "d2")]


def test_staged_daily_reach_resume_and_redo_equal_one_run(spark, sf001, scratch):
    full = sorted(tuple(r) for r in quality.staged_daily_reach(spark, sf001, out=f"{scratch}/full").collect())
    out = f"{scratch}/parts"
    quality.staged_daily_reach(spark, sf001, days=["20240325", "20240326"], out=out)
    quality.staged_daily_reach(spark, sf001, days=["20240326"], out=out)
    resumed = quality.staged_daily_reach(spark, sf001, resume=True, out=out)
    assert sorted(tuple(r) for r in resumed.collect()) == full


def test_traveller_export_redo_one_day(spark, sf001, scratch):
    out = f"{scratch}/trav"
    first = sorted(tuple(r) for r in travel.traveller_audience_export(spark, sf001, out=out).collect())
    again = travel.traveller_audience_export(spark, sf001, days=["2024-04-01"], out=out)
    assert sorted(tuple(r) for r in again.collect()) == first


def test_missing_period_fails(spark, sf001, scratch):
    with pytest.raises(MissingPeriodError):
        geo.poi_category_reach_report(spark, sf001, periods=["202401", "209912"], out=f"{scratch}/r")


def test_hit_shards_stack_with_declared_schema(spark, odd, scratch):
    from reachlens.sources.tables import read_geofence_hits
    hits = spark.read.parquet(f"{odd}/geofence_hits.parquet")
    a, b = hits.filter("batch_date < '2024-04-01'"), hits.filter("batch_date >= '2024-04-01'")
    a.write.parquet(f"{scratch}/s1")
    b.write.option("header", True).csv(f"{scratch}/s2")
    one = read_geofence_hits(spark, [f"{scratch}/s1"])
    two = read_geofence_hits(spark, [f"{scratch}/s2"], fmt="csv")
    assert "ifa" in one.columns and "dev_ifa" not in one.columns
    assert one.count() + two.count() == hits.count()
    assert one.schema == two.schema


def test_reingesting_a_delivery_replaces_only_it(spark, odd, scratch):
    from reachlens.plans import ingest
    out = f"{scratch}/ingest"
    full = Counter(map(tuple, ingest.geofence_hits_ingest(spark, odd, out=out).collect()))
    hits = spark.read.parquet(f"{odd}/geofence_hits.parquet")
    day = sorted(r[0] for r in hits.select("batch_date").distinct().collect())[3]
    hits.filter(F.col("batch_date") == day).write.parquet(f"{scratch}/one")
    again = ingest.geofence_hits_ingest(spark, odd, hit_paths=[f"{scratch}/one"], out=out)
    assert Counter(map(tuple, again.collect())) == full
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert set(r.failed_check for r in quarantined.select("failed_check").distinct().collect()) <= {
        "invalid_id", "bad_time", "bad_batch_date", "unknown_poi"}


def test_audience_refresh_rerun_is_stable(spark, odd, scratch):
    from reachlens.plans import audiences
    out = f"{scratch}/refresh"
    first = Counter(map(tuple, audiences.audience_refresh(spark, odd, out=out).collect()))
    second = Counter(map(tuple, audiences.audience_refresh(spark, odd, out=out).collect()))
    assert first == second and first


def test_scan_snapshots_by_period_folders(spark, odd, scratch):
    from reachlens.sources.tables import Tables, scan_snapshots
    months = Tables(spark, odd).months()
    for p in ("202401", "202402"):
        months.filter(F.col("period") == p).drop("period").write.parquet(f"{scratch}/ds/monthly/QZ/{p}")
    got = scan_snapshots(spark, scratch, "ds", "QZ", ["202401", "202402"])
    assert got.columns == months.columns
    want = months.filter(F.col("period").isin("202401", "202402"))
    key = ["ifa", "period", "brq_count"]
    assert Counter(map(tuple, got.select(*key).collect())) == Counter(map(tuple, want.select(*key).collect()))
    with pytest.raises(AnalysisException):
        scan_snapshots(spark, scratch, "ds", "QZ", ["202401", "202403"]).count()
    with pytest.raises(ValueError):
        scan_snapshots(spark, scratch, "ds", "QZ", ["202401", "20240101"])


def test_category_report_from_csv_shards(spark, odd, scratch):
    from reachlens.plans import geo
    hits = spark.read.parquet(f"{odd}/geofence_hits.parquet")
    hits.filter("batch_date < '2024-03-01'").write.option("header", True).csv(f"{scratch}/h1")
    hits.filter("batch_date >= '2024-03-01'").write.option("header", True).csv(f"{scratch}/h2")
    from_csv = geo.geofence_category_report(spark, odd, hit_paths=[f"{scratch}/h1", f"{scratch}/h2"],
                                            hit_format="csv", out=f"{scratch}/r1")
    from_table = geo.geofence_category_report(spark, odd, out=f"{scratch}/r2")
    assert Counter(map(tuple, from_csv.collect())) == Counter(map(tuple, from_table.collect()))
