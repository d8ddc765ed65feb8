"""Jobs run on a chosen audience and on other storage layouts than one file per table."""

from __future__ import annotations

from oracle import rows_of_spark
from reachlens.plans import apps, audiences, carriers, devices, geo
from reachlens.sources.sinks import read_audience, write_csv
from reachlens.sources.tables import Tables, scan_snapshots


def test_churn_export_is_an_audience_for_other_jobs(spark, sf001, scratch):
    carriers.churn_audience_export(spark, sf001, out=scratch)
    churners = {r.ifa for r in read_audience(spark, f"{scratch}/csv").collect()}
    assert churners
    t = Tables(spark, sf001, audience=f"{scratch}/csv")

    used = apps.device_bundles(Tables(spark, sf001).months()).collect()
    reach = {}
    for r in used:
        if r.ifa in churners:
            reach[r.bundle] = reach.get(r.bundle, 0) + 1
    want = sorted(reach.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert [(r.bundle, r.reach) for r in apps.top_apps(spark, t).orderBy("rank").collect()] == want

    profile = audiences.demographic_profile(spark, t).collect()
    assert sum(r.reach for r in profile) >= len(churners)
    assert max(r.reach for r in devices.top_devices(spark, t).collect()) <= len(churners)
    assert max(r.reach for r in geo.area_reach(spark, t).collect()) <= len(churners)


def test_same_result_from_period_folders_and_csv_lookups(spark, sf001, scratch):
    plain = Tables(spark, sf001)
    for period in ("202401", "202402"):
        plain.months([period]).drop("period").write.parquet(f"{scratch}/ids/monthly/QZ/{period}")
    plain.days(["20240325"]).drop("period").write.parquet(f"{scratch}/ids/daily/QZ/20240325")
    write_csv(plain.app_master, f"{scratch}/app_master.csv")
    months = scan_snapshots(spark, scratch, "ids", "QZ", ["202401", "202402"])
    t = Tables(spark, sf001, {"device_months": months, "app_master": f"{scratch}/app_master.csv"})
    for job in (devices.top_devices, apps.app_category_reach):
        assert rows_of_spark(job(spark, t)) == rows_of_spark(job(spark, sf001, periods=["202401", "202402"]))

    day = Tables(spark, sf001, {"device_months": scan_snapshots(spark, scratch, "ids", "QZ", ["20240325"])})
    assert devices.top_devices(spark, day).count() > 0
