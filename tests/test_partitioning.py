"""Results do not depend on how the data is partitioned or on adaptive re-planning."""

from __future__ import annotations

from collections import Counter

import pytest

from reachlens.plans import apps, carriers, geo, travel

JOBS = [geo.area_reach, geo.cell_dominant_tier, geo.poi_footfall, apps.lifestage_reach, apps.top_apps_per_category,
        carriers.wifi_cellular_overlap, carriers.churn_destinations, travel.window_travellers]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_under_other_partitionings(spark, odd, job):
    base = Counter(map(tuple, job(spark, odd).collect()))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
                                            "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for parts, bcast in (("1", "-1"), ("13", "10485760")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bcast)
            assert Counter(map(tuple, job(spark, odd).collect())) == base
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
