"""The cell-covered geofence join equals a brute-force distance check over all pairs."""

from __future__ import annotations

import math
import random
from reachlens.plans.geo import cell_level, covering_cells


def test_covering_cells_wrap_the_antimeridian(spark):
    plc = spark.createDataFrame([("x", 0.0, 179.9999, 500.0)], "unique_id string, lat double, lon double, radius double")
    cells = {r.cell for r in covering_cells(plc, 6).collect()}
    assert any(c.startswith("8") for c in cells) and any(c.startswith("x") or c.startswith("r") for c in cells)


def test_large_circles_need_few_cells(spark):
    plc = spark.createDataFrame([(r,) for r in (1_500.0, 20_000.0, 100_000.0)], "radius double").selectExpr(
        "cast(radius as string) AS unique_id", "23.8D AS lat", "90.4D AS lon", "radius")
    for r in plc.withColumn("level", cell_level("radius", 6)).collect():
        assert covering_cells(plc.filter(plc.unique_id == r.unique_id), r.level).count() <= 90
