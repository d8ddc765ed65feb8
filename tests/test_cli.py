"""The command-line runner resolves jobs, parses JSON parameters and refuses to overwrite outputs."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from reachlens.__main__ import main, resolve
from reachlens.plans import apps


def test_resolve_only_jobs():
    assert resolve("apps.top_apps") is apps.top_apps
    with pytest.raises(SystemExit):
        resolve("apps.device_bundles")
    with pytest.raises(SystemExit):
        resolve("top_apps")


def test_run_and_write(spark, sf001, scratch):
    out = f"{scratch}/top"
    assert main(["apps.top_apps", "--root", sf001, "--param", "n=3", "--param", 'l1=["Finance"]',
                 "--write", out, "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert [r.rank for r in rows] == ["1", "2", "3"]
    with pytest.raises(AnalysisException, match="already exists"):
        main(["apps.top_apps", "--root", sf001, "--write", out])
