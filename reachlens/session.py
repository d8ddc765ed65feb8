"""Spark session settings suited to the analyses.

The jobs are plain DataFrame plans; what matters at scale is left to Spark's
adaptive execution: coalescing small shuffle partitions, splitting skewed
ones (the all-zero device id is one very hot key), and switching to broadcast
joins when a reduced side turns out small.  Catalogue tables stay well under
the broadcast threshold at any data size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings applied by :func:`build_session`; any may be overridden by the caller.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def build_session(app_name: str = "reachlens", shuffle_partitions: int | None = None,
                  overrides: Mapping[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``shuffle_partitions`` sizes the initial shuffle.

    With adaptive coalescing on, a generous initial partition count (for
    example two to three per executor core) is merged down at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(overrides or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
