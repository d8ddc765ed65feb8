"""Streaming jobs over geofence hit deliveries.

Deliveries arrive as Parquet files in a folder (typically one sub-folder per
``batch_date``).  Both jobs use Structured Streaming with ``foreachBatch``:
every micro-batch appends its distinct facts to a state table.  Footfall then
recomputes the days it touched from that state; audience growth is aggregated
when it is read, from facts that are merged every few batches.  Results are
distinct counts and minima over the state, so a batch replayed after a
failure (facts appended twice) changes nothing; the checkpoint folder records
progress so a restarted query resumes with the deliveries not yet processed.
Late rows simply update the keys they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlens.functions.ids import valid_id
from reachlens.functions.timeparts import local_day, parse_local
from reachlens.sources.schemas import GEOFENCE_HITS
from reachlens.sources.sinks import for_partitioned_write, output_dir, read_if_there


def hit_stream(spark: SparkSession, deliveries: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming read of delivery files with the declared hit schema, oldest files first."""
    return (spark.readStream.schema(GEOFENCE_HITS).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(deliveries))


def _overwrite_partitions(df: DataFrame, path: str, by: str) -> None:
    (for_partitioned_write(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- POI footfall per local day

FOOTFALL_STATE = ("poi_id string, ifa string, row_key string, day date")
FOOTFALL_RESULT = ("poi_id string, visitors bigint, hits bigint, day date")


def footfall_rows(batch: DataFrame, max_late_days: int = 30) -> DataFrame:
    """(poi_id, ifa, row_key, day) of valid, dated, not-too-late hits; row_key identifies an exact row."""
    day = local_day("dev_datetime_local")
    batch_day = F.try_to_date(F.col("batch_date"), "yyyy-MM-dd")
    ok = batch.filter(valid_id("dev_ifa") & day.isNotNull() & (F.datediff(batch_day, day) <= max_late_days))
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in GEOFENCE_HITS.fieldNames()])), 256)
    return ok.select("poi_id", F.col("dev_ifa").alias("ifa"), key.alias("row_key"), day.alias("day")).distinct()


def stream_poi_daily_footfall(spark: SparkSession, deliveries: str, out: str | None = None,
                              max_late_days: int = 30, files_per_batch: int = 1) -> DataFrame:
    """Per POI and local day: distinct visitors and distinct hit rows, kept current as deliveries arrive.

    Hits delivered more than ``max_late_days`` after their day are ignored;
    other late rows update the day they belong to.  Re-running with the same
    ``out`` resumes from its checkpoint without double counting.
    """
    base = output_dir(spark, "stream_poi_daily_footfall", out)
    state_path, result_path = f"{base}/state", f"{base}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch's facts are used twice (appended, then their days listed); keep them for this batch only.
        rows = footfall_rows(batch, max_late_days).persist()
        for_partitioned_write(rows, "day").write.mode("append").partitionBy("day").parquet(state_path)
        days = [r[0] for r in rows.select("day").distinct().collect()]
        rows.unpersist()
        if not days:
            return
        state = spark.read.schema(FOOTFALL_STATE).parquet(state_path).filter(F.col("day").isin(*days))
        result = state.groupBy("poi_id", "day").agg(F.count_distinct("ifa").alias("visitors"),
                                                    F.count_distinct("row_key").alias("hits"))
        _overwrite_partitions(result.select("poi_id", "visitors", "hits", "day"), result_path, "day")

    _run(hit_stream(spark, deliveries, files_per_batch), merge, f"{base}/checkpoint")
    return read_if_there(spark, result_path, FOOTFALL_RESULT).select("poi_id", "day", "visitors", "hits")


# ---------------------------------------------------------------- audience growth per device

GROWTH_STATE = "ifa string, poi_id string, first_batch string, first_seen timestamp_ntz"


def growth_rows(batch: DataFrame) -> DataFrame:
    """Per (ifa, poi_id) of a batch: earliest delivery and earliest parseable local sighting."""
    ok = batch.filter(valid_id("dev_ifa"))
    return (ok.groupBy(F.col("dev_ifa").alias("ifa"), "poi_id")
            .agg(F.min("batch_date").alias("first_batch"),
                 F.min(parse_local("dev_datetime_local")).alias("first_seen")))


def merged_growth(spark: SparkSession, base: str) -> tuple[DataFrame, int, int]:
    """The growth facts of all batches, the last batch that is merged, and the folder that holds the merged ones.

    ``log`` names the merged folder in use; only batches after it are read one by one.
    """
    last = read_if_there(spark, f"{base}/log", "upto long, slot int").orderBy(F.desc("upto")).first()
    upto, slot = last or (-1, 1)
    recent = read_if_there(spark, f"{base}/facts", f"{GROWTH_STATE}, batch long").filter(F.col("batch") > upto).drop("batch")
    if last:
        recent = recent.unionByName(spark.read.schema(GROWTH_STATE).parquet(f"{base}/merged/{slot}"))
    return recent, upto, slot


def stream_audience_growth(spark: SparkSession, deliveries: str, out: str | None = None,
                           files_per_batch: int = 1, merge_every: int = 16) -> DataFrame:
    """Each device of the hit stream with its first delivery, first local sighting and distinct POIs.

    Devices appear in the result as soon as their first delivery is processed,
    and their facts improve when later deliveries carry earlier sightings.
    After ``merge_every`` batches their facts are merged with the earlier ones
    to one row per device and POI, in the folder not in use, which then takes
    over.  So reading the result costs the pairs seen and the latest batches,
    however long the stream has run.  A replayed batch replaces its own facts.
    """
    base = output_dir(spark, "stream_audience_growth", out)

    def add(batch: DataFrame, batch_id: int) -> None:
        growth_rows(batch).write.mode("overwrite").parquet(f"{base}/facts/batch={batch_id}")
        facts, upto, slot = merged_growth(spark, base)
        if batch_id - upto >= merge_every:
            pairs = facts.groupBy("ifa", "poi_id").agg(F.min("first_batch").alias("first_batch"), F.min("first_seen").alias("first_seen"))
            pairs.write.mode("overwrite").parquet(f"{base}/merged/{1 - slot}")
            (spark.createDataFrame([(batch_id, 1 - slot)], "upto long, slot int").coalesce(1)
             .write.mode("append").parquet(f"{base}/log"))

    _run(hit_stream(spark, deliveries, files_per_batch), add, f"{base}/checkpoint")
    return merged_growth(spark, base)[0].groupBy("ifa").agg(
        F.min("first_batch").alias("first_batch"), F.min("first_seen").alias("first_seen"),
        F.count_distinct("poi_id").alias("pois"))
