"""Look-alike audiences: devices that behave like those of a seed list.

What a snapshot shows of a device (handset, usage, carriers, apps, places) is
hashed into a sparse vector of fixed size, so a very busy id costs no more than
the vector.  Devices are dealt to folds by a hash of their id.  The devices of a
fold are scored by a logistic regression fitted to all the others: a seed member
never gets a high score for having been in the training data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.text import carrier_name
from reachlens.operators.joins import cell_of
from reachlens.operators.sets import audience
from reachlens.operators.views import elements
from reachlens.plans.common import tables, valid_snap
from reachlens.sources.sinks import export_audience, output_dir, write_csv

SCORES = "ifa string, in_seed boolean, score double"


def traits(months: DataFrame) -> DataFrame:
    """(ifa, trait): what monthly snapshots show of each device, as distinct texts like ``app=com.example``."""
    snap = valid_snap(months)

    def named(df: DataFrame, **values: Column) -> DataFrame:
        pairs = F.array(*[F.concat(F.lit(f"{k}="), v.cast("string")) for k, v in values.items()])
        return df.select("ifa", F.explode(pairs).alias("trait")).filter(F.col("trait").isNotNull())

    handset = named(snap, vendor=F.lower(F.trim("device.device_vendor")), model=F.col("device.device_name"),
                    os=F.col("device.major_os"), year=F.substring("device.device_year_of_release", 1, 4),
                    kind=F.col("device.device_category"), gender=F.lower(F.substring("user.gender", 1, 1)))
    # Usage in steps of doubled monthly requests; an id's rows of one month add up.
    usage = snap.groupBy("ifa", "period").agg(F.sum("brq_count").alias("n"))
    usage = named(usage.groupBy("ifa").agg(F.avg("n").alias("n")), usage=F.floor(F.log2(F.col("n") + 1)))
    connection = named(elements(snap, "connection", ("req_carrier_name", "req_con_type_desc"), ("ifa",)),
                       carrier=carrier_name("req_carrier_name"), line=F.col("req_con_type_desc"))
    app = named(elements(snap, "app", ("bundle",), ("ifa",)), app=F.col("bundle"))
    place = named(elements(snap, "gps", ("geohash",), ("ifa",)), area=cell_of("geohash", 5), cell=cell_of("geohash", 6))
    return reduce(DataFrame.unionByName, [handset, usage, connection, app, place]).distinct()


def device_vectors(months: DataFrame, size: int) -> DataFrame:
    """(ifa, features): one binary vector of ``size`` places per valid id."""
    place = F.pmod(F.xxhash64("trait"), F.lit(size)).cast("string")
    known = traits(months).groupBy("ifa").agg(F.collect_set(place).alias("traits"))
    ids = audience(months).join(known, "ifa", "left").withColumn("traits", F.coalesce("traits", F.array().cast("array<string>")))
    return HashingTF(inputCol="traits", outputCol="features", numFeatures=size, binary=True).transform(ids).drop("traits")


def fold_of(folds: int) -> Column:
    return F.pmod(F.xxhash64("ifa", F.lit("fold")), F.lit(folds)).cast("int")


def fold_scores(devices: DataFrame, folds: int, penalty: float) -> DataFrame:
    """(ifa, in_seed, score) of ``devices`` (ifa, in_seed, features, fold), each scored by a model of the other folds."""
    parts = []
    for k in range(folds):
        others = devices.filter(F.col("fold") != k).withColumn("label", F.col("in_seed").cast("double"))
        own = devices.filter(F.col("fold") == k)
        found = {r["label"]: r["count"] for r in others.groupBy("label").count().collect()}
        if len(found) < 2:
            # Nothing to tell apart: every device is as likely as the others show.
            parts.append(own.select("ifa", "in_seed", F.lit(max(found, default=0.0)).alias("score")))
            continue
        model = LogisticRegression(regParam=penalty, maxIter=25, standardization=False).fit(others)
        parts.append(model.transform(own).select("ifa", "in_seed", vector_to_array("probability")[1].alias("score")))
    return reduce(DataFrame.unionByName, parts)


def ordered_pairs(bins: list[tuple[int, int, int]]) -> float | None:
    """The share of pairs (seed member, other device) in which the member scores higher; equal bins count half.

    ``bins`` has (bin, seed members, others) in ascending order.
    """
    below = won = members = 0
    for _, seeds, others in bins:
        won += seeds * (2 * below + others)
        members += seeds
        below += others
    return won / (2 * members * below) if members and below else None


def best_others(scores: DataFrame, bins: list[tuple[int, int, int]], n: int) -> DataFrame:
    """The ``n`` ids outside the seed with the highest scores, ties by id; only the last bin taken is sorted."""
    others = scores.filter(~F.col("in_seed"))
    for low, _, count in reversed(bins):
        if count >= n:
            last = others.filter(F.col("bin") == low).orderBy(F.desc("score"), "ifa").limit(n)
            return others.filter(F.col("bin") > low).unionByName(last).select("ifa")
        n -= count
    return others.select("ifa")


def lookalike_audience(spark: SparkSession, root: str, seed: DataFrame | None = None, folds: int = 3,
                       size: int = 1 << 14, penalty: float = 0.01, out: str | None = None) -> DataFrame:
    """Every device with its likeness to a seed audience (``ifa``), by default the devices of highest affluence.

    Writes, under ``out``, the scores, the best devices outside the seed as an
    id list of the seed's size, and a report with the share of correctly
    ordered pairs (scores compared in steps of a ten-thousandth).  Neither ids
    nor affluence are used to tell devices apart.
    """
    t = tables(spark, root)
    if seed is None:
        seed = t.device_affluence.filter(F.lower(F.trim("final_affluence")) == "ultra high")
    path = output_dir(spark, "lookalike_audience", out)
    marked = device_vectors(t.months(), size).join(audience(seed).withColumn("in_seed", F.lit(True)), "ifa", "left")
    marked.select("ifa", F.coalesce("in_seed", F.lit(False)).alias("in_seed"), "features", fold_of(folds).alias("fold")
                  ).write.mode("overwrite").parquet(f"{path}/devices")
    fold_scores(spark.read.parquet(f"{path}/devices"), folds, penalty).write.mode("overwrite").parquet(f"{path}/scores")
    scores = spark.read.schema(SCORES).parquet(f"{path}/scores")
    binned = scores.withColumn("bin", F.floor(F.col("score") * 10_000).cast("int"))
    counts = binned.groupBy("bin").agg(F.count_if("in_seed").alias("s"), F.count_if(~F.col("in_seed")).alias("o"))
    bins = sorted((r["bin"], r["s"], r["o"]) for r in counts.collect())  # 10,001 at most
    members = sum(s for _, s, _ in bins)
    export_audience(best_others(binned, bins, members), f"{path}/lookalikes")
    report = [(members, sum(o for _, _, o in bins), ordered_pairs(bins))]
    write_csv(spark.createDataFrame(report, "seed_devices long, other_devices long, ordered_pairs double"), f"{path}/report", 1)
    return scores
