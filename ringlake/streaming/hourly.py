"""Streaming hourly heart-rate summary per subject, for samples that arrive in any order.

A sample may be delivered several times.  The stream's state is a table with one
row per sample (subject, instant, source) that holds its best deliveries so far: the
earliest final one and the latest pending one, ties to the greatest bpm.  Both
are a minimum or maximum, so batch sizes, restarts and the order of arrival don't change
them.  The table is laid out in days; a micro-batch folds its rows into the days that
they belong to and summarizes the hours of those days anew.  All of it is plain
aggregation by sample, so a device that sends very many spreads over the tasks.

With a ``watermark``, only samples that arrive after their hour has ended count, up to
that many days later.  Later ones are set aside with a reason, and days that no
sample may change any more leave the state.  This needs files in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions import instant
from ringlake.operators.packets import requests
from ringlake.plans.loads import bad_bpm
from ringlake.sources.tables import parts, read_latest, replace_parts, versions

HEARTRATE_SCHEMA = ("subject_id bigint, request_id bigint, timestamp string, bpm int, "
                    "source string, pending boolean")
OUT_SCHEMA = ("subject_id bigint, hour_start timestamp, n bigint, min_bpm int, max_bpm int, "
              "mean_bpm double")
STATE, HOURLY, TOO_LATE = "heartrate_deliveries", "heartrate_hourly", "quarantine/heartrate_too_late"
_SAMPLE = ["subject_id", "hour_start", "ts", "source"]


def deliveries(rows: DataFrame, pulls: DataFrame) -> DataFrame:
    """Possible readings of successful requests, with their hour and their time of arrival.

    The request log grows with all that was ever pulled, so it is never sent to the driver."""
    ok = requests(pulls).filter("ok").select("request_id", "pulled_at").hint("shuffle_hash")
    # a generator's result is filtered as it is, where a column's text would be parsed again for the filter
    read = rows.filter(~bad_bpm(F.col("bpm"))).select("*", F.inline(F.array(F.struct(instant(F.col("timestamp")).alias("ts")))))
    return read.filter(F.col("ts").isNotNull()).join(ok, "request_id").withColumn("hour_start", F.date_trunc("hour", "ts"))


def _forgotten(rows: DataFrame, batch_id: int, root: str, watermark: int) -> list[str]:
    """Days in the state whose hours the watermark has passed."""
    spark = rows.sparkSession
    done = [v for v in versions(spark, root, STATE) if v < batch_id]
    passed = F.max("pulled_at") - F.expr(f"INTERVAL {watermark + 1} DAYS")
    day = rows.agg(F.date_format(passed, "yyyy-MM-dd")).first()[0]
    known = parts(spark, root, STATE, done[-1]) if done and day else {}
    return [part.split("=")[1] for part in known if part.split("=")[1] < day]


def fold(rows: DataFrame, batch_id: int, root: str, watermark: int | None = None) -> None:
    """Fold one micro-batch of deliveries into version ``batch_id`` of the state and the hourly table."""
    forgotten: list[str] = []
    if watermark is not None:
        hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
        within = F.col("pulled_at") <= hour_end + F.expr(f"INTERVAL {watermark} DAYS")
        late = rows.filter(F.col("pulled_at") >= hour_end)
        replace_parts(late.filter(~within).withColumn("reason", F.lit("after_watermark")), root, TOO_LATE, [str(batch_id)],
                      F.lit(str(batch_id)), version=batch_id)
        forgotten = _forgotten(rows, batch_id, root, watermark)
        rows = late.filter(within)
    day = F.to_date("hour_start").cast("string")
    days = [r[0] for r in rows.select(day).distinct().collect()]
    delivery = [F.struct("pulled_at", "request_id", (sign * F.col("bpm")).alias("order"), "bpm") for sign in (-1, 1)]
    state = rows.select(*_SAMPLE, F.when(~F.col("pending"), delivery[0]).alias("final"), F.when(F.col("pending"), delivery[1]).alias("open"))
    stored = read_latest(rows.sparkSession, root, STATE, before=batch_id, only=days)
    if stored is not None:
        state = state.unionByName(stored)
    # few samples repeat, so grouping them before they are dealt out would only sort them once more
    state = state.repartition(*_SAMPLE).groupBy(*_SAMPLE).agg(F.min("final").alias("final"), F.max("open").alias("open"))
    replace_parts(state, root, STATE, [*days, *forgotten], day, order=_SAMPLE, version=batch_id)
    state = read_latest(rows.sparkSession, root, STATE, before=batch_id + 1, only=days)
    samples = state.select("subject_id", "ts", F.coalesce("final.bpm", "open.bpm").alias("bpm"))
    replace_parts(hourly_batch(samples), root, HOURLY, days, day, order=["subject_id", "hour_start"], version=batch_id)


def _fold_files(rows: DataFrame, batch_id: int, pulls: DataFrame, root: str, watermark: int | None) -> None:
    """``fold`` the samples of newly landed files; they are read and matched to their requests once."""
    arrived = deliveries(rows, pulls).persist()
    try:
        fold(arrived, batch_id, root, watermark)
    finally:
        arrived.unpersist()


def hourly_stream(spark: SparkSession, source: str, pulls: DataFrame, root: str, checkpoint: str,
                  files_per_batch: int | None = None, watermark: int | None = None) -> DataFrame:
    """Process every new heart-rate file, then return the hourly summary table."""
    reader = spark.readStream.schema(HEARTRATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda rows, batch_id: _fold_files(rows, batch_id, pulls, root, watermark))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    latest = read_latest(spark, root, HOURLY)
    return latest if latest is not None else spark.createDataFrame([], OUT_SCHEMA)


def hourly_batch(samples: DataFrame) -> DataFrame:
    """The summary of reconciled samples."""
    return (samples.groupBy("subject_id", F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.count("*").alias("n"), F.min("bpm").alias("min_bpm"),
                 F.max("bpm").alias("max_bpm"), F.avg("bpm").alias("mean_bpm")))
