"""Streaming jobs: reports kept current while log rows land as files.

Sources are folders where Parquet files arrive (``readStream`` with the
declared schema).  Exact distinct-patient counts keep the distinct
(key, patient) pairs in streaming state with ``dropDuplicates`` and no
watermark, so a row that arrives days late still counts, and a repeated row
counts once.  The aggregate runs in update mode; each micro-batch's changed
rows become that batch's partition of a changelog table, which a replayed batch
(after a restart) replaces, so the output is exactly once.  The current result is the
latest changelog row per key.

State grows with the number of distinct keys; on a cluster use the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``) so it lives on
local disk with checkpointed changelogs rather than in executor memory.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelog import schemas
from carelog.operators import ingest, reports
from carelog.operators import latency
from carelog.operators.latency import DECIMALS
from carelog.operators.topk import top_k
from carelog.sources.batches import BatchTables

BATCH_ID = "batch_id"


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files that land in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, work_dir: str, name: str) -> None:
    """Process everything available now, then stop; progress is in the checkpoint."""
    query = (writer.option("checkpointLocation", os.path.join(work_dir, "checkpoints", name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class Changelog:
    """Update-mode output of a streaming aggregate, one partition per micro-batch."""

    def __init__(self, spark: SparkSession, work_dir: str, name: str, schema: T.StructType,
                 keys: Sequence[str]):
        self.name = name
        self.keys = list(keys)
        self.values = [f.name for f in schema.fields if f.name not in self.keys]
        logged = T.StructType(list(schema.fields) + [T.StructField(BATCH_ID, T.LongType())])
        self.tables = BatchTables(spark, os.path.join(work_dir, "tables"), {name: logged})

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        self.tables.write(self.name, updates.withColumn(BATCH_ID, F.lit(batch_id)), str(batch_id))

    def maintain(self, aggregated: DataFrame, work_dir: str) -> None:
        writer = aggregated.writeStream.outputMode("update").foreachBatch(self.write_batch)
        _run(writer, work_dir, self.name)

    def current(self) -> DataFrame:
        """Latest value of every key."""
        latest = (self.tables.read(self.name).groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*self.values), BATCH_ID).alias("_v")))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])


def _distinct_patients(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    pairs = stream.select(*keys, "patient_id").dropDuplicates([*keys, "patient_id"])
    return pairs.groupBy(*keys).agg(F.count("patient_id").alias("patient_count"))


def _maintained(spark, work_dir, name, aggregated, keys) -> DataFrame:
    log = Changelog(spark, work_dir, name, aggregated.schema, keys)
    log.maintain(aggregated, work_dir)
    return log.current()


def patients_per_room(spark: SparkSession, landing: str, rooms: DataFrame, work_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct patients per catalogued room with activity, from the activity stream."""
    stream = landing_stream(spark, landing, schemas.ACTIVITY_LOG, max_files_per_trigger)
    counts = _distinct_patients(stream.where(F.col("room_id").isNotNull()), ["room_id"])
    current = _maintained(spark, work_dir, "room_patients", counts, ["room_id"])
    return reports.catalog_pairs(rooms).join(current, "room_id", "inner").select(
        *reports.ROOM_KEYS, "patient_count")


def daily_patients(spark: SparkSession, landing: str, work_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    stream = landing_stream(spark, landing, schemas.ACTIVITY_LOG, max_files_per_trigger)
    dated = stream.withColumn("visit_date", F.to_date("event_time"))
    counts = _distinct_patients(dated, ["visit_date"])
    return _maintained(spark, work_dir, "daily_patients", counts, ["visit_date"])


def busiest_day(spark: SparkSession, landing: str, work_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The day with the most distinct patients, from the maintained daily counts."""
    daily = daily_patients(spark, landing, work_dir, max_files_per_trigger)
    return top_k(daily, "patient_count", 1, True, ["visit_date"])


def daily_room_patients(spark: SparkSession, landing: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    stream = landing_stream(spark, landing, schemas.ACTIVITY_LOG, max_files_per_trigger)
    dated = (stream.where(F.col("event_time").isNotNull() & F.col("room_id").isNotNull())
             .withColumn("visit_date", F.to_date("event_time")))
    counts = _distinct_patients(dated, ["visit_date", "room_id"])
    return _maintained(spark, work_dir, "daily_room_patients", counts,
                       ["visit_date", "room_id"])


def latest_room_status(spark: SparkSession, landing: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Current status per room: greatest event_time, ties to the greatest log_id."""
    stream = landing_stream(spark, landing, schemas.ROOM_STATUS_LOG, max_files_per_trigger)
    latest = (stream.where(F.col("room_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("room_id")
              .agg(F.max(F.struct("event_time", "log_id", "status")).alias("s"))
              .select("room_id", "s.event_time", "s.log_id", "s.status"))
    current = _maintained(spark, work_dir, "latest_room_status", latest, ["room_id"])
    return current.select("room_id", "event_time", "status", "log_id")


def latency_summary(spark: SparkSession, landing: str, work_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean, median and p90 of successful runs per (query, engine), from a sample stream.

    The stream maintains run counts per (query, engine, seconds), state spread
    over tasks by value; the statistics are computed exactly from the current
    counts by distributed rank selection.
    """
    stream = landing_stream(spark, landing, schemas.LATENCY_SAMPLES, max_files_per_trigger)
    counts = (stream.where(F.col("seconds").isNotNull()).groupBy("query", "engine", "seconds")
              .agg(F.count(F.lit(1)).alias("runs")))
    current = _maintained(spark, work_dir, "latency_counts", counts,
                          ["query", "engine", "seconds"])
    return latency.summarize(current, DECIMALS, weight="runs")


def copy_activity(spark: SparkSession, landing: str, target: str, work_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every arriving activity row to the Parquet table at ``target``, exactly once.

    The file sink commits each micro-batch in its metadata log; readers of the
    target see committed files only, and a restart resumes from the checkpoint.
    """
    stream = landing_stream(spark, landing, schemas.ACTIVITY_LOG, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").option("path", target), work_dir, "copy_activity")
    return spark.read.schema(schemas.ACTIVITY_LOG).parquet(target)


ACCEPTED = "accepted_activity"
REJECTED = "activity_quarantine"
ACCEPTED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("room_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("activity", T.StringType()),
])


def ingest_activity_sheets(spark: SparkSession, landing: str, patients: DataFrame,
                           rooms: DataFrame, work_dir: str,
                           max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse and flag arriving sheet rows; (accepted rows, quarantined rows with reasons).

    Each micro-batch is flagged against the static registry and catalog and
    becomes a partition of both tables, which a replayed batch replaces.
    """
    tables = BatchTables(spark, os.path.join(work_dir, "tables"),
                         {ACCEPTED: ACCEPTED_SCHEMA, REJECTED: schemas.QUARANTINE})

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = ingest.flag_faults(ingest.parse_activity_sheets(batch), patients, rooms).persist()
        tables.write(REJECTED, flagged.where("reason IS NOT NULL"), str(batch_id))
        tables.write(ACCEPTED, flagged.where("reason IS NULL"), str(batch_id))
        flagged.unpersist()

    stream = landing_stream(spark, landing, schemas.ACTIVITY_SHEET_ROWS, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(write_batch), work_dir, "ingest_activity_sheets")
    return tables.read(ACCEPTED), tables.read(REJECTED)


COPY_ACTIVITY_SQL = "SELECT log_id, patient_id, room_id, event_time, activity FROM activity_log"
