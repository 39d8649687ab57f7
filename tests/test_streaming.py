"""Streaming jobs end equal to the batch reports, also across stops and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelog import schemas
from carelog.operators import ingest, latency, reports
from carelog.sources.tables import read_table
from carelog.streaming import activity as streams
from tests.conftest import data_root
from tests.oracle import spark_rows


def land(df, folder, key, pieces):
    """Write ``df`` as ``pieces`` files of ascending ``key`` ranges into ``folder``."""
    df.repartitionByRange(pieces, key).write.mode("append").parquet(folder)


def scratch():
    return tempfile.mkdtemp(prefix="carelog-stream-")


def same(a, b):
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


@pytest.fixture(scope="module")
def tables(spark):
    root = data_root("odd")
    return {n: read_table(spark, root, n) for n in schemas.TABLES if n != "room_docs"}


def test_room_patients_survive_restart(spark, tables):
    log = tables["activity_log"]
    work, landing = scratch(), os.path.join(scratch(), "in")
    # First arrivals: the newer half of the log; the older half lands later (late rows).
    land(log.where(F.col("log_id") > 40000), landing, "log_id", 3)
    streams.patients_per_room(spark, landing, tables["rooms"], work, 1)
    land(log.where(F.col("log_id") <= 40000), landing, "log_id", 3)
    got = streams.patients_per_room(spark, landing, tables["rooms"], work, 2)
    same(got, reports.patients_per_room(log, tables["rooms"]))
    again = streams.patients_per_room(spark, landing, tables["rooms"], work, 2)
    same(again, got)


def test_daily_streams(spark, tables):
    log = tables["activity_log"]
    work, landing = scratch(), os.path.join(scratch(), "in")
    land(log, landing, "log_id", 4)
    same(streams.busiest_day(spark, landing, work, 1), reports.busiest_day(log))
    same(streams.daily_room_patients(spark, landing, scratch(), 2),
         reports.daily_patients_per_room(log))


def test_latest_status_stream(spark, tables):
    log = tables["room_status_log"]
    work, landing = scratch(), os.path.join(scratch(), "in")
    land(log, landing, "log_id", 4)
    same(streams.latest_room_status(spark, landing, work, 1), reports.latest_room_status(log))


def test_latency_stream(spark, tables):
    samples = tables["latency_samples"]
    work, landing = scratch(), os.path.join(scratch(), "in")
    land(samples, landing, "sample_id", 3)
    same(streams.latency_summary(spark, landing, work, 1), latency.latency_summary(samples))


def test_copy_activity_exactly_once(spark, tables):
    log = tables["activity_log"]
    work, landing, target = scratch(), os.path.join(scratch(), "in"), os.path.join(scratch(), "t")
    land(log.where(F.col("log_id") % 2 == 0), landing, "log_id", 2)
    streams.copy_activity(spark, landing, target, work, 1)
    land(log.where(F.col("log_id") % 2 == 1), landing, "log_id", 2)
    streams.copy_activity(spark, landing, target, work, 1)
    out = streams.copy_activity(spark, landing, target, work, 1)
    same(out, log)


def test_ingest_sheet_stream(spark, tables):
    sheets = tables["activity_sheet_rows"]
    work, landing = scratch(), os.path.join(scratch(), "in")
    land(sheets, landing, "source_row", 3)
    accepted, rejected = streams.ingest_activity_sheets(
        spark, landing, tables["patients"], tables["rooms"], work, 1)
    same(rejected, ingest.quarantine_activity_rows(sheets, tables["patients"], tables["rooms"]))
    same(accepted, ingest.accepted_rows(sheets, tables["patients"], tables["rooms"]))
