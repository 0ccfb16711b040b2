"""Streaming jobs survive a restart and agree with the batch answer."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cargoflow.streaming.tracking_streams import (
    dedup_scans, hourly_scan_counts, latest_status, read_update_log, scan_stream, silence_alerts, standing_alerts,
)
from cargoflow.sources.schemas import SHIPMENT_EVENTS


def _landing_with_two_files(sf0001):
    """Split the scan table into two arrival files in a fresh landing folder."""
    landing = tempfile.mkdtemp(prefix="scans-")
    folder = os.path.join(landing, "shipment_events.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(sf0001, "shipment_events.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    return landing, folder, table, half


def test_dedup_resumes_without_loss_or_doubles(spark, sf0001):
    landing, folder, table, half = _landing_with_two_files(sf0001)
    out, ckpt = os.path.join(landing, "out"), os.path.join(landing, "ckpt")
    dedup_scans(scan_stream(spark, landing), out, ckpt)
    first = spark.read.schema(SHIPMENT_EVENTS).parquet(out).count()
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    dedup_scans(scan_stream(spark, landing), out, ckpt)
    stored = spark.read.schema(SHIPMENT_EVENTS).parquet(out)
    distinct_ids = len(set(table.column("event_id").to_pylist()))
    assert first > 0
    assert stored.count() == distinct_ids == stored.select("event_id").distinct().count()


def test_latest_status_and_hourly_counts_after_restart(spark, sf0001):
    landing, folder, table, half = _landing_with_two_files(sf0001)
    paths = {k: (os.path.join(landing, k), os.path.join(landing, k + "_ckpt")) for k in ("latest", "hourly")}
    for _ in range(2):
        latest_status(scan_stream(spark, landing), *paths["latest"])
        hourly_scan_counts(scan_stream(spark, landing), *paths["hourly"])
        if not os.path.exists(os.path.join(folder, "part-1.parquet")):
            pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    events = spark.read.parquet(os.path.join(sf0001, "shipment_events.parquet")).dropDuplicates(["event_id"])
    latest = read_update_log(spark, paths["latest"][0], ["shipment_id"])
    expected = events.where(F.col("shipment_id").isNotNull()).groupBy("shipment_id").agg(
        F.max(F.struct("event_time", "event_id", "event_type", "location")).alias("m"), F.count(F.lit(1)).alias("n"))
    exp = {r["shipment_id"]: (r["m"]["event_type"], r["m"]["event_time"], r["m"]["location"], r["n"])
           for r in expected.collect()}
    got = {r["shipment_id"]: (r["last_event_type"], r["last_event_time"], r["last_location"], r["scans"])
           for r in latest.collect()}
    assert got == exp
    hourly = read_update_log(spark, paths["hourly"][0], ["window_start", "location", "event_type"])
    assert hourly.agg(F.sum("scans")).collect()[0][0] == events.count()


def test_scans_are_deduplicated_with_their_hour_only(spark, tmp_path, capsys):
    hour = dt.datetime(2025, 3, 1, 10)
    last = dt.timedelta(minutes=59, seconds=59, microseconds=999999)
    arrivals = [
        [(1, hour, "A", "In Transit"), (2, hour + last, "A", "In Transit"), (3, hour + dt.timedelta(hours=1), "A", "In Transit")],
        # A copy, a late scan, and scans without a place or type.
        [(1, hour, "A", "In Transit"), (4, hour, "A", "In Transit"), (5, hour, None, "In Transit"), (6, hour, None, None)],
    ]
    for rows in arrivals:
        data = [(i, "S", time, kind, place, None) for i, time, place, kind in rows]
        spark.createDataFrame(data, SHIPMENT_EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/shipment_events.parquet")
        query = hourly_scan_counts(scan_stream(spark, str(tmp_path)), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    log = read_update_log(spark, f"{tmp_path}/out", ["window_start", "location", "event_type"])
    assert {tuple(r) for r in log.collect()} == {
        (hour, "A", "In Transit", 3), (hour + dt.timedelta(hours=1), "A", "In Transit", 1), (hour, None, "In Transit", 1), (hour, None, None, 1)}
    query.explain()
    plan = capsys.readouterr().out
    shuffled = plan[plan.index("StreamingDeduplicate"):].split("\n")[2]
    assert "Project" in shuffled and "AS hour" in shuffled


def test_silence_is_reported_and_withdrawn_across_restarts(spark, tmp_path):
    start = dt.datetime(2025, 3, 1)
    scans = f"{tmp_path}/shipment_events.parquet"
    arrivals = [
        [(1, "A", 0, "Picked Up"), (2, "B", 1, "Picked Up"), (3, "C", 2, "Delivered ")],
        [(4, None, 60, "In Transit")],  # moves the time on: A and B are silent, C is done
        [(5, "A", 50, "In Transit"), (1, "A", 0, "Picked Up")],  # late, but newer than A's last scan
        [(6, "D", 110, None), (7, "B", 70, "rto")],  # A is silent again, B is done
    ]
    seen = []
    for part, rows in enumerate(arrivals):
        data = [(i, s, start + dt.timedelta(hours=h), kind, None, None) for i, s, h, kind in rows]
        spark.createDataFrame(data, SHIPMENT_EVENTS).coalesce(1).write.mode("append").parquet(scans)
        silence_alerts(scan_stream(spark, str(tmp_path)), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        log = read_update_log(spark, f"{tmp_path}/out", ["shipment_id"])
        seen.append({r.shipment_id: r.silent_hours for r in standing_alerts(log, spark.read.parquet(scans)).collect()})
    assert seen == [{}, {"A": 60.0, "B": 59.0}, {"B": 59.0}, {"A": 60.0}]


def test_silence_is_told_once_and_without_a_python_call_per_shipment(spark, tmp_path):
    start = dt.datetime(2025, 3, 1)
    scans, out = f"{tmp_path}/shipment_events.parquet", f"{tmp_path}/out"
    arrivals = [
        [(i, f"S{i}", i % 2, "In Transit") for i in range(1000)],
        [(1000, None, 50, None)],  # all are silent
        [(1001, "S1", 30, "Out for Delivery"), (1002, "S2", 2, "In Transit"), (1003, None, 51, None)],  # both late
    ]
    told = []
    for batch, rows in enumerate(arrivals):
        data = [(i, s, start + dt.timedelta(hours=h), kind, None, None) for i, s, h, kind in rows]
        spark.createDataFrame(data, SHIPMENT_EVENTS).coalesce(1).write.mode("append").parquet(scans)
        query = silence_alerts(scan_stream(spark, str(tmp_path)), out, f"{tmp_path}/checkpoint")
        assert [o["operatorName"] for o in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
        log = spark.read.parquet(f"{out}/batch_id={batch}").where("shipment_id is not null")
        told.append({r.shipment_id: r.silent for r in log.collect()})
    assert told == [{}, {f"S{i}": True for i in range(1000)}, {"S1": False, "S2": True}]
