"""Continuous jobs over the at-least-once tracking-scan feed.

Scans land as Parquet files in a folder and are read with Structured
Streaming. Re-delivered copies share an event_id and are dropped with
streaming deduplication on that key; late scans are kept (no watermark
drops them), so the dedup and aggregation state grow with the distinct keys
seen. Use a RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
for large feeds.

Outputs are exactly-once across restarts: the file sink records committed
files in its log, and the update-mode jobs write each micro-batch into a
folder named by its batch id, so a batch replayed after a stop replaces its
own folder. A stored update log is read back as its latest row per key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from cargoflow.sources import storage
from cargoflow.sources.schemas import SHIPMENT_EVENTS
from cargoflow.sources.tables import table_path

BATCH = "batch_id"


def scan_stream(spark: SparkSession, data_dir: str, table: str = "shipment_events",
                max_files_per_trigger: int | None = 200) -> DataFrame:
    """Stream the scan files of ``table`` in arrival (file) order."""
    reader = spark.readStream.schema(SHIPMENT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, table)
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

def _run(writer, checkpoint: str, available_now: bool, interval: str = "1 minute",
         state_partitions: int | None = None) -> StreamingQuery:
    """Start the query; with ``available_now`` process what has arrived and wait for the end.

    Otherwise the query keeps running with a ``interval`` trigger and is
    returned for the caller to monitor or stop. ``state_partitions`` (by
    default the session's shuffle partitions) fixes the number of state-store
    partitions at the first start; a restart keeps the number recorded in
    the checkpoint. State is kept in RocksDB unless the session names another
    store. The settings apply to the stream's own session copy only.
    """
    spark = SparkSession.getActiveSession()
    wanted = {}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    if "HDFSBackedStateStoreProvider" in spark.conf.get(STATE_STORE):
        wanted[STATE_STORE] = ROCKSDB
    previous = {k: spark.conf.get(k) for k in wanted}
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        query = writer.start()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")
    return write


def dedup_scans(scans: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every new scan to ``out_dir`` once, dropping re-delivered copies."""
    unique = scans.dropDuplicates(["event_id"])
    return _run(unique.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                checkpoint, available_now)


def latest_status(scans: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the latest scan (greatest event_time, then event_id) and scan count per shipment."""
    state = (
        scans.dropDuplicates(["event_id"])
        .where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(
            F.max(F.struct("event_time", "event_id", "event_type", "location")).alias("_last"),
            F.count(F.lit(1)).alias("scans"),
        )
        .select(
            "shipment_id",
            F.col("_last.event_type").alias("last_event_type"),
            F.col("_last.event_time").alias("last_event_time"),
            F.col("_last.location").alias("last_location"),
            "scans",
        )
    )
    return _run(state.writeStream.outputMode("update").foreachBatch(_batch_writer(out_dir)), checkpoint,
                available_now)


def hourly_scan_counts(scans: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain scan counts per clock hour, location and scan type; late scans update old hours.

    Scans are deduplicated with their hour instead of their time. Scans that arrive together mostly
    share it, so it adds little to what is shuffled.
    """
    hour = F.window("event_time", "1 hour").start
    counts = (
        scans.select("event_id", hour.alias("hour"), "location", "event_type")
        .dropDuplicates(["event_id"])
        .groupBy(F.window("hour", "1 hour").alias("w"), "location", "event_type")
        .agg(F.count(F.lit(1)).alias("scans"))
        .select(F.col("w.start").alias("window_start"), "location", "event_type", "scans")
    )
    return _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out_dir)), checkpoint,
                available_now)


def read_update_log(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current table from an update log: the row of the latest batch per key (NULL keys match)."""
    log = spark.read.parquet(out_dir)
    rest = [c for c in log.columns if c not in keys and c != BATCH]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("_row"))
        .select(*keys, "_row.*")
    )


def run_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job over everything that has arrived; return the stored scans."""
    root = storage.job_folder(spark, "dedup_tracking_events_stream", data_dir, keeps_state=True)
    dedup_scans(scan_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema(SHIPMENT_EVENTS).parquet(f"{root}/table")


def run_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    root = storage.job_folder(spark, "tracking_latest_status_stream", data_dir, keeps_state=True)
    latest_status(scan_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return read_update_log(spark, f"{root}/table", ["shipment_id"])


def run_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = storage.job_folder(spark, "scan_counts_hourly_stream", data_dir, keeps_state=True)
    hourly_scan_counts(scan_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return read_update_log(spark, f"{root}/table", ["window_start", "location", "event_type"])


#: An unfinished shipment without a scan for longer than this is silent.
SILENT_HOURS = 48
FINISHED = ("DELIVERED", "RTO")


def _alert_writer(out_dir: str, limit: int):
    """Write the alerts that a batch raises, and which shipments with new scans are not silent (any more).

    A row without a shipment holds the time of the newest scan so far. From it the next
    batch sees which shipments were silent already, so each alert is written once.
    """
    def moment(spark: SparkSession, micros: int | None) -> DataFrame:
        return spark.range(0, 1, 1, 1).select(F.lit(micros).cast("long").alias("last_micros"), F.lit(False).alias("silent"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, last, before = batch.sparkSession, F.col("last_micros"), None
        if batch_id:
            log = spark.read.parquet(f"{out_dir}/{BATCH}={batch_id - 1}")
            before = log.where("shipment_id is null").first().last_micros
        # Kept, as reading the batch again would update the state again.
        known = batch.unionByName(moment(spark, before).drop("silent"), allowMissingColumns=True).persist(StorageLevel.DISK_ONLY)
        try:
            now = known.agg(F.max(last)).first()[0]
            silent = ~F.col("finished") & (last < F.lit(now).cast("long") - limit)
            told = F.when(silent, F.col("changed") | (last >= F.lit(before).cast("long") - limit)).otherwise(
                F.col("changed") & F.lit(batch_id > 0))
            alerts = known.where("shipment_id is not null").where(told).withColumn("silent", silent).drop("finished", "changed")
            _batch_writer(out_dir)(alerts.unionByName(moment(spark, now), allowMissingColumns=True), batch_id)
        finally:
            known.unpersist()

    return write


def silence_alerts(scans: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raise an alert when an unfinished shipment falls silent, and withdraw it when a newer scan arrives.

    Time is that of the newest scan seen so far. The state is each shipment's last
    scan, so late scans count like any other and copies change nothing. Every batch goes
    through the state, since time also moves on for shipments without new scans.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("event_time"))
    finished = F.coalesce(F.upper(F.trim("_last.event_type")).isin(*FINISHED), F.lit(False))
    shipments = (
        # The time of a batch is the same in all of its rows, and when it is repeated.
        scans.withColumn("_arrived", F.current_timestamp()).groupBy("shipment_id").agg(
            F.max(F.struct(micros.alias("micros"), "event_id", "event_type", "location")).alias("_last"),
            F.max("_arrived").alias("_arrived"))
        .select(
            "shipment_id", F.col("_last.event_type").alias("last_event_type"), F.col("_last.micros").alias("last_micros"),
            F.col("_last.location").alias("last_location"), finished.alias("finished"),
            (F.col("_arrived") == F.current_timestamp()).alias("changed"))
        .where("changed or not finished")
    )
    writer = _alert_writer(out_dir, SILENT_HOURS * 3_600_000_000)
    return _run(shipments.writeStream.outputMode("complete").foreachBatch(writer), checkpoint, available_now)


def run_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alerts over everything that has arrived; return those that stand at the time of the newest scan."""
    root = storage.job_folder(spark, "silent_shipments_stream", data_dir, keeps_state=True)
    # Streams begun with per-shipment timers kept another kind of state, in "table" and "checkpoint".
    silence_alerts(scan_stream(spark, data_dir), f"{root}/alerts", f"{root}/last_scans")
    return standing_alerts(read_update_log(spark, f"{root}/alerts", ["shipment_id"]),
                           spark.read.schema(SHIPMENT_EVENTS).parquet(table_path(data_dir, "shipment_events")))


def standing_alerts(alerts: DataFrame, scans: DataFrame) -> DataFrame:
    """Alerts not withdrawn, with the exact time since the last scan."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    now = scans.agg(F.max(F.timestamp_diff("MICROSECOND", epoch, F.col("event_time")))).first()[0] or 0
    silent = F.lit(now) - F.col("last_micros")
    hour = 3_600_000_000
    return alerts.where(F.col("silent") & (silent > SILENT_HOURS * hour)).select(
        "shipment_id", "last_event_type",
        F.timestamp_add("MICROSECOND", F.col("last_micros"), epoch).alias("last_event_time"), "last_location",
        (silent / F.lit(float(hour))).alias("silent_hours"))
