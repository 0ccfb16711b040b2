"""Analyses of the tracking-scan log.

Scans arrive at least once, out of order, and one shipment (the master
consolidation bag) can hold a large share of all scans. Copies share an
event_id and are identical, so they are dropped by key. Sequences per
shipment are built with the bounded operators of ``operators.sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.functions.dates import seconds_between
from cargoflow.operators.dedup import distinct_copies
from cargoflow.operators.sequences import consecutive_pairs, running_max_before

GAP_HOURS = 48


def unique_scans(events: DataFrame, columns: tuple[str, ...] = ("shipment_id", "event_time", "event_type")) -> DataFrame:
    """One row per event_id with ``columns``; rows without a shipment are left out.

    Copies of a scan are identical, so ``distinct`` over the projected columns
    keeps exactly one row per event_id.
    """
    scans = events.where(F.col("shipment_id").isNotNull()).select("event_id", *columns)
    return distinct_copies(scans, "event_id")


def scan_transitions(events: DataFrame, carry: tuple[str, ...] = ("event_type",)) -> DataFrame:
    """Each scan with the next scan of its shipment, in (event_time, event_id) order.

    ``carry`` names scan columns to keep for both scans of the pair.
    """
    return consecutive_pairs(
        unique_scans(events, ("shipment_id", "event_time", *carry)), "shipment_id",
        ["event_time", "event_id"], ["event_time", *carry],
    ).withColumn("seconds", seconds_between(F.col("event_time"), F.col("next_event_time")))


def stage_bottlenecks(events: DataFrame) -> DataFrame:
    """Count, mean and longest seconds between consecutive scans, per pair of stages."""
    return scan_transitions(events).groupBy(
        F.col("event_type").alias("from_stage"), F.col("next_event_type").alias("to_stage")
    ).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("seconds").cast("double").alias("avg_seconds"),
        F.max("seconds").cast("double").alias("max_seconds"),
    )


def scan_gap_alerts(events: DataFrame, hours: int = GAP_HOURS) -> DataFrame:
    """Consecutive scans of one shipment more than ``hours`` apart."""
    t = scan_transitions(events)
    return t.where(F.col("seconds") > F.lit(hours * 3600)).select(
        "shipment_id",
        F.col("event_time").alias("gap_start"),
        F.col("next_event_time").alias("gap_end"),
        (F.col("seconds") / F.lit(3600)).cast("double").alias("gap_hours"),
    )


def hub_dwell_times(events: DataFrame) -> DataFrame:
    """How long shipments wait at each place: hours from a scan there to the shipment's next scan.

    Per location (exact text, NULL a value): dwells (scans followed by
    another scan of the same shipment), avg_hours and max_hours.
    """
    hours = (F.col("seconds") / F.lit(3600)).cast("double")
    return scan_transitions(events, ("location",)).groupBy("location").agg(
        F.count(F.lit(1)).alias("dwells"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"),
    )


def late_scans(events: DataFrame) -> DataFrame:
    """Scans that arrived after a later-timed scan of the same shipment.

    Arrival order is ascending event_id. Lateness is the greatest earlier-
    arriving event_time minus the scan's own, in seconds.
    """
    scans = unique_scans(events, ("shipment_id", "event_time"))
    with_prior = running_max_before(scans, "shipment_id", "event_id", "event_time", chunk=chunk_size(events))
    return with_prior.where(F.col("prior_max") > F.col("event_time")).select(
        "event_id", "shipment_id", "event_time",
        seconds_between(F.col("event_time"), F.col("prior_max")).cast("double").alias("lateness_seconds"),
    )


def chunk_size(scans: DataFrame, max_chunks: int = 1 << 20, floor: int = 1 << 16) -> int:
    """Arrival chunk width: at least ``floor`` ids, at most ``max_chunks`` chunks per shipment.

    Reads two numbers (the id range) to the driver.
    """
    lo, hi = scans.agg(F.min("event_id"), F.max("event_id")).first()
    span = 0 if lo is None else hi - lo + 1
    return max(floor, -(-span // max_chunks))


def event_status_mismatch(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Shipment records that disagree with their delivery scans.

    Issues: Delivered without a delivery scan; a delivery scan on a shipment
    that is neither Delivered nor Delayed; a Delivered date that differs
    from the date of the first delivery scan. Scan types are compared
    trimmed and case-insensitively.
    """
    delivery = (
        events.where(F.lower(F.trim(F.col("event_type"))) == F.lit("delivered"))
        .where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id").agg(F.min("event_time").alias("first_delivery_scan"))
    )
    s = shipments.select("shipment_id", "status", "actual_delivery").join(delivery, "shipment_id", "left")
    has_scan = F.col("first_delivery_scan").isNotNull()
    delivered = F.coalesce(F.col("status") == F.lit("Delivered"), F.lit(False))
    delivered_or_delayed = F.coalesce(F.col("status").isin("Delivered", "Delayed"), F.lit(False))
    issues = F.array(
        F.when(delivered & ~has_scan, F.lit("missing_delivery_scan")),
        F.when(has_scan & ~delivered_or_delayed, F.lit("unexpected_delivery_scan")),
        F.when(delivered & F.col("actual_delivery").isNotNull() & has_scan
               & (F.to_date(F.col("first_delivery_scan")) != F.col("actual_delivery")), F.lit("date_mismatch")),
    )
    return (
        s.select("*", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
        .select("shipment_id", "issue", "status", "actual_delivery", "first_delivery_scan")
    )


def journey_times(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Hours from the first pickup scan to the first delivery scan, per carrier.

    Scan types are compared trimmed and case-insensitively. The first scans
    are aggregated per shipment (combined map-side, so a shipment with a
    huge share of scans costs one row per task) and joined to the loaded
    shipments for their carrier. Per carrier_id (NULL a group): journeys
    (shipments with both scans, the delivery not before the pickup),
    avg_hours and max_hours.
    """
    kind = F.lower(F.trim(F.col("event_type")))
    firsts = events.where(F.col("shipment_id").isNotNull()).groupBy("shipment_id").agg(
        F.min(F.when(kind == "picked up", F.col("event_time"))).alias("_picked"),
        F.min(F.when(kind == "delivered", F.col("event_time"))).alias("_delivered"),
    ).where(F.col("_picked").isNotNull() & F.col("_delivered").isNotNull()
            & (F.col("_delivered") >= F.col("_picked")))
    hours = (seconds_between(F.col("_picked"), F.col("_delivered")) / F.lit(3600)).cast("double")
    joined = firsts.join(shipments.select("shipment_id", "carrier_id"), "shipment_id")
    return joined.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


#: Stages that a shipment passes in this order, and its return.
STAGES = {"picked_up_at": "picked up", "in_transit_at": "in transit", "out_for_delivery_at": "out for delivery", "delivered_at": "delivered"}


def shipment_milestones(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """When each shipment first reached each stage from pickup to delivery or return, one row per shipment.

    Also its failed delivery attempts, all its scans, the time of the last one, and whether
    the stages that it reached came in order. Scan types are compared trimmed and
    without case. Shipments without scans have no times and are in order. Scans are summed up
    within each task first, so a shipment with very many scans costs one row per task.
    """
    kind = F.lower(F.trim(F.col("event_type")))
    reached = unique_scans(events).groupBy("shipment_id").agg(
        *(F.min(F.when(kind == stage, F.col("event_time"))).alias(name) for name, stage in {**STAGES, "returned_at": "rto"}.items()),
        F.count_if(kind == "failed attempt").alias("failed_attempts"),
        F.count("*").alias("scans"),
        F.max("event_time").alias("last_scan_at"),
    )
    times = F.array_compact(F.array(*STAGES))
    return shipments.select("shipment_id", "carrier_id", "warehouse_id").join(reached, "shipment_id", "left").select(
        "shipment_id", "carrier_id", "warehouse_id", *STAGES, "returned_at",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("failed_attempts", "scans")), "last_scan_at",
        (F.array_sort(times) == times).alias("in_order"))
