"""Daily partial figures, kept current as exports arrive, from which dashboard measures are merged.

Counts and sums of shipments can be added up again, so a day's figures per city,
carrier, vehicle type and warehouse answer for every coarser grouping. Each run
takes in the files that are new and stores what they add. To do so it keeps, next
to the figures, which shipments have been counted, and where, since an export may repeat
a shipment or report a loss long after it.

Some facts arrive late. A loss waits until its shipment comes. Figures of a shipment
whose vehicle isn't known yet keep the vehicle's id, and take its type when read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.functions.numeric import div0, ratio
from cargoflow.operators.dedup import first_per_key
from cargoflow.plans import measures as M
from cargoflow.plans import model
from cargoflow.plans.cleaning import REQUIRED_SHIPMENT_FIELDS, enrich_shipments
from cargoflow.plans.loading import all_present
from cargoflow.plans.runs import run_concurrently
from cargoflow.sources import exports, storage

TABLES = ("shipments", "vehicles", "delivery_exceptions")
#: Runs after which the figures of all runs so far are added up in one place.
FOLD = 16
PLACE = {"shipment_date": "date", "destination_city": "string", "carrier_id": "string", "warehouse_id": "string"}
#: What is counted and summed, with its type. Sums without any value are NULL.
FIGURES = {
    "total_shipments": "bigint", "returned_shipments": "bigint", "delivered_shipments": "bigint", "on_time_deliveries": "bigint",
    "first_attempt_deliveries": "bigint", "transit_days": "bigint", "transit_shipments": "bigint", "revenue": "decimal(20,2)",
    "priced_shipments": "bigint", "weight_kg": "decimal(18,2)", "exception_loss": "decimal(20,2)",
}
#: The grain of the table that readers see.
KEYS = ("shipment_date", "destination_city", "carrier_id", "vehicle_type")


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


_COUNTED = _ddl({"shipment_id": "string", "complete": "boolean", **PLACE, "vehicle_id": "string", **{
    c: k for c, k in FIGURES.items() if c != "exception_loss"}})
_VEHICLES = "vehicle_id string, vehicle_type string"
_WAITING = "shipment_id string, exception_loss decimal(20,2)"
_STORED = _ddl({**PLACE, "vehicle_type": "string", "open_vehicle": "string", **FIGURES})


def _of_shipment(shipments: DataFrame) -> DataFrame:
    """Each cleaned shipment's own share of the figures."""
    delivered = F.coalesce(F.col("status") == "Delivered", F.lit(False))
    days = F.when(delivered, F.col("actual_transit_days"))
    figures = {
        "total_shipments": F.lit(1), "returned_shipments": F.coalesce(F.col("status") == "RTO", F.lit(False)), "delivered_shipments": delivered,
        "on_time_deliveries": delivered & F.col("is_on_time"),
        "first_attempt_deliveries": delivered & F.coalesce(F.col("attempt_count") == 1, F.lit(False)),
        "transit_days": days, "transit_shipments": days.isNotNull(), "revenue": F.col("shipping_cost"),
        "priced_shipments": F.col("shipping_cost").isNotNull(), "weight_kg": F.col("weight_kg"),
    }
    return shipments.select("shipment_id", "complete", *PLACE, "vehicle_id", *(c.cast(FIGURES[n]).alias(n) for n, c in figures.items()))


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(n).cast(kind).alias(n) for n, kind in FIGURES.items()))


def take_in(intake: exports.Intake) -> None:
    """Store what an intake's files add to the figures. Every part is written, so a run that stopped leaves no trace."""
    def store(rows: DataFrame, part: str) -> None:
        rows.write.mode("overwrite").parquet(f"{intake.folder}/{part}")

    vehicles = first_per_key(intake.unseen("vehicles", "vehicles", _VEHICLES, "vehicle_id"), "vehicle_id")
    fresh = intake.unseen("shipments", "shipments", _COUNTED, "shipment_id")
    # An incomplete shipment isn't counted, but neither is a later repeat of it.
    first = first_per_key(fresh, "shipment_id").withColumn("complete", all_present(REQUIRED_SHIPMENT_FIELDS))
    run_concurrently({
        "vehicles": lambda: store(vehicles.select("vehicle_id", "vehicle_type"), "vehicles"),
        "shipments": lambda: store(_of_shipment(enrich_shipments(first)), "shipments")})

    new = intake.stored("shipments", _COUNTED, since=len(intake.earlier), own=True)
    losses = intake.table("delivery_exceptions").where("shipment_id is not null and loss_amount is not null").groupBy("shipment_id").agg(
        F.sum("loss_amount").cast("decimal(20,2)").alias("exception_loss"))
    counted = intake.spanned("shipments", _COUNTED, losses, "shipment_id", own=True)
    place = ["shipment_id", "complete", *PLACE, "vehicle_id"]
    lost = losses.join(counted.select(*place), "shipment_id").unionByName(
        intake.stored("waiting", _WAITING).join(new.select(*place), "shipment_id"))
    added = new.unionByName(lost, allowMissingColumns=True).where("complete")

    known = intake.stored("vehicles", _VEHICLES, own=True).withColumn("_known", F.lit(True))
    by_vehicle = _summed(added, *PLACE, "vehicle_id").join(known, "vehicle_id", "left").withColumn(
        "open_vehicle", F.when(F.col("_known").isNull(), F.col("vehicle_id")))
    figures = by_vehicle.select(*PLACE, "vehicle_type", "open_vehicle", *FIGURES)
    number = len(intake.earlier)
    if number % FOLD == 0:
        figures = figures.unionByName(intake.stored("figures", _STORED, since=max(0, number - FOLD)))
    run_concurrently({
        "waiting": lambda: store(losses.join(counted, "shipment_id", "left_anti"), "waiting"),
        "figures": lambda: store(_summed(figures, *PLACE, "vehicle_type", "open_vehicle"), "figures")})


def refresh(spark: SparkSession, root: str, data_dir: str) -> DataFrame:
    """Take in what is new under ``data_dir`` and return the current figures per day, city, carrier, vehicle type and warehouse.

    Shipments and vehicles count as cleaned: the first row per id, in the order of
    arrival. Files taken in before are not read again.
    """
    intake = exports.begin(spark, root, data_dir, *TABLES)
    if intake.new_files:
        take_in(intake)
        exports.finish(intake)
        intake = replace(intake, earlier=(*intake.earlier, intake.folder))
    last = len(intake.earlier) - 1
    stored = intake.stored("figures", _STORED, since=last - last % FOLD)
    late = intake.stored("vehicles", _VEHICLES).select(F.col("vehicle_id").alias("open_vehicle"), F.col("vehicle_type").alias("_late_type"))
    resolved = stored.join(late, "open_vehicle", "left").withColumn("vehicle_type", F.coalesce("vehicle_type", "_late_type"))
    return _summed(resolved, *PLACE, "vehicle_type")


def daily_figures(figures: DataFrame) -> DataFrame:
    """The figures without the warehouse."""
    return _summed(figures, *KEYS).select(*KEYS, *FIGURES)


def _part(total: str, whole: str):
    return lambda: div0(F.sum(total), F.sum(whole))


#: Each measure from sums of the figures; equal to those in ``plans.measures``.
MEASURES = {
    "total_shipments": lambda: F.sum("total_shipments"),
    "delivered_shipments": lambda: F.sum("delivered_shipments"),
    "otd_pct": _part("on_time_deliveries", "delivered_shipments"),
    "rto_rate_pct": _part("returned_shipments", "total_shipments"),
    "avg_transit_days": lambda: ratio(F.sum("transit_days"), F.sum("transit_shipments")),
    "first_attempt_pct": _part("first_attempt_deliveries", "delivered_shipments"),
    "total_revenue": lambda: F.sum("revenue").cast("decimal(20,2)"),
    "avg_cost_per_shipment": lambda: ratio(F.sum("revenue"), F.sum("priced_shipments")),
    "avg_cost_per_kg": lambda: F.when(F.coalesce(F.sum("weight_kg"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        ratio(F.sum("revenue"), F.sum("weight_kg"))),
    "total_exception_loss": lambda: F.sum("exception_loss").cast("decimal(20,2)"),
}


def evaluate(figures: DataFrame, star: model.StarModel, measures: Sequence[str], by: Sequence[str] = (),
             slicers: model.Slicers = model.Slicers()) -> DataFrame:
    """``plans.model.evaluate`` from stored figures: the same measures, groupings and slicers without reading shipments.

    ``by`` may name ``month``, ``shipment_date``, ``destination_city``, ``carrier_id``,
    ``warehouse_id``, ``vehicle_type`` and attributes of the carrier, the warehouse
    and the date. Of ``star`` only carriers and warehouses are read.
    """
    unknown = set(measures) - set(M.ALL_MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    held = replace(star, shipments=figures)

    def sliced(own: Sequence[str], slicers: model.Slicers, dates: bool = True) -> DataFrame:
        rows = model.sliced_shipments(held, replace(slicers, vehicle_types=None), dates)
        if slicers.vehicle_types is not None:
            rows = rows.where(F.col("vehicle_type").isin(list(slicers.vehicle_types)))
        return model.with_dimensions(rows, held, [c for c in own if c != "vehicle_type"])

    def counts(own: Sequence[str], slicers: model.Slicers, dates: bool) -> DataFrame:
        return sliced(own, slicers, dates).select(
            *own, "shipment_date", "month", F.col("total_shipments").alias("n"), F.col("delivered_shipments").alias("delivered"),
            F.col("on_time_deliveries").alias("on_time"))

    by, keys = list(by), list(by) or ["_all"]
    result = sliced(by, slicers).withColumn("_all", F.lit(0)).groupBy(*keys).agg(
        F.count("*").alias("_rows"), *(MEASURES[m]().alias(m) for m in measures if m in MEASURES))
    return model.add_other_measures(
        result, star.warehouses, measures, by,
        lambda own: model.growth_of_counts(counts(own, slicers, False), own, slicers),
        lambda own: model.rolling_of_counts(counts(own, replace(slicers, date_from=None), True), own, slicers),
    ).select(*by, *measures)
