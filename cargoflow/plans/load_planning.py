"""Planning loads: backlogs and expected shipments per warehouse, loading of vehicles, overloads and shipments outside coverage zones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.functions.numeric import pct

FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2025, 12, 31)


def open_shipments_daily(shipments: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Shipments on their way at the end of each day per warehouse, and the overdue ones among them.

    Only shipments that are in transit or have a delivery date count. Each one
    changes the counts on a few days; the changes are summed per warehouse and
    day, so the running totals are built from days, never from shipments.
    """
    sent, due, done = (F.col(c) for c in ("shipment_date", "expected_delivery", "actual_delivery"))
    late = F.greatest(sent, F.date_add(due, 1))
    names = ("dispatched", "closed", "opened", "late")

    def change(day: Column, name: str = "", by: int = 1) -> Column:
        return F.struct(day.alias("day"), *(F.lit(by if n == name else 0).alias(n) for n in names))

    # What happened before the first day is open on that day. ``greatest`` skips NULLs, hence the conditions.
    start = F.lit(first)
    changes = F.array(
        change(start),
        change(sent, "dispatched"),
        change(done, "closed"),
        change(F.greatest(sent, start), "opened"),
        change(F.when(done.isNotNull(), F.greatest(sent, done, start)), "opened", -1),
        change(F.when(due.isNotNull(), F.greatest(late, start)), "late"),
        change(F.when(due.isNotNull() & done.isNotNull(), F.greatest(late, done, start)), "late", -1),
    )
    daily = (
        shipments.where((F.col("status") == "In Transit") | done.isNotNull())
        .select("warehouse_id", F.explode(changes).alias("c")).select("warehouse_id", "c.*")
        .where(F.col("day").between(F.lit(first), F.lit(last)))
        .groupBy("warehouse_id", "day").agg(*(F.sum(n).alias(n) for n in names))
    )
    by_day = Window.partitionBy("warehouse_id").orderBy("day")
    # Days without changes repeat the totals of the day before.
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    totals = daily.select(
        "warehouse_id", F.col("day").alias("changed"), "dispatched", "closed",
        F.sum("opened").over(by_day).alias("open_shipments"), F.sum("late").over(by_day).alias("overdue_shipments"),
        until.alias("until"))
    days = totals.select("*", F.explode(F.sequence("changed", "until")).alias("day"))
    own = F.col("day") == F.col("changed")
    return days.select(
        "day", "warehouse_id", F.when(own, F.col("dispatched")).otherwise(0).alias("dispatched"),
        F.when(own, F.col("closed")).otherwise(0).alias("closed"), "open_shipments", "overdue_shipments")


def vehicle_overloads(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Days on which a vehicle's shipments weigh more than it may carry.

    All shipments of a vehicle with one shipment date are one load. Vehicles
    without a capacity are never overloaded.
    """
    loads = shipments.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", "shipment_date").agg(
        F.count("*").alias("shipments"), F.sum("weight_kg").cast("decimal(18,2)").alias("load_kg"))
    return loads.join(vehicles.select("vehicle_id", "vehicle_type", "capacity_kg"), "vehicle_id").where(
        F.col("load_kg") > F.col("capacity_kg")
    ).select("vehicle_id", "shipment_date", "vehicle_type", "capacity_kg", "shipments", "load_kg",
             (F.col("load_kg") - F.col("capacity_kg")).cast("decimal(18,2)").alias("excess_kg"))


def _city(name: Column) -> Column:
    """A city name in lower case, without surrounding white space of any kind (no-break spaces occur)."""
    return F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def shipments_outside_coverage(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Shipments to cities that their carrier's coverage zones do not list, and their share of the carrier's shipments.

    City names are compared whole, without surrounding spaces and case.
    Carriers without zones have none outside.
    """
    cities = shipments.where(F.col("carrier_id").isNotNull()).groupBy(
        "carrier_id", _city(F.col("destination_city")).alias("destination_city")).agg(F.count("*").alias("shipments"))
    # One row per carrier and city, so a carrier's window stays small.
    cities = cities.withColumn("_all", F.sum("shipments").over(Window.partitionBy("carrier_id")))
    zones = carriers.where(F.col("coverage_zones").isNotNull()).select(
        "carrier_id", F.transform(F.split("coverage_zones", ","), _city).alias("_zones"))
    return cities.join(zones, "carrier_id").where(~F.array_contains("_zones", F.col("destination_city"))).select(
        "carrier_id", "destination_city", "shipments", pct(F.col("shipments"), F.col("_all")).alias("share_pct"))


#: Days whose mean gives the level of a forecast, and days from which the share of each weekday is learned.
LEVEL_DAYS, WEEKDAY_DAYS = 28, 364
#: Shipments added to each weekday, so that few of them don't make a pattern.
EVEN_SHIPMENTS = 2


def dispatch_forecast(shipments: DataFrame, first: dt.date = dt.date(2025, 12, 1), days: int = 31) -> DataFrame:
    """Expected number of shipments of each warehouse on each of the coming ``days``, beside the real number.

    The mean of the last four weeks is spread over the weekdays as in the last 52
    weeks. Only shipments before ``first`` are learned from. Each warehouse that had any
    gets a row for every day.
    """
    daily = shipments.where(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id", F.col("shipment_date").alias("day")).agg(
        F.count("*").alias("actual_shipments"))
    start = F.lit(first)

    def within(before: int) -> Column:
        return F.col("day") >= F.date_sub(start, before)

    def total(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("actual_shipments"))), F.lit(0))

    learned = daily.where(F.col("day") < start).groupBy("warehouse_id").agg(
        (total(within(LEVEL_DAYS)) / LEVEL_DAYS).alias("level"),
        F.array(*(total(within(WEEKDAY_DAYS) & (F.weekday("day") == d)) for d in range(7))).alias("weekdays"))
    coming = learned.select("*", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
    whole = F.aggregate("weekdays", F.lit(0).cast("long"), lambda a, b: a + b)
    own = F.get("weekdays", F.weekday("day"))
    forecast = F.col("level") * 7 * (own + EVEN_SHIPMENTS) / (whole + 7 * EVEN_SHIPMENTS)
    return coming.withColumn("forecast_shipments", forecast).join(daily, ["warehouse_id", "day"], "left").select(
        "warehouse_id", "day", "forecast_shipments", F.coalesce("actual_shipments", F.lit(0)).alias("actual_shipments"))


_LOADING = "carrier_id string, shipment_date date, load long, place long, vehicle_id string"


def _load_vehicles(loads: pa.Table, fleet: pa.Table) -> pa.Table:
    """Load one carrier's vehicles for one day: heavy shipments first, each into the largest vehicle that has room.

    Shipments of one weight are counted, not listed. A row says which vehicle takes them
    from ``place`` on, up to the place of the next row.
    """
    fleet = fleet.sort_by([("capacity", "descending"), ("vehicle_id", "ascending")])
    free, marks = fleet["capacity"].to_numpy().copy(), []
    loads = loads.sort_by([("load", "descending")])
    for load, n in zip(loads["load"].to_pylist(), loads["n"].to_pylist(), strict=True):
        room = np.where(free < 0, 0, np.minimum(free // load, n) if load else n)
        until = np.minimum(np.cumsum(room), n)
        taken = np.diff(until, prepend=0)
        free -= taken * load
        marks += [(load, int(until[v] - taken[v]) + 1, v) for v in np.flatnonzero(taken)]
        if not len(until) or until[-1] < n:
            marks.append((load, int(until[-1]) + 1 if len(until) else 1, None))
    load, place, vehicle = zip(*marks, strict=True) if marks else ((), (), ())
    day = loads.slice(0, 1)
    return pa.table({
        **{c: pa.array(day[c].to_pylist() * len(marks), day[c].type) for c in ("carrier_id", "shipment_date")},
        "load": pa.array(load, pa.int64()), "place": pa.array(place, pa.int64()),
        "vehicle_id": fleet["vehicle_id"].combine_chunks().take(pa.array(vehicle, pa.int64())).cast(pa.string())})


def vehicle_load_plan(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Give each shipment one of its carrier's available vehicles for its day, or none if it fits into none.

    No vehicle is overloaded, and no vehicle's load would fit into another one in use. Shipments
    without a weight count as weightless. What one task plans for a carrier and
    day are its vehicles and how many shipments there are of each weight, never single shipments.
    """
    day = ["carrier_id", "shipment_date"]

    def hundredths(column: str) -> Column:
        return (F.coalesce(F.col(column), F.lit(0)) * 100).cast("long")

    sent = shipments.select("shipment_id", *day, hundredths("weight_kg").alias("load"))
    planned = sent.where(F.col("carrier_id").isNotNull())
    loads = planned.groupBy(*day, "load").agg(F.count("*").alias("n"))
    fleet = vehicles.where(F.col("is_available") & F.col("capacity_kg").isNotNull()).select(
        "carrier_id", "vehicle_id", hundredths("capacity_kg").alias("capacity"))
    fleets = loads.select(*(F.col(c).alias(c) for c in day)).distinct().join(fleet, "carrier_id")
    plan = loads.groupBy(*day).cogroup(fleets.groupBy(*day)).applyInArrow(_load_vehicles, _LOADING)

    alike = Window.partitionBy(*day, "load")
    placed = planned.withColumn("place", F.row_number().over(alike.orderBy("shipment_id")).cast("long"))
    marks = plan.select(*day, "load", "place", F.struct("vehicle_id").alias("mark"))
    # Each shipment takes the vehicle of the last mark up to its place.
    so_far = alike.orderBy("place", F.col("mark").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    loaded = placed.unionByName(marks, allowMissingColumns=True).withColumn("vehicle_id", F.last("mark", ignorenulls=True).over(so_far)["vehicle_id"])
    result = ["shipment_id", "shipment_date", "carrier_id", "vehicle_id"]
    return loaded.where(F.col("shipment_id").isNotNull()).select(*result).unionByName(
        sent.where(F.col("carrier_id").isNull()).withColumn("vehicle_id", F.lit(None).cast("string")).select(*result))
