"""Reporting views over the loaded tables: shipment summary, carrier scorecard, warehouse health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.functions.dates import days_between
from cargoflow.functions.numeric import cents, round_half_away

AS_OF = dt.date(2025, 12, 31)


def shipment_summary(shipments: DataFrame, carriers: DataFrame, vehicles: DataFrame,
                     warehouses: DataFrame) -> DataFrame:
    """One row per shipment whose carrier, vehicle and warehouse all exist.

    delay_days is signed here; a shipment without a delivery date is labelled
    'Delayed'. Unit costs are NULL when the divisor is 0 or missing.
    """
    c = carriers.select("carrier_id", "carrier_name", "carrier_type")
    v = vehicles.select("vehicle_id", "vehicle_type")
    w = warehouses.select("warehouse_id", "warehouse_name", F.col("city").alias("warehouse_city"))
    joined = shipments.join(c, "carrier_id").join(v, "vehicle_id").join(w, "warehouse_id")
    on_time = F.col("actual_delivery") <= F.col("expected_delivery")
    return joined.select(
        "shipment_id", "shipment_date", "expected_delivery", "actual_delivery", "status",
        "origin_city", "destination_city", "weight_kg", "distance_km", "shipping_cost", "is_cod",
        "attempt_count", "carrier_name", "carrier_type", "vehicle_type", "warehouse_name", "warehouse_city",
        days_between(F.col("actual_delivery"), F.col("shipment_date")).alias("actual_transit_days"),
        days_between(F.col("expected_delivery"), F.col("shipment_date")).alias("planned_transit_days"),
        days_between(F.col("actual_delivery"), F.col("expected_delivery")).alias("delay_days"),
        F.when(on_time, F.lit("On Time")).otherwise(F.lit("Delayed")).alias("delivery_status"),
        round_half_away(cents(F.col("shipping_cost")), cents(F.col("weight_kg")), 2).alias("cost_per_kg"),
        round_half_away(cents(F.col("shipping_cost")), cents(F.col("distance_km")), 2).alias("cost_per_km"),
    )


def carrier_scorecard(carriers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every carrier, idle ones included, with volume, rates, mean cost and revenue.

    A carrier without shipments shows 0 shipments and 0 % rates, and NULL
    means and revenue.
    """
    transit = days_between(F.col("actual_delivery"), F.col("shipment_date"))
    per_carrier = shipments.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(transit).alias("_t"),
        F.count(transit).alias("_tn"),
        F.count_if(F.coalesce(F.col("actual_delivery") <= F.col("expected_delivery"), F.lit(False))).alias("_ot"),
        F.count_if(F.coalesce(F.col("status") == "RTO", F.lit(False))).alias("_rto"),
        F.sum(cents(F.col("shipping_cost"))).alias("_cost"),
        F.count("shipping_cost").alias("_cost_n"),
        F.sum("shipping_cost").cast("decimal(20,2)").alias("total_revenue"),
    )
    # An idle carrier's padded row counts as one row with no matches.
    rows = F.greatest(F.coalesce(F.col("_n"), F.lit(0)), F.lit(1))
    return carriers.join(per_carrier, "carrier_id", "left").select(
        "carrier_id", "carrier_name", "carrier_type",
        F.col("rating").alias("overall_rating"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_shipments"),
        round_half_away(F.col("_t"), F.col("_tn"), 1).alias("avg_transit_days"),
        round_half_away(F.coalesce(F.col("_ot"), F.lit(0)) * 100, rows, 2).alias("otd_pct"),
        round_half_away(F.coalesce(F.col("_rto"), F.lit(0)) * 100, rows, 2).alias("rto_rate_pct"),
        round_half_away(F.col("_cost"), F.col("_cost_n") * 100, 2).alias("avg_cost"),
        "total_revenue",
    )


def warehouse_health(warehouses: DataFrame, inventory: DataFrame, shipments: DataFrame,
                     as_of: dt.date = AS_OF, fan_out: bool = True) -> DataFrame:
    """Per warehouse: utilisation, stock age, units, distinct SKUs, shipments of the last 30 days.

    By default (``fan_out=True``) total_sku_units is the hub's units times
    max(1, shipments of the last 30 days): the figure the health report
    publishes, equal to joining stock lines and recent shipments on the
    warehouse before summing. It is computed from two separate aggregates,
    so no stock-line-by-shipment rows are ever produced. ``fan_out=False``
    gives the plain units. "Last 30 days" includes day -30 and has no upper
    bound.
    """
    stock = inventory.groupBy("warehouse_id").agg(
        F.sum("days_in_stock").alias("_days"),
        F.count("days_in_stock").alias("_days_n"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("_units"),
        F.count_distinct("sku_id").alias("_skus"),
    )
    since = F.date_sub(F.lit(as_of), 30)
    # Loaded shipments hold one row per shipment_id, so a plain count is the
    # distinct count without a second shuffle.
    recent = (
        shipments.where(F.col("shipment_date") >= since)
        .groupBy("warehouse_id").agg(F.count("shipment_id").alias("_recent"))
    )
    recent_n = F.coalesce(F.col("_recent"), F.lit(0)).cast("long")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    if fan_out:
        units = units * F.greatest(recent_n, F.lit(1))
    return (
        warehouses.join(stock, "warehouse_id", "left").join(recent, "warehouse_id", "left")
        .select(
            "warehouse_id", "warehouse_name", "city", "state", "total_capacity", "current_stock",
            round_half_away(F.col("current_stock").cast("long") * 100, F.col("total_capacity"), 2).alias("utilisation_pct"),
            F.coalesce(F.try_divide(F.col("_days").cast("double"), F.col("_days_n").cast("double")),
                       F.lit(0.0)).alias("avg_days_in_stock"),
            units.alias("total_sku_units"),
            F.coalesce(F.col("_skus"), F.lit(0)).cast("long").alias("distinct_skus"),
            recent_n.alias("shipments_last_30d"),
        )
    )
