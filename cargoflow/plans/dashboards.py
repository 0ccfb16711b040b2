"""Datasets behind the four dashboard pages, computed from the cleaned tables.

Operations, carrier, warehouse and exception pages each read one of these
tables; values are unrounded and rounding is left to the presentation.
Shipment-grain datasets accept an optional slicer (see ``plans.model``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.functions.dates import days_between, month_start
from cargoflow.functions.labels import band_from_pct
from cargoflow.functions.numeric import pct, round_half_away
from cargoflow.plans import measures as M


def operations_kpis(shipments: DataFrame) -> DataFrame:
    """One row: shipments, on-time % of Delivered, return-to-origin %, mean transit of Delivered."""
    return shipments.agg(
        M.total_shipments().alias("total_shipments"),
        M.otd_pct().alias("otd_pct"),
        M.rto_rate_pct().alias("rto_rate_pct"),
        M.avg_transit_days().alias("avg_transit_days"),
    )


def monthly_trend(shipments: DataFrame) -> DataFrame:
    """Shipments and on-time % of Delivered per month of shipment date."""
    return (
        shipments.groupBy(month_start(F.col("shipment_date")).alias("month"))
        .agg(M.total_shipments().alias("total_shipments"), M.otd_pct().alias("otd_pct"))
        .orderBy("month")
    )


def city_delivery_rate(shipments: DataFrame) -> DataFrame:
    """Delivered as % of all shipments per destination city, for the map."""
    return (
        shipments.groupBy("destination_city")
        .agg(M.total_shipments().alias("total_shipments"), M.delivered_shipments().alias("delivered"))
        .withColumn("delivery_rate_pct", pct(F.col("delivered"), F.col("total_shipments")))
    )


def status_breakdown(shipments: DataFrame) -> DataFrame:
    """Count and share per status; the shares add up to 100.

    The total is a window over the per-status rows (one per status value),
    never over shipments.
    """
    per_status = shipments.groupBy("status").agg(F.count(F.lit(1)).alias("shipments"))
    total = F.sum("shipments").over(Window.partitionBy())
    return per_status.select("status", "shipments", pct(F.col("shipments"), total).alias("share_pct"))


def carrier_dashboard(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier with shipments: scorecard figures, on-time and return bars, cost and transit."""
    per_carrier = shipments.groupBy("carrier_id").agg(
        M.total_shipments().alias("total_shipments"),
        M.otd_pct().alias("otd_pct"),
        M.rto_rate_pct().alias("rto_rate_pct"),
        M.avg_transit_days().alias("avg_transit_days"),
        M.avg_cost_per_shipment().alias("avg_cost_per_shipment"),
    )
    return per_carrier.join(carriers.select("carrier_id", "carrier_name", "carrier_type", "rating"),
                            "carrier_id").select(
        "carrier_id", "carrier_name", "carrier_type", "rating", "total_shipments", "otd_pct",
        "rto_rate_pct", "avg_transit_days", "avg_cost_per_shipment",
    )


def warehouse_kpis(warehouses: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row: mean cleaned utilisation, overcrowded hubs, slow-moving stock lines."""
    # One scan of each table, unioned and aggregated once: no join needed.
    w = warehouses.select("utilisation_pct", F.lit(False).alias("is_slow_moving"), F.lit(True).alias("_wh"))
    i = inventory.select(F.lit(None).cast("double").alias("utilisation_pct"), "is_slow_moving",
                         F.lit(False).alias("_wh"))
    both = w.unionByName(i)
    return both.agg(
        F.avg(F.when(F.col("_wh"), F.col("utilisation_pct"))).alias("avg_utilisation_pct"),
        F.count_if(F.col("_wh") & F.coalesce(F.col("utilisation_pct") > 90, F.lit(False)))
        .alias("overcrowded_warehouses"),
        F.count_if(~F.col("_wh") & F.col("is_slow_moving")).alias("slow_moving_lines"),
    )


def utilisation_bars(warehouses: DataFrame) -> DataFrame:
    """Cleaned utilisation per warehouse with its crowding band."""
    return warehouses.select(
        "warehouse_id", "warehouse_name", "utilisation_pct",
        band_from_pct(F.col("utilisation_pct")).alias("utilisation_band"),
    )


def inventory_by_category(inventory: DataFrame) -> DataFrame:
    """Stock lines, units and share of all units per category."""
    per_cat = inventory.groupBy("category").agg(
        F.count(F.lit(1)).alias("stock_lines"), F.sum("quantity").cast("long").alias("units")
    )
    total = F.sum("units").over(Window.partitionBy())
    return per_cat.select("category", "stock_lines", "units", pct(F.col("units"), total).alias("unit_share_pct"))


def top_slow_movers(inventory: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` oldest stock lines held over 90 days; ties by inventory_id."""
    top = (
        inventory.where(F.col("days_in_stock") > 90)
        .orderBy(F.col("days_in_stock").desc(), F.col("inventory_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("days_in_stock").desc(), F.col("inventory_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "inventory_id", "warehouse_id", "sku_id", "sku_name", "category",
        "quantity", "days_in_stock",
    )


def fleet_utilisation(vehicles: DataFrame) -> DataFrame:
    """Vehicles in use (is_available false) as a share of the fleet, 2 decimals."""
    return vehicles.agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("is_available") == F.lit(False)).alias("in_use"),
    ).withColumn("fleet_utilisation_pct", round_half_away(F.col("in_use") * 100, F.col("vehicles"), 2))


def exception_kpis(exceptions: DataFrame) -> DataFrame:
    """One row: incidents, total loss and mean days to resolution."""
    days = days_between(F.col("resolution_date"), F.col("reported_date"))
    return exceptions.agg(
        F.count(F.lit(1)).alias("total_exceptions"),
        F.sum("loss_amount").cast("decimal(20,2)").alias("total_loss"),
        F.avg(days.cast("double")).alias("avg_resolution_days"),
    )


def exceptions_by_type(exceptions: DataFrame) -> DataFrame:
    """Incident count and loss per type, for both bar charts."""
    return exceptions.groupBy("exception_type").agg(
        F.count(F.lit(1)).alias("exceptions"), F.sum("loss_amount").cast("decimal(20,2)").alias("total_loss")
    )


def monthly_exceptions(exceptions: DataFrame) -> DataFrame:
    """Incidents per month of report date."""
    return (
        exceptions.where(F.col("reported_date").isNotNull())
        .groupBy(month_start(F.col("reported_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("exceptions"))
        .orderBy("month")
    )


def unresolved_exceptions(exceptions: DataFrame, shipments: DataFrame) -> DataFrame:
    """Unresolved incidents with their shipment's details (NULL when the shipment is unknown)."""
    s = shipments.select("shipment_id", "shipment_date", "status", "carrier_id", "destination_city")
    return exceptions.where(F.col("resolution").isNull()).join(s, "shipment_id", "left").select(
        "exception_id", "shipment_id", "exception_type", "reported_date", "loss_amount",
        "shipment_date", "status", "carrier_id", "destination_city",
    )


DATASETS = (
    "operations_kpis", "monthly_trend", "city_delivery_rate", "status_breakdown", "carrier_dashboard",
    "warehouse_kpis", "utilisation_bars", "inventory_by_category", "top_slow_movers", "fleet_utilisation",
    "exception_kpis", "exceptions_by_type", "monthly_exceptions", "unresolved_exceptions",
)


def build_datasets(clean: dict[str, DataFrame], slicers=None) -> dict[str, DataFrame]:
    """All fourteen dashboard datasets from the cleaned tables.

    With ``slicers`` (a ``plans.model.Slicers``), shipment datasets use the
    sliced shipments and exception datasets keep the exceptions of those
    shipments (a semi-join, so the filter flows from shipments to
    exceptions); warehouse and fleet datasets are not sliced.
    """
    s, e = clean["shipments_clean"], clean["exceptions_clean"]
    if slicers is not None:
        from cargoflow.plans.model import sliced_shipments, star_model

        s = sliced_shipments(star_model(clean), slicers).drop("month")
        e = e.join(s.select("shipment_id"), "shipment_id", "left_semi")
    w, i = clean["warehouses_clean"], clean["inventory_clean"]
    return {
        "operations_kpis": operations_kpis(s),
        "monthly_trend": monthly_trend(s),
        "city_delivery_rate": city_delivery_rate(s),
        "status_breakdown": status_breakdown(s),
        "carrier_dashboard": carrier_dashboard(s, clean["carriers_clean"]),
        "warehouse_kpis": warehouse_kpis(w, i),
        "utilisation_bars": utilisation_bars(w),
        "inventory_by_category": inventory_by_category(i),
        "top_slow_movers": top_slow_movers(i),
        "fleet_utilisation": fleet_utilisation(clean["vehicles_clean"]),
        "exception_kpis": exception_kpis(e),
        "exceptions_by_type": exceptions_by_type(e),
        "monthly_exceptions": monthly_exceptions(e),
        "unresolved_exceptions": unresolved_exceptions(e, s),
    }

