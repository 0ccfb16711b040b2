"""Cleaning of the raw operational tables into analysis-ready tables.

Each cleaner keeps the first row per key in table order, then applies the
filters, clamps and derived columns the dashboards rely on. Flags compare
to false when a value is missing, and clamps keep NULLs. Derived ratios are
doubles rounded to 2 decimals by scaling by 100, rounding half to even and
scaling back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.functions.dates import days_between, month_label, quarter_label
from cargoflow.functions.numeric import clamp, round_half_even, round_like_pandas
from cargoflow.operators.dedup import first_per_key
from cargoflow.plans.loading import all_present
from cargoflow.sources.tables import drop_order

REQUIRED_SHIPMENT_FIELDS = ("shipment_id", "shipment_date", "origin_city", "destination_city")
SLOW_MOVING_DAYS = 90


def require(df: DataFrame, columns) -> DataFrame:
    """Drop rows missing any of ``columns`` (plain predicates, pushed to the scan)."""
    return df.where(all_present(columns))


def parse_dates(df: DataFrame, columns) -> DataFrame:
    """Turn text columns into dates; missing stays NULL and malformed text fails the job.

    Columns that are already dates are left as they are.
    """
    types = dict(df.dtypes)
    return df.withColumns({c: F.to_date(F.col(c)) for c in columns if types.get(c) != "date"})


def clamp_columns(df: DataFrame, bounds: dict) -> DataFrame:
    """Clamp each column to its (lower, upper) bounds, keeping NULLs and the column type."""
    types = dict(df.dtypes)
    return df.withColumns({c: clamp(F.col(c), types[c], lower=lo, upper=hi) for c, (lo, hi) in bounds.items()})


def add_ratio(df: DataFrame, name: str, num: str, den: str, scale: float = 1.0) -> DataFrame:
    """``num / den * scale`` as double, rounded to 2 decimals the way the cleaned files are."""
    value = F.col(num).cast("double") / F.col(den).cast("double")
    if scale != 1.0:
        value = value * F.lit(float(scale))
    return df.withColumn(name, round_like_pandas(value, 2))


def add_delivery_timing(df: DataFrame) -> DataFrame:
    """Transit days (actual and planned), delay floored at 0, and an on-time flag (false when unknown)."""
    delay = days_between(F.col("actual_delivery"), F.col("expected_delivery"))
    return df.withColumns({
        "actual_transit_days": days_between(F.col("actual_delivery"), F.col("shipment_date")),
        "planned_transit_days": days_between(F.col("expected_delivery"), F.col("shipment_date")),
        "delay_days": clamp(delay, "int", lower=0),
        "is_on_time": F.coalesce(F.col("actual_delivery") <= F.col("expected_delivery"), F.lit(False)),
    })


def add_periods(df: DataFrame) -> DataFrame:
    """Shipment month ('yyyy-MM') and calendar quarter ('yyyyQn') labels."""
    return df.withColumns({
        "shipment_month": month_label(F.col("shipment_date")),
        "shipment_quarter": quarter_label(F.col("shipment_date")),
    })


def clean_warehouses(warehouses: DataFrame) -> DataFrame:
    """First row per warehouse; stock >= 0, capacity >= 1; utilisation_pct, not capped."""
    return (
        first_per_key(warehouses, "warehouse_id")
        .transform(clamp_columns, {"current_stock": (0, None), "total_capacity": (1, None)})
        .transform(add_ratio, "utilisation_pct", "current_stock", "total_capacity", 100.0)
    )


def clean_shipments(shipments: DataFrame) -> DataFrame:
    """First row per shipment_id, then drop incomplete rows, clamp and enrich.

    A first row that is dropped as incomplete is not replaced by a later
    repeat of the same id.
    """
    return first_per_key(shipments, "shipment_id").transform(require, REQUIRED_SHIPMENT_FIELDS).transform(enrich_shipments)


def enrich_shipments(shipments: DataFrame) -> DataFrame:
    """Clamp measurements and add timing, cost per kilogram and period columns."""
    return (
        shipments
        .transform(parse_dates, ("shipment_date", "expected_delivery", "actual_delivery"))
        .transform(clamp_columns, {
            "weight_kg": ("0.10", None), "distance_km": ("1", None), "shipping_cost": ("0", None),
            "attempt_count": (1, 5),
        })
        .transform(add_delivery_timing)
        .transform(add_ratio, "cost_per_kg", "shipping_cost", "weight_kg")
        .transform(add_periods)
    )


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """First row per inventory_id; clamp quantity, unit weight and age; flag slow movers."""
    i = (
        first_per_key(inventory, "inventory_id")
        .transform(clamp_columns, {"quantity": (0, None), "unit_weight_kg": ("0.01", None),
                                   "days_in_stock": (0, None)})
        .transform(parse_dates, ("last_updated",))
    )
    return i.withColumn(
        "is_slow_moving", F.coalesce(F.col("days_in_stock") > F.lit(SLOW_MOVING_DAYS), F.lit(False))
    )


def clean_carriers(carriers: DataFrame) -> DataFrame:
    """First row per carrier_id; nothing else changes."""
    return first_per_key(carriers, "carrier_id")


def clean_vehicles(vehicles: DataFrame) -> DataFrame:
    """First row per vehicle_id; orphan carrier references stay."""
    return first_per_key(vehicles, "vehicle_id")


def clean_exceptions(exceptions: DataFrame) -> DataFrame:
    """Exceptions pass through cleaning unchanged, repeats included."""
    return drop_order(exceptions)


def cleaning_report(shipments_clean: DataFrame, inventory_clean: DataFrame) -> DataFrame:
    """One row: cleaned row counts, on-time % over all rows (1 decimal), slow-moving lines."""
    # One scan of each table, unioned and aggregated once: no join needed.
    s = shipments_clean.select(F.lit(True).alias("_ship"), "is_on_time", F.lit(False).alias("is_slow_moving"))
    i = inventory_clean.select(F.lit(False).alias("_ship"), F.lit(False).alias("is_on_time"), "is_slow_moving")
    return report_of_counts(s.unionByName(i).agg(
        F.count_if(F.col("_ship")).alias("shipment_rows"),
        F.count_if(F.col("_ship") & F.col("is_on_time")).alias("on_time_rows"),
        F.count_if(~F.col("_ship")).alias("inventory_rows"),
        F.count_if(~F.col("_ship") & F.col("is_slow_moving")).alias("slow_moving_rows"),
    ))


def report_of_counts(counts: DataFrame) -> DataFrame:
    """The report's figures from one row of counts."""
    return counts.select(
        "shipment_rows",
        round_half_even(F.col("on_time_rows") * 100, F.col("shipment_rows"), 1).alias("on_time_pct"),
        "inventory_rows",
        "slow_moving_rows",
    )


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean the five dimension and fact tables and pass exceptions through."""
    return {
        "warehouses_clean": clean_warehouses(raw["warehouses"]),
        "shipments_clean": clean_shipments(raw["shipments"]),
        "inventory_clean": clean_inventory(raw["inventory"]),
        "carriers_clean": clean_carriers(raw["carriers"]),
        "vehicles_clean": clean_vehicles(raw["vehicles"]),
        "exceptions_clean": clean_exceptions(raw["delivery_exceptions"]),
    }
