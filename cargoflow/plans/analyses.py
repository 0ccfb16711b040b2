"""The ten business analyses over the loaded tables.

Each function takes loaded tables (see ``plans.loading.loaded``) and
returns the analysis with the columns and order its report uses. Rounded
figures are rounded half away from zero from the exact value; sorts state
their NULL placement and end with the group key so ties are stable.

Aggregation always happens before a join to a dimension, so each join sees
one row per group rather than one per shipment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.functions.dates import days_between, month_start
from cargoflow.functions.labels import band_from_ratio, payment_type
from cargoflow.functions.numeric import cents, round_half_away
from cargoflow.operators.ranking import tile_sums

DELIVERED, RTO, DELAYED = "Delivered", "RTO", "Delayed"


def _is(status: str) -> F.Column:
    return F.col("status") == F.lit(status)


def _count_if(cond: F.Column) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _transit() -> F.Column:
    return days_between(F.col("actual_delivery"), F.col("shipment_date"))


def _on_time() -> F.Column:
    return F.col("actual_delivery") <= F.col("expected_delivery")


def _mean2(col: str) -> F.Column:
    """Mean of a decimal(p,2) column, rounded to 2 decimals; NULL without values."""
    return round_half_away(F.sum(cents(F.col(col))), F.count(col) * 100, 2)


def monthly_on_time_delivery(shipments: DataFrame) -> DataFrame:
    """On-time rate of Delivered shipments per month of shipment date."""
    return (
        shipments.where(_is(DELIVERED))
        .groupBy(month_start(F.col("shipment_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("total_shipments"), _count_if(_on_time()).alias("on_time"))
        .withColumn("otd_pct", round_half_away(F.col("on_time") * 100, F.col("total_shipments"), 2))
        .orderBy(F.col("month").asc_nulls_last())
    )


def carrier_performance(carriers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per carrier with shipments, over all statuses; idle carriers are absent.

    The on-time rate divides by all of the carrier's shipments, and mean
    transit covers every shipment with a delivery date, returns included.
    """
    per_carrier = shipments.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum(_transit()).alias("_transit_sum"),
        F.count(_transit()).alias("_transit_n"),
        _count_if(_on_time()).alias("_on_time"),
        _count_if(_is(RTO)).alias("_rto"),
        _mean2("shipping_cost").alias("avg_cost_per_shipment"),
    )
    return (
        per_carrier.join(carriers, "carrier_id", "inner")
        .select(
            "carrier_name",
            "carrier_type",
            "total_shipments",
            round_half_away(F.col("_transit_sum"), F.col("_transit_n"), 1).alias("avg_transit_days"),
            round_half_away(F.col("_on_time") * 100, F.col("total_shipments"), 2).alias("otd_pct"),
            round_half_away(F.col("_rto") * 100, F.col("total_shipments"), 2).alias("rto_rate_pct"),
            "avg_cost_per_shipment",
            "rating",
            "carrier_id",
        )
        .orderBy(F.col("otd_pct").desc_nulls_first(), F.col("carrier_id"))
        .drop("carrier_id")
    )


def warehouse_utilisation(warehouses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stock as % of capacity, its crowding band and mean days in stock of the hub's inventory.

    The band compares the exact ratio with strict bounds; a zero or NULL
    capacity is 'Low'. Mean days in stock is unrounded and NULL without
    inventory.
    """
    stock_age = inventory.groupBy("warehouse_id").agg(
        F.sum("days_in_stock").alias("_days"), F.count("days_in_stock").alias("_days_n")
    )
    return (
        warehouses.join(stock_age, "warehouse_id", "left")
        .select(
            "warehouse_id", "warehouse_name", "city", "total_capacity", "current_stock",
            round_half_away(F.col("current_stock").cast("long") * 100, F.col("total_capacity"), 2).alias("utilisation_pct"),
            band_from_ratio(F.col("current_stock"), F.col("total_capacity")).alias("utilisation_band"),
            F.try_divide(F.col("_days").cast("double"), F.col("_days_n").cast("double")).alias("avg_days_in_stock"),
        )
        .orderBy(F.col("utilisation_pct").desc_nulls_first(), F.col("warehouse_id"))
    )


def city_performance(shipments: DataFrame) -> DataFrame:
    """Per destination city: volume, status counts, delivery rate, transit and mean cost."""
    delivered_transit = F.when(_is(DELIVERED), _transit())
    return (
        shipments.groupBy("destination_city").agg(
            F.count(F.lit(1)).alias("total_shipments"),
            _count_if(_is(DELIVERED)).alias("delivered"),
            _count_if(_is(RTO)).alias("rto"),
            _count_if(_is(DELAYED)).alias("delayed"),
            F.sum(delivered_transit).alias("_t"),
            F.count(delivered_transit).alias("_tn"),
            _mean2("shipping_cost").alias("avg_shipping_cost"),
        )
        .select(
            "destination_city", "total_shipments", "delivered", "rto", "delayed",
            round_half_away(F.col("delivered") * 100, F.col("total_shipments"), 2).alias("delivery_rate_pct"),
            round_half_away(F.col("_t"), F.col("_tn"), 1).alias("avg_transit_days"),
            "avg_shipping_cost",
        )
        .orderBy(F.col("delivery_rate_pct").desc_nulls_first(), F.col("destination_city").asc_nulls_last())
    )


def mean_of_scaled(total: Column, count: Column, scale: int) -> Column:
    """Mean to 2 decimals of ``count`` values whose sum, times 10 to the ``scale``, is ``total``."""
    return round_half_away(total, count.cast("decimal(20,0)") * F.lit(10**scale), 2)


def vehicle_type_cost(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle type of matched vehicles: means of weight, cost, distance and of cost per kg.

    Cost per kg here is the mean of per-shipment ratios, skipping zero or
    missing weights (negative weights count). Shipments are summed per
    vehicle before the join, so the join sees one row per vehicle. Sums are
    integers: cents, and each ratio cut to 11 decimals.
    """
    ratio_scale = 11
    per_kg = F.try_divide(F.col("shipping_cost"), F.col("weight_kg")).cast(f"decimal(38,{ratio_scale})")
    per_vehicle = shipments.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[x for c in ("weight_kg", "shipping_cost", "distance_km")
          for x in (F.sum(cents(F.col(c))).alias(f"_{c}"), F.count(c).alias(f"_{c}_n"))],
        F.sum((per_kg * F.lit(10**ratio_scale)).cast("decimal(38,0)")).alias("_per_kg"),
        F.count(per_kg).alias("_per_kg_n"),
    )
    per_type = per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "inner").groupBy(
        "vehicle_type"
    ).agg(*[F.sum(c).alias(c) for c in per_vehicle.columns if c != "vehicle_id"])

    def mean2(c: str) -> F.Column:
        return round_half_away(F.col(f"_{c}"), F.col(f"_{c}_n") * 100, 2)

    return (
        per_type.select(
            "vehicle_type",
            F.col("_n").alias("shipments"),
            mean2("weight_kg").alias("avg_weight_kg"),
            mean2("shipping_cost").alias("avg_shipping_cost"),
            mean_of_scaled(F.col("_per_kg"), F.col("_per_kg_n"), ratio_scale).alias("cost_per_kg"),
            mean2("distance_km").alias("avg_distance_km"),
        )
        .orderBy(F.col("cost_per_kg").asc_nulls_last(), F.col("vehicle_type").asc_nulls_last())
    )


def exception_analysis(exceptions: DataFrame) -> DataFrame:
    """Per exception type: count, mean and total loss, resolved count, mean days to resolve.

    Resolved counts rows with a resolution text; mean days uses every row
    with both dates, whatever the resolution says.
    """
    days = days_between(F.col("resolution_date"), F.col("reported_date"))
    return (
        exceptions.groupBy("exception_type").agg(
            F.count(F.lit(1)).alias("total_exceptions"),
            _mean2("loss_amount").alias("avg_loss_amount"),
            F.sum("loss_amount").cast("decimal(20,2)").alias("total_loss"),
            F.count("resolution").alias("resolved"),
            round_half_away(F.sum(days), F.count(days), 1).alias("avg_resolution_days"),
        )
        .orderBy(F.col("total_loss").desc_nulls_first(), F.col("exception_type").asc_nulls_last())
    )


def delay_quartiles(shipments: DataFrame, buckets: int = 4) -> DataFrame:
    """Late Delivered or Delayed shipments cut into equal-count buckets by days late.

    Rows are ordered by delay, then shipment_id, and assigned ``NTILE(buckets)``;
    buckets differ by at most one row, larger ones first.
    """
    late = shipments.where(
        F.col("status").isin(DELIVERED, DELAYED) & (F.col("actual_delivery") > F.col("expected_delivery"))
    ).select(
        "shipment_id", "weight_kg", "distance_km",
        days_between(F.col("actual_delivery"), F.col("expected_delivery")).alias("delay"),
    )
    tiles = tile_sums(late, "delay", "shipment_id", buckets, {
        "days": F.col("delay"), "weight": cents(F.col("weight_kg")), "weighed": F.col("weight_kg").isNotNull().cast("long"),
        "distance": cents(F.col("distance_km")), "measured": F.col("distance_km").isNotNull().cast("long"),
    })
    return tiles.select(
        F.col("tile").alias("delay_quartile"), F.col("least").alias("min_delay"), F.col("greatest").alias("max_delay"),
        round_half_away(F.col("days"), F.col("n"), 1).alias("avg_delay"),
        mean_of_scaled(F.col("weight"), F.col("weighed"), 2).alias("avg_weight"),
        mean_of_scaled(F.col("distance"), F.col("measured"), 2).alias("avg_distance"),
        F.col("n").alias("shipments"),
    ).orderBy("delay_quartile")


def monthly_volume(shipments: DataFrame) -> DataFrame:
    """Per month of shipment date, all statuses: count, weight, distance, revenue, mean cost."""
    return (
        shipments.groupBy(month_start(F.col("shipment_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            F.sum("weight_kg").cast("decimal(18,2)").alias("total_weight_kg"),
            F.sum("distance_km").cast("decimal(18,2)").alias("total_distance_km"),
            F.sum("shipping_cost").cast("decimal(20,2)").alias("total_revenue"),
            _mean2("shipping_cost").alias("avg_cost_per_shipment"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def first_attempt_rate(shipments: DataFrame) -> DataFrame:
    """Per destination city: delivered at the first attempt, as a count and % of all shipments."""
    success = _is(DELIVERED) & (F.col("attempt_count") == 1)
    return (
        shipments.groupBy("destination_city")
        .agg(F.count(F.lit(1)).alias("total_shipments"), _count_if(success).alias("first_attempt_success"))
        .withColumn("fadr_pct", round_half_away(F.col("first_attempt_success") * 100, F.col("total_shipments"), 2))
        .orderBy(F.col("fadr_pct").desc_nulls_first(), F.col("destination_city").asc_nulls_last())
    )


def payment_performance(shipments: DataFrame) -> DataFrame:
    """Cash on delivery against prepaid (a NULL flag counts as prepaid)."""
    return (
        shipments.groupBy(payment_type(F.col("is_cod")).alias("payment_type"))
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            _count_if(_is(DELIVERED)).alias("_d"),
            _count_if(_is(RTO)).alias("_r"),
            _mean2("shipping_cost").alias("avg_shipping_cost"),
        )
        .select(
            "payment_type", "total_shipments",
            round_half_away(F.col("_d") * 100, F.col("total_shipments"), 2).alias("delivery_rate_pct"),
            round_half_away(F.col("_r") * 100, F.col("total_shipments"), 2).alias("rto_rate_pct"),
            "avg_shipping_cost",
        )
    )


ANALYSES = (
    "monthly_on_time_delivery", "carrier_performance", "warehouse_utilisation", "city_performance",
    "vehicle_type_cost", "exception_analysis", "delay_quartiles", "monthly_volume",
    "first_attempt_rate", "payment_performance",
)


def run_analyses(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All ten analyses over loaded tables keyed by table name."""
    s = tables["shipments"]
    return {
        "monthly_on_time_delivery": monthly_on_time_delivery(s),
        "carrier_performance": carrier_performance(tables["carriers"], s),
        "warehouse_utilisation": warehouse_utilisation(tables["warehouses"], tables["inventory"]),
        "city_performance": city_performance(s),
        "vehicle_type_cost": vehicle_type_cost(s, tables["vehicles"]),
        "exception_analysis": exception_analysis(tables["delivery_exceptions"]),
        "delay_quartiles": delay_quartiles(s),
        "monthly_volume": monthly_volume(s),
        "first_attempt_rate": first_attempt_rate(s),
        "payment_performance": payment_performance(s),
    }
