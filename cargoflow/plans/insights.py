"""Answers to the business questions, over the cleaned tables.

Which cities and carriers deliver on time, where idle stock sits, how delay
relates to distance and weight, what a route costs per delivery, how often
parcels are damaged, plus approximate figures for very large inventories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.functions.numeric import pct, ratio, round_half_away
from cargoflow.plans import measures as M

LEVELS = {0: "both", 1: "city", 2: "carrier", 3: "all"}


def otd_by_city_carrier(shipments: DataFrame) -> DataFrame:
    """On-time % of Delivered shipments by city and carrier, by each alone and overall.

    Shipments are counted per city and carrier first, so ``cube`` copies only
    those counts; ``grouping_id`` tells a rolled-up column from a NULL carrier_id.
    """
    per_pair = shipments.where(F.col("status") == F.lit("Delivered")).groupBy("destination_city", "carrier_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("is_on_time")).alias("on_time"),
    )
    cubed = per_pair.cube("destination_city", "carrier_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("delivered").alias("delivered"),
        F.sum("on_time").alias("on_time"),
    )
    level = F.element_at(F.create_map(*[x for k, v in LEVELS.items() for x in (F.lit(k), F.lit(v))]),
                         F.col("_gid").cast("int"))
    return cubed.select(
        level.alias("level"), "destination_city", "carrier_id", "delivered", "on_time",
        pct(F.col("on_time"), F.col("delivered")).alias("otd_pct"),
    )


def idle_inventory_ranking(inventory: DataFrame) -> DataFrame:
    """Warehouses ranked by units held over 90 days, with their share of all units held there.

    The rank window runs over one row per warehouse, never over stock lines.
    """
    per_wh = inventory.where(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.sum(F.when(F.col("is_slow_moving"), F.col("quantity"))), F.lit(0)).cast("long")
        .alias("idle_units"),
    )
    return per_wh.select(
        "warehouse_id", "total_units", "idle_units",
        pct(F.col("idle_units"), F.col("total_units")).alias("idle_share_pct"),
        F.rank().over(Window.orderBy(F.col("idle_units").desc())).cast("int").alias("idle_rank"),
    )


def delay_correlation(shipments: DataFrame) -> DataFrame:
    """Sample Pearson correlation of delay_days with distance and with weight.

    Each uses the rows where both values exist; NULL with fewer than two
    pairs or a constant side.
    """
    def corr(x: str, y: str) -> tuple[F.Column, F.Column]:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv, yv = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
        n = F.count(xv)
        r = F.try_divide(F.covar_samp(xv, yv), F.sqrt(F.var_samp(xv) * F.var_samp(yv)))
        return F.when((n >= 2) & (F.var_samp(xv) > 0) & (F.var_samp(yv) > 0), r), n

    rd, nd = corr("delay_days", "distance_km")
    rw, nw = corr("delay_days", "weight_kg")
    return shipments.agg(rd.alias("corr_delay_distance"), nd.alias("pairs_distance"),
                         rw.alias("corr_delay_weight"), nw.alias("pairs_weight"))


def delay_factor_regression(shipments: DataFrame) -> DataFrame:
    """Least-squares fit of delay_days on distance_km and weight_kg.

    Trained on Delivered and Delayed rows with all three values. Solved from
    the centred second moments in one aggregate, so the data is read once
    and nothing but the fitted numbers reaches the driver. Coefficients are
    NULL when the fit is not unique or there are fewer than three rows;
    r_squared is NULL only when delay does not vary.
    """
    rows = shipments.where(
        F.col("status").isin("Delivered", "Delayed")
        & F.col("delay_days").isNotNull() & F.col("distance_km").isNotNull() & F.col("weight_kg").isNotNull()
    ).select(
        F.col("delay_days").cast("double").alias("y"),
        F.col("distance_km").cast("double").alias("x1"),
        F.col("weight_kg").cast("double").alias("x2"),
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"), F.covar_pop("x1", "x2").alias("s12"),
        F.covar_pop("x1", "y").alias("s1y"), F.covar_pop("x2", "y").alias("s2y"), F.var_pop("y").alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("n") >= 3) & (det > F.lit(1e-12) * F.col("s11") * F.col("s22")) & (det > 0)
    b1 = F.when(unique, (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det)
    b2 = F.when(unique, (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det)
    fitted = m.select("*", b1.alias("coef_distance"), b2.alias("coef_weight"), unique.alias("_unique"))
    # The minimum residual sum is unique even when the coefficients are not:
    # with collinear or constant inputs the fit projects on the one input
    # that varies (or on none).
    explained = (
        F.when(F.col("_unique"), F.col("coef_distance") * F.col("s1y") + F.col("coef_weight") * F.col("s2y"))
        .when(F.col("s11") > 0, F.col("s1y") * F.col("s1y") / F.col("s11"))
        .when(F.col("s22") > 0, F.col("s2y") * F.col("s2y") / F.col("s22"))
        .otherwise(F.lit(0.0))
    )
    return fitted.select(
        (F.col("my") - F.col("coef_distance") * F.col("m1") - F.col("coef_weight") * F.col("m2")).alias("intercept"),
        "coef_distance", "coef_weight",
        F.when(F.col("syy") > 0, F.lit(1.0) - (F.col("syy") - explained) / F.col("syy")).alias("r_squared"),
        F.col("n").alias("rows"),
    )


def route_cost(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per origin, destination and vehicle type: cost per delivered shipment and mean cost.

    Shipments are summed per (origin, destination, vehicle) before the
    vehicle lookup, so the join never sees one row per shipment.
    """
    per_vehicle = shipments.groupBy("origin_city", "destination_city", "vehicle_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("status") == F.lit("Delivered")).alias("delivered"),
        F.sum("shipping_cost").cast("decimal(20,2)").alias("total_cost"),
        F.count("shipping_cost").alias("_cost_n"),
    )
    joined = per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
    return joined.groupBy("origin_city", "destination_city", "vehicle_type").agg(
        F.sum("shipments").cast("long").alias("shipments"),
        F.sum("delivered").cast("long").alias("delivered"),
        F.sum("total_cost").cast("decimal(20,2)").alias("total_cost"),
        F.sum("_cost_n").alias("_cost_n"),
    ).select(
        "origin_city", "destination_city", "vehicle_type", "shipments", "delivered", "total_cost",
        ratio(F.col("total_cost"), F.col("delivered")).alias("cost_per_delivery"),
        ratio(F.col("total_cost"), F.col("_cost_n")).alias("avg_cost_per_shipment"),
    )


def damage_rate(shipments: DataFrame, exceptions: DataFrame, by: tuple[str, ...] = ("carrier_id",)) -> DataFrame:
    """% of shipments with at least one Damaged incident, per ``by`` group (carrier by default).

    Damaged shipment ids are made distinct first, so several incidents on
    one shipment count once and the join cannot multiply shipments.
    """
    damaged = exceptions.where(F.col("exception_type") == F.lit("Damaged")).select("shipment_id").distinct()
    flagged = shipments.join(damaged.withColumn("_damaged", F.lit(True)), "shipment_id", "left")
    return flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.coalesce(F.col("_damaged"), F.lit(False))).alias("damaged_shipments"),
    ).withColumn("damage_rate_pct", round_half_away(F.col("damaged_shipments") * 100, F.col("shipments"), 2))


def exception_loss_by_carrier(shipments: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Exception count and loss per carrier, the carrier reached through the shipment."""
    e = exceptions.join(shipments.select("shipment_id", "carrier_id"), "shipment_id", "inner")
    return e.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("exception_count"),
        M.total_exception_loss().alias("total_exception_loss"),
    )


def first_attempt_pct_by_city(shipments: DataFrame) -> DataFrame:
    """First-attempt deliveries as % of Delivered shipments, per destination city."""
    delivered = F.col("status") == F.lit("Delivered")
    return shipments.groupBy("destination_city").agg(
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (F.col("attempt_count") == 1)).alias("first_attempt_delivered"),
        M.first_attempt_pct().alias("first_attempt_pct"),
    )


def cost_per_kg_by_vehicle_type(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Total cost over total weight per vehicle type (a ratio of sums), summed per vehicle first."""
    per_vehicle = shipments.groupBy("vehicle_id").agg(
        F.sum("shipping_cost").alias("shipping_cost"), F.sum("weight_kg").alias("weight_kg")
    )
    s = per_vehicle.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
    return s.groupBy("vehicle_type").agg(
        F.sum("shipping_cost").cast("decimal(20,2)").alias("total_cost"),
        F.sum("weight_kg").cast("decimal(18,2)").alias("total_weight_kg"),
        M.avg_cost_per_kg().alias("avg_cost_per_kg"),
    )


def approx_transit_percentiles(shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile transit days of Delivered shipments per carrier.

    ``percentile_approx`` keeps a bounded sketch per carrier and merges
    sketches across partitions, so a carrier with a large share of the
    shipments costs no more memory than a small one. Rank error is at most
    ``1 / accuracy`` of the group size; returned values occur in the group.
    """
    d = shipments.where((F.col("status") == F.lit("Delivered")) & F.col("actual_transit_days").isNotNull())
    return d.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.percentile_approx("actual_transit_days", 0.5, accuracy).cast("int").alias("p50_transit_days"),
        F.percentile_approx("actual_transit_days", 0.9, accuracy).cast("int").alias("p90_transit_days"),
    )


def approx_distinct_skus_by_warehouse(inventory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Stock lines and an estimate of distinct SKUs per warehouse (HyperLogLog++ sketch)."""
    return inventory.where(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("stock_lines"),
        F.approx_count_distinct("sku_id", rsd).cast("long").alias("approx_distinct_skus"),
    )


def cod_reconciliation(shipments: DataFrame) -> DataFrame:
    """Cash-on-delivery records whose flag and amount disagree, per carrier.

    A COD shipment must carry an amount to collect, and a prepaid one must
    not; either disagreement is a remittance risk. Per carrier_id (NULL is a
    group): shipments, cod_shipments, cod_without_amount (COD with a NULL or
    non-positive amount), amount_without_cod (not COD, NULL included, with a
    positive amount) and mismatch_pct of all its shipments, unrounded.
    """
    cod = F.coalesce(F.col("is_cod"), F.lit(False))
    no_amount = F.col("cod_amount").isNull() | (F.col("cod_amount") <= 0)
    per_carrier = shipments.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(cod).alias("cod_shipments"),
        F.count_if(cod & no_amount).alias("cod_without_amount"),
        F.count_if(~cod & F.coalesce(F.col("cod_amount") > 0, F.lit(False))).alias("amount_without_cod"),
    )
    return per_carrier.withColumn(
        "mismatch_pct", pct(F.col("cod_without_amount") + F.col("amount_without_cod"), F.col("shipments"))
    )
