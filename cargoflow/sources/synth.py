"""Synthetic operational tables of any size, generated on the cluster.

Every random value is a hash of (seed, row id, column name), so the output
depends only on the parameters, never on partitioning or executor count.
Parents are generated or read first; children draw a parent by index and
join to the numbered parents, whatever their size. The distributions follow the operating
model: weighted statuses, status-dependent delivery dates, a cost that
grows with weight and distance, and a destination that differs from the
origin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.operators.sampling import hash_uniform, stratified_sample

# Vehicle types and their nominal capacities in kg.
VEHICLE_CAPACITIES = {"Bike": 20, "Auto": 100, "Mini Truck": 500, "Large Truck": 2000}
# Share of shipments carried per vehicle type, in the order above.
VEHICLE_TYPE_WEIGHTS = (0.35, 0.25, 0.25, 0.15)
FUEL_TYPES = ("Petrol", "Diesel", "Electric", "CNG")
CARRIER_TYPES = ("Own Fleet", "Third Party")
# Shipment statuses and their probabilities.
STATUSES = ("Delivered", "In Transit", "RTO", "Delayed", "Lost")
STATUS_WEIGHTS = (0.74, 0.10, 0.08, 0.06, 0.02)
# Days late of a Delivered shipment and their probabilities.
DELIVERED_DELAYS = (0, 1, 2, 3)
DELIVERED_DELAY_WEIGHTS = (0.85, 0.08, 0.05, 0.02)
ATTEMPTS = (1, 2, 3)
ATTEMPT_WEIGHTS = (0.75, 0.18, 0.07)
EXCEPTION_TYPES = ("Damaged", "Lost", "Wrong Address", "Customer Absent", "Refused Delivery")
RESOLUTIONS = ("Refund Issued", "Redelivered", "Closed - No Action")
CATEGORIES = ("Electronics", "Fashion", "Home & Kitchen", "Books", "Sports", "Beauty", "Groceries")


def _u(seed: int, rid: Column, name: str) -> Column:
    return hash_uniform(seed, rid, F.lit(name))


def _int_between(seed: int, rid: Column, name: str, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.floor(_u(seed, rid, name) * F.lit(hi - lo + 1))).cast("int")


def _uniform(seed: int, rid: Column, name: str, lo: float, hi: float) -> Column:
    return F.lit(lo) + _u(seed, rid, name) * F.lit(hi - lo)


def _choice(seed: int, rid: Column, name: str, values, weights=None) -> Column:
    u = _u(seed, rid, name)
    weights = weights or [1.0 / len(values)] * len(values)
    out, acc = F.when(F.lit(False), F.lit(None)), 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w
        out = out.when(u < F.lit(acc), F.lit(v))
    return out.otherwise(F.lit(values[-1]))


def _indexed(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct parent keys numbered 0..n-1 in key order, and n.

    Numbered with the distributed global index, so parents of any size work;
    the join from drawn index to parent is left to adaptive execution.
    """
    from cargoflow.operators.ranking import global_index

    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = global_index(keys, [F.col(key)], name="_ix", total="_n")
    n = numbered.agg(F.max("_n")).first()[0] or 0
    return numbered.select(key, (F.col("_ix") - 1).alias("_ix")), int(n)


def gen_warehouses(spark: SparkSession, cities: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` hubs: one per city of ``cities`` (columns city, state) first, then cycling through them.

    A city takes the smallest of its states, NULL if it has none.
    """
    from cargoflow.operators.ranking import global_index

    pairs = cities.groupBy("city").agg(F.min("state").alias("state"))
    c = global_index(pairs, [F.col("city")], name="_ci", total="_n")
    n_cities = int(c.agg(F.max("_n")).first()[0] or 0)
    c = c.select("city", "state", (F.col("_ci") - 1).alias("_ci"))
    rid = F.col("id")
    base = spark.range(1, n + 1).withColumn("_ci", F.pmod(rid - 1, F.lit(max(n_cities, 1))))
    cap = _int_between(seed, rid, "capacity", 5000, 20000)
    return base.join(c, "_ci").select(
        F.format_string("WH%03d", rid).alias("warehouse_id"),
        F.concat(F.lit("Hub "), F.col("city"), F.when(rid > n_cities, F.concat(F.lit(" "), rid.cast("string")))
                 .otherwise(F.lit(""))).alias("warehouse_name"),
        "city", "state",
        F.lpad(_int_between(seed, rid, "pincode", 110001, 855999).cast("string"), 6, "0").alias("pincode"),
        cap.alias("total_capacity"),
        F.floor(cap * _uniform(seed, rid, "fill", 0.35, 0.95)).cast("int").alias("current_stock"),
        F.format_string("Manager %d", rid).alias("manager_name"),
        F.lit(True).alias("is_active"),
    )


def gen_carriers(spark: SparkSession, cities: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` carriers with random subsets of vehicle types (2-4) and covered cities (4-8)."""
    city, n_city = _indexed(cities, "city")
    rid = F.col("id")
    types = F.array(*[F.lit(t) for t in VEHICLE_CAPACITIES])

    def subset(arr: Column, name: str, lo: int, hi: int) -> Column:
        shuffled = F.transform(
            F.array_sort(F.transform(arr, lambda x: F.struct(F.xxhash64(F.lit(seed), rid, F.lit(name), x).alias("h"),
                                                               x.alias("v")))),
            lambda s: s["v"],
        )
        k = F.least(_int_between(seed, rid, name + "_k", lo, hi), F.size(arr))
        return F.array_join(F.slice(shuffled, 1, k), ", ")

    # Numbers of the covered cities: all of a few in random order, or distinct draws from many.
    few = n_city <= 64
    draws = F.transform(F.sequence(F.lit(0), F.lit((n_city if few else 64) - 1)), lambda i: F.struct(
        _u(seed, F.xxhash64(rid, i), "zone").alias("u"), (i if few else F.floor(_u(seed, F.xxhash64(rid, i), "city") * n_city)).cast("long").alias("ix")))
    chosen = F.slice(F.array_distinct(F.transform(F.array_sort(draws), lambda d: d.ix)), 1, _int_between(seed, rid, "zones_k", 4, 8))
    zones = (
        spark.range(1, n + 1).select("id", F.posexplode(chosen).alias("_at", "_ix")).join(city, "_ix")
        .groupBy("id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "city"))), lambda z: z.city), ", ").alias("_zones"))
        if n_city else spark.range(0).select("id", F.lit("").alias("_zones"))
    )
    return spark.range(1, n + 1).join(zones, "id", "left").select(
        F.format_string("CAR%03d", rid).alias("carrier_id"),
        F.format_string("Carrier %d", rid).alias("carrier_name"),
        _choice(seed, rid, "type", CARRIER_TYPES).alias("carrier_type"),
        subset(types, "vehicle_types", 2, 4).alias("vehicle_types"),
        F.coalesce("_zones", F.lit("")).alias("coverage_zones"),
        F.round(_uniform(seed, rid, "rating", 3.5, 4.9), 1).cast("decimal(3,1)").alias("rating"),
        F.lit(True).alias("is_active"),
    )


def gen_vehicles(spark: SparkSession, carriers: DataFrame, cities: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` vehicles, each owned by an existing carrier, capacity by type, 85% available."""
    car, n_car = _indexed(carriers, "carrier_id")
    city, n_city = _indexed(cities, "city")
    rid = F.col("id")
    vtype = _choice(seed, rid, "vehicle_type", list(VEHICLE_CAPACITIES))
    cap_map = F.create_map(*[x for k, v in VEHICLE_CAPACITIES.items() for x in (F.lit(k), F.lit(v))])
    base = spark.range(1, n + 1).withColumn("_ix", F.floor(_u(seed, rid, "carrier") * F.lit(n_car)).cast("long"))
    base = base.withColumn("_city", F.floor(_u(seed, rid, "city") * F.lit(n_city)).cast("long"))
    return base.join(car, "_ix").join(city.withColumnRenamed("_ix", "_city"), "_city", "left").select(
        F.format_string("VEH%07d", rid).alias("vehicle_id"),
        "carrier_id",
        vtype.alias("vehicle_type"),
        F.round(F.element_at(cap_map, vtype) * _uniform(seed, rid, "capacity", 0.8, 1.2), 2)
        .cast("decimal(8,2)").alias("capacity_kg"),
        _choice(seed, rid, "fuel", FUEL_TYPES).alias("fuel_type"),
        "city",
        (_u(seed, rid, "available") < F.lit(0.85)).alias("is_available"),
    )


def gen_shipments(spark: SparkSession, warehouses: DataFrame, carriers: DataFrame, vehicles: DataFrame,
                  n: int, as_of: dt.date, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` shipments over the two years before ``as_of``."""
    wh, n_wh = _indexed(warehouses, "warehouse_id")
    car, n_car = _indexed(carriers, "carrier_id")
    veh, n_veh = _indexed(vehicles, "vehicle_id")
    city, n_city = _indexed(warehouses, "city")
    rid = F.col("id")
    start = as_of - dt.timedelta(days=730)
    base = spark.range(1, n + 1, numPartitions=partitions).select(
        "id",
        F.floor(_u(seed, rid, "origin") * F.lit(n_city)).cast("long").alias("_o"),
        F.floor(_u(seed, rid, "wh") * F.lit(n_wh)).cast("long").alias("_w"),
        F.floor(_u(seed, rid, "car") * F.lit(n_car)).cast("long").alias("_c"),
        F.floor(_u(seed, rid, "veh") * F.lit(n_veh)).cast("long").alias("_v"),
    )
    # The destination is another city than the origin, if there is one.
    away = F.floor(_u(seed, rid, "dest") * F.lit(n_city - 1)).cast("long") + 1 if n_city > 1 else F.lit(0)
    base = base.withColumn("_d", F.pmod(F.col("_o") + away, F.lit(max(n_city, 1))))
    base = (
        base.join(wh.withColumnRenamed("_ix", "_w"), "_w")
        .join(car.withColumnRenamed("_ix", "_c"), "_c")
        .join(veh.withColumnRenamed("_ix", "_v"), "_v")
        .join(city.select(F.col("city").alias("origin_city"), F.col("_ix").alias("_o")), "_o", "left")
        .join(city.select(F.col("city").alias("destination_city"), F.col("_ix").alias("_d")), "_d", "left")
    )
    ship_date = F.date_add(F.lit(start), _int_between(seed, rid, "date", 0, 730))
    expected = F.date_add(ship_date, _int_between(seed, rid, "transit", 1, 7))
    status = _choice(seed, rid, "status", STATUSES, STATUS_WEIGHTS)
    late = _choice(seed, rid, "late", DELIVERED_DELAYS, DELIVERED_DELAY_WEIGHTS)
    actual = (
        F.when(status == "Delivered", F.date_add(expected, late))
        .when(status.isin("RTO", "Delayed"), F.date_add(expected, _int_between(seed, rid, "late2", 1, 7)))
    )
    weight = F.round(_uniform(seed, rid, "weight", 0.2, 50.0), 2)
    dist = _int_between(seed, rid, "distance", 50, 2500)
    cost = weight * _uniform(seed, rid, "rate_kg", 5, 15) + dist * _uniform(seed, rid, "rate_km", 0.5, 2.0)
    is_cod = _u(seed, rid, "cod") < F.lit(0.30)
    return base.select(
        F.format_string("SHP%012d", rid).alias("shipment_id"),
        "warehouse_id", "carrier_id", "vehicle_id",
        "origin_city", "destination_city",
        F.lpad(_int_between(seed, rid, "pincode", 110001, 855999).cast("string"), 6, "0").alias("destination_pincode"),
        ship_date.alias("shipment_date"), expected.alias("expected_delivery"), actual.alias("actual_delivery"),
        status.alias("status"),
        weight.cast("decimal(8,2)").alias("weight_kg"),
        dist.cast("decimal(8,2)").alias("distance_km"),
        F.round(cost, 2).cast("decimal(10,2)").alias("shipping_cost"),
        is_cod.alias("is_cod"),
        F.when(is_cod, F.round(_uniform(seed, rid, "cod_amt", 200, 5000), 2)).otherwise(F.lit(0))
        .cast("decimal(10,2)").alias("cod_amount"),
        (_u(seed, rid, "fragile") < F.lit(0.15)).alias("is_fragile"),
        _choice(seed, rid, "attempts", ATTEMPTS, ATTEMPT_WEIGHTS).cast("int").alias("attempt_count"),
    )


def gen_inventory(warehouses: DataFrame, as_of: dt.date, per_warehouse: int = 30, seed: int = 42) -> DataFrame:
    """``per_warehouse`` stock lines for every warehouse, numbered from 1."""
    from cargoflow.operators.ranking import global_index

    lines = warehouses.select("warehouse_id").distinct().select(
        "warehouse_id", F.explode(F.sequence(F.lit(1), F.lit(per_warehouse))).alias("_line")
    )
    rid = F.xxhash64(F.col("warehouse_id"), F.col("_line"))
    cat = _choice(seed, rid, "category", CATEGORIES)
    numbered = global_index(lines, [F.col("warehouse_id"), F.col("_line")], name="inventory_id")
    return numbered.select(
        F.col("inventory_id").cast("long"),
        "warehouse_id",
        F.concat(F.lit("SKU"), _int_between(seed, rid, "sku", 1000, 9999).cast("string")).alias("sku_id"),
        F.concat(F.lit("Item "), cat, F.lit(" "), _int_between(seed, rid, "name", 10, 99).cast("string")).alias("sku_name"),
        cat.alias("category"),
        _int_between(seed, rid, "quantity", 0, 200).alias("quantity"),
        F.round(_uniform(seed, rid, "unit_weight", 0.1, 20.0), 2).cast("decimal(6,2)").alias("unit_weight_kg"),
        F.date_sub(F.lit(as_of), _int_between(seed, rid, "updated", 0, 90)).alias("last_updated"),
        _int_between(seed, rid, "days", 1, 180).alias("days_in_stock"),
    )


# Sampling fractions for incidents, per stratum, from a base rate.
def exception_fractions(rate: float = 0.08) -> dict[str, float]:
    return {"troubled": round(rate + 0.05, 10), "delivered": round(rate * 0.3, 10)}


def exception_strata(status: Column) -> Column:
    return (
        F.when(status.isin("Delayed", "Lost", "RTO"), F.lit("troubled"))
        .when(status == F.lit("Delivered"), F.lit("delivered"))
    )


def stratified_exception_sample(shipments: DataFrame, rate: float = 0.08, seed: int = 42) -> DataFrame:
    """Exact-size samples of troubled and of delivered shipments that will receive incidents."""
    return stratified_sample(
        shipments.select("shipment_id", "status"), exception_strata(F.col("status")),
        exception_fractions(rate), "shipment_id", seed,
    ).select("shipment_id", "stratum")


def gen_exceptions(shipments: DataFrame, rate: float = 0.08, seed: int = 42) -> DataFrame:
    """One incident per sampled shipment; 70% resolved; loss only for Lost or Delayed shipments."""
    from cargoflow.operators.ranking import global_index

    sample = stratified_exception_sample(shipments, rate, seed)
    picked = shipments.select("shipment_id", "shipment_date", "status").join(sample, "shipment_id")
    numbered = global_index(picked, [F.col("stratum").desc(), F.col("shipment_id")], name="exception_id")
    rid = F.xxhash64(F.col("shipment_id"))
    reported = F.date_add(F.col("shipment_date"), _int_between(seed, rid, "report", 1, 5))
    resolved = _u(seed, rid, "resolved") < F.lit(0.70)
    return numbered.select(
        F.col("exception_id").cast("long"), "shipment_id",
        _choice(seed, rid, "type", EXCEPTION_TYPES).alias("exception_type"),
        reported.alias("reported_date"),
        F.when(resolved, _choice(seed, rid, "resolution", RESOLUTIONS)).alias("resolution"),
        F.when(resolved, F.date_add(reported, _int_between(seed, rid, "resolve_days", 1, 10))).alias("resolution_date"),
        F.when(F.col("status").isin("Lost", "Delayed"), F.round(_uniform(seed, rid, "loss", 100, 8000), 2))
        .otherwise(F.lit(0)).cast("decimal(10,2)").alias("loss_amount"),
    )
