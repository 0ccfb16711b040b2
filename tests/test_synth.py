"""Synthetic tables are valid, reproducible and independent of partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from cargoflow.plans.loading import constraint_violations, orphan_references
from cargoflow.sources import synth
from cargoflow.sources.tables import ORDER_COLUMNS


def _cities(spark):
    rows = [("Alpha", "S1"), ("Beta", "S1"), ("Gamma", "S2"), ("Delta", "S3"), ("Eps", "S3")]
    return spark.createDataFrame(rows, "city string, state string")


def _tables(spark, partitions):
    as_of = dt.date(2025, 12, 31)
    w = synth.gen_warehouses(spark, _cities(spark), 7)
    c = synth.gen_carriers(spark, _cities(spark), 5)
    v = synth.gen_vehicles(spark, c, _cities(spark), 30)
    s = synth.gen_shipments(spark, w, c, v, 3000, as_of, partitions=partitions)
    i = synth.gen_inventory(w, as_of, per_warehouse=4)
    e = synth.gen_exceptions(s)
    return {"warehouses": w, "carriers": c, "vehicles": v, "shipments": s, "inventory": i,
            "delivery_exceptions": e}


def test_synthetic_tables_are_consistent_and_split_invariant(spark):
    a, b = _tables(spark, 2), _tables(spark, 11)
    for name in a:
        assert sorted(map(tuple, a[name].collect())) == sorted(map(tuple, b[name].collect())), name
    s = a["shipments"]
    assert s.where(F.col("origin_city") == F.col("destination_city")).count() == 0
    assert s.where(F.col("expected_delivery") <= F.col("shipment_date")).count() == 0
    late = s.where(F.col("status").isin("RTO", "Delayed") & (F.col("actual_delivery") <= F.col("expected_delivery")))
    assert late.count() == 0
    e = a["delivery_exceptions"]
    assert e.select("shipment_id").distinct().count() == e.count()
    assert e.where((F.col("loss_amount") > 0) & ~F.col("shipment_id").isin(
        [r[0] for r in s.where(F.col("status").isin("Lost", "Delayed")).select("shipment_id").collect()])).count() == 0
    raw = {k: v.withColumn(ORDER_COLUMNS[0], F.lit(0).cast("long")) for k, v in a.items()}
    raw["shipment_events"] = spark.createDataFrame(
        [], "event_id long, shipment_id string, event_time timestamp_ntz, event_type string, location string, notes string")
    assert orphan_references(raw).count() == 0
    assert constraint_violations(raw).where(F.col("rule") != "too_long").count() == 0


def test_status_mix_follows_weights(spark):
    s = _tables(spark, 4)["shipments"]
    share = {r["status"]: r["count"] / 3000 for r in s.groupBy("status").count().collect()}
    assert abs(share["Delivered"] - 0.74) < 0.04 and abs(share["Lost"] - 0.02) < 0.015
