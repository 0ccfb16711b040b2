"""Planning reports and risk scores on small rows made up for these tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cargoflow.plans import assortment, load_planning, profiling, risk


def test_a_shipment_is_open_until_delivery_and_overdue_after_its_date(spark):
    day = [None, *(dt.date(2024, 1, d) for d in range(1, 8))]
    rows = [("W", day[1], day[3], day[5], "Delivered"), (None, dt.date(2023, 12, 1), None, None, "In Transit"),
            ("W", day[2], day[3], None, "Lost")]
    shipments = spark.createDataFrame(
        rows, "warehouse_id string, shipment_date date, expected_delivery date, actual_delivery date, status string")
    found = {(r.warehouse_id, r.day.day): tuple(r)[2:] for r in
             load_planning.open_shipments_daily(shipments, day[1], day[6]).collect()}
    assert [found["W", d] for d in range(1, 7)] == [(1, 0, 1, 0), (0, 0, 1, 0), (0, 0, 1, 0), (0, 0, 1, 1), (0, 1, 0, 0), (0, 0, 0, 0)]
    assert [found[None, d] for d in range(1, 7)] == [(0, 0, 1, 0)] * 6


def test_statistics_of_empty_and_constant_columns(spark):
    tables = {"none": spark.createDataFrame([], "a int, b string"), "one": spark.createDataFrame([(7, None)], "a int, b string")}
    found = {(r.table_name, r.column_name): r for r in profiling.summary_statistics(tables).collect()}
    assert [found["none", c][2:5] for c in "ab"] == [(0, 0, 0), (0, 0, 0)]
    assert (found["one", "a"].median, found["one", "a"].stddev) == (7.0, None)
    assert (found["one", "b"].nulls, found["one", "b"].top_value) == (1, None)


def shipments_with(spark, is_late):
    draw = random.Random(3)
    rows = []
    for i in range(12_000):
        sent = dt.date(2025, 6, 1) + dt.timedelta(days=draw.randrange(180))
        row = {"carrier_id": f"C{draw.randrange(20)}", "vehicle_id": f"V{draw.randrange(40)}", "destination_city": f"T{draw.randrange(30)}",
               "planned_transit_days": draw.randrange(1, 8), "distance_km": float(draw.randrange(5, 2_000))}
        late = int(is_late(row, draw))
        rows.append((f"S{i}", sent, sent + dt.timedelta(days=3), "Delivered", late, "W", *row.values()))
    vehicles = spark.createDataFrame([(f"V{i}", f"kind {i % 4}") for i in range(40)], "vehicle_id string, vehicle_type string")
    return spark.createDataFrame(rows, (
        "shipment_id string, shipment_date date, actual_delivery date, status string, delay_days int, warehouse_id string, "
        "carrier_id string, vehicle_id string, destination_city string, planned_transit_days int, distance_km double")), vehicles


@pytest.mark.parametrize("is_late", [
    lambda r, _: r["carrier_id"] == "C3", lambda r, _: int(r["vehicle_id"][1:]) % 4 == 1, lambda r, _: r["distance_km"] > 700,
])
def test_late_deliveries_with_one_cause_are_foreseen(spark, is_late):
    scored = risk.late_delivery_risk(*shipments_with(spark, is_late)).collect()
    late, others = ([r.late_probability for r in scored if r.late is x] for x in (True, False))
    assert sum(late) / len(late) > 0.8 and sum(others) / len(others) < 0.2


def test_chance_delays_are_scored_near_their_share(spark):
    scored = risk.late_delivery_risk(*shipments_with(spark, lambda _, draw: draw.random() < 0.2)).collect()
    share = sum(r.late for r in scored) / len(scored)
    loss = -sum(math.log(r.late_probability if r.late else 1 - r.late_probability) for r in scored) / len(scored)
    assert loss <= -1.03 * (share * math.log(share) + (1 - share) * math.log(1 - share))


def test_scores_ignore_what_happens_after_dispatch(spark):
    shipments, vehicles = shipments_with(spark, lambda r, draw: draw.random() < 0.3)
    later = F.col("shipment_date") >= F.lit(risk.SCORED_FROM)
    changed = shipments.withColumn("status", F.when(later, "Lost").otherwise(F.col("status"))).withColumn(
        "actual_delivery", F.when(~later, F.col("actual_delivery")))
    before, after = ({r.shipment_id: r.late_probability for r in risk.late_delivery_risk(s, vehicles).collect()} for s in (shipments, changed))
    assert before.keys() == after.keys() and all(abs(before[k] - after[k]) < 1e-6 for k in before)
    nothing = risk.late_delivery_risk(shipments.where(later), vehicles)
    assert nothing.count() == len(before) and nothing.where("late_probability is not null").count() == 0


def test_loads_keep_to_capacities_and_spare_vehicles(spark):
    draw = random.Random(5)
    weights = [None, 0.1, 0.1, 0.1, 5.0, *(draw.randrange(10, 40_000) / 100 for _ in range(15)), 9_000.0]
    sent = [(f"S{i:05}", dt.date(2025, 1, 1 + draw.randrange(4)), draw.choice(["A", "A", "A", "B", "C", None]), draw.choice(weights)) for i in range(3_000)]
    fleet = [(f"V{i}", draw.choice("ABD"), draw.choice([None, 0.0, 20.0, 300.0, 1_000.0, 1_000.0, 7_000.0]), draw.random() < 0.9) for i in range(60)]
    shipments = spark.createDataFrame(sent, "shipment_id string, shipment_date date, carrier_id string, weight_kg double")
    vehicles = spark.createDataFrame(fleet, "vehicle_id string, carrier_id string, capacity_kg double, is_available boolean")
    plan = load_planning.vehicle_load_plan(
        shipments.withColumn("weight_kg", F.col("weight_kg").cast("decimal(8,2)")),
        vehicles.withColumn("capacity_kg", F.col("capacity_kg").cast("decimal(8,2)"))).collect()
    assert sorted((r.shipment_id, r.shipment_date, r.carrier_id) for r in plan) == sorted(s[:3] for s in sent)
    weight = {s[0]: round(100 * (s[3] or 0)) for s in sent}
    usable = {v: (c, round(100 * size)) for v, c, size, free in fleet if free and size is not None}
    load, used = {}, set()
    for r in plan:
        if r.vehicle_id:
            assert usable[r.vehicle_id][0] == r.carrier_id
            used.add((r.shipment_date, r.vehicle_id))
            load[r.shipment_date, r.vehicle_id] = load.get((r.shipment_date, r.vehicle_id), 0) + weight[r.shipment_id]

    def room(day, carrier, among=None):
        return [size - load.get((day, v), 0) for v, (c, size) in usable.items() if c == carrier and (among is None or (day, v) in among)]

    assert len(used) > 40 and any(r.vehicle_id is None and r.carrier_id == "A" for r in plan)
    assert all(x >= 0 for day, v in used for x in room(day, usable[v][0]))
    assert all(weight[r.shipment_id] > x for r in plan if r.vehicle_id is None for x in room(r.shipment_date, r.carrier_id))
    assert all(load[day, v] > x for day, v in used for x in room(day, usable[v][0], used - {(day, v)}))


def test_forecasts_follow_weekly_patterns_and_ignore_later_shipments(spark):
    first = dt.date(2025, 12, 1)
    patterns = {"many": [40, 35, 30, 30, 50, 5, 0], "one": [0, 0, 1, 0, 0, 0, 0], "five": [5, 0, 0, 0, 0, 0, 0]}
    rows = [(w, first - dt.timedelta(days=d)) for w, p in patterns.items() for d in range(1, 400) for _ in range(p[(first - dt.timedelta(days=d)).weekday()])]
    shipments = spark.createDataFrame([*rows, (None, dt.date(2025, 11, 3))], "warehouse_id string, shipment_date date")
    later = spark.createDataFrame([("many", dt.date(2025, 12, 2))] * 500 + [("new", dt.date(2025, 12, 2))], shipments.schema)
    found, more = ({(r.warehouse_id, r.day): r for r in load_planning.dispatch_forecast(s).collect()} for s in (shipments, shipments.union(later)))
    assert len(found) == 3 * 31 and found.keys() == more.keys()
    assert more["many", dt.date(2025, 12, 2)].actual_shipments == 500
    for (warehouse, day), r in found.items():
        wanted = patterns[warehouse][day.weekday()]
        assert abs(r.forecast_shipments - wanted) <= max(0.5, wanted / 10)
        assert r.forecast_shipments == more[warehouse, day].forecast_shipments


def test_items_of_any_warehouses_are_counted_once(spark):
    draw = random.Random(2)
    lines = [(draw.choice(["A", "B", "C", None]), draw.choice([None, f"item {draw.randrange(70_000)}"])) for _ in range(120_000)]
    inventory = spark.createDataFrame(lines, "warehouse_id string, sku_id string")
    bitmaps = assortment.item_bitmaps(inventory)
    for some in (["A"], ["A", "B"], ["A", "B", "C"]):
        chosen = F.col("warehouse_id").isin(some)
        found = assortment.distinct_items(bitmaps.where(chosen)).first()[0]
        assert found == len({s for w, s in lines if w in some and s})
    assert bitmaps.select("bucket").distinct().count() > 1
