"""Time measures and slicers of the dashboard model on rows built here (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cargoflow.plans import measures as M
from cargoflow.plans.model import Slicers, StarModel, date_dimension, evaluate, mom_growth, rolling_otd
from cargoflow.sources.schemas import CARRIERS, DELIVERY_EXCEPTIONS, INVENTORY, VEHICLES, WAREHOUSES

D = dt.date


def _model(spark, shipments):
    cols = "shipment_id string, carrier_id string, vehicle_id string, destination_city string, " \
           "shipment_date date, status string, is_on_time boolean, actual_transit_days int, attempt_count int, " \
           "shipping_cost decimal(10,2), weight_kg decimal(8,2)"
    s = spark.createDataFrame(shipments, cols)
    carriers = spark.createDataFrame([("C1", "n1", "Own Fleet", None, None, None, True),
                                      ("C2", "n2", "Third Party", None, None, None, True)], CARRIERS)
    vehicles = spark.createDataFrame([("V1", "C1", "Bike", None, None, "x", True)], VEHICLES)
    warehouses = spark.createDataFrame([], WAREHOUSES).withColumn("utilisation_pct", F.lit(None).cast("double"))
    inventory = spark.createDataFrame([], INVENTORY)
    exceptions = spark.createDataFrame([("1", "S1"), ("2", "S1")], "e string, shipment_id string").select(
        F.col("e").cast("long").alias("exception_id"), "shipment_id", F.lit("Lost").alias("exception_type"),
        F.lit(None).cast("date").alias("reported_date"), F.lit(None).cast("string").alias("resolution"),
        F.lit(None).cast("date").alias("resolution_date"), F.lit(10).cast("decimal(10,2)").alias("loss_amount"))
    assert exceptions.schema.simpleString() == DELIVERY_EXCEPTIONS.simpleString()
    return StarModel(s, carriers, vehicles, warehouses, inventory, exceptions)


def _row(i, month_day, status="Delivered", on_time=True, carrier="C1"):
    return (f"S{i}", carrier, "V1", "X", month_day, status, on_time, 2, 1, Decimal("10.00"), Decimal("2.00"))


def test_mom_growth_counts_empty_months_and_uses_zero_without_a_previous_month(spark):
    rows = [_row(i, D(2024, 1, 5)) for i in range(10)] + [_row(100 + i, D(2024, 3, 5)) for i in range(5)]
    got = [(r["month"], r["total_shipments"], r["prev_month_shipments"], r["mom_growth_pct"])
           for r in mom_growth(_model(spark, rows)).orderBy("month").collect()]
    assert got == [(D(2024, 1, 1), 10, 0, 0.0), (D(2024, 2, 1), 0, 10, -100.0), (D(2024, 3, 1), 5, 0, 0.0)]


def test_rolling_otd_pools_counts_over_three_calendar_months(spark):
    rows = [_row(1, D(2024, 1, 31))]
    rows += [_row(10 + i, D(2024, 2, 1), on_time=False) for i in range(3)]
    rows += [_row(20, D(2024, 3, 15))] + [_row(21 + i, D(2024, 3, 15), on_time=False) for i in range(3)]
    got = {r["month"]: r["rolling_otd_pct"] for r in rolling_otd(_model(spark, rows)).collect()}
    assert got[D(2024, 1, 1)] == 100.0 and got[D(2024, 2, 1)] == 25.0 and got[D(2024, 3, 1)] == 25.0


def test_date_slicer_selects_months_but_the_previous_month_is_still_read(spark):
    rows = [_row(i, D(2024, 1, 5)) for i in range(4)] + [_row(10 + i, D(2024, 2, 5)) for i in range(6)]
    out = mom_growth(_model(spark, rows), slicers=Slicers(date_from=D(2024, 2, 1))).collect()
    assert [(r["month"], r["prev_month_shipments"], r["mom_growth_pct"]) for r in out] == [(D(2024, 2, 1), 4, 50.0)]


def test_evaluate_keeps_grains_apart(spark):
    rows = [_row(1, D(2024, 1, 5)), _row(2, D(2024, 1, 6), status="RTO", carrier="C2")]
    out = evaluate(_model(spark, rows), ["total_shipments", "rto_rate_pct", "total_exception_loss"],
                   by=["carrier_type"]).collect()
    got = {r["carrier_type"]: (r["total_shipments"], r["rto_rate_pct"], r["total_exception_loss"]) for r in out}
    assert got["Own Fleet"][0] == 1 and float(got["Own Fleet"][2]) == 20.0
    assert got["Third Party"] == (1, 100.0, None)
    sliced = evaluate(_model(spark, rows), ["total_shipments"], slicers=Slicers(carrier_types=("Third Party",)))
    assert sliced.collect()[0][0] == 1


def test_all_measures_evaluate_per_month(spark):
    rows = [_row(1, D(2024, 1, 5)), _row(2, D(2024, 2, 6), status="RTO")]
    out = evaluate(_model(spark, rows), M.ALL_MEASURES, by=["month"]).orderBy("month").collect()
    assert len(out) == 2 and out[1]["mom_growth_pct"] == 0.0 and out[1]["rolling_otd_pct"] == 100.0


def test_date_dimension_has_one_row_per_day(spark):
    d = date_dimension(spark, D(2024, 2, 27), D(2024, 3, 1)).collect()
    assert [r["date"] for r in d] == [D(2024, 2, 27), D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 1)]
    assert d[0]["day_name"] == "Tuesday" and d[0]["quarter"] == 1


def test_dashboard_datasets_follow_slicers(spark, sf0001):
    from cargoflow import queries as q
    from cargoflow.plans.dashboards import build_datasets

    clean = {
        "shipments_clean": q.clean_shipments(spark, sf0001), "carriers_clean": q.clean_carriers(spark, sf0001),
        "vehicles_clean": q.clean_vehicles(spark, sf0001), "warehouses_clean": q.clean_warehouses(spark, sf0001),
        "inventory_clean": q.clean_inventory(spark, sf0001),
        "exceptions_clean": spark.read.parquet(f"{sf0001}/delivery_exceptions.parquet"),
    }
    sliced = build_datasets(clean, Slicers(carriers=("CAR007",), date_from=D(2025, 1, 1)))
    expected = clean["shipments_clean"].where((F.col("carrier_id") == "CAR007") & (F.col("shipment_date") >= D(2025, 1, 1)))
    assert sliced["operations_kpis"].first()["total_shipments"] == expected.count()
    exc = clean["exceptions_clean"].join(expected.select("shipment_id"), "shipment_id", "left_semi").count()
    assert sliced["exception_kpis"].first()["total_exceptions"] == exc


def test_rolling_window_anchors():
    from cargoflow.plans.model import rolling_window

    assert rolling_window(D(2024, 4, 30)) == (D(2024, 2, 1), D(2024, 4, 30))
    assert rolling_window(D(2024, 4, 15)) == (D(2024, 1, 16), D(2024, 4, 15))
    assert rolling_window(D(2024, 5, 31)) == (D(2024, 3, 1), D(2024, 5, 31))
    assert rolling_window(D(2024, 5, 30)) == (D(2024, 2, 29) + dt.timedelta(days=1), D(2024, 5, 30))
    assert rolling_window(D(2025, 2, 10)) == (D(2024, 11, 11), D(2025, 2, 10))


def test_rolling_otd_at_month_end_excludes_the_day_before_the_window(spark):
    from cargoflow.plans.model import rolling_otd_at

    rows = [_row(1, D(2024, 1, 31), on_time=False), _row(2, D(2024, 2, 1)), _row(3, D(2024, 4, 30))]
    got = rolling_otd_at(_model(spark, rows), D(2024, 4, 30)).first()
    assert (got["delivered"], got["on_time"], got["rolling_otd_pct"]) == (2, 2, 100.0)
