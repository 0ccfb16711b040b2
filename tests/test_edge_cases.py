"""Worked edge cases: each KPI keeps the definition of its layer.

All rows are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cargoflow.plans import analyses, cleaning, dashboards, measures, views
from cargoflow.plans.model import StarModel, mom_growth, rolling_otd
from cargoflow.sources.schemas import CARRIERS, DELIVERY_EXCEPTIONS, INVENTORY, SHIPMENTS, VEHICLES, WAREHOUSES
from cargoflow.sources.tables import read_csv

D = dt.date
BASE = D(2024, 3, 1)


def ship(i, status="Delivered", ship_day=BASE, transit=2, late=0, actual=True, carrier="C1", city="X",
         weight="1.00", cost="10.00", attempts=1, is_cod=False, vehicle="V1", warehouse="W1", origin="O"):
    expected = ship_day + dt.timedelta(days=transit)
    act = expected + dt.timedelta(days=late) if actual else None
    def dec(v):
        return None if v is None else Decimal(v)

    return (f"S{i:03d}", warehouse, carrier, vehicle, origin, city, "123456", ship_day, expected, act, status,
            dec(weight), Decimal("10.00"), dec(cost), is_cod, Decimal("0.00"), False, attempts)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("_src_seq", F.monotonically_increasing_id())


def shipments(spark, rows):
    return frame(spark, rows, SHIPMENTS).coalesce(1)


def test_on_time_rate_divides_by_delivered_or_by_all(spark):
    rows = [ship(1), ship(2, late=1), ship(3, status="RTO", late=3), ship(4, status="In Transit", actual=False)]
    s = shipments(spark, rows)
    assert analyses.monthly_on_time_delivery(s).first()["otd_pct"] == 50.0
    assert analyses.carrier_performance(frame(spark, [("C1", "n", "Own Fleet", None, None, Decimal("4.0"), True)],
                                              CARRIERS), s).first()["otd_pct"] == 25.0
    assert dashboards.operations_kpis(cleaning.clean_shipments(s)).first()["otd_pct"] == 50.0


def test_first_attempt_rate_over_all_or_over_delivered(spark):
    rows = [ship(1), ship(2, attempts=2), ship(3, status="RTO", late=1), ship(4, status="RTO", late=1)]
    s = shipments(spark, rows)
    assert analyses.first_attempt_rate(s).first()["fadr_pct"] == 25.0
    assert cleaning.clean_shipments(s).agg(measures.first_attempt_pct()).first()[0] == 50.0


def test_cost_per_kg_mean_of_ratios_or_ratio_of_sums(spark):
    rows = [ship(1, cost="100.00", weight="1.00"), ship(2, cost="100.00", weight="4.00")]
    s = shipments(spark, rows)
    v = frame(spark, [("V1", "C1", "Bike", None, None, "x", True)], VEHICLES)
    assert analyses.vehicle_type_cost(s, v).first()["cost_per_kg"] == 62.5
    assert cleaning.clean_shipments(s).agg(measures.avg_cost_per_kg()).first()[0] == 40.0


def test_transit_over_any_status_or_delivered_only(spark):
    rows = [ship(1, transit=2), ship(2, status="RTO", transit=4, late=4)]
    s = shipments(spark, rows)
    carriers = frame(spark, [("C1", "n", "Own Fleet", None, None, Decimal("4.0"), True)], CARRIERS)
    assert analyses.carrier_performance(carriers, s).first()["avg_transit_days"] == 5.0
    assert analyses.city_performance(s).first()["avg_transit_days"] == 2.0
    assert cleaning.clean_shipments(s).agg(measures.avg_transit_days()).first()[0] == 2.0


def test_delay_signed_in_view_floored_in_cleaning_and_missing_dates(spark):
    rows = [ship(1, late=-2), ship(2, actual=False, status="In Transit")]
    s = shipments(spark, rows)
    c = frame(spark, [("C1", "n", "Own Fleet", None, None, Decimal("4.0"), True)], CARRIERS)
    v = frame(spark, [("V1", "C1", "Bike", None, None, "x", True)], VEHICLES)
    w = frame(spark, [("W1", "Hub", "X", "S", "123456", 100, 50, "m", True)], WAREHOUSES)
    view = {r["shipment_id"]: r for r in views.shipment_summary(s, c, v, w).collect()}
    assert view["S001"]["delay_days"] == -2 and view["S001"]["delivery_status"] == "On Time"
    assert view["S002"]["delay_days"] is None and view["S002"]["delivery_status"] == "Delayed"
    clean = {r["shipment_id"]: r for r in cleaning.clean_shipments(s).collect()}
    assert clean["S001"]["delay_days"] == 0
    assert clean["S002"]["is_on_time"] is False and clean["S002"]["delay_days"] is None


def test_weight_clamp_and_cost_per_kg(spark):
    rows = [ship(1, weight=None), ship(2, weight="0.00"), ship(3, weight="-1.00")]
    out = {r["shipment_id"]: r for r in cleaning.clean_shipments(shipments(spark, rows)).collect()}
    assert out["S001"]["weight_kg"] is None and out["S001"]["cost_per_kg"] is None
    assert out["S002"]["weight_kg"] == Decimal("0.10") and out["S002"]["cost_per_kg"] == 100.0
    assert out["S003"]["weight_kg"] == Decimal("0.10") and out["S003"]["cost_per_kg"] == 100.0


def test_first_row_lacking_origin_removes_the_id(spark):
    first = ship(1, origin=None)
    rows = [first, ship(1)]
    assert cleaning.clean_shipments(shipments(spark, rows)).count() == 0


def test_view_rounds_half_away_cleaning_half_even_on_the_double(spark):
    s = shipments(spark, [ship(1, cost="1.00", weight="8.00")])
    c = frame(spark, [("C1", "n", "Own Fleet", None, None, Decimal("4.0"), True)], CARRIERS)
    v = frame(spark, [("V1", "C1", "Bike", None, None, "x", True)], VEHICLES)
    w = frame(spark, [("W1", "Hub", "X", "S", "123456", 100, 50, "m", True)], WAREHOUSES)
    assert views.shipment_summary(s, c, v, w).first()["cost_per_kg"] == 0.13
    assert cleaning.clean_shipments(s).first()["cost_per_kg"] == 0.12


def test_mean_of_cents_is_not_rounded_twice(spark):
    rows = [ship(i, cost="0.01") for i in range(9999)] + [ship(10000 + i, cost="0.00") for i in range(10000)]
    assert analyses.monthly_volume(shipments(spark, rows)).first()["avg_cost_per_shipment"] == 0.0


def test_quartiles_of_equal_delays_fill_in_id_order(spark):
    rows = [ship(i, late=2) for i in range(6)]
    got = [(r["delay_quartile"], r["shipments"]) for r in analyses.delay_quartiles(shipments(spark, rows)).collect()]
    assert got == [(1, 2), (2, 2), (3, 1), (4, 1)]


def test_unit_over_count_and_thirty_day_window(spark):
    as_of = D(2025, 12, 31)
    w = frame(spark, [("W1", "Hub", "X", "S", "123456", 100, 50, "m", True)], WAREHOUSES)
    inv = frame(spark, [(1, "W1", "K1", "n", "Books", 10, Decimal("1.00"), as_of, 5),
                        (2, "W1", "K2", "n", "Books", 20, Decimal("1.00"), as_of, 7)], INVENTORY)
    days = [-31, -30, 1, 0]
    s = shipments(spark, [ship(i, ship_day=as_of + dt.timedelta(days=d)) for i, d in enumerate(days)])
    h = views.warehouse_health(w, inv, s, as_of=as_of).first()
    assert h["shipments_last_30d"] == 3 and h["total_sku_units"] == 90
    assert views.warehouse_health(w, inv, s, as_of=as_of, fan_out=False).first()["total_sku_units"] == 30
    s2 = shipments(spark, [ship(i, ship_day=as_of + dt.timedelta(days=d)) for i, d in enumerate([-31, -30, 1])])
    assert views.warehouse_health(w, inv, s2, as_of=as_of).first()["shipments_last_30d"] == 2


def test_idle_carrier_in_scorecard_only(spark):
    c = frame(spark, [("C1", "n", "Own Fleet", None, None, Decimal("4.0"), True),
                      ("C9", "idle", "Third Party", None, None, Decimal("3.5"), True)], CARRIERS)
    s = shipments(spark, [ship(1)])
    assert [r["carrier_name"] for r in analyses.carrier_performance(c, s).collect()] == ["n"]
    idle = {r["carrier_id"]: r for r in views.carrier_scorecard(c, s).collect()}["C9"]
    assert (idle["total_shipments"], idle["otd_pct"], idle["rto_rate_pct"]) == (0, 0.0, 0.0)
    assert idle["avg_transit_days"] is None and idle["avg_cost"] is None and idle["total_revenue"] is None


def test_bands_use_the_unrounded_ratio(spark):
    rows = [("A", 90, 100), ("B", 70, 100), ("C", 40, 100), ("D", 5, 0), ("E", 90004, 100000)]
    w = frame(spark, [(i, "n", "c", "s", "1", cap, st, "m", True) for i, st, cap in rows], WAREHOUSES)
    inv = frame(spark, [], INVENTORY)
    out = analyses.warehouse_utilisation(w, inv).collect()
    got = {r["warehouse_id"]: (r["utilisation_pct"], r["utilisation_band"]) for r in out}
    assert got == {"A": (90.0, "High"), "B": (70.0, "Moderate"), "C": (40.0, "Low"), "D": (None, "Low"),
                   "E": (90.0, "Overcrowded")}
    assert out[0]["warehouse_id"] == "D"
    # After cleaning, 90.004 % rounds to 90.00, which is not above 90.
    clean = cleaning.clean_warehouses(w).where(F.col("warehouse_id") == "E")
    assert clean.agg(measures.overcrowded_warehouses()).first()[0] == 0


def test_null_cod_is_prepaid(spark):
    rows = [ship(1, is_cod=None), ship(2, is_cod=True)]
    got = {r["payment_type"]: r["total_shipments"] for r in analyses.payment_performance(shipments(spark, rows)).collect()}
    assert got == {"Prepaid": 1, "COD": 1}


def test_resolved_without_date_counts_but_not_in_mean(spark):
    rows = [(1, "S1", "Lost", D(2024, 1, 1), "Refund Issued", None, Decimal("5.00")),
            (2, "S2", "Lost", D(2024, 1, 1), None, D(2024, 1, 5), Decimal("0.00"))]
    r = analyses.exception_analysis(spark.createDataFrame(rows, DELIVERY_EXCEPTIONS)).first()
    assert r["resolved"] == 1 and r["avg_resolution_days"] == 4.0 and r["avg_loss_amount"] == 2.5


def test_csv_keeps_leading_zeros_and_reads_whole_floats_as_integers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("pincode,attempt_count\n012345,3.0\n")
    r = read_csv(spark, folder, spark.createDataFrame([], "pincode string, attempt_count int").schema,
                 with_order=False).first()
    assert r["pincode"] == "012345" and r["attempt_count"] == 3


def test_slow_moving_boundary(spark):
    rows = [(i, "W1", "K", "n", "Books", 1, Decimal("1.00"), None, d) for i, d in enumerate([90, 91, None])]
    out = [r["is_slow_moving"] for r in cleaning.clean_inventory(frame(spark, rows, INVENTORY)).orderBy("inventory_id").collect()]
    assert out == [False, True, False]


def test_calendar_month_measures(spark):
    model = StarModel(
        cleaning.clean_shipments(shipments(spark, [ship(i, ship_day=D(2024, 1, 5)) for i in range(10)]
                                            + [ship(100 + i, ship_day=D(2024, 3, 5)) for i in range(5)])),
        None, None, None, None, None,
    )
    assert [r["mom_growth_pct"] for r in mom_growth(model).orderBy("month").collect()] == [0.0, -100.0, 0.0]
    rows = [ship(1, ship_day=D(2024, 1, 10))] + [ship(10 + i, ship_day=D(2024, 2, 10), late=1) for i in range(3)]
    rows += [ship(20, ship_day=D(2024, 3, 10))] + [ship(21 + i, ship_day=D(2024, 3, 10), late=1) for i in range(3)]
    model2 = StarModel(cleaning.clean_shipments(shipments(spark, rows)), None, None, None, None, None)
    assert [r["rolling_otd_pct"] for r in rolling_otd(model2).orderBy("month").collect()][-1] == 25.0


def test_fewer_late_shipments_than_quartiles(spark):
    rows = [ship(1, late=3), ship(2, late=1), ship(3)]
    got = [(r["delay_quartile"], r["min_delay"], r["shipments"])
           for r in analyses.delay_quartiles(shipments(spark, rows)).collect()]
    assert got == [(1, 1, 1), (2, 3, 1)]
    assert analyses.delay_quartiles(shipments(spark, [ship(1)])).count() == 0
