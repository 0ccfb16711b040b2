"""Cleaning edge cases on rows built here (values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cargoflow.plans.cleaning import clean_inventory, clean_shipments, clean_warehouses, cleaning_report
from cargoflow.sources.schemas import INVENTORY, SHIPMENTS, WAREHOUSES

D = dt.date


def _ship(sid, date, status="Delivered", weight="1.00", cost="10.00", attempts=1, actual=D(2024, 1, 5),
          origin="A", dest="B"):
    return (sid, "WH001", "CAR001", "VEH0000001", origin, dest, "123456", date, D(2024, 1, 4), actual, status,
            Decimal(weight) if weight is not None else None, Decimal("5.00"),
            Decimal(cost) if cost is not None else None, False, Decimal("0.00"), False, attempts)


def _ordered(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("_src_seq", F.monotonically_increasing_id())


def test_dedup_runs_before_the_null_filter(spark):
    rows = [
        _ship("S1", None),                       # first S1 lacks a date: dropped, not replaced
        _ship("S1", D(2024, 1, 1)),
        _ship("S2", D(2024, 1, 1), weight="0.00", cost="-5.00", attempts=9),
        _ship("S2", D(2024, 1, 2)),
        _ship(None, D(2024, 1, 1)),
        _ship("S3", D(2024, 1, 1), weight=None, attempts=None, actual=None),
    ]
    out = {r["shipment_id"]: r for r in clean_shipments(_ordered(spark, rows, SHIPMENTS).coalesce(1)).collect()}
    assert set(out) == {"S2", "S3"}
    s2 = out["S2"]
    assert s2["weight_kg"] == Decimal("0.10") and s2["shipping_cost"] == Decimal("0.00") and s2["attempt_count"] == 5
    assert s2["shipment_date"] == D(2024, 1, 1) and s2["cost_per_kg"] == 0.0
    assert s2["delay_days"] == 1 and s2["is_on_time"] is False
    s3 = out["S3"]
    assert s3["weight_kg"] is None and s3["attempt_count"] is None and s3["cost_per_kg"] is None
    assert s3["is_on_time"] is False and s3["delay_days"] is None
    assert s3["shipment_month"] == "2024-01" and s3["shipment_quarter"] == "2024Q1"


def test_early_delivery_has_zero_delay(spark):
    rows = [_ship("S1", D(2024, 1, 1), actual=D(2024, 1, 3))]
    r = clean_shipments(_ordered(spark, rows, SHIPMENTS)).collect()[0]
    assert r["delay_days"] == 0 and r["is_on_time"] is True and r["actual_transit_days"] == 2


def test_warehouse_clamps_and_uncapped_utilisation(spark):
    rows = [
        ("WH1", "n", "c", "s", "012345", 0, 50, "m", True),
        ("WH1", "n", "c", "s", "012345", 100, 10, "m", True),
        ("WH2", "n", "c", "s", None, 200, -5, None, None),
        ("WH3", "n", "c", None, "1234567", None, 300, "m", True),
        ("WH4", "n", "c", "s", "12345", 300, 301, "m", True),
    ]
    out = {r["warehouse_id"]: r for r in clean_warehouses(_ordered(spark, rows, WAREHOUSES)).collect()}
    assert out["WH1"]["total_capacity"] == 1 and out["WH1"]["utilisation_pct"] == 5000.0
    assert out["WH2"]["current_stock"] == 0 and out["WH2"]["utilisation_pct"] == 0.0
    assert out["WH3"]["total_capacity"] is None and out["WH3"]["utilisation_pct"] is None
    assert out["WH4"]["utilisation_pct"] == 100.33


def test_inventory_flags_and_report(spark):
    rows = [
        (1, "WH1", "SKU1", "x", "Books", -4, Decimal("0.00"), D(2025, 12, 1), 91),
        (1, "WH1", "SKU1", "x", "Books", 7, Decimal("1.00"), D(2025, 12, 1), 5),
        (2, "WH1", "SKU2", "y", "books ", 3, None, None, None),
        (3, None, None, None, None, None, Decimal("2.00"), None, -3),
    ]
    inv = clean_inventory(_ordered(spark, rows, INVENTORY).coalesce(1))
    out = {r["inventory_id"]: r for r in inv.collect()}
    assert out[1]["quantity"] == 0 and out[1]["unit_weight_kg"] == Decimal("0.01") and out[1]["is_slow_moving"]
    assert out[2]["is_slow_moving"] is False and out[3]["days_in_stock"] == 0
    ships = clean_shipments(_ordered(spark, [_ship("S1", D(2024, 1, 1)), _ship("S2", D(2024, 1, 1), actual=None),
                                             _ship("S3", D(2024, 1, 1), actual=D(2024, 1, 1))], SHIPMENTS))
    rep = cleaning_report(ships, inv).collect()[0]
    assert (rep["shipment_rows"], rep["on_time_pct"], rep["inventory_rows"], rep["slow_moving_rows"]) == (3, 33.3, 3, 1)


def test_parse_dates_keeps_missing_and_rejects_malformed(spark):
    import pytest

    from cargoflow.plans.cleaning import parse_dates

    ok = parse_dates(spark.createDataFrame([("2024-02-29",), (None,)], "d string"), ["d"]).collect()
    assert [r[0] for r in ok] == [D(2024, 2, 29), None]
    bad = parse_dates(spark.createDataFrame([("2024-13-45",)], "d string"), ["d"])
    with pytest.raises(Exception):
        bad.collect()
