"""Plan shape: work stays in the JVM, scans are pruned, nothing runs as a Cartesian product."""

import pytest

from cargoflow import queries as q

BATCH_JOBS = [
    "monthly_on_time_delivery", "carrier_performance", "warehouse_utilisation", "city_performance",
    "vehicle_type_cost", "exception_analysis", "monthly_volume", "first_attempt_rate", "payment_performance",
    "shipment_summary", "carrier_scorecard", "warehouse_health", "clean_shipments", "operations_kpis",
    "carrier_dashboard", "otd_by_city_carrier", "route_cost", "damage_rate", "event_status_mismatch",
    "rolling_otd_three_months", "shipments_mom_growth", "measure_evaluation", "constraint_violations",
    "orphan_references", "approx_transit_percentiles", "delay_correlation", "delay_factor_regression",
    "cod_reconciliation", "journey_times", "late_scans", "exception_analysis", "warehouse_kpis",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_or_cartesian_product(spark, sf0001, name):
    plan = _plan(getattr(q, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns_and_pushes_null_filters(spark, sf0001):
    plan = _plan(q.monthly_volume(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "destination_pincode" not in scan and "cod_amount" not in scan
    assert "IsNotNull(shipment_id)" in scan and "IsNotNull(shipment_date)" in scan


def test_first_rows_take_one_scan_and_are_picked_before_the_shuffle(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/shipments.parquet").repartition(3).write.parquet(f"{tmp_path}/shipments.parquet")
    plan = _plan(q.clean_shipments(spark, str(tmp_path)))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    # The plan is printed from the last step to the first.
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_scan_reports_never_read_the_notes_text(spark, sf0001):
    for name in ("late_scans", "event_status_mismatch", "journey_times"):
        plan = _plan(getattr(q, name)(spark, sf0001))
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "shipment_events" in line]
        assert scans and all("notes" not in line for line in scans), name

