"""Results on values and inputs that grow: large sums, new files, cut months, many cities."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cargoflow import queries as q
from cargoflow.plans import measures, model
from cargoflow.plans.analyses import mean_of_scaled, warehouse_utilisation
from cargoflow.sources import synth


def test_means_over_billions_of_shipments(spark):
    row = spark.sql("select 2500000000000000000000BD as total, 1000000000L as n")
    assert row.select(mean_of_scaled(F.col("total"), F.col("n"), 11)).first()[0] == 25.0


def test_stock_beyond_the_range_of_an_int_percentage(spark):
    hubs = spark.createDataFrame(
        [("W", "Hub", "A", 40_000_000, 30_000_000)],
        "warehouse_id string, warehouse_name string, city string, total_capacity int, current_stock int")
    stock = spark.createDataFrame([], "warehouse_id string, days_in_stock int")
    assert warehouse_utilisation(hubs, stock).first().utilisation_pct == 75.0


def test_new_shipment_files_reach_the_current_state(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/shipments.parquet").where("shipment_id is not null")
    source.limit(50).write.parquet(f"{tmp_path}/shipments.parquet")
    before = q.shipment_current_state(spark, str(tmp_path)).count()
    assert q.shipment_current_state(spark, str(tmp_path)).count() == before
    source.limit(1).withColumn("shipment_id", F.lit("NEW")).write.mode("append").parquet(f"{tmp_path}/shipments.parquet")
    assert q.shipment_current_state(spark, str(tmp_path)).where("shipment_id = 'NEW'").count() == 1


def _model(spark):
    """Four shipments in January, of which two on time, and two in early and one in late February."""
    days = [(1, 5, True), (1, 6, True), (1, 20, False), (1, 21, False), (2, 3, True), (2, 4, True), (2, 20, False)]
    shipments = spark.createDataFrame(
        [(f"S{i}", dt.date(2025, m, d), "Delivered", on_time) for i, (m, d, on_time) in enumerate(days)],
        "shipment_id string, shipment_date date, status string, is_on_time boolean")
    return model.StarModel(shipments, None, None, None, None, None)


def test_month_cut_by_the_date_slicer(spark):
    cut = model.Slicers(date_from=dt.date(2025, 2, 1), date_to=dt.date(2025, 2, 10))
    growth = model.mom_growth(_model(spark), slicers=cut).collect()
    assert [(r.total_shipments, r.prev_month_shipments, r.mom_growth_pct) for r in growth] == [(2, 4, -50.0)]


@pytest.mark.parametrize("end", [dt.date(2025, 2, 10), dt.date(2025, 2, 28), dt.date(2025, 3, 30), dt.date(2025, 3, 31), dt.date(2025, 5, 30)])
def test_rolling_rate_ends_with_the_date_slicer(spark, end):
    days = [dt.date(2024, 10, 15) + dt.timedelta(days=i) for i in range(240)]
    shipments = spark.createDataFrame(
        [(f"S{i}", d, "Delivered", i % 7 < 4) for i, d in enumerate(days)],
        "shipment_id string, shipment_date date, status string, is_on_time boolean")
    star = model.StarModel(shipments, None, None, None, None, None)
    cut = model.Slicers(date_from=dt.date(2025, 2, 1), date_to=end)
    last = model.rolling_otd(star, slicers=cut).orderBy("month").collect()[-1]
    whole = model.rolling_otd_at(star, end).first()
    assert (last.month, last.delivered_3m, last.on_time_3m) == (end.replace(day=1), whole.delivered, whole.on_time)
    # Months before the last one have whole months in their window.
    if end.month > 2:
        first = model.rolling_otd(star, slicers=cut).orderBy("month").first()
        assert (first.month, first.delivered_3m) == (dt.date(2025, 2, 1), 31 + 31 + 28)


def test_cost_per_kg_without_costs_or_weights(spark):
    rows = spark.createDataFrame([("a", None, 2.0), ("b", 5.0, None), ("c", 6.0, 2.0)], "k string, shipping_cost double, weight_kg double")
    assert dict(rows.groupBy("k").agg(measures.avg_cost_per_kg()).collect()) == {"a": None, "b": 0.0, "c": 3.0}


def test_each_city_gets_a_hub_before_any_gets_a_second(spark):
    cities = spark.createDataFrame([("A", None), ("A", "X"), ("B", "Y"), ("C", None)], "city string, state string")
    hubs = synth.gen_warehouses(spark, cities, 4).orderBy("warehouse_id").collect()
    assert [(h.city, h.state) for h in hubs] == [("A", "X"), ("B", "Y"), ("C", None), ("A", "X")]


def test_grouped_figures_add_up(spark, sf001):
    grouped = q.kpis_by_weekday_and_hub_state(spark, sf001)
    sums = grouped.agg(F.sum("total_shipments"), F.sum("total_revenue")).first()
    whole = q.clean_shipments(spark, sf001).agg(F.count("*"), F.sum("shipping_cost")).first()
    assert tuple(sums) == tuple(whole)
    assert grouped.columns[:4] == ["year", "quarter", "day_name", "warehouse_state"]
