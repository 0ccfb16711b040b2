"""Ready-to-run jobs: each reads the raw tables under ``data_dir`` and returns its result.

These are the entry points a scheduler calls. They read tables with their
declared schemas (``sources.tables``), apply the acceptance rule the job
needs (loaded tables for analyses and views, cleaned tables for dashboards
and insights) and return a DataFrame. Jobs that store results or stream
keep their state under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.operators.dedup import distinct_copies
from cargoflow.plans import (
    aggregates, analyses, assortment, cleaning, dashboards, insights, load_planning, loading, model, profiling, risk, runs, tracking, views,
)
from cargoflow.sources import storage, synth
from cargoflow.sources.schemas import KEYS
from cargoflow.sources.tables import drop_order, read_table

AS_OF = dt.date(2025, 12, 31)


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in KEYS}


def _loaded(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return loading.loaded(read_table(spark, data_dir, table), table)


def _exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_order(read_table(spark, data_dir, "delivery_exceptions"))


def _clean(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    cleaner = {
        "shipments": cleaning.clean_shipments, "warehouses": cleaning.clean_warehouses,
        "inventory": cleaning.clean_inventory, "carriers": cleaning.clean_carriers,
        "vehicles": cleaning.clean_vehicles,
    }[table]
    return cleaner(read_table(spark, data_dir, table))


def loaded_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = {t: _loaded(spark, data_dir, t) for t in KEYS}
    tables["delivery_exceptions"] = distinct_copies(read_table(spark, data_dir, "delivery_exceptions"),
                                                    "exception_id")
    return tables


# Analyses over loaded tables.

def monthly_on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_on_time_delivery(_loaded(spark, data_dir, "shipments"))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.carrier_performance(_loaded(spark, data_dir, "carriers"), _loaded(spark, data_dir, "shipments"))


def warehouse_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.warehouse_utilisation(_loaded(spark, data_dir, "warehouses"), _loaded(spark, data_dir, "inventory"))


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.city_performance(_loaded(spark, data_dir, "shipments"))


def vehicle_type_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.vehicle_type_cost(_loaded(spark, data_dir, "shipments"), _loaded(spark, data_dir, "vehicles"))


def exception_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.exception_analysis(distinct_copies(read_table(spark, data_dir, "delivery_exceptions"),
                                                       "exception_id"))


def delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delay_quartiles(_loaded(spark, data_dir, "shipments"))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_volume(_loaded(spark, data_dir, "shipments"))


def first_attempt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.first_attempt_rate(_loaded(spark, data_dir, "shipments"))


def payment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.payment_performance(_loaded(spark, data_dir, "shipments"))


# Views over loaded tables.

def shipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.shipment_summary(
        _loaded(spark, data_dir, "shipments"), _loaded(spark, data_dir, "carriers"),
        _loaded(spark, data_dir, "vehicles"), _loaded(spark, data_dir, "warehouses"),
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.carrier_scorecard(_loaded(spark, data_dir, "carriers"), _loaded(spark, data_dir, "shipments"))


def warehouse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.warehouse_health(
        _loaded(spark, data_dir, "warehouses"), _loaded(spark, data_dir, "inventory"),
        _loaded(spark, data_dir, "shipments"), as_of=AS_OF,
    )


# Cleaning.

def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "shipments")


def clean_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "warehouses")


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "inventory")


def clean_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "carriers")


def clean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "vehicles")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_report(_clean(spark, data_dir, "shipments"), _clean(spark, data_dir, "inventory"))


def clean_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    out = storage.job_folder(spark, "clean_all_tables", data_dir)
    return runs.clean_all_tables(raw_tables(spark, data_dir), out)


def clean_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean what has arrived since the last run; row counts of the whole cleaned tables."""
    return runs.clean_new_exports(spark, storage.job_folder(spark, "clean_new_exports", data_dir), data_dir)


# Loading and data quality.

def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.store_loaded_tables(spark, raw_tables(spark, data_dir), data_dir)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.constraint_violations(raw_tables(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.orphan_references(raw_tables(spark, data_dir))


def number_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.number_exceptions(read_table(spark, data_dir, "delivery_exceptions"))


def shipment_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from cargoflow.plans.upsert import merge_into_state

    batch = read_table(spark, data_dir, "shipments").where(F.col("shipment_id").isNotNull())
    state_dir = storage.job_folder(spark, "shipment_current_state", data_dir, keeps_state=True)
    return merge_into_state(batch, state_dir, key="shipment_id",
                            batch_name=storage.input_version(spark, data_dir, "shipments"))


# Jobs.

def analysis_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables once (as load_raw_tables stores them), then run the ten analyses."""
    out = storage.job_folder(spark, "analysis_suite_run", data_dir, storage.input_version(spark, data_dir, *KEYS))
    tables = loading.ensure_loaded(raw_tables(spark, data_dir), f"{out}/loaded")
    return runs.analysis_suite_run(tables, f"{out}/results")


def dashboard_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    out = storage.job_folder(spark, "dashboard_refresh_run", data_dir, storage.input_version(spark, data_dir, *KEYS))
    return runs.dashboard_refresh_run(raw_tables(spark, data_dir), out)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reporting model and count what its links reach."""
    return runs.star_schema_build(raw_tables(spark, data_dir), storage.job_folder(spark, "star_schema_build", data_dir))


def kpis_by_weekday_and_hub_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery, revenue and loss figures by calendar attributes and by the state of the dispatching warehouse."""
    star = model.star_model(cleaning.clean_tables(raw_tables(spark, data_dir)))
    measures = ("total_shipments", "delivered_shipments", "otd_pct", "rto_rate_pct", "avg_transit_days",
                "total_revenue", "total_exception_loss")
    by = ("year", "calendar_quarter", "day_name", "warehouse_state")
    return model.evaluate(star, measures, by).withColumnRenamed("calendar_quarter", "quarter")


# Dashboard datasets over cleaned tables.

def operations_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.operations_kpis(_clean(spark, data_dir, "shipments"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.monthly_trend(_clean(spark, data_dir, "shipments"))


def city_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.city_delivery_rate(_clean(spark, data_dir, "shipments"))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.status_breakdown(_clean(spark, data_dir, "shipments"))


def carrier_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.carrier_dashboard(_clean(spark, data_dir, "shipments"), _clean(spark, data_dir, "carriers"))


def warehouse_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.warehouse_kpis(_clean(spark, data_dir, "warehouses"), _clean(spark, data_dir, "inventory"))


def utilisation_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.utilisation_bars(_clean(spark, data_dir, "warehouses"))


def inventory_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.inventory_by_category(_clean(spark, data_dir, "inventory"))


def top_slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.top_slow_movers(_clean(spark, data_dir, "inventory"))


def fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.fleet_utilisation(_clean(spark, data_dir, "vehicles"))


def exception_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.exception_kpis(_exceptions(spark, data_dir))


def exceptions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.exceptions_by_type(_exceptions(spark, data_dir))


def monthly_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.monthly_exceptions(_exceptions(spark, data_dir))


def unresolved_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.unresolved_exceptions(_exceptions(spark, data_dir), _clean(spark, data_dir, "shipments"))


# Semantic model and measures.

def _model(spark: SparkSession, data_dir: str) -> model.StarModel:
    return model.StarModel(
        shipments=_clean(spark, data_dir, "shipments"), carriers=_clean(spark, data_dir, "carriers"),
        vehicles=_clean(spark, data_dir, "vehicles"), warehouses=_clean(spark, data_dir, "warehouses"),
        inventory=_clean(spark, data_dir, "inventory"), exceptions=_exceptions(spark, data_dir),
    )


def measure_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen measures per month and carrier type, unsliced."""
    from cargoflow.plans.measures import ALL_MEASURES

    return model.evaluate(_model(spark, data_dir), ALL_MEASURES, by=["month", "carrier_type"])


def kpi_aggregates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take new exports into the stored daily figures, and return these."""
    root = storage.job_folder(spark, "kpi_aggregates", data_dir, keeps_state=True)
    return aggregates.daily_figures(aggregates.refresh(spark, root, data_dir))


def shipments_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.mom_growth(_model(spark, data_dir))


def rolling_otd_three_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.rolling_otd(_model(spark, data_dir))


def first_attempt_pct_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.first_attempt_pct_by_city(_clean(spark, data_dir, "shipments"))


def cost_per_kg_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cost_per_kg_by_vehicle_type(_clean(spark, data_dir, "shipments"),
                                                _clean(spark, data_dir, "vehicles"))


def exception_loss_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.exception_loss_by_carrier(_clean(spark, data_dir, "shipments"), _exceptions(spark, data_dir))


# Business questions.

def otd_by_city_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.otd_by_city_carrier(_clean(spark, data_dir, "shipments"))


def idle_inventory_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.idle_inventory_ranking(_clean(spark, data_dir, "inventory"))


def delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.delay_correlation(_clean(spark, data_dir, "shipments"))


def delay_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.delay_factor_regression(_clean(spark, data_dir, "shipments"))


def route_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.route_cost(_clean(spark, data_dir, "shipments"), _clean(spark, data_dir, "vehicles"))


def damage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.damage_rate(_clean(spark, data_dir, "shipments"), _exceptions(spark, data_dir))


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.approx_transit_percentiles(_clean(spark, data_dir, "shipments"))


def approx_distinct_skus_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.approx_distinct_skus_by_warehouse(_clean(spark, data_dir, "inventory"))


# Tracking scans.

def stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.stage_bottlenecks(read_table(spark, data_dir, "shipment_events"))


def scan_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps over everything that has arrived (the same answer a stream reaches at the end)."""
    return tracking.scan_gap_alerts(read_table(spark, data_dir, "shipment_events", with_order=False))


def late_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late scans over everything that has arrived; arrival order is the event id."""
    return tracking.late_scans(read_table(spark, data_dir, "shipment_events", with_order=False))


def event_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.event_status_mismatch(_loaded(spark, data_dir, "shipments"),
                                          read_table(spark, data_dir, "shipment_events"))


def dedup_tracking_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from cargoflow.streaming.tracking_streams import run_dedup

    return run_dedup(spark, data_dir)


def tracking_latest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from cargoflow.streaming.tracking_streams import run_latest_status

    return run_latest_status(spark, data_dir)


def scan_counts_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from cargoflow.streaming.tracking_streams import run_hourly_counts

    return run_hourly_counts(spark, data_dir)


def silent_shipments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished shipments without a scan for over 48 hours, from alerts raised and withdrawn as scans arrive."""
    from cargoflow.streaming.tracking_streams import run_silence_alerts

    return run_silence_alerts(spark, data_dir)


# Synthesis, sized by and drawn from the given tables.

def stratified_exception_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.stratified_exception_sample(_loaded(spark, data_dir, "shipments"))


def synth_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _clean(spark, data_dir, "warehouses").where(F.col("city").isNotNull())
    return synth.gen_warehouses(spark, w.select("city", "state"), w.count())


def synth_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = _clean(spark, data_dir, "warehouses").where(F.col("city").isNotNull()).select("city")
    return synth.gen_carriers(spark, cities, _clean(spark, data_dir, "carriers").count())


def synth_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = _clean(spark, data_dir, "warehouses").where(F.col("city").isNotNull()).select("city")
    carriers = _clean(spark, data_dir, "carriers")
    return synth.gen_vehicles(spark, carriers, cities, _clean(spark, data_dir, "vehicles").count())


def synth_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _clean(spark, data_dir, "warehouses").where(F.col("city").isNotNull())
    n = read_table(spark, data_dir, "shipments", with_order=False).count()
    return synth.gen_shipments(spark, w, _clean(spark, data_dir, "carriers"), _clean(spark, data_dir, "vehicles"),
                               n, AS_OF)


def synth_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _clean(spark, data_dir, "warehouses")
    return synth.gen_inventory(w, AS_OF, per_warehouse=30)


def synth_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.gen_exceptions(_loaded(spark, data_dir, "shipments"))


def cod_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cod_reconciliation(_clean(spark, data_dir, "shipments"))


def journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.journey_times(_loaded(spark, data_dir, "shipments"),
                                  read_table(spark, data_dir, "shipment_events"))


def hub_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.hub_dwell_times(read_table(spark, data_dir, "shipment_events", with_order=False))


# Planning and exploration.

def open_shipments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_planning.open_shipments_daily(_clean(spark, data_dir, "shipments"))


def vehicle_overloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_planning.vehicle_overloads(_clean(spark, data_dir, "shipments"), _clean(spark, data_dir, "vehicles"))


def shipments_outside_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_planning.shipments_outside_coverage(_clean(spark, data_dir, "shipments"),
                                                    _clean(spark, data_dir, "carriers"))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    storage.checkpoint_root(spark)
    return risk.late_delivery_risk(_clean(spark, data_dir, "shipments"), _clean(spark, data_dir, "vehicles"))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every column of the six cleaned tables."""
    return profiling.summary_statistics(cleaning.clean_tables(raw_tables(spark, data_dir)))


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.shipment_milestones(_loaded(spark, data_dir, "shipments"), read_table(spark, data_dir, "shipment_events"))


def dispatch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_planning.dispatch_forecast(_clean(spark, data_dir, "shipments"))


def vehicle_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_planning.vehicle_load_plan(_clean(spark, data_dir, "shipments"), _clean(spark, data_dir, "vehicles"))


def assortment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per city, state and network, from bitmaps that are stored once per version of the inventory."""
    path = storage.job_folder(spark, "item_bitmaps", data_dir, storage.input_version(spark, data_dir, "inventory"))
    bitmaps = assortment.store_item_bitmaps(_loaded(spark, data_dir, "inventory"), path)
    return assortment.assortment_by_region(_loaded(spark, data_dir, "warehouses"), bitmaps)
