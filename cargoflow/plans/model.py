"""The dashboard's star model: measures evaluated per grouping under slicers.

Shipments are the central fact; carriers, vehicles and warehouses filter it
and exceptions hang off it. Slicers on a dimension reach the fact through a
semi-join, and reach exceptions through the filtered shipments, so a filter
always flows from dimension to fact. Each measure is aggregated at its own
grain and the per-grain results are joined on the grouping columns, which
never multiplies a fact row.

Time measures compare calendar months. A date slicer selects the months
reported and cuts their own figures; what they are compared with, the previous
month and the trailing window's beginning, may lie before it.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.functions.dates import month_start
from cargoflow.functions.numeric import div0
from cargoflow.plans import measures as M


@dataclass(frozen=True)
class Slicers:
    """Dashboard slicers; ``None`` means not sliced."""

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    cities: tuple[str, ...] | None = None
    carriers: tuple[str, ...] | None = None
    carrier_types: tuple[str, ...] | None = None
    vehicle_types: tuple[str, ...] | None = None


@dataclass
class StarModel:
    """Cleaned tables of the dashboard model."""

    shipments: DataFrame
    carriers: DataFrame
    vehicles: DataFrame
    warehouses: DataFrame
    inventory: DataFrame
    exceptions: DataFrame


def star_model(clean: dict[str, DataFrame]) -> StarModel:
    """Build the model from the tables the cleaning job produces."""
    return StarModel(
        shipments=clean["shipments_clean"], carriers=clean["carriers_clean"], vehicles=clean["vehicles_clean"],
        warehouses=clean["warehouses_clean"], inventory=clean["inventory_clean"],
        exceptions=clean["exceptions_clean"],
    )


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day with year, month, quarter, (ISO) week and day name."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.quarter("date").alias("quarter"), F.weekofyear("date").alias("week"),
        F.date_format("date", "EEEE").alias("day_name"),
    )


def with_month(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("month", month_start(F.col("shipment_date")))


def sliced_shipments(model: StarModel, slicers: Slicers, dates: bool = True) -> DataFrame:
    """Shipments under the slicers; ``dates=False`` leaves the date range open."""
    s = with_month(model.shipments)
    if dates and slicers.date_from is not None:
        s = s.where(F.col("shipment_date") >= F.lit(slicers.date_from))
    if dates and slicers.date_to is not None:
        s = s.where(F.col("shipment_date") <= F.lit(slicers.date_to))
    if slicers.cities is not None:
        s = s.where(F.col("destination_city").isin(list(slicers.cities)))
    if slicers.carriers is not None:
        s = s.where(F.col("carrier_id").isin(list(slicers.carriers)))
    if slicers.carrier_types is not None:
        keep = model.carriers.where(F.col("carrier_type").isin(list(slicers.carrier_types))).select("carrier_id")
        s = s.join(keep, "carrier_id", "left_semi")
    if slicers.vehicle_types is not None:
        keep = model.vehicles.where(F.col("vehicle_type").isin(list(slicers.vehicle_types))).select("vehicle_id")
        s = s.join(keep, "vehicle_id", "left_semi")
    return s


#: Attributes of the shipment date that figures can be grouped by.
CALENDAR = {
    "year": F.year, "calendar_quarter": F.quarter, "week": F.weekofyear,
    "day_name": lambda day: F.date_format(day, "EEEE"),
}
#: Attributes of the dispatching warehouse, and the warehouse columns that hold them.
WAREHOUSE = {"warehouse_name": "warehouse_name", "warehouse_city": "city", "warehouse_state": "state"}


def with_dimensions(s: DataFrame, model: StarModel, by: Sequence[str]) -> DataFrame:
    """Attach dimension attributes used for grouping (left joins, one row per shipment)."""
    if "carrier_type" in by or "carrier_name" in by:
        s = s.join(model.carriers.select("carrier_id", "carrier_type", "carrier_name"), "carrier_id", "left")
    if "vehicle_type" in by:
        s = s.join(model.vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
    if any(c in WAREHOUSE for c in by):
        hubs = model.warehouses.select("warehouse_id", *(F.col(c).alias(name) for name, c in WAREHOUSE.items() if name in by))
        s = s.join(hubs, "warehouse_id", "left")
    return s.withColumns({c: part(F.col("shipment_date")) for c, part in CALENDAR.items() if c in by})


def null_safe_join(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join on ``by`` (not empty) where NULL matches NULL; ``b`` adds its other columns."""
    renamed = b.select(*[F.col(c).alias(f"_key_{c}") for c in by], *[c for c in b.columns if c not in by])
    cond = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in by])
    return a.join(renamed, cond, "left").drop(*[f"_key_{c}" for c in by])


def countable(shipments: DataFrame, by: Sequence[str]) -> DataFrame:
    """What the time measures add up for each shipment: ``n`` shipments, ``delivered`` and ``on_time`` of them."""
    delivered = F.coalesce(F.col("status") == F.lit("Delivered"), F.lit(False))
    return shipments.select(
        *by, "shipment_date", "month", F.lit(1).alias("n"), delivered.cast("int").alias("delivered"),
        (delivered & F.coalesce("is_on_time", F.lit(False))).cast("int").alias("on_time"))


def mom_growth(model: StarModel, by: Sequence[str] = (), slicers: Slicers = Slicers()) -> DataFrame:
    """Shipments per month, the previous calendar month's count and the % change (0 without one).

    Months run without gaps from the first to the last month with shipments
    (per group); empty months count 0. Of a month that the date slicer cuts, only
    the days inside count, against the whole month before.
    """
    base = with_dimensions(sliced_shipments(model, slicers, dates=False), model, by)
    return growth_of_counts(countable(base, by), by, slicers)


def growth_of_counts(counts: DataFrame, by: Sequence[str], slicers: Slicers) -> DataFrame:
    """``mom_growth`` from counts of any grain up to a day, not yet cut by the date slicer."""
    inside = F.lit(True)
    if slicers.date_from is not None:
        inside = inside & (F.col("shipment_date") >= F.lit(slicers.date_from))
    if slicers.date_to is not None:
        inside = inside & (F.col("shipment_date") <= F.lit(slicers.date_to))
    monthly = counts.groupBy(*by, "month").agg(F.sum(F.when(inside, F.col("n"))).alias("total_shipments"), F.sum("n").alias("_whole"))
    spine = _month_spine(monthly, by)
    cur = null_safe_join(spine, monthly, [*by, "month"])
    prev = monthly.select(*by, F.add_months("month", 1).alias("month"), F.col("_whole").alias("_prev"))
    out = null_safe_join(cur, prev, [*by, "month"]).select(
        *by, "month",
        F.coalesce(F.col("total_shipments"), F.lit(0)).cast("long").alias("total_shipments"),
        F.coalesce(F.col("_prev"), F.lit(0)).cast("long").alias("prev_month_shipments"),
    )
    out = out.withColumn(
        "mom_growth_pct",
        div0(F.col("total_shipments") - F.col("prev_month_shipments"), F.col("prev_month_shipments")),
    )
    return _months_in_slicer(out, slicers)


def rolling_otd(model: StarModel, by: Sequence[str] = (), slicers: Slicers = Slicers(),
                months: int = 3) -> DataFrame:
    """On-time % of Delivered shipments over each month and the ``months - 1`` before it.

    Counts are pooled over the window, which may reach before the first month
    and before the date slicer. If the slicer ends inside a month, that month's
    window ends there too and is as long as ``rolling_window`` says.
    """
    base = with_dimensions(sliced_shipments(model, replace(slicers, date_from=None)), model, by)
    return rolling_of_counts(countable(base, by), by, slicers, months)


def rolling_of_counts(counts: DataFrame, by: Sequence[str], slicers: Slicers, months: int = 3) -> DataFrame:
    """``rolling_otd`` from counts of any grain up to a day, which end with the date slicer.

    Each monthly total is sent to the months whose window holds it, then
    summed: an equi-aggregation rather than a range join.
    """
    # The days of an earlier month that only the window of a month cut by the slicer reaches.
    reached = F.lit(False)
    if slicers.date_to is not None:
        start, end = rolling_window(slicers.date_to, months)
        if start.day > 1:
            reached = (F.col("month") == month_start(F.lit(start))) & (F.col("shipment_date") >= F.lit(start))
    monthly = counts.groupBy(*by, "month").agg(
        F.sum("delivered").alias("_d"), F.sum("on_time").alias("_o"),
        F.sum(F.when(reached, F.col("delivered"))).alias("_late_d"), F.sum(F.when(reached, F.col("on_time"))).alias("_late_o"))
    windows = [F.struct(F.add_months("month", k).alias("month"), F.col("_d").alias("d"), F.col("_o").alias("o")) for k in range(months)]
    windows.append(F.struct(F.add_months("month", months).alias("month"), F.col("_late_d").alias("d"), F.col("_late_o").alias("o")))
    windowed = monthly.select(*by, F.explode(F.array(*windows)).alias("_w")).groupBy(*by, F.col("_w.month").alias("month")).agg(
        F.sum("_w.d").alias("delivered_3m"), F.sum("_w.o").alias("on_time_3m"))
    spine = _month_spine(monthly, by)
    out = null_safe_join(spine, windowed, [*by, "month"]).select(
        *by, "month",
        F.coalesce(F.col("delivered_3m"), F.lit(0)).cast("long").alias("delivered_3m"),
        F.coalesce(F.col("on_time_3m"), F.lit(0)).cast("long").alias("on_time_3m"),
    )
    out = out.withColumn("rolling_otd_pct", div0(F.col("on_time_3m"), F.col("delivered_3m")))
    return _months_in_slicer(out, slicers)


def rolling_window(anchor: dt.date, months: int = 3) -> tuple[dt.date, dt.date]:
    """First and last day of the ``months`` ending at ``anchor``.

    A month-end anchor covers whole calendar months (April 30 gives February
    1 to April 30, not January 31 onwards); any other anchor starts the day
    after the same date ``months`` earlier.
    """
    next_day = anchor + dt.timedelta(days=1)
    if next_day.day == 1:
        y, m = anchor.year, anchor.month - (months - 1)
        while m < 1:
            y, m = y - 1, m + 12
        return dt.date(y, m, 1), anchor
    y, m = anchor.year, anchor.month - months
    while m < 1:
        y, m = y - 1, m + 12
    day = min(anchor.day, calendar.monthrange(y, m)[1])
    return dt.date(y, m, day) + dt.timedelta(days=1), anchor


def rolling_otd_at(model: StarModel, anchor: dt.date, by: Sequence[str] = (), slicers: Slicers = Slicers(),
                   months: int = 3) -> DataFrame:
    """On-time % of Delivered shipments over the ``months`` ending at ``anchor``, per group.

    The window ignores the date slicer (it reaches back from the anchor);
    other slicers apply. One filter and one aggregate.
    """
    start, end = rolling_window(anchor, months)
    base = with_dimensions(sliced_shipments(model, slicers, dates=False), model, by)
    inside = base.where(F.col("shipment_date").between(F.lit(start), F.lit(end)))
    delivered = F.col("status") == F.lit("Delivered")
    return inside.groupBy(*by).agg(
        F.count_if(F.coalesce(delivered, F.lit(False))).alias("delivered"),
        F.count_if(F.coalesce(delivered & F.col("is_on_time"), F.lit(False))).alias("on_time"),
    ).withColumn("rolling_otd_pct", div0(F.col("on_time"), F.col("delivered")))


def _month_spine(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every month from the first to the last month present, per group."""
    bounds = monthly.groupBy(*by).agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    return bounds.select(
        *by, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def _months_in_slicer(df: DataFrame, slicers: Slicers) -> DataFrame:
    if slicers.date_from is not None:
        df = df.where(F.col("month") >= month_start(F.lit(slicers.date_from)))
    if slicers.date_to is not None:
        df = df.where(F.col("month") <= month_start(F.lit(slicers.date_to)))
    return df


def evaluate(model: StarModel, measures: Sequence[str], by: Sequence[str] = (),
             slicers: Slicers = Slicers()) -> DataFrame:
    """Evaluate ``measures`` per ``by`` group under ``slicers``.

    ``by`` may name shipment columns, ``month`` (of shipment date),
    ``carrier_type``, ``carrier_name``, ``vehicle_type``, or an attribute in
    ``CALENDAR`` or ``WAREHOUSE``. Warehouse measures are not related to shipments and repeat on every group. Time
    measures need ``month`` in ``by``.
    """
    by = list(by)
    unknown = set(measures) - set(M.ALL_MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    # Without a grouping, a constant key keeps every per-grain result joinable.
    keys = by or ["_all"]
    shipments = with_dimensions(sliced_shipments(model, slicers), model, by)
    if not by:
        shipments = shipments.withColumn("_all", F.lit(0))
    ship_cols = [M.SHIPMENT_MEASURES[m]().alias(m) for m in measures if m in M.SHIPMENT_MEASURES]
    result = shipments.groupBy(*keys).agg(M.total_shipments().alias("_rows"), *ship_cols)
    if any(m in M.EXCEPTION_MEASURES for m in measures):
        exc = model.exceptions.join(shipments.select("shipment_id", *keys), "shipment_id", "inner")
        exc_agg = exc.groupBy(*keys).agg(*[M.EXCEPTION_MEASURES[m]().alias(m) for m in measures
                                           if m in M.EXCEPTION_MEASURES])
        result = null_safe_join(result, exc_agg, keys)
    return add_other_measures(result, model.warehouses, measures, by, lambda others: mom_growth(model, others, slicers),
                              lambda others: rolling_otd(model, others, slicers)).select(*by, *measures)


def add_other_measures(result: DataFrame, warehouses: DataFrame, measures: Sequence[str], by: Sequence[str],
                       growth: Callable[[list[str]], DataFrame], rolling: Callable[[list[str]], DataFrame]) -> DataFrame:
    """Attach warehouse and time measures to the figures per group; the latter come from ``growth`` and ``rolling``."""
    wanted = [m for m in measures if m in M.WAREHOUSE_MEASURES]
    if wanted:
        # Warehouse figures do not depend on the shipment grouping: one
        # aggregate row, repeated on every group as literals.
        figures = warehouses.agg(*[M.WAREHOUSE_MEASURES[m]().alias(m) for m in wanted]).first()
        types = {"avg_utilisation_pct": "double", "overcrowded_warehouses": "bigint"}
        result = result.withColumns({m: F.lit(figures[m]).cast(types[m]) for m in wanted})
    for measure, over_time in (("mom_growth_pct", growth), ("rolling_otd_pct", rolling)):
        if measure in measures:
            if "month" not in by:
                raise ValueError("time measures need 'month' in by")
            result = null_safe_join(result, over_time([c for c in by if c != "month"]).select(*by, measure), by)
    return result
