"""The fourteen dashboard measures as aggregate Columns.

Each measure belongs to one fact grain: shipments (``SHIPMENT_MEASURES``),
exceptions or warehouses. Evaluating measures of different grains in one
aggregate after joining the facts would double-count, so ``plans.model``
aggregates each grain separately. Counts and ratios are 0 on empty input;
sums and means are NULL. Nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoflow.functions.numeric import div0, ratio


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _delivered() -> Column:
    return F.col("status") == F.lit("Delivered")


def total_shipments() -> Column:
    return F.count(F.lit(1))


def delivered_shipments() -> Column:
    return _count_if(_delivered())


def otd_pct() -> Column:
    """On-time Delivered shipments as % of Delivered shipments."""
    return div0(_count_if(_delivered() & F.col("is_on_time")), delivered_shipments())


def rto_rate_pct() -> Column:
    return div0(_count_if(F.col("status") == F.lit("RTO")), total_shipments())


def avg_transit_days() -> Column:
    """Mean transit days of Delivered shipments."""
    return F.avg(F.when(_delivered(), F.col("actual_transit_days")).cast("double"))


def first_attempt_pct() -> Column:
    """Delivered at the first attempt as % of Delivered shipments."""
    return div0(_count_if(_delivered() & (F.col("attempt_count") == 1)), delivered_shipments())


def total_revenue() -> Column:
    return F.sum("shipping_cost").cast("decimal(20,2)")


def avg_cost_per_shipment() -> Column:
    return ratio(F.sum("shipping_cost"), F.count("shipping_cost"))


def avg_cost_per_kg() -> Column:
    """Total cost over total weight (a ratio of sums); 0 without weight, NULL without any cost."""
    weight = F.coalesce(F.sum("weight_kg"), F.lit(0))
    return F.when(weight == 0, F.lit(0.0)).otherwise(ratio(F.sum("shipping_cost"), weight))


def total_exception_loss() -> Column:
    """Exception grain."""
    return F.sum("loss_amount").cast("decimal(20,2)")


def avg_utilisation_pct() -> Column:
    """Warehouse grain: unweighted mean of the cleaned, rounded utilisation."""
    return F.avg("utilisation_pct")


def overcrowded_warehouses() -> Column:
    """Warehouse grain: hubs whose cleaned utilisation exceeds 90 %."""
    return _count_if(F.col("utilisation_pct") > F.lit(90))


SHIPMENT_MEASURES = {
    "total_shipments": total_shipments,
    "delivered_shipments": delivered_shipments,
    "otd_pct": otd_pct,
    "rto_rate_pct": rto_rate_pct,
    "avg_transit_days": avg_transit_days,
    "first_attempt_pct": first_attempt_pct,
    "total_revenue": total_revenue,
    "avg_cost_per_shipment": avg_cost_per_shipment,
    "avg_cost_per_kg": avg_cost_per_kg,
}
EXCEPTION_MEASURES = {"total_exception_loss": total_exception_loss}
WAREHOUSE_MEASURES = {
    "avg_utilisation_pct": avg_utilisation_pct,
    "overcrowded_warehouses": overcrowded_warehouses,
}
TIME_MEASURES = ("mom_growth_pct", "rolling_otd_pct")
ALL_MEASURES = (*SHIPMENT_MEASURES, *EXCEPTION_MEASURES, *WAREHOUSE_MEASURES, *TIME_MEASURES)
