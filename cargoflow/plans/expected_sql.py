"""Expected-result SQL (DuckDB dialect) stating what each exactly-defined job returns.

Each constant computes one job directly over the raw tables, registered as
views under their table names. The test suite runs them with DuckDB and
compares the results with the Spark jobs. "Table order" is the scan order
(``row_number() OVER ()``); rounding half away from zero is done on exact
integers, as the jobs do.
"""

from __future__ import annotations

from cargoflow.sources.schemas import SCHEMAS


def _round(n: str, d: str, places: int) -> str:
    """Exact ``n / d`` rounded half away from zero, for integer-valued n and d."""
    s = 10**places
    return (
        f"(CASE WHEN ({d}) = 0 OR ({d}) IS NULL OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs(CAST({n} AS HUGEINT)) * {s} + abs(CAST({d} AS HUGEINT))) "
        f"// (2 * abs(CAST({d} AS HUGEINT)))) AS DOUBLE) / {s}.0 END)"
    )


def _mean2(col: str, where: str = "TRUE") -> str:
    """Mean of a 2-decimal column rounded to 2 places."""
    return _round(f"sum(CAST({col} * 100 AS HUGEINT)) FILTER (WHERE {where})",
                  f"count({col}) FILTER (WHERE {where}) * 100", 2)


def _first(table: str, key: str, where: str = "TRUE") -> str:
    """First row per key in scan order among rows passing ``where``."""
    return (
        f"(SELECT * EXCLUDE (_rn, _k) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _rn) AS _k "
        f"FROM (SELECT *, row_number() OVER () AS _rn FROM {table}) WHERE {where}) WHERE _k = 1)"
    )


def _last(table: str, key: str, where: str = "TRUE") -> str:
    return (
        f"(SELECT * EXCLUDE (_rn, _k) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _rn DESC) AS _k "
        f"FROM (SELECT *, row_number() OVER () AS _rn FROM {table}) WHERE {where}) WHERE _k = 1)"
    )


LOADED_SHIPMENTS = _first("shipments", "shipment_id", "shipment_id IS NOT NULL AND shipment_date IS NOT NULL")
LOADED_CARRIERS = _first("carriers", "carrier_id", "carrier_id IS NOT NULL AND carrier_name IS NOT NULL")
LOADED_VEHICLES = _first("vehicles", "vehicle_id", "vehicle_id IS NOT NULL")
LOADED_WAREHOUSES = _first("warehouses", "warehouse_id", "warehouse_id IS NOT NULL AND warehouse_name IS NOT NULL")
LOADED_INVENTORY = _first("inventory", "inventory_id", "inventory_id IS NOT NULL")
DISTINCT_EXCEPTIONS = _first("delivery_exceptions", "exception_id")
DISTINCT_EVENTS = _first("shipment_events", "event_id")

CLEAN_SHIPMENTS = f"""(SELECT shipment_id, warehouse_id, carrier_id, vehicle_id, origin_city, destination_city,
  destination_pincode, shipment_date, expected_delivery, actual_delivery, status,
  CAST(CASE WHEN weight_kg < 0.10 THEN 0.10 ELSE weight_kg END AS DECIMAL(8,2)) AS weight_kg,
  CAST(CASE WHEN distance_km < 1 THEN 1 ELSE distance_km END AS DECIMAL(8,2)) AS distance_km,
  CAST(CASE WHEN shipping_cost < 0 THEN 0 ELSE shipping_cost END AS DECIMAL(10,2)) AS shipping_cost,
  is_cod, cod_amount, is_fragile,
  CAST(CASE WHEN attempt_count < 1 THEN 1 WHEN attempt_count > 5 THEN 5 ELSE attempt_count END AS INTEGER) AS attempt_count,
  CAST(actual_delivery - shipment_date AS INTEGER) AS actual_transit_days,
  CAST(expected_delivery - shipment_date AS INTEGER) AS planned_transit_days,
  CAST(CASE WHEN actual_delivery - expected_delivery < 0 THEN 0 ELSE actual_delivery - expected_delivery END AS INTEGER) AS delay_days,
  coalesce(actual_delivery <= expected_delivery, false) AS is_on_time,
  round_even(CAST(CASE WHEN shipping_cost < 0 THEN 0 ELSE shipping_cost END AS DOUBLE)
    / CAST(CASE WHEN weight_kg < 0.10 THEN 0.10 ELSE weight_kg END AS DOUBLE) * 100, 0) / 100 AS cost_per_kg,
  strftime(shipment_date, '%Y-%m') AS shipment_month,
  CAST(year(shipment_date) AS VARCHAR) || 'Q' || CAST(quarter(shipment_date) AS VARCHAR) AS shipment_quarter
FROM {_first("shipments", "shipment_id")}
WHERE shipment_id IS NOT NULL AND shipment_date IS NOT NULL AND origin_city IS NOT NULL AND destination_city IS NOT NULL)"""

CLEAN_WAREHOUSES = f"""(SELECT warehouse_id, warehouse_name, city, state, pincode,
  CAST(CASE WHEN total_capacity < 1 THEN 1 ELSE total_capacity END AS INTEGER) AS total_capacity,
  CAST(CASE WHEN current_stock < 0 THEN 0 ELSE current_stock END AS INTEGER) AS current_stock,
  manager_name, is_active,
  round_even(CAST(CASE WHEN current_stock < 0 THEN 0 ELSE current_stock END AS DOUBLE)
    / CAST(CASE WHEN total_capacity < 1 THEN 1 ELSE total_capacity END AS DOUBLE) * 100 * 100, 0) / 100 AS utilisation_pct
FROM {_first("warehouses", "warehouse_id")})"""

CLEAN_INVENTORY = f"""(SELECT inventory_id, warehouse_id, sku_id, sku_name, category,
  CAST(CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS INTEGER) AS quantity,
  CAST(CASE WHEN unit_weight_kg < 0.01 THEN 0.01 ELSE unit_weight_kg END AS DECIMAL(6,2)) AS unit_weight_kg,
  last_updated,
  CAST(CASE WHEN days_in_stock < 0 THEN 0 ELSE days_in_stock END AS INTEGER) AS days_in_stock,
  coalesce(days_in_stock > 90, false) AS is_slow_moving
FROM {_first("inventory", "inventory_id")})"""

CLEAN_CARRIERS = _first("carriers", "carrier_id")
CLEAN_VEHICLES = _first("vehicles", "vehicle_id")

MONTHLY_ON_TIME_DELIVERY = f"""
SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS total_shipments,
  count(*) FILTER (WHERE actual_delivery <= expected_delivery) AS on_time,
  {_round("count(*) FILTER (WHERE actual_delivery <= expected_delivery) * 100", "count(*)", 2)} AS otd_pct
FROM {LOADED_SHIPMENTS} WHERE status = 'Delivered' GROUP BY 1"""

CARRIER_PERFORMANCE = f"""
WITH a AS (SELECT carrier_id, count(*) AS total_shipments,
  sum(actual_delivery - shipment_date) AS t, count(actual_delivery - shipment_date) AS tn,
  count(*) FILTER (WHERE actual_delivery <= expected_delivery) AS ot,
  count(*) FILTER (WHERE status = 'RTO') AS rto,
  {_mean2("shipping_cost")} AS avg_cost_per_shipment
  FROM {LOADED_SHIPMENTS} GROUP BY carrier_id)
SELECT c.carrier_name, c.carrier_type, a.total_shipments, {_round("a.t", "a.tn", 1)} AS avg_transit_days,
  {_round("a.ot * 100", "a.total_shipments", 2)} AS otd_pct, {_round("a.rto * 100", "a.total_shipments", 2)} AS rto_rate_pct,
  a.avg_cost_per_shipment, c.rating
FROM a JOIN {LOADED_CARRIERS} c ON a.carrier_id = c.carrier_id"""

WAREHOUSE_UTILISATION = f"""
WITH i AS (SELECT warehouse_id, sum(days_in_stock) AS d, count(days_in_stock) AS n FROM {LOADED_INVENTORY} GROUP BY 1)
SELECT w.warehouse_id, w.warehouse_name, w.city, w.total_capacity, w.current_stock,
  {_round("w.current_stock * 100", "w.total_capacity", 2)} AS utilisation_pct,
  CASE WHEN w.total_capacity > 0 AND w.current_stock * 100 > 90 * w.total_capacity THEN 'Overcrowded'
       WHEN w.total_capacity < 0 AND w.current_stock * 100 < 90 * w.total_capacity THEN 'Overcrowded'
       WHEN w.total_capacity > 0 AND w.current_stock * 100 > 70 * w.total_capacity THEN 'High'
       WHEN w.total_capacity < 0 AND w.current_stock * 100 < 70 * w.total_capacity THEN 'High'
       WHEN w.total_capacity > 0 AND w.current_stock * 100 > 40 * w.total_capacity THEN 'Moderate'
       WHEN w.total_capacity < 0 AND w.current_stock * 100 < 40 * w.total_capacity THEN 'Moderate'
       ELSE 'Low' END AS utilisation_band,
  CAST(i.d AS DOUBLE) / CAST(i.n AS DOUBLE) AS avg_days_in_stock
FROM {LOADED_WAREHOUSES} w LEFT JOIN i ON w.warehouse_id = i.warehouse_id"""

CITY_PERFORMANCE = f"""
SELECT destination_city, count(*) AS total_shipments,
  count(*) FILTER (WHERE status = 'Delivered') AS delivered, count(*) FILTER (WHERE status = 'RTO') AS rto,
  count(*) FILTER (WHERE status = 'Delayed') AS delayed,
  {_round("count(*) FILTER (WHERE status = 'Delivered') * 100", "count(*)", 2)} AS delivery_rate_pct,
  {_round("sum(actual_delivery - shipment_date) FILTER (WHERE status = 'Delivered')",
          "count(actual_delivery - shipment_date) FILTER (WHERE status = 'Delivered')", 1)} AS avg_transit_days,
  {_mean2("shipping_cost")} AS avg_shipping_cost
FROM {LOADED_SHIPMENTS} GROUP BY destination_city"""

VEHICLE_TYPE_COST = f"""
SELECT v.vehicle_type, count(*) AS shipments, {_mean2("s.weight_kg")} AS avg_weight_kg,
  {_mean2("s.shipping_cost")} AS avg_shipping_cost,
  CAST(round(avg(CAST(s.shipping_cost AS DECIMAL(38,10)) / CAST(nullif(s.weight_kg, 0) AS DECIMAL(38,10))), 2) AS DOUBLE) AS cost_per_kg,
  {_mean2("s.distance_km")} AS avg_distance_km
FROM {LOADED_SHIPMENTS} s JOIN {LOADED_VEHICLES} v ON s.vehicle_id = v.vehicle_id GROUP BY v.vehicle_type"""

EXCEPTION_ANALYSIS = f"""
SELECT exception_type, count(*) AS total_exceptions, {_mean2("loss_amount")} AS avg_loss_amount,
  CAST(sum(loss_amount) AS DECIMAL(20,2)) AS total_loss, count(resolution) AS resolved,
  {_round("sum(resolution_date - reported_date)", "count(resolution_date - reported_date)", 1)} AS avg_resolution_days
FROM {DISTINCT_EXCEPTIONS} GROUP BY exception_type"""

DELAY_QUARTILES = f"""
WITH d AS (SELECT shipment_id, weight_kg, distance_km, CAST(actual_delivery - expected_delivery AS INTEGER) AS delay
  FROM {LOADED_SHIPMENTS} WHERE status IN ('Delivered', 'Delayed') AND actual_delivery > expected_delivery),
r AS (SELECT *, ntile(4) OVER (ORDER BY delay, shipment_id) AS q FROM d)
SELECT CAST(q AS INTEGER) AS delay_quartile, min(delay) AS min_delay, max(delay) AS max_delay,
  {_round("sum(delay)", "count(delay)", 1)} AS avg_delay, {_mean2("weight_kg")} AS avg_weight,
  {_mean2("distance_km")} AS avg_distance, count(*) AS shipments
FROM r GROUP BY q"""

MONTHLY_VOLUME = f"""
SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS total_shipments,
  CAST(sum(weight_kg) AS DECIMAL(18,2)) AS total_weight_kg, CAST(sum(distance_km) AS DECIMAL(18,2)) AS total_distance_km,
  CAST(sum(shipping_cost) AS DECIMAL(20,2)) AS total_revenue, {_mean2("shipping_cost")} AS avg_cost_per_shipment
FROM {LOADED_SHIPMENTS} GROUP BY 1"""

FIRST_ATTEMPT_RATE = f"""
SELECT destination_city, count(*) AS total_shipments,
  count(*) FILTER (WHERE status = 'Delivered' AND attempt_count = 1) AS first_attempt_success,
  {_round("count(*) FILTER (WHERE status = 'Delivered' AND attempt_count = 1) * 100", "count(*)", 2)} AS fadr_pct
FROM {LOADED_SHIPMENTS} GROUP BY destination_city"""

PAYMENT_PERFORMANCE = f"""
SELECT CASE WHEN is_cod THEN 'COD' ELSE 'Prepaid' END AS payment_type, count(*) AS total_shipments,
  {_round("count(*) FILTER (WHERE status = 'Delivered') * 100", "count(*)", 2)} AS delivery_rate_pct,
  {_round("count(*) FILTER (WHERE status = 'RTO') * 100", "count(*)", 2)} AS rto_rate_pct,
  {_mean2("shipping_cost")} AS avg_shipping_cost
FROM {LOADED_SHIPMENTS} GROUP BY 1"""

SHIPMENT_SUMMARY = f"""
SELECT s.shipment_id, s.shipment_date, s.expected_delivery, s.actual_delivery, s.status, s.origin_city,
  s.destination_city, s.weight_kg, s.distance_km, s.shipping_cost, s.is_cod, s.attempt_count,
  c.carrier_name, c.carrier_type, v.vehicle_type, w.warehouse_name, w.city AS warehouse_city,
  CAST(s.actual_delivery - s.shipment_date AS INTEGER) AS actual_transit_days,
  CAST(s.expected_delivery - s.shipment_date AS INTEGER) AS planned_transit_days,
  CAST(s.actual_delivery - s.expected_delivery AS INTEGER) AS delay_days,
  CASE WHEN s.actual_delivery <= s.expected_delivery THEN 'On Time' ELSE 'Delayed' END AS delivery_status,
  {_round("CAST(s.shipping_cost * 100 AS HUGEINT)", "CAST(s.weight_kg * 100 AS HUGEINT)", 2)} AS cost_per_kg,
  {_round("CAST(s.shipping_cost * 100 AS HUGEINT)", "CAST(s.distance_km * 100 AS HUGEINT)", 2)} AS cost_per_km
FROM {LOADED_SHIPMENTS} s JOIN {LOADED_CARRIERS} c ON s.carrier_id = c.carrier_id
JOIN {LOADED_VEHICLES} v ON s.vehicle_id = v.vehicle_id JOIN {LOADED_WAREHOUSES} w ON s.warehouse_id = w.warehouse_id"""

CARRIER_SCORECARD = f"""
SELECT c.carrier_id, c.carrier_name, c.carrier_type, c.rating AS overall_rating, count(s.shipment_id) AS total_shipments,
  {_round("sum(s.actual_delivery - s.shipment_date)", "count(s.actual_delivery - s.shipment_date)", 1)} AS avg_transit_days,
  {_round("count(*) FILTER (WHERE s.actual_delivery <= s.expected_delivery) * 100", "count(*)", 2)} AS otd_pct,
  {_round("count(*) FILTER (WHERE s.status = 'RTO') * 100", "count(*)", 2)} AS rto_rate_pct,
  {_mean2("s.shipping_cost")} AS avg_cost, CAST(sum(s.shipping_cost) AS DECIMAL(20,2)) AS total_revenue
FROM {LOADED_CARRIERS} c LEFT JOIN {LOADED_SHIPMENTS} s ON c.carrier_id = s.carrier_id
GROUP BY c.carrier_id, c.carrier_name, c.carrier_type, c.rating"""

WAREHOUSE_HEALTH = f"""
WITH i AS (SELECT warehouse_id, avg(days_in_stock) AS a, sum(quantity) AS u, count(DISTINCT sku_id) AS k
  FROM {LOADED_INVENTORY} GROUP BY 1),
r AS (SELECT warehouse_id, count(DISTINCT shipment_id) AS n FROM {LOADED_SHIPMENTS}
  WHERE shipment_date >= DATE '2025-12-31' - 30 GROUP BY 1)
SELECT w.warehouse_id, w.warehouse_name, w.city, w.state, w.total_capacity, w.current_stock,
  {_round("w.current_stock * 100", "w.total_capacity", 2)} AS utilisation_pct,
  CAST(coalesce(i.a, 0) AS DOUBLE) AS avg_days_in_stock,
  CAST(coalesce(i.u, 0) * greatest(coalesce(r.n, 0), 1) AS BIGINT) AS total_sku_units,
  CAST(coalesce(i.k, 0) AS BIGINT) AS distinct_skus, CAST(coalesce(r.n, 0) AS BIGINT) AS shipments_last_30d
FROM {LOADED_WAREHOUSES} w LEFT JOIN i ON w.warehouse_id = i.warehouse_id LEFT JOIN r ON w.warehouse_id = r.warehouse_id"""

CLEAN_SHIPMENTS_SQL = f"SELECT * FROM {CLEAN_SHIPMENTS}"
CLEAN_WAREHOUSES_SQL = f"SELECT * FROM {CLEAN_WAREHOUSES}"
CLEAN_INVENTORY_SQL = f"SELECT * FROM {CLEAN_INVENTORY}"
CLEAN_CARRIERS_SQL = f"SELECT * FROM {CLEAN_CARRIERS}"
CLEAN_VEHICLES_SQL = f"SELECT * FROM {CLEAN_VEHICLES}"

CLEANING_REPORT = f"""
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_on_time) AS o FROM {CLEAN_SHIPMENTS}),
i AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_slow_moving) AS k FROM {CLEAN_INVENTORY})
SELECT s.n AS shipment_rows,
  CASE WHEN s.n = 0 THEN NULL ELSE
    CAST(CASE WHEN 2 * ((s.o * 1000) % s.n) > s.n OR (2 * ((s.o * 1000) % s.n) = s.n AND ((s.o * 1000) // s.n) % 2 = 1)
      THEN (s.o * 1000) // s.n + 1 ELSE (s.o * 1000) // s.n END AS DOUBLE) / 10.0 END AS on_time_pct,
  i.n AS inventory_rows, i.k AS slow_moving_rows FROM s, i"""

_PCT = "CAST({n} AS DOUBLE) * 100.0 / CAST({d} AS DOUBLE)"


def _pct(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE {_PCT.format(n=n, d=d)} END)"


def _div0(n: str, d: str) -> str:
    return f"coalesce({_pct(n, d)}, 0.0)"


_OTD = _div0("count(*) FILTER (WHERE status = 'Delivered' AND is_on_time)", "count(*) FILTER (WHERE status = 'Delivered')")
_RTO = _div0("count(*) FILTER (WHERE status = 'RTO')", "count(*)")
_TRANSIT = "avg(CAST(actual_transit_days AS DOUBLE)) FILTER (WHERE status = 'Delivered')"
_AVG_COST = "CAST(sum(shipping_cost) AS DOUBLE) / CAST(count(shipping_cost) AS DOUBLE)"

OPERATIONS_KPIS = f"""SELECT count(*) AS total_shipments, {_OTD} AS otd_pct, {_RTO} AS rto_rate_pct,
  {_TRANSIT} AS avg_transit_days FROM {CLEAN_SHIPMENTS}"""

MONTHLY_TREND = f"""SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS total_shipments,
  {_OTD} AS otd_pct FROM {CLEAN_SHIPMENTS} GROUP BY 1"""

CITY_DELIVERY_RATE = f"""SELECT destination_city, count(*) AS total_shipments,
  count(*) FILTER (WHERE status = 'Delivered') AS delivered,
  {_pct("count(*) FILTER (WHERE status = 'Delivered')", "count(*)")} AS delivery_rate_pct
FROM {CLEAN_SHIPMENTS} GROUP BY 1"""

STATUS_BREAKDOWN = f"""SELECT status, count(*) AS shipments,
  {_PCT.format(n="count(*)", d="(SELECT count(*) FROM " + CLEAN_SHIPMENTS + ")")} AS share_pct
FROM {CLEAN_SHIPMENTS} GROUP BY 1"""

CARRIER_DASHBOARD = f"""
WITH a AS (SELECT carrier_id, count(*) AS total_shipments, {_OTD} AS otd_pct, {_RTO} AS rto_rate_pct,
  {_TRANSIT} AS avg_transit_days, {_AVG_COST} AS avg_cost_per_shipment FROM {CLEAN_SHIPMENTS} GROUP BY 1)
SELECT a.carrier_id, c.carrier_name, c.carrier_type, c.rating, a.total_shipments, a.otd_pct, a.rto_rate_pct,
  a.avg_transit_days, a.avg_cost_per_shipment FROM a JOIN {CLEAN_CARRIERS} c ON a.carrier_id = c.carrier_id"""

WAREHOUSE_KPIS = f"""SELECT (SELECT avg(utilisation_pct) FROM {CLEAN_WAREHOUSES}) AS avg_utilisation_pct,
  (SELECT count(*) FILTER (WHERE utilisation_pct > 90) FROM {CLEAN_WAREHOUSES}) AS overcrowded_warehouses,
  (SELECT count(*) FILTER (WHERE is_slow_moving) FROM {CLEAN_INVENTORY}) AS slow_moving_lines"""

UTILISATION_BARS = f"""SELECT warehouse_id, warehouse_name, utilisation_pct,
  CASE WHEN utilisation_pct > 90 THEN 'Overcrowded' WHEN utilisation_pct > 70 THEN 'High'
       WHEN utilisation_pct > 40 THEN 'Moderate' ELSE 'Low' END AS utilisation_band FROM {CLEAN_WAREHOUSES}"""

INVENTORY_BY_CATEGORY = f"""SELECT category, count(*) AS stock_lines, CAST(sum(quantity) AS BIGINT) AS units,
  {_pct("sum(quantity)", "(SELECT sum(quantity) FROM " + CLEAN_INVENTORY + ")")} AS unit_share_pct
FROM {CLEAN_INVENTORY} GROUP BY 1"""

TOP_SLOW_MOVERS = f"""SELECT CAST(row_number() OVER (ORDER BY days_in_stock DESC, inventory_id) AS INTEGER) AS rank,
  inventory_id, warehouse_id, sku_id, sku_name, category, quantity, days_in_stock
FROM {CLEAN_INVENTORY} WHERE days_in_stock > 90 ORDER BY days_in_stock DESC, inventory_id LIMIT 20"""

FLEET_UTILISATION = f"""SELECT count(*) AS vehicles, count(*) FILTER (WHERE is_available = false) AS in_use,
  {_round("count(*) FILTER (WHERE is_available = false) * 100", "count(*)", 2)} AS fleet_utilisation_pct
FROM {CLEAN_VEHICLES}"""

EXCEPTION_KPIS = """SELECT count(*) AS total_exceptions, CAST(sum(loss_amount) AS DECIMAL(20,2)) AS total_loss,
  avg(CAST(resolution_date - reported_date AS DOUBLE)) AS avg_resolution_days FROM delivery_exceptions"""

EXCEPTIONS_BY_TYPE = """SELECT exception_type, count(*) AS exceptions, CAST(sum(loss_amount) AS DECIMAL(20,2)) AS total_loss
FROM delivery_exceptions GROUP BY 1"""

MONTHLY_EXCEPTIONS = """SELECT CAST(date_trunc('month', reported_date) AS DATE) AS month, count(*) AS exceptions
FROM delivery_exceptions WHERE reported_date IS NOT NULL GROUP BY 1"""

UNRESOLVED_EXCEPTIONS = f"""SELECT e.exception_id, e.shipment_id, e.exception_type, e.reported_date, e.loss_amount,
  s.shipment_date, s.status, s.carrier_id, s.destination_city
FROM delivery_exceptions e LEFT JOIN {CLEAN_SHIPMENTS} s ON e.shipment_id = s.shipment_id WHERE e.resolution IS NULL"""

NUMBER_EXCEPTIONS = f"""SELECT row_number() OVER (ORDER BY reported_date ASC NULLS LAST, shipment_id ASC NULLS LAST,
  exception_id) AS exception_seq, exception_id FROM {DISTINCT_EXCEPTIONS}"""

SHIPMENT_CURRENT_STATE = f"SELECT * FROM {_last('shipments', 'shipment_id', 'shipment_id IS NOT NULL')}"

OTD_BY_CITY_CARRIER = f"""
SELECT CASE grouping(destination_city, carrier_id) WHEN 0 THEN 'both' WHEN 1 THEN 'city' WHEN 2 THEN 'carrier' ELSE 'all' END AS level,
  destination_city, carrier_id, count(*) AS delivered, count(*) FILTER (WHERE is_on_time) AS on_time,
  {_pct("count(*) FILTER (WHERE is_on_time)", "count(*)")} AS otd_pct
FROM {CLEAN_SHIPMENTS} WHERE status = 'Delivered' GROUP BY CUBE (destination_city, carrier_id)"""

IDLE_INVENTORY_RANKING = f"""
WITH a AS (SELECT warehouse_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units,
  CAST(coalesce(sum(quantity) FILTER (WHERE is_slow_moving), 0) AS BIGINT) AS idle_units
  FROM {CLEAN_INVENTORY} WHERE warehouse_id IS NOT NULL GROUP BY 1)
SELECT warehouse_id, total_units, idle_units, {_pct("idle_units", "total_units")} AS idle_share_pct,
  CAST(rank() OVER (ORDER BY idle_units DESC) AS INTEGER) AS idle_rank FROM a"""

_SCANS = f"(SELECT * FROM {DISTINCT_EVENTS} WHERE shipment_id IS NOT NULL)"
_TRANSITIONS = f"""(SELECT shipment_id, event_type AS from_stage, event_time AS t0, location,
  lead(event_type) OVER w AS to_stage, lead(event_time) OVER w AS t1, lead(event_id) OVER w AS nid
  FROM {_SCANS} WINDOW w AS (PARTITION BY shipment_id ORDER BY event_time, event_id))"""

HUB_DWELL_TIMES = f"""SELECT location, count(*) AS dwells,
  avg(CAST(epoch_us(t1) - epoch_us(t0) AS DOUBLE) / 3600000000) AS avg_hours,
  max(CAST(epoch_us(t1) - epoch_us(t0) AS DOUBLE) / 3600000000) AS max_hours
FROM {_TRANSITIONS} WHERE nid IS NOT NULL GROUP BY 1"""

STAGE_BOTTLENECKS = f"""SELECT from_stage, to_stage, count(*) AS transitions,
  CAST(avg(CAST(epoch_us(t1) - epoch_us(t0) AS DECIMAL(38,0))) / 1000000 AS DOUBLE) AS avg_seconds,
  CAST(max(epoch_us(t1) - epoch_us(t0)) AS DOUBLE) / 1000000 AS max_seconds
FROM {_TRANSITIONS} WHERE nid IS NOT NULL GROUP BY 1, 2"""

SCAN_GAP_ALERTS = f"""SELECT shipment_id, t0 AS gap_start, t1 AS gap_end,
  CAST(CAST(epoch_us(t1) - epoch_us(t0) AS DECIMAL(38,6)) / 3600000000 AS DOUBLE) AS gap_hours
FROM {_TRANSITIONS} WHERE nid IS NOT NULL AND epoch_us(t1) - epoch_us(t0) > CAST(48 AS BIGINT) * 3600 * 1000000"""

LATE_SCANS = f"""SELECT event_id, shipment_id, event_time,
  CAST(epoch_us(pm) - epoch_us(event_time) AS DOUBLE) / 1000000 AS lateness_seconds
FROM (SELECT *, max(event_time) OVER (PARTITION BY shipment_id ORDER BY event_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM {_SCANS}) WHERE pm > event_time"""

DEDUP_TRACKING_EVENTS_STREAM = f"SELECT * FROM {DISTINCT_EVENTS}"

TRACKING_LATEST_STATUS_STREAM = f"""SELECT shipment_id,
  arg_max_null(event_type, (event_time, event_id)) AS last_event_type, max(event_time) AS last_event_time,
  arg_max_null(location, (event_time, event_id)) AS last_location, count(*) AS scans
FROM {_SCANS} GROUP BY 1"""

SCAN_COUNTS_HOURLY_STREAM = f"""SELECT date_trunc('hour', event_time) AS window_start, location, event_type,
  count(*) AS scans FROM {DISTINCT_EVENTS} GROUP BY 1, 2, 3"""

EVENT_STATUS_MISMATCH = f"""
WITH d AS (SELECT shipment_id, min(event_time) AS first_delivery_scan FROM shipment_events
  WHERE lower(trim(event_type)) = 'delivered' AND shipment_id IS NOT NULL GROUP BY 1),
j AS (SELECT s.shipment_id, s.status, s.actual_delivery, d.first_delivery_scan
  FROM {LOADED_SHIPMENTS} s LEFT JOIN d ON s.shipment_id = d.shipment_id)
SELECT shipment_id, 'missing_delivery_scan' AS issue, status, actual_delivery, first_delivery_scan FROM j
  WHERE status = 'Delivered' AND first_delivery_scan IS NULL
UNION ALL SELECT shipment_id, 'unexpected_delivery_scan', status, actual_delivery, first_delivery_scan FROM j
  WHERE first_delivery_scan IS NOT NULL AND NOT coalesce(status IN ('Delivered', 'Delayed'), false)
UNION ALL SELECT shipment_id, 'date_mismatch', status, actual_delivery, first_delivery_scan FROM j
  WHERE status = 'Delivered' AND actual_delivery IS NOT NULL AND first_delivery_scan IS NOT NULL
  AND CAST(first_delivery_scan AS DATE) <> actual_delivery"""

_MONTHS = f"""(SELECT CAST(m AS DATE) AS month FROM (SELECT unnest(generate_series(
  date_trunc('month', min(shipment_date)), date_trunc('month', max(shipment_date)), INTERVAL 1 MONTH)) AS m
  FROM {CLEAN_SHIPMENTS}))"""

SHIPMENTS_MOM_GROWTH = f"""
WITH c AS (SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS n FROM {CLEAN_SHIPMENTS} GROUP BY 1),
j AS (SELECT m.month, coalesce(c.n, 0) AS total_shipments, coalesce(p.n, 0) AS prev_month_shipments
  FROM {_MONTHS} m LEFT JOIN c ON c.month = m.month LEFT JOIN c p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))
SELECT month, CAST(total_shipments AS BIGINT) AS total_shipments, CAST(prev_month_shipments AS BIGINT) AS prev_month_shipments,
  {_div0("total_shipments - prev_month_shipments", "prev_month_shipments")} AS mom_growth_pct FROM j"""

ROLLING_OTD_THREE_MONTHS = f"""
WITH c AS (SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month,
  count(*) FILTER (WHERE status = 'Delivered') AS d, count(*) FILTER (WHERE status = 'Delivered' AND is_on_time) AS o
  FROM {CLEAN_SHIPMENTS} GROUP BY 1),
j AS (SELECT m.month, CAST(coalesce(sum(c.d), 0) AS BIGINT) AS delivered_3m, CAST(coalesce(sum(c.o), 0) AS BIGINT) AS on_time_3m
  FROM {_MONTHS} m LEFT JOIN c ON c.month BETWEEN CAST(m.month - INTERVAL 2 MONTH AS DATE) AND m.month GROUP BY 1)
SELECT month, delivered_3m, on_time_3m, {_div0("on_time_3m", "delivered_3m")} AS rolling_otd_pct FROM j"""

FIRST_ATTEMPT_PCT_BY_CITY = f"""SELECT destination_city, count(*) FILTER (WHERE status = 'Delivered') AS delivered,
  count(*) FILTER (WHERE status = 'Delivered' AND attempt_count = 1) AS first_attempt_delivered,
  {_div0("count(*) FILTER (WHERE status = 'Delivered' AND attempt_count = 1)", "count(*) FILTER (WHERE status = 'Delivered')")} AS first_attempt_pct
FROM {CLEAN_SHIPMENTS} GROUP BY 1"""

COST_PER_KG_BY_VEHICLE_TYPE = f"""SELECT v.vehicle_type, CAST(sum(s.shipping_cost) AS DECIMAL(20,2)) AS total_cost,
  CAST(sum(s.weight_kg) AS DECIMAL(18,2)) AS total_weight_kg,
  coalesce(CASE WHEN sum(s.weight_kg) = 0 THEN NULL ELSE CAST(sum(s.shipping_cost) AS DOUBLE) / CAST(sum(s.weight_kg) AS DOUBLE) END, 0.0) AS avg_cost_per_kg
FROM {CLEAN_SHIPMENTS} s LEFT JOIN {CLEAN_VEHICLES} v ON s.vehicle_id = v.vehicle_id GROUP BY 1"""

EXCEPTION_LOSS_BY_CARRIER = f"""SELECT s.carrier_id, count(*) AS exception_count,
  CAST(sum(e.loss_amount) AS DECIMAL(20,2)) AS total_exception_loss
FROM delivery_exceptions e JOIN {CLEAN_SHIPMENTS} s ON e.shipment_id = s.shipment_id GROUP BY 1"""

ROUTE_COST = f"""SELECT s.origin_city, s.destination_city, v.vehicle_type, count(*) AS shipments,
  count(*) FILTER (WHERE s.status = 'Delivered') AS delivered, CAST(sum(s.shipping_cost) AS DECIMAL(20,2)) AS total_cost,
  CASE WHEN count(*) FILTER (WHERE s.status = 'Delivered') = 0 THEN NULL
    ELSE CAST(sum(s.shipping_cost) AS DOUBLE) / CAST(count(*) FILTER (WHERE s.status = 'Delivered') AS DOUBLE) END AS cost_per_delivery,
  CAST(sum(s.shipping_cost) AS DOUBLE) / CAST(count(s.shipping_cost) AS DOUBLE) AS avg_cost_per_shipment
FROM {CLEAN_SHIPMENTS} s LEFT JOIN {CLEAN_VEHICLES} v ON s.vehicle_id = v.vehicle_id GROUP BY 1, 2, 3"""

DAMAGE_RATE = f"""
WITH d AS (SELECT DISTINCT shipment_id FROM delivery_exceptions WHERE exception_type = 'Damaged')
SELECT s.carrier_id, count(*) AS shipments, count(d.shipment_id) AS damaged_shipments,
  {_round("count(d.shipment_id) * 100", "count(*)", 2)} AS damage_rate_pct
FROM {CLEAN_SHIPMENTS} s LEFT JOIN d ON s.shipment_id = d.shipment_id GROUP BY 1"""

DELAY_CORRELATION = f"""SELECT
  CASE WHEN count(*) FILTER (WHERE delay_days IS NOT NULL AND distance_km IS NOT NULL) >= 2
    AND var_samp(delay_days) FILTER (WHERE distance_km IS NOT NULL) > 0
    AND var_samp(distance_km) FILTER (WHERE delay_days IS NOT NULL) > 0
    THEN corr(delay_days, distance_km) END AS corr_delay_distance,
  count(*) FILTER (WHERE delay_days IS NOT NULL AND distance_km IS NOT NULL) AS pairs_distance,
  CASE WHEN count(*) FILTER (WHERE delay_days IS NOT NULL AND weight_kg IS NOT NULL) >= 2
    AND var_samp(delay_days) FILTER (WHERE weight_kg IS NOT NULL) > 0
    AND var_samp(weight_kg) FILTER (WHERE delay_days IS NOT NULL) > 0
    THEN corr(delay_days, weight_kg) END AS corr_delay_weight,
  count(*) FILTER (WHERE delay_days IS NOT NULL AND weight_kg IS NOT NULL) AS pairs_weight
FROM {CLEAN_SHIPMENTS}"""

_FK = (
    ("vehicles", "carrier_id", "carriers", "carrier_id", "vehicle_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id", "shipment_id"),
    ("shipments", "carrier_id", "carriers", "carrier_id", "shipment_id"),
    ("shipments", "vehicle_id", "vehicles", "vehicle_id", "shipment_id"),
    ("shipment_events", "shipment_id", "shipments", "shipment_id", "event_id"),
    ("inventory", "warehouse_id", "warehouses", "warehouse_id", "inventory_id"),
    ("delivery_exceptions", "shipment_id", "shipments", "shipment_id", "exception_id"),
)
ORPHAN_REFERENCES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS column_name, CAST({k} AS VARCHAR) AS child_key, {col} AS ref_value "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, col, p, pc, k in _FK
)

COD_RECONCILIATION = f"""
WITH a AS (SELECT carrier_id, count(*) AS shipments, count(*) FILTER (WHERE coalesce(is_cod, false)) AS cod_shipments,
  count(*) FILTER (WHERE coalesce(is_cod, false) AND (cod_amount IS NULL OR cod_amount <= 0)) AS cod_without_amount,
  count(*) FILTER (WHERE NOT coalesce(is_cod, false) AND coalesce(cod_amount > 0, false)) AS amount_without_cod
  FROM {CLEAN_SHIPMENTS} GROUP BY 1)
SELECT *, {_pct("cod_without_amount + amount_without_cod", "shipments")} AS mismatch_pct FROM a"""

JOURNEY_TIMES = f"""
WITH f AS (SELECT shipment_id, min(event_time) FILTER (WHERE lower(trim(event_type)) = 'picked up') AS p,
  min(event_time) FILTER (WHERE lower(trim(event_type)) = 'delivered') AS d
  FROM shipment_events WHERE shipment_id IS NOT NULL GROUP BY 1)
SELECT s.carrier_id, count(*) AS journeys,
  avg(CAST(epoch_us(f.d) - epoch_us(f.p) AS DOUBLE) / 3600000000) AS avg_hours,
  max(CAST(epoch_us(f.d) - epoch_us(f.p) AS DOUBLE) / 3600000000) AS max_hours
FROM f JOIN {LOADED_SHIPMENTS} s ON f.shipment_id = s.shipment_id
WHERE f.p IS NOT NULL AND f.d IS NOT NULL AND f.d >= f.p GROUP BY 1"""

SHIPMENT_MILESTONES = f"""
WITH e AS (SELECT DISTINCT event_id, shipment_id, event_time, lower(trim(event_type, ' ')) AS kind FROM shipment_events),
m AS (SELECT shipment_id, min(event_time) FILTER (WHERE kind = 'picked up') AS p, min(event_time) FILTER (WHERE kind = 'in transit') AS t,
  min(event_time) FILTER (WHERE kind = 'out for delivery') AS o, min(event_time) FILTER (WHERE kind = 'delivered') AS d,
  min(event_time) FILTER (WHERE kind = 'rto') AS r, count(*) FILTER (WHERE kind = 'failed attempt') AS failed, count(*) AS n,
  max(event_time) AS latest FROM e GROUP BY 1)
SELECT s.shipment_id, s.carrier_id, s.warehouse_id, p AS picked_up_at, t AS in_transit_at, o AS out_for_delivery_at, d AS delivered_at,
  r AS returned_at, coalesce(failed, 0) AS failed_attempts, coalesce(n, 0) AS scans, latest AS last_scan_at,
  NOT (coalesce(t < p, FALSE) OR coalesce(o < p, FALSE) OR coalesce(d < p, FALSE) OR coalesce(o < t, FALSE)
       OR coalesce(d < t, FALSE) OR coalesce(d < o, FALSE)) AS in_order
FROM {LOADED_SHIPMENTS} s LEFT JOIN m ON m.shipment_id = s.shipment_id"""

ASSORTMENT_BY_REGION = f"""
SELECT CASE grouping(w.state, w.city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'network' END AS level, w.state, w.city,
  count(DISTINCT w.warehouse_id) AS warehouses, count(DISTINCT i.sku_id) AS distinct_skus
FROM {LOADED_WAREHOUSES} w JOIN {LOADED_INVENTORY} i ON i.warehouse_id = w.warehouse_id
WHERE i.sku_id IS NOT NULL GROUP BY GROUPING SETS ((w.state, w.city), (w.state), ())"""

_KEYS = {
    "warehouses": "warehouse_id", "carriers": "carrier_id", "vehicles": "vehicle_id", "shipments": "shipment_id",
    "shipment_events": "event_id", "inventory": "inventory_id", "delivery_exceptions": "exception_id",
}
_REQUIRED = {"warehouses": ["warehouse_name"], "carriers": ["carrier_name"], "shipments": ["shipment_date"],
             "shipment_events": ["event_time"]}
# Declared string lengths of the operational schema, per table.
_LENGTHS = {
    "warehouses": {"warehouse_id": 10, "warehouse_name": 100, "city": 50, "state": 50, "pincode": 6,
                   "manager_name": 100},
    "carriers": {"carrier_id": 10, "carrier_name": 100, "carrier_type": 30, "vehicle_types": 100},
    "vehicles": {"vehicle_id": 10, "carrier_id": 10, "vehicle_type": 30, "fuel_type": 20, "city": 50},
    "shipments": {"shipment_id": 15, "warehouse_id": 10, "carrier_id": 10, "vehicle_id": 10, "origin_city": 50,
                  "destination_city": 50, "destination_pincode": 6, "status": 20},
    "shipment_events": {"shipment_id": 15, "event_type": 50, "location": 100},
    "inventory": {"warehouse_id": 10, "sku_id": 15, "sku_name": 200, "category": 50},
    "delivery_exceptions": {"shipment_id": 15, "exception_type": 50, "resolution": 50},
}


def _violations(table: str) -> str:
    key = _KEYS[table]
    checks = [("null_key", key, f"count(*) FILTER (WHERE {key} IS NULL)"),
              ("repeated_key", key, f"count({key}) - count(DISTINCT {key})")]
    checks += [("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in _REQUIRED.get(table, [])]
    checks += [("too_long", c, f"count(*) FILTER (WHERE length({c}) > {n})") for c, n in _LENGTHS[table].items()]
    rows = ", ".join(f"('{r}', '{c}', {e})" for r, c, e in checks)
    return (f"SELECT '{table}' AS table_name, v.rule, v.column_name, CAST(v.violations AS BIGINT) AS violations "
            f"FROM (SELECT unnest([{', '.join(f'{{rule: {chr(39)}{r}{chr(39)}, column_name: {chr(39)}{c}{chr(39)}, violations: {e}}}' for r, c, e in checks)}], recursive := true) FROM {table}) v "
            f"WHERE v.violations > 0")


CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(_violations(t) for t in _KEYS)

LOAD_RAW_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM {_first(t, k, ' AND '.join(f'{c} IS NOT NULL' for c in [k, *_REQUIRED.get(t, [])]))}) AS rows_loaded, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM {_first(t, k, ' AND '.join(f'{c} IS NOT NULL' for c in [k, *_REQUIRED.get(t, [])]))}) AS rows_rejected"
    for t, k in _KEYS.items()
)


def _counts(label: str, count_label: str, parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql})) AS {count_label}" for name, sql in parts.items()
    )


OPEN_SHIPMENTS_DAILY = f"""
WITH s AS MATERIALIZED (SELECT * FROM {CLEAN_SHIPMENTS} WHERE status = 'In Transit' OR actual_delivery IS NOT NULL),
spine AS (SELECT CAST(d AS DATE) AS day, warehouse_id FROM (SELECT DISTINCT warehouse_id FROM s),
  generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d)),
open AS (SELECT *, actual_delivery IS NULL OR actual_delivery > day AS is_open FROM spine JOIN s
  ON s.warehouse_id IS NOT DISTINCT FROM spine.warehouse_id AND (shipment_date <= day OR actual_delivery = day)),
counts AS (SELECT day, open.warehouse_id, count(*) FILTER (WHERE shipment_date = day) AS dispatched,
  count(*) FILTER (WHERE actual_delivery = day) AS closed,
  count(*) FILTER (WHERE is_open AND shipment_date <= day) AS open_shipments,
  count(*) FILTER (WHERE is_open AND shipment_date <= day AND expected_delivery < day) AS overdue_shipments
  FROM open GROUP BY 1, 2)
SELECT spine.day, spine.warehouse_id, coalesce(dispatched, 0) AS dispatched, coalesce(closed, 0) AS closed,
  coalesce(open_shipments, 0) AS open_shipments, coalesce(overdue_shipments, 0) AS overdue_shipments
FROM spine LEFT JOIN counts ON counts.day = spine.day AND counts.warehouse_id IS NOT DISTINCT FROM spine.warehouse_id"""

VEHICLE_OVERLOADS = f"""
WITH l AS (SELECT vehicle_id, shipment_date, count(*) AS shipments, sum(weight_kg) AS load_kg FROM {CLEAN_SHIPMENTS} GROUP BY 1, 2)
SELECT l.vehicle_id, shipment_date, vehicle_type, capacity_kg, shipments, load_kg, load_kg - capacity_kg AS excess_kg
FROM l JOIN {CLEAN_VEHICLES} v ON l.vehicle_id = v.vehicle_id WHERE load_kg > capacity_kg"""

SHIPMENTS_OUTSIDE_COVERAGE = f"""
WITH s AS MATERIALIZED (SELECT carrier_id, lower(trim(destination_city)) AS city FROM {CLEAN_SHIPMENTS}),
zones AS (SELECT carrier_id, lower(trim(unnest(string_split(coverage_zones, ',')))) AS city FROM {CLEAN_CARRIERS})
SELECT s.carrier_id, s.city AS destination_city, count(*) AS shipments,
  count(*) * 100.0 / (SELECT count(*) FROM s a WHERE a.carrier_id = s.carrier_id)::DOUBLE AS share_pct
FROM s JOIN {CLEAN_CARRIERS} c ON c.carrier_id = s.carrier_id
WHERE coverage_zones IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.carrier_id = s.carrier_id AND z.city = s.city)
GROUP BY 1, 2"""

KPIS_BY_WEEKDAY_AND_HUB_STATE = f"""
WITH s AS MATERIALIZED (SELECT s.*, state FROM {CLEAN_SHIPMENTS} s LEFT JOIN {CLEAN_WAREHOUSES} w ON s.warehouse_id = w.warehouse_id),
loss AS (SELECT shipment_id, sum(loss_amount) AS loss FROM delivery_exceptions GROUP BY 1)
SELECT year(shipment_date) AS year, quarter(shipment_date) AS quarter, dayname(shipment_date) AS day_name, state AS warehouse_state,
  count(*) AS total_shipments, count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments,
  coalesce(count(*) FILTER (WHERE status = 'Delivered' AND is_on_time) * 100.0
    / nullif(count(*) FILTER (WHERE status = 'Delivered'), 0), 0)::DOUBLE AS otd_pct,
  count(*) FILTER (WHERE status = 'RTO') * 100.0 / count(*) AS rto_rate_pct,
  avg(actual_transit_days) FILTER (WHERE status = 'Delivered') AS avg_transit_days,
  sum(shipping_cost) AS total_revenue, sum(loss) AS total_exception_loss
FROM s LEFT JOIN loss ON loss.shipment_id = s.shipment_id GROUP BY ALL"""


def _link(fact: str, column: str, target: str, key: str) -> str:
    hit = f"{column} IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)"
    return (f"SELECT '{fact}' AS from_table, '{target}' AS to_table, count(*) AS from_rows, (SELECT count(*) FROM {target}) AS to_rows, "
            f"count(*) FILTER (WHERE {hit}) AS linked_rows, count(*) FILTER (WHERE {column} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE NOT {hit}) AS unmatched_rows FROM {fact}")


STAR_SCHEMA_BUILD = f"""
WITH dim_warehouses AS {CLEAN_WAREHOUSES}, dim_carriers AS {CLEAN_CARRIERS}, dim_vehicles AS {CLEAN_VEHICLES},
fact_shipments AS {CLEAN_SHIPMENTS}, fact_exceptions AS (SELECT * FROM delivery_exceptions),
dim_date AS (SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d))
""" + " UNION ALL ".join((
    _link("fact_shipments", "warehouse_id", "dim_warehouses", "warehouse_id"),
    _link("fact_shipments", "carrier_id", "dim_carriers", "carrier_id"),
    _link("fact_shipments", "vehicle_id", "dim_vehicles", "vehicle_id"),
    _link("fact_shipments", "shipment_date", "dim_date", "date"),
    _link("fact_exceptions", "shipment_id", "fact_shipments", "shipment_id"),
    _link("fact_exceptions", "reported_date", "dim_date", "date"),
))


def _column_statistics(table: str, column: str, kind: str) -> str:
    def only(wanted: str, sql: str, dtype: str) -> str:
        return sql if kind == wanted else f"CAST(NULL AS {dtype})"

    x = f"CAST({column} AS DOUBLE)"
    top = f"(SELECT {{}} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    figures = {
        "mean": f"avg({x})", "stddev": f"stddev_samp({x})", "min_number": f"min({x})", "q25": f"quantile_cont({x}, 0.25)",
        "median": f"quantile_cont({x}, 0.5)", "q75": f"quantile_cont({x}, 0.75)", "max_number": f"max({x})",
    }
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls, "
        f"count(DISTINCT {column}) AS distinct_values, "
        + ", ".join(f"{only('number', sql, 'DOUBLE')} AS {name}" for name, sql in figures.items())
        + f", {only('date', f'min({column})', 'DATE')} AS first_date, {only('date', f'max({column})', 'DATE')} AS last_date"
        + f", {only('text', top.format(column), 'VARCHAR')} AS top_value, {only('text', top.format('count(*)'), 'BIGINT')} AS top_count FROM {table}"
    )


def _summary_statistics() -> str:
    sources = {"warehouses": CLEAN_WAREHOUSES, "shipments": CLEAN_SHIPMENTS, "inventory": CLEAN_INVENTORY,
               "carriers": CLEAN_CARRIERS, "vehicles": CLEAN_VEHICLES, "delivery_exceptions": "(SELECT * FROM delivery_exceptions)"}
    derived = {
        "warehouses": {"utilisation_pct": "number"}, "inventory": {"is_slow_moving": "other"},
        "shipments": {"actual_transit_days": "number", "planned_transit_days": "number", "delay_days": "number", "is_on_time": "other",
                      "cost_per_kg": "number", "shipment_month": "text", "shipment_quarter": "text"},
    }
    kinds = {"string": "text", "date": "date", "boolean": "other"}
    names = {t: "exceptions_clean" if t == "delivery_exceptions" else f"{t}_clean" for t in sources}
    parts = [
        _column_statistics(names[t], column, kind) for t in sources
        for column, kind in ({f.name: kinds.get(f.dataType.simpleString(), "number") for f in SCHEMAS[t]} | derived.get(t, {})).items()
    ]
    return "WITH " + ", ".join(f"{names[t]} AS MATERIALIZED {sql}" for t, sql in sources.items()) + " " + " UNION ALL ".join(parts)


SUMMARY_STATISTICS = _summary_statistics()


KPI_AGGREGATES_REFRESH = f"""
WITH l AS (SELECT shipment_id, sum(loss_amount) AS loss FROM delivery_exceptions GROUP BY 1)
SELECT s.shipment_date, s.destination_city, s.carrier_id, v.vehicle_type, count(*) AS total_shipments,
  count(*) FILTER (WHERE status = 'RTO') AS returned_shipments,
  count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments,
  count(*) FILTER (WHERE status = 'Delivered' AND is_on_time) AS on_time_deliveries,
  count(*) FILTER (WHERE status = 'Delivered' AND attempt_count = 1) AS first_attempt_deliveries,
  sum(actual_transit_days) FILTER (WHERE status = 'Delivered') AS transit_days,
  count(actual_transit_days) FILTER (WHERE status = 'Delivered') AS transit_shipments,
  sum(shipping_cost) AS revenue, count(shipping_cost) AS priced_shipments, sum(weight_kg) AS weight_kg, sum(l.loss) AS exception_loss
FROM {CLEAN_SHIPMENTS} s LEFT JOIN {CLEAN_VEHICLES} v ON s.vehicle_id = v.vehicle_id LEFT JOIN l ON s.shipment_id = l.shipment_id
GROUP BY 1, 2, 3, 4"""

SILENT_SHIPMENTS_STREAM = """
WITH n AS (SELECT max(event_time) AS t FROM shipment_events),
l AS (SELECT shipment_id, event_type, event_time, location,
  row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, event_id DESC) AS k FROM shipment_events WHERE shipment_id IS NOT NULL)
SELECT shipment_id, event_type AS last_event_type, event_time AS last_event_time, location AS last_location,
  (epoch_us(n.t) - epoch_us(event_time)) / 3600000000.0 AS silent_hours
FROM l, n WHERE k = 1 AND event_time < n.t - INTERVAL 48 HOUR AND coalesce(upper(trim(event_type, ' ')), '') NOT IN ('DELIVERED', 'RTO')"""

EXPECTED_SQL: dict[str, str] = {
    "silent_shipments_stream": SILENT_SHIPMENTS_STREAM,
    "kpi_aggregates_refresh": KPI_AGGREGATES_REFRESH,
    "monthly_on_time_delivery": MONTHLY_ON_TIME_DELIVERY,
    "carrier_performance": CARRIER_PERFORMANCE,
    "warehouse_utilisation": WAREHOUSE_UTILISATION,
    "city_performance": CITY_PERFORMANCE,
    "vehicle_type_cost": VEHICLE_TYPE_COST,
    "exception_analysis": EXCEPTION_ANALYSIS,
    "delay_quartiles": DELAY_QUARTILES,
    "monthly_volume": MONTHLY_VOLUME,
    "first_attempt_rate": FIRST_ATTEMPT_RATE,
    "payment_performance": PAYMENT_PERFORMANCE,
    "shipment_summary": SHIPMENT_SUMMARY,
    "carrier_scorecard": CARRIER_SCORECARD,
    "warehouse_health": WAREHOUSE_HEALTH,
    "clean_shipments": CLEAN_SHIPMENTS_SQL,
    "clean_warehouses": CLEAN_WAREHOUSES_SQL,
    "clean_inventory": CLEAN_INVENTORY_SQL,
    "clean_carriers": CLEAN_CARRIERS_SQL,
    "clean_vehicles": CLEAN_VEHICLES_SQL,
    "cleaning_report": CLEANING_REPORT,
    "operations_kpis": OPERATIONS_KPIS,
    "monthly_trend": MONTHLY_TREND,
    "city_delivery_rate": CITY_DELIVERY_RATE,
    "status_breakdown": STATUS_BREAKDOWN,
    "carrier_dashboard": CARRIER_DASHBOARD,
    "warehouse_kpis": WAREHOUSE_KPIS,
    "utilisation_bars": UTILISATION_BARS,
    "inventory_by_category": INVENTORY_BY_CATEGORY,
    "top_slow_movers": TOP_SLOW_MOVERS,
    "fleet_utilisation": FLEET_UTILISATION,
    "exception_kpis": EXCEPTION_KPIS,
    "exceptions_by_type": EXCEPTIONS_BY_TYPE,
    "monthly_exceptions": MONTHLY_EXCEPTIONS,
    "unresolved_exceptions": UNRESOLVED_EXCEPTIONS,
    "number_exceptions": NUMBER_EXCEPTIONS,
    "shipment_current_state": SHIPMENT_CURRENT_STATE,
    "orphan_references": ORPHAN_REFERENCES,
    "otd_by_city_carrier": OTD_BY_CITY_CARRIER,
    "idle_inventory_ranking": IDLE_INVENTORY_RANKING,
    "stage_bottlenecks": STAGE_BOTTLENECKS,
    "scan_gap_alerts": SCAN_GAP_ALERTS,
    "late_scans": LATE_SCANS,
    "dedup_tracking_events_stream": DEDUP_TRACKING_EVENTS_STREAM,
    "tracking_latest_status_stream": TRACKING_LATEST_STATUS_STREAM,
    "scan_counts_hourly_stream": SCAN_COUNTS_HOURLY_STREAM,
    "event_status_mismatch": EVENT_STATUS_MISMATCH,
    "shipments_mom_growth": SHIPMENTS_MOM_GROWTH,
    "rolling_otd_three_months": ROLLING_OTD_THREE_MONTHS,
    "first_attempt_pct_by_city": FIRST_ATTEMPT_PCT_BY_CITY,
    "cost_per_kg_by_vehicle_type": COST_PER_KG_BY_VEHICLE_TYPE,
    "exception_loss_by_carrier": EXCEPTION_LOSS_BY_CARRIER,
    "route_cost": ROUTE_COST,
    "damage_rate": DAMAGE_RATE,
    "delay_correlation": DELAY_CORRELATION,
    "cod_reconciliation": COD_RECONCILIATION,
    "journey_times": JOURNEY_TIMES,
    "hub_dwell_times": HUB_DWELL_TIMES,
    "shipment_milestones": SHIPMENT_MILESTONES,
    "assortment_by_region": ASSORTMENT_BY_REGION,
    "open_shipments_daily": OPEN_SHIPMENTS_DAILY,
    "vehicle_overloads": VEHICLE_OVERLOADS,
    "shipments_outside_coverage": SHIPMENTS_OUTSIDE_COVERAGE,
    "kpis_by_weekday_and_hub_state": KPIS_BY_WEEKDAY_AND_HUB_STATE,
    "star_schema_build": STAR_SCHEMA_BUILD,
    "summary_statistics": SUMMARY_STATISTICS,
}

EXPECTED_SQL["constraint_violations"] = CONSTRAINT_VIOLATIONS
EXPECTED_SQL["load_raw_tables"] = LOAD_RAW_TABLES
EXPECTED_SQL["clean_all_tables"] = _counts("table_name", "rows", {
    "warehouses_clean": CLEAN_WAREHOUSES_SQL, "shipments_clean": CLEAN_SHIPMENTS_SQL,
    "inventory_clean": CLEAN_INVENTORY_SQL, "carriers_clean": CLEAN_CARRIERS_SQL,
    "vehicles_clean": CLEAN_VEHICLES_SQL, "exceptions_clean": "SELECT * FROM delivery_exceptions",
})
EXPECTED_SQL["clean_new_exports"] = EXPECTED_SQL["clean_all_tables"]
EXPECTED_SQL["analysis_suite_run"] = _counts("analysis", "rows_written", {
    name: EXPECTED_SQL[name] for name in (
        "monthly_on_time_delivery", "carrier_performance", "warehouse_utilisation", "city_performance",
        "vehicle_type_cost", "exception_analysis", "delay_quartiles", "monthly_volume", "first_attempt_rate",
        "payment_performance")
})
EXPECTED_SQL["dashboard_refresh_run"] = _counts("dataset", "rows_written", {
    name: EXPECTED_SQL[name] for name in (
        "operations_kpis", "monthly_trend", "city_delivery_rate", "status_breakdown", "carrier_dashboard",
        "warehouse_kpis", "utilisation_bars", "inventory_by_category", "top_slow_movers", "fleet_utilisation",
        "exception_kpis", "exceptions_by_type", "monthly_exceptions", "unresolved_exceptions")
})
