"""Declared schemas of the seven operational tables.

Tables are always read with these schemas, never an inferred one, so a
pincode keeps its leading zeros and money stays exact decimal.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, B, D = StringType(), IntegerType(), LongType(), BooleanType(), DateType()

WAREHOUSES = _schema(
    ("warehouse_id", S), ("warehouse_name", S), ("city", S), ("state", S), ("pincode", S),
    ("total_capacity", I), ("current_stock", I), ("manager_name", S), ("is_active", B),
)
CARRIERS = _schema(
    ("carrier_id", S), ("carrier_name", S), ("carrier_type", S), ("vehicle_types", S),
    ("coverage_zones", S), ("rating", DecimalType(3, 1)), ("is_active", B),
)
VEHICLES = _schema(
    ("vehicle_id", S), ("carrier_id", S), ("vehicle_type", S), ("capacity_kg", DecimalType(8, 2)),
    ("fuel_type", S), ("city", S), ("is_available", B),
)
SHIPMENTS = _schema(
    ("shipment_id", S), ("warehouse_id", S), ("carrier_id", S), ("vehicle_id", S),
    ("origin_city", S), ("destination_city", S), ("destination_pincode", S),
    ("shipment_date", D), ("expected_delivery", D), ("actual_delivery", D), ("status", S),
    ("weight_kg", DecimalType(8, 2)), ("distance_km", DecimalType(8, 2)),
    ("shipping_cost", DecimalType(10, 2)), ("is_cod", B), ("cod_amount", DecimalType(10, 2)),
    ("is_fragile", B), ("attempt_count", I),
)
SHIPMENT_EVENTS = _schema(
    ("event_id", L), ("shipment_id", S), ("event_time", TimestampNTZType()), ("event_type", S),
    ("location", S), ("notes", S),
)
INVENTORY = _schema(
    ("inventory_id", L), ("warehouse_id", S), ("sku_id", S), ("sku_name", S), ("category", S),
    ("quantity", I), ("unit_weight_kg", DecimalType(6, 2)), ("last_updated", D), ("days_in_stock", I),
)
DELIVERY_EXCEPTIONS = _schema(
    ("exception_id", L), ("shipment_id", S), ("exception_type", S), ("reported_date", D),
    ("resolution", S), ("resolution_date", D), ("loss_amount", DecimalType(10, 2)),
)

SCHEMAS: dict[str, StructType] = {
    "warehouses": WAREHOUSES,
    "carriers": CARRIERS,
    "vehicles": VEHICLES,
    "shipments": SHIPMENTS,
    "shipment_events": SHIPMENT_EVENTS,
    "inventory": INVENTORY,
    "delivery_exceptions": DELIVERY_EXCEPTIONS,
}

# Primary key of each table, as declared by the operational database.
KEYS: dict[str, str] = {
    "warehouses": "warehouse_id",
    "carriers": "carrier_id",
    "vehicles": "vehicle_id",
    "shipments": "shipment_id",
    "shipment_events": "event_id",
    "inventory": "inventory_id",
    "delivery_exceptions": "exception_id",
}

# Columns declared NOT NULL besides the key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "warehouses": ("warehouse_name",),
    "carriers": ("carrier_name",),
    "vehicles": (),
    "shipments": ("shipment_date",),
    "shipment_events": ("event_time",),
    "inventory": (),
    "delivery_exceptions": (),
}

# Declared maximum string lengths, in characters, per table and column.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "warehouses": {
        "warehouse_id": 10, "warehouse_name": 100, "city": 50, "state": 50, "pincode": 6,
        "manager_name": 100,
    },
    "carriers": {"carrier_id": 10, "carrier_name": 100, "carrier_type": 30, "vehicle_types": 100},
    "vehicles": {"vehicle_id": 10, "carrier_id": 10, "vehicle_type": 30, "fuel_type": 20, "city": 50},
    "shipments": {
        "shipment_id": 15, "warehouse_id": 10, "carrier_id": 10, "vehicle_id": 10,
        "origin_city": 50, "destination_city": 50, "destination_pincode": 6, "status": 20,
    },
    "shipment_events": {"shipment_id": 15, "event_type": 50, "location": 100},
    "inventory": {"warehouse_id": 10, "sku_id": 15, "sku_name": 200, "category": 50},
    "delivery_exceptions": {"shipment_id": 15, "exception_type": 50, "resolution": 50},
}

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("vehicles", "carrier_id", "carriers", "carrier_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "carrier_id", "carriers", "carrier_id"),
    ("shipments", "vehicle_id", "vehicles", "vehicle_id"),
    ("shipment_events", "shipment_id", "shipments", "shipment_id"),
    ("inventory", "warehouse_id", "warehouses", "warehouse_id"),
    ("delivery_exceptions", "shipment_id", "shipments", "shipment_id"),
)

# Column defaults the database fills in when a load omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "warehouses": {"is_active": True},
    "carriers": {"is_active": True},
    "vehicles": {"is_available": True},
    "shipments": {"is_cod": False, "is_fragile": False, "attempt_count": 1},
}
