"""Declared schemas and value domains of the delivered and stored tables.

Delivered tables are read with these schemas, never inferred. Stored tables
use the types of the store: identifiers as text, energy as decimal(8,2),
temperatures and degree-days as decimal(4,1).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight network zones, spelled exactly as the store accepts them.
VALID_ZONES = ("Lac-Nord", "Haute-Ville", "Plaine-Est", "Quai-Sud", "Docks", "Bois-Ouest", "Vieux-Moulin", "Campus-Tech")
# Allowed customer segments, customer types, subscribed powers (kVA), heating types,
# meter types and meter statuses.
SEGMENTS = ("particulier", "petit_pro", "entreprise", "collectivite")
CUSTOMER_TYPES = ("residentiel", "professionnel", "industriel")
KVA_VALUES = (6, 9, 12, 36, 120, 250)
HEATING_TYPES = ("electrique", "gaz", "reseau_chaleur", "autre")
METER_TYPES = ("communicant", "ancien")
STATUSES = ("actif", "resilie")

# Maximum text lengths, in characters, of the stored columns.
MAX_LENGTHS = {
    "customers": {"customer_id": 10, "segment": 20, "town": 50, "postal_code": 10},
    "meters": {
        "meter_id": 12,
        "customer_id": 10,
        "zone": 30,
        "customer_type": 20,
        "heating_type": 20,
        "meter_type": 20,
        "status": 20,
    },
    "weather": {"zone": 50},
    "readings": {"meter_id": 12, "zone": 50},
}

# Columns the store requires to be present.
REQUIRED = {
    "customers": ("customer_id", "segment", "town", "postal_code"),
    "meters": ("meter_id", "customer_id", "zone", "customer_type", "kva", "meter_type", "status"),
    "weather": ("date", "zone"),
    "readings": ("meter_id", "date"),
}

# Columns the export contract additionally requires.
EXPORT_REQUIRED = {
    "customers": ("joined_on", "floor_area_m2"),
    "meters": ("heating_type", "installed_on"),
    "weather": ("temp_mean", "temp_min", "temp_max", "hdd"),
    "readings": ("kwh", "zone"),
}

ENERGY = T.DecimalType(8, 2)
TEMPERATURE = T.DecimalType(4, 1)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DELIVERED = {
    "customers": _struct(
        ("customer_id", T.StringType()),
        ("segment", T.StringType()),
        ("town", T.StringType()),
        ("postal_code", T.StringType()),
        ("joined_on", T.DateType()),
        ("household_size", T.IntegerType()),
        ("floor_area_m2", T.IntegerType()),
    ),
    "meters": _struct(
        ("meter_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("zone", T.StringType()),
        ("customer_type", T.StringType()),
        ("kva", T.IntegerType()),
        ("heating_type", T.StringType()),
        ("meter_type", T.StringType()),
        ("installed_on", T.DateType()),
        ("status", T.StringType()),
    ),
    "weather": _struct(
        ("date", T.DateType()),
        ("zone", T.StringType()),
        ("temp_mean", T.DoubleType()),
        ("temp_min", T.DoubleType()),
        ("temp_max", T.DoubleType()),
        ("seq", T.LongType()),
    ),
    "daily_readings": _struct(
        ("meter_id", T.StringType()),
        ("date", T.DateType()),
        ("kwh", T.StringType()),
        ("zone", T.StringType()),
        ("delivered_on", T.DateType()),
        ("seq", T.LongType()),
    ),
    "hourly_readings": _struct(
        ("meter_id", T.StringType()),
        ("ts", T.TimestampNTZType()),
        ("kwh", T.DoubleType()),
    ),
    "incidents": _struct(
        ("incident_id", T.StringType()),
        ("started_at", T.TimestampNTZType()),
        ("duration_min", T.IntegerType()),
        ("zone", T.StringType()),
        ("type", T.StringType()),
        ("meters_affected", T.IntegerType()),
        ("cause", T.StringType()),
    ),
    "complaints": _struct(
        ("complaint_id", T.LongType()),
        ("date", T.DateType()),
        ("channel", T.StringType()),
        ("satisfaction", T.IntegerType()),
        ("customer_id", T.StringType()),
        ("message", T.StringType()),
    ),
    "fraud_cases": _struct(
        ("meter_id", T.StringType()),
        ("detected_on", T.DateType()),
        ("fraud_type", T.StringType()),
        ("status", T.StringType()),
    ),
    "terminations": _struct(
        ("termination_id", T.LongType()),
        ("meter_id", T.StringType()),
        ("last_supply_day", T.DateType()),
        ("recorded_on", T.DateType()),
        ("reason", T.StringType()),
    ),
}

STORED = {
    "customers": DELIVERED["customers"],
    "meters": DELIVERED["meters"],
    "weather": _struct(
        ("date", T.DateType()),
        ("zone", T.StringType()),
        ("temp_mean", TEMPERATURE),
        ("temp_min", TEMPERATURE),
        ("temp_max", TEMPERATURE),
        ("hdd", TEMPERATURE),
    ),
    "readings": _struct(
        ("meter_id", T.StringType()),
        ("date", T.DateType()),
        ("kwh", ENERGY),
        ("zone", T.StringType()),
    ),
}

# What the store keeps of a reading beside its own columns: whether its energy was
# imputed, and the number of the load that stored it.
READING_DETAILS = _struct(("imputed", T.BooleanType()), ("load", T.IntegerType()))

# Primary keys of the stored tables.
KEYS = {
    "customers": ("customer_id",),
    "meters": ("meter_id",),
    "weather": ("date", "zone"),
    "readings": ("meter_id", "date"),
}
