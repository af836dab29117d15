"""Declared schemas and constraints of the claims tables and change feeds.

The eight claims tables mirror the relational model of a claims-management
database: every table has an integer primary key ``id``; money is
``DECIMAL(18,2)``; dates are ``DATE``.  Parquet enforces none of the
constraints, so they are declared here and checked by the audits.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _struct(
        ("id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("gender", T.StringType()),
        ("age", T.IntegerType()),
        ("country", T.StringType()),
    ),
    "insurers": _struct(("id", T.LongType()), ("insurer_company", T.StringType())),
    "hospitals": _struct(("id", T.LongType()), ("hospital_name", T.StringType())),
    "claims": _struct(
        ("id", T.LongType()),
        ("patient_id", T.LongType()),
        ("insurer_id", T.LongType()),
        ("hospital_id", T.LongType()),
        ("submitted", T.DateType()),
        ("responded", T.DateType()),
        ("overall_status", T.StringType()),
        ("total", MONEY),
    ),
    "medical_services": _struct(
        ("id", T.LongType()),
        ("claim_id", T.LongType()),
        ("service_type", T.StringType()),
        ("price", MONEY),
    ),
    "service_status": _struct(
        ("id", T.LongType()),
        ("medical_service_id", T.LongType()),
        ("status", T.StringType()),
        ("reason", T.StringType()),
    ),
    "payments": _struct(
        ("id", T.LongType()),
        ("claim_id", T.LongType()),
        ("covered_amount", MONEY),
    ),
    "premiums": _struct(
        ("id", T.LongType()),
        ("patient_id", T.LongType()),
        ("amount", MONEY),
        ("frequency", T.StringType()),
    ),
}

FEED_SCHEMAS: dict[str, T.StructType] = {
    "service_feed": _struct(
        ("feed_id", T.LongType()),
        ("claim_id", T.LongType()),
        ("service_type", T.StringType()),
        ("price", MONEY),
        ("sent_at", T.TimestampType()),
        ("received_at", T.TimestampType()),
    ),
    "status_feed": _struct(
        ("feed_id", T.LongType()),
        ("medical_service_id", T.LongType()),
        ("status", T.StringType()),
        ("reason", T.StringType()),
        ("event_time", T.TimestampType()),
        ("received_at", T.TimestampType()),
    ),
    "claim_updates": _struct(
        ("feed_id", T.LongType()),
        ("op", T.StringType()),
        ("claim_id", T.LongType()),
        ("patient_id", T.LongType()),
        ("insurer_id", T.LongType()),
        ("hospital_id", T.LongType()),
        ("submitted", T.DateType()),
        ("responded", T.DateType()),
        ("overall_status", T.StringType()),
        ("total", MONEY),
        ("updated_at", T.TimestampType()),
    ),
    "payment_dates": _struct(("payment_id", T.LongType()), ("paid_on", T.DateType())),
}

# For each claim, the newest change that was merged and whether it deleted the
# claim's status rows.
MERGED_UPDATES = _struct(("id", T.LongType()), ("updated_at", T.TimestampType()), ("feed_id", T.LongType()),
                         ("purged", T.BooleanType()))

# Accepted status events by feed_id (``id``), with their claim and the id of their status row.
LANDED_STATUSES = _struct(("id", T.LongType()), ("status_id", T.LongType()), ("claim_id", T.LongType()),
                          ("medical_service_id", T.LongType()), ("status", T.StringType()), ("reason", T.StringType()),
                          ("received_at", T.TimestampType()))

# For each claim (``id``) with status events: its status rows before the first
# one, whether one of those is unfinished, and the first event and the first
# unfinished one in order of arrival.
_ARRIVAL = _struct(("received_at", T.TimestampType()), ("feed_id", T.LongType()))
CLAIM_PROGRESS = _struct(("id", T.LongType()), ("existing_rows", T.LongType()), ("blocked", T.BooleanType()),
                         ("first_order", _ARRIVAL), ("first_unfinished", _ARRIVAL))

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
FEED_NAMES: tuple[str, ...] = tuple(FEED_SCHEMAS)

# Columns declared NOT NULL (besides the primary keys), per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "patients": ("first_name", "last_name", "gender", "age", "country"),
    "insurers": ("insurer_company",),
    "hospitals": ("hospital_name",),
    "claims": ("submitted", "total"),
    "medical_services": ("service_type", "price"),
    "service_status": ("status",),
    "payments": ("covered_amount",),
    "premiums": ("frequency",),
}

# Allowed values of the four enumerated columns (exact, case-sensitive text).
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("patients", "gender"): ("F", "M"),
    ("claims", "overall_status"): ("partially approved", "rejected", "approved"),
    ("service_status", "status"): ("pending", "progress", "rejected", "finished"),
    ("premiums", "frequency"): ("yearly", "monthly"),
}

# Foreign keys: (child table, column, parent table).  Parents are keyed by id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("claims", "patient_id", "patients"),
    ("claims", "insurer_id", "insurers"),
    ("claims", "hospital_id", "hospitals"),
    ("medical_services", "claim_id", "claims"),
    ("service_status", "medical_service_id", "medical_services"),
    ("payments", "claim_id", "claims"),
    ("premiums", "patient_id", "patients"),
)

# Columns whose values must be unique within their table, besides id.
UNIQUE: tuple[tuple[str, str], ...] = (("hospitals", "hospital_name"),)

# Claim and service status values used by the lifecycle rules.
APPROVED = "approved"
REJECTED = "rejected"
FINISHED = "finished"
PENDING = "pending"
