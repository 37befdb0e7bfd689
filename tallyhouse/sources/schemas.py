"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

# Ingestion timestamp of a raw row.
INGESTED_AT = "_ingested_at"

# Ingestion date, optional in raw tables. Parquet predicate pushdown works on dates but not on TIMESTAMP_NTZ.
INGESTED_ON = "ingested_on"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Schemas of the six source tables as exported by the app. The first column of each is its ID.
SOURCES = {
    "schools": _build_schema(
        school_id=BIGINT,
        name=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip_code=TEXT,
        created_at=TIME,
    ),
    "products": _build_schema(
        product_id=BIGINT,
        name=TEXT,
        category=TEXT,
        price=DOUBLE,
        points_per_dollar=INT,
        created_at=TIME,
    ),
    "app_users": _build_schema(
        user_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        school_id=BIGINT,
        created_at=TIME,
        user_type=TEXT,
        is_verified=INT,
        device_id=TEXT,
        marketing_channel=TEXT,
    ),
    "referrals": _build_schema(
        referral_id=BIGINT,
        referrer_user_id=BIGINT,
        referred_email=TEXT,
        referred_user_id=BIGINT,
        referral_code=TEXT,
        sent_at=TIME,
        converted_at=TIME,
        status=TEXT,
    ),
    "purchases": _build_schema(
        purchase_id=BIGINT,
        user_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        price_paid=DOUBLE,
        points_earned=INT,
        purchased_at=TIME,
        day_of_week=TEXT,
        hour_of_day=INT,
    ),
    "app_events": _build_schema(
        event_id=BIGINT,
        user_id=BIGINT,
        event_type=TEXT,
        event_at=TIME,
        referral_id=BIGINT,
        metadata_json=TEXT,
    ),
}

# Source table aliases used in exports and SQL.
SHORT_NAMES = {"app_users": "users", "app_events": "events"}

# All tables in a data directory: the sources with their ingestion timestamp, plus the operational tables.
TABLES = {
    **{
        name: StructType([*schema, StructField(INGESTED_AT, TIME)])
        for name, schema in SOURCES.items()
    },
    "product_extracts": _build_schema(
        product_id=BIGINT,
        extracted_at=TIME,
        name=TEXT,
        category=TEXT,
        price=DOUBLE,
        points_per_dollar=INT,
    ),
    "landing_lines": _build_schema(
        file_name=TEXT, line_no=BIGINT, feed=TEXT, landed_at=TIME, line_text=TEXT
    ),
    "data_contracts": _build_schema(
        name=TEXT,
        layer=TEXT,
        owner=TEXT,
        description=TEXT,
        primary_key=TEXT,
        freshness_field=TEXT,
        sla=_build_schema(fresh_within_days=INT, min_rows=BIGINT),
        critical_tests=ArrayType(TEXT),
    ),
    "run_artifacts": _build_schema(file_name=TEXT, run_id=TEXT, kind=TEXT, body=TEXT),
    "run_logs": _build_schema(run_id=TEXT, log_text=TEXT),
    "erasure_requests": _build_schema(
        request_id=BIGINT, user_id=BIGINT, email=TEXT, requested_at=TIME
    ),
}


def id_column(source: str) -> str:
    """Return the name of a source table's ID column."""
    return SOURCES[source].names[0]
