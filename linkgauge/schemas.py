"""Schemas of the input tables and marts. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
WIDE_DECIMAL = DecimalType(38)
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

INTERFACE_KEYS = ("device_id", "interface_id")
RATED_INTERFACE_KEYS = (*INTERFACE_KEYS, "rated_mbps")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return build_schema(**dict.fromkeys(schema.names, STRING))


POLL = build_schema(
    device_id=STRING,
    interface_id=STRING,
    poll_ts=TIMESTAMP_NTZ,
    in_octets=LONG,
    out_octets=LONG,
    if_speed_mbps=INT,
    admin_status=STRING,
    sys_uptime_s=LONG,
    poll_id=STRING,
)

DIMENSION = build_schema(
    device_id=STRING, interface_id=STRING, site=STRING, rated_mbps=INT, role=STRING
)

GOLD = build_schema(
    device_id=STRING,
    interface_id=STRING,
    site=STRING,
    role=STRING,
    rated_mbps=INT,
    bucket_start=TIMESTAMP_NTZ,
    in_octets_delta=LONG,
    out_octets_delta=LONG,
    in_mbps=DOUBLE,
    out_mbps=DOUBLE,
    util_pct=DOUBLE,
    wrap_flag=BOOLEAN,
    reboot_flag=BOOLEAN,
)

RAW_POLL = to_string_schema(POLL)
RAW_MASTER = to_string_schema(DIMENSION)
DELIVERED_POLL = build_schema(RAW_POLL, source_file=STRING, received_at=TIMESTAMP_NTZ)

INPUT_TABLES = {
    "if_polls": DELIVERED_POLL,
    "if_master": RAW_MASTER,
    "if_master_changes": build_schema(
        RAW_MASTER, change_id=LONG, changed_at=TIMESTAMP_NTZ, change_type=STRING
    ),
    "outage_windows": build_schema(
        window_id=LONG,
        device_id=STRING,
        interface_id=STRING,
        starts_at=TIMESTAMP_NTZ,
        ends_at=TIMESTAMP_NTZ,
        note=STRING,
    ),
    "poll_lines": build_schema(file_name=STRING, line_no=LONG, line_text=STRING),
    "stage_files": build_schema(
        upload_id=LONG,
        file_name=STRING,
        layout=STRING,
        uploaded_at=TIMESTAMP_NTZ,
        body=STRING,
    ),
}

MARTS = {"gold_iface_interval": GOLD, "silver_poll": POLL, "dim_interface": DIMENSION}
