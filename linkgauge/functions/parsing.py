"""Strict parsing of string columns. Invalid values become null instead of raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

from linkgauge.functions.expressions import quoted

# Accepted formats. Spark's casts alone are too permissive: they accept '2026' as a timestamp.
INTEGER = r"\A\s*[+-]?\d+\s*\z"
_LOCAL_DATETIME = r"\A\s*(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_TIME = _LOCAL_DATETIME + r"Z?\s*\z"
OFFSET_TIME = _LOCAL_DATETIME + r"([+-]\d\d:\d\d)\s*\z"


def parse_integer(col_name: str, data_type: IntegralType) -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``, ignoring outer whitespace."""
    column = quoted(col_name)
    return expr(
        f"if({column} RLIKE r'{INTEGER}', try_cast({column} AS {data_type.simpleString()}), NULL)"
    )


def parse_time(col_name: str) -> Column:
    """Parse an ISO timestamp to UTC, ignoring the session time zone. No offset means UTC."""
    column = quoted(col_name)
    # Strip the Z suffix, or the cast would look up the time zone for every row and then ignore it.
    local_ts = f"try_cast(substring_index({column}, 'Z', 1) AS timestamp_ntz)"
    offset = f"regexp_extract({column}, r'{OFFSET_TIME}', 1)"
    return expr(f"""CASE
            WHEN {column} RLIKE r'{UTC_TIME}' THEN {local_ts}
            WHEN {column} RLIKE r'{OFFSET_TIME}' THEN convert_timezone({offset}, 'UTC', {local_ts})
        END""")


def parse(col_name: str, data_type: DataType) -> Column:
    """Parse the string column ``col_name`` as ``data_type``."""
    if isinstance(data_type, IntegralType):
        return parse_integer(col_name, data_type)
    if isinstance(data_type, TimestampNTZType):
        return parse_time(col_name)
    return col(quoted(col_name)).try_cast(data_type)
