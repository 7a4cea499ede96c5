"""Column functions for raw text: row hashing, padding detection and CSV parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StructType

from linkgauge.functions.expressions import quoted
from linkgauge.schemas import to_string_schema

# Row hash format: the value separator and the null placeholder.
HASH_SEPARATOR = "||"
HASH_NULL = "<null>"

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'

# Spark's CSV parser fails the job on a line with more fields than this, in any mode.
_MAX_CSV_COLUMNS = 20_480


def row_hash(col_names: Sequence[str]) -> Column:
    """Return a deterministic SHA-256 hex digest of the given string columns."""
    values = ", ".join(f"coalesce({quoted(name)}, '{HASH_NULL}')" for name in col_names)
    return expr(f"sha2(concat_ws('{HASH_SEPARATOR}', {values}), 256)")


def is_padded(*col_names: str) -> Column:
    """Check whether any of the given columns has leading or trailing spaces."""
    return expr(
        " OR ".join(f"{quoted(name)} <> trim({quoted(name)})" for name in col_names)
    )


def csv_fields(line_col: str, schema: StructType) -> Column:
    """Parse a CSV line into a struct of strings.

    Missing and empty fields become null, and extra fields are dropped.
    """
    schema_fields_pattern = rf"(?s)\A((?>{_QUOTED_FIELD},|[^,]*+,){{{len(schema)}}}).*"
    may_overflow = octet_length(line_col) >= _MAX_CSV_COLUMNS
    line = when(
        may_overflow, regexp_replace(line_col, schema_fields_pattern, "$1")
    ).otherwise(col(line_col))
    return from_csv(line, to_string_schema(schema).simpleString(), {"escape": '"'})


def csv_field_count(line_col: str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quoted fields."""
    line = col(line_col)
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
