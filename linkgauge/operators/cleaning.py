"""Silver layer: typed, deduplicated polls and the interface dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    monotonically_increasing_id,
    rank,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from linkgauge.functions.expressions import derive
from linkgauge.functions.parsing import parse
from linkgauge.functions.text import row_hash
from linkgauge.operators.landing import blank_to_null
from linkgauge.operators.relational import first_per_key
from linkgauge.operators.repeats import DuplicateKeyFilter
from linkgauge.operators.skew import may_be_oversized
from linkgauge.schemas import (
    DIMENSION,
    INTERFACE_KEYS,
    POLL,
    RATED_INTERFACE_KEYS,
    STRING,
)

# Empty ids are read as null, so the empty string is a safe sentinel for a null id.
DEDUP_KEY = "ifnull(poll_id, '')"


def get_non_string_fields(schema: StructType) -> StructType:
    """Return the non-string fields of ``schema``."""
    return StructType([field for field in schema if field.dataType != STRING])


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns into the types in ``schema``; other columns pass through."""
    return df.withColumns(
        {f.name: parse(f.name, f.dataType) for f in get_non_string_fields(schema)}
    )


def trim_keys(df: DataFrame) -> DataFrame:
    """Trim the interface keys, which can have leading or trailing spaces in manually maintained tables."""
    return derive(df, **{key: f"trim({key})" for key in INTERFACE_KEYS})


def deduplicate_bronze(
    bronze: DataFrame, *tiebreakers: str, arrival: str = "received_at"
) -> DataFrame:
    """Return the earliest-arriving record for each poll, typed and with its ingestion metadata.

    The row hash breaks ties in arrival time, so the result does not depend on row order.
    Polls with a null id are treated as duplicates of one another.
    """
    order_by = [arrival, unhex("_row_hash"), *tiebreakers]
    return first_per_key(cast_columns(bronze, POLL), ["poll_id"], order_by)


def deduplicate_polls(
    polls: DataFrame, key: str = "poll_id", arrival: str = "received_at"
) -> DataFrame:
    """Deduplicate like ``deduplicate_bronze`` with a smaller shuffle; return typed polls and their ``key``.

    Row hashes do not compress and would be nearly half of the shuffle data, so they are computed
    after the shuffle, for duplicates tied on arrival time. Only rows with a hot key are hashed
    before it, so that each map task still emits just one row for that key.
    """
    int_fields = StructType(
        [field for field in POLL if isinstance(field.dataType, IntegralType)]
    )
    other_fields = StructType([field for field in POLL if field not in int_fields])
    maybe_hot_key = may_be_oversized(polls, key)
    digest = unhex(row_hash(POLL.names))

    # Shuffle integers as typed values. Keep the raw strings only where the cast does not round-trip.
    raw_strings = f"array({', '.join(int_fields.names)})"
    round_trip_strings = (
        f"array({', '.join(f'string({name})' for name in int_fields.names)})"
    )
    pre_shuffle_tiebreaker = when(
        maybe_hot_key, struct(digest, monotonically_increasing_id())
    )
    typed = cast_columns(
        derive(polls, _text=raw_strings, _early_rank=pre_shuffle_tiebreaker), int_fields
    )
    packed = derive(typed, _text=f"if(_text <=> {round_trip_strings}, NULL, _text)")

    arrival_window = Window.partitionBy(key).orderBy(arrival, "_early_rank")
    earliest = derive(packed, _place=rank().over(arrival_window)).where("_place = 1")
    adjacent_ranks = (
        offset_fn("_place").over(arrival_window) for offset_fn in (lag, lead)
    )
    flagged = derive(earliest, _tied=coalesce(*adjacent_ranks).isNotNull())
    raw_string_exprs = {
        name: f"ifnull(_text[{i}], string({name}))"
        for i, name in enumerate(int_fields.names)
    }
    unpacked = derive(flagged, _numbers=struct(*int_fields.names), **raw_string_exprs)
    hashed = derive(
        unpacked,
        _digest=when(col("_tied"), digest),
        **{name: f"_numbers.{name}" for name in int_fields.names},
    )
    deduplicated = cast_columns(first_per_key(hashed, [key], ["_digest"]), other_fields)
    return deduplicated.select(*dict.fromkeys([*POLL.names, key]))


def build_silver(
    bronze: DataFrame,
    arrival: str = "received_at",
    duplicate_filter: DuplicateKeyFilter | None = None,
) -> DataFrame:
    """Build one typed row per poll. Deduplicating first prevents pairing a poll with itself.

    If the poll ids are already counted, pass ``duplicate_filter`` to shuffle only possible duplicates.
    """
    if duplicate_filter is None:
        return deduplicate_polls(bronze, arrival=arrival)
    unique_polls, possible_duplicates = duplicate_filter.split(bronze)
    typed = cast_columns(unique_polls, POLL).select(*POLL.names)
    return typed.unionByName(deduplicate_polls(possible_duplicates, arrival=arrival))


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Trim the keys and cast the speed of inventory rows; other columns pass through."""
    return cast_columns(trim_keys(blank_to_null(raw, DIMENSION.names)), DIMENSION)


def build_dimension(inventory: DataFrame) -> DataFrame:
    """Build the interface dimension. Duplicate keys are kept so that quality checks can report them."""
    return clean_inventory(inventory).select(*DIMENSION.names)


def ratings(dimension: DataFrame) -> DataFrame:
    """Return the distinct rated speeds of each interface in the dimension."""
    return dimension.select(*RATED_INTERFACE_KEYS).distinct()
