"""Apply inventory edits (upserts and deletes) to the interface dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from linkgauge.functions.expressions import alias_columns
from linkgauge.operators.cleaning import clean_inventory
from linkgauge.operators.relational import first_per_key
from linkgauge.operators.series import Series
from linkgauge.operators.skew import Groups
from linkgauge.schemas import (
    DIMENSION,
    BOOLEAN,
    INTERFACE_KEYS,
    LONG,
    TIMESTAMP_NTZ,
    build_schema,
)

EDIT_SCHEMA = build_schema(
    DIMENSION, change_id=LONG, changed_at=TIMESTAMP_NTZ, is_delete=BOOLEAN
)


def get_valid_edits(changes: DataFrame) -> DataFrame:
    """Return the upserts and deletes with non-null interface keys, cleaned like the dimension."""
    supported_changes = changes.where("change_type IN ('upsert', 'delete')")
    edits = clean_inventory(supported_changes).dropna(subset=list(INTERFACE_KEYS))
    return edits.withColumn("is_delete", expr("change_type = 'delete'")).select(
        *EDIT_SCHEMA.names
    )


def merge_edits(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Replace the rows of each edited interface with its latest edit.

    ``current`` is a dimension or a previous merge result. Deletes are kept as tombstones,
    so that a late-arriving, backdated edit cannot restore a deleted interface.
    """
    combined = current.unionByName(edits, allowMissingColumns=True)
    newest_first = [desc("changed_at"), desc("change_id")]
    latest_edits = first_per_key(
        combined.where("change_id IS NOT NULL"), INTERFACE_KEYS, newest_first
    )
    edited_keys = edits.select(*INTERFACE_KEYS).distinct()
    unedited = combined.where("change_id IS NULL").join(
        edited_keys, list(INTERFACE_KEYS), "anti"
    )
    return unedited.unionByName(latest_edits)


def build_dimension_history(dimension: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each interface, with versions valid over ``[valid_from, valid_to)``.

    A null bound is open-ended. The rows of ``dimension`` are the initial versions, and a delete
    closes a version without opening a new one.
    """
    effective_edits = first_per_key(
        edits, [*INTERFACE_KEYS, "changed_at"], [desc("change_id")]
    )
    edited_versions = (
        Series.of(
            effective_edits, Groups.measure(edits, INTERFACE_KEYS), ["changed_at"]
        )
        .reversed()
        .previous(valid_to="changed_at")
        .where("NOT is_delete")
        .rows.selectExpr(
            *DIMENSION.names, "changed_at AS valid_from", "valid_to", "change_id"
        )
    )
    first_edits = edits.groupBy(*INTERFACE_KEYS).agg(
        *alias_columns(valid_to="min(changed_at)")
    )
    initial_versions = dimension.join(first_edits, list(INTERFACE_KEYS), "left")
    return edited_versions.unionByName(initial_versions, allowMissingColumns=True)
