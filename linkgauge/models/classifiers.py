"""Random forest classifiers that infer interface roles and device reboots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    expr,
    lit,
    log1p,
    when,
    zeroifnull,
)

from linkgauge.functions.clock import time_literal
from linkgauge.functions.counters import COUNTER32_MODULUS, unwrap_delta
from linkgauge.functions.expressions import Expr, as_column, derive, alias_columns
from linkgauge.functions.text import row_hash
from linkgauge.operators.series import Series
from linkgauge.schemas import INTERFACE_KEYS
from linkgauge.sources.scratch import materialize

ROLES = ("access", "edge", "core")

# An interface is held out if the hex hash of its keys starts with one of these digits.
HELD_OUT_DIGITS = ("0", "1", "2", "3")


def _safe_log(value: Expr) -> Column:
    """Return ``log1p(value)``, clamping negative values to 0 and preserving nulls."""
    value = as_column(value)
    return log1p(when(value < 0, 0).otherwise(value))


def _assemble_features(values: Sequence[Expr]) -> Column:
    return array(*(zeroifnull(as_column(value).cast("double")) for value in values))


def _with_probabilities(examples: DataFrame, num_classes: int) -> DataFrame:
    """Train on the rows that have a ``label``, and add class probabilities to every row."""
    examples = derive(materialize(examples), features=array_to_vector("features"))
    train_df = examples.where("label IS NOT NULL").select("label", "features")
    if train_df.isEmpty():
        return derive(examples, probabilities=lit([1 / num_classes] * num_classes))
    # Set the class count explicitly so classes missing from the training data are still included.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    classifier = RandomForestClassifier(numTrees=16, maxDepth=5, seed=0)
    model = classifier.fit(train_df.withMetadata("label", label_metadata))
    return derive(
        model.transform(examples), probabilities=vector_to_array("probability")
    )


def classify_roles(intervals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Predict a role for every interface from its traffic alone.

    The features are volume, burstiness, the outbound/inbound ratio, and the phase of the daily
    seasonality. All use a log scale, which limits the effect of a false counter wrap. The model
    is trained on interfaces with exactly one inventory row, excluding a 25% holdout set.
    """
    valid_intervals = intervals.dropna(subset=[*INTERFACE_KEYS, "in_octets_delta"])
    samples = derive(
        valid_intervals,
        volume="ln(in_octets_delta)",
        balance="ln(try_divide(out_octets_delta, in_octets_delta))",
        angle=f"hour(bucket_start) * {math.tau / 24}D",
    )
    fourier_terms = [
        f"{func}({harmonic} * angle)" for harmonic in (1, 2) for func in ("sin", "cos")
    ]
    seasonality = [f"covar_pop(volume, {term})" for term in fourier_terms]
    interface_features = samples.groupBy(*INTERFACE_KEYS).agg(
        _assemble_features(
            ["avg(volume)", "stddev_pop(volume)", "avg(balance)", *seasonality]
        ).alias("features")
    )
    known_roles = dimension.groupBy(*INTERFACE_KEYS).agg(
        *alias_columns(
            known_role=f"if(count(*) = 1 AND max(role) IN {ROLES}, max(role), NULL)"
        )
    )
    held_out = row_hash(INTERFACE_KEYS).substr(1, 1).isin(*HELD_OUT_DIGITS)
    roles = lit(list(ROLES))
    examples = derive(
        interface_features.join(known_roles, list(INTERFACE_KEYS), "left"),
        held_out=held_out,
        label=when(~held_out, array_position(roles, col("known_role")) - 1),
    )
    predicted_index = expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    return _with_probabilities(examples, len(ROLES)).select(
        *INTERFACE_KEYS,
        "known_role",
        "held_out",
        element_at(roles, predicted_index).alias("predicted_role"),
    )


def classify_reboots(
    intervals: Series, cutoff: datetime, modulus: int = COUNTER32_MODULUS
) -> DataFrame:
    """Predict the probability that an inbound counter decrease was a reboot rather than a wrap.

    After a wrap, the unwrapped delta is consistent with the previous interval's rate. After a
    reboot it is not, and both counters are small. Uptime is used only for the label, and only
    polls before ``cutoff`` are used for training.
    """
    seconds = expr("greatest(elapsed_s, 1)")
    rates = intervals.derive(
        in_rate=unwrap_delta("raw_in", modulus) / seconds,
        out_rate=unwrap_delta("raw_out", modulus) / seconds,
    )
    decreases = (
        rates.previous(in_before="in_rate", out_before="out_rate")
        .where("raw_in < 0")
        .rows
    )
    features = [
        "int(raw_out < 0)",
        _safe_log(seconds),
        _safe_log("out_rate") - _safe_log("in_rate"),
    ]
    for direction in ("in", "out"):
        log_prev_rate = _safe_log(f"{direction}_before")
        log_reset_rate = _safe_log(col(f"{direction}_octets") / seconds)
        features += [
            F.abs(_safe_log(f"{direction}_rate") - log_prev_rate),
            log_reset_rate - log_prev_rate,
            log_reset_rate,
        ]
    held_out = col("poll_ts") >= time_literal(cutoff)
    columns = ["poll_id", *INTERFACE_KEYS, "poll_ts"]
    examples = decreases.select(
        *columns,
        *alias_columns(
            is_reboot="reboot_flag",
            held_out=held_out,
            label=when(~held_out, expr("int(reboot_flag)")),
            features=_assemble_features(features),
        ),
    )
    return _with_probabilities(examples, 2).selectExpr(
        *columns, "is_reboot", "held_out", "probabilities[1] AS reboot_probability"
    )
