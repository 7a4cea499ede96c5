"""Define and enforce data quality expectations on pipeline stage metrics."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from linkgauge.schemas import BOOLEAN, LONG, STRING, build_schema

logger = logging.getLogger(__name__)

Metrics = dict[str, int | None]

CHECK_SCHEMA = build_schema(
    check_name=STRING, actual=LONG, comparison=STRING, expected=LONG, ok=BOOLEAN
)
COMPARISONS = {"=": operator.eq, "<=": operator.le, ">=": operator.ge}

# Maximum expected octet delta for a single polling interval.
MAX_DELTA = 1_500_000_000


class CheckResult(NamedTuple):
    check_name: str
    actual: int | None
    comparison: str
    expected: int | None
    ok: bool

    def __str__(self) -> str:
        return f"{self.check_name}: got {self.actual}, expected {self.comparison} {self.expected}"


class Expectation(NamedTuple):
    """A condition on a stage metric. ``expected`` is a number or the name of another metric."""

    name: str
    stage: str
    figure: str
    comparison: str
    expected: int | str


class ChecksFailedError(RuntimeError):
    def __init__(self, failed: list[CheckResult]):
        super().__init__("; ".join(map(str, failed)))
        self.failed = failed


DEFAULT_EXPECTATIONS = (
    Expectation("bronze_poll_rows", "bronze", "bronze_polls", "=", "if_polls_rows"),
    Expectation("bronze_master_rows", "bronze", "bronze_master", "=", "if_master_rows"),
    Expectation("silver_rows", "silver", "silver_poll", "=", "distinct_polls"),
    Expectation("dim_keys", "silver", "dim_interface", "=", "dim_keys"),
    Expectation("negatives_explained", "silver", "neg_in", "=", "explained_negatives"),
    Expectation("gold_rows", "gold", "row_count", "=", "poll_pairs"),
    Expectation("null_rates", "gold", "null_in_mbps", "=", "reboots"),
    Expectation("max_delta", "gold", "max_delta", "<=", MAX_DELTA),
    Expectation("over_100pct", "gold", "over_100pct", "=", 0),
)


def merge_expectations(*overrides: Expectation) -> tuple[Expectation, ...]:
    """Merge ``overrides`` with the default expectations, replacing any with the same name."""
    return tuple(
        {
            expectation.name: expectation
            for expectation in (*DEFAULT_EXPECTATIONS, *overrides)
        }.values()
    )


def run_check(
    name: str, actual: int | None, comparison: str, expected: int | None
) -> CheckResult:
    """Compare two metric values. The check fails if either is ``None``."""
    compare = COMPARISONS[comparison]
    ok = actual is not None and expected is not None and compare(actual, expected)
    return CheckResult(name, actual, comparison, expected, ok)


def evaluate_expectations(
    expectations: Iterable[Expectation], stage: str, metrics: Metrics
) -> list[CheckResult]:
    """Evaluate the ``expectations`` for ``stage`` against its ``metrics``."""
    return [
        run_check(
            expectation.name,
            metrics[expectation.figure],
            expectation.comparison,
            (
                metrics[expectation.expected]
                if isinstance(expectation.expected, str)
                else expectation.expected
            ),
        )
        for expectation in expectations
        if expectation.stage == stage
    ]


def enforce_checks(*checks: CheckResult, strict: bool = True) -> None:
    """Log every failed check and, in strict mode, raise a ``ChecksFailedError`` listing them."""
    failed = [check for check in checks if not check.ok]
    for check in failed:
        logger.warning("check failed: %s", check)
    if failed and strict:
        raise ChecksFailedError(failed)


def collect_metrics(df: DataFrame) -> Metrics:
    """Collect a single-row aggregate as a dictionary of metrics."""
    (row,) = df.collect()
    return row.asDict()
