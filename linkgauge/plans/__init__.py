"""Named queries and jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Jobs that write output also accept ``work_dir``. Pass it to persist the output and resume from
it; otherwise the job uses a scratch directory that lasts until Spark exits.

Reports derive the marts from the input tables, or read stored ones; see ``open_marts``.

``sql/NAME.sql`` is an independent reference implementation of query NAME in DuckDB SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkgauge.plans import capacity, counters, learning, quality, updates


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (quality, counters, capacity, updates, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
