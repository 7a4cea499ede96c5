"""Helpers that accept Spark SQL strings or ``Column`` objects and alias them by keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Expr = str | Column


def as_column(expression: Expr) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**expressions: Expr) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select``, ``groupBy`` or ``agg``."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def derive(df: DataFrame, /, **expressions: Expr) -> DataFrame:
    """Add or replace columns in one projection, evaluating every expression against the input."""
    return df.withColumns(
        {name: as_column(expression) for name, expression in expressions.items()}
    )
