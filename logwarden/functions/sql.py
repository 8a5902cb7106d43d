"""Helpers for building SQL expressions and using them with the DataFrame API."""

import math
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Escape $ because Spark applies ${...} variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    Spark compiles a chain of joins and projections into one Java method, and inlines a column's
    full expression into every filter on it. The JVM does not JIT-compile methods over 8,000 bytes,
    which causes a 10x slowdown. An ``observe`` node splits the method and stops the inlining.
    """
    return rows.observe(f"rows_{uuid.uuid4().hex}", expr("count(1)"))


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | datetime | None) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` values as is."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value!r}')"
    return str(value)


def literals(values: Iterable) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def struct(**fields: str) -> str:
    """Build a ``named_struct`` expression from the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def inline(structs: Iterable[str]) -> str:
    """Build a generator expression that emits one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ordered (condition, value) pairs."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def switch(key: str, branches: Mapping, otherwise: str = "NULL") -> str:
    """Build a ``CASE`` that selects an expression from ``branches`` by the value of ``key``."""
    return case_when(
        ((f"{key} = {literal(k)}", sql) for k, sql in branches.items()), otherwise
    )


def translate(key: str, mapping: Mapping, default: str | int | None = None) -> str:
    """Look up ``key`` in a mapping of constants, using ``default`` for null or unmatched keys."""
    return switch(
        key, {k: literal(value) for k, value in mapping.items()}, literal(default)
    )
