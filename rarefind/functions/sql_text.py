"""SQL string builders for wide projections.

A single ``selectExpr`` makes one JVM call, whereas building the same projection from
``Column`` objects takes several calls per feature.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it differs from all existing names, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def double_literal(value: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def double_array_literal(items: Iterable[str]) -> str:
    """Return SQL for an ``array<double>``, cast so that it keeps its type when empty."""
    return f"cast(array({', '.join(items)}) AS array<double>)"


def nullable_double_sql(name: str) -> str:
    """Return SQL that casts a numeric or boolean column to double and replaces NaN with null."""
    return f"nanvl(double({quote_identifier(name)}), NULL)"
