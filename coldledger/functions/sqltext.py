"""Helpers for quoting and combining Spark SQL expression strings.

Rules generated from a declaration contain hundreds of operators per feed. Passing them to Spark as
SQL takes one call, whereas building them from Column objects would take thousands.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals for an IN list or an array."""
    return ", ".join(map(literal, values))


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; an empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; an empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def code_list(conditions: dict[str, str]) -> str:
    """Return SQL for the sorted, comma-separated codes whose condition is true; empty if none is."""
    code_exprs = [
        f"IF({conditions[code]}, {literal(code)}, NULL)" for code in sorted(conditions)
    ]
    return f"concat_ws(',', {', '.join(code_exprs)})" if code_exprs else "''"
