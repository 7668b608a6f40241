"""Build safely escaped Spark SQL fragments.

Expressions that span many columns are passed to Spark as SQL strings. This takes a single JVM
call, whereas the Column API takes a dozen per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

# "$" is escaped because Spark substitutes ${...} before parsing, even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Return comma-separated quoted column names."""
    return ", ".join(map(quoted, names))


def string(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.translate(_STRING_ESCAPES) + "'"


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals."""
    return ", ".join(map(string, values))


def double(value: float | None) -> str:
    """Return a full-precision double literal for ``value``, or NULL for None."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float | None]) -> str:
    """Return a SQL array of double literals."""
    return f"array({', '.join(map(double, values))})"


def stack_expr(pairs: Iterable[tuple[str, str]], key: str, value: str) -> str:
    """Build a ``stack`` call that emits one ``(key, value)`` row per (label, expression) pair."""
    rows = [f"{string(label)}, {expression}" for label, expression in pairs]
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({listed([key, value])})"


def is_finite(expression: str) -> str:
    """Build a predicate that rejects NULL, infinities and NaN, which Spark sorts above infinity."""
    return f"abs({expression}) < double('inf')"


def over(by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build a window clause partitioned by the ``by`` columns."""
    partition = f"PARTITION BY {listed(by)}" if by else ""
    return f"OVER ({partition} {order_by and 'ORDER BY ' + order_by} {frame})"
