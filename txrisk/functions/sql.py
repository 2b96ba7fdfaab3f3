"""Helpers for building SQL expression strings.

Expressions over hundreds of columns are built as strings and parsed in a single call, whereas the
Column API would need several Python-to-JVM round trips per column.
"""

import math
from collections.abc import Iterable, Sequence


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def numeric_literal(value: int | float) -> str:
    """Return a BIGINT or DOUBLE literal that round-trips to exactly ``value``."""
    if isinstance(value, int):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return a string literal, hex-encoded so that quotes, escapes and ``${variable}`` are not interpreted."""
    return f"string(X'{value.encode().hex()}')"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree; chaining hundreds of additions overflows the analyzer's stack."""
    if len(terms) <= 1:
        return f"({terms[0]})" if terms else "0"
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"
