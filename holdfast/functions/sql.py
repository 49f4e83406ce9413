"""Safe quoting of identifiers and literals in Spark SQL expressions."""

import datetime
import re
from collections.abc import Iterable, Mapping

Scalar = str | int | float | datetime.date | None

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _&/+().,:-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        # Hex literals are unaffected by the session's escaping and variable substitution settings.
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def array(values: Iterable[Scalar]) -> str:
    """Build a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed_values: Iterable[Scalar]) -> str:
    """Build an IN predicate, or `false` if `allowed_values` is empty."""
    in_list = ", ".join(map(literal, allowed_values))
    return f"({value}) IN ({in_list})" if in_list else "false"


def recode(value: str, mapping: Mapping[str, Scalar], default: Scalar) -> str:
    """Look up `value` in `mapping`, falling back to `default` for null and unmapped values."""
    if not mapping:
        return literal(default)
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {literal(default)} END"
