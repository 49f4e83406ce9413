"""Strict parsing of numbers and dates from raw strings."""

from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import is_in

# Common placeholders for missing values in CSV exports.
NULL_TOKENS = ("", "null", "NULL", "None", "NA", "N/A", "n/a", "NaN", "nan")

# A plain cast is too permissive: it also accepts '1d', '0x1p3' or '2024-1'.
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


def nullify_missing_token(text: str) -> str:
    """Replace missing-value placeholders with null."""
    return f"IF({is_in(text, NULL_TOKENS)}, NULL, {text})"


def parse_decimal(text: str, padded: bool = False) -> str:
    """Parse a finite decimal with optional sign, fraction and exponent; null if invalid.

    If `padded` is true, leading and trailing spaces are allowed.
    """
    padding = " *+" if padded else ""
    return finite_or_null(
        rf"IF({text} RLIKE r'\A{padding}{_DECIMAL}{padding}\z', try_cast({text} AS DOUBLE), NULL)"
    )


def parse_date(text: str) -> str:
    """Parse a date in yyyy-mm-dd format; null if invalid."""
    return rf"IF({text} RLIKE r'\A{_ISO_DATE}\z', try_cast({text} AS DATE), NULL)"
