"""Numeric expressions that use null as the only missing-value marker."""

from holdfast.functions.sql import literal


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    # Zero times infinity is NaN. Unlike a conditional, this lets Spark evaluate `expr` only once.
    return f"nanvl({expr} + 0D * {expr}, double(NULL))"


def is_finite(expr: str) -> str:
    """Check whether a value is finite. Relies on Spark ordering NaN above infinity."""
    return f"abs({expr}) < {literal(float('inf'))}"


def clip(expr: str, lower: float, upper: float) -> str:
    """Clip a value to [lower, upper]. Unlike `least` and `greatest`, this preserves nulls."""
    lower_sql = literal(lower)
    upper_sql = literal(upper)
    return (
        f"CASE WHEN {expr} < {lower_sql} THEN {lower_sql} "
        f"WHEN {expr} > {upper_sql} THEN {upper_sql} ELSE {expr} END"
    )


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two values, returning 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; null if either is constant."""
    x, y = f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return (
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {clip(r, -1.0, 1.0)}, NULL)"
    )
