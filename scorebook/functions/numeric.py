"""Exact arithmetic for report measures.

Report means and ratios are rounded half away from zero on the exact decimal
value. Doubles cannot do that reliably (``23/40`` is stored just below 0.575),
so measures are summed as decimals, divided with enough scale that no tie is
blurred, rounded as decimals and only then turned into doubles.

Each helper returns Spark SQL expression text, so that a whole expression
crosses from Python to the JVM as one string.
"""

from __future__ import annotations

# Scale kept for fractional inputs (values carry at most four decimals).
VALUE_TYPE = "DECIMAL(14,4)"
# Integer numerators and denominators.
COUNT_TYPE = "DECIMAL(20,0)"


def round_sql(expr: str, places: int) -> str:
    """Round a decimal expression half away from zero, as a double."""
    return f"CAST(round({expr}, {places}) AS DOUBLE)"


def exact_mean_decimal_sql(expr: str) -> str:
    """Aggregate: exact mean of the non-NULL values as a decimal (NULL if none)."""
    return (f"try_divide(sum(CAST({expr} AS {VALUE_TYPE})), "
            f"CAST(count({expr}) AS {COUNT_TYPE}))")


def exact_mean_sql(expr: str, places: int) -> str:
    """Aggregate: mean of the non-NULL values rounded to ``places``."""
    return round_sql(exact_mean_decimal_sql(expr), places)


def ratio_decimal_sql(numerator: str, denominator: str) -> str:
    """``numerator / denominator`` as an exact decimal; NULL on a zero or NULL denominator."""
    return (f"try_divide(CAST({numerator} AS DECIMAL(24,4)), "
            f"nullif(CAST({denominator} AS {COUNT_TYPE}), 0))")


def ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """``numerator / denominator`` rounded; NULL when the denominator is 0 or NULL."""
    return round_sql(ratio_decimal_sql(numerator, denominator), places)


def percentage_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """``100 * numerator / denominator`` rounded; NULL on a zero or NULL denominator."""
    return round_sql(ratio_decimal_sql(f"CAST({numerator} AS DECIMAL(24,4)) * 100", denominator),
                     places)


def percentage_or_zero_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """As :func:`percentage_sql`, but 0.0 when the denominator is zero, negative or NULL."""
    return (f"CASE WHEN {denominator} > 0 THEN {percentage_sql(numerator, denominator, places)} "
            f"ELSE 0.0D END")


def clamp_sql(expr: str, low, high) -> str:
    """Bound ``expr`` to ``[low, high]``; NULL stays NULL."""
    return (f"CASE WHEN ({expr}) IS NULL THEN NULL "
            f"ELSE least(greatest({expr}, {low}BD), {high}BD) END")


def band_sql(expr: str, thresholds: list[tuple[float, str]], default: str) -> str:
    """Label of the first lower bound ``expr`` reaches; ``default`` otherwise or on NULL."""
    cases = " ".join(f"WHEN {expr} >= {bound} THEN '{label}'" for bound, label in thresholds)
    return f"CASE {cases} ELSE '{default}' END"


def utc_date_sql(ts: str) -> str:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return f"to_date(to_utc_timestamp({ts}, current_timezone()))"


def utc_hour_sql(ts: str) -> str:
    """A timestamp truncated to its hour in UTC, whatever the session time zone."""
    return (f"from_utc_timestamp(date_trunc('HOUR', to_utc_timestamp({ts}, current_timezone())), "
            f"current_timezone())")


def sum_null_as_zero_sql(*exprs: str) -> str:
    """Add values, treating NULL as 0."""
    return " + ".join(f"coalesce({e}, 0)" for e in exprs) or "0"
