"""Column-level helpers. Each returns Spark SQL expression text, so a whole expression
is handed to the JVM in one call and stays inside whole-stage code generation."""

from scorebook.functions.football import match_outcome_sql, points_sql
from scorebook.functions.network import is_ipv4_sql
from scorebook.functions.numeric import (
    band_sql, clamp_sql, exact_mean_decimal_sql, exact_mean_sql, percentage_or_zero_sql, percentage_sql,
    ratio_decimal_sql, ratio_sql, round_sql, sum_null_as_zero_sql, utc_date_sql, utc_hour_sql,
)

__all__ = [
    "band_sql", "clamp_sql", "exact_mean_decimal_sql", "exact_mean_sql", "is_ipv4_sql", "match_outcome_sql",
    "percentage_or_zero_sql", "percentage_sql", "points_sql", "ratio_decimal_sql", "ratio_sql", "round_sql",
    "sum_null_as_zero_sql", "utc_date_sql", "utc_hour_sql",
]
