"""Address validation (Spark SQL expression text)."""

from __future__ import annotations

# Four dot-separated groups of 1 to 3 ASCII digits, anchored at both ends of the text.
DOTTED_QUAD = r"\\A[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\z"


def is_ipv4_sql(expr: str) -> str:
    """True when ``expr`` is a dotted-quad IPv4 address with every part 0-255; NULL gives NULL.

    No spaces or other characters are allowed.
    """
    return (f"CASE WHEN {expr} IS NULL THEN NULL ELSE ({expr} RLIKE '{DOTTED_QUAD}' "
            f"AND forall(split({expr}, '[.]'), p -> try_cast(p AS INT) <= 255)) END")
