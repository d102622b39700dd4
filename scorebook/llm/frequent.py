"""Choosing the most frequent keys of a count table under a size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps per doubling of the count at which the table can be cut.
STEPS = 8


def frequency_floor(counts: DataFrame, most: int, count: str = "n") -> int:
    """Least count such that at most ``most`` rows of ``counts`` reach it.

    Only a histogram over count ranges is read here, never the keys.
    """
    ranges = counts.selectExpr(f"CAST(floor({STEPS} * log2({count})) AS INT) AS step", f"{count} AS n")
    by_range = ranges.groupBy("step").agg(F.min("n"), F.count("n")).orderBy(F.desc("step")).collect()
    held, floor = 0, by_range[0][1] + 1 if by_range else 1
    for _, least, rows in by_range:
        held += rows
        if held > most:
            break
        floor = least
    return floor
