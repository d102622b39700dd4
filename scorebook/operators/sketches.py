"""Mergeable summaries for approximate answers over very large inputs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_DDL = "value string, count bigint, is_total boolean"


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        total = 0
        for batch in batches:
            values = batch["value"].dropna()
            total += len(values)
            for value, n in values.value_counts().items():
                counts[value] = counts.get(value, 0) + int(n)
            if len(counts) > 4 * counters:
                counts = _reduce(counts, counters)
        counts = _reduce(counts, counters)
        rows = pd.DataFrame({"value": list(counts), "count": list(counts.values()),
                             "is_total": False})
        yield pd.concat([rows, pd.DataFrame({"value": [None], "count": [total], "is_total": [True]})],
                        ignore_index=True)
    return summarize


def _reduce(counts: dict[str, int], counters: int) -> dict[str, int]:
    """Keep at most ``counters`` values, lowering all by the largest dropped count."""
    if len(counts) <= counters:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[counters]
    return {v: n - cut for v, n in counts.items() if n > cut}


def heavy_hitters(values: DataFrame, column: str, counters: int) -> tuple[DataFrame, DataFrame]:
    """Misra-Gries summary of ``column``: (value, estimate) rows and a one-row total.

    Each partition keeps at most ``counters`` values; the summaries add up, so
    an estimate is below the true count by at most total / (counters + 1).
    Only ``counters`` rows per partition are shuffled, whatever the number
    of distinct values.
    """
    summaries = (values.select(F.col(column).cast("string").alias("value"))
                 .mapInPandas(_misra_gries(counters), SUMMARY_DDL))
    estimates = (summaries.where(~F.col("is_total")).groupBy("value")
                 .agg(F.sum("count").alias("estimate")))
    total = summaries.where(F.col("is_total")).agg(F.sum("count").alias("total"))
    return estimates, total
