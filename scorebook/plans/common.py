"""Shared plumbing for the job functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.session import checkpoint_root
from scorebook.sources.storage import ReportStore


def descending(names) -> list[Column]:
    """Sort columns, each descending with NULLs first."""
    return [F.desc_nulls_first(n) for n in names]


def report_store(spark: SparkSession) -> ReportStore:
    """The shared report folder, where every write replaces the table of that name."""
    return ReportStore(spark, f"{checkpoint_root(spark)}/scorebook/reports")


def write_report(spark: SparkSession, df: DataFrame, name: str, order_by: list[Column],
                 store: ReportStore | None = None) -> DataFrame:
    """Write ``df`` as report table ``name`` and return the stored rows in report order.

    Without a store, the table replaces the previous one in the shared report folder.
    """
    store = store or report_store(spark)
    store.write(df, name)
    return store.read(name).orderBy(*order_by)
