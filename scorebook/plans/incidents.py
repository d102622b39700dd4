"""Incident reports: critical list, summary by type, and region-industry view.

All three read the staged incidents as they are: repeated rows count again,
and types, severities and regions compare exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import exact_mean_sql, percentage_sql
from scorebook.plans.common import descending, write_report
from scorebook.plans.staging import staged

CRITICAL = "Critical"
IS_CRITICAL = f"severity = '{CRITICAL}'"

# Report sort keys, each descending with NULLs first.
CRITICAL_INCIDENTS_ORDER = ("incident_date", "impact_score")
SUMMARY_ORDER = ("total_incidents",)
REGIONAL_ORDER = ("total_incidents",)


def is_critical(severity: str = "severity"):
    """Severity exactly 'Critical'; other spellings and NULL are not critical."""
    return F.expr(f"{severity} = '{CRITICAL}'")


def critical_incidents(incidents: DataFrame) -> DataFrame:
    """Every critical incident, newest first, with impact and resolution state."""
    return (incidents
            .where(IS_CRITICAL)
            .select("incident_id", "incident_date", "incident_type", "severity",
                    "affected_systems", "impact_score", "resolved", "resolution_time_hours",
                    "region", "industry"))


def incident_summary_by_type(incidents: DataFrame) -> DataFrame:
    """Per incident type: volume, resolution counts, mean impact and hours, date span."""
    return (incidents
            .groupBy("incident_type")
            .agg(*map(F.expr, [
                "count(1) AS total_incidents",
                "count_if(resolved) AS resolved_incidents",
                "count_if(NOT resolved) AS unresolved_incidents",
                exact_mean_sql("impact_score", 2) + " AS avg_impact_score",
                exact_mean_sql("CASE WHEN resolved THEN resolution_time_hours END", 2)
                + " AS avg_resolution_hours",
                "min(incident_date) AS first_incident_date",
                "max(incident_date) AS last_incident_date"])))


def regional_analysis(incidents: DataFrame) -> DataFrame:
    """Per (region, industry): volume, mean impact, critical count, resolution rate."""
    return (incidents
            .groupBy("region", "industry")
            .agg(*map(F.expr, [
                "count(1) AS total_incidents",
                exact_mean_sql("impact_score", 2) + " AS avg_impact_score",
                f"count_if({IS_CRITICAL}) AS critical_incidents",
                "count_if(resolved) AS resolved_count"]))
            .selectExpr("*", percentage_sql("resolved_count", "total_incidents", 2)
                        + " AS resolution_rate_pct"))


def critical_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    df = critical_incidents(staged(spark, root, "stage_incidents"))
    return write_report(spark, df, "critical_incidents", descending(CRITICAL_INCIDENTS_ORDER))


def incident_summary_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    df = incident_summary_by_type(staged(spark, root, "stage_incidents"))
    return write_report(spark, df, "incident_summary_by_type", descending(SUMMARY_ORDER))


def regional_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    df = regional_analysis(staged(spark, root, "stage_incidents"))
    return write_report(spark, df, "regional_analysis", descending(REGIONAL_ORDER))
