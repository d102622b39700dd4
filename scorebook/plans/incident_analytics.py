"""Incident analytics beyond the three reports.

Per-key windows run only after the rows are collapsed to a bounded grain
(one row per source address and day, per type and week, per region and
industry), so one very hot address or type cannot pile its raw rows onto a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions import exact_mean_decimal_sql, exact_mean_sql, is_ipv4_sql, percentage_sql, round_sql
from scorebook.plans.incidents import IS_CRITICAL
from scorebook.sources.tables import INCIDENTS, read_table

CAMPAIGN_GAP_DAYS = 2
ANOMALY_Z = 3.0
TOP_SOURCES = 20


def monday_of_sql(date: str) -> str:
    """The Monday on or before a date."""
    return f"date_sub({date}, (dayofweek({date}) + 5) % 7)"


def monthly_incident_trend(incidents: DataFrame) -> DataFrame:
    """Per calendar month and incident type: volume, critical count and mean impact."""
    return (incidents.where("incident_date IS NOT NULL")
            .groupBy(F.expr("trunc(incident_date, 'MM') AS month"), "incident_type")
            .agg(*map(F.expr, ["count(1) AS incidents",
                               f"count_if({IS_CRITICAL}) AS critical_incidents",
                               exact_mean_sql("impact_score", 2) + " AS avg_impact_score"])))


def resolution_time_by_severity(incidents: DataFrame) -> DataFrame:
    """Per (severity, region): resolved count, mean, median and longest resolution hours."""
    return (incidents.where("resolved AND resolution_time_hours IS NOT NULL")
            .groupBy("severity", "region")
            .agg(*map(F.expr, ["count(1) AS resolved_incidents",
                               exact_mean_sql("resolution_time_hours", 2) + " AS avg_hours",
                               "round(median(resolution_time_hours), 2) AS median_hours",
                               "max(resolution_time_hours) AS max_hours"])))


def unresolved_backlog(incidents: DataFrame) -> DataFrame:
    """Ids with an unresolved report and no resolved one, aged at the latest report date."""
    latest = incidents.agg(F.max("incident_date")).first()[0]
    open_ids = (incidents.groupBy("incident_id")
                .agg(*map(F.expr, [
                    "count_if(resolved) AS n_resolved",
                    "count_if(NOT resolved) AS n_open",
                    "min(CASE WHEN incident_date IS NOT NULL THEN "
                    "named_struct('d', incident_date, 'severity', severity, 'region', region) END) AS first"]))
                .where("n_resolved = 0 AND n_open > 0"))
    age = f"datediff(DATE '{latest.isoformat()}', first.d)" if latest else "NULL"
    return open_ids.selectExpr(
        "incident_id", "first.d AS incident_date", "first.severity AS severity",
        "first.region AS region", f"CAST({age} AS INT) AS age_days")


def top_source_ips(incidents: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """The ``k`` source addresses behind the most incidents (ties by address)."""
    per_ip = (incidents.where("source_ip IS NOT NULL")
              .groupBy("source_ip")
              .agg(*map(F.expr, ["count(1) AS incidents",
                                 "count(DISTINCT incident_type) AS distinct_types",
                                 "min(incident_date) AS first_seen",
                                 "max(incident_date) AS last_seen"])))
    top = per_ip.orderBy(F.desc("incidents"), F.asc("source_ip")).limit(k)
    order = Window.orderBy(F.desc("incidents"), F.asc("source_ip"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "source_ip", "incidents", "distinct_types", "first_seen", "last_seen")


def attack_campaigns(incidents: DataFrame, gap_days: int = CAMPAIGN_GAP_DAYS) -> DataFrame:
    """Runs of an address's incidents with no quiet gap longer than ``gap_days`` days.

    Rows are first collapsed to one per (address, day), so the per-address
    window sorts at most one row per calendar day whatever the address's volume.
    """
    days = (incidents.where("source_ip IS NOT NULL AND incident_date IS NOT NULL")
            .groupBy("source_ip", "incident_date")
            .agg(*map(F.expr, ["count(1) AS n", "collect_set(incident_type) AS types",
                               "max(impact_score) AS max_impact"])))
    starts = days.selectExpr(
        "*", "CASE WHEN datediff(incident_date, lag(incident_date) OVER (PARTITION BY source_ip "
             f"ORDER BY incident_date)) <= {gap_days} THEN 0 ELSE 1 END AS starts")
    numbered = starts.selectExpr(
        "*", "sum(starts) OVER (PARTITION BY source_ip ORDER BY incident_date "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS campaign")
    return (numbered.groupBy("source_ip", "campaign")
            .agg(*map(F.expr, ["min(incident_date) AS campaign_start",
                               "max(incident_date) AS campaign_end",
                               "sum(n) AS incidents",
                               "CAST(size(array_distinct(flatten(collect_list(types)))) AS BIGINT) AS distinct_types",
                               "max(max_impact) AS max_impact"]))
            .drop("campaign"))


def industry_risk_rank(incidents: DataFrame) -> DataFrame:
    """Industries ranked within their region by exact mean impact, ties sharing a rank."""
    rows = incidents.where("region IS NOT NULL AND industry IS NOT NULL AND impact_score IS NOT NULL")
    per = (rows.groupBy("region", "industry")
           .agg(*map(F.expr, ["count(1) AS incidents",
                              exact_mean_decimal_sql("impact_score") + " AS mean"])))
    return per.selectExpr("region", "industry", "incidents",
                          round_sql("mean", 2) + " AS avg_impact_score",
                          "CAST(rank() OVER (PARTITION BY region ORDER BY mean DESC) AS INT) AS risk_rank")


def invalid_ip_addresses(incidents: DataFrame) -> DataFrame:
    """Address values that are not well-formed dotted-quad IPv4, per column."""
    pairs = incidents.selectExpr("incident_id", "inline(array("
                                 "named_struct('column_name', 'source_ip', 'value', source_ip), "
                                 "named_struct('column_name', 'destination_ip', 'value', destination_ip)))")
    return (pairs.where(f"value IS NOT NULL AND NOT ({is_ipv4_sql('value')})")
            .groupBy("column_name", "value")
            .agg(*map(F.expr, ["count(1) AS occurrences", "min(incident_id) AS example_incident_id"])))


def detection_source_profile(incidents: DataFrame) -> DataFrame:
    """Per (detected_by, incident_type): volume, critical share and mean resolution hours."""
    return (incidents.groupBy("detected_by", "incident_type")
            .agg(*map(F.expr, [
                "count(1) AS incidents",
                f"count_if({IS_CRITICAL}) AS critical",
                exact_mean_sql("CASE WHEN resolved THEN resolution_time_hours END", 2)
                + " AS avg_resolution_hours"]))
            .selectExpr("detected_by", "incident_type", "incidents",
                        percentage_sql("critical", "incidents", 2) + " AS critical_pct",
                        "avg_resolution_hours"))


def weekly_incident_anomalies(incidents: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """Weeks in which a type's count is at least ``threshold`` deviations above its weekly mean."""
    weekly = (incidents.where("incident_date IS NOT NULL AND incident_type IS NOT NULL")
              .groupBy(F.col("incident_type"), F.expr(monday_of_sql("incident_date") + " AS week_start"))
              .agg(F.expr("count(1) AS incidents")))
    scored = weekly.selectExpr(
        "*", "count(1) OVER (PARTITION BY incident_type) AS weeks",
        "avg(incidents) OVER (PARTITION BY incident_type) AS mean",
        "stddev_samp(incidents) OVER (PARTITION BY incident_type) AS sd")
    return (scored.where("weeks >= 2 AND sd > 0")
            .selectExpr("*", "(incidents - mean) / sd AS z")
            .where(f"z >= {threshold}")
            .selectExpr("incident_type", "week_start", "incidents", "round(z, 2) AS z_score"))


def source_ip_first_seen(incidents: DataFrame) -> DataFrame:
    """First and last sighting of every source address as written, with its regions in order."""
    return (incidents.where("source_ip IS NOT NULL").groupBy("source_ip")
            .agg(F.min("incident_date").alias("first_seen"), F.max("incident_date").alias("last_seen"),
                 F.sort_array(F.collect_set("region")).alias("regions")))


def affected_system_exposure(incidents: DataFrame) -> DataFrame:
    """Per affected system: incidents that name it, critical ones and mean impact.

    An incident counts once for a system that its list names several times.
    """
    named = incidents.selectExpr("severity", "impact_score", """explode(array_distinct(filter(
        transform(split(affected_systems, ';'), s -> trim(BOTH ' ' FROM s)), s -> s != ''))) AS system""")
    return named.groupBy("system").agg(
        F.expr("count(1) AS total_incidents"), F.expr("count_if(severity = 'Critical') AS critical_incidents"),
        F.expr(exact_mean_sql("impact_score", 2) + " AS avg_impact_score"))


def _on_incidents(transform):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return transform(read_table(spark, root, INCIDENTS))
    run.__name__ = f"{transform.__name__}_job"
    run.__doc__ = transform.__doc__
    return run


monthly_incident_trend_job = _on_incidents(monthly_incident_trend)
resolution_time_by_severity_job = _on_incidents(resolution_time_by_severity)
unresolved_backlog_job = _on_incidents(unresolved_backlog)
top_source_ips_job = _on_incidents(top_source_ips)
attack_campaigns_job = _on_incidents(attack_campaigns)
industry_risk_rank_job = _on_incidents(industry_risk_rank)
invalid_ip_addresses_job = _on_incidents(invalid_ip_addresses)
detection_source_profile_job = _on_incidents(detection_source_profile)
source_ip_first_seen_job = _on_incidents(source_ip_first_seen)
affected_system_exposure_job = _on_incidents(affected_system_exposure)
weekly_incident_anomalies_job = _on_incidents(weekly_incident_anomalies)
