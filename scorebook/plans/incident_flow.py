"""How incidents open and close over time.

Rows of one ``incident_id`` are one incident. They are reduced to a row each before
anything else, and windows run over days or distinct durations only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans.incident_analytics import monday_of_sql
from scorebook.sources.tables import INCIDENTS, read_table

# Durations beyond this many days end after every known date.
LONGEST_DAYS = 1_000_000
# Strength that one steady series in a hundred reaches by chance (Kolmogorov distribution).
SHIFT_STRENGTH = 1.63


def incident_spans(incidents: DataFrame) -> DataFrame:
    """Per incident: least severity, first date, and hours until it was resolved.

    ``state`` is 'resolved' with hours, 'open' if no row says resolved and one says not
    resolved, and NULL for all others.
    """
    usable = "resolved AND resolution_time_hours >= 0 AND resolution_time_hours < DOUBLE('Infinity')"
    return incidents.groupBy("incident_id").agg(*map(F.expr, [
        "min(severity) AS severity", "min(incident_date) AS opened",
        f"min(CASE WHEN {usable} THEN resolution_time_hours END) AS hours",
        """CASE WHEN count_if(resolved) = 0 AND count_if(NOT resolved) > 0 THEN 'open'
                WHEN count_if(%s) > 0 THEN 'resolved' END AS state""" % usable]))


def open_incidents_by_day(incidents: DataFrame) -> DataFrame:
    """Incidents opened, closed and still open at the end of each day between the first and last date."""
    days = incidents.selectExpr("explode(sequence(min(incident_date), max(incident_date))) AS day")
    spans = incident_spans(incidents).where("state IS NOT NULL AND opened IS NOT NULL")
    moves = spans.selectExpr(f"""explode(array(
        struct(opened AS day, 1L AS opened, 0L AS closed),
        struct(date_add(opened, CAST(least(hours / 24, {LONGEST_DAYS}) AS INT)) AS day, 0L AS opened, 1L AS closed)
        )) AS move""").selectExpr("move.*")
    by_day = moves.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    return days.join(by_day, "day", "left").selectExpr(
        "day", "coalesce(opened, 0L) AS opened", "coalesce(closed, 0L) AS closed").selectExpr(
        "*", "sum(opened - closed) OVER (ORDER BY day) AS open_incidents")


def resolution_survival(incidents: DataFrame) -> DataFrame:
    """Estimated share of incidents still open after so many hours, per severity.

    Incidents that are open at the table's last date count as at risk up to their age.
    """
    latest = incidents.agg(F.max("incident_date")).first()[0]
    age = f"24D * datediff(DATE '{latest.isoformat()}', opened)" if latest else "CAST(NULL AS DOUBLE)"
    timed = incident_spans(incidents).selectExpr(
        "severity", "state", f"CASE state WHEN 'resolved' THEN hours WHEN 'open' THEN {age} END AS hours")
    ends = timed.where("hours IS NOT NULL").groupBy("severity", "hours").agg(
        F.expr("count_if(state = 'resolved') AS resolved"), F.expr("count(1) AS ended"))
    at_risk = ends.selectExpr(
        "severity", "hours", "resolved", "sum(ended) OVER (PARTITION BY severity ORDER BY hours DESC) AS at_risk")
    # A factor of 0 has no logarithm; it can only be the last one.
    return at_risk.where("resolved > 0").selectExpr("*", """
        IF(resolved = at_risk, 0D, exp(sum(ln(1 - nullif(resolved / at_risk, 1)))
                                       OVER (PARTITION BY severity ORDER BY hours))) AS share_open""")


def incident_level_shifts(incidents: DataFrame, strength: float = SHIFT_STRENGTH) -> DataFrame:
    """The clearest change in each incident type's weekly volume, and whether it is a lasting one.

    Counts cover the complete weeks between the first and last date, weeks without
    incidents included. A change lies where the running count is farthest from that
    of a steady rate, measured against how much neighbouring weeks differ; of equal
    ones the first counts. It is ``lasting`` if a steady series would hardly show it
    by chance. ``shift_week`` is the first week after it. Types whose weeks are all
    equal have no row; rows without type or date are left out.
    """
    dated = incidents.where("incident_date IS NOT NULL AND incident_type IS NOT NULL")
    first, last = dated.selectExpr(
        monday_of_sql("date_add(min(incident_date), 6)"), monday_of_sql("date_sub(max(incident_date), 6)")).first()
    if first is None or first >= last:  # no two complete weeks
        first = last = first or date(1970, 1, 1)
    counts = dated.groupBy("incident_type", F.expr(monday_of_sql("incident_date") + " AS week_start")).agg(F.expr("count(1) AS n"))
    weekly = (counts.select("incident_type").distinct()
              .selectExpr("incident_type", f"explode(sequence(DATE'{first}', DATE'{last}', INTERVAL 7 DAYS)) AS week_start")
              .join(counts, ["incident_type", "week_start"], "left")
              .selectExpr("incident_type", "week_start", "coalesce(n, 0L) AS n"))
    by_week = "PARTITION BY incident_type ORDER BY week_start"
    whole = "PARTITION BY incident_type"
    level = weekly.selectExpr(
        "*", f"n - lag(n) OVER ({by_week}) AS step", f"row_number() OVER ({by_week}) - 1L AS weeks_before",
        f"sum(n) OVER ({by_week}) - n AS before", f"sum(n) OVER ({whole}) AS total", f"count(1) OVER ({whole}) AS weeks")
    return (level.selectExpr("*", "abs(weeks * before - weeks_before * total) AS away", f"sum(step * step) OVER ({whole}) AS steps")
            .selectExpr("*", f"row_number() OVER ({whole} ORDER BY away DESC, week_start) AS place")
            .where("place = 1 AND steps > 0 AND weeks_before > 0")
            .selectExpr("incident_type", "week_start AS shift_week", "before / weeks_before AS weekly_before",
                        "(total - before) / (weeks - weeks_before) AS weekly_after",
                        f"away / weeks >= {strength} * sqrt(weeks * steps / (2 * (weeks - 1))) AS lasting"))


def open_incidents_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return open_incidents_by_day(read_table(spark, root, INCIDENTS))


def resolution_survival_job(spark: SparkSession, root: str) -> DataFrame:
    return resolution_survival(read_table(spark, root, INCIDENTS))


def incident_level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_level_shifts(read_table(spark, root, INCIDENTS))
