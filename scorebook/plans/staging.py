"""Staging relations: raw rows as they are, plus derived columns and a load time.

Staging does no trimming, filtering or deduplication; checks report dirt
instead. Each relation is published as a session view, so every read sees the
current raw table and a fresh ``loaded_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scorebook.functions import match_outcome_sql, percentage_or_zero_sql
from scorebook.sources.schemas import INCIDENT_SCHEMA, PLAYER_STAT_SCHEMA
from scorebook.sources.tables import INCIDENTS, MATCHES, PLAYER_STATS, read_table, table_path


def load_timestamp_sql(at: dt.datetime | None = None) -> str:
    """Audit timestamp, one value for every row of a query."""
    if at is None:
        return "current_timestamp() AS loaded_at"
    return f"TIMESTAMP '{at.strftime('%Y-%m-%d %H:%M:%S.%f')}' AS loaded_at"


def incident_columns(loaded_at: dt.datetime | None = None) -> list[str]:
    return [*INCIDENT_SCHEMA.names, load_timestamp_sql(loaded_at)]


def stage_incidents(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The 14 incident columns unchanged, plus ``loaded_at``."""
    return raw.selectExpr(*incident_columns(loaded_at))


def match_columns(loaded_at: dt.datetime | None = None) -> list[str]:
    return [
        "match_id", "match_date", "season", "week", "home_team", "away_team",
        "home_score", "away_score",
        "home_score + away_score AS total_goals",
        match_outcome_sql("home_score", "away_score", "home_team", "away_team") + " AS winner",
        match_outcome_sql("home_score", "away_score", "'Home Win'", "'Away Win'") + " AS result_type",
        "stadium", "attendance", "referee",
        load_timestamp_sql(loaded_at),
    ]


def stage_matches(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Matches with total goals, winner and result type.

    A NULL score makes the result a 'Draw' in both derived columns.
    """
    return raw.selectExpr(*match_columns(loaded_at))


def player_stat_columns(loaded_at: dt.datetime | None = None) -> list[str]:
    names = PLAYER_STAT_SCHEMA.names
    split = names.index("shots_on_target") + 1
    return [
        *names[:split],
        percentage_or_zero_sql("shots_on_target", "shots", 2) + " AS shot_accuracy",
        *names[split:],
        "goals + assists AS goal_involvement",
        load_timestamp_sql(loaded_at),
    ]


def stage_player_stats(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Player lines with shot accuracy (0 without shots) and goal involvement."""
    return raw.selectExpr(*player_stat_columns(loaded_at))


STAGING = {
    "stage_incidents": (INCIDENTS, stage_incidents),
    "stage_matches": (MATCHES, stage_matches),
    "stage_player_stats": (PLAYER_STATS, stage_player_stats),
}


STAGED_COLUMNS = {
    "stage_incidents": incident_columns,
    "stage_matches": match_columns,
    "stage_player_stats": player_stat_columns,
}


def publish_staged(spark: SparkSession, name: str, source: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Publish staging relation ``name`` as a view over ``source``, a table name in SQL.

    A view made from text resolves its source anew each time it is read.
    """
    columns = ", ".join(STAGED_COLUMNS[name](loaded_at))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM {source}")
    return spark.table(name)


def staged(spark: SparkSession, root: str, name: str,
           loaded_at: dt.datetime | None = None, publish: bool = True) -> DataFrame:
    """Build staging relation ``name`` from the raw table under ``root``."""
    raw_name, build = STAGING[name]
    if not publish:
        return build(read_table(spark, root, raw_name), loaded_at)
    return publish_staged(spark, name, f"parquet.`{table_path(root, raw_name)}`", loaded_at)


def stage_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root, "stage_incidents")


def stage_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root, "stage_matches")


def stage_player_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root, "stage_player_stats")
