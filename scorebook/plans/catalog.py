"""A catalogue of all datasets, column by column, for the readers of the reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans.common import write_report
from scorebook.plans.datasets import STAGING_BUILDERS, Datasets
from scorebook.sources.tables import CHECK_RULES, DATASET_TAGS, read_table

CATALOG_TABLE = "dataset_catalog"

# What each column means, wherever it occurs.
MEANINGS = {
    # incidents
    "incident_id": "Number under which the incident was reported",
    "incident_date": "Day of the incident",
    "incident_type": "Kind of attack or breach",
    "severity": "How severe the incident is, from Low to Critical",
    "affected_systems": "Systems that were hit, separated by semicolons",
    "source_ip": "Address from which the attack came",
    "destination_ip": "Address that was attacked",
    "attack_vector": "Way by which the attacker got in",
    "impact_score": "Harm done, from 0 to 10",
    "resolved": "Whether the incident is resolved",
    "resolution_time_hours": "Hours until the incident was resolved",
    "detected_by": "Tool or team that noticed the incident",
    "region": "Region of the organisation that was hit",
    "industry": "Industry of the organisation that was hit",
    "total_incidents": "Number of incidents in the group",
    "resolved_incidents": "Number of incidents in the group that are resolved",
    "unresolved_incidents": "Number of incidents in the group that are not resolved",
    "avg_impact_score": "Mean impact score of the group",
    "avg_resolution_hours": "Mean hours until incidents of the group were resolved",
    "first_incident_date": "Day of the earliest incident in the group",
    "last_incident_date": "Day of the latest incident in the group",
    "critical_incidents": "Number of incidents in the group with severity Critical",
    "resolved_count": "Number of incidents in the group that are resolved",
    "resolution_rate_pct": "Resolved incidents as a percentage of the group",
    # matches
    "match_id": "Number of the match",
    "match_date": "Day on which the match was played",
    "season": "Season, by its first and last year",
    "week": "Round of the season",
    "home_team": "Team that played at home",
    "away_team": "Team that played away",
    "home_score": "Goals of the home team",
    "away_score": "Goals of the away team",
    "total_goals": "Goals of both teams together",
    "winner": "Team that won, or Draw",
    "result_type": "Home Win, Away Win or Draw",
    "stadium": "Ground where the match was played",
    "attendance": "Number of spectators",
    "referee": "Referee of the match",
    "total_matches": "Matches that the team played in the week",
    "wins": "Matches won in the week",
    "draws": "Matches drawn in the week",
    "losses": "Matches lost in the week",
    "win_percentage": "Matches won as a percentage of those played",
    "goals_scored": "Goals that the team scored in the week",
    "goals_conceded": "Goals that the team let in during the week",
    "goal_difference": "Goals scored less goals conceded",
    "points": "Three for each win and one for each draw",
    "points_per_game": "Points for each match played",
    # players
    "player_stat_id": "Number of the player's line in a match",
    "player_name": "Name of the player",
    "team": "Team of the row",
    "position": "Position in which the player plays",
    "minutes_played": "Minutes that the player was on the pitch",
    "goals": "Goals of the player in the match or week",
    "assists": "Passes of the player that led to goals",
    "shots": "Shots of the player",
    "shots_on_target": "Shots of the player that would have gone in",
    "shot_accuracy": "Shots on target as a percentage of all shots of the match",
    "passes_completed": "Passes that reached a team mate",
    "pass_accuracy": "Passes that reached a team mate as a percentage of all",
    "tackles": "Tackles that the player won",
    "yellow_cards": "Yellow cards shown to the player",
    "red_cards": "Red cards shown to the player",
    "goal_involvement": "Goals and assists together",
    "matches_played": "Matches of the player in the week",
    "total_minutes": "Minutes that the player was on the pitch in the week",
    "goal_involvements": "Goals and assists of the week together",
    "goals_per_game": "Goals for each match of the week",
    "involvements_per_game": "Goals and assists for each match of the week",
    "avg_shot_accuracy": "Mean shot accuracy over the week's matches",
    "avg_pass_accuracy": "Mean pass accuracy over the week's matches",
    "appearances": "Matches in which the player appeared in the week",
    "minutes": "Minutes that the player was on the pitch in the week",
    "contribution_per_game": "Goals and assists for each appearance",
    "shot_accuracy_pct": "Shots on target as a percentage of all shots of the week",
    "passes_per_game": "Completed passes for each appearance",
    "performance_score": "Weighted sum of what the player did in the week",
    "form_rating": "Performance score brought to a scale from 0 to 10",
    "form_category": "Band of the form rating, in words",
    # all staging relations
    "loaded_at": "Time at which the row was read for this use",
}


def column_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """(dataset, column_name, nulls, distinct_values) of all columns, from one aggregation.

    Values are counted as text, one row for each different value of a column, so that a
    value behind most rows is combined before the shuffle.
    """
    def values(name: str, rows: DataFrame) -> DataFrame:
        # Adding 0 makes a negative zero an ordinary one.
        text = {c: f"`{c}` + 0D" if kind == "double" else f"`{c}`" for c, kind in rows.dtypes}
        pairs = ", ".join(f"'{c}', CAST({value} AS STRING)" for c, value in text.items())
        return rows.selectExpr(f"'{name}' AS dataset", f"stack({len(text)}, {pairs}) AS (column_name, value)")

    cells = reduce(DataFrame.unionByName, [values(*table) for table in tables.items()])
    counted = cells.groupBy("dataset", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("dataset", "column_name").agg(
        F.expr("coalesce(sum(n) FILTER (WHERE value IS NULL), 0L) AS nulls"), F.expr("count(value) AS distinct_values"))


def staged_copies(data: Datasets, names: Iterable[str]) -> dict[str, str]:
    """Raw table -> staging relation, for the pairs among ``names`` in which the relation is built from the table.

    Staging keeps every row and column of the table unchanged, so facts on these columns hold for both.
    """
    return {raw: name for name, (raw, build) in STAGING_BUILDERS.items()
            if {raw, name} <= set(names) and set(data[raw].columns) <= set(data[name].columns)
            and build(data[raw], data.loaded_at).sameSemantics(data[name])}


def dataset_catalog(data: Datasets, dataset_tags: DataFrame, check_rules: DataFrame) -> DataFrame:
    """One row per dataset and column: place, type, meaning, declared checks, missing and distinct values.

    The columns of a raw table are counted once for the table and its staging relation.
    """
    layers = dict(map(tuple, dataset_tags.select("dataset", "layer").collect()))
    copies = staged_copies(data, layers)
    columns = [(name, layer, place, column, kind, MEANINGS[column], copies.get(name, name))
               for name, layer in layers.items() for place, (column, kind) in enumerate(data[name].dtypes, 1)]
    declared = data.spark.createDataFrame(
        columns, "dataset STRING, layer STRING, position INT, column_name STRING, data_type STRING, description STRING, "
                 "counted_in STRING")
    rules = check_rules.groupBy(F.col("relation").alias("dataset"), "column_name").agg(F.count(F.lit(1)).alias("rules"))
    facts = column_facts({name: data[name] for name in layers if name not in copies})
    return (declared.join(rules, ["dataset", "column_name"], "left")
            .join(facts.withColumnRenamed("dataset", "counted_in"), ["counted_in", "column_name"], "left")
            .selectExpr("dataset", "layer", "position", "column_name", "data_type", "description",
                        "coalesce(rules, 0L) AS rules", "coalesce(nulls, 0L) AS nulls",
                        "coalesce(distinct_values, 0L) AS distinct_values"))


def dataset_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    catalog = dataset_catalog(Datasets(spark, root), read_table(spark, root, DATASET_TAGS), read_table(spark, root, CHECK_RULES))
    return write_report(spark, catalog, CATALOG_TABLE, [F.asc("dataset"), F.asc("position")])
