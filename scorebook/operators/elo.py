"""Elo ratings replayed in match order, one connected group of teams at a time.

An Elo replay is sequential: each match reads both teams' current ratings.
Matches of teams that never meet, directly or through other teams, do not
influence each other, so the replay splits exactly by connected component of
the team graph. Components are found with
:func:`scorebook.operators.components.connected_components` and each one is
replayed by ``applyInPandas`` in its own task; a component's size follows its
league's schedule, not the total data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.components import connected_components

START_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0

RATING_DDL = "team string, rating double, matches bigint, last_match_date date"


def _replay(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["match_date", "match_id", "home_score", "away_score"], kind="mergesort")
    ratings: dict[str, float] = {}
    played: dict[str, int] = {}
    last: dict[str, object] = {}
    homes, aways = group["home_team"].to_numpy(), group["away_team"].to_numpy()
    results = np.sign(group["home_score"].to_numpy() - group["away_score"].to_numpy())
    dates = group["match_date"].to_numpy()
    for home, away, result, date in zip(homes, aways, results, dates):
        h, a = ratings.get(home, START_RATING), ratings.get(away, START_RATING)
        expected = 1.0 / (1.0 + 10.0 ** ((a - h) / SCALE))
        actual = 1.0 if result > 0 else (0.5 if result == 0 else 0.0)
        change = K_FACTOR * (actual - expected)
        ratings[home], ratings[away] = h + change, a - change
        for team in (home, away):
            played[team] = played.get(team, 0) + 1
            last[team] = date
    teams = list(ratings)
    return pd.DataFrame({"team": teams, "rating": [ratings[t] for t in teams],
                         "matches": [played[t] for t in teams],
                         "last_match_date": [last[t] for t in teams]})


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Final rating, matches applied and last match date of every team.

    ``matches`` holds match_id, match_date, home_team, away_team, home_score
    and away_score, all non-NULL, with different teams on each side.
    """
    teams = (matches.select(F.col("home_team").alias("node"))
             .unionByName(matches.select(F.col("away_team").alias("node"))))
    groups = connected_components(
        teams, matches.select(F.col("home_team").alias("src"), F.col("away_team").alias("dst")))
    tagged = matches.join(groups.select(F.col("node").alias("home_team"), "component"), "home_team")
    return tagged.groupBy("component").applyInPandas(_replay, RATING_DDL)
