"""Spellings of one player's name.

Names that differ by one character are found through what is left of them without
it, so no name is compared with all others.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.sources.tables import PLAYER_STATS, read_table


def _plain(name: str) -> str:
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents and with single spaces."""
    return names.map(_plain)


def player_name_matches(players: DataFrame) -> DataFrame:
    """Pairs of different names that are equal, or one character apart, once case, accents and spaces are evened out."""
    names = (players.where("player_name IS NOT NULL").select("player_name").distinct()
             .select("player_name", plain_name("player_name").alias("form")).where("form != ''"))
    forms = names.select("form").distinct()
    cuts = forms.selectExpr("form", "explode(sequence(1, char_length(form))) AS place").selectExpr(
        "form", "place", "concat(left(form, place - 1), substring(form, place + 1)) AS rest")

    other = cuts.withColumnRenamed("form", "other")
    replaced = cuts.join(other, ["place", "rest"]).where("form != other").select("form", "other")
    inserted = forms.join(other, F.col("form") == F.col("rest")).select("form", "other")
    apart = replaced.union(inserted).distinct().withColumn("edits", F.lit(1))
    same = forms.selectExpr("form", "form AS other", "0 AS edits")

    pairs = (apart.union(same)
             .join(names.withColumnRenamed("player_name", "left_name"), "form")
             .join(names.selectExpr("player_name AS right_name", "form AS other"), "other")
             .where("left_name != right_name")
             .selectExpr("least(left_name, right_name) AS name_a", "greatest(left_name, right_name) AS name_b", "edits")
             .distinct())
    teams = players.where("player_name IS NOT NULL AND team IS NOT NULL").select("player_name", "team").distinct()
    shared = (pairs.join(teams.withColumnRenamed("player_name", "name_a"), "name_a")
              .join(teams.withColumnRenamed("player_name", "name_b"), ["name_b", "team"])
              .select("name_a", "name_b").distinct().withColumn("shared_team", F.lit(True)))
    return pairs.join(shared, ["name_a", "name_b"], "left").selectExpr(
        "name_a", "name_b", "edits", "coalesce(shared_team, false) AS shared_team")


def player_name_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return player_name_matches(read_table(spark, root, PLAYER_STATS))
