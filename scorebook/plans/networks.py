"""Graph views of the data: address clusters, who-beat-whom rank, Elo ratings, team strengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.components import connected_components, dealt
from scorebook.operators.elo import elo_ratings
from scorebook.operators.random_walk import random_walk_scores
from scorebook.operators.strengths import fit_strengths
from scorebook.sources.tables import INCIDENTS, MATCHES, read_table


def incident_ip_clusters(incidents: DataFrame) -> DataFrame:
    """Addresses linked by shared incidents, labelled by their least address."""
    src, dst = F.col("source_ip"), F.col("destination_ip")
    nodes = (incidents.where(src.isNotNull()).select(src.alias("node"))
             .unionByName(incidents.where(dst.isNotNull()).select(dst.alias("node"))))
    edges = incidents.where(src.isNotNull() & dst.isNotNull()).select(
        src.alias("src"), dst.alias("dst"))
    labels, n = connected_components(nodes, edges), 2 * incidents.count()
    sizes = dealt(labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")), n, "component")
    per_source = (incidents.where(src.isNotNull()).groupBy(src.alias("node"))
                  .agg(F.count(F.lit(1)).alias("n")))
    cluster_incidents = dealt(dealt(per_source, n, "node").join(labels, "node")
                              .groupBy("component").agg(F.sum("n").alias("cluster_incidents")), n, "component")
    return (labels.join(sizes, "component").join(cluster_incidents, "component", "left")
            .select(F.col("node").alias("address"), F.col("component").alias("cluster_id"),
                    "cluster_size",
                    F.coalesce("cluster_incidents", F.lit(0)).cast("bigint").alias("cluster_incidents")))


def _decided(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
                         & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                         & (F.col("home_team") != F.col("away_team")))


def win_graph_rank(matches: DataFrame) -> DataFrame:
    """Random-walk score on the graph whose edges point from loser to winner."""
    rows = _decided(matches)
    home, away = F.col("home_team"), F.col("away_team")
    hs, as_ = F.col("home_score"), F.col("away_score")
    edges = rows.select(F.inline(F.array(
        F.struct(F.when(hs > as_, away).when(as_ > hs, home).otherwise(home).alias("src"),
                 F.when(hs > as_, home).when(as_ > hs, away).otherwise(away).alias("dst"),
                 F.when(hs == as_, F.lit(0.5)).otherwise(F.lit(1.0)).alias("weight")),
        F.struct(away.alias("src"), home.alias("dst"),
                 F.when(hs == as_, F.lit(0.5)).otherwise(F.lit(0.0)).alias("weight")))))
    edges = edges.where(F.col("weight") > 0)
    nodes = rows.select(home.alias("node")).unionByName(rows.select(away.alias("node")))
    return random_walk_scores(nodes, edges).select(F.col("node").alias("team"), "score")


def team_elo_ratings(matches: DataFrame) -> DataFrame:
    """Elo rating of every team after replaying all scored matches in date order."""
    rows = _decided(matches).where(F.col("match_date").isNotNull()).select(
        "match_id", "match_date", "home_team", "away_team", "home_score", "away_score")
    return elo_ratings(rows)


def team_strengths(matches: DataFrame) -> DataFrame:
    """Each team's attack and weakness, and the home factor, from all matches with plausible scores."""
    return fit_strengths(_decided(matches).where("home_score >= 0 AND away_score >= 0").selectExpr(
        "home_team", "away_team", "CAST(home_score AS LONG) AS home_score", "CAST(away_score AS LONG) AS away_score"))


def incident_ip_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_ip_clusters(read_table(spark, root, INCIDENTS))


def win_graph_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return win_graph_rank(read_table(spark, root, MATCHES))


def team_elo_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return team_elo_ratings(read_table(spark, root, MATCHES))


def team_strengths_job(spark: SparkSession, root: str) -> DataFrame:
    return team_strengths(read_table(spark, root, MATCHES))
