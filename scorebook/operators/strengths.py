"""Attack and defence strengths that explain all results at once.

A side is expected to score its attack times the opponent's weakness, times one
shared factor at home. These values depend on each other over all games, so they
are refitted in turn until they hold together. Plain refitting takes hundreds of
rounds, because raising every attack and lowering every weakness hardly changes
the fit, nor does doing so in a league whose teams rarely meet others. The best
such shift of a group of linked teams has a closed form. For the rest, each round
continues the last rounds' steps to where their remaining gaps nearly cancel
(Anderson mixing), so some thirty rounds suffice for leagues with few links. A
round joins a table with one row for each pair of teams that met. These joins are
shuffled, and only sums over all teams and the groups' shifts reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.components import connected_components
from scorebook.session import checkpoint_root

# Largest relative change of any strength in the last round.
TOLERANCE = 1e-9
# Earlier steps that a round builds on, and the most it adds to a logarithm on their account.
STEPS = 8
REACH = 3.0
VALUES = ("attack", "weakness", "attack_gap", "weakness_gap")


def _faced(sides: DataFrame, strengths: DataFrame, column: str) -> DataFrame:
    """For each team, its opponents' ``column`` summed over its home games and over its away games."""
    return (sides.join(strengths.selectExpr("team AS opponent", f"{column} AS faced").hint("merge"), "opponent")
            .selectExpr("team", "home_games * faced AS home", "away_games * faced AS away")
            .groupBy("team").sum("home", "away").toDF("team", "home", "away").hint("merge"))


def _product(one: str, other: str) -> str:
    return f"sum({one}.attack_gap * {other}.attack_gap + {one}.weakness_gap * {other}.weakness_gap)"


def _continued(weights: list[float], column: str) -> str:
    """The strength in ``column`` after the last refit, moved on by the weighted earlier steps."""
    move = " + ".join(["0D", *(f"{w!r}D * steps[{k}].{column}" for k, w in enumerate(weights))])
    return f"exp(now.{column} - greatest({-REACH}D, least({REACH}D, {move}))) AS {column}"


def fit_strengths(matches: DataFrame) -> DataFrame:
    """(team, attack, weakness, home_factor) of every team in ``matches``.

    ``matches`` holds home_team, away_team, home_score and away_score, none NULL,
    with different teams and no negative scores. Repeated rows are separate games,
    and the order of rows does not matter. One goal and one unit of opposition are
    added to each team, which keeps the strengths of teams without goals positive.
    Without matches there are no rows; without home goals the factor is 0.
    """
    checkpoint_root(matches.sparkSession)
    met = matches.groupBy("home_team", "away_team").agg(
        F.expr("count(*) AS games"), F.expr("sum(home_score) AS home_goals"), F.expr("sum(away_score) AS away_goals"))
    sides = met.selectExpr("""inline(array(
        named_struct('team', home_team, 'opponent', away_team, 'home_games', games, 'away_games', 0L,
                     'scored', home_goals, 'conceded', away_goals, 'scored_at_home', home_goals),
        named_struct('team', away_team, 'opponent', home_team, 'home_games', 0L, 'away_games', games,
                     'scored', away_goals, 'conceded', home_goals, 'scored_at_home', 0L)))""").groupBy("team", "opponent").agg(
        *[F.sum(c).alias(c) for c in ("home_games", "away_games", "scored", "conceded", "scored_at_home")]).checkpoint()
    state = f"STRUCT<{', '.join(f'{v}: DOUBLE' for v in VALUES)}>"
    groups = connected_components(sides.selectExpr("team AS node"), sides.selectExpr("team AS src", "opponent AS dst"))
    teams = (sides.groupBy("team").agg(F.expr("sum(scored) + 1 AS scored"), F.expr("sum(conceded) + 1 AS conceded"))
             .join(groups.withColumnRenamed("node", "team"), "team")
             .selectExpr("*", "1D AS attack", "1D AS weakness", f"CAST(NULL AS {state}) AS last", f"CAST(array() AS ARRAY<{state}>) AS steps")
             .checkpoint())
    home_goals, pairs = sides.selectExpr("coalesce(sum(scored_at_home), 0)", "count(*)").first()

    factor, change = (1.0 if home_goals else 0.0), (math.inf if pairs else 0.0)
    last, before = None, math.inf  # the home factor's last values, and the last sum of squared gaps
    steps, products = [], np.zeros((0, 0))  # the home factor's steps, and the products of all gaps' steps
    while change > TOLERANCE:
        attacks = teams.join(_faced(sides, teams, "weakness"), "team").selectExpr(
            "team", "component", "scored", "conceded", "last", "steps", "attack AS old_attack", "weakness AS old_weakness",
            f"scored / (1 + {factor!r}D * home + away) AS attack")
        fitted = attacks.join(_faced(sides, attacks, "attack"), "team").selectExpr(
            "*", f"conceded / (1 + home + {factor!r}D * away) AS weakness")
        shifts = fitted.groupBy("component").agg(F.expr("sqrt(sum(weakness) / sum(attack)) AS shift"))
        fitted = fitted.join(shifts, "component").selectExpr(
            "team", "component", "scored", "conceded", "last", "steps", "weakness * away AS against_home",
            """named_struct('attack', ln(attack * shift), 'weakness', ln(weakness / shift),
                            'attack_gap', ln(attack * shift / old_attack),
                            'weakness_gap', ln(weakness / shift / old_weakness)) AS now""")
        if last:
            step = ", ".join(f"'{v}', now.{v} - last.{v}" for v in VALUES)
            fitted = fitted.withColumn("steps", F.expr(f"slice(concat(array(named_struct({step})), steps), 1, {STEPS})"))
        fitted = fitted.drop("last").checkpoint()
        kept = range(min(len(steps) + 1, STEPS) if last else 0)
        at_home, most, squares, *sums = fitted.selectExpr(
            "sum(against_home)", "max(greatest(abs(now.attack_gap), abs(now.weakness_gap)))", _product("now", "now"),
            *[_product("steps[0]", f"steps[{k}]") for k in kept], *[_product("now", f"steps[{k}]") for k in kept]).first()

        value = math.log(home_goals / at_home) if home_goals else 0.0
        gap = value - math.log(factor) if home_goals else 0.0
        change, squares = max(most, abs(gap)), squares + gap ** 2
        weights = []
        if last:
            steps = [(value - last[0], gap - last[1]), *steps][:STEPS]
            gaps = np.array([g for _, g in steps])
            first, rest = np.array(sums).reshape(2, -1) + np.outer([gaps[0], gap], gaps)
            products = np.block([[first[:1, None], first[None, 1:]], [first[1:, None], products[:len(kept) - 1, :len(kept) - 1]]])
            if squares > 4 * before:  # the earlier steps led astray: begin anew from the plain refit
                steps, products = [], np.zeros((0, 0))
            else:
                weights = np.linalg.lstsq(products, rest, rcond=1e-13)[0].tolist()
        last, before = (value, gap), squares
        move = sum(w * v for w, (v, _) in zip(weights, steps))
        factor = math.exp(value - max(-REACH, min(REACH, move))) if home_goals else 0.0
        teams = fitted.selectExpr(
            "team", "component", "scored", "conceded", _continued(weights, "attack"), _continued(weights, "weakness"),
            "now AS last", "steps" if steps else f"CAST(array() AS ARRAY<{state}>) AS steps")
    return teams.selectExpr("team", "attack", "weakness", f"{factor!r}D AS home_factor")
