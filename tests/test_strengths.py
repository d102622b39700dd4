"""Team strengths against plain refitting on small leagues made up for the test."""

import random

import pytest

from scorebook.operators import strengths
from scorebook.plans.networks import team_strengths

SCHEMA = "home_team string, away_team string, home_score int, away_score int"


def _refit(games, rounds=4000):
    teams = {t for g in games for t in g[:2]}
    attack, weakness, factor = dict.fromkeys(teams, 1.0), dict.fromkeys(teams, 1.0), 1.0
    for _ in range(rounds):
        for own, other, at, against in ((attack, weakness, 0, 1), (weakness, attack, 1, 0)):
            goals, faced = dict.fromkeys(teams, 1), dict.fromkeys(teams, 1.0)
            for game in games:
                one, two = game[at], game[against]  # who scores at home, or who concedes then, comes first
                goals[one] += game[2]
                faced[one] += factor * other[two]
                goals[two] += game[3]
                faced[two] += other[one]
            own.update({t: goals[t] / faced[t] for t in teams})
        factor = sum(g[2] for g in games) / sum(attack[g[0]] * weakness[g[1]] for g in games)
    return {t: (attack[t], weakness[t], factor) for t in teams}


def _league(names, games, rng):
    return [(*rng.sample(names, 2), rng.randint(0, 4), rng.randint(0, 3)) for _ in range(games)]


@pytest.mark.parametrize("home_goals", [True, False])
def test_strengths_equal_plain_refitting(spark, home_goals):
    rng = random.Random(5)
    games = _league(list("abcde"), 80, rng) + _league(["x", "y", " y"], 60, rng)  # two leagues that never meet
    games += games[:3] + [("z", "a", 0, 0)] * 2
    if not home_goals:
        games = [(*g[:2], 0, g[3]) for g in games]
    left_out = [("a", "a", 1, 0), (None, "a", 1, 0), ("q", "a", None, 0), ("q", "a", 2, -1)]
    rows = team_strengths(spark.createDataFrame(games + left_out, SCHEMA)).collect()
    expected = _refit(games)
    assert sorted(r.team for r in rows) == sorted(expected)
    for r in rows:
        assert (r.attack, r.weakness, r.home_factor) == pytest.approx(expected[r.team], rel=1e-6)


def test_leagues_with_a_single_link_take_few_rounds(spark, monkeypatch):
    rng = random.Random(5)
    games = _league(list("abcd"), 100, rng) + _league(list("stuv"), 100, rng) + [("a", "s", 1, 1)]
    sums, faced = [], strengths._faced
    monkeypatch.setattr(strengths, "_faced", lambda *a: sums.append(a[2]) or faced(*a))
    rows = team_strengths(spark.createDataFrame(games, SCHEMA)).collect()
    expected = _refit(games)
    assert {r.team for r in rows} == set(expected)
    for r in rows:
        assert (r.attack, r.weakness, r.home_factor) == pytest.approx(expected[r.team], rel=1e-6)
    assert len(sums) <= 2 * 20  # refitting without the earlier steps takes some 300 rounds


def test_no_matches_give_no_strengths(spark):
    assert team_strengths(spark.createDataFrame([], SCHEMA)).count() == 0
