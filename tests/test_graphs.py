"""Graph operators against brute-force versions on small invented graphs."""

import datetime as dt
import random

import numpy as np

from scorebook.operators.components import connected_components
from scorebook.operators.elo import K_FACTOR, START_RATING, elo_ratings
from scorebook.operators.random_walk import random_walk_scores


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    # a long chain, a star, scattered pairs and isolated nodes
    edges = [(nodes[i], nodes[i + 1]) for i in range(30)]
    edges += [(nodes[40], nodes[i]) for i in range(41, 60)]
    edges += [(rng.choice(nodes[60:100]), rng.choice(nodes[60:100])) for _ in range(25)]
    edges += [(nodes[5], nodes[5])]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, edges)


def _dense_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_random_walk_matches_dense_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e", "f", "g"]
    # two components; 'c' and 'g' have no outgoing weight
    edges = [("a", "b", 1.0), ("b", "c", 1.0), ("a", "c", 0.5), ("c", "a", 0.0), ("d", "a", 2.0),
             ("e", "f", 1.0), ("f", "e", 0.5), ("f", "g", 1.0), ("a", "b", 1.0)]
    got = random_walk_scores(spark.createDataFrame([(n,) for n in nodes], "node string"),
                             spark.createDataFrame(edges, "src string, dst string, weight double"))
    want = _dense_pagerank(nodes, edges)
    scores = {r.node: r.score for r in got.collect()}
    assert abs(sum(scores.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(scores[n] - want[n]) < 1e-9


def _elo(matches):
    ratings, played, last = {}, {}, {}
    for _, date, home, away, hs, as_ in sorted(matches, key=lambda m: (m[1], m[0], m[4], m[5])):
        h, a = ratings.get(home, START_RATING), ratings.get(away, START_RATING)
        e = 1 / (1 + 10 ** ((a - h) / 400))
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        ratings[home], ratings[away] = h + K_FACTOR * (s - e), a - K_FACTOR * (s - e)
        for t in (home, away):
            played[t] = played.get(t, 0) + 1
            last[t] = date
    return {t: (ratings[t], played[t], last[t]) for t in ratings}


def test_elo_replay_matches_sequential_loop(spark):
    rng = random.Random(11)
    leagues = [["A1", "A2", "A3", "A4"], ["B1", "B2", "B3"]]
    matches = []
    for k in range(60):
        teams = leagues[k % 2]
        home, away = rng.sample(teams, 2)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(30))
        matches.append((f"M{k:03d}", day, home, away, rng.randrange(4), rng.randrange(4)))
    matches.append(matches[0])  # an exact repeat counts as another match
    df = spark.createDataFrame(matches, "match_id string, match_date date, home_team string, "
                                        "away_team string, home_score int, away_score int")
    got = {r.team: (r.rating, r.matches, r.last_match_date) for r in elo_ratings(df).collect()}
    want = _elo(matches)
    assert got.keys() == want.keys()
    for t in want:
        assert abs(got[t][0] - want[t][0]) < 1e-9 and got[t][1:] == want[t][1:]
