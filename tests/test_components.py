"""Connected components on graphs whose shape is hard on label passing."""

import random

from pyspark.sql import functions as F

from scorebook.operators import components
from scorebook.operators.components import component_labels, connected_components


def _brute_force(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_long_chain_with_labels_falling_away_from_the_least_node(spark):
    order = [0, *range(200, 0, -1)]
    edges = list(zip(order, order[1:]))
    found = component_labels(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {tuple(r) for r in found} == {(n, 0) for n in range(201)}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, component_labels(spark.createDataFrame(edges, "src long, dst long")).collect()))
    expected = {n: c for n, c in _brute_force(edges).items()
                if any(n in e and e[0] != e[1] and None not in e for e in edges)}
    assert found == expected


def test_text_nodes_get_the_least_text_and_lone_nodes_stay(spark):
    nodes = spark.createDataFrame([("b",), ("c",), ("a",), ("z",), ("c",)], "node string")
    edges = spark.createDataFrame([("c", "b"), ("b", "a"), ("c", "b")], "src string, dst string")
    found = {tuple(r) for r in connected_components(nodes, edges).collect()}
    assert found == {("a", "a"), ("b", "a"), ("c", "a"), ("z", "z")}


def test_tasks_stay_small_when_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_ROWS", 50)
    edges = spark.range(3000).selectExpr("id AS src", "id % 1000 + 5000 AS dst")
    labels = components.component_labels(edges)
    assert labels.count() == 4000
    assert labels.where("component != IF(node < 5000, node % 1000, node - 5000)").count() == 0
    most = labels.where("node != component").groupBy(F.spark_partition_id()).count().agg({"count": "max"}).first()[0]
    assert most < 200
