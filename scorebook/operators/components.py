"""Connected components of a large undirected graph, as DataFrame iterations.

Alternating star steps rewire the edges until every node points straight at
the least node of its component. A large-star step links each node's greater
neighbours to the least node around it; a small-star step links the lesser
ones. Both keep the components, and neither needs a node's neighbours in one
place: the least neighbour is a ``min`` over numbers, which combines before
the shuffle, and joining it back is an equi-join that adaptive execution can
split at a hub. Long chains shrink by more than half in a round, so the loop
runs until a round changes nothing, without a limit on rounds.

Shuffles get partitions by the number of rows. Pairs of numbers compress so well
that partitions of a usual size in bytes would hold many millions of them, and
sorting these would take gigabytes in one task.

Each round is checkpointed to the shared checkpoint folder, which cuts the
lineage and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.session import checkpoint_root

# Rows for each task of a shuffle.
TASK_ROWS = 400_000


def dealt(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """``rows``, about ``n`` of them, in as many partitions by ``keys`` as keep each task small."""
    return rows.repartition(n // TASK_ROWS + rows.sparkSession.sparkContext.defaultParallelism, *keys)


def _large_star(links: DataFrame, n: int) -> DataFrame:
    both = dealt(links.selectExpr("hi AS u", "lo AS v").unionByName(links.selectExpr("lo AS u", "hi AS v")), 2 * n, "u")
    least = both.groupBy("u").agg({"v": "min"}).toDF("u", "m").selectExpr("u", "least(u, m) AS m")
    return both.join(least, "u").where("v > u").selectExpr("v AS hi", "m AS lo")


def _small_star(links: DataFrame, n: int) -> DataFrame:
    links = dealt(links, n, "hi")
    least = links.groupBy("hi").agg({"lo": "min"}).toDF("hi", "m")
    moved = links.join(least, "hi").where("lo != m").selectExpr("lo AS hi", "m AS lo")
    return dealt(moved.unionByName(least.selectExpr("hi", "m AS lo")), n, "hi", "lo").distinct()


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, to see whether a round changed any."""
    return tuple(links.selectExpr(
        "count(*)", "bit_xor(xxhash64(hi, lo))", "sum(CAST(lo AS DECIMAL(38, 0)))").first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge to another node.

    ``edges`` has numeric columns ``src`` and ``dst``; repeated edges, loops and
    NULLs do no harm. ``component`` is the least node of the component. Nodes
    without such an edge are their own component and are not returned.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("src != dst")
             .selectExpr("greatest(src, dst) AS hi", "least(src, dst) AS lo")
             .distinct().checkpoint())
    state = _state(links)
    while True:
        links = _small_star(_large_star(links, state[0]), state[0]).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return (links.selectExpr("hi AS node", "lo AS component")
            .unionByName(links.selectExpr("lo AS node", "lo AS component").distinct()))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): ``component`` is the least node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``. Values
    may be of any comparable type: each gets a number once, the iterations run on
    the numbers, and the least value of each component is looked up at the end.
    """
    checkpoint_root(nodes.sparkSession)
    n, pairs = nodes.count(), edges.count()
    numbered = (dealt(nodes.selectExpr("node"), n, "node").distinct()
                .selectExpr("node", "monotonically_increasing_id() AS id").checkpoint())
    links = (dealt(edges.select("src", "dst"), pairs, "src", "dst").distinct()
             .join(numbered.selectExpr("node AS src", "id AS a"), "src")
             .join(numbered.selectExpr("node AS dst", "id AS b"), "dst"))
    labels = component_labels(links.selectExpr("a AS src", "b AS dst"))
    placed = (dealt(numbered, n, "id").join(labels.withColumnRenamed("node", "id"), "id", "left")
              .selectExpr("node", "coalesce(component, id) AS c"))
    least = placed.groupBy("c").agg({"node": "min"}).toDF("c", "component")
    return placed.join(dealt(least, n, "c"), "c").select("node", "component")
