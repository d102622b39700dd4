"""Stationary random-walk scores (PageRank), solved per connected component.

With uniform teleporting and with the score of nodes that have no outgoing
weight spread uniformly, the scores satisfy

    r = c * 1 + d * P^T r,    c = ((1 - d) + d * dangling_mass) / N,

and the only link between connected components is the shared scalar ``c``.
So each component C solves x_C = 1 + d * P_C^T x_C on its own (vectorised
power iteration in one ``applyInPandas`` task per component), and the scores
are x / sum(x) over all nodes, which makes them sum to 1 and fixes ``c``.
Component sizes follow the graph's structure (a league's teams), and the
only global step is one sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.components import connected_components

DAMPING = 0.85
TOLERANCE = 1e-14
MAX_ITERATIONS = 10000


def _solve(damping: float):
    def solve(nodes: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        names = nodes["node"].drop_duplicates().to_numpy()
        index = {name: i for i, name in enumerate(names)}
        x = np.ones(len(names))
        if len(edges):
            src = edges["src"].map(index).to_numpy()
            dst = edges["dst"].map(index).to_numpy()
            weight = edges["w"].to_numpy(dtype=float)
            out = np.bincount(src, weights=weight, minlength=len(names))
            share = weight / out[src]
            for _ in range(MAX_ITERATIONS):
                nxt = 1.0 + damping * np.bincount(dst, weights=share * x[src], minlength=len(names))
                done = np.abs(nxt - x).sum() <= TOLERANCE * nxt.sum()
                x = nxt
                if done:
                    break
            else:
                raise ArithmeticError(f"scores did not settle in {MAX_ITERATIONS} iterations")
        return pd.DataFrame({"node": names, "x": x})
    return solve


def random_walk_scores(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(node, score) with scores summing to 1.

    ``edges`` holds (src, dst, weight); weights of equal pairs add up.
    """
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w")).where(F.col("w") > 0)
    groups = connected_components(nodes, weights.select("src", "dst"))
    tagged_edges = weights.join(
        groups.select(F.col("node").alias("src"), F.col("component").alias("edge_component")), "src")
    solved = (groups.groupBy("component")
              .cogroup(tagged_edges.groupBy("edge_component"))
              .applyInPandas(_solve(damping), "node string, x double"))
    total = solved.agg(F.sum("x")).first()[0]
    return solved.select("node", (F.col("x") / F.lit(total)).alias("score"))
