"""Connected components by randomized contraction.

Each pass assigns every node to its lowest-hash neighbour and contracts the resulting clusters into single
nodes. This shrinks any graph, including long chains, by a constant fraction per pass (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). Only aggregations and equi-joins are
used, so a node with a third of all edges is pre-aggregated rather than having its edges sent to one task.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quipuline.operators.relational import join_aggregate
from quipuline.settings import get_task_row_limit
from quipuline.sources.scratch import drop_scratch_tables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` and component ``size``, given undirected ``(src, dst)`` edges.

    A component is identified by its lowest node ID. Self-loops are ignored.
    """
    graph = materialize(_normalize_edges(edges), "edges")
    levels = []
    while not levels or graph.count() > get_task_row_limit(edges.sparkSession):
        levels.append(materialize(_choose_leaders(graph, seed=len(levels)), "leaders"))
        previous_graph = graph
        graph = materialize(_contract_graph(graph, levels[-1]), "edges")
        drop_scratch_tables(previous_graph)

    labels = graph.groupBy().applyInPandas(_union_find, levels[0].schema)
    for leaders in reversed(levels):
        leader_roots = labels.select(
            col("node").alias("leader"), col("leader").alias("root")
        )
        resolved = leaders.join(leader_roots, "leader", "left")
        labels = materialize(
            resolved.select("node", coalesce("root", "leader").alias("leader")),
            "labels",
        )

    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_aggregate(labels, components, ["leader"]).drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.where(col("src") != col("dst"))
    return valid_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _choose_leaders(graph: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("draw"), col(column).alias("id"))
        for column in graph.columns
    ]
    candidates = graph.select(
        explode(array("src", "dst")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    for column in ("src", "dst"):
        graph = (
            graph.join(leaders.withColumnRenamed("node", column), column)
            .drop(column)
            .withColumnRenamed("leader", column)
        )
    return _normalize_edges(graph)


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on the contracted graph once its edge count is small enough for a single task."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in zip(edges["src"], edges["dst"]):
        parents[find_root(src)] = find_root(dst)
    return pd.DataFrame(
        {"node": list(parents), "leader": [find_root(node) for node in parents]}
    )
