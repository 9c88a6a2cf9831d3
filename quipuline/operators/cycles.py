"""Strongly connected components of many directed graphs, some of which may be very large.

Edges are grouped into subgraphs (``part``) that no cycle crosses, initially one per graph. A subgraph that
fits in one task is solved locally. A larger one is first trimmed of source and sink nodes and then split:
every node is labeled with its minimum ancestor and minimum descendant under a random ordering. Nodes on the
same cycle share both labels, and a node whose two labels are equal has its component resolved.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from quipuline.operators.relational import join_aggregate, union_all
from quipuline.settings import get_task_row_limit
from quipuline.sources.scratch import drop_scratch_tables, materialize

# Trimming is far cheaper than splitting, so repeat it while a pass keeps at most this fraction of the edges.
TRIM_REPEAT_RATIO = 0.8


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``graph``, ``node``, ``component`` and component ``size`` for every node on a cycle.

    ``edges`` has columns ``(graph, src, dst)``. A component's ID is its minimum node. Self-loops are ignored.
    """
    spark = edges.sparkSession
    row_limit = get_task_row_limit(spark)
    distinct_edges = (
        edges.where(col("src") != col("dst")).select("graph", "src", "dst").distinct()
    )
    active_edges = materialize(
        distinct_edges.withColumn("part", xxhash64("graph")), "arrows"
    )
    results = []
    for seed in count():
        part_sizes = active_edges.groupBy("part").count()
        is_large = col("count") > row_limit
        edge_counts = (
            F.sum(when(condition, col("count"))) for condition in (~is_large, is_large)
        )
        small_edge_count, large_edge_count = part_sizes.agg(*edge_counts).first()
        if not large_edge_count:
            return union_all(
                [
                    *results,
                    _find_components_locally(active_edges, small_edge_count or 0),
                ]
            )

        large_parts = materialize(
            part_sizes.where(is_large).select("part"), "large-parts"
        )
        if small_edge_count:
            results.append(
                _find_components_locally(
                    active_edges.join(large_parts, "part", "left_anti"),
                    small_edge_count,
                )
            )
        active_edges = materialize(
            _trim_edges(active_edges.join(large_parts, "part", "left_semi")), "trimmed"
        )
        if active_edges.count() > TRIM_REPEAT_RATIO * large_edge_count:
            components, active_edges = _split_by_labels(active_edges, seed)
            results.append(components)


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose destination has no outgoing edges."""
    endpoints = edges.select(
        "graph", posexplode(array("src", "dst")).alias("end", "src")
    )
    node_flags = endpoints.groupBy("graph", "src").agg(
        (F.min("end") < F.max("end")).alias("passable")
    )
    inner_nodes = materialize(node_flags.where("passable"), "inner-nodes")
    filtered_edges = edges.join(inner_nodes, ["graph", "src"], "left_semi")
    return filtered_edges.join(
        inner_nodes.withColumnRenamed("src", "dst"), ["graph", "dst"], "left_semi"
    )


def _split_by_labels(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the components resolved by one labeling round, and the remaining candidate edges with a new ``part``."""
    labels = materialize(_label_nodes(edges, seed), "labels")

    resolved_nodes = labels.where(col("above") == col("below"))
    component_stats = resolved_nodes.groupBy("above").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    components = join_aggregate(
        resolved_nodes, component_stats.where(col("size") > 1), ["above"]
    )

    unresolved_nodes = labels.where(col("above") != col("below"))
    same_label_edges = edges.join(
        unresolved_nodes.withColumnRenamed("node", "src"), ["graph", "src"]
    ).join(
        unresolved_nodes.withColumnRenamed("node", "dst"),
        ["graph", "dst", "above", "below"],
        "left_semi",
    )
    remaining_edges = same_label_edges.select(
        "graph", "src", "dst", xxhash64("above", "below").alias("part")
    )
    return components.select("graph", "node", "component", "size"), materialize(
        remaining_edges, "arrows"
    )


def _label_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Assign random node IDs and label each node with its minimum ancestor (``above``) and descendant (``below``)."""
    nodes = edges.select("graph", explode(array("src", "dst")).alias("node")).distinct()
    shuffled = nodes.sortWithinPartitions(xxhash64(lit(seed), "node"))
    nodes = materialize(
        shuffled.withColumn("number", monotonically_increasing_id()), "nodes"
    )
    numbered_edges = edges.join(
        nodes.toDF("graph", "src", "tail"), ["graph", "src"]
    ).join(nodes.toDF("graph", "dst", "head"), ["graph", "dst"])

    # Propagate both directions in the same passes: even vertices form the graph, odd vertices its transpose.
    tail, head = col("tail") * 2, col("head") * 2
    combined_edges = numbered_edges.select(
        F.stack(lit(2), tail, head, head + 1, tail + 1).alias("source", "vertex")
    )
    vertices = nodes.select(
        explode(array(col("number") * 2, col("number") * 2 + 1)).alias("vertex")
    )
    min_labels = _propagate_min_labels(materialize(combined_edges, "steps"), vertices)

    def get_label(parity: int) -> Column:
        return F.min(when(col("vertex") % 2 == parity, shiftright("label", 1)))

    by_node = min_labels.groupBy(shiftright("vertex", 1).alias("number"))
    return nodes.join(
        by_node.agg(get_label(0).alias("above"), get_label(1).alias("below")), "number"
    ).drop("number")


def _propagate_min_labels(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Set each vertex's ``label`` to the minimum vertex that can reach it.

    A vertex takes the minimum of its neighbors' labels and its label's label (pointer jumping), so a long
    cycle needs far fewer iterations than it has nodes. Only labels that just changed are sent to neighbors.
    """
    labels = vertices.withColumns({"label": col("vertex"), "changed": lit(True)})
    while not labels.where("changed").isEmpty():
        source_labels = labels.withColumnRenamed("vertex", "source")
        neighbor_labels = edges.join(source_labels.where("changed"), "source")
        jump_labels = labels.select(col("label").alias("source"), "vertex").join(
            source_labels, "source"
        )
        current_labels = labels.withColumn("held", col("label"))
        candidates = current_labels.unionByName(
            neighbor_labels.unionByName(jump_labels), allowMissingColumns=True
        )
        min_labels = candidates.groupBy("vertex").agg(
            F.min("label").alias("label"),
            (F.min("label") < F.min("held")).alias("changed"),
        )
        previous = labels
        labels = materialize(min_labels, "reach")
        drop_scratch_tables(previous)
    return labels


def _find_components_locally(edges: DataFrame, edge_count: int) -> DataFrame:
    """Find components in subgraphs that each fit in one task, bucketed to avoid a UDF call per tiny subgraph."""
    spark = edges.sparkSession
    num_buckets = max(
        math.ceil(edge_count / get_task_row_limit(spark)),
        spark.sparkContext.defaultParallelism,
    )
    dtypes = dict(edges.dtypes)
    schema = f"graph {dtypes['graph']}, node {dtypes['src']}, component {dtypes['src']}, size bigint"
    bucketed = edges.select(
        "graph", "src", "dst", pmod("part", lit(num_buckets)).alias("bundle")
    )
    return bucketed.groupBy("bundle").applyInPandas(_kosaraju, schema)


def _kosaraju(edges: pd.DataFrame) -> pd.DataFrame:
    """Run Kosaraju's algorithm: a forward DFS for the postorder, then a DFS on the transpose for the components."""
    endpoints = edges.melt("graph", ["src", "dst"], value_name="node")[
        ["graph", "node"]
    ]
    endpoints["number"] = endpoints.groupby(["graph", "node"], sort=False).ngroup()
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(*endpoints["number"].to_numpy().reshape(2, -1).tolist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    postorder = [
        node
        for node, _ in _depth_first_search(
            successors, successors.keys() & predecessors.keys()
        )
    ]
    transposed = {
        node: [p for p in predecessors[node] if p in predecessors] for node in postorder
    }
    roots = dict(_depth_first_search(transposed, reversed(postorder)))

    nodes = endpoints.drop_duplicates("number").assign(
        root=lambda pdf: pdf["number"].map(roots)
    )
    nodes = nodes[
        nodes["root"].notna() & nodes.duplicated("root", keep=False)
    ].sort_values("node")
    members = nodes.groupby("root")["node"]
    return nodes[["graph", "node"]].assign(
        component=members.transform("first"), size=members.transform("size")
    )


def _depth_first_search(
    adjacency: dict, roots: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield each reachable node in DFS postorder, with the root it was reached from."""
    visited = set()
    for root in roots:
        if root in visited:
            continue
        visited.add(root)
        stack = [(root, iter(adjacency.get(root, ())))]
        while stack:
            next_node = next(
                (node for node in stack[-1][1] if node not in visited), None
            )
            if next_node is None:
                yield stack.pop()[0], root
            else:
                visited.add(next_node)
                stack.append((next_node, iter(adjacency.get(next_node, ()))))
