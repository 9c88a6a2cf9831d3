import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

from pyspark.sql.functions import col, lit

from quipuline.operators.components import connected_components
from quipuline.operators.cooccurrence import find_frequent_pairs
from quipuline.operators.cycles import strongly_connected_components
from quipuline.operators.proximity import join_within_tolerance
from quipuline.sources.tables import create_literal_table
from tests.one_by_one import mutually_reachable
from tests.support import to_multiset


def test_connected_components_on_path_star_and_random_graphs(spark, any_task_size):
    rng = random.Random(1)
    path_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(1000, 1001 + n) for n in range(200)]
    random_edges = [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)
    ]
    edges = [*path_edges, *star_edges, *star_edges, *random_edges, (9000, 9000)]

    components = mutually_reachable([*edges, *((dst, src) for src, dst in edges)])
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    edges_df = create_literal_table(
        spark, [*edges, (None, 1)], "src bigint, dst bigint"
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def make_cycle_edges(nodes) -> list[tuple]:
    return list(pairwise([*nodes, nodes[0]]))


def test_strongly_connected_components_on_cyclic_and_acyclic_graphs(
    spark, any_task_size
):
    rng = random.Random(2)
    graphs = {
        "long ring with tails": [*make_cycle_edges(range(60)), (100, 0), (5, 101)],
        "rings joined one way": [
            *make_cycle_edges([1, 2, 3]),
            (3, 4),
            (4, 5),
            *make_cycle_edges([5, 6]),
            (6, 7),
            *make_cycle_edges(range(7, 20)),
        ],
        "random": [(rng.randrange(40), rng.randrange(40)) for _ in range(60)],
        "no cycle": list(combinations(range(6), 2)),
        "the way back is in another graph": [(1, 0), (7, 7)],
    }
    expected = [
        (name, node, min(component), len(component))
        for name, edges in graphs.items()
        for node, component in mutually_reachable(edges).items()
        if len(component) > 1
    ]
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    assert to_multiset(
        strongly_connected_components(
            create_literal_table(spark, edge_rows, "graph string, src int, dst int")
        )
    ) == to_multiset(expected)


def test_strongly_connected_components_handles_cycle_longer_than_recursion_limit(spark):
    edges_df = create_literal_table(
        spark,
        [(1, *edge) for edge in make_cycle_edges(range(5000))],
        "graph int, src int, dst int",
    )
    assert to_multiset(
        strongly_connected_components(edges_df).select("component", "size")
    ) == {(0, 5000): 5000}


def test_frequent_pairs_across_small_and_chunked_baskets(spark):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(200), size)) for size in [150, 150, 90, *[4] * 200, 1]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert to_multiset(
        find_frequent_pairs(
            create_literal_table(spark, rows, "basket bigint, item bigint")
        )
    ) == to_multiset(expected)


def test_frequent_pairs_counts_large_basket_without_materializing_all_pairs(spark):
    large_basket_df = spark.range(300_000).select(
        lit(0).cast("bigint").alias("basket"), col("id").alias("item")
    )
    small_basket_df = create_literal_table(
        spark, [(1, 7), (1, 8)], "basket bigint, item bigint"
    )
    assert to_multiset(
        find_frequent_pairs(large_basket_df.union(small_basket_df))
    ) == to_multiset([(7, 8, 2, 2, 2)])


def test_join_within_tolerance_has_microsecond_precision_before_and_after_epoch(spark):
    tolerance = timedelta(seconds=5)
    offsets = [
        timedelta(seconds=s, microseconds=m)
        for s in range(-45, 46, 5)
        for m in (-1, 0, 1)
    ]
    timestamps = [datetime(1970, 1, 1) + offset for offset in offsets]
    left_df, right_df = (
        create_literal_table(
            spark, [(1, ts) for ts in timestamps], f"key int, {ts_col} timestamp_ntz"
        )
        for ts_col in "ab"
    )
    expected = [
        (1, a, b) for a in timestamps for b in timestamps if abs(a - b) <= tolerance
    ]
    assert to_multiset(
        join_within_tolerance(left_df, right_df, ["key"], "a", "b", tolerance)
    ) == to_multiset(expected)
