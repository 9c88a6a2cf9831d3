import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quipuline.llm import queries, sql
from quipuline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quipuline.llm.prefix_tree import RankedSets, build_trie, find_similar_sets
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    numbered,
    prose,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql, to_multiset


def make_adversarial_corpus() -> dict:
    base_text = prose("family", 120)
    boilerplate = prose("plate", 88)
    long_text = prose(1, 30_000)
    chain_words = prose("chain", 400).split()
    borderline_words = [f"w{i}" for i in range(104)]
    return numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *[base_text] * 20,
            *(apply_random_edits(base_text, 1 + i % 4, i) for i in range(70)),
            *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
            *(f"{boilerplate} {prose(i, 6 + i)}" for i in range(20)),
            *(" ".join(borderline_words[:num_words]) for num_words in (104, 84, 83)),
            *(prose(seed, 40) for seed in range(100, 120)),
            long_text,
            apply_random_edits(long_text, 50, 0),
        ]
    )


@pytest.mark.parametrize(
    "width, percent, tile_sets", [(5, 80, 512), (5, 80, 7), (2, 55, 16)]
)
def test_groups_and_link_counts_match_brute_force(spark, width, percent, tile_sets):
    texts = make_adversarial_corpus()
    groups = find_near_duplicate_groups(
        documents(spark, with_edge_case_rows(texts)), width, percent, tile_sets
    )
    assert to_multiset(groups) == to_multiset(
        brute_force.near_duplicates(texts, width, percent)
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = prose(0, 200)
    docs = documents(
        spark,
        [
            (5, text),
            *[(2, apply_random_edits(text, 1, 0))] * 2,
            (7, None),
            (8, None),
            (None, "x"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row["doc_id"] for row in deduplicated.collect()) == [2, 7, 8]


def test_no_documents(spark):
    assert find_near_duplicate_groups(documents(spark, {})).collect() == []


def test_job_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, small_dir),
        small_dir,
        sql.NEAR_DUPLICATE_GROUPS_SQL,
    )


def test_trie_shares_common_prefixes():
    root = build_trie(
        RankedSets([[0, 1, 2], [0, 1], [0, 1, 3, 4]], np.array([3, 2, 9])),
        np.ones(5, np.int64),
    )
    assert (root.edge, root.ending, root.smallest_size, root.most_weight_below) == (
        [0, 1],
        [1],
        2,
        2,
    )
    assert sorted(child.edge for child in root.children) == [[2], [3, 4]]


SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=8,
)


@settings(max_examples=200, deadline=None)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.lists(st.integers(1, 4), min_size=8, max_size=8),
    st.integers(30, 100),
)
def test_pruning_preserves_all_similar_pairs(
    indexed_sets, probe_sets, weights, percent
):
    weights = np.array(weights)

    def sum_weights(elements) -> int:
        return weights[list(elements)].sum()

    def to_ranked_sets(sets) -> RankedSets:
        return RankedSets(
            [sorted(shared) for shared, _ in sets],
            np.array([sum_weights(shared) + num_unique for shared, num_unique in sets]),
        )

    expected = [
        [
            100 * sum_weights(a & b)
            >= percent * (sum_weights(a | b) + unique_a + unique_b)
            for b, unique_b in probe_sets
        ]
        for a, unique_a in indexed_sets
    ]
    assert (
        find_similar_sets(
            to_ranked_sets(indexed_sets), to_ranked_sets(probe_sets), weights, percent
        ).tolist()
        == expected
    )
