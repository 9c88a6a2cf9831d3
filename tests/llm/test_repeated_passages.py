import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quipuline.llm import queries
from quipuline.llm.repeated_passages import remove_repeated_passages
from quipuline.llm.suffix_buckets import multikey_quicksort
from quipuline.settings import session_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    numbered,
    prose,
    with_edge_case_rows,
)
from tests.support import to_multiset, load_rows


def removed(docs_df, min_bytes: int = 50) -> dict:
    rows = remove_repeated_passages(docs_df, min_bytes).collect()
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {
        row["doc_id"]: (list(map(tuple, row["spans"])), row["kept"]) for row in rows
    }


def make_adversarial_corpus() -> dict:
    rng = random.Random(0)
    source_text = prose("source", 400)
    repeated_passage = prose("hot", 25, "es")
    long_text = prose(1, 250_000)
    return numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            source_text,
            *(f"<{source_text[37 * size : 38 * size]}>" for size in range(44, 56)),
            *(
                f"{prose(seed, seed % 9)} {repeated_passage} {prose(-seed, seed % 7)}"
                for seed in range(80)
            ),
            *(apply_random_edits(source_text, 12, seed) for seed in range(6)),
            *("".join(rng.choices("ab", [30, 1], k=200)) for _ in range(20)),
            *("é" * size for size in (24, 25, 26)),
            prose("twice", 30) * 2,
            long_text,
            long_text[700_000:700_500],
        ]
    )


@pytest.mark.parametrize("min_bytes, buckets", [(50, 1), (50, 37), (17, 8)])
def test_passage_deduplication_matches_brute_force(spark, min_bytes, buckets):
    texts = make_adversarial_corpus()
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(buckets)}):
        actual = removed(documents(spark, with_edge_case_rows(texts)), min_bytes)
    assert actual == brute_force.without_repeats(texts, min_bytes)


def test_matches_respect_document_boundaries_and_use_original_text(spark):
    first = prose("first", 20)[:40]
    second = prose("second", 20)[:40]
    combined = first + second
    result = removed(
        documents(
            spark,
            {
                1: first,
                2: second,
                3: combined,
                4: combined + combined,
                5: second + first,
            },
        )
    )
    assert [result[doc_id][0] for doc_id in range(1, 6)] == [
        [],
        [],
        [],
        [(0, 160)],
        [(0, 80)],
    ]


def test_handles_empty_input_and_rejects_short_windows(spark):
    assert removed(documents(spark, {})) == {}
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, {}), 8)


def test_job_reports_digests(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in load_rows(small_dir, "documents")}
    expected = [
        (
            doc_id,
            (num_bytes := len(texts[doc_id].encode())),
            num_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in brute_force.without_repeats(texts).items()
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 0, 127, 255]), min_size=19, max_size=19),
        max_size=40,
    )
)
def test_multikey_quicksort_sorts_bytewise(rows):
    strings = np.array(rows, np.uint8).reshape(-1, 19)
    assert strings[multikey_quicksort(strings)].tolist() == sorted(rows)
