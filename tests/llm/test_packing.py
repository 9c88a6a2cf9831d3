import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quipuline.llm import queries
from quipuline.llm.bin_packing import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from quipuline.llm.packing import assemble_sequences, pack_documents
from quipuline.llm.tokens import WordCachingTokenizer, load_tokenizer
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    with_edge_case_rows,
)
from tests.support import load_rows

CAPACITY = 20
SIZES_STRATEGY = st.lists(st.integers(1, CAPACITY), max_size=9) | st.lists(
    st.integers(4, 11), max_size=9
)


def expand_bin_patterns(patterns: list[BinPattern]) -> list[list[int]]:
    return [
        [size for size, num_items in runs for _ in range(num_items)]
        for runs, num_bins in patterns
        for _ in range(num_bins)
    ]


def histogram(sizes: list[int], capacity: int = CAPACITY) -> np.ndarray:
    return np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *[prose(0, 9)] * 40,
            *(prose(n, n) for n in range(60)),
            prose(1, 20_000),
            " a" * 127,
        ]
    )
    expected = {
        doc_id: [*token_ids, 0]
        for doc_id, token_ids in brute_force.tokenize_texts(texts).items()
    }
    pieces_df = pack_documents(
        documents(spark, with_edge_case_rows(texts)), capacity=64
    )
    rows = assemble_sequences(pieces_df).collect()
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist() for row in rows
    }

    reconstructed = {doc_id: [] for doc_id in texts}
    for piece in pieces_df.orderBy("doc_id", "piece").collect():
        token_ids = sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        assert piece["piece"] == 0 or piece["length"] == 64
        reconstructed[piece["doc_id"]] += token_ids
    total_tokens = sum(map(len, expected.values()))
    assert reconstructed == expected
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= math.ceil(total_tokens / 64) + 1


def test_pack_documents_handles_empty_input(spark):
    assert pack_documents(documents(spark, {})).collect() == []


def test_packing_plan_has_correct_checksums_and_high_utilization(spark, medium_dir):
    token_ids = brute_force.tokenize_texts(
        {row["doc_id"]: row["text"] for row in load_rows(medium_dir, "documents")}
    )
    sequence_lengths = Counter()
    for doc_id, _, start, length, checksum, sequence_id, _ in queries.packing_plan(
        spark, medium_dir
    ).collect():
        assert checksum == zlib.crc32(
            np.array([*token_ids[doc_id], 0][start : start + length], "<u4")
        )
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048


@settings(max_examples=300, deadline=None)
@given(SIZES_STRATEGY)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram(sizes))
    remaining_sizes = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert all(sum(items) <= CAPACITY for items in expand_bin_patterns(fixed_patterns))
    assert sorted(sum(expand_bin_patterns(fixed_patterns), remaining_sizes)) == sorted(
        sizes
    )
    assert len(expand_bin_patterns(fixed_patterns)) + brute_force.min_bin_count(
        remaining_sizes, CAPACITY
    ) == brute_force.min_bin_count(sizes, CAPACITY)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    bins = expand_bin_patterns(best_fit_decreasing(histogram(sizes)))
    assert Counter(sum(bins, [])) == Counter(sizes)
    assert sorted(map(sum, bins)) == brute_force.best_fit_loads(sizes, CAPACITY)


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    counts = histogram([9, 8, 6, 6, 6, 5])
    assert (
        len(expand_bin_patterns(plan_bins(counts))),
        len(expand_bin_patterns(best_fit_decreasing(counts))),
    ) == (2, 3)


def test_plan_stays_compact_for_billions_of_items():
    rng = random.Random(0)
    counts = np.array(
        [0, *(rng.randrange(10**10) // (200 + size) for size in range(1, 2049))]
    )
    patterns = plan_bins(counts)
    assert len(patterns) < 4 * 2048
    assert (
        sum(
            num_items * pattern.bins
            for pattern in patterns
            for _, num_items in pattern.runs
        )
        == counts.sum()
    )


@pytest.fixture(scope="module")
def tokenizers():
    return WordCachingTokenizer(load_tokenizer()), load_tokenizer()


FRAGMENTS = [*"ab  \n\n\t.,!'1é漢🙂\xa0\u2003\x85", "'s", "'ll", "the", "<|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(["\n\n<|endoftext|>"])
def test_word_cached_encoding_matches_full_text_encoding(tokenizers, texts):
    caching_tokenizer, base_tokenizer = tokenizers
    expected = [
        base_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    token_ids, token_counts = caching_tokenizer.encode(pa.array(texts))
    assert (token_ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = dict(enumerate(EDGE_CASE_TEXTS[1:]))
    token_ids, _ = WordCachingTokenizer(load_tokenizer(path)).encode(
        pa.array(texts.values())
    )
    assert token_ids.tolist() == sum(
        brute_force.tokenize_texts(texts, path).values(), []
    )
