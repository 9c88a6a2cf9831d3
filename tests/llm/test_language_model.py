import math
import random

import numpy as np
import pyarrow as pa
import pytest

from quipuline.llm import arrays, context_mixing, queries
from quipuline.llm.context_mixing import (
    CONTEXT_ORDERS,
    MixerTrainer,
    Mixer,
    CachingScorer,
    encode_events,
)
from quipuline.llm.language_model import (
    count_words,
    train_mixer,
    score_with_mixer,
    score_with_unigrams,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    with_edge_case_rows,
)
from tests.support import to_multiset, load_rows

TRAINING_TEXTS = numbered(
    [*EDGE_CASE_TEXTS[:6], *(prose(seed, 300) for seed in range(60))]
)


def extract_events(*texts: str) -> np.ndarray:
    return encode_events(*arrays.split_words(pa.array(texts)))[0]


@pytest.fixture(scope="module")
def mixer(spark) -> Mixer:
    return train_mixer(documents(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("frequent_words", [0, 50, 10**6])
def test_unigram_scores_match_brute_force(spark, frequent_words):
    texts = numbered(
        [*EDGE_CASE_TEXTS, prose(0, 300), prose("long", 30_000), prose(0, 20, "ru")]
    )
    counts = count_words(documents(spark, TRAINING_TEXTS))
    expected = brute_force.word_scores(texts, list(TRAINING_TEXTS.values()))
    scores = score_with_unigrams(
        documents(spark, with_edge_case_rows(texts)), counts, frequent_words
    )
    assert to_multiset(scores) == to_multiset(
        (doc_id, *score) for doc_id, score in expected.items()
    )


def test_counts_cover_all_training_bits_regardless_of_partitioning(spark, mixer):
    n_bytes = sum(
        len(" ".join(brute_force.words(text)).encode()) + 1
        for text in TRAINING_TEXTS.values()
    )
    assert mixer.counts.sum(dtype=np.float64) == 8 * len(CONTEXT_ORDERS) * n_bytes
    assert np.array_equal(
        train_mixer(documents(spark, TRAINING_TEXTS).coalesce(1)).counts, mixer.counts
    )


def test_next_byte_probabilities_sum_to_one(mixer):
    for event in extract_events(prose("unseen", 3), "zzz"):
        candidate_events = (event << np.uint64(8) >> np.uint64(8)) | (
            np.arange(256, dtype=np.uint64) << 56
        )
        assert np.exp2(-mixer.bits_needed(candidate_events)).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_unseen_prose_has_fewer_bits_per_byte_than_noise(spark, mixer):
    text = prose("unseen", 300)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    texts = {1: text, 2: shuffled, 3: prose(0, 300, "ru"), 4: None, 5: " ", None: "x"}
    rows = {
        row["doc_id"]: row
        for row in score_with_mixer(documents(spark, texts), mixer).collect()
    }
    assert (
        rows[1]["bits_per_byte"] < 2
        and 4 < rows[2]["bits_per_byte"]
        and 6 < rows[3]["bits_per_byte"]
    )
    assert rows[1]["score"] == pytest.approx(
        -rows[1]["bits_per_byte"] * (len(text) + 1) * math.log10(2)
    )
    assert rows[4]["score"] == rows[5]["score"] < 0 and len(rows) == 6


def test_score_is_independent_of_other_texts_in_batch(mixer):
    single_bits = mixer.bits_needed(extract_events("then her"))
    batch_bits = mixer.bits_needed(extract_events("first one", "", "then her"))
    assert batch_bits[-len(single_bits) :] == pytest.approx(single_bits)


def test_cached_code_lengths_match_uncached_despite_hash_collisions(mixer, monkeypatch):
    monkeypatch.setattr(context_mixing, "MEMO_BITS", 8)
    scorer = CachingScorer(mixer)
    for events in (extract_events(prose(seed, 500)) for seed in range(4)):
        assert scorer.bits_needed(events) == pytest.approx(mixer.bits_needed(events))


def test_trained_weights_outperform_default_weights():
    trainer = MixerTrainer()
    unseen_events = extract_events(prose("unseen", 2000))
    trainer.learn(extract_events(prose("seen", 20_000)))
    assert (
        trainer.mixer.bits_needed(unseen_events).sum()
        < 0.97 * Mixer(trainer.mixer.counts).bits_needed(unseen_events).sum()
    )


def test_empty_tables(spark):
    empty_docs = documents(spark, {})
    docs = documents(spark, {1: "some words"})
    assert score_with_mixer(docs, train_mixer(empty_docs)).first()[
        "bits_per_byte"
    ] == pytest.approx(8)
    assert score_with_unigrams(docs, count_words(empty_docs)).collect() == [
        (1, 3, 0, 0.0)
    ]
    assert (
        score_with_mixer(empty_docs, Mixer()).collect()
        == score_with_unigrams(empty_docs, count_words(docs)).collect()
        == []
    )


def test_job_excludes_held_out_fold_from_training(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in load_rows(small_dir, "documents")}
    training_texts = [
        text for doc_id, text in texts.items() if brute_force.assign_fold(doc_id, 10)
    ]
    n_training_tokens = sum(len(brute_force.words(text)) + 1 for text in training_texts)
    expected = [
        (
            doc_id,
            brute_force.assign_fold(doc_id, 10) == 0,
            n_tokens,
            n_known,
            n_training_tokens,
            score,
        )
        for doc_id, (n_tokens, n_known, score) in brute_force.word_scores(
            texts, training_texts
        ).items()
    ]
    assert to_multiset(
        queries.language_model_scores(spark, small_dir).drop("score", "bits_per_byte")
    ) == to_multiset(expected)
