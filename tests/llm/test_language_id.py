import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quipuline.llm import arrays, language_id, queries
from quipuline.llm.language_id import (
    NUM_BUCKETS,
    LanguageProfiles,
    count_ngrams,
    identify_languages,
    train_language_profiles,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, documents, prose
from tests.support import load_rows


def examples(spark, rows: list[tuple]):
    """Build a documents DataFrame from ``(lang, text)`` rows."""
    languages, texts = zip(*rows)
    return documents(spark, dict(enumerate(texts)), dict(enumerate(languages)))


def bucket_counts(text: str | None) -> np.ndarray:
    """Count a text's n-grams per hash bucket."""
    normalized = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text or ''} ".lower())
    code_points = np.array([*map(ord, normalized)], np.uint32)
    lengths = np.array([len(normalized)])
    buckets_by_length = arrays.hash_ngrams(
        code_points, lengths, language_id.NGRAM_LENGTHS, language_id.BUCKET_BITS
    )
    return np.bincount(np.concatenate(buckets_by_length), minlength=NUM_BUCKETS)[
        :NUM_BUCKETS
    ]


def test_classifies_unseen_and_edge_case_texts(spark):
    training_rows = [
        (language, prose(seed, 50, language))
        for language in SYLLABLES
        for seed in range(10)
    ]
    profiles = train_language_profiles(
        examples(
            spark,
            [*training_rows, (None, prose(0, 5000, "ru")), ("en", None), ("es", "")],
        )
    )
    cases = [
        (language, prose("unseen", num_words, language))
        for language in SYLLABLES
        for num_words in (3, 40_000)
    ]
    cases += [
        ("ru", prose(0, 5, "ru").upper()),
        *(("und", text) for text in (None, "", " ", "12 + 3 🙂")),
    ]
    rows = [
        *enumerate(text for _, text in cases),
        (0, cases[0][1]),
        (None, cases[0][1]),
    ]
    predictions = identify_languages(
        documents(spark, rows, dict.fromkeys(range(20), "es")), profiles
    ).collect()
    assert len(predictions) == len(rows)
    for doc_id, language, score in predictions:
        assert language == cases[doc_id or 0][0]
        assert score == 0 if language == "und" else 0.9 < score <= 1


def test_score_matches_naive_bayes_posterior(spark):
    def count_char_ngrams(text: str) -> Counter:
        return Counter(
            f" {text} "[i : i + n]
            for n in (1, 2, 3, 4)
            for i in range(len(text) + 3 - n)
        )

    counts = {
        "x": count_char_ngrams("abc ab") + count_char_ngrams("cab"),
        "y": count_char_ngrams("bca cb"),
    }
    vocabulary = set(counts["x"] + counts["y"])
    odds = 2 * math.prod(
        ((counts[label][ngram] + 0.1) / (counts[label].total() + 0.1 * len(vocabulary)))
        ** (count * sign)
        for ngram, count in count_char_ngrams("cb abz").items()
        for label, sign in (("x", 1), ("y", -1))
        if ngram in vocabulary
    )
    profiles = train_language_profiles(
        examples(spark, [("x", "abc ab"), ("x", "cab"), ("y", "bca cb")])
    )
    _, language, score = identify_languages(
        documents(spark, {1: "Cb, abz!"}), profiles
    ).first()
    assert language == ("x" if odds > 1 else "y")
    assert score == pytest.approx(max(odds, 1) / (odds + 1), abs=1e-5)


def test_training_handles_null_edge_case_and_duplicate_examples(spark):
    rows = [("ab"[i % 2], text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [*rows[:5], (None, "no language")]
    counts = np.array(
        [
            sum(bucket_counts(text) for language, text in rows if language == label)
            for label in "ab"
        ]
    )
    seen_mask = counts.any(axis=0)
    expected = (
        np.log(
            (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * seen_mask.sum())
        )
        * seen_mask
    )
    np.testing.assert_allclose(
        train_language_profiles(examples(spark, rows)).log_probabilities,
        expected,
        rtol=1e-6,
    )


@pytest.mark.parametrize(
    "languages", [1, 4, 5, language_id.MAX_LANGUAGES_FOR_DIRECT_LOOKUP + 1]
)
def test_batch_scores_match_per_document_scores_for_any_language_count(
    spark, languages
):
    # Near-identical profiles keep the posterior from saturating on long texts, so every n-gram affects the score.
    log_probabilities = (
        np.random.default_rng(0)
        .uniform(-9.001, -9, (languages, NUM_BUCKETS))
        .astype(np.float32)
    )
    profiles = LanguageProfiles(
        [f"l{i}" for i in range(languages)], np.zeros(languages), log_probabilities
    )
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000, "es"), *EDGE_CASE_TEXTS]
    docs = documents(
        spark, [(i % 3 or None, text) for i, text in enumerate(texts)]
    ).coalesce(1)
    for doc, prediction in zip(
        docs.collect(), identify_languages(docs, profiles).collect(), strict=True
    ):
        log_likelihoods = log_probabilities @ bucket_counts(doc["text"])
        expected = (
            f"l{log_likelihoods.argmax()}",
            pytest.approx(
                1 / np.exp(log_likelihoods - log_likelihoods.max()).sum(), rel=1e-12
            ),
        )
        assert prediction == (
            doc["doc_id"],
            *(expected if any(map(str.isalpha, doc["text"] or "")) else ("und", 0)),
        )


def test_count_ngrams_limits_peak_memory_on_long_text():
    text = prose(0, 100_000)
    texts = pa.array([text])
    count_ngrams(pa.array(["loads what the first call needs"]))
    tracemalloc.start()
    try:
        count_ngrams(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * len(text)


def test_ties_and_empty_tables(spark):
    empty_docs = documents(spark, {})
    docs = documents(spark, {1: "same"})
    tied_profiles = train_language_profiles(
        examples(spark, [("b", "same"), ("a", "same")])
    )
    assert identify_languages(docs, tied_profiles).collect() == [(1, "a", 0.5)]
    assert identify_languages(docs, train_language_profiles(empty_docs)).collect() == [
        (1, "und", 0.0)
    ]
    assert identify_languages(empty_docs, tied_profiles).collect() == []


def test_job_is_accurate_on_held_out_fold(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in load_rows(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).collect()
    held_out = [row for row in rows if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in true_labels if brute_force.assign_fold(doc_id, 3) == 1
    }
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) >= 0.99 * len(held_out)
