import numpy as np
import pyarrow as pa
import pytest

from quipuline.llm import arrays, queries
from quipuline.llm.subword_model import (
    BUCKET_BITS,
    NUM_BUCKETS,
    NGRAM_LENGTHS,
    SubwordBags,
    probabilities,
)
from quipuline.llm.toxicity import (
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
    build_training_sample,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, labels, prose
from tests.support import to_multiset, load_rows

# Synthetic insults used as test data.
INSULTS = ["grumblewick", "snorvulous", "blatzkopf"]


def make_toxic_text(seed: object, insult: str, num_words: int = 60) -> str:
    return f"{prose(seed, num_words // 2)} {insult} {prose((seed, 1), num_words // 2)} {insult}."


@pytest.fixture(scope="module")
def examples(spark):
    texts = {
        n: make_toxic_text(n, INSULTS[n % 3]) if n % 5 == 0 else prose(n, 60)
        for n in range(200)
    }
    label_rows = [(n, None, int(n % 5 == 0)) for n in texts]
    doc_rows = [
        *texts.items(),
        (0, texts[0]),
        (300, None),
        (301, INSULTS[0]),
        (None, INSULTS[0]),
    ]
    label_rows += [
        label_rows[0],
        (300, 1, 0),
        (301, 1, None),
        (None, 1, 0),
        (999, 0, 1),
    ]
    return documents(spark, doc_rows), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_classifies_unseen_texts_and_misspellings(spark, model):
    spellings = [*INSULTS, "grumblewik", "SNORVULOUSLY", "blatzkopff"]
    toxic_texts = [
        *(make_toxic_text(word, word) for word in spellings),
        f"{prose(0, 30_000)} {' '.join(INSULTS)}",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 30_000),
        prose(0, 60, "ru"),
        *(prose(-n, 60) for n in range(1, 30)),
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *((0, text) for text in clean_texts),
        (None, ""),
    ]
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert len(scores) == len(rows)
    assert all(
        predicted == (doc_id or 0) == (score >= 0.3) and 0 <= score <= 1
        for doc_id, score, predicted in scores
    )


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    docs_df = documents(
        spark,
        [
            (1, make_toxic_text("x", INSULTS[1])),
            (2, prose("x", 60)),
            (3, None),
            (3, None),
            (None, ""),
        ],
    )
    assert (
        drop_toxic(docs_df, model).collect()
        == docs_df.filter("doc_id is distinct from 1").collect()
    )


def test_projected_model_matches_softmax_on_mean_embedding(model):
    text = " ".join({*prose("x", 190, "es").split(), INSULTS[0]})
    code_points, word_lengths = arrays.to_code_points(pa.array(text.split()))
    buckets = np.concatenate(
        arrays.hash_ngrams(code_points, word_lengths, NGRAM_LENGTHS, BUCKET_BITS)
    )
    embedding_table = np.zeros((NUM_BUCKETS, model.embeddings.shape[1]))
    embedding_table[model.buckets] = model.embeddings
    exp_logits = np.exp(
        embedding_table[buckets[buckets < NUM_BUCKETS]].mean(axis=0) @ model.output
        + model.bias
    )
    score = probabilities(SubwordBags(pa.array([text])), *model.projected())
    assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-4)


def test_training_sample_respects_limits_and_is_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    sample = build_training_sample(docs_df, labels_df, 10, 10**6).collect()
    assert sorted(row["toxic"] for row in sample) == [0] * 10 + [1] * 10
    assert to_multiset(
        build_training_sample(docs_df.repartition(5), labels_df, 10, 10**6)
    ) == to_multiset(sample)
    assert (
        2000
        < sum(
            len(row["text"])
            for row in build_training_sample(docs_df, labels_df, 100, 3000).collect()
        )
        <= 3000
    )


def test_training_and_scoring_handle_empty_input(spark, model):
    empty_df = documents(spark, {})
    untrained_model = train_toxicity_model(empty_df, labels(spark, []))
    assert (
        score_toxicity(documents(spark, {1: INSULTS[0]}), untrained_model).first()[
            "predicted"
        ]
        == 0
    )
    assert score_toxicity(empty_df, model).collect() == []


def test_toxicity_job_is_accurate_on_held_out_fold(spark, large_dir):
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in load_rows(large_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    actual, predicted = np.array(
        [
            (ground_truth[row["doc_id"]], row["predicted"])
            for row in rows
            if row["doc_id"] in ground_truth
        ]
    ).T
    assert predicted[actual == 1].mean() > 0.9 and predicted[actual == 0].mean() < 0.02
