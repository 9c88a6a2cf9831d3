import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from quipuline.llm import queries
from quipuline.llm.quality import (
    binomial_tail,
    calibrate_cutoffs,
    apply_quality_rules,
    compute_quality_metrics,
)
from quipuline.sources.tables import create_literal_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    numbered,
    prose,
    with_edge_case_rows,
)
from tests.support import to_multiset, load_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_text_with_symbols(seed: int, num_symbols: int) -> str:
    return prose(seed, 100) + "#" * num_symbols


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(60)]
    rows = with_edge_case_rows(
        numbered(
            [
                *EDGE_CASE_TEXTS,
                *(
                    "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r\n"], k=60))
                    for _ in range(40)
                ),
                *(" ".join(unique_words[:num_words]) for num_words in (2, 3, 49, 50)),
                *(
                    " ".join(unique_words[:15] * 2 + unique_words[15:end])
                    for end in (44, 45)
                ),
                prose(0, 30_000),
                "same line\n" * 5000,
            ]
        )
    )
    metrics_df = compute_quality_metrics(documents(spark, rows)).select(*BASE_COLUMNS)
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    )


def test_binomial_tail_is_exact(spark):
    cases = [
        (0, 1),
        (0, 21),
        (0, 130),
        (3, 130),
        (19, 400),
        (21, 500),
        (60, 2000),
        (149, 3000),
    ]
    tails_df = create_literal_table(spark, cases, "k bigint, n bigint").select(
        "k", "n", binomial_tail(col("k"), col("n"), 0.05)
    )
    for k, n, tail_probability in tails_df.collect():
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert tail_probability == pytest.approx(float(expected), rel=1e-9)


def test_calibration_selects_statistically_supported_cutoffs_per_stratum(spark):
    strata = {
        "plain": [(0, 1)] * 300 + [(15, 0)] * 20,
        None: [(0, 1)] * 300 + [(15, 0)] * 20,
        "some markup": [(0, 1)] * 288 + [(21, 1)] * 12 + [(15, 0), (40, 0)] * 40,
        "code": [(90, 1)] * 300,
        "few labels": [(0, 1)] * 30 + [(90, 0)] * 5,
    }
    rows = [(stratum, *case) for stratum, cases in strata.items() for case in cases]
    texts = {
        doc_id: make_text_with_symbols(doc_id, num_symbols)
        for doc_id, (_, num_symbols, _) in enumerate(rows)
    }
    label_rows = [
        (doc_id, quality, None) for doc_id, (_, _, quality) in enumerate(rows)
    ]
    metrics_df = compute_quality_metrics(
        documents(spark, texts, {doc_id: row[0] for doc_id, row in enumerate(rows)})
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df,
        labels(spark, [*label_rows, *label_rows[-35:] * 9, (0, None, 1), (None, 0, 0)]),
    )

    waived_rules = dict(cutoffs_df.select("stratum", "waived").collect())
    assert waived_rules == {
        "plain": None,
        None: None,
        "some markup": None,
        "code": "symbols",
    }
    rejected = {
        rows[row["doc_id"]]
        for row in apply_quality_rules(metrics_df, cutoffs_df)
        .filter("not kept")
        .collect()
    }
    # Stricter cutoffs for "some markup" would make fewer errors and reject only 4% of its good texts, but fail the binomial test.
    assert rejected == {("plain", 15, 0), (None, 15, 0), ("some markup", 40, 0)}


def test_handles_empty_tables(spark):
    for texts, expected in [
        ({}, []),
        ({1: make_text_with_symbols(1, 500), 2: None}, [(1, True), (2, False)]),
    ]:
        metrics_df = compute_quality_metrics(documents(spark, texts))
        result_df = apply_quality_rules(
            metrics_df, calibrate_cutoffs(metrics_df, labels(spark, []))
        )
        assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(expected)


def test_quality_job_is_accurate_on_labeled_documents(spark, large_dir):
    ground_truth = {
        row["doc_id"]: row["quality"] for row in load_rows(large_dir, "labels")
    }
    rows = queries.quality_verdicts(spark, large_dir).collect()
    eval_rows = [
        row for row in rows if row["doc_id"] in ground_truth and not row["base_failed"]
    ]
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert sum(
        row["kept"] == ground_truth[row["doc_id"]] for row in eval_rows
    ) > 0.99 * len(eval_rows)
