import hashlib
import re

import pytest
from pyspark.sql.functions import col, struct

from quipuline.llm import queries
from quipuline.llm.secret_examples import generate_synthetic_findings
from quipuline.llm.secret_features import features
from quipuline.llm.secret_scan import (
    FINDING_COLUMNS,
    find_secrets,
    train_secret_forest,
    redact_secrets,
)
from quipuline.llm.tables import SCHEMAS
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, uses_python_udf
from tests.support import to_multiset, load_rows

# All credentials in this file are synthetic test data.
FAKE_HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
FAKE_API_KEY = "q8Zr2LmX0vTb7KcN4wYh9DsP1fGa"
SECRET_CASES = [
    ('token = "{}"', FAKE_HEX_TOKEN),
    ('TOKEN = "{}"!!', FAKE_HEX_TOKEN.upper()),
    ("export SERVICE_API_KEY={}\nnext line", FAKE_API_KEY),
    ("🙂 é Authorization: Bearer {}", FAKE_API_KEY),
    ("someone pasted {} into the chat", f"sk-{FAKE_API_KEY}"),
    ("db_password: '{}'", "Vorlam4821!"),
    ("password    =    {}", "Vorlam4821!"),
    ("password:\t{}", "Vorlam4821!"),
    ("'password' => '{}'", "Vorlam4821!"),
    ("postgres://app:{}@db.example.org:5432/shop", FAKE_API_KEY[:12]),
    ("https://api.example.org/v1?user=someone&api_key={}&page=2", FAKE_API_KEY),
]
NON_SECRET_TEXTS = [
    f"fixed in commit {FAKE_HEX_TOKEN}.",
    f'sha1 = "{FAKE_HEX_TOKEN}"',
    'api_key = "your_api_key_here"',
    "password: xxxxxxxxxxxxxxxx",
    "token = $SERVICE_ACCESS_TOKEN",
    f"https://example.org/watch?v={FAKE_API_KEY[:11]}",
    "see DefaultConnectionManagerFactory in src/main/resource/handler",
    "Donaudampfschifffahrtsgesellschaft 4000123412341234 https://example.org/a/b",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


def test_detects_secret_spans_without_false_positives(spark, forest):
    texts = [
        *(
            f"{NON_SECRET_TEXTS[-1]} {template.format(value)}"
            for template, value in SECRET_CASES
        ),
        *NON_SECRET_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    findings_df = find_secrets(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]), forest
    )
    secret_spans = (
        findings_df.filter("is_secret").select("doc_id", "start", "length").collect()
    )
    detected = [
        (doc_id, texts[doc_id or 0][start : start + length])
        for doc_id, start, length in secret_spans
    ]
    assert to_multiset(detected) == to_multiset(
        [*enumerate(value for _, value in SECRET_CASES), (None, FAKE_HEX_TOKEN)]
    )
    assert {texts[row["doc_id"] or 0] for row in findings_df.collect()} >= set(
        NON_SECRET_TEXTS
    )
    assert not uses_python_udf(findings_df)


def test_redaction_replaces_only_secrets(spark, forest):
    long_text = prose("long", 30_000)
    cases = [
        (template.format(value), template.format("[SECRET]"))
        for template, value in SECRET_CASES
    ]
    cases += [(text, text) for text in [*NON_SECRET_TEXTS, *EDGE_CASE_TEXTS]]
    cases.append(
        (
            long_text + f" key={FAKE_API_KEY} commit {FAKE_HEX_TOKEN}" * 500,
            long_text + f" key=[SECRET] commit {FAKE_HEX_TOKEN}" * 500,
        )
    )
    cases.append((f"key={FAKE_API_KEY * 5000} end", "key=[SECRET] end"))
    texts = [text for text, _ in cases]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    redacted_df = redact_secrets(docs_df, forest)
    rows = redacted_df.collect()
    assert redacted_df.columns == docs_df.columns and len(rows) == len(cases) + 2
    assert [row["text"] for row in rows] == [
        cases[row["doc_id"] or 0][1] for row in rows
    ]


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    held_out_df = (
        generate_synthetic_findings(spark, 7000)
        .offset(6000)
        .select("is_secret", struct(*FINDING_COLUMNS).alias("finding"))
    )
    features_df = materialize(
        held_out_df.withColumn("features", features(col("finding")))
    )
    assert (
        features_df.filter(
            col("is_secret") == (forest.probability(col("features")) >= 0.5)
        ).count()
        > 970
    )


def test_forest_trained_on_custom_findings_classifies_by_file_path(spark):
    findings = [
        (f"{FAKE_HEX_TOKEN}{n}", "id=", "", path, path == ".env")
        for n in range(30)
        for path in (".env", "poetry.lock")
    ]
    findings_with_nulls = [
        (None, "", "", "", True),
        (FAKE_HEX_TOKEN, None, None, None, None),
        (FAKE_HEX_TOKEN, None, None, None, False),
    ]
    forest = train_secret_forest(
        create_literal_table(
            spark, findings + findings_with_nulls, SCHEMAS["secret_findings"]
        )
    )
    files = [
        (1, f"id={FAKE_HEX_TOKEN}7", "prod/.env"),
        (2, f"id={FAKE_HEX_TOKEN}7", "yarn.lock"),
    ]
    docs_df = create_literal_table(
        spark, files, "doc_id int, text string, source string"
    )
    assert dict(
        find_secrets(docs_df, forest).select("doc_id", "is_secret").collect()
    ) == {1: True, 2: False}


def test_handles_empty_tables(spark, forest):
    empty_df = documents(spark, {})
    assert (
        find_secrets(empty_df, forest).collect()
        == redact_secrets(empty_df, forest).collect()
        == []
    )
    untrained_forest = train_secret_forest(
        create_literal_table(spark, [], SCHEMAS["secret_findings"])
    )
    assert find_secrets(
        documents(spark, {1: NON_SECRET_TEXTS[0]}), untrained_forest
    ).first()["is_secret"]


def test_secret_scan_job_matches_regex_reference(spark, medium_dir):
    pattern = re.compile(r'(?i)token = "([0-9a-f]{40})"')
    docs = load_rows(medium_dir, "documents")
    expected = [
        (row["doc_id"], match.start(1))
        for row in docs
        for match in pattern.finditer(row["text"])
    ]
    assert to_multiset(
        queries.secret_findings(spark, medium_dir)
        .filter("is_secret")
        .select("doc_id", "start")
    ) == to_multiset(expected)
