import hashlib

import pytest

import corpus_pipeline
from quipuline.llm.tables import SCHEMAS
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import create_literal_table
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, labels, prose

# The insult, benchmark item and credential are synthetic test data.
BENCHMARK_ITEM = prose("item", 30)
SECRET_TEMPLATE = prose("secret", 40) + ' token = "{}"'
CLEAN_TEXTS = {
    **{n: prose(n, 80) for n in range(60)},
    60: None,
    61: "",
    62: prose("long", 20_000),
}
TOXIC_TEXTS = {
    n: f"{prose(n, 40)} snorvulous {prose(-n, 40)} snorvulous" for n in range(100, 120)
}
INPUT_TEXTS = {
    **CLEAN_TEXTS,
    **TOXIC_TEXTS,
    200: CLEAN_TEXTS[1],
    201: apply_random_edits(CLEAN_TEXTS[2], 1, 0),
    300: f"{prose(300, 50)} {BENCHMARK_ITEM}",
    400: SECRET_TEMPLATE.format(hashlib.sha1(b"made up").hexdigest()),
}
EXPECTED_TEXTS = {**CLEAN_TEXTS, 400: SECRET_TEMPLATE.format("[SECRET]")}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, INPUT_TEXTS),
        "labels": labels(
            spark,
            [
                (doc_id, 1, int(doc_id in TOXIC_TEXTS))
                for doc_id in [*range(50), *range(100, 116)]
            ],
        ),
        "benchmark": create_literal_table(
            spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_packs_final_texts(pieces_df) -> None:
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(token_ids) + 1
        for doc_id, token_ids in brute_force.tokenize_texts(EXPECTED_TEXTS).items()
    }


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, corpus_dir):
    docs_df = input_df = documents(
        spark, [*INPUT_TEXTS.items(), (5, INPUT_TEXTS[5]), (None, prose("no id", 30))]
    )
    dropped_ids_by_stage = {
        "toxicity": set(TOXIC_TEXTS),
        "near_duplicates": {200, 201, None},
        "decontamination": {300},
        "secrets": set(),
    }
    expected_ids = {*INPUT_TEXTS, None}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, corpus_dir)),
            expected_ids - dropped_ids_by_stage[name],
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {row["doc_id"] for row in docs_df.collect()} == expected_ids
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in EXPECTED_TEXTS.items()
    ]
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == expected
    assert_packs_final_texts(packing_stage(spark, docs_df, corpus_dir))


def test_run_chains_all_stages(spark, corpus_dir):
    assert_packs_final_texts(corpus_pipeline.run(spark, corpus_dir))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, materialize(documents(spark, {})), corpus_dir).collect() == []
