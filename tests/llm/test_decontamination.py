import pytest

from quipuline.llm import queries
from quipuline.llm.decontamination import drop_contaminated, find_contamination
from quipuline.llm.tables import SCHEMAS
from quipuline.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, uses_python_udf
from tests.support import load_rows

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} buys {} {} of flour and {} buys {} {} of rice. {} gives {} half of the {} {}. What does {} have left?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "kg", "Bob", 5, "kg", "Alice", "Bob", 12, "kg", "Alice"
)
SHORT_QUESTION = "Which river flows through old town?"
PASSAGE = prose("passage", 40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, PASSAGE),
    (4, None),
    (5, ""),
    (6, "yes"),
    (7, "1 2 3 4 5 6 7 8"),
]
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", 7.5, "pounds", "Raj", "ten", "pounds", "Zoë", "Raj", 7.5, "pounds", "Zoë"
)


def passage(start: int, stop: int) -> str:
    return " ".join(PASSAGE.split()[start:stop])


# Each case is a text and its expected match: (item_id, reparameterised), or None if uncontaminated.
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, False)),
    "other values": (QUESTION_VARIANT, (1, True)),
    "upper case": (ORIGINAL_QUESTION.upper(), (1, False)),
    "other punctuation": (ORIGINAL_QUESTION.lower().replace(" ", " |\n"), (1, False)),
    "slots filled at random": (
        QUESTION_TEMPLATE.format(
            "Ann", 1, "g", "Ben", 2, "oz", "Cy", "Di", 3, "cups", "Ed"
        ),
        None,
    ),
    "slots merged": (
        QUESTION_TEMPLATE.format(
            "Ann", 1, "g", "Ann", 1, "g", "Ann", "Ann", 1, "g", "Ann"
        ),
        None,
    ),
    "short item": (SHORT_QUESTION, (2, False)),
    "part of a short item": (SHORT_QUESTION[:-6], None),
    "thirteen words": (passage(10, 23), (3, False)),
    "twelve words": (passage(10, 22), None),
    "interrupted": (f"{passage(0, 9)} something else {passage(9, 18)}", (3, False)),
    "one window many times": (f"{passage(0, 8)} stop " * 50, None),
    "numbers": ("9 8 7 6 5 4 3 2 1 0 yes", None),
}


@pytest.fixture
def benchmark(spark):
    return create_literal_table(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])


def test_detects_contamination_without_false_positives(spark, benchmark):
    case_names = list(CASES)
    rows = list(
        enumerate(
            f"{prose(name, 30)} start {CASES[name][0]} end {prose(name, 9)}"
            for name in case_names
        )
    )
    rows += [rows[0], (None, ORIGINAL_QUESTION), *enumerate(EDGE_CASE_TEXTS, 100)]
    matches = find_contamination(documents(spark, rows), benchmark)
    actual = [
        (case_names[row["doc_id"]], (row["item_id"], row["reparameterised"]))
        for row in matches.collect()
    ]
    assert sorted(actual) == sorted(
        (name, expected) for name, (_, expected) in CASES.items() if expected
    )
    assert not uses_python_udf(matches)


def test_matches_when_uppercasing_changes_spelling(spark):
    item = "wie groß ist die straße vor dem weißen schloß am fluß"
    benchmark = create_literal_table(spark, [(1, item)], SCHEMAS["benchmark"])
    matches = find_contamination(
        documents(spark, {1: item, 2: item.upper()}), benchmark
    )
    assert sorted(
        matches.select("doc_id", "coverage", "reparameterised").collect()
    ) == [(1, 1, False), (2, 1, False)]


def test_drop_contaminated_detects_match_at_end_of_long_text(spark, benchmark):
    long_text = prose("long", 60_000) + " 1," * 20_000
    docs = documents(
        spark, [(1, f"{long_text} {PASSAGE}"), (2, long_text), (3, None), (3, None)]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row["doc_id"] for row in clean_docs.collect()) == [2, 3]


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, {}), benchmark).collect() == []
    assert (
        find_contamination(
            documents(spark, {1: ORIGINAL_QUESTION}), benchmark.limit(0)
        ).collect()
        == []
    )


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [row["text"] for row in load_rows(medium_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items)
        for row in load_rows(medium_dir, "documents")
    }
    flags = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(flags.collect()) == expected
