"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from quipuline.llm.tables import SCHEMAS
from quipuline.sources.tables import create_literal_table

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "es": "ción os as ña ll rr que ado ez ía".split(),
    "ru": "ст ов ен ни ра ко пр ть ый же".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    " two\twords\n",
    "École ÉCOLE école",
    "no\xa0break and\u2003wide spaces \x00 nul \x1f\x85",
    "漢字かな交じり文 🙂🙂 𝒳",
    "12345 67.89 !!!",
    "<|endoftext|> it's  double  spaced ,oddly .\n\n\nend ",
    "a" * 300,
    "ab " * 100,
]
# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = """score predicted held_out words word tokens template place width digest count size rank salt length start
    bundle weight kind club slice shard values gaps features probabilities path version row toxic quality stratum level
    n_shingles component_id item_id window host rule verdict key _block""".split() + [
    "with.dot"
]


def prose(seed: object, num_words: int, language: str = "en") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Randomly replace, delete or duplicate words in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"x{rng.randrange(3)}"], [words[index]] * 2]
        )
    return " ".join(words)


def numbered(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign shuffled IDs to the texts, including negative IDs and IDs that exceed 32 bits."""
    texts = list(texts)
    ids = [(i - 3) * 3**19 for i in range(len(texts))]
    random.Random(0).shuffle(ids)
    return dict(zip(ids, texts))


def documents(
    spark: SparkSession, texts: dict | Iterable[tuple], languages: dict | None = None
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns whose names collide with the operators' columns."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, (languages or {}).get(doc_id), None, None)
        for doc_id, text in pairs
    ]
    df = create_literal_table(spark, rows, SCHEMAS["documents"]).repartition(
        3, "doc_id"
    )
    return df.withColumns(
        {
            "n_chars": length("text").cast("bigint"),
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")),
        }
    )


def with_edge_case_rows(texts: dict) -> list[tuple]:
    """Return the rows of ``texts`` plus a few duplicate rows, a duplicate ID with null text, and a row with a null ID."""
    rows = list(texts.items())
    return [*rows, *rows[:4], (rows[-1][0], None), (None, rows[-1][1])]


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a labels DataFrame from ``(doc_id, quality, toxic)`` rows."""
    return create_literal_table(spark, rows, SCHEMAS["labels"])


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
