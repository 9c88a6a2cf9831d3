"""Pipeline from raw documents to training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. The data directory supplies only
its training and reference data. Every stage except the last preserves the input columns.
All stages accept null and empty texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quipuline.llm.decontamination import drop_contaminated
from quipuline.llm.near_duplicates import drop_near_duplicates
from quipuline.llm.packing import pack_documents
from quipuline.llm.queries import build_secret_forest, build_toxicity_model
from quipuline.llm.secret_scan import REDACTION_MARKER, redact_secrets
from quipuline.llm.tables import read_documents, read_table
from quipuline.llm.toxicity import drop_toxic
from quipuline.operators.changes import update_where
from quipuline.sources.scratch import drop_scratch_tables, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labels in ``sf_dir``. Rows are scored independently."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Also drop null ids and deduplicate by id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Also drop null ids and deduplicate by id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the redacted rows. No rows are dropped."""
    redacted = redact_secrets(docs, build_secret_forest(spark, sf_dir))
    return update_where(
        redacted, col("text").contains(REDACTION_MARKER), {"n_chars": length("text")}
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Each id is packed once."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_scratch_tables(previous)
    return docs
