"""Jobs that run the corpus operators on the tables in a data directory.

Jobs that train a model exclude one fold of the documents from training and flag it as ``held_out``, so
their output can also be used to evaluate the model on unseen text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from quipuline.llm import language_id, language_model, quality, secret_scan, toxicity
from quipuline.llm.decontamination import find_contamination
from quipuline.llm.documents import in_fold, select_unique_texts
from quipuline.llm.near_duplicates import find_near_duplicate_groups
from quipuline.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from quipuline.llm.repeated_passages import remove_repeated_passages
from quipuline.llm.secret_examples import generate_synthetic_findings
from quipuline.llm.subword_model import SubwordModel
from quipuline.llm.tables import read_documents, read_table
from quipuline.llm.url_filter import classify_urls
from quipuline.sources.tables import has_table

# (held-out fold index, number of folds) for each job.
LANGUAGE_FOLD = (1, 3)
TOXICITY_FOLD = (2, 4)
LANGUAGE_MODEL_FOLD = (0, 10)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels
    )


def build_secret_forest(spark: SparkSession, data_dir: str) -> secret_scan.SecretForest:
    """Train the random forest on the reviewed ``secret_findings`` table, falling back to synthetic findings."""
    if has_table(spark, data_dir, "secret_findings"):
        return secret_scan.train_secret_forest(
            read_table(spark, data_dir, "secret_findings")
        )
    return secret_scan.train_secret_forest(generate_synthetic_findings(spark))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum coverage."""
    docs = read_documents(spark, data_dir)
    contamination = (
        find_contamination(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(contamination, "doc_id", "left")
        .fillna(False)
        .fillna(0)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate credentials in the documents and classify them with the random forest."""
    return secret_scan.find_secrets(
        read_documents(spark, data_dir), build_secret_forest(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the ``blocked_urls`` and ``url_rules`` tables."""
    return classify_urls(
        *(
            read_table(spark, data_dir, table)
            for table in ("pages", "blocked_urls", "url_rules")
        )
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each document chunk to a 2,048-token training sequence, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer_path=tokenizer_path
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing model and a unigram baseline."""
    texts = select_unique_texts(read_documents(spark, data_dir))
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    counts = language_model.count_words(texts.filter(~held_out))
    scores = language_model.score_with_mixer(
        texts, language_model.train_mixer(texts.filter(~held_out))
    )
    return (
        language_model.score_with_unigrams(texts, counts)
        .join(scores, "doc_id")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(counts.tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    scores = toxicity.score_toxicity(
        read_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the cutoffs calibrated for its language."""
    metrics = quality.compute_quality_metrics(read_documents(spark, data_dir))
    cutoffs = quality.calibrate_cutoffs(metrics, read_table(spark, data_dir, "labels"))
    return quality.apply_quality_rules(metrics, cutoffs).drop(
        "stratum", "n_lines", "n_capitals"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document from its text."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
