"""Text scoring with language models trained on the corpus.

``train_mixer`` and ``score_with_mixer`` train and apply the context-mixing model from ``context_mixing``.
``count_words`` and ``score_with_unigrams`` provide a unigram baseline for comparison.
Both models split text on ASCII whitespace, lowercase A-Z and append an end-of-text token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, log10, octet_length

from quipuline.llm import arrays
from quipuline.llm.context_mixing import (
    MODEL_SIZE,
    MixerTrainer,
    Mixer,
    CachingScorer,
    encode_events,
)
from quipuline.llm.documents import select_unique_texts, sanitized_text
from quipuline.llm.shards import Batches, sum_partition_vectors
from quipuline.sources.scratch import materialize

SMOOTHING = 0.1
SCORING_SLICE_BYTES = 1 << 19
# Together these cap the broadcast part of the vocabulary at 25 MB.
MAX_FREQUENT_WORDS = 1 << 19
MAX_FREQUENT_WORD_BYTES = 32


@dataclass(frozen=True)
class WordCounts:
    """Unigram counts. ``table`` maps ``word`` to ``count``; ``tokens`` and ``distinct`` include the end token."""

    table: DataFrame
    texts: int
    tokens: int
    distinct: int


def train_mixer(docs: DataFrame) -> Mixer:
    """Train on the full text of every document: each task trains online on its partition, then the models are merged.

    The counts cover the whole corpus. The mixing weights vary slightly with its partitioning.
    """

    def train_partition(batches: Batches) -> np.ndarray:
        trainer = MixerTrainer()
        for batch in arrays.iter_text_slices(batches):
            trainer.learn(encode_events(*arrays.split_words(batch["text"]))[0])
        return trainer.summand()

    return Mixer.from_sum(
        sum_partition_vectors(
            docs.select(sanitized_text()), train_partition, MODEL_SIZE + 1
        )
    )


def score_with_mixer(docs: DataFrame, mixer: Mixer) -> DataFrame:
    """Return each row's ``doc_id``, code length (``bits``), ``bits_per_byte`` and log10 probability (``score``).

    The model is frozen during scoring, so texts are scored independently. A null or blank text is scored
    as the end token alone, and an untrained model yields eight bits per byte.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(mixer))

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        scorer = CachingScorer(Mixer(**broadcast_params.value))
        for batch in arrays.iter_text_slices(batches, SCORING_SLICE_BYTES):
            events, sizes = encode_events(*arrays.split_words(batch["text"]))
            bits = arrays.segment_sums(scorer.bits_needed(events), sizes)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "bits": bits, "bits_per_byte": bits / sizes}
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    scores = texts.mapInArrow(
        score_partition, "doc_id bigint, bits double, bits_per_byte double"
    )
    return scores.withColumn("score", -col("bits") * math.log10(2))


def count_words(docs: DataFrame) -> WordCounts:
    """Compute exact word counts over all texts."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            yield pa.record_batch(
                pc.value_counts(arrays.split_words(batch["text"])[0]).flatten(),
                ["word", "count"],
            )

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "word string, count bigint"
    )
    table = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_texts, (n_words, n_distinct) = (
        docs.count(),
        table.agg(F.sum("count"), count("*")).first(),
    )
    return WordCounts(
        table, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
    )


def score_with_unigrams(
    docs: DataFrame, counts: WordCounts, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (in vocabulary) and ``base_score`` (smoothed log10 probability) per document.

    The most frequent words use a broadcast lookup. Only the remaining words are joined, which avoids
    hot join keys. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    short_words = counts.table.filter(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    frequent_words = short_words.filter(
        col("count") >= _find_frequency_cutoff(short_words, max_frequent_words)
    ).toArrow()
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def score_frequent_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            words, sizes = arrays.split_words(batch["text"])
            frequencies = (
                broadcast_vocab.value["count"]
                .take(pc.index_in(words, broadcast_vocab.value["word"]))
                .fill_null(0)
                .to_numpy()
            )
            n_rare = arrays.segment_sums(frequencies == 0, sizes).astype(np.int64)
            gain = arrays.segment_sums(np.log10(frequencies / SMOOTHING + 1), sizes)
            rare_words = arrays.to_list_array(words.filter(frequencies == 0), n_rare)
            yield pa.record_batch(
                [batch["doc_id"], sizes, sizes - n_rare, gain, rare_words],
                list(columns),
            )

    columns = {
        "doc_id": "bigint",
        "n_words": "bigint",
        "n_known": "bigint",
        "gain": "double",
        "rare": "array<string>",
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    partial_scores = materialize(
        select_unique_texts(docs).mapInArrow(score_frequent_words, schema),
        "word-scores",
    )
    rare_scores = partial_scores.select("doc_id", explode("rare").alias("word")).join(
        counts.table, "word"
    )
    rare_scores = rare_scores.select(
        "doc_id",
        lit(1).alias("n_known"),
        log10(col("count") / SMOOTHING + 1).alias("gain"),
    )

    # Every token starts at the out-of-vocabulary log probability, and known tokens add their gain to it.
    oov_log_prob = math.log10(
        SMOOTHING / (counts.tokens + SMOOTHING * (counts.distinct + 1))
    )
    n_tokens = F.sum("n_words") + 1
    return (
        partial_scores.drop("rare")
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + int(counts.texts > 0)).alias("n_known"),
            (
                n_tokens * oov_log_prob
                + F.sum("gain")
                + math.log10(counts.texts / SMOOTHING + 1)
            ).alias("base_score"),
        )
    )


def _find_frequency_cutoff(word_counts: DataFrame, limit: int) -> int:
    """Return the smallest power of two such that at most ``limit`` words have a count at or above it."""
    histogram = dict(
        word_counts.groupBy(length(F.bin("count")).alias("digits"))
        .agg(count("*"))
        .collect()
    )
    min_bit_length = 1
    while (
        sum(
            n_words
            for bit_length, n_words in histogram.items()
            if bit_length >= min_bit_length
        )
        > limit
    ):
        min_bit_length += 1
    return 1 << (min_bit_length - 1)
