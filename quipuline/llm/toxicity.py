"""Toxicity scoring with a subword classifier, trained on a bounded sample and applied to every text."""

import pickle
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from quipuline.llm import arrays
from quipuline.llm.documents import use_small_batches, sanitized_text
from quipuline.llm.shards import Batches
from quipuline.llm.subword_model import SubwordBags, SubwordModel, fit, probabilities
from quipuline.sources.scratch import drop_scratch_tables, materialize
from quipuline.sources.tables import create_literal_table

THRESHOLD = 0.3
SAMPLE_SCHEMA = pa.schema({"text": pa.string(), "toxic": pa.int32()})


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 4000,
    max_bytes: int = 12 << 20,
) -> SubwordModel:
    """Fit the classifier on ``build_training_sample`` output. Without toxic examples, no text reaches the threshold."""
    return _fit_on_executor(
        build_training_sample(docs, labels, max_texts_per_class, max_bytes)
    )


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_texts_per_class: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

    Sampling alternates between the classes in hash order, up to ``max_texts_per_class`` each and ``max_bytes``
    in total. Null labels and IDs are ignored, and a text with conflicting labels is treated as toxic.
    """
    digest = xxhash64("text").alias("digest")
    texts = docs.select("doc_id", sanitized_text())
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select("doc_id", "toxic")
    labelled = texts.select("doc_id", digest, octet_length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    examples = materialize(
        labelled.groupBy("digest", "size").agg(F.max("toxic").alias("toxic")),
        "examples",
    )
    by_class = [
        examples.filter(col("toxic") == label)
        .orderBy("digest")
        .take(max_texts_per_class)
        for label in (1, 0)
    ]
    drop_scratch_tables(examples)

    selected = create_literal_table(
        docs.sparkSession,
        _take_within_byte_limit(max_bytes, by_class),
        "digest bigint, size int, toxic int",
    )
    return (
        texts.select("text", digest)
        .join(broadcast(selected), "digest")
        .select(*SAMPLE_SCHEMA.names)
        .distinct()
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and the ``predicted`` label (0 or 1) for each row.

    Null or empty text has no features, so its score depends only on the bias term.
    """
    scores = docs.select(
        "doc_id", _toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(_toxicity_score(docs.sparkSession, model) < threshold)


def _take_within_byte_limit(max_bytes: int, by_class: list[list[Row]]) -> list[Row]:
    selected = []
    for examples in zip_longest(*by_class):
        for example in examples:
            if example is not None and example["size"] <= max_bytes:
                selected.append(example)
                max_bytes -= example["size"]
    return selected


def _fit_on_executor(sample: DataFrame) -> SubwordModel:
    """Train on an executor and collect only the small model, as training needs about 10x the sample size in memory."""

    def train(batches: Batches) -> Iterator[pa.RecordBatch]:
        arrays.release_memory()
        examples = pa.Table.from_batches(
            (batch.cast(SAMPLE_SCHEMA) for batch in batches), SAMPLE_SCHEMA
        ).sort_by("text")
        model = fit(examples["text"].combine_chunks(), examples["toxic"].to_numpy())
        arrays.release_memory()
        yield pa.record_batch({"arrays": [pickle.dumps(vars(model))]})

    model_rows = sample.repartition(1).mapInArrow(train, "arrays binary").collect()
    if not model_rows:
        return fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    return SubwordModel(**pickle.loads(model_rows[0]["arrays"]))


def _toxicity_score(spark: SparkSession, model: SubwordModel) -> Column:
    use_small_batches(spark)
    broadcast_model = spark.sparkContext.broadcast(model.projected())

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows in arrays.slice_by_bytes(texts):
            scores[rows] = probabilities(
                SubwordBags(texts[rows]), *broadcast_model.value
            )
        return pa.array(scores)

    return toxicity(sanitized_text())
