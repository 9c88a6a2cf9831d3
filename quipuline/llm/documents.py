"""Document table conventions and helpers shared by all operators."""

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    translate,
)

from quipuline.settings import get_shuffle_partitions

SHARD_RECORDS_CONF = "spark.quipuline.shardRecords"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column as the non-null, valid UTF-8 that tasks expect."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping a row with the lexicographically greatest text.

    Ids are checked for duplicates first, to avoid shuffling the texts when they are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(max_by(struct("*"), sanitized_text()).alias("row"))
        .select("row.*")
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` with unique ids and no nulls."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), sanitized_text())
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless a size is already configured. Both the JVM and Python copy each batch.

    The setting is not restored, as results are evaluated lazily after the operator returns. Output is unaffected.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "2m")


def estimate_shard_count(texts: DataFrame, bytes_per_record: int) -> int:
    """Estimate the shard count for the records derived from ``texts``, so that each shard fits in task memory."""
    spark = texts.sparkSession
    n_records = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / bytes_per_record
    return max(
        get_shuffle_partitions(spark),
        math.ceil(n_records / int(spark.conf.get(SHARD_RECORDS_CONF, "2097152"))),
    )
