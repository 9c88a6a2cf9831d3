"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Spark computes a histogram of chunk lengths, ``bin_packing`` builds a corpus-wide plan from it, and each
chunk is assigned a slot by its rank among chunks of the same length. Packing is therefore global, and
its efficiency does not depend on the number of executors.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quipuline.llm import arrays
from quipuline.llm.arrays import to_binary_array
from quipuline.llm.bin_packing import BinPattern, plan_bins
from quipuline.llm.documents import select_unique_texts, use_small_batches
from quipuline.llm.shards import Batches
from quipuline.llm.tokens import WordCachingTokenizer, load_tokenizer
from quipuline.settings import get_shuffle_partitions
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import create_literal_table

SEQUENCE_TOKENS = 2048
SLICE_BYTES = 1 << 20
# Several salts can hash to the same partition, so each covers only a fraction of a task's rows.
SALTS_PER_PARTITION = 8
CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
RUNS_SCHEMA = "size bigint, first_rank bigint, end_rank bigint, first_sequence bigint, items int, first_offset bigint"


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Chunk documents with ``tokenize_and_chunk`` and pack the chunks with ``assign_chunks_to_sequences``."""
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, capacity, tokenizer_path, end_id), capacity
    )


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per chunk with its index (``piece``), ``start`` in the document, ``length`` and token ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, as little-endian 32-bit integers. Only documents
    longer than ``capacity`` are split, and only the first chunk may be partial. A null or empty text yields just
    the end token. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    use_small_batches(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )
    arrays.release_memory()

    def chunk_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in arrays.iter_text_slices(batches, SLICE_BYTES):
            tokenizer = tokenizer or WordCachingTokenizer(broadcast_tokenizer.value)
            ids, sizes = tokenizer.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1

            n_chunks = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = arrays.ranges(0, n_chunks)
            ends = sizes[rows] - (n_chunks[rows] - 1 - chunk_indices) * capacity
            lengths = np.minimum(ends, capacity)
            spans = {
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    **spans,
                    "ids": to_binary_array(ids, lengths),
                }
            )

    return select_unique_texts(docs).mapInArrow(chunk_partition, CHUNKS_SCHEMA)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and contiguous ``offset``. Equal-length chunks are ordered deterministically."""
    chunks = materialize(chunks, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    # Small enough to broadcast: a few patterns per length, each with at most sqrt(2 * capacity) runs.
    runs = broadcast(
        create_literal_table(
            chunks.sparkSession, _assign_run_ranges(plan_bins(histogram)), RUNS_SCHEMA
        )
    )

    rank = col("rank")
    join_condition = (
        (col("length") == col("size"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    assigned = (
        _rank_within_length(chunks)
        .join(runs, join_condition)
        .withColumn("place", rank - col("first_rank"))
    )
    return assigned.select(
        *chunks.columns,
        (col("first_sequence") + expr("place div items")).alias("sequence_id"),
        (col("first_offset") + col("place") % col("items") * col("size")).alias(
            "offset"
        ),
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output by sequence, returning its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_run_ranges(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Assign each run of each pattern a range of sequence ids and a range of ranks among equal-length chunks."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for size, n_items in pattern.runs:
            yield size, next_rank[size], next_rank[
                size
            ] + n_items * pattern.bins, sequence_id, n_items, offset
            next_rank[size] += n_items * pattern.bins
            offset += size * n_items
        sequence_id += pattern.bins


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. The key is salted to avoid skew, as most chunks may be full."""
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(chunks.sparkSession)
    salted = chunks.withColumn("salt", pmod(xxhash64("doc_id", "piece"), lit(n_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    return salted.join(rank_offsets, ["length", "salt"]).withColumn(
        "rank", col("earlier") + row_number - 1
    )
