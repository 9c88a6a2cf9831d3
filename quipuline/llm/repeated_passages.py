"""Exact substring deduplication with a distributed sparse suffix array.

Sorting every suffix would shuffle fifty times the corpus size. Identical text windows have their *anchor*
at the same offset, so sorting only the suffixes at anchors is enough to find every repeat.

1. A fingerprinting pass filters out anchors whose seed (leading bytes) is unique.
2. The remaining suffixes are range-partitioned by their leading bytes, using sampled boundaries. Ties are
   broken by position to avoid skew: a passage in a third of the corpus is spread over many buckets.
3. Each bucket is sorted with multikey quicksort, and adjacent suffixes are compared byte by byte.
4. Windows at the edges of each bucket are compared across bucket boundaries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size
from pyspark.sql.pandas.types import from_arrow_schema

from quipuline.llm import arrays
from quipuline.llm.documents import select_unique_texts, estimate_shard_count
from quipuline.llm.shards import Batches, pack_shards, unpack_column
from quipuline.llm.suffix_buckets import (
    FINDINGS_SCHEMA,
    WindowSpec,
    find_bucket_repeats,
    extract_suffixes,
    find_anchors,
)
from quipuline.operators.relational import join_aggregate
from quipuline.settings import get_shuffle_partitions, get_task_row_limit
from quipuline.sources.scratch import drop_scratch_tables, materialize

MIN_WINDOW_BYTES = 16
TEXT_BYTES_PER_ANCHOR = 8
# Limits memory use, since several numbers are stored for every byte of a slice.
SLICE_BYTES = 1 << 20
# Set on an anchor's position when its seed is already known to repeat within the same slice.
KNOWN_REPEAT_FLAG = 1 << 31
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_bytes`` bytes that also occurs in a document with a lower id.

    Returns one row per document with ``n_bytes``, the maximal removed ``spans`` as half-open byte ranges,
    and the ``kept`` bytes. A removal may split a multibyte character. Repeats within a single document are
    kept, matches never span document boundaries, and all matching is done against the original input.
    Null text is treated as empty, rows with a null id are dropped, and rows are deduplicated by id.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    window_spec = WindowSpec(min_bytes)
    texts = select_unique_texts(docs)
    anchors = materialize(_find_repeated_anchors(texts, window_spec), "anchors")
    findings = materialize(_sort_and_compare(texts, anchors, window_spec), "findings")
    drop_scratch_tables(anchors)

    boundary_windows = findings.where(col("window").isNotNull())
    earliest = boundary_windows.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    boundary_repeats = (
        join_aggregate(boundary_windows, earliest, ["window"])
        .where(col("doc_id") > col("earliest"))
        .drop("earliest")
    )
    spans = (
        findings.where(col("window").isNull())
        .unionByName(boundary_repeats)
        .repartition("doc_id")
    )
    spans = spans.groupBy("doc_id").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, RESULT_SCHEMA)


def _find_repeated_anchors(texts: DataFrame, window_spec: WindowSpec) -> DataFrame:
    """Return each document's anchor positions (``places``) whose seed may occur more than once.

    Only a seed's first occurrence in a slice is partitioned by its hash. The rest are spread by position.
    """
    num_shards = estimate_shard_count(texts, TEXT_BYTES_PER_ANCHOR)

    def shard_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches, SLICE_BYTES):
            rows, positions, hashes = find_anchors(batch["text"], window_spec)
            doc_ids = batch["doc_id"].to_numpy()[rows]
            _, first_indices, seed_indices, counts = np.unique(
                hashes, return_index=True, return_inverse=True, return_counts=True
            )
            keys = arrays.mix64(arrays.mix64(doc_ids) + positions.astype(np.uint64))
            keys[first_indices] = hashes[first_indices]
            flagged = np.where(
                counts[seed_indices] > 1, positions | KNOWN_REPEAT_FLAG, positions
            ).astype(np.uint32)
            yield pa.record_batch(
                pack_shards(
                    keys % num_shards,
                    seeds=(keys >> 32).astype(np.uint32),
                    ids=doc_ids,
                    places=flagged,
                )
            )

    def match_seeds(batches: Batches) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        _, seed_indices, counts = np.unique(
            unpack_column(batches, "seeds", np.uint32),
            return_inverse=True,
            return_counts=True,
        )
        repeat_flags, positions = np.divmod(
            unpack_column(batches, "places", np.uint32), KNOWN_REPEAT_FLAG
        )
        is_repeated = (counts[seed_indices] > 1) | (repeat_flags == 1)
        doc_ids = unpack_column(batches, "ids", np.int64)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[is_repeated],
                "place": positions[is_repeated].astype(np.int32),
            }
        )

    # Sort so that a retried task produces the same slices and partition keys.
    sharded = texts.sortWithinPartitions("doc_id").mapInArrow(
        shard_anchors, "shard int, seeds binary, ids binary, places binary"
    )
    repeated = sharded.repartitionById(num_shards, "shard").mapInArrow(
        match_seeds, "doc_id bigint, place int"
    )
    return (
        repeated.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("place").alias("places"))
    )


def _sort_and_compare(
    texts: DataFrame, anchors: DataFrame, window_spec: WindowSpec
) -> DataFrame:
    spark = texts.sparkSession
    num_anchors = anchors.agg(F.sum(size("places"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(spark),
        math.ceil(num_anchors / get_task_row_limit(spark)),
    )

    def emit_suffixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches, SLICE_BYTES):
            rows, positions = _flatten(batch["places"])
            suffixes = extract_suffixes(batch["text"], rows, positions, window_spec)
            yield pa.record_batch(
                {
                    "suffix": suffixes,
                    "doc_id": batch["doc_id"].take(rows),
                    "place": positions,
                }
            )

    def compare_suffixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            suffixes = unpack_column(batches, "suffix", np.uint8).reshape(
                -1, window_spec.width
            )
            bucket = pa.Table.from_batches(batches)
            yield from find_bucket_repeats(
                suffixes,
                bucket["doc_id"].to_numpy(),
                bucket["place"].to_numpy(),
                window_spec,
            )

    suffixes = texts.join(anchors, "doc_id").mapInArrow(
        emit_suffixes, "suffix binary, doc_id bigint, place int"
    )
    partitioned = suffixes.repartitionByRange(num_buckets, "suffix", "doc_id", "place")
    return partitioned.mapInArrow(compare_suffixes, from_arrow_schema(FINDINGS_SCHEMA))


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0)),
        lists.flatten().to_numpy(),
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    for batch in arrays.iter_text_slices(batches, SLICE_BYTES):
        data, offsets = arrays.get_string_buffers(batch["text"])
        rows, starts = _flatten(batch["starts"])
        starts = np.sort(offsets[rows] + starts)
        ends = np.sort(offsets[rows] + _flatten(batch["ends"])[1])
        is_span_start = arrays.run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        n_spans = np.bincount(rows, minlength=len(batch))
        n_bytes = np.diff(offsets)
        n_kept = n_bytes - arrays.segment_sums(ends - starts, n_spans).astype(np.int64)
        kept = arrays.to_binary_array(
            np.delete(data, arrays.ranges(starts, ends - starts)), n_kept
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "spans": arrays.to_list_array(spans, n_spans),
                "kept": kept,
            }
        )
