"""A compact representation of the word shingles shared between documents.

A shingle unique to one document only affects that document's set size. Shingles that occur in exactly the
same documents always match together, so they are merged into one weighted *bundle*. Two near duplicates
therefore share a single bundle, and the intersection size of two sets is the total weight of their common
bundles.

Each input slice emits a shingle once, tagged with the group of its documents that contain it (the ``club``
column). Even a shingle found in a third of the corpus therefore shuffles only one record per slice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema

from quipuline.llm import arrays
from quipuline.llm.documents import estimate_shard_count, use_small_batches
from quipuline.llm.shards import Batches, pack_shards, unpack_column
from quipuline.sources.scratch import materialize

TEXT_BYTES_PER_SHINGLE = 4
# A record is a shingle hash with the document group id in its low bits. Even ids are single-document groups.
DOC_GROUP_MASK = np.uint64(arrays.SLICE_BYTES - 1)

# A slice is identified by its first doc_id. Rows with a doc_id record group membership and pass through unchanged.
_MEMBER_FIELDS = {
    "slice": pa.int64(),
    "club": pa.int32(),
    "doc_id": pa.int64(),
    "n_shingles": pa.int64(),
}
SHUFFLE_SCHEMA = pa.schema(
    {"shard": pa.int32(), "records": pa.binary(), **_MEMBER_FIELDS}
)
MATCH_SCHEMA = pa.schema({"bundle": pa.int64(), **_MEMBER_FIELDS})


def find_shared_shingles(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return set sizes as ``(doc_id, n_shingles)`` and bundles as ``(doc_id, n_shingles, bundle, weight)``."""
    use_small_batches(texts.sparkSession)
    num_shards = estimate_shard_count(texts, TEXT_BYTES_PER_SHINGLE)

    def shard_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            yield from _shard_slice(batch, width, num_shards)

    # Sort so that a retried task produces the same slices and document groups.
    sharded = texts.sortWithinPartitions("doc_id").mapInArrow(
        shard_shingles, from_arrow_schema(SHUFFLE_SCHEMA)
    )
    matched = sharded.repartitionById(num_shards, "shard").mapInArrow(
        _match_shard, from_arrow_schema(MATCH_SCHEMA)
    )
    table = materialize(
        matched.groupBy(*MATCH_SCHEMA.names).agg(count("*").alias("weight")), "bundles"
    )

    members = table.where(col("doc_id").isNotNull()).select(*_MEMBER_FIELDS)
    bundles = table.where(col("bundle").isNotNull()).select(
        "slice", "club", "bundle", "weight"
    )
    sizes = members.where(col("club") % 2 == 0).select("doc_id", "n_shingles")
    return sizes, members.join(bundles, ["slice", "club"]).drop("slice", "club")


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle hash, row index) pairs. A non-empty text under ``width`` words is one shingle."""
    words, word_counts = arrays.split_words(texts)
    vocabulary, word_ids = arrays.dictionary_encode(words)
    # Pad each text with zeros so that no shingle spans two texts.
    offsets = arrays.sizes_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.ranges(offsets[:-1], word_counts)] = arrays.hash_strings(vocabulary)[
        word_ids
    ]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = arrays.ranges(offsets[:-1], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = hashes * arrays.HASH_MULTIPLIER_64 + padded[starts + step]
    hashes = arrays.mix64(hashes)

    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = np.repeat(np.arange(len(texts)), shingle_counts)[order]
    is_first = arrays.run_start_mask(hashes, rows)
    return hashes[is_first], rows[is_first]


def _build_batch_with_nulls(schema: pa.Schema, **columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )


def _shard_slice(
    batch: pa.RecordBatch, width: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = batch["doc_id"].to_numpy()
    hashes, rows = distinct_shingles(batch["text"], width)
    starts, doc_counts = arrays.runs(hashes)
    shared_indices = np.flatnonzero(doc_counts > 1)
    signatures = np.add.reduceat(arrays.mix64(rows), starts)[shared_indices]
    _, representatives, group_indices = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    group_ids = 2 * rows[starts]
    group_ids[shared_indices] = 2 * group_indices + 1

    records = pack_shards(
        hashes[starts] % num_shards,
        records=arrays.mix64(hashes[starts]) & ~DOC_GROUP_MASK
        | group_ids.astype(np.uint64),
    )
    yield _build_batch_with_nulls(
        SHUFFLE_SCHEMA, **records, slice=np.full(len(records["shard"]), doc_ids[0])
    )

    representatives = shared_indices[representatives]
    all_rows = np.arange(len(doc_ids))
    member_rows = np.append(
        all_rows,
        rows[arrays.ranges(starts[representatives], doc_counts[representatives])],
    )
    yield _build_batch_with_nulls(
        SHUFFLE_SCHEMA,
        shard=arrays.mix64(doc_ids[member_rows]) % num_shards,
        slice=np.full(len(member_rows), doc_ids[0]),
        club=np.append(
            2 * all_rows,
            np.repeat(group_ids[representatives], doc_counts[representatives]),
        ),
        doc_id=doc_ids[member_rows],
        n_shingles=np.bincount(rows, minlength=len(doc_ids))[member_rows],
    )


def _match_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
    packed = []
    for batch in batches:
        members = batch.filter(batch["doc_id"].is_valid())
        yield _build_batch_with_nulls(
            MATCH_SCHEMA, **{name: members[name] for name in _MEMBER_FIELDS}
        )
        packed.append(batch.filter(batch["doc_id"].is_null()))
    if packed:
        yield _find_shared_records(packed)
    arrays.release_memory()


def _find_shared_records(packed: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return one row per record of a shared shingle. The bundle id is a hash of the shingle's document groups."""
    records = unpack_column(packed, "records", np.uint64)
    table = pa.Table.from_batches(packed)
    slice_ids = np.repeat(
        table["slice"].to_numpy(),
        pc.binary_length(table["records"]).to_numpy() // records.itemsize,
    )
    order = np.argsort(records)
    is_run_start = arrays.run_start_mask(records[order] & ~DOC_GROUP_MASK)
    is_singleton = (
        is_run_start & np.append(is_run_start[1:], True) & (records[order] & 1 == 0)
    )
    records = records[order[~is_singleton]]
    slice_ids = slice_ids[order[~is_singleton]]

    starts, sizes = arrays.runs(records & ~DOC_GROUP_MASK)
    group_ids = records & DOC_GROUP_MASK
    bundle_ids = arrays.mix64(
        np.add.reduceat(arrays.mix64(arrays.mix64(slice_ids) + group_ids), starts)
    )
    return _build_batch_with_nulls(
        MATCH_SCHEMA,
        bundle=np.repeat(bundle_ids, sizes).view(np.int64),
        slice=slice_ids,
        club=group_ids,
    )
