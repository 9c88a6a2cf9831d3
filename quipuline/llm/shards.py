"""Helpers for shuffling many small numeric records as packed arrays.

One Spark row per shingle or counter would take several times the size of the record itself. Instead, each
task packs its records for a shard into a single row, which Spark shuffles to that shard's partition.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quipuline.llm.arrays import to_binary_array, runs, get_string_buffers
from quipuline.settings import get_shuffle_partitions

Batches = Iterable[pa.RecordBatch]
VALUES_PER_BATCH = 1 << 20


def pack_shards(shard_ids: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack records into one row per non-empty shard, with the ``shard`` id and each column's values as bytes."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts, sizes = runs(shard_ids[order])
    packed = {
        name: to_binary_array(values[order], sizes) for name, values in columns.items()
    }
    return {"shard": pa.array(shard_ids[order[starts]].astype(np.int32)), **packed}


def unpack_column(batches: Batches, name: str, dtype: type) -> np.ndarray:
    """Unpack a binary column from all batches into a single array of ``dtype``."""
    return np.concatenate(
        [
            np.zeros(0, np.uint8),
            *(get_string_buffers(batch[name])[0] for batch in batches),
        ]
    ).view(dtype)


def sum_partition_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``compute_vector`` returns for each partition.

    Each segment of the vector is reduced by a separate task, so only the total is collected to the driver.
    """
    num_shards = min(get_shuffle_partitions(df.sparkSession), size)
    segment_size = math.ceil(size / num_shards)

    def shard_vector(batches: Batches) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches)
        for start in range(0, size, VALUES_PER_BATCH):
            indices = start + np.flatnonzero(
                vector[start : start + VALUES_PER_BATCH]
            ).astype(np.uint32)
            values = vector[indices].astype(np.float32)
            yield pa.record_batch(
                pack_shards(
                    indices // segment_size,
                    places=indices % segment_size,
                    values=values,
                )
            )

    def sum_segment(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums, shard = np.zeros(segment_size), None
        for batch in batches:
            shard = batch["shard"][:1]
            sums += np.bincount(
                unpack_column([batch], "places", np.uint32),
                unpack_column([batch], "values", np.float32),
                segment_size,
            )
        if shard is not None:
            yield pa.record_batch(
                {"shard": shard, "values": [sums.astype(np.float32).tobytes()]}
            )

    partials = df.mapInArrow(
        shard_vector, "shard int, places binary, values binary"
    ).repartitionById(num_shards, "shard")
    total = np.zeros((num_shards, segment_size), np.float32)
    for shard, values in partials.mapInArrow(
        sum_segment, "shard int, values binary"
    ).collect():
        total[shard] = np.frombuffer(values, np.float32)
    return total.ravel()[:size]
