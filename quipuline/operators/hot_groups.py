"""Skew handling for order-dependent operations: split oversized groups into consecutive blocks.

Salting would scatter a group's rows. Range partitioning preserves their order: each block is a contiguous
range of its group and can be processed independently, given only a summary of the preceding blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    lit,
    spark_partition_id,
    xxhash64,
)

from quipuline.operators.relational import join_null_safe
from quipuline.settings import get_shuffle_partitions, get_task_row_limit
from quipuline.sources.scratch import materialize

BLOCK_COLUMN = "_block"
WEIGHT_COLUMN = "_weight"
UNSPLIT_BLOCK = -1
BLOCKS_PER_PARTITION = 4
SAMPLED_ROWS_PER_TASK = 1000


@dataclass(frozen=True)
class SplitGroups:
    """Rows of groups that fit in one task (``whole``) and rows of hot groups, if any (``blocks``).

    Both have a ``_block`` column: -1 in ``whole``, and increasing with the group's sort order in ``blocks``.
    """

    whole: DataFrame
    blocks: DataFrame | None


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    census: DataFrame | None = None,
) -> SplitGroups:
    """Separate the groups that are too large for one task and range-partition them into blocks by ``order_by``.

    A group is hot if it exceeds both the task row limit and a quarter of an average shuffle partition. Sizes
    are estimated by sampling ``census``, if given: a cheaper DataFrame with the same keys and roughly the same
    rows, such as the source of ``df``. The estimate affects only partitioning, never the result. Without
    keys, all rows form one group.
    """
    spark = df.sparkSession
    # Select hot keys with a plain filter on their hash, which Spark pushes down below joins and shuffles.
    # A hash collision only splits an extra group, which is harmless.
    key_hash = xxhash64(lit(0), *keys)
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / get_task_row_limit(spark))
    sample = (df if census is None else census).select(*keys).sample(fraction, seed=0)
    sizes = sample.groupBy(key_hash.alias("hash")).agg(
        (count("*") / fraction).alias("size")
    )

    total_rows, max_group_size = sizes.agg(F.sum("size"), F.max("size")).first()
    min_block_size = (total_rows or 0) / (
        BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    threshold = max(get_task_row_limit(spark), min_block_size)
    if (max_group_size or 0) <= threshold:
        return SplitGroups(df.withColumn(BLOCK_COLUMN, lit(UNSPLIT_BLOCK)), None)

    hot_hashes, hot_rows = (
        sizes.filter(col("size") > threshold)
        .agg(collect_list("hash"), F.sum("size"))
        .first()
    )
    is_hot = key_hash.isin(hot_hashes)
    # Size blocks at a fraction of a task's capacity, because several may hash to the same partition.
    block_size = max(get_task_row_limit(spark) / BLOCKS_PER_PARTITION, min_block_size)
    partitioned = df.filter(is_hot).repartitionByRange(
        math.ceil((hot_rows or max_group_size) / block_size), *keys, *order_by
    )
    # Each query resamples the range boundaries, so materialize to keep block assignments stable.
    blocks = materialize(
        partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()), "hot-blocks"
    )
    return SplitGroups(
        df.filter(~is_hot).withColumn(BLOCK_COLUMN, lit(UNSPLIT_BLOCK)), blocks
    )


def sample_group_sizes(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot groups, adding the inverse sampling fraction as ``_weight``."""
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / get_task_row_limit(df.sparkSession))
    return df.sample(fraction, seed=0).withColumn(WEIGHT_COLUMN, lit(1 / fraction))


def find_hot_key_hashes(sample: DataFrame, key: str, more_than: int = 0) -> list[int]:
    """Return the ``xxhash64`` of each hot key, including null, in a sample from ``sample_group_sizes``.

    A hot key exceeds both ``more_than`` rows and a quarter of an average shuffle partition, so there are at
    most four per partition.
    """
    sizes = sample.groupBy(xxhash64(key).alias("hash")).agg(
        F.sum(WEIGHT_COLUMN).alias("size")
    )
    total_rows = sizes.agg(F.sum("size")).scalar()
    threshold = total_rows / (
        BLOCKS_PER_PARTITION * get_shuffle_partitions(sample.sparkSession)
    )
    return [
        row["hash"]
        for row in sizes.filter(
            col("size") > greatest(threshold, lit(more_than))
        ).collect()
    ]


def preceding_blocks_window(*keys: str) -> WindowSpec:
    """Return a window over all preceding blocks, for a DataFrame with one row per hot group and block."""
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def join_block_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Broadcast-join a summary with at most one row per hot group and block.

    There are at most four hot groups and four blocks per shuffle partition regardless of data
    volume, so the summary is always small enough to broadcast.
    """
    return join_null_safe(df, broadcast(summary), on)
