"""Running totals and maxima, ranks, exact percentiles and gapless IDs that never put a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from quipuline.operators.hot_groups import (
    BLOCK_COLUMN,
    preceding_blocks_window,
    join_block_summary,
    split_hot_groups,
)
from quipuline.operators.relational import join_null_safe
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import create_literal_table

ID_RANGE_BITS = 18


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each non-null expression in ``totals``.

    Hot groups are summed per block, with each block offset by the total of the preceding blocks. See
    ``split_hot_groups`` for ``census``.
    """

    def build_window(*partition_cols: str):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    groups = split_hot_groups(df, keys, order_by, census)
    if groups.blocks is None:
        return df.withColumns(
            {
                name: F.sum(value).over(build_window(*keys))
                for name, value in totals.items()
            }
        )

    offset_cols = {name: f"_carried_{name}" for name in totals}
    block_keys = [*keys, BLOCK_COLUMN]
    block_totals = groups.blocks.groupBy(*block_keys).agg(
        *(F.sum(v).alias(n) for n, v in totals.items())
    )
    offsets = (
        F.sum(name).over(preceding_blocks_window(*keys)).alias(offset_cols[name])
        for name in totals
    )
    blocks = join_block_summary(
        groups.blocks, block_totals.select(*block_keys, *offsets), block_keys
    )
    sums = {
        name: F.sum(value).over(build_window(*block_keys))
        + coalesce(offset_cols[name], lit(0))
        for name, value in totals.items()
    }
    combined = groups.whole.unionByName(blocks, allowMissingColumns=True)
    return combined.withColumns(sums).drop(BLOCK_COLUMN, *offset_cols.values())


def add_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null for the first row.

    Pass a struct as the value to look up an entire preceding row without a self-join.
    """

    def get_preceding_max(*partition_cols: str) -> Column:
        return F.max(value).over(
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    groups = split_hot_groups(df, keys, order_by)
    unsplit = groups.whole.withColumn(name, get_preceding_max(*keys))
    if groups.blocks is None:
        return unsplit.drop(BLOCK_COLUMN)

    block_keys = [*keys, BLOCK_COLUMN]
    block_maxima = groups.blocks.groupBy(*block_keys).agg(F.max(value).alias(name))
    blocks = join_block_summary(
        groups.blocks,
        block_maxima.withColumn(name, F.max(name).over(preceding_blocks_window(*keys))),
        block_keys,
    )
    return unsplit.unionByName(
        blocks.withColumn(name, greatest(name, get_preceding_max(*block_keys)))
    ).drop(BLOCK_COLUMN)


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group by ``value_col`` descending, nulls first. Ties share a rank and leave a gap.

    Only distinct values are sorted, so any number of ties costs one row. ``df`` is read more than
    once, so materialize it first if it is expensive to compute.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_tied"))
    cumulative = running_totals(
        value_counts,
        keys,
        [desc_nulls_first(value_col)],
        {"_reached": col("_tied")},
        census=df,
    )
    ranks = cumulative.select(
        *keys, value_col, (col("_reached") - col("_tied") + 1).alias(rank_col)
    )
    return join_null_safe(df, ranks, [*keys, value_col])


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the named nearest-rank ``percentiles`` (0-100) for each group that has non-null values.

    Spark's built-in exact percentile holds a whole group in memory; this uses cumulative value counts instead.
    """
    non_null = df.filter(col(value_col).isNotNull())
    value_counts = non_null.groupBy(*keys, value_col).agg(count("*").alias("_tied"))
    cumulative = running_totals(
        value_counts, keys, [value_col], {"_reached": col("_tied")}, census=non_null
    )
    with_totals = join_null_safe(
        cumulative, non_null.groupBy(*keys).agg(count("*").alias("_values")), keys
    )

    def get_percentile(percent: int) -> Column:
        return F.min(
            when(col("_reached") * 100 >= col("_values") * percent, col(value_col))
        )

    return with_totals.groupBy(*keys).agg(
        *(get_percentile(p).alias(name) for name, p in percentiles.items())
    )


def assign_ids(df: DataFrame, order_by: str, name: str, after: int = 0) -> DataFrame:
    """Assign consecutive IDs starting at ``after + 1``, ordered by the unique integer column ``order_by``.

    Keys are bucketed into ranges of 2**18 values, so uniqueness bounds the bucket size. Bucket counts need
    only the key column, and the full rows are shuffled once. The IDs are deterministic across reruns.
    """
    bucketed = df.withColumn("_range", shiftright(order_by, ID_RANGE_BITS))
    sizes = materialize(
        bucketed.groupBy("_range").agg(count("*").alias("_size")), "id-ranges"
    )
    cumulative = running_totals(sizes, [], ["_range"], {"_reached": col("_size")})
    offsets = cumulative.select(
        "_range", (col("_reached") - col("_size") + after).alias("_start")
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(order_by))
    return (
        bucketed.join(offsets, "_range")
        .withColumn(name, col("_start") + row_number)
        .drop("_range", "_start")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Number rows consecutively from ``after + 1`` by any total ordering ``order_by``, using one range shuffle."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Each query resamples the range boundaries, so materialize the rows with their partition and row IDs.
    id_cols = {BLOCK_COLUMN: spark_partition_id(), name: monotonically_increasing_id()}
    numbered = materialize(sorted_df.withColumns(id_cols), "numbered")
    offsets = []
    for block, size, min_id in sorted(
        numbered.groupBy(BLOCK_COLUMN).agg(count("*"), F.min(name)).collect()
    ):
        offsets.append((block, after + 1 - min_id))
        after += size
    with_offsets = join_block_summary(
        numbered,
        create_literal_table(
            df.sparkSession, offsets, f"{BLOCK_COLUMN} int, _shift bigint"
        ),
        [BLOCK_COLUMN],
    )
    return with_offsets.withColumn(name, col(name) + col("_shift")).drop(
        BLOCK_COLUMN, "_shift"
    )
