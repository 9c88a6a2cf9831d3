"""Relational helpers that the DataFrame API lacks."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    desc_nulls_first,
    explode,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from quipuline.settings import get_shuffle_partitions
from quipuline.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_aggregate(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate grouped by the same keys.

    AQE splits a skewed join partition only if both sides come directly from a shuffle, which an aggregate
    does not. Materializing it first enables the split, or a broadcast if its actual size allows.
    """
    return df.join(materialize(summary, "summary"), list(keys), how)


def explode_cases(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    cases: Iterable[tuple[Column, Column]],
) -> DataFrame:
    """Return one row per input row and matching ``(condition, struct)`` case, in a single pass."""
    conditions, structs = zip(*cases, strict=True)
    matches = array(
        *(when(condition, struct) for condition, struct in zip(conditions, structs))
    )
    return (
        df.filter(reduce(operator.or_, conditions))
        .select(*keep_cols, explode(matches).alias("_case"))
        .filter(col("_case").isNotNull())
        .select("*", "_case.*")
        .drop("_case")
    )


def filter_like(
    df: DataFrame, text_col: str, patterns: Mapping[object, str], label_col: str
) -> DataFrame:
    """Return one row per input row and matching ``LIKE`` pattern, with the pattern's key in ``label_col``."""
    cases = (
        (col(text_col).like(pattern), F.struct(lit(key).alias(label_col)))
        for key, pattern in patterns.items()
    )
    return explode_cases(df, df.columns, cases)


def newest_first(time_col: str, key: str) -> list[Column]:
    """Return a total ordering by ``time_col`` descending, nulls first, with ties broken by ``key`` descending."""
    return [desc_nulls_first(time_col), desc(key)]


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. Each task keeps only ``n`` rows, avoiding a full sort."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark limits each group to ``n`` rows per task before the shuffle, which keeps hot groups small. It only
    does so up to ``windowGroupLimitThreshold``; above that, a salted first pass has the same effect.
    """
    spark = df.sparkSession

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= n)

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, [*keys, pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))]
        )
    return limit_per_group(df, keys)


def get_latest_parent_children(
    parents: DataFrame, children: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the child rows of the latest parent, joined with that parent's columns."""
    return children.join(
        broadcast(parents.orderBy(*newest_first(time_col, key)).limit(1)), key
    )
