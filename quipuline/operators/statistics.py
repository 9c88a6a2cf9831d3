"""Exact table statistics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from quipuline.operators.relational import union_all

Aggregate = Callable[[Column], Column]


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name (``tabla``) and row count (``registros``)."""
    return union_all(
        df.agg(lit(name).alias("tabla"), count("*").alias("registros"))
        for name, df in tables.items()
    )


def count_rows(_: Column) -> Column:
    return count("*")


def count_nulls(value: Column) -> Column:
    return count_if(value.isNull())


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply every aggregate to each column in a single pass, returning one row per group and ``columna``."""
    structs = (
        struct(
            lit(column).alias("columna"),
            *(agg_fn(col(column)).alias(name) for name, agg_fn in aggregates.items())
        )
        for column in columns
    )
    return (
        df.groupBy(*group_cols)
        .agg(array(*structs).alias("_columns"))
        .select(*group_cols, inline("_columns"))
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, and its minimum and maximum as strings."""
    aggregates = {
        "filas": count_rows,
        "nulos": count_nulls,
        "minimo": lambda value: F.min(value).cast("string"),
        "maximo": lambda value: F.max(value).cast("string"),
    }
    # Compute distinct counts separately: string min/max would force them from a hash into a sort aggregation.
    basic_stats = aggregate_columns(df, df.columns, aggregates)
    distinct_counts = aggregate_columns(df, df.columns, {"distintos": count_distinct})
    return basic_stats.join(distinct_counts, "columna").select(
        "columna", "filas", "nulos", "distintos", "minimo", "maximo"
    )
