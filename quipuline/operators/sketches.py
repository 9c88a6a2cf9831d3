"""Single-pass approximate statistics using fixed-size, mergeable sketches.

Each input partition produces a sketch, and a large table has too many partitions for one task to merge.
Sketches are therefore merged in two stages: within groups of adjacent partitions, then across those groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from quipuline.operators.statistics import (
    Aggregate,
    count_nulls,
    count_rows,
    aggregate_columns,
)

SPLITS_PER_MERGE = 1024
# 2**14 registers estimate a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile sketch of this size has a normalized rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16384
# A frequent-items sketch of this size keeps the error of any count below 0.1% of the total row count.
FREQUENT_SKETCH_SIZE = 4096


def _build_partial_sketches(
    rows: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    partition_group = floor(spark_partition_id() / SPLITS_PER_MERGE).alias("_splits")
    return aggregate_columns(
        rows.select(*group_cols, *columns, partition_group),
        columns,
        aggregates,
        [*group_cols, "_splits"],
    )


def _distinct_sketch(value: Column) -> Column:
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


_DISTINCT_MEASURES = {
    "filas": count_rows,
    "nulos": count_nulls,
    "sketch": _distinct_sketch,
}


def _merge_distinct_sketches(
    sketches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return sketches.groupBy("columna", *group_cols).agg(
        F.sum("filas").alias("filas"),
        F.sum("nulos").alias("nulos"),
        hll_union_agg("sketch").alias("sketch"),
    )


def build_distinct_sketches(
    rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return exact ``filas`` and ``nulos`` counts and a HyperLogLog ``sketch`` per ``columna`` and group."""
    return _merge_distinct_sketches(
        _build_partial_sketches(rows, columns, _DISTINCT_MEASURES, group_cols),
        group_cols,
    )


def estimate_distinct_counts(
    rows: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Return exact ``filas`` and ``nulos`` and approximate ``distintos`` per column and non-null ``group_col``.

    Output rows with a null group hold the table totals, even for an empty table. The totals are computed by
    merging the per-group sketches, so the data is scanned once.
    """
    sketches = _build_partial_sketches(rows, columns, _DISTINCT_MEASURES, [group_col])
    with_totals = sketches.withColumn(group_col, explode(array(group_col, lit(None))))
    empty_sketches = aggregate_columns(rows.limit(0), columns, _DISTINCT_MEASURES)
    merged = _merge_distinct_sketches(
        with_totals.unionByName(empty_sketches, allowMissingColumns=True), [group_col]
    )
    return merged.withColumn("distintos", hll_sketch_estimate("sketch")).drop("sketch")


def compute_histogram_bounds(
    rows: DataFrame, columns: Sequence[str], buckets: int
) -> DataFrame:
    """Compute ``buckets + 1`` equi-depth histogram bounds for each integer column with non-null values.

    Returns ``columna``, ``filas``, ``posicion`` and ``limite``. Every bound is a value from the column,
    and the first and last are the exact minimum and maximum.
    """
    aggregates = {
        "filas": count,
        "lowest": F.min,
        "highest": F.max,
        "sketch": lambda value: kll_sketch_agg_bigint(value, QUANTILE_SKETCH_SIZE),
    }
    sketches = _build_partial_sketches(rows, columns, aggregates).filter(
        col("filas") > 0
    )
    merged = sketches.groupBy("columna").agg(
        F.sum("filas").alias("filas"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    ranks = lit([i / buckets for i in range(buckets + 1)])
    bounds = posexplode(kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
        "posicion", "estimate"
    )
    exact_min_max = when(col("posicion") == 0, col("lowest")).when(
        col("posicion") == buckets, col("highest")
    )
    bound = exact_min_max.otherwise(col("estimate"))
    return merged.select("*", bounds).select(
        "columna", "filas", "posicion", bound.alias("limite")
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find values with a relative frequency of at least ``share``. All columns must have the same type.

    The threshold is 75% of ``share`` to allow for sketch error, so no qualifying value is missed
    and no value below half of ``share`` is returned.
    """
    top_k = int(2 / share)
    sketch_size = lit(max(FREQUENT_SKETCH_SIZE, 20 * top_k))
    aggregates = {
        "filas": count_rows,
        "sketch": lambda value: call_function(
            "approx_top_k_accumulate", value, sketch_size
        ),
    }
    sketches = _build_partial_sketches(rows, columns, aggregates).groupBy("columna")
    merged = sketches.agg(
        F.sum("filas").alias("filas_tabla"),
        call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
    )
    top_values = inline(
        call_function("approx_top_k_estimate", "sketch", lit(top_k))
    ).alias("valor", "filas_estimadas")
    candidates = merged.select("columna", top_values, "filas_tabla")
    return candidates.filter(
        col("filas_estimadas") >= 0.75 * share * col("filas_tabla")
    )
