"""Bulk table changes. Parquet cannot be updated in place, so each change takes a snapshot and returns a new one."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Update the rows where ``condition`` is true. All assignments are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def append_rows(
    table: DataFrame, rows: DataFrame, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Append ``rows`` to ``table``. Missing columns take their defaults; explicit nulls are preserved."""
    if unknown := set(rows.columns) - set(table.columns):
        raise ValueError(f"The table has no columns {sorted(unknown)}")
    values = {name: lit(value) for name, value in (defaults or {}).items()} | {
        c: col(c) for c in rows.columns
    }
    aligned_cols = (
        values.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
        for f in table.schema
    )
    return table.unionByName(rows.select(*aligned_cols))


def apply_deltas(
    state: DataFrame, deltas: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add each key's ``delta`` values to ``column``. Deltas for unknown keys are ignored.

    The result also includes the totals ``taken`` and ``added``, the number of ``deltas`` and the number of
    negative deltas (``takings``). Deltas are aggregated before the join, which reduces a hot key to one row.
    """
    delta = col("delta")
    measures = {
        "taken": F.sum(when(delta < 0, -delta)),
        "added": F.sum(when(delta > 0, delta)),
        "takings": count_if(delta < 0),
        "deltas": count(delta),
    }
    totals = deltas.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    joined = state.join(totals, list(keys), "left")
    filled = joined.select(
        *state.columns, *(coalesce(name, lit(0)).alias(name) for name in measures)
    )
    return filled.withColumn(column, col(column) - col("taken") + col("added"))


def merge_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    order_col: str,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Merge partial upserts and deletes into ``table`` as if applied sequentially by ``order_col``.

    Each change has the key, the order column, ``removed``, the table's other columns, and ``fields``, which lists
    the columns it sets. Updating a missing row first inserts it with ``defaults``. Only each key's latest
    delete and latest value per field matter, so a single aggregation replaces an ordered replay.
    """
    fields = [field for field in table.schema if field.name != key]

    def get_latest_value(name: str) -> Column:
        updates_field = ~col("removed") & array_contains("fields", name)
        return F.max(
            when(
                updates_field,
                struct(col(order_col).alias("at"), col(name).alias("value")),
            )
        )

    latest_changes = changes.groupBy(key).agg(
        F.max(order_col).alias("_changed_at"),
        F.max(when(col("removed"), col(order_col))).alias("_removed_at"),
        *(
            get_latest_value(field.name).alias(f"_last_{field.name}")
            for field in fields
        ),
    )
    never_removed = col("_removed_at").isNull()

    def merge_field(field) -> Column:
        latest = col(f"_last_{field.name}")
        return (
            when(
                latest.isNotNull()
                & (never_removed | (latest["at"] > col("_removed_at"))),
                latest["value"],
            )
            .when(col("_stored") & never_removed, col(field.name))
            .otherwise(lit((defaults or {}).get(field.name)).cast(field.dataType))
        )

    return (
        table.withColumn("_stored", lit(True))
        .join(latest_changes, key, "full")
        .filter(never_removed | (col("_changed_at") > col("_removed_at")))
        .withColumns({field.name: merge_field(field) for field in fields})
        .select(*table.columns)
    )


def count_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with the counts of inserted, updated, deleted and unchanged keys between two snapshots.

    Rows are compared on all columns with null-safe equality. Keys must be unique and non-null.
    """
    value_cols = [name for name in before.columns if name not in keys]
    row = struct(lit(True).alias("_present"), *value_cols)
    old, new = col("old"), col("new")
    joined = before.select(*keys, row.alias("old")).join(
        after.select(*keys, row.alias("new")), list(keys), "full"
    )
    return joined.agg(
        count_if(old.isNull()).alias("inserciones"),
        count_if(old != new).alias("actualizaciones"),
        count_if(new.isNull()).alias("eliminaciones"),
        count_if(old == new).alias("sin_cambio"),
    )
