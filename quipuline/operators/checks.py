"""Integrity checks. Parquet does not enforce constraints, so each check returns the rows that violate one."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, length, lit, struct
from pyspark.sql.types import StringType

from quipuline.operators.relational import explode_cases


class IntegrityError(RuntimeError):
    """Raised when a job's output violates an integrity constraint and is not published."""


def check_not_null(df: DataFrame, key: str, required_cols: Sequence[str]) -> DataFrame:
    """Return the key and column name (``columna``) for every null in a required column."""
    cases = (
        (col(name).isNull(), struct(lit(name).alias("columna")))
        for name in required_cols
    )
    return explode_cases(df, [key], cases)


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per rule it violates, with the rule name in ``regla``. A null result passes, as in SQL."""
    cases = ((~rule, struct(lit(name).alias("regla"))) for name, rule in rules.items())
    return explode_cases(df, df.columns, cases)


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts (``filas``). Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(columns)).groupBy(*columns).agg(count("*").alias("filas"))
    )
    return key_counts.filter(col("filas") > 1)


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return orphaned child rows. ``columns`` maps child columns to parent columns; null keys are ignored."""
    parent_keys = parent_df.select(
        *(col(parent).alias(child) for child, parent in columns.items())
    )
    return child_df.dropna(subset=list(columns)).join(
        parent_keys, list(columns), "left_anti"
    )


def column_width(df: DataFrame, column: str) -> Column:
    """Return the length of a string in code points, or the number of digits in a number's integer part."""
    if isinstance(df.schema[column].dataType, StringType):
        return length(column)
    return length(floor(F.abs(column)).cast("string"))


def check_width(df: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    """Return the key, ``columna``, width (``ancho``) and ``limite`` for every value over its column's width limit."""

    def build_case(name: str, limit: int) -> tuple[Column, Column]:
        width = column_width(df, name)
        violation = struct(
            lit(name).alias("columna"), width.alias("ancho"), lit(limit).alias("limite")
        )
        return width > limit, violation

    return explode_cases(
        df, [key], (build_case(name, limit) for name, limit in limits.items())
    )


def verify_counts(source: DataFrame, target: DataFrame, key: str) -> None:
    """Raise ``IntegrityError`` unless both tables have the same row count for each value of ``key``."""
    signed = source.select(key, lit(1).alias("sign")).union(target.select(key, lit(-1)))
    count_diffs = signed.groupBy(key).agg(F.sum("sign").alias("missing"))
    if mismatch := count_diffs.filter(col("missing") != 0).first():
        raise IntegrityError(
            f"{key} {mismatch[key]} differs from its source by {mismatch['missing']} rows"
        )
