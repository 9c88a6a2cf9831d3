"""Column expressions for building labels and comparing strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, pmod, shiftright, when

# Size units in powers of 1024. The next unit is used once the rounded value reaches 10240.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_THRESHOLD = 10240


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value of the first case whose condition is true, or ``default`` if none matches."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def cyclic_element_at(values: Sequence[object], index: Column) -> Column:
    """Return the element of ``values`` at the zero-based ``index``, modulo the number of values."""
    return lit(list(values))[pmod(index, lit(len(values))).cast("int")]


def equals_ignore_case(left: Column, right: Column) -> Column:
    """Compare two strings case-insensitively, returning false if either is null."""
    return coalesce(lower(left) == lower(right), lit(False))


def format_size(size_bytes: Column) -> Column:
    """Format a byte count as a rounded integer with a unit, such as ``'12 MB'``."""
    scaled = [
        shiftright(size_bytes + 1024**power // 2, 10 * power)
        for power in range(len(SIZE_UNITS))
    ]
    labels = [
        concat(value.cast("string"), lit(f" {unit}"))
        for value, unit in zip(scaled, SIZE_UNITS)
    ]
    return case_when(
        ((value < SIZE_UNIT_THRESHOLD, label) for value, label in zip(scaled, labels)),
        labels[-1],
    )
