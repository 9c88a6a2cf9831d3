"""Layout of a date-partitioned table: named date ranges, optional hash buckets, and sort order within files."""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quipuline.functions.text import case_when

PARTITION_COLUMN = "particion"
BUCKET_COLUMN = "cubeta"


@dataclass(frozen=True)
class DateRange:
    """A named partition covering the half-open date range ``[start, end)``."""

    name: str
    start: date
    end: date

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A partition name takes letters, digits and underscores: {self.name!r}"
            )
        if self.start >= self.end:
            raise ValueError(f"Partition {self.name} holds no day")

    def overlaps(self, start: date | None, end: date | None) -> bool:
        """Return whether the partition overlaps ``[start, end)``. A ``None`` bound is unbounded."""
        return (start is None or start < self.end) and (end is None or self.start < end)


def yearly_partitions(
    prefix: str, first_year: int, last_year: int
) -> tuple[DateRange, ...]:
    """Return one ``<prefix>_<year>`` partition per year from ``first_year`` to ``last_year``, inclusive."""
    return tuple(
        DateRange(f"{prefix}_{y}", date(y, 1, 1), date(y + 1, 1, 1))
        for y in range(first_year, last_year + 1)
    )


def month(prefix: str, year: int, month_number: int) -> DateRange:
    """Return the monthly partition ``<prefix>_<year>_<month>``."""
    next_month_start = date(year + month_number // 12, month_number % 12 + 1, 1)
    return DateRange(
        f"{prefix}_{year}_{month_number:02d}",
        date(year, month_number, 1),
        next_month_start,
    )


def within(column: str, start: date | None, end: date | None) -> Column:
    """Build a predicate matching dates in ``[start, end)``. A ``None`` bound is unbounded."""
    start_condition = lit(True) if start is None else col(column) >= start
    return start_condition if end is None else start_condition & (col(column) < end)


@dataclass(frozen=True)
class Layout:
    """Non-overlapping date range partitions of any length, optionally hash-bucketed by a key."""

    date_column: str
    ranges: Sequence[DateRange]
    bucket_key: str | None = None
    buckets: int = 4
    cluster_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()

    def __post_init__(self):
        for previous, current in pairwise(sorted(self.ranges, key=lambda r: r.start)):
            if current.start < previous.end:
                raise ValueError(f"Partition {current.name} overlaps {previous.name}")
        if len({r.name for r in self.ranges}) < len(self.ranges):
            raise ValueError("Partition names repeat")

    @property
    def partition_columns(self) -> list[str]:
        return (
            [PARTITION_COLUMN, BUCKET_COLUMN] if self.bucket_key else [PARTITION_COLUMN]
        )

    def with_ranges(self, ranges: Iterable[DateRange]) -> "Layout":
        return replace(self, ranges=tuple(sorted(ranges, key=lambda r: r.start)))

    def overlapping(self, start: date | None, end: date | None) -> list[DateRange]:
        return [r for r in self.ranges if r.overlaps(start, end)]

    def covers(self, start: date, end: date) -> bool:
        """Return whether the partitions cover every day in ``[start, end)``."""
        covered_days = sum(
            (min(r.end, end) - max(r.start, start)).days
            for r in self.overlapping(start, end)
        )
        return covered_days >= (end - start).days

    def fits(self) -> Column:
        """Build a predicate matching dates in any partition, using comparisons that allow Parquet row group skipping."""
        conditions = (within(self.date_column, r.start, r.end) for r in self.ranges)
        return reduce(operator.or_, conditions, lit(False))

    def partition_name(self) -> Column:
        """Return each row's partition name, or null if no partition covers its date."""
        cases = (
            (within(self.date_column, r.start, r.end), r.name) for r in self.ranges
        )
        return case_when(cases).cast("string")

    def bucket_of(self, key: Column) -> Column:
        """Return a key's hash bucket. The hash is type-dependent, so a literal must match the column's type."""
        return pmod(xxhash64(key), lit(self.buckets)).cast("int")

    def route(self, df: DataFrame) -> DataFrame:
        """Add the partition columns to ``df``."""
        routed_df = df.withColumn(PARTITION_COLUMN, self.partition_name())
        if self.bucket_key:
            return routed_df.withColumn(
                BUCKET_COLUMN, self.bucket_of(col(self.bucket_key))
            )
        return routed_df

    def to_note(self) -> dict:
        ranges = [[r.name, r.start.isoformat(), r.end.isoformat()] for r in self.ranges]
        return {**asdict(self), "ranges": ranges}

    @classmethod
    def from_note(cls, metadata: dict) -> "Layout":
        ranges = [
            DateRange(name, *map(date.fromisoformat, bounds))
            for name, *bounds in metadata["ranges"]
        ]
        fields = {**metadata, "ranges": ranges}
        return cls(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in fields.items()
            }
        )
