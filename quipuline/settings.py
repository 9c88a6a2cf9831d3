"""Shared job defaults and settings read from the Spark session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

# Default business date that jobs write to changed rows. Jobs never read the system clock,
# so reruns are deterministic.
BUSINESS_DAY = date(2025, 11, 3)

TASK_ROWS_SETTING = "spark.quipuline.taskRows"


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the row limit for processing a group, or the remainder of an iterative computation, in one task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
