"""Test that estimates stay within error bounds when sketches exceed capacity and are merged in two stages."""

import pytest
from pyspark.sql.functions import col, when

from quipuline.operators import sketches

ROWS = 1_000_000


@pytest.fixture
def numbers(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SPLITS_PER_MERGE", 4)
    return spark.range(ROWS, numPartitions=16)


def test_distinct_count_deduplicates_across_partitions_and_groups(numbers):
    df = numbers.select(
        (col("id") % 99_999).alias("value"), (col("id") % 2).alias("group")
    )
    actual = sketches.estimate_distinct_counts(df, ["value"], "group").collect()
    assert {row.group: row.filas for row in actual} == {
        0: ROWS / 2,
        1: ROWS / 2,
        None: ROWS,
    }
    assert [row.distintos for row in actual] == pytest.approx([99_999] * 3, rel=0.03)


def test_histogram_bounds_of_consecutive_integers_approximate_their_ranks(numbers):
    actual = (
        sketches.compute_histogram_bounds(numbers, ["id"], 100)
        .orderBy("posicion")
        .collect()
    )
    assert [row.limite for row in actual] == pytest.approx(
        range(0, ROWS + 1, ROWS // 100), abs=0.001 * ROWS
    )


def test_finds_frequent_values_in_long_tailed_distribution(numbers):
    remainder = col("id") % 1000
    value = (
        when(remainder < 10, -1)
        .when(remainder < 14, -2)
        .when(remainder >= 700, -3)
        .otherwise(col("id"))
    )
    actual = sketches.find_frequent_values(
        numbers.select(value.alias("value")), ["value"], 0.01
    ).collect()
    counts = {row.valor: row.filas_estimadas for row in actual}
    assert counts == pytest.approx({-1: 0.01 * ROWS, -3: 0.3 * ROWS}, abs=0.001 * ROWS)
