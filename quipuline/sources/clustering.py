"""File layouts for data skipping, which serves the same purpose as an index in a row store.

Parquet stores min/max statistics per row group, so a lookup in a table sorted across its
files skips nearly all of them. Bloom filters do the same for columns outside the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last


def cluster_by_columns(
    df: DataFrame, columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``columns``, nulls last, so each output file holds a contiguous range.

    End ``columns`` with a unique key so that a hot value can span several files instead of skewing
    one task. If ``num_files`` is omitted, adaptive query execution picks the file count by data size.
    """
    sort_order = [asc_nulls_last(column) for column in columns]
    repartitioned = (
        df.repartitionByRange(num_files, *sort_order)
        if num_files
        else df.repartitionByRange(*sort_order)
    )
    return repartitioned.sortWithinPartitions(*sort_order)


def bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    """Return Parquet writer options that enable an adaptively sized Bloom filter for each column."""
    options = {f"parquet.bloom.filter.enabled#{column}": "true" for column in columns}
    return (
        {**options, "parquet.bloom.filter.adaptive.enabled": "true"} if options else {}
    )
