"""Small file compaction for partitioned tables."""

import math
from itertools import accumulate
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quipuline.operators.checks import verify_counts
from quipuline.operators.relational import join_null_safe
from quipuline.sources.layout import PARTITION_COLUMN
from quipuline.sources.outputs import (
    REASON_COLUMN,
    quarantine_table_name,
    relative_file_path,
)
from quipuline.sources.partitioned import QUARANTINE, PartitionedTable
from quipuline.sources.tables import create_literal_table


def read_rows_with_file_names(table: PartitionedTable, file_column: str) -> DataFrame:
    """Read all rows of a table, including quarantined ones, with the source file name in ``file_column``."""
    return _union_with_file_names(
        table.folder.read(table.name),
        table.folder.read(quarantine_table_name(table.name)),
        file_column,
    )


def compact(
    table: PartitionedTable, small_file_threshold: int, max_rows_per_file: int
) -> None:
    """Compact a table so that each partition, each bucket and the quarantine has at most one small file.

    A file is small if it has fewer than ``small_file_threshold`` rows. Only small files that share a partition
    or bucket with another are rewritten, into files of at most ``max_rows_per_file`` rows. They are
    replaced atomically, and only if the row counts match for every partition.
    """
    if not 0 < 3 * small_file_threshold <= max_rows_per_file:
        raise ValueError(
            "A merged file must be allowed three times the rows of a small one"
        )
    df = read_rows_with_file_names(table, "file")
    # Collects one row per file, comparable to the file listing Spark already keeps for any table it reads.
    small_files = dict(
        df.groupBy("file").count().filter(col("count") < small_file_threshold).collect()
    )
    task_by_file = _plan_merges(small_files, max_rows_per_file - small_file_threshold)
    if not task_by_file:
        return

    rows_to_compact = df.join(
        create_literal_table(
            table.folder.spark, task_by_file.items(), "file string, task int"
        ),
        "file",
    )
    repartitioned = rows_to_compact.repartitionById(
        max(task_by_file.values()) + 1, "task"
    ).drop("file", "task")
    table_names = table.name, quarantine_table_name(table.name)
    with table.folder.publish() as txn:
        for name in table_names:
            txn.drop_files(name, task_by_file.keys())
        table.append(txn, repartitioned, table.layout, dealt=True)
        verify_counts(
            rows_to_compact,
            _union_with_file_names(*map(txn.written, table_names), "file"),
            PARTITION_COLUMN,
        )


def repartition_by_group(
    df: DataFrame, group_key: Column, unique_key: str, rows_per_task: int
) -> DataFrame:
    """Repartition by a low-cardinality key so that no task mixes groups and large groups span several tasks."""
    spark = df.sparkSession
    keyed = df.withColumn("_group", group_key)
    task_counts = {
        value: math.ceil(count / rows_per_task)
        for value, count in keyed.groupBy("_group").count().collect()
    }
    schema = f"_group {keyed.dtypes[-1][1]}, _tasks int, _end int"
    task_ranges = create_literal_table(
        spark,
        zip(task_counts, task_counts.values(), accumulate(task_counts.values())),
        schema,
    )
    task_id = (col("_end") - 1 - pmod(xxhash64(unique_key), "_tasks")).cast("int")
    joined = join_null_safe(keyed, task_ranges, ["_group"])
    return joined.repartitionById(max(sum(task_counts.values()), 1), task_id).select(
        *df.columns
    )


def _union_with_file_names(
    stored: DataFrame, quarantined: DataFrame, file_column: str
) -> DataFrame:
    quarantined_with_files = quarantined.withColumns(
        {file_column: relative_file_path(), PARTITION_COLUMN: lit(QUARANTINE)}
    )
    return stored.withColumns(
        {file_column: relative_file_path(), REASON_COLUMN: lit(None).cast("string")}
    ).unionByName(quarantined_with_files)


def _plan_merges(rows_by_file: dict[str, int], target_rows: int) -> dict[str, int]:
    """Map files to compaction task ids, packing files from one partition into a task until it reaches ``target_rows``."""
    files_by_partition = {}
    for file in sorted(rows_by_file):
        files_by_partition.setdefault(PurePosixPath(file).parts[1:-1], []).append(file)
    task_by_file, task_id = {}, -1
    for files in files_by_partition.values():
        task_rows = target_rows
        for file in files if len(files) > 1 else ():
            if task_rows >= target_rows:
                task_id, task_rows = task_id + 1, 0
            task_by_file[file], task_rows = task_id, task_rows + rows_by_file[file]
    return task_by_file
