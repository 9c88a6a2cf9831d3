"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics for choosing join strategies.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quipuline.settings import session_settings
from quipuline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_short_lived_tables: ContextVar[list[DataFrame]] = ContextVar(
    "short-lived scratch tables"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to the temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is created on demand and deleted on exit."""
    shared_folder = get_shared_folder(spark)
    app_key = (spark.sparkContext.applicationId, shared_folder)
    if app_key not in _app_scratch_folders:
        path = _app_scratch_folders[app_key] = (
            f"{shared_folder}/quipuline-{uuid4().hex}"
        )
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{_app_scratch_folders[app_key]}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str = "table", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    The write's shuffle files are never reused, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    with session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _short_lived_tables.get([]).append(materialized_df)
    return materialized_df


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not created by ``materialize`` are ignored."""
    for table in tables:
        if table in _materialized_paths:
            fs, hadoop_path = files.resolve_hadoop_path(
                table.sparkSession, _materialized_paths.pop(table)
            )
            fs.delete(hadoop_path, True)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Drop the tables materialized inside the block when it exits.

    Can also decorate jobs whose result reads only published tables.
    """
    tables = []
    token = _short_lived_tables.set(tables)
    try:
        yield
    finally:
        _short_lived_tables.reset(token)
        drop_scratch_tables(*tables)
