"""Utilities for querying and inspecting data and output folders."""

from pyspark.sql import DataFrame, SparkSession

from quipuline.operators.statistics import count_table_rows
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.tables import register_tables, create_literal_table


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run an ad hoc Spark SQL query against a data folder's tables."""
    register_tables(spark, data_dir)
    return spark.sql(query)


def list_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the published tables in an output folder with their row counts."""
    folder = OutputFolder(spark, output_dir)
    if not folder.names:
        raise KeyError(f"Nothing has been published in {output_dir}")
    return count_table_rows({name: folder.read(name) for name in folder.names})


def read_output(
    spark: SparkSession, output_dir: str, table: str, version: int | None = None
) -> DataFrame:
    """Read a published table at the given output folder version, defaulting to the latest."""
    return OutputFolder(spark, output_dir, version).read(table)


def list_unused_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List folders that no current table references. No job deletes them; cleanup is left to the storage owner."""
    return create_literal_table(
        spark, zip(OutputFolder(spark, output_dir).unused_folders()), "carpeta string"
    )
