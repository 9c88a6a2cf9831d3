"""Table readers with explicit schemas.

A data folder stores each table as ``<name>.parquet``, either a single file or a folder of files.
One job's output folder can also serve as the next batch job's data folder.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quipuline.sources import files
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.schemas import (
    COLUMNS,
    get_column_names,
    get_key_column,
    get_schema_ddl,
)

ROW_NUMBER_COLUMN = "_number"
GENERATED_ROWS_PER_TASK = 5_000_000


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return files.exists(spark, table_path(data_dir, table)) or OutputFolder(
        spark, data_dir
    ).has(table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    path = table_path(data_dir, table)
    if not files.exists(spark, path) and (
        output_folder := OutputFolder(spark, data_dir)
    ).has(table):
        return output_folder.read(table).select(
            *(col(name).cast(dtype) for name, dtype in COLUMNS[table].items())
        )
    return scan_table(spark, path, get_schema_ddl(table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register a temporary view for each declared table in the data folder, and drop the views of missing tables."""
    for table in COLUMNS:
        if has_table(spark, data_dir, table):
            read_table(spark, data_dir, table).createOrReplaceTempView(table)
        else:
            spark.catalog.dropTempView(table)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from a data folder as a file stream, oldest file first."""
    if not files.exists(spark, table_path(data_dir, table)):
        raise FileNotFoundError(table_path(data_dir, table))
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a folder or a glob but not a single file; this glob matches a file or a folder.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def read_branches(
    spark: SparkSession, branch_dirs: Mapping[str, str], table: str
) -> DataFrame:
    """Union a table across the branches' data folders, tagging each row with its ``sucursal``."""
    schema = get_schema_ddl(table, without="sucursal")
    branch_dfs = [
        scan_table(spark, table_path(data_dir, table), schema).withColumn(
            "sucursal", lit(branch)
        )
        for branch, data_dir in branch_dirs.items()
    ]
    empty_df = create_literal_table(spark, [], get_schema_ddl(table))
    return reduce(DataFrame.unionByName, branch_dfs, empty_df).select(
        *get_column_names(table)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow gives the optimizer an accurate size estimate."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def generate_table(
    spark: SparkSession, table: str, rows: int, **values: Column
) -> DataFrame:
    """Generate a declared table with keys 1 to ``rows``.

    ``values`` defines the remaining columns as expressions over ``ROW_NUMBER_COLUMN``.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, rows // GENERATED_ROWS_PER_TASK
    )
    range_df = spark.range(1, rows + 1, numPartitions=num_partitions).toDF(
        ROW_NUMBER_COLUMN
    )
    values = {get_key_column(table): col(ROW_NUMBER_COLUMN), **values}
    return range_df.select(
        *(
            values[name].cast(dtype).alias(name)
            for name, dtype in COLUMNS[table].items()
        )
    )
