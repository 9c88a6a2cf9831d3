"""Table profiling and snapshot comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quipuline.operators.changes import count_changes
from quipuline.operators.relational import union_all
from quipuline.operators.statistics import count_table_rows, profile
from quipuline.plans.retail.loading import RETAIL_TABLES
from quipuline.sources.schemas import COLUMNS
from quipuline.sources.tables import read_table


def table_counts(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = tuple(COLUMNS)
) -> DataFrame:
    """Count the rows in each table to verify a load."""
    return count_table_rows(
        {table: read_table(spark, data_dir, table) for table in tables}
    )


def profile_columns(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = RETAIL_TABLES
) -> DataFrame:
    """Compute exact row, null and distinct counts, and the minimum and maximum, for every column."""
    return union_all(
        profile(read_table(spark, data_dir, table)).select(
            lit(table).alias("tabla"), "*"
        )
        for table in tables
    )


def compare_snapshots(
    spark: SparkSession, before: str, after: str, key: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Count the rows inserted, updated, deleted and unchanged between two Parquet snapshots with the same schema."""
    before_df = spark.read.parquet(before)
    return count_changes(
        before_df, spark.read.schema(before_df.schema).parquet(after), key
    )
