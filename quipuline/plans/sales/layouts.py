"""Storage layouts for the sales table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quipuline.sources.layout import Layout, month, yearly_partitions
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.partitioned import PartitionedTable
from quipuline.sources.tables import read_table

# Table names: unpartitioned, partitioned by date range, by date range and customer bucket, and clustered by product.
FLAT_TABLE = "ventas_sin_particion"
RANGE_TABLE = "ventas_particionada"
HYBRID_TABLE = "ventas_hibrida"
BY_PRODUCT_TABLE = "ventas_por_producto"

YEARLY = Layout("fecha_venta", yearly_partitions("ventas", 2020, 2024))
YEARLY_AND_JANUARY = YEARLY.with_ranges([*YEARLY.ranges, month(RANGE_TABLE, 2025, 1)])
CUSTOMER_BUCKETS = Layout(
    "fecha_venta",
    yearly_partitions("ventas", 2024, 2024),
    bucket_key="cliente_id",
    buckets=4,
)
YEARLY_BUCKETS = CUSTOMER_BUCKETS.with_ranges(
    replace(year, name=f"{year.name}_base") for year in YEARLY.ranges
)
PRODUCT_LOOKUP = replace(
    YEARLY, cluster_by=("producto_id", "id"), bloom_filters=("cliente_id",)
)


def get_or_create_table(
    output_dir: str | None, name: str, layout: Layout, first_rows: DataFrame
) -> PartitionedTable:
    """Return a partitioned sales table in the output folder, creating it from ``first_rows`` if needed.

    Sales outside the layout are quarantined. For an existing table, any missing partitions of ``layout`` are
    added, unless they have expired.
    """
    table = PartitionedTable(OutputFolder(first_rows.sparkSession, output_dir), name)
    if table.exists:
        table.change_partitions(add=table.missing(layout.ranges))
    else:
        with table.folder.publish() as txn:
            table.rebuild(txn, first_rows, layout)
    return table


def get_or_create_sales_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str = RANGE_TABLE,
    layout: Layout = YEARLY,
) -> PartitionedTable:
    """Call ``get_or_create_table`` with the full unpartitioned sales table as the initial data."""
    return get_or_create_table(
        output_dir, name, layout, read_table(spark, data_dir, "ventas")
    )
