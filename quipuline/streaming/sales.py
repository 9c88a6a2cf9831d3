"""Streaming sales jobs: partitioned table ingestion, daily totals per branch, and top products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from quipuline.functions.money import total
from quipuline.plans.retail import product_reports
from quipuline.plans.sales.layouts import RANGE_TABLE, YEARLY_AND_JANUARY
from quipuline.plans.sales.loading import filter_new_sales, with_partition_name
from quipuline.sources.outputs import OutputFolder, Publication
from quipuline.sources.partitioned import PartitionedTable
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_tables, stream_table
from quipuline.streaming.keyed import KeyedTable
from quipuline.streaming.runner import run_stream

DAILY_SALES = KeyedTable("ventas_diarias", ["fecha_venta", "sucursal_id"])
MONTHLY_SALES = KeyedTable("ventas_mensuales", product_reports.PRODUCT_MONTH)
BEST_SELLERS = KeyedTable("productos_mas_vendidos", ["ciudad", "mes", "rank_ventas"])


def stream_sales_into_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append incoming sales to the partitioned table, quarantining those whose date matches no partition.

    If another job has also loaded the table, sales are checked against the stored rows to avoid duplicates.
    """
    table = PartitionedTable(OutputFolder(spark, output_dir), RANGE_TABLE)
    only_streamed = table.facts.get("only_streamed", not table.exists)

    def append_batch(publication: Publication, sales: DataFrame) -> None:
        table.append(
            publication,
            sales if only_streamed else filter_new_sales(table, sales),
            table.layout_or(YEARLY_AND_JANUARY),
        )
        table.record(publication, only_streamed=only_streamed)

    run_stream(
        stream_table(spark, data_dir, "ventas", files_per_batch),
        table.folder,
        RANGE_TABLE,
        append_batch,
        every_seconds,
    )
    return with_partition_name(table.scan())


def stream_branch_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily totals per branch. Late sales update their original sale date and are counted in ``tardias``."""
    totals = (
        stream_table(spark, data_dir, "ventas", files_per_batch)
        .groupBy(*DAILY_SALES.key)
        .agg(
            count("*").alias("registros"),
            total("total").alias("ventas_totales"),
            count_if(col("created_at").cast("date") > col("fecha_venta")).alias(
                "tardias"
            ),
        )
    )
    folder = OutputFolder(spark, output_dir)
    run_stream(totals, folder, DAILY_SALES.name, DAILY_SALES.upsert, every_seconds)
    return DAILY_SALES.read(folder)


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    since: date = product_reports.REPORT_START,
    state: str = product_reports.COMPLETED,
    ranks: int = 3,
) -> DataFrame:
    """Incrementally update the best-selling products per city and month as order lines arrive.

    Returned items can lower a product's rank, so totals are stored for all products. Each micro-batch updates
    the affected totals and re-ranks only their cities and months. The joins run on the micro-batch rather
    than the stream so that adaptive query execution can split the best seller's skewed partition.
    """
    orders, customers, products = read_tables(
        spark, data_dir, "pedidos", "clientes", "productos"
    )
    report_orders = materialize(
        product_reports.filter_report_orders(orders, customers, since, state), "orders"
    )

    def update_report(publication: Publication, order_lines: DataFrame) -> None:
        enriched_lines = report_orders.join(order_lines, "pedido_id").join(
            products, "producto_id"
        )
        totals = enriched_lines.groupBy(*MONTHLY_SALES.key).agg(
            total(product_reports.line_amount()).alias("total_ventas")
        )
        if publication.has(MONTHLY_SALES.name):
            batch_totals = materialize(totals, "added-sales")
            combined = batch_totals.unionByName(
                MONTHLY_SALES.read(
                    publication, only=batch_totals.select(*MONTHLY_SALES.key)
                )
            )
            totals = combined.groupBy(*MONTHLY_SALES.key).agg(
                total("total_ventas").alias("total_ventas")
            )
        updated_groups = (
            MONTHLY_SALES.upsert(publication, totals).select("ciudad", "mes").distinct()
        )
        BEST_SELLERS.upsert(
            publication,
            product_reports.rank_top_products(
                MONTHLY_SALES.read(publication, only=updated_groups), ranks
            ),
        )

    folder = OutputFolder(spark, output_dir)
    order_lines = stream_table(spark, data_dir, "detalle_pedidos", files_per_batch)
    run_stream(order_lines, folder, BEST_SELLERS.name, update_report, every_seconds)
    return BEST_SELLERS.read(folder)
