"""Streaming order placement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quipuline.plans.retail import orders as placement
from quipuline.plans.retail.orders import OUTCOMES
from quipuline.sources.outputs import OutputFolder, Publication, OutputSnapshot
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_tables, stream_table
from quipuline.streaming.keyed import KeyedTable
from quipuline.streaming.runner import run_stream

# Remaining stock for products with sales. Other products fall back to their catalogue stock.
REMAINING_STOCK = KeyedTable("existencias", ["producto_id"])


def load_batch_inputs(
    snapshot: OutputSnapshot, data_dir: str, orders: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load a batch's unprocessed orders, the order lines in its ID range, and their products with current stock."""
    order_lines, catalogue = read_tables(
        snapshot.spark, data_dir, "detalle_pedidos", "productos"
    )
    in_range = col("pedido_id").between(
        *map(lit, orders.agg(F.min("pedido_id"), F.max("pedido_id")).first())
    )
    order_lines = order_lines.filter(in_range)
    product_ids = order_lines.select("producto_id").distinct()
    products = catalogue.join(product_ids, "producto_id", "left_semi")
    if snapshot.has(OUTCOMES):
        orders = orders.join(
            snapshot.read(OUTCOMES).filter(in_range), "pedido_id", "left_anti"
        )
        remaining_stock = REMAINING_STOCK.read(snapshot, only=product_ids).select(
            "producto_id", col("stock").alias("left")
        )
        products = products.join(remaining_stock, "producto_id", "left").withColumn(
            "stock", coalesce("left", "stock")
        )
    return orders, order_lines, products.select(*catalogue.columns)


def stream_place_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Place pending orders against the remaining stock as their headers arrive, as if processed sequentially.

    Headers must arrive in ID order, each after its order lines. The result is then independent of micro-batch
    boundaries. Each batch publishes the same tables as ``place_orders``, but writes only the changed stock rows.
    """

    def process_batch(out: Publication, batch_df: DataFrame) -> None:
        orders, order_lines, products = load_batch_inputs(out, data_dir, batch_df)
        stock = placement.record_placement(
            out, orders, order_lines, materialize(products), placement.short_one_by_one
        )
        stock_updates = stock.filter(col("vendido") > 0).select(
            "producto_id", "stock", "vendido"
        )
        placement.check_no_overselling(REMAINING_STOCK.upsert(out, stock_updates))

    folder = OutputFolder(spark, output_dir)
    run_stream(
        stream_table(spark, data_dir, "pedidos", files_per_batch),
        folder,
        OUTCOMES,
        process_batch,
        every_seconds,
    )
    return placement.read_outcomes(folder)
