"""Product reports: monthly sales, best sellers per city, and products frequently bought together."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    dense_rank,
    desc_nulls_first,
    lead,
    trunc,
    xxhash64,
)

from quipuline.functions.money import TOTAL_TYPE, total
from quipuline.operators.cooccurrence import find_frequent_pairs
from quipuline.operators.hot_groups import find_hot_key_hashes, sample_group_sizes
from quipuline.operators.relational import top_n_per_group
from quipuline.settings import get_task_row_limit
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_tables

COMPLETED = "Completado"
REPORT_START = date(2024, 1, 1)
PRODUCT_MONTH = ["ciudad", "nombre_producto", "mes"]
# Maximum number of hot products to broadcast, regardless of the product table's size.
BROADCAST_PRODUCTS = 10_000


def line_amount() -> Column:
    return col("cantidad") * col("precio_unitario")


def filter_report_orders(
    orders: DataFrame, customers: DataFrame, since: date, state: str
) -> DataFrame:
    """Filter orders by status and start date, and add customer city and order month. Drops unmatched orders."""
    filtered_orders = orders.filter(
        (col("estado") == state) & (col("fecha_pedido") >= since)
    )
    return filtered_orders.join(customers, "cliente_id").select(
        "pedido_id", "cliente_id", "ciudad", trunc("fecha_pedido", "month").alias("mes")
    )


def rank_top_products(monthly_sales: DataFrame, ranks: int) -> DataFrame:
    """Return the top ``ranks`` products by sales per city and month. Null sales rank first so they stay visible."""
    order_by = [desc_nulls_first("total_ventas"), asc_nulls_last("nombre_producto")]
    ranked = top_n_per_group(
        monthly_sales, ["ciudad", "mes"], order_by, ranks, "rank_ventas"
    )
    measure_cols = [name for name in monthly_sales.columns if name not in PRODUCT_MONTH]
    return ranked.select(
        "ciudad",
        "mes",
        col("rank_ventas").cast("bigint"),
        "nombre_producto",
        *measure_cols,
    )


def _split_hot_products(
    products: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split products into hot keys (names with too many order lines for one task) and the rest.

    No name appears in both sets. The skew estimate affects only how work is distributed, never the result.
    """
    sample = sample_group_sizes(lines).join(products, "producto_id")
    hot_hashes = find_hot_key_hashes(
        sample, "nombre_producto", more_than=get_task_row_limit(lines.sparkSession)
    )
    is_hot_name = xxhash64("nombre_producto").isin(hot_hashes)
    hot_id_rows = (
        products.filter(is_hot_name)
        .select("producto_id")
        .dropna()
        .take(BROADCAST_PRODUCTS + 1)
    )
    if len(hot_id_rows) <= BROADCAST_PRODUCTS:
        # Spark pushes an ID filter down to the order lines scan, so each branch shuffles only its own rows.
        # Splitting by ID is unsafe if a hot ID also appears under a non-hot name.
        is_hot_id = col("producto_id").isin([row["producto_id"] for row in hot_id_rows])
        if products.filter(is_hot_id & ~is_hot_name).isEmpty():
            return broadcast(products.filter(is_hot_id)), products.filter(~is_hot_id)
    return products.filter(is_hot_name), products.filter(~is_hot_name)


def _aggregate_sales_and_buyers(sales_lines: DataFrame) -> DataFrame:
    """Compute each group's total sales and distinct buyers from the running sum and dense rank on its last row."""
    buyer_window = Window.partitionBy(*PRODUCT_MONTH).orderBy("cliente_id")
    cumulative_window = buyer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = sales_lines.select(
        *PRODUCT_MONTH,
        F.sum(line_amount())
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("total_ventas"),
        dense_rank().over(buyer_window).cast("bigint").alias("clientes_unicos"),
        lead("cliente_id").over(buyer_window).isNull().alias("is_last"),
    )
    return running_totals.filter("is_last").drop("is_last")


def monthly_product_sales(
    spark: SparkSession,
    data_dir: str,
    since: date = REPORT_START,
    state: str = COMPLETED,
) -> DataFrame:
    """Compute sales and exact distinct buyer counts per city, product name and month.

    Products with the same name are aggregated together. Pre-aggregating by buyer barely reduces the row count
    and adds a second shuffle, so it is used only for hot products, to distribute them across all tasks.
    """
    customers, orders, lines, products = read_tables(
        spark, data_dir, "clientes", "pedidos", "detalle_pedidos", "productos"
    )
    sales_lines = lines.join(
        filter_report_orders(orders, customers, since, state), "pedido_id"
    )
    hot_products, other_products = _split_hot_products(products, lines)
    hot_sales = (
        sales_lines.join(hot_products, "producto_id")
        .groupBy(*PRODUCT_MONTH)
        .agg(
            total(line_amount()).alias("total_ventas"),
            count_distinct("cliente_id").alias("clientes_unicos"),
        )
    )
    return _aggregate_sales_and_buyers(
        sales_lines.join(other_products, "producto_id")
    ).unionByName(hot_sales)


def top_products_by_city_month(
    spark: SparkSession,
    data_dir: str,
    since: date = REPORT_START,
    state: str = COMPLETED,
    ranks: int = 3,
) -> DataFrame:
    """Build the main sales report: best-selling products per city and month, with distinct buyer counts."""
    monthly_sales = monthly_product_sales(spark, data_dir, since, state)
    return rank_top_products(monthly_sales, ranks).orderBy(
        asc_nulls_last("ciudad"), "mes", "rank_ventas"
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, state: str = COMPLETED
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift (``elevacion``)."""
    orders, lines = read_tables(spark, data_dir, "pedidos", "detalle_pedidos")
    valid_lines = lines.filter((col("cantidad") > 0) & col("producto_id").isNotNull())
    order_items = valid_lines.select("pedido_id", "producto_id").distinct()
    filtered_items = order_items.join(
        orders.filter(col("estado") == state), "pedido_id", "left_semi"
    )
    baskets = materialize(filtered_items.toDF("basket", "item"), "baskets")
    basket_count = baskets.agg(count_distinct("basket").cast("double")).scalar()
    return find_frequent_pairs(baskets).select(
        col("a").alias("producto_a"),
        col("b").alias("producto_b"),
        col("together").alias("pedidos_juntos"),
        col("with_a").alias("pedidos_a"),
        col("with_b").alias("pedidos_b"),
        (
            col("together")
            * basket_count
            / (col("with_a").cast("double") * col("with_b"))
        ).alias("elevacion"),
    )
