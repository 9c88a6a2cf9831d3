"""Reports on customers and their orders.

Orders and sales are aggregated per customer before joining the customer table. This avoids join skew
from the walk-in customer, who accounts for a large share of both.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit

from quipuline.functions.money import coalesce_to_zero, total
from quipuline.operators.running import rank_descending
from quipuline.plans.retail.product_reports import COMPLETED
from quipuline.sources.clustering import cluster_by_columns
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_table, read_tables

DEFAULT_CITY = "Lima"
LARGE_ORDER_THRESHOLD = Decimal("500.00")
# Supported join hints. Broadcasting is left to Spark, which checks the table size first.
JOIN_STRATEGIES = ("merge", "shuffle_hash")


def _read_city_customers(spark: SparkSession, data_dir: str, city: str) -> DataFrame:
    return read_table(spark, data_dir, "clientes").filter(col("ciudad") == city)


def count_city_customers(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Count the customers in a city, as a sanity check before and after a bulk append."""
    return _read_city_customers(spark, data_dir, city).agg(
        count("*").alias("total_clientes")
    )


def active_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = DEFAULT_CITY,
    registered_after: date = date(2024, 1, 1),
) -> DataFrame:
    """Write a city's active customers clustered by ID, and return those registered after the given date."""
    active = _read_city_customers(spark, data_dir, city).filter("activo")
    stored = OutputFolder(spark, output_dir).save(
        "clientes_activos", cluster_by_columns(active, ["cliente_id"])
    )
    return stored.filter(col("fecha_registro") > registered_after).select(
        "cliente_id", "nombre", "email"
    )


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a matching customer, enriched with the customer's name and city."""
    customers, orders = read_tables(spark, data_dir, "clientes", "pedidos")
    return orders.join(customers, "cliente_id").select(
        *orders.columns, "nombre", "ciudad"
    )


def orders_per_customer(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Count orders per customer in a city, including customers with none, sorted by descending count."""
    order_counts = read_table(spark, data_dir, "pedidos").groupBy("cliente_id").count()
    return (
        _read_city_customers(spark, data_dir, city)
        .join(order_counts, "cliente_id", "left")
        .select(
            "cliente_id", "nombre", coalesce("count", lit(0)).alias("total_pedidos")
        )
        .orderBy(desc("total_pedidos"), "cliente_id")
    )


def order_count_subquery(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the same counts as ``orders_per_customer``, unsorted, using a correlated subquery."""
    customers = _read_city_customers(spark, data_dir, city).alias("c")
    orders = read_table(spark, data_dir, "pedidos").alias("o")
    order_count = orders.filter(
        col("o.cliente_id") == col("c.cliente_id").outer()
    ).select(count("*"))
    return customers.select(
        "cliente_id", "nombre", order_count.scalar().alias("total_pedidos")
    )


def _get_large_order_customers(orders: DataFrame, above: Decimal) -> DataFrame:
    return orders.filter(col("total") > above).select("cliente_id").distinct()


def big_spenders(
    spark: SparkSession, data_dir: str, above: Decimal = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Return customers with at least one order whose total exceeds ``above``."""
    customers, orders = read_tables(spark, data_dir, "clientes", "pedidos")
    return customers.join(
        _get_large_order_customers(orders, above), "cliente_id", "left_semi"
    ).select("cliente_id", "nombre")


def big_spenders_subquery(
    spark: SparkSession, data_dir: str, above: Decimal = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Return the same customers as ``big_spenders`` using an ``IN`` subquery."""
    customers, orders = read_tables(spark, data_dir, "clientes", "pedidos")
    return customers.filter(
        col("cliente_id").isin(_get_large_order_customers(orders, above))
    ).select("cliente_id", "nombre")


def order_line_report(
    spark: SparkSession,
    data_dir: str,
    city: str = DEFAULT_CITY,
    since: date = date(2025, 1, 1),
    join_method: str | None = None,
) -> DataFrame:
    """Return order lines for a city's customers since a date, with customer name, order total and product name.

    ``join_method`` forces ``merge`` or ``shuffle_hash`` joins for comparison; it does not affect the result.
    """
    if join_method not in (None, *JOIN_STRATEGIES):
        raise ValueError(f"join_method must be one of {JOIN_STRATEGIES}")

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df.hint(join_method) if join_method else df

    orders, lines, products = read_tables(
        spark, data_dir, "pedidos", "detalle_pedidos", "productos"
    )
    customers = _read_city_customers(spark, data_dir, city)
    recent_orders = orders.filter(col("fecha_pedido") >= since).join(
        apply_join_hint(customers), "cliente_id"
    )
    report = lines.join(apply_join_hint(recent_orders), "pedido_id").join(
        apply_join_hint(products), "producto_id"
    )
    return report.select("detalle_id", "nombre", "total", "nombre_producto")


def rank_customers(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Rank a city's customers by total order value, excluding customers with no orders."""
    spend = (
        read_table(spark, data_dir, "pedidos")
        .groupBy("cliente_id")
        .agg(total("total").alias("total_compras"))
    )
    buyers = (
        _read_city_customers(spark, data_dir, city)
        .select("cliente_id", "nombre")
        .join(spend, "cliente_id")
    )
    ranked = rank_descending(
        materialize(buyers, "buyers"), [], "total_compras", "ranking"
    )
    return ranked.orderBy("ranking", "cliente_id")


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed orders and store sales per customer, ranked by combined value within each city."""
    customers, orders, sales = read_tables(
        spark, data_dir, "clientes", "pedidos", "ventas"
    )

    def add_channel_metrics(
        summary: DataFrame, purchases: DataFrame, channel: str, date_col: str
    ) -> DataFrame:
        count_col = f"num_{channel}"
        amount_col = f"total_{channel}"
        metrics = purchases.groupBy("cliente_id").agg(
            count("*").alias(count_col),
            F.sum("total").alias(amount_col),
            F.max(date_col).alias(date_col),
        )
        return (
            summary.join(metrics, "cliente_id", "left")
            .fillna(0, count_col)
            .withColumn(amount_col, coalesce_to_zero(amount_col))
        )

    summary = customers.select("cliente_id", "ciudad")
    summary = add_channel_metrics(
        summary, orders.filter(col("estado") == COMPLETED), "pedidos", "fecha_pedido"
    )
    summary = add_channel_metrics(summary, sales, "ventas", "fecha_venta")
    customer_values = summary.withColumns(
        {
            "ultima_compra": greatest("fecha_pedido", "fecha_venta"),
            "valor": col("total_pedidos") + col("total_ventas"),
        }
    ).drop("fecha_pedido", "fecha_venta")
    return rank_descending(
        materialize(customer_values, "values"), ["ciudad"], "valor", "ranking_ciudad"
    ).drop("valor")
