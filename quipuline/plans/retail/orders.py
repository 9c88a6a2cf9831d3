"""Place pending orders against available stock, without partial fulfillment, and maintain order totals."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, when

from quipuline.functions.money import is_positive, total
from quipuline.operators.changes import update_where
from quipuline.operators.checks import IntegrityError
from quipuline.operators.running import running_totals
from quipuline.operators.serial import find_failing_transactions
from quipuline.plans.retail.product_reports import line_amount
from quipuline.sources.outputs import REASON_COLUMN, OutputFolder, Publication
from quipuline.sources.schemas import get_column_names
from quipuline.sources.scratch import materialize, short_lived_scratch
from quipuline.sources.tables import read_table, read_tables

# Order status before placement, followed by the possible placement outcomes.
PENDING = "Pendiente"
CONFIRMED = "CONFIRMADO"
NO_LINES = "SIN_LINEAS"
INVALID_LINE = "LINEA_INVALIDA"
NO_STOCK = "SIN_STOCK"

OUTCOMES = "resultados_pedidos"
STOCK = "productos"
STOCK_AFTER_BATCH = "productos_tras_lote"
CONFIRMED_LINES = "lineas_confirmadas"


@dataclass(frozen=True)
class PricedOrders:
    """Pending orders at list prices.

    ``headers`` has each order's ``lineas`` and ``total``, and a ``resultado`` if it is invalid.
    ``lines`` has each line's ``precio_unitario``, ``subtotal`` and the product's ``stock``.
    """

    headers: DataFrame
    lines: DataFrame

    @property
    def needs(self) -> DataFrame:
        """The required quantity (``cantidad``) per valid order and product."""
        demand = self.lines.groupBy("pedido_id", "producto_id", "stock").agg(
            F.sum("cantidad").alias("cantidad")
        )
        return demand.join(
            self.headers.filter(col("resultado").isNull()), "pedido_id", "left_semi"
        )

    def outcomes(self, out_of_stock_ids: DataFrame) -> DataFrame:
        """Return the headers with their final ``resultado``, given the IDs of orders with insufficient stock."""
        flagged = self.headers.join(
            out_of_stock_ids.withColumn("_short", lit(NO_STOCK)), "pedido_id", "left"
        )
        return flagged.withColumn(
            "resultado", coalesce("resultado", "_short", lit(CONFIRMED))
        ).drop("_short")


# Returns the IDs of valid orders that must be rejected for insufficient stock.
ShortageRule = Callable[[PricedOrders], DataFrame]


def price_orders(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> PricedOrders:
    """Price and validate the pending orders.

    A valid order has at least one line, and every line has a positive quantity and a product with
    non-null price and stock.
    """
    pending = orders.filter(col("estado") == PENDING).drop("total", "estado")
    product_lookup = products.select(
        "producto_id", col("precio").alias("precio_unitario"), "stock"
    )
    pending_lines = lines.drop("precio_unitario").join(
        pending, "pedido_id", "left_semi"
    )
    priced = pending_lines.join(product_lookup, "producto_id", "left").withColumn(
        "subtotal", line_amount()
    )
    priced = materialize(priced, "priced-lines")

    is_valid = (
        is_positive(col("cantidad"))
        & col("precio_unitario").isNotNull()
        & col("stock").isNotNull()
    )
    totals = priced.groupBy("pedido_id").agg(
        count("*").alias("lineas"),
        total("subtotal").alias("total"),
        bool_and(is_valid).alias("_sound"),
    )
    rejection_reason = when(col("lineas").isNull(), NO_LINES).when(
        ~col("_sound"), INVALID_LINE
    )
    headers = (
        pending.join(totals, "pedido_id", "left")
        .withColumn("resultado", rejection_reason)
        .fillna(0, "lineas")
    )
    return PricedOrders(materialize(headers.drop("_sound"), "priced-orders"), priced)


def short_by_running_demand(priced: PricedOrders) -> DataFrame:
    """Return the IDs of orders where a product's cumulative demand, including rejected orders, exceeds its stock."""
    demand = {"demanda": col("cantidad")}
    running_demand = running_totals(
        priced.needs, ["producto_id"], ["pedido_id"], demand, census=priced.lines
    )
    return (
        running_demand.filter(col("demanda") > col("stock"))
        .select("pedido_id")
        .distinct()
    )


def short_one_by_one(priced: PricedOrders) -> DataFrame:
    """Return the IDs of orders with insufficient stock when placed serially. Rejected orders consume no stock."""
    deltas = priced.needs.select("pedido_id", "producto_id", -col("cantidad")).toDF(
        "seq", "key", "delta"
    )
    opening_stock = (
        priced.lines.select("producto_id", col("stock").cast("bigint"))
        .toDF("key", "opening")
        .distinct()
    )
    return find_failing_transactions(deltas, opening_stock).toDF("pedido_id")


def deduct_stock(
    products: DataFrame, lines: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Deduct units sold from each product's ``stock``, and add ``stock_inicial``, ``demandado`` and ``vendido``."""
    valid_orders = outcomes.filter(col("resultado").isin(CONFIRMED, NO_STOCK)).select(
        "pedido_id", "resultado"
    )
    quantities = (
        lines.join(valid_orders, "pedido_id")
        .groupBy("producto_id")
        .agg(
            F.sum("cantidad").alias("demandado"),
            F.sum(when(col("resultado") == CONFIRMED, col("cantidad"))).alias(
                "vendido"
            ),
        )
    )
    joined = products.join(quantities, "producto_id", "left").fillna(
        0, ["demandado", "vendido"]
    )
    remaining_stock = (col("stock") - col("vendido")).cast("int")
    return joined.withColumns({"stock_inicial": col("stock"), "stock": remaining_stock})


def check_no_overselling(stock: DataFrame) -> None:
    if oversold_count := stock.filter(
        (col("stock") < 0) & (col("vendido") > 0)
    ).count():
        raise IntegrityError(f"{oversold_count} products would be oversold")


def _write_stock(out: Publication, table: str, stock: DataFrame) -> None:
    out.replace(table, stock)
    check_no_overselling(out.read(table))


def read_order_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the orders, order lines and products from ``data_dir``."""
    return read_tables(spark, data_dir, "pedidos", "detalle_pedidos", "productos")


def record_placement(
    out: Publication,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    shortage_rule: ShortageRule,
) -> DataFrame:
    """Append the outcomes, confirmed orders, their priced lines and rejected orders. Return the remaining stock."""
    priced = price_orders(orders, lines, products)
    out.append(OUTCOMES, priced.outcomes(shortage_rule(priced)))
    outcomes = out.written(OUTCOMES)
    confirmed = outcomes.filter(col("resultado") == CONFIRMED).withColumnRenamed(
        "resultado", "estado"
    )
    rejected = outcomes.filter(col("resultado") != CONFIRMED).withColumnRenamed(
        "resultado", REASON_COLUMN
    )
    confirmed_lines = priced.lines.join(confirmed, "pedido_id", "left_semi")
    out.append("pedidos_confirmados", confirmed.select(*get_column_names("pedidos")))
    out.append(
        CONFIRMED_LINES,
        confirmed_lines.select(*get_column_names("detalle_pedidos"), "subtotal"),
    )
    out.append("pedidos_rechazados", rejected)
    return deduct_stock(products, priced.lines, outcomes)


def _run_placement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    shortage_rule: ShortageRule,
) -> OutputFolder:
    """Place orders incrementally, resuming from the stock in the output folder.

    Previously processed orders are skipped, so reruns never deduct stock twice. To retry a rejected
    order, resubmit it with a new ID.
    """
    folder = OutputFolder(spark, output_dir)
    orders, lines, products = read_order_tables(spark, data_dir)
    if folder.has(OUTCOMES):
        orders = orders.join(folder.read(OUTCOMES), "pedido_id", "left_anti")
    with folder.publish() as out:
        _write_stock(
            out,
            STOCK,
            record_placement(
                out, orders, lines, folder.read_or(STOCK, products), shortage_rule
            ),
        )
    return folder


def read_outcomes(folder: OutputFolder) -> DataFrame:
    """Read each processed order's line count, outcome and total. The total is null unless the order was confirmed."""
    confirmed_total = when(col("resultado") == CONFIRMED, col("total")).alias("total")
    return folder.read(OUTCOMES).select(
        "pedido_id", "lineas", "resultado", confirmed_total
    )


def place_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Place the pending orders in a single pass, and return each order's outcome and total.

    An order is confirmed if, for each of its products, stock covers the cumulative demand of all valid orders
    up to and including it. This never oversells, but may reject an order that ``place_orders_serially`` accepts.
    Confirmed orders, their priced lines, rejected orders and the updated stock are published atomically.
    """
    return read_outcomes(
        _run_placement(spark, data_dir, output_dir, short_by_running_demand)
    )


def place_orders_serially(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Place the pending orders with serial execution semantics, and return each valid order's outcome.

    Rejected orders reserve no stock, so later orders can use those units. Writes the same tables as ``place_orders``.
    """
    outcomes = read_outcomes(
        _run_placement(spark, data_dir, output_dir, short_one_by_one)
    )
    return outcomes.filter(col("resultado").isin(CONFIRMED, NO_STOCK)).drop("lineas")


def place_orders_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Place the pending orders, and return the confirmed order lines with list price and subtotal."""
    return _run_placement(spark, data_dir, output_dir, short_by_running_demand).read(
        CONFIRMED_LINES
    )


@short_lived_scratch()
def place_orders_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return demand, units sold and remaining stock per product after ``place_orders``. Writes only the stock table."""
    orders, lines, products = read_order_tables(spark, data_dir)
    priced = price_orders(orders, lines, products)
    outcomes = materialize(priced.outcomes(short_by_running_demand(priced)), "outcomes")
    folder = OutputFolder(spark, output_dir)
    with folder.publish() as out:
        _write_stock(
            out, STOCK_AFTER_BATCH, deduct_stock(products, priced.lines, outcomes)
        )
    return folder.read(STOCK_AFTER_BATCH).select(
        "producto_id", "stock_inicial", "demandado", "vendido", "stock"
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity times unit price paid for each order that has lines."""
    lines = read_table(spark, data_dir, "detalle_pedidos").filter(
        col("pedido_id").isNotNull()
    )
    return lines.groupBy("pedido_id").agg(total(line_amount()).alias("total_lineas"))


def refresh_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a new orders snapshot, confirming pending orders and recomputing their totals from their lines."""
    orders = read_table(spark, data_dir, "pedidos").join(
        order_totals(spark, data_dir), "pedido_id", "left"
    )
    assignments = {"total": col("total_lineas"), "estado": CONFIRMED}
    updated = update_where(orders, col("estado") == PENDING, assignments).drop(
        "total_lineas"
    )
    return OutputFolder(spark, output_dir).save("pedidos", updated)


def order_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a combined audit report of all order totals and product stock levels."""
    orders, customers, products = read_tables(
        spark, data_dir, "pedidos", "clientes", "productos"
    )
    output_cols = ["tipo", "id", "nombre", "valor", "estado"]
    order_rows = orders.join(customers, "cliente_id", "left").select(
        lit("PEDIDO"), "pedido_id", "nombre", col("total").cast("string"), "estado"
    )
    stock_rows = products.select(
        lit("STOCK"),
        "producto_id",
        "nombre_producto",
        col("stock").cast("string"),
        lit(""),
    )
    return order_rows.toDF(*output_cols).unionByName(stock_rows.toDF(*output_cols))
