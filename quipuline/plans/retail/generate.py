"""Generate a retail test database of any size. Values are derived from the row number, so no shuffle is needed."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_sub, lit, try_mod

from quipuline.functions.text import cyclic_element_at
from quipuline.plans.retail.loading import RETAIL_TABLES
from quipuline.settings import BUSINESS_DAY
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.tables import ROW_NUMBER_COLUMN, generate_table, read_table

# Values assigned round-robin to generated rows.
CITIES = ("Lima", "Arequipa", "Trujillo", "Cusco", "Piura")
CATEGORIES = ("Electrónicos", "Ropa", "Hogar", "Deportes")
ORDER_STATES = ("Completado", "Pendiente", "Enviado", "Cancelado")
MIN_PRICE = Decimal("10.99")
TAX_FACTOR = Decimal("1.19")


def _row_number_mod(modulus: int) -> Column:
    return try_mod(col(ROW_NUMBER_COLUMN), lit(modulus))


def _numbered_label(prefix: str, suffix: str = "") -> Column:
    return concat(lit(prefix), col(ROW_NUMBER_COLUMN).cast("string"), lit(suffix))


def _days_before(end_date: date, period_days: int) -> Column:
    return date_sub(lit(end_date), _row_number_mod(period_days).cast("int"))


def make_customers(
    spark: SparkSession, num_rows: int, as_of: date = BUSINESS_DAY
) -> DataFrame:
    """Generate customers across five cities, registered in the year up to ``as_of``. Every tenth is inactive."""
    return generate_table(
        spark,
        "clientes",
        num_rows,
        nombre=_numbered_label("Cliente_"),
        email=_numbered_label("cliente", "@email.com"),
        ciudad=cyclic_element_at(CITIES, col(ROW_NUMBER_COLUMN)),
        fecha_registro=_days_before(as_of, 365),
        activo=_row_number_mod(10) != 0,
    )


def make_products(spark: SparkSession, num_rows: int) -> DataFrame:
    return generate_table(
        spark,
        "productos",
        num_rows,
        nombre_producto=_numbered_label("Producto_"),
        categoria=cyclic_element_at(CATEGORIES, col(ROW_NUMBER_COLUMN)),
        precio=_row_number_mod(500) + MIN_PRICE,
        stock=_row_number_mod(100) + 1,
    )


def make_orders(
    spark: SparkSession, num_rows: int, num_customers: int, as_of: date = BUSINESS_DAY
) -> DataFrame:
    """Generate orders evenly across customers for the 180 days up to ``as_of``. Empty if there are no customers."""
    return generate_table(
        spark,
        "pedidos",
        num_rows if num_customers else 0,
        cliente_id=_row_number_mod(num_customers) + 1,
        fecha_pedido=_days_before(as_of, 180),
        total=(_row_number_mod(500) + 50) * TAX_FACTOR,
        estado=cyclic_element_at(ORDER_STATES, col(ROW_NUMBER_COLUMN)),
    )


def make_order_lines(
    spark: SparkSession, num_rows: int, num_orders: int, num_products: int
) -> DataFrame:
    """Generate order lines evenly across orders and products. Empty if either count is zero."""
    return generate_table(
        spark,
        "detalle_pedidos",
        num_rows if num_orders and num_products else 0,
        pedido_id=_row_number_mod(num_orders) + 1,
        producto_id=_row_number_mod(num_products) + 1,
        cantidad=_row_number_mod(5) + 1,
        precio_unitario=_row_number_mod(200) + MIN_PRICE,
    )


def write_retail_database(
    spark: SparkSession,
    output_dir: str | None = None,
    num_customers: int = 10_000,
    num_products: int = 1_000,
    num_orders: int = 50_000,
    num_lines: int = 150_000,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Generate and write the four retail tables, and return each line joined to its order, customer and product."""
    folder = OutputFolder(spark, output_dir)
    with folder.publish() as out:
        out.replace("clientes", make_customers(spark, num_customers, as_of))
        out.replace("productos", make_products(spark, num_products))
        out.replace("pedidos", make_orders(spark, num_orders, num_customers, as_of))
        out.replace(
            "detalle_pedidos",
            make_order_lines(
                spark, num_lines, num_orders if num_customers else 0, num_products
            ),
        )

    customers, products, orders, lines = (
        folder.read(table).drop("email") for table in RETAIL_TABLES
    )
    joined = lines.join(orders.join(customers, "cliente_id"), "pedido_id").join(
        products, "producto_id"
    )
    return joined.select(
        *lines.columns,
        *orders.columns[1:],
        *customers.columns[1:],
        *products.columns[1:],
    )


def generate_retail_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Generate synthetic data matching the source row counts, for load tests that must not use real customer data."""
    row_counts = [read_table(spark, data_dir, table).count() for table in RETAIL_TABLES]
    return write_retail_database(spark, output_dir, *row_counts, as_of)
