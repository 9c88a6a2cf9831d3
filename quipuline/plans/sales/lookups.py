"""Queries that use partition pruning to read only part of a stored sales table.

They are read-only if the table already exists in ``output_dir``. Otherwise they create it first.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide

from quipuline.functions.money import total
from quipuline.operators.relational import top_n, newest_first, union_all
from quipuline.plans.sales.layouts import (
    BY_PRODUCT_TABLE,
    CUSTOMER_BUCKETS,
    FLAT_TABLE,
    HYBRID_TABLE,
    PRODUCT_LOOKUP,
    get_or_create_sales_copy,
)
from quipuline.sources.schemas import get_column_names
from quipuline.sources.tables import read_table

WALK_IN_CUSTOMER = 5000


def sales_between(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2023, 6, 1),
    last_day: date = date(2023, 8, 31),
) -> DataFrame:
    """Return the sales in an inclusive date range, scanning only the overlapping partitions.

    Sales on dates that no partition covers are read from the quarantine table.
    """
    table = get_or_create_sales_copy(spark, data_dir, output_dir)
    date_range = (first_day, last_day + timedelta(days=1))
    sales = (
        table.scan(*date_range)
        if table.layout.covers(*date_range)
        else table.all_rows(*date_range)
    )
    return sales.select(*get_column_names("ventas"))


def sales_period_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2023, 6, 1),
    last_day: date = date(2023, 8, 31),
) -> DataFrame:
    """Return the count, average total, and earliest and latest date of the sales in a date range."""
    return sales_between(spark, data_dir, output_dir, first_day, last_day).agg(
        count("*").alias("registros"),
        try_divide(F.sum("total").cast("double"), count("*")).alias("promedio"),
        F.min("fecha_venta").alias("primera_fecha"),
        F.max("fecha_venta").alias("ultima_fecha"),
    )


def branch_sales_on_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = date(2023, 12, 25),
) -> DataFrame:
    """Return total sales per branch for one day, in descending order."""
    sales = sales_between(spark, data_dir, output_dir, day, day)
    totals = sales.groupBy("sucursal_id").agg(total("total").alias("ventas_totales"))
    return totals.orderBy(desc("ventas_totales"), "sucursal_id")


def recent_customer_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer: int = WALK_IN_CUSTOMER,
    since: date = date(2024, 1, 1),
    newest: int = 100,
) -> DataFrame:
    """Return a customer's latest sales from both the unpartitioned table and their bucket of the hybrid table."""
    flat_sales = read_table(spark, data_dir, "ventas")
    sources = {
        FLAT_TABLE: flat_sales.filter(
            (col("cliente_id") == customer) & (col("fecha_venta") >= since)
        ),
        HYBRID_TABLE: get_or_create_sales_copy(
            spark, data_dir, output_dir, HYBRID_TABLE, CUSTOMER_BUCKETS
        ).scan(since, key=customer),
    }
    sort_order = newest_first("fecha_venta", "id")
    return union_all(
        top_n(sales, sort_order, newest, "posicion").select(
            lit(name).alias("tabla"), "posicion", *flat_sales.columns
        )
        for name, sales in sources.items()
    )


def lookup_product_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    products: tuple[int, ...] = (1, 2, 3),
) -> DataFrame:
    """Return all sales of the given products from yearly partitions clustered by product for data skipping."""
    table = get_or_create_sales_copy(
        spark, data_dir, output_dir, BY_PRODUCT_TABLE, PRODUCT_LOOKUP
    )
    return (
        table.scan()
        .filter(col("producto_id").isin(list(products)))
        .select(*get_column_names("ventas"))
    )
