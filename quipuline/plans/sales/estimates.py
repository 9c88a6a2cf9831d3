"""Approximate statistics for the sales table, computed in a single pass that shuffles only fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    trunc,
    year,
)

from quipuline.functions.money import from_cents, to_cents
from quipuline.operators import sketches
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.tables import read_table

COUNTED_COLUMNS = (
    "id",
    "cliente_id",
    "producto_id",
    "vendedor_id",
    "total",
    "created_at",
)
AMOUNT_COLUMNS = ("total", "precio_unitario")
KEY_COLUMNS = ("cliente_id", "producto_id", "sucursal_id", "vendedor_id")


def approx_distinct_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: tuple[str, ...] = COUNTED_COLUMNS,
) -> DataFrame:
    """Write row, null and approximate distinct counts per column, by year and overall (null year)."""
    sales = read_table(spark, data_dir, "ventas").withColumn(
        "anio", year("fecha_venta")
    )
    estimates = sketches.estimate_distinct_counts(sales, columns, "anio")
    return OutputFolder(spark, output_dir).save("ventas_valores_distintos", estimates)


def approx_sales_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write approximate percentiles 0 to 100 for sale totals and unit prices."""
    cents = read_table(spark, data_dir, "ventas").select(
        *(to_cents(col(c)).alias(c) for c in AMOUNT_COLUMNS)
    )
    bounds = sketches.compute_histogram_bounds(
        cents, AMOUNT_COLUMNS, buckets=100
    ).select(
        "columna",
        col("posicion").alias("percentil"),
        "filas",
        from_cents(col("limite"), "decimal(18,2)").alias("limite"),
    )
    return OutputFolder(spark, output_dir).save("ventas_histograma", bounds)


def approx_most_common_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find key values that occur in at least ``share`` of the sales, to detect skew before choosing a layout."""
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "ventas"), KEY_COLUMNS, share
    )


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct customers per month and over a trailing 12-month window."""
    sales = read_table(spark, data_dir, "ventas").withColumn(
        "mes", trunc("fecha_venta", "month")
    )
    monthly_sketches = sketches.build_distinct_sketches(
        sales, ["cliente_id"], ["sucursal_id", "mes"]
    )
    trailing_window = (
        Window.partitionBy("sucursal_id")
        .orderBy(year("mes") * 12 + month("mes"))
        .rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "sucursal_id",
        "mes",
        col("filas").alias("registros"),
        hll_sketch_estimate("sketch").alias("clientes_mes"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "clientes_12_meses"
        ),
    )
