"""Reports over the full unpartitioned sales table."""

import operator
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    floor,
    grouping_id,
    lag,
    lit,
    make_date,
    trunc,
    try_divide,
    xxhash64,
    year,
)

from quipuline.functions.money import TOTAL_TYPE, total
from quipuline.operators.hot_groups import find_hot_key_hashes, sample_group_sizes
from quipuline.operators.relational import top_n_per_group, newest_first
from quipuline.settings import BUSINESS_DAY
from quipuline.sources.tables import read_table, read_tables

ROLLUP_LEVELS = ["anio", "sucursal_id", "categoria"]
FIRST_AT_LEVEL = [f"first_at_{level}" for level in range(len(ROLLUP_LEVELS) + 1)]


def _flag_first_purchases(sales: DataFrame) -> DataFrame:
    """Flag one sale per customer and group at each rollup level. ``cliente_id`` must not be null."""
    customer_window = Window.partitionBy("cliente_id").orderBy(*ROLLUP_LEVELS)
    key_changes = (
        ~lag(key).over(customer_window).eqNullSafe(col(key))
        for key in ["cliente_id", *ROLLUP_LEVELS]
    )
    return sales.withColumns(
        dict(zip(FIRST_AT_LEVEL, accumulate(key_changes, operator.or_)))
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sale counts, units, totals and exact distinct customers by year, branch and category.

    ``nivel`` is the number of grouping columns for the row: 3 down to 0 for the grand total.

    A distinct count would shuffle every sale once per level. Instead, a single shuffle by customer flags each
    customer's first sale in a group, and the flags are summed. Hot keys (customers with too many sales for one
    task) skip that shuffle and use a distinct count. The choice of hot keys affects only execution, not the result.
    """
    sales, products = read_tables(spark, data_dir, "ventas", "productos")
    enriched = sales.join(products, "producto_id", "left").withColumn(
        "anio", year("fecha_venta")
    )
    is_hot_key = xxhash64("cliente_id").isin(
        find_hot_key_hashes(sample_group_sizes(sales), "cliente_id")
    )
    is_hot_or_null = is_hot_key | col("cliente_id").isNull()
    flagged = _flag_first_purchases(enriched.filter(~is_hot_or_null))
    unflagged = enriched.filter(is_hot_or_null).withColumn(
        "hot_buyer", col("cliente_id")
    )
    pre_aggregated = (
        flagged.unionByName(unflagged, allowMissingColumns=True)
        .groupBy(*ROLLUP_LEVELS, "hot_buyer")
        .agg(
            count("*").alias("registros"),
            F.sum("cantidad").alias("unidades"),
            total("total").alias("total"),
            *(count_if(flag).alias(flag) for flag in FIRST_AT_LEVEL),
        )
    )
    level = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    measures = {
        "registros": F.sum("registros"),
        "unidades": F.sum("unidades"),
        "total": total("total"),
        "clientes_unicos": array(*map(F.sum, FIRST_AT_LEVEL))[level]
        + count_distinct("hot_buyer"),
    }
    rollup = pre_aggregated.rollup(*ROLLUP_LEVELS).agg(
        level.alias("nivel"), *(m.alias(name) for name, m in measures.items())
    )
    return rollup.select("nivel", *ROLLUP_LEVELS, *measures)


def recent_sales_all_customers(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    newest: int = 100,
) -> DataFrame:
    """Return each customer's latest sales since a date, ranked most recent first."""
    sales = read_table(spark, data_dir, "ventas").filter(col("fecha_venta") >= since)
    latest_sales = top_n_per_group(
        sales, ["cliente_id"], newest_first("fecha_venta", "id"), newest, "posicion"
    )
    return latest_sales.select(
        "cliente_id", "posicion", "id", "fecha_venta", "producto_id", "total"
    )


def sales_calendar(
    spark: SparkSession,
    data_dir: str,
    keep_months: int = 24,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Return each sale's month, age and recording lag in days, and the retention expiry date for its year."""
    sale_date = col("fecha_venta")
    month_start = trunc(sale_date, "month")
    next_year_start = make_date(year(sale_date) + 1, lit(1), lit(1))
    return read_table(spark, data_dir, "ventas").select(
        "id",
        month_start.alias("mes"),
        date_sub(add_months(month_start, 1), 1).alias("fin_de_mes"),
        datediff(lit(as_of), sale_date).alias("dias_antiguedad"),
        datediff(col("created_at").cast("date"), sale_date).alias("dias_retraso"),
        add_months(next_year_start, keep_months).alias("caduca"),
    )


def sale_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's list amount, implied discount, and the number of whole units its total covers."""
    list_amount = col("cantidad") * col("precio_unitario")
    discount = list_amount - col("total")
    discount_pct = F.round(try_divide(discount * 100, list_amount), 2)
    return read_table(spark, data_dir, "ventas").select(
        "id",
        list_amount.cast(TOTAL_TYPE).alias("importe_lista"),
        discount.cast(TOTAL_TYPE).alias("descuento"),
        coalesce(discount_pct, lit(0)).cast(TOTAL_TYPE).alias("porcentaje"),
        floor(try_divide("total", "precio_unitario"))
        .cast("bigint")
        .alias("unidades_pagadas"),
    )
