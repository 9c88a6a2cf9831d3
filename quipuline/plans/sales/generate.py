"""Synthetic sales data for load tests.

Each random value is a hash of the seed, row id and column name, so the output is deterministic
regardless of partitioning or task retries.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_add, lit, rint, shiftrightunsigned, xxhash64

from quipuline.functions.money import from_cents
from quipuline.functions.times import timestamp_ntz_literal
from quipuline.settings import BUSINESS_DAY
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.tables import ROW_NUMBER_COLUMN, generate_table, read_table

# Inclusive bounds for the generated values.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2024, 12, 31)
INTEGER_RANGES = {
    "cliente_id": (1, 10_001),
    "producto_id": (1, 5_001),
    "cantidad": (1, 11),
    "sucursal_id": (1, 51),
    "vendedor_id": (1, 201),
}
PRICE_CENTS_RANGE = (10_00, 1_010_00)
TOTAL_FACTOR_RANGE = (1, 11)


def make_sales(
    spark: SparkSession, rows: int, seed: int, as_of: date = BUSINESS_DAY
) -> DataFrame:
    """Generate sales with ids 1 to ``rows`` from rounded uniform samples. The total is independent of the quantity."""

    def uniform(column: str, low: int, high: int) -> Column:
        bits = shiftrightunsigned(
            xxhash64(lit(f"{seed}/{column}"), ROW_NUMBER_COLUMN), 11
        )
        return low + bits / 2.0**53 * (high - low)

    def round_to_bigint(value: Column) -> Column:
        return rint(value).cast("bigint")

    day_offset = round_to_bigint(uniform("fecha_venta", 0, (LAST_DAY - FIRST_DAY).days))
    price_cents = round_to_bigint(uniform("precio_unitario", *PRICE_CENTS_RANGE))
    return generate_table(
        spark,
        "ventas",
        rows,
        fecha_venta=date_add(lit(FIRST_DAY), day_offset.cast("int")),
        precio_unitario=from_cents(price_cents),
        total=from_cents(
            round_to_bigint(price_cents * uniform("total", *TOTAL_FACTOR_RANGE))
        ),
        created_at=timestamp_ntz_literal(as_of),
        **{
            column: round_to_bigint(uniform(column, *bounds))
            for column, bounds in INTEGER_RANGES.items()
        },
    )


def write_random_sales(
    spark: SparkSession,
    output_dir: str | None = None,
    rows: int = 2_000_000,
    seed: int = 42,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Generate and write an unpartitioned table of random sales, reproducible from ``seed``."""
    return OutputFolder(spark, output_dir).save(
        "ventas", make_sales(spark, rows, seed, as_of)
    )


def generate_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate random sales with the same row count as the source table."""
    return write_random_sales(
        spark, output_dir, read_table(spark, data_dir, "ventas").count(), seed
    )
