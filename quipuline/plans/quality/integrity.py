"""Post-load constraint checks for the declared tables. A valid table produces no rows.

Redelivered transfer requests are reported once. They are deduplicated after the check's filter,
so the tables are scanned without a shuffle and only the violations are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from quipuline.functions.money import AMOUNT_TYPE
from quipuline.operators import checks
from quipuline.operators.relational import union_all
from quipuline.sources.schemas import FOREIGN_KEYS, MAX_COLUMN_LENGTHS, get_key_column
from quipuline.sources.tables import read_table

# Columns that may not be null.
REQUIRED_COLUMNS = {
    "clientes": ["nombre", "email"],
    "productos": ["nombre_producto", "precio", "stock"],
    "detalle_pedidos": ["cantidad", "precio_unitario"],
    "solicitudes": ["monto"],
}
# Keys that must be unique.
UNIQUE_KEYS = {
    "clientes": ["email"],
    "cuentas": ["id"],
    "solicitudes": ["seq"],
    "transacciones_log": ["transaccion_id", "tipo_operacion"],
    "saga_pasos": ["orden_id", "numero_paso"],
}
# Value rules by name: table, column and condition.
VALUE_RULES = {
    "saldo_positivo": ("cuentas", "saldo", "saldo >= 0"),
    "stock_no_negativo": ("productos", "stock", "stock >= 0"),
    "monto_positivo": ("solicitudes", "monto", "monto > 0"),
}
AT_LEAST_ONCE_TABLES = {"solicitudes", "clientes_entrada"}


def _format_findings(table: str, violations: DataFrame) -> DataFrame:
    """Add the table name to violations, rename the key to ``clave``, and deduplicate for at-least-once tables."""
    formatted = violations.select(lit(table).alias("tabla"), "*").withColumnRenamed(
        get_key_column(table), "clave"
    )
    return formatted.distinct() if table in AT_LEAST_ONCE_TABLES else formatted


def _as_string(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string")


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null in a required column."""
    return union_all(
        _format_findings(
            table,
            checks.check_not_null(
                read_table(spark, data_dir, table), get_key_column(table), columns
            ),
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings and amounts that exceed their column width, with the actual width and the limit."""
    return union_all(
        _format_findings(
            table,
            checks.check_width(
                read_table(spark, data_dir, table), get_key_column(table), limits
            ),
        )
        for table, limits in MAX_COLUMN_LENGTHS.items()
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative balances, negative stock and non-positive transfer amounts."""

    def find_violations(
        rule: str, table: str, column: str, condition: str
    ) -> DataFrame:
        values = read_table(spark, data_dir, table).select(
            get_key_column(table), column
        )
        violations = _format_findings(
            table, checks.check_rules(values, {rule: expr(condition)})
        )
        return violations.select(
            "regla",
            _as_string("clave").alias("clave"),
            col(column).cast(AMOUNT_TYPE).alias("valor"),
        )

    return union_all(
        find_violations(rule, *definition) for rule, definition in VALUE_RULES.items()
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values of each unique key, with their row counts."""

    def find_duplicates(
        table: str, first_column: str, second_column: str | None = None
    ) -> DataFrame:
        duplicates = checks.check_unique(
            read_table(spark, data_dir, table), UNIQUE_KEYS[table]
        )
        key_columns = [
            _as_string(first_column).alias("clave_1"),
            _as_string(second_column).alias("clave_2"),
        ]
        return duplicates.select(lit(table).alias("tabla"), *key_columns, "filas")

    return union_all(
        find_duplicates(table, *columns) for table, columns in UNIQUE_KEYS.items()
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan rows for every foreign key in the retail, ledger and saga tables."""

    def find_orphans(child: str, parent: str, columns: dict[str, str]) -> DataFrame:
        orphans = checks.check_foreign_key(
            read_table(spark, data_dir, child),
            read_table(spark, data_dir, parent),
            columns,
        )
        column = next(iter(columns))
        return orphans.select(
            lit(f"{child}.{column}").alias("regla"),
            _as_string("sucursal" if "sucursal" in columns else None).alias("sucursal"),
            col(get_key_column(child)).alias("clave"),
            _as_string(column).alias("valor"),
        )

    return union_all(
        find_orphans(child, parent, columns)
        for child, parents in FOREIGN_KEYS.items()
        for parent, columns in parents.items()
    )
