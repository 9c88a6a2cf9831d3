"""Reports on the branches' transaction logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from quipuline.functions.money import TOTAL_TYPE, total
from quipuline.operators.relational import filter_like, top_n_per_group, newest_first
from quipuline.operators.running import running_totals
from quipuline.plans.bank import terms
from quipuline.plans.bank.ledger import LOG
from quipuline.plans.bank.transactions import is_monetary_leg, signed_amount
from quipuline.sources.tables import read_table, read_tables

# Account IDs are not unique across branches, so legs reference accounts by a composite key.
ACCOUNT_KEY = ["sucursal", "cuenta_id"]
SEARCH_PATTERNS = ("%SIN FONDOS%", "Env_o%lote_7", r"%2\%%")


def with_account_number(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``numero_cuenta`` to each leg, dropping legs with no matching account."""
    return legs.join(
        accounts.select("sucursal", col("id").alias("cuenta_id"), "numero_cuenta"),
        ACCOUNT_KEY,
    )


def latest_log_entries(
    spark: SparkSession, data_dir: str, newest: int = 5
) -> DataFrame:
    """Return the latest log entries for each branch."""
    detail_cols = [
        "id",
        "transaccion_id",
        "cuenta_id",
        "tipo_operacion",
        "monto",
        "estado",
        "timestamp_inicio",
    ]
    order_by = newest_first("timestamp_inicio", "id")
    latest = top_n_per_group(
        read_table(spark, data_dir, LOG), ["sucursal"], order_by, newest, "posicion"
    )
    return latest.select("sucursal", "posicion", *detail_cols)


def search_log_text(
    spark: SparkSession, data_dir: str, patterns: tuple[str, ...] = SEARCH_PATTERNS
) -> DataFrame:
    """Return one row per leg and ``LIKE`` pattern matching its description, with the 1-based pattern index."""
    matches = filter_like(
        read_table(spark, data_dir, LOG),
        "descripcion",
        dict(enumerate(patterns, 1)),
        "patron",
    )
    return matches.select("sucursal", "id", "patron", "transaccion_id", "descripcion")


def signed_balance(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = tuple(ACCOUNT_KEY)
) -> DataFrame:
    """Return credits minus debits over legs in any state, grouped by ``keys`` (the account by default)."""
    return (
        read_table(spark, data_dir, LOG)
        .groupBy(*keys)
        .agg(total(signed_amount()).alias("balance"))
    )


def reconcile_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's signed amount per branch, its net across branches, and whether it nets to zero."""
    branch_balances = signed_balance(spark, data_dir, ("transaccion_id", "sucursal"))
    # After aggregation, each transaction has one row per branch regardless of its leg count.
    net_amount = F.sum("balance").over(Window.partitionBy("transaccion_id"))
    return (
        branch_balances.withColumn("neto", net_amount)
        .withColumn("cuadra", col("neto").eqNullSafe(0))
        .withColumnRenamed("balance", "balance_transaccion")
    )


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's committed movements with chronological line numbers and a running net total."""
    accounts, log = read_tables(spark, data_dir, "cuentas", LOG)
    committed = log.filter(
        (col("estado") == terms.LEG_COMMITTED)
        & is_monetary_leg()
        & col("cuenta_id").isNotNull()
    )
    movements = with_account_number(committed, accounts).select(
        *ACCOUNT_KEY,
        "numero_cuenta",
        "id",
        "transaccion_id",
        "timestamp_inicio",
        signed_amount().alias("importe")
    )
    order_by = [asc_nulls_last("timestamp_inicio"), "id"]
    totals = {"linea": lit(1), "acumulado": col("importe")}
    return running_totals(
        movements, ACCOUNT_KEY, order_by, totals, census=committed
    ).select(
        "numero_cuenta",
        "linea",
        "transaccion_id",
        "timestamp_inicio",
        "importe",
        col("acumulado").cast(TOTAL_TYPE),
    )


def interbranch_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily gross and net clearing amounts for each origin and destination branch pair.

    A transaction clears if its committed legs are exactly one debit with a non-null date and one credit
    for the same amount in another branch.
    """
    committed = read_table(spark, data_dir, LOG).filter(
        col("estado") == terms.LEG_COMMITTED
    )
    leg_struct = struct(
        "sucursal", "monto", col("timestamp_inicio").cast("date").alias("fecha")
    )
    leg_pairs = committed.groupBy("transaccion_id").agg(
        count("*").alias("legs"),
        F.max(when(col("tipo_operacion") == terms.DEBIT, leg_struct)).alias("debit"),
        F.max(when(col("tipo_operacion") == terms.CREDIT, leg_struct)).alias("credit"),
    )
    cleared = leg_pairs.filter(
        (col("legs") == 2)
        & (col("debit.sucursal") != col("credit.sucursal"))
        & (col("debit.monto") == col("credit.monto"))
        & col("debit.fecha").isNotNull()
    )
    daily_totals = cleared.groupBy(
        col("debit.fecha").alias("fecha"),
        col("debit.sucursal").alias("sucursal_origen"),
        col("credit.sucursal").alias("sucursal_destino"),
    ).agg(count("*").alias("transferencias"), total("debit.monto").alias("enviado"))

    branch_cols = ["sucursal_origen", "sucursal_destino"]
    pair_total = F.sum("enviado").over(
        Window.partitionBy("fecha", least(*branch_cols), greatest(*branch_cols))
    )
    return daily_totals.withColumn(
        "neto", (col("enviado") - (pair_total - col("enviado"))).cast(TOTAL_TYPE)
    )
