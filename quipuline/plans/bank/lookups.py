"""Teller lookups for available balances and transaction status."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from quipuline.functions.money import TOTAL_TYPE, coalesce_to_zero
from quipuline.plans.bank import ledger, terms
from quipuline.plans.bank.ledger import ACCOUNTS, CONTROL, LOG
from quipuline.plans.bank.saga_tables import (
    ORDERS,
    STEPS,
    is_step_executed,
    summarize_step_progress,
    with_payload,
)
from quipuline.sources.clustering import bloom_filter_options, cluster_by_columns
from quipuline.sources.outputs import OutputFolder

LOG_BY_TRANSACTION = f"{LOG}_por_transaccion"
CONTROL_BY_TRANSACTION = f"{CONTROL}_por_transaccion"
# Metadata key for the fingerprint of the sources used to build the two sorted copies.
SOURCES_NOTE = "sources laid out by transaction"


def available_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's balance minus the funds reserved by prepared debits and stalled sagas.

    ``por_acreditar`` is the total of prepared credits. If ``output_dir`` holds a ledger, its postings are included.
    """
    folder = OutputFolder(spark, output_dir)
    accounts, log, orders, steps = ledger.read_current_tables(
        folder, data_dir, ACCOUNTS, LOG, ORDERS, STEPS
    )

    def sum_amounts(operation_type: str) -> Column:
        return F.sum(when(col("tipo_operacion") == operation_type, col("monto")))

    prepared_legs = log.filter(
        (col("estado") == terms.LEG_PREPARED) & (col("monto") > 0)
    )
    prepared_totals = prepared_legs.groupBy(
        "sucursal", col("cuenta_id").alias("id")
    ).agg(
        sum_amounts(terms.DEBIT).alias("retenido_2pc"),
        sum_amounts(terms.CREDIT).alias("por_acreditar"),
    )
    open_reservations = summarize_step_progress(steps).filter(
        is_step_executed(terms.RESERVE_STEP) & ~is_step_executed(terms.DEBIT_STEP)
    )
    sagas = with_payload(
        orders.select("orden_id", "datos").join(open_reservations, "orden_id")
    )
    reserved_amount = F.sum(when(col("monto") > 0, col("monto"))).alias(
        "retenido_sagas"
    )
    saga_totals = sagas.groupBy(col("cuenta_origen").alias("numero_cuenta")).agg(
        reserved_amount
    )

    available = col("saldo") - zeroifnull("retenido_2pc") - zeroifnull("retenido_sagas")
    total_cols = (
        coalesce_to_zero(name).alias(name)
        for name in ("retenido_2pc", "retenido_sagas", "por_acreditar")
    )
    accounts_with_holds = accounts.join(
        prepared_totals, ["sucursal", "id"], "left"
    ).join(saga_totals, "numero_cuenta", "left")
    return accounts_with_holds.select(
        "numero_cuenta",
        "saldo",
        *total_cols,
        available.cast(TOTAL_TYPE).alias("disponible"),
    )


def _load_sorted_by_transaction(folder: OutputFolder, data_dir: str) -> list[DataFrame]:
    """Load the log and control tables sorted by transaction, rebuilding them if source paths or row counts changed."""
    log, control = ledger.read_current_tables(folder, data_dir, LOG, CONTROL)
    source_tables = (
        ledger.read_optional_table(folder, data_dir, table) for table in (LOG, CONTROL)
    )
    paths_hash = sha256(
        repr(sorted([*log.inputFiles(), *control.inputFiles()])).encode()
    ).hexdigest()
    fingerprint = [
        paths_hash,
        *(table.count() for table in source_tables if table is not None),
    ]
    if folder.notes.get(SOURCES_NOTE) != fingerprint:
        with folder.publish() as out:
            sorted_log = cluster_by_columns(log, ["transaccion_id", "sucursal", "id"])
            out.replace(
                LOG_BY_TRANSACTION, sorted_log, **bloom_filter_options(["cuenta_id"])
            )
            out.replace(
                CONTROL_BY_TRANSACTION,
                cluster_by_columns(control, ["transaccion_id", "sucursal"]),
            )
            out.notes[SOURCES_NOTE] = fingerprint
    return [folder.read(LOG_BY_TRANSACTION), folder.read(CONTROL_BY_TRANSACTION)]


def lookup_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    accounts: tuple[str, ...] = ("LM-0000000001", "CZ-0000000001"),
    transactions: tuple[str, ...] | None = None,
) -> DataFrame:
    """Look up transactions by ID or account, returning each leg with its account and control row.

    ``transactions`` defaults to the highest transaction ID in the control table. Control rows with no leg in their
    branch, and requested accounts with no legs, are returned with a null ``id``. The query reads copies sorted
    by transaction, so a lookup by ID skips nearly all of the data.
    """
    folder = OutputFolder(spark, output_dir)
    log, control = _load_sorted_by_transaction(folder, data_dir)
    if transactions is None:
        transactions = [
            max_id
            for max_id in control.agg(F.max("transaccion_id")).first()
            if max_id is not None
        ]
    [account_details] = ledger.read_current_tables(folder, data_dir, ACCOUNTS)
    account_details = account_details.select(
        "sucursal", col("id").alias("cuenta_id"), "numero_cuenta", "titular", "saldo"
    )
    requested_accounts = account_details.filter(
        col("numero_cuenta").isin(list(accounts))
    )
    account_key = ["sucursal", "cuenta_id"]
    requested_ids = [
        row["cuenta_id"] for row in requested_accounts.select("cuenta_id").collect()
    ]
    account_legs = log.filter(col("cuenta_id").isin(requested_ids)).join(
        requested_accounts, account_key, "left_semi"
    )

    def filter_transactions(df: DataFrame) -> DataFrame:
        is_requested_id = col("transaccion_id").isin(list(transactions))
        account_matches = df.filter(~is_requested_id).join(
            account_legs.select("transaccion_id").distinct(), "transaccion_id"
        )
        return df.filter(is_requested_id).unionByName(account_matches)

    control_cols = ["estado_global", "votos_commit", "votos_abort"]
    legs = (
        filter_transactions(log)
        .join(account_details, account_key, "left")
        .join(filter_transactions(control), ["transaccion_id", "sucursal"], "full")
    )
    output_cols = [
        "transaccion_id",
        "sucursal",
        "id",
        "tipo_operacion",
        "monto",
        "estado",
        *account_details.columns[2:],
        *control_cols,
    ]
    unmatched_accounts = requested_accounts.join(
        account_legs.select(*account_key).distinct(), account_key, "left_anti"
    ).drop("cuenta_id")
    return legs.select(*output_cols).unionByName(
        unmatched_accounts, allowMissingColumns=True
    )
