"""Account snapshots: bulk balance updates, integrity checks and resuming from stored state.

Each output folder holds one ledger. A job that posts a batch starts from the folder's accounts and skips
requests already processed there by any job, so no request is applied twice. The ledger's history is
the union of its stored rows and the source rows in the data directory.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from quipuline.functions.money import TOTAL_TYPE
from quipuline.functions.times import timestamp_ntz_literal
from quipuline.operators.changes import apply_deltas, update_where
from quipuline.operators.checks import IntegrityError
from quipuline.operators.relational import join_null_safe, union_all
from quipuline.plans.bank import terms
from quipuline.plans.bank.saga_tables import ORDERS, STEPS
from quipuline.sources.outputs import OutputFolder, Publication
from quipuline.sources.schemas import get_column_names
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import has_table, read_table

ACCOUNTS = "cuentas"
LOG = "transacciones_log"
CONTROL = "control_2pc"
# Join keys that match a source history row to its stored copy, which may have been updated since.
HISTORY_KEYS = {
    LOG: ["transaccion_id", "sucursal", "id"],
    CONTROL: ["transaccion_id", "sucursal"],
    ORDERS: ["orden_id"],
    STEPS: ["orden_id", "id"],
}
# Jobs that only compute a batch's balances write to this table and leave the ledger unchanged.
ACCOUNTS_AFTER_BATCH = "cuentas_tras_lote"

# Each posting strategy records its results in a separate table, keyed by ``seq``.
POSTING_RESULTS = "resultados_transferencias"
SERIAL_POSTING_RESULTS = "resultados_en_serie"
RETRY_RESULTS = "resultados_reintentos"
SETTLEMENT_RESULTS = "resultados_liquidacion"
PREPARED = "resultados_preparacion"
SAGA_RESULTS = "resultados_sagas"
# Metadata flag that is true from a batch's prepare phase until the commit phase has applied its debits.
FUNDS_RESERVED = "funds reserved"

# A snapshot has the schema's columns plus audit columns recording how the job changed each account.
SNAPSHOT_COLUMNS = [
    *get_column_names(ACCOUNTS),
    "saldo_inicial",
    "debitado",
    "acreditado",
    "aplicadas",
]


def read_optional_table(
    folder: OutputFolder, data_dir: str, table: str
) -> DataFrame | None:
    return (
        read_table(folder.spark, data_dir, table)
        if has_table(folder.spark, data_dir, table)
        else None
    )


def read_current_tables(
    folder: OutputFolder, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read the latest tables from the output folder, adding source history rows that are not stored yet."""

    def read_current_table(table: str) -> DataFrame:
        if not folder.has(table):
            return read_table(folder.spark, data_dir, table)
        stored = folder.read(table).select(*get_column_names(table))
        if (
            table == ACCOUNTS
            or (source := read_optional_table(folder, data_dir, table)) is None
        ):
            return stored
        return stored.unionByName(
            join_null_safe(source, stored, HISTORY_KEYS[table], "left_anti")
        )

    return [read_current_table(table) for table in tables]


def resume_batch(
    folder: OutputFolder, requests: DataFrame, accounts: DataFrame, retry: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the unprocessed requests and the starting account snapshot.

    If ``retry`` is set, postings that failed with insufficient funds are treated as unprocessed.
    """
    posting_tables = (POSTING_RESULTS, SERIAL_POSTING_RESULTS, RETRY_RESULTS)
    for table in filter(
        folder.has, (*posting_tables, SETTLEMENT_RESULTS, PREPARED, SAGA_RESULTS)
    ):
        is_final = (
            col("resultado") != terms.INSUFFICIENT_FUNDS
            if retry and table in posting_tables
            else lit(True)
        )
        requests = undecided(requests, folder.read(table).filter(is_final))
    if folder.notes.get(FUNDS_RESERVED) and not requests.isEmpty():
        raise IntegrityError(
            "A prepared batch has reserved funds; confirm or recover it before the next batch"
        )
    return requests, folder.read_or(ACCOUNTS, accounts)


def undecided(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return requests with no outcome. Filtering on the batch's minimum ``seq`` avoids reading most outcomes."""
    min_seq = requests.agg(F.min("seq")).first()[0]
    recent_outcomes = outcomes.filter(col("seq") >= lit(min_seq))
    return materialize(requests.join(recent_outcomes, "seq", "left_anti"), "undecided")


def get_max_id(*tables: DataFrame | None) -> int:
    """Return the maximum ``id`` across the tables that exist, or 0 if there are no IDs."""
    id_dfs = [table.select("id") for table in tables if table is not None]
    return (union_all(id_dfs).agg(F.max("id")).first()[0] or 0) if id_dfs else 0


def with_new_ids(df: DataFrame, max_id: int) -> DataFrame:
    """Assign each row an ``id`` above ``max_id``. Allowing gaps in the IDs avoids a shuffle."""
    return df.select((monotonically_increasing_id() + max_id + 1).alias("id"), "*")


def apply_legs(accounts: DataFrame, legs: DataFrame) -> DataFrame:
    """Add each leg's signed ``delta`` to its account balance, using the leg's other columns as join keys.

    ``aplicadas`` counts all of an account's legs, and ``debitos`` counts its debit legs.
    """
    join_keys = legs.drop("delta").columns
    updated_accounts = apply_deltas(
        accounts.withColumn("saldo_inicial", col("saldo")), legs, join_keys, "saldo"
    )
    column_renames = {
        "taken": "debitado",
        "added": "acreditado",
        "deltas": "aplicadas",
        "takings": "debitos",
    }
    amount_casts = {
        name: col(name).cast(TOTAL_TYPE) for name in ("saldo", "debitado", "acreditado")
    }
    return updated_accounts.withColumnsRenamed(column_renames).withColumns(
        {**amount_casts, "version": col("version").cast("bigint")}
    )


def apply_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Debit the origin and credit the destination of every transfer."""
    account_deltas = [
        ("cuenta_origen", -col("monto")),
        ("cuenta_destino", col("monto")),
    ]
    legs = (
        struct(col(account_col).alias("numero_cuenta"), delta.alias("delta"))
        for account_col, delta in account_deltas
    )
    return apply_legs(accounts, transfers.select(inline(array(*legs))))


def bump_account_versions(
    accounts: DataFrame, change_count: Column, as_of: date
) -> DataFrame:
    """Increment each changed account's version by ``change_count`` and set its last-modified timestamp."""
    updates = {
        "version": col("version") + change_count,
        "ultima_modificacion": timestamp_ntz_literal(as_of),
    }
    return update_where(accounts, change_count > 0, updates)


def write_accounts(
    out: Publication, accounts: DataFrame, table: str = ACCOUNTS
) -> None:
    """Write an account snapshot partitioned by branch (``sede=<branch>``)."""
    out.replace(
        table,
        accounts.select(*SNAPSHOT_COLUMNS, col("sucursal").alias("sede")),
        partition_by=["sede"],
    )


def write_validated_accounts(
    out: Publication, accounts: DataFrame, table: str = ACCOUNTS
) -> None:
    """Write a snapshot, aborting publication if the batch changes the total balance or overdraws an account."""
    write_accounts(out, accounts, table)
    delta = col("saldo") - col("saldo_inicial")
    net_change, overdrawn_count = (
        out.read(table)
        .agg(F.sum(delta), count_if((col("saldo") < 0) & (delta < 0)))
        .first()
    )
    if net_change or overdrawn_count:
        raise IntegrityError(
            f"The batch would change the money held by {net_change} and overdraw {overdrawn_count} accounts"
        )


def save_batch_balances(folder: OutputFolder, accounts: DataFrame) -> DataFrame:
    """Publish a validated snapshot without modifying the ledger, and return the stored table."""
    with folder.publish() as out:
        write_validated_accounts(out, accounts, ACCOUNTS_AFTER_BATCH)
    return folder.read(ACCOUNTS_AFTER_BATCH)
