"""Journals of money movements and saga events, each with increasing entry IDs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from quipuline.functions.money import is_positive
from quipuline.functions.text import case_when
from quipuline.functions.times import timestamp_ntz_literal
from quipuline.operators.changes import append_rows
from quipuline.operators.running import add_row_numbers
from quipuline.plans.bank import ledger, terms
from quipuline.plans.bank.ledger import ACCOUNTS, LOG
from quipuline.plans.bank.requests import with_accounts
from quipuline.plans.bank.saga_tables import (
    ALL_STEPS,
    EVENTS,
    ORDERS,
    STEPS,
    with_payload,
)
from quipuline.sources.outputs import (
    REASON_COLUMN,
    OutputFolder,
    Publication,
    quarantine_table_name,
)
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import create_literal_table

MOVEMENTS = "movimientos"
SCHEMAS = {
    MOVEMENTS: """id bigint, fuente string, referencia string, cuenta_origen string, cuenta_destino string,
        monto decimal(15,2), tipo_operacion string, descripcion string, fecha_hora timestamp_ntz, estado string""",
    EVENTS: """id bigint, orden_id string, numero_evento int, tipo_evento string, descripcion string,
        timestamp_evento timestamp_ntz, causa string, recuperacion boolean""",
}
DEFAULTS = {
    MOVEMENTS: {
        "tipo_operacion": terms.TRANSFER,
        "descripcion": terms.TRANSFER_DESCRIPTION,
        "estado": terms.COMPLETED,
    },
    EVENTS: {"recuperacion": False},
}
# Movement sources: a posted request, a two-phase transfer or a saga.
FROM_REQUEST = "SOLICITUD"
FROM_TWO_PHASE = "2PC"
FROM_SAGA = "SAGA"
CONSOLIDATED_AMOUNT = "decimal(12,2)"
CONSOLIDATED_AMOUNT_LIMIT = 10**10


def append_entries(
    out: Publication,
    journal: str,
    entries: DataFrame,
    order_by: list[Column | str] | None = None,
) -> None:
    """Append entries with IDs above the current maximum: consecutive if ``order_by`` is set, else with gaps and no shuffle."""
    max_id = ledger.get_max_id(out.get(journal))
    entries_with_ids = (
        add_row_numbers(entries, order_by, "id", max_id)
        if order_by
        else ledger.with_new_ids(entries, max_id)
    )
    out.append(
        journal,
        append_rows(
            create_literal_table(out.spark, [], SCHEMAS[journal]),
            entries_with_ids,
            DEFAULTS[journal],
        ),
    )


def _filter_new_entries(
    out: Publication, journal: str, entries: DataFrame, key_cols: list[str]
) -> DataFrame:
    return (
        entries.join(out.read(journal), key_cols, "left_anti")
        if out.has(journal)
        else entries
    )


def rebuild_saga_events(steps: DataFrame) -> DataFrame:
    """Reconstruct saga events from stored steps, using only the latest record of each step."""
    record = struct(
        "id", "estado", "error_mensaje", "timestamp_ejecucion", "timestamp_compensacion"
    )
    latest_records = (
        F.max(when(col("numero_paso") == step, record)).alias(f"step_{step}")
        for step in ALL_STEPS
    )

    def build_event(
        event_type: str, description: Column | str, timestamp: Column
    ) -> Column:
        fields = {
            "tipo_evento": event_type,
            "descripcion": description,
            "timestamp_evento": timestamp,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def build_step_event(step_number: int) -> Column:
        step = col(f"step_{step_number}")
        is_executed = step["estado"].isin(terms.STEP_EXECUTED, terms.STEP_COMPENSATED)
        is_failed = (step["estado"] == terms.STEP_FAILED) & lit(
            step_number != terms.DEBIT_STEP
        )
        error_message = concat(lit(f"Paso {step_number}: "), step["error_mensaje"])
        return when(
            is_executed,
            build_event(
                terms.EVENT_DONE,
                terms.STEP_EVENTS[step_number],
                step["timestamp_ejecucion"],
            ),
        ).when(
            is_failed,
            build_event(terms.EVENT_FAILED, error_message, step["timestamp_ejecucion"]),
        )

    release_event = build_event(
        terms.EVENT_COMPENSATED,
        terms.RELEASE_EVENT,
        col("step_1.timestamp_compensacion"),
    )
    event_array = array(
        *map(build_step_event, ALL_STEPS),
        when(col("step_1.estado") == terms.STEP_COMPENSATED, release_event),
    )
    events = (
        steps.groupBy("orden_id")
        .agg(*latest_records)
        .select("orden_id", posexplode(array_compact(event_array)))
    )
    return events.select("orden_id", (col("pos") + 1).alias("numero_evento"), "col.*")


def append_recovery_events(
    out: Publication, events: DataFrame, steps: DataFrame, as_of: date
) -> None:
    """Append one event per recovered saga, numbered after the events derived from its pre-recovery ``steps``."""
    prior_events = rebuild_saga_events(steps.join(events, "orden_id", "left_semi"))
    next_event_numbers = prior_events.groupBy("orden_id").agg(
        (F.max("numero_evento") + 1).alias("numero_evento")
    )
    numbered_events = events.join(next_event_numbers, "orden_id", "left").fillna(
        1, "numero_evento"
    )
    recovery_events = numbered_events.withColumns(
        {"timestamp_evento": timestamp_ntz_literal(as_of), "recuperacion": lit(True)}
    )
    append_entries(out, EVENTS, recovery_events, ["orden_id"])


def backfill_saga_journal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing journal events from the steps of stored sagas and return the journal.

    New IDs are consecutive and ordered by event timestamp, nulls last. The job is idempotent.
    """
    folder = OutputFolder(spark, output_dir)
    orders, steps = ledger.read_current_tables(folder, data_dir, ORDERS, STEPS)
    events = rebuild_saga_events(steps).join(orders, "orden_id", "left_semi")
    key_cols = ["orden_id", "numero_evento"]
    with folder.publish() as out:
        order_by = [asc_nulls_last("timestamp_evento"), *key_cols]
        append_entries(
            out, EVENTS, _filter_new_entries(out, EVENTS, events, key_cols), order_by
        )
    return folder.read(EVENTS).drop("causa", "recuperacion")


def _extract_committed_transfers(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate each transaction's committed legs into a transfer, setting ``motivo`` unless they are one balanced pair."""

    def get_leg_value(operation_type: str, column: str) -> Column:
        return F.max(when(col("tipo_operacion") == operation_type, col(column)))

    account_numbers = accounts.select(
        "sucursal", col("id").alias("cuenta_id"), "numero_cuenta"
    )
    legs = log.filter(col("estado") == terms.LEG_COMMITTED).join(
        account_numbers, ["sucursal", "cuenta_id"], "left"
    )
    is_paired = (count("*") == 2) & (
        get_leg_value(terms.DEBIT, "monto") == get_leg_value(terms.CREDIT, "monto")
    )
    return legs.groupBy(col("transaccion_id").alias("referencia")).agg(
        get_leg_value(terms.DEBIT, "numero_cuenta").alias("cuenta_origen"),
        get_leg_value(terms.CREDIT, "numero_cuenta").alias("cuenta_destino"),
        F.max("monto").alias("monto"),
        F.max("timestamp_final").alias("fecha_hora"),
        lit(FROM_TWO_PHASE).alias("fuente"),
        when(~is_paired.eqNullSafe(True), "OPERACIONES_SIN_PAREJA").alias(
            REASON_COLUMN
        ),
    )


def _extract_saga_transfers(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one transfer per completed saga, with unknown accounts set to null."""
    sagas = with_accounts(
        with_payload(orders.filter(col("estado") == terms.SAGA_COMPLETED)), accounts
    )
    account_exists = {
        f"cuenta_{side}": col(f"id_{side}").isNotNull()
        for side in ("origen", "destino")
    }
    return sagas.select(
        col("orden_id").alias("referencia"),
        *(
            when(exists, col(name)).alias(name)
            for name, exists in account_exists.items()
        ),
        "monto",
        col("timestamp_final").alias("fecha_hora"),
        lit(FROM_SAGA).alias("fuente"),
    )


def consolidate_movements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append committed two-phase transfers and completed sagas to the movements journal and return them.

    New IDs are consecutive and ordered by transfer timestamp, nulls last. The job is idempotent. Transfers
    with unpaired legs, an unknown account or an invalid amount are quarantined with a rejection reason.
    """
    folder = OutputFolder(spark, output_dir)
    key_cols = ["fuente", "referencia"]
    log, orders, accounts = ledger.read_current_tables(
        folder, data_dir, LOG, ORDERS, ACCOUNTS
    )
    is_valid_amount = is_positive(col("monto")) & (
        col("monto") < CONSOLIDATED_AMOUNT_LIMIT
    )
    rejection_rules = [
        (col("cuenta_origen").isNull(), terms.UNKNOWN_ORIGIN),
        (col("cuenta_destino").isNull(), terms.UNKNOWN_DESTINATION),
        (~is_valid_amount, terms.INVALID_AMOUNT),
    ]
    transfers = _extract_committed_transfers(log, accounts).unionByName(
        _extract_saga_transfers(orders, accounts), allowMissingColumns=True
    )
    with folder.publish() as out:
        validated = materialize(
            transfers.withColumn(
                REASON_COLUMN, coalesce(REASON_COLUMN, case_when(rejection_rules))
            ),
            "movements",
        )
        out.replace(
            quarantine_table_name(MOVEMENTS),
            validated.filter(col(REASON_COLUMN).isNotNull()),
        )
        new_entries = _filter_new_entries(
            out,
            MOVEMENTS,
            validated.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN),
            key_cols,
        )
        append_entries(
            out, MOVEMENTS, new_entries, [asc_nulls_last("fecha_hora"), *key_cols]
        )
    consolidated = folder.read(MOVEMENTS).filter(col("fuente") != FROM_REQUEST)
    return consolidated.withColumn("monto", col("monto").cast(CONSOLIDATED_AMOUNT))
