"""Recovery of interrupted sagas."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quipuline.functions.money import AMOUNT_TYPE, to_cents
from quipuline.functions.text import case_when
from quipuline.functions.times import timestamp_ntz_literal
from quipuline.operators.allocation import GRANTED, allocate_in_order
from quipuline.operators.changes import append_rows, update_where
from quipuline.plans.bank import compensation, journals, ledger, saga_tables, terms
from quipuline.plans.bank.requests import is_in_requested_branch, with_accounts
from quipuline.plans.bank.saga_tables import (
    ALL_STEPS,
    EVENTS,
    ORDERS,
    PAYLOAD_FIELDS,
    STEPS,
    is_step_executed,
)
from quipuline.plans.bank.sagas import STEP_NAMES, describe_step_action
from quipuline.plans.bank.terms import CREDIT_STEP, DEBIT_STEP, RESERVE_STEP
from quipuline.settings import BUSINESS_DAY
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.scratch import materialize, short_lived_scratch
from quipuline.sources.tables import read_tables


def _get_unfinished_sagas(orders: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the sagas that are not in a terminal state, with their payload and step progress."""
    is_finished = col("estado").isin(
        terms.SAGA_COMPLETED, terms.SAGA_FAILED, terms.SAGA_COMPENSATED
    )
    sagas = saga_tables.with_payload(
        orders.filter(col("estado").isNull() | ~is_finished)
    )
    return sagas.join(
        saga_tables.summarize_step_progress(steps), "orden_id", "left"
    ).fillna(False, "failed")


def _is_money_in_flight() -> Column:
    return is_step_executed(CREDIT_STEP) & ~is_step_executed(DEBIT_STEP)


def plan_saga_restarts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each unfinished saga's resume point and the amount credited but not yet debited.

    A saga with a failed step is compensated from its last executed step; any other resumes at its
    first unexecuted step. A saga with no remaining work is only closed.
    """
    last_executed_step = case_when(
        (is_step_executed(step), step) for step in reversed(ALL_STEPS)
    )
    first_pending_step = case_when(
        (~is_step_executed(step), step) for step in ALL_STEPS
    )
    next_step = when(col("failed"), last_executed_step).otherwise(first_pending_step)
    action = (
        when(next_step.isNull(), "CERRAR")
        .when(col("failed"), "COMPENSAR")
        .otherwise("EJECUTAR")
    )
    in_flight_amount = when(_is_money_in_flight(), col("monto")).otherwise(0)
    orders, steps = read_tables(spark, data_dir, ORDERS, STEPS)
    restarts = _get_unfinished_sagas(
        orders, steps.filter(col("numero_paso").isin(*ALL_STEPS))
    ).select(
        "orden_id",
        action.alias("accion"),
        next_step.alias("paso"),
        in_flight_amount.cast(AMOUNT_TYPE).alias("monto_en_vuelo"),
    )
    return OutputFolder(spark, output_dir).save("sagas_por_reanudar", restarts)


def _decide_debits(interrupted_sagas: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag a saga as ``paid`` if it credited a valid account and its origin's balance covers the amount."""
    pending_debits = materialize(
        with_accounts(interrupted_sagas.select("orden_id", *PAYLOAD_FIELDS), accounts),
        "owing",
    )
    amount = when((col("monto") > 0) & is_in_requested_branch(), to_cents(col("monto")))
    debits = allocate_in_order(
        pending_debits,
        "cuenta_origen",
        "orden_id",
        amount,
        to_cents(col("saldo_origen")),
    )
    return materialize(
        debits.select("orden_id", "cuenta_origen", "monto", col(GRANTED).alias("paid")),
        "debits",
    )


def _new_saga_state() -> Column:
    return when(col("paid"), terms.SAGA_COMPLETED).otherwise(terms.SAGA_COMPENSATING)


def _apply_debits_to_orders(
    orders: DataFrame, debits: DataFrame, as_of: date
) -> DataFrame:
    is_paid = col("paid")
    updates = {
        "estado": _new_saga_state(),
        "paso_actual": DEBIT_STEP,
        "timestamp_final": when(is_paid, timestamp_ntz_literal(as_of)),
    }
    return update_where(
        orders.join(debits, "orden_id", "left"), is_paid.isNotNull(), updates
    ).select(*orders.columns)


def _upsert_debit_steps(steps: DataFrame, debits: DataFrame, as_of: date) -> DataFrame:
    """Upsert debit outcomes into the steps: update each saga's latest step 3 record, or insert one if missing."""
    is_paid = col("paid")
    updates = {
        "estado": when(is_paid, terms.STEP_EXECUTED).otherwise(terms.STEP_FAILED),
        "accion_ejecutada": when(is_paid, describe_step_action(DEBIT_STEP)),
        "timestamp_ejecucion": timestamp_ntz_literal(as_of),
        "error_mensaje": when(
            ~is_paid, "el origen no cubre el monto, o falta una de las cuentas"
        ),
    }
    latest_step_ids = (
        steps.filter(col("numero_paso") == DEBIT_STEP)
        .groupBy("orden_id")
        .agg(F.max("id").alias("id"))
    )
    debits_with_ids = materialize(
        debits.join(latest_step_ids, "orden_id", "left"), "debit-records"
    )
    updated_steps = update_where(
        steps.join(debits_with_ids.drop("orden_id"), "id", "left"),
        is_paid.isNotNull(),
        updates,
    )
    insert_values = {
        "numero_paso": lit(DEBIT_STEP),
        "nombre_paso": lit(STEP_NAMES[DEBIT_STEP]),
        **updates,
    }
    new_steps = (
        debits_with_ids.filter(col("id").isNull())
        .withColumns(insert_values)
        .select("orden_id", *insert_values)
    )
    return append_rows(
        updated_steps.select(*steps.columns),
        ledger.with_new_ids(new_steps, ledger.get_max_id(steps)),
    )


def _build_debit_legs(debits: DataFrame) -> DataFrame:
    return (
        debits.filter("paid")
        .select("cuenta_origen", -col("monto"))
        .toDF("numero_cuenta", "delta")
    )


def _update_debited_timestamps(
    accounts: DataFrame, debits: DataFrame, as_of: date
) -> DataFrame:
    with_debit_counts = accounts.join(
        _build_debit_legs(debits).groupBy("numero_cuenta").count(),
        "numero_cuenta",
        "left",
    )
    return update_where(
        with_debit_counts,
        col("count") > 0,
        {"ultima_modificacion": timestamp_ntz_literal(as_of)},
    ).drop("count")


def _build_debit_events(debits: DataFrame) -> DataFrame:
    event_columns = {
        "tipo_evento": lit(terms.EVENT_DONE),
        "descripcion": lit(terms.STEP_EVENTS[DEBIT_STEP]),
    }
    return debits.filter("paid").select("orden_id").withColumns(event_columns)


def finish_interrupted_sagas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Run the pending debit of sagas interrupted after their credit step, and return each saga's new state.

    Debits are applied in ``orden_id`` order, subject to the origin's remaining balance and only if the
    destination exists in the requested branch. Any other debit is recorded as failed, leaving its saga for
    ``compensate_sagas``. Each successful debit is journalled, and a rerun moves no money.
    """
    folder = OutputFolder(spark, output_dir)
    orders, steps, accounts = ledger.read_current_tables(
        folder, data_dir, ORDERS, STEPS, ledger.ACCOUNTS
    )
    debits = _decide_debits(
        _get_unfinished_sagas(orders, steps).filter(
            _is_money_in_flight() & ~col("failed")
        ),
        accounts,
    )
    with folder.publish() as out:
        out.replace(ORDERS, _apply_debits_to_orders(orders, debits, as_of))
        out.replace(STEPS, _upsert_debit_steps(steps, debits, as_of))
        ledger.write_accounts(
            out,
            _update_debited_timestamps(
                ledger.apply_legs(accounts, _build_debit_legs(debits)), debits, as_of
            ),
        )
        journals.append_recovery_events(out, _build_debit_events(debits), steps, as_of)
    return debits.withColumn("estado", _new_saga_state()).drop("paid")


@short_lived_scratch()
def journal_saga_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Run forward and backward recovery on interrupted sagas, and return the journal's recovery events.

    A saga that reserved and credited is debited if ``finish_interrupted_sagas`` would do so, and otherwise
    stays pending. Failed sagas are compensated as in ``compensate_sagas``, using the post-debit balances.
    Sagas whose origin account does not exist are skipped. All tables are published together, and the job is
    idempotent: a rerun adds no events and moves no money.
    """
    folder = OutputFolder(spark, output_dir)
    orders, steps, accounts = ledger.read_current_tables(
        folder, data_dir, ORDERS, STEPS, ledger.ACCOUNTS
    )
    interrupted_sagas = _get_unfinished_sagas(orders, steps).filter(
        is_step_executed(RESERVE_STEP) & _is_money_in_flight() & ~col("failed")
    )
    debits = _decide_debits(interrupted_sagas, accounts).filter("paid")
    debited_accounts = ledger.apply_legs(accounts, _build_debit_legs(debits))
    plan = materialize(
        compensation.plan_compensations(
            orders, steps, debited_accounts, need_origin=True
        ),
        "compensations",
    )
    updated_accounts = ledger.apply_legs(
        accounts,
        _build_debit_legs(debits).union(compensation.build_credit_reversal_legs(plan)),
    )
    with folder.publish() as out:
        out.replace(
            ORDERS,
            compensation.update_compensated_orders(
                _apply_debits_to_orders(orders, debits, as_of), plan, as_of
            ),
        )
        out.replace(
            STEPS,
            compensation.mark_steps_compensated(
                _upsert_debit_steps(steps, debits, as_of), plan, as_of
            ),
        )
        compensation.write_released_accounts(
            out, _update_debited_timestamps(updated_accounts, debits, as_of), plan
        )
        events = _build_debit_events(debits).union(
            compensation.build_release_events(plan)
        )
        journals.append_recovery_events(out, events, steps, as_of)
    output_columns = [
        "id",
        "orden_id",
        "tipo_evento",
        "descripcion",
        "timestamp_evento",
    ]
    return folder.read(EVENTS).filter("recuperacion").select(*output_columns)
