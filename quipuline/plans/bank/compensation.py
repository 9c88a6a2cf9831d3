"""Compensation of the executed steps of stored sagas that failed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from quipuline.functions.money import is_positive, to_cents
from quipuline.functions.times import timestamp_ntz_literal
from quipuline.operators.allocation import GRANTED, allocate_in_order
from quipuline.operators.changes import update_where
from quipuline.plans.bank import journals, ledger, terms
from quipuline.plans.bank.ledger import ACCOUNTS
from quipuline.plans.bank.requests import is_in_requested_branch, with_accounts
from quipuline.plans.bank.saga_tables import (
    ORDERS,
    STEPS,
    is_step_executed,
    summarize_step_progress,
    with_payload,
)
from quipuline.plans.bank.terms import CREDIT_STEP, RESERVE_STEP
from quipuline.settings import BUSINESS_DAY
from quipuline.sources.outputs import OutputFolder, Publication
from quipuline.sources.scratch import materialize, short_lived_scratch
from quipuline.sources.tables import read_tables


def plan_compensations(
    orders: DataFrame, steps: DataFrame, accounts: DataFrame, need_origin: bool = False
) -> DataFrame:
    """Determine the reversible steps and new state of each failed saga with an outstanding reservation or credit.

    Credits are reversed in ``orden_id`` order, subject to the destination account's balance.
    A saga that cannot be fully compensated remains ``COMPENSANDO``. If ``need_origin`` is set, sagas whose
    origin account does not exist are excluded.
    """
    is_reserved = is_step_executed(RESERVE_STEP)
    is_credited = is_step_executed(CREDIT_STEP)
    failed_progress = summarize_step_progress(steps).filter(
        col("failed") & (is_reserved | is_credited)
    )
    sagas = materialize(
        with_payload(
            orders.select("orden_id", "datos").join(failed_progress, "orden_id")
        ),
        "failed-sagas",
    )

    reversal_cents = when(
        is_credited & is_positive(col("monto")) & is_in_requested_branch(),
        to_cents(col("monto")),
    )
    balance_cents = to_cents(col("saldo_destino"))
    sagas_with_accounts = with_accounts(sagas, accounts)
    if need_origin:
        sagas_with_accounts = sagas_with_accounts.filter(col("id_origen").isNotNull())
    allocated = allocate_in_order(
        sagas_with_accounts,
        "cuenta_destino",
        "orden_id",
        reversal_cents,
        balance_cents,
        census=sagas,
    )

    is_released = is_reserved & col("id_origen").isNotNull()
    has_unreversed_credit = is_credited & ~col(GRANTED)
    is_incomplete = has_unreversed_credit | (is_reserved & ~is_released)
    return allocated.select(
        "orden_id",
        "cuenta_origen",
        "cuenta_destino",
        "monto",
        col(GRANTED).alias("credito_revertido"),
        has_unreversed_credit.alias("credito_pendiente"),
        is_released.alias("fondos_desbloqueados"),
        when(is_incomplete, terms.SAGA_COMPENSATING)
        .otherwise(terms.SAGA_COMPENSATED)
        .alias("estado"),
    )


def mark_steps_compensated(steps: DataFrame, plan: DataFrame, as_of: date) -> DataFrame:
    step_number = col("numero_paso")
    compensation = when(
        (step_number == RESERVE_STEP) & col("fondos_desbloqueados"),
        terms.FUNDS_RELEASED,
    ).when(
        (step_number == CREDIT_STEP) & col("credito_revertido"), terms.CREDIT_REVERSED
    )
    return update_where(
        steps.join(plan.drop("estado"), "orden_id", "left"),
        (col("estado") == terms.STEP_EXECUTED) & compensation.isNotNull(),
        {
            "estado": terms.STEP_COMPENSATED,
            "compensacion_ejecutada": compensation,
            "timestamp_compensacion": timestamp_ntz_literal(as_of),
        },
    ).select(*steps.columns)


def update_compensated_orders(
    orders: DataFrame, plan: DataFrame, as_of: date
) -> DataFrame:
    new_state = col("nuevo_estado")
    return update_where(
        orders.join(
            plan.select("orden_id", col("estado").alias("nuevo_estado")),
            "orden_id",
            "left",
        ),
        new_state.isNotNull(),
        {
            "estado": new_state,
            "timestamp_final": when(
                new_state == terms.SAGA_COMPENSATED, timestamp_ntz_literal(as_of)
            ),
        },
    ).select(*orders.columns)


def build_credit_reversal_legs(plan: DataFrame) -> DataFrame:
    """Build a debit leg for each credit that the plan reverses."""
    return (
        plan.filter("credito_revertido")
        .select("cuenta_destino", -col("monto"))
        .toDF("numero_cuenta", "delta")
    )


def build_release_events(plan: DataFrame) -> DataFrame:
    event_cols = {
        "tipo_evento": lit(terms.EVENT_COMPENSATED),
        "descripcion": lit(terms.RELEASE_EVENT),
    }
    return (
        plan.filter("fondos_desbloqueados").select("orden_id").withColumns(event_cols)
    )


def write_released_accounts(
    out: Publication, accounts: DataFrame, plan: DataFrame, table: str = ACCOUNTS
) -> None:
    """Write the accounts, decrementing the version once per released reservation, and the unreversed credits."""
    release_counts = (
        plan.filter("fondos_desbloqueados")
        .groupBy(col("cuenta_origen").alias("numero_cuenta"))
        .count()
    )
    new_version = col("version") - coalesce("count", lit(0))
    ledger.write_accounts(
        out,
        accounts.join(release_counts, "numero_cuenta", "left").withColumn(
            "version", new_version
        ),
        table,
    )
    out.replace(
        "creditos_sin_revertir",
        plan.filter("credito_pendiente").select("orden_id", "cuenta_destino", "monto"),
    )


def compensate_sagas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Compensate the executed steps of failed sagas and return each saga's compensation status.

    Steps, orders, accounts and one event per release of funds are published together. The job resumes from
    the output folder's ledger, so a rerun leaves balances unchanged.
    """
    folder = OutputFolder(spark, output_dir)
    orders, steps, accounts = ledger.read_current_tables(
        folder, data_dir, ORDERS, STEPS, ACCOUNTS
    )
    plan = materialize(plan_compensations(orders, steps, accounts), "compensations")
    with folder.publish() as out:
        out.replace(STEPS, mark_steps_compensated(steps, plan, as_of))
        out.replace(ORDERS, update_compensated_orders(orders, plan, as_of))
        write_released_accounts(
            out, ledger.apply_legs(accounts, build_credit_reversal_legs(plan)), plan
        )
        journals.append_recovery_events(out, build_release_events(plan), steps, as_of)
    return plan.select(
        "orden_id", "credito_revertido", "fondos_desbloqueados", "estado"
    )


@short_lived_scratch()
def compensate_sagas_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all account balances after ``compensate_sagas``. Writes only the accounts and unreversed credits."""
    orders, steps, accounts = read_tables(spark, data_dir, ORDERS, STEPS, ACCOUNTS)
    plan = materialize(plan_compensations(orders, steps, accounts), "compensations")
    folder = OutputFolder(spark, output_dir)
    with folder.publish() as out:
        updated_accounts = ledger.apply_legs(accounts, build_credit_reversal_legs(plan))
        write_released_accounts(
            out, updated_accounts, plan, ledger.ACCOUNTS_AFTER_BATCH
        )
    snapshot = folder.read(ledger.ACCOUNTS_AFTER_BATCH)
    return snapshot.select(
        "numero_cuenta", col("debitado").alias("revertido"), "saldo", "version"
    )
