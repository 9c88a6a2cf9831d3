"""Phase two of two-phase commit for stored transactions: commit, abort and crash recovery.

These jobs use the ledger in their output folder together with the history in the data folder.
Terminal states never change, so the jobs are idempotent and a rerun moves no money.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from quipuline.functions.times import timestamp_ntz_literal
from quipuline.operators.changes import update_where
from quipuline.plans.bank import ledger, terms, transactions
from quipuline.plans.bank.ledger import ACCOUNTS, CONTROL, LOG
from quipuline.settings import BUSINESS_DAY
from quipuline.sources.outputs import OutputFolder, Publication
from quipuline.sources.scratch import materialize, short_lived_scratch

CONFIRM = "CONFIRMAR"
ABORT = "ABORTAR"
REVIEW = "REVISAR"


def close_legs(
    log: DataFrame, actions: DataFrame, is_closable: Column, as_of: date
) -> DataFrame:
    """Return the log with legs matching ``is_closable`` committed or aborted per their transaction's ``accion``.

    ``cambiada`` flags the updated legs, and ``estado_anterior`` holds every leg's previous state.
    """
    final_state = when(col("accion") == CONFIRM, terms.LEG_COMMITTED).otherwise(
        terms.LEG_ABORTED
    )
    audit_columns = {
        "cambiada": col("accion").isNotNull() & is_closable,
        "estado_anterior": col("estado"),
    }
    flagged = log.join(actions, "transaccion_id", "left").withColumns(audit_columns)
    updated = update_where(
        flagged,
        col("cambiada"),
        {"estado": final_state, "timestamp_final": timestamp_ntz_literal(as_of)},
    )
    return updated.select(*log.columns, *audit_columns)


def close_control(control: DataFrame, actions: DataFrame, as_of: date) -> DataFrame:
    """Return the control table with open rows confirmed or aborted per their transaction's ``accion``."""
    final_state = when(col("accion") == CONFIRM, terms.CONFIRMED).otherwise(
        terms.ABORTED
    )
    return update_where(
        control.join(actions, "transaccion_id", "left"),
        col("accion").isNotNull() & transactions.is_control_open(),
        {
            "estado_global": final_state,
            "timestamp_decision": timestamp_ntz_literal(as_of),
        },
    ).select(*control.columns)


def _apply_committed_legs(out: Publication, accounts: DataFrame, as_of: date) -> None:
    """Apply the legs that changed from prepared to committed, even if a debit overdraws its account."""
    is_newly_committed = (col("estado_anterior") == terms.LEG_PREPARED) & (
        col("estado") == terms.LEG_COMMITTED
    )
    legs = out.read(LOG).filter(is_newly_committed & transactions.is_monetary_leg())
    deltas = legs.select(
        "sucursal",
        col("cuenta_id").alias("id"),
        transactions.signed_amount().alias("delta"),
    )
    ledger.write_accounts(
        out,
        ledger.bump_account_versions(
            ledger.apply_legs(accounts, deltas), col("aplicadas"), as_of
        ),
    )
    out.replace("cuentas_en_sobregiro", out.read(ACCOUNTS).filter(col("saldo") < 0))
    out.notes[ledger.FUNDS_RESERVED] = False


def _assign_action(summary: DataFrame, action: str) -> DataFrame:
    return materialize(
        summary.select("transaccion_id", lit(action).alias("accion")), "actions"
    )


@short_lived_scratch()
def confirm_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Commit the transactions with both commit votes that no branch aborted, and return the accounts.

    Their prepared legs are applied and committed. The log, control rows, accounts and list of
    overdrawn accounts are published together.
    """
    folder = OutputFolder(spark, output_dir)
    accounts, log, control = ledger.read_current_tables(
        folder, data_dir, ACCOUNTS, LOG, CONTROL
    )
    can_commit = transactions.all_voted_commit() & (col("controles_abortados") == 0)
    actions = _assign_action(
        transactions.summarize_control(control).filter(can_commit), CONFIRM
    )
    with folder.publish() as out:
        out.replace(
            LOG,
            close_legs(
                log, actions, col("estado").eqNullSafe(terms.LEG_PREPARED), as_of
            ),
        )
        out.replace(CONTROL, close_control(control, actions, as_of))
        _apply_committed_legs(out, accounts, as_of)
    return folder.read(ACCOUNTS).select(
        "numero_cuenta",
        "aplicadas",
        "saldo",
        "version",
        "ultima_modificacion",
        (col("saldo") < 0).alias("sobregiro"),
    )


@short_lived_scratch()
def abort_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Abort the transactions that have an abort decision and no confirmed branch, and return the log.

    Their open legs and control rows are closed together. Balances are unchanged.
    """
    folder = OutputFolder(spark, output_dir)
    log, control = ledger.read_current_tables(folder, data_dir, LOG, CONTROL)
    has_abort_decision = (col("controles_abortados") > 0) | (
        transactions.decision() == terms.PROCEED_TO_ABORT
    )
    to_abort = transactions.summarize_control(control).filter(
        has_abort_decision & (col("controles_confirmados") == 0)
    )
    actions = _assign_action(to_abort, ABORT)
    with folder.publish() as out:
        out.replace(LOG, close_legs(log, actions, transactions.is_leg_open(), as_of))
        out.replace(CONTROL, close_control(control, actions, as_of))
    return folder.read(LOG).select(
        "sucursal", "id", "transaccion_id", "estado", "timestamp_final", "cambiada"
    )


def plan_recovery(log: DataFrame, control: DataFrame) -> DataFrame:
    """Determine the recovery action (``accion``) for each transaction with an open leg or control row.

    A commit or abort at any branch applies to all branches, and conflicting decisions need manual review.
    If no branch has acted, the transaction commits if it has both commit votes and aborts otherwise.
    """
    has_commit = transactions.has_any_commit()
    has_abort = transactions.has_any_abort()
    action = (
        when(has_commit & has_abort, REVIEW)
        .when(has_commit | (~has_abort & transactions.all_voted_commit()), CONFIRM)
        .otherwise(ABORT)
    )
    return (
        transactions.summarize_transactions(log, control)
        .filter(col("operaciones_abiertas") + col("controles_abiertos") > 0)
        .select(
            "transaccion_id",
            action.alias("accion"),
            "operaciones_abiertas",
            "controles_abiertos",
        )
    )


def recover_open_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Resolve the transactions left open by a coordinator failure, and return the action chosen for each.

    Transactions with conflicting records are left unchanged and listed in ``transacciones_por_revisar``.
    That table, the log, the control rows, the accounts and the overdrawn accounts are published together.
    """
    folder = OutputFolder(spark, output_dir)
    accounts, log, control = ledger.read_current_tables(
        folder, data_dir, ACCOUNTS, LOG, CONTROL
    )
    with folder.publish() as out:
        out.replace("recuperacion", plan_recovery(log, control))
        plan = out.read("recuperacion")
        actions = plan.filter(col("accion") != REVIEW)
        out.replace(LOG, close_legs(log, actions, transactions.is_leg_open(), as_of))
        out.replace(CONTROL, close_control(control, actions, as_of))
        out.replace("transacciones_por_revisar", plan.filter(col("accion") == REVIEW))
        _apply_committed_legs(out, accounts, as_of)
    return plan
