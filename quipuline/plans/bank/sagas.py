"""Batch execution of transfers as three-step sagas: reserve funds at the origin, credit, debit.

The last step a saga reaches determines its entire history, so orders, steps and events are all
projections of one outcome row per request. The debit cannot fail, because step 1 reserved its funds.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from quipuline.functions.text import case_when
from quipuline.functions.times import timestamp_ntz_literal
from quipuline.operators.relational import get_latest_parent_children, newest_first
from quipuline.plans.bank import journals, ledger, terms
from quipuline.plans.bank.requests import (
    validate_origin_and_destination,
    get_completed_transfers,
    is_not_cancelled,
    read_batch,
    request_id,
)
from quipuline.plans.bank.saga_tables import (
    EVENTS,
    ORDERS,
    PAYLOAD_FIELDS,
    STEPS,
    to_payload,
)
from quipuline.plans.bank.terms import CREDIT_STEP, DEBIT_STEP, RESERVE_STEP
from quipuline.settings import BUSINESS_DAY
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.scratch import short_lived_scratch

# Name and action template recorded for each step. Templates take an amount and an account.
STEP_NAMES = {
    1: "Bloquear Fondos Origen",
    2: "Transferir a Destino",
    3: "Confirmar Débito Origen",
}
STEP_ACTIONS = {
    1: "Bloqueados $%s en cuenta %s",
    2: "Acreditados $%s en cuenta %s",
    3: "Debitados $%s de cuenta %s",
}
# A saga's final state and message prefix, keyed by the last step reached.
FINAL_STATES = {
    1: terms.SAGA_FAILED,
    2: terms.SAGA_COMPENSATED,
    3: terms.SAGA_COMPLETED,
}
MESSAGES = {
    1: "Fallo en paso 1: ",
    2: "Fallo en paso 2 (compensado): ",
    3: "Transferencia SAGA completada",
}


def _map_last_step(values_by_step: dict[int, Column | str]) -> Column:
    return case_when(
        (col("paso_actual") == step, value) for step, value in values_by_step.items()
    )


def _failure_reason() -> Column:
    def format_message(template: str, *columns: str) -> Column:
        return format_string(
            template, *(coalesce(col(c).cast("string"), lit("(nulo)")) for c in columns)
        )

    origin_reason = col("motivo_origen")
    return (
        when(
            origin_reason == terms.INVALID_AMOUNT,
            format_message("el monto %s no es positivo", "monto"),
        )
        .when(
            origin_reason == terms.ACCOUNT_NOT_FOUND,
            format_message("no existe la cuenta de origen %s", "cuenta_origen"),
        )
        .when(
            origin_reason == terms.INSUFFICIENT_FUNDS,
            format_message("se piden %s y quedan %s", "monto", "disponible"),
        )
        .when(
            ~col("exito"),
            format_message(
                "no existe la cuenta %s en la sucursal %s",
                "cuenta_destino",
                "db_destino",
            ),
        )
    )


def compute_saga_outcomes(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each uncancelled request with its ``orden_id``, last step reached and failure reason (``causa``)."""
    last_step = (
        when(col("motivo_origen").isNotNull(), RESERVE_STEP)
        .when(col("motivo_destino").isNotNull(), CREDIT_STEP)
        .otherwise(DEBIT_STEP)
    )
    return validate_origin_and_destination(requests, accounts).select(
        "seq",
        "ts",
        *PAYLOAD_FIELDS,
        request_id("SAGA", seconds=True).alias("orden_id"),
        last_step.alias("paso_actual"),
        "exito",
        _failure_reason().alias("causa"),
    )


def build_saga_orders(outcomes: DataFrame, as_of: date) -> DataFrame:
    """Build one order row per saga."""
    return outcomes.select(
        "orden_id",
        lit(terms.TRANSFER).alias("tipo"),
        _map_last_step(FINAL_STATES).alias("estado"),
        to_payload().alias("datos"),
        "paso_actual",
        col("ts").alias("timestamp_inicio"),
        timestamp_ntz_literal(as_of).alias("timestamp_final"),
    )


def describe_step_action(step: int) -> Column:
    """Format the action description for an executed step."""
    account_col = "cuenta_destino" if step == CREDIT_STEP else "cuenta_origen"
    return format_string(STEP_ACTIONS[step], col("monto").cast("string"), account_col)


def build_saga_steps(outcomes: DataFrame, as_of: date) -> DataFrame:
    """Build three step rows per saga. Steps before a failed step are compensated, and later ones stay pending."""

    def build_step(step: int) -> Column:
        return struct(
            lit(step).alias("numero_paso"),
            lit(STEP_NAMES[step]).alias("nombre_paso"),
            describe_step_action(step).alias("accion"),
        )

    state = (
        when(col("exito"), terms.STEP_EXECUTED)
        .when(col("numero_paso") < col("paso_actual"), terms.STEP_COMPENSATED)
        .when(col("numero_paso") == col("paso_actual"), terms.STEP_FAILED)
        .otherwise(terms.STEP_PENDING)
    )
    is_compensated = state == terms.STEP_COMPENSATED
    return outcomes.select("*", inline(array(*map(build_step, STEP_NAMES)))).select(
        "orden_id",
        "numero_paso",
        "nombre_paso",
        state.alias("estado"),
        when(col("exito") | is_compensated, col("accion")).alias("accion_ejecutada"),
        when(is_compensated, terms.FUNDS_RELEASED).alias("compensacion_ejecutada"),
        when(state != terms.STEP_PENDING, timestamp_ntz_literal(as_of)).alias(
            "timestamp_ejecucion"
        ),
        when(is_compensated, timestamp_ntz_literal(as_of)).alias(
            "timestamp_compensacion"
        ),
        when(state == terms.STEP_FAILED, col("causa")).alias("error_mensaje"),
        "seq",
    )


def build_saga_events(outcomes: DataFrame, as_of: date) -> DataFrame:
    """Build each saga's event log. Its events share a timestamp, so ``numero_evento`` defines their order."""

    def build_event(event_type: str, description: str) -> Column:
        cause = (
            col("causa")
            if event_type == terms.EVENT_FAILED
            else lit(None).cast("string")
        )
        return struct(
            lit(event_type).alias("tipo_evento"),
            lit(description).alias("descripcion"),
            cause.alias("causa"),
        )

    success_events = [
        build_event(terms.EVENT_DONE, description)
        for description in terms.STEP_EVENTS.values()
    ]
    release_event = build_event(terms.EVENT_COMPENSATED, terms.RELEASE_EVENT)
    events_by_last_step = {
        RESERVE_STEP: array(build_event(terms.EVENT_FAILED, "Paso 1")),
        CREDIT_STEP: array(
            success_events[0], build_event(terms.EVENT_FAILED, "Paso 2"), release_event
        ),
        DEBIT_STEP: array(*success_events),
    }
    return outcomes.select(
        "orden_id", "seq", posexplode(_map_last_step(events_by_last_step))
    ).select(
        "orden_id",
        (col("pos") + 1).alias("numero_evento"),
        "col.*",
        timestamp_ntz_literal(as_of).alias("timestamp_evento"),
        "seq",
    )


def _apply_completed_sagas(
    accounts: DataFrame, completed: DataFrame, as_of: date
) -> DataFrame:
    """Apply completed transfers. Only origins get a new version and timestamp, as funds are reserved only there."""
    return ledger.bump_account_versions(
        ledger.apply_transfers(accounts, completed), col("debitos"), as_of
    )


@short_lived_scratch()
def run_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None, as_of: date
) -> OutputFolder:
    """Process the requests not yet in the ledger, and publish orders, steps, events and accounts together."""
    folder = OutputFolder(spark, output_dir)
    requests, accounts = ledger.resume_batch(folder, *read_batch(spark, data_dir))
    with folder.publish() as out:
        out.append(ledger.SAGA_RESULTS, compute_saga_outcomes(requests, accounts))
        last_id = ledger.get_max_id(
            folder.get(STEPS), ledger.read_optional_table(folder, data_dir, STEPS)
        )
        outcomes = out.written(ledger.SAGA_RESULTS)
        out.append(ORDERS, build_saga_orders(outcomes, as_of))
        out.append(
            STEPS,
            ledger.with_new_ids(build_saga_steps(outcomes, as_of).drop("seq"), last_id),
        )
        journals.append_entries(
            out, EVENTS, build_saga_events(outcomes, as_of).drop("seq")
        )
        ledger.write_validated_accounts(
            out, _apply_completed_sagas(accounts, outcomes.filter("exito"), as_of)
        )
    return folder


def run_sagas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Run a batch of transfers as sagas, and return each one's final state, message and payload.

    Orders, steps, events and the updated accounts are published together, once per request and output folder.
    """
    outcomes = run_batch(spark, data_dir, output_dir, as_of).read(ledger.SAGA_RESULTS)
    return outcomes.select(
        "seq",
        "orden_id",
        _map_last_step(FINAL_STATES).alias("estado"),
        "paso_actual",
        "exito",
        concat_ws("", _map_last_step(MESSAGES), "causa").alias("mensaje"),
        to_payload().alias("datos"),
    )


def get_latest_saga_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the event log of the output folder's latest saga, falling back to the batch's latest request.

    The fallback posts nothing to the ledger and reads only requests from the same origin account, since
    no others affect the outcome.
    """
    folder = OutputFolder(spark, output_dir)
    if folder.has(EVENTS):
        [orders] = ledger.read_current_tables(folder, data_dir, ORDERS)
        events = get_latest_parent_children(
            orders, folder.read(EVENTS), "orden_id", "timestamp_inicio"
        )
    else:
        events = build_saga_events(
            _compute_latest_outcome(*read_batch(spark, data_dir)), BUSINESS_DAY
        )
    return events.select(
        "orden_id", "numero_evento", "tipo_evento", "descripcion"
    ).orderBy("numero_evento")


def _compute_latest_outcome(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    requests_with_ids = requests.filter(is_not_cancelled()).withColumn(
        "orden_id", request_id("SAGA", seconds=True)
    )
    seq, origin = requests_with_ids.orderBy(*newest_first("ts", "orden_id")).select(
        "seq", "cuenta_origen"
    ).first() or (None, None)
    origin_history = requests.filter(
        col("cuenta_origen").eqNullSafe(origin) & (col("seq") <= lit(seq))
    )
    return compute_saga_outcomes(origin_history, accounts).filter(
        col("seq") == lit(seq)
    )


def _read_with_request_seq(folder: OutputFolder, table: str) -> DataFrame:
    """Read a table's rows for the sagas run in this output folder, adding each request's ``seq``."""
    return folder.read(table).join(
        folder.read(ledger.SAGA_RESULTS).select("orden_id", "seq"), "orden_id"
    )


def run_sagas_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Return each account's balance, version and modification time after ``run_sagas``. Writes only the accounts."""
    requests, accounts = read_batch(spark, data_dir)
    updated_accounts = _apply_completed_sagas(
        accounts, get_completed_transfers(requests, accounts, check_branch=True), as_of
    )
    saved_accounts = ledger.save_batch_balances(
        OutputFolder(spark, output_dir), updated_accounts
    )
    return saved_accounts.select(
        "numero_cuenta", "saldo", "version", "ultima_modificacion"
    )


def run_sagas_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Run a batch as ``run_sagas`` does, and return its step records with action, compensation and error."""
    steps = _read_with_request_seq(run_batch(spark, data_dir, output_dir, as_of), STEPS)
    detail_columns = ["accion_ejecutada", "compensacion_ejecutada", "error_mensaje"]
    return steps.select("seq", "numero_paso", "nombre_paso", "estado", *detail_columns)


def run_sagas_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DAY,
) -> DataFrame:
    """Run a batch as ``run_sagas`` does, and return each saga's ordered event log."""
    events = _read_with_request_seq(
        run_batch(spark, data_dir, output_dir, as_of), EVENTS
    )
    return events.select("seq", "numero_evento", "tipo_evento", "descripcion", "causa")
