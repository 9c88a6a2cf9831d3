"""Post transfers between accounts as a single batch, with serial execution semantics, or with retries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from quipuline.functions.money import TOTAL_TYPE, is_positive, to_cents
from quipuline.operators.resubmission import resubmit_until_stable
from quipuline.operators.running import running_totals
from quipuline.operators.serial import find_failing_transactions
from quipuline.plans.bank import journals, ledger, terms
from quipuline.plans.bank.requests import (
    TRANSFER_COLUMNS,
    get_completed_transfers,
    read_batch,
    with_accounts,
    with_funds_check,
)
from quipuline.sources.outputs import REASON_COLUMN, OutputFolder, Publication
from quipuline.sources.scratch import materialize, short_lived_scratch

REJECTED = "solicitudes_rechazadas"
SERIAL_BALANCES = "saldos_en_serie"


def validate_transfers(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate requests, add ``saldo_origen``, and set ``resultado`` for those rejected before the funds check."""
    rejection_reason = (
        when(col("cancelada"), terms.CANCELLED)
        .when(~is_positive(col("monto")), terms.INVALID_AMOUNT)
        .when(col("saldo_origen").isNull(), terms.UNKNOWN_ORIGIN)
        .when(col("saldo_destino").isNull(), terms.UNKNOWN_DESTINATION)
    )
    enriched = with_accounts(requests.drop("db_destino").distinct(), accounts)
    return enriched.select(
        *TRANSFER_COLUMNS, "ts", "saldo_origen", rejection_reason.alias("resultado")
    )


def decide_transfers(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each request's ``resultado`` after the funds check and its origin's available balance (``disponible``)."""
    checked = with_funds_check(
        validate_transfers(requests, accounts), col("resultado").isNull(), requests
    )
    return checked.select(
        *TRANSFER_COLUMNS, "ts", "disponible", _final_result(col("exito"))
    )


def _final_result(succeeded: Column) -> Column:
    funds_check_result = when(succeeded, terms.COMPLETED).otherwise(
        terms.INSUFFICIENT_FUNDS
    )
    return coalesce("resultado", funds_check_result).alias("resultado")


def record_outcomes(
    publication: Publication, table: str, decisions: DataFrame
) -> DataFrame:
    """Append decisions to ``table``, the journal and the rejects table, and return the stored completed transfers."""
    publication.append(table, decisions)
    outcomes = publication.written(table)
    completed = outcomes.filter(col("resultado") == terms.COMPLETED)
    entries = completed.select(
        lit(journals.FROM_REQUEST).alias("fuente"),
        col("seq").alias("referencia"),
        *TRANSFER_COLUMNS[1:],
        col("ts").alias("fecha_hora"),
    )
    rejected = outcomes.filter(col("resultado") != terms.COMPLETED)
    journals.append_entries(publication, journals.MOVEMENTS, entries)
    publication.append(
        REJECTED,
        rejected.select(*TRANSFER_COLUMNS, "ts", col("resultado").alias(REASON_COLUMN)),
    )
    return completed


@short_lived_scratch()
def post_batch(
    requests: DataFrame, accounts: DataFrame, output_dir: str | None
) -> OutputFolder:
    """Post requests not yet in the ledger, publishing outcomes, journal, rejects and accounts atomically."""
    folder = OutputFolder(requests.sparkSession, output_dir)
    requests, accounts = ledger.resume_batch(folder, requests, accounts)
    with folder.publish() as publication:
        _post_transfers(
            publication,
            ledger.POSTING_RESULTS,
            decide_transfers(requests, accounts),
            accounts,
        )
    return folder


def _post_transfers(
    publication: Publication, table: str, decisions: DataFrame, accounts: DataFrame
) -> None:
    ledger.write_validated_accounts(
        publication,
        ledger.apply_transfers(
            accounts, record_outcomes(publication, table, decisions)
        ),
    )


def post_transfers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post a batch of transfers and return every request's outcome.

    The ``movimientos`` journal, rejected requests with their reasons and updated accounts are published
    atomically. Each request is posted only once per output folder.
    """
    return (
        post_batch(*read_batch(spark, data_dir), output_dir)
        .read(ledger.POSTING_RESULTS)
        .drop("ts")
    )


def post_transfers_journal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post a batch of transfers and return the journal entry for each completed request."""
    journal = post_batch(*read_batch(spark, data_dir), output_dir).read(
        journals.MOVEMENTS
    )
    entries = journal.filter(col("fuente") == journals.FROM_REQUEST)
    return entries.select(col("referencia").cast("bigint").alias("seq"), "*").drop(
        "id", "fuente", "referencia"
    )


def post_transfers_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's debits, credits and balance after ``post_transfers``, writing only the accounts."""
    requests, accounts = read_batch(spark, data_dir)
    updated_accounts = ledger.apply_transfers(
        accounts, get_completed_transfers(requests, accounts)
    )
    saved_balances = ledger.save_batch_balances(
        OutputFolder(spark, output_dir), updated_accounts
    )
    return saved_balances.select(
        "numero_cuenta", "saldo_inicial", "debitado", "acreditado", "saldo"
    )


@short_lived_scratch()
def post_transfers_serially(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post transfers with serial execution semantics, so credited funds are available immediately.

    Returns each valid request's success flag and the origin balance right after it. Publishes the journal,
    invalid and rejected requests and final accounts as ``post_transfers`` does.
    """
    folder = OutputFolder(spark, output_dir)
    requests, accounts = ledger.resume_batch(folder, *read_batch(spark, data_dir))
    validated = materialize(validate_transfers(requests, accounts), "screened")
    legs = _explode_into_legs(
        validated.filter(col("resultado").isNull()), to_cents(col("monto"))
    )
    opening_balances = accounts.select(
        col("numero_cuenta").alias("key"), to_cents(col("saldo")).alias("opening")
    )
    failures = find_failing_transactions(legs, opening_balances).withColumn(
        "short", lit(True)
    )
    decisions = validated.join(failures, "seq", "left").withColumn(
        "resultado", _final_result(col("short").isNull())
    )

    with folder.publish() as publication:
        _post_transfers(
            publication,
            ledger.SERIAL_POSTING_RESULTS,
            decisions.drop("short"),
            accounts,
        )
        publication.append(
            SERIAL_BALANCES,
            _compute_origin_balances(
                _filter_valid_outcomes(
                    publication.written(ledger.SERIAL_POSTING_RESULTS)
                )
            ),
        )
    return folder.read(SERIAL_BALANCES)


def _filter_valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Keep outcomes that reached the funds check and add the ``exito`` success flag."""
    valid_outcomes = outcomes.filter(
        col("resultado").isin(terms.COMPLETED, terms.INSUFFICIENT_FUNDS)
    )
    return valid_outcomes.withColumn("exito", col("resultado") == terms.COMPLETED)


def _compute_origin_balances(outcomes: DataFrame) -> DataFrame:
    """Compute the origin balance after each request as the opening balance plus the running net change."""
    legs = _explode_into_legs(outcomes, when(col("exito"), col("monto")).otherwise(0))
    legs = legs.select("seq", "key", "sent", "delta", "saldo_origen", "exito")
    # A self-transfer's credit sorts before its debit, so the debit row holds the final balance.
    totals = running_totals(legs, ["key"], ["seq", "sent"], {"net": col("delta")})
    balance = (col("saldo_origen") + col("net")).cast(TOTAL_TYPE)
    return totals.filter("sent").select("seq", "exito", balance.alias("saldo_origen"))


def _explode_into_legs(transfers: DataFrame, amount: Column) -> DataFrame:
    """Explode each transfer into two legs with the account (``key``), its ``delta`` and a debit flag (``sent``)."""
    leg_specs = [("cuenta_origen", -amount, True), ("cuenta_destino", amount, False)]
    legs = (
        struct(
            col(account_col).alias("key"),
            delta.alias("delta"),
            lit(is_debit).alias("sent"),
        )
        for account_col, delta, is_debit in leg_specs
    )
    return transfers.select("*", inline(array(*legs)))


@short_lived_scratch()
def retry_transfers_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry transfers rejected for insufficient funds until a round completes no more transfers.

    Returns each valid request's success flag and the round (``ronda``) in which it completed. Publishes the
    journal and final accounts as ``post_transfers`` does, writing remaining requests to the rejects table.
    Transfers already stored in the output folder as rejected for insufficient funds are also retried.
    """
    folder = OutputFolder(spark, output_dir)
    requests, accounts = read_batch(spark, data_dir)
    if folder.has(REJECTED):
        retryable = (
            folder.read(REJECTED)
            .filter(col(REASON_COLUMN) == terms.INSUFFICIENT_FUNDS)
            .drop(REASON_COLUMN)
        )
        requests = requests.unionByName(
            retryable.join(requests, "seq", "left_anti"), allowMissingColumns=True
        )
    requests, accounts = ledger.resume_batch(folder, requests, accounts, retry=True)
    validated = materialize(validate_transfers(requests, accounts), "screened")
    payments = validated.filter(col("resultado").isNull()).select(
        "seq",
        col("cuenta_origen").alias("payer"),
        col("cuenta_destino").alias("payee"),
        to_cents(col("monto")).alias("amount"),
        to_cents(col("saldo_origen")).alias("balance"),
    )
    attempts = validated.join(
        resubmit_until_stable(payments).withColumnRenamed("attempt", "ronda"),
        "seq",
        "left",
    )
    decisions = attempts.withColumn(
        "resultado", _final_result(col("ronda").isNotNull())
    )
    with folder.publish() as publication:
        for table, outcome_col in (
            (REJECTED, REASON_COLUMN),
            (ledger.RETRY_RESULTS, "resultado"),
        ):
            if publication.has(table):
                publication.replace(
                    table,
                    publication.read(table).filter(
                        col(outcome_col) != terms.INSUFFICIENT_FUNDS
                    ),
                )
        _post_transfers(publication, ledger.RETRY_RESULTS, decisions, accounts)
    return _filter_valid_outcomes(folder.read(ledger.RETRY_RESULTS)).select(
        "seq", "exito", "ronda"
    )
