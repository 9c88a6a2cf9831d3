"""Validation of a batch of transfer requests against the accounts.

All batch jobs use the same funds check: an origin account's opening balance is allocated to its requests
in ``seq`` order, rejected requests consume no funds, and incoming funds become available in the next batch.
Requests may be delivered more than once and are deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from quipuline.functions.money import from_cents, is_positive, to_cents
from quipuline.functions.text import equals_ignore_case
from quipuline.functions.times import format_timestamp
from quipuline.operators.allocation import AVAILABLE, GRANTED, allocate_in_order
from quipuline.operators.relational import explode_cases
from quipuline.plans.bank import terms
from quipuline.sources.tables import read_tables

TRANSFER_COLUMNS = ["seq", "cuenta_origen", "cuenta_destino", "monto"]


def read_batch(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the requests and accounts tables from a data folder."""
    return read_tables(spark, data_dir, "solicitudes", "cuentas")


def is_not_cancelled() -> Column:
    return ~col("cancelada").eqNullSafe(True)


def is_in_requested_branch() -> Column:
    """Check whether the destination account exists in the requested branch."""
    return equals_ignore_case(col("sucursal_destino"), col("db_destino"))


def request_id(prefix: str, seconds: bool) -> Column:
    """Build an ID from the request's timestamp and its ``seq``, which disambiguates simultaneous requests."""
    return concat_ws(
        "-",
        lit(prefix),
        format_timestamp(col("ts"), seconds),
        col("seq").cast("string"),
    )


def with_accounts(
    transfers: DataFrame, accounts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``sucursal``, ``id`` and ``saldo`` of both accounts, suffixed ``_origen`` and ``_destino``."""
    for side in ("destino", "origen"):
        account_columns = [
            col(name).alias(f"{name}_{side}") for name in ("sucursal", "id", "saldo")
        ]
        account_lookup = accounts.select(
            col("numero_cuenta").alias(f"cuenta_{side}"), *account_columns
        )
        transfers = transfers.join(account_lookup, f"cuenta_{side}", how)
    return transfers


def with_funds_check(
    transfers: DataFrame, is_eligible: Column, requests: DataFrame
) -> DataFrame:
    """Add ``disponible``, the balance available before each transfer, and ``exito``, whether it is funded.

    Only transfers matching ``is_eligible`` consume funds. The source ``requests`` are sampled to detect
    skewed origin keys.
    """
    amount = when(is_eligible, to_cents(col("monto")))
    opening_balance = to_cents(col("saldo_origen"))
    allocated = allocate_in_order(
        transfers, "cuenta_origen", "seq", amount, opening_balance, census=requests
    )
    available = from_cents(col(AVAILABLE), dict(transfers.dtypes)["saldo_origen"])
    return (
        allocated.withColumn("disponible", available)
        .withColumnRenamed(GRANTED, "exito")
        .drop(AVAILABLE)
    )


def get_completed_transfers(
    requests: DataFrame, accounts: DataFrame, check_branch: bool = False
) -> DataFrame:
    """Return the successful transfers. Cheaper than validating every request when only balances are needed."""
    eligible_requests = requests.filter(is_not_cancelled() & is_positive(col("monto")))
    deduplicated = eligible_requests.select(
        *TRANSFER_COLUMNS, *(["db_destino"] if check_branch else [])
    ).distinct()
    valid = with_accounts(deduplicated, accounts, "inner")
    if check_branch:
        valid = valid.filter(is_in_requested_branch())
    checked = with_funds_check(
        valid.select(*TRANSFER_COLUMNS, "saldo_origen"), lit(True), requests
    )
    return checked.filter("exito").select(*TRANSFER_COLUMNS)


def validate_origin_and_destination(
    requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each uncancelled request with a rejection reason per side, and ``exito`` set if both sides pass.

    ``motivo_origen`` and ``motivo_destino`` are null when that side is valid. ``sucursal_*`` and ``id_*``
    are null if the account was not found or, for a destination, is not in the requested branch.
    """
    enriched = with_accounts(
        requests.filter(is_not_cancelled()).drop("cancelada").distinct(), accounts
    )
    destination_columns = {
        name: when(is_in_requested_branch(), col(name))
        for name in ("sucursal_destino", "id_destino")
    }
    enriched = enriched.withColumns(destination_columns).drop("saldo_destino")
    is_valid_amount = is_positive(col("monto"))

    def get_rejection_reason(side: str) -> Column:
        return when(~is_valid_amount, terms.INVALID_AMOUNT).when(
            col(f"id_{side}").isNull(), terms.ACCOUNT_NOT_FOUND
        )

    checked = with_funds_check(
        enriched, is_valid_amount & col("id_destino").isNotNull(), requests
    )
    has_insufficient_funds = col("monto") > col("disponible")
    return checked.drop("saldo_origen").withColumns(
        {
            "motivo_origen": get_rejection_reason("origen").when(
                has_insufficient_funds, terms.INSUFFICIENT_FUNDS
            ),
            "motivo_destino": get_rejection_reason("destino"),
        }
    )


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request side whose account does not exist or, for a destination, is not in the requested branch."""
    requests, accounts = read_batch(spark, data_dir)

    def build_finding(side: str) -> Column:
        reason = when(col(f"sucursal_{side}").isNull(), "NO_EXISTE").otherwise(
            "OTRA_SUCURSAL"
        )
        account = col(f"cuenta_{side}").alias("numero_cuenta")
        return struct(lit(side.upper()).alias("lado"), account, reason.alias("motivo"))

    cases = [
        (col("sucursal_origen").isNull(), build_finding("origen")),
        (~is_in_requested_branch(), build_finding("destino")),
    ]
    return explode_cases(with_accounts(requests, accounts), ["seq"], cases).distinct()
