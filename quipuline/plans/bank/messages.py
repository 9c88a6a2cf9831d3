"""Customer notices and destination-branch messages for transfer requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lpad,
    upper,
    year,
)

from quipuline.plans.bank.requests import is_not_cancelled, read_batch, request_id
from quipuline.plans.bank.saga_tables import to_payload
from quipuline.sources.tables import read_table


def transfer_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's transaction ID, statement period, route and receipt line.

    The route is null if either account is null. In the receipt line, nulls are rendered as empty strings.
    """
    requests = read_table(spark, data_dir, "solicitudes").drop("cancelada").distinct()
    format_args = (
        coalesce(value.cast("string"), lit(""))
        for value in [col("monto"), upper("db_destino")]
    )
    month = lpad(F.month("ts").cast("string"), 2, "0")
    return requests.select(
        "seq",
        request_id("TXN", seconds=False).alias("transaccion_id"),
        concat(year("ts").cast("string"), lit("_"), month).alias("periodo"),
        concat("cuenta_origen", lit(" > "), "cuenta_destino").alias("ruta"),
        format_string("Envío de $%s a %s", *format_args).alias("aviso"),
    )


def build_transfer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participating branches and JSON payload for each non-cancelled request."""
    requests, accounts = read_batch(spark, data_dir)
    origin_branches = accounts.select(
        col("numero_cuenta").alias("cuenta_origen"), "sucursal"
    )
    requests_with_branch = (
        requests.filter(is_not_cancelled())
        .drop("ts")
        .distinct()
        .join(origin_branches, "cuenta_origen", "left")
    )
    branches = array(upper("sucursal"), upper("db_destino"))
    return requests_with_branch.select(
        "seq", branches.alias("participantes"), to_payload().alias("datos")
    )
