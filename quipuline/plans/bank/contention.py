"""Account lock contention reports. A leg locks its account over the half-open interval [start, end)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct, when

from quipuline.functions.times import epoch_micros, micros_between
from quipuline.operators.running import add_preceding_max, running_totals
from quipuline.plans.bank.ledger import LOG
from quipuline.plans.bank.log_reports import ACCOUNT_KEY
from quipuline.sources.tables import read_table


def _read_finished_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, LOG)
    return log.filter(
        col("cuenta_id").isNotNull()
        & (col("timestamp_final") > col("timestamp_inicio"))
    )


def account_lock_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrency, wait count and total lock time per account, based on finished legs.

    A sweep line over start and end events counts concurrent legs without pairwise comparisons.
    """
    endpoints = (
        struct(epoch_micros(col(timestamp_col)).alias("at"), lit(delta).alias("change"))
        for timestamp_col, delta in [("timestamp_inicio", 1), ("timestamp_final", -1)]
    )
    events = _read_finished_legs(spark, data_dir).select(
        *ACCOUNT_KEY, "id", inline(array(*endpoints))
    )
    # On timestamp ties, end events sort before start events because a leg's end time is exclusive.
    concurrency = running_totals(
        events, ACCOUNT_KEY, ["at", "change", "id"], {"holding": col("change")}
    )

    is_start = col("change") == 1
    event_micros = col("at").cast("decimal(20,0)")
    signed_boundary = when(col("holding") == 0, event_micros).when(
        is_start & (col("holding") == 1), -event_micros
    )
    return concurrency.groupBy(*ACCOUNT_KEY).agg(
        count_if(is_start).alias("operaciones"),
        F.max("holding").alias("max_simultaneas"),
        count_if(is_start & (col("holding") > 1)).alias("con_espera"),
        F.sum(signed_boundary).cast("bigint").alias("microsegundos_ocupada"),
    )


def blocked_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legs that started while their account was locked, with the blocking transaction and wait time.

    If several legs held the lock, the blocker is the one that ended last, with ties broken by highest ID.
    """
    leg_struct = struct("timestamp_final", "id", "transaccion_id")
    legs = _read_finished_legs(spark, data_dir).select(
        *ACCOUNT_KEY, "timestamp_inicio", leg_struct.alias("leg")
    )
    with_blocker = add_preceding_max(
        legs, ACCOUNT_KEY, ["timestamp_inicio", "leg.id"], col("leg"), "blocker"
    )
    wait_end = least("leg.timestamp_final", "blocker.timestamp_final")
    return with_blocker.filter(
        col("blocker.timestamp_final") > col("timestamp_inicio")
    ).select(
        *ACCOUNT_KEY,
        "leg.id",
        "leg.transaccion_id",
        col("blocker.transaccion_id").alias("bloqueada_por"),
        micros_between(col("timestamp_inicio"), wait_end).alias("microsegundos"),
    )
