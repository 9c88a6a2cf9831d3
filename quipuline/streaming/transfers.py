"""Streaming transfer jobs: request authorization and per-account burst detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, greatest, lit

from quipuline.functions.money import AMOUNT_TYPE, total
from quipuline.functions.times import floor_timestamp
from quipuline.plans.bank.ledger import POSTING_RESULTS, undecided
from quipuline.plans.bank.transfers import decide_transfers, record_outcomes
from quipuline.sources.outputs import OutputFolder, Publication, OutputSnapshot
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_table, stream_table
from quipuline.streaming.keyed import KeyedTable
from quipuline.streaming.runner import run_stream

REMAINING_FUNDS = KeyedTable("fondos_restantes", ["numero_cuenta"])
SEEN_REQUESTS_TABLE = "solicitudes_vistas"
# All sessions are stored, since a short one may still grow. Bursts are those that reach the alert threshold.
REQUEST_SESSIONS = KeyedTable("rachas", ["cuenta_origen", "inicio"])
BURSTS = KeyedTable("rafagas", REQUEST_SESSIONS.key)


def stream_post_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Authorize requests as they arrive in ``seq`` order, posting or rejecting each exactly once.

    Each source account's remaining funds are stored in a table published with the decisions. Unlike per-key
    streaming state, this lets the batch operator spread a hot account across many tasks. Incoming transfers
    do not increase the available funds.
    """
    accounts = read_table(spark, data_dir, "cuentas")

    def authorize_batch(publication: Publication, requests: DataFrame) -> None:
        funds = accounts
        if publication.has(POSTING_RESULTS):
            requests = undecided(requests, publication.read(POSTING_RESULTS))
            funds = _get_remaining_funds(accounts, requests, publication)
        completed = record_outcomes(
            publication, POSTING_RESULTS, decide_transfers(requests, funds)
        )
        remaining = (
            F.min(col("disponible") - col("monto")).cast(AMOUNT_TYPE).alias("restante")
        )
        REMAINING_FUNDS.upsert(
            publication,
            completed.groupBy(col("cuenta_origen").alias("numero_cuenta")).agg(
                remaining
            ),
        )

    folder = OutputFolder(spark, output_dir)
    request_stream = stream_table(spark, data_dir, "solicitudes", files_per_batch)
    run_stream(request_stream, folder, POSTING_RESULTS, authorize_batch, every_seconds)
    return folder.read(POSTING_RESULTS).select("seq", "disponible", "resultado")


def _get_remaining_funds(
    accounts: DataFrame, requests: DataFrame, snapshot: OutputSnapshot
) -> DataFrame:
    """Return the accounts referenced by ``requests``, with ``saldo`` set to their remaining funds."""
    account_keys = requests.select(
        explode(array("cuenta_origen", "cuenta_destino")).alias("numero_cuenta")
    ).distinct()
    batch_accounts = accounts.join(account_keys, "numero_cuenta", "left_semi")
    balances = batch_accounts.join(
        REMAINING_FUNDS.read(snapshot, only=account_keys), "numero_cuenta", "left"
    )
    return materialize(
        balances.withColumn("saldo", coalesce("restante", "saldo")), "funds"
    )


def stream_request_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    gap_seconds: int = 60,
    at_least: int = 3,
) -> DataFrame:
    """Maintain an alert for each session of ``at_least`` or more requests from one source account.

    A gap longer than ``gap_seconds`` ends a session. New requests are pre-aggregated into time slots of that
    length, which cannot contain a session boundary, so a hot account is reduced to one row per slot before
    sorting. The slots are then merged with nearby stored sessions: a late request can extend a burst or merge two.
    """
    gap = timedelta(seconds=gap_seconds)
    is_burst = col("num_solicitudes") >= at_least

    def update_alerts(publication: Publication, requests: DataFrame) -> None:
        if publication.has(SEEN_REQUESTS_TABLE):
            requests = undecided(requests, publication.read(SEEN_REQUESTS_TABLE))
        publication.append(SEEN_REQUESTS_TABLE, requests.distinct())
        slots = _aggregate_by_time_slot(publication.written(SEEN_REQUESTS_TABLE), gap)
        nearby_sessions = (
            _find_nearby_sessions(slots, publication, gap)
            if publication.has(REQUEST_SESSIONS.name)
            else slots.limit(0)
        )

        sessions = materialize(
            _merge_sessions(slots.unionByName(nearby_sessions), gap), "runs"
        )
        stale_sessions = nearby_sessions.join(
            sessions, REQUEST_SESSIONS.key, "left_anti"
        )
        REQUEST_SESSIONS.upsert(publication, sessions, removed=stale_sessions)
        BURSTS.upsert(
            publication,
            sessions.filter(is_burst),
            removed=stale_sessions.filter(is_burst),
        )

    folder = OutputFolder(spark, output_dir)
    request_stream = stream_table(spark, data_dir, "solicitudes", files_per_batch)
    requests_with_source = request_stream.select(
        "seq", "ts", "cuenta_origen", "monto"
    ).dropna(subset="cuenta_origen")
    run_stream(requests_with_source, folder, BURSTS.name, update_alerts, every_seconds)
    return BURSTS.read(folder)


def _aggregate_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate intervals into one row per source account and ``group_key``."""
    grouped = intervals.withColumn("run", group_key).groupBy("cuenta_origen", "run")
    return grouped.agg(
        F.min("inicio").alias("inicio"),
        F.max("fin").alias("fin"),
        F.sum("num_solicitudes").alias("num_solicitudes"),
        total("monto").alias("monto"),
    ).drop("run")


def _aggregate_by_time_slot(requests: DataFrame, gap: timedelta) -> DataFrame:
    event_time = col("ts")
    interval_columns = {
        "inicio": event_time,
        "fin": event_time,
        "num_solicitudes": lit(1),
        "monto": greatest("monto", lit(0)),
    }
    return _aggregate_intervals(
        requests.withColumns(interval_columns), floor_timestamp(event_time, gap)
    )


def _find_nearby_sessions(
    slots: DataFrame, snapshot: OutputSnapshot, gap: timedelta
) -> DataFrame:
    """Return the stored sessions within ``gap`` of the time range covered by their source account's slots."""
    bounds = slots.groupBy("cuenta_origen").agg(
        (F.min("inicio") - lit(gap)).alias("desde"),
        (F.max("fin") + lit(gap)).alias("hasta"),
    )
    bounds = materialize(bounds, "reach")
    sessions = REQUEST_SESSIONS.read(snapshot, only=bounds.select("cuenta_origen"))
    overlaps_bounds = (col("fin") >= col("desde")) & (col("inicio") <= col("hasta"))
    return materialize(
        sessions.join(bounds, "cuenta_origen")
        .filter(overlaps_bounds)
        .select(*sessions.columns),
        "nearby-runs",
    )


def _merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each source account's intervals that overlap or are at most ``gap`` apart."""
    account_window = Window.partitionBy("cuenta_origen").orderBy("inicio")
    previous_end = F.max("fin").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_pause", col("inicio") > previous_end + lit(gap)
    )
    return _aggregate_intervals(flagged, count_if("after_pause").over(account_window))
