"""Streaming two-phase commit jobs: vote tallies and debit/credit reconciliation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, when

from quipuline.operators.proximity import join_within_tolerance
from quipuline.operators.relational import union_all
from quipuline.plans.bank import terms, transactions
from quipuline.sources.outputs import OutputFolder, Publication
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import stream_table
from quipuline.streaming.keyed import KeyedTable
from quipuline.streaming.runner import run_stream

DECISIONS = KeyedTable("decisiones", ["transaccion_id"])
MATCHES = KeyedTable(
    "conciliacion", ["sucursal_debito", "id_debito", "sucursal_credito", "id_credito"]
)
SEEN_LEGS_TABLE = "operaciones_vistas"
# Maps each leg type to its column suffix in the output and its result when unmatched.
LEG_SIDES = {
    terms.DEBIT: ("debito", "SIN_CREDITO"),
    terms.CREDIT: ("credito", "SIN_DEBITO"),
}


def stream_vote_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain each transaction's vote tally and decision, regardless of how late its control rows arrive."""
    control_rows = stream_table(spark, data_dir, "control_2pc", files_per_batch)
    tallies = control_rows.groupBy("transaccion_id").agg(*transactions.vote_sums())
    decisions = tallies.withColumn("decision", transactions.decision())
    folder = OutputFolder(spark, output_dir)
    run_stream(decisions, folder, DECISIONS.name, DECISIONS.upsert, every_seconds)
    return DECISIONS.read(folder)


def stream_match_legs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    within_seconds: int = 60,
) -> DataFrame:
    """Match each debit to its transaction's credits that started within ``within_seconds``, and list unmatched legs.

    A watermarked join would drop late legs and delay the most recent ones. Instead, a leg is emitted as
    unmatched immediately, and that row is deleted when a match arrives, however late. Legs are persisted
    in a table, from which each micro-batch reads only the dates that it could match.
    """
    tolerance = timedelta(seconds=within_seconds)
    legs = (
        stream_table(spark, data_dir, "transacciones_log", files_per_batch)
        .filter(
            col("tipo_operacion").isin(*LEG_SIDES) & col("timestamp_inicio").isNotNull()
        )
        .select(
            "transaccion_id",
            "tipo_operacion",
            "sucursal",
            "id",
            "monto",
            col("timestamp_inicio").alias("at"),
        )
        .withColumn("dia", col("at").cast("date"))
    )

    def match_batch(publication: Publication, batch: DataFrame) -> None:
        stored_legs = publication.get(SEEN_LEGS_TABLE)
        publication.append(SEEN_LEGS_TABLE, batch.sortWithinPartitions("dia"))
        new_legs = publication.written(SEEN_LEGS_TABLE)
        candidates = (
            new_legs.limit(0)
            if stored_legs is None
            else materialize(
                _find_candidate_legs(stored_legs, new_legs, tolerance), "partners"
            )
        )

        pairs = materialize(
            union_all(
                [
                    _match_legs(new_legs, new_legs.union(candidates), tolerance),
                    _match_legs(candidates, new_legs, tolerance),
                ]
            ),
            "pairs",
        )
        matched_keys = union_all(
            pairs.select(f"sucursal_{suffix}", f"id_{suffix}").toDF("sucursal", "id")
            for suffix, _ in LEG_SIDES.values()
        )
        unmatched = _build_unmatched_rows(
            new_legs.join(matched_keys, matched_keys.columns, "left_anti")
        )
        stale_unmatched = _build_unmatched_rows(
            candidates.join(matched_keys, matched_keys.columns, "left_semi")
        )
        MATCHES.upsert(
            publication, pairs.unionByName(unmatched), removed=stale_unmatched
        )

    folder = OutputFolder(spark, output_dir)
    run_stream(legs, folder, MATCHES.name, match_batch, every_seconds)
    return MATCHES.read(folder)


def _find_candidate_legs(
    stored_legs: DataFrame, new_legs: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return stored legs that share a transaction with a new leg, limited to dates within ``tolerance`` of any new leg."""
    start_date, end_date = (
        (col("at") + lit(offset)).cast("date") for offset in (-tolerance, tolerance)
    )
    dates = (
        new_legs.select(explode(sequence(start_date, end_date)).alias("dia"))
        .agg(collect_set("dia"))
        .first()[0]
    )
    legs_in_range = stored_legs.filter(col("dia").isin(dates))
    return legs_in_range.join(
        new_legs.select("transaccion_id").distinct(), "transaccion_id", "left_semi"
    )


def _match_legs(
    debit_source: DataFrame, credit_source: DataFrame, tolerance: timedelta
) -> DataFrame:
    def select_side(legs: DataFrame, leg_type: str) -> DataFrame:
        side_columns = [
            col(name).alias(f"{name}_{LEG_SIDES[leg_type][0]}")
            for name in ("sucursal", "id", "monto", "at")
        ]
        return legs.filter(col("tipo_operacion") == leg_type).select(
            "transaccion_id", *side_columns
        )

    debits = select_side(debit_source, terms.DEBIT)
    credits = select_side(credit_source, terms.CREDIT)
    result = when(col("monto_debito") == col("monto_credito"), "CUADRA").otherwise(
        "MONTO_DISTINTO"
    )
    matched = join_within_tolerance(
        debits, credits, ["transaccion_id"], "at_debito", "at_credito", tolerance
    )
    return matched.select("transaccion_id", *MATCHES.key, result.alias("resultado"))


def _build_unmatched_rows(legs: DataFrame) -> DataFrame:
    """Build the output rows that mark the given legs as unmatched."""
    operation_type = col("tipo_operacion")
    side_columns = [
        when(operation_type == leg_type, col(name)).alias(f"{name}_{suffix}")
        for leg_type, (suffix, _) in LEG_SIDES.items()
        for name in ("sucursal", "id")
    ]
    result = when(operation_type == terms.DEBIT, LEG_SIDES[terms.DEBIT][1]).otherwise(
        LEG_SIDES[terms.CREDIT][1]
    )
    return legs.select("transaccion_id", *side_columns, result.alias("resultado"))
