"""Summarize and audit stored two-phase commit transactions from branch logs and control rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from quipuline.plans.bank import terms
from quipuline.sources.tables import read_table, read_tables


def is_leg_open() -> Column:
    """Return whether a leg is in a non-terminal state. Null counts as non-terminal."""
    return col("estado").isNull() | ~col("estado").isin(
        terms.LEG_COMMITTED, terms.LEG_ABORTED
    )


def is_control_open() -> Column:
    return col("estado_global").isNull() | ~col("estado_global").isin(
        terms.CONFIRMED, terms.ABORTED
    )


def is_monetary_leg() -> Column:
    return (
        col("tipo_operacion").isin(terms.DEBIT, terms.CREDIT) & col("monto").isNotNull()
    )


def signed_amount() -> Column:
    """Return a leg's amount, negated for debits and unchanged otherwise."""
    return when(col("tipo_operacion") == terms.DEBIT, -col("monto")).otherwise(
        col("monto")
    )


def vote_sums() -> list[Column]:
    """Return expressions that sum votes across control rows, since each branch records only its own."""
    return [
        F.sum(coalesce(vote_col, lit(0))).alias(vote_col)
        for vote_col in ("votos_commit", "votos_abort")
    ]


def all_voted_commit() -> Column:
    return col("votos_commit") == terms.REQUIRED_VOTES


def decision() -> Column:
    """Return the coordinator's decision based on the vote totals."""
    return (
        when(all_voted_commit(), terms.PROCEED_TO_COMMIT)
        .when(col("votos_abort") > 0, terms.PROCEED_TO_ABORT)
        .otherwise(terms.AWAITING_VOTES)
    )


def summarize_control(control: DataFrame) -> DataFrame:
    """Aggregate control rows per transaction into a row count (``sucursales``), vote totals and counts by state."""
    return control.groupBy("transaccion_id").agg(
        count("*").alias("sucursales"),
        *vote_sums(),
        count_if(col("estado_global") == terms.CONFIRMED).alias(
            "controles_confirmados"
        ),
        count_if(col("estado_global") == terms.ABORTED).alias("controles_abortados"),
        count_if(is_control_open()).alias("controles_abiertos"),
    )


def summarize_transactions(log: DataFrame, control: DataFrame) -> DataFrame:
    """Full outer join leg counts by state with ``summarize_control``, filling missing counts with zero."""
    leg_counts = log.groupBy("transaccion_id").agg(
        count("*").alias("operaciones"),
        count_if(col("estado") == terms.LEG_PREPARED).alias("preparadas"),
        count_if(col("estado") == terms.LEG_COMMITTED).alias("confirmadas"),
        count_if(col("estado") == terms.LEG_ABORTED).alias("abortadas"),
        count_if(is_leg_open()).alias("operaciones_abiertas"),
    )
    return leg_counts.join(summarize_control(control), "transaccion_id", "full").fillna(
        0
    )


def decide_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's vote totals across all branches and the coordinator's decision."""
    summary = summarize_control(read_table(spark, data_dir, "control_2pc"))
    return summary.select(
        "transaccion_id",
        "sucursales",
        "votos_commit",
        "votos_abort",
        decision().alias("decision"),
    )


def transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's leg counts and control state.

    ``en_duda`` flags transactions with legs still prepared; ``incoherente``, those with both commit and abort records.
    """
    summary = summarize_transactions(
        *read_tables(spark, data_dir, "transacciones_log", "control_2pc")
    )
    is_confirmed = col("controles_confirmados") > 0
    is_aborted = col("controles_abortados") > 0
    control_state = (
        when(col("sucursales") == 0, "SIN_CONTROL")
        .when(is_confirmed & is_aborted, "CONFLICTO")
        .when(is_confirmed, terms.CONFIRMED)
        .when(is_aborted, terms.ABORTED)
        .otherwise("ABIERTA")
    )
    return summary.select(
        "transaccion_id",
        "operaciones",
        "preparadas",
        "confirmadas",
        "abortadas",
        control_state.alias("estado_control"),
        (col("preparadas") > 0).alias("en_duda"),
        (has_any_commit() & has_any_abort()).alias("incoherente"),
    )


def has_any_commit() -> Column:
    """Return whether any leg or control row of a summarized transaction has been committed."""
    return col("confirmadas") + col("controles_confirmados") > 0


def has_any_abort() -> Column:
    return col("abortadas") + col("controles_abortados") > 0
