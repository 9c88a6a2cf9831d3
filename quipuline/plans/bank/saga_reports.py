"""Reports on stored sagas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    lit,
    lower,
    max_by,
)

from quipuline.functions.times import micros_between
from quipuline.operators.relational import (
    get_latest_parent_children,
    join_null_safe,
    union_all,
)
from quipuline.operators.running import exact_percentiles
from quipuline.plans.bank import terms
from quipuline.plans.bank.requests import is_in_requested_branch
from quipuline.plans.bank.saga_tables import ORDERS, STEPS, with_payload
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_tables

COUNTED_STATES = {
    "ejecutados": terms.STEP_EXECUTED,
    "fallidos": terms.STEP_FAILED,
    "compensados": terms.STEP_COMPENSATED,
}


def latest_saga_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saga with all its steps, actions, compensations and errors."""
    orders, steps = read_tables(spark, data_dir, ORDERS, STEPS)
    sagas = orders.select(
        "orden_id", col("estado").alias("estado_saga"), "timestamp_inicio"
    )
    detail_columns = ["accion_ejecutada", "compensacion_ejecutada", "error_mensaje"]
    return (
        get_latest_parent_children(sagas, steps, "orden_id", "timestamp_inicio")
        .select(
            "id",
            "orden_id",
            "estado_saga",
            "numero_paso",
            "nombre_paso",
            "estado",
            *detail_columns,
        )
        .orderBy(asc_nulls_last("numero_paso"), "id")
    )


def audit_saga_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished sagas that lost money to an invalid destination or created money through an unreversed credit."""
    orders, steps, accounts = read_tables(spark, data_dir, ORDERS, STEPS, "cuentas")

    destinations = accounts.select("numero_cuenta", "sucursal").toDF(
        "cuenta_destino", "sucursal_destino"
    )
    completed = with_payload(orders.filter(col("estado") == terms.SAGA_COMPLETED))
    unmatched = completed.join(destinations, "cuenta_destino", "left").filter(
        ~is_in_requested_branch()
    )

    credits = steps.filter(
        (col("numero_paso") == terms.CREDIT_STEP)
        & (col("estado") == terms.STEP_EXECUTED)
    )
    unsuccessful = orders.filter(
        col("estado").isin(terms.SAGA_COMPENSATED, terms.SAGA_FAILED)
    )
    unreversed = with_payload(
        unsuccessful.join(
            credits.select("orden_id").distinct(), "orden_id", "left_semi"
        )
    )

    return union_all(
        sagas.select(
            "orden_id", lit(finding).alias("hallazgo"), "cuenta_destino", "monto"
        )
        for finding, sagas in [
            ("DINERO_PERDIDO", unmatched),
            ("CREDITO_SIN_REVERTIR", unreversed),
        ]
    )


def saga_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts by state and the exact median and 95th percentile latency, per destination branch and step.

    Latency is measured in microseconds from the saga's start to the step's execution. Repeated steps are
    deduplicated, keeping the latest record.
    """
    orders, steps = read_tables(spark, data_dir, ORDERS, STEPS)
    # Aggregate boolean flags instead of the state string so Spark can use hash aggregation.
    latest_steps = (
        steps.dropna(subset=["orden_id", "numero_paso"])
        .groupBy("orden_id", "numero_paso")
        .agg(
            max_by("timestamp_ejecucion", "id").alias("timestamp_ejecucion"),
            *(
                max_by(col("estado") == state, "id").alias(name)
                for name, state in COUNTED_STATES.items()
            ),
        )
    )
    latency = micros_between(col("timestamp_inicio"), col("timestamp_ejecucion"))
    step_metrics = latest_steps.join(with_payload(orders), "orden_id").select(
        lower("db_destino").alias("db_destino"),
        "numero_paso",
        *COUNTED_STATES,
        latency.alias("delay"),
    )
    step_metrics = materialize(step_metrics, "timed-steps")

    group_keys = ["db_destino", "numero_paso"]
    counts = step_metrics.groupBy(*group_keys).agg(
        count("*").alias("pasos"), *(count_if(n).alias(n) for n in COUNTED_STATES)
    )
    percentiles = exact_percentiles(
        step_metrics, group_keys, "delay", {"mediana_us": 50, "p95_us": 95}
    )
    return join_null_safe(counts, percentiles, group_keys, "left")
