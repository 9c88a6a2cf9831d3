"""Saga storage helpers: table names, JSON payload serialization and step progress."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, to_json

from quipuline.functions import payloads
from quipuline.functions.money import AMOUNT_TYPE
from quipuline.plans.bank import terms

ORDERS = "saga_ordenes"
STEPS = "saga_pasos"
EVENTS = "saga_eventos"
PAYLOAD_FIELDS = {
    "cuenta_origen": "string",
    "cuenta_destino": "string",
    "monto": AMOUNT_TYPE,
    "db_destino": "string",
}
ALL_STEPS = (terms.RESERVE_STEP, terms.CREDIT_STEP, terms.DEBIT_STEP)


def to_payload() -> Column:
    """Serialize a request as its saga's JSON payload, keeping null fields."""
    return to_json(struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"})


def with_payload(sagas: DataFrame) -> DataFrame:
    """Replace the ``datos`` JSON column with its parsed fields. Missing or malformed fields are null."""
    parsed = sagas.withColumn(
        "datos", payloads.parse_json_object(col("datos"), PAYLOAD_FIELDS)
    )
    fields = {
        name: payloads.get_field(col("datos"), name, dtype)
        for name, dtype in PAYLOAD_FIELDS.items()
    }
    return parsed.withColumns(fields).drop("datos")


def summarize_step_progress(steps: DataFrame) -> DataFrame:
    """Summarize, per saga, which steps executed and whether any ``failed``. Duplicate step rows count once."""
    is_executed = col("estado") == terms.STEP_EXECUTED
    return steps.groupBy("orden_id").agg(
        (count_if(col("estado") == terms.STEP_FAILED) > 0).alias("failed"),
        *(
            bool_or(is_executed & (col("numero_paso") == step)).alias(
                f"executed_{step}"
            )
            for step in ALL_STEPS
        ),
    )


def is_step_executed(step: int) -> Column:
    """Check whether ``summarize_step_progress`` flagged the step as executed; false for a saga without step rows."""
    return coalesce(f"executed_{step}", lit(False))
