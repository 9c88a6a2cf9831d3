"""Ingestion of customer records with JSON payloads into the customer table.

Both jobs maintain the ``clientes`` table in their output folder. The first run initializes it from the
data folder's table; later runs continue from the stored one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, length, lit, map_keys, when

from quipuline.functions import payloads
from quipuline.functions.text import case_when
from quipuline.operators.changes import append_rows, merge_changes
from quipuline.operators.running import assign_ids
from quipuline.sources.outputs import REASON_COLUMN, OutputFolder, quarantine_table_name
from quipuline.sources.schemas import COLUMNS, MAX_COLUMN_LENGTHS, get_column_names
from quipuline.sources.scratch import materialize, short_lived_scratch
from quipuline.sources.tables import read_table

NEW, CHANGE, REMOVAL = "ALTA", "CAMBIO", "BAJA"
FIELDS = {
    name: dtype for name, dtype in COLUMNS["clientes"].items() if name != "cliente_id"
}
DEFAULTS = {"activo": True}
CUSTOMERS = "clientes"
REJECTED_RECORDS = quarantine_table_name("clientes_entrada")


def parse_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and parse their payloads into typed columns, listing the keys present in ``fields``.

    Invalid records get a rejection reason in ``motivo`` and keep their raw payload. Deletes skip validation.
    """
    payload = col("_payload")
    parsed = records.distinct().withColumn(
        "_payload", payloads.parse_json_object(col("datos"), FIELDS)
    )
    typed = parsed.withColumns(
        {
            name: payloads.get_field(payload, name, dtype)
            for name, dtype in FIELDS.items()
        }
    )
    rejection_rules = [
        (payload.isNull(), "NO_ES_OBJETO_JSON"),
        *(
            (payloads.has_value(payload, n) & col(n).isNull(), f"VALOR_INVALIDO: {n}")
            for n in FIELDS
        ),
        *(
            (length(n) > limit, f"DEMASIADO_ANCHO: {n}")
            for n, limit in MAX_COLUMN_LENGTHS["clientes"].items()
        ),
    ]
    validated = typed.withColumn(
        REASON_COLUMN, when(col("operacion") != REMOVAL, case_when(rejection_rules))
    )
    payload_columns = {
        "fields": map_keys(payload),
        "datos": when(col(REASON_COLUMN).isNotNull(), col("datos")),
    }
    return validated.withColumns(payload_columns).drop("_payload")


def _select_rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col(REASON_COLUMN).isNotNull()).select(
        *get_column_names("clientes_entrada"), REASON_COLUMN
    )


def _read_current_customers(folder: OutputFolder, data_dir: str) -> DataFrame:
    """Read the current customer table, with the source record id (``entrada_id``) of each appended customer."""
    initial_customers = read_table(folder.spark, data_dir, "clientes")
    return folder.read_or(
        CUSTOMERS, initial_customers.withColumn("entrada_id", lit(None).cast("bigint"))
    )


@short_lived_scratch()
def append_new_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid sign-up records as customers, and return the table.

    New ids continue after the highest one, in arrival order. An omitted ``activo`` defaults to true, while an
    explicit null stays null. Invalid records are quarantined. A rerun skips records already ingested.
    """
    folder = OutputFolder(spark, output_dir)
    customers = _read_current_customers(folder, data_dir)
    assigned_ids = folder.read_or(
        "altas", customers.select("entrada_id", "cliente_id").limit(0)
    )
    records = read_table(spark, data_dir, "clientes_entrada").filter(
        col("operacion") == NEW
    )
    parsed = materialize(
        parse_records(records.join(assigned_ids, "entrada_id", "left_anti")), "sign-ups"
    )

    # Include previously assigned ids, so they are not reused after their customers are deleted.
    max_id = (
        customers.select("cliente_id")
        .union(assigned_ids.select("cliente_id"))
        .agg(F.max("cliente_id"))
        .first()[0]
    )
    defaults = {
        name: when(array_contains("fields", name), col(name)).otherwise(value)
        for name, value in DEFAULTS.items()
    }
    valid = (
        parsed.filter(col(REASON_COLUMN).isNull())
        .withColumns(defaults)
        .select("entrada_id", *FIELDS)
    )

    with folder.publish() as out:
        out.append_new(
            REJECTED_RECORDS, _select_rejected_records(parsed), ["entrada_id"]
        )
        out.append(
            "altas", assign_ids(valid, "entrada_id", "cliente_id", after=max_id or 0)
        )
        initial_customers = customers.limit(0) if folder.has(CUSTOMERS) else customers
        out.append(CUSTOMERS, append_rows(initial_customers, out.written("altas")))
    return folder.read(CUSTOMERS)


@short_lived_scratch()
def merge_customer_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes, in arrival order, into a new snapshot of the customer table.

    An upsert sets only the fields in its payload, and inserts the customer if missing. An invalid record is
    quarantined in full. The merge is idempotent.
    """
    folder = OutputFolder(spark, output_dir)
    records = read_table(spark, data_dir, "clientes_entrada")
    keyed_records = records.filter(
        col("operacion").isin(CHANGE, REMOVAL) & col("cliente_id").isNotNull()
    )
    parsed = materialize(parse_records(keyed_records), "changes")
    changes = parsed.filter(col(REASON_COLUMN).isNull()).withColumn(
        "removed", col("operacion") == REMOVAL
    )
    merged = merge_changes(
        _read_current_customers(folder, data_dir),
        changes,
        "cliente_id",
        "entrada_id",
        DEFAULTS,
    )

    with folder.publish() as out:
        out.append_new(
            REJECTED_RECORDS, _select_rejected_records(parsed), ["entrada_id"]
        )
        out.replace(CUSTOMERS, merged)
    return folder.read(CUSTOMERS).drop("entrada_id")
