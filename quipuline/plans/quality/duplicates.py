"""Detection of entities recorded under multiple keys, which unique and foreign key constraints cannot catch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    first,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    struct,
    transform,
    trim,
    xxhash64,
)

from quipuline.operators.relational import join_aggregate
from quipuline.operators.running import add_preceding_max
from quipuline.plans.bank import terms
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_table


def find_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who share an email after trimming and lowercasing, each with the lowest id for that email."""
    emails = read_table(spark, data_dir, "clientes").select(
        lower(trim("email")).alias("email"), "cliente_id"
    )
    non_empty_emails = emails.filter(col("email") != "")
    email_stats = non_empty_emails.groupBy("email").agg(
        F.min("cliente_id").alias("id_principal"), count("*").alias("num_ids")
    )
    return join_aggregate(
        non_empty_emails, email_stats.filter(col("num_ids") > 1), ["email"]
    )


def find_repeated_sales(
    spark: SparkSession, data_dir: str, within_seconds: int = 10
) -> DataFrame:
    """Return sales recorded at most ``within_seconds`` after an otherwise identical sale, with that sale's id."""
    sales = read_table(spark, data_dir, "ventas").filter(col("created_at").isNotNull())
    order_by = ["created_at", "id"]
    with_previous = add_preceding_max(
        sales, sales.drop(*order_by).columns, order_by, struct(*order_by), "previous"
    )
    is_duplicate = col("created_at") <= col("previous.created_at") + lit(
        timedelta(seconds=within_seconds)
    )
    return with_previous.filter(is_duplicate).select(
        "id", col("previous.id").alias("repite_a"), "fecha_venta", "total"
    )


def find_mistyped_transactions(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Pair unmatched debits and credits that have equal amounts, close timestamps and ids at edit distance 1.

    Such ids become equal after deleting at most one character from each, so candidates come from an equi-join
    on those deletion variants. A leg with multiple candidate matches is ambiguous and is excluded.
    """
    log = read_table(spark, data_dir, "transacciones_log")
    leg = struct("tipo_operacion", "monto", "timestamp_inicio")
    leg_counts = log.groupBy("transaccion_id").agg(
        count("*").alias("legs"), first(leg).alias("leg")
    )
    unmatched = materialize(
        leg_counts.filter(col("legs") == 1).select("transaccion_id", "leg.*"),
        "lone-legs",
    )

    txn_id = col("transaccion_id")
    positions = sequence(lit(1), length(txn_id) + 1)
    variants = array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(txn_id, lit(""), pos, 1)))
    )

    def explode_variants(leg_type: str) -> DataFrame:
        columns = [
            txn_id.alias(f"transaccion_{leg_type.lower()}"),
            col("timestamp_inicio").alias(f"{leg_type.lower()}_at"),
        ]
        return unmatched.filter(col("tipo_operacion") == leg_type).select(
            *columns, "monto", explode(variants).alias("variant")
        )

    id_columns = ["transaccion_debito", "transaccion_credito"]
    in_time_window = F.abs(col("debito_at") - col("credito_at")) <= lit(
        timedelta(seconds=within_seconds)
    )
    candidates = explode_variants(terms.DEBIT).join(
        explode_variants(terms.CREDIT), ["variant", "monto"]
    )
    pairs = (
        candidates.filter(in_time_window & (levenshtein(*id_columns, 1) == 1))
        .select(*id_columns, "monto")
        .distinct()
    )
    match_count = greatest(
        *(count("*").over(Window.partitionBy(column)) for column in id_columns)
    )
    return (
        pairs.withColumn("rivals", match_count)
        .filter(col("rivals") == 1)
        .drop("rivals")
    )
