"""Graph analysis of transfer requests: independently settleable account groups and potential deadlocks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from quipuline.functions.money import is_positive
from quipuline.functions.times import floor_timestamp, micros_between
from quipuline.operators.components import connected_components
from quipuline.operators.cycles import strongly_connected_components
from quipuline.operators.proximity import join_within_tolerance
from quipuline.operators.relational import join_aggregate
from quipuline.plans.bank.requests import is_not_cancelled, read_batch, with_accounts
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_table

EDGE_COLUMNS = ["cuenta_origen", "cuenta_destino"]
MINUTE = timedelta(minutes=1)


def crossing_transfers(
    spark: SparkSession, data_dir: str, within_seconds: float = 5.0
) -> DataFrame:
    """Find deadlock-prone pairs of opposite transfers between two accounts, issued within ``within_seconds``."""
    requests = read_table(spark, data_dir, "solicitudes")

    def select_direction(low_col: str, high_col: str, suffix: str) -> DataFrame:
        directed = requests.filter(col(low_col) < col(high_col)).select(
            low_col, high_col, "seq", "ts"
        )
        return directed.distinct().toDF("low", "high", f"seq_{suffix}", f"ts_{suffix}")

    ascending = select_direction(*EDGE_COLUMNS, "up")
    descending = select_direction(*reversed(EDGE_COLUMNS), "down")
    pairs = join_within_tolerance(
        ascending,
        descending,
        ["low", "high"],
        "ts_up",
        "ts_down",
        timedelta(seconds=within_seconds),
    )
    is_ascending_first = col("seq_up") < col("seq_down")
    return pairs.select(
        least("seq_up", "seq_down").alias("seq_a"),
        greatest("seq_up", "seq_down").alias("seq_b"),
        when(is_ascending_first, col("low"))
        .otherwise(col("high"))
        .alias("cuenta_origen"),
        when(is_ascending_first, col("high"))
        .otherwise(col("low"))
        .alias("cuenta_destino"),
        F.abs(micros_between(col("ts_up"), col("ts_down"))).alias("microsegundos"),
    )


def deadlock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose transfers form cycles of any length within a one-minute tumbling window.

    ``nudo`` identifies each strongly connected component by its lowest account number.
    """
    minute = floor_timestamp(col("ts"), MINUTE)
    edges = (
        read_table(spark, data_dir, "solicitudes")
        .select(minute, *EDGE_COLUMNS)
        .toDF("graph", "src", "dst")
    )
    components = strongly_connected_components(edges).select(
        "graph", "node", "component", "size"
    )
    return components.toDF("minuto", "numero_cuenta", "nudo", "num_cuentas")


def deadlock_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the requests to defer so that each minute's transfer graph is acyclic.

    Every cycle has an ascending edge (to a higher account number) and a descending one. Deferring the
    less frequent direction in each strongly connected component, descending on a tie, breaks all its
    cycles and affects at most half of its requests.
    """
    components = materialize(
        deadlock_cycles(spark, data_dir).drop("num_cuentas"), "knots"
    )
    edges = read_table(spark, data_dir, "solicitudes").filter(
        col("cuenta_origen") != col("cuenta_destino")
    )
    edges = edges.withColumn("minuto", floor_timestamp(col("ts"), MINUTE))
    edges = edges.join(
        components.withColumnRenamed("numero_cuenta", "cuenta_origen"),
        ["minuto", "cuenta_origen"],
    )
    edges = edges.join(
        components.withColumnRenamed("numero_cuenta", "cuenta_destino"),
        ["minuto", "cuenta_destino", "nudo"],
    )
    edges = materialize(
        edges.select("minuto", "nudo", "seq", *EDGE_COLUMNS).distinct(), "tied-requests"
    )

    is_descending = col("cuenta_origen") > col("cuenta_destino")
    victim_direction = edges.groupBy("minuto", "nudo").agg(
        (2 * count_if(is_descending) <= count("*")).alias("hold_downward")
    )
    joined = join_aggregate(edges, victim_direction, ["minuto", "nudo"])
    return joined.filter(is_descending == col("hold_downward")).select(*edges.columns)


def find_independent_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by connected component of the transfer graph, so each group can be settled independently."""
    requests, accounts = read_batch(spark, data_dir)
    eligible_requests = requests.filter(is_not_cancelled() & is_positive(col("monto")))
    edges = (
        with_accounts(eligible_requests, accounts, "inner")
        .select(*EDGE_COLUMNS)
        .toDF("src", "dst")
    )
    components = connected_components(edges).withColumnRenamed("node", "numero_cuenta")
    return accounts.join(components, "numero_cuenta", "left").select(
        "numero_cuenta",
        coalesce("component", "numero_cuenta").alias("grupo"),
        coalesce("size", lit(1)).alias("num_cuentas"),
    )
