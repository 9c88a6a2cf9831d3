"""Consolidation of per-branch tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quipuline.plans.bank.ledger import ACCOUNTS, LOG
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.tables import read_branches


def consolidate_branches(
    spark: SparkSession, branches: dict[str, str], output_dir: str | None = None
) -> DataFrame:
    """Write the accounts and logs of all branches to one table each, and return activity per account.

    ``branches`` maps each branch name to its data directory. IDs are not unique across branches, so rows are
    tagged with their branch, and accounts are keyed by branch and ID.
    """
    folder = OutputFolder(spark, output_dir)
    with folder.publish() as out:
        for table in (ACCOUNTS, LOG):
            out.replace(table, read_branches(spark, branches, table))

    activity = (
        folder.read(LOG)
        .groupBy("sucursal", col("cuenta_id").alias("id"))
        .agg(
            count("*").alias("operaciones"),
            F.max("timestamp_inicio").alias("ultima_operacion"),
        )
    )
    accounts = folder.read(ACCOUNTS).select("sucursal", "id", "numero_cuenta", "saldo")
    return accounts.join(activity, ["sucursal", "id"], "left").fillna(0, "operaciones")
