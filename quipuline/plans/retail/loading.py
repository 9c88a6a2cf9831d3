"""Load the retail extracts and cluster the tables to speed up reports and lookups."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from quipuline.functions.text import case_when
from quipuline.operators.checks import column_width
from quipuline.operators.relational import union_all
from quipuline.operators.statistics import count_table_rows
from quipuline.sources.clustering import bloom_filter_options, cluster_by_columns
from quipuline.sources.outputs import (
    REASON_COLUMN,
    OutputFolder,
    OutputSnapshot,
    quarantine_table_name,
)
from quipuline.sources.schemas import FOREIGN_KEYS, MAX_COLUMN_LENGTHS
from quipuline.sources.tables import read_table

# Listed in dependency order: parent tables before child tables.
RETAIL_TABLES = ("clientes", "productos", "pedidos", "detalle_pedidos")
VALUE_TOO_WIDE = "DEMASIADO_ANCHO"
ORPHAN = "HUERFANA"

# Per table: (clustering columns for report filters and joins, Bloom filter columns for point lookups).
REPORT_LAYOUTS = {
    "clientes": (["ciudad", "cliente_id"], ["email"]),
    "productos": (["producto_id"], []),
    "pedidos": (["estado", "fecha_pedido", "pedido_id"], ["cliente_id"]),
    "detalle_pedidos": (["pedido_id", "producto_id", "detalle_id"], []),
}


def load_retail_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four retail extracts, and return per-table counts of rows read, loaded and quarantined.

    Rows that exceed a length limit or reference a parent that was not loaded are quarantined with the
    reason and column; length violations take precedence. Rejections cascade from parent to child tables.
    All tables are published atomically, and a rerun overwrites them.
    """
    folder = OutputFolder(spark, output_dir)
    with folder.publish() as out:
        for table in RETAIL_TABLES:
            out.replace(
                table,
                _validate_extract(read_table(spark, data_dir, table), table, out),
                quarantine=True,
            )
    return union_all(_compute_load_counts(folder, table) for table in RETAIL_TABLES)


def _validate_extract(
    extract: DataFrame, table: str, snapshot: OutputSnapshot
) -> DataFrame:
    limits = MAX_COLUMN_LENGTHS.get(table, {})
    checks = [
        (column_width(extract, name) > limit, f"{VALUE_TOO_WIDE}: {name}")
        for name, limit in limits.items()
    ]
    df = extract
    for parent, key_mapping in FOREIGN_KEYS.get(table, {}).items():
        [(foreign_key, parent_key)] = key_mapping.items()
        match_col = f"_in_{parent}"
        parent_keys = snapshot.read(parent).select(
            col(parent_key).alias(foreign_key), lit(True).alias(match_col)
        )
        df = df.join(parent_keys, foreign_key, "left")
        checks.append(
            (
                col(foreign_key).isNotNull() & col(match_col).isNull(),
                f"{ORPHAN}: {foreign_key}",
            )
        )
    return df.select(*extract.columns, case_when(checks).alias(REASON_COLUMN))


def _compute_load_counts(folder: OutputFolder, table: str) -> DataFrame:
    accepted = folder.read(table).select(lit(None).cast("string").alias(REASON_COLUMN))
    reason = col(REASON_COLUMN)
    return accepted.unionByName(
        folder.read(quarantine_table_name(table)).select(REASON_COLUMN)
    ).agg(
        lit(table).alias("tabla"),
        count("*").alias("leidas"),
        count_if(reason.isNull()).alias("cargadas"),
        count_if(reason.startswith(VALUE_TOO_WIDE)).alias("por_ancho"),
        count_if(reason.startswith(ORPHAN)).alias("huerfanas"),
    )


def cluster_retail_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the retail tables clustered by the report filter columns, and return their row counts.

    Reports that use the output folder as their ``data_dir`` benefit from data skipping on city, status and date.
    """
    folder = OutputFolder(spark, output_dir)
    with folder.publish() as out:
        for table, (cluster_cols, bloom_filter_cols) in REPORT_LAYOUTS.items():
            df = read_table(spark, data_dir, table)
            out.replace(
                table,
                cluster_by_columns(df, cluster_cols),
                **bloom_filter_options(bloom_filter_cols),
            )
    return count_table_rows({table: folder.read(table) for table in REPORT_LAYOUTS})


def cluster_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = 5_000_000,
    min_files: int = 8,
) -> DataFrame:
    """Write the orders clustered by customer and date across files, and return each order with its file name."""
    orders = read_table(spark, data_dir, "pedidos")
    num_files = max(min_files, math.ceil(orders.count() / rows_per_file))
    clustered = cluster_by_columns(
        orders, ["cliente_id", "fecha_pedido", "pedido_id"], num_files
    )
    stored = OutputFolder(spark, output_dir).save("pedidos", clustered)
    return stored.select(*orders.columns, col("_metadata.file_name").alias("archivo"))
