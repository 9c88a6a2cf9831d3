"""Maintenance jobs for the partitioned sales tables: monthly partitions, retention and storage reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, trunc

from quipuline.functions.money import coalesce_to_zero
from quipuline.operators.relational import union_all
from quipuline.plans.sales import layouts
from quipuline.plans.sales.layouts import (
    CUSTOMER_BUCKETS,
    HYBRID_TABLE,
    RANGE_TABLE,
    get_or_create_table,
    get_or_create_sales_copy,
)
from quipuline.plans.sales.loading import build_bucket_report, with_overflow_reason
from quipuline.settings import BUSINESS_DAY
from quipuline.sources.compaction import (
    compact,
    repartition_by_group,
    read_rows_with_file_names,
)
from quipuline.sources.layout import PARTITION_COLUMN, Layout, month, yearly_partitions
from quipuline.sources.outputs import REASON_COLUMN, OutputFolder
from quipuline.sources.partitioned import NO_PARTITION, QUARANTINE, PartitionedTable
from quipuline.sources.schemas import get_column_names
from quipuline.sources.tables import read_table, create_literal_table


def _open_or_copy_table(
    sales: DataFrame, output_dir: str | None, name: str, layout: Layout
) -> PartitionedTable:
    """Open a table, or create it from ``sales``. Among existing tables, only ``RANGE_TABLE`` is extended to ``layout``."""
    table = PartitionedTable(OutputFolder(sales.sparkSession, output_dir), name)
    return (
        table
        if table.exists and name != RANGE_TABLE
        else get_or_create_table(table.folder.path, name, layout, sales)
    )


def _cast_to_table_schema(sales: DataFrame, table: PartitionedTable) -> DataFrame:
    """Cast sales to the table's column types. A value that overflows its type fails the job."""
    column_types = dict(table.scan().dtypes)
    return sales.select(*(col(name).cast(column_types[name]) for name in sales.columns))


def _get_retention_start(keep_months: int, as_of: date) -> date:
    """Return the first day of the year in which the retention period begins."""
    if keep_months < 0:
        raise ValueError("The months to keep cannot be negative")
    return date((as_of.year * 12 + as_of.month - 1 - keep_months) // 12, 1, 1)


def add_month(
    table: PartitionedTable, sales: DataFrame, year: int, month_number: int
) -> DataFrame:
    """Add and load partition ``<table>_<year>_<month>`` unless it overlaps an existing one. Return a one-row report."""
    partition = month(table.name, year, month_number)
    was_created = table.add_partition(partition, _cast_to_table_schema(sales, table))
    loaded_sales = table.scan(partition.start, partition.end).filter(lit(was_created))
    return loaded_sales.agg(
        count("*").alias("registros"), coalesce_to_zero(F.sum("total")).alias("total")
    ).select(
        lit(partition.name).alias(PARTITION_COLUMN),
        lit(partition.start).alias("desde"),
        lit(partition.end).alias("hasta"),
        lit(was_created).alias("creada"),
        "registros",
        "total",
        table.scan().agg(count("*")).scalar().alias("registros_tabla"),
    )


def add_month_partition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: tuple[str, ...] = ("2025-01", "2024-12"),
    table: str = RANGE_TABLE,
) -> DataFrame:
    """Add monthly partitions (``yyyy-MM``) to a sales table, skipping overlapping ones, and report on each.

    Existing partitions are not rewritten. Reruns are idempotent, since an already added month counts as an overlap.
    """
    month_starts = [date.fromisoformat(f"{year_month}-01") for year_month in months]
    sales = read_table(spark, data_dir, "ventas")
    target_table = _open_or_copy_table(sales, output_dir, table, layouts.YEARLY)
    return union_all(
        [add_month(target_table, sales, day.year, day.month) for day in month_starts]
    )


def apply_retention(table: PartitionedTable, retention_start: date) -> DataFrame:
    """Drop the partitions that fall entirely before ``retention_start``, and report on every partition."""
    partitions = table.layout.ranges
    expired = [r for r in partitions if r.end <= retention_start]
    counts_before = table.row_counts().withColumnRenamed("registros", "registros_antes")
    table.change_partitions(expire=expired)
    counts_after = table.row_counts().withColumnRenamed(
        "registros", "registros_despues"
    )

    rows = [(r.name, r.start, r.end, r in expired) for r in partitions]
    report = create_literal_table(
        table.folder.spark,
        rows,
        f"{PARTITION_COLUMN} string, desde date, hasta date, eliminada boolean",
    )
    return (
        report.join(counts_before, PARTITION_COLUMN, "left")
        .join(counts_after, PARTITION_COLUMN, "left")
        .fillna(0)
        .orderBy("desde")
    )


def expire_old_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_months: int = 24,
    as_of: date = BUSINESS_DAY,
    table: str = RANGE_TABLE,
) -> DataFrame:
    """Apply the retention policy to a sales table, and report each partition's row count before and after.

    The year in which the retention period begins is retained in full. Retained partitions are not rewritten.
    """
    retention_start = _get_retention_start(keep_months, as_of)
    target_table = _open_or_copy_table(
        read_table(spark, data_dir, "ventas"),
        output_dir,
        table,
        layouts.YEARLY_AND_JANUARY,
    )
    return apply_retention(target_table, retention_start)


def maintain(table: PartitionedTable, retention_start: date, as_of: date) -> DataFrame:
    """Add monthly partitions for quarantined sales, drop expired partitions, and return a report.

    Only months from ``retention_start`` to ``as_of`` are added.
    """
    sale_month = trunc("fecha_venta", "month")
    pending_sales = table.quarantined().filter(
        (col(REASON_COLUMN) == NO_PARTITION)
        & sale_month.between(retention_start, as_of)
    )
    required_ranges = (
        month(table.name, day.year, day.month)
        for day in pending_sales.agg(collect_set(sale_month)).first()[0]
    )
    created = table.missing(required_ranges)
    expired = [r for r in table.layout.ranges if r.end <= retention_start]
    actions = dict.fromkeys(
        [QUARANTINE, *(r.name for r in table.layout.ranges)], "CONSERVADA"
    )
    actions |= {r.name: "CREADA" for r in created} | {
        r.name: "ELIMINADA" for r in expired
    }

    stats_before = (
        table.all_rows()
        .groupBy(PARTITION_COLUMN)
        .agg(count("*").alias("registros_antes"))
    )
    table.change_partitions(add=created, expire=expired)
    measures = count("*").alias("registros_despues"), F.sum("total").alias("total")
    stats_after = table.all_rows().groupBy(PARTITION_COLUMN).agg(*measures)
    report = create_literal_table(
        table.folder.spark, actions.items(), f"{PARTITION_COLUMN} string, accion string"
    )
    report = report.join(stats_before, PARTITION_COLUMN, "left").join(
        stats_after, PARTITION_COLUMN, "left"
    )
    return (
        report.withColumn("total", coalesce_to_zero("total"))
        .fillna(0)
        .orderBy(PARTITION_COLUMN)
    )


def maintain_hybrid_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_months: int = 24,
    as_of: date = BUSINESS_DAY,
    table: str = HYBRID_TABLE,
) -> DataFrame:
    """Run automated maintenance on a sales table, and report each partition's row count before and after.

    Monthly partitions are created for quarantined sales, from the start of the retention period to the month of
    ``as_of``, and expired partitions are dropped. Both happen in one atomic step, so a rerun is a no-op.
    If the table does not exist, it is created with five yearly partitions bucketed by customer.
    """
    retention_start = _get_retention_start(keep_months, as_of)
    sales = with_overflow_reason(read_table(spark, data_dir, "ventas"))
    return maintain(
        _open_or_copy_table(sales, output_dir, table, layouts.YEARLY_BUCKETS),
        retention_start,
        as_of,
    )


def compact_sales_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = RANGE_TABLE,
    small_rows: int = 250_000,
    most_rows: int = 5_000_000,
) -> DataFrame:
    """Compact the small files left in a sales table by batch and streaming writes, and return its sales.

    Each row includes its partition and its file before and after compaction. If the table does not exist,
    it is first loaded with separate files for each ``created_at`` month.
    """
    target_table = PartitionedTable(OutputFolder(spark, output_dir), table)
    if not target_table.exists:
        created_month = trunc(col("created_at").cast("date"), "month")
        batches = repartition_by_group(
            read_table(spark, data_dir, "ventas"), created_month, "id", most_rows // 2
        )
        with target_table.folder.publish() as txn:
            target_table.append(txn, batches, layouts.YEARLY_AND_JANUARY, dealt=True)
    files_before = read_rows_with_file_names(target_table, "archivo_antes").select(
        "id", "archivo_antes"
    )
    compact(target_table, small_rows, most_rows)
    compacted = read_rows_with_file_names(target_table, "archivo").join(
        files_before, "id"
    )
    return compacted.select(
        *get_column_names("ventas"), PARTITION_COLUMN, "archivo_antes", "archivo"
    )


def partition_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the row count of each sales partition."""
    return (
        get_or_create_sales_copy(spark, data_dir, output_dir)
        .row_counts()
        .orderBy(PARTITION_COLUMN)
    )


def sales_storage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = 2019,
    last_year: int = 2025,
) -> DataFrame:
    """Report the existence, row count, file count and stored size of each expected yearly partition, to verify a load."""
    expected_partitions = create_literal_table(
        spark,
        [(r.name,) for r in yearly_partitions("ventas", first_year, last_year)],
        f"{PARTITION_COLUMN} string",
    )
    return get_or_create_sales_copy(spark, data_dir, output_dir).storage_report(
        expected_partitions
    )


def hybrid_bucket_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the existence, row count, file count and size of the hybrid table's customer buckets, to show skew."""
    return build_bucket_report(
        get_or_create_sales_copy(
            spark, data_dir, output_dir, HYBRID_TABLE, CUSTOMER_BUCKETS
        )
    )
