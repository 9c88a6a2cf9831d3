"""Jobs that load sales into the partitioned tables: full migration, date range backfill and incremental load."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    lpad,
    when,
    xxhash64,
    year,
)

from quipuline.functions.money import total
from quipuline.operators.checks import IntegrityError, verify_counts
from quipuline.operators.running import assign_ids
from quipuline.plans.sales.layouts import (
    CUSTOMER_BUCKETS,
    HYBRID_TABLE,
    RANGE_TABLE,
    YEARLY,
    YEARLY_AND_JANUARY,
    get_or_create_table,
)
from quipuline.sources.layout import (
    BUCKET_COLUMN,
    PARTITION_COLUMN,
    within,
    yearly_partitions,
)
from quipuline.sources.outputs import REASON_COLUMN, OutputFolder
from quipuline.sources.partitioned import PartitionedTable
from quipuline.sources.schemas import get_column_names
from quipuline.sources.scratch import materialize, short_lived_scratch
from quipuline.sources.tables import read_table, create_literal_table

# The hybrid table's price column has lower precision than the unpartitioned table's.
HYBRID_PRICE_TYPE = "decimal(10,2)"
HYBRID_PRICE_LIMIT = 100_000_000
PRICE_OVERFLOW_TABLE = f"{HYBRID_TABLE}_demasiado_anchas"


def with_partition_name(sales: DataFrame) -> DataFrame:
    """Select the sales columns with the partition name placed after the id."""
    id_column, *other_columns = get_column_names("ventas")
    return sales.select(id_column, PARTITION_COLUMN, *other_columns)


@short_lived_scratch()
def migrate_sales_to_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the unpartitioned sales into yearly partitions with new, gapless ids, and return the new table.

    New ids preserve the original id order. Sales outside all partitions are quarantined with their original
    id. The table is published only if every partition's row count matches the source.
    """
    sales = read_table(spark, data_dir, "ventas")
    has_partition = YEARLY.fits()
    renumbered = assign_ids(sales.filter(has_partition), order_by="id", name="id")
    table = PartitionedTable(OutputFolder(spark, output_dir), RANGE_TABLE)
    with table.folder.publish() as txn:
        table.rebuild(txn, renumbered.unionByName(sales.filter(~has_partition)), YEARLY)
        table.record(txn, renumbered=True)
        verify_counts(
            YEARLY.route(sales.filter(has_partition)),
            txn.read(RANGE_TABLE),
            PARTITION_COLUMN,
        )
    return with_partition_name(table.scan())


def with_overflow_reason(sales: DataFrame) -> DataFrame:
    """Add a rejection reason (``motivo``) to sales whose price overflows the hybrid table's price type."""
    return sales.withColumn(
        REASON_COLUMN, when(_is_price_overflow(), "DEMASIADO_ANCHO: precio_unitario")
    )


def _is_price_overflow() -> Column:
    price = col("precio_unitario")
    return (price >= HYBRID_PRICE_LIMIT) | (price <= -HYBRID_PRICE_LIMIT)


def _backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None, start: date, end: date
) -> PartitionedTable:
    table = PartitionedTable(OutputFolder(spark, output_dir), HYBRID_TABLE)
    layout = table.layout_or(CUSTOMER_BUCKETS.with_ranges([]))
    required_ranges = yearly_partitions(
        "ventas", start.year, (end - timedelta(days=1)).year
    )
    layout = layout.with_ranges(
        [
            *layout.ranges,
            *(r for r in required_ranges if not layout.overlapping(r.start, r.end)),
        ]
    )

    in_range = within("fecha_venta", start, end)
    sales = read_table(spark, data_dir, "ventas").filter(in_range)
    price_type = (
        dict(table.scan().dtypes)["precio_unitario"]
        if table.exists
        else HYBRID_PRICE_TYPE
    )
    valid = sales.filter(~_is_price_overflow()).withColumn(
        "precio_unitario", col("precio_unitario").cast(price_type)
    )
    rejected = with_overflow_reason(sales.filter(_is_price_overflow()))
    previously_rejected = table.folder.read_or(
        PRICE_OVERFLOW_TABLE, rejected.limit(0)
    ).filter(~in_range)
    with table.folder.publish() as txn:
        table.replace_dates(txn, valid, layout, start, end)
        txn.replace(PRICE_OVERFLOW_TABLE, previously_rejected.unionByName(rejected))
    return table


def backfill_hybrid_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2024, 1, 1),
    end: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill sales in ``[start, end)`` into yearly partitions with four customer buckets each.

    Ids are preserved, and sales that overflow the narrower price column are quarantined. A rerun overwrites
    only that date range. Bucket existence and sizes are written to
    ``ventas_hibrida_informe``. Returns the table with each sale's bucket.
    """
    table = _backfill(spark, data_dir, output_dir, start, end)
    with table.folder.publish() as txn:
        txn.replace(f"{HYBRID_TABLE}_informe", build_bucket_report(table))
    return table.scan().drop(PARTITION_COLUMN)


def build_bucket_report(table: PartitionedTable) -> DataFrame:
    """Report the existence, row count, file count and size of every bucket in the table's layout."""
    layout = table.layout
    expected_buckets = [
        (r.name, bucket) for r in layout.ranges for bucket in range(layout.buckets)
    ]
    return table.storage_report(
        create_literal_table(
            table.folder.spark,
            expected_buckets,
            f"{PARTITION_COLUMN} string, {BUCKET_COLUMN} int",
        )
    )


def filter_new_sales(table: PartitionedTable, sales: DataFrame) -> DataFrame:
    """Return sales whose id is not yet in the table, scanning only the ids in the input's date range."""
    if table.facts.get("renumbered"):
        raise IntegrityError(
            f"{table.name} was migrated under new ids, so it cannot tell which sales it has"
        )
    min_date, max_date = sales.agg(F.min("fecha_venta"), F.max("fecha_venta")).first()
    if min_date is None:
        return sales
    return sales.join(
        table.all_rows(
            min_date, None if max_date == date.max else max_date + timedelta(days=1)
        ),
        "id",
        "left_anti",
    )


def load_in_batches(
    table: PartitionedTable, sales: DataFrame, batch_key: Column
) -> None:
    """Append the sales in one batch per ``batch_key`` value, in ascending order.

    Each batch is published with a fingerprint: its row count and a checksum of its ids. A batch with an
    unchanged fingerprint is skipped; otherwise the sales missing from the table are appended.
    """
    batched_sales = sales.withColumn("lote", batch_key)
    batch_stats = (
        batched_sales.groupBy("lote").agg(count("*"), bit_xor(xxhash64("id"))).collect()
    )
    pending = {
        name: fingerprint
        for name, *fingerprint in sorted(batch_stats)
        if table.facts.get("batches", {}).get(name) != fingerprint
    }
    new_sales = filter_new_sales(
        table, batched_sales.filter(col("lote").isin(list(pending)))
    )
    staged = materialize(new_sales, "batches", partition_by=["lote"])
    for name, fingerprint in pending.items():
        with table.folder.publish() as txn:
            table.append(
                txn, staged.filter(col("lote") == name).drop("lote"), table.layout
            )
            table.record(
                txn,
                batches={**table.facts.get("batches", {}), name: fingerprint},
                only_streamed=False,
            )


@short_lived_scratch()
def load_sales_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales in one batch per ``created_at`` year, and return totals by batch and partition.

    Late-arriving sales go to the partition of their sale date. Sales with a null ``created_at`` load last. Each id
    is written exactly once, even after an interruption, when the input has grown, or if another job loaded the table.
    """
    sales = read_table(spark, data_dir, "ventas")
    table = get_or_create_table(
        output_dir, RANGE_TABLE, YEARLY_AND_JANUARY, first_rows=sales.limit(0)
    )
    created_year = coalesce(
        lpad(year("created_at").cast("string"), 4, "0"), lit("undated")
    )
    load_in_batches(table, sales, created_year)
    batches = table.all_rows().groupBy(
        year("created_at").alias("lote"), PARTITION_COLUMN
    )
    return batches.agg(count("*").alias("registros"), total("total").alias("total"))
