import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from statistics import correlation, fmean

import pytest
from pyspark.sql.functions import col

from quipuline.operators.checks import IntegrityError, verify_counts
from quipuline.plans.sales import (
    estimates,
    generate,
    layouts,
    loading,
    lookups,
    reports,
    sql,
    upkeep,
)
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.partitioned import PartitionedTable
from quipuline.sources.tables import create_literal_table
from quipuline.streaming.sales import stream_sales_into_partitions
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_files,
    count_files_read,
    load_rows,
    make_sale,
    sql_rows,
    stopped_at_publication,
    write_tables,
)


def stored(spark, out, name=layouts.RANGE_TABLE) -> PartitionedTable:
    return PartitionedTable(OutputFolder(spark, out), name)


def read_stored_ids(spark, out, name=layouts.RANGE_TABLE) -> Counter:
    return to_multiset(stored(spark, out, name).all_rows().select("id"))


def load_input_ids(data_dir: str) -> Counter:
    return to_multiset((row["id"],) for row in load_rows(data_dir, "ventas"))


def test_random_sales_are_uniform_and_independent(spark):
    rows = generate.make_sales(spark, 20_000, seed=42).collect()
    samples = {
        name: ([row[name] for row in rows], *bounds)
        for name, bounds in generate.INTEGER_RANGES.items()
    }
    samples["day"] = (
        [(row.fecha_venta - date(2020, 1, 1)).days for row in rows],
        0,
        1826,
    )
    samples["price"] = ([float(row.precio_unitario) for row in rows], 10, 1010)
    samples["factor"] = (
        [float(row.total / row.precio_unitario) for row in rows],
        1,
        11,
    )

    assert sorted(row.id for row in rows) == list(range(1, 20_001))
    for name, (values, low, high) in samples.items():
        assert low <= min(values) and max(values) <= high
        assert abs(fmean(values) - (low + high) / 2) < 2 * (high - low) / math.sqrt(
            len(rows)
        )
        assert (
            name == "cantidad"
            or abs(correlation(values, samples["cantidad"][0])) < 0.03
        )
    quantity_counts = Counter(samples["cantidad"][0])
    assert quantity_counts[1] + quantity_counts[11] == pytest.approx(
        quantity_counts[6], rel=0.1
    )


def test_generated_sale_depends_only_on_id_and_seed(spark):
    baseline = to_multiset(generate.make_sales(spark, 100, seed=1))
    assert baseline == to_multiset(
        generate.make_sales(spark, 1000, seed=1).filter("id <= 100")
    )
    assert not baseline & to_multiset(generate.make_sales(spark, 100, seed=2))


def test_generated_row_count_matches_source_table(spark, any_dir):
    assert generate.generate_sales(spark, any_dir).count() == len(
        load_rows(any_dir, "ventas")
    )


def test_migration_routes_boundary_dates_and_quarantines_out_of_range_rows(
    spark, tmp_path, out
):
    dates_by_id = {
        90: "2020-12-31",
        70: "2021-01-01",
        80: "2019-12-31",
        60: "2025-01-01",
    }
    data_dir = write_tables(
        tmp_path, ventas=[make_sale(*item) for item in dates_by_id.items()]
    )
    with stopped_at_publication():
        loading.migrate_sales_to_ranges(spark, data_dir, out)
    loading.migrate_sales_to_ranges(spark, data_dir, out)

    migrated_df = loading.migrate_sales_to_ranges(spark, data_dir, out)
    assert to_multiset(migrated_df.select("id", "particion")) == to_multiset(
        [(1, "ventas_2021"), (2, "ventas_2020")]
    )
    assert to_multiset(stored(spark, out).quarantined().select("id")) == to_multiset(
        [(60,), (80,)]
    )


def test_partition_row_count_mismatch_fails_verification(spark):
    source_df = create_literal_table(
        spark, [("a",), ("a",), ("b",)], "particion string"
    )
    with pytest.raises(IntegrityError, match="particion a"):
        verify_counts(source_df, source_df.distinct(), "particion")


def test_backfill_loads_valid_rows_and_quarantines_price_overflows(spark, any_dir, out):
    query_prefix = "FROM ventas WHERE year(fecha_venta) = 2024 AND abs(precio_unitario)"
    loaded_df = loading.backfill_hybrid_sales(spark, any_dir, out)
    assert_matches_sql(loaded_df.drop("cubeta"), any_dir, f"{query_prefix} < 100000000")
    folder = OutputFolder(spark, out)
    assert_matches_sql(
        folder.read(loading.PRICE_OVERFLOW_TABLE).drop("motivo"),
        any_dir,
        f"{query_prefix} >= 100000000",
    )
    report = folder.read("ventas_hibrida_informe").collect()
    assert (len(report), sum(row.registros for row in report)) == (4, loaded_df.count())


def test_each_customer_has_one_bucket_and_buckets_are_balanced(spark, medium_dir):
    assignments = (
        loading.backfill_hybrid_sales(spark, medium_dir)
        .select("cliente_id", "cubeta")
        .distinct()
        .collect()
    )
    assert len(assignments) == len(dict(assignments))
    bucket_sizes = Counter(bucket for _, bucket in assignments)
    assert sorted(bucket_sizes) == [0, 1, 2, 3]
    assert all(0.15 < size / len(assignments) < 0.35 for size in bucket_sizes.values())


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path, out):
    old_dir = write_tables(
        tmp_path / "old",
        ventas=[
            make_sale(1, "2023-05-05"),
            make_sale(2, "2024-02-29"),
            make_sale(3, "2024-03-01"),
        ],
    )
    new_dir = write_tables(
        tmp_path / "new",
        ventas=[make_sale(4, "2024-02-01"), make_sale(5, "2024-07-07")],
    )
    loading.backfill_hybrid_sales(
        spark, old_dir, out, date(2023, 1, 1), date(2025, 1, 1)
    )
    files_2023 = data_files(out, "ventas_2023")

    for _ in range(2):
        result_df = loading.backfill_hybrid_sales(
            spark, new_dir, out, date(2024, 2, 1), date(2024, 3, 1)
        )
    assert to_multiset(result_df.select("id")) == to_multiset([(1,), (3,), (4,)])
    assert data_files(out, "ventas_2023") == files_2023


def test_incremental_load_resumes_from_interrupted_batch(spark, odd_dir, out):
    with stopped_at_publication(3):
        loading.load_sales_incrementally(spark, odd_dir, out)
    committed_files = data_files(out, "write=v[12]-")

    for _ in range(2):
        assert_matches_sql(
            loading.load_sales_incrementally(spark, odd_dir, out),
            odd_dir,
            sql.BATCH_TOTALS,
        )
    assert committed_files and data_files(out, "write=v[12]-") == committed_files


def test_incremental_load_of_growing_input_stores_each_id_once(spark, tmp_path, out):
    sales = [
        make_sale(n, "2024-03-03", created_at=datetime(2024, 3, 4)) for n in (1, 2)
    ] + [make_sale(3, "2001-01-01")]
    for day, snapshot in enumerate([sales[:1], sales, sales]):
        loading.load_sales_incrementally(
            spark, write_tables(tmp_path / f"day{day}", ventas=snapshot), out
        )
    assert read_stored_ids(spark, out) == to_multiset([(1,), (2,), (3,)])


def test_jobs_sharing_output_folder_do_not_duplicate_or_lose_sales(spark, odd_dir, out):
    lookups.sales_period_summary(spark, odd_dir, out)
    stream_sales_into_partitions(spark, odd_dir, out)
    assert_matches_sql(
        loading.load_sales_incrementally(spark, odd_dir, out), odd_dir, sql.BATCH_TOTALS
    )
    assert_matches_sql(
        upkeep.expire_old_partitions(spark, odd_dir, out), odd_dir, sql.RETENTION_REPORT
    )
    loading.migrate_sales_to_ranges(spark, odd_dir, out)
    with pytest.raises(IntegrityError, match="new ids"):
        loading.load_sales_incrementally(spark, odd_dir, out)


def test_date_ranges_outside_partition_bounds_match_unpartitioned_table(
    spark, small_dir, out
):
    for start, end in [
        (date(2000, 1, 1), date(2019, 12, 31)),
        (date(2024, 12, 1), date(2025, 1, 31)),
    ]:
        expected_sql = f"FROM ventas WHERE fecha_venta BETWEEN '{start}' AND '{end}'"
        assert sql_rows(small_dir, expected_sql)
        assert_matches_sql(
            lookups.sales_between(spark, small_dir, out, start, end),
            small_dir,
            expected_sql,
        )


def test_many_input_files_produce_one_file_per_small_bucket(
    spark, small_dir, tmp_path, out
):
    spark.read.parquet(f"{small_dir}/ventas.parquet").repartition(40).write.parquet(
        f"{tmp_path}/ventas.parquet"
    )
    loading.backfill_hybrid_sales(spark, str(tmp_path), out)
    assert len(data_files(out, "cubeta=")) == 4


def test_maintenance_moves_quarantined_sales_and_is_idempotent(spark, tmp_path, out):
    dates = [
        "2019-12-31",
        "2022-12-31",
        "2023-01-01",
        "2025-02-01",
        "2025-11-30",
        "2025-12-01",
    ]
    overflow_sale = make_sale(9, "2025-03-03", precio_unitario=Decimal(10**8))
    data_dir = write_tables(
        tmp_path,
        ventas=[*(make_sale(*item) for item in enumerate(dates)), overflow_sale],
    )
    with stopped_at_publication(2):
        upkeep.maintain_hybrid_sales(spark, data_dir, out)
    assert upkeep.maintain_hybrid_sales(spark, data_dir, out).collect() == [
        ("cuarentena", "CONSERVADA", 5, 3, 30),
        ("ventas_2020_base", "ELIMINADA", 0, 0, 0),
        ("ventas_2021_base", "ELIMINADA", 0, 0, 0),
        ("ventas_2022_base", "ELIMINADA", 1, 0, 0),
        ("ventas_2023_base", "CONSERVADA", 1, 1, 10),
        ("ventas_2024_base", "CONSERVADA", 0, 0, 0),
        ("ventas_hibrida_2025_02", "CREADA", 0, 1, 10),
        ("ventas_hibrida_2025_11", "CREADA", 0, 1, 10),
    ]
    assert {
        row.accion
        for row in upkeep.maintain_hybrid_sales(spark, data_dir, out).collect()
    } == {"CONSERVADA"}
    assert OutputFolder(spark, out).version == 2

    assert (
        upkeep.add_month_partition(
            spark, data_dir, out, ("2025-12",), layouts.HYBRID_TABLE
        )
        .first()
        .registros
        == 1
    )
    upkeep.expire_old_partitions(
        spark, data_dir, out, keep_months=1, table=layouts.HYBRID_TABLE
    )
    assert read_stored_ids(spark, out, layouts.HYBRID_TABLE) == to_multiset(
        zip([0, 3, 4, 5, 9])
    )


def test_month_partition_is_added_to_yearly_layout_once_even_if_empty(
    spark, odd_dir, out
):
    layouts.get_or_create_sales_copy(spark, odd_dir, out)
    yearly_files = data_files(out)
    first_run = upkeep.add_month_partition(
        spark, odd_dir, out, ("2025-01", "2030-12")
    ).collect()
    second_run = upkeep.add_month_partition(
        spark, odd_dir, out, ("2025-01", "2030-12")
    ).collect()

    assert [row.creada for row in first_run + second_run] == [True, True, False, False]
    assert len({row.registros_tabla for row in first_run + second_run}) == 1
    assert data_files(out, "cuarentena=false") - yearly_files == data_files(
        out, "ventas_particionada_2025_01"
    )
    assert read_stored_ids(spark, out) == load_input_ids(odd_dir)


def test_retention_rewrites_no_files_and_is_idempotent(spark, odd_dir, out):
    layouts.get_or_create_sales_copy(
        spark, odd_dir, out, layout=layouts.YEARLY_AND_JANUARY
    )
    files_before = data_files(out)
    upkeep.expire_old_partitions(spark, odd_dir, out)
    second_run = upkeep.expire_old_partitions(spark, odd_dir, out).collect()

    assert [(row.desde.year, row.eliminada) for row in second_run] == [
        (2023, False),
        (2024, False),
        (2025, False),
    ]
    assert data_files(out) == files_before
    assert stored(spark, out).scan().filter("fecha_venta < '2023-01-01'").isEmpty()
    unused_folders = OutputFolder(spark, out).unused_folders()
    assert unused_folders and set().union(
        *map(data_files, unused_folders)
    ) == data_files(out, "ventas_202[012]")


def test_invalid_maintenance_arguments_raise_without_committing(spark, odd_dir, out):
    version = layouts.get_or_create_sales_copy(spark, odd_dir, out).folder.version
    with pytest.raises(ValueError, match="negative"):
        upkeep.expire_old_partitions(spark, odd_dir, out, keep_months=-1)
    with pytest.raises(ValueError, match="month"):
        upkeep.add_month_partition(spark, odd_dir, out, ("2025-01", "2025-13"))
    assert OutputFolder(spark, out).version == version


def test_compaction_leaves_one_file_per_partition_and_preserves_partition_contents(
    spark, any_dir
):
    compacted_df = upkeep.compact_sales_partitions(spark, any_dir)
    assert_matches_sql(
        compacted_df.drop("particion", "archivo_antes", "archivo"),
        any_dir,
        "FROM ventas",
    )
    rows = compacted_df.collect()
    partition_by_id = dict(
        sql_rows(any_dir, f"SELECT id, particion FROM ({sql.PARTITIONED_SALES})")
    )
    assert all(
        row.particion == partition_by_id.get(row.id, "cuarentena") for row in rows
    )
    assert len({row.archivo for row in rows}) == len({row.particion for row in rows})
    batches = {
        (row.archivo_antes, row.created_at and f"{row.created_at:%Y-%m}")
        for row in rows
    }
    assert len(batches) == len({row.archivo_antes for row in rows})


def test_compaction_respects_row_limits_and_skips_large_files(spark, tmp_path, out):
    batches = [("2024-05-05", row_count) for row_count in (12, *[4] * 11)] + [
        ("2023-05-05", 3)
    ]
    sales = [
        make_sale(
            100 * batch_index + row_index,
            day,
            created_at=datetime(2030 + batch_index, 1, 1),
        )
        for batch_index, (day, row_count) in enumerate(batches)
        for row_index in range(row_count)
    ]
    data_dir = write_tables(tmp_path, ventas=sales)
    limits = {"small_rows": 8, "most_rows": 24}
    with stopped_at_publication(2):
        upkeep.compact_sales_partitions(spark, data_dir, out, **limits)
    assert read_stored_ids(spark, out) == load_input_ids(data_dir)

    rows = upkeep.compact_sales_partitions(spark, data_dir, out, **limits).collect()
    rows_per_file = Counter(
        (row.archivo, row.archivo == row.archivo_antes) for row in rows
    )
    assert sorted(
        (size, unchanged) for (_, unchanged), size in rows_per_file.items()
    ) == [(3, 1), (12, 0), (12, 1), (16, 0), (16, 0)]
    rerun_rows = upkeep.compact_sales_partitions(
        spark, data_dir, out, **limits
    ).collect()
    assert to_multiset((row.id, row.archivo) for row in rerun_rows) == to_multiset(
        (row.id, row.archivo) for row in rows
    )


def test_compaction_preserves_customer_buckets(spark, small_dir, out):
    table = layouts.get_or_create_sales_copy(
        spark, small_dir, out, layouts.HYBRID_TABLE, layouts.CUSTOMER_BUCKETS
    )
    with table.folder.publish() as publication:
        table.append(
            publication, table.scan().withColumn("id", -col("id")), table.layout
        )
    rows_before = to_multiset(table.all_rows())
    upkeep.compact_sales_partitions(spark, small_dir, out, layouts.HYBRID_TABLE)
    assert (
        to_multiset(stored(spark, out, layouts.HYBRID_TABLE).all_rows()) == rows_before
    )
    assert count_files_read(stored(spark, out, layouts.HYBRID_TABLE).scan()) == 4


def test_storage_report_matches_files_on_disk(spark, any_dir, out):
    report = upkeep.sales_storage_report(spark, any_dir, out).collect()
    counts = dict(sql_rows(any_dir, sql.PARTITION_ROW_COUNTS))
    assert [row.particion for row in report] == [
        f"ventas_{year}" for year in range(2019, 2026)
    ]
    for row in report:
        sizes = [
            Path(path).stat().st_size for path in data_files(out, f"={row.particion}/")
        ]
        assert (row.existe, row.archivos, row.bytes) == (
            bool(sizes),
            len(sizes),
            sum(sizes),
        )
        assert row.registros == counts.get(row.particion, 0)
        assert row.tamano == (
            f"{row.bytes} bytes"
            if row.bytes < 10240
            else f"{(row.bytes + 512) // 1024} kB"
        )


def test_bucket_report_counts_all_sales_in_year(spark, any_dir):
    report = upkeep.hybrid_bucket_report(spark, any_dir).collect()
    assert [row.cubeta for row in report] == [0, 1, 2, 3]
    assert sum(row.registros for row in report) == sum(
        s["fecha_venta"].year == 2024 for s in load_rows(any_dir, "ventas")
    )


def test_date_range_lookup_prunes_partitions(spark, small_dir, out):
    assert count_files_read(lookups.sales_between(spark, small_dir, out)) == len(
        data_files(out, "ventas_2023")
    )
    assert len(data_files(out, "ventas_2023")) < len(data_files(out))


def test_customer_lookup_prunes_to_one_bucket(spark, small_dir, out):
    table = layouts.get_or_create_sales_copy(
        spark, small_dir, out, layouts.HYBRID_TABLE, layouts.CUSTOMER_BUCKETS
    )
    sales_df = table.scan(key=5000)
    assert (
        count_files_read(sales_df)
        == len(data_files(out, f"2024/cubeta={sales_df.first().cubeta}"))
        < len(data_files(out))
    )


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    actual = {
        (r.columna, r.anio): r
        for r in estimates.approx_distinct_counts(spark, any_dir).collect()
    }
    for column in estimates.COUNTED_COLUMNS:
        exact_sql = f"""SELECT year(fecha_venta) AS y, count(*), count(*) - count({column}), count(DISTINCT {column})
                    FROM ventas GROUP BY ROLLUP (y)"""
        for year, row_count, null_count, distinct_count in sql_rows(any_dir, exact_sql):
            row = actual.pop((column, year))
            assert (row.filas, row.nulos) == (
                row_count,
                null_count,
            ) and is_within_tolerance(row.distintos, distinct_count)
    assert not actual


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir", "empty_dir"])
def test_histogram_bounds_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    histogram = (
        estimates.approx_sales_histogram(spark, data_dir).orderBy("percentil").collect()
    )
    for column in estimates.AMOUNT_COLUMNS:
        values = [
            value
            for (value,) in sql_rows(
                data_dir, f"SELECT {column} FROM ventas ORDER BY 1"
            )
        ]
        bounds = [row.limite for row in histogram if row.columna == column]
        assert len(bounds) == (101 if values else 0)
        assert (
            bounds == sorted(bounds)
            and bounds[:1] + bounds[-1:] == values[:1] + values[-1:]
        )
        for percentile, bound in enumerate(bounds):
            low_rank = bisect_left(values, bound)
            high_rank = bisect_right(values, bound)
            tolerance = 0.001 * len(values) + 1
            assert (
                low_rank < high_rank
                and low_rank - tolerance
                <= percentile / 100 * len(values)
                <= high_rank + tolerance
            )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir", "empty_dir"])
def test_most_common_values_include_frequent_and_exclude_rare_values(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = estimates.approx_most_common_values(spark, data_dir).collect()
    for column in estimates.KEY_COLUMNS:
        exact = dict(
            sql_rows(data_dir, f"SELECT {column}, count(*) FROM ventas GROUP BY 1")
        )
        row_count = sum(exact.values())
        estimated = {
            row.valor: row.filas_estimadas for row in actual if row.columna == column
        }
        assert {
            value for value, n in exact.items() if n >= 0.01 * row_count
        } <= estimated.keys()
        assert all(
            exact[v] >= 0.005 * row_count and abs(n - exact[v]) <= 0.002 * row_count + 1
            for v, n in estimated.items()
        )


def test_rolling_customer_window_includes_months_without_sales(spark, any_dir):
    exact_sql = """
        WITH sales AS (SELECT *, date_trunc('month', fecha_venta)::DATE AS mes FROM ventas)
        SELECT m.sucursal_id, m.mes, count(*) FILTER (s.mes = m.mes),
               count(DISTINCT cliente_id) FILTER (s.mes = m.mes), count(DISTINCT cliente_id)
        FROM (SELECT DISTINCT sucursal_id, mes FROM sales) m
        JOIN sales s ON s.sucursal_id = m.sucursal_id AND s.mes BETWEEN m.mes - INTERVAL 11 MONTH AND m.mes
        GROUP BY 1, 2"""
    actual = {
        (r.sucursal_id, r.mes): r
        for r in estimates.approx_monthly_customers(spark, any_dir).collect()
    }
    for branch_id, month, row_count, monthly_customers, rolling_customers in sql_rows(
        any_dir, exact_sql
    ):
        row = actual.pop((branch_id, month))
        assert row.registros == row_count
        assert is_within_tolerance(
            row.clientes_mes, monthly_customers
        ) and is_within_tolerance(row.clientes_12_meses, rolling_customers)
    assert not actual


def test_rollup_is_exact_with_nulls_and_duplicate_ids(spark, tmp_path, any_task_size):
    rng = random.Random(1)
    choices = {
        "fecha_venta": [None, date(2023, 12, 31), date(2024, 1, 1), date(2024, 6, 1)],
        "cliente_id": [*[None, -1, 2**40] * 10, *range(60)],
        "producto_id": [None, 1, 2, 3, 4],
        "sucursal_id": [None, 1, 2],
        "cantidad": [None, -1, 2],
        "total": [None, Decimal("-0.01"), Decimal("9999999999.99")],
    }
    sales = [
        {"id": n, **{name: rng.choice(values) for name, values in choices.items()}}
        for n in range(400)
    ]
    sales += [*sales[:40], {"id": 400, "fecha_venta": date(2000, 1, 1)}]
    categories = [
        (1, "Hogar"),
        (1, "hogar"),
        (2, "Hogar"),
        (2, "Hogar"),
        (3, None),
        (None, "Cocina"),
    ]
    products = [
        {"producto_id": product_id, "categoria": category}
        for product_id, category in categories
    ]
    data_dir = write_tables(tmp_path, ventas=sales, productos=products)
    assert_matches_sql(
        reports.sales_rollup(spark, data_dir), data_dir, sql.SALES_ROLLUP
    )
