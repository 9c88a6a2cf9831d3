from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from quipuline import cli
from quipuline.plans.retail import sql
from tests.support import (
    accounts,
    assert_matches_sql,
    to_multiset,
    make_sale,
    to_arrow,
    write_tables,
)


def parse_cli_args(line: str) -> dict:
    return vars(cli.build_parser().parse_args(line.split()))


def test_options_are_parsed_as_job_parameter_types():
    assert parse_cli_args("top_products_by_city_month --data-dir d --since 2025-02-03")[
        "since"
    ] == date(2025, 2, 3)
    assert parse_cli_args("big_spenders --data-dir d --above 9.99")["above"] == Decimal(
        "9.99"
    )
    assert parse_cli_args("lookup_product_sales --data-dir d --products 7 8")[
        "products"
    ] == [7, 8]
    assert (
        parse_cli_args("stream_match_legs --data-dir d --files-per-batch 2")[
            "files_per_batch"
        ]
        == 2
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "no_such_job",
        "decide_votes",
        "consolidate_branches --branches Lima",
        "big_spenders --data-dir d --above x",
    ],
)
def test_parser_rejects_invalid_commands(line):
    with pytest.raises(SystemExit):
        parse_cli_args(line)


def test_job_output_can_be_used_as_downstream_input(
    spark, odd_dir, tmp_path, out, capsys
):
    result_path = str(tmp_path / "report")
    cli.main(["cluster_retail_tables", "--data-dir", odd_dir, "--output-dir", out])
    cli.main(["top_products_by_city_month", "--data-dir", out, "--result", result_path])
    assert_matches_sql(
        spark.read.parquet(result_path), odd_dir, sql.TOP_PRODUCTS_BY_CITY_MONTH
    )

    capsys.readouterr()
    cli.main(["list_outputs", "--output-dir", out])
    assert "|detalle_pedidos|      700|" in capsys.readouterr().out


def test_run_sql_queries_tables_present_in_data_dir(spark, tmp_path, out):
    result_path = str(tmp_path / "answer")
    cli.main(["write_random_sales", "--output-dir", out, "--rows", "10"])
    cli.main(
        [
            "run_sql",
            "--data-dir",
            out,
            "--query",
            "SELECT id FROM ventas WHERE id IN (2, 11)",
            "--result",
            result_path,
        ]
    )
    assert to_multiset(spark.read.parquet(result_path)) == to_multiset([(2,)])


def test_previous_table_version_stays_readable_and_is_listed_as_unused(
    spark, tmp_path, out
):
    for row_count in ("3", "5"):
        cli.main(["write_random_sales", "--output-dir", out, "--rows", row_count])
    previous_path = str(tmp_path / "earlier")
    unused_path = str(tmp_path / "unused")
    cli.main(
        f"read_output --output-dir {out} --table ventas --version 1 --result {previous_path}".split()
    )
    cli.main(["list_unused_folders", "--output-dir", out, "--result", unused_path])
    [(folder,)] = spark.read.parquet(unused_path).collect()
    assert (
        spark.read.parquet(previous_path).count()
        == spark.read.parquet(folder).count()
        == 3
    )


def test_consolidates_branches_from_separate_folders(spark, tmp_path):
    for branch, leg_count in [("Lima", 2), ("Cusco", 0)]:
        (tmp_path / branch).mkdir()
        log = [
            {"id": n, "transaccion_id": "T", "cuenta_id": 1} for n in range(leg_count)
        ]
        for table, rows in [
            ("cuentas", accounts(**{branch: 5})),
            ("transacciones_log", log),
        ]:
            pq.write_table(
                to_arrow(table, rows).drop_columns("sucursal"),
                tmp_path / branch / f"{table}.parquet",
            )
    result_path = str(tmp_path / "activity")
    sources = [f"{name}={tmp_path / name}" for name in ("Lima", "Cusco")]
    cli.main(["consolidate_branches", "--branches", *sources, "--result", result_path])
    assert to_multiset(spark.read.parquet(result_path)) == to_multiset(
        [("Lima", 1, "Lima", 5, 2, None), ("Cusco", 1, "Cusco", 5, 0, None)]
    )


def test_compare_snapshots_counts_row_changes(spark, tmp_path):
    before_dir = write_tables(
        tmp_path / "before",
        ventas=[make_sale(1, "2024-01-01"), make_sale(2, "2024-01-01")],
    )
    after_dir = write_tables(
        tmp_path / "after",
        ventas=[make_sale(2, "2024-01-02"), make_sale(3, "2024-01-01")],
    )
    result_path = str(tmp_path / "changes")
    snapshot_args = [
        "--before",
        f"{before_dir}/ventas.parquet",
        "--after",
        f"{after_dir}/ventas.parquet",
    ]
    cli.main(["compare_snapshots", *snapshot_args, "--result", result_path])
    assert to_multiset(spark.read.parquet(result_path)) == to_multiset([(1, 1, 1, 0)])
