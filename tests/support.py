"""Helpers for building small test tables and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quipuline.sources import files
from quipuline.sources.schemas import COLUMNS

TODAY = datetime(2025, 11, 3)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (10, 12, 15, 18)
    },
}


def to_arrow(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            to_arrow(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def load_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_duckdb_query(data_dir, sql)[1]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding doubles to ten significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_duckdb_query(data_dir, sql)
    assert df.columns == expected_columns
    assert to_multiset(df) == to_multiset(expected_rows)


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_files_read(df: DataFrame) -> int:
    """Execute ``df`` and return the number of files read. The plan must have a single scan and no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def get_shuffle_metrics(df: DataFrame) -> list[tuple[int, list[int]]]:
    """Execute ``df`` and return the row count and partition sizes in bytes for each shuffle."""
    df.collect()
    metrics_by_shuffle = {}
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            map_stats = node.mapStats().get()
            row_count = node.shuffle().metrics().apply("shuffleRecordsWritten").value()
            metrics_by_shuffle[map_stats.shuffleId()] = (
                row_count,
                list(map_stats.bytesByPartitionId()),
            )
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return list(metrics_by_shuffle.values())


def data_files(folder: str, pattern: str = "") -> set[str]:
    return {
        str(path)
        for path in Path(folder).rglob("part-*.parquet")
        if re.search(pattern, str(path))
    }


@contextmanager
def stopped_at_publication(number: int = 1, after: bool = False):
    """Inject a failure just before (or just ``after``) the job's nth commit and assert that the block raises it."""
    original_create_text = files.create_text
    calls = []

    def create_text_or_fail(*args):
        calls.append(args)
        if after or len(calls) != number:
            original_create_text(*args)
        if len(calls) == number:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "create_text", create_text_or_fail)
        yield


def accounts(**balances: int | str) -> list[dict]:
    """Build synthetic accounts. The account number prefix sets the branch: C for Cusco, A for Arequipa, otherwise Lima."""
    return [
        {
            "numero_cuenta": account_number,
            "sucursal": {"C": "Cusco", "A": "Arequipa"}.get(account_number[0], "Lima"),
            "id": account_id,
            "titular": f"Titular {account_id}",
            "saldo": Decimal(balance),
            "version": 1,
        }
        for account_id, (account_number, balance) in enumerate(balances.items(), 1)
    ]


def make_transfer_requests(
    *transfers: tuple, first_seq: int = 1, **overrides
) -> list[dict]:
    """Build requests from ``(source, destination, amount)`` tuples, routed to the destination account's branch."""
    return [
        {
            "seq": seq,
            "ts": datetime(2025, 11, 1, 9, 30, 15),
            "cuenta_origen": source,
            "cuenta_destino": destination,
            "monto": None if amount is None else Decimal(amount),
            "db_destino": {"C": "cusco", "A": "arequipa"}.get(destination[0], "lima"),
            **overrides,
        }
        for seq, (source, destination, amount) in enumerate(transfers, first_seq)
    ]


def make_sale(sale_id: int, sale_date: str, **overrides) -> dict:
    int_defaults = dict.fromkeys(
        ["cliente_id", "producto_id", "cantidad", "sucursal_id", "vendedor_id"], 1
    )
    amount_defaults = dict.fromkeys(["precio_unitario", "total"], Decimal(10))
    return {
        "id": sale_id,
        "fecha_venta": date.fromisoformat(sale_date),
        **int_defaults,
        **amount_defaults,
        **overrides,
    }
