"""Test that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quipuline.plans.sales.sql import PARTITIONED_SALES
from quipuline.settings import session_settings
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.tables import create_literal_table
from quipuline.streaming import keyed, orders, sales, sql, transactions, transfers
from tests import one_by_one
from tests.support import (
    assert_matches_sql,
    to_multiset,
    load_rows,
    make_sale,
    stopped_at_publication,
    to_arrow,
)

STREAMS = {
    sales.stream_sales_into_partitions: ("ventas", PARTITIONED_SALES),
    sales.stream_branch_daily_sales: ("ventas", sql.BRANCH_DAILY_SALES),
    sales.stream_top_products: ("detalle_pedidos", sql.BEST_SELLERS),
    transfers.stream_post_transfers: ("solicitudes", sql.AUTHORIZATIONS),
    transfers.stream_request_bursts: ("solicitudes", sql.REQUEST_BURSTS),
    transactions.stream_vote_decisions: ("control_2pc", sql.VOTE_TALLIES),
    transactions.stream_match_legs: ("transacciones_log", sql.MATCHED_LEGS),
}


class StreamingFileSource:
    """An input directory that simulates a stream by adding Parquet files to one table."""

    def __init__(self, folder: Path, table: str, static_tables_dir: str):
        self.path = str(folder)
        self.table = table
        self.delivered = 0
        self.files = folder / f"{table}.parquet"
        self.files.mkdir(parents=True)
        for table_path in Path(static_tables_dir).glob("*.parquet"):
            if table_path.stem != table:
                (folder / table_path.name).symlink_to(table_path)

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            self.delivered += 1
            staging_file = self.files / "_draft"
            pq.write_table(to_arrow(self.table, rows), staging_file)
            os.utime(staging_file, (time.time() + self.delivered,) * 2)
            staging_file.rename(self.files / f"{self.delivered}.parquet")


def split_into_four_batches(job, rows: list[dict]) -> list[list[dict]]:
    rng = random.Random(1)
    rng.shuffle(rows)
    if job is not transfers.stream_post_transfers:
        return [rows[n::4] for n in range(4)]
    rows.sort(key=lambda row: row["seq"])
    size = len(rows) // 4 + 1
    return [
        rows[n * size : (n + 1) * size] + rng.sample(rows[: n * size], n * 5)
        for n in range(4)
    ]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, out, job
):
    table, expected_sql = STREAMS[job]
    source = StreamingFileSource(tmp_path / "inbox", table, odd_dir)
    *initial_batches, last_batch = split_into_four_batches(
        job, load_rows(odd_dir, table)
    )

    source.deliver(*initial_batches)
    with stopped_at_publication(2):
        job(spark, source.path, out, files_per_batch=1)
    with stopped_at_publication(2, after=True):
        job(spark, source.path, out, files_per_batch=1)
    source.deliver([], last_batch)
    assert_matches_sql(
        job(spark, source.path, out, files_per_batch=1), odd_dir, expected_sql
    )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_without_input_files_returns_empty_table(
    spark, empty_dir, tmp_path, job
):
    table, expected_sql = STREAMS[job]
    assert_matches_sql(
        job(spark, StreamingFileSource(tmp_path / "inbox", table, empty_dir).path),
        empty_dir,
        expected_sql,
    )


def test_missing_input_directory_raises_instead_of_idling(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        transactions.stream_vote_decisions(spark, str(tmp_path / "nowhere"))


def test_every_streamed_sale_is_stored_or_quarantined(spark, odd_dir, out):
    stored_df = sales.stream_sales_into_partitions(spark, odd_dir, out).select("id")
    quarantined_df = (
        OutputFolder(spark, out).read("ventas_particionada_cuarentena").select("id")
    )
    assert_matches_sql(
        stored_df.union(quarantined_df), odd_dir, "SELECT id FROM ventas"
    )


def test_streamed_orders_match_serial_reference_after_restart(
    spark, odd_dir, tmp_path, out
):
    headers = sorted(
        load_rows(odd_dir, "pedidos"), key=lambda order: order["pedido_id"]
    )
    source = StreamingFileSource(tmp_path / "inbox", "pedidos", odd_dir)
    source.deliver(headers[:30], headers[30:])
    with stopped_at_publication(2):
        orders.stream_place_orders(spark, source.path, out, files_per_batch=1)
    result_df = orders.stream_place_orders(spark, source.path, out, files_per_batch=1)

    outcomes, final_stock = one_by_one.place_orders_serially(odd_dir)
    assert to_multiset(
        result_df.filter("resultado IN ('CONFIRMADO', 'SIN_STOCK')").drop("lineas")
    ) == to_multiset(outcomes)
    opening_stock = {
        product["producto_id"]: product["stock"]
        for product in load_rows(odd_dir, "productos")
    }
    folder = OutputFolder(spark, out)
    assert to_multiset(
        orders.REMAINING_STOCK.read(folder).select("producto_id", "stock")
    ) == to_multiset(final_stock.items() - opening_stock.items())

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for input_df in orders.load_batch_inputs(
            folder,
            source.path,
            create_literal_table(spark, [(7,), (9,)], "pedido_id bigint"),
        )[:2]:
            plan = input_df._jdf.queryExecution().executedPlan().toString()
            assert (
                "GreaterThanOrEqual(pedido_id,7), LessThanOrEqual(pedido_id,9)" in plan
            )


def test_late_request_merges_two_bursts(spark, empty_dir, tmp_path, out):
    start = datetime(2025, 11, 1, 12)
    source = StreamingFileSource(tmp_path / "inbox", "solicitudes", empty_dir)

    def process_requests(*offset_seconds: int):
        source.deliver(
            [
                {"seq": s, "ts": start + timedelta(seconds=s), "cuenta_origen": "L1"}
                for s in offset_seconds
            ]
        )
        bursts = transfers.stream_request_bursts(spark, source.path, out).collect()
        return sorted(
            ((r.inicio - start).seconds, (r.fin - start).seconds, r.num_solicitudes)
            for r in bursts
        )

    assert process_requests(0, 1, 2, 122, 123, 124) == [(0, 2, 3), (122, 124, 3)]
    assert process_requests(62, 1) == [(0, 124, 7)]


def test_unmatched_leg_is_retracted_when_matched_across_midnight(
    spark, empty_dir, tmp_path, out
):
    source = StreamingFileSource(tmp_path / "inbox", "transacciones_log", empty_dir)

    def process_leg(leg_id: int, operation_type: str, event_time: str):
        leg = {
            "id": leg_id,
            "sucursal": "Lima",
            "transaccion_id": "T",
            "tipo_operacion": operation_type,
            "monto": 5,
        }
        source.deliver(
            [{**leg, "timestamp_inicio": datetime.fromisoformat(event_time)}]
        )
        return sorted(
            row.resultado
            for row in transactions.stream_match_legs(spark, source.path, out).collect()
        )

    assert process_leg(1, "DEBITO", "2025-10-01 23:59:30") == ["SIN_CREDITO"]
    assert process_leg(2, "CREDITO", "2025-10-02 00:00:30.000001") == [
        "SIN_CREDITO",
        "SIN_DEBITO",
    ]
    assert process_leg(3, "CREDITO", "2025-10-02 00:00:30") == ["CUADRA", "SIN_DEBITO"]


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, empty_dir, tmp_path, out
):
    source = StreamingFileSource(tmp_path / "inbox", "ventas", empty_dir)

    def count_processed_sales() -> int:
        folder = OutputFolder(spark, out)
        return (
            sum(row.registros for row in sales.DAILY_SALES.read(folder).collect())
            if folder.names
            else 0
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            sales.stream_branch_daily_sales, spark, source.path, out, every_seconds=1
        )
        try:
            for sale_number in (1, 2):
                source.deliver([make_sale(sale_number, "2024-05-05")])
                deadline = time.monotonic() + 60
                while (
                    count_processed_sales() < sale_number
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(
        future.result().select("registros", "ventas_totales")
    ) == to_multiset([(2, 20)])


def test_compaction_keeps_latest_rows_and_drops_deleted_keys(spark, out, monkeypatch):
    monkeypatch.setattr(keyed, "WRITES_BEFORE_COMPACTION", 3)
    table = keyed.KeyedTable("t", ["key"])
    folder = OutputFolder(spark, out)
    batches = [
        ([(1, "a"), (2, "a"), (None, "a")], []),
        ([(None, "b")], [(2,)]),
        ([(3, "c")], []),
        ([(1, "d")], []),
    ]
    for upserts, deletes in batches:
        upserts_df = create_literal_table(spark, upserts, "key int, v string")
        deletes_df = create_literal_table(spark, deletes, "key int")
        with folder.publish() as publication:
            table.upsert(publication, upserts_df, deletes_df)
    assert to_multiset(table.read(folder)) == to_multiset(
        [(1, "d"), (None, "b"), (3, "c")]
    )
    assert len(folder.writes("t")) == 2


def test_small_changes_are_merged_without_rewriting_the_snapshot(
    spark, out, monkeypatch
):
    monkeypatch.setattr(keyed, "WRITES_BEFORE_COMPACTION", 3)
    table = keyed.KeyedTable("t", ["id"])
    folder = OutputFolder(spark, out)
    for upserts_df, deletes_df in [
        (spark.range(50), None),
        (spark.range(60, 62), spark.range(2)),
        (spark.range(1), None),
    ]:
        with folder.publish() as publication:
            table.upsert(publication, upserts_df, deletes_df)
    assert to_multiset(table.read(folder)) == to_multiset(
        zip([0, *range(2, 50), 60, 61])
    )
    assert [write.partition("-")[0] for write in folder.writes("t")] == ["v1", "v3"]
