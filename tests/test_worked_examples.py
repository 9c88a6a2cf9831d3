"""Check reports against hand-calculated rows to catch bugs shared by a job and its SQL equivalent."""

from datetime import datetime

from quipuline.plans.bank import contention, log_reports, transactions
from quipuline.plans.sales import reports
from tests.support import accounts, to_multiset, make_sale, write_tables

MICROS_PER_SECOND = 10**6


def at(second: int) -> datetime:
    return datetime(2025, 10, 1, 0, 0, second)


def test_lock_contention_counts_overlapping_but_not_adjacent_legs(spark, tmp_path):
    lock_intervals = {
        "A": (0, 10),
        "B": (2, 5),
        "C": (4, 12),
        "D": (12, 13),
        "E": (20, 21),
        "no time": (3, 3),
    }
    log_rows = [
        dict(
            id=i,
            sucursal="Lima",
            cuenta_id=1,
            transaccion_id=txn_id,
            timestamp_inicio=at(start),
            timestamp_final=at(end),
        )
        for i, (txn_id, (start, end)) in enumerate(lock_intervals.items())
    ]
    data_dir = write_tables(tmp_path, transacciones_log=log_rows)
    assert contention.account_lock_contention(spark, data_dir).collect() == [
        ("Lima", 1, 5, 3, 2, 14 * MICROS_PER_SECOND)
    ]
    blocked_df = contention.blocked_legs(spark, data_dir).select(
        "transaccion_id", "bloqueada_por", "microsegundos"
    )
    assert to_multiset(blocked_df) == to_multiset(
        [("B", "A", 3 * MICROS_PER_SECOND), ("C", "A", 6 * MICROS_PER_SECOND)]
    )


def test_audit_reconciliation_and_statements_match_expected_rows(spark, tmp_path):
    legs = [
        ("sound", "Lima", 1, "DEBITO", 30, "COMMITTED"),
        ("sound", "Cusco", 2, "CREDITO", 30, "COMMITTED"),
        ("torn", "Lima", 1, "DEBITO", 5, "COMMITTED"),
        ("torn", "Cusco", 2, "CREDITO", 4, "PREPARED"),
        ("orphan", "Lima", 1, "CREDITO", 9, "ABORTED"),
    ]
    leg_columns = [
        "transaccion_id",
        "sucursal",
        "cuenta_id",
        "tipo_operacion",
        "monto",
        "estado",
    ]
    states = {"sound": "CONFIRMADA", "torn": "ABORTADA", "no legs": None}
    data_dir = write_tables(
        tmp_path,
        cuentas=accounts(L1=0, C1=0),
        transacciones_log=[
            dict(zip(leg_columns, leg), id=i, timestamp_inicio=at(i))
            for i, leg in enumerate(legs)
        ],
        control_2pc=[
            dict(transaccion_id=txn_id, sucursal="Lima", estado_global=state)
            for txn_id, state in states.items()
        ],
    )
    assert sorted(transactions.transaction_audit(spark, data_dir).collect()) == [
        ("no legs", 0, 0, 0, 0, "ABIERTA", False, False),
        ("orphan", 1, 0, 0, 1, "SIN_CONTROL", False, False),
        ("sound", 2, 0, 2, 0, "CONFIRMADA", False, False),
        ("torn", 2, 1, 1, 0, "ABORTADA", True, True),
    ]
    net_amounts_df = (
        log_reports.reconcile_branches(spark, data_dir)
        .select("transaccion_id", "neto", "cuadra")
        .distinct()
    )
    assert to_multiset(net_amounts_df) == to_multiset(
        [("sound", 0, True), ("torn", -1, False), ("orphan", 9, False)]
    )
    statements_df = log_reports.account_statements(spark, data_dir).select(
        "numero_cuenta", "linea", "importe", "acumulado"
    )
    assert to_multiset(statements_df) == to_multiset(
        [("L1", 1, -30, -30), ("L1", 2, -5, -35), ("C1", 1, 30, 30)]
    )


def test_rollup_counts_distinct_customers_per_level_and_separates_null_categories_from_subtotals(
    spark, tmp_path
):
    sales = [
        make_sale(1, "2024-01-01"),
        make_sale(2, "2024-02-02", producto_id=9),
        make_sale(3, "2023-03-03", cliente_id=2),
    ]
    data_dir = write_tables(
        tmp_path, ventas=sales, productos=[{"producto_id": 1, "categoria": "Hogar"}]
    )
    assert to_multiset(reports.sales_rollup(spark, data_dir)) == to_multiset(
        [
            (3, 2024, 1, "Hogar", 1, 1, 10, 1),
            (3, 2024, 1, None, 1, 1, 10, 1),
            (3, 2023, 1, "Hogar", 1, 1, 10, 1),
            (2, 2024, 1, None, 2, 2, 20, 1),
            (2, 2023, 1, None, 1, 1, 10, 1),
            (1, 2024, None, None, 2, 2, 20, 1),
            (1, 2023, None, None, 1, 1, 10, 1),
            (0, None, None, None, 3, 3, 30, 2),
        ]
    )
