"""Test journals, recovery and lookups against manually calculated results."""

import json
from datetime import datetime

import pytest

from quipuline.plans.bank import journals, lookups, restarts, saga_reports
from quipuline.settings import session_settings
from quipuline.sources.outputs import OutputFolder
from tests.support import (
    TODAY,
    accounts,
    to_multiset,
    executed_plan,
    stopped_at_publication,
    write_tables,
)

DONE = "EJECUTADO"
FAILED = "FALLIDO"
PENDING = "PENDIENTE"
UNDONE = "COMPENSADO"
# Saga ID -> (state, amount, destination, step states). All transfer from account L1, whose balance is 100.
SAGAS = {
    "S1": ("EN PROGRESO", 60, "C1", [DONE, DONE, PENDING]),
    "S2": ("EN PROGRESO", 50, "C1", [DONE, DONE, PENDING]),
    "S3": (None, 30, "C1", [DONE, DONE]),
    "S4": ("EN PROGRESO", 5, "C9", [DONE, DONE, PENDING]),
    "S5": ("COMPENSANDO", 7, "C1", [DONE, DONE, FAILED]),
    "S6": ("COMPENSADA", 8, "C1", [UNDONE, FAILED, PENDING]),
    "S7": ("COMPLETADA", 9, "C1", [DONE, DONE, DONE]),
    "S8": ("COMPLETADA", 4, "C9", []),
}
LEGS = [
    ("T1", "Lima", 1, "DEBITO", 20, "COMMITTED"),
    ("T1", "Cusco", 2, "CREDITO", 20, "COMMITTED"),
    ("T2", "Lima", 1, "DEBITO", 3, "PREPARED"),
    ("T2", "Cusco", 2, "CREDITO", 3, "PREPARED"),
    ("T3", "Cusco", 2, "DEBITO", 6, "COMMITTED"),
    ("T4", "Cusco", 99, "CREDITO", 1, "PREPARED"),
]


def at(minute: int) -> datetime:
    return datetime(2025, 10, 1, 0, minute)


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    def make_payload(amount: int, destination: str) -> str:
        route = {
            "cuenta_origen": "L1",
            "cuenta_destino": destination,
            "db_destino": "cusco",
        }
        return json.dumps({**route, "monto": amount})

    steps = [
        dict(
            orden_id=saga_id,
            numero_paso=step_number,
            estado=state,
            timestamp_ejecucion=at(step_number),
            error_mensaje="no",
        )
        for saga_id, (*_, step_states) in SAGAS.items()
        for step_number, state in enumerate(step_states, 1)
    ]
    leg_columns = [
        "transaccion_id",
        "sucursal",
        "cuenta_id",
        "tipo_operacion",
        "monto",
        "estado",
    ]
    control_keys = [("T1", "Lima"), ("T1", "Arequipa"), ("T4", "Cusco")]
    return write_tables(
        tmp_path_factory.mktemp("bank"),
        cuentas=accounts(L1=100, C1=200, A1=1),
        saga_ordenes=[
            {
                "orden_id": saga_id,
                "estado": state,
                "datos": make_payload(amount, destination),
                "timestamp_inicio": at(0),
            }
            for saga_id, (state, amount, destination, _) in SAGAS.items()
        ],
        saga_pasos=[{"id": step_id, **step} for step_id, step in enumerate(steps)],
        transacciones_log=[
            dict(zip(leg_columns, leg), id=n, timestamp_final=at(n))
            for n, leg in enumerate(LEGS)
        ],
        control_2pc=[
            {"transaccion_id": txn_id, "sucursal": branch, "votos_commit": 1}
            for txn_id, branch in control_keys
        ],
    )


def test_recovery_journals_each_debit_and_release_once(spark, bank, out):
    debit = "PASO COMPLETADO", "Paso 3: Débito confirmado", TODAY
    release = (
        "COMPENSACION_EJECUTADA",
        "Compensación Paso 1: Fondos desbloqueados",
        TODAY,
    )
    with stopped_at_publication():
        restarts.journal_saga_recovery(spark, bank, out)
    for _ in range(2):
        events_df = restarts.journal_saga_recovery(spark, bank, out)
        assert sorted(events_df.collect()) == [
            (1, "S1", *debit),
            (2, "S3", *debit),
            (3, "S5", *release),
        ]

    folder = OutputFolder(spark, out)
    accounts_df = folder.read("cuentas").select(
        "numero_cuenta", "saldo", "version", "ultima_modificacion"
    )
    assert to_multiset(accounts_df) == to_multiset(
        [("L1", 10, 0, TODAY), ("C1", 193, 1, None), ("A1", 1, 1, None)]
    )
    step_key_counts = to_multiset(
        folder.read("saga_pasos").select("orden_id", "numero_paso")
    )
    assert len(step_key_counts) == step_key_counts.total() == 21

    journal = journals.backfill_saga_journal(spark, bank, out).collect()
    assert sorted(row.id for row in journal) == list(range(1, 20))
    assert len({(row.orden_id, row.numero_evento) for row in journal}) == 19


def test_finishing_sagas_preserves_funds_when_destination_is_unknown(spark, bank, out):
    states = dict(
        restarts.finish_interrupted_sagas(spark, bank, out)
        .select("orden_id", "estado")
        .collect()
    )
    assert states == {
        "S1": "COMPLETADA",
        "S2": "COMPENSANDO",
        "S3": "COMPLETADA",
        "S4": "COMPENSANDO",
    }
    for data_dir in (bank, out):
        assert saga_reports.audit_saga_money(spark, data_dir).collect() == [
            ("S8", "DINERO_PERDIDO", "C9", 4)
        ]
    restarts.finish_interrupted_sagas(spark, bank, out)
    folder = OutputFolder(spark, out)
    events_df = folder.read("saga_eventos").select("id", "orden_id", "numero_evento")
    assert to_multiset(events_df) == to_multiset([(1, "S1", 3), (2, "S3", 3)])
    assert (
        max(
            to_multiset(
                folder.read("saga_pasos").select("orden_id", "numero_paso")
            ).values()
        )
        == 1
    )


def test_journal_backfill_orders_compensation_and_null_timestamps_last(
    spark, bank, out
):
    first_run = sorted(journals.backfill_saga_journal(spark, bank, out).collect())
    assert [row for row in first_run if row.orden_id == "S6"] == [
        (6, "S6", 1, "PASO COMPLETADO", "Paso 1: Fondos bloqueados", at(1)),
        (13, "S6", 2, "PASO_FALLIDO", "Paso 2: no", at(2)),
        (
            16,
            "S6",
            3,
            "COMPENSACION_EJECUTADA",
            "Compensación Paso 1: Fondos desbloqueados",
            None,
        ),
    ]
    assert (
        sorted(journals.backfill_saga_journal(spark, bank, out).collect()) == first_run
    )


def test_consolidate_movements_is_idempotent_and_quarantines_invalid_rows(
    spark, bank, out
):
    for _ in range(2):
        movements_df = journals.consolidate_movements(spark, bank, out).drop(
            "tipo_operacion", "descripcion", "estado"
        )
        assert to_multiset(movements_df) == to_multiset(
            [
                (1, "2PC", "T1", "L1", "C1", 20, at(1)),
                (2, "SAGA", "S7", "L1", "C1", 9, None),
            ]
        )
    quarantined_df = (
        OutputFolder(spark, out)
        .read("movimientos_cuarentena")
        .select("referencia", "motivo")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("T3", "OPERACIONES_SIN_PAREJA"), ("S8", "DESTINO_DESCONOCIDO")]
    )


def test_available_balances(spark, bank):
    expected = [
        ("L1", 100, 3, 152, 0, -55),
        ("C1", 200, 0, 0, 3, 200),
        ("A1", 1, 0, 0, 0, 1),
    ]
    assert to_multiset(lookups.available_balances(spark, bank)) == to_multiset(expected)


def test_restart_plan_and_step_report(spark, bank):
    forward_steps = [
        (saga_id, "EJECUTAR", 3, amount)
        for saga_id, amount in [("S1", 60), ("S2", 50), ("S3", 30), ("S4", 5)]
    ]
    assert sorted(restarts.plan_saga_restarts(spark, bank).collect()) == [
        *forward_steps,
        ("S5", "COMPENSAR", 2, 7),
    ]
    counts_by_step = {1: (7, 6, 0, 1), 2: (7, 6, 1, 0), 3: (6, 1, 1, 0)}
    expected = [
        ("cusco", step, *counts, step * 60 * 10**6, step * 60 * 10**6)
        for step, counts in counts_by_step.items()
    ]
    assert sorted(saga_reports.saga_step_report(spark, bank).collect()) == expected


def test_lookup_returns_legs_unmatched_control_rows_and_accounts_without_transactions(
    spark, bank, out
):
    result_df = lookups.lookup_transactions(
        spark, bank, out, accounts=("L1", "L1", "A1", "nobody")
    )
    assert to_multiset(
        result_df.select(
            "transaccion_id", "sucursal", "id", "numero_cuenta", "votos_commit"
        )
    ) == to_multiset(
        [
            ("T1", "Lima", 0, "L1", 1),
            ("T1", "Cusco", 1, "C1", None),
            ("T1", "Arequipa", None, None, 1),
            ("T2", "Lima", 2, "L1", None),
            ("T2", "Cusco", 3, "C1", None),
            ("T4", "Cusco", 5, None, 1),
            (None, "Arequipa", None, "A1", None),
        ]
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            lookups.lookup_transactions(
                spark, bank, out, accounts=(), transactions=("T1", "T9")
            )
        )
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "por_transaccion" in line
    ]
    assert len(scans) == 2 and all(
        "In(transaccion_id, [T1,T9])" in scan for scan in scans
    )
    assert OutputFolder(spark, out).version == 1


def test_lookup_includes_newly_appended_log_rows(spark, tmp_path, out):
    for leg_count in (1, 2):
        log = [
            {"id": n, "sucursal": "Lima", "transaccion_id": "T"}
            for n in range(leg_count)
        ]
        data_dir = write_tables(tmp_path / "extract", transacciones_log=log)
        assert (
            lookups.lookup_transactions(
                spark, data_dir, out, transactions=("T",)
            ).count()
            == leg_count
        )
