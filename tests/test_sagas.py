import json
from decimal import Decimal

from quipuline.plans.bank import compensation, messages, restarts, sagas, sql
from quipuline.settings import session_settings
from quipuline.sources.outputs import OutputFolder
from tests import one_by_one
from tests.support import (
    TODAY,
    accounts,
    assert_matches_sql,
    to_multiset,
    executed_plan,
    sql_rows,
    stopped_at_publication,
    make_transfer_requests,
    write_tables,
)

# Expected step states, events and messages, keyed by the last step the saga reached.
STEP_STATES = {
    1: ["FALLIDO", "PENDIENTE", "PENDIENTE"],
    2: ["COMPENSADO", "FALLIDO", "PENDIENTE"],
    3: ["EJECUTADO", "EJECUTADO", "EJECUTADO"],
}
EXPECTED_EVENTS = {
    1: [("PASO_FALLIDO", "Paso 1")],
    2: [
        ("PASO COMPLETADO", "Paso 1: Fondos bloqueados"),
        ("PASO_FALLIDO", "Paso 2"),
        ("COMPENSACION_EJECUTADA", "Compensación Paso 1: Fondos desbloqueados"),
    ],
    3: [
        ("PASO COMPLETADO", "Paso 1: Fondos bloqueados"),
        ("PASO COMPLETADO", "Paso 2: Fondos acreditados en destino"),
        ("PASO COMPLETADO", "Paso 3: Débito confirmado"),
    ],
}
MESSAGES = {
    1: "Fallo en paso 1: ",
    2: "Fallo en paso 2 (compensado): ",
    3: "Transferencia SAGA completada",
}


def get_last_steps(data_dir) -> dict[int, int]:
    return dict(
        sql_rows(data_dir, f"SELECT seq, paso_actual FROM ({sql.SAGA_OUTCOMES})")
    )


def requests_by_seq(data_dir) -> dict[int, dict]:
    return {
        r["seq"]: r
        for r in one_by_one.load_distinct_requests(data_dir)
        if not r["cancelada"]
    }


def assert_payloads_match_requests(rows, data_dir):
    expected = {
        seq: {name: r[name] for name in sagas.PAYLOAD_FIELDS}
        for seq, r in requests_by_seq(data_dir).items()
    }
    assert {
        row.seq: json.loads(row.datos, parse_float=Decimal) for row in rows
    } == expected


def test_saga_outcomes_messages_and_payloads(spark, any_dir):
    orders_df = sagas.run_sagas(spark, any_dir)
    assert_matches_sql(orders_df.drop("mensaje", "datos"), any_dir, sql.SAGA_OUTCOMES)
    assert_payloads_match_requests(orders_df.collect(), any_dir)
    for row in orders_df.collect():
        assert row.mensaje.startswith(MESSAGES[row.paso_actual])
        assert (row.mensaje == MESSAGES[row.paso_actual]) == row.exito


def test_transfer_messages_include_participants_and_payload(spark, any_dir):
    messages_df = messages.build_transfer_messages(spark, any_dir)
    assert_matches_sql(
        messages_df.drop("datos"),
        any_dir,
        f"SELECT seq, participantes FROM ({sql.SETTLED_TRANSFERS})",
    )
    assert_payloads_match_requests(messages_df.collect(), any_dir)


def test_saga_steps(spark, any_dir):
    step_names = [
        "Bloquear Fondos Origen",
        "Transferir a Destino",
        "Confirmar Débito Origen",
    ]
    action_templates = [
        "Bloqueados ${monto} en cuenta {cuenta_origen}",
        "Acreditados ${monto} en cuenta {cuenta_destino}",
        "Debitados ${monto} de cuenta {cuenta_origen}",
    ]
    requests, expected = requests_by_seq(any_dir), []
    for seq, last_step in get_last_steps(any_dir).items():
        for step_number, (name, template, state) in enumerate(
            zip(step_names, action_templates, STEP_STATES[last_step]), 1
        ):
            executed_action = (
                template.format(**requests[seq])
                if state in ("EJECUTADO", "COMPENSADO")
                else None
            )
            compensating_action = (
                "Fondos desbloqueados" if state == "COMPENSADO" else None
            )
            expected.append(
                (
                    seq,
                    step_number,
                    name,
                    state,
                    executed_action,
                    compensating_action,
                    state == "FALLIDO",
                )
            )
    steps = sagas.run_sagas_steps(spark, any_dir).collect()
    assert to_multiset(
        (*row[:-1], bool(row.error_mensaje)) for row in steps
    ) == to_multiset(expected)


def test_saga_events_are_not_duplicated_on_rerun(spark, any_dir, out):
    expected = [
        (seq, event_number, event_type, description, event_type == "PASO_FALLIDO")
        for seq, last_step in get_last_steps(any_dir).items()
        for event_number, (event_type, description) in enumerate(
            EXPECTED_EVENTS[last_step], 1
        )
    ]
    sagas.run_sagas_events(spark, any_dir, out)
    events = sagas.run_sagas_events(spark, any_dir, out).collect()
    assert to_multiset((*row[:-1], bool(row.causa)) for row in events) == to_multiset(
        expected
    )


def test_saga_batch_commit_is_atomic_and_idempotent(spark, tmp_path, out):
    requests = make_transfer_requests(("L1", "C5", 300), ("L2", "C999", 500))
    data_dir = write_tables(
        tmp_path, cuentas=accounts(L1=5000, L2=3000, C5=3700), solicitudes=requests
    )
    with stopped_at_publication():
        sagas.run_sagas(spark, data_dir, out)
    assert OutputFolder(spark, out).names == []
    for _ in range(2):
        sagas.run_sagas(spark, data_dir, out)

    folder = OutputFolder(spark, out)
    assert to_multiset(
        folder.read("cuentas").select("saldo", "version", "ultima_modificacion")
    ) == to_multiset([(4700, 2, TODAY), (3000, 1, None), (4000, 1, None)])
    for table, rows_per_saga in [
        ("saga_ordenes", 1),
        ("saga_pasos", 3),
        ("saga_eventos", 3),
    ]:
        assert to_multiset(folder.read(table).select("orden_id")) == {
            (f"SAGA-20251101-093015-{n}",): rows_per_saga for n in (1, 2)
        }
    latest_events_df = sagas.get_latest_saga_events(spark, data_dir, out)
    assert (
        latest_events_df.select("tipo_evento", "descripcion").collect()
        == EXPECTED_EVENTS[2]
    )


def test_compensation_requires_sufficient_balance_and_is_idempotent(
    spark, tmp_path, out
):
    amounts = {"S1": 80, "S2": 50, "S3": 20}
    base_payload = {
        "cuenta_origen": "L1",
        "cuenta_destino": "C1",
        "db_destino": "CUSCO",
    }
    states = [(1, "EJECUTADO"), (2, "EJECUTADO"), (2, "EJECUTADO"), (3, "FALLIDO")]
    steps = [
        {"orden_id": saga_id, "numero_paso": n, "estado": state}
        for saga_id in amounts
        for n, state in states
    ]
    data_dir = write_tables(
        tmp_path,
        cuentas=accounts(L1=0, C1=100),
        saga_ordenes=[
            {
                "orden_id": saga_id,
                "datos": json.dumps({**base_payload, "monto": amount}),
            }
            for saga_id, amount in amounts.items()
        ],
        saga_pasos=[{"id": n, **step} for n, step in enumerate(steps)],
    )
    with stopped_at_publication():
        compensation.compensate_sagas(spark, data_dir, out)
    compensation.compensate_sagas(spark, data_dir, out)
    assert to_multiset(
        compensation.compensate_sagas(spark, data_dir, out)
    ) == to_multiset([("S2", False, False, "COMPENSANDO")])

    folder = OutputFolder(spark, out)
    assert to_multiset(
        folder.read("cuentas").select("saldo", "version")
    ) == to_multiset([(0, -2), (0, 1)])
    assert to_multiset(folder.read("creditos_sin_revertir")) == to_multiset(
        [("S2", "C1", 50)]
    )
    assert to_multiset(
        folder.read("saga_ordenes").select("orden_id", "estado", "timestamp_final")
    ) == to_multiset(
        [
            ("S1", "COMPENSADA", TODAY),
            ("S2", "COMPENSANDO", None),
            ("S3", "COMPENSADA", TODAY),
        ]
    )
    assert to_multiset(
        folder.read("saga_pasos").select(
            "estado", "compensacion_ejecutada", "timestamp_compensacion"
        )
    ) == {
        ("COMPENSADO", "Fondos desbloqueados", TODAY): 3,
        ("COMPENSADO", "Crédito revertido en destino", TODAY): 4,
        ("EJECUTADO", None, None): 2,
        ("FALLIDO", None, None): 3,
    }


def test_failed_final_debit_is_compensated_with_no_funds_left_in_flight(
    spark, tmp_path, out
):
    payload = json.dumps(
        {
            "cuenta_origen": "L1",
            "cuenta_destino": "C1",
            "db_destino": "cusco",
            "monto": 60,
        }
    )
    steps = [
        {"orden_id": saga_id, "numero_paso": n, "estado": "EJECUTADO"}
        for saga_id in ("S1", "S2")
        for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        cuentas=accounts(L1=100, C1=120),
        saga_ordenes=[
            {"orden_id": saga_id, "estado": "EN PROGRESO", "datos": payload}
            for saga_id in ("S1", "S2")
        ],
        saga_pasos=[{"id": n, **step} for n, step in enumerate(steps)],
    )
    restarts.finish_interrupted_sagas(spark, data_dir, out)
    assert restarts.finish_interrupted_sagas(spark, data_dir, out).isEmpty()
    compensation.compensate_sagas(spark, data_dir, out)

    folder = OutputFolder(spark, out)
    assert to_multiset(
        folder.read("cuentas").select("numero_cuenta", "saldo")
    ) == to_multiset([("L1", 40), ("C1", 60)])
    assert to_multiset(
        folder.read("saga_ordenes").select("orden_id", "estado", "paso_actual")
    ) == to_multiset([("S1", "COMPLETADA", 3), ("S2", "COMPENSADA", 3)])
    failed_saga_steps_df = (
        folder.read("saga_pasos").filter("orden_id = 'S2'").orderBy("id")
    )
    assert [step.estado for step in failed_saga_steps_df.collect()] == [
        "COMPENSADO",
        "COMPENSADO",
        "FALLIDO",
    ]


def test_input_sagas_are_still_compensated_after_running_a_batch(spark, small_dir, out):
    sagas.run_sagas(spark, small_dir, out)
    result_df = compensation.compensate_sagas(spark, small_dir, out).select("orden_id")
    assert_matches_sql(
        result_df, small_dir, f"SELECT orden_id FROM ({sql.COMPENSATED_SAGAS})"
    )
    assert (
        max(
            to_multiset(
                OutputFolder(spark, out).read("saga_pasos").select("id")
            ).values()
        )
        == 1
    )


def test_later_batch_steps_and_events_use_ledger_balances(spark, tmp_path, out):
    requests = make_transfer_requests(("L1", "C1", 80), ("L1", "C1", 80))
    for day, job in enumerate([sagas.run_sagas_events, sagas.run_sagas_steps], 1):
        data_dir = write_tables(
            tmp_path / f"day{day}",
            cuentas=accounts(L1=100, C1=0),
            solicitudes=requests[:day],
        )
        result_df = job(spark, data_dir, out)
    assert [
        row.estado for row in result_df.orderBy("seq", "numero_paso").collect()
    ] == STEP_STATES[3] + STEP_STATES[1]
    assert to_multiset(
        sagas.run_sagas(spark, data_dir, out).select("seq", "estado")
    ) == to_multiset([(1, "COMPLETADA"), (2, "FALLIDA")])


def test_latest_saga_events_use_only_requests_from_same_source_account(
    spark, tmp_path, empty_dir
):
    requests = make_transfer_requests(
        ("L2", "C1", 1), ("L1", "C1", 80), ("L1", "C1", 80)
    )
    data_dir = write_tables(
        tmp_path, cuentas=accounts(L1=100, L2=5, C1=0), solicitudes=requests
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        latest_events_df = sagas.get_latest_saga_events(spark, data_dir)
        assert (
            "EqualNullSafe(cuenta_origen,L1), LessThanOrEqual(seq,3)"
            in executed_plan(latest_events_df)
        )
    assert latest_events_df.collect() == [
        ("SAGA-20251101-093015-3", 1, *EXPECTED_EVENTS[1][0])
    ]
    assert sagas.get_latest_saga_events(spark, empty_dir).isEmpty()
