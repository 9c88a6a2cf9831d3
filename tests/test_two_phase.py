import pytest
from quipuline.plans.bank import recovery, sql, transactions
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.schemas import get_column_names
from tests.support import (
    TODAY,
    accounts,
    to_multiset,
    stopped_at_publication,
    write_tables,
)


def read_stored_state(spark, output_dir) -> list:
    folder = OutputFolder(spark, output_dir)
    tables = [
        table
        for table in ("cuentas", "transacciones_log", "control_2pc")
        if folder.has(table)
    ]
    return [
        to_multiset(folder.read(table).select(*get_column_names(table)))
        for table in tables
    ]


@pytest.mark.parametrize(
    "job",
    [
        recovery.confirm_transactions,
        recovery.abort_transactions,
        recovery.recover_open_transactions,
    ],
)
def test_second_phase_is_idempotent(spark, odd_dir, out, job):
    with stopped_at_publication():
        job(spark, odd_dir, out)
    assert OutputFolder(spark, out).names == []
    job(spark, odd_dir, out)
    first_run_state = read_stored_state(spark, out)
    job(spark, odd_dir, out)
    assert read_stored_state(spark, out) == first_run_state


def test_abort_after_confirm_preserves_committed_legs(spark, odd_dir, out):
    def read_committed_legs():
        log_df = OutputFolder(spark, out).read("transacciones_log")
        return to_multiset(
            log_df.filter("estado = 'COMMITTED'").select(
                "sucursal", "id", "timestamp_final"
            )
        )

    recovery.confirm_transactions(spark, odd_dir, out)
    legs_before_abort = read_committed_legs()
    recovery.abort_transactions(spark, odd_dir, out)
    assert read_committed_legs() == legs_before_abort


def test_recovery_resolves_open_transactions_and_flags_inconsistent_ones_for_review(
    spark, tmp_path, out
):
    legs = [
        ("voted", "Lima", 1, "DEBITO", "PREPARED"),
        ("voted", "Cusco", 2, "CREDITO", "PREPARED"),
        ("voted", "Cusco", 2, "CREDITO", "PENDING"),
        ("unvoted", "Lima", 1, "DEBITO", "PREPARED"),
        ("torn", "Lima", 1, "DEBITO", "COMMITTED"),
        ("torn", "Cusco", 2, "CREDITO", "PREPARED"),
    ]
    rows = [
        ("voted", "Lima", "PREPARANDO", 1),
        ("voted", "Cusco", None, 1),
        ("torn", "Cusco", "ABORTADA", 1),
    ]
    leg_columns = [
        "transaccion_id",
        "sucursal",
        "cuenta_id",
        "tipo_operacion",
        "estado",
    ]
    data_dir = write_tables(
        tmp_path,
        cuentas=accounts(L1=30, C1=0),
        transacciones_log=[
            dict(zip(leg_columns, leg), id=i, monto=50) for i, leg in enumerate(legs)
        ],
        control_2pc=[
            dict(
                zip(
                    ["transaccion_id", "sucursal", "estado_global", "votos_commit"], row
                )
            )
            for row in rows
        ],
    )
    plan_df = recovery.recover_open_transactions(spark, data_dir, out)
    assert to_multiset(plan_df) == to_multiset(
        [
            ("voted", "CONFIRMAR", 3, 2),
            ("unvoted", "ABORTAR", 1, 0),
            ("torn", "REVISAR", 1, 0),
        ]
    )

    folder = OutputFolder(spark, out)
    assert to_multiset(
        folder.read("cuentas").select("saldo", "version")
    ) == to_multiset([(-20, 2), (50, 2)])
    assert to_multiset(
        folder.read("cuentas_en_sobregiro").select("numero_cuenta")
    ) == to_multiset([("L1",)])
    assert to_multiset(
        folder.read("transacciones_por_revisar").select("transaccion_id")
    ) == to_multiset([("torn",)])
    assert to_multiset(
        folder.read("transacciones_log").filter(transactions.is_leg_open()).select("id")
    ) == to_multiset([(5,)])
    assert to_multiset(
        folder.read("control_2pc").select("estado_global", "timestamp_decision")
    ) == to_multiset([("CONFIRMADA", TODAY), ("CONFIRMADA", TODAY), ("ABORTADA", None)])
    assert to_multiset(
        recovery.recover_open_transactions(spark, data_dir, out)
    ) == to_multiset([("torn", "REVISAR", 1, 0)])
