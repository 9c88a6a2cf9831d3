from itertools import pairwise

import pytest

from quipuline.operators.checks import IntegrityError
from quipuline.plans.bank import ledger, network
from quipuline.plans.bank import transfers as jobs
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.tables import read_tables
from tests import one_by_one
from tests.support import (
    accounts,
    to_multiset,
    stopped_at_publication,
    make_transfer_requests,
    write_tables,
)


def read_stored_balances(spark, out) -> dict:
    return {
        row.numero_cuenta: row.saldo
        for row in OutputFolder(spark, out).read("cuentas").collect()
    }


def test_rejected_transfer_uses_no_funds_and_credits_are_unavailable_in_same_batch(
    spark, tmp_path
):
    transfers = make_transfer_requests(
        ("L1", "L2", 80),
        ("L1", "L2", 50),
        ("L1", "L1", 20),
        ("L2", "L1", 1),
        ("L1", "L2", "0.01"),
    )
    data_dir = write_tables(
        tmp_path, cuentas=accounts(L1=100, L2=0), solicitudes=transfers * 2
    )
    outcomes = (
        jobs.post_transfers(spark, data_dir)
        .orderBy("seq")
        .select("disponible", "resultado")
        .collect()
    )
    completed = "COMPLETADO"
    insufficient = "SALDO_INSUFICIENTE"
    assert outcomes == [
        (100, completed),
        (20, insufficient),
        (20, completed),
        (0, insufficient),
        (0, insufficient),
    ]


def test_posting_recovers_from_failure_and_next_batch_uses_stored_balances(
    spark, tmp_path, out
):
    initial_accounts = accounts(L1=5000, L2=3000, L3=2000)
    transfers = make_transfer_requests(("L1", "L2", 500)) + make_transfer_requests(
        ("L3", "L1", 100), first_seq=2, cancelada=True
    )
    first_batch_dir = write_tables(
        tmp_path / "monday", cuentas=initial_accounts, solicitudes=transfers
    )
    with stopped_at_publication():
        jobs.post_transfers(spark, first_batch_dir, out)
    assert OutputFolder(spark, out).names == []
    for _ in range(2):
        jobs.post_transfers(spark, first_batch_dir, out)
    assert read_stored_balances(spark, out) == {"L1": 4500, "L2": 3500, "L3": 2000}

    transfers += make_transfer_requests(("L2", "L3", 3500), first_seq=3)
    jobs.post_transfers(
        spark,
        write_tables(
            tmp_path / "tuesday", cuentas=initial_accounts, solicitudes=transfers
        ),
        out,
    )
    assert read_stored_balances(spark, out) == {"L1": 4500, "L2": 0, "L3": 5500}
    folder = OutputFolder(spark, out)
    assert folder.read("movimientos").orderBy("id").select(
        "referencia", "monto"
    ).collect() == [("1", 500), ("3", 3500)]
    assert to_multiset(
        folder.read(jobs.REJECTED).select("seq", "motivo")
    ) == to_multiset([(2, "CANCELADA")])
    assert to_multiset(
        folder.read(ledger.POSTING_RESULTS).select("disponible")
    ) == to_multiset([(5000,), (2000,), (3500,)])


@pytest.mark.parametrize(
    ("move", "complaint"),
    [(("L1", "nowhere", 5), "held by -5"), (("L1", "L2", 11), "overdraw 1")],
)
def test_unbalanced_or_overdrawn_snapshot_is_not_published(
    spark, tmp_path, out, move, complaint
):
    data_dir = write_tables(
        tmp_path,
        cuentas=accounts(L1=10, L2=0),
        solicitudes=make_transfer_requests(move),
    )
    unvalidated_df = ledger.apply_transfers(
        *read_tables(spark, data_dir, "cuentas", "solicitudes")
    )
    with pytest.raises(IntegrityError, match=complaint):
        ledger.save_batch_balances(OutputFolder(spark, out), unvalidated_df)
    assert OutputFolder(spark, out).names == []


def test_serial_posting_matches_reference_implementation(
    spark, any_dir, any_task_size, out
):
    outcomes, final_balances = one_by_one.post_transfers_serially(any_dir)
    assert to_multiset(
        jobs.post_transfers_serially(spark, any_dir, out)
    ) == to_multiset(outcomes)
    assert read_stored_balances(spark, out) == final_balances
    rejected_count = len(one_by_one.load_distinct_requests(any_dir)) - sum(
        succeeded for _, succeeded, _ in outcomes
    )
    assert OutputFolder(spark, out).read(jobs.REJECTED).count() == rejected_count


@pytest.mark.parametrize("first_balance", [10, 9])
def test_serial_posting_handles_long_chain_of_dependent_transfers(
    spark, tmp_path, first_balance
):
    account_numbers = [f"L{n}" for n in range(3000)]
    initial_accounts = accounts(
        **dict.fromkeys(account_numbers, 0) | {"L0": first_balance}
    )
    data_dir = write_tables(
        tmp_path,
        cuentas=initial_accounts,
        solicitudes=make_transfer_requests(
            *((a, b, 10) for a, b in pairwise(account_numbers))
        ),
    )
    assert to_multiset(
        jobs.post_transfers_serially(spark, data_dir).select("exito")
    ) == {(first_balance == 10,): 2999}


def test_retry_matches_reference_implementation(spark, any_dir, any_task_size, out):
    outcomes, final_balances = one_by_one.retry_until_stable(any_dir)
    assert to_multiset(
        jobs.retry_transfers_until_stable(spark, any_dir, out)
    ) == to_multiset(outcomes)
    assert read_stored_balances(spark, out) == final_balances
    rejected_rows = (
        OutputFolder(spark, out)
        .read(jobs.REJECTED)
        .filter("motivo = 'SALDO_INSUFICIENTE'")
        .collect()
    )
    assert {row.seq for row in rejected_rows} == {
        seq for seq, succeeded, _ in outcomes if not succeeded
    }
    assert all(row.monto > final_balances[row.cuenta_origen] for row in rejected_rows)


def test_retry_of_stored_rejections_is_idempotent(spark, tmp_path, out):
    initial_accounts = accounts(L1=10, L2=0, L3=0)
    transfers = make_transfer_requests(
        ("L3", "L1", 4),
        ("L2", "L3", 10),
        ("L1", "L2", 10),
        ("L3", "L1", 7),
        ("L1", "L9", 1),
    )
    jobs.post_transfers(
        spark,
        write_tables(
            tmp_path / "batch", cuentas=initial_accounts, solicitudes=transfers
        ),
        out,
    )
    for requests in ([], transfers):
        data_dir = write_tables(
            tmp_path / f"with{len(requests)}",
            cuentas=initial_accounts,
            solicitudes=requests,
        )
        assert to_multiset(
            jobs.retry_transfers_until_stable(spark, data_dir, out)
        ) == to_multiset([(2, 1, 1), (1, 1, 2), (4, 0, None)])
    assert read_stored_balances(spark, out) == {"L1": 4, "L2": 0, "L3": 6}
    folder = OutputFolder(spark, out)
    assert to_multiset(folder.read(jobs.REJECTED).select("seq")) == to_multiset(
        [(4,), (5,)]
    )
    assert folder.read("movimientos").select("id").distinct().count() == 3


def test_account_groups_match_reference_connected_components(spark, any_dir):
    edges = [
        (origin, destination)
        for _, origin, destination, _ in one_by_one.load_valid_transfers(any_dir)
    ]
    self_loops = [
        (account, account) for account in one_by_one.load_opening_balances(any_dir)
    ]
    components = one_by_one.mutually_reachable(
        [*self_loops, *edges, *((b, a) for a, b in edges)]
    )
    expected = [
        (account, min(component), len(component))
        for account, component in components.items()
    ]
    assert to_multiset(
        network.find_independent_account_groups(spark, any_dir)
    ) == to_multiset(expected)


def test_removing_deadlock_victims_breaks_all_cycles(spark, odd_dir, tmp_path):
    victim_seqs = {
        row.seq for row in network.deadlock_victims(spark, odd_dir).collect()
    }
    remaining_requests = [
        request
        for request in one_by_one.load_distinct_requests(odd_dir)
        if request["seq"] not in victim_seqs
    ]
    assert (
        victim_seqs
        and network.deadlock_cycles(
            spark, write_tables(tmp_path, solicitudes=remaining_requests)
        ).isEmpty()
    )
