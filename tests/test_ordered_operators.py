"""Test order-dependent operators against sequential reference implementations, with and without group splitting."""

import random
from collections.abc import Iterator
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, when

from quipuline.operators import allocation, running, serial
from quipuline.operators.allocation import allocate_in_order
from quipuline.operators.hot_groups import BLOCK_COLUMN, split_hot_groups
from quipuline.operators.resubmission import resubmit_until_stable
from quipuline.operators.running import (
    assign_ids,
    exact_percentiles,
    add_preceding_max,
    rank_descending,
    running_totals,
)
from quipuline.operators.serial import find_failing_transactions
from quipuline.settings import TASK_ROWS_SETTING, session_settings
from quipuline.sources.tables import create_literal_table
from tests.support import to_multiset


def test_splits_only_hot_groups_into_ordered_blocks(spark, tiny_tasks):
    df = spark.range(3000).withColumn("key", when(col("id") % 3 != 0, col("id")))
    groups = split_hot_groups(df, ["key"], ["id"])
    blocks = (
        groups.blocks.groupBy(BLOCK_COLUMN)
        .agg(F.min("id"), F.max("id"), count("*"))
        .orderBy(BLOCK_COLUMN)
        .collect()
    )

    assert groups.whole.count() == 2000
    assert sum(size for *_, size in blocks) == 1000
    assert max(size for *_, size in blocks) < 3000 / 8
    assert all(earlier[2] < later[1] for earlier, later in zip(blocks, blocks[1:]))


def test_running_totals(spark, any_task_size):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, "hot", f"k{n}"]), n, rng.randint(-9, 9))
        for n in range(300)
    ]
    expected = [
        (k, n, v, sum(w for j, m, w in rows if j == k and m >= n)) for k, n, v in rows
    ]
    df = create_literal_table(spark, rows, "key string, n int, value int")
    assert to_multiset(
        running_totals(df, ["key"], [desc("n")], {"total": col("value")})
    ) == to_multiset(expected)


def test_add_preceding_max(spark, any_task_size):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", f"k{n % 40}"]), n, rng.randrange(n + 1))
        for n in range(300)
    ]
    expected = [
        (k, n, v, max((w for j, _, w in rows[:n] if j == k), default=None))
        for k, n, v in rows
    ]
    df = create_literal_table(spark, rows, "key string, n int, value int")
    assert to_multiset(
        add_preceding_max(df, ["key"], ["n"], col("value"), "highest")
    ) == to_multiset(expected)


def test_ties_share_a_rank_and_nulls_come_first(spark, any_task_size):
    values = [None, None, *[0] * 50, *range(-40, 40)]
    expected = [
        (v, 1 if v is None else 1 + sum(w is None or w > v for w in values))
        for v in values
    ]
    assert to_multiset(
        rank_descending(
            create_literal_table(spark, zip(values), "value int"), [], "value", "rank"
        )
    ) == to_multiset(expected)


def test_exact_percentiles(spark, any_task_size):
    rows = [
        *((None, v) for v in range(1, 101)),
        ("ties", 1),
        ("ties", 1),
        ("ties", 9),
        ("ties", None),
        ("none", None),
    ]
    result_df = exact_percentiles(
        create_literal_table(spark, rows, "key string, v int"),
        ["key"],
        "v",
        {"p50": 50, "p95": 95},
    )
    assert to_multiset(result_df) == to_multiset([(None, 50, 95), ("ties", 1, 9)])


def test_ids_are_gapless_over_dense_and_sparse_keys(spark, any_task_size):
    keys = sorted(
        {-(2**63), 2**63 - 1, *range(-3, 40), *(n * 2**19 for n in range(60))}
    )
    numbered_df = assign_ids(
        create_literal_table(spark, zip(reversed(keys)), "key bigint"),
        "key",
        "id",
        after=2**40,
    )
    assert to_multiset(numbered_df) == to_multiset(
        (key, 2**40 + n) for n, key in enumerate(keys, 1)
    )


def test_rows_are_numbered_across_range_partitions(spark):
    df = spark.range(500).withColumn(
        "text", when(col("id") > 0, col("id").cast("string"))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = running.add_row_numbers(
            df, [asc_nulls_last("text")], "place", after=10
        )
    expected = enumerate([*sorted(map(str, range(1, 500))), None], 11)
    assert to_multiset(numbered_df.select("place", "text")) == to_multiset(expected)


def assert_allocation(spark, budgets: dict, claims: list[tuple]):
    remaining, expected = dict(budgets), []
    for n, (key, amount) in enumerate(claims):
        granted = None not in (amount, remaining[key]) and amount <= remaining[key]
        expected.append((n, remaining[key], granted))
        if granted:
            remaining[key] -= amount
    rows = [(n, key, amount, budgets[key]) for n, (key, amount) in enumerate(claims)]
    claims_df = create_literal_table(
        spark, rows, "n int, key string, amount bigint, budget bigint"
    )
    result_df = allocate_in_order(claims_df, "key", "n", col("amount"), col("budget"))
    assert to_multiset(result_df.select("n", "available", "granted")) == to_multiset(
        expected
    )


CLAIM_PATTERNS = {
    "a refusal consumes nothing": (100, [80, 50, 20]),
    "everything fits": (10**6, list(range(1, 100))),
    "nothing fits": (-5, [1] * 60),
    "crumbs are spent long after the budget ran out": (
        1003,
        [50] * 70 + [2, None] + [50] * 40 + [1, 1],
    ),
    "each grant just spoils the next claim": (
        100,
        [a for n in range(25) for a in (1, 100 - n)],
    ),
    "demand exceeds 64 bits": (2**62, [2**62 - 1] * 40 + [1]),
}


@pytest.mark.parametrize("pattern", CLAIM_PATTERNS)
def test_allocation_patterns(spark, any_task_size, pattern):
    budget, amounts = CLAIM_PATTERNS[pattern]
    claims = [(key, amount) for amount in amounts for key in ("a", "b", None)]
    assert_allocation(spark, {"a": budget, "b": budget // 2, None: None}, claims)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    budgets=st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 200))),
    claims=st.lists(
        st.tuples(st.sampled_from("abc"), st.none() | st.integers(1, 90)),
        min_size=5,
        max_size=50,
    ),
)
def test_allocation_carries_budgets_across_arrow_batches(spark, budgets, claims):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_allocation(spark, budgets, claims)


def test_claims_before_first_rejection_bypass_python_udf(spark, monkeypatch):
    def fake_track_budget(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (pa.array([-1] * len(amounts), pa.int64()) for _, amounts in batches)

    monkeypatch.setattr(allocation, "_track_budget", fake_track_budget)
    claims = [
        (n, key, amount) for n, amount in enumerate([80, 50, 20]) for key in (100, 150)
    ]
    claims_df = create_literal_table(spark, claims, "n int, key int, amount int")
    result_df = allocate_in_order(claims_df, "key", "n", col("amount"), col("key"))
    assert to_multiset(
        result_df.filter("available = -1").select("key", "n")
    ) == to_multiset([(100, 1), (100, 2)])


@pytest.mark.parametrize("seed", [1, 2])
def test_multi_leg_transaction_failures_match_serial_execution(
    spark, any_task_size, seed
):
    rng = random.Random(seed)
    opening_balances = {key: rng.choice([-1, 0, 10, 40]) for key in range(12)} | {0: 60}
    balances, legs, expected_failures = dict(opening_balances), [], []
    for seq in range(90):
        keys = {rng.choice([0, rng.randrange(12)]) for _ in range(rng.randint(1, 4))}
        deltas = {key: rng.choice([-9, -5, -2, 3, 6]) for key in keys}
        legs += [(seq, key, delta) for key, delta in deltas.items()]
        if all(
            delta > 0 or balances[key] + delta >= 0 for key, delta in deltas.items()
        ):
            balances |= {key: balances[key] + delta for key, delta in deltas.items()}
        else:
            expected_failures.append((seq,))

    failed_df = find_failing_transactions(
        create_literal_table(spark, legs, "seq bigint, key int, delta bigint"),
        create_literal_table(
            spark, opening_balances.items(), "key int, opening bigint"
        ),
    )
    assert to_multiset(failed_df) == to_multiset(expected_failures)


@pytest.mark.parametrize(("chains", "links", "blocks"), [(10, 400, 1), (1, 1900, 4)])
def test_cascading_failure_needs_at_most_two_passes_per_block(
    spark, monkeypatch, chains, links, blocks
):
    seqs = [2000 * chain + link for chain in range(chains) for link in range(links)]
    legs = [
        leg for n in seqs for leg in [(n, n, -11 if n == 7 else -10), (n, n + 1, 10)]
    ]
    opening_balances = [(n, 10 if n == 0 else 0) for n in range(20_000)]
    replay_spy = Mock(wraps=serial._replay)
    monkeypatch.setattr(serial, "_replay", replay_spy)

    with session_settings(spark, {TASK_ROWS_SETTING: "1000"}):
        failed_df = find_failing_transactions(
            create_literal_table(spark, legs, "seq bigint, key int, delta bigint"),
            create_literal_table(spark, opening_balances, "key int, opening bigint"),
        )
    assert to_multiset(failed_df) == to_multiset((n,) for n in seqs if n >= 7)
    assert replay_spy.call_count <= 2 * blocks - 1


def assert_serial_outcome(
    spark, opening_balances: dict, transactions: list[list[tuple]], task_rows: int
):
    balances = dict(opening_balances)
    expected_failures = []
    for seq, transaction in enumerate(transactions):
        if all(delta >= 0 or balances[key] + delta >= 0 for key, delta in transaction):
            for key, delta in transaction:
                balances[key] += delta
        else:
            expected_failures.append((seq,))

    legs = [
        (seq, *leg)
        for seq, transaction in enumerate(transactions)
        for leg in transaction
    ]
    with session_settings(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        failed_df = find_failing_transactions(
            create_literal_table(spark, legs, "seq bigint, key int, delta bigint"),
            create_literal_table(
                spark, opening_balances.items(), "key int, opening bigint"
            ),
        )
    assert to_multiset(failed_df) == to_multiset(expected_failures)


@pytest.mark.parametrize("accounts", [1000, 4000])
def test_replay_count_stays_constant_as_transfer_graph_grows(
    spark, monkeypatch, accounts
):
    rng = random.Random(1)
    opening_balances = {
        key: rng.choice([-5, 0, 60, 150, 1000]) for key in range(accounts)
    } | {0: 20 * accounts}
    transfers = []
    for _ in range(6 * accounts):
        source = 0 if rng.random() < 0.1 else rng.randrange(accounts)
        destination = source if rng.random() < 0.05 else rng.randrange(accounts)
        amount = rng.randint(1, 100)
        transfers.append([(source, -amount), (destination, amount)])
    replay_spy = Mock(wraps=serial._replay)
    monkeypatch.setattr(serial, "_replay", replay_spy)

    assert_serial_outcome(spark, opening_balances, transfers, task_rows=1000)
    assert replay_spy.call_count == 1


def test_unresolved_chain_uses_funds_from_resolved_transactions(spark):
    transactions = []
    for link in range(60):
        deposit = [(link % 7, 4 if link == 50 else 5)]
        fee = [(link % 7, -2)]
        transfer_credit = [((link + 1) % 7, 10)]
        transactions += [deposit, fee, [(link % 7, -13), *transfer_credit]]
    assert_serial_outcome(
        spark, dict.fromkeys(range(7), 0) | {0: 10}, transactions, task_rows=40
    )


def test_unresolved_transfer_totals_can_exceed_64_bits(spark):
    transfers = [[(0, -amount), (1, amount)] for amount in [2**62, 1] * 30] + [
        [(1, -20)],
        [(1, -1)],
    ]
    assert_serial_outcome(spark, {0: 20, 1: 0}, transfers, task_rows=20)


def test_resubmission_settles_one_chained_payment_per_attempt(spark):
    chain = [(-n, n, n + 1, 10, 0 if n else 10) for n in range(2000)]
    payments_df = create_literal_table(
        spark, chain, "seq bigint, payer int, payee int, amount bigint, balance bigint"
    )
    assert to_multiset(resubmit_until_stable(payments_df)) == to_multiset(
        (-n, n + 1) for n in range(2000)
    )
