"""Retry declined payments in batches until incoming funds allow no more to complete.

Each attempt processes all pending payments in parallel. Payers who depend on each other's funds form
independent connected components (``circle``). A component that fits in one task is simulated locally, so a
long dependency chain does not cost a Spark job per link. Larger components continue one attempt at a time
until they finish or split into smaller ones.
"""

import math
from collections import Counter, defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quipuline.operators.allocation import GRANTED, allocate_in_order
from quipuline.operators.components import connected_components
from quipuline.operators.relational import join_aggregate, union_all
from quipuline.settings import get_task_row_limit
from quipuline.sources.scratch import drop_scratch_tables, materialize


def resubmit_until_stable(payments: DataFrame) -> DataFrame:
    """Return the ``seq`` of every payment that eventually completes, and its successful ``attempt`` (1-based).

    ``payments`` has ``seq``, ``payer``, ``payee``, a positive integer ``amount`` and the payer's ``balance``.
    In each attempt, payers spend their balance in ``seq`` order; received funds become available in the next
    attempt. ``payments`` is read more than once, so materialize it first if it is expensive to compute.
    """
    pending = payments
    completed = []
    count_at_last_split = math.inf
    for attempt in count(1):
        affordable = pending.filter(col("amount") <= col("balance"))
        allocated = allocate_in_order(
            affordable, "payer", "seq", col("amount"), col("balance")
        )
        paid = materialize(
            allocated.filter(GRANTED).select("seq", "payer", "payee", "amount"), "paid"
        )
        completed.append(paid.select("seq", lit(attempt).alias("attempt")))
        if paid.isEmpty():
            return union_all(completed)

        previous = pending
        pending = materialize(_filter_fundable_payments(pending, paid), "waiting")
        if previous is not payments:
            drop_scratch_tables(previous)
        # Finding components costs as much as several attempts, so only redo it once the pending count has halved.
        if (pending_count := pending.count()) <= count_at_last_split / 2:
            components = _add_payer_components(pending)
            count_at_last_split = pending_count
            is_small = col("payments") <= get_task_row_limit(payments.sparkSession)
            simulated = (
                components.filter(is_small)
                .groupBy("circle")
                .applyInArrow(_simulate_retries, "seq bigint, attempt int")
            )
            completed.append(
                materialize(
                    simulated.withColumn("attempt", col("attempt") + attempt), "played"
                )
            )
            previous = pending
            pending = materialize(
                components.filter(~is_small).select(*pending.columns), "waiting"
            )
            drop_scratch_tables(previous)
            if pending.isEmpty():
                return union_all(completed)


def _filter_fundable_payments(pending: DataFrame, paid: DataFrame) -> DataFrame:
    """Return unpaid payments with updated balances, dropping those that exceed the balance plus pending inflows."""
    amount = col("amount").cast("decimal(20,0)")
    zero = lit(0)
    unpaid = pending.join(paid, "seq", "left_anti")
    flows = union_all(
        df.select(
            col(account_col).alias("payer"),
            delta.alias("moved"),
            expected_inflow.alias("expected"),
        )
        for df, account_col, delta, expected_inflow in [
            (paid, "payer", -amount, zero),
            (paid, "payee", amount, zero),
            (unpaid, "payee", zero, amount),
        ]
    )
    payer_totals = flows.groupBy("payer").agg(
        F.sum("moved").alias("moved"), F.sum("expected").alias("expected")
    )
    return (
        join_aggregate(unpaid, payer_totals, ["payer"], "left")
        .withColumn(
            "balance", (col("balance") + coalesce("moved", zero)).cast("bigint")
        )
        .filter(col("amount") <= col("balance") + coalesce("expected", zero))
        .select(*pending.columns)
    )


def _add_payer_components(pending: DataFrame) -> DataFrame:
    """Add each payer's connected component (``circle``) and its pending payment count (``payments``)."""
    dependencies = pending.join(
        pending.select(col("payer").alias("payee")).distinct(), "payee", "left_semi"
    )
    components = connected_components(
        dependencies.select("payer", "payee").toDF("src", "dst")
    )
    labeled = pending.join(
        components.select("node", "component").toDF("payer", "circle"), "payer", "left"
    )
    labeled = labeled.withColumn("circle", coalesce("circle", "payer"))
    return join_aggregate(
        labeled,
        labeled.groupBy("circle").agg(F.count("*").alias("payments")),
        ["circle"],
    )


def _simulate_retries(circle: pa.Table) -> pa.Table:
    """Simulate one component's remaining attempts, numbered from 1. Only payers who received funds retry."""
    balances, queues = {}, defaultdict(dict)
    for payment in circle.sort_by("seq").to_pylist():
        balances[payment["payer"]] = payment["balance"]
        queues[payment["payer"]][payment["seq"]] = payment["payee"], payment["amount"]
    attempt = 1
    completed = {}
    received = dict.fromkeys(balances, 0)
    while received:
        inflows, received = received, Counter()
        for payer in inflows.keys() & balances.keys():
            balances[payer] += inflows[payer]
            for seq, (payee, amount) in list(queues[payer].items()):
                if amount <= balances[payer]:
                    balances[payer] -= amount
                    received[payee] += amount
                    completed[seq] = attempt
                    del queues[payer][seq]
        attempt += 1
    columns = pa.array(completed.keys(), pa.int64()), pa.array(
        completed.values(), pa.int32()
    )
    return pa.table(list(columns), ["seq", "attempt"])
