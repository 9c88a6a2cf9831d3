"""First-come, first-served budget allocation.

A claim is granted if the remaining budget covers it, and a rejected claim consumes nothing: claims of
80, 50 and 20 against 100 are granted, rejected and granted. A running sum handles each key up to its first
rejection. Only the claims from that point on are streamed through a small stateful Arrow UDF, which reads
two numbers per claim and keeps only the remaining budget as state.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_sum,
    when,
)

from quipuline.operators.hot_groups import (
    BLOCK_COLUMN,
    preceding_blocks_window,
    join_block_summary,
    split_hot_groups,
)
from quipuline.operators.relational import union_all
from quipuline.settings import get_task_row_limit
from quipuline.sources.scratch import materialize

AVAILABLE = "available"
GRANTED = "granted"
_AMOUNT = "_amount"
_BUDGET = "_budget"


def allocate_in_order(
    claims: DataFrame,
    key: str,
    order_col: str,
    amount: Column,
    budget: Column,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``available``, the key's remaining budget before each claim, and a ``granted`` flag.

    ``amount`` (positive) and ``budget`` (constant per key) must be integers, and ``order_col`` must be
    unique within a key. A null amount consumes nothing, but its row still gets an ``available``
    value; a null budget grants nothing. See ``split_hot_groups`` for ``census``.
    """
    rows = claims.withColumns(
        {_AMOUNT: amount.cast("bigint"), _BUDGET: budget.cast("bigint")}
    )
    groups = split_hot_groups(rows, [key], [order_col], census)
    allocated = _allocate_sequentially(groups.whole, [key], order_col)
    if groups.blocks is not None:
        prior_spend = _compute_prior_spend(groups.blocks, key, order_col)
        blocks = join_block_summary(groups.blocks, prior_spend, [key, BLOCK_COLUMN])
        adjusted_blocks = blocks.withColumn(_BUDGET, col(_BUDGET) - col("_spent")).drop(
            "_spent"
        )
        allocated = allocated.unionByName(
            _allocate_sequentially(adjusted_blocks, [key, BLOCK_COLUMN], order_col)
        )

    is_granted = coalesce(col(_AMOUNT) <= col(AVAILABLE), lit(False))
    return allocated.select(*claims.columns, AVAILABLE, is_granted.alias(GRANTED))


def _compute_prior_spend(blocks: DataFrame, key: str, order_col: str) -> DataFrame:
    """Compute the amount ``_spent`` before each block of a hot key, so all blocks can be allocated in parallel.

    Each pass resolves a range of consecutive blocks. Claims above the remaining budget are rejected regardless
    of position. Once the budget is exhausted that covers nearly all of them, so one or two passes usually suffice.
    """
    claims = blocks.select(key, BLOCK_COLUMN, order_col, _AMOUNT, _BUDGET)
    spend_dfs = [
        claims.select(key, BLOCK_COLUMN, lit(0).cast("bigint").alias("_spent"))
    ]
    postponed = True
    while postponed:
        affordable = claims.filter(col(_AMOUNT) <= col(_BUDGET))
        plan = materialize(_plan_pass(affordable, key), "block-plan")
        contested, postponed = plan.agg(
            count_if(~col("_fits")), count_if("_postponed")
        ).first()
        resolved = plan.filter(~col("_postponed"))
        if contested:
            contested_spend = materialize(
                _allocate_contested_blocks(affordable, resolved, key, order_col),
                "contested-blocks",
            )
            resolved = resolved.unionByName(contested_spend, allowMissingColumns=True)
        spend_dfs.append(resolved.select(key, BLOCK_COLUMN, "_spent"))

        progress = resolved.groupBy(key).agg(
            F.max(BLOCK_COLUMN).alias("_settled"),
            (F.max(_BUDGET) - F.sum("_spent")).alias(_BUDGET),
        )
        with_progress = join_block_summary(
            blocks.select(key, BLOCK_COLUMN, order_col, _AMOUNT), progress, [key]
        )
        claims = with_progress.filter(col(BLOCK_COLUMN) > col("_settled")).drop(
            "_settled"
        )

    block_spend = (
        union_all(spend_dfs)
        .groupBy(key, BLOCK_COLUMN)
        .agg(F.sum("_spent").alias("_spent"))
    )
    return block_spend.withColumn("_spent", _sum_preceding_blocks(col("_spent"), key))


def _sum_preceding_blocks(value: Column, key: str) -> Column:
    return coalesce(F.sum(value).over(preceding_blocks_window(key)), lit(0))


def _plan_pass(claims: DataFrame, key: str) -> DataFrame:
    """Classify blocks, in order, as within budget (``_fits``), contested (one task's worth) or ``_postponed``."""
    demand = claims.groupBy(key, BLOCK_COLUMN, _BUDGET).agg(
        F.sum(col(_AMOUNT).cast("decimal(20,0)")).alias("_demand"),
        count("*").alias("_claims"),
    )
    fits = col("_fits")
    return (
        demand.withColumn(
            "_fits",
            _sum_preceding_blocks(col("_demand"), key) + col("_demand") <= col(_BUDGET),
        )
        .withColumn("_spent", when(fits, col("_demand")).otherwise(0).cast("bigint"))
        .withColumn("_left", col(_BUDGET) - _sum_preceding_blocks(col("_spent"), key))
        .withColumn(
            "_postponed",
            _sum_preceding_blocks(when(~fits, col("_claims")), key)
            >= get_task_row_limit(claims.sparkSession),
        )
    )


def _allocate_contested_blocks(
    claims: DataFrame, plan: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Compute ``_spent`` for the plan's over-budget blocks by allocating what remains after the blocks that fit."""
    contested = plan.filter(~col("_fits")).select(
        key, BLOCK_COLUMN, col("_left").alias(_BUDGET)
    )
    allocated = _allocate_sequentially(
        join_block_summary(claims.drop(_BUDGET), contested, [key, BLOCK_COLUMN]),
        [key],
        order_col,
    )
    return (
        allocated.filter(col(_AMOUNT) <= col(AVAILABLE))
        .groupBy(key, BLOCK_COLUMN)
        .agg(F.sum(_AMOUNT).alias("_spent"))
    )


def _allocate_sequentially(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``available``. Both branches reuse one shuffle, and the window keeps each group contiguous and sorted."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    amount = coalesce(_AMOUNT, lit(0))
    budget = col(_BUDGET)
    # try_sum returns null on 64-bit overflow, which is treated as over budget.
    prior_demand = try_sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = rows.withColumns(
        {"_demand": prior_demand, "_first": row_number().over(window) == 1}
    )
    remaining = when(col("_first"), budget).when(
        col("_demand") <= budget, budget - col("_demand")
    )
    summed = summed.withColumn(AVAILABLE, remaining).drop("_demand", "_first")

    is_resolved = budget.isNull() | coalesce(amount <= col(AVAILABLE), lit(False))
    track_budget_udf = arrow_udf(_track_budget, "bigint").asNondeterministic()
    contested = summed.filter(~is_resolved).withColumn(
        AVAILABLE, track_budget_udf(AVAILABLE, amount)
    )
    return summed.filter(is_resolved).unionByName(contested)


def _track_budget(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Yield the remaining budget before each claim. The input budget is non-null only for a group's first claim."""
    remaining = 0
    for initial_budgets, amounts in batches:
        start_flags = initial_budgets.is_valid().to_numpy(zero_copy_only=False).tolist()
        available = initial_budgets.fill_null(0).to_numpy().tolist()
        for i, (is_group_start, amount) in enumerate(
            zip(start_flags, amounts.to_numpy().tolist())
        ):
            remaining = available[i] = available[i] if is_group_start else remaining
            if amount <= remaining:
                remaining -= amount
        yield pa.array(available, pa.int64())
