"""Compute the outcome of serial transaction execution in parallel.

A transaction consists of legs that debit or credit balances, and fails atomically if any leg has
insufficient funds. A balance that covers all of its debits can never cause a failure and is excluded.

Most transactions on the remaining balances have the same outcome regardless of earlier unresolved ones.
Each task tracks a lower and an upper bound per balance and resolves the transactions that either bound
decides. This tightens the bounds for the next pass, which reads only the remaining legs.

The unresolved transactions link balances into independent connected components (``circle``). Two passes
then alternate:

1. Exact replay: each component's next block of transactions runs in order from exact balances and is
   finalized. This completes a typical component and advances a dependency chain by a whole block.
2. Speculative replay: the remaining legs are replayed per balance in parallel, using the last known state of
   legs in other tasks. Everything before a component's first wrong assumption is exact and is also finalized.

A large component therefore converges as soon as its assumptions hold, or at worst in one iteration per block.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quipuline.operators.components import connected_components
from quipuline.operators.hot_groups import (
    BLOCK_COLUMN,
    UNSPLIT_BLOCK,
    preceding_blocks_window,
    join_block_summary,
    split_hot_groups,
)
from quipuline.operators.relational import join_aggregate, union_all
from quipuline.operators.running import running_totals
from quipuline.settings import get_shuffle_partitions, get_task_row_limit
from quipuline.sources.scratch import drop_scratch_tables, materialize

# The unit of replay is a balance, or one block of a hot balance.
_UNIT_KEYS = ["slot", BLOCK_COLUMN]
# ``settled`` is the net balance change from resolved transactions preceding the leg, and ``funds`` is the
# leg's funding status according to the bounds.
_BOUNDS_COLUMNS = ["seq", "slot", "opening", "settled", "delta", "funds"]
_ENOUGH, _IN_DOUBT, _LACKING = range(3)
# Repeat bounds resolution while a pass keeps at most this fraction of the legs, so total work stays linear.
RESOLVE_REPEAT_RATIO = 0.8
# ``opening`` is the exact balance after all finalized legs and ``start`` is the unit's assumed starting balance,
# both excluding ``settled``. ``shorts`` counts the transaction's legs with insufficient funds; ``short``,
# ``applied`` (both 0 or 1) and ``after`` come from the leg's last replay.
_INPUT_COLUMNS = [
    "seq",
    *_UNIT_KEYS,
    "circle",
    "opening",
    "start",
    "settled",
    "delta",
    "shorts",
    "short",
]
_STATE_COLUMNS = [*_INPUT_COLUMNS, "applied", "after"]
# A replay also reports the ``change`` in ``short``.
_REPLAY_COLUMNS = [*_STATE_COLUMNS, "change"]
_OUTPUT_BATCH_ROWS = 10_000


def find_failing_transactions(legs: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the ``seq`` of every transaction that fails when all are executed serially in ``seq`` order.

    ``legs`` has ``seq``, ``key`` and an integer ``delta``, negative for debits; a transaction debits a key
    at most once. ``balances`` has each ``key`` with its integer ``opening`` balance. ``legs`` is read twice.
    """
    failures, unresolved = _resolve_by_bounds(_find_contended_legs(legs, balances))
    contended = materialize(_add_components(unresolved), "circles")
    groups = split_hot_groups(contended, ["slot"], ["seq"])
    pending = _init_replay_state(
        groups.whole
        if groups.blocks is None
        else groups.whole.unionByName(groups.blocks)
    )
    while True:
        block, remaining = _split_earliest_transactions(pending)
        finalized = _replay(
            _init_replay_state(block.withColumn(BLOCK_COLUMN, lit(UNSPLIT_BLOCK))),
            ["circle"],
        )
        failures.append(finalized.filter(col("short") == 1).select("seq"))
        if remaining.isEmpty():
            return union_all(failures).distinct()

        updated = _carry_forward_balances(remaining, exact=finalized, assumed=block)
        stale_units = materialize(
            _find_stale_units(updated).select(*_UNIT_KEYS, "start"), "stale"
        )
        replayed = _replay(
            updated.drop("start").join(stale_units, _UNIT_KEYS), _UNIT_KEYS
        )
        state = materialize(
            _propagate_shortfalls(
                updated.join(stale_units, _UNIT_KEYS, "left_anti"), replayed
            ),
            "legs",
        )
        drop_scratch_tables(pending, updated, stale_units, replayed)

        verified, remaining = _split_at_bounds(
            state,
            _find_stale_units(state)
            .groupBy("circle")
            .agg(F.min("doubt").alias("bound")),
        )
        failures.append(
            materialize(verified.filter(col("short") == 1).select("seq"), "failing")
        )
        pending = _carry_forward_balances(remaining, exact=verified, assumed=verified)
        drop_scratch_tables(state)


def _find_contended_legs(legs: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the legs of keys whose debits exceed the opening balance, with surrogate key ``slot`` replacing ``key``."""
    debits = legs.filter(col("delta") < 0)
    debit_totals = debits.groupBy("key").agg(
        F.sum(-col("delta").cast("decimal(20,0)")).alias("demand")
    )
    contended = balances.join(debit_totals, "key").filter(
        col("demand") > col("opening")
    )
    slots = materialize(
        contended.select("key", "opening", monotonically_increasing_id().alias("slot")),
        "slots",
    )
    return legs.join(slots, "key").select("seq", "slot", "opening", "delta")


def _resolve_by_bounds(legs: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the transactions that the balance bounds prove will fail, and the legs that remain unresolved."""
    funding_status = when(col("delta") < 0, _IN_DOUBT).otherwise(_ENOUGH)
    legs = materialize(
        legs.withColumns({"settled": lit(0).cast("bigint"), "funds": funding_status}),
        "contended",
    )
    failures = []
    # Legs resolved in one pass are only dropped in the next, so the first pass need not reduce the count.
    leg_count, previous_count = legs.count(), math.inf
    while leg_count > get_task_row_limit(legs.sparkSession):
        unconfirmed_by_seq = legs.filter(col("funds") != _ENOUGH).groupBy("seq")
        has_shortfall = bool_or(col("funds") == _LACKING)
        outcomes = materialize(
            unconfirmed_by_seq.agg(
                count("*").alias("doubts"), has_shortfall.alias("fails")
            ),
            "verdicts",
        )
        failures.append(outcomes.filter("fails").select("seq"))

        viable_legs = legs.join(outcomes, "seq", "left").filter(
            ~col("fails").eqNullSafe(True)
        )
        previous = legs
        legs = _update_bounds(viable_legs.fillna(0, "doubts"), census=legs)
        drop_scratch_tables(previous)
        leg_count = legs.count()
        if leg_count > RESOLVE_REPEAT_RATIO * previous_count:
            break
        previous_count = leg_count
    return failures, legs.drop("funds")


def _update_bounds(legs: DataFrame, census: DataFrame) -> DataFrame:
    """Accumulate resolved transactions (``doubts`` is 0) into ``settled`` and recompute ``funds`` for the other legs."""
    delta = col("delta").cast("decimal(20,0)")
    is_unresolved = col("doubts") > 0
    conditions = {
        "certain": ~is_unresolved,
        "least": is_unresolved & (delta < 0),
        "most": is_unresolved & (delta > 0),
    }
    groups = split_hot_groups(legs, ["slot"], ["seq"], census)
    units = groups.whole.withColumns(dict.fromkeys(conditions, lit(0)))
    if groups.blocks is not None:
        # Offset each block by the preceding blocks' resolved net change and the bounds on their unresolved change.
        offsets = groups.blocks.groupBy(*_UNIT_KEYS).agg(
            *(F.sum(when(cond, delta)).alias(n) for n, cond in conditions.items())
        )
        for name in conditions:
            preceding_sum = zeroifnull(
                F.sum(name).over(preceding_blocks_window("slot"))
            )
            # Clamp to the bigint range, since unresolved legs may sum to more than any balance can change.
            offset = (
                preceding_sum
                if name == "certain"
                else greatest(lit(-(2**63)), least(preceding_sum, lit(2**63 - 1)))
            )
            offsets = offsets.withColumn(name, offset.cast("bigint"))
        units = units.unionByName(
            join_block_summary(groups.blocks, offsets, _UNIT_KEYS)
        )

    # Sort debits first: a transaction cannot fund a debit with its own credit to the same balance.
    sorted_legs = _repartition_by_hash(units, _UNIT_KEYS).sortWithinPartitions(
        *_UNIT_KEYS, "seq", "delta"
    )
    return materialize(
        _map_partitions(
            sorted_legs.select(*_BOUNDS_COLUMNS, BLOCK_COLUMN, "doubts", *conditions),
            _compute_leg_bounds,
            _BOUNDS_COLUMNS,
        ),
        "bounded",
    )


def _compute_leg_bounds(legs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield unresolved legs with their funding status, tracking bounds on each unit's unresolved net change."""
    unit = None
    for (
        seq,
        slot,
        opening,
        settled,
        delta,
        funding_status,
        block,
        unresolved_count,
        *offsets,
    ) in legs:
        if unit != (slot, block):
            unit = slot, block
            resolved_delta, lower_bound, upper_bound = offsets
        known_balance = opening + settled + resolved_delta
        lower_bound = max(lower_bound, min(opening, 0) - known_balance)
        if not unresolved_count:
            resolved_delta += delta
            continue

        required = -delta - known_balance
        if delta >= 0:
            upper_bound += delta
        elif upper_bound < required:
            funding_status = _LACKING
        else:
            is_deciding_leg = funding_status == _IN_DOUBT and unresolved_count == 1
            if lower_bound >= required:
                funding_status = _ENOUGH
            # An applied debit never overdraws. A deciding leg that is rejected must have exceeded the balance.
            lower_bound = min(lower_bound, max(lower_bound, required) + delta)
            if is_deciding_leg:
                upper_bound = (
                    upper_bound + delta
                    if funding_status == _ENOUGH
                    else max(upper_bound + delta, required - 1)
                )
        yield seq, slot, opening, settled + resolved_delta, delta, funding_status


def _add_components(legs: DataFrame) -> DataFrame:
    min_slots = legs.groupBy("seq").agg(F.min("slot").alias("dst"))
    edges = join_aggregate(legs, min_slots, ["seq"]).select(
        col("slot").alias("src"), "dst"
    )
    components = (
        connected_components(edges).select("node", "component").toDF("slot", "circle")
    )
    return legs.join(components, "slot", "left").withColumn(
        "circle", coalesce("circle", "slot")
    )


def _init_replay_state(legs: DataFrame) -> DataFrame:
    defaults = dict.fromkeys(
        ["shorts", "short", "applied", "after"], lit(0).cast("bigint")
    )
    return legs.withColumns({"start": col("opening"), **defaults}).select(
        *_STATE_COLUMNS
    )


def _split_at_bounds(legs: DataFrame, bounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legs into those before their component's ``bound`` (all of them if it has none) and the rest."""
    with_bounds = join_aggregate(legs, bounds, ["circle"], "left")
    is_before_bound = col("bound").isNull() | (col("seq") < col("bound"))
    return with_bounds.filter(is_before_bound).select(
        *_STATE_COLUMNS
    ), with_bounds.filter(~is_before_bound).select(*_STATE_COLUMNS)


def _split_earliest_transactions(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each component into its earliest transactions, enough to fill one task, and the rest."""
    leg_counts = legs.groupBy("circle", "seq").count()
    cumulative = running_totals(
        leg_counts, ["circle"], ["seq"], {"reached": col("count")}, census=legs
    )
    over_limit = cumulative.filter(
        col("reached") - col("count") >= get_task_row_limit(legs.sparkSession)
    )
    return _split_at_bounds(
        legs, over_limit.groupBy("circle").agg(F.min("seq").alias("bound"))
    )


def _carry_forward_balances(
    remaining: DataFrame, exact: DataFrame, assumed: DataFrame
) -> DataFrame:
    """Adjust the remaining legs' ``opening`` by the deltas applied in ``exact``, and ``start`` by those in ``assumed``."""
    applied_delta = col("delta") * col("applied")
    zero = lit(0)
    deltas = exact.select(*_UNIT_KEYS, applied_delta.alias("did"), zero.alias("guess"))
    deltas = deltas.union(assumed.select(*_UNIT_KEYS, zero, applied_delta))
    by_unit = deltas.groupBy(*_UNIT_KEYS).agg(
        F.sum("did").alias("did"), F.sum("guess").alias("guess")
    )
    # Of a balance's units with finalized legs, only the last can still have legs remaining.
    by_slot = by_unit.groupBy("slot").agg(
        F.sum("did").alias("did"), F.max(struct(BLOCK_COLUMN, "guess")).alias("last")
    )
    assumed_delta = when(
        col("last")[BLOCK_COLUMN] == col(BLOCK_COLUMN), col("last.guess")
    )
    balances = {
        "opening": col("opening") + zeroifnull("did"),
        "start": col("start") + zeroifnull(assumed_delta),
    }
    return materialize(
        join_aggregate(remaining, by_slot, ["slot"], "left")
        .withColumns(balances)
        .select(*_STATE_COLUMNS),
        "legs",
    )


def _replay(legs: DataFrame, together: list[str]) -> DataFrame:
    """Replay legs in ``seq`` order, partitioned by the ``together`` columns."""
    sorted_legs = (
        _repartition_by_hash(legs, together)
        .sortWithinPartitions("seq")
        .select(*_INPUT_COLUMNS)
    )
    return materialize(
        _map_partitions(sorted_legs, _replay_legs, _REPLAY_COLUMNS), "replayed"
    )


def _repartition_by_hash(legs: DataFrame, together: list[str]) -> DataFrame:
    # After a join on the same columns, Spark would optimize away a plain repartition and might then split a unit.
    return legs.repartition(
        get_shuffle_partitions(legs.sparkSession), xxhash64(*together)
    )


def _map_partitions(
    legs: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    output_cols: list[str],
) -> DataFrame:
    """Stream each partition's legs through ``func``, which yields integer tuples matching ``output_cols``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(
            leg
            for batch in batches
            for leg in zip(*(column.to_numpy().tolist() for column in batch.columns))
        )
        while chunk := list(islice(rows, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*chunk)], output_cols
            )

    return legs.mapInArrow(
        map_batches, ", ".join(f"{name} bigint" for name in output_cols)
    )


def _replay_legs(legs: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each transaction's local legs unless any leg has a shortfall, using other partitions' last known state."""
    balances = {}
    for _, transaction in groupby(legs, itemgetter(0)):
        checked_legs, shortfall_change = [], 0
        for leg in transaction:
            (
                _,
                slot,
                block,
                _,
                _,
                start,
                settled,
                delta,
                shortfall_count,
                had_shortfall,
            ) = leg
            has_shortfall = int(
                balances.setdefault((slot, block), start) + settled + delta < 0
                and delta < 0
            )
            shortfall_change += has_shortfall - had_shortfall
            checked_legs.append(
                (
                    leg[:-1],
                    (slot, block),
                    settled,
                    delta,
                    has_shortfall,
                    has_shortfall - had_shortfall,
                )
            )
        applied = int(shortfall_count + shortfall_change == 0)
        for input_fields, unit, settled, delta, has_shortfall, change in checked_legs:
            balances[unit] += delta * applied
            yield *input_fields, has_shortfall, applied, balances[
                unit
            ] + settled, change


def _propagate_shortfalls(unchanged: DataFrame, replayed: DataFrame) -> DataFrame:
    """Union unchanged and replayed legs, updating each transaction's ``shorts`` count from the replay."""
    changes = (
        replayed.filter(col("change") != 0)
        .groupBy("seq")
        .agg(F.sum("change").alias("change"))
    )
    legs = unchanged.unionByName(replayed.drop("change")).join(changes, "seq", "left")
    return legs.withColumn("shorts", col("shorts") + coalesce("change", lit(0))).select(
        *_STATE_COLUMNS
    )


def _find_stale_units(state: DataFrame) -> DataFrame:
    """Return the units whose last replay relied on a wrong assumption.

    Each has its corrected ``start`` and the first ``seq`` that may be affected (``doubt``).
    """
    is_mispredicted = (col("applied") == 1) != (col("shorts") == 0)
    is_applied_debit = (col("applied") == 1) & (col("delta") < 0)
    summary = state.groupBy(*_UNIT_KEYS, "circle", "opening", "start").agg(
        F.min("seq").alias("first"),
        F.min(when(is_mispredicted, col("seq"))).alias("misjudged"),
        bool_or(col("short") == 1).alias("ran_short"),
        F.sum(col("delta") * col("applied")).alias("net"),
        F.min(when(is_applied_debit, col("after"))).alias("lowest"),
    )
    # A block starts at the previous block's closing balance, which has a floor: if that block's start dropped
    # by more than its minimum balance, it would reject a debit rather than overdraw.
    net_before = coalesce(
        F.sum(col("net").cast("decimal(20,0)")).over(preceding_blocks_window("slot")),
        lit(0),
    )
    floor = F.max(col("start") - col("lowest") - col("net_before")).over(
        preceding_blocks_window("slot")
    )
    corrected = summary.withColumn("net_before", net_before).withColumn(
        "due", (col("net_before") + greatest("opening", floor)).cast("bigint")
    )
    start_diff = col("due") - col("start")
    has_same_outcomes = (start_diff == 0) | (
        ~col("ran_short") & coalesce(col("lowest") + start_diff >= 0, lit(True))
    )
    first_stale_seq = when(has_same_outcomes, col("misjudged")).otherwise(col("first"))
    return corrected.select(
        *_UNIT_KEYS, "circle", col("due").alias("start"), first_stale_seq.alias("doubt")
    ).dropna(subset="doubt")
