"""Exact co-occurrence counts for item pairs that share at least two baskets, using prefix filtering.

With baskets ordered by size, a pair that shares two baskets must share one that is not the largest
for either item (Chaudhuri, Ganti and Kaushik, 2006). Each item's largest basket is therefore excluded from
candidate generation. A single oversized basket is the largest for all its items and generates no
candidates; given two, the smaller generates only pairs that belong in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quipuline.sources.scratch import materialize

ITEMS_PER_SLICE = 64


def find_frequent_pairs(memberships: DataFrame) -> DataFrame:
    """Return the item pairs ``a < b`` found in two or more baskets, given distinct integer ``(basket, item)`` rows.

    ``together`` counts the baskets containing both items; ``with_a`` and ``with_b`` count those containing each.
    ``memberships`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    basket_sizes = materialize(
        memberships.groupBy("basket").agg(count("*").alias("size")), "basket-sizes"
    )
    with_sizes = memberships.join(basket_sizes, "basket")
    item_stats = with_sizes.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("largest")
    )
    item_stats = materialize(item_stats.filter(col("baskets") > 1), "items")
    eligible = with_sizes.filter(col("size") > 1).join(item_stats, "item")
    prefixes = eligible.filter(col("basket") != col("largest.basket")).select(
        "basket", "size", "item"
    )

    pairs = _count_candidate_pairs(materialize(prefixes, "prefixes"))
    for side in ("a", "b"):
        pairs = pairs.join(
            item_stats.toDF(side, f"with_{side}", f"largest_{side}"), side
        )

    # Only the smaller of the two excluded baskets can contain both items, so one lookup completes the count.
    a_basket_is_smaller = col("largest_a") <= col("largest_b")
    probes = pairs.withColumns(
        {
            "basket": least("largest_a", "largest_b")["basket"],
            "item": when(a_basket_is_smaller, col("b")).otherwise(col("a")),
        }
    )
    joined = probes.join(
        memberships.withColumn("found", lit(1)), ["basket", "item"], "left"
    )
    pair_counts = joined.withColumn(
        "together", col("together") + coalesce("found", lit(0))
    )
    return pair_counts.filter(col("together") > 1).select(
        "a", "b", "together", "with_a", "with_b"
    )


def _count_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Count item pairs after prefix filtering. The join key is salted to spread large baskets across tasks."""
    num_slices = ceil(col("size") / ITEMS_PER_SLICE)
    left = prefixes.select(
        "basket",
        col("item").alias("a"),
        pmod(xxhash64("item"), num_slices).alias("slice"),
    )
    slice_ids = explode(sequence(lit(0), num_slices - 1))
    right = prefixes.select("basket", col("item").alias("b"), slice_ids.alias("slice"))
    # The join fans out, so force a shuffle by key even when one side is small enough to broadcast.
    candidates = left.join(right.hint("shuffle_merge"), ["basket", "slice"]).filter(
        col("a") < col("b")
    )
    return candidates.groupBy("a", "b").agg(count("*").alias("together"))
