"""Exact Jaccard similarity self-join on word shingles, using a distributed prefix tree.

1. ``shingles`` compresses the sets into weighted bundles. Documents that share too few shingles with the
   corpus to match anything are pruned, and interchangeable documents collapse into one equivalence class.
2. Bundles are sorted by ascending frequency. Similar sets share a bundle in their prefixes (prefix filtering).
3. Each set is stored in one subtree and probes every subtree that holds a set with a matching prefix bundle.
4. Large subtrees are split into tiles of bounded size. ``prefix_tree`` joins each tile and returns one row
   per document instead of one per pair. Connected components are computed from these rows.

The cost is quadratic in group size only for distinct texts that really are similar, because their links
have to be counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quipuline.llm.documents import select_unique_texts, deduplicate_by_id
from quipuline.llm.prefix_tree import LINKS_SCHEMA, find_tile_links
from quipuline.llm.shingles import find_shared_shingles
from quipuline.operators.components import connected_components
from quipuline.operators.relational import join_aggregate
from quipuline.sources.scratch import drop_scratch_tables, materialize

# Approximate limits for each side of a tile; whichever is reached first applies.
SETS_PER_TILE = 512
BUNDLES_PER_TILE = 1 << 17


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 80,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (lowest id in its connected component) and ``n_links``.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold_pct`` percent.
    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_size`` words is a
    single shingle. Null or blank texts have no shingles and match nothing, not even each other.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if not 0 < threshold_pct <= 100 or shingle_size < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and a shingle needs at least one word"
        )
    shingle_counts, doc_bundles = find_shared_shingles(
        select_unique_texts(docs), shingle_size
    )
    candidates = materialize(_find_candidates(doc_bundles, threshold_pct), "candidates")
    class_aggs = (
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("bundles").alias("bundles"),
    )
    classes = materialize(
        candidates.groupBy("n_shingles", "kind").agg(*class_aggs), "classes"
    )
    sets = materialize(_build_ordered_sets(classes, threshold_pct), "sets")
    tiles = _build_tiles(sets, sets_per_tile).groupBy(
        "subtree", "stored_part", "probing_part"
    )
    links = materialize(
        tiles.applyInArrow(
            lambda tile: find_tile_links(tile, threshold_pct), LINKS_SCHEMA
        ),
        "links",
    )
    drop_scratch_tables(sets)

    components = connected_components(
        links.select(col("doc_id").alias("src"), col("reaches").alias("dst"))
    )
    class_results = (
        classes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        .select(
            "n_shingles",
            "kind",
            coalesce("component", "doc_id").alias("component_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    members = join_aggregate(
        candidates.drop("bundles"), class_results, ["n_shingles", "kind"]
    ).drop("n_shingles")
    return shingle_counts.join(members, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Deduplicate by id, then keep the lowest-id document of each group from ``find_near_duplicate_groups``."""
    docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(docs, shingle_size, threshold_pct)
    duplicate_ids = materialize(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id"),
        "later-copies",
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _can_meet_threshold(overlap: Column, threshold_pct: int) -> Column:
    """Check whether ``overlap`` meets the threshold in the best case, where the other set is a subset."""
    return 100 * overlap >= threshold_pct * col("n_shingles")


def _meets_threshold_at_same_size(overlap: Column, threshold_pct: int) -> Column:
    """Check whether ``overlap`` meets the threshold against a set of equal size. Larger sets need more overlap."""
    return 100 * overlap >= threshold_pct * (2 * col("n_shingles") - overlap)


def _find_candidates(doc_bundles: DataFrame, threshold_pct: int) -> DataFrame:
    """Return documents that may have a match. Those of equal size and ``kind`` match each other and share all matches."""
    profiles = doc_bundles.groupBy("doc_id", "n_shingles").agg(
        F.sum("weight").alias("shared"),
        bit_xor("bundle").alias("fingerprint"),
        collect_list(struct("bundle", "weight")).alias("bundles"),
    )
    singleton_id = when(
        ~_meets_threshold_at_same_size(col("shared"), threshold_pct), col("doc_id")
    )
    class_key = xxhash64("shared", "fingerprint", singleton_id).alias("kind")
    return profiles.filter(_can_meet_threshold(col("shared"), threshold_pct)).select(
        "doc_id", "n_shingles", class_key, "bundles"
    )


def _build_ordered_sets(classes: DataFrame, threshold_pct: int) -> DataFrame:
    """Sort each class's ``bundles`` by ascending frequency and compute its ``prefix`` for prefix filtering.

    The first bundle shared with any similar set is in the prefix. If that set is at least as large, the
    bundle is in the ``indexed`` part of the prefix.
    """
    entries = classes.select("doc_id", "n_shingles", "copies", inline("bundles"))
    frequencies = (
        entries.groupBy("bundle")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), desc("bundle")
    )
    entries = join_aggregate(entries, frequencies, ["bundle"]).withColumn(
        "rest", F.sum("weight").over(suffix_window)
    )
    prefix_entry = struct(
        "bundle",
        _meets_threshold_at_same_size(col("rest"), threshold_pct).alias("indexed"),
    )
    sets = entries.groupBy("doc_id", "n_shingles", "copies").agg(
        sort_array(collect_list(struct("frequency", "bundle", "weight"))).alias(
            "bundles"
        ),
        collect_list(
            when(_can_meet_threshold(col("rest"), threshold_pct), prefix_entry)
        ).alias("prefix"),
    )
    return sets.filter(size("prefix") > 0).withColumn("n_bundles", size("bundles"))


def _assign_subtrees(sets: DataFrame) -> DataFrame:
    """Assign each set to the ``subtree`` where it is ``stored`` and to the subtrees it probes.

    A set is stored under the most frequent bundle of its indexed prefix. This co-locates a cluster of
    near-duplicates in a few subtrees, so each member needs few probes.
    """
    prefix_entries = sets.select("doc_id", "n_bundles", inline("prefix"))
    bundle_counts = prefix_entries.groupBy("bundle").count().filter(col("count") > 1)
    assignments = (
        join_aggregate(prefix_entries.filter("indexed"), bundle_counts, ["bundle"])
        .groupBy("doc_id", "n_bundles")
        .agg(
            F.max(struct("count", "bundle"))["bundle"].alias("subtree"),
            collect_list("bundle").alias("indexed"),
        )
    )
    assignments = materialize(assignments, "homes")
    inverted_index = assignments.select(
        "subtree", explode("indexed").alias("bundle")
    ).distinct()
    probes = (
        join_aggregate(prefix_entries, inverted_index, ["bundle"])
        .select("doc_id", "n_bundles", "subtree")
        .distinct()
    )
    stored = assignments.drop("indexed").withColumn("stored", lit(True))
    return stored.unionByName(probes.withColumn("stored", lit(False)))


def _build_tiles(sets: DataFrame, sets_per_tile: int) -> DataFrame:
    """Partition both sides of each subtree and replicate each set to every partition of the opposite side."""
    assignments = materialize(_assign_subtrees(sets), "visits")
    is_stored = col("stored")
    tile_fraction = least(
        greatest(col("n_bundles") / BUNDLES_PER_TILE, lit(1 / sets_per_tile)), lit(1)
    )
    partition_counts = assignments.groupBy("subtree").agg(
        ceil(F.sum(when(is_stored, tile_fraction))).alias("stored_parts"),
        ceil(F.sum(when(~is_stored, tile_fraction))).alias("probing_parts"),
    )

    def select_by_side(stored_col: str, probe_col: str) -> Column:
        return when(is_stored, col(stored_col)).otherwise(col(probe_col))

    return (
        join_aggregate(assignments, partition_counts, ["subtree"])
        .join(sets.select("doc_id", "n_shingles", "copies", "bundles"), "doc_id")
        .withColumn(
            "own",
            pmod(xxhash64("doc_id"), select_by_side("stored_parts", "probing_parts")),
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), select_by_side("probing_parts", "stored_parts") - 1)
            ),
        )
        .withColumns(
            {
                "stored_part": select_by_side("own", "other"),
                "probing_part": select_by_side("other", "own"),
            }
        )
        .drop("own", "other", "stored_parts", "probing_parts", "n_bundles")
    )
