"""Credential detection and redaction, with a random forest to filter out regex false positives.

A permissive regex extracts candidates. A random forest trained on labelled findings scores each one using
the features in ``secret_features``. The trees are embedded as an array literal and traversed with built-in
functions, so scanning needs no Python UDFs and redaction needs no shuffle.
"""

import json
import re
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    from_json,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quipuline.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARACTERS,
    features,
)
from quipuline.sources.scratch import drop_scratch_tables, materialize

THRESHOLD = 0.5
REDACTION_MARKER = "[SECRET]"
FINDING_COLUMNS = ("value", "before", "after", "path")
TREES_SCHEMA = (
    "array<array<struct<feature: int, bound: double, right: int, share: double>>>"
)


@dataclass(frozen=True)
class SecretForest:
    """A random forest with each tree stored as a list of nodes in preorder.

    A leaf's ``share`` is its fraction of secrets. An internal node is immediately followed by its left child.
    """

    trees: list[list[dict]]
    depth: int

    def probability(self, feature_array: Column) -> Column:
        """Return the probability of a secret, averaged over the leaves that the feature array reaches."""
        trees = from_json(lit(json.dumps(self.trees)), TREES_SCHEMA)

        def predict_tree(tree: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                goes_left = (
                    feature_array[tree[node_index]["feature"]]
                    <= tree[node_index]["bound"]
                )
                return when(goes_left, node_index + 1).otherwise(
                    coalesce(tree[node_index]["right"], node_index)
                )

            return tree[aggregate(sequence(lit(0), lit(self.depth)), lit(0), descend)][
                "share"
            ]

        return aggregate(
            trees, lit(0.0), lambda total, tree: total + predict_tree(tree)
        ) / len(self.trees)


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 20,
    max_depth: int = 9,
    max_findings: int = 100_000,
) -> SecretForest:
    """Train on up to ``max_findings`` distinct ``(value, before, after, path, is_secret)`` rows, sampled by hash.

    Rows with a null value or label are ignored. Without training data no candidate can be ruled out, so the
    returned model classifies every candidate as a secret.
    """
    labelled = (
        findings.select(*FINDING_COLUMNS, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)
    label = col("is_secret").cast("double").alias("label")
    examples = materialize(
        sample.select(features(struct(*FINDING_COLUMNS)).alias("features"), label),
        "findings",
    )
    if examples.isEmpty():
        return SecretForest([[{"share": 1.0}]], 0)
    # With 0/1 labels, regression trees split like classification trees and their leaves hold class probabilities.
    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    forest = regressor.setMinInstancesPerNode(3).fit(
        examples.withColumn("features", array_to_vector("features"))
    )
    drop_scratch_tables(examples)
    return SecretForest(
        [_parse_tree_nodes(tree.toDebugString) for tree in forest.trees], max_depth
    )


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``start``, ``length``, ``probability`` and ``is_secret``.

    ``start`` and ``length`` are in characters. ``value_sha256`` allows grouping by secret without exposing
    its value. ``path_column`` names the nullable column that holds each document's source path. Null text
    yields no candidates, and duplicate rows are reported once.
    """
    texts = docs.select(
        "doc_id",
        xxhash64("text", path_column).alias("version"),
        "text",
        col(path_column).alias("path"),
    )
    scored = _score_candidates(texts, forest, "path", "")
    candidates = scored.select(
        "doc_id",
        "version",
        posexplode(arrays_zip("gaps", "values", "probabilities")).alias(
            "number", "found"
        ),
    )
    findings = candidates.filter(col("found.values").isNotNull()).select(
        "doc_id",
        "version",
        "number",
        length("found.gaps").alias("gap"),
        length("found.values").cast("bigint").alias("length"),
        sha2("found.values", 256).alias("value_sha256"),
        col("found.probabilities").alias("probability"),
    )
    cumulative_window = Window.partitionBy("doc_id", "version").orderBy("number")
    start = F.sum(col("gap") + col("length")).over(cumulative_window) - col("length")
    is_secret = (col("probability") >= threshold).alias("is_secret")
    return findings.distinct().select(
        "doc_id",
        start.alias("start"),
        "length",
        "value_sha256",
        "probability",
        is_secret,
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str = "source",
    threshold: float = THRESHOLD,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``. Rows with null text or no secrets are returned unchanged."""
    prefix = "_" * max(len(name) for name in docs.columns)
    gaps, values, probabilities = (
        col(prefix + name) for name in ("gaps", "values", "probabilities")
    )
    masked_values = zip_with(
        values,
        probabilities,
        lambda value, prob: when(prob >= threshold, marker).otherwise(value),
    )
    redacted = array_join(
        zip_with(gaps, masked_values, lambda gap, value: concat_ws("", gap, value)), ""
    )
    return (
        _score_candidates(docs, forest, path_column, prefix)
        .withColumn("text", redacted)
        .drop(gaps, values, probabilities)
    )


def _score_candidates(
    docs: DataFrame, forest: SecretForest, path_column: str, prefix: str
) -> DataFrame:
    """Add prefixed array columns: candidate ``values``, the text around them (``gaps``) and their ``probabilities``."""
    gaps = col(f"{prefix}gaps")
    values = col(f"{prefix}values")

    def build_finding(value: Column, index: Column) -> Column:
        before = right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before")
        after = left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after")
        return struct(
            value.alias("value"),
            before,
            after,
            col(path_column).cast("string").alias("path"),
        )

    feature_arrays = transform(transform(values, build_finding), features)
    return (
        docs.withColumn(
            f"{prefix}values", regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
        )
        .withColumn(
            f"{prefix}gaps",
            when(size(values) == 0, array("text")).otherwise(
                split("text", CANDIDATE_PATTERN)
            ),
        )
        .withColumn(
            f"{prefix}probabilities", transform(feature_arrays, forest.probability)
        )
    )


def _parse_tree_nodes(debug_string: str) -> list[dict]:
    """Parse a tree's ``toDebugString``, where each ``Else`` starts the right child of the last unmatched ``If``."""
    nodes, parent_stack = [], []
    for feature, threshold, prediction in re.findall(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)|Else", debug_string
    ):
        if feature:
            nodes.append({"feature": int(feature), "bound": float(threshold)})
            parent_stack.append(nodes[-1])
        elif prediction:
            nodes.append({"share": float(prediction)})
        else:
            parent_stack.pop()["right"] = len(nodes)
    return nodes
