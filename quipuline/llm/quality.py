"""Quality rules whose cutoffs come with a guarantee, in built-in functions.

Each rule's cutoff moves from lenient to strict along a common scale of *levels*. For every stratum, an
exact binomial test on its labelled good documents certifies the levels that reject few enough of them
(Angelopoulos et al., "Learn then test", 2021). A stricter level only rejects more, so the levels of one
path need no correction among themselves. There is a path with all rules and one without each, in case a
rule does not suit a stratum; the risk of error is divided among all paths and strata.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    desc,
    exp,
    explode,
    factorial,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from quipuline.llm.documents import sanitized_text
from quipuline.operators.relational import join_null_safe
from quipuline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STRICTNESS_LEVELS = 20


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``counted / among`` lies beyond a cutoff, on the side of ``lenient``."""

    name: str
    counted: str
    among: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * level / STRICTNESS_LEVELS

    def first_rejecting_level(self) -> Column:
        """The lowest level at which a document fails; one past the strictest if it never does."""
        signal = col(self.counted) / greatest(self.among, lit(1))
        level = (
            floor(
                (signal - self.lenient)
                / (self.strict - self.lenient)
                * STRICTNESS_LEVELS
            )
            + 1
        )
        return least(greatest(level, lit(0)), lit(STRICTNESS_LEVELS + 1))


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=0.5, strict=0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", lenient=0.8, strict=0.3),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.3),
    QualityRule("short_words", "word_chars", "n_words", lenient=1.5, strict=3.0),
    QualityRule("long_words", "word_chars", "n_words", lenient=30.0, strict=10.0),
)


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per row: ``doc_id``, ``stratum``, the counts that the rules use, and ``base_failed``.

    A text fails the base rules if it has under 50 words, or more than half of them lie in three-word windows
    that it repeats. A null text has no words. The result is stored, as calibrating and judging both read it.
    """
    texts = docs.select("doc_id", col(stratum).alias("stratum"), sanitized_text())
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = texts.withColumns(
        {"words": regexp_extract_all("text", lit(WORD_PATTERN), 0), "lines": lines}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    measures = parts.withColumn("windows", _sorted_trigrams(col("words"))).select(
        "doc_id",
        "stratum",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return materialize(measures, "measures").withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | repetitive
    )


def calibrate_cutoffs(
    measures: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Per stratum: the chosen ``level``, the ``waived`` rule if any, their ``cutoffs``, and the evidence.

    With the given ``confidence``, the choices of all strata at once reject at most ``max_false_rejection`` of
    the good documents (``quality`` 1) that pass the base rules. This takes the labelled documents as a random
    sample. Of the certified choices, the one that errs on the fewest labels wins, and then the strictest.
    A stratum with too few labels to certify anything has no row. A null stratum is a stratum like any other.
    Null labels are ignored, and a document with both labels counts as good.
    """
    verdicts = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    holdout = measures.filter(~col("base_failed")).join(verdicts, "doc_id")
    paths = lit([None, *(rule.name for rule in rules)])
    tallies = (
        holdout.withColumn("waived", explode(paths))
        .groupBy(
            "stratum", "waived", _first_rejecting_level(rules).alias("failing_from")
        )
        .agg(F.sum("quality").alias("good"), F.sum(1 - col("quality")).alias("bad"))
    )
    tallies = materialize(tallies, "label-tallies")
    tests = max(tallies.select("stratum", "waived").distinct().count(), 1)

    rejects = (col("failing_from") <= col("level")).cast("int")
    choices = (
        tallies.withColumn("level", explode(sequence(lit(0), lit(STRICTNESS_LEVELS))))
        .groupBy("stratum", "waived", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(col("good") * rejects).alias("good_rejected"),
            F.sum(col("bad") * rejects).alias("bad_rejected"),
        )
        .filter(col("good_rejected") < col("n_good") * max_false_rejection)
        .withColumn(
            "p_value",
            binomial_tail(col("good_rejected"), col("n_good"), max_false_rejection),
        )
    )
    errors = col("good_rejected") - col("bad_rejected")
    preference = Window.partitionBy("stratum").orderBy(
        errors, col("waived").isNotNull(), desc("level"), "waived"
    )
    certified = choices.filter(col("p_value") <= (1 - confidence) / tests)
    best = (
        certified.withColumn("place", row_number().over(preference))
        .filter(col("place") == 1)
        .drop("place")
    )
    cutoffs = (
        when(_rule_applies(rule), rule.cutoff(col("level"))).alias(rule.name)
        for rule in rules
    )
    return materialize(best.withColumn("cutoffs", struct(*cutoffs)), "cutoffs")


def apply_quality_rules(
    measures: DataFrame,
    cutoffs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add ``kept``: the row passes the base rules, and its stratum's cutoffs if that has any."""
    joined = join_null_safe(
        measures, cutoffs.select("stratum", "waived", "level"), ["stratum"], "left"
    )
    passes = coalesce(_first_rejecting_level(rules) > col("level"), lit(True))
    return joined.withColumn("kept", ~col("base_failed") & passes).drop(
        "waived", "level"
    )


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most so many successes, where they are below their mean; else null.

    The terms are added from the largest down. Those over ten standard deviations away are too small
    to change a double.
    """
    log_largest = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
    )
    log_largest += successes * math.log(chance) + (trials - successes) * math.log1p(
        -chance
    )
    lowest = greatest(successes - ceil(10 * sqrt(trials * chance)) - 20, lit(0))

    def add_term(sums: Column, count: Column) -> Column:
        next_term = (
            sums["term"] * count / (trials - count + 1) * ((1 - chance) / chance)
        )
        return struct(
            next_term.alias("term"), (sums["total"] + sums["term"]).alias("total")
        )

    start = struct(exp(log_largest).alias("term"), lit(0.0).alias("total"))
    return when(
        successes < trials * chance,
        aggregate(sequence(successes, lowest), start, add_term)["total"],
    )


def _log_factorial(count: Column) -> Column:
    """Beyond 20!, Stirling's series is exact to twelve digits."""
    n = count.cast("double")
    series = (
        n * log(n)
        - n
        + log(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return when(count <= 20, log(factorial(count))).otherwise(series)


def _rule_applies(rule: QualityRule) -> Column:
    return ~col("waived").eqNullSafe(rule.name)


def _first_rejecting_level(rules: Sequence[QualityRule]) -> Column:
    return least(
        lit(STRICTNESS_LEVELS + 1),
        *(when(_rule_applies(rule), rule.first_rejecting_level()) for rule in rules),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Every three-word window with its place, equal windows side by side."""
    count = greatest(size(words) - 2, lit(0))
    columns = [F.slice(words, step, count).alias(f"word{step}") for step in (1, 2, 3)]
    return sort_array(
        arrays_zip(*columns, F.slice(sequence(lit(0), count), 1, count).alias("place"))
    )


def _count_repeated_trigram_words(windows: Column) -> Column:
    def same(one: Column, other: Column) -> Column:
        return (
            (one["word3"] == other["word3"])
            & (one["word2"] == other["word2"])
            & (one["word1"] == other["word1"])
        )

    repeated = F.filter(
        windows,
        lambda one, at: same(one, get(windows, at - 1))
        | same(one, get(windows, at + 1)),
    )
    covered = flatten(
        transform(
            repeated, lambda window: sequence(window["place"], window["place"] + 2)
        )
    )
    return size(array_distinct(covered))
