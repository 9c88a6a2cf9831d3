"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks aggregate the n-gram counts of all training texts into a fixed-size matrix. The log probabilities are
broadcast, and each batch of texts is scored by multiplying its sparse count matrix by them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from quipuline.llm import arrays
from quipuline.llm.documents import sanitized_text
from quipuline.llm.shards import Batches, sum_partition_vectors

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# Caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256
SLICE_BYTES = 1 << 17
# Up to this many languages, looking up every n-gram occurrence is cheaper than sorting to aggregate duplicates.
MAX_LANGUAGES_FOR_DIRECT_LOOKUP = 8
LANGUAGES_PER_LOOKUP = 4
CHARACTERS_PER_LOOKUP = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Naive Bayes parameters: a log prior and a row of n-gram bucket log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_profiles(
    examples: DataFrame, smoothing: float = 0.1
) -> LanguageProfiles:
    """Train on the n-grams of every ``text`` with a non-null ``lang``. Rows are not deduplicated."""
    examples = examples.filter(col("lang").isNotNull()).select("lang", sanitized_text())
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return LanguageProfiles([], np.zeros(0), np.zeros((0, NUM_BUCKETS), np.float32))
    languages = list(doc_counts)
    row_width = NUM_BUCKETS + 1

    def count_partition(batches: Batches) -> np.ndarray:
        matrix = np.zeros(len(languages) * row_width, np.uint32)
        for batch in arrays.iter_text_slices(batches, SLICE_BYTES):
            row_sizes, buckets_by_length = count_ngrams(batch["text"])
            language_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            row_offsets = np.repeat(language_indices * row_width, row_sizes)
            for buckets in buckets_by_length:
                np.add.at(matrix, row_offsets + buckets, np.uint32(1))
        return matrix

    counts = sum_partition_vectors(
        examples, count_partition, len(languages) * row_width
    ).reshape(-1, row_width)[:, :NUM_BUCKETS]
    seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * max(int(seen.sum()), 1)
    # Ignore n-grams never seen in training; smoothing them would favour the language with the least data.
    log_probabilities = np.log((counts + smoothing) / totals) * seen
    return LanguageProfiles(
        languages,
        np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values())),
        log_probabilities,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its probability (``score``).

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if ``profiles`` is empty.
    Ties go to the language that sorts first.
    """
    if not profiles.languages:
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    languages = profiles.languages
    log_priors = profiles.log_priors
    if len(languages) <= MAX_LANGUAGES_FOR_DIRECT_LOOKUP:
        accumulate, weights = _accumulate_by_occurrence, _build_lookup_tables(
            profiles.log_probabilities
        )
    else:
        accumulate, weights = _accumulate_by_bucket, profiles.log_probabilities
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_scores = np.zeros((len(texts), len(languages)))
        for rows in arrays.slice_by_bytes(texts, SLICE_BYTES):
            accumulate(log_scores[rows], texts[rows], broadcast_weights.value)
        log_scores += log_priors
        confidence = 1 / np.exp(log_scores - log_scores.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predicted = pc.if_else(
            has_letter,
            pa.array(languages).take(log_scores.argmax(axis=1)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [predicted, pc.if_else(has_letter, confidence, 0.0)], ["lang_pred", "score"]
        )

    return docs.select("doc_id", predict(sanitized_text()).alias("language")).select(
        "doc_id", "language.*"
    )


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a sparse text-by-bucket count matrix with one entry per n-gram occurrence.

    Returns each row's character count and, for each n-gram length, the bucket of the n-gram at each position.
    N-grams that would run past the end of their text go to the sentinel bucket ``NUM_BUCKETS``, which is ignored.

    ASCII digits, punctuation and whitespace carry no language signal, so each run is collapsed to one space.
    """
    characters, sizes = arrays.to_code_points(texts)
    starts = arrays.sizes_to_offsets(sizes)[:-1]
    is_informative = ((characters >= ord("a")) & (characters <= ord("z"))) | (
        characters > 127
    )
    keep_mask = is_informative | np.roll(is_informative, 1)
    keep_mask[starts] = True
    characters = np.where(is_informative, characters, ord(" "))[keep_mask]
    sizes = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    return sizes, arrays.hash_ngrams(characters, sizes, NGRAM_LENGTHS, BUCKET_BITS)


def _build_lookup_tables(log_probabilities: np.ndarray) -> list[np.ndarray]:
    """Build bucket-by-language tables that serve several languages per lookup. The sentinel bucket is all zeros."""
    groups = np.split(
        log_probabilities,
        range(LANGUAGES_PER_LOOKUP, len(log_probabilities), LANGUAGES_PER_LOOKUP),
    )
    return [np.ascontiguousarray(np.pad(group, [(0, 0), (0, 1)]).T) for group in groups]


def _accumulate_by_occurrence(
    evidence: np.ndarray, texts: pa.Array, tables: list[np.ndarray]
) -> None:
    """Add n-gram log probabilities to the text-by-language ``evidence`` matrix, with one lookup per occurrence.

    Characters are processed in blocks so that lookup memory does not grow with text length.
    """
    sizes, buckets_by_length = count_ngrams(texts)
    offsets = arrays.sizes_to_offsets(sizes)
    for start in range(0, offsets[-1], CHARACTERS_PER_LOOKUP):
        stop = start + CHARACTERS_PER_LOOKUP
        block_sizes = np.diff(offsets.clip(start, stop))
        for table_index, table in enumerate(tables):
            char_scores = table.take(buckets_by_length[0][start:stop], axis=0).astype(
                np.float64
            )
            for buckets in buckets_by_length[1:]:
                char_scores += table.take(buckets[start:stop], axis=0)
            for language_index, values in enumerate(
                char_scores.T, table_index * LANGUAGES_PER_LOOKUP
            ):
                evidence[:, language_index] += arrays.segment_sums(values, block_sizes)


def _accumulate_by_bucket(
    evidence: np.ndarray, texts: pa.Array, matrix: np.ndarray
) -> None:
    """Add count-weighted n-gram log probabilities to ``evidence``, with one lookup per distinct bucket in a text."""
    row_sizes, buckets, counts = _sum_duplicate_entries(*count_ngrams(texts))
    for language_index, log_probabilities in enumerate(matrix):
        evidence[:, language_index] += arrays.segment_sums(
            log_probabilities[buckets] * counts, row_sizes
        )


def _sum_duplicate_entries(
    sizes: np.ndarray, buckets_by_length: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum duplicate sparse matrix entries. Return the number of entries per row and each entry's bucket and count."""
    row_offsets = np.repeat(
        np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes) * NUM_BUCKETS))
        * NUM_BUCKETS,
        sizes,
    )
    cells = np.concatenate(
        [
            (row_offsets + buckets)[buckets < NUM_BUCKETS]
            for buckets in buckets_by_length
        ]
    )
    cells, counts = np.unique(cells, return_counts=True)
    return (
        np.bincount(cells >> BUCKET_BITS, minlength=len(sizes)),
        (cells % NUM_BUCKETS).astype(np.int64),
        counts,
    )
