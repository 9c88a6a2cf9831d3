"""A binary text classifier on bags of subwords (Joulin et al., "Bag of tricks", 2017).

Each character n-gram of each word is hashed to an embedding. A passage is represented by the mean of its
embeddings and classified by a linear softmax layer. An unseen misspelling still shares most n-grams with the
correct word. Training and inference both max-pool over passages, so that long texts do not dilute the signal.

Because the output layer is linear, embeddings can be projected onto it before averaging. Training and
inference then gather one scalar per n-gram instead of a vector, with the same result.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quipuline.llm import arrays

NGRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 20
NUM_BUCKETS = 1 << BUCKET_BITS
PASSAGE_WORDS = 200
# Smaller bags are padded with zero vectors so that one weak n-gram cannot dominate a very short text.
MIN_BAG_SIZE = 2000
MIN_BUCKET_COUNT = 3
SLICE_BYTES = 1 << 20


def _split_passages(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, each passage's distinct word ids, their count per passage, and the passage count per text."""
    words, word_counts = arrays.split_words(texts)
    vocabulary, word_ids = arrays.dictionary_encode(
        pc.ascii_trim(words, string.punctuation)
    )
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = arrays.sizes_to_offsets(passage_counts)
    rows = np.repeat(np.arange(len(texts)), word_counts)
    passage_ids = (
        offsets[rows]
        + arrays.ranges(0, word_counts) * passage_counts[rows] // word_counts[rows]
    )
    keys = np.sort(passage_ids << 32 | word_ids)
    keys = keys[arrays.run_start_mask(keys)]
    return (
        vocabulary,
        keys.astype(np.int32),
        np.bincount(keys >> 32, minlength=offsets[-1]),
        passage_counts,
    )


class SubwordBags:
    """One bag of n-grams per passage, built from its distinct words. Each word's n-grams are stored only once."""

    def __init__(self, texts: pa.Array):
        parts = [
            _split_passages(texts[rows])
            for rows in arrays.slice_by_bytes(texts, SLICE_BYTES) or [slice(0)]
        ]
        vocabularies, local_ids, word_counts, passage_counts = zip(*parts)
        vocabulary, global_ids = arrays.dictionary_encode(
            pa.concat_arrays(vocabularies)
        )
        offsets = arrays.sizes_to_offsets([len(part) for part in vocabularies])
        self._words = np.concatenate(
            [global_ids[offset + part] for offset, part in zip(offsets, local_ids)]
        )
        self._word_counts = np.concatenate(word_counts)
        self._passages = np.concatenate(passage_counts)

        code_points, self._lengths = arrays.to_code_points(vocabulary)
        self._buckets = arrays.hash_ngrams(
            code_points, self._lengths, NGRAM_LENGTHS, BUCKET_BITS
        )
        ngram_counts = sum(
            np.maximum(self._lengths - length + 1, 0) for length in NGRAM_LENGTHS
        )
        self._sizes = np.maximum(
            arrays.segment_sums(ngram_counts[self._words], self._word_counts),
            MIN_BAG_SIZE,
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the bucket values over each passage's n-grams. Passages without n-grams get zero."""
        padded_values = np.append(bucket_values, 0).astype(np.float32)
        word_sums = arrays.segment_sums(
            sum(padded_values.take(buckets) for buckets in self._buckets), self._lengths
        )
        return (
            arrays.segment_sums(word_sums.take(self._words), self._word_counts)
            / self._sizes
        )

    def highest(self, passage_values: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring passage."""
        text_indices = np.repeat(np.arange(len(self._passages)), self._passages)
        return np.lexsort((passage_values, text_indices))[np.cumsum(self._passages) - 1]

    def spread(self, passage_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``average``, which backpropagates passage gradients to the buckets."""
        word_values = np.bincount(
            self._words,
            np.repeat(passage_values / self._sizes, self._word_counts),
            len(self._lengths),
        )
        char_values = np.repeat(word_values, self._lengths)
        return sum(
            np.bincount(buckets, char_values, NUM_BUCKETS + 1)
            for buckets in self._buckets
        )[:NUM_BUCKETS]

    def occurrences(self) -> np.ndarray:
        return self.spread(self._sizes)


@dataclass(frozen=True)
class SubwordModel:
    """Model parameters. ``embeddings`` has one row per entry in ``buckets``; other buckets map to the zero vector."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def projected(self) -> tuple[np.ndarray, float]:
        """Return the per-bucket weights and the bias for the log-odds of class 1."""
        bucket_weights = np.zeros(NUM_BUCKETS, np.float32)
        bucket_weights[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return bucket_weights, float(self.bias[1] - self.bias[0])


def probabilities(
    bags: SubwordBags, bucket_weights: np.ndarray, bias: float
) -> np.ndarray:
    """Return each text's probability of class 1, given a model's projected weights and bias."""
    logits = bags.average(bucket_weights) + bias
    return _softmax(logits[bags.highest(logits)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _AdamOptimizer:
    """Updates one parameter array in place. The learning rate decays linearly to zero over the second half of training."""

    def __init__(self, parameters: np.ndarray, learning_rate: float, steps: int):
        self._parameters, self._steps = parameters, 0
        self._rates = iter(
            np.minimum(
                learning_rate, np.linspace(2 * learning_rate, 0, steps, endpoint=False)
            ).tolist()
        )
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, penalty: float = 0.0) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.1 * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - 0.9**self._steps)) + 1e-12
        self._parameters -= (
            next(self._rates) * (self._mean / (1 - 0.8**self._steps) + penalty) / scale
        )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    embedding_dim: int = 8,
    steps: int = 50,
    l1_penalty: float = 2e-7,
) -> SubwordModel:
    """Jointly train the embeddings and the softmax layer with a class-balanced cross-entropy loss.

    Embeddings are constrained to be non-negative and regularised by ``l1_penalty``. As a result, only n-grams
    shared by many class 1 texts get a nonzero embedding, while those merely typical of a language or topic do not.
    """
    bags = SubwordBags(texts)
    sample_weights = 0.5 / np.bincount(labels)[labels]
    buckets = np.flatnonzero(bags.occurrences() >= MIN_BUCKET_COUNT)
    initial_weights = (
        np.random.default_rng(0).uniform(size=embedding_dim) / embedding_dim
    )
    model = SubwordModel(
        buckets,
        embeddings=np.zeros((len(buckets), embedding_dim), np.float32),
        output=np.outer(initial_weights, [-1, 1]).astype(np.float32),
        bias=np.array([2.0, -2.0]),
    )
    # Each n-gram is at most a thousandth of its bag, so the embeddings need a much higher learning rate.
    embedding_optimizer = _AdamOptimizer(model.embeddings, 60.0, steps)
    output_optimizer = _AdamOptimizer(model.output, 0.01, steps)
    bias_optimizer = _AdamOptimizer(model.bias, 0.05, steps)
    for _ in range(steps):
        bucket_weights, bias = model.projected()
        logits = bags.average(bucket_weights) + bias
        top_passages = bags.highest(logits)
        logit_gradient = np.zeros(len(logits))
        logit_gradient[top_passages] = (
            _softmax(logits[top_passages]) - labels
        ) * sample_weights
        bucket_gradient = bags.spread(logit_gradient)[buckets].astype(np.float32)
        output_gradient = np.outer(bucket_gradient @ model.embeddings, [-1, 1])
        embedding_optimizer.step(
            np.outer(bucket_gradient, model.output[:, 1] - model.output[:, 0]),
            l1_penalty,
        )
        np.maximum(model.embeddings, 0, out=model.embeddings)
        output_optimizer.step(output_gradient)
        bias_optimizer.step(logit_gradient.sum() * np.array([-1, 1]))
    return model
