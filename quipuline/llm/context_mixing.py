"""A bitwise language model using logistic context mixing (Mahoney, "Adaptive weighing of context models", 2005).

Each byte is modelled as eight binary decisions. For each decision, one predictor per context order looks up
the 0 and 1 counts of its hashed context. A mixer computes a weighted sum of their logits, with a gate
selecting the weight set by observation count, and an adaptive probability map (APM) refines the result.

Training is online: each chunk of text is predicted first, the errors update the weights and the APM, and only
then are its bits added to the counts. An *event* is a byte together with its preceding context bytes.
Duplicate events within a chunk are predicted once.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quipuline.llm import arrays

CONTEXT_ORDERS = (1, 2, 3, 4, 5)
CONTEXT_BITS = 22
# A context's counters are stored contiguously, one for each of the 255 bit prefixes of a byte.
NODES_PER_CONTEXT = 256
NUM_SLOTS = (1 << CONTEXT_BITS) + NODES_PER_CONTEXT
CONFIDENCE_THRESHOLDS = (0, 5, 50)
NUM_GATES = 8 * (len(CONTEXT_ORDERS) * len(CONFIDENCE_THRESHOLDS) + 1)
APM_BUCKETS = 24
PARAMETER_SHAPES = {
    "counts": (NUM_SLOTS, 2),
    "weights": (len(CONTEXT_ORDERS), NUM_GATES),
    "refinements": (NODES_PER_CONTEXT * APM_BUCKETS,),
}
MODEL_SIZE = sum(int(np.prod(shape)) for shape in PARAMETER_SHAPES.values())

PSEUDO_COUNT = np.float32(0.3)
LEARNING_RATE = 0.05
EVENTS_PER_STEP = 2048
INITIAL_CHUNK_SIZE = 256
MEMO_BITS = 21
END_MARKER = "\n"


def encode_events(
    words: pa.Array, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as space-joined words plus an end marker. Return the events and the event count per text.

    An event's most significant byte is the prediction target, and the lower bytes are its preceding context.
    """
    joined = pc.binary_join(
        arrays.to_list_array(words.cast(pa.string()), word_counts), " "
    )
    data, offsets = arrays.get_string_buffers(
        pc.binary_join_element_wise(END_MARKER * 7, joined, END_MARKER, "")
    )
    event_counts = np.diff(offsets) - 7
    events = np.delete(
        arrays.eight_byte_windows(data), (offsets[1:-1, None] - np.arange(1, 8)).ravel()
    )
    unused_bits = 8 * (7 - max(CONTEXT_ORDERS))
    return (
        np.bitwise_and(events, ~np.uint64((1 << unused_bits) - 1), out=events),
        event_counts,
    )


@dataclass
class Decisions:
    """The eight target bits of each event, with their bit-tree positions and counter slots per context order."""

    bits: np.ndarray
    depths: np.ndarray
    nodes: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, events: np.ndarray) -> "Decisions":
        targets = (events >> 56).astype(np.int64)
        depths = np.arange(8)[:, None]
        nodes = (targets | NODES_PER_CONTEXT) >> (8 - depths)
        contexts = np.stack(
            [(events << 8) >> (64 - 8 * order) << 8 | order for order in CONTEXT_ORDERS]
        )
        slots = (arrays.mix64(contexts) >> (64 - CONTEXT_BITS)).astype(np.int64)[
            :, None, :
        ] + nodes
        bits = (targets >> (7 - depths)) & 1
        return cls(
            bits.ravel(),
            depths.repeat(len(events)),
            nodes.ravel(),
            slots.reshape(len(CONTEXT_ORDERS), -1),
        )


@dataclass
class Prediction:
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    cells: np.ndarray
    refined: np.ndarray


@dataclass
class Mixer:
    counts: np.ndarray = field(
        default_factory=lambda: np.zeros(PARAMETER_SHAPES["counts"], np.float32)
    )
    weights: np.ndarray = field(
        default_factory=lambda: np.full(PARAMETER_SHAPES["weights"], 0.3, np.float32)
    )
    refinements: np.ndarray = field(
        default_factory=lambda: np.zeros(PARAMETER_SHAPES["refinements"], np.float32)
    )

    def predict(self, decisions: Decisions) -> Prediction:
        """Return the per-predictor, mixed and APM-refined logits that each bit is 1."""
        bit_counts = self.counts.take(decisions.slots, axis=0)
        zeros = bit_counts[..., 0] + PSEUDO_COUNT
        ones = bit_counts[..., 1] + PSEUDO_COUNT
        inputs = np.log(ones / zeros)
        totals = zeros + ones
        confidence = sum(
            (totals > threshold + 1).view(np.uint8)
            for threshold in CONFIDENCE_THRESHOLDS
        ).sum(axis=0, dtype=np.uint8)
        gates = decisions.depths * (NUM_GATES // 8) + confidence
        mixed = np.einsum("ob,ob->b", self.weights.take(gates, axis=1), inputs)
        apm_cells = decisions.nodes * APM_BUCKETS + (mixed + APM_BUCKETS // 2).clip(
            0, APM_BUCKETS - 1
        ).astype(np.uint8)
        return Prediction(
            inputs, gates, mixed, apm_cells, mixed + self.refinements.take(apm_cells)
        )

    def bits_needed(self, events: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each event's target byte."""
        unique_events, indices = arrays.dictionary_encode(pa.array(events))
        costs = np.zeros(len(unique_events), np.float32)
        for start in range(0, len(unique_events), EVENTS_PER_STEP):
            decisions = Decisions.of(
                unique_events[start : start + EVENTS_PER_STEP].to_numpy()
            )
            error_logits = self.predict(decisions).refined * (
                1 - 2 * decisions.bits
            ).astype(np.float32)
            nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
            costs[start : start + EVENTS_PER_STEP] = nats.reshape(8, -1).sum(
                axis=0
            ) / np.log(2)
        return costs[indices]

    @classmethod
    def from_sum(cls, total: np.ndarray) -> "Mixer":
        """Merge trainers from the sum of their ``summand`` vectors, adding counts and averaging other parameters."""
        if not total[-1]:
            return cls()
        parts = np.split(
            total, np.cumsum([np.prod(shape) for shape in PARAMETER_SHAPES.values()])
        )
        counts, weights, refinements = (
            part.reshape(shape) for part, shape in zip(parts, PARAMETER_SHAPES.values())
        )
        return cls(counts, weights / total[-1], refinements / total[-1])


class MixerTrainer:
    """Trains a mixer on a single event stream using AdaGrad."""

    def __init__(self):
        self.mixer = Mixer()
        self._events_seen = 0
        self._weight_squares = np.ones(PARAMETER_SHAPES["weights"])
        self._refinement_squares = np.ones(PARAMETER_SHAPES["refinements"])

    def learn(self, events: np.ndarray) -> None:
        """Train in chunks that start small and double in size, so the counts never lag far behind the input."""
        while len(events):
            chunk, events = np.split(
                events, [max(self._events_seen, INITIAL_CHUNK_SIZE)]
            )
            unique_events, frequencies = np.unique(chunk, return_counts=True)
            n_steps = -(-len(unique_events) // EVENTS_PER_STEP)
            for update in (self._adapt, self._count):
                for step in range(n_steps):
                    update(
                        Decisions.of(unique_events[step::n_steps]),
                        np.tile(frequencies[step::n_steps].astype(np.float32), 8),
                    )
            self._events_seen += len(chunk)

    def summand(self) -> np.ndarray:
        """Return this trainer's vector for ``Mixer.from_sum``, with averaged parameters weighted by events seen."""
        mixer, n_events = self.mixer, self._events_seen
        parts = [
            mixer.counts,
            mixer.weights * n_events,
            mixer.refinements * n_events,
            [n_events],
        ]
        return np.concatenate(parts, axis=None, dtype=np.float32)

    def _adapt(self, decisions: Decisions, frequencies: np.ndarray) -> None:
        prediction = self.mixer.predict(decisions)
        bits = decisions.bits.astype(np.float32)
        errors = (bits - _sigmoid(prediction.mixed)) * frequencies
        gradient = np.stack(
            [
                np.bincount(prediction.gates, errors * logits, NUM_GATES)
                for logits in prediction.inputs
            ]
        )
        _adagrad_step(self.mixer.weights, self._weight_squares, gradient)
        errors = (bits - _sigmoid(prediction.refined)) * frequencies
        _adagrad_step(
            self.mixer.refinements,
            self._refinement_squares,
            np.bincount(prediction.cells, errors, NODES_PER_CONTEXT * APM_BUCKETS),
        )

    def _count(self, decisions: Decisions, frequencies: np.ndarray) -> None:
        for slots in decisions.slots:
            np.add.at(
                self.mixer.counts.ravel(), 2 * slots + decisions.bits, frequencies
            )


class CachingScorer:
    """Wraps ``Mixer.bits_needed`` for a single event stream, caching the code lengths of recent events."""

    def __init__(self, mixer: Mixer):
        self._mixer = mixer
        # An event's lowest byte is unused, so 1 is a safe sentinel for an empty cache slot.
        self._events = np.ones(1 << MEMO_BITS, np.uint64)
        self._costs = np.zeros(1 << MEMO_BITS, np.float32)

    def bits_needed(self, events: np.ndarray) -> np.ndarray:
        slots = ((events * arrays.HASH_MULTIPLIER_64) >> (64 - MEMO_BITS)).view(
            np.int64
        )
        costs = self._costs.take(slots)
        misses = np.flatnonzero(self._events.take(slots) != events)
        costs[misses] = self._mixer.bits_needed(events[misses])
        self._events[slots[misses]], self._costs[slots[misses]] = (
            events[misses],
            costs[misses],
        )
        return costs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (np.tanh(logits / 2) + 1) / 2


def _adagrad_step(
    parameters: np.ndarray, squared_grad_sum: np.ndarray, gradient: np.ndarray
) -> None:
    squared_grad_sum += gradient**2
    parameters += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
