"""Vectorised helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on this much text at a time, which bounds their memory whatever the size of a batch.
SLICE_BYTES = 4 << 20
# The odd numbers nearest to 2**64 and 2**32 over the golden ratio.
HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER_32 = np.uint32(0x9E3779B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = values.astype(np.uint64) + HASH_MULTIPLIER_64
    for shift in (32, 29):
        values ^= values >> shift
        values *= HASH_MULTIPLIER_64
    return values ^ (values >> 32)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return begins


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of consecutive parts of ``values``; zero for an empty part."""
    sums = np.zeros(len(sizes))
    sums[sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=np.float64
    )
    return sums


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, uncopied, and the offsets between them."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of consecutive parts of ``values``."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a little-endian integer, uncopied."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Stretches of whole texts. Each has less than ``size`` bytes before its last text, counting two for a row."""
    starts, _ = runs(
        (get_string_buffers(texts)[1][:-1] + 2 * np.arange(len(texts))) // size
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], size):
            yield batch[rows]
    release_memory()


def release_memory() -> None:
    """Hand freed memory back. Workers are reused, and neither allocator can use what the other has kept."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, cut at ASCII white space and with A-Z lower-cased, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    present = pc.binary_length(words).to_numpy() > 0
    return words.filter(present), segment_sums(
        present, lists.value_lengths().to_numpy()
    ).astype(np.int64)


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and where each value stands among them."""
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty string."""
    data, offsets = get_string_buffers(strings)
    places = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return mix64(np.add.reduceat(mix64(places << 8 | data), offsets[:-1]))


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased characters of all strings, each string between two spaces, and how many each has."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(strings.cast(pa.string())), " ", ""
    )
    characters = get_string_buffers(padded)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(characters, "<u4"), pc.utf8_length(padded).to_numpy()


def hash_ngrams(
    characters: np.ndarray, sizes: np.ndarray, lengths: Sequence[int], bits: int
) -> list[np.ndarray]:
    """Per n-gram length: the hash bucket of the n-gram that starts at each character.

    An n-gram that would run past the end of its string gets the spare bucket ``2**bits``.
    """
    offsets = sizes_to_offsets(sizes)
    hashes = np.zeros(len(characters), np.uint32)
    found = []
    for length in range(1, max(lengths) + 1):
        added = characters[length - 1 :]
        hashes[: len(added)] += added
        hashes *= HASH_MULTIPLIER_32
        hashes ^= hashes >> 15
        if length in lengths:
            buckets = (hashes * HASH_MULTIPLIER_32) >> (32 - bits)
            overrun = np.minimum(sizes, length - 1)
            buckets[ranges(offsets[1:] - overrun, overrun)] = 1 << bits
            found.append(buckets)
    return found
