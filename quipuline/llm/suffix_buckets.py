"""Per-task helpers for ``repeated_passages``: sample suffixes, then sort and compare them within a bucket."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quipuline.llm import arrays

# Pads suffixes that extend past a document boundary. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "window": pa.binary(),
    }
)


@dataclass(frozen=True)
class WindowSpec:
    """Byte window layout. Each window has an anchor in its first ``shifts`` positions, so it contains the full seed."""

    window: int

    @property
    def shifts(self) -> int:
        return (self.window - 7) // 2

    @property
    def seed(self) -> int:
        return self.window - self.shifts + 1

    @property
    def width(self) -> int:
        """Number of bytes spanned by all windows that can share an anchor."""
        return self.window + self.shifts - 1


def find_anchors(
    texts: pa.Array, spec: WindowSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, byte position within the text and seed hash of every anchor.

    A window's anchor depends only on its bytes, so identical windows have their anchors at the same offset:
    that of the 8-gram with the lowest hash, modulo ``shifts`` (Groot Koerkamp and Pibiri, "The
    mod-minimizer", 2024). Adjacent windows usually share an anchor.
    """
    data, offsets = arrays.get_string_buffers(texts)
    ngrams = arrays.eight_byte_windows(data)
    minimizers = (ngrams * arrays.HASH_MULTIPLIER_64) >> 32 << 32 | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    while covered < 2 * spec.shifts:
        step = min(covered, 2 * spec.shifts - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    window_starts = arrays.ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - spec.window + 1, 0)
    )
    min_positions = minimizers[window_starts].astype(np.uint32)
    is_anchor = np.zeros(len(data), bool)
    is_anchor[
        np.where(
            min_positions - window_starts < spec.shifts,
            min_positions,
            min_positions - spec.shifts,
        )
    ] = True
    anchors = np.flatnonzero(is_anchor)

    hashes = np.zeros(len(anchors), np.uint64)
    for step in (*range(0, spec.seed - 8, 8), spec.seed - 8):
        hashes = arrays.mix64(hashes + ngrams[anchors + step])
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(anchors, offsets)))
    return rows, anchors - offsets[rows], hashes


def extract_suffixes(
    texts: pa.Array, rows: np.ndarray, positions: np.ndarray, spec: WindowSpec
) -> pa.Array:
    """Return the ``window`` bytes starting at each anchor, followed by the bytes preceding the anchor."""
    data, offsets = arrays.get_string_buffers(texts)
    padded = np.insert(data, np.repeat(offsets, spec.width), PADDING_BYTE)
    lookback = spec.shifts - 1
    contexts = sliding_window_view(padded, spec.width)[
        offsets[rows] + (rows + 1) * spec.width + positions - lookback
    ]
    return arrays.to_binary_array(
        np.roll(contexts, -lookback, axis=1), np.full(len(rows), spec.width)
    )


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each partition is split three ways on the pivot's eight bytes at the current depth, and only rows equal
    to the pivot advance to the next eight. All active partitions are split in one vectorized step.
    """
    keys = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    keys = np.ascontiguousarray(keys).view(">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        rows = order[arrays.ranges(starts, sizes)]
        values = keys[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], depths], sizes)
        offsets, partitions = arrays.sizes_to_offsets(sizes)[:-1], []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[arrays.ranges(starts, counts)] = rows[mask]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = (np.concatenate(column) for column in zip(*partitions))
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's longest common prefix (LCP) with the previous row."""
    differs = np.pad(
        strings[1:] != strings[:-1], ((1, 0), (0, 1)), constant_values=True
    )
    return differs.argmax(axis=1)[: len(strings)]


def find_bucket_repeats(
    suffixes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, spec: WindowSpec
) -> Iterator[pa.RecordBatch]:
    """Yield spans that also occur in an earlier document in the bucket, plus any unresolved boundary windows.

    Suffixes with the bucket's first or last seed may also appear in adjacent buckets. Their windows that are
    not duplicates within this bucket are emitted with their bytes in the ``window`` column.
    """
    order = multikey_quicksort(suffixes)
    suffixes = suffixes[order]
    doc_ids = doc_ids[order]
    positions = positions[order]
    lcp = common_prefix_lengths(suffixes)
    seed_groups = np.cumsum(lcp < spec.seed)
    at_boundary = (seed_groups == seed_groups[0]) | (seed_groups == seed_groups[-1])

    is_new = lcp < spec.width
    context_ids = np.cumsum(is_new) - 1
    contexts = np.roll(suffixes[is_new], spec.shifts - 1, axis=1)
    first_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_new))

    starts = positions.copy()
    ends = np.zeros_like(positions)
    for shift, min_doc_ids in enumerate(
        _min_doc_ids_by_shift(contexts, lcp[is_new], first_doc_ids, spec)
    ):
        windows = contexts[:, spec.shifts - 1 - shift :][:, : spec.window]
        in_bounds = (
            (windows[:, 0] != PADDING_BYTE) & (windows[:, -1] != PADDING_BYTE)
        )[context_ids]
        is_duplicate = in_bounds & (min_doc_ids[context_ids] < doc_ids)
        starts = np.where(is_duplicate, positions - shift, starts)
        ends = np.where(is_duplicate, np.maximum(ends, starts + spec.window), ends)

        unresolved = np.flatnonzero(in_bounds & ~is_duplicate & at_boundary)
        contents = arrays.to_binary_array(
            windows[context_ids[unresolved]], np.full(len(unresolved), spec.window)
        )
        window_starts = positions[unresolved] - shift
        yield pa.record_batch(
            [doc_ids[unresolved], window_starts, window_starts + spec.window, contents],
            FINDINGS_SCHEMA,
        )

    found = np.flatnonzero(ends)
    yield pa.record_batch(
        [doc_ids[found], starts[found], ends[found], pa.nulls(len(found), pa.binary())],
        FINDINGS_SCHEMA,
    )


def _min_doc_ids_by_shift(
    contexts: np.ndarray,
    forward_lcp: np.ndarray,
    first_doc_ids: np.ndarray,
    spec: WindowSpec,
) -> Iterator[np.ndarray]:
    """For each shift, yield the lowest document ID containing the window that starts that far before each anchor.

    Contexts that match from the anchor onward are already adjacent. Those that share a seed are sorted again
    by their reversed preceding bytes to find how far they match before the anchor.
    """
    same_seed = forward_lcp >= spec.seed
    candidates = np.flatnonzero(same_seed | np.append(same_seed[1:], False))
    reversed_prefixes = contexts[candidates, : spec.shifts - 1][:, ::-1]
    order = multikey_quicksort(reversed_prefixes)
    backward_lcp = common_prefix_lengths(reversed_prefixes[order])
    sorted_candidates = candidates[order]
    for shift in range(spec.shifts):
        forward_groups = np.cumsum(forward_lcp[candidates] < spec.window - shift)[order]
        _, window_ids = np.unique(
            np.cumsum(backward_lcp < shift) << 32 | forward_groups, return_inverse=True
        )
        min_id_by_window = np.full(len(candidates), np.iinfo(np.int64).max)
        np.minimum.at(min_id_by_window, window_ids, first_doc_ids[sorted_candidates])
        min_doc_ids = first_doc_ids.copy()
        min_doc_ids[sorted_candidates] = min_id_by_window[window_ids]
        yield min_doc_ids
