"""Helpers for ragged arrays: values stored in contiguous groups, such as the words of several texts.

``offsets`` has one more entry than there are groups: group ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to 0."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed, collision-free 64-bit hash of each integer."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes, indexed by start position."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return combined


def window_ids(
    ids: np.ndarray, starts: np.ndarray, width: int, scope: np.ndarray | None = None
) -> np.ndarray:
    """Assign dense ids to the windows at ``starts``. Two windows share an id iff their contents and ``scope`` match."""
    n_ids = int(ids.max(initial=0)) + 1
    keys = np.zeros(len(starts), np.int64) if scope is None else scope.astype(np.int64)
    for offset in range(width):
        if (int(keys.max(initial=0)) + 1) * n_ids >= 2**63:
            keys = _dictionary_encode(keys)
        keys = keys * n_ids + ids[starts + offset]
    return _dictionary_encode(keys)


def deduplicate_groups(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's index into the distinct groups, followed by the distinct groups' values and offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    _, byte_offsets, data = encoded.dictionary.buffers()
    distinct_offsets = (
        np.frombuffer(byte_offsets, np.int64, len(encoded.dictionary) + 1)
        // values.itemsize
    )
    return (
        encoded.indices.to_numpy(),
        np.frombuffer(data, values.dtype, distinct_offsets[-1]),
        distinct_offsets,
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Binary search the sorted ``keys`` and return the value for each query key, or ``default`` if it is missing."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    positions = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], default)


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
