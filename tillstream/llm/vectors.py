"""NumPy and Arrow helpers for vectorized code that runs on the executors.

Ragged arrays are represented as a flat array of values and an array with the size of each list.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, batch_bytes: int = 1 << 20
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on whole texts, about ``batch_bytes`` at a time."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = slices(pc.binary_length(texts).to_numpy(), batch_bytes)
        results = pa.concat_arrays([func(texts[batch]) for batch in batches])
        # Workers outlive their tasks, so release the unused memory that Arrow's allocator retains.
        pa.default_memory_pool().release_unused()
        return results

    # Otherwise Catalyst may copy the UDF call into a filter and evaluate it twice.
    return text_udf.asNondeterministic()


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``sizes`` into contiguous slices that sum to at most ``limit`` plus their last size."""
    starts = np.flatnonzero(run_start_mask(offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_text_bytes(texts: pa.Array, prefix: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each preceded by ``prefix``, and return the bytes and offsets."""
    parts = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), prefix)
    bounds = offsets(pc.binary_length(parts).to_numpy())
    return np.frombuffer(parts.buffers()[2], np.uint8, bounds[-1]), bounds


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash, to uint64 values."""
    values = values + HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's words, split on ASCII whitespace, ignoring ASCII case."""
    data, bounds = concat_text_bytes(pc.ascii_lower(texts), b" ")
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    edges = np.flatnonzero(np.diff(in_word, append=False)) + 1
    starts = edges[::2].copy()
    lengths = edges[1::2] - starts

    windows = eight_byte_windows(data)
    first_chunk = windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.view(np.uint64) * HASH_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            windows[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def sorted_unique_per_list(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order. ``values`` is sorted in place."""
    bounds = offsets(sizes)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[bounds[:-1][sizes > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices], np.diff(np.searchsorted(unique_indices, bounds))


def compute_set_digests(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return an order-independent 16-byte digest for each set of hashes."""
    sums = np.zeros((len(sizes), 2), np.uint64)
    starts = offsets(sizes)[:-1][sizes > 0]
    sums[sizes > 0, 0] = np.add.reduceat(values, starts)
    sums[sizes > 0, 1] = np.add.reduceat(mix64(values), starts)
    digests = pa.Array.from_buffers(
        pa.binary(16), len(sizes), [None, pa.py_buffer(sums)]
    )
    return digests.cast(pa.binary())
