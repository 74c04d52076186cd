"""Vectorized Avro binary encoding and decoding for Arrow batches.

Each step processes one field across all records in the batch with array operations, so no Python
code runs per record. This module runs on executors and therefore imports nothing from the package.
"""

from collections.abc import Collection, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FIXED_WIDTH = {
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
    "boolean": np.dtype("u1"),
}
_DECIMAL_BYTES = 16


class Field(NamedTuple):
    """An Avro record field. ``null_branch`` is the union index of null, or None if not nullable."""

    name: str
    kind: str
    null_branch: int | None
    precision: int = 0
    scale: int = 0


def decode(
    payloads: pa.Array, fields: Sequence[Field], selected_names: Collection[str]
) -> pa.StructArray:
    """Decode the selected fields of each payload into a struct.

    The struct is null if the payload does not start with a complete, valid record. Strings are
    returned as bytes, since a corrupt one may not be valid UTF-8. Dates and timestamps are
    returned as their underlying integers.
    """
    cursor = _Cursor(payloads)
    columns = {}
    for field in fields:
        present_mask = cursor.intact.copy()
        if field.null_branch is not None:
            branch = cursor.integers(present_mask, bits=32)
            cursor.intact &= (branch == 0) | (branch == 1)
            present_mask = cursor.intact & (branch != field.null_branch)
        if field.kind == "decimal":
            values = cursor.decimals(present_mask, field.precision, field.scale)
            if field.name in selected_names:
                columns[field.name] = values
            continue
        if field.kind in ("string", "bytes"):
            sizes = cursor.integers(present_mask, bits=64)
            starts = cursor.skip(sizes)
            if field.name in selected_names:
                columns[field.name] = cursor.slices(starts, present_mask)
            continue
        if field.kind in _FIXED_WIDTH:
            values = cursor.fixed(present_mask, _FIXED_WIDTH[field.kind])
        elif field.kind in ("int", "date"):
            values = cursor.integers(present_mask, bits=32).astype(np.int32)
        else:
            values = cursor.integers(present_mask, bits=64)
        if field.kind == "boolean":
            cursor.intact &= values <= 1
            values = values == 1
        if field.name in selected_names:
            columns[field.name] = pa.array(values, mask=~present_mask)
    malformed_mask = pa.array(~cursor.intact)
    return pa.StructArray.from_arrays(
        list(columns.values()), list(columns), mask=malformed_mask
    )


def encode(records: pa.StructArray, fields: Sequence[Field]) -> pa.Array:
    """Encode each struct as an Avro binary record, without a header or schema ID."""
    encoded_parts = []
    for field, column in zip(fields, records.flatten(), strict=True):
        null_mask = column.is_null().to_numpy(zero_copy_only=False)
        if field.null_branch is not None:
            branch = np.where(null_mask, field.null_branch, 1 - field.null_branch)
            encoded_parts.append(_encode_varints(branch, np.zeros_like(null_mask)))
        elif null_mask.any():
            raise ValueError(f"field {field.name} may not be null")
        if field.kind == "decimal":
            column = _encode_decimal_bytes(column, null_mask)
        elif field.kind == "boolean":
            column = column.cast(pa.uint8())
        if field.kind in ("string", "bytes", "decimal"):
            content = column.cast(pa.binary()).fill_null(b"")
            encoded_parts += [
                _encode_varints(pc.binary_length(content).to_numpy(), null_mask),
                content,
            ]
        elif field.kind in _FIXED_WIDTH:
            dtype = _FIXED_WIDTH[field.kind]
            raw_bytes = column.fill_null(0).to_numpy().astype(dtype).view(np.uint8)
            encoded_parts.append(
                _pack_binary_array(
                    raw_bytes.reshape(-1, dtype.itemsize), ~null_mask * dtype.itemsize
                )
            )
        else:
            encoded_parts.append(
                _encode_varints(column.fill_null(0).to_numpy(), null_mask)
            )
    return pc.binary_join_element_wise(*encoded_parts, b"")


class _Cursor:
    """Tracks the read offset and validity of each payload in a batch."""

    def __init__(self, payloads: pa.Array):
        self.intact = payloads.is_valid().to_numpy(zero_copy_only=False)
        payloads = payloads.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = payloads.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(payloads) + 1, payloads.offset * 8
        )
        self.content = data_buffer or pa.py_buffer(b"")
        self.octets = np.frombuffer(self.content, np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]

    def integers(self, present_mask: np.ndarray, bits: int) -> np.ndarray:
        """Read a zigzag varint from each row in ``present_mask``, returning 0 for other rows."""
        zigzag = np.zeros(len(self.at), np.uint64)
        active_rows = np.flatnonzero(present_mask)
        for shift in range(0, bits, 7):
            has_more = self.at[active_rows] < self.end[active_rows]
            self.intact[active_rows[~has_more]] = False
            active_rows = active_rows[has_more]
            byte = self.octets[self.at[active_rows]]
            self.at[active_rows] += 1
            zigzag[active_rows] |= (byte & 0x7F).astype(np.uint64) << shift
            active_rows = active_rows[byte >= 0x80]
        self.intact[active_rows] = False
        self.intact &= zigzag <= 2**bits - 1
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def skip(self, sizes: np.ndarray) -> np.ndarray:
        """Advance by ``sizes`` bytes where in bounds, and return the previous offsets."""
        self.intact &= (sizes >= 0) & (sizes <= self.end - self.at)
        starts, self.at = self.at, self.at + sizes * self.intact
        return starts

    def fixed(self, present_mask: np.ndarray, layout: np.dtype) -> np.ndarray:
        starts = self.skip(present_mask * layout.itemsize)
        read_mask = present_mask & self.intact
        values = np.zeros(len(starts), layout)
        positions = starts[read_mask, None] + np.arange(layout.itemsize)
        values[read_mask] = self.octets[positions].view(layout).ravel()
        return values

    def decimals(
        self, present_mask: np.ndarray, precision: int, scale: int
    ) -> pa.Array:
        """Read big-endian two's complement decimals. Precision overflow invalidates the payload."""
        sizes = self.integers(present_mask, bits=64)
        starts = self.skip(sizes)
        self.intact &= ~present_mask | ((sizes > 0) & (sizes <= _DECIMAL_BYTES))
        read_mask = present_mask & self.intact
        starts = starts[read_mask, None]
        sizes = sizes[read_mask, None]
        byte_index = np.arange(_DECIMAL_BYTES)
        little_endian = self.octets[starts + np.maximum(sizes - 1 - byte_index, 0)]
        sign_extended = np.zeros((len(read_mask), _DECIMAL_BYTES), np.uint8)
        sign_extended[read_mask] = np.where(
            byte_index < sizes, little_endian, (little_endian >> 7) * 0xFF
        )

        def to_arrow(data_type: pa.DataType) -> pa.Array:
            return pa.Array.from_buffers(
                data_type, len(read_mask), [None, pa.py_buffer(sign_extended)]
            )

        unscaled = to_arrow(pa.decimal128(38, 0))
        max_unscaled = 10**precision - 1
        overflow_mask = pc.or_(
            pc.greater(unscaled, Decimal(max_unscaled)),
            pc.less(unscaled, Decimal(-max_unscaled)),
        )
        self.intact &= ~overflow_mask.to_numpy(zero_copy_only=False)
        return pc.if_else(
            read_mask & self.intact, to_arrow(pa.decimal128(precision, scale)), None
        )

    def slices(self, starts: np.ndarray, present_mask: np.ndarray) -> pa.Array:
        """Return the bytes between ``starts`` and the current read offsets."""
        # View the buffer as an array of alternating slices and gaps, then take the even elements.
        offsets = np.append(np.column_stack([starts, self.at]), len(self.octets))
        buffers = [None, pa.py_buffer(offsets), self.content]
        interleaved = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        slice_indices = pa.array(np.arange(0, len(interleaved), 2), mask=~present_mask)
        return interleaved.take(slice_indices).cast(pa.binary())


def _encode_decimal_bytes(decimals: pa.Array, null_mask: np.ndarray) -> pa.Array:
    """Encode unscaled values as big-endian two's complement, dropping redundant sign bytes."""
    raw_bytes = np.frombuffer(decimals.buffers()[1], np.uint8)[
        decimals.offset * _DECIMAL_BYTES :
    ]
    little_endian = raw_bytes[: len(decimals) * _DECIMAL_BYTES].reshape(
        -1, _DECIMAL_BYTES
    )
    byte_index = np.arange(_DECIMAL_BYTES)
    is_significant = little_endian[:, 1:] != (little_endian[:, :-1] >> 7) * 0xFF
    msb_index = (is_significant * byte_index[1:]).max(axis=1, keepdims=True)
    big_endian = np.take_along_axis(
        little_endian, np.maximum(msb_index - byte_index, 0), axis=1
    )
    return _pack_binary_array(big_endian, ~null_mask * (msb_index[:, 0] + 1))


def _encode_varints(values: np.ndarray, null_mask: np.ndarray) -> pa.Array:
    values = values.astype(np.int64)
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifts = np.arange(
        0, max(int(zigzag.max(initial=0)).bit_length(), 1), 7, dtype=np.uint64
    )
    shifted = zigzag[:, None] >> shifts
    continuation_bits = shifted >= 0x80
    byte_matrix = (shifted & 0x7F).astype(np.uint8) | (
        continuation_bits.astype(np.uint8) << 7
    )
    return _pack_binary_array(
        byte_matrix, ~null_mask * (continuation_bits.sum(axis=1) + 1)
    )


def _pack_binary_array(byte_matrix: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary array from the first ``sizes[i]`` bytes of each row ``byte_matrix[i]``."""
    content = byte_matrix[np.arange(byte_matrix.shape[1]) < sizes[:, None]]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
