"""Single-record Avro encoder for flat items, independent of the library's implementation."""

import struct

from tillstream.schemas import FLAT_ITEM_SCHEMA


def encode_varint(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = []
    while zigzag > 127:
        encoded.append(zigzag % 128 + 128)
        zigzag //= 128
    return bytes([*encoded, zigzag])


def encode_avro_item(**fields) -> bytes:
    return b"".join(_encode_field(fields.get(name)) for name in FLAT_ITEM_SCHEMA.names)


def _encode_field(value) -> bytes:
    if value is None:
        return b"\x02"
    if isinstance(value, str):
        return b"\x00" + encode_varint(len(value.encode())) + value.encode()
    return b"\x00" + (
        struct.pack("<d", value) if isinstance(value, float) else encode_varint(value)
    )
