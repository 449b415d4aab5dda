"""A hand-written protobuf codec for export payloads, independent of the library's decoder."""

from typing import NamedTuple

_VARINT, _FIXED_64, _BYTES, _FIXED_32 = 0, 1, 2, 5


class Review(NamedTuple):
    id: int = 0
    cid: int = 0
    usn: int = 0
    button_chosen: int = 0
    new_interval: int = 0
    last_interval: int = 0
    ease_factor: int = 0
    taken_millis: int = 0
    review_kind: int = 0


class Card(NamedTuple):
    id: int = 0
    note_id: int = 0
    deck_id: int = 0


class DeckWithPreset(NamedTuple):
    id: int = 0
    parent_id: int = 0
    preset_id: int = 0


class Export(NamedTuple):
    revlogs: list[Review]
    cards: list[Card]
    decks: list[DeckWithPreset]
    next_day_at: int


def encode(export: Export) -> bytes:
    """Serialize an export, omitting zero-valued fields as proto3 writers do."""
    payload = b""
    for field_number, entries in enumerate(export[:3], start=1):
        for entry in entries:
            body = b"".join(
                _encode_varint_field(n, value) for n, value in enumerate(entry, start=1)
            )
            payload += (
                _encode_varint(field_number << 3 | _BYTES)
                + _encode_varint(len(body))
                + body
            )
    return payload + _encode_varint_field(4, export.next_day_at)


def decode(payload: bytes | None) -> Export | None:
    """Deserialize an export, returning None if the payload is missing or malformed."""
    if payload is None:
        return None
    try:
        fields = list(_fields(payload))
        repeated_fields = [
            [
                _decode_message(message_type, v)
                for n, v in fields
                if n == field_number and isinstance(v, bytes)
            ]
            for field_number, message_type in enumerate(
                (Review, Card, DeckWithPreset), start=1
            )
        ]
    except (IndexError, KeyError):
        return None
    return Export(*repeated_fields, _get_varint_fields(fields).get(4, 0))


def _encode_varint(value: int) -> bytes:
    value &= 2**64 - 1
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value) if value else b""


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for byte_index in range(10):
        value |= (data[offset + byte_index] & 127) << 7 * byte_index
        if data[offset + byte_index] < 128:
            return value, offset + byte_index + 1
    raise IndexError("overlong number")


def _fields(data: bytes):
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if field_number == 0:
            raise KeyError("field 0")
        if wire_type == _VARINT:
            value, offset = _read_varint(data, offset)
            yield field_number, value - 2**64 * (value >= 2**63)
        elif wire_type == _BYTES:
            size, start = _read_varint(data, offset)
            offset = start + size
            yield field_number, data[start:offset]
        else:
            offset += {_FIXED_64: 8, _FIXED_32: 4}[wire_type]
    if offset > len(data):
        raise IndexError("cut off")


def _get_varint_fields(fields) -> dict[int, int]:
    return {
        field_number: value for field_number, value in fields if isinstance(value, int)
    }


def _decode_message(message_type, body: bytes):
    values = _get_varint_fields(_fields(body))
    return message_type(
        *(values.get(n, 0) for n in range(1, len(message_type._fields) + 1))
    )
