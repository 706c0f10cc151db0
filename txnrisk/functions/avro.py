"""Column functions to encode and decode framed Avro: a zero magic byte, a four-byte schema id, then one flat record.

Spark's own Avro functions require a package that is not installed by default, so the few field types needed are
implemented here. Processing is vectorized per field over Arrow batches rather than done record by record.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    conv,
    length,
    lit,
    struct,
    substring,
    unix_millis,
    when,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 5
MAX_VARINT_BYTES = 10

# Valid range of a timestamp column (years 1 to 9999), in epoch milliseconds.
TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


@dataclass(frozen=True)
class Field:
    """A field in an Avro record schema.

    Attributes:
        name: the column name.
        kind: `string`, `long`, `double` or `timestamp` (a long of epoch milliseconds).
        symbols: if set, the string is encoded as an enum of these values.
        optional: whether the field is nullable, encoded as a union of null and `kind`.
        since: zero-based index into `schema_ids` of the version that added the field. Older versions read as null.
    """

    name: str
    kind: str
    symbols: tuple[str, ...] = ()
    optional: bool = False
    since: int = 0


@dataclass(frozen=True)
class RecordType:
    """A record's fields in wire order, and the ids of its schema versions from oldest to current."""

    schema_ids: tuple[int, ...]
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The record's column names."""
        return [field.name for field in self.fields]


def schema_id(payload: Column) -> Column:
    """Extract the schema id from a payload's header, or return null if the header is missing or invalid."""
    is_framed = (length(payload) >= HEADER_BYTES) & (
        substring(payload, 1, 1) == lit(b"\0")
    )
    return when(is_framed, conv(F.hex(substring(payload, 2, 4)), 16, 10).cast("long"))


def decode(payload: Column, record_type: RecordType) -> Column:
    """Decode a payload into a struct, or return null if it is not a valid record of this type."""

    def decode_batch(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        versions = schema_ids.fill_null(-1).to_numpy()
        reader = _BatchReader(payloads, np.isin(versions, record_type.schema_ids))
        field_masks = (
            np.isin(versions, record_type.schema_ids[field.since :])
            for field in record_type.fields
        )
        columns = list(map(reader.field, record_type.fields, field_masks))
        return pa.StructArray.from_arrays(
            columns, record_type.names, mask=pa.array(~reader.readable)
        )

    fields_ddl = ", ".join(f"{field.name} {field.kind}" for field in record_type.fields)
    return arrow_udf(decode_batch, f"struct<{fields_ddl}>")(payload, schema_id(payload))


def encode(record_type: RecordType) -> Column:
    """Encode the row with the current schema; return null if a required field is null or an unknown enum symbol."""
    header = pa.scalar(
        b"\0" + record_type.schema_ids[-1].to_bytes(4, "big"), pa.large_binary()
    )

    def encode_batch(records: pa.Array) -> pa.Array:
        return _concat(
            header,
            *(
                _encode_field(field, records.field(field.name))
                for field in record_type.fields
            ),
        )

    values = (
        unix_millis(f.name).alias(f.name) if f.kind == "timestamp" else f.name
        for f in record_type.fields
    )
    return arrow_udf(encode_batch, "binary")(struct(*values))


class _BatchReader:
    """Vectorized reader with one cursor per record. A record's first decoding error clears its `readable` flag."""

    def __init__(self, payloads: pa.Array, readable: np.ndarray) -> None:
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        self._bytes = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self._position = bounds[:-1]
        self._end = bounds[1:]
        self.readable = readable
        self._advance(HEADER_BYTES, readable)

    def field(self, field: Field, mask: np.ndarray) -> pa.Array:
        """Read the next field from the records selected by `mask`, returning null for the rest."""
        if field.optional:
            mask = mask & (self._long_within(0, 1, mask) == 1)
        if field.symbols:
            values = pa.array(field.symbols).take(
                self._long_within(0, len(field.symbols) - 1, mask)
            )
        elif field.kind == "string":
            values = self._string(mask)
        elif field.kind == "double":
            values = pa.array(
                self._bytes[self._advance(8, mask)[:, None] + np.arange(8)]
                .view("<f8")
                .ravel()
            )
        elif field.kind == "timestamp":
            values = pa.array(
                self._long_within(*TIMESTAMP_RANGE_MS, mask) * 1000,
                pa.timestamp("us", "UTC"),
            )
        else:
            values = pa.array(self._long(mask))
        return pc.if_else(mask, values, None)

    def _advance(self, num_bytes: np.ndarray | int, mask: np.ndarray) -> np.ndarray:
        start = self._position
        self.readable = self.readable & ~(
            mask & ((num_bytes < 0) | (num_bytes > self._end - start))
        )
        self._position = start + np.where(mask & self.readable, num_bytes, 0)
        return start

    def _long(self, mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(mask), np.uint64)
        for index in range(MAX_VARINT_BYTES):
            byte = self._bytes[self._advance(1, mask)]
            byte = np.where(mask & self.readable, byte, 0)
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            mask = byte >= 0x80
            if index == MAX_VARINT_BYTES - 1:
                self.readable = self.readable & (byte <= 1)
            elif not mask.any():
                break
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _long_within(
        self, min_value: int, max_value: int, mask: np.ndarray
    ) -> np.ndarray:
        values = self._long(mask)
        self.readable = self.readable & (min_value <= values) & (values <= max_value)
        return np.where(self.readable, values, 0)

    def _string(self, mask: np.ndarray) -> pa.Array:
        start = self._advance(self._long(mask), mask)
        # Interleave gap and string offsets so that Arrow can extract the strings from the shared buffer.
        offsets = np.append(0, np.column_stack([start, self._position]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes)]
        raw = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            np.arange(1, len(offsets), 2)
        )
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            is_valid_utf8 = _is_utf8(raw)
            self.readable = self.readable & is_valid_utf8
            return pc.if_else(is_valid_utf8, raw, None).cast(pa.string())


def _is_utf8(values: pa.Array) -> np.ndarray:
    """Return a mask of valid UTF-8 values. Arrow only validates whole arrays, so bisect to find the rare invalid ones."""
    try:
        values.cast(pa.large_string())
    except pa.ArrowInvalid:
        mid = len(values) // 2
        return (
            np.concatenate([_is_utf8(values[:mid]), _is_utf8(values[mid:])])
            if mid
            else np.zeros(1, bool)
        )
    return np.ones(len(values), bool)


def _concat(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))


def _encode_field(field: Field, values: pa.Array) -> pa.Array:
    if field.symbols:
        encoded = _encode_longs(
            pc.index_in(values, pa.array(field.symbols, values.type))
        )
    elif field.kind == "string":
        encoded = _concat(
            _encode_longs(pc.binary_length(values)), values.cast(pa.large_binary())
        )
    elif field.kind == "double":
        encoded = values.view(pa.binary(8)).cast(pa.large_binary())
    else:
        encoded = _encode_longs(values)
    return (
        _concat(_encode_longs(values.is_valid()), encoded.fill_null(b""))
        if field.optional
        else encoded
    )


def _encode_longs(values: pa.Array) -> pa.Array:
    numbers = values.cast(pa.int64()).fill_null(0).to_numpy()
    zigzag = ((numbers << 1) ^ (numbers >> 63)).astype(np.uint64)
    remaining_bits = zigzag[:, None] >> np.arange(
        0, 7 * MAX_VARINT_BYTES, 7, dtype=np.uint64
    )
    varint_bytes = np.where(
        remaining_bits > 0x7F, remaining_bits | 0x80, remaining_bits
    ).astype(np.uint8)
    write_mask = (remaining_bits > 0) | (np.arange(MAX_VARINT_BYTES) == 0)
    offsets = np.append(0, write_mask.sum(axis=1).cumsum())
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(varint_bytes[write_mask])]
    return pc.if_else(
        values.is_valid(),
        pa.Array.from_buffers(pa.large_binary(), len(values), buffers),
        None,
    )
