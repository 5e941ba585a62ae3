"""Shuffle billions of small records, such as n-grams, as compressed columnar packets.

Storing an n-gram as a Spark row costs several times its size and about a microsecond. Each task
therefore packs all records for one recipient into a single row, and Spark groups by recipient.
"""

import io
import math
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from groundstop.llm.arrays import Ragged, is_run_start
from groundstop.llm.frames import map_groups, to_arrow_table

PACKET_SCHEMA = pa.schema(
    {"to": pa.int64(), "sender": pa.int64(), "payload": pa.binary()}
)
FAN_OUT = 256

Field = np.ndarray | Ragged

# Array header: dtype, byte plane count, length and minimum value. Plane header: compressed size.
_ARRAY_HEADER, _PLANE_HEADER = "<cBIQ", "<I"

# Field encodings: plain (one array), ragged (values and row sizes), sparse (nonzeros and a mask).
_PLAIN, _RAGGED, _SPARSE = b"p", b"r", b"s"


def pack(fields: Sequence[Field]) -> bytes:
    """Serialize each array as its minimum plus compressed byte planes of the offsets from it."""
    buffer = io.BytesIO()
    compressor = zstandard.ZstdCompressor(level=1)
    for field in fields:
        encoding, *arrays = _as_arrays(field)
        buffer.write(encoding)
        for array in arrays:
            bits = array.view(f"u{array.itemsize}")
            min_value, max_value = (
                (int(bits.min()), int(bits.max())) if len(bits) else (0, 0)
            )
            num_planes = math.ceil((max_value - min_value).bit_length() / 8)
            header = (array.dtype.char.encode(), num_planes, len(array), min_value)
            buffer.write(struct.pack(_ARRAY_HEADER, *header))
            offset_bytes = (bits - min_value).view(np.uint8) if num_planes else None
            for plane in range(num_planes):
                compressed = compressor.compress(
                    np.ascontiguousarray(offset_bytes[plane :: array.itemsize])
                )
                buffer.write(struct.pack(_PLANE_HEADER, len(compressed)) + compressed)
    return buffer.getvalue()


def unpack(payload: bytes) -> list[Field]:
    """Deserialize the arrays in a payload produced by ``pack``."""
    buffer = io.BytesIO(payload)
    decompressor = zstandard.ZstdDecompressor()

    def read_header(fmt: str) -> tuple:
        return struct.unpack(fmt, buffer.read(struct.calcsize(fmt)))

    def read_array() -> np.ndarray:
        type_code, num_planes, length, min_value = read_header(_ARRAY_HEADER)
        dtype = np.dtype(type_code.decode())
        bits = np.zeros(length, f"u{dtype.itemsize}")
        for plane in range(num_planes):
            (size,) = read_header(_PLANE_HEADER)
            data = decompressor.decompress(buffer.read(size))
            bits.view(np.uint8)[plane :: dtype.itemsize] = np.frombuffer(data, np.uint8)
        bits += min_value
        return bits.view(dtype)

    fields: list[Field] = []
    while encoding := buffer.read(1):
        values = read_array()
        if encoding == _SPARSE:
            values = _restore_zeros(values, read_array())
        fields.append(
            Ragged.of_sizes(values, read_array()) if encoding == _RAGGED else values
        )
    return fields


def _as_arrays(field: Field) -> tuple:
    """Return a field's encoding and arrays. Floats are sparse to avoid storing zeros in every plane."""
    if isinstance(field, Ragged):
        return _RAGGED, field.values, field.sizes
    if field.dtype.kind == "f":
        is_nonzero = field.view(f"u{field.itemsize}") != 0
        return _SPARSE, field.compress(is_nonzero), is_nonzero
    return _PLAIN, field


def _restore_zeros(values: np.ndarray, is_nonzero: np.ndarray) -> np.ndarray:
    dense = np.zeros(len(is_nonzero), values.dtype)
    dense[np.flatnonzero(is_nonzero)] = values
    return dense


def pack_single_packet(owner: int, fields: Sequence[Field]) -> pa.Table:
    """Pack arrays, such as a table shard, into one row with ``owner`` as sender and recipient."""
    return to_arrow_table(PACKET_SCHEMA, [owner], [owner], [pack(fields)])


def unpack_single_packet(packet: pa.Table) -> list[Field]:
    """Unpack the arrays in a row produced by ``pack_single_packet``."""
    return unpack(packet["payload"][0].as_py())


@dataclass(frozen=True)
class Post:
    """Routes records between senders and recipients with IDs in ``range(parties)``.

    Above ``FAN_OUT`` endpoints, a packet for each sender-recipient pair would be nearly empty.
    Records are instead batched by recipient range and regrouped in an additional shuffle, so the
    row count grows linearly with the data rather than quadratically.
    """

    parties: int
    strides: tuple[int, ...]

    @classmethod
    def among(cls, num_endpoints: int) -> "Post":
        hops = max(1, math.ceil(math.log(num_endpoints, FAN_OUT)))
        fan_out = math.ceil(num_endpoints ** (1 / hops))
        return cls(num_endpoints, tuple(fan_out**hop for hop in reversed(range(hops))))

    def send(self, sender: int, recipients: np.ndarray, *fields: Field) -> pa.Table:
        """Build the first-hop packets that route each record to its recipient."""
        return _forward(
            self.strides[0],
            recipients,
            np.broadcast_to(np.int64(sender), len(recipients)),
            *fields,
        )

    def route(self, packets: DataFrame) -> DataFrame:
        """Shuffle packets through the remaining hops until ``to`` is the final recipient."""
        for stride in self.strides[1:]:
            packets = map_groups(
                packets.groupBy("to"), partial(_relay, stride), PACKET_SCHEMA
            )
        return packets

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Route packets and group them by recipient."""
        return self.route(packets).groupBy("to")


def receive(packets: pa.Table) -> list[Field]:
    """Unpack packets into sender IDs followed by record fields, ordered by sender, then send order."""
    _, *fields = _unpack_packets(packets.sort_by("sender"))
    return _sort_fields(fields[0], fields)


def _unpack_packets(packets: pa.Table) -> list[Field]:
    unpacked = [unpack(payload.as_py()) for payload in packets["payload"]]
    fields = []
    while unpacked[0]:
        chunks = [packet_fields.pop(0) for packet_fields in unpacked]
        fields.append(
            (Ragged if isinstance(chunks[0], Ragged) else np).concatenate(chunks)
        )
    return fields


def _sort_fields(keys: np.ndarray, fields: list[Field]) -> list[Field]:
    if (keys[1:] >= keys[:-1]).all():
        return fields
    sort_idx = np.argsort(keys, kind="stable")
    return [field[sort_idx] for field in fields]


def _relay(stride: int, _: int, packets: pa.Table) -> pa.Table:
    return _forward(stride, *_unpack_packets(packets))


def _forward(
    stride: int, recipients: np.ndarray, senders: np.ndarray, *fields: Field
) -> pa.Table:
    next_hops = (
        recipients
        if stride == 1
        else recipients - recipients % stride + senders % stride
    )
    next_hops, *fields = _sort_fields(
        next_hops, [next_hops, recipients, senders, *fields]
    )
    run_starts = np.flatnonzero(is_run_start(next_hops))
    row_slices = map(slice, run_starts, [*run_starts[1:], len(next_hops)])
    payloads = [pack([field[rows] for field in fields]) for rows in row_slices]
    return to_arrow_table(
        PACKET_SCHEMA, next_hops[run_starts], fields[1][run_starts], payloads
    )
