"""TFRecord shards of training records through Spark's Python data source API.

Each record is a ``tf.train.Example`` with three bytes-list features: ``item_id``,
``tags`` (one value per tag) and ``content``. Framing follows the TFRecord format:
little-endian length, masked CRC-32C of the length, payload, masked CRC-32C of
the payload.

Writing: every task writes its partition to a temporary file named after the task
attempt; the job commit, run once on the Spark driver, renames the files of the
successful attempts to ``part-<partition>.tfrecord`` and removes the job's
temporary folder. Retried or failed attempts therefore never leave a visible
duplicate or partial shard. Reading: one input partition per shard, streamed
record by record into Arrow batches.

Files are read and written through PyArrow's file systems, so the path may be
local, ``s3://``, ``gs://`` or ``hdfs://`` (the latter needs libhdfs on the workers).

Usage::

    register(spark)
    df.write.format("tfrecord").mode("append").save(path)
    spark.read.format("tfrecord").load(path)
"""

from __future__ import annotations

import struct
import sys
import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

SCHEMA = "item_id string, tags array<string>, content binary"
SHARD_PREFIX = "part-"
SHARD_SUFFIX = ".tfrecord"
# Records per Arrow batch when reading.
BATCH = 1024

# CRC-32C (Castagnoli) lookup table for the reflected polynomial 0x82F63B78.
_CRC_TABLE = []
for _i in range(256):
    _c = _i
    for _ in range(8):
        _c = (_c >> 1) ^ 0x82F63B78 if _c & 1 else _c >> 1
    _CRC_TABLE.append(_c)


def _crc_bytes(crc: int, data) -> int:
    """Advance a CRC-32C register over ``data``, one byte at a time."""
    table = _CRC_TABLE
    for b in data:
        crc = table[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc


# Payloads are checksummed many at a time. The register update is linear over GF(2), so
# each payload is cut into CHUNK-byte pieces whose registers (started from 0) are computed
# side by side in NumPy lanes, then folded: reg = shift(reg) ^ piece, where shift advances
# a register over CHUNK zero bytes (a linear map kept as four 256-entry tables).
CHUNK = 1024
# Bytes of payload that are gathered before they are checksummed together.
GATHERED = 16 << 20
_SHIFT_TABLES = None


def _lanes(regs, columns):
    import numpy as np

    table = np.asarray(_CRC_TABLE, dtype=np.uint32)
    for column in columns:
        regs = table[(regs ^ column) & 0xFF] ^ (regs >> 8)
    return regs


def _shift_tables():
    global _SHIFT_TABLES
    if _SHIFT_TABLES is None:
        import numpy as np

        starts = np.array([b << (8 * k) for k in range(4) for b in range(256)], dtype=np.uint32)
        zero = np.zeros(starts.shape, dtype=np.uint32)
        shifted = _lanes(starts, (zero for _ in range(CHUNK)))
        _SHIFT_TABLES = [shifted[256 * k:256 * (k + 1)].tolist() for k in range(4)]
    return _SHIFT_TABLES


def checksums(payloads: list[bytes]) -> list[int]:
    """The CRC-32C of each payload."""
    import numpy as np

    pieces = [max(1, -(-len(p) // CHUNK)) for p in payloads]
    lanes = np.zeros((sum(pieces), CHUNK), dtype=np.uint8)
    flat, end = lanes.reshape(-1), 0
    for payload, count in zip(payloads, pieces):
        end += count * CHUNK
        start = end - len(payload)  # zeros in front leave an empty register empty
        flat[start:end] = np.frombuffer(payload, dtype=np.uint8)
        flat[start:min(start + 4, end)] ^= 0xFF  # a full register at the start
    columns = np.asfortranarray(lanes)
    regs = iter(_lanes(np.zeros(len(lanes), dtype=np.uint32),
                       (columns[:, j] for j in range(CHUNK))).tolist())
    t0, t1, t2, t3 = _shift_tables()
    found = []
    for payload, count in zip(payloads, pieces):
        crc = next(regs)
        for _ in range(count - 1):
            crc = (t0[crc & 0xFF] ^ t1[(crc >> 8) & 0xFF] ^ t2[(crc >> 16) & 0xFF]
                   ^ t3[crc >> 24]) ^ next(regs)
        unused = 0xFFFFFFFF >> 8 * min(len(payload), 4)
        found.append(crc ^ unused ^ 0xFFFFFFFF)
    return found


def _masked(crc: int) -> bytes:
    return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF)


def _header(length: int) -> bytes:
    """The eight bytes of a record's length and their checksum."""
    size = struct.pack("<Q", length)
    return size + _masked(_crc_bytes(0xFFFFFFFF, size) ^ 0xFFFFFFFF)


def _gathered(payloads):
    """Lists of consecutive items of up to BATCH records and about GATHERED bytes."""
    held, total = [], 0
    for payload in payloads:
        held.append(payload)
        total += len(payload)
        if len(held) >= BATCH or total >= GATHERED:
            yield held
            held, total = [], 0
    if held:
        yield held


def frames(payloads):
    """Yield each payload as a framed record."""
    for group in _gathered(payloads):
        for payload, crc in zip(group, checksums(group)):
            yield _header(len(payload)) + payload + _masked(crc)


def _unchecked_records(stream):
    """Yield each payload followed by its stored checksum."""
    while True:
        header = stream.read(12)
        if not header:
            return
        if len(header) < 12:
            raise ValueError("truncated TFRecord header")
        (length,) = struct.unpack("<Q", header[:8])
        if header != _header(length):
            raise ValueError("corrupt TFRecord length")
        body = stream.read(length + 4)
        if len(body) != length + 4:
            raise ValueError("truncated TFRecord payload")
        yield body


def read_records(stream):
    """Yield payloads from a binary stream, checking both checksums of every record."""
    for group in _gathered(_unchecked_records(stream)):
        payloads = [body[:-4] for body in group]
        for payload, body, crc in zip(payloads, group, checksums(payloads)):
            if body[-4:] != _masked(crc):
                raise ValueError("corrupt TFRecord payload")
            yield payload


def unframe(data: bytes):
    """Yield the payloads of an in-memory run of records."""
    import io

    yield from read_records(io.BytesIO(data))


# ---- protocol buffer wire format for Example / Features / Feature / BytesList ----

def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        byte = n & 0x7F
        n >>= 7
        if n:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _field(number: int, data: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def encode_example(item_id: str, tags: list[str], content: bytes) -> bytes:
    features = [
        ("item_id", [item_id.encode()]),
        ("tags", [t.encode() for t in tags]),
        ("content", [bytes(content)]),
    ]
    entries = b""
    for key, values in features:
        bytes_list = b"".join(_field(1, v) for v in values)
        feature = _field(1, bytes_list)
        entries += _field(1, _field(1, key.encode()) + _field(2, feature))
    return _field(1, entries)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = value = 0
    while True:
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << shift
        if not b & 0x80:
            return value, pos
        shift += 7


def _fields(buf: bytes):
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        if key & 7 != 2:
            raise ValueError("unexpected wire type")
        length, pos = _read_varint(buf, pos)
        yield key >> 3, buf[pos:pos + length]
        pos += length


def decode_example(payload: bytes) -> dict[str, list[bytes]]:
    out: dict[str, list[bytes]] = {}
    for _, features in _fields(payload):
        for _, entry in _fields(features):
            key, values = None, []
            for num, data in _fields(entry):
                if num == 1:
                    key = data.decode()
                elif num == 2:
                    for _, bytes_list in _fields(data):
                        values.extend(v for _, v in _fields(bytes_list))
            out[key] = values
    return out


# ---- data source ---------------------------------------------------------------

def _fs(path: str):
    """(filesystem, path inside it) for a URI or an absolute local path."""
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


@dataclass
class ShardWritten(WriterCommitMessage):
    temp_path: str
    final_name: str
    records: int


class _Shard(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class TFRecordReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        from pyarrow import fs

        filesystem, base = _fs(self.path)
        infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
        names = sorted(
            i.path for i in infos
            if i.type == fs.FileType.File
            and i.base_name.startswith(SHARD_PREFIX) and i.base_name.endswith(SHARD_SUFFIX)
        )
        return [_Shard(n) for n in names]

    def read(self, partition):
        """Stream one shard and yield Arrow record batches of up to BATCH rows."""
        if partition is None:  # Spark still asks once where there is no shard
            return
        import pyarrow as pa

        schema = pa.schema(
            [("item_id", pa.string()), ("tags", pa.list_(pa.string())), ("content", pa.binary())]
        )
        filesystem, _ = _fs(self.path)
        ids, tags, content = [], [], []
        with filesystem.open_input_stream(partition.path) as f:
            for payload in read_records(f):
                ex = decode_example(payload)
                ids.append(ex["item_id"][0].decode())
                tags.append([t.decode() for t in ex.get("tags", [])])
                content.append(ex["content"][0])
                if len(ids) >= BATCH:
                    yield pa.RecordBatch.from_arrays([ids, tags, content], schema=schema)
                    ids, tags, content = [], [], []
        if ids:
            yield pa.RecordBatch.from_arrays([ids, tags, content], schema=schema)


class TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.job = uuid.uuid4().hex
        self.temp_dir = _join(path, f"_temporary-{self.job}")

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        filesystem, _ = _fs(self.path)
        filesystem.create_dir(_fs(self.temp_dir)[1], recursive=True)
        temp = _join(self.temp_dir, f"{part:05d}-{attempt}-{uuid.uuid4().hex[:8]}{SHARD_SUFFIX}")
        count = 0
        with filesystem.open_output_stream(_fs(temp)[1]) as out:
            for batch in iterator:
                ids = batch.column("item_id").to_pylist()
                tags = batch.column("tags").to_pylist()
                content = batch.column("content").to_pylist()
                examples = (
                    encode_example(item_id, item_tags or [], data)
                    for item_id, item_tags, data in zip(ids, tags, content)
                )
                for record in frames(examples):
                    out.write(record)
                count += len(ids)
        return ShardWritten(temp, f"{SHARD_PREFIX}{part:05d}{SHARD_SUFFIX}", count)

    def commit(self, messages):
        filesystem, _ = _fs(self.path)
        for m in messages:
            filesystem.move(_fs(m.temp_path)[1], _fs(_join(self.path, m.final_name))[1])
        filesystem.delete_dir(_fs(self.temp_dir)[1])

    def abort(self, messages):
        filesystem, _ = _fs(self.path)
        from pyarrow import fs

        if filesystem.get_file_info(_fs(self.temp_dir)[1]).type != fs.FileType.NotFound:
            filesystem.delete_dir(_fs(self.temp_dir)[1])


class TFRecordDataSource(DataSource):
    """``format("tfrecord")``: training records as TFRecord shards."""

    @classmethod
    def name(cls):
        return "tfrecord"

    def schema(self):
        return SCHEMA

    def _path(self) -> str:
        path = self.options.get("path")
        if not path:
            raise ValueError("a path is required")
        return path

    def reader(self, schema):
        return TFRecordReader(self._path())

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("write new shards into an empty folder (mode 'append')")
        from pyarrow import fs

        path = self._path()
        filesystem, base = _fs(path)
        existing = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
        if any(i.base_name.startswith(SHARD_PREFIX) for i in existing):
            raise ValueError(f"{path} already holds shards")
        return TFRecordWriter(path)


def register(spark) -> None:
    """Register ``format("tfrecord")`` with the session.

    This module uses only the standard library, PySpark, PyArrow and NumPy, so it is
    shipped to the Python workers by value and needs no installation there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TFRecordDataSource)
