"""Messages between blocks of documents and tables split by hash.

Sorted hashes travel as Golomb-Rice coded gaps, a whole run in one row, so
Spark's shuffle moves a few large values instead of a row per hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: ``kind`` says what a row holds, ``block`` which documents it belongs to, ``part`` which table.
MESSAGE = "kind string, block long, part int, keys binary, data binary"


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct integers as gaps: the quotients by a power of two
    in unary, then the remainders in binary."""
    gaps = np.diff(values, prepend=0)
    width = max(0, int(np.log2(max(1.0, gaps.mean())))) if len(gaps) else 0
    stops = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(int(stops[-1]) if len(stops) else 0, np.uint8)
    unary[stops - 1] = 1
    rests = (gaps[:, None] >> np.arange(width)) & 1
    head = np.array([len(values), width, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rests.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    n, width, unary_bits = np.frombuffer(code, "<i8", 3)
    body = np.frombuffer(code, np.uint8, offset=24)
    cut = -(-int(unary_bits) // 8)
    stops = np.flatnonzero(np.unpackbits(body[:cut], count=int(unary_bits)))
    quotients = np.diff(stops, prepend=-1) - 1
    rests = np.unpackbits(body[cut:], count=int(n * width)).reshape(int(n), int(width)).astype(np.int64)
    return np.cumsum((quotients << int(width)) + (rests << np.arange(int(width))).sum(axis=1, dtype=np.int64))


def messages(rows: list[tuple]) -> pa.Table:
    """A table of ``MESSAGE`` rows."""
    kinds = (pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
    names = ("kind", "block", "part", "keys", "data")
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def pack(table: pa.Table, level: int = 1) -> bytes:
    """A table as one compressed value; ``pa.ipc.open_stream`` reads it."""
    sink = pa.BufferOutputStream()
    codec = pa.Codec("zstd", compression_level=level)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def deflate(raw: bytes) -> bytes:
    """Bytes, compressed, behind their length."""
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def inflate(data: bytes) -> bytes:
    """The bytes that ``deflate`` was given."""
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def squeeze(values: np.ndarray) -> bytes:
    """Counts as compressed bytes.  Most are small and alike, so all lowest
    bytes come first, then all next ones."""
    return deflate(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def expand(data: bytes) -> np.ndarray:
    """The counts that ``squeeze`` was given."""
    return np.frombuffer(inflate(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
