"""Token files that give any token without decoding a block.

Ids are cut into 8-bit chunks, one level per chunk. A bitmap beside each level
marks the ids that go on in the next one, and a directory of running bit counts
turns a place in one level into its place in the next. A file row (segment)
holds the codes of consecutive whole documents in ascending ``doc_id`` order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokenise import encoder

CHUNK_BITS = 8
RANK_BITS = 512
SEGMENT_TOKENS = 1 << 18
_SEGMENTS = "part int, place long, doc_ids array<bigint>, n_tokens array<bigint>, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids: the number of levels, then for each its
    length, chunks and, but for the last, bitmap and rank directory."""
    levels, rest = [], np.asarray(ids, dtype=np.uint32)
    while True:
        chunks, more = (rest & 0xFF).astype(np.uint8).tobytes(), rest >> CHUNK_BITS
        goes_on = more > 0
        if not goes_on.any():
            levels.append(struct.pack("<Q", len(rest)) + chunks)
            return struct.pack("<B", len(levels)) + b"".join(levels)
        bits = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, dtype=bool)
        bits[:len(rest)] = goes_on
        counts = bits.reshape(-1, RANK_BITS).sum(axis=1)
        ranks = (np.cumsum(counts) - counts).astype("<u8")
        levels.append(struct.pack("<Q", len(rest)) + chunks + np.packbits(bits, bitorder="little").tobytes()
                      + ranks.tobytes())
        rest = more[goes_on]


def _levels(codes: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Of each level: its length and where its chunks, bitmap and directory start."""
    at, count = 1, codes[0]
    for level in range(count):
        size = struct.unpack_from("<Q", codes, at)[0]
        chunks, bitmap = at + 8, at + 8 + size
        blocks = 0 if level == count - 1 else -(-size // RANK_BITS)
        ranks = bitmap + blocks * RANK_BITS // 8
        yield size, chunks, bitmap, ranks if blocks else 0
        at = ranks + 8 * blocks


def unpack(codes: bytes) -> np.ndarray:
    """All ids, as unsigned 32-bit integers."""
    ids, rows = np.zeros(0, np.uint32), None
    for level, (size, chunks, bitmap, ranks) in enumerate(_levels(codes)):
        values = np.frombuffer(codes, np.uint8, size, chunks).astype(np.uint32)
        if rows is None:
            ids, rows = values, np.arange(size)
        else:
            ids[rows] |= values << np.uint32(CHUNK_BITS * level)
        if ranks:
            bits = np.unpackbits(np.frombuffer(codes, np.uint8, ranks - bitmap, bitmap), bitorder="little")
            rows = rows[bits[:size].astype(bool)]
    return ids


def token_at(codes: bytes, place: int) -> int:
    """The id at one place, from one chunk a level."""
    value = 0
    for level, (size, chunks, bitmap, ranks) in enumerate(_levels(codes)):
        if not 0 <= place < size:
            raise IndexError(place)
        value |= codes[chunks + place] << (CHUNK_BITS * level)
        if not ranks or not codes[bitmap + place // 8] >> (place % 8) & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(codes[bitmap + block * RANK_BITS // 8:bitmap + place // 8 + 1], "little")
        before &= (1 << (place % RANK_BITS)) - 1
        place = struct.unpack_from("<Q", codes, ranks + 8 * block)[0] + before.bit_count()
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole ``text`` and write it, closed by ``end_id``, to ``path``.

    Null texts count as empty and leave the end id alone. Rows that share a
    ``doc_id`` are kept side by side; rows without one come first.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, parts, place, held = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "place": place, "doc_ids": doc_ids, "n_tokens": [len(x) for x in parts],
                   "codes": pack(np.concatenate(parts))}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("place", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("n_tokens", pa.list_(pa.int64())), ("codes", pa.binary())]))

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, parts, place, held = [], [], place + held, 0
        if parts:
            yield segment()

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(tasks, "doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(segments, _SEGMENTS).write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The written segments with ``start``, the number of ids in all files before each.

    The running total is over one row per written part, of which there are as
    many as tasks wrote.
    """
    rows = spark.read.schema(_SEGMENTS).parquet(path)
    size = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum(size).alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("place")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Of each document in the files: ``doc_id``, ``start`` (ids before it),
    ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in ("start", "doc_ids", "n_tokens", "codes")}
                size = np.array(one["n_tokens"], np.int64)
                ends = np.cumsum(size)
                ids = unpack(one["codes"]).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(one["doc_ids"], pa.int64()), "start": one["start"] + ends - size, "n_tokens": size,
                    "ids": pa.array([ids[end - n:end].tobytes() for n, end in zip(size, ends)], pa.binary())})

    return (read_segments(spark, path).select("start", "doc_ids", "n_tokens", "codes")
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
