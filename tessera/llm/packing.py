"""Best-fit decreasing packing of tokenised documents into sequences.

Documents longer than a sequence are cut; all pieces are dealt at random into
groups of about ``GROUP_PIECES``, which are packed side by side. The emptiest
sequences of all groups then meet in fewer groups and are packed again, unless that
takes more sequences, until one group is left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokenise import encoder
from tessera.session import fresh_dir

GROUP_PIECES = 8192
#: Of each group, the emptiest sequences with up to this share of its pieces are packed again.
OPEN_SHARE = 0.25
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACED = _PIECES + ", sequence_id bigint, offset bigint"


class OpenBins:
    """Open bins by remaining capacity: a segment tree that counts the bins below each node."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def _add(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node //= 2

    def put(self, bin_id: int, room: int) -> None:
        self._bins.setdefault(room, []).append(bin_id)
        self._add(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that still fits, and its room."""
        count, node = self._count, need + self._leaves
        if not count[node]:
            while node > 1 and (node % 2 or not count[node + 1]):
                node //= 2
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._bins[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; every length is from 1 to ``capacity``."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins, made = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = open_bins.take_tightest(length)
        if found is None:
            found, made = (made, capacity), made + 1
        bins[i], offsets[i] = found[0], capacity - found[1]
        open_bins.put(found[0], found[1] - length)
    return bins, offsets


def emptiest(sequences: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Which pieces lie in the emptiest sequences: one at least, if any has room, and up to ``OPEN_SHARE`` of the pieces."""
    _, place = np.unique(sequences, return_inverse=True)
    filled, pieces = np.bincount(place, lengths), np.bincount(place)
    order = np.argsort(filled, kind="stable")
    taken = np.cumsum(pieces[order]) <= max(OPEN_SHARE * len(lengths), pieces[order[0]])
    chosen = np.zeros(len(order), bool)
    chosen[order] = taken & (filled[order] < capacity)
    return chosen[place]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every whole ``text`` and its end id."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.uint32(end_id)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                ids = np.append(ids, end).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
            if rows:
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32()) + 3 * (pa.int64(),))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, its place there. A null or empty text is its end id alone.
    Repeated rows are packed each for itself.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer, end_id, capacity).write.parquet(path)
    pieces = spark.read.schema(_PIECES).parquet(path)
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    pieces = pieces.withColumns({"sequence_id": F.lit(None).cast("bigint"), "offset": F.lit(None).cast("bigint")})
    root, first, placed = fresh_dir(spark, "sequences"), 0, []
    while True:
        packed = pieces.withColumn("group", dealt + F.lit(first)).groupBy("group").applyInPandas(
            _filler(capacity, groups == 1), _PLACED + ", open boolean")
        packed.write.parquet(f"{root}/{first}")
        packed = spark.read.schema(_PLACED + ", open boolean").parquet(f"{root}/{first}")
        placed.append(packed.where("not open").drop("open"))
        if groups == 1:
            return reduce(DataFrame.unionByName, placed)
        pieces, first = packed.where("open").drop("open"), first + groups
        groups = max(1, min(groups // 2, math.ceil(pieces.count() / GROUP_PIECES)))
        dealt = F.pmod(F.xxhash64("sequence_id"), F.lit(groups))


def _filler(capacity: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs a group, unless its pieces already lie in fewer sequences; but for the ``last`` group, the emptiest stay open."""
    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group, lengths = group.drop(columns="group"), group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        if group["sequence_id"].isna().any() or bins.max() < group["sequence_id"].nunique():
            group = group.assign(sequence_id=(key[0] << 32) + bins, offset=offsets)
        return group.assign(open=False if last else emptiest(group["sequence_id"].to_numpy(), lengths, capacity))

    return fill
