"""Near-duplicate documents by SetSketch registers, banding and exact checks.

A sketch holds exponentially spaced, truncated minima of a document's shingle
hashes. Documents that agree on a band of registers meet in a bucket, where the
likelihood of the joint registers tells which may be similar enough. What hangs
together that way is compared on full shingle sets. Large buckets and groups are
cut into blocks that meet pairwise; tasks return spanning links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, group_components
from tessera.llm.passage_dedup import word_values
from tessera.llm.repeats import U64, PrefixHashes, mix
from tessera.llm.words import blocks
from tessera.session import fresh_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
#: Of the pairs at the least similarity, this share may miss each other in all bands.
MISSED_SHARE = 1e-6
#: Bands are as wide as this many registers allow.
SKETCH_REGISTERS = 128
_RATE, _BASE, _TOP = 20.0, 1.001, (1 << 16) - 2
#: Members of a group that meet in one task; larger groups are cut into blocks.
GROUP_BLOCK = 2_000


def shingle_sets(block: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles; a shorter text is one shingle, one without words has none."""
    values, cuts = word_values(pc.ascii_lower(block))
    hashes = PrefixHashes(values)
    for start, end in zip(cuts[:-1], cuts[1:]):
        at = np.arange(start, max(start + 1, end - SHINGLE_WORDS + 1)) if end > start else np.arange(0)
        yield np.unique(hashes.of(at, np.minimum(at + SHINGLE_WORDS, end)))


class Sketcher:
    """SetSketch registers and bands that find sets with a similarity of ``percent`` or more.

    Pairs are checked if their registers make the similarity ``likely`` or more:
    five standard errors below the least one.
    """

    def __init__(self, percent: int):
        least = min(percent, 99) / 100

        def bands(width: int) -> int:
            return math.ceil(math.log(MISSED_SHARE) / math.log1p(-least ** width))

        self.width = max(width for width in range(1, SKETCH_REGISTERS + 1)
                         if width == 1 or width * bands(width) <= SKETCH_REGISTERS)
        self.bands = bands(self.width)
        self.registers = self.bands * self.width
        self.likely = max(0.01, math.floor(100 * least - 500 * math.sqrt(least * (1 - least) / self.registers)) / 100)
        rng = np.random.default_rng(7)
        self._factors = rng.integers(0, 1 << 31, self.registers, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self._band_factors = rng.integers(0, 1 << 63, self.width, dtype=U64)
        self._shifts = rng.integers(0, 1 << 32, self.registers, dtype=np.uint32)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Registers of a set of hashes; the larger of two registers is that of the union."""
        if not len(shingles):
            return np.zeros(self.registers, np.uint16)
        low, least = (shingles >> U64(32)).astype(np.uint32), np.empty(self.registers, np.uint32)
        for i in range(self.registers):
            least[i] = (low * self._factors[i] + self._shifts[i]).min()
        minima = -np.log1p(-(least + 0.5) / 2.0 ** 32) / _RATE
        return np.clip(np.floor(1 - np.log(minima) / math.log(_BASE)), 0, _TOP).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """A hash for each band of a sketch."""
        bands = (registers.reshape(self.bands, -1) * self._band_factors).sum(axis=1, dtype=U64)
        return mix(bands + np.arange(self.bands, dtype=U64))

    def likely_similar(self, one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        """Whether the joint likelihood of the registers is highest at a similarity of ``likely`` or more.

        The likelihood is concave in the similarity, so its slope at ``likely`` decides.
        """
        more, fewer = (one > others).sum(axis=1), (one < others).sum(axis=1)
        share = size / (size + sizes)
        up, down = share - (1 - share) * self.likely, (1 - share) - share * self.likely
        possible = (up > 0) & (down > 0)
        up, down = np.where(possible, up, 1), np.where(possible, down, 1)
        slope = (self.registers - more - fewer) / self.likely - (1 - share) * more / up - share * fewer / down
        return possible & (slope >= 0)

    def links(self, bucket: pd.DataFrame) -> np.ndarray:
        """The first row of ``bucket`` that likely similarity leads to from each row."""
        registers = np.frombuffer(b"".join(bucket["registers"]), np.uint16).reshape(-1, self.registers)
        sizes = bucket["n_shingles"].to_numpy()
        return group_components(len(bucket), lambda i, others: self.likely_similar(
            registers[i], registers[others], sizes[i], sizes[others]))


def _sketches(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(pc.fill_null(batch.column("text"), "")):
                for own in shingle_sets(block):
                    registers = sketcher.sketch(own)
                    total, mixed = own.sum(dtype=U64), np.bitwise_xor.reduce(mix(own), initial=U64(0))
                    rows.append((len(own), total.view(np.int64), mixed.view(np.int64), registers.tobytes(),
                                 sketcher.band_keys(registers).view(np.int64)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(columns, types))],
                                             ["doc_id", "n_shingles", "sum", "xor", "registers", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, sum bigint, xor bigint, registers binary, bands array<bigint>")


def _spanning_links(members: DataFrame, group: str, links: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Links ``a``-``b`` that hold together what ``links`` connects within each group of ``members``.

    Every two members of a group meet in a task: in one for a group of up to
    ``GROUP_BLOCK``, else in that of their two blocks. Small groups share tasks.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    blocks_ = F.ceil(F.col("size") / GROUP_BLOCK).cast("bigint")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    met = (members.join(sizes, group).withColumn("blocks", blocks_).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
           .withColumn("meeting", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
           .drop("size", "blocks", "own", "other", group))
    carried = [name for name in met.columns if name not in ("doc_id", "meeting")]
    tasks = 8 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values(["meeting", "doc_id"], ignore_index=True)
        ids, key = task["doc_id"].to_numpy(), task["meeting"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        ends, found = np.append(starts[1:], len(key)), []
        for start, end in zip(starts, ends):
            if end - start > 1:
                first = links(task.iloc[start:end][carried])
                linked = np.flatnonzero(first != np.arange(end - start))
                found.append(np.stack([ids[start + linked], ids[start + first[linked]]], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return (met.groupBy(F.pmod("meeting", F.lit(tasks)).alias("task")).applyInPandas(link, "a bigint, b bigint").distinct())


def _exact_links(percent: int) -> Callable[[pd.DataFrame], np.ndarray]:
    def links(group: pd.DataFrame) -> np.ndarray:
        sets = [own for block in blocks(pa.array(group["text"], pa.string())) for own in shingle_sets(block)]
        sizes = np.array([len(own) for own in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        mine = np.zeros(len(distinct), np.int64)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            mine[codes[i]] = 1
            size = sizes[others]
            common = np.add.reduceat(mine[np.concatenate([codes[j] for j in others])], np.cumsum(size) - size)
            mine[codes[i]] = 0
            return 100 * common >= percent * (sizes[i] + size - common)

        return group_components(len(sets), linked)

    return links


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are parted by ASCII white space, with A to Z in lower case, over
    whole texts. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    least ``doc_id`` that links lead to, its own included) and ``kept``, true for
    that document alone. Texts without words, or null, are linked with nothing.
    Rows that share a ``doc_id`` are one document to the links; a row without
    one has no component and is kept.
    """
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")
    sketcher = Sketcher(percent)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    _sketches(texts, sketcher).write.parquet(f"{root}/sketches")
    sketches = spark.read.parquet(f"{root}/sketches")
    same_set = ["n_shingles", "sum", "xor"]
    (sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("first"))
     .write.parquet(f"{root}/sets"))
    # read back, the join with it below is dealt anew and Spark can split a large group of copies
    sets = spark.read.parquet(f"{root}/sets")
    firsts = sketches.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "band", "left_semi")
    members = shared.join(firsts.select("doc_id", "n_shingles", "registers"), "doc_id")
    likely = connected_components(_spanning_links(members, "band", sketcher.links))
    groups = likely.select(F.col("node").alias("doc_id"), F.col("low").alias("likely")).unionByName(
        likely.select(F.col("low").alias("doc_id"), F.col("low").alias("likely")).distinct())
    close = _spanning_links(groups.join(texts, "doc_id"), "likely", _exact_links(percent))
    copies = sketches.select("doc_id", *same_set).join(sets, same_set).where("doc_id <> first")
    found = connected_components(close.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    component = F.coalesce("low", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))
