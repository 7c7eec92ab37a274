"""Phrases that occur together more often than their parts suggest, by prefix-free parsing.

Texts are cut into overlapping chunks where the next words hash to a trigger, so
equal passages give equal chunks wherever they stand. The distinct chunks, with
how often each occurs, are a dictionary; phrases are counted in it once and
weighted. Neighbouring chunks share as many words as a phrase can have after its
first, and a phrase belongs to the chunk that owns its first word.

Phrases are counted size by size. A phrase is no more frequent than its parts,
so only those whose parts were frequent are counted at all; a bit table of fixed
size tells which. Where it fills up, more phrases are counted than needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.repeats import U64, PrefixHashes, mix
from tessera.llm.words import blocks
from tessera.session import fresh_dir

UNKNOWN = "und"
#: Words of the longest phrase.
LONGEST = 5
#: One window of words in so many starts a new chunk.
TRIGGER_EVERY = 16
#: Bits of the table that tells which phrases of the last size were frequent: 8 MB.
TABLE_BITS = 1 << 26
#: Parts of each language that are ranked first, before the best of all parts.
_PARTS = 64
_CHUNK_ROWS = 200_000
#: In decimals, because the products can pass 64 bits.
SCORE_SQL = "(1000BD * a * n) div (cast(l as decimal(19, 0)) * r)"


def _word_hashes(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words.to_pylist()], U64)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _joined(words: pa.Array, codes: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """Ranges of coded words as strings with single spaces."""
    cuts = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(cuts, words.take(pa.array(codes[_ranges(start, size)]))), " ")


def _chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Text, words and number of own words of each chunk of a block."""
    # a full stop between blanks stands for every mark that ends a piece
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]+", " . ")
    lists = pc.ascii_split_whitespace(marked)
    coded = lists.flatten().dictionary_encode()
    tokens, known = coded.indices.to_numpy(), coded.dictionary
    mark, empty = (known.index(x).as_py() for x in (".", ""))
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    piece = np.cumsum((tokens == mark) | (np.diff(text, prepend=-1) > 0))
    worded = (tokens != mark) & (tokens != empty)
    codes, text, piece = tokens[worded], text[worded], piece[worded]
    first = np.diff(piece, prepend=-1) != 0
    trigger = np.zeros(len(codes), bool)
    shared = LONGEST - 1
    if len(codes) > shared:
        size = len(codes) - shared + 1
        hashes = PrefixHashes(_word_hashes(known)[codes]).of(slice(0, size), slice(shared, None))
        trigger[:size] = (hashes % U64(TRIGGER_EVERY) == 0) & (piece[:size] == piece[shared - 1:])
    start = np.flatnonzero(first | trigger)
    own = np.diff(start, append=len(codes))
    # the words of a trigger belong to both chunks
    size = own + np.append(~first[start[1:]], False)[:len(start)] * shared
    return text[start], _joined(known, codes, start, size), own


def parse(docs: DataFrame) -> DataFrame:
    """The distinct chunks of all texts by ``lang``: ``chunk``, ``own`` (its number of own words) and ``times``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column("text")):
                text, chunk, own = _chunks(block)
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text + done)), chunk, pa.array(own)],
                                                 ["lang", "chunk", "own"])
                done += len(block)

    known = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    return (known.mapInArrow(cut, "lang string, chunk string, own bigint")
            .groupBy("lang", "chunk", "own").agg(F.count("*").alias("times")))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together, so that equal phrases meet before they leave the task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(x) for x in held) >= _CHUNK_ROWS or sum(x.nbytes for x in held) >= 16 << 20:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _counted(batch: pa.RecordBatch, size: int, table: np.ndarray | None) -> pa.RecordBatch:
    """Phrases of ``size`` words in a batch of chunks, if both their parts are in the ``table``."""
    lists, langs = pc.split_pattern(batch.column("chunk"), " "), batch.column("lang").dictionary_encode()
    coded = lists.flatten().dictionary_encode()
    codes, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    cuts = lists.offsets.to_numpy()
    length, own, lang = np.diff(cuts), batch.column("own").to_numpy(), langs.indices.to_numpy()
    starts = np.maximum(0, np.minimum(own, length - size + 1))
    at, chunk = _ranges(cuts[:-1], starts), np.repeat(np.arange(len(length)), starts)
    hashes = PrefixHashes(_word_hashes(known)[codes])
    of_lang = _word_hashes(langs.dictionary)[lang]

    def places(at: np.ndarray, chunk: np.ndarray, size: int) -> np.ndarray:
        return (mix(hashes.of(at, at + size) ^ of_lang[chunk]) % U64(TABLE_BITS)).astype(np.int64)

    for first in (0, 1) if size > 1 else ():
        place = places(at + first, chunk, size - 1)
        seen = (table[place >> 6] >> (place & 63).astype(U64)) & U64(1) == 1
        at, chunk = at[seen], chunk[seen]
    ids = lang[chunk].astype(np.int64)
    for i in range(size):
        ids, _ = pd.factorize(ids * len(known) + codes[at + i])
    times = np.bincount(ids, batch.column("times").to_numpy()[chunk]).astype(np.int64)
    _, sample = np.unique(ids, return_index=True)
    at, chunk = at[sample], chunk[sample]
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang[chunk])), _joined(known, codes, at, np.full(len(at), size)),
         pa.array(places(at, chunk, size)), pa.array(times)], ["lang", "phrase", "place", "times"])


def _bit_table(frequent: DataFrame) -> np.ndarray:
    table = np.zeros(TABLE_BITS // 64, np.int64)
    bits = frequent.groupBy((F.col("place") / 64).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas()
    table[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return table.view(U64)


def frequent_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``times`` of all phrases of up to ``LONGEST`` words that occur ``least`` times or more."""
    spark = chunks.sparkSession
    root, table = fresh_dir(spark, "phrases"), None
    for size in range(1, LONGEST + 1):
        shared = spark.sparkContext.broadcast(table)

        def count(batches: Iterator[pa.RecordBatch], size=size, shared=shared) -> Iterator[pa.RecordBatch]:
            return (_counted(batch, size, shared.value) for batch in _whole(batches) if len(batch))

        (chunks.mapInArrow(count, "lang string, phrase string, place bigint, times bigint")
         .groupBy("lang", "phrase", "place").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
         .write.parquet(f"{root}/size={size}"))
        table = _bit_table(spark.read.parquet(f"{root}/size={size}"))
    return spark.read.parquet(root).select("lang", "phrase", "size", "times")


def _without_covered(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that occur nearly always within a longer one.

    It is enough to look one word further: what lies between the two is at least as frequent as the longer one.
    """
    parts = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = (phrases.where("size > 2").select("lang", F.explode(parts).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    return (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < percent * F.col("times"), F.lit(True))).drop("longer"))


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, percent: int = 100) -> DataFrame:
    """The ``best`` phrases of 2 to ``LONGEST`` words of each ``lang``, by how much more often they occur than chance.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; blanks and tabs part words, and phrases
    stay inside a piece. A phrase counts from ``least`` occurrences on, overlapping ones too. Cut in two parts that
    occur l and r times, a phrase that occurs a times among n words scores floor(1000 a n / (l r)); its lowest cut
    counts, the first of equals. A phrase goes if a longer one around it has ``percent`` of its occurrences.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Null texts have no
    words, and each repeated row counts.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "chunks")
    parse(docs).write.parquet(path)
    chunks = spark.read.parquet(path)
    frequent = frequent_phrases(chunks, least)
    words = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    part = frequent.select("lang", F.col("phrase").alias("part"), "times")
    cut = (_without_covered(frequent.where("size > 1"), percent)
           .withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
           .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
           .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)"))
           .withColumnRenamed("times", "a")
           .join(part.select("lang", F.col("part").alias("left"), F.col("times").alias("l")), ["lang", "left"])
           .join(part.select("lang", F.col("part").alias("right"), F.col("times").alias("r")), ["lang", "right"])
           .join(F.broadcast(words), "lang"))
    scored = (cut.select("lang", "phrase", "a", "n", F.struct(F.expr(SCORE_SQL).alias("score"), "cut", "l", "r").alias("cut"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min("cut").alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    for groups in (["lang", part_of], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= best)
    return scored.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
