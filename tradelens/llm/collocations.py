"""Phrases of two and three words that occur together far more often than by chance.

1. Texts are cut into words and pieces (phrases never cross a piece) and written once as
   parts: lists of word numbers that hold within the part, with the part's own vocabulary.
2. The vocabularies are added up. A phrase is never more frequent than its words, so only
   words with at least LEAST occurrences get a number for the whole corpus.
3. Every part counts its word pairs and triples in a counting quotient filter. Filters are
   cut into shards, and the shards of all parts are merged by sorted runs.
4. Scores, cuts and containment are joins of the frequent phrases.

All counts are exact and per language. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.quotient_filter import Counters, read_shard, restore, scramble
from tradelens.llm.text_arrays import Block, blocks, mix
from tradelens.sources.workspace import cut_lineage, new_work_dir

LEAST = 10
TOP = 2000
#: Share of a phrase's occurrences, in percent, inside a longer phrase that replaces it.
CONTAINED_PERCENT = 50
PART_BYTES = 4_000_000
#: Parts in one file. Parquet is written and read many rows at a time, and a part is a very long row.
FILE_PARTS = 8
#: Counters that the filters of one shard hold together, if no phrase ever repeats.
SHARD_COUNTERS = 2_000_000
#: Words numbered together in one window.
NUMBERED_WORDS = 10_000

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[0x20, 0x09]] = True

_PARTS = "codes binary, keys array<long>, langs array<string>, words array<string>, counts array<long>"
_FILTERS = "shard int, runs binary, remainders binary, counts binary"


def _pack(codes: np.ndarray) -> bytes:
    """Numbers in few bytes: first all their lowest bytes, then the higher ones, which are mostly zero."""
    return zlib.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


class _Part:
    """Words of consecutive texts as places in the part's own vocabulary, from 1; 0 ends a piece.

    Frequent words come first in the vocabulary, so most places are small numbers.
    """

    def __init__(self):
        self.bytes = 0
        self.sequence = [np.zeros(1, dtype=np.uint64)]
        self.keys: list[np.ndarray] = []
        self.langs: list[str] = []
        self.words: list[str] = []

    def add(self, block: Block, langs: pa.Array, lang_keys: np.ndarray) -> None:
        self.bytes += len(block.data)
        starts, ends, text = block.words(_BETWEEN)
        if not len(starts):
            return
        keys = mix(block.word_hashes(starts, ends, fold_case=True) + lang_keys[text])
        piece = np.cumsum(_PIECE_END[block.data])[starts]
        breaks = np.flatnonzero((piece[1:] != piece[:-1]) | (text[1:] != text[:-1])) + 1
        self.sequence += [np.insert(keys, breaks, 0), np.zeros(1, dtype=np.uint64)]
        distinct, example = np.unique(keys, return_index=True)
        raw = block.data.tobytes().lower()
        self.keys.append(distinct)
        self.langs += langs.take(pa.array(text[example])).to_pylist()
        self.words += [raw[a:b].decode() for a, b in zip(starts[example].tolist(), ends[example].tolist())]

    def row(self) -> pa.RecordBatch:
        known, codes, counts = np.unique(np.concatenate(self.sequence), return_inverse=True, return_counts=True)
        _, example = np.unique(np.concatenate(self.keys), return_index=True)
        order = np.argsort(-counts[1:], kind="stable")
        place = np.zeros(len(known), dtype=np.uint32)
        place[order + 1] = np.arange(1, len(known))
        columns = [
            pa.array(known[1:][order].view(np.int64)),
            pa.array(self.langs, pa.string()).take(pa.array(example[order])),
            pa.array(self.words, pa.string()).take(pa.array(example[order])),
            pa.array(counts[1:][order]),
        ]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        return pa.RecordBatch.from_arrays(
            [pa.array([_pack(place[codes])], pa.binary()), *lists], names=["codes", "keys", "langs", "words", "counts"]
        )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = _Part()
    for batch in batches:
        langs, lang_keys = batch.column("lang"), batch.column("lang_key").to_numpy().view(np.uint64)
        for block in blocks(batch.column("text")):
            part.add(block, langs.slice(block.first, block.size), lang_keys[block.first : block.first + block.size])
            if part.bytes >= PART_BYTES:
                if part.keys:
                    yield part.row()
                part = _Part()
    if part.keys:
        yield part.row()


def _part_filters(bits: int, shard_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, found in zip(batch.column("codes"), batch.column("found")):
                codes, found = _unpack(codes.as_py()), found.values.to_numpy()
                numbers = np.zeros(int(codes.max()) + 1, dtype=np.uint64)
                numbers[(found >> 32) + 1] = found & 0xFFFFFFFF
                word = np.append(numbers[codes], np.zeros(2, dtype=np.uint64))
                pair = np.flatnonzero((word[:-2] > 0) & (word[1:-1] > 0))
                triple = pair[word[pair + 2] > 0]
                first = np.concatenate([pair, triple])
                third = np.concatenate([np.zeros(len(pair), dtype=np.uint64), word[triple + 2]])
                quotient, remainder = scramble([word[first], word[first + 1], third], bits)
                counters = Counters.merged(quotient, remainder, np.ones(len(first), dtype=np.int64), bits)
                rows = counters.shards(bits, shard_bits)
                if rows:
                    columns = zip(*rows)
                    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(columns, kinds)],
                        names=["shard", "runs", "remainders", "counts"],
                    )

    return count


def _merged_phrases(bits: int, shard_bits: int, least: int) -> Callable[[pa.Table], pa.Table]:
    def merge(filters: pa.Table) -> pa.Table:
        rows = zip(*(filters[c].to_pylist() for c in ("shard", "runs", "remainders", "counts")))
        shards = [read_shard(*row, bits, shard_bits) for row in rows]
        counters = Counters.merged(
            *(np.concatenate([getattr(s, c) for s in shards]) for c in ("quotient", "remainder", "count")), bits
        )
        kept = counters.count >= least
        words = restore(counters.quotient[kept], counters.remainder[kept], bits)
        columns = [*(pa.array(w.astype(np.int64)) for w in words), pa.array(counters.count[kept])]
        return pa.Table.from_arrays(columns, names=["one", "two", "three", "n"])

    return merge


def _numbered(words: DataFrame, size: int) -> DataFrame:
    """Number words from 1, nearly without gaps, in windows of about NUMBERED_WORDS."""
    parts = max(1, size // NUMBERED_WORDS)
    inside = F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    return (
        words.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
        .withColumn("number", (inside * parts + F.col("part") + 1).cast("long"))
        .drop("part")
    )


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)) in exact decimals."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _cut(cut: int, a: str, left: str, right: str) -> Column:
    return F.struct(
        _score(F.col(a), F.col(left), F.col(right)).alias("score"),
        F.lit(cut).alias("cut"),
        F.col(left).alias("l"),
        F.col(right).alias("r"),
    )


def _phrases(counted: DataFrame, words: DataFrame) -> DataFrame:
    """Score every frequent phrase at its weakest cut; drop those mostly inside a longer one."""

    def word(place: str) -> DataFrame:
        return words.select(
            F.col("number").alias(place), F.col("word").alias(f"{place}_word"), F.col("total").alias(f"{place}_n")
        )

    pairs = counted.where("three = 0").drop("three")
    triples = counted.where("three > 0")
    inside = (
        triples.select("one", "two", "n")
        .unionByName(triples.select(F.col("two").alias("one"), F.col("three").alias("two"), "n"))
        .groupBy("one", "two")
        .agg(F.max("n").alias("longer"))
    )
    free = F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("n"))
    two_words = (
        pairs.join(inside, ["one", "two"], "left")
        .where(free)
        .join(word("one"), "one")
        .join(word("two"), "two")
        .select(
            "one",
            F.concat_ws(" ", "one_word", "two_word").alias("phrase"),
            "n",
            _cut(1, "n", "one_n", "two_n").alias("best"),
        )
    )
    three_words = (
        triples.join(pairs.withColumnRenamed("n", "head"), ["one", "two"])
        .join(pairs.toDF("two", "three", "tail"), ["two", "three"])
        .join(word("one"), "one")
        .join(word("two"), "two")
        .join(word("three"), "three")
        .select(
            "one",
            F.concat_ws(" ", "one_word", "two_word", "three_word").alias("phrase"),
            "n",
            F.least(_cut(1, "n", "one_n", "tail"), _cut(2, "n", "head", "three_n")).alias("best"),
        )
    )
    return (
        two_words.unionByName(three_words)
        .join(words.select(F.col("number").alias("one"), "lang"), "one")
        .select("lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", "best.score")
    )


def _first(phrases: DataFrame, top: int, *extra: str) -> DataFrame:
    order = Window.partitionBy("lang", *extra).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Reads the columns lang and text. A phrase occurs ``a`` times, at least ``least``; l and r count its
    two halves at the cut with the lowest score, n all words of the language. Null languages
    count as ``und``. Null and empty texts have no words. Repeated rows count as often as they stand
    there. Without frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    source = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    folder = new_work_dir(spark, "word-parts")
    source.mapInArrow(_parts, _PARTS).withColumn("part", F.monotonically_increasing_id()).write.option(
        "compression", "zstd"
    ).option("maxRecordsPerFile", FILE_PARTS).parquet(folder)
    parts = spark.read.parquet(folder)

    vocabulary = cut_lineage(
        parts.select(F.inline(F.arrays_zip("keys", "langs", "words", "counts")))
        .groupBy(F.col("keys").alias("key"))
        .agg(F.sum("counts").alias("total"), F.first("langs").alias("lang"), F.first("words").alias("word"))
    )
    sizes = vocabulary.groupBy("lang").agg(F.sum("total").alias("n"))
    frequent = vocabulary.where(F.col("total") >= least)
    words = cut_lineage(_numbered(frequent, frequent.count()))
    figures = words.agg(F.max("number").alias("largest"), F.sum("total").alias("occurrences")).first()
    bits = max(8, (figures.largest or 0).bit_length())
    shard_bits = min(bits, math.ceil(math.log2(1 + 2 * (figures.occurrences or 0) / SHARD_COUNTERS)))

    found = (
        parts.select("part", F.posexplode("keys").alias("place", "key"))
        .join(words.select("key", "number"), "key")
        .groupBy("part")
        .agg(F.collect_list(F.shiftleft(F.col("place").cast("long"), 32) + F.col("number")).alias("found"))
    )
    filters = parts.select("part", "codes").join(found, "part").select("codes", "found").mapInArrow(
        _part_filters(bits, shard_bits), _FILTERS
    )
    counted = cut_lineage(
        filters.groupBy("shard").applyInArrow(
            _merged_phrases(bits, shard_bits, least), "one long, two long, three long, n long"
        )
    )
    # Every slice of a language hands on its own first phrases, so no task sorts them all.
    slices = _first(
        _phrases(counted, words).withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(1 << shard_bits))), top, "slice"
    )
    return (
        _first(slices.drop("rank", "slice"), top)
        .join(sizes, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of every language."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
