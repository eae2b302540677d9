"""Removal of long passages that occur more than once in a corpus, byte for byte.

A passage is any string of ``length`` bytes; every byte covered by one that also starts
elsewhere, in the same text or another, is removed.

1. Every string of that length is given an anchor: the 32-byte gram inside it with the
   smallest hash, the first of equals. Equal strings have equal anchors. Neighbouring
   strings mostly share one, so a text becomes a short list of runs: one anchor, some
   consecutive strings.
2. Runs whose anchor occurs once in the corpus cannot repeat and are dropped. Runs that
   are equal as a whole repeat in full, however many there are; one of them stays for
   comparison with the others of its anchor.
3. The remaining distinct runs of an anchor are searched with a Burrows-Wheeler
   transform (see ``suffix_intervals``), many anchors at a time. Where an anchor has very
   many distinct runs, Spark counts the hashes of their strings instead, so that no task
   has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tradelens.llm.suffix_intervals import repeated_starts
from tradelens.llm.text_arrays import Block, blocks, mix, prefix_sums, span_hashes
from tradelens.sources.workspace import cut_lineage, new_work_dir

LENGTH = 200
GRAM = 32
#: Bytes of runs that one search holds, about.
SEARCH_BYTES = 1_000_000
#: Distinct runs of one anchor beyond which their strings are counted one by one.
CROWDED = 10_000
_PIECE = 1 << 22
_CODES = mix(np.arange(1000, 1256, dtype=np.uint64))

_RUNS = "doc_id long, text_key long, anchor long, run long, start long, strings int"


def anchored_runs(block: Block, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Text number, anchor hash, run hash, first start (in the text) and number of strings of every run."""
    data, bounds = block.data, block.bounds
    grams = length - GRAM + 1
    found = []
    for low in range(0, max(len(data) - length + 1, 0), _PIECE):
        part = data[low : low + _PIECE + length - 1]
        sums = prefix_sums(_CODES[part])
        at = np.arange(len(part) - GRAM + 1)
        gram_hash = mix(span_hashes(sums, at, at + GRAM))
        least = (gram_hash >> np.uint64(23) << np.uint64(23)) | at.astype(np.uint64)
        width = 1
        while 2 * width <= grams:
            least = np.minimum(least[: len(least) - width], least[width:])
            width *= 2
        strings = len(part) - length + 1
        least = np.minimum(least[:strings], least[grams - width : grams - width + strings])
        anchor = (least & np.uint64((1 << 23) - 1)).astype(np.int64)
        text = np.searchsorted(bounds, np.arange(low, low + strings), side="right") - 1
        whole = np.arange(low, low + strings) + length <= bounds[text + 1]
        change = np.ones(strings, dtype=bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(change & whole)
        count = np.add.reduceat(whole, np.flatnonzero(change))[whole[change]]
        run = mix(span_hashes(sums, first, first + count + length - 1) + mix((anchor[first] - first) * 1000 + count))
        found.append((text[first], gram_hash[anchor[first]], run, first + low - bounds[text[first]], count))
    if not found:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            text, anchor, run, start, count = anchored_runs(block)
            rows = pa.array(text + block.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array(anchor.view(np.int64)),
                    pa.array(run.view(np.int64)),
                    pa.array(start, pa.int64()),
                    pa.array(count, pa.int32()),
                ],
                names=["doc_id", "text_key", "anchor", "run", "start", "strings"],
            )


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Ranges of repeated strings inside the distinct runs of one group."""
    row, offset = repeated_starts(list(group.content), LENGTH)
    order = np.lexsort((offset, row))
    row, offset = row[order], offset[order]
    first = np.ones(len(row), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
    at = np.flatnonzero(first)
    count = np.diff(np.append(at, len(row)))
    picked = group.iloc[row[at]]
    return pd.DataFrame(
        {
            "anchor": picked.anchor.to_numpy(),
            "run": picked.run.to_numpy(),
            "offset": offset[at],
            "repeated": count,
        }
    )


def _contents(runs: DataFrame, source: DataFrame) -> DataFrame:
    """The bytes of every run (anchor, run, content), cut from the text that ``runs`` names for it."""
    wanted = runs.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "run", "start", "strings")).alias("runs")
    )

    def piece(run):
        content = F.substring(F.col("content"), run["start"].cast("int") + 1, run["strings"] + LENGTH - 1)
        return F.struct(run["anchor"].alias("anchor"), run["run"].alias("run"), content.alias("content"))

    return (
        source.join(wanted, ["doc_id", "text_key"])
        .dropDuplicates(["doc_id", "text_key"])
        .select("runs", F.encode("text", "utf-8").alias("content"))
        .select(F.explode(F.transform("runs", piece)).alias("piece"))
        .select("piece.*")
    )


def _counted(contents: DataFrame) -> DataFrame:
    """Repeated strings inside distinct runs, as ``_search`` finds them, by the number of uses of each string.

    The strings of one run differ, since each has the anchor at another place."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.length("content") - LENGTH),
        lambda low: F.xxhash64(F.substring(F.col("content"), low + 1, LENGTH)),
    )
    folder = new_work_dir(contents.sparkSession, "common-strings")
    contents.select("anchor", "run", F.posexplode(hashes).alias("offset", "string")).write.parquet(folder)
    strings = contents.sparkSession.read.parquet(folder)
    repeated = strings.groupBy("anchor", "string").agg(F.count("*").alias("uses")).where("uses > 1")
    # Materialised, so that the join can split a string that very many runs hold.
    repeated = cut_lineage(repeated.select("anchor", "string"))
    return strings.join(repeated, ["anchor", "string"]).select("anchor", "run", "offset", F.lit(1).alias("repeated"))


def _repeated_ranges(runs: DataFrame, source: DataFrame) -> DataFrame:
    """Ranges of strings (doc_id, text_key, start, strings) that occur more than once."""
    shared = runs.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1").select("anchor")
    hits = cut_lineage(runs.join(shared, "anchor"))
    distinct = hits.groupBy("anchor", "run").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "strings")).alias("one")
    )
    distinct = cut_lineage(distinct)
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    crowded = cut_lineage(variants.where(F.col("variants") > CROWDED).select("anchor"))
    few = variants.where(F.col("variants") <= CROWDED).select("anchor")
    total = distinct.count() * 300
    groups = max(1, total // SEARCH_BYTES)
    inside = (
        _contents(distinct.join(few, "anchor").select("anchor", "run", "one.*"), source)
        .groupBy(F.pmod("anchor", F.lit(groups)).alias("part"))
        .applyInPandas(_search, "anchor long, run long, offset int, repeated int")
    )
    if not crowded.isEmpty():
        common = distinct.join(crowded, "anchor").select("anchor", "run", "one.*")
        inside = inside.unionByName(_counted(_contents(common, source)))
    partly = hits.join(inside, ["anchor", "run"]).select(
        "doc_id", "text_key", (F.col("start") + F.col("offset")).alias("start"), F.col("repeated").alias("strings")
    )
    fully = hits.join(distinct.where("copies > 1").select("anchor", "run"), ["anchor", "run"])
    return fully.select("doc_id", "text_key", "start", "strings").unionByName(partly)


_SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


@F.pandas_udf(StructType([StructField("kept", BinaryType()), StructField("removed", ArrayType(_SPAN))]))
def _cut(texts: pd.Series, starts: pd.Series, strings: pd.Series) -> pd.DataFrame:
    kept, removed = [], []
    for text, start, count in zip(texts, starts, strings):
        text = b"" if text is None else text.encode()
        if start is None:
            kept.append(text)
            removed.append([])
            continue
        edges = np.zeros(len(text) + 2, dtype=np.int32)
        np.add.at(edges, np.asarray(start, dtype=np.int64) + 1, 1)
        np.add.at(edges, np.asarray(start, dtype=np.int64) + np.asarray(count, dtype=np.int64) + LENGTH, -1)
        covered = np.cumsum(edges) > 0
        bounds = np.flatnonzero(covered[1:] != covered[:-1])
        kept.append(np.frombuffer(text, dtype=np.uint8)[~covered[1 : len(text) + 1]].tobytes())
        removed.append([{"start": int(a), "end": int(b)} for a, b in zip(bounds[::2], bounds[1::2])])
    return pd.DataFrame({"kept": kept, "removed": removed})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without their repeated passages.

    Reads the columns doc_id and text of ``docs`` and returns one row per row of it:
    doc_id, n_bytes (UTF-8 length of the text), kept (the remaining bytes; a cut may fall
    inside a character) and removed (maximal removed runs as byte ranges, in order).

    Null texts count as empty. Texts shorter than a passage keep everything. Repeated
    rows are copies of each other and lose all passages. Null ids are allowed.
    """
    source = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("text_key", F.xxhash64("text"))
    folder = new_work_dir(docs.sparkSession, "repeated-text")
    source.mapInArrow(_runs, _RUNS).write.parquet(folder)
    ranges = _repeated_ranges(docs.sparkSession.read.parquet(folder), source)
    per_text = ranges.distinct().groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "strings")).alias("ranges")
    )
    return (
        source.join(per_text, ["doc_id", "text_key"], "left")
        .withColumn("cut", _cut("text", "ranges.start", "ranges.strings"))
        .select(
            F.when(F.col("doc_id") != -(2**63), F.col("doc_id")).alias("doc_id"),
            F.octet_length("text").cast("long").alias("n_bytes"),
            "cut.kept",
            "cut.removed",
        )
    )


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document: bytes and runs removed, and a digest of the rest."""
    result = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return result.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
