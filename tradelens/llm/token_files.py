"""Token ids in Parquet files made for selective reads.

One row per document, in ascending order of ids over all files: doc_id, part (number of
the file), part_start (ids of this file before the document), n_tokens and tokens. Token
lists are dictionary-encoded, counters delta-encoded. Small pages with an index let a
reader fetch the counters alone, or the tokens of a few documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tradelens.llm.text_arrays import Block, blocks, prefix_sums, span_hashes, mix
from tradelens.sources.workspace import new_work_dir, small_batches

END_ID = 2
#: Bytes of text per file. Words are encoded once per file, so larger files cost less.
FILE_BYTES = 128_000_000
#: Distinct pieces of text whose ids a task remembers; beyond that it starts afresh.
KNOWN_PIECES = 1_500_000
PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "compression": "zstd",
}
_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
#: White space outside ASCII, or ASCII separators: texts with any of it are encoded in one piece.
_RARE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CODES = mix(np.arange(5000, 5256, dtype=np.uint64))


class _Encoder:
    """Byte-level BPE that encodes each distinct piece of text once.

    A piece is a run of ASCII white space with the word after it. The tokenizer's own
    split never joins text across the start of such a run, so the ids of a text are the
    ids of its pieces in order.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.first, self.count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.int32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids = self._ids(pieces)
        count = np.array([len(x) for x in ids], dtype=np.int64)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.first = np.insert(self.first, at, len(self.pool) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.pool = np.concatenate([self.pool, np.array([i for x in ids for i in x], dtype=np.int32)])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and the number of ids of every text, each with its end id."""
        if len(self.keys) > KNOWN_PIECES:
            self._forget()
        _, ends, _ = block.words()
        # A piece begins where white space follows a word, or with its text.
        begins = np.zeros(len(block.data) + 1, dtype=bool)
        begins[ends] = True
        begins[block.bounds] = True
        begin = np.flatnonzero(begins[:-1])
        stop = np.append(begin[1:], len(block.data))
        keys = mix(span_hashes(prefix_sums(_CODES[block.data]), begin, stop) + (stop - begin).astype(np.uint64))
        unique, example, piece = np.unique(keys, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, unique), max(len(self.keys) - 1, 0))
        fresh = self.keys[at] != unique if len(self.keys) else np.ones(len(unique), dtype=bool)
        if fresh.any():
            raw = block.data.tobytes()
            spans = zip(begin[example[fresh]].tolist(), stop[example[fresh]].tolist())
            self._learn(unique[fresh], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.keys, unique)
        first, count = self.first[at][piece], self.count[at][piece]
        text = np.searchsorted(block.bounds, begin, side="right") - 1
        per_text = np.bincount(text, weights=count, minlength=block.size).astype(np.int64) + 1
        out = np.full(int(per_text.sum()), END_ID, dtype=np.int32)
        target = np.cumsum(count) - count + text
        inner = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        out[np.repeat(target, count) + inner] = self.pool[np.repeat(first, count) + inner]
        return out, per_text

    def encode_whole(self, text: str) -> list[int]:
        return self._ids([text])[0] + [END_ID]


def _token_rows(tokenizer_json: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _Encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids, count = encoder.encode(block)
                texts = batch.column("text").slice(block.first, block.size)
                rare = np.flatnonzero(pc.match_substring_regex(texts, _RARE_SPACE).to_numpy(zero_copy_only=False))
                if len(rare):
                    lists = np.split(ids, np.cumsum(count)[:-1])
                    for i in rare:
                        lists[i] = np.array(encoder.encode_whole(texts[i].as_py()), dtype=np.int32)
                    ids, count = np.concatenate(lists), np.array([len(x) for x in lists])
                ends = np.cumsum(count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.size),
                        pa.array(np.full(block.size, part, dtype=np.int32)),
                        pa.array(before + ends - count),
                        pa.array(count),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids)),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "tokens"],
                )
                before += int(ends[-1])

    return rows


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Encode doc_id and text of ``docs`` and write them to a new folder, ordered by doc_id.

    Null and empty texts become a single end id. Null ids come first. Rows of one id stand
    next to each other, ordered by a hash of their text. An empty table writes no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]
    with small_batches(docs.sparkSession):
        (
            source.repartitionByRange(max(1, -(-size // FILE_BYTES)), *order)
            .sortWithinPartitions(*order)
            .mapInArrow(_token_rows(tokenizer_json), _SCHEMA)
            .write.options(**PARQUET_OPTIONS)
            .parquet(folder)
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The files' rows with start, the ids of all documents before each. Columns not used are not read."""
    rows = spark.read.schema(_SCHEMA).parquet(folder)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    # One row per file. Read from storage its size is known, so Spark need not move the tokens to join it.
    offsets = new_work_dir(spark, "token-offsets")
    parts.select("part", before.alias("before")).write.parquet(offsets)
    return rows.join(spark.read.schema("part int, before long").parquet(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Checksum of a token list as little-endian unsigned 32-bit integers."""
    ids = tokens.values.to_numpy(zero_copy_only=False).astype("<u4")
    bounds = tokens.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    folder = new_work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, default_tokenizer())
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))
