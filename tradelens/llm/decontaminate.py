"""Benchmark passages inside documents, also when some words were changed.

Texts are sequences of plain words (case and punctuation dropped). A document holds an
item if some stretch of it is within one edit (word changed, left out or put in) for
every ten words of the item.

Every stretch that could be part of an item is mapped by the random walk of Chakraborty,
Goldenberg and Koucky: at step j the walk writes the word it stands on and moves on or
stays, as a random bit of (j, word) says. Two sequences a few edits apart fall back in
step soon, so their walks agree in most places: edit distance has become Hamming
distance. Hash tables over a few sampled places then find the items; WALKS x TABLES of
them bring the chance of a miss down, and every find is settled by the edit distance.
A walk sees some dozens of words, so walks start at several places along an item: wherever
its edits are, some walk meets no more than its share of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.text_arrays import PUNCTUATION, Block, blocks, mix
from tradelens.sources.workspace import new_work_dir

#: Items with fewer words are too short for walks; they are found by their exact words.
LEAST_WORDS = 5
WORDS_PER_EDIT = 10
WALKS, TABLES, PLACES = 4, 6, 3
#: Items sent to the tasks at a time; more are looked for in several passes.
ITEMS_AT_ONCE = 20_000
#: Lengths for which walks are compared; an item uses the largest that it reaches.
LENGTHS = (5, 7, 10, 14, 20, 28, 40)
_MATCHES = "array<struct<item_id: bigint, first_word: int, edits: int>>"


def _places(length: int) -> list[list[list[int]]]:
    """For each walk and step, the tables that sample it; steps are those that stay inside ``length`` words."""
    random = np.random.default_rng(length)
    steps = min(int(1.4 * length), 63)
    plan: list[list[list[int]]] = [[[] for _ in range(steps)] for _ in range(WALKS)]
    for walk in plan:
        for table in range(TABLES):
            for step in random.choice(steps, PLACES, replace=False):
                walk[step].append(table)
    return plan


_SAMPLED = {length: _places(length) for length in LENGTHS}


def walk_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Table keys (WALKS * TABLES x starts) of the walks that begin at ``starts``."""
    padded = np.concatenate([words, np.zeros(64, dtype=np.uint64)])
    keys = np.zeros((WALKS, TABLES, len(starts)), dtype=np.uint64)
    if not len(starts):
        return keys.reshape(WALKS * TABLES, 0)
    for walk in range(WALKS):
        at = starts.copy()
        for step, tables in enumerate(_SAMPLED[length][walk]):
            word = padded[at]
            for table in tables:
                keys[walk, table] = mix(keys[walk, table] + word)
            at += ((mix(word + np.uint64(walk + 1)) >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return keys.reshape(WALKS * TABLES, -1)


def walk_starts(size: int, length: int) -> np.ndarray:
    """Where walks of this length begin in an item: every half length, and so that the last one reaches its end."""
    return np.unique(np.append(np.arange(0, size - length + 1, max(length // 2, 1)), size - length))


def least_edits(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits between the item and any stretch of the text, and the end of the first such stretch.

    One bit per item word holds the differences between neighbouring cells of the usual table."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, edits = full, 0, len(item)
    best, end = edits, 0
    for at, word in enumerate(text):
        equal = masks.get(word, 0)
        across = (((equal & more) + more) ^ more) | equal
        equal |= less
        up, down = less | (~(across | more) & full), more & across
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | (~(equal | up) & full), up & equal
        if edits < best:
            best, end = edits, at + 1
    return best, end


def _sequence_keys(words: np.ndarray, size: int) -> np.ndarray:
    """One value for every ``size`` consecutive words."""
    keys = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        keys = mix(keys + words[k : k + len(keys)])
    return keys


class ItemIndex:
    """Benchmark items by the keys of their walks."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        self.ids, self.words = [], []
        for block in blocks(pa.array(texts, pa.large_string())):
            starts, ends, doc = block.words(PUNCTUATION)
            hashes = block.word_hashes(starts, ends, fold_case=True)
            bounds = np.searchsorted(doc, np.arange(block.size + 1))
            for i in range(block.size):
                if bounds[i + 1] > bounds[i]:
                    self.ids.append(item_ids[block.first + i])
                    self.words.append(hashes[bounds[i] : bounds[i + 1]])
        pairs = [mix(w[:-1]) + w[1:] for w in self.words]
        self.pairs = np.zeros(1 << 22, dtype=bool)
        if pairs:
            self.pairs[np.concatenate(pairs) >> np.uint64(42)] = True
        sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.short = {}
        for size in range(1, LEAST_WORDS):
            items = np.flatnonzero(sizes == size)
            if len(items):
                keys = np.concatenate([_sequence_keys(self.words[i], size) for i in items])
                self.short[size] = (np.sort(keys), items[np.argsort(keys, kind="stable")])
        reached = np.searchsorted(LENGTHS, sizes, side="right") - 1
        self.tables = {}
        for k, length in enumerate(LENGTHS):
            items = np.flatnonzero(reached == k)
            if len(items):
                starts = [walk_starts(sizes[i], length) for i in items]
                keys = np.concatenate([walk_keys(self.words[i], at, length).T for i, at in zip(items, starts)])
                order = np.argsort(keys, axis=0)
                item, offset = np.repeat(items, [len(at) for at in starts]), np.concatenate(starts)
                # Of the walks that lie side by side in an item, one has at most an equal share of its edits.
                edits = int((sizes[items] // WORDS_PER_EDIT // (sizes[items] // length)).max())
                self.tables[length] = (np.take_along_axis(keys, order, 0), item[order], offset[order], edits)

    def _starts(self, pair_sums: np.ndarray, length: int, edits: int) -> np.ndarray:
        """Word positions where a walk of this length may start: an edit breaks two word
        pairs at most, so enough of the pairs that follow must come from items."""
        n = len(pair_sums) - 1
        at = np.arange(n)
        return np.flatnonzero(
            pair_sums[np.minimum(at + length + edits, n)] - pair_sums[at] >= max(length - 1 - 2 * edits, 1)
        )

    def find(self, block: Block) -> list[list[dict]]:
        """Items in every text of a block: id, first word of the stretch about, edits."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in range(block.size)]
        starts, ends, doc = block.words(PUNCTUATION)
        if len(starts) and self.ids:
            words = block.word_hashes(starts, ends, fold_case=True)
            bounds = np.searchsorted(doc, np.arange(block.size + 1))
            hit = np.append(self.pairs[(mix(words[:-1]) + words[1:]) >> np.uint64(42)], False)
            pair_sums = np.concatenate([[0], np.cumsum(hit)])
            for length, (keys, items, offsets, edits) in self.tables.items():
                at = self._starts(pair_sums, length, edits)
                pairs = set()
                for table, key in enumerate(walk_keys(words, at, length)):
                    low = np.searchsorted(keys[:, table], key, side="left")
                    high = np.searchsorted(keys[:, table], key, side="right")
                    for row in np.flatnonzero(high > low):
                        same = slice(low[row], high[row])
                        begin = at[row] - offsets[same, table]
                        text = int(doc[at[row]])
                        pairs.update((text, int(b), int(i)) for b, i in zip(begin, items[same, table]))
                settled: dict[tuple[int, int], int] = {}
                for text, start, item in sorted(pairs):
                    if start > settled.get((text, item), start - 1):
                        reach = len(self.words[item]) // WORDS_PER_EDIT + 2
                        settled[text, item] = start + reach
                        self._settle(found[text], item, start, reach, words, bounds[text], bounds[text + 1])
            for size, (keys, items) in self.short.items():
                held = _sequence_keys(words, size)
                low, high = np.searchsorted(keys, held, side="left"), np.searchsorted(keys, held, side="right")
                for at in np.flatnonzero((high > low) & (doc[: len(held)] == doc[size - 1 :])):
                    for item in items[low[at] : high[at]]:
                        found[doc[at]].setdefault(int(item), (0, int(at - bounds[doc[at]])))
        return [
            [{"item_id": self.ids[i], "first_word": at, "edits": edits} for i, (edits, at) in sorted(items.items())]
            for items in found
        ]

    def _settle(
        self, found: dict, item: int, start: int, reach: int, words: np.ndarray, low: int, high: int
    ) -> None:
        """Note the item if it is held by the words around ``start``; starts up to ``reach`` words on are covered too."""
        own = self.words[item]
        allowed = len(own) // WORDS_PER_EDIT
        first = max(start - reach, low)
        edits, end = least_edits(own.tolist(), words[first : min(start + len(own) + 3 * reach, high)].tolist())
        if edits <= allowed and edits < found.get(item, (allowed + 1, 0))[0]:
            found[item] = (edits, int(max(first + end - len(own), low) - low))


def _matcher(index: ItemIndex) -> Callable[[Column], Column]:
    @F.arrow_udf(_MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("edits", pa.int32())]))
        return pa.array([items for block in blocks(texts) for items in index.find(block)], kind)

    return matches


def _found(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with benchmark_items, looked for in one pass."""
    part = items.collect()
    index = ItemIndex([row.item_id for row in part], [row.text for row in part])
    return docs.withColumn("benchmark_items", _matcher(index)(F.col("text")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with one more column, benchmark_items: the items found in the whole text
    (item_id, first_word, edits), an empty list if none.

    ``benchmark`` has item_id and text. Its texts of fewer than five words are found by exactly
    these words, its texts without a word never; repeated items are found each. Null and empty documents hold nothing.
    An existing column benchmark_items is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    passes = -(-items.count() // ITEMS_AT_ONCE)
    if passes <= 1:
        return _found(docs, items)
    # Each pass is written before the next index is built, so that one index at a time is held.
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "benchmark-items")
    text_key = F.sha2("text", 256)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        held = _found(docs.select("text"), part).where("size(benchmark_items) > 0")
        held.select(text_key.alias("_text_key"), "benchmark_items").distinct().write.parquet(f"{folder}/{k}")
    held = spark.read.parquet(*[f"{folder}/{k}" for k in range(passes)]).groupBy("_text_key").agg(
        F.sort_array(F.flatten(F.collect_list("benchmark_items"))).alias("_items")
    )
    return (
        docs.join(held, text_key == F.col("_text_key"), "left")
        .withColumn("benchmark_items", F.coalesce("_items", F.array().cast(_MATCHES)))
        .drop("_text_key", "_items")
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for every benchmark item found in a document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("benchmark_items").alias("item")).select("doc_id", "item.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with their own columns."""
    return benchmark_matches(docs, benchmark).where("size(benchmark_items) = 0").select(*docs.columns)
