"""Ranked lexical search: the best documents for every item of a query set.

Documents are indexed in segments of about SEGMENT_BYTES of text. The terms of the items
are dealt to OWNERS owners, rare terms first. A bundle of items visits every segment with an
accumulator per item and promising document, and is handed from one owner's posting lists
to the next (one cogroup by segment each), which add their integer contributions.

Accumulators stay sparse without changing a result: a document is dropped only when its
score, with the most that later owners can add, stays below the score that TOP documents of
the item are already known to reach. One segment in PRIMING_SEGMENTS runs first to find it.

Items are taken in bundles of about BUNDLE_ITEMS; every bundle reads the documents once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.text_arrays import PUNCTUATION, Block, blocks
from tradelens.sources.workspace import cut_lineage, new_work_dir

TOP = 20
OWNERS = 4
BUNDLE_ITEMS = 256
SEGMENT_BYTES = 4_000_000
PRIMING_SEGMENTS = 16

#: Stands for a null id inside NumPy arrays; sorts first, as null does.
_NO_ID = -(1 << 63)
_INDEX = (
    "n_words long, n_docs long, ids array<long>, lengths array<long>, "
    "terms array<int>, sizes array<int>, docs array<int>, counts array<int>"
)
_LISTS = "segment long, owner int, terms array<int>, sizes array<int>, docs array<int>, gains array<long>, best array<long>"
_HELD = "segment long, ids array<long>, items array<int>, docs array<int>, scores array<long>"
_FOUND = "item_id long, doc_id long, score long"


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every term of a block: runs of letters and digits, A-Z as a-z."""
    starts, ends, text = block.words(PUNCTUATION)
    return block.word_hashes(starts, ends, fold_case=True), text


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _nullable(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.int64(), mask=ids == _NO_ID)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _array(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The values of a list column's only row."""
    return column[0].values.to_numpy(zero_copy_only=False)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = _ids(batch.column("item_id"))
        for block in blocks(batch.column("text")):
            hashes, text = _terms(block)
            yield pa.RecordBatch.from_arrays(
                [_nullable(ids[block.first + text]), pa.array(hashes.view(np.int64))], names=["item_id", "term"]
            )


@dataclass
class Bundle:
    """Items that travel together: for every item and term its number of repeats.

    ``item``, ``term`` and ``repeats`` are parallel and ordered by item; items and terms are
    numbered, ``item_ids`` and ``hashes`` (ascending) name them.
    """

    item_ids: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    term: np.ndarray
    repeats: np.ndarray


def _bundles(items: DataFrame) -> Iterator[Bundle]:
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = math.ceil(items.select("item_id").distinct().count() / BUNDLE_ITEMS)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        rows = own.mapInArrow(_item_terms, "item_id long, term long").groupBy("item_id", "term").count().toArrow()
        if rows.num_rows:
            item_ids, item = np.unique(_ids(rows["item_id"].combine_chunks()), return_inverse=True)
            hashes, term = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
            order = np.argsort(item, kind="stable")
            yield Bundle(item_ids, hashes, item[order], term[order], rows["count"].to_numpy()[order])


class _Segment:
    """Posting lists of consecutive documents for the terms of a bundle."""

    def __init__(self):
        self.bytes = self.n_words = self.n_docs = self.size = 0
        self.ids, self.lengths, self.postings = [], [], []

    def add(self, block: Block, ids: np.ndarray, hashes: np.ndarray) -> None:
        found, text = _terms(block)
        lengths = np.bincount(text, minlength=block.size)
        self.bytes += len(block.data)
        self.n_words += len(found)
        self.n_docs += int((lengths > 0).sum())
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        wanted = hashes[at] == found
        pairs, counts = np.unique(text[wanted] * len(hashes) + at[wanted], return_counts=True)
        docs, doc = np.unique(pairs // len(hashes), return_inverse=True)
        self.postings.append(np.stack([pairs % len(hashes), self.size + doc, counts]))
        self.ids.append(ids[docs])
        self.lengths.append(lengths[docs])
        self.size += len(docs)

    def row(self) -> pa.RecordBatch:
        ids, lengths = np.concatenate(self.ids), np.concatenate(self.lengths)
        term, doc, count = np.concatenate(self.postings, axis=1)
        # Documents are numbered in the order of their ids, so numbers settle equal scores.
        by_id = np.argsort(ids, kind="stable")
        number = np.empty(len(ids), dtype=np.int64)
        number[by_id] = np.arange(len(ids))
        order = np.argsort(term, kind="stable")
        terms, sizes = np.unique(term, return_counts=True)
        columns = [
            (ids[by_id], pa.int64()),
            (lengths[by_id], pa.int64()),
            (terms, pa.int32()),
            (sizes, pa.int32()),
            (number[doc[order]], pa.int32()),
            (count[order], pa.int32()),
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array([self.n_words]), pa.array([self.n_docs]), *[_lists(*c) for c in columns]],
            names=["n_words", "n_docs", "ids", "lengths", "terms", "sizes", "docs", "counts"],
        )


def _index(hashes: np.ndarray):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = _Segment()
        for batch in batches:
            ids = _ids(batch.column("doc_id"))
            for block in blocks(batch.column("text")):
                segment.add(block, ids[block.first : block.first + block.size], hashes)
                if segment.bytes >= SEGMENT_BYTES:
                    yield segment.row()
                    segment = _Segment()
        if segment.n_docs:
            yield segment.row()

    return build


def _owned_lists(owner: np.ndarray, weight: np.ndarray, n_docs: int, n_words: int):
    """Split every segment's lists by owner, with each document's contribution per term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                lengths, terms, sizes, docs, counts = (
                    _array(row.column(c)).astype(np.int64) for c in ("lengths", "terms", "sizes", "docs", "counts")
                )
                measure = 100 - 25 + 25 * lengths * n_docs // n_words
                gains = np.repeat(weight[terms], sizes) * (1_000_000_000 * counts // (1000 * counts + 12 * measure[docs]))
                for k in range(OWNERS):
                    own = owner[terms] == k
                    if own.any():
                        inside = np.repeat(own, sizes)
                        ends = np.cumsum(sizes[own])
                        best = np.maximum.reduceat(gains[inside], ends - sizes[own])
                        columns = [
                            (terms[own], pa.int32()),
                            (sizes[own], pa.int32()),
                            (docs[inside], pa.int32()),
                            (gains[inside], pa.int64()),
                            (best, pa.int64()),
                        ]
                        yield pa.RecordBatch.from_arrays(
                            [row.column("segment"), pa.array([k], pa.int32()), *[_lists(*c) for c in columns]],
                            names=["segment", "owner", "terms", "sizes", "docs", "gains", "best"],
                        )

    return split


def _visit(bundle: Bundle, owned: np.ndarray, later: np.ndarray, known: np.ndarray, last: bool):
    """One owner's turn with a segment's accumulators.

    ``owned`` marks the bundle's entries that this owner holds, ``later`` is the most that
    later owners can add to an item's document, ``known`` the score that TOP documents of
    the item reach.
    """
    item, term, repeats = bundle.item[owned], bundle.term[owned], bundle.repeats[owned]
    bounds = np.searchsorted(item, np.arange(len(bundle.item_ids) + 1))
    least = np.maximum(known - later, 1)

    def advance(held: pa.Table, lists: pa.Table) -> pa.Table:
        ids, items, docs, scores = (_array(held[c]) for c in ("ids", "items", "docs", "scores"))
        held_bounds = np.searchsorted(items, np.arange(len(bundle.item_ids) + 1))
        if lists.num_rows:
            terms, sizes, posted, gains = (_array(lists[c]) for c in ("terms", "sizes", "docs", "gains"))
            ends = np.cumsum(sizes, dtype=np.int64)
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            stop = ends[at]
            start = np.where(terms[at] == term, stop - sizes[at], stop)
        out = []
        for i in range(len(bundle.item_ids)):
            total = np.zeros(len(ids), dtype=np.int64)
            mine = slice(held_bounds[i], held_bounds[i + 1])
            total[docs[mine]] = scores[mine]
            for k in range(bounds[i], bounds[i + 1]) if lists.num_rows else ():
                total[posted[start[k] : stop[k]]] += repeats[k] * gains[start[k] : stop[k]]
            kept = np.flatnonzero(total >= least[i])
            if last:
                kept = kept[np.argsort(-total[kept], kind="stable")[:TOP]]
            out.append((np.full(len(kept), i), kept, total[kept]))
        items, docs, scores = (np.concatenate(column) for column in zip(*out))
        if last:
            columns = [_nullable(bundle.item_ids[items]), _nullable(ids[docs]), pa.array(scores)]
            return pa.Table.from_arrays(columns, names=["item_id", "doc_id", "score"])
        columns = [_lists(items, pa.int32()), _lists(docs, pa.int32()), _lists(scores, pa.int64())]
        return pa.Table.from_arrays(
            [held["segment"], held["ids"], *columns], names=["segment", "ids", "items", "docs", "scores"]
        )

    return advance


def _best(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def _search(docs: DataFrame, bundle: Bundle) -> DataFrame:
    """The best documents for the items of one bundle: item_id, doc_id, score, rank."""
    spark = docs.sparkSession
    index = cut_lineage(
        docs.mapInArrow(_index(bundle.hashes), _INDEX).withColumn("segment", F.monotonically_increasing_id())
    )
    totals = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = totals.docs or 0, totals.words or 1

    def per_term(table: DataFrame, column: str, combine) -> np.ndarray:
        pairs = table.select(F.inline(F.arrays_zip("terms", column))).groupBy("terms").agg(combine(column).alias("value"))
        rows, values = pairs.toArrow(), np.zeros(len(bundle.hashes), dtype=np.int64)
        values[rows["terms"].to_numpy()] = rows["value"].to_numpy()
        return values

    holders = per_term(index, "sizes", F.sum)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()])
    owner = np.empty(len(holders), dtype=np.int64)
    owner[np.argsort(holders, kind="stable")] = np.arange(len(holders)) * OWNERS // len(holders)

    folder = new_work_dir(spark, "posting-lists")
    index.mapInArrow(_owned_lists(owner, weight, n_docs, n_words), _LISTS).write.partitionBy("owner").parquet(folder)
    lists = spark.read.schema(_LISTS).parquet(folder)
    most = per_term(lists, "best", F.max)[bundle.term] * bundle.repeats
    entry_owner = owner[bundle.term]

    def run(segments: Column, known: np.ndarray) -> DataFrame:
        nothing = [F.array().cast(kind).alias(c) for c, kind in (("items", "array<int>"), ("docs", "array<int>"), ("scores", "array<long>"))]
        held = index.where(segments).select("segment", "ids", *nothing)
        for k in range(OWNERS):
            later = np.zeros(len(bundle.item_ids), dtype=np.int64)
            np.add.at(later, bundle.item[entry_owner > k], most[entry_owner > k])
            last = k == OWNERS - 1
            visit = _visit(bundle, entry_owner == k, later, known, last)
            own = lists.where(segments & (F.col("owner") == k)).select("segment", "terms", "sizes", "docs", "gains")
            held = held.groupBy("segment").cogroup(own.groupBy("segment")).applyInArrow(visit, _FOUND if last else _HELD)
        return held

    first = F.pmod(F.xxhash64("segment"), F.lit(PRIMING_SEGMENTS)) == 0
    nothing_known = np.zeros(len(bundle.item_ids), dtype=np.int64)
    primed = cut_lineage(_best(run(first, nothing_known)).drop("rank"))
    reached = primed.groupBy("item_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == TOP)
    rows, known = reached.toArrow(), nothing_known.copy()
    known[np.searchsorted(bundle.item_ids, _ids(rows["item_id"].combine_chunks()))] = rows["least"].to_numpy()
    return cut_lineage(_best(primed.unionByName(run(~first, known))))


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The TOP best documents for every item: item_id, rank (from 1), doc_id, score.

    Reads doc_id and text of ``docs``, item_id and text of ``items``. Equal scores stand in
    ascending order of doc_id, null first. Repeated document rows are documents of their own; repeated
    item rows count once, and different texts under one item_id are searched for together. Null and
    empty texts hold no terms. Items that no document shares a term with have no rows, and
    neither have empty tables.
    """
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], _FOUND + ", rank int")
    for bundle in _bundles(items):
        found = found.unionByName(_search(docs, bundle))
    return found.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents most similar to every benchmark item."""
    return best_documents(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
