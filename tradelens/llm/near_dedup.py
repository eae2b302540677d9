"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

Documents with equal shingle sets form one class; everything below compares classes,
so a text copied many times costs one comparison.

1. Signatures are cut into BANDS bands. Classes that share a band are candidates; at a
   similarity of 0.75 two classes share none of the 32 bands with a chance of 5e-6.
2. A band may be shared by very many near copies, so its classes are first compared with
   one of them only: the hub, which shares most bands with others. That joins large
   groups with one comparison per member.
3. In bands that still hold several components, all pairs between components are looked
   at inside tasks, in blocks of BLOCK members, and only confirmed links leave a task.

Every comparison starts with the signatures' collision-corrected estimate; what it does
not rule out (by five standard deviations) is settled on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import hyperminhash
from tradelens.llm.components import components
from tradelens.llm.text_arrays import blocks
from tradelens.sources.workspace import cut_lineage

BANDS = 32
BLOCK = 1024
SIMILAR_PERCENT = 75
_BAND_BYTES = 2 * hyperminhash.REGISTERS // BANDS

_SIGNED = "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"
_LINKS = "a binary, b binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = hyperminhash.sign(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(sizes, pa.int64()),
                pa.array([row.tobytes() for row in digests], pa.binary()),
                pa.array([row.tobytes() for row in signatures], pa.binary()),
            ],
            names=["doc_id", "text_key", "n_shingles", "set_key", "registers"],
        )


def _matrix(registers: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(registers), dtype=np.uint16).reshape(len(registers), hyperminhash.REGISTERS)


def _promising(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Pairs that the estimate does not rule out. Small sets make rough signatures, hence the second term."""
    limit = SIMILAR_PERCENT / 100
    spread = np.sqrt(limit * (1 - limit) * (1 / hyperminhash.REGISTERS + 1 / np.maximum(np.minimum(size_a, size_b), 1)))
    fits = 100 * np.minimum(size_a, size_b) >= SIMILAR_PERCENT * np.maximum(size_a, size_b)
    return fits & (hyperminhash.similarity(a, b, size_a, size_b) >= limit - 5 * spread)


class _Sets:
    """Full shingle sets of the texts of one group."""

    def __init__(self, texts: pd.Series):
        hashes, owners = [], []
        for block in blocks(pa.array(texts, pa.large_string())):
            found, doc = hyperminhash.shingle_sets(block)
            hashes.append(found)
            owners.append(doc + block.first)
        self.hashes = np.concatenate(hashes)
        owner = np.concatenate(owners)
        self.bounds = np.searchsorted(owner, np.arange(len(texts) + 1))

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of the others share enough of their union with the one."""
        own = self.hashes[self.bounds[one] : self.bounds[one + 1]]
        sizes = self.bounds[others + 1] - self.bounds[others]
        theirs = np.concatenate([self.hashes[self.bounds[k] : self.bounds[k + 1]] for k in others])
        at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
        ends = np.cumsum(sizes)
        common = np.concatenate([[0], np.cumsum(own[at] == theirs)])
        common = common[ends] - common[ends - sizes]
        return 100 * common >= SIMILAR_PERCENT * (len(own) + sizes - common)


def _confirm_hub(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("is_hub", ascending=False, ignore_index=True)
    others = np.arange(1, len(group))
    if not len(others):
        return pd.DataFrame({"a": [], "b": []})
    linked = group.set_key[others[_Sets(group.text).similar(0, others)]]
    return pd.DataFrame({"a": linked, "b": group.set_key[0]})


def _open_pairs(group: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Per member, the later members of other components worth comparing here: those in
    the group's other block (or its only one) for which this is the first shared band."""
    signatures = _matrix(group.registers)
    bands = signatures.reshape(len(group), BANDS, -1)
    size, component = group.n_shingles.to_numpy(), group.component.to_numpy()
    band, block = int(group.band_no.iloc[0]), group.block.to_numpy()
    two_blocks = block.min() != block.max()
    for i in range(len(group) - 1):
        rest = np.arange(i + 1, len(group))
        rest = rest[(component[rest] != component[i]) & ((block[rest] != block[i]) | (not two_blocks))]
        if len(rest) and band:
            rest = rest[~(bands[rest, :band] == bands[i, :band]).all(axis=2).any(axis=1)]
        if len(rest):
            ones = np.broadcast_to(signatures[i], (len(rest), signatures.shape[1]))
            rest = rest[_promising(ones, signatures[rest], np.full(len(rest), size[i]), size[rest])]
        if len(rest):
            yield i, rest


def _still_open(group: pd.DataFrame) -> pd.DataFrame:
    wanted = np.zeros(len(group), dtype=bool)
    for i, rest in _open_pairs(group):
        wanted[i] = True
        wanted[rest] = True
    return group[wanted]


def _confirm_pairs(group: pd.DataFrame) -> pd.DataFrame:
    group = group.reset_index(drop=True)
    sets, found = _Sets(group.text), []
    for i, rest in _open_pairs(group):
        found += [(group.set_key[j], group.set_key[i]) for j in rest[sets.similar(i, rest)]]
    return pd.DataFrame(found, columns=["a", "b"])


def _candidates(classes: DataFrame) -> DataFrame:
    """Classes that share a band with another, once per such band, with how many share it
    and the band's hub."""
    key = [
        F.xxhash64(F.lit(band), F.substring("registers", band * _BAND_BYTES + 1, _BAND_BYTES)) for band in range(BANDS)
    ]
    bands = classes.select("set_key", F.posexplode(F.array(*key)).alias("band_no", "band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = cut_lineage(bands.join(shared, "band"))
    weight = members.groupBy("set_key").agg(F.sum("members").alias("weight"))
    hubs = members.join(weight, "set_key").groupBy("band").agg(F.max(F.struct("weight", "set_key")).alias("best"))
    return members.join(hubs.select("band", F.col("best.set_key").alias("hub")), "band")


def _hub_links(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    pairs = members.where("set_key <> hub").select("set_key", "hub").distinct()
    own = classes.select("set_key", "n_shingles", "registers")
    other = own.toDF("hub", "hub_shingles", "hub_registers")

    @F.pandas_udf("boolean")
    def promising(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        return pd.Series(_promising(_matrix(a), _matrix(b), size_a.to_numpy(), size_b.to_numpy()))

    pairs = cut_lineage(
        pairs.join(own, "set_key")
        .join(other, "hub")
        .where(promising("registers", "hub_registers", "n_shingles", "hub_shingles"))
        .select("hub", "set_key")
    )
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    groups = (
        pairs.join(parts, "hub")
        .select("hub", F.pmod(F.hash("set_key"), "parts").alias("part"), "set_key", F.lit(False).alias("is_hub"))
        .unionByName(
            parts.select(
                "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("hub").alias("set_key")
            ).withColumn("is_hub", F.lit(True))
        )
    )
    return groups.join(texts, "set_key").groupBy("hub", "part").applyInPandas(_confirm_hub, _LINKS)


def _remaining_links(members: DataFrame, classes: DataFrame, texts: DataFrame, found: DataFrame) -> DataFrame:
    # A band's hub has been compared with all others in it, so it is left out here.
    known = members.where("members > 2 and set_key <> hub").join(found.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")
    )
    mixed = known.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    blocks_of = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks_of).cast("int")
    rows = (
        known.join(mixed.where("low <> high").select("band"), "band")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_of - 1)))
        .select(
            "band", "band_no", "set_key", "component", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
        .join(classes.select("set_key", "n_shingles", "registers"), "set_key")
    )
    keys = ["band", "low", "high"]
    open_rows = rows.groupBy(*keys).applyInPandas(_still_open, rows.schema)
    return open_rows.join(texts, "set_key").groupBy(*keys).applyInPandas(_confirm_pairs, _LINKS)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by a similarity of at least 0.75.

    Reads the columns doc_id and text of ``docs`` and returns one row per row of it:
    doc_id, text_key (64-bit hash of the text), n_shingles (size of the set),
    component (opaque key of the group; null without words) and component_id (smallest
    doc_id of the group).

    Null and empty texts, and texts of white space, have empty sets and are linked with
    nothing: component_id is their own doc_id. Repeated rows fall in one group. A null
    doc_id takes part but never names a group that has another id. An empty table gives
    an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = cut_lineage(source.mapInArrow(_sign, _SIGNED))
    classes = cut_lineage(
        signed.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("text_key").alias("text_key"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
        )
    )
    members = cut_lineage(_candidates(classes))
    needed = members.select("set_key").distinct().join(classes.select("set_key", "text_key"), "set_key")
    texts = cut_lineage(
        source.select("text_key", "text").join(needed, "text_key").groupBy("set_key").agg(F.first("text").alias("text"))
    )
    links = cut_lineage(_hub_links(members, classes, texts))
    found = components(links)
    more = cut_lineage(_remaining_links(members, classes, texts, found))
    if not more.isEmpty():
        # What is known already enters as one link per class, so few steps remain.
        found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = (
        found.join(classes.select(F.col("set_key").alias("node"), "first_id"), "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    groups = found.join(named, "component").select(F.col("node").alias("set_key"), "component", "component_id")
    own = classes.select("set_key", "first_id").join(groups, "set_key", "left")
    return signed.join(own, "set_key", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("component"),
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "first_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its near-duplicate group; the smallest id of a group is kept."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every near-duplicate group, with all its columns.

    The smallest doc_id stays (rows repeated under one id leave one). Documents
    without words all stay.
    """
    groups = near_duplicates(docs).where("component is not null")
    chosen = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("best")
    )
    keys = chosen.select(
        F.coalesce("best.doc_id", F.lit(-1)).alias("_id"), F.col("best.text_key").alias("_key")
    ).distinct()
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    marked = docs.where(has_words).withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_key": F.xxhash64("text")}
    )
    kept = marked.join(keys, ["_id", "_key"]).dropDuplicates(["_id", "_key"]).select(*docs.columns)
    return kept.unionByName(docs.where(~has_words))
