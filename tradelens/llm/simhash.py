"""Near-duplicate documents by SimHash: fingerprints that differ in at most two bits.

Links between fingerprints are searched with the pigeonring principle. The 64 bits are
cut into SEGMENTS segments that lie in a ring. If two fingerprints differ in at most
MAX_DIFFERING bits, then from some segment on every chain of l consecutive segments holds
at most l * MAX_DIFFERING / SEGMENTS of the differences. The first three segments of such a
chain must therefore be equal (they are the key that brings candidates together), the
longer chains prune most candidates, and the rest are settled by all 64 bits.

A key shared by more than CROWDED fingerprints is not compared pair by pair. There, every
fingerprint names the 65 values within one bit of it: two fingerprints differ in at most two
bits exactly if they name a common value, and no value has more than 65 namers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tradelens.llm.components import components
from tradelens.sources.workspace import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DIFFERING = 2
SEGMENTS = 7
#: Fingerprints under one key that are compared with each other in one task.
CROWDED = 2048
#: Bytes of one text that are cut into words at a time.
PIECE_BYTES = 1 << 20

_EDGES = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
_MASKS = [(1 << high) - (1 << low) for low, high in zip(_EDGES, _EDGES[1:])]


def _chain(start: int, length: int) -> int:
    """Mask of ``length`` consecutive segments of the ring."""
    return sum(_MASKS[(start + i) % SEGMENTS] for i in range(length))


def _budget(length: int) -> int:
    return length * MAX_DIFFERING // SEGMENTS


#: Segments at the head of a chain that may not differ at all.
KEY_SEGMENTS = max(length for length in range(1, SEGMENTS) if _budget(length) == 0)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _pieces(data: bytes) -> Iterator[bytes]:
    """Parts of about PIECE_BYTES that end at white space."""
    start = 0
    while start < len(data):
        stop = start + PIECE_BYTES
        while stop < len(data) and data[stop] not in b" \t\n\r\x0b\x0c":
            stop += 1
        yield data[start:stop]
        start = stop


def fingerprint(text: str | None) -> int:
    """SimHash of a text: a bit is 1 if set in over half of the hashes of its shingles."""
    from xxhash import xxh64_intdigest

    words: list[bytes] = []
    ones, total = np.zeros(64, dtype=np.int64), 0
    # Bytes, unlike strings, split and fold case in ASCII alone.
    for piece in _pieces((text or "").encode().lower()):
        words = words[1 - SHINGLE_WORDS :] + piece.split()
        if len(words) < SHINGLE_WORDS:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-SHINGLE_WORDS]]).tolist()
        spans = zip(starts, (ends[SHINGLE_WORDS - 1 :] - 1).tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > total).tolist())


@F.arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """Fingerprints as signed 64-bit values."""
    return pa.array([_signed(fingerprint(text.as_py())) for text in texts], pa.int64())


def _links_in_bucket(values: np.ndarray, start: int) -> Iterator[tuple[int, int]]:
    """Links that join every group of similar fingerprints under one key, one fewer than its members."""
    chains = [(np.uint64(_chain(start, n)), _budget(n)) for n in range(KEY_SEGMENTS + 1, SEGMENTS + 1)]
    group = np.arange(len(values))
    for i in range(len(values) - 1):
        rest = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        differing = values[rest] ^ values[i]
        for mask, budget in chains:
            viable = np.bitwise_count(differing & mask) <= budget
            rest, differing = rest[viable], differing[viable]
        for j in rest:
            if group[j] != group[i]:
                yield int(values[i]), int(values[j])
                group[group == group[j]] = group[i]


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for start, values in zip(batch.column("start").to_pylist(), batch.column("members")):
            found += _links_in_bucket(values.values.to_numpy().view(np.uint64), start)
        ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def _neighbours(value: Column) -> Column:
    return F.array(value, *[value.bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64)])


def similar_fingerprints(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links a, b that connect all fingerprints within MAX_DIFFERING bits of each other.

    ``fingerprints`` has one distinct value per row in the column fingerprint. Not every
    similar pair is listed, but each is connected through listed ones.
    """
    value = F.col("fingerprint")
    keys = [value.bitwiseAND(F.lit(_signed(_chain(start, KEY_SEGMENTS)))) for start in range(SEGMENTS)]
    keyed = fingerprints.select("fingerprint", F.posexplode(F.array(*keys)).alias("start", "key"))
    shared = keyed.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1")
    candidates = cut_lineage(keyed.join(shared, ["start", "key"]))
    links = (
        candidates.where(F.col("size") <= crowded)
        .groupBy("start", "key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("start", "members")
        .mapInArrow(_bucket_links, "a long, b long")
    )
    named = (
        candidates.where(F.col("size") > crowded)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(_neighbours(value)).alias("named"))
        .groupBy("named")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .where("a <> b")
    )
    return links.unionByName(named)


def simhash_groups(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Fingerprint and group of every row of ``docs``: doc_id, fingerprint (long), component_id.

    Reads the columns doc_id and text. component_id is the smallest doc_id that can be
    reached over links. Null and empty texts, and texts of white space, have fingerprint 0 and
    are linked like any other. A null doc_id takes part but names no group that has another
    id. Repeated rows stay. An empty table gives an empty result.
    """
    signed = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), simhash("text").alias("fingerprint")))
    classes = cut_lineage(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = components(cut_lineage(similar_fingerprints(classes.select("fingerprint"), crowded)))
    members = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = cut_lineage(members.join(smallest, "component").select("fingerprint", "component_id"))
    return signed.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest id of its group."""
    groups = simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
