"""Judge URLs by host rules and, where none fits, by two character models.

One variable-order Markov model learns from accepted URLs, one from rejected ones. Each
gives a character the share it had after the same last characters, smoothed with the
shares after shorter and shorter contexts. A URL is blocked if the rejected model explains
it better than the accepted one by more than a calibrated margin per character.

The models are Spark tables with one exact count for every sequence of characters that
occurs, so they grow with the URLs. URLs are scored some at a time, each part with the
weights of just the sequences in it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.text_arrays import blocks
from tradelens.sources.workspace import cut_lineage

#: Context lengths, from none to ORDERS - 1 characters (bytes of UTF-8).
ORDERS = 6
#: Bytes of URLs scored at a time, about.
PART_BYTES = 1_000_000
#: Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 2.0
#: Share of accepted URLs, set aside from training, that may be blocked.
FALSE_BLOCKS = 0.001
#: Host names with one of these words between dots, dashes or digits serve as rejected examples.
UNWANTED_WORDS = (
    "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "pills",
    "poker", "porn", "sex", "slots", "torrent", "viagra", "warez", "xxx",
)
#: (block or allow, host/path): for the host and its subdomains, where the path starts alike.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_PAD = "\n" * (ORDERS - 1)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without "://" or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct of the longest rule that fits (rule, action), null if none does."""
    fits = []
    for action, rule in rules:
        name, slash, start = rule.partition("/")
        fits.append(
            F.when(
                ((host == name) | host.endswith("." + name)) & path.startswith(slash + start),
                F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(action).alias("action")),
            )
        )
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size: int, rule: string, action: string>")


def _padded(urls: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(_PAD, pc.fill_null(urls, "").cast(pa.string()), "")


def _grams(urls: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every character with the longest context before it, as one number whose lowest byte is
    the character, and the URL it belongs to; some URLs at a time."""
    for block in blocks(_padded(urls)):
        start = np.arange(max(len(block.data) - ORDERS + 1, 0))
        url = np.searchsorted(block.bounds, start, side="right") - 1
        inside = start + ORDERS <= block.bounds[url + 1]
        start, url = start[inside], url[inside]
        gram = np.zeros(len(start), dtype=np.int64)
        for step in range(ORDERS):
            gram = gram << 8 | block.data[start + step]
        yield gram, url + block.first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uses = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("accepted", "rejected")]
        for gram, url in _grams(batch.column("url")):
            seen, at = np.unique(gram, return_inverse=True)
            counts = [np.bincount(at, weights=x[url], minlength=len(seen)).astype(np.int64) for x in uses]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *counts)], names=["gram", "accepted", "rejected"])


def _weights(grams: DataFrame) -> DataFrame:
    """For every gram, the log of its character's share after its context among rejected URLs
    minus that among accepted ones."""
    shares = None
    for order in range(ORDERS):
        own = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        after = Window.partitionBy(F.shiftright("gram", 8))
        table = (
            grams.groupBy(own.alias("gram"))
            .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
            .withColumns({f"{model}_seen": F.sum(model).over(after) for model in ("accepted", "rejected")})
        )
        shorter = {model: F.lit(1 / 256) for model in ("accepted", "rejected")}
        if shares is not None:
            table = table.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))).join(shares, "shorter")
            shorter = {model: F.col(f"{model}_share") for model in shorter}
        shares = table.select(
            F.col("gram").alias("shorter"),
            *(
                ((F.col(model) + SMOOTHING * share) / (F.col(f"{model}_seen") + SMOOTHING)).alias(f"{model}_share")
                for model, share in shorter.items()
            ),
        )
    return shares.select(F.col("shorter").alias("gram"), (F.ln("rejected_share") - F.ln("accepted_share")).alias("weight"))


def _part_grams(urls: pa.Table) -> pa.Table:
    grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(gram for gram, _ in _grams(urls.column("url")))]))
    return pa.table({"part": pa.array(np.full(len(grams), urls.column("part")[0].as_py())), "gram": pa.array(grams)})


def _score(urls: pa.Table, weights: pa.Table) -> pa.Table:
    known, weight = weights.column("gram").to_numpy(), weights.column("weight").to_numpy()
    order = np.argsort(known)
    known, weight = known[order], weight[order]
    totals, sizes = np.zeros(len(urls)), np.zeros(len(urls), dtype=np.int64)
    for gram, url in _grams(urls.column("url")):
        totals += np.bincount(url, weights=weight[np.searchsorted(known, gram)], minlength=len(urls))
        sizes += np.bincount(url, minlength=len(urls))
    return pa.table({"url": urls.column("url"), "margin": pa.array(totals / np.maximum(sizes, 1))})


def url_margins(known: DataFrame) -> DataFrame:
    """Every distinct url of ``known`` with its margin: log-likelihood under the rejected model
    minus that under the accepted one, per character.

    The columns accepted and rejected (0 or 1) say which model a URL trains, if any."""
    grams = known.mapInArrow(_count, "gram long, accepted long, rejected long")
    grams = cut_lineage(grams.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    urls = cut_lineage(known.select("url").distinct())
    parts = (urls.agg(F.sum(F.octet_length("url"))).first()[0] or 0) // PART_BYTES + 1
    urls = urls.withColumn("part", F.pmod(F.xxhash64("url"), F.lit(parts)).cast("long"))
    needed = urls.groupBy("part").applyInArrow(_part_grams, "part long, gram long").join(_weights(grams), "gram")
    return cut_lineage(
        urls.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(_score, "url string, margin double")
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, margin and verdict (allow or block) of the column url.

    A fitting rule decides; the longest one if several fit. Other URLs are blocked if
    their margin exceeds the calibrated one, which lets all but FALSE_BLOCKS of the
    accepted URLs pass and is never below 0. Null and malformed URLs have an empty host
    and path and no rule; null has margin 0 and is allowed. Columns of these names are replaced.
    """
    host, path = url_parts(F.col("url"))
    unwanted = r"(^|[.\-0-9])(" + "|".join(UNWANTED_WORDS) + r")([.\-0-9]|$)"
    aside = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    rejected = host.rlike(unwanted)
    known = pages.where("url is not null").select(
        "url", (~aside & ~rejected).cast("int").alias("accepted"), (~aside & rejected).cast("int").alias("rejected")
    )
    margins = url_margins(known).select(F.col("url").alias("_url"), F.col("margin").alias("_margin"))
    scored = pages.join(margins, F.col("url") == F.col("_url"), "left")
    passed = scored.where(aside & ~rejected & F.col("url").isNotNull()).select(
        F.percentile_approx("_margin", 1 - FALSE_BLOCKS, 100_000)
    )
    limit = max(passed.first()[0] or 0.0, 0.0)
    judged = scored.withColumns({"host": host, "path": path, "margin": F.coalesce("_margin", F.lit(0.0))})
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    method = F.when(F.col("margin") > limit, "block").otherwise("allow")
    return judged.withColumn("_rule", found).withColumns(
        {"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.action", method)}
    ).drop("_rule", "_url", "_margin")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    judged = judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "margin")
