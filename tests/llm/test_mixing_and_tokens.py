"""Source targets against repeated resharing; token files against the plain tokenizer."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tradelens.llm import token_files
from tradelens.llm.mixing import mix_plan, mix_sources, source_targets
from tradelens.llm.token_files import default_tokenizer, ids_crc32, read_tokens, write_tokens


def _reshared(sizes, weights, epochs):
    """Share by weight; sources above their cap stop there and the rest is shared anew."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    fixed, left = {}, float(sum(sizes.values()))
    while True:
        free = [n for n in names if n not in fixed]
        shares = {n: left * weight[n] / sum(weight[f] for f in free) for n in free}
        above = [n for n in free if shares[n] > epochs * sizes[n]]
        if not above:
            return fixed | shares
        for n in above:
            fixed[n] = float(epochs * sizes[n])
            left -= fixed[n]


def test_targets_equal_repeated_resharing(spark):
    draw = random.Random(2)
    for _ in range(4):
        sizes = {n: draw.choice([0, 1, 10, 500, 9000]) for n in ["a", "B", "é", "z", None, ""][: draw.randint(2, 6)]}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(_reshared(sizes, (5, 2, 1), 3))


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "a", "a", "b", None]), i) for i in range(3000)]
    rows += [(None, None, "b", 0), (1, rows[1][1], rows[1][2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mix_plan(docs)
    got = plan.collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mix_plan(docs.repartition(7)).collect()))
    for target in {r.target for r in got}:
        taken = sum(r.taken for r in got if r.target == target)
        assert abs(taken - target) <= 80
    assert all(r.taken <= 3 * r.size for r in got)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect() if r.text) == sum(r.taken for r in got)
    assert mix_plan(docs.limit(0)).count() == 0


@pytest.mark.parametrize("known", [token_files.KNOWN_PIECES, 2])
def test_token_files_hold_the_tokenizer_ids_in_order(spark, tmp_path, monkeypatch, known):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "KNOWN_PIECES", known)
    texts = [None, "", "It's  a test.\n\n Twice  ", "a \n b  c", "\x1c x\ty", "  lead", "été 12,5 <|endoftext|> ok", "x" * 5000]
    rows = [(9 - i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (9, "again", "x")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, part string"), f"{tmp_path}/tokens", default_tokenizer())
    got = read_tokens(spark, f"{tmp_path}/tokens").withColumn("crc", ids_crc32("tokens")).orderBy("start").collect()
    plain = Tokenizer.from_file(default_tokenizer())
    expected = sorted((r[0] or -1, plain.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    assert sorted((r.doc_id or -1, r.tokens) for r in got) == expected
    assert [r.doc_id or -1 for r in got] == [doc_id for doc_id, _ in expected]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert all(r.crc == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in got)
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", default_tokenizer())
    assert read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_texts_reach_the_encoder_in_small_batches(spark, tmp_path, monkeypatch):
    import pyarrow as pa

    def batch_sizes(tokenizer_json):
        def rows(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": 0, "part": 0, "part_start": 0, "n_tokens": batch.num_rows, "tokens": []}],
                    pa.schema(
                        {"doc_id": pa.int64(), "part": pa.int32(), "part_start": pa.int64(), "n_tokens": pa.int64(),
                         "tokens": pa.list_(pa.int32())}
                    ),
                )

        return rows

    monkeypatch.setattr(token_files, "_token_rows", batch_sizes)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    write_tokens(spark.range(2500).selectExpr("id doc_id", "'a' text"), f"{tmp_path}/sizes", default_tokenizer())
    sizes = [r.n_tokens for r in spark.read.parquet(f"{tmp_path}/sizes").collect()]
    assert sum(sizes) == 2500 and max(sizes) <= 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
