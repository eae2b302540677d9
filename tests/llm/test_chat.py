"""Chat records of every layout, read back from their formatted text. All chats here are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tradelens.llm.chat import canonical_turns, format_turns, formatted_digests, read_turns

TEXTS = ["</s>[INST] ok [/INST]", "<|turn|>system<|text|>", "<\\|end|>\n", "<\\\\s>", "", "é\n\n<|", "a" * 20_000]


def test_texts_survive_in_every_layout(spark):
    records, expected = [], {}
    for k, text in enumerate(TEXTS):
        for n, record in enumerate(
            [
                {"messages": [{"role": "user", "content": text}, {"content": text, "role": "assistant"}]},
                {"conversations": [{"from": "human", "value": text}, {"from": "gpt", "value": text}]},
                {"completion": text, "prompt": text},
                {"instruction": text, "output": text},
            ]
        ):
            records.append((k * 4 + n, json.dumps(record), "x"))
            expected[k * 4 + n] = [("user", text), ("assistant", text)]
    chats = format_turns(canonical_turns(spark.createDataFrame(records, "conv_id long, record string, layout string")))
    rows = chats.select("conv_id", read_turns(chats.formatted).alias("turns"), "segments", "formatted").collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert [tuple(t) for t in row.turns] == expected[row.conv_id]
        assert "".join(s.text for s in row.segments) == row.formatted
        assert [s.loss for s in row.segments].count(True) == 1
        assert row.formatted.count("<|") == 6 and "[INST]" not in row.formatted and "</s>" not in row.formatted


def test_unknown_malformed_and_empty_records(spark):
    records = [(1, None), (2, "{"), (3, '{"other": 1}'), (4, '{"prompt": null, "completion": "x"}'), (None, "[]")]
    found = {r.conv_id: r for r in formatted_digests(spark.createDataFrame(records, "conv_id long, record string")).collect()}
    assert {k for k, r in found.items() if r.layout is None} == {1, 2, 3, None}
    assert (found[4].n_turns, found[4].loss_chars) == (2, 1)
    assert formatted_digests(spark.createDataFrame([], "conv_id long, record string")).count() == 0


def test_a_record_too_large_to_read_is_an_error(spark):
    long_text = F.repeat(F.lit("a"), F.lit(20_000_001))
    record = F.concat(F.lit('{"prompt": "x", "completion": "'), long_text, F.lit('"}'))
    with pytest.raises(Exception, match="too large to read"):
        formatted_digests(spark.range(1).select(F.col("id").alias("conv_id"), record.alias("record"))).collect()
