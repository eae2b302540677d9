"""The corpus pipeline from documents to token files, stage by stage."""

from __future__ import annotations

import shutil

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm.token_files import default_tokenizer

COPY, HOLDS_ITEM, EMPTY, MISSING = range(9_000_001, 9_000_005)


def test_each_stage_works_on_what_the_last_one_kept(spark, small_dir, tmp_path, monkeypatch):
    """Adds a copy of a clean document, one that holds a benchmark item, an empty and a missing text."""
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    clean = spark.read.parquet(f"{small_dir}/labels.parquet").where("toxic = 0 and quality = 1").select("doc_id")
    first, second = documents.join(clean, "doc_id").where("n_chars between 600 and 5000").orderBy("doc_id").take(2)
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    added = {COPY: first.text, HOLDS_ITEM: f"{second.text[::-1]} {item} {second.text[::-1]}", EMPTY: "", MISSING: None}
    rows = [first.asDict() | {"doc_id": doc_id, "text": text} for doc_id, text in added.items()]
    documents.unionByName(spark.createDataFrame(rows, documents.schema)).write.parquet(f"{tmp_path}/documents.parquet")

    given = {}

    def recorded(name, stage):
        def apply(spark, docs, tables_dir):
            given[name] = docs
            return stage(spark, docs, tables_dir)

        return apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, recorded(name, stage)) for name, stage in corpus_pipeline.STAGES])
    tokens = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()

    assert all(set(docs.columns) == set(documents.columns) for docs in given.values())
    texts = [{r.doc_id: r.text for r in docs.select("doc_id", "text").collect()} for docs in given.values()]
    everything, not_toxic, distinct, unseen, mixed = texts
    assert all(after.items() <= before.items() for before, after in zip(texts, texts[1:]))
    assert {COPY, HOLDS_ITEM, EMPTY, MISSING} <= not_toxic.keys() and len(not_toxic) > 0.8 * len(everything)
    assert COPY not in distinct and {HOLDS_ITEM, EMPTY, MISSING} <= distinct.keys()
    assert HOLDS_ITEM not in unseen and {EMPTY, MISSING} <= unseen.keys()

    tokenizer, place = Tokenizer.from_file(default_tokenizer()), 0
    assert {r.doc_id for r in tokens} == mixed.keys()
    for r in tokens:
        assert (r.start, r.n_tokens, r.tokens[-1]) == (place, len(r.tokens), 2)
        assert tokenizer.decode(r.tokens[:-1], skip_special_tokens=False) == (mixed[r.doc_id] or "")
        place += r.n_tokens
