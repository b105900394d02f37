"""The corpus pipeline on a small folder."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, sf0001).toPandas(), docs.schema)
        assert kept.columns == docs.columns
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert ids and set(ids) <= before, name
        docs, before = kept, set(ids)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert encoded.count() == docs.count() and encoded.where("not lossless").isEmpty()


def test_stages_keep_documents_without_known_language_and_all_columns(spark, sf0001):
    """Columns named like results of the operators, null and empty texts, repeated rows, and no ``lang`` at all."""
    real = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text, None, r.source, r.n_chars, "own", 1.5, "mine", None) for r in real.collect()]
    rows += [(-1, None, None, None, 0, "own", 1.5, "mine", None), (-2, "", None, "x", 0, "own", 1.5, "mine", None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity string, score double, shard string, lang_pred int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).columns == docs.columns, name
        docs = spark.createDataFrame(stage(spark, docs, sf0001).collect(), docs.schema)
        kept = docs.collect()
        assert len(kept) > 0.5 * len(rows), name
        assert {(r.toxicity, r.score, r.shard, r.lang_pred, r.lang) for r in kept} == {("own", 1.5, "mine", None, None)}, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == docs.count()
