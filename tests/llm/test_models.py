"""Operators with vectorised Python inside tasks, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from coinflux.llm import jobs, langid, ngram_join, pieces, topk, toxicity
from pyspark.sql import functions as F


def grams(text):
    held = text.split()
    return {tuple(held[i : i + 5]) for i in range(max(len(held) - 4, 1))} if held else set()


def expected_classes(texts):
    """Every pair compared."""
    sets, links = {i: grams(t) for i, t in texts.items() if t is not None}, {i: set() for i in texts}
    for a in sets:
        for b in sets:
            same = texts[a] == texts[b]
            if a < b and (same or (sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9)):
                links[a].add(b)
                links[b].add(a)
    root = {}
    for start in sorted(texts):
        queue = [] if start in root else [start]
        while queue:
            node = queue.pop()
            if node not in root:
                root[node] = start
                queue += links[node]
    return {i: (root[i], len(links[i])) for i in texts}


def test_near_duplicates_against_all_pairs(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = {}
    for group in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([30, 80, 300]))]
        for _ in range(draw.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2])):
                copy[draw.randrange(len(copy))] = "changed"
            texts[len(texts) + 10] = " ".join(copy)
    for text in (None, None, "", "", " ", "one two", "one two", "one  two"):
        texts[len(texts) + 10] = text
    rows = [(i, t, 0, "x") for i, t in texts.items()] + [(10, texts[10], 0, "x"), (None, "lost", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int, digest string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.ngram_join(docs, block=8).collect()}
    assert found == expected_classes(texts)
    kept = [r.doc_id for r in ngram_join.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([i for i, (root, _) in found.items() if root == i] + [None], key=str)
    assert ngram_join.ngram_join(docs.limit(0)).collect() == []


def test_different_texts_under_one_id_all_count(spark):
    # Made-up rows: five texts under one id, one of them null, one repeated and one with a copy elsewhere.
    rows = [(1, "one text"), (1, "another text"), (1, "one text"), (1, None), (1, "a third"), (2, "a third"), (2, "a fourth"), (0, "a fourth"), (3, "a fifth")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = ngram_join.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "one text"), (1, "another text"), (1, None), (1, "a third"), (0, "a fourth"), (3, "a fifth")], key=str)
    assert sorted(map(tuple, ngram_join.ngram_join(docs).collect())) == [(0, 0, 1), (1, 1, 0), (1, 1, 0), (1, 1, 1), (2, 0, 1), (2, 1, 1), (3, 3, 0)]


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.9999)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.9999
    with pytest.raises(ValueError):
        ngram_join.choose_bands(0.1, 0.999999, 16)


def test_top_k_against_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(0, 0.3, 6)], 1) for i in range(300)]
    rows += [(i, rows[0][1], 1) for i in range(300, 330)]  # ties
    rows += [(1000, None, 1), (1100, [], 1), (1200, [None] * 6, 1), (1300, [float("nan")] * 6, 1), (1400, [float("inf")] + [0.0] * 5, 1), (None, [0.0] * 6, 1), (500, [0.1, 0.2], 1), (600, [0.3, -0.2], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(5)
    found = topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10).collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v, _ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(tuple(r) for r in found) == sorted(want)
    assert topk.top_k(vectors.limit(0), vectors, 10).collect() == []


def test_top_k_of_repeated_ids(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(0, 0.3, 6)]) for i in range(60)]
    rows += rows[:3] * 2 + [(i % 7, [float(x) for x in draw.normal(0, 0.3, 6)]) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = topk.top_k(vectors, vectors.where("vec_id % 10 = 0"), 10).collect()
    ids, whole = np.array([i for i, _ in rows]), np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    want = []
    for q in range(0, 60, 10):
        best = (whole[ids == q] @ whole.T).max(axis=0)
        scores = sorted((-int(best[ids == i].max()), i) for i in range(60) if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == want
    once = spark.createDataFrame(rows[:60], vectors.schema)
    asked = once.where("vec_id = 0")
    assert topk.top_k(once, asked.unionAll(asked), 10).collect() == topk.top_k(once, asked, 10).collect()


def test_pieces_equal_the_library_and_round_trip(spark, sf0001):
    from sentencepiece import SentencePieceProcessor

    model = pieces.model_file()
    library, own = SentencePieceProcessor(model_proto=model), pieces.Transducer(model)
    real = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    odd = ["", " ", "  a  b ", "\n\n x\ty", "ﬁ é café x²", "日本語 😀", "<s> </s> <0x41>", "\0", "aaaaaaaaaaa", "don't e.g. x_y.com v1.2,3", "ab" * 3000]
    for text in odd + real:
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(library.encode(text)) == text
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, "▁", *odd])], "doc_id long, text string, ids string")
    encoded = pieces.encode_pieces(docs, model)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert rows[0].ids is None and rows[0].n_ids == 0 and rows[1].lossless is False and rows[2].ids == []
    assert all(rows[i].lossless for i in range(2, len(rows)))
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded.drop("text"), model).collect() if r.doc_id != 1} == {0: None, **{i + 2: t for i, t in enumerate(odd)}}


def test_round_trip_is_judged_without_decoding_each_text(monkeypatch):
    own = pieces.Transducer(pieces.model_file())
    texts = ["plain words", "", None, "  é 日本語 😀 \ufffd", " x"]
    found = [own.encode(text or "") for text in texts]
    monkeypatch.setattr(own, "decode", lambda ids: pytest.fail("decoded on its own"))
    assert own.gives_back(texts, np.concatenate(found), np.cumsum([0, *map(len, found)])) == [True, True, None, True, True]
    monkeypatch.undo()
    assert own.gives_back(["other words"], found[0], np.array([0, len(found[0])])) == [False]


def test_unigram_path_has_the_least_weight():
    """A tiny model with scores, made up for the test."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, False
    for piece, score, kind in (("<unk>", 0, 2), ("▁", -2, 1), ("a", -3, 1), ("b", -3, 1), ("ab", -4, 1), ("▁a", -3.5, 1), ("bb", -9, 1)):
        model.pieces.add(piece=piece, score=score, type=kind)
    own = pieces.Transducer(model.SerializeToString())
    assert [own.raw[i].decode() for i in own.encode("abb")] == [" ", "ab", "b"] or own.encode("abb").tolist() == [1, 4, 3]
    assert own.encode("a?").tolist() == [5, 0]


@pytest.fixture
def held_out():
    """The folder with the most documents, so that there is enough to learn from."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_language_of_held_out_documents(spark, held_out):
    docs = spark.read.parquet(f"{held_out}/documents.parquet")
    found = jobs.identify_language(spark, held_out).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_held_out_documents(spark, held_out):
    labels = spark.read.parquet(f"{held_out}/labels.parquet")
    rows = jobs.score_toxicity(spark, held_out).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert np.mean(toxic) > 0.9 and np.mean(clean) < 0.03


def test_toxicity_thresholds_use_all_labelled_texts(spark, held_out):
    docs, labels = (spark.read.parquet(f"{held_out}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.learn_toxicity(docs, labels, toxic_texts=60, other_texts=120)  # about 15 toxic texts of the sample are held out
    assert len(model.thresholds) > 1 and len(set(model.thresholds)) == len(model.thresholds)


def test_models_on_odd_rows(spark):
    rows = [(1, None, None), (2, "", "en"), (3, "123 !?", "en"), (4, "the cat and the dog", "en"), (5, "der hund und die katze", "de"), (6, "der hund", None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, lang_pred int")
    model = langid.learn_languages(docs)
    found = {r.doc_id: r.lang_pred for r in langid.identify_language(docs, model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", 6: "de"}
    nothing = langid.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in langid.identify_language(docs, nothing).collect()} == {"und"}
    labels = spark.createDataFrame([(4, 1, "x"), (5, 0, "x"), (2, None, "x")], "doc_id long, toxic int, text string")
    for marks in (labels, labels.limit(0), labels.where("toxic = 1")):
        scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, marks)).collect()
        assert len(scored) == 6 and all(0 <= r.toxicity <= 1 for r in scored)


def test_texts_to_learn_from_stay_out_of_the_driver(spark, monkeypatch):
    """Made-up texts of 2,000 words, of which only a few stand in more than one text."""
    rows = [(i, " ".join(["vile" if i % 2 else "kind"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + j % 26)}{chr(97 + j // 26 % 26)}{chr(97 + j // 676)}" for j in range(2000)]), "en", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    received, to_arrow = [], type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda df: received.append(to_arrow(df)) or received[-1])
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), steps=5)
    assert model is not None and received
    assert sum(table.nbytes for table in received) < 40 * 2001 * toxicity.HASHES * 8 / 4
