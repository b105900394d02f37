"""Operators built from column functions, against plain Python on small rows made up for the tests."""

from __future__ import annotations

import re
import textwrap
from collections import Counter, defaultdict

import pytest
from coinflux.llm import chat, licenses, mixing, quality, sharding

SPACE = " \t\n\x0b\f\r"
ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c a b c", "x y\nx y\n\nx y \nz", "  nb sp", "Ünïcode ß | * & %", "a\x0bb\x0cc\rd",
    "the cat sat on the mat " * 40, "\n".join(["same line here"] * 30), "word " * 5000 + "end",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_counts(text):
    held, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    runs = [tuple(held[i : i + 3]) for i in range(len(held) - 2)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered |= {i, i + 1, i + 2}
    return (len(held), sum(map(len, held)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_plain_python(spark, sf0001):
    real = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    rows = [(i, t, "mine") for i, t in enumerate(ODD_TEXTS + real)]
    # A column named like a result, and one named like an inner step.
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert len(judged) == len(rows)
    for row in judged:
        counts = expected_counts(rows[row.doc_id][1])
        assert tuple(row[c] for c in quality.COUNTS) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)


def test_quality_keeps_clean_and_rejects_junk(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(docs).join(labels, "doc_id").where("n_words >= 50").collect()
    clean, junk = ([r.kept for r in judged if r.quality == q] for q in (1, 0))
    assert sum(clean) >= 0.97 * len(clean)
    assert sum(junk) <= 0.1 * len(junk)


def test_rule_order_prefers_cheap_rejection_and_not_the_verdict(spark):
    from pyspark.sql import functions as F

    rows = spark.range(100)
    rules = {"never": F.lit(False), "half": F.col("id") < 50}
    assert quality.order_rules(rows, rules) == ["half", "never"]
    verdicts = [[r[0] for r in rows.select(quality.passes_all(rules, order)).collect()] for order in (["half", "never"], ["never", "half"])]
    assert verdicts[0] == verdicts[1] == [i >= 50 for i in range(100)]


def expected_targets(sizes, weights, most):
    """Share, cap what is above the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = dict.fromkeys(order, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(target[s] for s in full)
        free = [s for s in order if s not in full]
        for s in free:
            target[s] = left * weight[s] / sum(weight[x] for x in free)
        over = {s for s in free if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        for s in over:
            target[s] = float(most * sizes[s])
        full |= over


def test_mix_reaches_targets(spark):
    rows, sources = [], ["b", "a", None, "é", "tiny", "Z", "empty"]
    for i in range(3000):
        source = "b" if i % 3 == 0 else sources[i % 6]
        rows.append((i, "w " * (i % 37 if source != "tiny" else 1), source, 5))
    rows += [(3000, None, "empty", 5), (3001, "", "empty", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    planned = mixing.plan_mix(docs, shards=8).collect()
    again = mixing.plan_mix(docs.repartition(7), shards=8).collect()
    assert {r.doc_id: r.shards for r in planned} == {r.doc_id: r.shards for r in again}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in planned:
        assert r.size == len(words(rows[r.doc_id][1]))
        assert len(r.shards) <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
    want = expected_targets(sizes, (1, 2, 3), 3)
    for source, size in want.items():
        assert target[source] == pytest.approx(size)
        assert taken[source] == pytest.approx(size, rel=0.02, abs=40)
    mixed = mixing.mix_sources(docs, shards=8).collect()
    assert Counter(r.doc_id for r in mixed) == Counter({r.doc_id: len(r.shards) for r in planned if r.shards})
    assert mixed[0].size == 5  # the input's own column stays
    assert mixing.plan_mix(docs.limit(0), shards=8).collect() == []


def test_tree_keeps_quotas_exact(spark):
    quotas = [100, 0, 7, 33]
    leaves = mixing.split_quotas(spark.createDataFrame([(quotas,)], "quotas array<long>"), 8, 1).collect()
    assert sorted(r.shard for r in leaves) == list(range(8))
    assert [sum(r.quotas[i] for r in leaves) for i in range(4)] == quotas
    assert max(sum(r.quotas) for r in leaves) - min(sum(r.quotas) for r in leaves) <= 1


def test_chats_keep_only_maximal_conversations(spark):
    # Made-up turns.
    long = [("system", "be kind"), ("user", "hi"), ("assistant", "hello <|user|> there"), ("user", None)]
    logs = {1: long[:2], 2: long, 3: long, 4: long[:1] + [("user", "other")], 5: [(None, "")], 6: long[1:3]}
    rows = [(c, i, r, t, "x") for c, turns in logs.items() for i, (r, t) in enumerate(turns)]
    rows += rows[:2] + [(None, None, "user", "lost", "x"), (None, 1, "us<|er", "stray", "x"), (None, 0, "system", "be kind", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chat string")
    chats = chat.format_chats(turns).collect()
    found = {r.conv_id: (r.n_turns, r.chat) for r in chats}
    assert sorted((r.conv_id for r in chats), key=str) == sorted([2, 4, 5, 6, None, None], key=str)
    assert {r.chat for r in chats if r.conv_id is None} == {"<|user|>\nlost", "<|us< |er|>\nstray"}
    assert found[2] == (4, "<|system|>\nbe kind\n<|user|>\nhi\n<|assistant|>\nhello < |user|> there\n<|user|>\n")
    assert chat.format_chats(turns.limit(0)).collect() == []


def test_chats_against_plain_python(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    logs = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        logs[r.conv_id].append((r.role, r.text))
    whole, first = {}, set()
    for conv, log in sorted(logs.items()):
        whole.setdefault(tuple(log), conv)
        first |= {tuple(log[:n]) for n in range(1, len(log))}
    assert sorted(r.conv_id for r in chat.format_chats(turns).collect()) == sorted(c for log, c in whole.items() if log not in first)


def test_licences_by_canonical_digest(spark):
    texts = [
        "Copyright (c) 2021 Someone\n\n" + licenses.MIT.upper().replace(",", " ,"), "Hello there.\nreleased under the   MIT Licence\nbye",
        "This software is distributed under the GNU General Public License v3", licenses.MIT + " and more", None, "", "...\n---", "Licensed under CC BY-NC 4.0.\n",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, digest int")
    found = {(r.doc_id, r.line, r.license) for r in licenses.scan_licenses(docs).collect()}
    assert {(0, 0, "MIT"), (1, 2, "MIT"), (2, 0, "GPL-3.0-only"), (7, 0, "CC-BY-NC-4.0")} <= found
    assert {d for d, _, _ in found} == {0, 1, 2, 7}


def test_full_licence_texts_and_headers(spark):
    shipped = {name: max(texts, key=len) for name, texts in licenses.KNOWN.items() if max(map(len, texts)) > 1000}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "Unlicense"} <= set(shipped)
    names = sorted(shipped)
    header = "# Copyright 2020 Someone\n#\n" + "\n".join(f"# {line}" for line in licenses.APACHE_HEADER.split("\n")) + "\nimport os\n"
    texts = [shipped[name] for name in names] + [header, 'Hello.\nLicensed under the Apache License, Version 2.0 (the "License");\n']
    found = {tuple(r) for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {(i, 0, name) for i, name in enumerate(names)} <= found
    assert {(len(names), 3, "Apache-2.0"), (len(names) + 1, 2, "Apache-2.0")} <= found


def test_licences_wrapped_inside_documents(spark):
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(licenses.MIT, 50))
    texts = [
        f"/*\n * Tool\n *\n * Copyright (c) 2019 Acme\n *\n{wrapped}\n */\nint main() {{}}\n",
        "Copyright (c) 2019 Acme. Licensed under the MIT License.", "About\n\nThis software is\nreleased under the\nISC licence.\n\nBye",
        "Licensed under the GNU General Public License, version 2 or newer", "A tool\n(c) 2019 Acme, Inc. and others\nBye",
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 6, "MIT"), (1, 0, "MIT"), (2, 3, "ISC")]


def test_shards_are_even_and_stable(spark):
    names = {f"s{i}": 1 for i in range(10)}
    before, after = sharding.fill_table(names), sharding.fill_table({k: w for k, w in names.items() if k != "s3"})
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != "s3") < 0.05 * len(before)
    heavy = Counter(sharding.fill_table({"a": 3, "b": 1, "gone": 0}, 1009))
    assert heavy["a"] == pytest.approx(3 * heavy["b"], abs=4) and "gone" not in heavy
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, slot string")
    placed = sharding.place_on_shards(rows, ["doc_id"], names).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_many_licence_lines_in_one_text(spark):
    lines = ["Licensed under the MIT License.", "nothing here", "Released under the ISC licence"] * 20000
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "x")], "doc_id long, text string")
    found = {(r.line, r.license) for r in licenses.scan_licenses(docs).collect()}
    assert found == {(i + 1, "MIT" if i % 3 == 0 else "ISC") for i in range(len(lines)) if i % 3 != 1}
