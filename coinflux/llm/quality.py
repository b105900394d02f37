"""Quality rules as a short-circuit cascade.

Each rule is a column that tells whether a text fails. The cost and the share of
rejections of every rule are measured on a small sample; the rules are then
tried in the order of rejections per cost, and a text is judged by no rule after
the first that it fails. The order decides the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm.columns import WORD, without

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SAMPLE_ROWS = 2000


def count_features(docs: DataFrame, text_col: str = "text", window: int = 3) -> DataFrame:
    """``docs`` with counts over each whole text (0 for null), as longs.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    in ``SYMBOLS``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in sequences of ``window`` words that occur
    at least twice in the text. Input columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    runs = F.slice("__words", 1, F.greatest(F.size("__words") - window + 1, F.lit(0)))
    hashed = F.transform(runs, lambda w, i: F.xxhash64(w, *[F.get("__words", i + j) for j in range(1, window)]))
    # Equal sequences lie side by side once sorted; their positions tell which words they cover.
    ranked = F.sort_array(F.transform("__runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(x: Column, i: Column) -> Column:
        return (x["h"] == F.get("__ranked", i - 1)["h"]) | (x["h"] == F.get("__ranked", i + 1)["h"])

    places = F.array_sort(F.transform(F.filter("__ranked", lambda x, i: F.coalesce(repeats(x, i), F.lit(False))), lambda x: x["i"]))
    covered = F.transform("__places", lambda p, i: F.least(F.coalesce(F.get("__places", i + 1) - p, F.lit(window)), F.lit(window)))
    once = F.size(F.array_distinct("__runs")) == F.size("__runs")
    counted = (
        without(docs, *COUNTS, "__words", "__runs", "__ranked", "__places", "__lines")
        .withColumn("__words", F.regexp_extract_all(text, F.lit(f"({WORD})")))
        .withColumn("__runs", hashed)
        .withColumn("__ranked", F.when(~once, ranked))
        .withColumn("__places", places)
        .withColumn("__lines", lines)
    )
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)),
    }
    return counted.withColumns({k: v.cast("long") for k, v in counts.items()}).drop("__words", "__runs", "__ranked", "__places", "__lines")


def default_rules(text_col: str = "text") -> dict[str, Column]:
    """Rules over a text and its counts; true means that the text fails."""
    letters = F.regexp_count(F.col(text_col), F.lit(r"\p{L}"))
    capitals = F.regexp_count(F.col(text_col), F.lit(r"\p{Lu}"))
    return {
        "many symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated lines": 10 * F.col("n_dup_lines") > 3 * F.size(F.split(F.col(text_col), "\n")),
        "odd word length": (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "few letters": 10 * letters < 6 * F.col("word_chars"),
        "mostly capitals": 10 * capitals > 4 * letters,
    }


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names of the rules by rejections per second on ``sample``, best first."""
    spent = {}
    for name, fails in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(fails)).first()[0]
        spent[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -spent[name])


def passes_all(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Whether a text fails no rule; later rules are not computed for a text that has failed."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(False)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, text_col: str = "text", rules: Mapping[str, Column] | None = None) -> DataFrame:
    """``docs`` with the counts of ``count_features``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    sequences; so null and empty texts fail. ``kept``: the text passes the base
    check and every rule. Input columns with these names are replaced.
    """
    rules = rules or default_rules(text_col)
    counted = count_features(without(docs, "base_failed", "kept"), text_col)
    sample = counted.limit(SAMPLE_ROWS).cache()
    sample.count()
    order = order_rules(sample, rules)
    sample.unpersist()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes_all(rules, order)))
