"""Language identification: known words first, then ever shorter character n-grams.

A word that the training texts know adds its log frequency in each language. An
unseen word is scored by its longest known n-grams: five characters, then four,
down to single letters. Case makes no difference, and a word is a run of letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflux.llm import hashing
from coinflux.llm.columns import map_batches, without

UNDETERMINED = "und"
#: Longest n-gram.
LONGEST = 5


@dataclass
class LanguageModel:
    """Languages in order, their shares, and for each n-gram size (0: words) sorted hashes with log frequencies by language."""

    languages: list[str]
    prior: np.ndarray
    keys: list[np.ndarray]
    scores: list[np.ndarray]


def _grams(found: hashing.Words, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of some words, and the number of the word that each belongs to."""
    counts = np.maximum(end - start - size + 1, 0)
    owner = np.repeat(np.arange(len(start)), counts)
    at = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return found.stretch(at, at + size), owner


def _count(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch.column("lang").to_pylist(), dtype=object), batch.column("text").to_pylist()
            for number, lang in enumerate(languages):
                chosen = [texts[i].lower() for i in np.flatnonzero(langs == lang)]
                for part in hashing.batches(chosen):
                    found = hashing.words(chosen[part], letters_only=True)
                    keys, first, counts = np.unique(found.hashes(), return_index=True, return_counts=True)
                    tables = [(keys, counts)]
                    for size in range(1, LONGEST + 1):
                        grams, _ = _grams(found, found.start[first], found.end[first], size)
                        tables.append(np.unique(grams, return_counts=True))
                    for size, (keys, counts) in enumerate(tables):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(keys), x, dtype=np.int64)) for x in (number, size)] + [pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                            ["lang", "size", "gram", "n"],
                        )

    return count


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 2000, entries: int | None = 100_000
) -> LanguageModel:
    """Learn word and n-gram frequencies from about ``per_language`` documents of each language.

    The sample is drawn by a hash of the id, so a rerun learns the same. Rows with
    a null text or language are skipped. Each table keeps its ``entries`` most frequent
    entries, or all of the sample's with None.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), [], [])
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, F.lit(per_language / sizes[lang])).otherwise(share)
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003).select("lang", "text")
    counts = sample.transform(map_batches, _count(languages), "lang long, size long, gram long, n long").groupBy("size", "gram")
    table = counts.agg(F.sum("n").alias("total"), *[F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))])
    if entries is not None:
        frequent = Window.partitionBy("size").orderBy(F.desc("total"), "gram")
        table = table.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= entries).drop("place")
    kept = table.drop("total").toArrow()
    size, gram = kept["size"].to_numpy(), kept["gram"].to_numpy().view(np.uint64)
    by_lang = np.stack([kept[f"n{i}"].to_numpy() for i in range(len(languages))], axis=1).astype(np.float64)
    keys, scores = [], []
    for n in range(LONGEST + 1):
        order = np.flatnonzero(size == n)
        order = order[np.argsort(gram[order])]
        seen = by_lang[order] + 0.1
        keys.append(gram[order])
        scores.append(np.log(seen / seen.sum(axis=0, keepdims=True)))
    shares = np.array([sizes[x] for x in languages], dtype=np.float64)
    return LanguageModel(languages, np.log(shares / shares.sum()), keys, scores)


def _look_up(model: LanguageModel, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes a table knows, and the place of each."""
    keys = model.keys[size]
    if not len(keys):
        return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return keys[at] == hashes, at


def _score_words(model: LanguageModel, found: hashing.Words) -> np.ndarray:
    """Log frequency by language of every word of a batch."""
    hashes, first, place = np.unique(found.hashes(), return_index=True, return_inverse=True)
    out = np.zeros((len(hashes), len(model.languages)))
    known, at = _look_up(model, 0, hashes)
    out[known] = model.scores[0][at[known]]
    unseen = np.flatnonzero(~known)
    for size in range(LONGEST, 0, -1):
        grams, owner = _grams(found, found.start[first[unseen]], found.end[first[unseen]], size)
        known, at = _look_up(model, size, grams)
        owner, at = owner[known], at[known]
        counts = np.bincount(owner, minlength=len(unseen))
        for lang in range(len(model.languages)):
            out[unseen, lang] = np.bincount(owner, model.scores[size][at, lang], minlength=len(unseen)) / np.maximum(counts, 1)
        unseen = unseen[counts == 0]
        if not len(unseen):
            break
    return out[place]


def _predict(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [(t or "").lower() for t in batch.column(-1).to_pylist()]
            names, sure = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for part in hashing.batches(texts):
                if not model.languages:
                    break
                found = hashing.words(texts[part], letters_only=True)
                sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(_score_words(model, found), axis=0)])
                counts = np.diff(found.first)
                total = model.prior + sums[found.first[1:]] - sums[found.first[:-1]]
                # Neighbouring words depend on each other: evidence counts by the root of their number.
                odds = (total - total.max(axis=1, keepdims=True)) / np.sqrt(np.maximum(counts, 1))[:, None]
                chance = np.exp(odds) / np.exp(odds).sum(axis=1, keepdims=True)
                for i in np.flatnonzero(counts):
                    names[part.start + i] = model.languages[int(total[i].argmax())]
                    sure[part.start + i] = chance[i].max()
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(sure)], [*batch.schema.names[:-1], "lang_pred", "score"])

    return predict


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) with ``lang_pred`` and ``score``, from the whole text alone.

    ``score`` is between 0 and 1. A text that is null or has no letter gets ``und``
    with score 0, and so does every text if the model knows no language. Input
    columns with these names are replaced.
    """
    kept = without(docs.select(*[f"`{c}`" for c in keep]) if keep else docs, "lang_pred", "score")
    given = docs.select(*[f"`{c}`" for c in kept.columns], F.col(text_col).alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return given.transform(map_batches, _predict(shared), f"{fields + ', ' if fields else ''}lang_pred string, score double")
