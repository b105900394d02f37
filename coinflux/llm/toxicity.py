"""Toxicity classifier: a convolutional network over hashed words.

A word is looked up by the hash of its letters and by those of its first three,
five and seven letters, and its vector is the sum of all four, so that other forms of a known word count. Filters of one, two and three words
slide over the whole text; the highest response of each filter anywhere in the
text feeds a logistic output. Words are counted in tasks, and the network is trained
here with numpy on a bounded sample. For each language the score is shifted so that the threshold that
separates held-out texts best falls on the same value everywhere. All labelled
texts that the network didn't learn from count for that, in histograms of their
scores; a language with few of them stays near the common threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.llm import hashing
from coinflux.llm.columns import map_batches, without

#: A text scores at least this if it is more likely toxic than not.
THRESHOLD = 0.3
WIDTHS = (1, 2, 3)
SIZE, FILTERS = 8, 8
STEMS = (3, 5, 7)
HASHES = 1 + len(STEMS)
#: Bins of a score histogram for a step of 1 in the score before the logistic function.
BINS = 64
#: Texts of each label at which a language's own threshold weighs as much as the common one.
OWN_TEXTS = 20
#: Labels that may be sent to every task.
BROADCAST_LABELS = 2_000_000


@dataclass
class ToxicityModel:
    """Hashes with their vectors (the last vector, of unknown words, stays 0), filters by width, output weights, and thresholds."""

    keys: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    rest: float = 0.0
    language_words: np.ndarray = field(default_factory=lambda: np.zeros((1, 1)))
    """For every known hash its log frequency in each language."""
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``HASHES`` hashes for every word of some texts, and the number of words of each text."""
    found = hashing.words(texts, letters_only=True)
    stems = [found.stretch(found.start, np.minimum(found.start + n, found.end)) ^ np.uint64(n) for n in STEMS]
    return np.stack([found.hashes(), *stems], axis=1), np.diff(found.first)


def _look_up(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash among the keys; the number of keys if unknown."""
    distinct, back = np.unique(hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
    return np.where(keys[at] == distinct, at, len(keys))[back].reshape(hashes.shape)


def _pad(places: np.ndarray, counts: np.ndarray, unknown: int) -> tuple[np.ndarray, np.ndarray]:
    """Put unknown words after each text, so that no filter spans two; returns the places and each text's start."""
    gap = max(WIDTHS)
    starts = np.concatenate([[0], np.cumsum(counts + gap)])
    padded = np.full((starts[-1], HASHES), unknown, dtype=np.int64)
    padded[np.arange(len(places)) + np.repeat(np.arange(len(counts)) * gap, counts)] = places
    return padded, starts[:-1]


def _respond(model: ToxicityModel, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word vectors, and the response of every filter at every word."""
    vectors = sum(model.vectors[padded[:, i]] for i in range(HASHES))
    out = np.zeros((len(vectors), len(WIDTHS) * FILTERS), dtype=np.float32)
    for i, width in enumerate(WIDTHS):
        part = out[: len(vectors) - width + 1, i * FILTERS : (i + 1) * FILTERS]
        for j in range(width):
            part += vectors[j : j + len(part)] @ model.filters[i][j]
    return vectors, out


def _logits(model: ToxicityModel, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    padded, starts = _pad(places, counts, len(model.keys))
    pooled = np.maximum(np.maximum.reduceat(_respond(model, padded)[1], starts, axis=0) + model.biases, 0)
    return pooled @ model.output + model.rest


def _language(model: ToxicityModel, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The language whose words a text uses most."""
    sums = np.concatenate([np.zeros((1, model.language_words.shape[1])), np.cumsum(model.language_words[places[:, 0]], axis=0, dtype=np.float64)])
    ends = np.concatenate([[0], np.cumsum(counts)])
    return (sums[ends[1:]] - sums[ends[:-1]]).argmax(axis=1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of some texts and each language: the texts that hold it, and the toxic ones among them."""
    for batch in batches:
        labels, langs = batch.column("label").to_numpy(), batch.column("number").to_numpy()
        for lang in np.unique(langs):
            mine = np.flatnonzero(langs == lang)
            held = [np.unique(np.frombuffer(batch.column("words")[i].as_buffer(), dtype=np.uint64)) for i in mine]
            words, place, n = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
            toxic = np.bincount(place, np.repeat(labels[mine], [len(x) for x in held]), minlength=len(words))
            columns = [words.view(np.int64), np.full(len(words), lang), n, toxic.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["word", "number", "n", "toxic"])


def _start(sample: DataFrame, rows: np.ndarray, labels: np.ndarray, langs: np.ndarray, known: int) -> ToxicityModel:
    """A network whose first component is how much more often toxic texts hold a word; the rest is random.

    ``rows`` names the texts of ``sample`` to learn from. Their words are counted where they are; only
    those that several texts hold come here.
    """
    rng = np.random.default_rng(5)
    chosen = sample.sparkSession.createDataFrame(list(zip(rows.tolist(), labels.astype(int).tolist(), langs.tolist())), "row long, label long, number long")
    counts = sample.select("row", "words").join(F.broadcast(chosen), "row").transform(map_batches, _count_words, "word long, number long, n long, toxic long")
    by_word = counts.repartition("word").groupBy("word", "number").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).groupBy("word")
    words = by_word.agg(F.sum("n").alias("texts"), F.sum("toxic").alias("toxic"), F.collect_list("number").alias("numbers"), F.collect_list("n").alias("ns")).persist(StorageLevel.DISK_ONLY)
    size = words.count()
    found = words.where("texts > 1").toArrow()
    if not found.num_rows:
        found = words.orderBy(F.col("word") < 0, "word").limit(1).toArrow()
    language_texts = np.zeros(int(langs.max()) + 1)
    for number, n in counts.groupBy("number").agg(F.sum("n")).collect():
        language_texts[number] = n
    words.unpersist()
    found = found.combine_chunks()
    keys = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, texts_with, toxic = keys[order], found["texts"].to_numpy()[order], found["toxic"].to_numpy()[order]
    by_language = np.zeros((len(keys), len(language_texts)))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    lengths = pc.list_value_length(found["numbers"]).to_numpy()
    by_language[np.repeat(place, lengths), pc.list_flatten(found["numbers"]).to_numpy()] = pc.list_flatten(found["ns"]).to_numpy()
    share, weight = float(np.clip(labels.mean(), 0.01, 0.99)), 3.0
    odds = np.log((toxic + weight * share) / (texts_with - toxic + weight * (1 - share))) - np.log(share / (1 - share))
    # The words that tell most either way: frequent ones for the language, one-sided ones for the label.
    worth = np.where(texts_with > 1, np.abs(odds) + 0.2 * np.log(texts_with), 0)
    best = np.sort(np.argsort(-worth, kind="stable")[: min(known, int((texts_with > 1).sum()) or 1)])
    vectors = np.zeros((len(best) + 1, SIZE), dtype=np.float32)
    vectors[:-1] = rng.normal(0, 0.01, (len(best), SIZE))
    vectors[:-1, 0] = odds[best]
    filters = [rng.normal(0, 0.05, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w, f in zip(WIDTHS, filters):
        f[:, 0] = np.abs(f[:, 0]) + 0.5 / w
    by_language = np.log((by_language[best] + 0.1) / (language_texts + 0.1 * size))
    words = np.zeros((len(best) + 1, by_language.shape[1]), dtype=np.float32)
    words[:-1] = by_language - by_language.mean(axis=1, keepdims=True)
    output = np.full(len(WIDTHS) * FILTERS, 0.1, dtype=np.float32)
    return ToxicityModel(keys[best], vectors, filters, np.full(len(output), -0.5, dtype=np.float32), output, -2.0, words)


def _known_words(sample: DataFrame, rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """The places among ``keys`` of the words of some texts of ``sample``, in the order of ``rows``."""
    spark = sample.sparkSession
    shared = spark.sparkContext.broadcast(keys)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.frombuffer(x.as_buffer(), dtype=np.uint64).reshape(-1, HASHES) for x in batch.column("words")]
            found = [_look_up(shared.value, x).astype(np.int32).tobytes() for x in hashes]
            yield pa.RecordBatch.from_arrays([batch.column("nth"), pa.array(found, pa.binary())], ["nth", "places"])

    wanted = spark.createDataFrame(list(zip(rows.tolist(), range(len(rows)))), "row long, nth long")
    found = sample.select("row", "words").join(F.broadcast(wanted), "row").transform(map_batches, look_up, "nth long, places binary").toArrow()
    # Views of the received bytes, not copies: these texts are the largest thing that the driver holds.
    held = [np.frombuffer(x.as_buffer(), dtype=np.int32).reshape(-1, HASHES) for x in found["places"]]
    return [held[i] for i in np.argsort(found["nth"].to_numpy())]


def _train(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, steps_wanted: int, batch: int = 64) -> None:
    """Adagrad on the logistic loss; only the words at a filter's highest response learn."""
    rng, rate = np.random.default_rng(6), 0.05
    steps = [np.full_like(x, 1e-2) for x in (model.vectors, *model.filters, model.biases, model.output)]
    rest_step = 1e-2
    for _ in range(-(-steps_wanted * batch // len(texts))):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            counts = np.array([len(texts[r]) for r in rows])
            padded, starts = _pad(np.concatenate([texts[r] for r in rows]), counts, len(model.keys))
            vectors, found = _respond(model, padded)
            ends = np.append(starts[1:], len(padded))
            best = np.stack([s + found[s : e - max(WIDTHS) + 1].argmax(axis=0) for s, e in zip(starts, ends)])
            pooled = np.take_along_axis(found, best, axis=0) + model.biases
            active = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-(active @ model.output + model.rest))) - labels[rows]
            error = (error / len(rows)).astype(np.float32)
            back = np.where(pooled > 0, error[:, None] * model.output, 0)
            grads = [np.zeros_like(f) for f in model.filters]
            changed: list[tuple[np.ndarray, np.ndarray]] = []
            for i, width in enumerate(WIDTHS):
                part = slice(i * FILTERS, (i + 1) * FILTERS)
                for j in range(width):
                    spot = best[:, part] + j
                    grads[i][j] = np.einsum("dfs,df->sf", vectors[spot], back[:, part])
                    change = (back[:, part, None] * model.filters[i][j].T[None]).reshape(-1, SIZE)
                    changed += [(padded[spot.ravel(), side], change) for side in range(HASHES)]
            places = np.concatenate([c[0] for c in changed])
            words, back_to = np.unique(places, return_inverse=True)
            total = np.zeros((len(words), SIZE), dtype=np.float32)
            np.add.at(total, back_to, np.concatenate([c[1] for c in changed]))
            total[words == len(model.keys)] = 0
            steps[0][words] += total**2
            model.vectors[words] -= rate * total / np.sqrt(steps[0][words])
            for value, step, grad in zip((*model.filters, model.biases, model.output), steps[1:], (*grads, back.sum(axis=0), error @ active)):
                step += grad**2
                value -= rate * grad / np.sqrt(step)
            rest_step += float(error.sum()) ** 2
            model.rest -= rate * float(error.sum()) / rest_step**0.5


def _separate(counts: np.ndarray) -> float:
    """The threshold with the fewest errors, each class weighing the same; the middle of the widest such gap.

    ``counts`` has a row for each bin in rising order: its number, other texts, toxic texts.
    """
    values, other, toxic = (counts[:, 0] + 0.5) / BINS, counts[:, 1], counts[:, 2]
    wrong = np.concatenate([[0], np.cumsum(toxic) / max(toxic.sum(), 1)]) + np.concatenate([[1], 1 - np.cumsum(other) / max(other.sum(), 1)])
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    gaps = np.concatenate([[0], np.diff(values), [0]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    return float(edges[best[gaps[best].argmax()]])


def _count(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers of texts by the language of their words, label and bin of the score."""
        model, names = shared.value, ["language", "label", "bin", "n"]
        for batch in batches:
            texts, labels = [t.lower() for t in batch.column("text").to_pylist()], batch.column("label").to_numpy()
            for part in hashing.batches(texts):
                hashes, counts = _features(texts[part])
                places = _look_up(model.keys, hashes)
                bins = np.floor(_logits(model, places, counts) * BINS).astype(np.int64)
                found, n = np.unique(np.stack([_language(model, places, counts), labels[part], bins]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*found, n)], names)

    return count


def _set_thresholds(model: ToxicityModel, labelled: DataFrame) -> None:
    """A threshold for each language from all of ``labelled`` (``label``, ``text``)."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    counted = labelled.select("label", "text").transform(map_batches, _count(shared), "language long, label long, bin long, n long")
    sums = [F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name) for label, name in ((0, "other"), (1, "toxic"))]
    rows = np.array([tuple(r) for r in counted.groupBy("language", "bin").agg(*sums).orderBy("bin", "language").collect()], dtype=np.int64).reshape(-1, 4)
    bins, place = np.unique(rows[:, 1], return_inverse=True)
    together = np.zeros((len(bins), 2), dtype=np.int64)
    np.add.at(together, place, rows[:, 2:])
    common = _separate(np.column_stack([bins, together])) if len(bins) else 0.0
    model.thresholds = np.full(model.language_words.shape[1], common)
    for number in range(len(model.thresholds)):
        own = rows[rows[:, 0] == number, 1:]
        fewest = own[:, 1:].sum(axis=0).min()
        if fewest:
            model.thresholds[number] += (_separate(own) - common) * fewest / (fewest + OWN_TEXTS)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "toxic",
    toxic_texts: int = 2000,
    other_texts: int = 4000,
    words: int = 1 << 17,
    steps: int = 600,
) -> ToxicityModel | None:
    """Train on at most about ``toxic_texts`` and ``other_texts`` labelled documents; None without both labels.

    ``labels`` gives 1 or 0 by id; rows with a null are skipped. The sample is drawn
    by a hash of the id before documents are read, so its size is bounded whatever
    the input. All other labelled documents serve to find a threshold for each language.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1, toxic_texts / sizes[1]).otherwise(other_texts / sizes[0])
    chosen = F.broadcast(usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [_features([t.lower()])[0].tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(held, pa.binary())], [*batch.schema.names[:-1], "words"])

    numbered = texts.join(chosen, "id").select(F.monotonically_increasing_id().alias("row"), "id", "label", "lang", "text")
    sample = numbered.transform(map_batches, prepare, "row long, id long, label int, lang string, words binary").persist(StorageLevel.DISK_ONLY)
    try:
        drawn = sample.drop("words").toArrow()
        order = np.argsort(drawn["id"].to_numpy(), kind="stable")
        rows, ids, label = drawn["row"].to_numpy()[order], drawn["id"].to_numpy()[order], drawn["label"].to_numpy()[order].astype(np.float64)
        _, lang = np.unique(np.array(drawn["lang"].to_pylist(), dtype=str)[order], return_inverse=True)
        if len(np.unique(label)) < 2:
            return None
        part = np.zeros(len(label), dtype=int)  # half gives the word statistics, a quarter trains, a quarter is held out for thresholds
        for value in (0, 1):
            mine = np.flatnonzero(label == value)
            part[mine] = np.array([0, 1, 0, 2])[np.arange(len(mine)) % 4]
        first = part == 0
        model = _start(sample, rows[first], label[first], lang[first], words)
        train = np.flatnonzero(part == 1)
        if len(np.unique(label[train])) < 2:
            train = np.arange(len(label))
        places = _known_words(sample, rows[train], model.keys)
    finally:
        sample.unpersist()
    _train(model, places, label[train], steps)
    held_out = usable
    if len(np.unique(label[part == 2])) == 2:
        learned = docs.sparkSession.createDataFrame([(i,) for i in ids[part < 2].tolist()], "learned long")
        held_out = usable.join(F.broadcast(learned), F.col("id") == F.col("learned"), "left_anti")
    if sum(sizes.values()) <= BROADCAST_LABELS:
        held_out = F.broadcast(held_out)
    _set_thresholds(model, texts.join(held_out, "id"))
    return model


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [(t or "").lower() for t in batch.column(-1).to_pylist()]
            scores = np.zeros(len(texts))
            for part in hashing.batches(texts) if model else ():
                hashes, counts = _features(texts[part])
                places = _look_up(model.keys, hashes)
                above = _logits(model, places, counts) - model.thresholds[_language(model, places, counts)]
                scores[part] = 1 / (1 + np.exp(-np.clip(above + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], [*batch.schema.names[:-1], "toxicity"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default) with ``toxicity`` between 0 and 1, from the whole text alone.

    A score of at least ``THRESHOLD`` calls a text toxic. Null and empty texts
    score like a text without known words; without a model every score is 0. An input
    column named ``toxicity`` is replaced.
    """
    kept = without(docs.select(*[f"`{c}`" for c in keep]) if keep else docs, "toxicity")
    given = docs.select(*[f"`{c}`" for c in kept.columns], F.col(text_col).alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields)
    return given.transform(map_batches, _score(shared), f"{fields}toxicity double")
