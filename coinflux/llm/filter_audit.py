"""How filters interact: what each one removes in every order in which they can be applied.

Documents are counted by the set of filters that they fail, which gives a tensor
with one axis of length 2 for each filter. Whatever a step of an order removes
or keeps is a contraction of that tensor: each axis is reduced to the documents
that pass, to those that fail, or to all. So the table is read once, however
many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm.columns import map_batches
from coinflux.session import shared_dir

_WHITE = r"[\x20\x09-\x0D]+"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text_col: str = "text") -> dict[str, Column]:
    """Filters on a text that is not null, by letter; true means that it fails.

    A: under 100 words. B: under 80 different words in 100. C: over 10 capitals
    (A to Z) in 100 characters. D: a character of ``#$%&*|``.
    """
    text = F.col(text_col)
    words = F.array_remove(F.split(text, _WHITE), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, filters: Mapping[str, Column], copies: str | None, part_col: str, text_col: str, id_col: str) -> DataFrame:
    """``id, part, failed`` of every document; ``failed`` has one bit for each filter, the first one highest.

    With ``copies``, a last filter of that name fails documents whose text a smaller id has.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    given = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"), text.alias(text_col))
    bits = F.lit(0)
    for fails in filters.values():
        bits = 2 * bits + F.coalesce(fails, F.lit(False)).cast("int")
    # Two hashes with different seeds, 128 bits in all, stand for a text. Later steps read this small table, not the texts.
    marked = given.select("id", "part", bits.alias("failed"), F.xxhash64(text_col).alias("h"), F.xxhash64(F.lit(1), text_col).alias("g")).checkpoint()
    if copies is None:
        return marked.select("id", "part", "failed")
    first = marked.groupBy("h", "g").agg(F.min("id").alias("first")).withColumnsRenamed({"h": "fh", "g": "fg"})
    found = marked.join(first, F.col("id").eqNullSafe(F.col("first")) & (F.col("h") == F.col("fh")) & (F.col("g") == F.col("fg")), "left")
    return found.select("id", "part", (2 * F.col("failed") + F.col("fh").isNull().cast("int")).alias("failed"))


def contractions(names: list[str]) -> dict[str, np.ndarray]:
    """For each step of each order, how every axis of the tensor is reduced: arrays of (orders * steps, filters, 2)."""
    out = {"kept": [], "removed": [], "fails": [], "unique": []}
    for order in permutations(range(len(names))):
        for step, own in enumerate(order):
            earlier = order[:step]
            out["kept"].append([PASS if i in earlier or i == own else ALL for i in range(len(names))])
            out["removed"].append([FAIL if i == own else PASS if i in earlier else ALL for i in range(len(names))])
            out["fails"].append([FAIL if i == own else ALL for i in range(len(names))])
            out["unique"].append([FAIL if i == own else PASS for i in range(len(names))])
    return {k: np.array(v, dtype=np.int64) for k, v in out.items()}


def contract(tensor: np.ndarray, how: np.ndarray) -> np.ndarray:
    """Reduce a tensor of (2, ..., 2) once for each entry of ``how``."""
    axes = "abcdefghijklmnopqr"[: tensor.ndim]
    return np.einsum(f"{axes},{','.join('z' + a for a in axes)}->z", tensor, *how.transpose(1, 0, 2))


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    copies: str | None = "E",
    part_col: str = "lang",
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """What each filter removes at each step of every order: ``part, filter_order, step`` and ``COUNTS``.

    Filters have one-letter names and see the whole text, null as empty; a null
    verdict passes. One more, named by ``copies`` unless that is None, fails a
    text that a document with a smaller id has, in any part (no id counts as the
    largest). ``part``: the value of ``part_col``, null as empty text.

    ``kept``: documents left after the step. ``removed``: those it removes.
    ``redundant``: those that fail its filter but are gone already.
    ``unique_fails``: those that fail no other filter. ``good_lost`` and
    ``toxic_lost``: removed ones that ``labels`` (``doc_id, quality, toxic``)
    marks so; of repeated labels the highest counts. ``shapley``: ``removed`` of
    the filter summed over all orders. All are longs, with a row for every step
    even if it removes nothing; no documents give no rows.
    """
    filters = filters or text_filters(text_col)
    names = [*filters, *([copies] if copies else [])]
    marked = failed_filters(docs, filters, copies, part_col, text_col, id_col)
    known = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counted = (
        marked.join(known, F.col("id") == F.col("of"), "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    # A part has one cell for each set of failed filters, so this list is short.
    tensors = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        how, orders = contractions(names), list(permutations(range(len(names))))
        own = np.array(orders).ravel()
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                everyone, good, toxic = np.zeros((3, 2 ** len(names)), dtype=np.int64)
                for cell in cells:
                    everyone[cell["failed"]], good[cell["failed"]], toxic[cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
                everyone, good, toxic = (x.reshape((2,) * len(names)) for x in (everyone, good, toxic))
                removed = contract(everyone, how["removed"])
                total = np.array([removed[own == i].sum() for i in range(len(names))])
                columns = [
                    pa.array([part] * len(own)),
                    pa.array(["".join(names[i] for i in order) for order in orders for _ in order]),
                    pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))),
                    *map(pa.array, (
                        contract(everyone, how["kept"]), removed, contract(everyone, how["fails"]) - removed, contract(everyone, how["unique"]),
                        contract(good, how["removed"]), contract(toxic, how["removed"]), total[own],
                    )),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *COUNTS])

    return tensors.transform(map_batches, expand, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
