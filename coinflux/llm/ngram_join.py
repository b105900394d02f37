"""Near-duplicate join: documents whose sets of word n-grams have a high Jaccard similarity.

MinHash signatures are cut into bands; documents that agree on a band meet in
its bucket, and every pair that meets is verified on the full n-gram sets. The
numbers of bands and rows follow from the recall asked for at the threshold.

Nothing is paired inside the shuffle. Equal texts are joined as one text with a
number of copies. A bucket is cut into blocks of bounded size, and a task
compares two blocks at a time and returns, for each document, its number of
links and the smallest document it is connected with. So a large bucket spreads
over many tasks, and no row is written for a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.llm import hashing
from coinflux.llm.columns import map_batches, without
from coinflux.llm.components import connected_components
from coinflux.session import shared_dir

#: Rows of ids and digests that may be sent to every task: 24 bytes each, so 48 MB.
BROADCAST_IDS = 2_000_000


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Numbers of bands and of rows in a band.

    Takes the most rows (the fewest false candidates) with which a pair at the
    threshold still meets with the probability ``recall`` within ``most_hashes``.
    """
    for rows in range(16, 0, -1):
        meet = threshold**rows
        bands = 1 if meet >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - meet))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError(f"no banding reaches a recall of {recall} at {threshold} with {most_hashes} hashes")


def _signatures(width: int, bands: int, rows: int):
    rng = np.random.default_rng(20240501)
    factors = (rng.integers(0, 2**32, bands * rows, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
    shifts = rng.integers(0, 2**32, bands * rows, dtype=np.uint64).astype(np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys = np.zeros((len(texts), bands), dtype=np.int64)
            some = np.zeros(len(texts), dtype=bool)
            for part in hashing.batches(texts, 1 << 18):
                runs, counts = hashing.sequences(hashing.words(texts[part], letters_only=False), width)
                filled = part.start + np.flatnonzero(counts)
                if not len(filled):
                    continue
                some[filled] = True
                starts = np.concatenate([[0], np.cumsum(counts[counts > 0])[:-1]])
                short = (runs >> np.uint64(32)).astype(np.uint32)
                least = np.empty((len(filled), bands * rows), dtype=np.uint32)
                for i in range(bands * rows):
                    least[:, i] = np.minimum.reduceat(short * factors[i] + shifts[i], starts)
                joined = np.zeros((len(filled), bands), dtype=np.uint64)
                for i in range(rows):
                    joined = hashing.mix(joined + least[:, i::rows][:, :bands])
                keys[filled] = joined.view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(some, bands, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.ListArray.from_arrays(ends, keys[some].ravel())],
                ["id", "digest", "bands"],
            )

    return sign


def _sets(width: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column("text").to_pylist(), []
            for part in hashing.batches(texts):
                runs, counts = hashing.sequences(hashing.words(texts[part], letters_only=False), width)
                out += [np.unique(x).tobytes() for x in np.split(runs, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], ["id", "grams"])

    return shingle


def _shared(sets: list[np.ndarray], rows: int, columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of the first ``rows`` sets with the rest, or among all if there is no rest."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(seen > 1) - 1
    keep = seen[place] > 1
    owner, place = owner[keep], common[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    first = 0 if rows == len(sets) else rows
    total = np.zeros((rows, len(sets) - first), dtype=np.float64)
    for low in range(0, int(common[-1]) + 1 if len(grams) else 0, columns):
        a, b = np.searchsorted(place, [low, low + columns])
        held = np.zeros((len(sets), columns), dtype=np.float32)
        held[owner[a:b], place[a:b] - low] = 1
        total += held[:rows] @ held[first:].T
    return total


def _verify(threshold: float):
    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["side", "id"], kind="stable")
        sides = group["side"].to_numpy()
        rows = int((sides == 0).sum())
        first = rows if (sides == 1).any() else 0
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in group["grams"]]
        keys = np.stack(group["bands"].to_numpy())
        # A pair that meets in several buckets counts in the first of its common bands only.
        meeting = np.full((rows, len(ids) - first), keys.shape[1])
        for band in range(keys.shape[1] - 1, -1, -1):
            meeting[keys[:rows, None, band] == keys[None, first:, band]] = band
        own = np.isin(meeting, group["own_bands"].iloc[0])
        if not first:
            np.fill_diagonal(own, False)
        if own.any():
            sizes = np.array([len(s) for s in sets], dtype=np.float64)
            shared = _shared(sets, rows)
            own &= shared >= threshold * (sizes[:rows, None] + sizes[None, first:] - shared) - 1e-9
        else:
            own[:] = False
        links = np.zeros(len(ids), dtype=np.int64)
        links[:rows] += own @ copies[first:]
        if first:
            links[first:] += own.T @ copies[:rows]
        # The smallest document that each one is connected with inside these blocks.
        left, right = np.nonzero(own)
        right, root, before = right + first, ids.copy(), None
        while before is None or (root != before).any():
            before, low = root.copy(), np.minimum(root[left], root[right])
            np.minimum.at(root, left, low)
            np.minimum.at(root, right, low)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "root": root[linked], "links": links[linked]})

    return verify


def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word sequences is at least ``threshold``; a class holds all that
    are connected by links. Words are runs without white space, compared as they
    stand. A text of fewer words counts as one sequence.

    Returns ``<id_col>, class_id, n_links``: the smallest id of the class, and
    the number of other documents linked to this one, copies included. Equal
    texts are always linked, also empty ones. A document with a null text has no
    link. Rows with a null id are left out. Rows that repeat an id with the same
    text count as one document; different texts under one id are documents of
    their own, with a row for each. ``recall`` is the least probability that a
    linked pair of different texts is found. Ids must fit in a long.
    """
    return _classes(docs, id_col, text_col, **settings).select(F.col("id").alias(id_col), "class_id", "n_links")


def _classes(docs: DataFrame, id_col: str, text_col: str, width: int = 5, threshold: float = 0.8, recall: float = 0.9999, block: int = 256) -> DataFrame:
    """Result of ``ngram_join`` as ``id, digest, class_id, n_links, first``; ``first`` marks one document of each class."""
    shared_dir(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    worded = given.where(F.col("text").isNotNull()).withColumn("digest", F.unhex(F.md5("text")))
    signed = worded.transform(map_batches, _signatures(width, bands, rows), "id long, digest binary, bands array<long>").checkpoint()
    # From here to the classes, a text goes by a number of its own, since several may have one id.
    texts = (
        signed.groupBy("digest")
        .agg(F.min(F.struct("id", "bands")).alias("first"), F.countDistinct("id").alias("copies"))
        .select(F.monotonically_increasing_id().alias("id"), "digest", F.col("first.id").alias("least"), "first.bands", "copies")
        .checkpoint()
    )
    spread = texts.select("id", F.posexplode("bands").alias("band", "key"))
    buckets = spread.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(block))
    lists = (
        spread.join(buckets, ["band", "key"])
        .select("band", "key", "id", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("own"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .groupBy("band", "key", "low", "high")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("own") == F.col("low"), F.col("id")))).alias("left"),
            F.sort_array(F.collect_list(F.when(F.col("own") != F.col("low"), F.col("id")))).alias("right"),
        )
        .where((F.size("left") + F.size("right") > 1) & ((F.size("right") > 0) | (F.col("low") == F.col("high"))) & (F.size("left") > 0))
        .groupBy("left", "right")
        .agg(F.collect_set("band").alias("own_bands"))
        .withColumn("list", F.monotonically_increasing_id())
        .checkpoint()
    )
    met = lists.select("list", "own_bands", F.explode("left").alias("id"), F.lit(0).alias("side")).unionByName(
        lists.select("list", "own_bands", F.explode("right").alias("id"), F.lit(1).alias("side"))
    )
    candidates = met.select("id").distinct().join(texts.select("id", "least", "digest"), "id").checkpoint()
    if candidates.count() <= BROADCAST_IDS:
        candidates = F.broadcast(candidates)
    sets = worded.withColumnRenamed("id", "least").join(candidates, ["least", "digest"]).transform(map_batches, _sets(width), "id long, grams binary")
    found = (
        met.join(sets.groupBy("id").agg(F.min("grams").alias("grams")), "id")
        .join(texts.select("id", "bands", "copies"), "id")
        .groupBy("list")
        .applyInPandas(_verify(threshold), "id long, root long, links long")
        .checkpoint()
    )
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = classes.select(F.col("node").alias("id"), "component").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    own = F.struct("least", "digest")
    heads = classes.join(texts, "id").groupBy("component").agg(F.min(own).alias("head")).checkpoint()
    if heads.count() <= BROADCAST_IDS:
        heads = F.broadcast(heads)
    known = (
        texts.join(links, "id", "left")
        .join(classes, "id", "left")
        .join(heads, "component", "left")
        .select("digest", F.coalesce("head", own).alias("head"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    first = F.struct("id", "digest") == F.struct(F.col("head.least").alias("id"), F.col("head.digest").alias("digest"))
    placed = signed.select("id", "digest").distinct().join(known, "digest").select("id", "digest", F.col("head.least").alias("class_id"), "n_links", first.alias("first"))
    lone = given.groupBy("id").agg(F.count("text").alias("texts")).where("texts = 0")
    return placed.unionByName(
        lone.select("id", F.lit(None).cast("binary").alias("digest"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("first"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Keep one document of each class: the one with the smallest id, once.

    Documents with a null id or a null text stay. Different texts under one id are
    judged each on its own. Other settings are those of ``ngram_join``.
    """
    surplus = _classes(docs, id_col, text_col, **settings).where("not first").select(F.col("id").alias("__surplus"), F.col("digest").alias("__digest")).checkpoint()
    if surplus.count() <= BROADCAST_IDS:
        surplus = F.broadcast(surplus)
    docs = without(docs, "__surplus", "__digest")
    compared = F.col(id_col).isNotNull() & F.col(text_col).isNotNull()
    repeated = docs.where(compared).groupBy(id_col).count().where("count > 1")
    if not repeated.isEmpty():
        row = F.struct(*[f"`{c}`" for c in docs.columns])
        once = docs.where(compared).groupBy(F.col(id_col).alias("__id"), F.md5(text_col).alias("__text")).agg(F.first(row).alias("row"))
        docs = once.select("row.*").unionByName(docs.where(~compared))
    same = (F.col(id_col).cast("long") == F.col("__surplus")) & (F.unhex(F.md5(text_col)) == F.col("__digest"))
    return docs.join(surplus, same, "left_anti")
