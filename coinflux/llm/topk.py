"""Exact top-k search by inner product.

Every vector is scored against every query, but scores never leave their task.
Tasks count them in histograms; the bin that holds a query's k-th highest score
is found from the summed counts and divided again, until it is one whole number.
A last pass returns the rows at or above that score, and ties go to the smaller
id. A task reports only bins down to its own k-th score, since the k-th score
overall can't be lower, so it sends at most k counts or rows for each query.

An id may stand in several rows. All its different vectors count, and two ids
score the highest product of any of theirs, so an id is found once at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflux.llm.columns import map_batches
from coinflux.session import shared_dir

#: Queries that are scored at a time; each task holds this many vectors.
QUERY_BLOCK = 4096
#: Vectors that a task scores at a time.
ROWS = 2048
BINS = 1 << 16


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.int64)


def _scores(batches: Iterator[pa.RecordBatch], queries: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different ids and their highest scores, a row for each query; a query's own id scores the lowest number.

    If ids are repeated, rows with the same id must follow each other.
    """
    lowest, held = np.iinfo(np.int64).min, None
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            ids, vectors = part.column(0).to_numpy(), _matrix(part.column(1))
            # Doubles hold whole numbers up to 2**53 exactly and multiply faster.
            exact = float(np.abs(vectors).max()) * float(np.abs(queries["vectors"]).max()) * vectors.shape[1] < 2**53
            kind = np.float64 if exact else np.int64
            found = (queries["vectors"].astype(kind) @ vectors.T.astype(kind)).astype(np.int64)
            found[queries["ids"][:, None] == ids[None, :]] = lowest
            if not queries["repeated"]:
                yield ids, found
                continue
            first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            ids, found = ids[first], np.maximum.reduceat(found, first, axis=1)
            # The last id may go on in the next rows, so it waits for them.
            if held and held[0] == ids[0]:
                found[:, 0] = np.maximum(found[:, 0], held[1])
            elif held:
                yield np.array([held[0]]), held[1][:, None]
            held = ids[-1], found[:, -1].copy()
            if len(ids) > 1:
                yield ids[:-1], found[:, :-1]
    if held:
        yield np.array([held[0]]), held[1][:, None]


def _count(shared, k: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the highest bins that hold scores, between the ends given for each query."""
        queries, lowest = shared.value, np.iinfo(np.int64).min
        low, step = queries["low"][:, None], queries["step"][:, None]
        held: list[dict[int, int]] = [{} for _ in queries["ids"]]
        for _, found in _scores(batches, queries):
            best = np.sort(np.partition(found, -min(k, found.shape[1]), axis=1)[:, -min(k, found.shape[1]) :], axis=1)
            rows, places = np.nonzero((found >= best[:, :1]) & (found >= low) & (found > lowest))
            bins = np.minimum((found[rows, places] - low[rows, 0]) // step[rows, 0], BINS)
            keys, counts = np.unique(np.stack([rows, bins]), axis=1, return_counts=True)
            for row, bin_, n in zip(*keys.tolist(), counts.tolist()):
                held[row][bin_] = held[row].get(bin_, 0) + n
        out = [(i, b, n) for i, bins in enumerate(held) for b, n in sorted(bins.items(), reverse=True)[:k]]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["query", "bin", "n"])

    return count


def _select(shared, k: int):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """At most k rows for each query: scores from its k-th score up, highest first, ties by id."""
        queries, lowest = shared.value, np.iinfo(np.int64).min
        held: list[list[tuple[int, int]]] = [[] for _ in queries["ids"]]
        for ids, found in _scores(batches, queries):
            rows, places = np.nonzero((found >= queries["low"][:, None]) & (found > lowest))
            order = np.lexsort((ids[places], -found[rows, places], rows))
            rows, places = rows[order], places[order]
            first = np.searchsorted(rows, np.arange(len(held) + 1))
            for row in np.unique(rows).tolist():
                best = places[first[row] : min(first[row] + k, first[row + 1])]
                held[row] = sorted(held[row] + list(zip((-found[row, best]).tolist(), ids[best].tolist())))[:k]
        out = [(int(queries["ids"][i]), id_, -score) for i, rows in enumerate(held) for score, id_ in rows]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    return select


def _search(vectors: DataFrame, queries: list, k: int, reach: int, repeated: bool) -> DataFrame:
    """Top k of one block of queries whose vectors have one length; no score exceeds ``reach`` in size."""
    context = vectors.sparkSession.sparkContext
    state = {"ids": np.array([q[0] for q in queries]), "vectors": np.array([q[1] for q in queries], dtype=np.int64), "repeated": repeated}
    step = max(1, -(-2 * reach // BINS))
    state |= {"low": np.full(len(queries), -reach), "step": np.full(len(queries), step), "above": np.zeros(len(queries), dtype=np.int64)}
    while True:
        counted = vectors.transform(map_batches, _count(context.broadcast(state), k), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        down = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        # The bin with the k-th score is the first one, from the top, with k scores down to it; the last one if there are fewer.
        reached = counted.withColumn("down", down).groupBy("query").agg(F.max(F.when(F.col("down") >= k, F.col("bin"))).alias("bin"), F.min("bin").alias("least"))
        for query, bin_, least in reached.collect():
            state["low"][query] += state["step"][query] * (least if bin_ is None else bin_)
        if step == 1:
            return vectors.transform(map_batches, _select(context.broadcast(state), k), "query_id long, vec_id long, score long")
        step = max(1, -(-step // BINS))
        state["step"] = np.full(len(queries), step)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 1024.0) -> DataFrame:
    """The k vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Each component x counts as the whole number floor(scale * x). ``vectors`` and
    ``queries`` have the same columns; a query never finds its own id. Vectors
    that are null or empty, or hold a null or a component that is not finite,
    take no part, nor do rows with a null id; vectors are compared with those of
    the same length only. Scores must fit in a long. Equal rows count once; if an id
    has different vectors, its score is the highest that any of them reaches.
    Queries are taken in blocks of bounded size, each against all vectors.
    """
    shared_dir(vectors.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        ints = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
        return df.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & sound).select(F.col(id_col).cast("long").alias("id"), ints.alias("vector"))

    every = whole(vectors)
    repeated = not vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long")).count().where("count > 1").isEmpty()
    if repeated:
        every = every.distinct().repartition("id").sortWithinPartitions("id").checkpoint()
    asked = whole(queries).distinct().withColumn("length", F.size("vector")).repartitionByRange("length", "id").sortWithinPartitions("length", "id")
    longest = every.select(F.size("vector").alias("length"), F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x).alias("square"))
    norms = {r["length"]: r["square"] ** 0.5 for r in longest.groupBy("length").agg(F.max("square").alias("square")).collect()}
    found, block = [], []

    def search() -> None:
        length = len(block[0][1])
        own = max(float(np.linalg.norm(np.array(q[1], dtype=np.float64))) for q in block)
        same = every.where(F.size("vector") == length)
        found.append(_search(same, list(block), k, int(own * norms.get(length, 0.0)) + 1, repeated).checkpoint())
        block.clear()

    for row in asked.toLocalIterator():
        if block and (len(block) == QUERY_BLOCK or len(block[0][1]) != len(row["vector"])):
            search()
        block.append((row["id"], row["vector"]))
    if block:
        search()
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = reduce(DataFrame.unionAll, found).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
