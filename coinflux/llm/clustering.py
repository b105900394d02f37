"""Clustering of vectors around centroids, exact to the last whole number.

Vectors are rotated onto their principal axes once, and the leading coordinates
are stored with the length of the rest. The distance between leading coordinates
plus the squared difference of the two lengths never exceeds the true distance.
So a centroid whose bound lies above the distance to another one is out, and
only those left are compared, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm.columns import map_batches
from coinflux.session import run_dir


class Clusters(NamedTuple):
    assigned: DataFrame
    """``vec_id, cluster, distance`` of every vector that took part."""
    centroids: list[list[int]]


def whole_vector(vector: Column, scale: float) -> Column:
    """Each component x as the whole number floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def sound(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` components, all of them finite numbers."""
    return (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sums(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Columns are the axes of the largest spread of ``vector`` first; every row counts."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            held = np.column_stack([np.ones(batch.num_rows), _matrix(batch.column(0), dims)])
            total += held.T @ held
        yield _sums(["place", "value"], [np.arange(total.size), total.ravel()])

    summed = vectors.select("vector").transform(map_batches, moments, "place long, value double").groupBy("place").agg(F.sum("value"))
    total = np.zeros((dims + 1) ** 2)
    for place, value in summed.collect():
        total[place] = value
    total = total.reshape(dims + 1, dims + 1)
    mean = total[0, 1:] / max(total[0, 0], 1)
    spread = total[1:, 1:] / max(total[0, 0], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1]


def _rotated(vectors: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates along the axes, and the length of the remaining ones."""
    turned = vectors.astype(np.float64) @ axes
    return turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, turned: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each vector; of equal ones the first."""
    bound = ((lead[:, None, :] - turned[0][None]) ** 2).sum(axis=2) + (rest[:, None] - turned[1][None]) ** 2
    first = bound.argmin(axis=1)
    known = ((vectors - centroids[first]) ** 2).sum(axis=1)
    # Stored coordinates are rounded to single precision, which can shift a bound by less than this.
    slack = 1 + 1e-6 * ((lead**2).sum(axis=1) + rest**2 + (turned[0] ** 2).sum(axis=1).max() + (turned[1] ** 2).max())
    rows, places = np.nonzero(bound <= (known + slack)[:, None])
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[rows, places] = ((vectors[rows] - centroids[places]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64, scale: float = 1024.0, leading: int = 16, id_col: str = "vec_id", vector_col: str = "embedding"
) -> Clusters:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of moving them.

    Components count as whole numbers (``whole_vector``); vectors that are not
    ``sound`` take no part. The first centroids are the vectors with the smallest
    SHA-256 of ``seed:id`` (a null id counts as empty text; ties by the vector),
    fewer if there are fewer vectors. Each round moves a centroid to the mean of
    its vectors, rounded down; one without vectors stays. A vector belongs to the
    centroid with the smallest squared distance, of equal ones the first. Repeated
    rows count as often as they stand. Squared distances must fit in a long.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(f"`{id_col}`").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"))
    whole = given.where(sound(F.col("vector"), dims)).withColumn("vector", whole_vector(F.col("vector"), scale))
    axes = principal_axes(whole, dims)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = _rotated(_matrix(batch.column(1), dims), axes, leading)
            lead = pa.array(list(lead.astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lead, pa.array(rest.astype(np.float32))], [*batch.schema.names, "lead", "rest"])

    folder, id_type = run_dir(spark, "clusters"), whole.schema["vec_id"].dataType.simpleString()
    whole.transform(map_batches, rotate, f"vec_id {id_type}, vector array<long>, lead array<float>, rest float").write.parquet(f"{folder}/rotated")
    stored = spark.read.parquet(f"{folder}/rotated")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [row[0] for row in stored.orderBy(order, "vector").select("vector").limit(k).collect()]

    def assign(emit: Callable) -> Callable:
        """Emit something for each batch with the clusters and distances of its vectors."""
        held = np.array(centroids, dtype=np.int64)
        turned = _rotated(held, axes, leading)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def found() -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
                for batch in batches:
                    if batch.num_rows:
                        whole_numbers = _matrix(batch.column(1), dims)
                        lead = _matrix(batch.column(2), leading).astype(np.float64)
                        yield batch, whole_numbers, *nearest(whole_numbers, lead, batch.column(3).to_numpy().astype(np.float64), held, turned)

            yield from emit(found())

        return run

    def add_up(found: Iterator) -> Iterator[pa.RecordBatch]:
        """Number of vectors of each cluster, then the sums of their components."""
        total = np.zeros((len(centroids), dims + 1), dtype=np.int64)
        for _, whole_numbers, cluster, _ in found:
            np.add.at(total, cluster, np.column_stack([np.ones(len(cluster), dtype=np.int64), whole_numbers]))
        yield _sums(["place", "value"], [np.arange(total.size), total.ravel()])

    def write_out(found: Iterator) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in found:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    for _ in range(rounds if centroids else 0):
        summed = stored.transform(map_batches, assign(add_up), "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)")))
        total = {place: int(value) for place, value in summed.collect()}
        for i in range(len(centroids)):
            count, *sums = (total[i * (dims + 1) + j] for j in range(dims + 1))
            if count:
                centroids[i] = [x // count for x in sums]
    if centroids:
        stored.transform(map_batches, assign(write_out), f"vec_id {id_type}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    else:
        stored.selectExpr("vec_id", "0 AS cluster", "0L AS distance").write.parquet(f"{folder}/assigned")
    return Clusters(spark.read.parquet(f"{folder}/assigned"), centroids)
