"""Versioned state tables for live views, with compaction into generations.

A live view appends rows tagged with a version (the micro-batch) and reads,
per key, the newest version. Left alone the table grows with every batch and
every read scans all of it. Rows therefore live in generation folders
``gen=<n>``: writes and reads use the newest complete generation only, and
:meth:`VersionedTable.compact` copies the newest version of every key into a
fresh generation. A generation counts once its first write has committed
(``_SUCCESS`` present), so an interrupted compaction is ignored and the next
one takes a higher number. Older generations are left in place for the
operator to drop; nothing reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.sources import sinks


class VersionedTable:
    """Append-only rows with a ``version`` column, read as the newest version per key."""

    def __init__(self, root: str, key: list[str], version: str = "version") -> None:
        self.root, self.key, self.version = root, list(key), version

    def _generations(self, spark: SparkSession, complete: bool) -> list[int]:
        return sinks.generations(spark, self.root, complete)

    def _path(self, gen: int) -> str:
        return sinks.generation_path(self.root, gen)

    def current_path(self, spark: SparkSession) -> str | None:
        gens = self._generations(spark, complete=True)
        return self._path(gens[-1]) if gens else None

    def exists(self, spark: SparkSession) -> bool:
        return self.current_path(spark) is not None

    def append(self, df: DataFrame) -> None:
        """Append rows whose (key, version) the current generation lacks."""
        spark = df.sparkSession
        path = self.current_path(spark) or self._path(0)
        sinks.append_new(df, path, self.key + [self.version])

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.current_path(spark))

    def latest(self, spark: SparkSession) -> DataFrame:
        """Rows whose version is the newest one of their key."""
        df = self.read(spark)
        newest = df.groupBy(*self.key).agg(F.max(self.version).alias("_v"))
        return df.join(newest, self.key).where(F.col(self.version) == F.col("_v")).drop("_v")

    def compact(self, spark: SparkSession) -> None:
        """Copy the newest version of every key into a new generation, which becomes current."""
        if not self.exists(spark):
            return
        nxt = (self._generations(spark, complete=False) or [0])[-1] + 1
        self.latest(spark).write.mode("errorifexists").parquet(self._path(nxt))
