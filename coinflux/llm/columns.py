"""Column helpers that keep operators safe from clashing names in their input."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import coinflux
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pattern of one word: a run of characters other than space, tab, line feed,
#: vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BATCH_ROWS = 1000


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add.

    Names are compared without regard to case, as Spark resolves them, so an
    input column with the name of a result column is replaced by the result.
    """
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken])


def word_count(text: str) -> F.Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow``, with Python workers that find this library where the caller did.

    ``function`` gets at most ``BATCH_ROWS`` rows at a time, so that few texts are held at once.
    The session's own limit on the rows of an Arrow batch is lowered to that, since a batch
    stands in memory whole on both sides.
    """
    limit = df.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    if not 0 < int(limit) <= BATCH_ROWS:
        df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batch.slice(at, BATCH_ROWS) for batch in batches for at in range(0, batch.num_rows, BATCH_ROWS))

    env = df.sparkSession.sparkContext.environment
    paths = [os.path.dirname(os.path.dirname(coinflux.__file__)), *env.get("PYTHONPATH", "").split(os.pathsep)]
    env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    return df.mapInArrow(cut, schema)
