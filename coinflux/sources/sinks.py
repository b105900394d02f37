"""Writers: JSON lines, date-partitioned Parquet, an idempotent archive, JDBC.

Nothing here deletes data. A table that a rerun should *replace* is written as
a new generation folder ``gen=<n>`` under its root, and readers take the
newest complete generation (``_SUCCESS`` present); a table that grows is
appended to with only the keys it does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ISO-8601 instants in UTC with microseconds, e.g. 2025-02-01T00:03:50.031000Z.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm, hpath


def generations(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Generation numbers under ``root``; with ``complete`` only those whose write committed."""
    fs, jvm, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("gen="):
            if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[4:]))
    return sorted(found)


def generation_path(root: str, gen: int) -> str:
    return f"{root.rstrip('/')}/gen={gen}"


def current_generation(spark: SparkSession, root: str) -> str:
    """Path of the newest complete generation under ``root``."""
    gens = generations(spark, root)
    if not gens:
        raise FileNotFoundError(f"no complete generation under {root}")
    return generation_path(root, gens[-1])


def next_generation(spark: SparkSession, root: str) -> str:
    """Path for a new generation, above every existing one (complete or not)."""
    return generation_path(root, (generations(spark, root, complete=False) or [0])[-1] + 1)


def write_json_lines(df: DataFrame, root: str) -> str:
    """Write JSON lines as a new generation of ``root``; null fields are written as explicit ``null``."""
    path = next_generation(df.sparkSession, root)
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", ISO_INSTANT)
        .json(path)
    )
    return path


def read_json_lines(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the current generation of JSON lines under ``root`` with a fixed schema."""
    return spark.read.schema(schema).option("timestampFormat", ISO_INSTANT).json(current_generation(spark, root))


def write_generation(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet generation of ``root``, replacing the previous one for readers."""
    path = next_generation(df.sparkSession, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_generation(spark: SparkSession, root: str) -> DataFrame:
    """The current Parquet generation of ``root``."""
    return spark.read.parquet(current_generation(spark, root))


def write_partitioned(df: DataFrame, root: str, date_col: str, sort_cols: list[str]) -> str:
    """Write a new generation of ``root`` partitioned by ``date_col``, each file sorted by ``sort_cols``.

    Rows are dealt out by ranges of date and ``sort_cols``: a small date becomes
    one file, a busy one is spread over several tasks. Each file is sorted, so
    readers can skip row groups by coin and time.
    """
    clustered = df.repartitionByRange(date_col, *sort_cols).sortWithinPartitions(date_col, *sort_cols)
    return write_generation(clustered, root, [date_col])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new(
    df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None, prune_on: str | None = None
) -> None:
    """Append to the Parquet table at ``path`` only rows whose ``key`` it does not hold.

    A rerun over the same input appends nothing, which makes the write safe to
    replay. The table's file listing is fixed when the job is planned, so the
    rows being written are never read back by the same job. With ``prune_on``
    (a partition column that is part of the key, such as a date), only the
    table's partitions that the new rows fall in are read for the check.
    Assumes one writer at a time.
    """
    spark = df.sparkSession
    new = df
    if _exists(spark, path):
        # With its schema given, a folder that a failed first write left empty reads as no rows.
        held = spark.read.schema(df.schema).parquet(path)
        if prune_on:
            values = [r[0] for r in df.select(prune_on).distinct().collect()]
            held = held.where(F.col(prune_on).isin(values))
        held = held.select(*key)
        new = df.join(held, key, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that :func:`append_new` wrote, with the columns of ``schema`` only; no rows while nothing was appended."""
    return spark.read.schema(schema).parquet(path).select(*spark.createDataFrame([], schema).columns)


def jdbc_execute(spark: SparkSession, url: str, statement: str, props: dict[str, str] | None = None) -> None:
    """Run one DDL statement over JDBC from the driver (table creation only)."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in (props or {}).items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def jdbc_table_exists(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None) -> bool:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in (props or {}).items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        about = conn.getMetaData()
        stored = table.lower() if about.storesLowerCaseIdentifiers() else table.upper() if about.storesUpperCaseIdentifiers() else table
        rs = about.getTables(None, None, stored, None)
        found = rs.next()
        rs.close()
        return bool(found)
    finally:
        conn.close()
