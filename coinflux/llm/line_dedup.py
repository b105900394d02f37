"""Removal of lines that many documents share.

Lines are exploded and hashed, the documents that hold each hash are counted,
and the lines of frequent hashes are cut out of their documents by position.

A line may stand in a large part of all documents. So a hash is counted in
slices of the documents, the counts of its slices are added up, and the verdict
goes back to the slices: no task gets all rows of a frequent line. The hashes are written
once, so that no later step splits texts again. Texts are exchanged once, with
the positions of the lines that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.llm.columns import without
from coinflux.session import shared_dir

WHITE = " \t\n\x0b\f\r"
#: Slices of the documents in which a line is counted.
SLICES = 64
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A to Z in lower case; other letters stay as they are."""
    bare = F.btrim(line, F.lit(WHITE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _CAPITALS, _CAPITALS.lower()))


def dedup_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, but for one document of each line.

    Lines are compared by ``line_key``; keys under ``min_chars`` characters
    always stay. The document with the largest id keeps its copies, all of them.
    ``text_col`` holds the lines that stay, joined by line feeds. ``n_lines`` is
    the number of lines before and ``n_dropped`` of those cut (longs); input
    columns with these names are replaced. A null or empty text is one empty
    line and comes out empty. Rows with equal ids count as one document. A row
    without an id adds to no count and keeps no shared line.
    """
    shared_dir(docs.sparkSession)
    work = ("__id", "__text", "__lines", "__cut")
    others = without(docs, text_col, "n_lines", "n_dropped", *work).columns
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    whole = docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{id_col}`").alias("__id"), F.xxhash64(text).alias("__text"), F.split(text, "\n").alias("__lines"))

    lines = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keyed = lines.select("id", "text", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    # Two hashes with different seeds, 128 bits in all, stand for a key.
    hashed = keyed.select("id", "text", "at", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g"), F.pmod(F.hash("id"), F.lit(SLICES)).alias("slice"))
    hashed = hashed.checkpoint()

    slices = hashed.groupBy("h", "g", "slice").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last"))
    frequent = slices.groupBy("h", "g").agg(F.sum("n").alias("n"), F.max("last").alias("keeper")).where(F.col("n") >= min_docs)
    verdict = slices.select("h", "g", "slice").join(frequent.select("h", "g", "keeper"), ["h", "g"])
    cut = hashed.join(verdict, ["h", "g", "slice"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    places = cut.groupBy("id", "text").agg(F.sort_array(F.collect_set("at")).alias("__cut"))

    places = places.select(F.col("id").alias("__of"), F.col("text").alias("__in"), "__cut")
    joined = whole.join(places, F.col("__id").eqNullSafe(F.col("__of")) & (F.col("__text") == F.col("__in")), "left")

    def start(i: Column) -> Column:
        """Place, from 1, of the line after the cut before cut ``i``."""
        return F.coalesce(F.get("__cut", i - 1), F.lit(-1)) + 2

    between = F.flatten(F.transform("__cut", lambda at, i: F.slice("__lines", start(i), at + 1 - start(i))))
    n_cut = F.coalesce(F.size("__cut"), F.lit(0))
    kept = F.when(n_cut == 0, F.col("__lines")).otherwise(F.concat(between, F.slice("__lines", start(n_cut), F.size("__lines"))))
    return joined.select(
        *[F.col(f"`{c}`") for c in others],
        F.array_join(kept, "\n").alias(text_col),
        F.size("__lines").cast("long").alias("n_lines"),
        n_cut.cast("long").alias("n_dropped"),
    )
