"""Mix sources to target weights.

Each source's documents fall into permuted blocks by a hash. A source's target
gives its quota of blocks; beyond one pass over the source, blocks repeat. A
splitting tree deals the exact quotas to the output shards: at every node half
of the node's blocks go left, drawn without replacement over all its sources (a
multivariate hypergeometric draw), until each leaf is one shard. Shards take
disjoint runs of every source's permuted blocks and are shuffled on their own.

Documents are scanned twice and only joined with one small row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinflux.llm.columns import without, word_count
from coinflux.session import shared_dir

#: Permuted blocks of each source, as a power of two.
BLOCK_BITS = 10
BLOCKS = 1 << BLOCK_BITS
#: Sources whose plan may be sent to every task; a plan takes 8 bytes for each shard.
BROADCAST_BYTES = 32 << 20
PLANNED = ("size", "source_size", "target", "shards")


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target``: the size that each source gives to the mix.

    ``sources`` has ``source`` and ``source_size``. Sources in code-point order,
    null last, weigh ``weights`` in turn and share the total size. No target
    exceeds ``most`` times its source; the excess is shared by weight among the
    others. With sources by rising room per weight, the fair rate is the largest
    rate left over after the sources before each one are full.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    room = F.col("source_size") * F.lit(float(most))
    ranked = sources.select("*", weight.alias("weight"), room.alias("room"))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("room"))
    weighing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = F.max("rate").over(everything)
    return ranked.select("*", (left / weighing).alias("rate")).select(*sources.columns, F.least("room", rate * F.col("weight")).alias("target"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's quota of blocks to ``shards`` (a power of two) by a splitting tree.

    ``quotas`` has one row with the array ``quotas``. Returns ``shard, quotas``.
    """

    def drawn_left(node: Column, quotas: Column) -> Column:
        """How many blocks of each source go left: every block in turn is drawn with the chance that keeps the total exact."""
        total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, x: a + x)
        start = F.struct(total.alias("rest"), F.floor(total / 2).alias("wanted"), F.array().cast("array<bigint>").alias("taken"))

        def source(state: Column, quota: Column) -> Column:
            def block(s: Column, i: Column) -> Column:
                chance = F.pmod(F.xxhash64(F.lit(seed), node, s["rest"]), s["rest"])
                hit = F.when(chance < s["wanted"], F.lit(1)).otherwise(F.lit(0)).cast("long")
                return F.struct((s["rest"] - 1).alias("rest"), (s["wanted"] - hit).alias("wanted"), (s["got"] + hit).alias("got"))

            steps = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
            end = F.aggregate(steps, F.struct(state["rest"].alias("rest"), state["wanted"].alias("wanted"), F.lit(0).cast("long").alias("got")), block)
            return F.struct(end["rest"].alias("rest"), end["wanted"].alias("wanted"), F.concat(state["taken"], F.array(end["got"])).alias("taken"))

        return F.aggregate(quotas, start, source, lambda s: s["taken"])

    nodes, span = quotas.select(F.lit(0).alias("shard"), "quotas"), shards
    while span > 1:
        halves = nodes.withColumn("left", drawn_left(F.col("shard") * shards + span, F.col("quotas")))
        right = F.zip_with("quotas", "left", lambda q, x: q - x)
        both = F.array(F.struct("shard", F.col("left").alias("quotas")), F.struct((F.col("shard") + span // 2).alias("shard"), right.alias("quotas")))
        nodes, span = halves.select(F.explode(both).alias("half")).select("half.*"), span // 2
    return nodes


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    shards: int = 64,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with the shards of the mix that each document goes to.

    Adds ``size`` (words of the text; 0 for null), ``source_size`` (words of the
    source), ``target`` (words that the source gives to the mix) and ``shards``
    (one entry for each copy, at most ``most``; empty for a document that is left
    out). A source's copies have about ``target`` words: they stop at the block
    that comes nearest to it. A null source is a source of its own. Rows that
    repeat an id move together. An empty table gives an empty plan. Input columns
    with these names are replaced.
    """
    shared_dir(docs.sparkSession)
    if shards < 1 or shards & (shards - 1):
        raise ValueError(f"shards must be a power of two, got {shards}")
    sized = without(docs, *PLANNED, "__block", "__key").withColumn("size", word_count(text_col))
    sized = sized.withColumn("__block", F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 64 - BLOCK_BITS).cast("int"))
    blocks = sized.groupBy(F.col(source_col).alias("source"), F.col("__block").alias("block")).agg(F.sum("size").alias("words")).checkpoint()
    sources = _plan_sources(blocks, weights, most, shards, seed).checkpoint()
    if sources.count() * shards * 8 <= BROADCAST_BYTES:
        sources = F.broadcast(sources)
    joined = sized.join(sources, sized[source_col].eqNullSafe(F.col("__source")), "left")
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda i: i * BLOCKS + F.col("__block")), lambda b: b < F.col("__quota"))
    placed = F.transform(copies, lambda b: F.size(F.filter("__starts", lambda s: s <= b)) - 1)
    return joined.withColumn("shards", placed).select(*[f"`{c}`" for c in sized.columns if not c.startswith("__")], "source_size", "target", "shards")


def _plan_sources(blocks: DataFrame, weights: Sequence[float], most: int, shards: int, seed: int) -> DataFrame:
    """One row per source: its size, target, quota of blocks and the block at which each shard starts."""
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    targets = targets.select(
        F.col("source").alias("__source"), "source_size", "target", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0))).alias("passes")
    )
    until = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    near = F.col("until") - F.col("words") / 2 <= F.col("target") - F.col("passes") * F.col("source_size")
    quotas = (
        blocks.withColumn("until", until)
        .join(targets, F.col("source").eqNullSafe(F.col("__source")))
        .groupBy("__source", "source_size", "target", "passes")
        .agg(F.coalesce(F.max(F.when(near, F.col("block") + 1)), F.lit(0)).alias("last"))
        .withColumn("__quota", F.least(F.col("passes") * BLOCKS + F.col("last"), F.lit(most * BLOCKS)).cast("long"))
        .drop("passes", "last")
    )
    root = quotas.agg(F.sort_array(F.collect_list(F.struct("__source", "source_size", "target", "__quota"))).alias("sources"))
    dealt = split_quotas(root.select(F.col("sources.__quota").alias("quotas")), shards, seed)
    by_source = dealt.select("shard", F.posexplode("quotas").alias("nth", "quota"))
    start = F.sum("quota").over(Window.partitionBy("nth").orderBy("shard")) - F.col("quota")
    starts = by_source.withColumn("start", start).groupBy("nth").agg(F.sort_array(F.collect_list(F.struct("shard", "start"))).alias("runs"))
    return (
        root.select(F.posexplode("sources").alias("nth", "s"))
        .join(starts, "nth")
        .select("s.*", F.col("runs.start").alias("__starts"))
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", shards: int = 64, seed: int = 17, **settings) -> DataFrame:
    """The mix itself: a row for each copy, with its ``shard``, each shard in random order.

    Rows are ordered by shard over all partitions, and a large shard takes several
    of them. Other settings are those of ``plan_mix``. All columns of ``docs`` are
    kept, but one named ``shard`` is replaced.
    """
    kept = without(docs, "shard")
    # The plan sees only what it needs, so that no input column can clash with its own.
    packed = kept.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"), F.struct(*[f"`{c}`" for c in kept.columns]).alias("row"))
    return (
        plan_mix(packed, "id", "text", "source", shards=shards, seed=seed, **settings)
        .select("id", "row", F.posexplode("shards").alias("copy", "shard"))
        .select("row", "shard", F.xxhash64(F.lit(seed + 1), "id", "copy").alias("place"))
        .repartitionByRange("shard", "place")
        .sortWithinPartitions("shard", "place")
        .select("row.*", "shard")
    )
