"""Corpus jobs over a folder of tables, with production settings.

Each function takes a session and a folder that holds one Parquet dataset per
table (``documents``, ``labels``, ``conversations``, ``embeddings``), and covers
the whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.llm import chat, clustering, filter_audit, langid, licenses, line_dedup, mixing, ngram_join, pieces, quality, sharding, topk, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Fold of a document: the checksum of its id, written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at weights 1, 2, 3 in turn."""
    planned = mixing.plan_mix(table(spark, folder, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one training text."""
    return chat.format_chats(table(spark, folder, "conversations"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, out of 256 of equal weight."""
    return sharding.place_on_shards(table(spark, folder, "documents").select("doc_id"), ["doc_id"], {f"shard-{i:03d}": 1 for i in range(256)})


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, or line of one, that is a known licence text."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, at five-word sequences and a similarity of 0.8."""
    return ngram_join.ngram_join(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge_quality(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of one fold in four."""
    docs, held_out = table(spark, folder, "documents"), _remainder(4) == 2
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    called = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), called.alias("predicted"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    return pieces.encode_pieces(table(spark, folder, "documents"), pieces.model_file(), keep=["doc_id"])


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw one fold in three."""
    docs, held_out = table(spark, folder, "documents"), _remainder(3) == 1
    found = langid.identify_language(docs, langid.learn_languages(docs.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that three or more documents share: how many it had and lost, and a digest of the rest."""
    cut = line_dedup.dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, its squared distance, the sums of those over the cluster and over all, and a digest of the centroid."""
    assigned, centroids = clustering.cluster_vectors(table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    sums = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)]
    found = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each language, for every order in which they can be applied."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
