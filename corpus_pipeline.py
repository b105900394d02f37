"""Prepare a training corpus: filter, deduplicate, mix and encode the documents of a folder.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the other tables. Its result is written before the next stage reads it,
so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.llm import langid, mixing, ngram_join, pieces, toxicity
from coinflux.session import run_dir


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names that no operator adds, and the name that each column now has."""
    names = {column: f"in_{i}" for i, column in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def named(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of ``numbered`` under their own names."""
    return docs.select(*[F.col(new).alias(column) for column, new in names.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, doesn't call toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    given, names = numbered(docs)
    return named(toxicity.score_toxicity(given, model, names["text"]).where(F.col("toxicity") < toxicity.THRESHOLD), names)


def drop_undetermined(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus knows, with that language in ``lang``; texts without letters go.

    If no document names its language, none can be told, and all texts with letters stay as they are.
    """
    model = langid.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    given, names = numbered(docs)
    found = langid.identify_language(given, model, names["text"]).where(F.col("lang_pred") != langid.UNDETERMINED)
    return named(found.withColumn(names["lang"], F.col("lang_pred")), names)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents mixed by source, in the order of their shards; one that the mix repeats stands several times."""
    given, names = numbered(docs)
    return named(mixing.mix_sources(given, names["doc_id"], names["text"], names["source"]), names)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document of the mix."""
    return pieces.encode_pieces(docs, pieces.model_file(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near duplicates", drop_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns what the last one wrote."""
    folder, docs = run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
