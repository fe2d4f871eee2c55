"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept, and the folder of input tables.  All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import language, line_chunks, mixing, packing, simhash
from ringlake.llm.common import packed
from ringlake.llm.jobs import cycled_schedules, vocabulary
from ringlake.session import warehouse_dir
from ringlake.sources.landing import read_landed


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go, and
    only those if no document is labelled to learn from."""
    model = language.fit(docs)
    if model is None:
        return docs.where(language.has_letters())
    found = language.identify(packed(docs, text=F.col("text")), model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of all documents but the first that holds them."""
    found = line_chunks.remove_repeated(docs, count_col=None)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for."""
    rows = packed(docs, source=F.col("source"), words=mixing.word_count(), order=F.xxhash64("doc_id", "text"))
    mixed = mixing.mix(rows, cycled_schedules(docs), F.col("words"), F.col("order"))
    return mixing.in_training_order(mixed).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences.

    The numbered files of the mix follow each other in training order, and so do their sequences."""
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return packing.pack(docs, vocabulary(), stretch=number)


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    base = f"{warehouse_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_landed(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
