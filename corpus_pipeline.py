"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept; its result is written as Parquet and read back as the next
one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import languages, mixture, near_duplicates, packing, repeated_passages
from quarry.session import apply_runtime_settings, work_dir
from quarry.tables import TableSet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that have letters, with the language that their text is in."""
    apply_runtime_settings(spark)
    return languages.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    apply_runtime_settings(spark)
    return near_duplicates.keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the passages that an earlier document already holds."""
    apply_runtime_settings(spark)
    return repeated_passages.clean_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source's texts of each language to reach their target share."""
    apply_runtime_settings(spark)
    mixed = mixture.mix_documents(docs.withColumn("source", F.struct("source", "lang")))
    return mixed.withColumn("source", F.col("source.source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in as few sequences as possible; each row carries its tokens."""
    apply_runtime_settings(spark)
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table; the last one's result is returned."""
    docs = TableSet(spark, sf_dir).documents
    for name, stage in STAGES[:-1]:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
