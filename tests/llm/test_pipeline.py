"""The whole way from documents to sequences."""

import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_follow_each_other(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0 and packed.agg({"length": "max"}).first()[0] <= 4096
    for r in packed.select("ids", "length", "ids_crc32").collect():
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32


def test_the_mix_weighs_the_languages_of_a_source(spark, odd):
    docs = spark.range(400).selectExpr("id AS doc_id", "concat(repeat('some words ', 40), id) AS text", "'web' AS source", "IF(id % 2 = 0, 'de', 'en') AS lang")
    mixed = corpus_pipeline.mix_sources(spark, docs, odd)
    assert mixed.columns == docs.columns and {r.source for r in mixed.select("source").distinct().collect()} == {"web"}
    words = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert words["de"] > 2 * words["en"] > 0
