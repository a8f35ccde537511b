"""Samples stay bounded whatever the number of tasks, and hold all of a small table."""

import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model
from quarry.llm.sampling import drawn


def test_size_holds_for_each_value(spark):
    rows = spark.range(40_000).select((F.col("id") % 20_000).alias("x"), F.when(F.col("id") % 20_000 >= 300, "many").alias("kind"))
    rows = rows.withColumn("mark", F.xxhash64("x"))
    sizes = dict(drawn(rows, 1000, "kind").groupBy("kind").count().collect())
    assert sizes == {None: 300, "many": pytest.approx(1000, rel=0.2)}
    assert drawn(rows, 1000).count() == pytest.approx(1000, rel=0.2)
    assert drawn(rows, 10**6).count() == 20_000
    assert drawn(rows.limit(0), 5).count() == drawn(rows.limit(0), 5, "kind").count() == 0


def test_frequent_words_fit_their_room(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 100)
    counts = spark.range(1, 5001).select(F.col("id").alias("word"), (10_000 / F.col("id")).cast("long").alias("n"))
    got = {r.word for r in language_model.frequent_words(counts).collect()}
    assert 80 <= len(got) <= 100 and got == set(range(1, len(got) + 1))
    assert language_model.frequent_words(counts.where("n = 2")).count() == 0
    assert language_model.frequent_words(counts.limit(0)).count() == 0
