"""Rule counts against a direct count; verdicts and toxicity on labelled documents."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import quality_rules
from quarry.llm.quality_rules import IsolationForest, document_quality, judge, threshold, thresholds, views, weighed
from quarry.llm.sampling import labelled_texts
from quarry.llm.toxicity import document_toxicity, score_toxicity
from tests.llm.brute import words


def counts(text):
    text = text or ""
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    windows = [tuple(tokens[i:i + 8]) for i in range(len(tokens) - 7)]
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
    return (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rule_counts_and_verdicts(spark, request, folder):
    root = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    got = document_quality(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        want = counts(texts[r.doc_id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.base_failed and r.kept)
    good = [r.kept for r in got if quality.get(r.doc_id) == 1 and not r.base_failed]
    bad = [r.kept for r in got if quality.get(r.doc_id) == 0 and not r.base_failed]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_rare_kinds_of_junk_are_found():
    scores = np.append(np.linspace(0.3, 0.5, 2000), np.append(np.full(199, 0.4), 0.9))
    assert threshold(scores, np.arange(2200) < 2000) < 0.9
    assert threshold(np.append(scores[:2000], np.full(200, 0.4)), np.arange(2200) < 2000) == np.inf


def test_forests_and_thresholds_use_all_rows(spark):
    kinds = spark.range(30000).selectExpr("id", "100 n_words", "400 + id % 50 word_chars", "IF(id < 29990, id % 3, 90) n_symbols", "0L n_dup_lines", "0L n_repeat_words", "9 n_lines")
    counted = kinds.select("id", *[F.col(c).cast("long").alias(c) for c in quality_rules.USED])
    draw = counted.where("id < 2000").drop("id").toPandas().to_numpy()
    forests = weighed([IsolationForest(view) for view in views(draw)], counted)
    # A cell without others to part from adds nothing to the depth; the sums are those of all rows.
    assert {round(forest.norm, 6) for forest in forests} == {round(2 * float(np.log(30000)), 6)}
    known = counted.withColumn("good", F.col("id") < 29990)
    rows = known.toPandas()
    want = [threshold(forest.scores(view), rows["good"].to_numpy()) for forest, view in zip(forests, views(rows[list(quality_rules.USED)].to_numpy()))]
    assert thresholds(forests, known) == want


def test_unusual_combinations_are_found(spark):
    # Made-up texts: good ones have short words and no symbols, or long words and many; bad ones short words and many.
    def text(i, size, symbols):
        return " ".join(("#" if k < symbols else "a") + f"{i * 40 + k:0{size}d}" for k in range(40))

    rows = [(i, text(i, 6 + i // 2 % 2, 0) if i % 2 else text(i, 16 + i // 2 % 2, 30 + i // 2 % 5), 1) for i in range(1200)]
    rows += [(i, text(i, 6 + i % 2, 14), 0) for i in range(1200, 1206)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = {r.doc_id: r.kept for r in judge(docs.drop("quality"), docs).collect()}
    assert sum(kept[i] for i in range(1200)) >= 1190 and not any(kept[i] for i in range(1200, 1206))


def test_held_out_toxicity(spark, sf001):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = document_toxicity(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in toxic]
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.93 * len(held)


def test_unseen_endings_and_inserted_characters(spark):
    # Made-up texts; "blorfen" plays the insult.
    texts = [(i, f"you {'blorfen' if i % 2 else 'lovely'} person number {i} said so", i % 2) for i in range(60)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "a Blorfenous man"), (2, "b-l-o-r-f-e-n"), (3, "such a blor-fen"), (4, "a lovely person"), (5, None), (6, ""), (None, "so " * 9000)],
                                 "score long, text string")
    got = {r.doc_id: r.predicted for r in score_toxicity(docs.withColumnRenamed("score", "doc_id"), labelled).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, None: 0}
    assert {r.score < 0.5 for r in score_toxicity(docs, labelled.limit(0)).collect()} == {True}
    assert score_toxicity(docs.limit(0), labelled).count() == 0


def test_spaced_and_short_insults(spark):
    # Made-up texts; "zorb", "vik" and "quano" play the insults.
    insults = ["zorb", "vik", "quano"]
    texts = [(f"you {insults[i // 2 % 3] if i % 2 else 'lovely'} person number {i} said so", i % 2) for i in range(120)]
    labelled = spark.createDataFrame(texts, "text string, toxic int")
    toxic = ["z.o.r.b", "qu**ano", "q--u--a--n--o", "such a q u a n o", "vik", "a v i k here", "quxano", "quano" * 20]
    docs = spark.createDataFrame([(x, 1) for x in toxic] + [("I said a b c", 0), ("a lovely person", 0)], "text string, want int")
    assert {r.text: r.predicted for r in score_toxicity(docs, labelled).collect()} == {r.text: r.want for r in docs.collect()}


def test_quotes_dashes_and_invisible_characters_hide_no_insult(spark):
    # Made-up texts; "blorfen" plays the insult.
    texts = [(f"you {'blorfen' if i % 2 else 'lovely'} person number {i} said so", i % 2) for i in range(60)]
    labelled = spark.createDataFrame(texts, "text string, toxic int")
    toxic = ["a “blorfen” man", "«blorfen»", "–".join("blorfen"), "\u200b".join("blorfen")]
    docs = spark.createDataFrame([(x, 1) for x in toxic] + [("a “lovely” person", 0), ("l–o–v–e–l–y", 0)], "text string, want int")
    assert {r.text: r.predicted for r in score_toxicity(docs, labelled).collect()} == {r.text: r.want for r in docs.collect()}


def test_a_sample_is_bounded_and_keeps_copies_once(spark):
    # Made-up texts, a third of them copies of one.
    docs = spark.range(9000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'copy', concat('text ', id)) AS text").union(spark.sql("SELECT 9000L, NULL"))
    labels = docs.selectExpr("doc_id", "cast(doc_id < 60 AS int) AS toxic")
    counts = {r["toxic"]: (r["n"], r["kinds"]) for r in labelled_texts(docs, labels, "toxic", 500).groupBy("toxic").agg(
        F.count("*").alias("n"), F.count_distinct("text").alias("kinds")).collect()}
    assert counts[1] == (41, 41) and 400 < counts[0][0] == counts[0][1] < 600
    assert labelled_texts(docs, labels.limit(0), "toxic", 500).count() == 0


def test_insults_quoted_in_clean_texts(spark):
    # Made-up texts; "blorfen" and "quano" play the insults, each found in one text labelled clean.
    texts = [(f"you {('blorfen', 'quano')[i // 2 % 2] if i % 2 else 'lovely'} person number {i} said so", i % 2) for i in range(120)]
    labelled = spark.createDataFrame(texts + [("they said blorfen to me", 0), ("they said quano to me", 0)], "text string, toxic int")
    docs = spark.createDataFrame([("a blorfen", 1), ("a quano", 1), ("they said so to me", 0)], "text string, want int")
    assert {r.text: r.predicted for r in score_toxicity(docs, labelled).collect()} == {r.text: r.want for r in docs.collect()}


def test_odd_rows_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "w " * 40, 2), (2, "", 3), (3, " ".join(map(str, range(50))), 4)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in judge(docs, labels).collect()} == {1: False, None: False, 2: False, 3: True}
    assert judge(docs.limit(0), labels).count() == 0
