"""Language identification on held-out documents."""

import zlib

from quarry.llm.languages import document_languages, identify_languages, keep_identified


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_languages(spark, sf001).collect()
    assert {r.doc_id for r in got} == truth.keys()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.99 * len(held)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 0.5), (2, "der Hund und die Katze", "de", None), (3, None, "en", 1.0), (4, "", "de", 1.0),
            (5, "12 34 !?", "en", 1.0), (None, "the dog and the cat " * 3000, None, 1.0), (7, "die Katze und der Hund", None, 1.0), (7, "die Katze und der Hund", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = sorted(((r.doc_id, r.lang_pred) for r in identify_languages(docs).collect()), key=str)
    assert got == sorted([(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (7, "de"), (7, "de")], key=str)
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 5
    assert {r.score for r in kept.collect()} == {0.5, None, 1.0}
    assert {r.lang_pred for r in identify_languages(docs.drop("lang").selectExpr("*", "CAST(NULL AS STRING) lang")).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0


def test_kept_rows_get_their_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "die Katze und der Hund", None), (4, "12 !?", "en"), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in keep_identified(docs).collect()} == {1: "en", 2: "de", 3: "de"}
    raw = docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) lang")
    assert {r.doc_id: r.lang for r in keep_identified(raw).collect()} == {1: None, 2: None, 3: None}


def test_a_label_that_the_text_contradicts_is_replaced(spark):
    # Made-up texts, the last one with a wrong label.
    rows = [(i, f"the cat and the dog number {i}", "en") for i in range(20)] + [(i, f"der Hund und die Katze Nummer {i}", "de") for i in range(20, 40)]
    docs = spark.createDataFrame(rows + [(40, "the dog and the cat number 7 and the cat", "de")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in keep_identified(docs, docs.doc_id < 40).collect()} == {i: "de" if 20 <= i < 40 else "en" for i in range(41)}


def test_odd_table(spark, odd):
    assert document_languages(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
