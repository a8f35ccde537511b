"""Removed words against a direct comparison of all windows."""

import hashlib
import random

import pytest

from quarry.llm.repeated_passages import clean_documents, document_passages, remove_repeated_passages
from tests.llm.brute import words


def direct(docs, size):
    """Kept and removed words per row; docs: (id, text)."""
    first = {}
    for i, text in docs:
        tokens = words(text)
        for at in range(len(tokens) - size + 1 if i is not None else 0):
            window = tuple(tokens[at:at + size])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, text in docs:
        tokens = words(text)
        gone = set()
        for at in range(len(tokens) - size + 1 if i is not None else 0):
            if first[tuple(tokens[at:at + size])] < i:
                gone.update(range(at, at + size))
        out.append((i, len(tokens), len(gone), [w for k, w in enumerate(tokens) if k not in gone]))
    return out


def test_windows_of_small_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(0, 40))) for _ in range(60)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(60, None), (61, ""), (None, texts[5]), (None, texts[5]), (7, texts[7]), (8, texts[30] + "\n x")]
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, n_words string")
    got = [(r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in remove_repeated_passages(frame, 6).collect()]
    assert sorted(got, key=str) == sorted(direct(docs, 6), key=str)


def test_white_space_and_empty_table(spark):
    text = "one two\n three  four\tfive"
    frame = spark.createDataFrame([(1, "two three four"), (2, text), (3, " plain  text ")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(frame, 3).collect()}
    assert got == {1: "two three four", 2: "one five", 3: " plain  text "}
    assert remove_repeated_passages(frame.limit(0), 3).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    want = {(i, n, gone, hashlib.sha256(" ".join(kept).encode()).hexdigest()) for i, n, gone, kept in direct(docs, 50)}
    assert {tuple(r) for r in document_passages(spark, root).collect()} == want


def test_columns_keep_their_values_whatever_their_names(spark):
    data = [(1, "one two three four", 5, 6, 7), (2, "x one two three", 8, 9, 10), (3, "one two three", 1, 1, 1), (4, None, 2, 2, 2)]
    docs = spark.createDataFrame(data, "doc_id long, text string, n_words int, _id int, _starts int")
    got = {tuple(r) for r in clean_documents(docs, 3).collect()}
    assert got == {data[0], (2, "x ", 8, 9, 10), data[3]}
