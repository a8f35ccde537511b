"""Likelihoods against sums over all state paths, and frequencies against a plain count."""

import itertools
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.language_model import CLASSES, STATES, Model, document_scores, score_texts
from tests.llm.brute import lower, words


def small_model():
    rng = np.random.default_rng(2)
    return Model(rng.random(STATES), rng.random((STATES, STATES)), rng.random((CLASSES, STATES)))


def test_forward_recursion_sums_over_all_paths():
    model, classes, first = small_model(), np.array([5, 9, 5, 7, 7, 1]), np.array([0, 3, 4, 4, 6])
    got = model.forward(classes, first)[0]
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        total = 0.0
        for path in itertools.product(range(STATES), repeat=b - a):
            p = 1.0
            for k, state in enumerate(path):
                p *= (model.start[state] if k == 0 else model.moves[path[k - 1], state]) * model.emits[classes[a + k], state]
            total += p
        assert got[i] == pytest.approx(log10(total))


def test_training_raises_the_likelihood():
    classes, first = np.random.default_rng(1).integers(0, 9, 900), np.arange(0, 901, 30)
    model, scores = small_model(), []
    for _ in range(4):
        cells = model.expected_counts(classes, first)
        assert cells[:STATES].sum() == pytest.approx(30) and cells[STATES + STATES ** 2:].sum() == pytest.approx(900)
        scores.append(model.forward(classes, first)[0].sum())
        model = Model.counted(cells)
    assert scores == sorted(scores)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    texts = {r.doc_id: words(lower(r.text or "")) + [""] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in t)
    size = sum(counts.values())
    got = document_scores(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        tokens = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(tokens), sum(w in counts for w in tokens), size)
        base = sum(log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1))) for w in tokens)
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "a c", "x"), (2, None, "x"), (3, "", None)], "doc_id long, text string, n string")
    got = score_texts(docs, F.col("doc_id") == 3).collect()
    assert sorted((r.n_tokens, r.n_known) for r in got) == [(1, 1), (1, 1), (3, 3), (3, 3), (3, 3)]
    assert all(r.train_tokens == 10 for r in got)
    assert [r.train_tokens for r in score_texts(docs.where("doc_id = 3"), F.lit(True)).collect()] == [0]
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
