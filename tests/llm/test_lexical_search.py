"""Ranked search against scoring every document for every item. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow.dataset as ds
import pytest

from quarry.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // length
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("per_pass", [1000, 7])
def test_search_equals_brute_force(spark, monkeypatch, per_pass):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Élan", "ÉLAN", "naïve", "A1", "a1"]
    text = lambda n: " ".join(draw.choice(vocabulary[: draw.choice([4, 20, 65])]) for _ in range(n))
    docs = [(i, text(draw.choice([1, 3, 20, 21, 22, 400]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "--- ..."), (303, "same text w1"), (304, "same text w1"), (305, "w1-w2,w3" * 900)]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "absent"), (22, "same, text"), (23, "W1 w1 É")]
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", per_pass)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 9000)
    index = lexical_search.index_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3)).cache()
    got = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), 9).collect()
    assert sorted(tuple(r) for r in got) == brute_force(docs, items, 9)


def test_empty_tables_give_no_rows(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert lexical_search.search(lexical_search.index_documents(docs), one.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.search(lexical_search.index_documents(one), items).count() == 0


def test_a_stored_index_is_read_few_blocks_at_a_time(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20)
    docs = spark.range(0, 30, 1, 1).selectExpr("id AS doc_id", "concat('some text number ', id) AS text")
    assert lexical_search.store_index(docs, f"{scratch_dir}/index").count() == 30
    groups = [group.num_rows for part in ds.dataset(f"{scratch_dir}/index").get_fragments() for group in part.row_groups]
    assert sum(groups) == 30 and max(groups) <= lexical_search.BLOCKS_AT_ONCE
