"""Targets, permutations and the words that a mix takes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.mixture import cyclic_weights, document_shares, mix_documents, shuffled, with_targets
from tests.llm.brute import rows, words


def shares(sizes, weights):
    """Share all words by weight; move what exceeds three times a size to the rest."""
    target, capped = {}, set()
    while True:
        free = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        total = sum(weights[s] for s in sizes if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else free * weights[s] / total for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_permutation_hits_every_number_once(spark):
    for size in (1, 2, 97, 1000):
        frame = spark.range(size).withColumn("x", F.col("id"))
        got = [r.x for r in shuffled(frame, "x", F.lit(size), F.lit(3)).orderBy("id").collect()]
        assert sorted(got) == list(range(size))
        assert size < 97 or got != list(range(size))


def test_targets_stop_at_three_times_the_size(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 3, "é": 70000, None: 40, "": 0}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r for r in with_targets(cyclic_weights(frame).withColumn("source_no", F.monotonically_increasing_id())).collect()}
    assert [got[s].weight for s in ["", "a", "b", "c", "d", "é", None]] == [5, 2, 1, 5, 2, 1, 5]
    want = shares(sizes, {s: r.weight for s, r in got.items()})
    assert {s: r.target for s, r in got.items()} == pytest.approx(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    got = document_shares(spark, root).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d.doc_id, len(words(d.text))) for d in docs)
    source = {d.doc_id: d.source for d in docs}
    taken, sizes, targets = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        sizes[source[r.doc_id]] += r.size
        targets[source[r.doc_id]] = r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 64 + 0.01 * target
    assert rows(document_shares(spark, root), "doc_id", "taken") == sorted([(r.doc_id, r.taken) for r in got], key=str)


def test_mixed_documents_hold_the_words_taken(spark):
    texts = [" ".join(f"w{i}_{k}" for k in range(n)) for i, n in enumerate([0, 1, 5, 700, 64, 65, 3000, 20])]
    data = [(i, t, "ab"[i % 2], len(t), "x") for i, t in enumerate(texts)]
    data += [data[3], data[3], (None, "no id here", None, 3, None), (20, None, "a", None, None), (21, "", None, 0, "")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, n_chars long, words string")
    mixed = mix_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    got = mixed.collect()
    own = {}
    for d in data:
        own.setdefault(d[0], Counter()).update(words(d[1]))
    taken = {}
    for r in got:
        assert r.n_chars == len(r.text) and words(r.text)
        taken.setdefault(r.doc_id, Counter()).update(words(r.text))
    assert all(n <= 3 * own[i][w] for i, c in taken.items() for w, n in c.items())
    total = sum(sum(c.values()) for c in own.values())
    assert abs(sum(sum(c.values()) for c in taken.values()) - total) < 60
    assert mix_documents(docs.limit(0)).count() == 0


def test_sources_without_words_and_rows_without_ids(spark, tmp_path):
    data = [(1, "", "empty"), (2, None, "empty"), (None, "some words here", "a"), (None, "some words here", "a"), (None, "others", None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shares(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len(words(t))) for i, t, _ in data)
    assert sum(r.taken for r in got) > 0 and all(0 <= r.taken <= 3 * r.size for r in got)
    assert mix_documents(docs.where("source = 'empty'")).count() == 0


def test_columns_keep_their_values_whatever_their_names(spark):
    docs = spark.createDataFrame([(1, "a few words", "a", 7, 8, 9)], "doc_id long, text string, source string, _row int, _taken int, start int")
    assert {tuple(r)[3:] for r in mix_documents(docs).collect()} == {(7, 8, 9)}
