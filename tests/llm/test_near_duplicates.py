"""Fingerprints and groups against a direct computation over all pairs."""

import random

import pytest
import xxhash

from quarry.llm.components import components
from quarry.llm.near_duplicates import document_groups, fingerprints, keep_one_per_group, linked, near_duplicate_groups
from tests.llm.brute import lower, rows, words


def simhash(text, n=3):
    tokens = words(lower(text or ""))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + n]) for i in range(max(1, len(tokens) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id reachable, by repeated relaxation over all pairs."""
    ids = dict(prints)
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (ids[a] ^ ids[b]).bit_count() <= 2 and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_fingerprints_equal_direct_computation(spark):
    texts = [None, "", " \t\n", "one", "One TWO", "a b c", "a  b\n\nc ", "Ünï çode x \x1c y z", "A b\tC d e " * 900, "x" * 70000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint % 2**64 for r in fingerprints(docs).collect()}
    assert got == {i: simhash(t) for i, t in enumerate(texts)}


def test_links_join_all_fingerprints_within_two_bits(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = {0, 1 << 63}
    for seed in seeds:
        for _ in range(12):
            prints.add(seed)
            seed ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    ids = dict(enumerate(sorted(prints)))
    signed = {i: p - 2**64 if p >= 2**63 else p for i, p in ids.items()}
    frame = spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long")
    roots = {r.node: r.root for r in components(linked(frame)).collect()}
    want = groups(ids.items())
    same = {}
    for i in ids:
        same.setdefault(want[i], set()).add(roots.get(signed[i], signed[i]))
    assert all(len(x) == 1 for x in same.values())
    assert len({min(x) for x in same.values()}) == len(same)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(900, 901), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == dict.fromkeys(range(301), 0) | {900: 900, 901: 900}


def test_odd_rows(spark):
    text = "the same words in a row of nine here"
    docs = spark.createDataFrame(
        [(7, text, "x"), (7, text, "x"), (3, text.upper(), None), (None, text, "y"), (9, None, "z"), (8, "", "z"), (None, "other words are here now", "q")],
        "doc_id long, text string, root string")
    got = rows(near_duplicate_groups(docs), "doc_id", "component_id")
    assert got == sorted([(7, 3), (7, 3), (3, 3), (None, 3), (9, 8), (8, 8), (None, None)], key=str)
    assert rows(keep_one_per_group(docs), "doc_id") == sorted([(3,), (8,), (None,)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    same = "one text that several rows hold in full"
    data = [(5, same, 1), (5, same, 2), (5, "a text of its own under a used id", 3), (6, same, 4), (None, "no id and no copy of it", 5),
            (None, "only rows without an id hold this", 6), (None, "only rows without an id hold this", 7)]
    docs = spark.createDataFrame(data, "doc_id long, text string, row_key int")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert rows(kept, "doc_id", "text") == sorted({(i, t) for i, t, _ in data if i != 6}, key=str)
    assert keep_one_per_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    prints = {i: simhash(t) for i, t in texts.items()}
    low = groups(prints.items())
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in document_groups(spark, root).collect()}
    assert got == {(i, f"{p:016x}", low[i]) for i, p in prints.items()}
