"""Packed sequences against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import WordEncoder, document_sequences, packed_documents, plan, token_pieces
from quarry.llm.words import Words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_plan_places_every_piece_without_overlap():
    rng = random.Random(1)
    for capacity in (40, 4096):
        histogram = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(300)}
        room, seen = {}, {n: [] for n in histogram}
        for length, first, count, sequence, offset in plan(histogram, capacity):
            for i in range(count):
                seen[length].append(first + i)
                room.setdefault(sequence + i, []).append((offset, length))
        assert {n: sorted(x) for n, x in seen.items()} == {n: list(range(c)) for n, c in histogram.items()}
        for parts in room.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= capacity
        least = max(sum(n * c for n, c in histogram.items()) / capacity, sum(c for n, c in histogram.items() if 2 * n > capacity))
        assert len(room) <= 1.05 * least + 1
    assert plan({}) == []


def test_encoder_equals_the_tokenizer():
    texts = [None, "", "Don't STOP, it's 'tis; we'll a.b,c!? x--y", "été été ÉTÉ ŒUVRE ªº µ ΣΑΣ İx ǅ", "a b\x1cc d \x85e",
             "<|endoftext|> a<|startoftext|>b, <|ENDOFTEXT|>", "日本語, 한국어 १२३ 12345", "\U0001f600!,x̸ ≠", "ß" * 3000, "a,̸b .́"]
    words = Words(pa.array(texts))
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for _ in range(2):
        ids, ends = encoder.encode(words)
        for i, text in enumerate(texts):
            assert ids[ends[i]: ends[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def check(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = []
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, at // capacity, at, len(ids[at:at + capacity]), zlib.crc32(ids[at:at + capacity].tobytes()))
                 for at in range(0, len(ids), capacity)]
    assert sorted([tuple(r)[:5] for r in rows], key=str) == sorted(want, key=str)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= sum(r.length for r in rows) / capacity * 1.05 + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    texts = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    check(document_sequences(spark, root).collect(), texts, 4096)


def test_repeated_rows_and_missing_values(spark):
    texts = [(1, "some words " * 30), (1, "some words " * 30), (None, "x"), (None, None), (2, ""), (2, None), (3, "a " * 500)]
    docs = spark.createDataFrame([(*t, "s") for t in texts], "doc_id long, text string, length string")
    check(packed_documents(docs, VOCABULARY, 64).collect(), texts, 64)
    assert packed_documents(docs.limit(0), VOCABULARY).count() == 0
    ids = [r.ids for r in token_pieces(docs.where("doc_id = 3"), VOCABULARY, 64, keep_ids=True).orderBy("piece").collect()]
    assert [len(x) for x in ids] == [64] * 7 + [53]
