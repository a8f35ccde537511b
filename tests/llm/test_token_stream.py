"""Packing by concatenation against one list of all tokens. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.token_stream import END_ID, pack_stream

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["Plain words, and more.", "", None, "  two  spaces \n\n lines\t", "x    y   z ", "café naïve 你好 \U0001f600!",
         "it's 12'34 don't", "a <|endoftext|> b<|endoftext|>", "plain words, and more. " * 60, "\n", "  end　", "same", "same"]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_parts_make_up_every_document_and_fill_every_sequence(spark, capacity):
    rows = [(i if i else None, text, "seven") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    got = pack_stream(docs, VOCABULARY, capacity, keep_ids=True).collect()
    encode = Tokenizer.from_file(VOCABULARY).encode
    for i, text, _ in rows:
        want = [*encode(text or "", add_special_tokens=False).ids, END_ID]
        parts = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["start"])
        assert [x for r in parts for x in r["ids"]] == want
        for r in parts:
            assert r["doc_tokens"] == len(want) and r["length"] == len(r["ids"])
            assert r["ids_crc32"] == zlib.crc32(np.array(want[r["start"]: r["start"] + r["length"]], "<u4").tobytes())
    sequences = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n == capacity or n < capacity and n & (n - 1) == 0 for n in sequences.values())
    assert sorted(sequences) == list(range(len(sequences)))


def test_an_empty_table_gives_no_rows(spark):
    assert pack_stream(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
