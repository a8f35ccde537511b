"""Token alignment against whole-text tokenisation and every pair of byte ranges. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from quarry.llm.alignment import align_documents

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = ["The unbelievable, antidisestablishmentarian words!", "", None, "  two  spaces \n\n lines\tand tabs ", " ", "\n", "x", "\nnew\r\nline",
         "café naïve 你好 \U0001f600\U0001f600!", "it's 12'34 don't <s> </s> <|endoftext|> <0x41>", "mark ▁ in a text", "ﬁne Ａ １ é   wide　 space",
         "The unbelievable words words words", "same text", "same text", "zero\x00byte", "a" * 300 + " " * 40 + "b" * 70]


def token_bytes():
    """Each id's bytes in both vocabularies, found through the libraries' own tables."""
    one, two = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    one.encode_special_tokens = True
    chars, n = {}, 0
    for b in range(256):
        shown = 33 <= b <= 126 or 161 <= b <= 172 or b >= 174
        chars[chr(b if shown else 256 + n)] = b
        n += not shown

    def spans(text):
        a, b = one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)
        bytes_a = [bytes(chars[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(two.id_to_piece, b))]
        return (a, bytes_a), (b, bytes_b)

    return spans


def ranges(ids, parts):
    out, at = [], 0
    for i, part in zip(ids, parts):
        out.append((i, at, at + len(part)))
        at += len(part)
    return out


def brute_force(texts):
    spans, rows, held = token_bytes(), [], Counter()
    for text in texts:
        row = [0, 0, 0, [], ""]
        if text:
            (a, bytes_a), (b, bytes_b) = spans(text)
            if b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
                a, b = ranges(a, bytes_a), ranges(b, bytes_b)
                ends = sorted({x[2] for x in a} & {x[2] for x in b})
                groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a, b)) for start, end in zip([0, *ends], ends)]
                links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
                row = [len(a), len(b), len(ends), links, hashlib.sha256(";".join(groups).encode()).hexdigest()]
        rows.append(row)
        held.update(set(row[3]))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    return [(a, b, g, len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links), digest) for a, b, g, links, digest in rows]


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"])
           for r in align_documents(docs, *FILES).collect()}
    want = brute_force(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i] == want[i], text
    assert sum(w[0] > 0 for w in want) > 10


def test_tables_without_tokens(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert align_documents(frame([]), *FILES).count() == 0
    assert [r["n_links"] for r in align_documents(frame([(None, None), (1, "")]), *FILES).collect()] == [0, 0]
