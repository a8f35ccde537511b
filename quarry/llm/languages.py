"""Language identification with a string kernel.

The kernel compares two texts by the byte n-grams (one to four bytes, lower-cased)
present in both, each text's presence vector scaled to length 1. Nyström landmarks
stand for the kernel's feature space, and one ridge regression per language
separates it from the rest. The model is fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import brought_back, set_aside
from quarry.llm.sampling import drawn
from quarry.llm.words import Words, text_chunks
from quarry.session import apply_runtime_settings
from quarry.tables import TableSet

LONGEST_GRAM = 4
GRAM_BITS = 15
#: About so many labelled texts are taken per language, those with the smallest hashes.
SAMPLE_PER_LANGUAGE = 500
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-3
ROWS_AT_ONCE = 256
#: Bytes of text scored at once; a worker needs some sixty times as much memory.
CHUNK_BYTES = 1 << 19
UNKNOWN = "und"

#: Letters in lower case; every other ASCII byte counts as a space.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def presence(texts: pa.Array) -> np.ndarray:
    """A row per text, scaled to length 1, that marks the hashed n-grams present in it."""
    words = Words(texts)
    data, rows = _FOLD[words.data].astype(np.uint64), len(texts)
    row = np.repeat(np.arange(rows), np.diff(words.offsets)) << GRAM_BITS
    marks = np.zeros(rows << GRAM_BITS, np.float32)
    code = np.zeros(len(data), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        code = (code[: len(data) - n + 1] * np.uint64(257)) + data[n - 1:] + np.uint64(1)
        same = row[: len(code)] == row[n - 1:]
        cell = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)
        marks[(row[: len(code)] + cell)[same]] = 1
    marks = marks.reshape(rows, 1 << GRAM_BITS)
    return marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))


def fit(texts: pa.Array, labels: list[str]) -> tuple[list[str], np.ndarray]:
    """The labels known, and a matrix that turns presence rows into one value per label."""
    names = sorted(set(labels))
    if not names:
        return names, np.zeros((1 << GRAM_BITS, 0), np.float32)
    place = np.array([names.index(x) for x in labels])
    chosen = np.concatenate([own[:: -(-len(own) // LANDMARKS_PER_LANGUAGE)]
                             for own in (np.flatnonzero(place == i) for i in range(len(names)))])
    landmarks = presence(texts.take(pa.array(chosen)))
    kernel = np.concatenate([presence(texts[at: at + ROWS_AT_ONCE]) @ landmarks.T for at in range(0, len(texts), ROWS_AT_ONCE)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = kernel @ whiten
    weight = 1 / np.bincount(place)[place]  # every language counts alike
    targets = np.eye(len(names))[place]
    gram = features.T @ (features * weight[:, None]) + RIDGE * np.eye(features.shape[1])
    ridge = np.linalg.solve(gram, features.T @ (targets * weight[:, None]))
    return names, (landmarks.T @ (whiten @ ridge)).astype(np.float32)


def labelled_sample(docs: DataFrame, usable: Column) -> DataFrame:
    """``(text, lang)`` of a bounded number of different texts of each language."""
    lettered = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return drawn(lettered.select("text", "lang", F.xxhash64("text").alias("mark")), SAMPLE_PER_LANGUAGE, "lang").select("text", "lang")


def predicted(docs: DataFrame, usable: Column | None) -> DataFrame:
    """``(rest, text, lang_pred, score)`` of every row, the other columns within ``rest``."""
    sample = labelled_sample(docs, F.lit(True) if usable is None else usable).toArrow().combine_chunks().sort_by([("text", "ascending"), ("lang", "ascending")])
    sample = sample.combine_chunks()
    texts = sample.column("text").combine_chunks() if sample.num_rows else pa.array([], pa.string())
    names, matrix = fit(texts, sample.column("lang").to_pylist())
    model = docs.sparkSession.sparkContext.broadcast((names, matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = model.value
        for chunk in text_chunks(batches, size=CHUNK_BYTES):
            for at in range(0, chunk.num_rows, ROWS_AT_ONCE):
                batch = chunk.slice(at, ROWS_AT_ONCE)
                lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                values = presence(batch.column("text")) @ matrix if names else np.zeros((batch.num_rows, 1))
                best = values.argmax(axis=1)
                known = lettered & bool(names)
                label = [names[i] if k else UNKNOWN for i, k in zip(best.tolist(), known.tolist())]
                score = np.where(known, np.clip(values.max(axis=1), 0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(label, pa.string()), pa.array(score)],
                                                 ["rest", "text", "lang_pred", "score"])

    schema = set_aside(docs).schema.add("lang_pred", "string").add("score", "double")
    return set_aside(docs).mapInArrow(run, schema)


def identify_languages(docs: DataFrame, usable: Column | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs(text, lang, ...)``, in place of columns so named.

    Only rows where ``usable`` holds and ``lang`` is not null teach the model. A text
    that is null or has no letter is ``und`` with score 0, and so is every text if
    there is nothing to learn from.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return predicted(docs, usable).select(*brought_back(kept), "lang_pred", "score")


def keep_identified(docs: DataFrame, usable: Column | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has letters, with the language identified from it as ``lang``.

    A label that the text contradicts is replaced. If there is nothing to learn from, ``lang`` stays as it is.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    told = F.coalesce(F.nullif("lang_pred", F.lit(UNKNOWN)), F.col("rest")["lang"]).alias("lang")
    return predicted(lettered, usable).select(*[told if c == "lang" else brought_back([c])[0] for c in docs.columns])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned without the third that is held out."""
    apply_runtime_settings(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = TableSet(spark, root).documents.select("doc_id", "text", "lang")
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
