"""Removal of passages that an earlier document already holds.

A window is ``size`` consecutive words. A word goes when a window that covers it
also starts in a document with a smaller id. Two passes find these windows:

1. Every partition sketches its windows in a count-min sketch, and the sketches
   are summed. A window is counted under its anchor, the least hash among its
   runs of :data:`ANCHOR_WORDS` words: equal windows have equal anchors, so the
   sketch never counts a window too low, and neighbours mostly share one counter.
2. Only windows whose counters all reached 2 are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import brought_back, set_aside
from quarry.llm.words import Words, span_hashes, text_chunks
from quarry.session import apply_runtime_settings, work_dir
from quarry.tables import TableSet

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
SKETCH_ROWS = 2
#: Each sketch row has 2**27 counters, 16 MB as bits, whatever the corpus. A corpus
#: that fills them sends more windows to the exact pass and loses none.
SKETCH_BITS = 27
BITMAP_BITS = 32768


def text_key(text: Column) -> Column:
    """Tells apart texts that share an id; four bytes, as it goes with every window."""
    return F.hash(text)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span:]) if span < width else values


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor and hash of every window."""
    hashes, starts = words.hashes(), words.window_starts(size)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    run = min(ANCHOR_WORDS, size)
    runs = np.arange(len(hashes) - run + 1)
    anchors = sliding_least(span_hashes(hashes, runs, runs + run), size - run + 1)
    return starts, anchors[starts], span_hashes(hashes, starts, starts + size)


def counters(anchors: np.ndarray) -> np.ndarray:
    """The counter of each anchor in each row of the sketch, rows one after the other."""
    mask = np.uint64((1 << SKETCH_BITS) - 1)
    return np.stack([((anchors >> np.uint64(row * SKETCH_BITS)) & mask).astype(np.int64) + (row << SKETCH_BITS)
                     for row in range(SKETCH_ROWS)])


def repeated_counters(docs: DataFrame, size: int) -> np.ndarray:
    """A flag for each counter of the merged sketch that reached 2."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = Words(batch.column("text"))
            starts, anchors, _ = windows(words, size)
            text = words.text_of[starts]
            fresh = np.ones(len(starts), bool)  # an anchor that the next window shares counts once
            fresh[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            cells, counts = np.unique(counters(anchors[fresh]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "n"])

    merged = docs.select("text").mapInArrow(sketch, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    maps = merged.where("n > 1").groupBy(F.expr("cell div 32768").alias("part")).agg(
        F.expr("bitmap_construct_agg(cell % 32768)").alias("bits")).toLocalIterator()
    flags = np.zeros((SKETCH_ROWS << SKETCH_BITS) // 8, np.uint8)
    for part, bits in maps:
        at = part * (BITMAP_BITS // 8)
        flags[at: at + BITMAP_BITS // 8] = np.frombuffer(bits, np.uint8)
    return flags


def suspected_windows(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, text_key, start, hash)`` of the windows that the sketch takes for repeated."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_counters(docs, size))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = shared.value
        for batch in text_chunks(batches):
            words = Words(batch.column("text"))
            starts, anchors, hashes = windows(words, size)
            cells = counters(anchors)
            hit = np.flatnonzero(((flags[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=0))
            text = words.text_of[starts[hit]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), batch.column("text_key").take(pa.array(text)),
                 pa.array((starts[hit] - words.first[text]).astype(np.int32)), pa.array(hashes[hit].view(np.int64))],
                ["doc_id", "text_key", "start", "hash"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text_key", "text").mapInArrow(
        select, "doc_id long, text_key int, start int, hash long")


def without_repeats(docs: DataFrame, size: int) -> DataFrame:
    """``(rest, text, n_words, n_removed)`` of every row, the other columns within ``rest``."""
    spark = docs.sparkSession
    apply_runtime_settings(spark)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        text_key(F.col("text")).alias("text_key"))
    path = work_dir(spark, "windows")
    suspected_windows(keyed, size).write.parquet(path)
    found = spark.read.parquet(path)
    earliest = found.groupBy("hash").agg(F.min("doc_id").alias("low"))
    starts = (found.join(earliest, "hash").where("doc_id > low")
              .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("_starts"))
              .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_starts"))
    rows = set_aside(docs)
    same = (F.col("rest.doc_id").cast("long") == F.col("_id")) & (text_key(F.col("text")) == F.col("_key"))
    joined = rows.join(starts, same, "left").select("rest", "text", "_starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts, words = batch.column("text"), Words(batch.column("text"))
            removed = np.zeros(len(words.start) + 1, np.int64)
            lists = batch.column("_starts")
            at = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            first = words.first[at] + lists.flatten().to_numpy(zero_copy_only=False)
            np.add.at(removed, first, 1)
            np.add.at(removed, first + size, -1)
            gone = np.cumsum(removed[:-1]) > 0
            lost = np.bincount(words.text_of[gone], minlength=len(texts))
            if gone.any():
                drop = np.zeros(len(words.data) + 1, np.int8)
                ends = np.minimum(np.append(words.start[1:], len(words.data)), words.offsets[1:][words.text_of])
                drop[words.start[gone]] += 1
                drop[ends[gone]] -= 1
                keep = np.cumsum(drop[:-1]) == 0
                new = texts.to_pylist()
                for i in np.flatnonzero(lost).tolist():
                    a, b = words.offsets[i], words.offsets[i + 1]
                    new[i] = words.data[a:b][keep[a:b]].tobytes().decode()
                texts = pa.array(new, texts.type)
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), texts, pa.array(words.counts), pa.array(lost.astype(np.int64))],
                ["rest", "text", "n_words", "n_removed"])

    return joined.mapInArrow(cut, rows.schema.add("n_words", "long").add("n_removed", "long"))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated words taken out of ``text``, plus ``n_words`` and ``n_removed``.

    The white space after a kept word stays. A text without removed words is
    returned as it is, a null text as null with 0 words. Rows without an id
    neither lose words nor make others lose any. Rows that share an id don't
    affect each other. Columns named like the two counts are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return without_repeats(docs, size).select(*brought_back(kept), "n_words", "n_removed")


def clean_documents(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without repeated passages; a document that loses all its words goes.

    ``n_chars`` follows the text where there is such a column.
    """
    cleaned = without_repeats(docs, size).where("n_removed = 0 OR n_removed < n_words").select(*brought_back(docs.columns))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as repeated, and a checksum of the words kept."""
    cleaned = remove_repeated_passages(TableSet(spark, root).documents.select("doc_id", "text"))
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
