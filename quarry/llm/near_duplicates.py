"""Near duplicates by SimHash fingerprints that differ in two bits at most.

A fingerprint's 64 bits form two segments. Each fingerprint is entered under the
points of the radius-1 Hamming ball within each segment, the other segment kept
as it is. Two fingerprints that differ in two bits or fewer always meet under one
such point, and any that meet there differ in two at most, so a large group of
copies is linked as a chain, without forming its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import brought_back, set_aside
from quarry.llm.components import components
from quarry.llm.words import Words, text_chunks
from quarry.session import apply_runtime_settings, checkpoint_root
from quarry.tables import TableSet

MAX_BITS = 2
SEGMENT_BITS = 32
SHINGLE_WORDS = 3
SEED = 42


def row_keys(doc_id: Column, text: Column) -> dict[str, Column]:
    """Two hashes, never null, that tell rows apart by their id and text."""
    return {"row_key": F.xxhash64(doc_id, text), "text_key": F.xxhash64(text)}


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, row_key, text_key, fingerprint)`` of each row's whole text, the fingerprint as a signed long.

    Words are lower-cased (A-Z) and joined by one space. A text with fewer words
    than a shingle is one shingle; a null text or one without words gives 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in text_chunks(batches, size=1 << 20):
            words = Words(batch.column("text"), lower=True)
            keep = words.inside.copy()
            keep[words.end[words.end < len(keep)]] = True
            place = np.cumsum(keep) - 1
            joined = np.where(words.inside, words.data, 0x20).astype(np.uint8)[keep].tobytes()
            starts, ends = place[words.start], place[words.end - 1] + 1
            counts = words.counts
            shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
            base = np.cumsum(shingles) - shingles
            head = np.arange(shingles.sum()) + np.repeat(words.first[:-1] - base, shingles)
            tail = np.minimum(head + shingle_words, np.repeat(words.first[1:], shingles)) - 1
            hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[head].tolist(), ends[tail].tolist())],
                              np.uint64)
            prints = np.zeros(len(counts), np.uint64)
            full = np.flatnonzero(shingles)
            for bit in range(64) if len(full) else ():
                ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), base[full])
                prints[full] |= (2 * ones > shingles[full]).astype(np.uint64) << np.uint64(bit)
            names = ["doc_id", "row_key", "text_key"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(prints.view(np.int64))], [*names, "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.withColumns(row_keys(F.col("doc_id"), F.col("text"))).mapInArrow(
        run, "doc_id long, row_key long, text_key long, fingerprint long")


def linked(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within :data:`MAX_BITS` bits of each other."""
    flips = F.array(*[F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(2 * SEGMENT_BITS)],
                    F.lit(0).cast("long"))
    points = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    previous = F.lag("fingerprint").over(Window.partitionBy("point").orderBy("fingerprint"))
    return (points.select(F.col("fingerprint").alias("a"), previous.alias("b"))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))


def grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The rows of :func:`fingerprints` with their group's ``root`` and ``component_id``."""
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked(distinct)).select(F.col("node").alias("fingerprint"), "root")
    classes = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(classes.join(named, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` that links of two bits or fewer
    reach. Rows with a null id are grouped too but never name a group; a group of
    such rows alone has a null ``component_id``.
    """
    return grouped(docs, shingle_words).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each group: that with the smallest id, or one without an id if there is no other.

    Rows that share an id but not their text are judged apart. Of rows with the same
    id and text any one stays.
    """
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key", "text_key")).alias("first")
    chosen = grouped(docs, shingle_words).groupBy("root").agg(first).select("first.row_key", "first.text_key")
    rows = set_aside(docs)
    keys = row_keys(F.col("rest.doc_id").cast("long"), F.col("text"))
    # Before the join, so that each task sends on one of its repeated rows at most.
    return rows.withColumns(keys).dropDuplicates([*keys]).join(chosen, [*keys]).select(*brought_back(docs.columns))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    apply_runtime_settings(spark)
    groups = near_duplicate_groups(TableSet(spark, root).documents)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
