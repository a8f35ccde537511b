"""Packing by concatenation: all documents' tokens in one stream, cut into windows of a fixed length.

Two passes place every token without moving any text. The first encodes the documents
and gives each its place within its partition; the partitions' totals, summed up, say
where each partition begins. The second cuts every document where a window ends and
writes one row for each part.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stretches import ByteLevelVocabulary, StretchEncoder, Stretches
from quarry.llm.words import text_chunks
from quarry.session import apply_runtime_settings, work_dir
from quarry.tables import TableSet

SEQUENCE_TOKENS = 2048
END_ID = 1
_ENCODERS: dict[int, StretchEncoder] = {}


def encoded(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``(doc_id, ids, doc_tokens, part, place)``: each document's ids and an end id, four bytes each.

    ``place`` is the number of tokens that come before it in partition ``part``.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    mark = zlib.crc32(vocabulary.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if mark not in _ENCODERS:
            _ENCODERS[mark] = StretchEncoder(ByteLevelVocabulary(shared.value, special=True).encode)
        part, place = TaskContext.get().partitionId(), 0
        for batch in text_chunks(batches):
            ids, bounds = _ENCODERS[mark].ids_of(Stretches(batch.column("text")))
            ids, bounds = np.insert(ids, bounds[1:], END_ID).astype("<u4"), bounds + np.arange(len(bounds))
            counts, raw = np.diff(bounds), ids.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([raw[4 * a: 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary()),
                 pa.array(counts), pa.array(np.full(len(counts), part, np.int32)), pa.array(place + bounds[:-1])],
                ["doc_id", "ids", "doc_tokens", "part", "place"])
            place += len(ids)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids binary, doc_tokens long, part int, place long")


def window_starts(total: int, capacity: int) -> np.ndarray:
    """Where the windows after the last full one begin, and the end: their lengths are powers of two.

    A batch of such a length needs no padding, so the end of the stream wastes nothing.
    """
    left = total % capacity
    lengths = [1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]
    return total - left + np.cumsum([0, *lengths])


def pack_stream(docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """The parts of every document: ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids])``.

    ``start`` counts the document's tokens before the part, ``offset`` the sequence's.
    A null text counts as empty and has its end token alone; repeated rows are packed
    each; other columns don't matter; an empty table gives no rows.
    """
    spark = docs.sparkSession
    apply_runtime_settings(spark)
    path = work_dir(spark, "token-stream")
    encoded(docs, vocabulary_file).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).withColumn(
        "before", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))
    total = stored.agg(F.sum("doc_tokens")).first()[0] or 0
    last = window_starts(total, capacity)
    full = total // capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, starts, lengths, sequences, offsets, sums, kept = [], [], [], [], [], [], []
            for i, (ids, at) in enumerate(zip(batch.column("ids"), batch.column("at").to_pylist())):
                ids = ids.as_buffer()
                size = ids.size // 4
                done = 0
                while done < size:
                    sequence, offset = divmod(at + done, capacity)
                    end = (sequence + 1) * capacity
                    if sequence == full:
                        short = int(np.searchsorted(last, at + done, side="right"))
                        sequence, offset, end = full + short - 1, at + done - int(last[short - 1]), int(last[short])
                    length = min(end - at, size) - done
                    part = ids.slice(4 * done, 4 * length)
                    row.append(i), starts.append(done), lengths.append(length)
                    sequences.append(sequence), offsets.append(offset), sums.append(zlib.crc32(part))
                    if keep_ids:
                        kept.append(np.frombuffer(part, "<u4").astype(np.int32))
                    done += length
            row = pa.array(row, pa.int64())
            columns = {"doc_id": batch.column("doc_id").take(row), "start": starts, "length": lengths, "ids_crc32": sums,
                       "doc_tokens": batch.column("doc_tokens").take(row), "sequence_id": sequences, "offset": offsets}
            columns = {name: x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for name, x in columns.items()}
            if keep_ids:
                columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * keep_ids)
    # One row for each task of the first pass: fewer than the driver keeps of the tasks themselves.
    return (stored.join(F.broadcast(totals.select("part", "before")), "part")
            .select("doc_id", "ids", "doc_tokens", (F.col("before") + F.col("place")).alias("at")).mapInArrow(cut, schema))


def document_stream(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document's place in the stream; the vocabulary defaults to that in ``TOKENIZER_DIR``."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_stream(TableSet(spark, root).documents, vocabulary_file)
