"""Packing tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for a plan, so the plan is made
for this histogram, which is no larger for a larger corpus:

1. Pieces longer than :data:`SMALL` tokens are put into groups of equal size by
   length, and count as long as their group's longest.
2. Configurations of these few sizes are chosen, each filling a sequence as far
   as the sizes left allow, and are used as often as they can be.
3. Actual lengths take the places of the rounded ones.
4. The small pieces go where they fit best.

Every piece then finds its place by its length and its number among the pieces of
that length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.streams import with_start
from quarry.llm.words import Words, text_chunks
from quarry.session import apply_runtime_settings, work_dir
from quarry.tables import TableSet

SEQUENCE_TOKENS = 4096
SMALL = 1024
GROUPS = 640
END_ID = 1
KNOWN_WORDS = 200_000
LETTER, STOP = np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
STOP[[*b",.;:!?"]] = True


class WordEncoder:
    """Token ids of texts, each distinct piece of a word encoded once while it is remembered.

    The vocabulary never joins characters across white space, nor a letter with one
    of ``,.;:!?``, so a text's ids are those of such pieces in turn. The memory is
    emptied at :data:`KNOWN_WORDS` pieces.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.known: dict[int, bytes] = {}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c.lower())[0][0] for c in map(chr, range(256)) if c.isalpha()}

    def ids_of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each; plain Latin letters go straight to the merge rules."""
        plain = [text.isalpha() and max(text) < "\u0100" for text in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        merge, letters = self.model.tokenize, self.letters
        return [np.array([t.id for t in merge(text.translate(letters))] if p else next(others).ids, np.uint32).tobytes()
                for text, p in zip(texts, plain)]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's begin, with the end of the last."""
        if not len(words.start):
            return np.zeros(0, np.uint32), np.zeros(len(words.first), np.int64)
        data = words.data
        turns = np.flatnonzero(LETTER[data[:-1]] & STOP[data[1:]] | STOP[data[:-1]] & LETTER[data[1:]]) + 1
        start, end = np.sort(np.append(words.start, turns)), np.sort(np.append(words.end, turns))
        keys, first, which = np.unique(words.hashes(start, end), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known, listed, raw = self.known, keys.tolist(), data.tobytes()
        new = [i for i, key in enumerate(listed) if key not in known]
        texts = [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
        known.update(zip([listed[i] for i in new], self.ids_of(texts)))
        ids = [known[key] for key in listed]
        sizes = np.array([len(x) for x in ids], np.int64) // 4
        counts = sizes[which]
        shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(counts) - counts)
        places = np.arange(counts.sum()) + np.repeat(shift, counts)
        return np.frombuffer(b"".join(ids), np.uint32)[places], np.append(0, np.cumsum(counts))[np.searchsorted(start, words.offsets)]


_ENCODERS: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS,
                 keep_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32[, ids])``: each document's ids and an end id, cut at ``capacity``.

    A null text counts as empty. ``vocabulary_file`` is read here and sent to the tasks.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    mark = zlib.crc32(vocabulary.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if mark not in _ENCODERS:
            _ENCODERS[mark] = WordEncoder(shared.value)
        for batch in text_chunks(batches, size=1 << 20):
            words = Words(batch.column("text"))
            ids, ends = _ENCODERS[mark].encode(words)
            rows, piece, start, length, sums, kept = [], [], [], [], [], []
            for row in range(batch.num_rows):
                own = np.append(ids[ends[row]: ends[row + 1]], np.uint32(END_ID)).astype("<u4")
                for at in range(0, len(own), capacity):
                    part = own[at: at + capacity]
                    rows.append(row), piece.append(at // capacity), start.append(at), length.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
                    if keep_ids:
                        kept.append(part.astype(np.int32))
            columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def fullest(room: int, sizes: list[int], counts: list[int]) -> list[int]:
    """How many of each size fill ``room`` best, from no more than ``counts`` of each."""
    reach = [1]
    mask = (1 << room + 1) - 1
    for size, count in zip(sizes, counts):
        sums = now = reach[-1]
        for _ in range(min(count, room // size)):
            now = now << size & mask
            sums |= now
        reach.append(sums)
    total, used = reach[-1].bit_length() - 1, [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        while not reach[i] >> total & 1 or total and i == 0:
            total, used[i] = total - sizes[i], used[i] + 1
    return used


def plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first, count, sequence, offset)`` that place all pieces of a histogram.

    Piece number ``first + i`` of this length goes to sequence ``sequence + i`` at ``offset``.
    """
    runs, bins, sequences = [], [], 0  # bins: (room left, first sequence, how many)
    large = sorted((n for n in histogram if n > SMALL), reverse=True)
    share = max(1, -(-sum(histogram[n] for n in large) // GROUPS))
    groups: list[list[list[int]]] = []  # of [length, pieces placed, pieces left], longest first
    filled = share
    for length in large:
        placed = 0
        while placed < histogram[length]:
            if filled == share:
                groups.append([])
                filled = 0
            take = min(share - filled, histogram[length] - placed)
            groups[-1].append([length, placed, take])
            placed, filled = placed + take, filled + take
    sizes, left = [g[0][0] for g in groups], [sum(x[2] for x in g) for g in groups]
    while any(left):
        top = next(i for i, n in enumerate(left) if n)
        rest = [n - (i == top) for i, n in enumerate(left)]
        use = fullest(capacity - sizes[top], sizes, rest)
        use[top] += 1
        times = min(left[i] // n for i, n in enumerate(use) if n)
        slots = []
        for i, n in enumerate(use):
            left[i] -= n * times
            for _ in range(n):
                slots.append(taken(groups[i], times))
        done = 0
        while done < times:  # as far as every slot keeps its length
            step = min(slot[0][2] for slot in slots)
            offset = 0
            for slot in slots:
                length, first, count = slot[0]
                runs.append((length, first, step, sequences + done, offset))
                slot[0] = [length, first + step, count - step]
                if count == step:
                    slot.pop(0)
                offset += length
            bins.append((capacity - offset, sequences + done, step))
            done += step
        sequences += times
    bins.sort()
    for length in sorted((n for n in histogram if n <= SMALL), reverse=True):
        placed, count = 0, histogram[length]
        while placed < count:
            at = bisect.bisect_left(bins, (length,))
            if at == len(bins):
                need = -(-(count - placed) // (capacity // length))
                bins.append((capacity, sequences, need))
                sequences += need
            room, sequence, many = bins.pop(at)
            each = min(room // length, count - placed)
            full = min(many, (count - placed) // each)
            for i in range(each):
                runs.append((length, placed + i * full, full, sequence, capacity - room + i * length))
            placed += each * full
            bisect.insort(bins, (room - each * length, sequence, full))
            if many > full:
                bisect.insort(bins, (room, sequence + full, many - full))
    return runs


def taken(group: list[list[int]], count: int) -> list[list[int]]:
    """Take the first ``count`` pieces off a group."""
    out = []
    while count:
        length, first, have = group[0]
        step = min(have, count)
        out.append([length, first, step])
        group[0] = [length, first + step, have - step]
        if have == step:
            group.pop(0)
        count -= step
    return out


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ids_crc32, ...)``.

    ``pieces`` is read several times, so pass a stored table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        plan(histogram, capacity), "length long, _first long, _count long, _sequence long, offset long")
    numbered = with_start(pieces.withColumnRenamed("start", "_start"), "length", F.lit(1), ["doc_id", "piece", "ids_crc32"])
    number = F.col("start") - F.col("_first")
    # The plan has a few runs for each of at most ``capacity`` lengths, whatever the corpus.
    placed = numbered.join(F.broadcast(runs), "length").where((number >= 0) & (number < F.col("_count")))
    return placed.withColumn("sequence_id", F.col("_sequence") + number).withColumn("start", F.col("_start")).select(
        *pieces.columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS,
                     keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its checksum, its place in a sequence and, if asked for, its token ids."""
    spark = docs.sparkSession
    apply_runtime_settings(spark)
    path = work_dir(spark, "pieces")
    token_pieces(docs, vocabulary_file, capacity, keep_ids).write.parquet(path)
    return pack(spark.read.parquet(path), capacity)


def document_sequences(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """The place of every document's pieces; the vocabulary defaults to that in ``TOKENIZER_DIR``."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(TableSet(spark, root).documents, vocabulary_file)
