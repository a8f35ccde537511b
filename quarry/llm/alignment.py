"""Aligning the tokens of two vocabularies over the same texts.

Both tokenisations of a text cover the same bytes. Wherever a token of each ends and
the next one of each begins with a space, the text is cut into windows; a window is the
pair of its token-id tuples, and equal windows are aligned once. A window splits into
groups at all byte offsets where both vocabularies end a token, and two tokens are
linked where they share bytes.

How many documents hold a pair of linked ids is counted over the whole corpus. Documents
are kept in blocks of a few megabytes of text, so that a block meets each count once,
however often its documents use the pair.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stretches import ByteLevelVocabulary, StretchEncoder, Stretches, taken
from quarry.llm.words import span_hashes, text_chunks
from quarry.session import apply_runtime_settings, work_dir
from quarry.tables import TableSet

BLOCK_BYTES = 2 << 20
KNOWN_STRETCHES = 250_000  # of each vocabulary
KNOWN_WINDOWS = 200_000
SPACE_MARK = "▁"
DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
            ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("n_pairs", pa.int64())]
BLOCK_SCHEMA = ("block long, docs array<struct<doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                "groups_sha256 string, n_pairs long>>, pairs array<long>, held array<int>, pair_of binary, times binary")


class PieceVocabulary:
    """A ``sentencepiece`` model whose pieces hold spaces only at their start; it puts one before a text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError("the vocabulary joins words across white space")
        self.token_bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                            for i, p in enumerate(pieces)]

    def encode(self, stretches: list[str]) -> list[list[int]]:
        """Ids of stretches that begin with a space: it is left to the model, but for a single one."""
        found = self.model.encode([s[1:] for s in stretches], num_threads=1)
        return [ids if len(s) > 1 else [self.model.piece_to_id(SPACE_MARK)] for s, ids in zip(stretches, found)]


class Side:
    """One vocabulary's view of texts."""

    def __init__(self, vocabulary: ByteLevelVocabulary | PieceVocabulary, seed: int):
        self.token_bytes = vocabulary.token_bytes
        self.encoder = StretchEncoder(vocabulary.encode, KNOWN_STRETCHES)
        self.sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        self.spaced = np.array([t[:1] == b" " for t in self.token_bytes])
        self.codes = np.random.default_rng(seed).integers(1, 1 << 63, len(self.token_bytes), dtype=np.uint64)

    def read(self, stretches: Stretches) -> np.ndarray:
        """Encode the texts; tells which of them the tokens' bytes spell exactly."""
        self.ids, self.bounds = self.encoder.ids_of(stretches)
        self.ends = np.cumsum(self.sizes[self.ids])
        joined, _ = taken(self.token_bytes, self.ids, np.uint8)
        if np.array_equal(joined, stretches.data):
            return np.ones(len(self.bounds) - 1, bool)
        at, raw, spelled = np.append(0, self.ends)[self.bounds].tolist(), stretches.data.tobytes(), joined.tobytes()
        own = stretches.offsets.tolist()
        return np.array([spelled[a:b] == raw[c:d] for a, b, c, d in zip(at, at[1:], own, own[1:])], bool)


class Aligner:
    """Aligns texts token by token, each distinct window once while it is remembered."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Side(ByteLevelVocabulary(byte_level, special=False), 1), Side(PieceVocabulary(pieces), 2)
        self.known: dict[tuple[bytes, bytes], tuple[str, bytes]] = {}

    def window(self, a: bytes, b: bytes) -> tuple[str, bytes]:
        """The groups of a window as text, and its links as ``a << 32 | b``."""
        a, b = np.frombuffer(a, np.uint32).tolist(), np.frombuffer(b, np.uint32).tolist()
        sizes_a, sizes_b = self.a.sizes, self.b.sizes
        groups, links, own, other = [], [], [], []
        i = j = 0
        end_a, end_b = sizes_a[a[0]], sizes_b[b[0]]
        while True:
            links.append(a[i] << 32 | b[j])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                own.append(str(a[i]))
                i += 1
            if step_b:
                other.append(str(b[j]))
                j += 1
            if step_a and step_b:
                groups.append(f"{','.join(own)}|{','.join(other)}")
                own, other = [], []
                if i == len(a):
                    return ";".join(groups), np.array(links, np.int64).tobytes()
            if step_a:
                end_a += sizes_a[a[i]]
            if step_b:
                end_b += sizes_b[b[j]]

    def block(self, ids: pa.Array, texts: pa.Array, number: int) -> pa.RecordBatch:
        """One row with the alignment of all these texts, see :data:`BLOCK_SCHEMA`."""
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        stretches = Stretches(texts, only_spaces=True)
        usable = self.a.read(stretches) & self.b.read(stretches)
        if not usable.all():
            stretches = Stretches(pc.if_else(pa.array(usable), texts, ""), only_spaces=True)
            self.a.read(stretches), self.b.read(stretches)
        a, b, offsets = self.a, self.b, stretches.offsets
        both = np.zeros((2, len(stretches.data) + 1), bool)
        both[0, a.ends], both[1, b.ends] = True, True
        shared = both[0] & both[1]
        last_a, last_b = np.flatnonzero(shared[a.ends]), np.flatnonzero(shared[b.ends])  # tokens before a shared end
        anchor = np.ones(len(last_a), bool)
        anchor[:-1] = a.spaced[a.ids[last_a[:-1] + 1]] & b.spaced[b.ids[last_b[:-1] + 1]]
        stop_a, stop_b = last_a[anchor] + 1, last_b[anchor] + 1
        start_a, start_b = np.append(0, stop_a[:-1])[: len(stop_a)], np.append(0, stop_b[:-1])[: len(stop_b)]
        keys = span_hashes(a.codes[a.ids], start_a, stop_a) * np.uint64(3) + span_hashes(b.codes[b.ids], start_b, stop_b)
        _, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WINDOWS:
            self.known.clear()
        raw_a, raw_b, found = a.ids.tobytes(), b.ids.tobytes(), []
        for w, x, y, z in zip((4 * start_a[sample]).tolist(), (4 * stop_a[sample]).tolist(),
                              (4 * start_b[sample]).tolist(), (4 * stop_b[sample]).tolist()):
            key = raw_a[w:x], raw_b[y:z]
            if key not in self.known:
                self.known[key] = self.window(*key)
            found.append(self.known[key])
        text_of = np.searchsorted(offsets, a.ends[stop_a - 1], side="left") - 1  # of each window
        windows = np.searchsorted(text_of, np.arange(len(offsets))).tolist()
        groups = np.array([text for text, _ in found], object)[which].tolist() if found else []
        digests = [hashlib.sha256(";".join(groups[i:j]).encode()).hexdigest() if i < j else "" for i, j in zip(windows, windows[1:])]
        links, sizes = taken([pairs for _, pairs in found], which, np.int64)
        link_text = np.repeat(text_of, sizes)
        pairs, pair_of = np.unique(links, return_inverse=True)
        uses, times = np.unique(link_text * max(len(pairs), 1) + pair_of, return_counts=True)
        use_text, use_pair = np.divmod(uses, max(len(pairs), 1))
        n = len(offsets) - 1
        columns = [ids, np.diff(a.bounds), np.diff(b.bounds), np.diff(np.cumsum(shared)[offsets]), np.bincount(link_text, minlength=n),
                   pa.array(digests, pa.string()), np.bincount(use_text, minlength=n)]
        docs = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, kind) for c, (_, kind) in zip(columns, DOCUMENT)],
                                          [name for name, _ in DOCUMENT])
        held = pa.array(np.bincount(use_pair, minlength=len(pairs)), pa.int32())
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (docs, pa.array(pairs, pa.int64()), held)]
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), *lists, pa.array([use_pair.astype(np.int32).tobytes()]), pa.array([times.astype(np.int32).tobytes()])],
            ["block", "docs", "pairs", "held", "pair_of", "times"])


_ALIGNERS: dict[int, Aligner] = {}


def aligned_blocks(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Blocks of aligned documents, see :data:`BLOCK_SCHEMA`. The vocabularies are read here and sent to the tasks."""
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as two:
        files = one.read(), two.read()
    shared = docs.sparkSession.sparkContext.broadcast(files)
    mark = zlib.crc32(files[1], zlib.crc32(files[0].encode()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if mark not in _ALIGNERS:
            _ALIGNERS[mark] = Aligner(*shared.value)
        number = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_chunks(batches, size=BLOCK_BYTES), number):
            yield _ALIGNERS[mark].block(batch.column("doc_id"), batch.column("text"), number)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, BLOCK_SCHEMA)


def link_counts(blocks: DataFrame) -> DataFrame:
    """``(pair, count, best)``: in how many documents two ids are linked, and whether no other partner has more."""
    counts = blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum("p.held").alias("count"))
    own = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("count") == F.max("count").over(own))


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per document ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``.

    ``n_best`` counts the links to an id's most frequent partner, ``count_sum`` adds up the
    links' document counts. A text that is null or empty, or that one vocabulary can't spell
    byte by byte, has no tokens: zeros and an empty digest. Repeated rows count as documents
    of their own; other columns don't matter; an empty table gives no rows.
    """
    spark = docs.sparkSession
    apply_runtime_settings(spark)
    path = work_dir(spark, "aligned")
    aligned_blocks(docs, byte_level_file, piece_file).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    entries = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(link_counts(blocks), "pair")
    known = entries.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("known"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, known = batch.column("docs")[i].values, batch.column("known")[i].values
                pair_of, times = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int32) for c in ("pair_of", "times"))
                ends = np.append(0, np.cumsum(rows.field("n_pairs").to_numpy()))
                sums = []
                for name in ("best", "count"):
                    values = known.field(name).cast(pa.int64()).to_numpy() if known is not None else np.zeros(0, np.int64)
                    sums.append(pa.array(np.diff(np.append(0, np.cumsum(values[pair_of] * times))[ends])))
                fields = {name: rows.field(name) for name, _ in DOCUMENT[:-1]}
                yield pa.RecordBatch.from_pydict(fields | {"n_best": sums[0], "count_sum": sums[1]})

    return (blocks.select("block", "docs", "pair_of", "times").join(known, "block", "left").select("docs", "pair_of", "times", "known")
            .mapInArrow(finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"))


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all documents' byte-level tokens with their sentence pieces; both files lie in ``tokenizer_dir``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(TableSet(spark, root).documents, os.path.join(tokenizer_dir, "byte_bpe_50k.json"),
                           os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
