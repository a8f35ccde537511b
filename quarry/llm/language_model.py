"""Scoring texts with a hidden Markov model of their words.

A hidden state emits the class of each word (its ending, hashed), and the class
emits the word by its frequency. The classes are few, so Baum-Welch counts stay
small: every partition adds up its expected counts, and Spark sums them by cell.
Word frequencies cover the whole training corpus and are joined, not broadcast,
but for the most frequent words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sampling import drawn
from quarry.llm.words import Words, text_chunks
from quarry.session import apply_runtime_settings, work_dir
from quarry.tables import TableSet

STATES = 8
CLASSES = 4096
END_CLASS = CLASSES - 1
END_WORD = 0
ENDING_BYTES = 3
TRAINING_ROUNDS = 3
#: Long texts are cut to pieces of so many tokens for training; scores use whole texts.
PIECE_TOKENS = 256
SMOOTHING = 0.1
#: Words whose counts go to every task, 2 MB; the others are joined.
FREQUENT_WORDS = 1 << 17
#: The states start from about so many texts.
SEED_TEXTS = 64


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, an end after each text, and where each text's tokens begin."""
    words = Words(texts, lower=True)
    place = np.arange(len(words.start)) + words.text_of
    hashes = np.full(len(words.start) + len(texts), END_WORD, np.int64)
    hashes[place] = words.hashes().view(np.int64)
    code = np.zeros(len(words.start), np.uint64)
    for back in range(1, ENDING_BYTES + 1):
        at = words.end - back
        code = (code << np.uint64(8)) | np.where(at >= words.start, words.data[np.maximum(at, 0)] if len(at) else 0, 0).astype(np.uint64)
    classes = np.full(len(hashes), END_CLASS)
    classes[place] = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(END_CLASS)
    return hashes, classes, words.first + np.arange(len(words.first))


class Model:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start = start / start.sum()
        self.moves = moves / moves.sum(axis=1, keepdims=True)
        self.emits = emits / emits.sum(axis=0)  # a row per class, a column per state

    @classmethod
    def seeded(cls, texts: pa.Array) -> Model:
        """States that start from the texts least like each other."""
        _, classes, first = tokens(texts)
        uses = np.stack([np.bincount(classes[a:b], minlength=CLASSES) / (b - a) for a, b in zip(first[:-1], first[1:])]
                        or [np.ones(CLASSES) / CLASSES])
        roots, chosen = np.sqrt(uses), [int(np.argmax(np.diff(first)))] if len(texts) else [0]
        while len(chosen) < STATES:
            chosen.append(int(np.argmin((roots @ roots[chosen].T).max(axis=1))))
        tilt = np.random.default_rng(0).uniform(0.9, 1.1, (CLASSES, STATES))
        emits = (0.5 * uses[chosen].T + 0.5 * uses.mean(axis=0)[:, None] + 1e-6) * tilt
        return cls(np.ones(STATES), np.eye(STATES) * 10 + 1, emits)

    @classmethod
    def counted(cls, cells: np.ndarray) -> Model:
        """From expected counts; the smoothing keeps unseen classes possible."""
        start, moves, emits = np.split(cells, [STATES, STATES + STATES ** 2])
        emits = emits.reshape(CLASSES, STATES)
        usual = emits.sum(axis=1, keepdims=True) + SMOOTHING
        return cls(start + SMOOTHING, moves.reshape(STATES, STATES) + SMOOTHING, emits + usual / usual.sum())

    def forward(self, classes: np.ndarray, first: np.ndarray, keep: bool = False) -> tuple:
        """Log10 likelihood of each sequence; with ``keep``, also what the backward pass needs.

        Sequences run side by side, the longest first, so that those still going
        are always the leading rows. Every step is scaled to sum to 1.
        """
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begins, going = first[:-1][order], len(order)
        total, state, steps = np.zeros(len(order)), None, []
        sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for step, going in enumerate(sizes.tolist()):
            emitted = self.emits[classes[begins[:going] + step]]
            state = (self.start if step == 0 else state[:going] @ self.moves) * emitted
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:going] += np.log10(scale)
            if keep:
                steps.append((state, scale, emitted))
        out = np.empty(len(order))
        out[order] = total
        return (out, steps, begins) if keep else (out,)

    def expected_counts(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected starts, transitions and emissions of the sequences, by forward and backward passes."""
        _, steps, begins = self.forward(classes, first, keep=True)
        moves, emits, start = np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES)), np.zeros(STATES)
        after = np.zeros((0, STATES))
        seen, shares = [], []
        for step in range(len(steps) - 1, -1, -1):
            state, scale, emitted = steps[step]
            back = np.ones_like(state)
            if len(after):
                back[: len(after)] = after @ self.moves.T
                moves += self.moves * (state[: len(after)].T @ after)
            share = state * back
            seen.append(classes[begins[: len(state)] + step])
            shares.append(share)
            after = emitted * back / scale[:, None]
            if step == 0:
                start = share.sum(axis=0)
        if seen:
            where, share = np.concatenate(seen), np.concatenate(shares)
            emits = np.stack([np.bincount(where, share[:, k], CLASSES) for k in range(STATES)], axis=1)
        return np.concatenate([start, moves.ravel(), emits.ravel()])


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, class, n)`` of every distinct token of a corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            hashes, classes, _ = tokens(batch.column("text"))
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(classes[at].astype(np.int32)), pa.array(n)], ["word", "class", "n"])

    return texts.mapInArrow(run, "word long, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> DataFrame:
    """``(word, n)`` of up to :data:`FREQUENT_WORDS` words, by a lower limit on ``n`` that all tasks share."""
    level = F.floor(8 * F.log2("n"))
    levels = sorted(counts.groupBy(level.alias("level")).agg(F.count("*")).collect(), reverse=True)
    room = takewhile(lambda pair: pair[1] <= FREQUENT_WORDS, zip((x for x, _ in levels), accumulate(n for _, n in levels)))
    lowest = min((x for x, _ in room), default=None)
    return counts.where(level >= lowest if lowest is not None else F.lit(False)).select("word", "n")


def train(texts: DataFrame) -> Model:
    """Baum-Welch over all ``texts(text)``; a bounded number of them only gives the starting point."""
    sample = drawn(texts.where("text IS NOT NULL").select("text", F.xxhash64("text").alias("mark")), SEED_TEXTS)
    model = Model.seeded(sample.select("text").toArrow().sort_by("text").column("text").combine_chunks())
    for _ in range(TRAINING_ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(STATES + STATES ** 2 + CLASSES * STATES)
            for batch in text_chunks(batches):
                _, classes, first = tokens(batch.column("text"))
                pieces = np.unique(np.concatenate([first, *(first[:-1][np.diff(first) > cut] + cut for cut in range(
                    PIECE_TOKENS, int(np.diff(first).max(initial=0)), PIECE_TOKENS))]))
                cells += shared.value.expected_counts(classes, pieces)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

        counts = texts.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        cells = np.zeros(STATES + STATES ** 2 + CLASSES * STATES)
        cells[counts["cell"].to_numpy(np.int64)] = counts["n"].to_numpy(np.float64)
        model = Model.counted(cells)
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score each row of ``docs(doc_id, text, ...)`` by a model trained on those not held out.

    ``score`` and ``base_score`` are log10 probabilities of the whole text and its
    end, by the model and by word frequencies alone. A null text counts as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("NOT held_out").select("text")
    path = work_dir(spark, "words")
    count_words(training).write.parquet(path)
    counts = spark.read.parquet(path)
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    size, known = int(by_class["n"].sum()), int(by_class["words"].sum())
    spread = np.full(CLASSES, SMOOTHING)
    spread[by_class["class"].to_numpy(np.int64)] += (by_class["n"] + SMOOTHING * by_class["words"]).to_numpy(np.float64)
    frequent = frequent_words(counts).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((
        train(training), np.log10(spread), frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, spread, words, counts = shared.value
        for batch in text_chunks(batches):
            hashes, classes, first = tokens(batch.column("text"))
            rows = np.arange(batch.num_rows)
            text_of = np.repeat(rows, np.diff(first))
            by_state = model.forward(classes, first)[0] - np.bincount(text_of, spread[classes], len(rows))
            at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
            found = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            n = np.where(found, counts[at], 0) if len(words) else np.zeros(len(hashes))
            own = np.bincount(text_of[found], np.log10(n[found] + SMOOTHING), len(rows))
            # The other words wait for their counts, one row for each text and word.
            order = np.lexsort((hashes[~found], text_of[~found]))
            text, word = text_of[~found][order], hashes[~found][order]
            fresh = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1]))) if len(text) else np.zeros(0, np.int64)
            times = np.diff(np.append(fresh, len(text)))
            row = batch.column("row").to_numpy()
            none = len(fresh)

            def column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
                return pa.concat_arrays([pa.array(values, kind), pa.nulls(none, kind)])

            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(row, row[text[fresh]])), pa.array(np.append(row, word[fresh])), pa.array(np.append(0 * row, times)),
                pa.concat_arrays([batch.column("doc_id"), pa.nulls(none, pa.int64())]),
                pa.concat_arrays([batch.column("held_out"), pa.nulls(none, pa.bool_())]),
                column(np.diff(first), pa.int64()), column(np.bincount(text_of[found], minlength=len(rows)), pa.int64()),
                column(own, pa.float64()), column(by_state, pa.float64())],
                ["row", "word", "times", "doc_id", "held_out", "n_tokens", "n_found", "own", "by_state"])

    # A row of its own carries each text, under its row number in place of a word.
    waiting = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        run, "row long, word long, times long, doc_id long, held_out boolean, n_tokens long, n_found long, own double, by_state double")
    joined = waiting.join(counts.select("word", "n"), "word", "left")
    texts = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.sum("n_found") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("own") + F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING))).alias("_words"),
        F.max("by_state").alias("_by_state"))
    everything = float(np.log10(size + SMOOTHING * (known + 1)))
    return texts.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"),
                        (F.col("_words") - F.col("n_tokens") * everything).alias("base_score"),
                        (F.col("_words") + F.col("_by_state")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, learned without the tenth that is held out."""
    apply_runtime_settings(spark)
    return score_texts(TableSet(spark, root).documents, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
