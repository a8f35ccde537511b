"""Quality rules: plain rules on words and lines, then isolation forests on their statistics.

Each statistic has a forest, whose trees cut its values at random points, and one more
forest sees all statistics together. Each tree draws its cuts from a few rows; how many
documents its cells hold is counted over the whole corpus. A document that the cuts leave
with few others is an anomaly, and goes if its anomaly score exceeds the forest's
threshold, which all labelled rows set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sampling import drawn
from quarry.llm.words import Words, span_hashes, text_chunks
from quarry.session import apply_runtime_settings, checkpoint_root
from quarry.tables import TableSet

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
TREES = 64
#: Rows between which a tree places its random cuts, and about how many are drawn for all trees.
TREE_ROWS = 256
CUT_ROWS = TREES * TREE_ROWS
#: Decimals of an anomaly score: few enough to count the rows of each score.
SCORE_DECIMALS = 4
#: Share of the labelled good documents that a threshold may cost.
MOST_GOOD_LOST = 0.001
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
USED = (*COUNTS, "n_lines")


def seen_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its text has it earlier, and whether it has it more than once."""
    keys = hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return again, shared


def count_rules(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The :data:`COUNTS` of each text, then the number of its lines that hold a word."""
    words = Words(texts)
    data, offsets, n = words.data, words.offsets, len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])

    breaks = np.flatnonzero(data == 0x0A)
    start, end = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(offsets[1:], breaks))
    filled = np.append(0, np.cumsum(words.inside, dtype=np.int64))
    full = filled[end] > filled[start]
    start, end = start[full], end[full]
    line_text = np.searchsorted(offsets, start, side="right") - 1
    again, _ = seen_before(line_text, words.hashes(start, end))
    at = words.window_starts(REPEAT_WINDOW)
    _, shared = seen_before(words.text_of[at], span_hashes(words.hashes(), at, at + REPEAT_WINDOW))
    cover = np.zeros(len(words.start) + 1, np.int64)
    cover[at[shared]] += 1
    cover[at[shared] + REPEAT_WINDOW] -= 1
    repeated = np.bincount(words.text_of[np.cumsum(cover[:-1]) > 0], minlength=n)
    return (words.counts, per_text(words.inside & ((data & 0xC0) != 0x80)), per_text(SYMBOLS[data]),
            np.bincount(line_text[again], minlength=n), repeated, np.bincount(line_text, minlength=n))


def features(counts: np.ndarray) -> np.ndarray:
    """What the forests see of a document: rates that don't depend on its length."""
    n_words, chars, symbols, dup_lines, repeats, lines = counts.astype(np.float64).T
    words = np.maximum(n_words, 1)
    return np.stack([chars / words, symbols / np.maximum(chars, 1), dup_lines / np.maximum(lines, 1), repeats / words], axis=1)


def views(counts: np.ndarray) -> list[np.ndarray]:
    """The columns that each forest sees: every feature alone, then all together."""
    rates = features(counts)
    return [*(column[:, None] for column in rates.T), rates]


class IsolationForest:
    """Trees of random cuts between the rows of a draw; :meth:`weigh` tells them how many rows each cell holds."""

    def __init__(self, draw: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(draw))
        self.depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        self.nodes = (2 << self.depth) - 1
        self.column = np.zeros((TREES, self.nodes), np.int64)
        self.cut = np.full((TREES, self.nodes), -np.inf)
        self.weigh(np.zeros(TREES * self.nodes))
        for tree in range(TREES if size else 0):
            self.grow(tree, 0, 0, draw[rng.choice(len(draw), size, replace=False)], rng)

    def grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else ()
        if depth == self.depth or not len(spread):
            return  # without a cut, rows pass on to the right until the last level
        column = rng.choice(spread)
        cut = rng.uniform(rows[:, column].min(), rows[:, column].max())
        self.column[tree, node], self.cut[tree, node] = column, cut
        left = rows[:, column] < cut
        self.grow(tree, 2 * node + 1, depth + 1, rows[left], rng)
        self.grow(tree, 2 * node + 2, depth + 1, rows[~left], rng)

    def cells(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the cells, numbered through all trees, that the rows fall into."""
        place = np.arange(len(rows))
        for tree, (column, cut) in enumerate(zip(self.column, self.cut)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 2 - (rows[place, column[node]] < cut[node])
            yield tree * self.nodes + node

    def weigh(self, held: np.ndarray) -> None:
        """Take in how many rows of the whole corpus each cell holds."""
        n = np.maximum(held, 2)
        more = np.where(held < 2, 0, np.where(held == 2, 1, 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n))
        self.path = self.depth + more  # the mean number of cuts that part a row from all others
        self.norm = max(2 * np.log(max(held.sum() / TREES, 2)), 1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1."""
        total = sum((self.path[cell] for cell in self.cells(rows)), np.zeros(len(rows)))
        return np.round(2 ** (-total / TREES / self.norm), SCORE_DECIMALS)


def threshold(scores: np.ndarray, good: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The anomaly score that finds most bad rows while it costs few good ones; ``counts`` rows have each score.

    Infinite, so that no row exceeds it, if labels of either kind are missing or it
    would find no larger share of the bad rows than it costs of the good ones.
    """
    if good.all() or not good.any():
        return np.inf
    counts = np.ones(len(scores), np.int64) if counts is None else counts
    order = np.argsort(scores[good])
    upto = np.cumsum(counts[good][order])
    limit = float(scores[good][order][np.searchsorted(upto, upto[-1] - int(MOST_GOOD_LOST * upto[-1]))])
    found, lost = (np.average(scores[kind] > limit, weights=counts[kind]) for kind in (~good, good))
    return limit if found > lost else np.inf


def in_order(sample: DataFrame) -> np.ndarray:
    """The rows of a bounded sample without their first column, a hash that orders them alike in every run."""
    rows = sample.toPandas().to_numpy()
    return rows[np.lexsort(rows.T[::-1])][:, 1:]


def table(batch: pa.RecordBatch) -> np.ndarray:
    """The counts of a batch's documents, a row each."""
    return np.stack([batch.column(c).to_numpy() for c in USED], axis=1)


def weighed(forests: list[IsolationForest], counted: DataFrame) -> list[IsolationForest]:
    """The forests with the number of documents of ``counted`` in each of their cells."""
    shared = counted.sparkSession.sparkContext.broadcast(forests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(forest.path.size, np.int64) for forest in shared.value]
        for batch in batches:
            for own, forest, view in zip(held, shared.value, views(table(batch))):
                for cell in forest.cells(view):
                    own += np.bincount(cell, minlength=len(own))
        for number, own in enumerate(held):
            cell = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"forest": np.full(len(cell), number), "cell": cell, "held": own[cell]})

    cells = counted.select(*USED).mapInArrow(run, "forest long, cell long, held long").groupBy("forest", "cell").agg(F.sum("held").alias("held")).toPandas()
    for number, forest in enumerate(forests):
        own, held = cells[cells["forest"] == number], np.zeros(forest.path.size)
        held[own["cell"].to_numpy(np.int64)] = own["held"]
        forest.weigh(held)
    return forests


def thresholds(forests: list[IsolationForest], known: DataFrame) -> list[float]:
    """Each forest's :func:`threshold` from all rows of ``known(<counts>, good)``."""
    shared = known.sparkSession.sparkContext.broadcast(forests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, (forest, view) in enumerate(zip(shared.value, views(table(batch)))):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(view), number)), pa.array(forest.scores(view)), batch.column("good")],
                                                 ["forest", "score", "good"])

    rows = known.select(*USED, "good").mapInArrow(run, "forest long, score double, good boolean").groupBy("forest", "score", "good").count().toPandas()
    own = [rows[rows["forest"] == number] for number in range(len(forests))]
    return [threshold(x["score"].to_numpy(np.float64), x["good"].to_numpy(bool), x["count"].to_numpy(np.int64)) for x in own]


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, <counts>, base_failed, kept)`` per row of ``docs(doc_id, text, ...)``.

    ``labels(doc_id, quality)`` sets the threshold; without labels of both kinds the
    plain rules decide alone. A null text has no words and fails.
    """
    checkpoint_root(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            columns = [pa.array(c.astype(np.int64)) for c in count_rules(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *USED])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in USED)
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, schema)
    counted = counted.withColumn("base_failed", F.expr(
        f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")).checkpoint()
    passing = counted.where("NOT base_failed")
    draw = in_order(drawn(passing.select(F.xxhash64("doc_id", *USED).alias("mark"), *USED), CUT_ROWS))
    forests = weighed([IsolationForest(view) for view in views(draw)], passing)
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 1).alias("good"))
    limits = thresholds(forests, labelled.join(passing, "doc_id").select("doc_id", *USED, "good").distinct())
    model = docs.sparkSession.sparkContext.broadcast((forests, limits))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests, limits = model.value
        for batch in batches:
            anomaly = np.stack([f.scores(view) for f, view in zip(forests, views(table(batch)))], axis=1)
            failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("doc_id", *COUNTS, "base_failed")},
                "kept": pa.array(~failed & (anomaly <= limits).all(axis=1)), "anomaly": pa.array(anomaly.max(axis=1))})

    return counted.mapInArrow(decide, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                              + ", base_failed boolean, kept boolean, anomaly double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    apply_runtime_settings(spark)
    tables = TableSet(spark, root)
    return judge(tables.documents, tables.labels)
