"""Exact ranked search for words over an index that keeps texts of like length together.

The index holds blocks of documents. In a block, the documents stand in order of their
length, and each term has its postings in that order. A term's weight in a document
depends on how often it occurs there and on the document's normaliser, a whole number
that follows from its length. Documents of one normaliser form a stratum, in which each
number of occurrences has one impact.

A search bounds each stratum's scores by the highest impact of every term, visits the
strata with the highest bounds first and leaves out those that can't reach an item's
``k`` best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import Words, text_chunks
from quarry.session import apply_runtime_settings, work_dir
from quarry.tables import TableSet

RESULTS = 50
BLOCK_BYTES = 4 << 20
ITEMS_PER_PASS = 1000  # items whose terms and weights are sent to the tasks at once
BLOCKS_AT_ONCE = 4  # of a stored index: Parquet's writer and reader hold so many in memory
DOCUMENTS_PER_STEP = 256
FULL_IMPACT = 10**9

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

INDEX_SCHEMA = ("texts long, length long, doc_id array<long>, n array<long>, terms array<string>, df array<int>, "
                "posting_doc binary, posting_tf binary")


def terms_of(words: Words, sample: np.ndarray) -> pa.Array:
    """The terms at these places as text."""
    raw = words.data.tobytes()
    return pa.array([raw[a:b].decode() for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist())], pa.string())


def index_documents(docs: DataFrame) -> DataFrame:
    """Blocks of documents with their terms, see :data:`INDEX_SCHEMA`; :func:`store_index` keeps them.

    Documents without terms are left out. ``df`` counts a block's documents that hold a
    term; their postings follow each other term by term. Equal terms are found by a
    64-bit hash within a block and by their text between blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, size=BLOCK_BYTES):
            words = Words(batch.column("text"), lower=True, between=BETWEEN_TERMS)
            order = np.argsort(words.counts, kind="stable")
            order = order[words.counts[order] > 0]
            place = np.zeros(batch.num_rows, np.int64)
            place[order] = np.arange(len(order))
            _, sample, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
            held, tf = np.unique(term * max(len(order), 1) + place[words.text_of], return_counts=True)
            term, document = np.divmod(held, max(len(order), 1))
            lists = [batch.column("doc_id").take(pa.array(order)), pa.array(words.counts[order], pa.int64()), terms_of(words, sample),
                     pa.array(np.bincount(term, minlength=len(sample)), pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(order)], pa.int64()), pa.array([len(words.start)], pa.int64()),
                 *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                 pa.array([document.astype(np.int32).tobytes()]), pa.array([tf.astype(np.int32).tobytes()])],
                ["texts", "length", "doc_id", "n", "terms", "df", "posting_doc", "posting_tf"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, INDEX_SCHEMA)


def store_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of ``docs`` to ``path`` and return it.

    A block is a row of some megabytes, and Parquet looks at the size of a row group
    only after a hundred rows; a limit on their number keeps memory apart from the
    size of the files.
    """
    index_documents(docs).write.option("compression", "zstd").option("parquet.block.row.count.limit", BLOCKS_AT_ONCE).parquet(path)
    return docs.sparkSession.read.parquet(path)


def item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)``, each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = Words(batch.column("text"), lower=True, between=BETWEEN_TERMS)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.text_of)), terms_of(words, np.arange(len(words.start)))],
                                             ["item_id", "term"])

    return items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "item_id long, term string").distinct()


class Best:
    """The best ``k`` documents of each item so far: the highest scores, equal ones by the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.limit = k, np.ones(items)  # no lower score can enter
        self.rows = [np.zeros(0, np.int64)] * 3
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting, self.patience = 0, 4 * items * k

    def add(self, scores: np.ndarray, ids: np.ndarray, items: np.ndarray) -> None:
        """Take in the scores of documents ``ids`` (rows) for ``items`` (columns)."""
        row, column = np.nonzero(scores >= self.limit[items])
        self.new.append((items[column], scores[row, column].astype(np.int64), ids[row]))
        self.waiting += len(row)
        if self.waiting > self.patience:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        item, score, doc = (np.concatenate(x) for x in zip(self.rows, *self.new))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.limit[item[last]] = score[last]
        self.rows = [x[rank < self.k] for x in (item, score, doc)]
        self.new, self.waiting = [], 0
        return tuple(self.rows)


def visit(best: Best, weights: np.ndarray, normaliser: np.ndarray, ids: np.ndarray,
          document: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
    """Score a block's documents, given in order of their normalisers, for all items: ``weights[item, term]``.

    Impacts and scores are whole numbers far below 2**53, so floating point keeps them exact.
    """
    order = np.lexsort((tf, normaliser[document]))  # in a stratum by tf: the last of a term has its highest impact
    document, term, tf = document[order], term[order], tf[order]
    values, begins = np.unique(normaliser, return_index=True)
    ends = np.append(begins[1:], len(ids))
    stops = np.searchsorted(normaliser[document], values, side="right")
    impact, highest = np.zeros(len(tf)), np.zeros((len(values), weights.shape[1]))
    for s, (m, start, stop) in enumerate(zip(values.tolist(), np.append(0, stops).tolist(), stops.tolist())):
        if start < stop:
            times, which = np.unique(tf[start:stop], return_inverse=True)
            impact[start:stop] = (FULL_IMPACT * times // (1000 * times + 20 * m))[which]
            highest[s, term[start:stop]] = impact[start:stop]
    bounds = highest @ weights.T
    for s in np.argsort(-bounds.max(axis=1, initial=0), kind="stable").tolist():
        items = np.flatnonzero(bounds[s] >= best.limit)
        if not len(items):
            continue
        own = slice(stops[s - 1] if s else 0, stops[s])
        rows, columns, values_of = document[own], term[own], impact[own]
        for first in range(begins[s], ends[s], DOCUMENTS_PER_STEP):
            last = min(first + DOCUMENTS_PER_STEP, ends[s])
            here = (rows >= first) & (rows < last)
            used, place = np.unique(columns[here], return_inverse=True)
            impacts = np.zeros((last - first, len(used)))
            impacts[rows[here] - first, place] = values_of[here]
            best.add(impacts @ weights[np.ix_(items, used)].T, ids[first:last], items)


def ranked(index: DataFrame, asked: DataFrame, texts: int, length: int, k: int) -> DataFrame:
    """The best ``k`` documents of every item of ``asked(item_id, term, weight)``, a pass's worth of items."""
    rows = asked.toPandas()
    item_ids, item = np.unique(rows["item_id"].to_numpy(np.int64), return_inverse=True)
    terms, term = np.unique(rows["term"].to_numpy(object), return_inverse=True)
    shared = asked.sparkSession.sparkContext.broadcast((item_ids, terms.tolist(), item, term, rows["weight"].to_numpy(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, item, term, weight = shared.value
        weights = np.zeros((len(item_ids), len(terms)))
        weights[item, term] = weight
        terms, best = pa.array(terms, pa.string()), Best(len(item_ids), k)
        for batch in batches:
            for i in range(batch.num_rows):
                n, ids, df = (batch.column(c)[i].values.to_numpy() for c in ("n", "doc_id", "df"))
                known = pc.fill_null(pc.index_in(batch.column("terms")[i].values, value_set=terms), -1).to_numpy()
                own = np.repeat(known, df)
                document, tf = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int32)[own >= 0].astype(np.int64)
                                for c in ("posting_doc", "posting_tf"))
                visit(best, weights, 50 + 50 * n * texts // length, ids, document, own[own >= 0], tf)
        item, score, doc = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(item_ids[item]), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    found = index.select("n", "doc_id", "terms", "df", "posting_doc", "posting_tf").mapInArrow(run, "item_id long, doc_id long, score long")
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(index: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest scores above 0 for each item.

    ``index`` is a result of :func:`store_index`, ``items`` has ``item_id`` and
    ``text``. Items are searched for a pass's worth at a time. Items and documents without
    an id take no part, nor do null texts; texts under one item id are one item; repeated
    documents are ranked each; other columns don't matter; empty tables give no rows.
    """
    spark = index.sparkSession
    texts, length = index.agg(F.sum("texts"), F.sum("length")).first()
    path = work_dir(spark, "asked-terms")
    held = index.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.df").alias("df"))
    wanted = item_terms(items.where(F.col("item_id").isNotNull()))
    df = held.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (texts or 0) + 2) / (2 * F.col("df") + 1))).cast("long")
    wanted.join(df, "term").select("item_id", "term", weight.alias("weight")).write.parquet(path)
    asked = spark.read.parquet(path)
    passes = -(-asked.select("item_id").distinct().count() // ITEMS_PER_PASS) or 1
    results = [ranked(index, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n), texts or 0, length or 1, k) for n in range(passes)]
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    apply_runtime_settings(spark)
    tables = TableSet(spark, root)
    return search(store_index(tables.documents.where(F.col("doc_id").isNotNull()), work_dir(spark, "term-index")), tables.benchmark)
