"""Exact search for the highest inner products with a vector-approximation file.

Every vector also has an approximation: one byte per component that names the cell
the component lies in. A first scan of the cells finds, for each query, a limit that
its k-th result reaches for certain; a second one keeps the vectors whose upper bound
reaches that limit. These are read in the order of their bounds, in growing steps,
until no bound left reaches the k-th score found. No other vector can be in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import apply_runtime_settings, checkpoint_root
from quarry.tables import TableSet

SCALE = 256
NEIGHBOURS = 5
VECTORS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 512
VALUES_PER_BLOCK = 1 << 21
FIRST_READ = 4
BLOCK_DDL = "length long, keys binary, ids binary, data binary, shifts binary"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, v)`` with whole components ``floor(256 * x)``, without vectors that hold null or non-finite ones."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return embeddings.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v")).distinct()


def blocks(vectors: DataFrame, size: int, approximate: bool) -> DataFrame:
    """Rows of up to ``size`` vectors of one length, as they are or as cells.

    A vector's cells are ``2 ** shift`` wide, so that its widest component still fits a byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                step = max(1, min(size, VALUES_PER_BLOCK // max(1, length)))
                for at in range(0, own.num_rows, step):
                    part = own.slice(at, step)
                    data = part.column("v").flatten().to_numpy().reshape(part.num_rows, length)
                    shifts = np.zeros(0, np.int64)
                    if approximate:
                        widest = np.where(data < 0, ~data, data).max(axis=1, initial=0)
                        shifts = np.maximum(np.frexp(widest.astype(np.float64))[1].astype(np.int64) - 7, 0)
                        data = (data >> shifts[:, None]).astype(np.int8)
                    keys, ids = (part.column(c).to_numpy() for c in ("key", "vec_id"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([length]), *(pa.array([x.tobytes()]) for x in (keys, ids, data, shifts))],
                        ["length", "keys", "ids", "data", "shifts"])

    return vectors.mapInArrow(run, BLOCK_DDL)


def bounds(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all inner products between a block of queries and a block of cells."""
    length, ids, q_ids = row["length"], np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
    width = np.exp2(np.frombuffer(row["shifts"], np.int64))
    lower = np.frombuffer(row["data"], np.int8).reshape(len(ids), length) * width[:, None]
    query = np.frombuffer(row["q_data"], np.int64).reshape(len(q_ids), length).astype(np.float64)
    base = query @ lower.T
    # What rounding can take from sums of this size; far below 1 unless components are huge.
    rounding = np.abs(query).sum(axis=1, keepdims=True) * width * (128 * (length + 1) * 2.0 ** -51)
    low = base + np.minimum(query, 0).sum(axis=1, keepdims=True) * (width - 1) - rounding
    high = base + np.maximum(query, 0).sum(axis=1, keepdims=True) * (width - 1) + rounding
    own = q_ids[:, None] == ids
    low[own] = high[own] = -np.inf
    return low, high


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def candidates(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query, key, high)``: the vectors whose bound reaches the limit that a query's k-th result is sure to reach."""
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = blocks(queries.repartition(max(1, -(-queries.count() // QUERIES_PER_BLOCK))), QUERIES_PER_BLOCK, False)
    asked = asked.select(F.monotonically_increasing_id().alias("part"), "length", F.col("keys").alias("q_keys"),
                         F.col("ids").alias("q_ids"), F.col("data").alias("q_data")).checkpoint()
    shares = -(-tasks // max(1, asked.count()))
    # Each block of queries meets each block of cells of its length; a block of queries is shared by several tasks.
    # Of equal vectors only the first k + 1 ids can be in a result, so a large group of copies costs no more.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    cells = blocks(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), VECTORS_PER_BLOCK, True)
    parts = asked.groupBy("length").agg(F.collect_list("part").alias("parts"))
    cells = (cells.withColumn("share", F.pmod(F.xxhash64("keys"), F.lit(shares))).join(parts, "length")
             .withColumn("part", F.explode("parts")).drop("parts").repartition(tasks, "part", "share"))
    asked = asked.drop("length").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<long>")))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        for row in rows_of(batches):
            low, _ = bounds(row)
            held = best.get(row["part"], np.full((len(low), k), -np.inf))
            best[row["part"]] = np.partition(np.hstack([held, low]), -k, axis=1)[:, -k:]
        for part, lows in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([lows.tobytes()])], ["part", "lows"])

    def limit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            lows = np.hstack([np.frombuffer(b, np.float64).reshape(-1, k) for b in row["lows"]])
            limits = np.partition(lows, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]]), pa.array([limits.tobytes()])], ["part", "limits"])

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            _, high = bounds(row)
            query, vector = np.nonzero((high >= np.frombuffer(row["limits"], np.float64)[:, None]) & (high > -np.inf))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["q_keys"], np.int64)[query]), pa.array(np.frombuffer(row["keys"], np.int64)[vector]),
                 pa.array(high[query, vector])], ["query", "key", "high"])

    lows = cells.join(asked, ["part", "share"]).mapInArrow(highest, "part long, lows binary")
    limits = lows.groupBy("part").agg(F.collect_list("lows").alias("lows")).mapInArrow(limit, "part long, limits binary").checkpoint()
    return cells.join(asked.join(limits, "part"), ["part", "share"]).mapInArrow(reaching, "query long, key long, high double")


def scored(pairs: DataFrame) -> DataFrame:
    """``(query, key, score)`` from ``(query, key, q, v)``: exact inner products, held to the range of 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q, v = (batch.column(c).flatten().to_numpy() for c in ("q", "v"))
            end = np.concatenate([[0], np.cumsum(batch.column("v").value_lengths().to_numpy(), dtype=np.int64)])
            # Sums wrap around, which leaves every result that fits 64 bits exact.
            total = np.concatenate([[0], np.cumsum(q * v)])
            score = total[end[1:]] - total[end[:-1]]
            size = np.bincount(np.repeat(np.arange(batch.num_rows), np.diff(end)), np.abs(q.astype(float) * v), batch.num_rows)
            for i in np.flatnonzero(size >= 2.0 ** 62):
                exact = sum(a * b for a, b in zip(q[end[i]:end[i + 1]].tolist(), v[end[i]:end[i + 1]].tolist()))
                score[i] = max(-2 ** 63, min(2 ** 63 - 1, exact))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("key"), pa.array(score)], ["query", "key", "score"])

    return pairs.select("query", "key", "q", "v").mapInArrow(run, "query long, key long, score long")


def nearest(embeddings: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest integer inner products.

    Ties go to the smaller ``vec_id``. Only vectors of the same length are compared.
    Equal rows count once; a query never finds its own id. Whole components and scores
    beyond 64 bits count as the nearest number of 64 bits.
    """
    checkpoint_root(embeddings.sparkSession)
    vectors = whole_vectors(embeddings).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    queries = vectors.where(is_query)
    asked = queries.select(F.col("key").alias("query"), F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("high"), "key"))
    waiting = candidates(vectors, queries, k).withColumn("place", place).checkpoint()
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found, read = None, FIRST_READ * k
    while True:
        pairs = waiting.where(F.col("place") <= read).join(vectors, "key").join(asked, "query")
        new = scored(pairs).join(vectors.select("key", "vec_id"), "key").join(asked.drop("q"), "query").drop("key")
        found = (found.unionByName(new) if found else new).withColumn("rank", best).where(F.col("rank") <= k).drop("rank").checkpoint()
        kth = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
        open_queries = asked.drop("q").join(kth, "query_id", "left").select("query", "kth")
        waiting = waiting.where(F.col("place") > read).join(open_queries, "query").where(
            F.col("kth").isNull() | (F.col("high") >= F.col("kth"))).drop("kth").checkpoint()
        if waiting.isEmpty():
            return found.withColumn("rank", best).select("query_id", "rank", "vec_id", "score")
        read *= 4


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    apply_runtime_settings(spark)
    return nearest(TableSet(spark, root).embeddings, F.col("vec_id") % 50 == 0)
