"""Mixing the sources of a corpus to target weights.

The words of each source form one stream, cut into blocks of equal length. The
mix is a row of slots, grouped in output shards. Every shard draws its number of
blocks from each source from the multinomial distribution given the sources'
totals: a pseudorandom permutation deals all slots to the shards. A second
permutation, per source and epoch, maps a source's slots to its blocks, which are
joined by index. A block thus comes again only after all others of its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import brought_back, set_aside
from quarry.llm.streams import with_start
from quarry.session import apply_runtime_settings, checkpoint_root
from quarry.tables import TableSet

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
MOST_REPEATS = 3
CYCLE_WEIGHTS = (5, 2, 1)
SHUFFLE_ROUNDS = 12
SLOT_RUN = 4096


def shuffled(frame: DataFrame, column: str, size: Column, *key: Column) -> DataFrame:
    """Replace ``column``, a number below ``size``, by its place in a permutation chosen by ``key``.

    Each round pairs every number with its mirror image about a point drawn from
    the key, and swaps about half of the pairs. Store the result before filtering or
    joining it: a filter pushed below the rounds would repeat them within itself.
    """
    for turn in range(SHUFFLE_ROUNDS):
        point = F.pmod(F.xxhash64(*key, F.lit(turn)), size)
        frame = frame.withColumn("_mirror", F.pmod(point - F.col(column), size))
        swap = F.xxhash64(*key, F.lit(turn), F.greatest(column, "_mirror")).bitwiseAND(F.lit(1)) == 1
        frame = frame.withColumn(column, F.when(swap, F.col("_mirror")).otherwise(F.col(column)))
    return frame.drop("_mirror")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Add ``weight``: 5, 2, 1 and again, by the sources' code points, a null source last."""
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in CYCLE_WEIGHTS]), (place - 1) % len(CYCLE_WEIGHTS) + 1))


def with_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: all words shared by weight.

    No target exceeds :data:`MOST_REPEATS` times its source's size; what is over
    goes to the other sources by weight. Ordered by how soon they reach that
    limit, the sources that do are a prefix. This table has one row per source.
    """
    limit = MOST_REPEATS * F.col("source_size")
    by_limit = Window.partitionBy().orderBy(limit / F.col("weight"), "source_no")
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / weights
    free = F.max(F.when(limit / F.col("weight") > F.col("_level"), F.col("_level"))).over(everything)
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least(limit.cast("double"), F.coalesce(free * F.col("weight"), limit)))
            .drop("_level"))


def mixed_pieces(docs: DataFrame, weigh=cyclic_weights, block_words: int = BLOCK_WORDS,
                 seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the pieces of documents that the mix takes.

    The first frame has a row per row of ``docs(doc_id, text, source, ...)``, with
    ``source_no`` and ``start``, which tell rows apart together with ``doc_id``
    and ``text_key``. The second has a row each time that a piece is taken:
    ``epoch`` (how often its block was taken before), ``shard``, ``skip`` (words of
    the document before it) and ``words``. A null text has no words, a null source
    is a source, and one without words gets no slots.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sources = weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = with_targets(sources.withColumn(
        "source_no", F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last()))))
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.least(MOST_REPEATS * blocks, F.round(F.try_divide(F.col("target") * blocks, F.col("source_size"))).cast("long"))
    earlier = Window.partitionBy().orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = (sources.withColumns({"blocks": blocks, "quota": F.coalesce(quota, F.lit(0))})
               .withColumns({"first_slot": F.coalesce(F.sum("quota").over(earlier), F.lit(0)),
                             "slots": F.sum("quota").over(Window.partitionBy())})).checkpoint()

    runs = sources.where("quota > 0").select("*", F.explode(F.expr(f"sequence(0L, quota - 1, {SLOT_RUN}L)")).alias("run"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks).select(
        "source_no", "blocks", "slots", "first_slot",
        F.explode(F.expr(f"sequence(run, least(run + {SLOT_RUN}, quota) - 1)")).alias("slot"))
    slots = slots.select("source_no", "blocks", "slots", (F.col("first_slot") + F.col("slot")).alias("place"),
                         F.expr("slot div blocks").alias("epoch"), (F.col("slot") % F.col("blocks")).alias("block"))
    slots = shuffled(slots, "place", F.col("slots"), F.lit(seed))
    slots = shuffled(slots, "block", F.col("blocks"), F.lit(seed), F.col("source_no"), F.col("epoch"))
    slots = slots.select("source_no", "block", "epoch", F.expr(f"place div {SHARD_BLOCKS}").alias("shard")).checkpoint()

    placed = sizes.join(sources.select("source", "source_no", "source_size", "target"),
                        sizes.source.eqNullSafe(sources.source)).drop("source")
    placed = with_start(placed, "source_no", F.col("size"), ["doc_id", "text_key"]).checkpoint()
    pieces = placed.where("size > 0").select(
        "doc_id", "text_key", "source_no", "start", "size",
        F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
    head = F.greatest("start", F.col("block") * block_words)
    tail = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("doc_id", "text_key", "source_no", "start", "block",
                           (head - F.col("start")).alias("skip"), (tail - head).alias("words"))
    return placed, pieces.join(slots, ["source_no", "block"])


def mix_documents(docs: DataFrame, weigh=cyclic_weights, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document that the mix takes several times comes as several rows. One taken
    in part holds the words taken, joined by spaces; ``n_chars`` follows the text.
    Documents without words, and words not taken, are left out.
    """
    placed, taken = mixed_pieces(docs, weigh, block_words, seed)
    copies = taken.groupBy("doc_id", "text_key", "source_no", "start", "epoch").agg(
        F.sum("words").alias("_taken"), F.sort_array(F.collect_list(F.struct("skip", "words"))).alias("_pieces"))
    copies = copies.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_taken", "_pieces",
                           F.dense_rank().over(Window.partitionBy("doc_id", "text_key").orderBy("source_no", "start")).alias("_nth"))
    nth = F.row_number().over(Window.partitionBy("rest.doc_id", F.xxhash64("text")).orderBy(F.col("rest.source").asc_nulls_last()))
    joined = set_aside(docs).withColumn("_row", nth).join(
        copies, F.col("rest.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")) & (F.col("_row") == F.col("_nth")))

    def part(words: Column) -> Column:
        pieces = F.transform("_pieces", lambda p: F.slice(words, (p["skip"] + 1).cast("int"), p["words"].cast("int")))
        return F.when(F.size(words) > F.col("_taken"), F.array_join(F.flatten(pieces), " "))

    # As a lambda's argument the words are found once a row; a column would be put into the inner lambda.
    parts = F.transform(F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), part)
    mixed = joined.withColumn("text", F.coalesce(parts[0], "text")).select(*brought_back(docs.columns))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed


def document_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    apply_runtime_settings(spark)
    placed, taken = mixed_pieces(TableSet(spark, root).documents)
    key = ["source_no", "start"]  # of one document with words, its id null or not
    shares = taken.groupBy(*key).agg(F.sum("words").alias("taken"), F.min("shard").alias("first_shard"))
    # A document without words starts where the next one does, and takes nothing.
    return placed.join(shares, key, "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"), "first_shard")
