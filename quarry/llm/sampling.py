"""Bounded samples, drawn by a limit on the rows' hashes.

Every task keeps its rows below the limit, so that no more rows travel from a larger
table than from a small one, and copies of a text are drawn together and kept once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_limit(size: int, n: int) -> int:
    """The limit below which about ``size`` of ``n`` different hashes lie, or all if there are fewer."""
    return -2**63 + min(2**64 * size // max(n, 1), 2**64 - 1)


def drawn(rows: DataFrame, size: int, by: str | None = None) -> DataFrame:
    """The rows whose ``mark``, a hash, is among about ``size`` different ones, of each value of ``by`` if given.

    ``by`` has few values; null is one of them. Equal rows are drawn together and kept once.
    """
    marks = F.approx_count_distinct("mark", 0.02)
    if by is None:
        return rows.where(F.col("mark") <= hash_limit(size, rows.agg(marks).first()[0])).distinct()
    own = [F.col(by).eqNullSafe(F.lit(value)) & (F.col("mark") <= hash_limit(size, n)) for value, n in rows.groupBy(by).agg(marks).collect()]
    return rows.where(reduce(lambda a, b: a | b, own, F.lit(False))).distinct()


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``(text, <label>)``: about ``size`` different texts of each label, or all if there are fewer.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``, of which
    there are few values; rows in which one of them is null teach nothing. Only texts
    below a limit meet the labels.
    """
    docs = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("mark"))
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    kinds = docs.select("doc_id", "mark").join(labels, "doc_id").groupBy(label).agg(F.approx_count_distinct("mark", 0.02)).collect()
    limits = {value: hash_limit(size, n) for value, n in kinds}
    if not limits:
        return docs.join(labels, "doc_id").select("text", label)
    near = docs.where(F.col("mark") <= max(limits.values())).join(labels, "doc_id")
    own = reduce(lambda a, b: a | b, [(F.col(label) == value) & (F.col("mark") <= limit) for value, limit in limits.items()])
    return near.where(own).select("text", label).distinct()
