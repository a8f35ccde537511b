"""Whole-word term search and the full-text token column.

A token is a maximal run of Unicode letters or digits, lower-cased; matching is
by whole token (no stemming, no prefix match, no stop words). The search runs
as a filter of built-in expressions: a substring test prunes most rows, then the
tokens of the rest are compared with the term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import has_all_terms, token_set
from quarry.tables import TableSet

FILM_TERMS = ("red", "widget")
DOCUMENT_TERMS = ("than", "ther")


def search_terms(df: DataFrame, columns: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` together contain every term as a whole token."""
    return df.filter(has_all_terms(columns, terms))


def film_term_search(spark: SparkSession, tables_dir: str, terms: Sequence[str] = FILM_TERMS) -> DataFrame:
    film = TableSet(spark, tables_dir).film
    return search_terms(film, ["title", "description"], terms).select("film_id", "title")


def document_term_search(spark: SparkSession, tables_dir: str,
                         terms: Sequence[str] = DOCUMENT_TERMS) -> DataFrame:
    docs = TableSet(spark, tables_dir).documents
    return search_terms(docs, ["text"], terms).select("doc_id", "lang")


def film_fulltext_index_of(film: DataFrame) -> DataFrame:
    """Per film, the sorted distinct tokens of its title and description."""
    return film.select("film_id", token_set("title", "description").alias("fulltext"))


def film_fulltext_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_fulltext_index_of(TableSet(spark, tables_dir).film)


def search_fulltext(index: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Rows of a full-text index whose token set holds every lower-cased term."""
    cond = F.lit(True)
    for term in terms:
        cond = cond & F.array_contains("fulltext", term.lower())
    return index.filter(cond)


FILM_FULLTEXT_INDEX_SQL = """
SELECT film_id,
       list_sort(list_distinct(
         coalesce(list_transform(regexp_extract_all(title, '[\\p{L}\\p{Nd}]+'), lambda t: lower(t)), []) ||
         coalesce(list_transform(regexp_extract_all(description, '[\\p{L}\\p{Nd}]+'), lambda t: lower(t)), []))) AS fulltext
FROM film
"""

FILM_TERM_SEARCH_SQL = f"""
SELECT film_id, title FROM ({FILM_FULLTEXT_INDEX_SQL}) x
JOIN film USING (film_id)
WHERE list_contains(fulltext, 'red') AND list_contains(fulltext, 'widget')
"""

DOCUMENT_TERM_SEARCH_SQL = """
SELECT doc_id, lang FROM (
  SELECT doc_id, lang, list_transform(regexp_extract_all(text, '[\\p{L}\\p{Nd}]+'), lambda t: lower(t)) AS toks FROM documents) d
WHERE list_contains(toks, 'than') AND list_contains(toks, 'ther')
"""
