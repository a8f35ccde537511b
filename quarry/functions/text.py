"""Text expressions: name building and whole-word term search.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or decimal digits (Java regex).
TOKEN_CHARS = r"\p{L}\p{Nd}"
TOKEN_PATTERN = f"[{TOKEN_CHARS}]+"


def join_name(first: Column | str, sep: str, last: Column | str) -> Column:
    """``first || sep || last`` where a null part counts as empty text.

    A null last name therefore gives ``'BOB '`` and not null, and the
    separator is always kept.
    """
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(sep), F.coalesce(_col(last), F.lit("")))


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text``, each lower-cased after it is cut out; empty for null text."""
    found = F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), F.lit(0))
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def token_set(*texts: Column | str) -> Column:
    """Distinct tokens of all ``texts``, sorted in code-point order."""
    parts = [tokens(t) for t in texts]
    combined = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.array_sort(F.array_distinct(combined))


def has_term(text: Column | str, term: str) -> Column:
    """True when the lower-cased ``term`` is a token of ``text``; never for a term that is not one token.

    A cheap substring test runs first, so most rows are never cut into tokens.
    It takes both small sigmas as one: which of them ends a word depends on what
    follows in the text.
    """
    term = term.lower()
    lowered = F.translate(F.lower(_col(text)), "ς", "σ")
    return F.coalesce((F.instr(lowered, term.replace("ς", "σ")) > 0) & F.array_contains(tokens(text), term), F.lit(False))


def has_all_terms(texts: Iterable[Column | str], terms: Iterable[str]) -> Column:
    """True when every term is a whole token of at least one of ``texts``."""
    texts = list(texts)
    condition = F.lit(True)
    for term in terms:
        condition = condition & _any(has_term(t, term) for t in texts)
    return condition


def _any(conditions: Iterable[Column]) -> Column:
    result = F.lit(False)
    for cond in conditions:
        result = result | cond
    return result


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
