"""Plain Python statements of what the operators compute, for small inputs."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def rows(frame, *columns):
    """The rows as tuples, in order of their text form."""
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)
