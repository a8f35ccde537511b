"""Token ids of many texts, found by encoding each distinct stretch of text once.

A stretch is a run of white space with the word after it. A vocabulary whose tokens
hold white space only at their start never joins two stretches, so the ids of a text
are those of its stretches in turn.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quarry.llm.words import Words

KNOWN_STRETCHES = 500_000

# The split rule of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Stretches:
    """The stretches of every text of an Arrow string column, equal ones found by a 64-bit hash.

    Stretch ``i`` equals the distinct stretch ``which[i]``; those of text ``t`` are those
    from ``first[t]`` up to ``first[t + 1]``. A null text has none. With ``only_spaces``,
    none begins with white space other than a space, unless its text does.
    """

    def __init__(self, texts: pa.Array, only_spaces: bool = False):
        words = Words(texts)
        self.data, self.offsets = words.data, words.offsets
        size = len(self.data)
        opens = np.zeros(size + 1, bool)
        opens[words.end[~after_wide_space(self.data, words.end)]] = True
        if only_spaces:
            opens[:size] &= self.data == 0x20
        opens[self.offsets] = True
        self.start = np.flatnonzero(opens[:size])
        self.end = np.append(self.start[1:], size)[: len(self.start)]
        self.keys, self.sample, self.which = np.unique(
            words.hashes(self.start, self.end), return_index=True, return_inverse=True)
        self.first = np.searchsorted(self.start, self.offsets)

    def distinct(self, numbers: np.ndarray) -> list[str]:
        """The texts of these distinct stretches."""
        raw, at = self.data.tobytes(), self.sample[numbers]
        return [raw[a:b].decode() for a, b in zip(self.start[at].tolist(), self.end[at].tolist())]


def after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before a byte position may be white space beyond ASCII."""
    one, two, three = (data[np.maximum(at - n, 0)] for n in (1, 2, 3))
    return ((two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (three == 0xE1) & (two == 0x9A)
            | (three == 0xE2) & ((two == 0x80) | (two == 0x81)) | (three == 0xE3) & (two == 0x80))


def taken(parts: list[bytes], which: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """``parts[which[0]]``, ``parts[which[1]]``... as one array, and the length of each."""
    sizes = np.array([len(x) for x in parts], np.int64) // np.dtype(kind).itemsize
    counts = sizes[which]
    shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(counts) - counts)
    return np.frombuffer(b"".join(parts), kind)[np.arange(counts.sum()) + np.repeat(shift, counts)], counts


class StretchEncoder:
    """Ids of stretches by ``encode``, remembered until there are more than ``most``."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = KNOWN_STRETCHES):
        self.encode, self.most, self.known = encode, most, {}

    def ids_of(self, stretches: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's begin, with the end of the last."""
        if len(self.known) > self.most:
            self.known.clear()
        known, keys = self.known, stretches.keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        found = self.encode(stretches.distinct(np.array(new, np.int64)))
        known.update((keys[i], array("I", ids).tobytes()) for i, ids in zip(new, found))
        ids, counts = taken([known[key] for key in keys], stretches.which, np.uint32)
        return ids, np.append(0, np.cumsum(counts))[stretches.first]


class ByteLevelVocabulary:
    """A byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library.

    ``token_bytes[i]`` are the bytes of id ``i``. With ``special``, the strings of special
    tokens become those tokens; else they are plain text.
    """

    def __init__(self, vocabulary: str, special: bool):
        import tiktoken

        content = json.loads(vocabulary)
        specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # these bytes stand for themselves
        hidden = sorted({*range(256)} - {*shown})
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in specials}
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *specials.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in specials.items())]:
            self.token_bytes[i] = token
        self.specials = specials if special else {}
        self.rules = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=self.specials)

    def encode(self, texts: list[str]) -> list[list[int]]:
        together = "\n".join(texts)
        if any(s in together for s in self.specials):
            return [self.rules.encode(t, allowed_special="all") for t in texts]
        return [*map(self.rules.encode_ordinary, texts)]
