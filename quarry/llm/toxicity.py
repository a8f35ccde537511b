"""Toxicity scores from a subsequence string kernel.

The kernel compares two words by all runs of two to five letters that both hold in the
same order, with other letters between them or not; every letter skipped lowers a run's
weight. A word's beginning counts as a letter. Characters that are no letters are left
out first, and letters that stand alone are read as one word, so "s.c.u.m" and "s c u m"
are the plain word. Inserted characters and unseen endings thus leave an insult recognisable.
A support vector machine on Nyström landmarks separates words that speak for a toxic
text from others, and a text is as toxic as its worst word. The model is fitted on a
bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sampling import labelled_texts
from quarry.llm.words import Words, text_chunks
from quarry.session import apply_runtime_settings
from quarry.tables import TableSet

MOST_LETTERS = 5
GAP_DECAY = 0.7
CODE_BITS = 20
#: Letters read together; a longer word is read in overlapping parts that begin every few letters.
PART_LETTERS = 16
PART_STEP = 4
#: About as many labelled texts of each class teach the model, those with the smallest hash.
SAMPLE_PER_CLASS = 2000
WORDS_PER_CLASS = 4000
LANDMARKS = 800
STEPS = 400
PENALTY = 1e-4
#: How many times likelier in toxic texts a stem of insults is, and an insult itself; from where on a word no longer speaks for a clean text.
STEM_ODDS = 4
INSULT_ODDS = 16
DOUBTFUL_ODDS = 8

_SMALL = np.zeros(256, bool)
_SMALL[97:123] = True
_CODES = np.random.default_rng(20240301).integers(0, 1 << CODE_BITS, (MOST_LETTERS, 256), dtype=np.int32)
_BEGINNING, _WITHIN = 0, 1


def letters_in(data: np.ndarray) -> np.ndarray:
    """The bytes that stand for a letter: small ASCII ones, and the last byte of a letter of two or three.

    Quotes, dashes and characters without width, which begin with 0xC2 or 0xE2, are none.
    """
    one, two = (np.append(np.zeros(n, np.uint8), data)[: len(data)] for n in (1, 2))
    last = (data >= 0x80) & (data < 0xC0)
    return _SMALL[data] | last & ((one >= 0xC3) & (one < 0xE0) | (two >= 0xE0) & (two < 0xF0) & (two != 0xE2))


class Parts:
    """The distinct words of some texts, or parts of long ones, as rows of letters.

    ``letters`` has a row for each, after a mark that tells a word's beginning from a
    later part; ``sizes`` counts the mark. ``which`` and ``text_of`` give the row and
    the text of every occurrence, in the order of the texts.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts, lower=True)
        letter = words.inside & letters_in(words.data)
        before = np.append(0, np.cumsum(letter))
        lengths, text_of = before[words.end] - before[words.start], words.text_of
        lengths, text_of = lengths[lengths > 0], text_of[lengths > 0]
        opens = np.ones(len(lengths), bool)
        opens[1:] = (lengths[1:] > 1) | (lengths[:-1] > 1) | (text_of[1:] != text_of[:-1])
        start, text_of = (np.cumsum(lengths) - lengths)[opens], text_of[opens]
        lengths = np.diff(np.append(start, before[-1]))
        parts = 1 + np.maximum(-(-(lengths - PART_LETTERS) // PART_STEP), 0)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        shift = np.minimum(number * PART_STEP, np.repeat(np.maximum(lengths - PART_LETTERS, 0), parts))
        sizes = np.repeat(np.minimum(lengths, PART_LETTERS), parts)
        at = np.repeat(start, parts) + shift
        data = np.append(words.data[letter], np.zeros(PART_LETTERS, np.uint8))
        rows = np.zeros((len(at), PART_LETTERS + 1), np.uint8)
        rows[:, 0] = np.where(number > 0, _WITHIN, _BEGINNING)
        for i in range(PART_LETTERS):
            rows[:, i + 1] = np.where(i < sizes, data[at + i], 0)
        self.text_of = np.repeat(text_of, parts)
        self.keys, first, self.which = np.unique(row_keys(rows), return_index=True, return_inverse=True)
        self.letters, self.sizes = rows[first], sizes[first] + 1


def row_keys(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of letters."""
    keys = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


@lru_cache(None)
def shapes(size: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All choices of two to five places among ``size``: the choice without its last place, that place, the weight."""
    last, weight, levels = np.arange(size), np.ones(size), []
    for _ in range(1, MOST_LETTERS):
        parent, place = np.nonzero(last[:, None] < np.arange(size))
        weight = weight[parent] * GAP_DECAY ** (place - last[parent] - 1)
        levels.append((parent, place, weight.astype(np.float32)))
        last = place
    return levels


def runs(letters: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, codes, weights)``: hashed codes of all runs of some rows, a line for each run and a column for each row."""
    for size in np.unique(sizes[sizes > 1]).tolist():
        own, levels = np.flatnonzero(sizes == size), shapes(size)
        weights = np.concatenate([weight for _, _, weight in levels])
        step = max(1, (1 << 20) // len(weights))
        for at in range(0, len(own), step):
            rows = own[at: at + step]
            symbols = letters[rows, :size].T
            code, codes = _CODES[0][symbols], []
            for (parent, place, _), table in zip(levels, _CODES[1:]):
                code = code[parent] ^ table[symbols][place]
                codes.append(code)
            yield rows, np.concatenate(codes), weights


def vector_lengths(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The length of each row's vector of runs, a run found at several places counted as one."""
    out = np.ones(len(sizes))
    for size in np.unique(sizes[sizes > 1]).tolist():
        own = np.flatnonzero(sizes == size)
        gap = np.arange(size)[:, None] - np.arange(size) - 1
        decay = np.where(gap >= 0, GAP_DECAY ** np.maximum(gap, 0), 0).T.astype(np.float32)
        for at in range(0, len(own), 8192):
            rows = letters[own[at: at + 8192], :size]
            same = (rows[:, :, None] == rows[:, None, :]).astype(np.float32)
            ending, total = same, np.zeros(len(rows))
            for _ in range(1, MOST_LETTERS):  # runs that end at each pair of places, one letter longer each time
                for _ in range(2):
                    ending = (ending.reshape(-1, size) @ decay).reshape(same.shape).swapaxes(1, 2)
                ending = ending * same
                total += ending.sum(axis=(1, 2))
            out[own[at: at + 8192]] = np.sqrt(total)
    return out


def word_scores(letters: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each row's runs, over the length of its vector of runs."""
    total = np.zeros(len(sizes))
    for rows, codes, decay in runs(letters, sizes):
        total[rows] = decay @ weights[codes]
    return total / vector_lengths(letters, sizes)


def worst_words(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The highest word score of each text; 0 for a text without words."""
    parts, worst = Parts(texts), np.zeros(len(texts))
    if len(parts.which):
        full, first = np.unique(parts.text_of, return_index=True)
        worst[full] = np.maximum.reduceat(word_scores(parts.letters, parts.sizes, weights)[parts.which], first)
    return worst


def vocabulary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters and sizes of the distinct words, then text and word of each pair found together."""
    keys, letters, sizes, text, word, known = [], [], [], [], [], 0
    for at in range(0, len(texts), 256):
        parts = Parts(texts[at: at + 256])
        n = max(len(parts.keys), 1)
        pairs = np.unique(parts.text_of * n + parts.which)
        text.append(pairs // n + at), word.append(pairs % n + known)
        keys.append(parts.keys), letters.append(parts.letters), sizes.append(parts.sizes)
        known += len(parts.keys)
    _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return np.concatenate(letters)[first], np.concatenate(sizes)[first], np.concatenate(text), which[np.concatenate(word)]


def evidence(found: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many times likelier each word is in toxic texts, and how little chance explains it (a log-likelihood ratio)."""
    rates = (found + 0.5) / (texts[:, None] + 1)
    expected = np.maximum(found.sum(axis=0) * (texts / texts.sum())[:, None], 1e-9)
    odds = rates[1] / rates[0]
    return odds, 2 * (found * np.log(np.maximum(found, 1e-9) / expected)).sum(axis=0) * (odds > 1)


def stem_proof(letters: np.ndarray, sizes: np.ndarray, text: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The strongest proof that one of a word's runs of neighbouring letters, or a short word itself, speaks for toxic texts.

    Zero for words without a run that is clearly likelier there than chance allows.
    """
    keys = np.stack([row_keys(letters[:, i: i + MOST_LETTERS]) for i in range(PART_LETTERS + 2 - MOST_LETTERS)], axis=1)
    valid = np.arange(keys.shape[1]) <= np.maximum(sizes - MOST_LETTERS, 0)[:, None]
    distinct, stem = np.unique(keys[valid], return_inverse=True)
    many, first = valid.sum(axis=1), np.cumsum(valid.sum(axis=1)) - valid.sum(axis=1)
    at = np.arange(many[word].sum()) + np.repeat(first[word] - (np.cumsum(many[word]) - many[word]), many[word])
    pairs = np.unique(np.repeat(text, many[word]) * len(distinct) + stem[at])
    label, own = toxic[pairs // len(distinct)], pairs % len(distinct)
    found = np.stack([np.bincount(own[label == side], minlength=len(distinct)) for side in (0, 1)])
    odds, proof = evidence(found, np.bincount(toxic, minlength=2))
    clear = (odds >= STEM_ODDS) & (proof > 2 * np.log(max((found.sum(axis=0) > 1).sum(), 2)))
    return np.maximum.reduceat(np.where(clear, proof, 0)[stem], first)


def telling_words(letters: np.ndarray, sizes: np.ndarray, text: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The insults, most telling first, and the words that speak for a clean text.

    An insult has a stem that is much likelier in toxic texts, and is itself likelier
    there. Clean texts may hold it too, as a quotation or by a wrong label. Words
    between the two are neither.
    """
    found = np.stack([np.bincount(word[toxic[text] == side], minlength=len(sizes)) for side in (0, 1)])
    texts = np.bincount(toxic, minlength=2)
    odds = found[1] / texts[1] / np.maximum(found[0] / texts[0], 1e-9)
    proof = stem_proof(letters, sizes, text, word, toxic)
    insult = (proof > 0) & (odds >= INSULT_ODDS)
    if not insult.any():
        insult[np.argmax(evidence(found, texts)[1])] = True
    insults = np.flatnonzero(insult)
    clean = (found[0] > 0) & ~insult & (odds < DOUBTFUL_ODDS)
    return insults[np.argsort(-proof[insults], kind="stable")][:WORDS_PER_CLASS], np.flatnonzero(clean)


def fit(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Weights of the runs, and slope and shift that turn a text's worst word into a score."""
    nothing = np.zeros(1 << CODE_BITS, np.float32)
    if len(set(toxic.tolist())) < 2:
        return nothing, 0.0, -5.0 + 10.0 * bool(len(toxic) and toxic[0])
    letters, sizes, text, word = vocabulary(texts)
    if not len(sizes):
        return nothing, 0.0, -5.0
    insults, clean = telling_words(letters, sizes, text, word, toxic)
    seen = np.bincount(word[toxic[text] == 0], minlength=len(sizes))
    seen[insults] = np.bincount(word[toxic[text] == 1], minlength=len(sizes))[insults]
    for _ in range(2):  # the second time against the clean words that the first plane takes for insults
        others = np.append(clean[:WORDS_PER_CLASS], clean[WORDS_PER_CLASS:: max(1, len(clean) // WORDS_PER_CLASS)])
        chosen = np.append(insults, others)
        weights = separate(letters[chosen], sizes[chosen], len(insults), seen[chosen])
        clean = clean[np.argsort(-word_scores(letters[clean], sizes[clean], weights), kind="stable")]
    worst = np.concatenate([worst_words(texts[at: at + 256], weights) for at in range(0, len(texts), 256)])
    return weights, *calibrate(worst, toxic)


def separate(letters: np.ndarray, sizes: np.ndarray, insults: int, seen: np.ndarray) -> np.ndarray:
    """Weights of the runs in the plane that a support vector machine puts between the first ``insults`` rows and the others.

    ``seen`` is the number of texts that speak for each row; it counts accordingly.
    """
    half, others = LANDMARKS // 2, len(sizes) - insults
    chosen = np.append(np.arange(0, insults, -(-insults // half)), np.arange(insults, len(sizes), max(1, -(-others // half))))
    norms, listed = vector_lengths(letters, sizes), list(runs(letters, sizes))
    code = np.concatenate([codes.ravel() for _, codes, _ in listed])
    row = np.concatenate([np.tile(rows.astype(np.int32), len(codes)) for rows, codes, _ in listed])
    weight = np.concatenate([np.repeat(decay, len(rows)) for rows, _, decay in listed])
    order = np.argsort(code, kind="stable")
    row, weight = row[order], weight[order]
    starts = np.append(0, np.cumsum(np.bincount(code, minlength=1 << CODE_BITS)))
    own = [next((codes[:, 0], decay) for _, codes, decay in runs(letters[i: i + 1], sizes[i: i + 1])) for i in chosen]
    kernel = np.zeros((len(sizes), len(chosen)))
    for column, (codes, decay) in enumerate(own):  # only the rows that share a run are visited
        many = starts[codes + 1] - starts[codes]
        at = np.arange(many.sum()) + np.repeat(starts[codes] - (np.cumsum(many) - many), many)
        kernel[:, column] = np.bincount(row[at], weight[at] * np.repeat(decay, many), len(sizes))
    kernel /= norms[:, None] * norms[chosen]
    values, axes = np.linalg.eigh(kernel[chosen])
    good = values > 1e-5 * values[-1]
    whiten = axes[:, good] / np.sqrt(values[good])
    rows = kernel @ whiten
    side = np.where(np.arange(len(sizes)) < insults, 1.0, -1.0)
    share = np.minimum(seen, seen[:insults].max())
    share = share / share.sum()
    plane, shift = np.zeros(rows.shape[1]), 0.0
    for step in range(1, STEPS + 1):  # squared hinge loss
        loss = np.maximum(1 - side * (rows @ plane + shift), 0) * side * share
        plane += 2 / (1 + step / 100) * (rows.T @ loss - PENALTY * plane)
        shift += 2 / (1 + step / 100) * loss.sum()
    weights = np.zeros(1 << CODE_BITS, np.float32)
    for (codes, decay), share_of in zip(own, whiten @ plane / norms[chosen]):
        np.add.at(weights, codes, decay * np.float32(share_of))
    return weights


def calibrate(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """A logistic curve that passes 0.5 where fewest texts are on the wrong side."""
    order = np.argsort(worst)
    values, labels = worst[order], toxic[order]
    wrong = np.append(0, np.cumsum(labels == 1)) + np.append(np.cumsum((labels == 0)[::-1])[::-1], 0)
    least = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    middle = edges[least[len(least) // 2]]
    slope = 4 / max(float(np.abs(values - middle).mean()), 1e-6)
    return slope, -slope * middle


def score_toxicity(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to ``docs(text, ...)``.

    ``examples(text, toxic)`` teach the model and are gathered on the driver, so pass a
    bounded sample (:func:`quarry.llm.sampling.labelled_texts`). A null text scores like an
    empty one; repeated rows score alike.
    """
    sample = examples.select("text", F.col("toxic").cast("int").alias("toxic")).orderBy("toxic", F.xxhash64("text"), "text").toArrow().combine_chunks()
    texts = sample.column("text").combine_chunks() if sample.num_rows else pa.array([], pa.string())
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, sample.column("toxic").to_numpy().astype(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, shift = model.value
        for batch in text_chunks(batches):
            score = 1 / (1 + np.exp(-np.clip(slope * worst_words(batch.column("text"), weights) + shift, -30, 30)))
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))})

    schema = docs.drop("score", "predicted").schema.add("score", "double").add("predicted", "integer")
    return docs.drop("score", "predicted").mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the fifth that is held out."""
    apply_runtime_settings(spark)
    tables = TableSet(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = labelled_texts(tables.documents.where(~held_out), tables.labels.where("toxic IN (0, 1)"), "toxic", SAMPLE_PER_CLASS)
    docs = tables.documents.select("doc_id", held_out.alias("held_out"), "text")
    return score_toxicity(docs, examples).select("doc_id", "held_out", "score", "predicted")
