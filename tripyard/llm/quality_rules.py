"""Quality rules: fixed limits on document statistics, then boosted trees over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm import boosting
from tripyard.llm.training import sampled_texts
from tripyard.llm.words import BASE, BYTE_CODES, SPACE, Words, chunks, find_words, mix, text_bytes

SAMPLE_DOCUMENTS = 8000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_FROM = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_lines", "n_capitals", "n_digits", "n_marks", "n_stutters"]

#: Sign of each feature of ``features``: more symbols, repeated lines or repeated words never raise a score.
SIGNS = np.array([0, 0, -1, -1, -1, 0, 0, 0, 0, -1])


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set between each two neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text: lines with a word, and those of them that equal an earlier line."""
    n = len(words.bounds) - 1
    if not len(words.data):
        return np.zeros(n, np.int64), np.zeros(n, np.int64)
    cut = np.union1d(words.bounds[:-1][np.diff(words.bounds) > 0], np.flatnonzero(words.data == 10) + 1)
    cut = cut[cut < len(words.data)]
    lengths = np.diff(np.append(cut, len(words.data)))
    place = np.arange(len(words.data)) - np.repeat(cut, lengths)
    codes = BYTE_CODES + np.arange(256, dtype=np.uint64) * SPACE
    codes[10] = 0
    powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
    hashes = np.add.reduceat(codes[words.data] * powers[place], cut)
    owner = np.searchsorted(words.bounds, cut, side="right") - 1
    worded = np.diff(np.searchsorted(words.starts, np.append(cut, len(words.data)))) > 0
    keys = mix(mix(hashes) + owner.astype(np.uint64) * BASE)[worded]
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(owner[worded], minlength=n)
    return lines, lines - np.bincount(owner[worded][first], minlength=n)


def _repeated_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text: words inside three-word windows that occur twice or more, and words equal to the one before."""
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    covered, stutter = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        stutter[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        keys = hashes[:-2] + hashes[1:-1] * np.uint64(0x2545F4914F6CDD1D) + hashes[2:] * np.uint64(0x9FB21C651E98DF25)
        keys = mix(mix(keys) + owner[2:].astype(np.uint64) * BASE)
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        order = inside[np.argsort(keys[inside])]
        same = keys[order][1:] == keys[order][:-1]
        for window in (order[1:][same], order[:-1][same]):
            for step in range(3):
                covered[window + step] = True
    return _per_text(covered, words.first), _per_text(stutter, words.first)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` and ``EXTRA`` for each text."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    lines, repeated = _repeated_lines(words)
    covered, stutters = _repeated_words(words)
    marks = (data > 32) & (data < 127) & ~((data >= 48) & (data < 58)) & ~((data | 32 >= 97) & (data | 32 < 123))
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds),
        "n_dup_lines": repeated,
        "n_repeat_words": covered,
        "n_lines": lines,
        "n_capitals": _per_text((data >= 65) & (data < 91), bounds),
        "n_digits": _per_text((data >= 48) & (data < 58), bounds),
        "n_marks": _per_text(marks, bounds),
        "n_stutters": stutters,
    }


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics as shares that do not depend on a text's length, in the order of ``SIGNS``."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    columns = [
        np.log1p(counts["n_words"]),
        counts["word_chars"] / words,
        counts["n_symbols"] / words,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / words,
        words / np.maximum(counts["n_lines"], 1),
        counts["n_capitals"] / chars,
        counts["n_digits"] / chars,
        counts["n_marks"] / words,
        counts["n_stutters"] / words,
    ]
    return np.stack(columns, axis=1)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE_DOCUMENTS) -> boosting.Trees | None:
    """Boost trees on about ``most`` labelled documents at most; None when there are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = pa.array(list(features(statistics(part["text"]))), pa.list_(pa.float64()))
                yield pa.record_batch({"label": part["label"], "features": rows})

    sample = sampled_texts(documents, labels, label, most).select("text", F.col(label).cast("double").alias("label"))
    rows = sorted(sample.mapInArrow(run, "label double, features array<double>").collect())
    if not rows:
        return None
    return boosting.fit(np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows]), SIGNS)


def apply_rules(documents: DataFrame, trees: boosting.Trees | None) -> DataFrame:
    """Statistics and verdict for every row of ``documents`` (``doc_id``, ``text``).

    ``base_failed`` marks texts of fewer than 50 words, or with over half of
    their words in repeated three-word windows; they are never kept.
    ``score`` is the trees' estimate that the text is good, and the others are
    kept from a half upwards.  A null text counts as empty.  Without trees
    only the fixed limits decide.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                counts = statistics(part["text"])
                failed = counts["n_words"] < LEAST_WORDS
                failed |= 100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]
                score = np.ones(part.num_rows) if trees is None else trees.predict(features(counts))
                out = {"doc_id": part["doc_id"]} | {name: pa.array(counts[name], pa.int64()) for name in COUNTS}
                yield pa.record_batch(out | {"base_failed": failed, "kept": ~failed & (score >= KEEP_FROM), "score": score})

    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"doc_id long, {counts}, base_failed boolean, kept boolean, score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
