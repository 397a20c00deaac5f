"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier over hashed
character n-grams predicts each bit, and a text gets the language whose
codeword has the smallest loss against all predicted bits.  A bit that is
predicted without confidence costs little either way, so a few wrong bits do
not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.training import sampled_evenly
from tripyard.llm.words import LOWER, chunks, text_bytes

BUCKETS = 2048
RANDOM_BITS = 48
SAMPLE_PER_LANGUAGE = 600
SHARPNESS = 6.0
AMBIGUOUS_MARGIN = 0.2

#: Letters keep their lower-case byte, everything else in ASCII counts as one gap.
LETTER = LOWER.astype(np.uint32)
LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def ngram_profile(texts: pa.Array) -> np.ndarray:
    """Square-rooted, unit-length counts of hashed byte pairs and triples of each text."""
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n) * BUCKETS, np.diff(bounds))
    codes = LETTER[data]
    counts = np.zeros(n * BUCKETS)
    for size in (2, 3):
        if len(codes) < size:
            continue
        gram = codes[size - 1 :].copy()
        for back in range(1, size):
            gram = gram * np.uint32(0x01000193) + codes[size - 1 - back : len(codes) - back]
        bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(21)
        inside = owner[size - 1 :] == owner[: len(owner) - size + 1]
        if size == 2:
            inside &= (codes[1:] != 32) | (codes[:-1] != 32)
        else:
            inside &= (codes[1:-1] != 32) | ((codes[2:] != 32) & (codes[:-2] != 32))
        counts += np.bincount((owner[size - 1 :] + bucket)[inside], minlength=n * BUCKETS)
    profile = np.sqrt(counts).reshape(n, BUCKETS)
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)


def codewords(n: int) -> np.ndarray:
    """Rows of +1 and -1 that differ in many places: all two-way splits for few classes, else random ones."""
    if n <= 6:
        splits = [set(c) for k in range(1, n) for c in combinations(range(n), k) if 0 in c]
        return np.array([[1 if i in s else -1 for s in splits] for i in range(n)], float).reshape(n, -1)
    random, best, apart = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = np.where(random.random((n, RANDOM_BITS)).argsort(axis=0) < n // 2, 1.0, -1.0)
        least = (RANDOM_BITS - (code @ code.T - np.eye(n) * 2 * RANDOM_BITS).max()) / 2
        if least > apart:
            best, apart = code, least
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Share of each language after loss-weighted decoding, one row per text."""
        bits = ngram_profile(texts) @ self.weights[:-1] + self.weights[-1]
        loss = np.log1p(np.exp(-np.clip(SHARPNESS * bits[:, None, :] * self.code[None], -30, 30))).mean(axis=2)
        gain = np.exp(-SHARPNESS * (loss - loss.min(axis=1, keepdims=True)))
        return gain / gain.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most about ``per_language`` texts of each ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Tasks turn the sampled texts into profiles of fixed size; only those
    reach the driver.  Returns None when no row has a text and a language.
    """

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = ngram_profile(part["text"]).astype(np.float32)
                yield pa.record_batch({"lang": part["lang"], "profile": pa.array([r.tobytes() for r in rows])})

    sample = sampled_evenly(labelled.where("text is not null"), "doc_id", "lang", per_language)
    rows = sample.select("text", "lang").mapInArrow(profiles, "lang string, profile binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["profile"])))
    languages = sorted({r["lang"] for r in rows})
    code = codewords(len(languages))
    x = np.stack([np.frombuffer(r["profile"], np.float32) for r in rows]).astype(float)
    x = np.hstack([x, np.ones((len(x), 1))])
    which = np.array([languages.index(r["lang"]) for r in rows])
    even = np.sqrt(1 / np.bincount(which)[which])[:, None]
    penalty = np.eye(x.shape[1]) * 1e-3
    weights = np.linalg.solve((x * even).T @ (x * even) + penalty, (x * even).T @ (code[which] * even))
    return LanguageModel(languages, code, weights)


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with ``lang_pred``, ``score`` and ``ambiguous`` for each row.

    The whole text is read.  A text that is null or has no letter is
    ``und`` with score 0, as is every text without a model.  ``ambiguous``
    marks texts whose two nearest codewords fit almost equally well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                known = part["lettered"].to_numpy(zero_copy_only=False)
                share = np.zeros((part.num_rows, 1)) if model is None else model.probabilities(part["text"])
                best = share.argmax(axis=1)
                ranked = np.sort(np.hstack([np.zeros((len(share), 1)), share]), axis=1)
                names = ["und" if model is None or not k else model.languages[i] for k, i in zip(known, best)]
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "lang_pred": pa.array(names, pa.string()),
                        "score": pa.array(np.where(known, ranked[:, -1], 0.0)),
                        "ambiguous": pa.array(~known | (ranked[:, -1] - ranked[:, -2] < AMBIGUOUS_MARGIN)),
                    }
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = documents.select(F.col("doc_id").cast("long"), "text", lettered)
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")
