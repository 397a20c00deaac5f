"""Document quality by attention over passages.

Only whole documents carry a label, though one bad passage can spoil a good
document.  Every passage is encoded, a gated attention network learns from
the document labels how much each passage counts, and the weighted sum of
the encoded passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.training import sampled_texts
from tripyard.llm.words import SPACE, chunks, find_words, text_bytes

PASSAGE_WORDS = 64
SAMPLE_DOCUMENTS = 4000
ENCODED = 16
GATES = 8
ROUNDS = 400

#: One class for each ASCII punctuation mark, one each for small and capital letters, digits, white space, the rest.
MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
BYTE_CLASS = np.full(256, 4, np.int64)
BYTE_CLASS[SPACE] = 3
for _byte in range(128):
    if chr(_byte).isalnum():
        BYTE_CLASS[_byte] = 0 if chr(_byte).islower() else 1 if chr(_byte).isupper() else 2
BYTE_CLASS[MARKS] = np.arange(len(MARKS)) + 5
CLASSES = 5 + len(MARKS)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the index of the text each belongs to.

    A text without words is one passage without words.
    """
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    n_words = np.diff(words.first)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    owner = np.repeat(np.arange(len(n_words)), n_passages)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n_passages) - n_passages, n_passages)
    starts = np.append(words.starts, len(data))[words.first[owner] + place * PASSAGE_WORDS]
    starts = np.where(place == 0, bounds[owner], starts)
    of_byte = np.repeat(np.arange(len(owner)), np.diff(np.append(starts, len(data))))
    counts = np.bincount(of_byte * CLASSES + BYTE_CLASS[data], minlength=len(owner) * CLASSES)
    counts = counts.reshape(len(owner), CLASSES).astype(float)

    of_word = of_byte[words.starts]
    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    for back in range(1, 4):
        again[back:] |= (hashes[back:] == hashes[:-back]) & (of_word[back:] == of_word[:-back])
    held = np.bincount(of_word, minlength=len(owner))
    repeated = np.bincount(of_word, weights=again, minlength=len(owner)) / np.maximum(held, 1)
    letters = np.maximum(counts[:, :2].sum(axis=1) + counts[:, 4], 1)
    marks = np.minimum(counts[:, 5:] / np.maximum(held, 1)[:, None], 2)
    shares = np.stack([counts[:, 1] / letters, counts[:, 2] / letters, repeated, np.log1p(held) / 4], axis=1)
    return np.hstack([marks, np.minimum(shares, 2)]), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    mean: np.ndarray
    spread: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
        p, x = self.parts, np.clip((features - self.mean) / self.spread, -4, 4)
        encoded = np.tanh(x @ p["encode"] + p["encode_shift"])
        tanh, gate = np.tanh(encoded @ p["attend"]), _sigmoid(encoded @ p["gate"])
        weight = np.exp(np.clip(tanh * gate @ p["weigh"], -20, 20))
        weight /= np.bincount(owner, weights=weight)[owner]
        first = np.searchsorted(owner, np.arange(owner[-1] + 1))
        pooled = np.add.reduceat(weight[:, None] * encoded, first)
        score = _sigmoid(pooled @ p["score"] + p["score_shift"])
        return {"x": x, "encoded": encoded, "tanh": tanh, "gate": gate, "weight": weight, "pooled": pooled, "score": score, "first": first}

    def gradients(self, features: np.ndarray, owner: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parts, self.forward(features, owner)
        error = (f["score"] - label) / len(label)
        d_pooled = error[:, None] * p["score"]
        through = (d_pooled[owner] * f["encoded"]).sum(axis=1)
        average = np.add.reduceat(f["weight"] * through, f["first"])
        d_weigh = f["weight"] * (through - average[owner])
        d_both = d_weigh[:, None] * p["weigh"]
        d_tanh = d_both * f["gate"] * (1 - f["tanh"] ** 2)
        d_gate = d_both * f["tanh"] * f["gate"] * (1 - f["gate"])
        d_encoded = f["weight"][:, None] * d_pooled[owner] + d_tanh @ p["attend"].T + d_gate @ p["gate"].T
        d_encoded *= 1 - f["encoded"] ** 2
        return {
            "encode": f["x"].T @ d_encoded,
            "encode_shift": d_encoded.sum(axis=0),
            "attend": f["encoded"].T @ d_tanh,
            "gate": f["encoded"].T @ d_gate,
            "weigh": (f["tanh"] * f["gate"]).T @ d_weigh,
            "score": f["pooled"].T @ error,
            "score_shift": error.sum(keepdims=True),
        }


def fit(features: np.ndarray, owner: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> PassageModel:
    """Fit the network to passages (grouped by ``owner``) and document labels by full-batch Adam steps."""
    random = np.random.default_rng(11)
    wide = features.shape[1]
    parts = {
        "encode": random.normal(0, wide**-0.5, (wide, ENCODED)),
        "encode_shift": np.zeros(ENCODED),
        "attend": random.normal(0, 0.3, (ENCODED, GATES)),
        "gate": random.normal(0, 0.3, (ENCODED, GATES)),
        "weigh": random.normal(0, 0.3, GATES),
        "score": random.normal(0, 0.3, ENCODED),
        "score_shift": np.zeros(1),
    }
    model = PassageModel(features.mean(axis=0), features.std(axis=0) + 0.05, parts)
    fast, slow = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(2))
    for t in range(1, rounds + 1):
        for k, g in model.gradients(features, owner, label).items():
            g = g + 1e-4 * parts[k]
            fast[k] = 0.9 * fast[k] + 0.1 * g
            slow[k] = 0.99 * slow[k] + 0.01 * g * g
            parts[k] -= 0.03 * (fast[k] / (1 - 0.9**t)) / (np.sqrt(slow[k] / (1 - 0.99**t)) + 1e-8)
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE_DOCUMENTS) -> PassageModel | None:
    """Fit on about ``most`` labelled documents at most; None when there are none.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id``
    and ``label`` (1 for good, 0 for bad).  Tasks encode the passages of the
    sample; only their features reach the driver.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                features, owner = passage_features(part["text"])
                cut = np.searchsorted(owner, np.arange(1, part.num_rows))
                rows = [f.astype(np.float32).tobytes() for f in np.split(features, cut)]
                yield pa.record_batch({"label": part["label"], "passages": pa.array(rows, pa.binary())})

    sample = sampled_texts(documents, labels, label, most)
    sample = sample.select("text", F.col(label).cast("double").alias("label"))
    rows = sample.mapInArrow(encoded, "label double, passages binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], bytes(r["passages"])))
    wide = CLASSES - 1
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, wide) for r in rows]
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    return fit(np.concatenate(bags).astype(float), owner, np.array([r["label"] for r in rows]))


def score(documents: DataFrame, model: PassageModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``documents``.

    The whole text is read; a null text counts as an empty one, which is
    scored like any other.  Without a model every score is 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                scores = np.ones(part.num_rows) if model is None else model.forward(*passage_features(part["text"]))["score"]
                yield pa.record_batch({"doc_id": part["doc_id"], "score": pa.array(scores)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(documents: DataFrame, model: PassageModel | None, least: float) -> DataFrame:
    """The rows of ``documents`` that score at least ``least``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                if model is not None:
                    part = part.filter(pa.array(model.forward(*passage_features(part["text"]))["score"] >= least))
                yield part

    return documents.mapInArrow(run, documents.schema)
