"""Alignment of two tokenizers over a corpus, and how often each pair of their tokens ends together.

One tokenizer is byte-level BPE, the other a sentence-piece model that puts a
space before the text.  Both cut the same bytes, so where tokens of both end
at the same byte, the tokens since the last such place form a group, and the
two tokens that end there are linked.

Of two linked tokens one always ends with the bytes of the other.  All pairs
that can ever be linked therefore follow from the vocabularies alone: some
hundred thousand, whatever the size of the corpus.  A minimal perfect hash
numbers them.  One pass over the corpus aligns the documents, stores the
numbers of their links and counts links in one dense vector per task.  The
vectors are added up in a tree, and the counts are looked up by the stored
numbers, so no text is cut into tokens twice.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripyard.llm.pair_hash import PairHash
from tripyard.llm.scratch import saved
from tripyard.llm.tree_sum import tree_sum, vector_batch
from tripyard.llm.words import CHUNK_ROWS, chunks

#: A space after anything but white space.  No token of either kind reaches over the place before it.
UNIT_GAP = re.compile(r" (?<=\S )")
SPACE_MARK = "▁"
#: Most units to remember and most characters in them; a short unit takes about half a kilobyte.
REMEMBERED_UNITS = 1 << 19
REMEMBERED_CHARS = 1 << 24
LONG_UNIT = 64
SHIFT = np.uint64(32)


@dataclass(frozen=True)
class Tokenizers:
    """Content of the byte-level tokenizer's JSON file and of the sentence-piece model."""

    byte_level: str
    pieces: bytes


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabularies:
    """Both tokenizers with the bytes of every token by id."""

    def __init__(self, files: Tokenizers):
        self.a, self.b = Tokenizer.from_str(files.byte_level), SentencePieceProcessor(model_proto=files.pieces)
        self.a.encode_special_tokens = True
        names = _byte_names()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[i] = bytes(names[c] for c in token)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.space = [self.b.piece_to_id(SPACE_MARK)]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def linkable(self) -> np.ndarray:
        """Keys of all pairs of which one token ends with the other."""
        ids: tuple[dict[bytes, list[int]], ...] = ({}, {})
        for known, tokens in zip(ids, (self.a_bytes, self.b_bytes)):
            for i, token in enumerate(tokens):
                if token:
                    known.setdefault(token, []).append(i)
        pairs = []
        for token, own in ids[0].items():
            pairs += [(a, b) for at in range(len(token)) for b in ids[1].get(token[at:], ()) for a in own]
        for token, own in ids[1].items():
            pairs += [(a, b) for at in range(1, len(token)) for a in ids[0].get(token[at:], ()) for b in own]
        a, b = np.array(pairs, np.uint64).reshape(-1, 2).T
        return (a << SHIFT) | b


@lru_cache(maxsize=1)
def vocabularies(files: Tokenizers) -> Vocabularies:
    return Vocabularies(files)


class Units:
    """Alignments of units, the parts of a text between the gaps of ``UNIT_GAP``.

    Most units of a corpus occur again and again, so each is aligned once and
    remembered by its text.  When ``full``, a caller forgets the less used half.
    """

    def __init__(self, known: Vocabularies):
        self.known = known
        self.pairs = PairHash(np.zeros(0, np.uint64))
        self.place: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        self.n_a, self.n_b, self.n_links, self.broken, self.uses, self.slots = (np.zeros(0, np.int64) for _ in range(6))

    @property
    def full(self) -> bool:
        return len(self.place) > REMEMBERED_UNITS or self.chars > REMEMBERED_CHARS

    def forget(self) -> None:
        """Keep the most used half of what may be remembered, without long units; all uses count from zero again."""
        kept = self.uses > 0
        kept[np.argsort(-self.uses, kind="stable")[REMEMBERED_UNITS // 2 :]] = False
        units = list(self.place)
        kept[[i for i, unit in enumerate(units) if len(unit) > LONG_UNIT]] = False
        self.slots = self.slots[np.repeat(kept, self.n_links)]
        self.n_a, self.n_b, self.n_links, self.broken = (x[kept] for x in (self.n_a, self.n_b, self.n_links, self.broken))
        order = np.flatnonzero(kept).tolist()
        self.groups = [self.groups[i] for i in order]
        self.place = {units[i]: at for at, i in enumerate(order)}
        self.chars = sum(map(len, self.place))
        self.uses = np.zeros(len(order), np.int64)

    def learn(self, units: list[str]) -> None:
        """Align units that are not known yet: together, where the end of one cannot change the next."""
        alone = [u for u in units if not u or u[-1].isspace() or SPACE_MARK in u]
        apart = set(alone)
        if together := [u for u in units if u not in apart]:
            self._align(together)
        for unit in alone:
            self._align([unit])

    def _align(self, units: list[str]) -> None:
        known = self.known
        text = " ".join(units)
        raw = b" " + text.encode()
        a = np.array(known.a.encode(" " + text, add_special_tokens=False).ids, np.int64)
        b = np.array(known.b.encode(text, num_threads=1) if text else known.space, np.int64)
        whole = all(
            b"".join([tokens[i] for i in ids.tolist()]) == raw
            for tokens, ids in ((known.a_bytes, a), (known.b_bytes, b))
        )
        if not whole and len(units) > 1:
            for unit in units:
                self._align([unit])
            return
        for i, unit in enumerate(units, len(self.place)):
            self.place[unit] = i
        self.chars += len(text)
        if not whole:
            self._add(np.zeros((3, 1), np.int64), np.ones(1, np.int64), np.zeros(0, np.int64), [""])
            return
        a_ends, b_ends = np.cumsum(known.a_sizes[a]), np.cumsum(known.b_sizes[b])
        ends, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        unit_ends = np.cumsum([len(unit.encode()) + 1 for unit in units])
        counts = np.array([np.diff(np.searchsorted(e, unit_ends, side="right"), prepend=0) for e in (a_ends, b_ends, ends)])
        slots = self.pairs.numbers((a[a_last].astype(np.uint64) << SHIFT) | b[b_last].astype(np.uint64))
        if (slots < 0).any():
            raise ValueError("two tokens end together though neither ends with the other")
        a_names, b_names = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_cuts, b_cuts = [0, *(a_last + 1).tolist()], [0, *(b_last + 1).tolist()]
        groups = [
            ",".join(a_names[a0:a1]) + "|" + ",".join(b_names[b0:b1])
            for a0, a1, b0, b1 in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])
        ]
        cuts = np.cumsum(counts[2]).tolist()
        self._add(
            counts, np.zeros(len(units), np.int64), slots, [";".join(groups[i:j]) for i, j in zip([0, *cuts], cuts)]
        )

    def _add(self, counts: np.ndarray, broken: np.ndarray, slots: np.ndarray, groups: list[str]) -> None:
        self.n_a, self.n_b = np.append(self.n_a, counts[0]), np.append(self.n_b, counts[1])
        self.n_links, self.broken = np.append(self.n_links, counts[2]), np.append(self.broken, broken)
        self.slots = np.append(self.slots, slots)
        self.groups += groups

    def of_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the units of all texts one after another, and where each text's begin.

        A text that a tokenizer does not give back byte for byte has none.
        """
        split = [UNIT_GAP.split(text) if text else [] for text in texts]
        new = {unit for units in split for unit in units}.difference(self.place)
        self.learn(list(new))
        places = np.fromiter((self.place[unit] for units in split for unit in units), np.int64)
        first = np.cumsum([0, *map(len, split)])
        good = sums(self.broken[places], first) == 0
        places = places[np.repeat(good, np.diff(first))]
        self.uses = np.bincount(places, minlength=len(self.place)) + np.pad(self.uses, (0, len(self.place) - len(self.uses)))
        return places, np.cumsum([0, *(np.diff(first) * good).tolist()])

    def links(self, places: np.ndarray) -> np.ndarray:
        """Pair numbers of the links of the units at ``places``, one unit after another."""
        n = self.n_links[places]
        skipped = (np.cumsum(self.n_links) - self.n_links)[places] - (np.cumsum(n) - n)
        return self.slots[np.repeat(skipped, n) + np.arange(n.sum())]

    def add_links(self, total: np.ndarray) -> None:
        """Add to ``total``, by pair number, the links of all units as often as they were used."""
        np.add.at(total, self.slots, np.repeat(self.uses, self.n_links))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``."""
    return np.diff(np.append(0, np.cumsum(values))[first])


@lru_cache(maxsize=1)
def _known_units(files: Tokenizers) -> Units:
    return Units(vocabularies(files))


def units_of(files: Tokenizers, pairs: PairHash) -> Units:
    """One ``Units`` for all tasks that a Python worker runs in turn, so that later tasks know the units of earlier ones."""
    units = _known_units(files)
    units.pairs = pairs
    units.uses[:] = 0
    return units


KINDS = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def _columns(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {KINDS[field.type]}" for field in schema)


STORED = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_links")]
    + [("links", pa.binary()), ("groups", pa.binary()), ("vector", pa.binary())]
)


def _aligned(files: Tokenizers, pairs: PairHash):
    """One row per document, ``links`` being its pair numbers as int32 and ``groups`` compressed, and per task a row with its ``vector`` of counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, total = units_of(files, pairs), np.zeros(len(pairs.keys), np.int64)
        for batch in batches:
            for part in chunks(batch):
                if units.full:
                    units.add_links(total)
                    units.forget()
                places, first = units.of_texts(part["text"].to_pylist())
                names = [units.groups[i] for i in places.tolist()]
                groups = [zlib.compress(";".join(names[i:j]).encode(), 1) for i, j in zip(first[:-1].tolist(), first[1:].tolist())]
                n_a, n_b, n_links = (sums(n[places], first) for n in (units.n_a, units.n_b, units.n_links))
                ends = np.append(0, np.cumsum(4 * n_links)).astype(np.int32)
                links = [None, pa.py_buffer(ends), pa.py_buffer(units.links(places).astype(np.int32))]
                columns = [part["doc_id"], *map(pa.array, (n_a, n_b, n_links))]
                columns += [pa.Array.from_buffers(pa.binary(), len(groups), links), pa.array(groups, pa.binary())]
                yield pa.record_batch([*columns, pa.nulls(len(groups), pa.binary())], schema=STORED)
        units.add_links(total)
        vector = vector_batch(total)["vector"]
        yield pa.record_batch([*(pa.nulls(1, field.type) for field in list(STORED)[:-1]), vector], schema=STORED)

    return run


ALIGNED = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    + [("groups", pa.string())]
)


def _counted(pairs: PairHash, counts: np.ndarray):
    """Stored alignments with how usual their links are by ``counts``."""
    b = (pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    of_b = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(of_b, b, counts)
    best = (counts == of_b[b]).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, CHUNK_ROWS) for at in range(0, batch.num_rows, CHUNK_ROWS)):
                links = [np.frombuffer(x.as_buffer(), np.int32) for x in part["links"]]
                usual = [pa.array([int(of[x].sum()) for x in links], pa.int64()) for of in (best, counts)]
                groups = pa.array([zlib.decompress(x.as_buffer()).decode() for x in part["groups"]], pa.string())
                sizes = [part[name] for name in ("doc_id", "n_a", "n_b", "n_links", "n_links")]
                yield pa.record_batch([*sizes, *usual, groups], schema=ALIGNED)

    return run


def align(documents: DataFrame, files: Tokenizers) -> DataFrame:
    """How two tokenizers cut every text of ``documents`` (``doc_id`` long, ``text``; other columns are ignored).

    One row per document: its numbers of tokens ``n_a`` and ``n_b``, of
    ``n_groups`` and ``n_links`` (equal, since no token is empty), of links
    whose pair is the most frequent one of its second token (``n_best``,
    ties included), the ``count_sum`` of its links' frequencies over all
    documents, and ``groups``: token ids as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer does not give back byte
    for byte, has no tokens: zeros and empty ``groups``.  Repeated rows and
    rows without ``doc_id`` count and are returned each.
    """
    pairs = PairHash(vocabularies(files).linkable())
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    stored = saved(texts.mapInArrow(_aligned(files, pairs), _columns(STORED)), "aligned")
    counts = tree_sum(stored.where("vector is not null").select("vector"), "int64")
    if counts is None:
        counts = np.zeros(len(pairs.keys), np.int64)
    return stored.where("vector is null").drop("vector").mapInArrow(_counted(pairs, counts), _columns(ALIGNED))
