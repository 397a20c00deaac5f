"""Packing of tokenised documents into training sequences of fixed length.

How well documents fit together depends only on how many there are of each
length.  A configuration linear program over that histogram chooses ways to
fill a sequence: every token has the same price, and a knapsack finds the
fills that are worth a whole sequence.  As many copies of them are taken as
there are pieces, and the few pieces left over are packed best-fit.
The histogram has at most one row per length, so planning
costs the same for any number of documents.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm.scratch import saved
from tripyard.llm.words import LOWER, chunks, find_words, text_bytes

SEQUENCE_TOKENS = 4096
END_ID = 1
ROUNDS = 100
CACHED_WORDS = 1 << 21

#: 1 for ASCII letters, 2 for ASCII marks that are always cut off from letters, 0 for the rest.
CUT_CLASS = np.zeros(256, np.int8)
CUT_CLASS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "'|"]] = 2
CUT_CLASS[[b for b in range(33, 127) if chr(b).isalpha()]] = 1


class WordTokens:
    """Token ids of texts for a tokenizer that ignores case and white space, one word at a time.

    Most words of a corpus occur again and again, so each is tokenised once
    and remembered by its hash.  Words are cut between ASCII letters and
    marks, where the tokenizer cuts too.  A word with a bar may hold the name
    of a special token, which depends on case, and is left as it is.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def ids_of_each(self, words: list[str]) -> list[list[int]]:
        """Ids of each of ``words``.

        A word of ASCII letters reaches the tokenizer's model as it is, so the
        model is asked directly.  The others go through the whole tokenizer
        together, and the places of their tokens tell them apart.
        """
        model, found = self.tokenizer.model, [[] for _ in words]
        others = []
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha():
                found[i] = [token.id for token in model.tokenize(word.lower())]
            else:
                others.append(i)
        if others:
            encoded = self.tokenizer.encode(" ".join(words[i] for i in others), add_special_tokens=False)
            begins = np.cumsum([0, *(len(words[i]) + 1 for i in others[:-1])])
            owners = np.searchsorted(begins, [start for start, _ in encoded.offsets], side="right") - 1
            for owner, token in zip(owners.tolist(), encoded.ids):
                found[others[owner]].append(token)
        return found

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        encoded = self.ids_of_each([w.decode() for w in words])
        place = np.arange(len(words)) + len(self.starts) - 1
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(e) for e in encoded], dtype=np.int64))
        self.ids = np.append(self.ids, np.array([i for e in encoded for i in e], np.uint32))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.place = np.insert(self.hashes, at, hashes), np.insert(self.place, at, place)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin."""
        data, bounds = text_bytes(texts)
        lowered = LOWER[data]
        if (data == ord("|")).any():
            words = find_words(data, bounds)
            barred = np.unique(np.searchsorted(words.starts, np.flatnonzero(data == ord("|")), side="right") - 1)
            for i in barred[words.ends[barred] - words.starts[barred] > 1].tolist():
                lowered[words.starts[i] : words.ends[i]] = data[words.starts[i] : words.ends[i]]
        cuts = np.zeros(len(data), bool)
        cuts[1:] = CUT_CLASS[data[1:]] * CUT_CLASS[data[:-1]] == 2
        words = find_words(lowered, bounds, cuts)
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < len(self.hashes)
        if not known.all():
            spans = zip(words.starts[first[~known]].tolist(), words.ends[first[~known]].tolist())
            raw = lowered.tobytes()
            self.learn(hashes[~known], [raw[a:b] for a, b in spans])
        place = self.place[np.searchsorted(self.hashes, hashes)][which]
        lengths = self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(lengths)
        gather = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[place] - (ends - lengths), lengths)
        return self.ids[gather], np.append(0, ends)[words.first]


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """One ``WordTokens`` for all tasks that a Python worker runs in turn, so that later tasks know the words of earlier ones."""
    return WordTokens(tokenizer)


def _pieces(tokenizer: str, size: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = word_tokens(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in chunks(batch):
                ids, at = tokens.encode(part["text"])
                rows = []
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), size)):
                        cut = own[start : start + size]
                        rank = int(seen[len(cut)])
                        seen[len(cut)] += 1
                        raw = cut.tobytes()
                        rows.append((doc_id, piece, start, len(cut), zlib.crc32(raw), task, rank, raw if keep_ids else None))
                yield pa.record_batch(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE_TYPES)], names=PIECE_COLUMNS
                )

    return run


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long, ids binary"
PIECE_COLUMNS = [column.split()[0] for column in PIECES.split(", ")]
PIECE_TYPES = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in PIECES.split(", ")]


def best_worth(worth: np.ndarray, size: int) -> np.ndarray:
    """For every room up to ``size``, what the pieces worth most together in it are worth (a knapsack)."""
    lengths = np.flatnonzero(worth > 0)
    value, prices = np.zeros(size + 1, worth.dtype), worth[lengths]
    reach = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        value[room] = value[room - 1]
        if n := reach[room]:
            value[room] = max(value[room], (value[room - lengths[:n]] + prices[:n]).max())
    return value


def fill_with(length: int, left: np.ndarray, worth: np.ndarray, value: np.ndarray) -> dict[int, int]:
    """A fill that holds ``length`` and is worth most, long pieces first, as short ones fit anywhere later."""
    fill, room = {length: 1}, len(left) - 1 - length
    free = left.copy()
    free[length] -= 1
    while value[room] > 0:
        best = (value[room::-1] + worth[: room + 1] == value[room]) & (free[: room + 1] > 0)
        piece = int(np.where(best, worth[: room + 1], 0).argmax())
        if not best[piece]:
            break
        fill[piece] = fill.get(piece, 0) + 1
        # A fill that takes a length many times could be used only a few times.
        free[piece] -= 1 + left[piece] // 8
        room -= piece
    return fill


def choose_fills(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Ways to fill a sequence and how many sequences to fill so, from the linear program over ``counts``.

    ``counts[n]`` is the number of pieces of length ``n``.  With a price on
    every token, no cover needs fewer sequences than all pieces are worth.
    The fills taken are worth a whole sequence each, so the cover meets that
    bound.  A knapsack over the lengths still open finds them; each round
    takes one for every such length, until none is left.
    """
    size = len(counts) - 1
    left = counts.astype(np.int64).copy()
    used: dict[tuple, int] = defaultdict(int)
    for _ in range(rounds):
        worth = np.where(left > 0, np.arange(size + 1), 0)
        value, before = best_worth(worth, size), left.sum()
        for length in np.flatnonzero(left)[::-1].tolist():
            if not left[length] or value[size - length] < size - length:
                continue
            fill = fill_with(length, left, worth, value)
            amount = min(int(left[n]) // times for n, times in fill.items())
            if amount and sum(n * times for n, times in fill.items()) == size:
                used[tuple(sorted(fill.items(), reverse=True))] += amount
                for n, times in fill.items():
                    left[n] -= amount * times
        if left.sum() == before:
            break
    return [(dict(fill), amount) for fill, amount in used.items()]


@dataclass
class Group:
    """``n`` sequences that hold the same lengths, as (length, how many) in order."""

    n: int
    free: int
    held: tuple[tuple[int, int], ...]


def pack_histogram(counts: np.ndarray) -> list[Group]:
    """Groups of sequences that hold every piece counted in ``counts`` exactly once."""
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    by_free: dict[int, list[Group]] = defaultdict(list)
    for fill, amount in choose_fills(left):
        amount = min([amount, *(int(left[length]) // times for length, times in fill.items())])
        if amount:
            for length, times in fill.items():
                left[length] -= amount * times
            free = size - sum(length * times for length, times in fill.items())
            by_free[free].append(Group(amount, free, tuple(fill.items())))
    filled = np.zeros(size + 1, bool)
    filled[[free for free, groups in by_free.items() if groups]] = True
    for length in range(size, 0, -1):
        while left[length]:
            room = length + int(filled[length:].argmax())
            group = by_free[room].pop() if filled[room] else Group(int(left[length]), size, ())
            times = min(group.free // length, int(left[length]))
            n = min(group.n, int(left[length]) // times)
            if not group.held:
                n = max(1, int(left[length]) // times)
            left[length] -= n * times
            free = group.free - length * times
            by_free[free].append(Group(n, free, (*group.held, (length, times))))
            if group.held and group.n > n:
                by_free[room].append(Group(group.n - n, group.free, group.held))
            filled[room], filled[free] = bool(by_free[room]), True
    return [group for groups in by_free.values() for group in groups]


def _places(groups: list[Group]) -> np.ndarray:
    """Runs of places by length and rank: first rank, first sequence, pieces per sequence, offset."""
    taken: dict[int, int] = defaultdict(int)
    runs, sequence = [], 0
    for group in groups:
        offset = 0
        for length, times in group.held:
            runs.append((length, taken[length], sequence, times, offset))
            taken[length] += group.n * times
            offset += length * times
        sequence += group.n
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _placed(runs: np.ndarray):
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, sequence, times, offset = runs[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            out = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            out["sequence_id"] = pa.array(sequence + (rank - first) // times)
            out["offset"] = pa.array(offset + (rank - first) % times * length)
            yield pa.record_batch(out | {"ids": batch["ids"]})

    return run


def pack(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Place every row of ``documents`` (``doc_id``, ``text``) in sequences of at most ``size`` tokens.

    ``tokenizer`` is the content of a tokenizer file that ignores case and
    white space.  Each text, a null one as an empty one, is followed by
    ``END_ID``.  Only a document longer than ``size`` is cut, into full pieces
    and a last one.  Returns a row per piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, and with
    ``keep_ids`` the ``ids`` as little-endian 32-bit numbers.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = saved(texts.mapInArrow(_pieces(tokenizer, size, keep_ids), PIECES), "pieces")
    held = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(size + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(held.select("length", "task", before.alias("before")), ["length", "task"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("task_rank"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, ids binary"
    placed = ranked.select(columns).mapInArrow(_placed(_places(pack_histogram(counts))), schema)
    return placed if keep_ids else placed.drop("ids")
