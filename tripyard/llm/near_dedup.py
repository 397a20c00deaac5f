"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold.  Candidates come from hash tables whose keys
combine one sketch of a first collection with one of a second: ``m``
sketches in each give ``m * m`` tables, so the number of minhashes to compute
grows with the square root of the number of tables.  Candidates are then
compared on their full sets.

A third of all documents may be copies of one text.  Equal sets are
therefore merged first, and each distinct set is searched once.  Candidates
that hang together form a family; a large family is dealt out in blocks,
each pair of blocks to its own task, which returns one link per member and
never the pairs.

Tables that grow with the documents are joined by merge.  Spark guesses their
sizes from compressed files and cannot know how many rows an ``explode`` adds,
so it may take millions of rows for few and gather them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.graph import connected_components
from tripyard.llm.scratch import saved
from tripyard.llm.words import LOWER, chunks, find_words, mix, shingle_sets, text_bytes

HASHES_PER_SKETCH = 3
BLOCK_MEMBERS = 256
BLOCK_SHINGLES = 1 << 18
COLUMNS_AT_ONCE = 4096


def sketches_per_collection(percent: int, missed: float = 0.001) -> int:
    """Fewest sketches a side that miss a pair at the threshold with at most the chance ``missed``."""
    same = (percent / 100) ** HASHES_PER_SKETCH
    m = 1
    while (1 - (1 - same) ** m) ** 2 < 1 - missed and m < 64:
        m += 1
    return m


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for part in chunks(batch):
        data, bounds = text_bytes(part["text"])
        yield part, *shingle_sets(find_words(LOWER[data], bounds), size)


def _fingerprints(flat: np.ndarray, at: np.ndarray) -> pa.Array:
    """128 bits for each set, equal for equal sets."""
    out = np.zeros((len(at) - 1, 2), np.uint64)
    full = np.flatnonzero(np.diff(at))
    if len(full):
        for k, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
            out[full, k] = np.add.reduceat(mix(flat ^ np.uint64(salt)), at[full])
    return pa.array([row.tobytes() for row in out], pa.binary())


def _sketched(size: int, m: int):
    random = np.random.Generator(np.random.PCG64(size))
    factors = random.integers(1, 1 << 63, (2 * m, HASHES_PER_SKETCH), dtype=np.uint64) | np.uint64(1)
    shifts = random.integers(1, 1 << 63, (2 * m, HASHES_PER_SKETCH), dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, at in _sets(batch, size):
                full = np.flatnonzero(np.diff(at))
                sketches = np.zeros((len(at) - 1, 2 * m), np.uint64)
                for k in range(2 * m) if len(full) else ():
                    for factor, shift in zip(factors[k], shifts[k]):
                        least = np.minimum.reduceat(flat * factor + shift, at[full])
                        sketches[full, k] = mix(sketches[full, k] + least)
                sides = sketches.view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "n_shingles": pa.array(np.diff(at)),
                        "fingerprint": _fingerprints(flat, at),
                        "left": pa.array(list(sides[:, :m]), pa.list_(pa.int64())),
                        "right": pa.array(list(sides[:, m:]), pa.list_(pa.int64())),
                    }
                )

    return run


def _set_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, at in _sets(batch, size):
                values = [flat[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                same = pc.equal(_fingerprints(flat, at), part["fingerprint"])
                kept = {name: part[name] for name in ("doc_id", "family", "blocks")}
                yield pa.record_batch(kept | {"shingles": pa.array(values, pa.binary())}).filter(same)

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs among ``sets``, as products of 0/1 matrices, some columns at a time."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[codes] > 1
    owners, codes = owners[shared], (np.cumsum(counts > 1) - 1)[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    total = np.zeros((len(sets), len(sets)))
    for lo in range(0, int(codes[-1]) + 1 if len(codes) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(codes, [lo, lo + COLUMNS_AT_ONCE])
        present = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(codes[-1]) + 1 - lo)), np.float32)
        present[owners[a:b], codes[a:b] - lo] = 1
        total += present @ present.T
    return total.astype(np.int64)


def _block_links(percent: int):
    """For members of one pair of blocks: each member with the smallest member it hangs together with."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        values = table["shingles"].to_pylist()
        sets = [np.frombuffer(values[i], np.uint64) for i in order]
        sizes = np.array([len(s) for s in sets])
        both = overlaps(sets)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        np.fill_diagonal(linked, True)
        label = np.arange(len(ids))
        while True:
            least = np.where(linked, label, len(ids)).min(axis=1)
            least = least[least]
            if (least == label).all():
                break
            label = least
        return pa.table({"a": ids, "b": ids[label]}).filter(pa.array(label != np.arange(len(ids))))

    return run


def _families(classes: DataFrame) -> DataFrame:
    """Distinct sets that share a table key with another, with the family they fall into."""
    side = lambda name: F.posexplode(name).alias(f"{name}_at", f"{name}_sketch")
    keys = classes.select("doc_id", "right", side("left")).select("doc_id", "left_at", "left_sketch", side("right"))
    keys = keys.select(F.xxhash64("left_at", "left_sketch", "right_at", "right_sketch").alias("key"), "doc_id")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    shared = shared.where("centre < last").select("key", "centre")
    links = keys.join(shared.hint("merge"), "key").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    return connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "family"})


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of ``documents`` (``doc_id`` long, ``text``; other columns are ignored).

    Texts are compared as sets of lower-cased ``shingle_words``-word
    shingles and linked when their similarity is at least ``percent`` in a
    hundred.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether the row is the one that names its group).

    A text without words, or null, is linked with nothing.  A text shorter
    than one shingle counts as one shingle.  Rows that repeat a ``doc_id``
    are returned each; a row whose ``doc_id`` is null joins the group of its
    equals and is kept only if none of them has an id.
    """
    m = sketches_per_collection(percent)
    schema = "doc_id long, n_shingles long, fingerprint binary, left array<long>, right array<long>"
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketched = saved(texts.mapInArrow(_sketched(shingle_words, m), schema), "sketches")
    distinct = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("fingerprint")
    classes = distinct.agg(
        F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("left").alias("left"),
        F.first("right").alias("right"),
    )
    classes = saved(classes, "distinct-sets")
    members = classes.select("doc_id", "fingerprint", "n_shingles").join(_families(classes).hint("merge"), "doc_id")
    members = saved(members, "families")

    totals = members.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    needed = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    members = members.join(totals.select("family", needed.alias("blocks")).hint("merge"), "family").drop("n_shingles")
    schema = "doc_id long, family long, blocks int, shingles binary"
    sets = texts.join(members.hint("merge"), "doc_id").mapInArrow(_set_rows(shingle_words), schema)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)
    )
    dealt = sets.withColumn("own", own).withColumn("other", F.explode(others))
    cells = dealt.select(
        "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "shingles"
    )
    links = cells.groupBy("family", "low", "high").applyInArrow(_block_links(percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "doc_id")

    named = classes.select("fingerprint", "doc_id").join(groups.hint("merge"), "doc_id", "left")
    named = named.select("fingerprint", F.coalesce("component", "doc_id").alias("component"))
    found = sketched.select("doc_id", "n_shingles", "fingerprint").join(named.hint("merge"), "fingerprint", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    found = found.select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row left of each near-duplicate group, all columns kept.

    The row with the smallest ``doc_id`` stays, one without an id only if no
    other has one.  Rows that share a ``doc_id`` but not their text are
    different documents; rows equal in both count as one.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    keyed = saved(keyed.dropDuplicates(["key"]), "distinct-rows")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, percent)
    groups = groups.select(F.col("doc_id").alias("key"), "component_id")
    named = keyed.select("key", "row.doc_id").join(groups.hint("merge"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    chosen = named.groupBy("component_id").agg(first["key"].alias("key")).select("key")
    return keyed.join(chosen.hint("merge"), "key", "left_semi").select("row.*")
