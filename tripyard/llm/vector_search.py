"""Exact top-k inner-product search with a ball tree on every shard.

Vectors are dealt into shards of bounded size.  A shard is cut into balls once and
stored with them; no vector in a ball can score more for a query ``q`` than ``q . centre + |q| *
radius``.  A query visits balls in the order of this bound and stops at the
first that cannot reach its current k-th score.  That score is found on one
shard first and handed to all others, where it rules out most balls at once.

Every block of queries travels to every shard.  Shards are therefore large, and
whole numbers are stored in as few bytes as hold them.  The copies go through a
merge join: their number is out of Spark's sight, which might otherwise take
them for a small table and gather them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.scratch import saved

SHARD_ROWS = 65536
QUERY_ROWS = 1024
LEAF_ROWS = 128
BLOCK = "block long, ids binary, kind string, vectors binary, leaf_ends binary, centres binary, radii binary"


def narrowest(matrix: np.ndarray) -> np.ndarray:
    """``matrix`` in the smallest number type that holds all of its entries exactly."""
    for kind in (np.int16, np.int32):
        limits = np.iinfo(kind)
        if (np.abs(matrix) <= limits.max).all() and (matrix == np.floor(matrix)).all():
            return matrix.astype(kind)
    return matrix


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, shorter ones filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    matrix = np.zeros((len(lengths), lengths.max()))
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[np.repeat(np.arange(len(lengths)), lengths), places] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` packed into blocks of about ``size`` vectors, one row each, in the order of the leaves of their ball tree."""

    def pack(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        matrix = _matrix(table["vector"])[order]
        leaves, centres, radii = ball_tree(matrix)
        members = np.concatenate(leaves)
        vectors = narrowest(matrix[members])
        stored = {
            "ids": ids[order][members],
            "vectors": vectors,
            "leaf_ends": np.cumsum([len(leaf) for leaf in leaves]),
            "centres": centres,
            "radii": radii,
        }
        packed = {name: [values.tobytes()] for name, values in stored.items()} | {"kind": [vectors.dtype.str]}
        return pa.table({"block": table["block"][:1]} | packed).select([column.split()[0] for column in BLOCK.split(", ")])

    n = max(1, -(-rows.count() // size))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)))
    return saved(dealt.groupBy("block").applyInArrow(pack, BLOCK), "vector-blocks")


def ball_tree(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Leaves of a ball tree: member rows, centre and radius of each.

    A ball is halved along the line between two of its far-apart members.
    """
    leaves, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(np.sort(rows))
            continue
        own = vectors[rows]
        one = own[((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    centres = np.stack([vectors[rows].mean(axis=0) for rows in leaves])
    radii = np.array([np.sqrt(((vectors[rows] - c) ** 2).sum(axis=1).max()) for rows, c in zip(leaves, centres)])
    return leaves, centres, radii


def search(shard: dict, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
    """For each query its best ``k`` rows of a shard that score at least its floor, without the row of the query itself.

    Yields query id, row ids and scores, best first, ties to the smaller id.
    """
    ids, ends, radii = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["leaf_ends"], np.int64), np.frombuffer(shard["radii"])
    vectors = np.frombuffer(shard["vectors"], shard["kind"]).reshape(len(ids), -1).astype(float)
    centres = np.frombuffer(shard["centres"]).reshape(len(ends), -1)
    lengths = np.sqrt((queries**2).sum(axis=1))
    # Where one side is shorter, the other's further components meet zeros.
    shared = min(vectors.shape[1], queries.shape[1])
    vectors, centres, queries = vectors[:, :shared], centres[:, :shared], queries[:, :shared]
    packed = list(zip(np.split(ids, ends[:-1]), np.split(vectors, ends[:-1])))
    bounds = queries @ centres.T + lengths[:, None] * radii
    # Room for rounding, so that no ball with a tie is left out.
    bounds += 1e-6 * (np.abs(bounds) + 1)
    for query_id, query, bound, floor in zip(query_ids, queries, bounds, floors):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(-bound):
            if bound[leaf] < floor:
                break
            leaf_ids, leaf_vectors = packed[leaf]
            scores = leaf_vectors @ query
            near = (scores >= floor) & (leaf_ids != query_id)
            if near.any():
                best_ids, best = np.append(best_ids, leaf_ids[near]), np.append(best, scores[near])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                if len(best) == k:
                    floor = max(floor, best[-1])
        yield query_id, best_ids, best


def _search_pairs(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], row["query_kind"]).reshape(len(query_ids), -1).astype(float)
                floors = np.full(len(query_ids), -np.inf)
                if row["floors"] is not None:
                    known = {f["query_id"]: f["floor"] for f in row["floors"]}
                    floors = np.array([known.get(q, -np.inf) for q in query_ids.tolist()])
                found = list(search(row, query_ids, queries, floors, k))
                yield pa.record_batch(
                    {
                        "query_block": pa.array([row["query_block"]] * sum(len(f[1]) for f in found), pa.int64()),
                        "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
                        "vec_id": np.concatenate([f[1] for f in found]),
                        "score": np.concatenate([f[2] for f in found]).astype(np.int64),
                    }
                )

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows of ``vectors``.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of whole
    numbers as double); ``is_query`` picks the queries.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller ``vec_id``.
    Scores are exact while they stay below 2 to the power of 53.

    Rows with a null id or vector, or with a null or non-finite component,
    take no part.  A shorter vector counts as filled up with zeros.  Rows
    that share the query's ``vec_id`` are not its candidates.
    """
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & whole)
    rows = rows.select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query"))
    shards = _blocks(rows.select("vec_id", "vector"), SHARD_ROWS)
    queries = _blocks(rows.where("is_query").select("vec_id", "vector").distinct(), QUERY_ROWS)
    queries = queries.select("block", "ids", "kind", "vectors").toDF("query_block", "query_ids", "query_kind", "queries")
    numbers = shards.select("block")
    schema = "query_block long, query_id long, vec_id long, score long"

    # Each block of queries starts on one shard; its k-th scores there are floors for all other shards.
    n_shards = max(1, numbers.count())
    home = F.pmod("query_block", F.lit(n_shards))
    places = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))))
    floors_type = "array<struct<query_id:long,floor:double>>"
    first = places.where(F.col("block") == home).withColumn("floors", F.lit(None).cast(floors_type))
    found = saved(first.hint("merge").join(shards, "block").mapInArrow(_search_pairs(k), schema), "first-scores")
    kth = found.groupBy("query_block", "query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("floor"))
    kth = kth.where(F.col("n") >= k).groupBy("query_block")
    kth = kth.agg(F.collect_list(F.struct("query_id", "floor")).alias("floors"))
    rest = places.where(F.col("block") != home).join(kth, "query_block", "left")
    found = found.union(rest.hint("merge").join(shards, "block").mapInArrow(_search_pairs(k), schema))

    best = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct(-F.col("score"), "vec_id"))).alias("best"))
    best = best.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("place", "hit"))
    hit = best.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.col1")).alias("score"))
    return hit
