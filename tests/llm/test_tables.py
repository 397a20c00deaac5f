"""Mixing and vector search against plain Python, and empty tables for every operator."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm import chat_format, graph, main_text, mixing, near_dedup, packing, quality_passages, secret_scan, vector_search
from tripyard.llm.jobs import word_tokenizer
from tripyard.llm.scratch import saved


def test_mix_meets_targets_and_is_the_same_again(spark):
    random = np.random.default_rng(4)
    rows = [(i, "w " * int(random.integers(0, 60)), ["a", "b", "c", None, "d"][int(i**0.5) % 5]) for i in range(900)]
    rows += [(5000, None, "a"), (5001, "x y", "tiny"), (5001, "x y", "tiny")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(documents).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    total = sum(r.size for r in found)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert target <= 2 * sum(r.size for r in own) + 1e-6
        assert abs(sum(r.copies * r.size for r in own) - target) <= 60
    assert sorted(map(str, mixing.mix(documents.repartition(7)).collect())) == sorted(map(str, found))


def test_search_matches_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    vectors = [[float(x) for x in random.integers(-3, 4, 6)] for _ in range(700)]
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [math.nan] * 6), (1003, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = sorted(map(tuple, vector_search.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()))
    wanted = []
    for q in range(0, 700, 50):
        scored = sorted((-int(np.dot(v, vectors[q])), i) for i, v in rows if i != q)[:5]
        wanted += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored)]
    assert found == wanted


def test_several_shards_give_the_same_answer(spark, monkeypatch):
    random = np.random.default_rng(6)
    rows = [(i, [float(x) for x in random.integers(-50, 50, 4)]) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    one = sorted(map(tuple, vector_search.top_k(table, F.col("vec_id") % 7 == 0, 3).collect()))
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    assert sorted(map(tuple, vector_search.top_k(table, F.col("vec_id") % 7 == 0, 3).collect())) == one


def test_empty_tables_give_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    talks = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    for result in (
        near_dedup.near_duplicates(documents),
        near_dedup.drop_near_duplicates(documents),
        secret_scan.redact(documents),
        mixing.mix(documents),
        mixing.repeat_documents(documents),
        quality_passages.keep_good(documents, None, 0.5),
        packing.pack(documents, word_tokenizer()),
        chat_format.read_back(chat_format.format_windows(talks)),
        main_text.extract(pages),
        vector_search.top_k(vectors, F.col("vec_id") % 2 == 0),
    ):
        assert result.count() == 0


@pytest.fixture
def plans(monkeypatch):
    """Plans of all tables that near-duplicate and vector search store on their way."""
    found = []

    def recorded(df, name):
        found.append(plan_of(df))
        return saved(df, name)

    for module in (graph, near_dedup, vector_search):
        monkeypatch.setattr(module, "saved", recorded)
    return found


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def near_copies(spark):
    return spark.createDataFrame([(i, f"one two three four five six seven {i % 3}") for i in range(9)], "doc_id long, text string")


def test_near_duplicates_broadcast_no_table_that_grows_with_the_documents(spark, plans):
    plans.append(plan_of(near_dedup.near_duplicates(near_copies(spark), 3, 50)))
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_vector_search_does_not_broadcast_the_copies_of_its_queries(spark, plans):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(60)], "vec_id long, vector array<double>")
    found = plan_of(vector_search.top_k(rows, F.col("vec_id") % 20 == 0, 2))
    searches = [plan for plan in [*plans, found] if "MapInArrow" in plan]
    assert searches and all("SortMergeJoin" in plan for plan in searches)


def test_dropping_near_duplicates_broadcasts_no_table_that_grows_with_the_documents(spark, plans):
    plans.append(plan_of(near_dedup.drop_near_duplicates(near_copies(spark), 3, 50)))
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
