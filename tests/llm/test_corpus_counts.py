"""License notices, token alignment and whitening against plain Python on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm import jobs, license_scan, token_alignment, tree_sum, whitening
from tripyard.llm.pair_hash import PairHash
from tripyard.llm.spectral import leading_eigenvectors

MIT = license_scan.NOTICES[1][1]
# Made up for the test: license lines between other words, in odd spellings and places.
LICENSED = [
    (1, "Released under the MIT License."),
    (2, "one two MIT  license, then an Apache\nLicense and the GNU general public license! mit-license"),
    (3, "Plain words about a river.\n\n" + MIT.upper().replace(" ", "\n ") + "\n\nMore words."),
    (4, MIT.replace("sublicense", "lend").replace("free of charge", "free")),
    (5, MIT[: len(MIT) // 2]),
    (6, "permitlicense mit_licenses mitlicense smit license"),
    (7, "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."),
    (8, None), (8, ""), (9, " .,;\n"), (None, "mit license"), (10, "é mit license é"), (1, "Released under the MIT License."),
    (11, "word " * 30000 + "mit license " + "word " * 30000),
]


def license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_license_notices_and_names(spark):
    table = spark.createDataFrame([(i, t, "own") for i, t in LICENSED], "doc_id long, text string, notices string")
    found = license_scan.scan(table).collect()
    wanted = []
    for doc_id, text in LICENSED:
        words, places, named = license_words(text), [], set()
        for phrase, label in license_scan.PHRASES:
            parts = phrase.split()
            at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
            places += at
            named |= {label} if at else set()
        notices = Counter()
        for block in re.split(license_scan.SENTENCE_END, (text or "").lower()):
            for label, notice in license_scan.NOTICES:
                own = set(license_words(notice))
                if len(own & set(license_words(block))) >= math.ceil(license_scan.CONTAINED * len(own)):
                    notices[label] += 1
        ends = (min(places), max(places)) if places else (None, None)
        wanted.append((str(doc_id), len(words), len(places), *ends, sorted(named), sorted(notices.items())))
    got = [
        (str(r.doc_id), r.n_words, r.n_places, r.first_place, r.last_place, r.named, sorted(Counter(n.label for n in r.notices).items()))
        for r in found
    ]
    assert sorted(map(str, got)) == sorted(map(str, wanted))
    assert sum(len(r.notices) for r in found) >= 6


@pytest.fixture(scope="module")
def tokenizers():
    return jobs.alignment_tokenizers()


# Made up for the test: odd spaces, names of special tokens, characters of several bytes.
ODD_TEXTS = [
    "The river runs under the old bridge, the old stone bridge.", "the the the", "", None, " ", "  two  spaces ", "line\n\n end \n",
    "<s> and <|endoftext|> are plain text", "日本語 とé ü 😀😀", "a ▁ b", "  x 　 y", "x" * 3000, "The river runs", "tab\t ", "a\x00b",
]


def test_alignment_equals_whole_texts_token_by_token(spark, tokenizers):
    texts = ODD_TEXTS + ["the old stone bridge " * 500]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    found = {r.doc_id: r for r in token_alignment.align(table.repartition(3), tokenizers).collect()}
    known, counts, aligned = token_alignment.vocabularies(tokenizers), Counter(), {}
    for doc_id, text in enumerate(texts):
        raw = (" " + (text or "")).encode()
        a = known.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = known.b.encode(text) if text else []
        if b"".join(known.a_bytes[i] for i in a) != raw or b"".join(known.b_bytes[i] for i in b) != raw:
            a, b = [], []
        a_ends = dict(zip(np.cumsum([len(known.a_bytes[i]) for i in a]).tolist(), range(len(a))))
        b_ends = dict(zip(np.cumsum([len(known.b_bytes[i]) for i in b]).tolist(), range(len(b))))
        both, groups, links, last = sorted(a_ends.keys() & b_ends.keys()), [], [], (0, 0)
        for end in both:
            now = a_ends[end] + 1, b_ends[end] + 1
            groups.append("|".join(",".join(map(str, ids[lo:hi])) for ids, lo, hi in zip((a, b), last, now)))
            links.append((a[now[0] - 1], b[now[1] - 1]))
            last = now
        counts.update(links)
        aligned[doc_id] = len(a), len(b), links, ";".join(groups)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for doc_id, (n_a, n_b, links, groups) in aligned.items():
        r = found[doc_id]
        n_best, count_sum = sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        assert tuple(r)[1:] == (n_a, n_b, len(links), len(links), n_best, count_sum, groups), doc_id
    assert found[9].n_a == 0 and found[7].n_a > 0


def test_alignment_cuts_each_text_once(spark, tokenizers):
    read = spark.sparkContext.accumulator(0)

    def text(i: int) -> str:
        read.add(1)
        return f"the old stone bridge {i}"

    table = spark.range(20).select(F.col("id").alias("doc_id"), F.udf(text, "string")("id").alias("text"))
    assert len(token_alignment.align(table, tokenizers).collect()) == 20
    assert read.value == 20


def test_forgetting_units_changes_nothing(tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED_UNITS", 6)
    texts = [t for t in ODD_TEXTS if t] * 3
    pairs = PairHash(token_alignment.vocabularies(tokenizers).linkable())

    def total(forget: bool) -> np.ndarray:
        units, out = token_alignment.Units(token_alignment.vocabularies(tokenizers)), np.zeros(len(pairs.keys), np.int64)
        units.pairs = pairs
        for text in texts:
            units.of_texts([text])
            if forget:
                units.add_links(out)
                units.forget()
                assert len(units.place) == len(units.groups) == len(units.n_a) <= 3
        units.add_links(out)
        return out

    assert total(True).sum() > 0 and (total(True) == total(False)).all()


def test_perfect_hash_has_no_gaps_and_knows_its_keys():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 5000).astype(np.uint64)
    pairs = PairHash(np.append(keys, keys))
    assert sorted(pairs.numbers(keys).tolist()) == list(range(5000))
    assert (pairs.keys[pairs.numbers(keys)] == keys).all()
    assert (pairs.numbers(keys + np.uint64(1 << 62)) == -1).all()
    assert PairHash(keys[:0]).numbers(keys).max() == -1


def test_tree_sum_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(tree_sum, "FAN_IN", 3)
    rows = [(np.array([i, i * i, 1 << 40]).tobytes(),) for i in range(25)]
    found = tree_sum.tree_sum(spark.createDataFrame(rows, "vector binary").repartition(7), "int64")
    assert found.tolist() == [300, 4900, 25 << 40]
    assert tree_sum.tree_sum(spark.createDataFrame([], "vector binary"), "int64") is None


@pytest.mark.parametrize("spectrum", [range(30), [5, 5, 5, 3, 3, 1, 0, 0], [1] * 6, [0] * 4, [2], [10.0**-i for i in range(15)]])
def test_eigenvectors_of_any_spectrum(spectrum):
    n = len(spectrum)
    q = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = q * np.array(spectrum, float) @ q.T
    values, vectors = leading_eigenvectors((matrix + matrix.T) / 2, 8)
    assert values == pytest.approx(sorted(spectrum, reverse=True)[:8], abs=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(min(n, 8))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12


def test_whitening_equals_a_full_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(400, 12)) * np.linspace(0.2, 2, 12)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(400, vectors[7].tolist(), 1)]
    odd = [None, [], [1.0] * 11, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1e30] * 12]
    table = spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, vector array<double>, n int")
    found = whitening.whiten(table.repartition(5)).orderBy("vec_id", "component").collect()
    x = np.floor(1024 * np.array([v for _, v, _ in sorted(rows)])).astype(np.int64) + 100_000
    n, apart = len(x), len(x) * x - x.sum(axis=0)
    values, basis = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    wanted = (apart / n @ basis / np.sqrt(values))[:, ::-1][:, :8]
    got = np.array([r.whitened for r in found]).reshape(n, 8)
    assert np.abs(got * np.sign((got * wanted).sum(axis=0)) - wanted).max() < 1e-9
    assert [r.deviation for r in found[::8]] == (apart**2).sum(axis=1).tolist()
    assert [r.explained for r in found[:8]] == pytest.approx((values[::-1] / values.sum())[:8])
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_vectors_without_spread_and_without_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, vector array<float>")
    found = whitening.whiten(same).collect()
    assert len(found) == 4 and {(r.whitened, r.explained, r.identity_error, r.deviation) for r in found} == {(None, None, None, 0)}
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(5)], "vec_id long, vector array<float>")
    found = whitening.whiten(line).collect()
    assert [r.whitened is None for r in found] == [False, True, True] * 5 and found[0].identity_error < 1e-9
    assert whitening.whiten(same.limit(0)).collect() == []


def test_empty_documents(spark, tokenizers):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.scan(documents).collect() == []
    assert token_alignment.align(documents, tokenizers).collect() == []
