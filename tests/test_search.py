"""Ranked search: golden answers, statuses, tie order and the batch-equals-single law."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexigraph.operators import search
from lexigraph.operators.corpus import corpus_size
from lexigraph.operators.search import SignatureSearch, query_term_hits, query_terms

QUERY_SCHEMA = "query_id bigint, query string"


def _search(spark, build, queries):
    q = spark.createDataFrame(queries, QUERY_SCHEMA)
    return SignatureSearch(
        q, build.postings, build.terms, doc_ranks=build.doc_ranks, titles=build.titles, docs=build.docs
    )


def test_golden_answers(spark, golden_build):
    s = _search(spark, golden_build, [(1, "cloud programming"), (2, "cloud cloud programming"), (3, "spark")])
    rows = {(r.query_id, r.position): r for r in s.search().collect()}
    assert len(rows) == 6
    assert rows[(1, 1)].doc_id == 1 and rows[(1, 1)].score == pytest.approx(0.780726541, abs=1e-9)
    assert rows[(1, 2)].doc_id == 0 and rows[(1, 2)].score == pytest.approx(0.766641039, abs=1e-9)
    assert rows[(2, 1)].doc_id == 0 and rows[(2, 1)].score == pytest.approx(0.804669086, abs=1e-9)
    assert rows[(2, 2)].doc_id == 1 and rows[(2, 2)].score == pytest.approx(0.690385243, abs=1e-9)
    assert rows[(3, 1)].doc_id == 1 and rows[(3, 1)].score == pytest.approx(0.800249792, abs=1e-9)
    assert rows[(3, 2)].doc_id == 4 and rows[(3, 2)].score == pytest.approx(0.713129276, abs=1e-9)
    assert rows[(1, 2)].title == "Apple"
    cos = {(r.query_id, r.doc_id): r.cosine for r in s.for_queries(s.cosines).collect()}
    assert cos[(1, 1)] == pytest.approx(0.972109642, abs=1e-9) and cos[(1, 0)] == pytest.approx(0.945674218, abs=1e-9)
    assert cos[(2, 1)] == pytest.approx(0.843050643, abs=1e-9) and cos[(3, 4)] == 1.0


def test_golden_snippets(spark, golden_build):
    s = _search(spark, golden_build, [(1, "cloud programming"), (3, "spark")])
    offs = {}
    for r in s.for_queries(s.snippet_offsets).collect():
        offs.setdefault((r.query_id, r.doc_id), []).append((r.snippet_no, r.offset))
    assert [o for _, o in sorted(offs[(1, 1)])] == [6, 18, 0]
    assert [o for _, o in sorted(offs[(1, 0)])] == [12, 0, 6]
    hits = {(r.query_id, r.doc_id): r.snippets for r in s.search().collect()}
    assert hits[(1, 0)] == ["Cloud cloud programming. [[banan", "Cloud cloud programm", "Cloud cloud programming. ["]
    assert hits[(1, 1)][1] == "cloud programming programming & spark "
    assert hits[(3, 4)] == ["le]] too]] [[Date]] spar"]


def test_statuses(spark, golden_build):
    s = _search(spark, golden_build, [
        (1, "cloud zzz"), (2, "caf spark"), (3, "   "), (4, None), (5, "cloud,"), (6, "CLOUD  Programming"),
    ])
    got = {r.query_id: (r.status, r.n_matches) for r in s.query_status().collect()}
    assert got == {
        1: ("unknown_term", 0), 2: ("no_common_doc", 0), 3: ("empty_query", 0), 4: ("empty_query", 0),
        5: ("unknown_term", 0), 6: ("ok", 2),
    }
    assert s.search().filter(F.col("query_id").isin(1, 2, 3, 4, 5)).count() == 0


def test_query_terms_ignore_case_and_spacing(spark):
    q = spark.createDataFrame([(1, " The\tthe  AND, "), (2, None), (3, "")], QUERY_SCHEMA)
    got = sorted((r.query_id, r.term, r.qtf) for r in query_terms(q).collect())
    assert got == [(1, "and,", 1), (1, "the", 2)]


def test_batch_equals_single_queries(spark, golden_build):
    queries = [(1, "cloud programming"), (2, "spark"), (3, "programming cloud"), (4, "cloud")]
    batch = sorted(tuple(r) for r in _search(spark, golden_build, queries).search().collect())
    single = []
    for q in queries:
        single += [tuple(r) for r in _search(spark, golden_build, [q]).search().collect()]
    assert batch == sorted(single)


def test_common_terms_score_by_rank_and_ties_by_id(spark):
    from pages_helpers import make_dump
    from lexigraph.plans.catalog import build_catalog

    dump = make_dump(spark, [
        "<page><title>p</title><text>a b</text></page>",
        "<page><title>q</title><text>a b</text></page>",
        "<page><title>r</title><text>a</text></page>",
    ])
    b = build_catalog(dump)
    s = _search(spark, b, [(1, "a"), (2, "a b")])
    scored = {(r.query_id, r.doc_id): (r.cosine, r.rank, r.score) for r in s.for_queries(s.scored).collect()}
    cos, rank, score = scored[(1, 0)]
    assert cos == 0.0 and score == pytest.approx(0.3 * rank)
    top = [(r.position, r.doc_id) for r in s.for_queries(s.top).filter(F.col("query_id") == 2).orderBy("position").collect()]
    assert top == [(1, 0), (2, 1)]


def test_missing_rank_counts_zero(spark, golden_build):
    b = golden_build
    q = spark.createDataFrame([(1, "spark")], QUERY_SCHEMA)
    ranks = b.doc_ranks.filter(F.col("doc_id") != 4)
    s = SignatureSearch(q, b.postings, b.terms, doc_ranks=ranks, titles=b.titles, docs=b.docs)
    got = {r.doc_id: (r.rank, r.score) for r in s.for_queries(s.scored).collect()}
    assert got[4] == (0.0, pytest.approx(0.7))


def test_publish_switches_whole_catalog(spark, golden_build, tmp_path):
    from lexigraph.plans.catalog import load_catalog, publish_catalog
    from lexigraph.storage import current_version

    root = str(tmp_path / "served")
    first = publish_catalog(golden_build.catalog, root)
    second = publish_catalog(golden_build.catalog, root)
    assert first != second and current_version(spark, root) == second
    cat = load_catalog(spark, root)
    assert cat.postings.count() == 23 and cat.doc_ranks.count() == 5
    assert [r.doc_id for r in cat.doc_ranks.collect()] == [0, 1, 2, 3, 4]


def test_term_hits_and_weights_by_hand(spark, golden_build):
    queries = spark.createDataFrame([(1, "spark spark programming"), (2, "nowhere9")], "query_id long, query string")
    b = golden_build
    hits = {(r.term, r.doc_id): r for r in query_term_hits(query_terms(queries), b.postings, b.terms).collect()}
    assert set(hits) == {("spark", 1), ("spark", 4), ("programming", 0), ("programming", 1)}
    idf = math.log10(5 / 2)
    lengths = {i: len(re.findall("[a-zA-Z]+", t)) for i, t in b.docs.collect()}
    assert hits["spark", 1].qtf == 2 and hits["programming", 1].tf == 2 / lengths[1]
    s = SignatureSearch(queries, b.postings, b.terms)
    weights = {(r.term, r.doc_id): (r.q_weight, r.d_weight) for r in s.for_queries(s.weights).collect()}
    assert weights == {
        ("spark", 1): pytest.approx((2 * idf, idf / lengths[1])),
        ("programming", 1): pytest.approx((idf, 2 * idf / lengths[1])),
    }
    assert corpus_size(b.pages).first().n_docs == 5


def test_slices_and_groups_give_the_answers_of_a_plain_search(spark, monkeypatch):
    """Documents in several slices and queries in several groups, compared with a plain loop over made-up texts."""
    monkeypatch.setattr(search, "SLICE_POSTINGS", 150)
    monkeypatch.setattr(search, "GROUP_QUERIES", 10)
    rng = random.Random(5)
    texts = {i: [rng.choice("aaaabbbccdefgh") for _ in range(rng.randint(1, 9))] for i in range(70)}
    ranks = {i: rng.choice([0.1, 0.2, 0.3]) for i in range(0, 70, 2)}
    queries = {i: [rng.choice("aabbcdefgh") for _ in range(rng.randint(1, 4))] for i in range(50)}
    df = {t: sum(t in words for words in texts.values()) for t in "abcdefgh"}
    idf = {t: math.log10(70 / n) for t, n in df.items()}
    postings = spark.createDataFrame(
        [(t, i, words.count(t) / len(words), [0]) for i, words in texts.items() for t in set(words)],
        "term string, doc_id long, tf double, offsets array<int>",
    )
    terms = spark.createDataFrame([(t, df[t], idf[t]) for t in df], "term string, df long, idf double")
    asked = spark.createDataFrame([(i, " ".join(q)) for i, q in queries.items()], QUERY_SCHEMA)
    s = SignatureSearch(asked, postings, terms, doc_ranks=spark.createDataFrame(list(ranks.items()), "doc_id long, rank double"))

    scores = {}
    for i, q in queries.items():
        for d, words in texts.items():
            if set(q) <= set(words):
                pairs = [(q.count(t) * idf[t], words.count(t) / len(words) * idf[t]) for t in set(q)]
                lengths = math.hypot(*(x for x, _ in pairs)) * math.hypot(*(y for _, y in pairs))
                scores[i, d] = 0.7 * sum(x * y for x, y in pairs) / lengths + 0.3 * ranks.get(d, 0)
    assert s._layout[0] > 1 and s._layout[1] > 1
    assert {(r.query_id, r.doc_id): r.score for r in s.matches().collect()} == pytest.approx(scores)
    matched = Counter(i for i, _ in scores)
    assert {r.query_id: r.n_matches for r in s.query_status().collect()} == {i: matched[i] for i in queries}
    best = {}
    for (i, d), score in sorted(scores.items(), key=lambda x: (x[0][0], -round(x[1], 9), x[0][1])):
        best.setdefault(i, []).append(d)
    found = {}
    for r in s.for_queries(s.top).orderBy("query_id", "position").collect():
        found.setdefault(r.query_id, []).append(r.doc_id)
    assert found == {i: docs[:10] for i, docs in best.items()}


def test_matches_are_neither_shuffled_nor_joined(spark, golden_build):
    s = _search(spark, golden_build, [(1, "cloud programming"), (2, "spark")])
    for frame in (s.matches(), s.match_weights()):
        after_matching = frame._jdf.queryExecution().executedPlan().toString().split("MapInArrow", 1)[0]
        assert "Exchange" not in after_matching and "Join" not in after_matching
