"""Links, edges, nodes and PageRank."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pages_helpers import make_dump
from lexigraph.operators import graph
from lexigraph.plans.catalog import build_catalog

GOLDEN_RANKS = {0: 0.348896955, 1: 0.334165974, 2: 0.192208414, 3: 0.080964406, 4: 0.043764252}


def test_golden_links_and_edges(golden_build):
    assert golden_build.links.count() == 11
    edges = sorted((r.src, r.dst) for r in golden_build.edges.collect())
    assert edges == [
        ("Apple", "Banana"), ("Apple", "Cherry"), ("Banana", "Apple"), ("Banana", "Banana"),
        ("Cherry", "Apple"), ("Elder", "Date"),
    ]
    dsts = {(r.doc_id, r.link_no): r.dst for r in golden_build.links.collect()}
    assert dsts[(2, 2)] == "" and dsts[(2, 3)] == " Banana" and dsts[(4, 1)] == "File:x"


def test_golden_pagerank(golden_build):
    assert golden_build.pagerank.rounds == 16
    ranks = {r.doc_id: r.rank for r in golden_build.doc_ranks.collect()}
    for doc, want in GOLDEN_RANKS.items():
        assert ranks[doc] == pytest.approx(want, abs=1e-9)


def test_link_quirks(spark):
    pages = spark.createDataFrame(
        [(1, "T", "[[#]] [[#top]] [[a]b]] [[x|y]] [[ b]] [[c#d|e]] [[[z]]")], "doc_id bigint, title string, all_text string"
    )
    got = [(r.link_no, r.dst) for r in graph.extract_links(pages).orderBy("link_no").collect()]
    # "[[a]b]]" is no link: the bracket pair never closes before the next "]".
    assert got == [(2, ""), (3, "X"), (4, " b"), (5, "C"), (6, "[z")]


def test_shared_titles_share_one_node(spark):
    dump = make_dump(spark, [
        "<page><title>A</title><text>[[B]]</text></page>",
        "<page><title>a</title><text></text></page>",
        "<page><title>B</title><text>[[A]]</text></page>",
    ])
    b = build_catalog(dump)
    assert b.nodes.count() == 2 and b.n_docs == 3 and b.pagerank.rounds == 1
    ranks = [r.rank for r in b.doc_ranks.collect()]
    assert len(ranks) == 3 and all(r == pytest.approx(1 / 3) for r in ranks)
    assert b.pagerank.trace[-1]["rank_sum"] == pytest.approx(2 / 3)


def test_links_into_empty_title_are_dropped(spark):
    dump = make_dump(spark, [
        "<page><title> </title><text>[[B]]</text></page>",
        "<page><title>B</title><text>[[#top]]</text></page>",
    ])
    b = build_catalog(dump)
    assert sorted((r.src, r.dst) for r in b.edges.collect()) == [("", "B")]
    assert {r.node for r in b.nodes.collect()} == {"", "B"}


def test_one_round_cap_equals_single_step(golden_build):
    b = golden_build
    step = {r.node: r.rank for r in graph.pagerank_step(b.edges, b.nodes, b.n_docs).collect()}
    capped = graph.pagerank(b.edges, b.nodes, b.n_docs, max_iter=1)
    assert capped.rounds == 1
    assert {r.node: r.rank for r in capped.ranks.collect()} == pytest.approx(step)
    contrib = {r.node: r.contribution for r in graph.rank_contributions(b.edges, b.nodes, b.n_docs).collect()}
    assert sum(contrib.values()) == pytest.approx(0.2 * 4)


def test_resume_after_stop_gives_same_ranks(golden_build, tmp_path):
    b = golden_build
    state = str(tmp_path / "pr-state")
    first = graph.pagerank(b.edges, b.nodes, b.n_docs, state_dir=state, stop_after=5)
    assert first.rounds == 5
    resumed = graph.pagerank(b.edges, b.nodes, b.n_docs, state_dir=state)
    assert resumed.rounds == 16
    fresh = {r.node: r.rank for r in b.pagerank.ranks.collect()}
    assert {r.node: r.rank for r in resumed.ranks.collect()} == pytest.approx(fresh, abs=1e-15)


def test_in_links_wanted_and_orphans(golden_build):
    b = golden_build
    inl = {r.node: (r.in_degree, r.has_self_link) for r in graph.page_in_links(b.nodes, b.edges).collect()}
    assert inl["Banana"] == (1, True) and inl["Elder"] == (0, False)
    wanted = {r.target: (r.n_links, r.n_source_docs) for r in graph.wanted_pages(b.links, b.titles).collect()}
    assert wanted == {"Nowhere": (1, 1), " Banana": (1, 1), "File:x": (1, 1)}
    orphans = sorted(r.doc_id for r in graph.orphan_pages(b.pages, graph.page_in_links(b.nodes, b.edges)).collect())
    assert orphans == [4]


def test_node_targets_sorted(golden_build):
    rows = {r.node: (r.out_degree, r.targets) for r in golden_build.nodes.collect()}
    assert rows["Apple"] == (2, ["Banana", "Cherry"]) and rows["Date"] == (0, [])
    assert golden_build.nodes.filter(F.col("out_degree") == 0).count() == 1


def test_dangling_mass_and_delta(spark, golden_build):
    b = golden_build
    uniform = b.nodes.select("node", (F.lit(1.0) / 5).alias("rank"))
    assert graph.dangling_mass(b.nodes, uniform).first().mass == pytest.approx(0.2)
    step = graph.pagerank_step(b.edges, b.nodes, b.n_docs)
    assert graph.rank_delta(uniform, step).first().l1 == pytest.approx(b.pagerank.trace[0]["l1_delta"])
