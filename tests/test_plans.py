"""Plan shapes that must hold at any scale: no cartesian products, pruned scans, partitioned windows."""

from __future__ import annotations

import re

from lexigraph.operators.search import SignatureSearch, bucket_of
from lexigraph.plans.catalog import load_catalog, publish_catalog
from lexigraph.sources.tables import read_search_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _searcher(spark, build, folder, tmp_path):
    root = str(tmp_path / "served")
    publish_catalog(build.catalog, root)
    cat = load_catalog(spark, root)
    queries = read_search_log(spark, folder).select("query_id", "query")
    return SignatureSearch(queries, cat.postings, cat.terms, doc_ranks=cat.doc_ranks, titles=cat.titles, docs=cat.docs)


def test_search_plan_has_no_cartesian_product_and_prunes_postings(spark, golden_build, sf001, tmp_path):
    s = _searcher(spark, golden_build, sf001, tmp_path)
    for frame in (s.search(), s.query_status(), s.for_queries(s.weights)):
        text = _plan(frame)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    scans = [m for m in re.findall(r"ReadSchema: struct<([^>]*)>", _plan(s.probes)) if "term" in m and "doc_id" in m]
    assert scans and all("offsets" not in m for m in scans)


def _buckets_read(df, column: str) -> list[set[int]]:
    """The buckets named in the partition filters of the scans that read ``column``."""
    scans = [part for part in _plan(df).split("FileScan parquet")[1:] if column in part.split("]", 1)[0]]
    named = [re.search(r"PartitionFilters: \[.*?bucket#\d+L? (?:IN \(([\d,]+)\)|= (\d+))", scan) for scan in scans]
    return [set(map(int, (m[1] or m[2]).split(","))) for m in named if m]


def test_one_query_reads_the_buckets_of_its_terms_and_hits(spark, golden_build, tmp_path):
    root = str(tmp_path / "served")
    publish_catalog(golden_build.catalog, root)
    cat = load_catalog(spark, root)
    queries = spark.createDataFrame([(1, "cloud"), (2, "Cloud programming")], "query_id long, query string")
    terms = spark.createDataFrame([("cloud",), ("programming",)], "term string")
    wanted = {r[0] for r in terms.select(bucket_of("term")).collect()}
    s = SignatureSearch(queries, cat.postings, cat.terms, doc_ranks=cat.doc_ranks, titles=cat.titles, docs=cat.docs)
    assert _buckets_read(s.probes, "term#") and all(found == wanted for found in _buckets_read(s.probes, "term#"))
    hits = {r[0] for r in s.top.select(bucket_of("doc_id")).collect()}
    assert _buckets_read(s.snippets, "text#") == [hits]
    b = golden_build
    plain = SignatureSearch(queries, b.postings, b.terms, doc_ranks=b.doc_ranks, titles=b.titles, docs=b.docs)
    assert sorted(map(tuple, s.search().collect())) == sorted(map(tuple, plain.search().collect()))


def test_matches_of_one_term_are_not_stored(spark, golden_build):
    b = golden_build
    s = SignatureSearch(spark.createDataFrame([(1, "cloud")], "query_id long, query string"), b.postings, b.terms)
    assert s.query_status().first().n_matches == 3
    assert s._several_term_cosines.count() == 0 and s.top.count() == 3


def test_counting_matches_sends_neither_scores_nor_weights(spark, golden_build):
    b = golden_build
    queries = spark.createDataFrame([(1, "cloud programming")], "query_id long, query string")
    s = SignatureSearch(queries, b.postings, b.terms, doc_ranks=b.doc_ranks)
    assert s.query_status().first().n_matches == 2
    assert not {"best", "probes"} & set(vars(s)), "the best matches were looked for, although only their number is wanted"
    assert "qterms" not in s._dealt(s._known.select("sig_id", "sig")).columns


def test_search_sends_few_copies_of_its_postings(spark):
    """With many postings to a query, more slices of documents keep the cores busy, not more groups of queries."""
    postings = spark.range(60_000).selectExpr("'tea' AS term", "id AS doc_id", "1.0D AS tf", "array(0) AS offsets")
    terms = spark.createDataFrame([("tea", 60_000, 0.5)], "term string, df long, idf double")
    queries = spark.range(1, 601).selectExpr("id AS query_id", "trim(repeat('tea ', cast(id AS int))) AS query")
    s = SignatureSearch(queries, postings, terms)
    slices, groups = s._layout
    assert groups == 1 and slices == 2
    assert {r.n_matches for r in s.query_status().collect()} == {60_000}


def test_build_plans_have_no_unpartitioned_window(spark, golden_build):
    from lexigraph.operators import graph, index

    b = golden_build
    frames = [
        index.term_stats(b.postings, b.n_docs),
        index.inverted_index(b.postings, b.terms),
        graph.graph_nodes(b.titles, b.edges),
        graph.page_in_links(b.nodes, b.edges),
        b.doc_ranks,
    ]
    for frame in frames:
        text = _plan(frame)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "Exchange SinglePartition" not in text or "HashAggregate(keys=[]" in text
