"""Reports on the search log and on a build, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from lexigraph.operators import logs
from lexigraph.operators.search import query_terms
from lexigraph.plans import jobs
from lexigraph.plans.catalog import catalog_statistics
from pages_helpers import DUMP_SCHEMA

NOON = dt.datetime(2026, 3, 1, 12)
NEXT_DAY = NOON + dt.timedelta(days=1)

# Made up for the test: (query_id, session_id, issued_at, query, clicked_title), and how each query ended.
LOG = [
    (1, 10, NOON, "tea", "Tea"), (2, 10, NOON, "tea pot", "Pot"), (3, 11, NOON, "Tea pot", "Gone"), (4, 11, NOON, " ", None),
    (5, 11, NEXT_DAY, "zzz, tea zzz,", None), (6, 12, NOON, "ZZZ, tea  zzz,", None), (7, 12, NEXT_DAY, "zzz,", None),
]
STATUS = {1: "ok", 2: "ok", 3: "ok", 4: "empty_query", 5: "unknown_term", 6: "unknown_term", 7: "unknown_term"}
HITS = [(1, 1, "Green tea"), (1, 2, "Tea"), (1, 3, "Tea"), (2, 1, "Pot"), (3, 1, "Pot")]


def tables(spark):
    log = spark.createDataFrame(LOG, "query_id long, session_id long, issued_at timestamp, query string, clicked_title string")
    status = spark.createDataFrame(list(STATUS.items()), "query_id long, status string")
    return log, status, spark.createDataFrame(HITS, "query_id long, position int, title string")


def test_failed_queries_and_unknown_words(spark):
    log, status, _ = tables(spark)
    assert {tuple(r) for r in logs.zero_result_queries(log, status).collect()} == {
        ("", "empty_query", 1, 1, NOON, NOON),
        ("zzz, tea zzz,", "unknown_term", 2, 2, NOON, NEXT_DAY),
        ("zzz,", "unknown_term", 1, 1, NEXT_DAY, NEXT_DAY),
    }
    known = spark.createDataFrame([("tea",), ("pot",)], "term string")
    assert [tuple(r) for r in logs.unknown_query_terms(query_terms(log), known, log).collect()] == [("zzz,", 3, 2)]


def test_clicks_are_found_among_the_hits(spark):
    log, status, hits = tables(spark)
    clicks = logs.click_rank_evaluation(log, hits)
    assert {tuple(r) for r in clicks.collect()} == {(1, "Tea", 2), (2, "Pot", 1), (3, "Gone", None)}
    assert {(str(r.day), r.n_queries, r.n_ok, r.n_clicked, r.mrr) for r in logs.search_quality_daily(log, status, clicks).collect()} == {
        ("2026-03-01", 5, 3, 3, 0.5), ("2026-03-02", 2, 0, 0, None),
    }


def test_statistics_of_the_golden_build(golden_build):
    assert catalog_statistics(golden_build).first().asDict() == {
        "n_docs": 5, "n_tokens": 26, "n_terms": 15, "n_postings": 23, "n_links": 11,
        "n_edges": 6, "n_self_edges": 1, "n_nodes": 5, "n_dangling": 1,
    }


def test_edits_change_the_ranks(spark, tmp_path):
    """A linked to B; the edit makes it link to C, a page that only the edit feed has."""
    def page(title, hour, text):
        stamp = f"2026-03-01T{hour:02d}:00:00Z"
        return f"<page><title>{title}</title><revision><timestamp>{stamp}</timestamp><text>{text}</text></revision></page>"

    dump = [page("A", 1, "[[B]]"), page("B", 1, "")]
    feed = [page("A", 2, "[[C]]"), page("C", 2, "[[A]]"), page("A", 0, "[[B]] too old")]
    spark.createDataFrame([(i, "f", i, x) for i, x in enumerate(dump)], DUMP_SCHEMA).write.parquet(f"{tmp_path}/page_dump.parquet")
    spark.createDataFrame([(i, NOON, x) for i, x in enumerate(feed)], "edit_id long, received_at timestamp, xml string").write.parquet(
        f"{tmp_path}/page_edits.parquet"
    )
    links, ranks = {"A": ["C"], "B": [], "C": ["A"]}, dict.fromkeys("ABC", 1 / 3)
    while True:
        lost = sum(ranks[p] for p in links if not links[p])
        new = {p: 0.05 + 0.85 * lost / 3 + 0.85 * sum(ranks[q] / len(links[q]) for q in links if p in links[q]) for p in links}
        change = sum(abs(new[p] - ranks[p]) for p in links)
        ranks = new
        if change < 0.001:
            break
    found = {r.title: round(r["rank"], 9) for r in jobs.rank_pages_after_edits(spark, str(tmp_path)).collect()}
    assert found == {p: round(rank, 9) for p, rank in ranks.items()}


def test_click_ranks_need_only_the_clicked_queries(spark, tmp_path):
    """Made-up pages and requests: the search for clicked queries gives the ranks that a search for all of them gives."""
    pages = ["<page><title>Tea</title><text>tea pot [[Pot]]</text></page>", "<page><title>Pot</title><text>tea</text></page>"]
    spark.createDataFrame([(i, "f", i, x) for i, x in enumerate(pages)], DUMP_SCHEMA).write.parquet(f"{tmp_path}/page_dump.parquet")
    schema = "query_id long, session_id long, issued_at timestamp, received_at timestamp, client string, query string, clicked_title string"
    rows = [(i, session, at, at, "web", query, clicked) for i, session, at, query, clicked in LOG]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/search_log.parquet")
    folder = str(tmp_path)
    ranks = sorted(tuple(r) for r in jobs.click_rank_evaluation(spark, folder).collect())
    assert [r[:2] for r in ranks] == [(1, "Tea"), (2, "Pot"), (3, "Gone")] and ranks[0][2] in (1, 2)
    assert {r.query for r in jobs.searcher(spark, folder, clicked_only=True).keyed.selectExpr("sig AS query").collect()} == {"tea", "pot tea"}
    everything = jobs.searcher(spark, folder).search()
    assert ranks == sorted(tuple(r) for r in logs.click_rank_evaluation(jobs.search_log_of(spark, folder), everything).collect())
    days = {r.day.day: (r.n_queries, r.n_ok, r.n_clicked) for r in jobs.search_quality_daily(spark, folder).collect()}
    assert days == {1: (5, 3, 3), 2: (2, 0, 0)}
