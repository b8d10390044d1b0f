"""One job per named query: each is a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``. Jobs over the page dump
share one build per session and state of the input files (parse once, index once, rank
once), staged under the session's checkpoint folder; the other jobs read their tables
directly. Every job returns a DataFrame with the query's documented columns.

What a job writes for others stands at a fixed place, ``storage.place(spark, folder,
name)``, and a new run replaces it as a whole.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import (
    corpus, edits, facets, graph, index, learning, logs, mentions, phrases, rank_updates, redirects, related,
    sessions, sketches, suggest,
)
from lexigraph.operators.search import SignatureSearch, query_term_hits, query_terms
from lexigraph.functions.text import collapse_whitespace
from lexigraph.plans.catalog import (
    Catalog,
    build_catalog,
    build_from_pages,
    catalog_changes,
    catalog_of_exports,
    catalog_statistics,
    load_catalog,
    publish_catalog,
    stage,
)
from lexigraph.session import work_dir
from lexigraph.storage import current_version, input_digest, next_version, place, replace_table
from lexigraph.sources import legacy
from lexigraph.sources.dump_files import read_dump_files
from lexigraph.sources.tables import (
    read_documents,
    read_legacy_exports,
    read_page_dump,
    read_page_edits,
    read_search_log,
)

_BUILDS: dict[tuple, "DumpBuild"] = {}
_PARSED: dict[tuple, DataFrame] = {}
_CATALOGS: dict[tuple, Catalog] = {}
_SEARCHERS: dict[tuple, SignatureSearch] = {}


def _key(spark: SparkSession, folder: str, *tables: str) -> tuple[str, str, str]:
    """Tells apart sessions, folders and states of the named input tables."""
    return (spark.sparkContext.applicationId, folder.rstrip("/"), input_digest(spark, folder, *tables))


def parsed_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The dump with each line's parsed fields, staged once per session and input."""
    key = _key(spark, folder, "page_dump")
    if key not in _PARSED:
        parsed = corpus.parse_lines(corpus.spread(read_page_dump(spark, folder)))
        _PARSED[key] = stage(parsed.drop("xml"), work_dir(spark, "parsed-dump"))
    return _PARSED[key]


class DumpBuild:
    """The build of a folder's page dump, computed piece by piece as jobs ask for it.

    Each piece (clean pages, postings, links and edges, PageRank) is staged
    once and shared by later jobs of the same session; a job asking for the
    corpus size never tokenises or ranks anything.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.base = work_dir(spark, "dump-build")

    @cached_property
    def pages(self) -> DataFrame:
        return stage(corpus.preprocess(parsed_dump(self.spark, self.folder), parsed=True), f"{self.base}/pages")

    @cached_property
    def n_docs(self) -> int:
        return self.pages.count()

    @cached_property
    def postings(self) -> DataFrame:
        return stage(index.postings(self.pages), f"{self.base}/postings")

    @cached_property
    def terms(self) -> DataFrame:
        return index.term_stats(self.postings, self.n_docs)

    @property
    def titles(self) -> DataFrame:
        return corpus.title_dictionary(self.pages)

    @property
    def docs(self) -> DataFrame:
        return corpus.document_store(self.pages)

    @cached_property
    def links(self) -> DataFrame:
        return stage(graph.extract_links(self.pages), f"{self.base}/links")

    @cached_property
    def edges(self) -> DataFrame:
        return stage(graph.link_edges(self.links, self.titles), f"{self.base}/edges")

    @cached_property
    def nodes(self) -> DataFrame:
        return graph.graph_nodes(self.titles, self.edges)

    @cached_property
    def pagerank(self) -> graph.PageRankResult:
        return graph.pagerank(
            self.edges, self.nodes.select("node", "out_degree"), self.n_docs,
            state_dir=place(self.spark, self.folder, "pagerank-rounds"),
        )

    @property
    def doc_ranks(self) -> DataFrame:
        return graph.rank_table(self.pagerank.ranks, self.titles)

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.docs, self.titles, self.postings, self.terms, self.doc_ranks)


def dump_build(spark: SparkSession, folder: str) -> DumpBuild:
    """The shared, piece-by-piece build of the folder's page dump (one per session and input)."""
    key = _key(spark, folder, "page_dump")
    if key not in _BUILDS:
        _BUILDS[key] = DumpBuild(spark, folder)
    return _BUILDS[key]


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return dump_build(spark, folder).pages


def search_log_of(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's search log with one row per query_id, written once per session and input."""
    key = (*_key(spark, folder, "search_log"), "search-log")
    if key not in _PARSED:
        log = logs.dedup_search_log(read_search_log(spark, folder))
        _PARSED[key] = replace_table(log, place(spark, folder, "search-log"))
    return _PARSED[key]


def served_catalog(spark: SparkSession, folder: str) -> Catalog:
    """The folder's catalog as published and loaded back, once per session and input."""
    key = (*_key(spark, folder, "page_dump"), "served")
    if key not in _CATALOGS:
        root = place(spark, folder, "catalog")
        publish_catalog(dump_build(spark, folder).catalog, root)
        _CATALOGS[key] = load_catalog(spark, root)
    return _CATALOGS[key]


def searcher(spark: SparkSession, folder: str, clicked_only: bool = False) -> SignatureSearch:
    """Search of the folder's deduplicated log, or of its clicked queries, against its served catalog; shared by all search jobs."""
    key = (*_key(spark, folder, "page_dump", "search_log"), "clicked" if clicked_only else "searcher")
    if key not in _SEARCHERS:
        cat, log = served_catalog(spark, folder), search_log_of(spark, folder)
        _SEARCHERS[key] = SignatureSearch(
            (log.filter(F.col("clicked_title").isNotNull()) if clicked_only else log).select("query_id", "query"), cat.postings, cat.terms,
            doc_ranks=cat.doc_ranks, titles=cat.titles, docs=cat.docs,
        )
    return _SEARCHERS[key]


# -- corpus ------------------------------------------------------------------


def land_dump_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load the text files of a dump under ``path`` into the page table at ``root``, replacing what it held."""
    return replace_table(read_dump_files(spark, path), root)


def parse_pages(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.parse_pages(parsed_dump(spark, folder), parsed=True)


def preprocess_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Write the document store, the title dictionary and the quarantine; return the clean pages."""
    pages = _pages(spark, folder)
    with next_version(spark, place(spark, folder, "preprocessed")) as out:
        corpus.document_store(pages).write.parquet(f"{out}/documents")
        corpus.title_dictionary(pages).write.parquet(f"{out}/titles")
        corpus.malformed_lines(parsed_dump(spark, folder), parsed=True).write.parquet(f"{out}/quarantine")
    return pages.select("doc_id", "title", "text")


def validate_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.malformed_lines(parsed_dump(spark, folder), parsed=True).select(
        "line_id", "file_name", "line_no", "reason"
    )


def assign_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    pages = corpus.clean_pages(corpus.parse_pages(parsed_dump(spark, folder), parsed=True))
    return corpus.assign_doc_ids(pages).select("doc_id", "title", "text")


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.corpus_size(_pages(spark, folder))


def title_to_ids(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.title_to_ids(_pages(spark, folder))


def duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.duplicate_pages(_pages(spark, folder))


# -- index -------------------------------------------------------------------


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return index.tokenize(dump_build(spark, folder).postings)


def doc_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return index.doc_lengths(_pages(spark, folder))


def postings(spark: SparkSession, folder: str) -> DataFrame:
    return dump_build(spark, folder).postings


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dump_build(spark, folder).terms


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    b = dump_build(spark, folder)
    nested = index.inverted_index(b.postings, b.terms)
    return replace_table(nested, place(spark, folder, "inverted-index"))


def postings_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = corpus.spread(read_documents(spark, folder)).select(
        "doc_id", collapse_whitespace(F.coalesce(F.col("text"), F.lit(""))).alias("text")
    )
    return index.postings(docs)


# -- graph -------------------------------------------------------------------


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return dump_build(spark, folder).links


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    return dump_build(spark, folder).edges


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return dump_build(spark, folder).nodes


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    b = dump_build(spark, folder)
    return graph.rank_contributions(b.edges, b.nodes, b.n_docs)


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    b = dump_build(spark, folder)
    return graph.pagerank_step(b.edges, b.nodes.select("node", "out_degree"), b.n_docs)


def pagerank_trace(spark: SparkSession, folder: str) -> DataFrame:
    return dump_build(spark, folder).pagerank.trace_frame(spark)


def rank_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rank table best first (then by doc_id) with a report of rounds run and the last delta."""
    b = dump_build(spark, folder)
    with next_version(spark, place(spark, folder, "rank-table")) as out:
        b.doc_ranks.orderBy(F.desc("rank"), F.asc("doc_id")).write.parquet(f"{out}/ranks")
        report = [(b.pagerank.rounds, b.pagerank.last_delta, b.pagerank.state_dir)]
        spark.createDataFrame(report, "rounds int, last_delta double, state_dir string").write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/ranks")


def page_in_links(spark: SparkSession, folder: str) -> DataFrame:
    b = dump_build(spark, folder)
    return graph.page_in_links(b.nodes, b.edges)


def top_ranked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred highest-ranked titles of the dump with their in-degree."""
    b = dump_build(spark, folder)
    return graph.top_pages(b.doc_ranks, b.titles, page_in_links(spark, folder))


def title_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents and the rank behind every requested title."""
    b = dump_build(spark, folder)
    requests = spark.read.schema("request_id bigint, title string").parquet(f"{folder.rstrip('/')}/title_requests.parquet")
    return graph.look_up_titles(requests, b.titles, b.doc_ranks)


def title_completions(spark: SparkSession, folder: str) -> DataFrame:
    """The best-ranked titles for everything a user may have typed so far."""
    return suggest.title_completions(dump_build(spark, folder).pagerank.ranks.withColumnRenamed("node", "title"))


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Where every redirect page of the dump leads."""
    return redirects.resolve_redirects(_pages(spark, folder))


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For every page, the ten pages most often linked together with it."""
    return related.related_pages(dump_build(spark, folder).edges)


def suggest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Where a page names another page without linking to it."""
    b = dump_build(spark, folder)
    return mentions.suggest_links(b.docs, b.titles, b.links)


def wanted_pages(spark: SparkSession, folder: str) -> DataFrame:
    b = dump_build(spark, folder)
    return graph.wanted_pages(b.links, b.titles)


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    b = dump_build(spark, folder)
    return graph.orphan_pages(b.pages, graph.page_in_links(b.nodes, b.edges))


def catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_statistics(dump_build(spark, folder))


def build_search_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build every search table from the raw dump in one pass and report its shape."""
    build = build_catalog(corpus.spread(read_page_dump(spark, folder)))
    return catalog_statistics(build)


def publish_search_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the folder's catalog, load it back and report each table's row count."""
    root = place(spark, folder, "catalog")
    publish_catalog(dump_build(spark, folder).catalog, root)
    loaded = load_catalog(spark, root)
    counts = [
        (name, getattr(loaded, name).count())
        for name in ("docs", "titles", "postings", "terms", "doc_ranks")
    ]
    return spark.createDataFrame(counts, "table string, n_rows bigint")


# -- search ------------------------------------------------------------------


def query_terms_of_log(spark: SparkSession, folder: str) -> DataFrame:
    return query_terms(search_log_of(spark, folder))


def query_term_hits_of_log(spark: SparkSession, folder: str) -> DataFrame:
    b = dump_build(spark, folder)
    return query_term_hits(query_terms(search_log_of(spark, folder)), b.postings, b.terms)


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    return searcher(spark, folder).matches().select("query_id", "doc_id")


def query_doc_weights(spark: SparkSession, folder: str) -> DataFrame:
    return searcher(spark, folder).match_weights()


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    return searcher(spark, folder).matches().select("query_id", "doc_id", "cosine")


def scored_matches(spark: SparkSession, folder: str) -> DataFrame:
    return searcher(spark, folder).matches()


def top_hits(spark: SparkSession, folder: str) -> DataFrame:
    s = searcher(spark, folder)
    return s.for_queries(s.top)


def snippet_offsets(spark: SparkSession, folder: str) -> DataFrame:
    s = searcher(spark, folder)
    return s.for_queries(s.snippet_offsets)


def snippets(spark: SparkSession, folder: str) -> DataFrame:
    s = searcher(spark, folder)
    return s.for_queries(s.snippets)


def search_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged query against the catalog as published and loaded back."""
    return searcher(spark, folder).search()


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged query as a phrase: the best pages that hold its words side by side and in order."""
    b, log = dump_build(spark, folder), logs.with_normalized(search_log_of(spark, folder))
    asked = log.select("query_id", F.col("normalized_query").alias("phrase"))
    places = stage(phrases.word_places(b.docs), work_dir(spark, "word-places"))
    hits = phrases.phrase_hits(asked.select("phrase").distinct(), searcher(spark, folder), places)
    return asked.join(hits.join(b.titles, "doc_id"), "phrase").select(
        "query_id", "position", "doc_id", "title", "score", "n_occurrences", "first_offset"
    )


def search_facets(spark: SparkSession, folder: str) -> DataFrame:
    """The categories that most matches of each different query belong to."""
    queries = logs.with_normalized(search_log_of(spark, folder)).select("normalized_query").distinct()
    return facets.search_facets(queries, searcher(spark, folder), dump_build(spark, folder).links)


def query_status(spark: SparkSession, folder: str) -> DataFrame:
    return searcher(spark, folder).query_status()


# -- search-log analytics ----------------------------------------------------


def dedup_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated log and return it as written."""
    return search_log_of(spark, folder)


def popular_queries(spark: SparkSession, folder: str) -> DataFrame:
    return logs.popular_queries(search_log_of(spark, folder))


def session_activity(spark: SparkSession, folder: str) -> DataFrame:
    return logs.session_activity(search_log_of(spark, folder))


def zero_result_queries(spark: SparkSession, folder: str) -> DataFrame:
    return logs.zero_result_queries(search_log_of(spark, folder), searcher(spark, folder).query_status())


def correct_failed_queries(spark: SparkSession, folder: str) -> DataFrame:
    """A corrected wording for every query that failed on an unknown word, and how many pages it finds."""
    b = dump_build(spark, folder)
    failed = zero_result_queries(spark, folder).filter(F.col("status") == "unknown_term")
    failed = stage(failed.select("normalized_query", "n_requests"), work_dir(spark, "failed-queries"))
    corrected = stage(suggest.corrected_queries(failed, b.terms), work_dir(spark, "corrected-queries"))
    cat = served_catalog(spark, folder)
    found = SignatureSearch(
        corrected, cat.postings, cat.terms, id_col="normalized_query", query_col="corrected_query"
    ).query_status()
    return failed.join(corrected, "normalized_query").join(found, "normalized_query").select(
        "normalized_query", "n_requests", "corrected_query", "n_matches"
    )


def unknown_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    log = search_log_of(spark, folder)
    return logs.unknown_query_terms(query_terms(log), dump_build(spark, folder).terms, log)


def click_rank_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return logs.click_rank_evaluation(search_log_of(spark, folder), searcher(spark, folder, clicked_only=True).search())


def search_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    log = search_log_of(spark, folder)
    s = searcher(spark, folder)
    clicks = logs.click_rank_evaluation(log, s.search())  # before the status, which then takes its counts from this search
    return logs.search_quality_daily(log, s.query_status(), clicks)


def search_traffic_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Search traffic by day, client and outcome, with every subtotal."""
    return logs.traffic_breakdown(search_log_of(spark, folder), searcher(spark, folder).query_status())


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """Which wording users turn to after a query that found nothing."""
    return sessions.query_reformulations(search_log_of(spark, folder), searcher(spark, folder).query_status())


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest number of search sessions open at once, hour by hour."""
    return sessions.concurrent_sessions(search_log_of(spark, folder))


def clicked_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The page revision that was current when each clicked query was issued."""
    return edits.clicked_revisions(search_log_of(spark, folder), parsed_dump(spark, folder), _parsed_edits(spark, folder))


# -- edit feed ---------------------------------------------------------------


def _parsed_edits(spark: SparkSession, folder: str) -> DataFrame:
    key = (*_key(spark, folder, "page_edits"), "edits")
    if key not in _PARSED:
        parsed = edits.parse_edits(read_page_edits(spark, folder))
        _PARSED[key] = stage(parsed.drop("xml"), work_dir(spark, "parsed-edits"))
    return _PARSED[key]


def _edited_pages(spark: SparkSession, folder: str) -> DataFrame:
    key = (*_key(spark, folder, "page_dump", "page_edits"), "edited-pages")
    if key not in _PARSED:
        merged = edits.apply_page_edits(parsed_dump(spark, folder), _parsed_edits(spark, folder))
        _PARSED[key] = replace_table(merged, place(spark, folder, "edited-pages"))
    return _PARSED[key]


def apply_page_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The current pages table after merging the edit feed; malformed edits are quarantined."""
    replace_table(edits.malformed_edits(_parsed_edits(spark, folder)), place(spark, folder, "edit-quarantine"))
    return _edited_pages(spark, folder).select(*edits.PAGE_COLUMNS)


def frequently_edited_pages(spark: SparkSession, folder: str) -> DataFrame:
    return edits.frequently_edited_pages(_parsed_edits(spark, folder))


def reindex_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    return replace_table(edits.edited_index(_edited_pages(spark, folder)), place(spark, folder, "edited-index"))


def rank_pages_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    docs = edits.edited_documents(_edited_pages(spark, folder))
    state = place(spark, folder, "edited-pagerank-rounds")
    b = build_from_pages(docs, work_dir(spark, "edited-rank"), with_index=False, state_dir=state)
    ranks = b.pagerank.ranks.select(F.col("node").alias("title"), "rank")
    return replace_table(ranks.orderBy(F.desc("rank"), F.asc("title")), place(spark, folder, "edited-rank-table"))


def refresh_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank, previous_rank): ranks after the edit feed, worked out from the ranks before it.

    The ranks of the dump are stored for the next call on the same dump, so a new edit feed
    costs only what its edits change. ``previous_rank`` is null for pages that the edits add.
    """
    before = edits.latest_per_title(edits.dump_candidates(parsed_dump(spark, folder)))
    n_before = before.count()
    root = place(spark, folder, f"rank-masses/{input_digest(spark, folder, 'page_dump')}")
    if current_version(spark, root) is None:
        with next_version(spark, root) as version:
            pages = stage(edits.edited_documents(before), f"{version}/pages")
            rank_updates.masses_of_links(graph.extract_links(pages), pages, n_before, version)
    masses = rank_updates.load_masses(spark, current_version(spark, root))
    after = _edited_pages(spark, folder)
    edited = after.filter("source = 'edit'")
    new = rank_updates.masses_after_edits(masses, edited, work_dir(spark, "rank-masses")).ranks(after.count())
    old = masses.ranks(n_before).withColumnRenamed("rank", "previous_rank")
    refreshed = new.join(old, "node", "left").select(F.col("node").alias("title"), "rank", "previous_rank")
    return replace_table(refreshed.orderBy(F.desc("rank"), F.asc("title")), place(spark, folder, "refreshed-ranks"))


def catalog_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changes for search when the edit feed is applied: the catalogs without and with it, compared."""

    def published(pages: DataFrame, name: str) -> Catalog:
        base = work_dir(spark, name)
        numbered = pages.select(F.monotonically_increasing_id().alias("doc_id"), "title", "text", "all_text")
        root = place(spark, folder, name)
        publish_catalog(build_from_pages(stage(numbered, f"{base}/pages"), base).catalog, root)
        return load_catalog(spark, root)

    served = published(edits.latest_per_title(edits.dump_candidates(parsed_dump(spark, folder))), "catalog-before-edits")
    return catalog_changes(served, published(_edited_pages(spark, folder), "catalog-after-edits"))


# -- legacy exports ----------------------------------------------------------


def _legacy(spark: SparkSession, folder: str) -> DataFrame:
    return read_legacy_exports(spark, folder)


def import_legacy_documents(spark: SparkSession, folder: str) -> DataFrame:
    accepted, rejected = legacy.import_documents(_legacy(spark, folder))
    replace_table(rejected, place(spark, folder, "legacy-documents-quarantine"))
    return accepted


def import_legacy_titles(spark: SparkSession, folder: str) -> DataFrame:
    accepted, rejected = legacy.import_titles(_legacy(spark, folder))
    replace_table(rejected, place(spark, folder, "legacy-titles-quarantine"))
    return accepted


def import_legacy_ranks(spark: SparkSession, folder: str) -> DataFrame:
    accepted, rejected = legacy.import_ranks(_legacy(spark, folder))
    replace_table(rejected, place(spark, folder, "legacy-ranks-quarantine"))
    return accepted


def import_legacy_index(spark: SparkSession, folder: str) -> DataFrame:
    accepted, rejected = legacy.import_index(_legacy(spark, folder))
    replace_table(rejected, place(spark, folder, "legacy-index-quarantine"))
    return accepted


def legacy_export_audit(spark: SparkSession, folder: str) -> DataFrame:
    return legacy.export_audit(_legacy(spark, folder))


def export_document_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the document store as id-TAB-text files and return the written lines."""
    with next_version(spark, place(spark, folder, "export-raw")) as out:
        legacy.write_lines(legacy.document_lines(dump_build(spark, folder).docs), out)
    return spark.read.text(out).select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("doc_id"), F.col("value").alias("line")
    )


def export_title_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write both title layouts (and the refused titles) and return the written rows."""
    lines, refused = legacy.title_lines(dump_build(spark, folder).titles)
    with next_version(spark, place(spark, folder, "export-titles")) as out:
        written = stage(lines, f"{out}/rows")
        legacy.write_lines(written, f"{out}/map", "map_line")
        legacy.write_lines(written, f"{out}/id-title-map", "id_title_line")
        refused.write.parquet(f"{out}/refused")
    return written


def export_rank_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rank table as id-TAB-score files and return the written lines."""
    with next_version(spark, place(spark, folder, "export-rank")) as out:
        legacy.write_lines(legacy.rank_lines(dump_build(spark, folder).doc_ranks), out)
    return spark.read.text(out).select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("doc_id"), F.col("value").alias("line")
    )


def export_index_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the inverted index as term-TAB-idf-TAB-postings files and return the written lines."""
    with next_version(spark, place(spark, folder, "export-index")) as out:
        legacy.write_lines(legacy.index_lines(index_documents(spark, folder)), out)
    return spark.read.text(out).select(
        F.substring_index("value", "\t", 1).alias("term"), F.col("value").alias("line")
    )


def search_legacy_build(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the logged queries from an older build's text exports, published as a catalog of their own."""
    catalog, rejected = catalog_of_exports(_legacy(spark, folder), work_dir(spark, "legacy-catalog"))
    replace_table(rejected, place(spark, folder, "legacy-catalog-quarantine"))
    root = place(spark, folder, "legacy-catalog")
    publish_catalog(catalog, root)
    cat = load_catalog(spark, root)
    queries = search_log_of(spark, folder).select("query_id", "query")
    return SignatureSearch(
        queries, cat.postings, cat.terms, doc_ranks=cat.doc_ranks, titles=cat.titles, docs=cat.docs
    ).search()


# -- estimates ---------------------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.vocabulary_size(index.document_terms(_pages(spark, folder)))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.top_terms(index.document_terms(_pages(spark, folder)))


def approx_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.daily_sessions(read_search_log(spark, folder))


def approx_delivery_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.delivery_delay_quantiles(search_log_of(spark, folder))


def approx_popular_queries(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_queries(search_log_of(spark, folder))


def approx_term_df_sketch(spark: SparkSession, folder: str) -> DataFrame:
    b = dump_build(spark, folder)
    terms = stage(index.document_terms(b.pages), work_dir(spark, "document-terms"))  # read for the sketch and for the list of terms
    return sketches.term_df_sketch(terms, b.n_docs)


# -- learning from clicks ----------------------------------------------------


def click_examples_of(spark: SparkSession, folder: str, clicked_only: bool = False) -> DataFrame:
    """Every match of every distinct query, or of the clicked ones, with click features and a held-out flag (staged)."""
    s = searcher(spark, folder)
    titles = served_catalog(spark, folder).titles
    examples = learning.click_examples(s, search_log_of(spark, folder), titles, clicked_only)
    return stage(examples, work_dir(spark, "click-examples"))


def learn_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Learned text/rank weights from the folder's clicks, with held-out MRR of fixed and learned blends."""
    return learning.learn_blend_weights(click_examples_of(spark, folder, clicked_only=True))


def learn_click_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """All matches of every distinct query reordered by a click model trained on the training queries."""
    examples = click_examples_of(spark, folder)
    return learning.rerank(learning.fit_click_ranker(examples), examples)
