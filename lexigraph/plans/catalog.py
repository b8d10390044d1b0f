"""End-to-end catalog build, publish and load.

``build_catalog`` parses the dump once, stages the clean pages as a table in the
session's checkpoint folder (cutting the lineage back to the XML parse), and
branches the index and the link graph from that one table. ``publish_catalog``
writes the five tables that search reads, laid out for lookups; ``load_catalog``
reads them back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import corpus, graph, index
from lexigraph.operators.search import bucket_of
from lexigraph.session import work_dir
from lexigraph.sources import legacy
from lexigraph.storage import current_version, next_version

TABLES = ("docs", "titles", "postings", "terms", "doc_ranks")


@dataclass
class Catalog:
    """The stored tables search reads; published postings and docs also have the number of their ``bucket``."""

    docs: DataFrame  # doc_id, text
    titles: DataFrame  # doc_id, title
    postings: DataFrame  # term, doc_id, term_count, tf, offsets
    terms: DataFrame  # term, df, idf
    doc_ranks: DataFrame  # doc_id, title, rank


@dataclass
class Build:
    """A catalog plus the intermediate tables of its build."""

    pages: DataFrame  # doc_id, title, text, all_text
    n_docs: int
    postings: DataFrame | None
    terms: DataFrame | None
    links: DataFrame
    edges: DataFrame
    nodes: DataFrame
    pagerank: graph.PageRankResult | None = None

    @property
    def titles(self) -> DataFrame:
        return corpus.title_dictionary(self.pages)

    @property
    def docs(self) -> DataFrame:
        return corpus.document_store(self.pages)

    @property
    def doc_ranks(self) -> DataFrame:
        return graph.rank_table(self.pagerank.ranks, self.titles)

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.docs, self.titles, self.postings, self.terms, self.doc_ranks)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back: a durable lineage cut."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_from_pages(
    pages: DataFrame, folder: str, rank: bool = True, with_index: bool = True, **pagerank_args
) -> Build:
    """Index and rank already-clean pages (doc_id, title, text, all_text).

    ``with_index=False`` skips tokenising when only the link graph is wanted.
    """
    n_docs = pages.count()
    if with_index:
        postings = stage(index.postings(pages), f"{folder}/postings")
        terms = index.term_stats(postings, n_docs)
    else:
        postings = terms = None
    titles = corpus.title_dictionary(pages)
    links = stage(graph.extract_links(pages), f"{folder}/links")
    edges = stage(graph.link_edges(links, titles), f"{folder}/edges")
    nodes = graph.graph_nodes(titles, edges)
    build = Build(pages, n_docs, postings, terms, links, edges, nodes)
    if rank:
        build.pagerank = graph.pagerank(
            edges, nodes.select("node", "out_degree"), n_docs,
            state_dir=pagerank_args.pop("state_dir", f"{folder}/pagerank"), **pagerank_args
        )
    return build


def build_catalog(dump: DataFrame, id_col: str = "line_id", folder: str | None = None, rank: bool = True) -> Build:
    """Dump to every table search reads, parsing each line once."""
    spark = dump.sparkSession
    folder = folder or work_dir(spark, "catalog-build")
    pages = stage(corpus.preprocess(dump, id_col=id_col), f"{folder}/pages")
    return build_from_pages(pages, folder, rank=rank)


def _write_buckets(table: DataFrame, keys: list[str], path: str) -> None:
    """Write ``table`` in a folder for each bucket of its first key, sorted by all ``keys``."""
    order = ["bucket", *keys]
    bucketed = table.drop("bucket").withColumn("bucket", bucket_of(keys[0]))
    bucketed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)


def publish_catalog(catalog: Catalog, root: str) -> str:
    """Replace the served tables at ``root`` with ``catalog``; returns the new version's folder.

    Readers see the old catalog or the new one, never a mix. Postings are stored in buckets
    of terms, and texts in buckets of documents, so a search reads only the folders of its
    terms and hits. Within a bucket postings are sorted by term and document, and a term that
    most documents hold spreads over many files. The rank table is written best first, then
    by doc_id.
    """
    with next_version(catalog.docs.sparkSession, root) as folder:
        # Range partitions without a fixed count: adaptive execution merges small ones.
        _write_buckets(catalog.docs, ["doc_id"], f"{folder}/docs")
        catalog.titles.repartitionByRange("doc_id").sortWithinPartitions("doc_id").write.parquet(f"{folder}/titles")
        _write_buckets(catalog.postings, ["term", "doc_id"], f"{folder}/postings")
        catalog.terms.repartitionByRange("term").sortWithinPartitions("term").write.parquet(f"{folder}/terms")
        catalog.doc_ranks.orderBy(F.desc("rank"), F.asc("doc_id")).write.parquet(f"{folder}/doc_ranks")
    return folder


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    """Read the catalog currently published under ``root``."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no catalog is published at {root}")
    return Catalog(*(spark.read.parquet(f"{folder}/{name}") for name in TABLES))


def catalog_of_exports(lines: DataFrame, folder: str) -> tuple[Catalog, DataFrame]:
    """A catalog from the text exports of an older build, and the lines that its layouts reject.

    Of repeated documents, titles, ranks, idf values and postings the last line counts, so
    an export delivered twice gives the same catalog. ``folder`` takes the parsed postings.
    """
    documents, bad_documents = legacy.import_documents(lines)
    titles, bad_titles = legacy.import_titles(lines)
    ranks, bad_ranks = legacy.import_ranks(lines)
    index_rows, bad_index = legacy.import_index(lines)
    segments = stage(index_rows, f"{folder}/segments")
    titles = legacy.last_lines(titles.filter(F.col("dataset") == "id-title-map")).select("doc_id", "title")
    last = F.max_by(F.struct("tf", "offsets"), F.struct("line_id", "segment_no"))
    postings = stage(
        segments.groupBy("term", "doc_id").agg(last.alias("p")).select(
            "term", "doc_id", F.size("p.offsets").cast("bigint").alias("term_count"), "p.tf",
            F.array_sort("p.offsets").alias("offsets"),
        ),
        f"{folder}/postings",
    )
    terms = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df")).join(
        segments.groupBy("term").agg(F.max_by("idf", "line_id").alias("idf")), "term"
    )
    catalog = Catalog(
        legacy.last_lines(documents).select("doc_id", "text"), titles, postings, terms,
        legacy.last_lines(ranks).join(titles, "doc_id", "left").select("doc_id", "title", "rank"),
    )
    return catalog, bad_documents.union(bad_titles).union(bad_ranks).union(bad_index)


#: Ranks closer than this share of the larger one count as equal.
RANK_TOLERANCE = 1e-6


def catalog_changes(served: Catalog, new: Catalog) -> DataFrame:
    """(part, title, term, change, old_value, new_value): every item that differs between two catalogs.

    Pages are matched by title, which must be unique in each catalog. The parts are
    ``document`` (the text, valued by its length), ``term`` (df), ``posting`` (tf and
    offsets, valued by tf) and ``rank``.
    """
    none = F.lit("")

    def items(catalog: Catalog) -> dict[str, DataFrame]:
        def rows(df: DataFrame, title, term, value, content) -> DataFrame:
            return df.select(title.alias("title"), term.alias("term"), value.cast("double").alias("value"), content.alias("content"))

        title, term = F.col("title"), F.col("term")
        return {
            "document": rows(
                catalog.docs.join(catalog.titles, "doc_id"), title, none, F.char_length("text"), F.sha2("text", 256)
            ),
            "term": rows(catalog.terms, none, term, F.col("df"), F.col("df")),
            "posting": rows(
                catalog.postings.join(catalog.titles, "doc_id"), title, term, F.col("tf"), F.struct("tf", "offsets")
            ),
            "rank": rows(catalog.doc_ranks, title, none, F.col("rank"), F.col("rank")),
        }

    old_items, new_items = items(served), items(new)
    old, now = F.col("old_value"), F.col("new_value")
    parts = []
    for part, before in old_items.items():
        both = before.withColumnsRenamed({"value": "old_value", "content": "old"}).join(
            new_items[part].withColumnsRenamed({"value": "new_value", "content": "new"}), ["title", "term"], "full"
        )
        if part == "rank":
            differs = F.abs(old - now) > RANK_TOLERANCE * F.greatest(old, now)
        else:
            differs = F.col("old") != F.col("new")
        change = F.when(old.isNull(), "added").when(now.isNull(), "removed").when(differs, "changed")
        parts.append(both.select(F.lit(part).alias("part"), "title", "term", change.alias("change"), "old_value", "new_value"))
    changes = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return changes.filter(F.col("change").isNotNull())


def catalog_statistics(build) -> DataFrame:
    """One row summarising a build: documents, tokens, terms, postings, links, edges and graph shape.

    ``build`` is any object with ``pages``, ``n_docs``, ``postings``, ``terms``,
    ``links``, ``edges`` and ``nodes`` (a ``Build`` or a lazily computed one).
    """
    spark = build.pages.sparkSession
    post = build.postings.agg(F.sum("term_count").alias("n_tokens"), F.count(F.lit(1)).alias("n_postings"))
    values = {
        "n_docs": F.lit(build.n_docs).cast("bigint"),
        "n_tokens": post.select(F.coalesce(F.col("n_tokens"), F.lit(0))).scalar(),
        "n_terms": build.terms.select(F.count(F.lit(1))).scalar(),
        "n_postings": post.select("n_postings").scalar(),
        "n_links": build.links.select(F.count(F.lit(1))).scalar(),
        "n_edges": build.edges.select(F.count(F.lit(1))).scalar(),
        "n_self_edges": build.edges.select(F.count(F.when(F.col("src") == F.col("dst"), 1))).scalar(),
        "n_nodes": build.nodes.select(F.count(F.lit(1))).scalar(),
        "n_dangling": build.nodes.select(F.count(F.when(F.col("out_degree") == 0, 1))).scalar(),
    }
    return spark.range(1).select(*[v.cast("bigint").alias(k) for k, v in values.items()])
