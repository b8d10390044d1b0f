"""Positional inverted index: tokens, document lengths, postings and term statistics.

Postings are built per document inside the task that holds it (a vectorised
Arrow pass, see ``lexigraph.functions.tokens``), so building them needs no
shuffle. Term statistics are one aggregation with map-side combining, so a term
held by most documents costs one partial count per task, not one row per
document. ``N`` enters as a scalar subquery, never through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import TOKEN
from lexigraph.functions.tokens import POSTINGS_SCHEMA, postings_batches
from lexigraph.operators.corpus import n_docs_of


def postings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(term, doc_id, term_count, tf, offsets): one row per term and document holding it.

    ``tf = term_count / doc_len``; offsets are ascending code-point positions in
    the clean text. Documents without letters give no rows.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(postings_batches, POSTINGS_SCHEMA)


def tokenize(postings_df: DataFrame) -> DataFrame:
    """(doc_id, offset, term): every token occurrence, from the postings."""
    return postings_df.select(
        "doc_id", F.explode("offsets").alias("offset"), "term"
    )


def document_terms(docs: DataFrame) -> DataFrame:
    """(doc_id, term): the different terms of each document, without the cost of their positions."""
    runs = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(TOKEN), F.lit(0))
    terms = F.array_distinct(F.split(F.lower(F.array_join(runs, " ")), " "))
    return docs.select("doc_id", F.explode(terms).alias("term")).filter(F.col("term") != "")


def doc_lengths(docs: DataFrame) -> DataFrame:
    """(doc_id, doc_len): tokens per document, 0 for documents without letters."""
    return docs.select(
        "doc_id", F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(TOKEN)).cast("bigint").alias("doc_len")
    )


def term_stats(postings_df: DataFrame, n_docs: Column | int) -> DataFrame:
    """(term, df, idf): document frequency and ``log10(N / df)``, unsmoothed."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return postings_df.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select(
        "term", "df", F.log10(n.cast("double") / F.col("df")).alias("idf")
    )


def inverted_index(postings_df: DataFrame, terms: DataFrame, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per term: df, idf and the whole posting list, ordered by the columns ``order``.

    This nested layout exists for export; search reads the flat postings. A
    term's row holds one entry per document containing it, so the commonest
    terms make rows that grow with the corpus.
    """
    nested = postings_df.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct(*order, "tf", "offsets"))).alias("postings")
    )
    kept = F.transform("postings", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["tf"].alias("tf"), p["offsets"].alias("offsets")))
    return terms.join(nested, "term").select("term", "df", "idf", kept.alias("postings"))


def index_documents(docs: DataFrame, n_docs: Column | int | None = None) -> DataFrame:
    """The nested inverted index of ``docs`` (term, df, idf, postings)."""
    flat = postings(docs)
    return inverted_index(flat, term_stats(flat, n_docs if n_docs is not None else n_docs_of(docs)))
