"""Corpus preparation: parse dump lines, clean pages, number and de-duplicate them.

A dump holds one XML ``<page>`` per line. Parsing happens once per line (see
``lexigraph.functions.xmlpage``); everything after it is built-in Spark
expressions. Malformed lines never fail a job: they are quarantined with a
reason, unless the caller asks for ``on_error="fail"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lexigraph.functions.text import clean_title, collapse_whitespace, parse_revision_time
from lexigraph.functions.xmlpage import PAGE_FIELDS, parsed_batches
from lexigraph.session import checkpoint_root, shuffle_partitions

PARSED = "_page"


def spread(scan: DataFrame) -> DataFrame:
    """Spread a file scan over at least as many partitions as the cluster has cores.

    A table stored in a few large files scans into a few partitions, which
    would leave most cores idle during parsing or tokenising; only then is a
    round-robin shuffle worth it. A large table already scans into many
    partitions and is untouched. Call it on a plain scan: asking a plan with a
    shuffle for its partition count would run that shuffle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return scan.repartition(cores)
    return scan


def parse_lines(dump: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Attach the parsed fields of each line as struct column ``_page``; other columns pass through."""
    schema = T.StructType([*dump.schema, T.StructField(PARSED, PAGE_FIELDS)])
    return dump.mapInArrow(parsed_batches(xml_col, PARSED), schema)


def _checked(parsed: DataFrame, id_col: str, on_error: str) -> DataFrame:
    ok = F.col(f"{PARSED}.well_formed")
    if on_error == "drop":
        return parsed.filter(ok)
    if on_error == "fail":
        return parsed.filter(
            F.when(
                ~ok,
                F.raise_error(
                    F.concat(F.lit("malformed page line "), F.col(id_col).cast("string"),
                             F.lit(": "), F.col(f"{PARSED}.error"))
                ),
            ).otherwise(F.lit(True))
        )
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def parse_pages(
    dump: DataFrame, id_col: str = "line_id", xml_col: str = "xml", on_error: str = "drop",
    parsed: bool = False,
) -> DataFrame:
    """Raw title, body text and whole-page text of every well-formed line.

    ``doc_id`` is ``id_col``. ``title`` and ``text`` are the text content of all
    ``title`` / ``text`` elements, untouched; ``all_text`` is the text content of
    the whole page with whitespace runs collapsed and ends trimmed. Pass
    ``parsed=True`` when ``dump`` already went through ``parse_lines``.
    """
    frame = dump if parsed else parse_lines(dump, xml_col)
    return _checked(frame, id_col, on_error).select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(f"{PARSED}.title").alias("title"),
        F.col(f"{PARSED}.text").alias("text"),
        collapse_whitespace(F.col(f"{PARSED}.all_text")).alias("all_text"),
    )


def malformed_lines(
    dump: DataFrame, id_col: str = "line_id", xml_col: str = "xml", parsed: bool = False,
    keep: tuple[str, ...] = ("file_name", "line_no"),
) -> DataFrame:
    """The quarantine: lines that are not one well-formed XML document, with a reason."""
    frame = dump if parsed else parse_lines(dump, xml_col)
    return frame.filter(~F.col(f"{PARSED}.well_formed")).select(
        F.col(id_col), *[F.col(c) for c in keep if c in frame.columns],
        F.col(f"{PARSED}.error").alias("reason"),
    )


def clean_pages(pages: DataFrame) -> DataFrame:
    """Clean titles (edge blanks cut, first letter upper-cased) and texts (whitespace collapsed)."""
    return pages.withColumn("title", clean_title(F.col("title"))).withColumn(
        "text", collapse_whitespace(F.col("text"))
    )


def preprocess(
    dump: DataFrame, id_col: str = "line_id", xml_col: str = "xml", on_error: str = "drop",
    parsed: bool = False,
) -> DataFrame:
    """Cleaned, id-keyed pages: (doc_id, title, text, all_text), one per well-formed line."""
    return clean_pages(parse_pages(dump, id_col, xml_col, on_error, parsed))


def revised_at(parsed: DataFrame) -> Column:
    """The greatest revision timestamp of a parsed line, as UTC."""
    return F.array_max(
        F.transform(F.col(f"{PARSED}.revision_times"), parse_revision_time)
    )


def document_store(pages: DataFrame) -> DataFrame:
    """(doc_id, text): the clean text that every offset refers to."""
    return pages.select("doc_id", "text")


def title_dictionary(pages: DataFrame) -> DataFrame:
    """(doc_id, title): serves both title-to-id and id-to-title lookups."""
    return pages.select("doc_id", "title")


def corpus_size(pages: DataFrame) -> DataFrame:
    """One row with ``n_docs``: every page counts, empty and repeated ones included."""
    return pages.agg(F.count(F.lit(1)).alias("n_docs"))


def n_docs_of(pages: DataFrame) -> Column:
    """``N`` as a scalar-subquery column, usable in any expression without a join."""
    return pages.select(F.count(F.lit(1))).scalar()


def title_to_ids(pages: DataFrame) -> DataFrame:
    """One row per distinct title: how many documents carry it and their ids, ascending."""
    return pages.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
    )


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Groups of two or more documents with equal title and text.

    Groups are keyed by the SHA-256 digests of title and text, so the shuffle
    moves two short digests and an id per document instead of the page text.
    """
    keyed = pages.select(
        "doc_id", F.sha2(F.col("title"), 256).alias("_title"), F.sha2(F.col("text"), 256).alias("_text")
    )
    groups = keyed.groupBy("_title", "_text").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
    )
    return groups.filter(F.col("n_copies") >= 2).select(
        F.element_at("doc_ids", 1).alias("first_doc_id"), "n_copies", "doc_ids"
    )


def assign_doc_ids(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense ids 0..N-1 in (title, text, all_text) order, comparing strings by code point.

    No global window: pages are range-partitioned on the sort key and sorted
    within partitions; each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits, row
    index in the lower 33 bits), and a prefix sum over the per-partition counts
    (one row per partition, broadcast) gives each partition's first id. The
    sorted frame is checkpointed so both passes see the same partitions. Equal pages
    are ordered by ``doc_id``, where they have one, so many copies spread over several ranges.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or shuffle_partitions(spark)
    key = ["title", "text", "all_text"]
    order = key + [c for c in ("doc_id",) if c in pages.columns]
    ranged = (
        pages.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    firsts = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_first"),
    ).fillna(0, subset=["_first"])
    return ranged.join(F.broadcast(firsts), "_part").select(
        (F.col("_first") + F.col("_pos")).alias("doc_id"), *key
    )


def page_candidates(parsed: DataFrame, id_col: str, source: str) -> DataFrame:
    """Well-formed parsed lines as merge candidates: (title, source, source_id, revised_at, text, all_text)."""
    return parsed.filter(F.col(f"{PARSED}.well_formed")).select(
        clean_title(F.col(f"{PARSED}.title")).alias("title"),
        F.lit(source).alias("source"),
        F.col(id_col).cast("bigint").alias("source_id"),
        revised_at(parsed).alias("revised_at"),
        collapse_whitespace(F.col(f"{PARSED}.text")).alias("text"),
        collapse_whitespace(F.col(f"{PARSED}.all_text")).alias("all_text"),
    )

