"""Ranked AND-keyword search over a whole table of queries.

Scoring, for the distinct terms ``t`` of a query::

    q_t = qtf_t * idf_t            d_t = tf_{t,doc} * idf_t
    cosine = sum(q_t d_t) / (sqrt(sum q_t^2) * sqrt(sum d_t^2))     (0 if the divisor is 0)
    score  = 0.7 * cosine + 0.3 * rank

The sums run over the query's terms only, so a one-term query has cosine 1 and
PageRank alone orders its matches.

Plan shape, chosen for skewed logs and Zipf-distributed terms:

- Queries are reduced to *signatures* (the sorted multiset of their terms) and
  each distinct signature is answered once; answers are joined back to query
  ids at the end. A robot repeating one query a million times costs one search.
- Documents are dealt in slices and signatures in groups. A task holds the posting lists of a
  slice and answers a group of signatures from them (see ``functions.matching``), starting
  with each signature's rarest term. Matches are many more than queries and documents, so
  only their number and the best ``k`` leave the task, unless every match is asked for.
- Only the top ``k`` hits of each signature fetch offsets, titles and text.
- Where postings and texts are stored by bucket (see ``bucket_of``), only the buckets of the
  queries' terms and of the top hits are read.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexigraph.functions import matching
from lexigraph.functions.text import query_pieces, query_signature
from lexigraph.session import checkpoint_root, work_dir

W_TEXT = 0.7
W_RANK = 0.3
TOP_K = 10
N_SNIPPETS = 3
SNIPPET_RADIUS = 20
SLICES = 32
#: Buckets that stored postings (by term) and texts (by document) are parted into.
BUCKETS = 64
#: Postings that one search task holds at most, at 12 bytes each.
SLICE_POSTINGS = 12_000_000
#: Signatures that are worth a task of their own.
GROUP_QUERIES = 500
#: Answering a signature in one more slice costs as much as sending so many postings to one more group.
SIGNATURE_POSTINGS = 45
#: Lists that the ids of equal queries are parted into.
ID_LISTS = 64


def bucket_of(key: str) -> F.Column:
    """The bucket in which a published table keeps the rows of a key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def in_buckets_of(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Leave out the buckets of ``table`` that hold none of the ``keys``; other tables stay as they are.

    The driver names the buckets in a filter, at most ``BUCKETS`` numbers, so that the scan
    skips the files of all others.
    """
    if "bucket" not in table.columns:
        return table
    buckets = [r.bucket for r in keys.select(bucket_of(key).alias("bucket")).distinct().collect()]
    return table.filter(F.col("bucket").isin(buckets))


def query_terms(queries: DataFrame, id_col: str = "query_id", query_col: str = "query") -> DataFrame:
    """(query_id, term, qtf): distinct lower-cased terms of each query and their repeat counts."""
    return (
        queries.select(F.col(id_col), F.explode(query_pieces(F.col(query_col))).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("qtf"))
    )


def query_term_hits(qterms: DataFrame, postings: DataFrame, terms: DataFrame, key: str = "query_id") -> DataFrame:
    """(key, term, doc_id, qtf, idf, tf, offsets): every posting of every known query term.

    Postings are dealt in ``SLICES`` by document and query terms repeated for each slice,
    so a term that most documents hold and most queries ask for is spread over many tasks.
    """
    known = qterms.join(terms.select("term", "idf"), "term").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    )
    sliced = postings.select(
        "term", "doc_id", "tf", "offsets", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice")
    )
    return known.join(sliced, ["term", "slice"]).select(key, "term", "doc_id", "qtf", "idf", "tf", "offsets")


def cosine_of(dot: str = "dot", q2: str = "q2", d2: str = "d2"):
    """Cosine from the three sums; 0 when the divisor is 0, capped at 1 against rounding."""
    ratio = F.try_divide(F.col(dot), F.sqrt(F.col(q2)) * F.sqrt(F.col(d2)))
    return F.least(F.coalesce(ratio, F.lit(0.0)), F.lit(1.0))


class SignatureSearch:
    """All stages of search for one table of queries against one catalog.

    ``queries`` has an id column and a query text column. Stages are lazy
    DataFrames keyed by a signature id ``sig_id``; ``for_queries`` maps any of
    them back to query ids.
    """

    def __init__(
        self,
        queries: DataFrame,
        postings: DataFrame,
        terms: DataFrame,
        doc_ranks: DataFrame | None = None,
        titles: DataFrame | None = None,
        docs: DataFrame | None = None,
        id_col: str = "query_id",
        query_col: str = "query",
        k: int = TOP_K,
        n_snippets: int = N_SNIPPETS,
        radius: int = SNIPPET_RADIUS,
        w_text: float = W_TEXT,
        w_rank: float = W_RANK,
    ) -> None:
        self.id_col = id_col
        self.keyed = queries.select(F.col(id_col), query_signature(F.col(query_col)).alias("sig"))
        self.all_postings = postings
        self.terms = terms
        self.doc_ranks = doc_ranks
        self.titles = titles
        self.docs = docs
        self.k, self.n_snippets, self.radius = k, n_snippets, radius
        self.w_text, self.w_rank = w_text, w_rank

    # -- per signature ---------------------------------------------------------

    @cached_property
    def signature_terms(self) -> DataFrame:
        """(sig, term, qtf) for each distinct non-empty signature."""
        sigs = self.keyed.filter(F.col("sig") != "").select("sig").distinct()
        return (
            sigs.select("sig", F.explode(F.split(F.col("sig"), " ")).alias("term"))
            .groupBy("sig", "term")
            .agg(F.count(F.lit(1)).alias("qtf"))
        )

    @cached_property
    def plan(self) -> DataFrame:
        """(sig, n_terms, n_unknown, qterms, sig_id): what each signature must look up.

        ``qterms`` holds (term, qtf, df, idf) for every distinct term, bounded by the query's length. ``sig_id`` is a compact
        key for the row-heavy stages that follow. The table has one row per
        distinct signature and every later stage reads it, so it is checkpointed
        once instead of being recomputed by each branch of the plan.
        """
        stats = self.signature_terms.join(self.terms.select("term", "df", "idf"), "term", "left")
        planned = stats.groupBy("sig").agg(
            F.count(F.lit(1)).alias("n_terms"),
            F.sum(F.when(F.col("df").isNull(), 1).otherwise(0)).alias("n_unknown"),
            F.collect_list(F.struct("term", "qtf", "df", "idf")).alias("qterms"),
        ).select(
            "sig", "n_terms", "n_unknown", "qterms", F.monotonically_increasing_id().alias("sig_id"),
        )
        checkpoint_root(planned.sparkSession)
        return planned.checkpoint(eager=True)

    @cached_property
    def postings(self) -> DataFrame:
        """The postings, without the buckets that hold no term of any query."""
        terms = self.plan.select(F.explode("qterms.term").alias("term"))
        return in_buckets_of(self.all_postings, terms, "term")

    @cached_property
    def _known(self) -> DataFrame:
        """The signatures whose terms are all known."""
        return self.plan.filter(F.col("n_unknown") == 0)

    @cached_property
    def _layout(self) -> tuple[int, int]:
        """``_layout_of`` all postings of the signatures' terms."""
        terms = self._known.select(F.explode("qterms").alias("q")).select("q.term", "q.df").distinct()
        return self._layout_of(terms.agg(F.coalesce(F.sum("df"), F.lit(0))).first()[0])

    def _layout_of(self, n_postings: int) -> tuple[int, int]:
        """How many slices the documents, and how many groups the signatures are dealt in.

        A slice's postings fit a task's memory. Each group meets each slice in a task of its own,
        so either number keeps all cores busy. But postings are sent to every group, and signatures
        to every slice, so the layout is the one with the least of both.
        """
        n_signatures = self._known.count()
        tasks = min(self.plan.sparkSession.sparkContext.defaultParallelism, math.ceil(n_signatures / GROUP_QUERIES))
        fewest = max(1, math.ceil(n_postings / SLICE_POSTINGS))
        layouts = [(max(fewest, math.ceil(tasks / groups)), groups) for groups in range(1, max(1, tasks) + 1)]
        layouts = [(slices, groups) for slices, groups in layouts if groups == 1 or slices * (groups - 1) < tasks]
        return min(layouts, key=lambda n: n[1] * n_postings + n[0] * n_signatures * SIGNATURE_POSTINGS)

    @property
    def _slice_of(self) -> F.Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(self._layout[0])).cast("int").alias("slice")

    def _lists(self, postings: DataFrame) -> DataFrame:
        """(kind, slice, term, docs, tfs, idf): the ``postings`` (term, doc_id, tf, slice) of the signatures' terms as lists."""
        packed = postings.mapInArrow(matching.packed_batches, matching.PACKED_SCHEMA)
        asked = self._known.select(F.explode("qterms").alias("q")).select("q.term", "q.idf").distinct()
        return packed.join(asked, "term").withColumn("kind", F.lit(matching.LIST))

    @cached_property
    def probes(self) -> DataFrame:
        """``_lists`` with the terms' frequencies, and the documents' ranks."""
        lists = self._lists(self.postings.select("term", "doc_id", F.col("tf").cast("double").alias("tf"), self._slice_of))
        if self.doc_ranks is not None:
            ranks = self.doc_ranks.select(F.lit("").alias("term"), "doc_id", F.col("rank").cast("double").alias("tf"), self._slice_of)
            ranks = ranks.mapInArrow(matching.packed_batches, matching.PACKED_SCHEMA)
            lists = lists.unionByName(ranks.withColumn("kind", F.lit(matching.RANKS)), allowMissingColumns=True)
        return lists

    def _dealt(self, signatures: DataFrame, lists: DataFrame | None = None, layout: tuple[int, int] | None = None) -> DataFrame:
        """The ``lists`` (``probes``) and then the ``signatures`` (sig_id, sig, ...), one pair of slice and group in each partition.

        Lists are repeated for every group of signatures, and signatures for every slice. A signature is sent
        as its text alone, since the idf of its terms comes with their lists.
        """
        slices, groups = layout or self._layout
        asked = signatures.select(
            F.lit(matching.QUERY).alias("kind"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
            F.pmod(F.xxhash64(*[c for c in signatures.columns if c != "sig"]), F.lit(groups)).cast("int").alias("group"), "*",
        )
        lists = (self.probes if lists is None else lists).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        rows = lists.unionByName(asked, allowMissingColumns=True)
        cell = F.col("slice") * groups + F.col("group")
        return rows.repartitionById(slices * groups, cell).drop("slice", "group").sortWithinPartitions("kind")

    def _matches(self, signatures: DataFrame, id_col: str, by_term: bool = False) -> DataFrame:
        """Every match of the ``signatures`` (sig_id, sig, asked), repeated for each id in ``asked``.

        Matches leave the task that finds them as they are read; they are neither shuffled nor stored.
        """
        id_type = signatures.schema["asked"].dataType.elementType.simpleString()
        values = "term string, q_weight double, d_weight double" if by_term else "cosine double, rank double"
        found = self._dealt(signatures).mapInArrow(matching.match_batches(by_term), f"id {id_type}, doc_id bigint, {values}")
        return found.withColumnRenamed("id", id_col)

    @cached_property
    def _by_signature(self) -> DataFrame:
        return self._known.select("sig_id", "sig", F.array("sig_id").alias("asked"))

    @cached_property
    def _by_query(self) -> DataFrame:
        """Signatures with the ids of their queries, in several lists so that none is long."""
        ids = self.keyed.filter(F.col("sig") != "").groupBy("sig", F.pmod(F.xxhash64(self.id_col), F.lit(ID_LISTS)).alias("part"))
        lists = ids.agg(F.collect_list(self.id_col).alias("asked"))
        return lists.join(self._known.select("sig", "sig_id"), "sig").select("sig_id", "part", "sig", "asked")

    @cached_property
    def best(self) -> DataFrame:
        """(sig_id, n_matches, hits): the number of matches and the ``k`` best of each signature that has any.

        Only the best of each slice of the documents are shuffled, and the best of all are stored.
        """
        hits = self._dealt(self._known.select("sig_id", "sig")).mapInArrow(
            matching.best_batches(self.k, self.w_text, self.w_rank), matching.BEST_SCHEMA
        )
        hit = F.transform(F.arrays_zip("docs", "scores"), lambda h: F.struct(
            (-F.round(h["scores"], 9)).alias("order"), h["docs"].alias("doc_id"), h["scores"].alias("score")
        ))
        merged = hits.select("sig_id", "n_matches", hit.alias("hits")).groupBy("sig_id").agg(
            F.sum("n_matches").alias("n_matches"),
            F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, self.k).alias("hits"),
        ).select("sig_id", "n_matches", F.transform("hits", lambda h: h.dropFields("order")).alias("hits"))
        path = work_dir(merged.sparkSession, "best-hits")
        merged.write.parquet(path)
        return merged.sparkSession.read.parquet(path)

    @cached_property
    def counts(self) -> DataFrame:
        """(sig_id, n_matches) of each signature that has any.

        Counting needs neither frequencies nor scores. So only documents and numbers are shuffled,
        unless the best matches are known already.
        """
        if "best" in self.__dict__:
            return self.best.select("sig_id", "n_matches")
        postings = self.postings.select("term", "doc_id", F.lit(0.0).alias("tf"), self._slice_of)
        dealt = self._dealt(self._known.select("sig_id", "sig"), self._lists(postings))
        counted = dealt.mapInArrow(matching.count_batches, "sig_id bigint, n_matches bigint").groupBy("sig_id").agg(
            F.sum("n_matches").alias("n_matches")
        )
        path = work_dir(counted.sparkSession, "match-counts")
        counted.write.parquet(path)
        return counted.sparkSession.read.parquet(path)

    def commonest_labels(self, labels: DataFrame, k: int) -> DataFrame:
        """(sig_id, position, label, n_documents): the ``k`` labels that most matches of each signature carry; ties by label.

        ``labels`` has each (doc_id, label) once. Here a slice holds all documents of some labels, so a task
        knows how many matches carry them, and only the commonest leave it. A label whose documents
        have more postings than a slice takes is parted; all its counts leave the tasks and are added up.
        """
        lengths = self.postings.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
        sizes = labels.join(lengths, "doc_id").groupBy("label").agg(F.sum("n").alias("n"))
        path = work_dir(sizes.sparkSession, "label-sizes")
        sizes.write.parquet(path)
        sizes = sizes.sparkSession.read.parquet(path)
        layout = self._layout_of(sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])

        parts = F.ceil(F.col("n") / SLICE_POSTINGS)
        home = F.pmod(F.xxhash64("label", F.pmod(F.xxhash64("doc_id"), parts)), F.lit(layout[0])).cast("int")
        held = labels.join(sizes, "label").select(
            F.col("label").alias("term"), "doc_id", (parts > 1).cast("double").alias("tf"), home.alias("slice")
        )
        postings = self.postings.join(held.select("doc_id", "slice").distinct(), "doc_id")
        lists = self._lists(postings.select("term", "doc_id", F.lit(0.0).alias("tf"), "slice")).unionByName(
            held.mapInArrow(matching.packed_batches, matching.PACKED_SCHEMA).withColumn("kind", F.lit(matching.LABEL)),
            allowMissingColumns=True,
        )
        counted = self._dealt(self._known.select("sig_id", "sig"), lists, layout).mapInArrow(matching.label_batches(k), matching.LABELS_SCHEMA)
        # Dealt by signature while still in lists, so that neither the sums nor the order needs another shuffle.
        found = counted.repartition("sig_id").select("sig_id", F.explode(F.arrays_zip("labels", "counts")).alias("l"))
        summed = found.groupBy("sig_id", F.col("l.labels").alias("label")).agg(F.sum("l.counts").alias("n_documents"))
        order = Window.partitionBy("sig_id").orderBy(F.desc("n_documents"), "label")
        return summed.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)

    @cached_property
    def cosines(self) -> DataFrame:
        """(sig_id, doc_id, cosine) for documents holding every distinct term."""
        return self._matches(self._by_signature, "sig_id").drop("rank")

    @cached_property
    def _several_term_cosines(self) -> DataFrame:
        """``cosines`` of the signatures with several terms."""
        several = self._known.filter("n_terms > 1").select("sig_id", "sig", F.array("sig_id").alias("asked"))
        return self._matches(several, "sig_id").drop("rank")

    @cached_property
    def weights(self) -> DataFrame:
        """(sig_id, doc_id, term, q_weight, d_weight) for matching documents only."""
        return self._matches(self._by_signature, "sig_id", by_term=True)

    def _with_score(self, matches: DataFrame) -> DataFrame:
        return matches.withColumn("score", F.lit(self.w_text) * F.col("cosine") + F.lit(self.w_rank) * F.col("rank"))

    @cached_property
    def scored(self) -> DataFrame:
        """(sig_id, doc_id, cosine, rank, score); a document without a rank row has rank 0."""
        return self._with_score(self._matches(self._by_signature, "sig_id"))

    def scored_of(self, signatures: DataFrame) -> DataFrame:
        """``scored`` for the given signatures (sig) only."""
        chosen = self._known.join(signatures, "sig", "left_semi").select("sig_id", "sig", F.array("sig_id").alias("asked"))
        return self._with_score(self._matches(chosen, "sig_id"))

    @cached_property
    def top(self) -> DataFrame:
        """(sig_id, position, doc_id, score): the best ``k`` per signature, by rounded score then doc_id."""
        return self.best.select("sig_id", F.posexplode("hits").alias("at", "hit")).select(
            "sig_id", (F.col("at") + 1).alias("position"), "hit.doc_id", "hit.score"
        )

    @cached_property
    def _hits(self) -> DataFrame:
        """``top`` with ``found``, the first occurrences (term, offset) of each hit by idf desc, term, offset."""
        n = self.n_snippets
        wanted = self.top.join(self.plan.select("sig_id", "qterms"), "sig_id").select(
            "sig_id", "position", "doc_id", "score", F.explode("qterms").alias("q")
        ).select("sig_id", "position", "doc_id", "score", "q.term", (-F.col("q.idf")).alias("neg_idf"))
        first_offsets = self.postings.select("term", "doc_id", F.slice("offsets", 1, n).alias("offsets"))
        grouped = wanted.join(first_offsets, ["term", "doc_id"]).groupBy("sig_id", "position", "doc_id", "score").agg(
            F.sort_array(F.collect_list(F.struct("neg_idf", "term", "offsets"))).alias("os")
        )
        first = F.flatten(F.transform("os", lambda o: F.transform(o["offsets"], lambda x: F.struct(o["term"].alias("term"), x.alias("offset")))))
        return grouped.select("sig_id", "position", "doc_id", "score", F.slice(first, 1, n).alias("found"))

    @cached_property
    def snippet_offsets(self) -> DataFrame:
        """(sig_id, doc_id, snippet_no, term, offset): the occurrences that each hit's snippets show."""
        return self._hits.select("sig_id", "doc_id", F.posexplode("found").alias("at", "o")).select(
            "sig_id", "doc_id", (F.col("at") + 1).alias("snippet_no"), "o.term", "o.offset"
        )

    def _cut(self, offset: F.Column) -> F.Column:
        """Code points of ``text`` in [max(0, o - radius), min(n_chars - 1, o + radius))."""
        lo = F.greatest(F.lit(0), offset - self.radius)
        hi = F.least(F.col("n_chars") - 1 - self.radius, offset) + self.radius
        return F.col("text").substr(lo + 1, F.greatest(hi - lo, F.lit(0)))

    @cached_property
    def _texts(self) -> DataFrame:
        # The length is taken once per document, on the document side of the join.
        return in_buckets_of(self.docs, self.top, "doc_id").select("doc_id", "text", F.char_length("text").alias("n_chars"))

    @cached_property
    def snippets(self) -> DataFrame:
        """(sig_id, doc_id, snippet_no, snippet): text around each chosen occurrence, where the text is stored."""
        cut = F.transform("found", lambda o: self._cut(o["offset"]))
        return self._hits.join(self._texts, "doc_id").select("sig_id", "doc_id", F.posexplode(cut).alias("at", "snippet")).select(
            "sig_id", "doc_id", (F.col("at") + 1).alias("snippet_no"), "snippet"
        )

    def _shown(self, hits: DataFrame) -> DataFrame:
        """Replace ``found`` by the ``snippets``, and add the title. Texts come last, so no join moves a snippet."""
        shown = hits.join(self._texts, "doc_id", "left")
        if self.titles is not None:
            shown = shown.join(self.titles.select("doc_id", "title"), "doc_id", "left")
        else:
            shown = shown.withColumn("title", F.lit(None).cast("string"))
        cut = F.when(F.col("text").isNotNull(), F.transform("found", lambda o: self._cut(o["offset"])))
        return shown.select(
            hits.columns[0], "position", "doc_id", "title", "score",
            F.coalesce(cut, F.array().cast("array<string>")).alias("snippets"),
        )

    @cached_property
    def results(self) -> DataFrame:
        """(sig_id, position, doc_id, title, score, snippets) with snippets in snippet order."""
        return self._shown(self._hits)

    @cached_property
    def status(self) -> DataFrame:
        """(sig, status, n_matches) for every non-empty signature."""
        summary = self.plan.select("sig", "sig_id", "n_unknown").join(
            self.counts.select("sig_id", F.col("n_matches").alias("n")), "sig_id", "left"
        )
        return summary.select(
            "sig",
            F.when(F.col("n_unknown") > 0, "unknown_term")
            .when(F.coalesce("n", F.lit(0)) == 0, "no_common_doc")
            .otherwise("ok").alias("status"),
            F.when(F.col("n_unknown") > 0, 0).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("n_matches"),
        )

    # -- per query -----------------------------------------------------------

    def for_queries(self, frame: DataFrame) -> DataFrame:
        """Replace ``sig_id`` by the ids of every query with that signature."""
        cols = [c for c in frame.columns if c != "sig_id"]
        ids = self.keyed.filter(F.col("sig") != "").join(self.plan.select("sig", "sig_id"), "sig")
        return ids.join(frame, "sig_id").select(self.id_col, *cols)

    def matches(self) -> DataFrame:
        """(query_id, doc_id, cosine, rank, score) for every match of every query."""
        return self._with_score(self._matches(self._by_query, self.id_col))

    def match_weights(self) -> DataFrame:
        """(query_id, doc_id, term, q_weight, d_weight) for every match of every query."""
        return self._matches(self._by_query, self.id_col, by_term=True)

    def query_status(self) -> DataFrame:
        """(query_id, status, n_matches); queries without terms are ``empty_query``."""
        joined = self.keyed.join(self.status, "sig", "left")
        return joined.select(
            self.id_col,
            F.when(F.col("sig") == "", "empty_query").otherwise(F.col("status")).alias("status"),
            F.when(F.col("sig") == "", 0).otherwise(F.col("n_matches")).cast("bigint").alias("n_matches"),
        )

    def search(self) -> DataFrame:
        """(query_id, position, doc_id, title, score, snippets): the top ``k`` answers of every query."""
        return self._shown(self.for_queries(self._hits))
