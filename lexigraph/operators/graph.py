"""Link graph and PageRank.

Links come from the whole-page text (edit comments included), are cut at the
first '#' or '|' and resolved against existing titles. Pages sharing a title
form one node, while ``N`` counts every page, so ranks need not sum to 1.

PageRank is iterative, so a driver loop runs it, one Spark job per round. The
edge list is joined with out-degrees once, hash-partitioned by source and
checkpointed, so no round moves the edges: each round shuffles only the rank
vector to meet them (or broadcasts it, when adaptive execution measures it
small) and the partially aggregated contributions by target. Every round's ranks are
written as a table in a state folder under the session's checkpoint folder,
which cuts the lineage, survives lost executors and lets a stopped run resume
from its last finished round.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexigraph.functions.text import LINK_TARGET, SEPARATORS_ONLY, WIKI_LINK, clean_title, upper_first
from lexigraph.session import work_dir
from lexigraph.storage import file_system, path_exists


def extract_links(pages: DataFrame) -> DataFrame:
    """(doc_id, link_no, src, dst): every ``[[...]]`` link of every page, left to right.

    ``link_no`` numbers the matches from 1 per document; inner texts made only
    of '#' and '|' give no row. ``dst`` is the inner text up to the first '#' or
    '|', first character upper-cased, not trimmed. A nested link is swallowed by
    its outer link.
    """
    found = pages.select(
        "doc_id",
        F.col("title").alias("src"),
        F.posexplode(F.regexp_extract_all(F.col("all_text"), F.lit(WIKI_LINK), F.lit(1))).alias("pos", "inner"),
    )
    return found.filter(~F.col("inner").rlike(SEPARATORS_ONLY)).select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("link_no"),
        "src",
        upper_first(F.regexp_extract(F.col("inner"), LINK_TARGET, 0)).alias("dst"),
    )


def link_edges(links: DataFrame, titles: DataFrame) -> DataFrame:
    """(src, dst): distinct links into existing, non-empty titles; self-links stay.

    Links are made distinct first, dealt by both ends. The join by target then has no
    step behind it that needs its partitioning, so the links to a hub page can be split.
    """
    existing = titles.select(F.col("title").alias("dst"))
    return links.filter(F.col("dst") != "").select("src", "dst").distinct().join(existing, "dst", "left_semi")


def graph_nodes(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, out_degree, targets): one row per distinct title, dangling ones included."""
    nodes = titles.select(F.col("title").alias("node")).distinct()
    out = edges.groupBy("src").agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.sort_array(F.collect_list("dst")).alias("targets"),
    )
    return nodes.join(out, nodes["node"] == out["src"], "left").select(
        "node",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("targets", F.array().cast("array<string>")).alias("targets"),
    )


def page_in_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, in_degree, has_self_link): links from other nodes, and whether it links to itself."""
    incoming = edges.groupBy("dst").agg(
        F.sum(F.when(F.col("src") != F.col("dst"), 1).otherwise(0)).alias("in_degree"),
        F.max(F.col("src") == F.col("dst")).alias("has_self_link"),
    )
    return nodes.join(incoming, nodes["node"] == incoming["dst"], "left").select(
        "node",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("has_self_link", F.lit(False)).alias("has_self_link"),
    )


def top_pages(ranks: DataFrame, titles: DataFrame, in_links: DataFrame, k: int = 100) -> DataFrame:
    """(position, doc_id, title, rank, in_degree): the ``k`` best-ranked titles, each with its smallest document id."""
    pages = titles.join(ranks.select("doc_id", "rank"), "doc_id").groupBy("title").agg(
        F.min("doc_id").alias("doc_id"), F.max("rank").alias("rank")
    )
    best = pages.orderBy(F.desc(F.round("rank", 12)), "doc_id").limit(k)
    order = Window.orderBy(F.desc(F.round("rank", 12)), "doc_id")  # over the k rows only
    return best.join(in_links, best["title"] == in_links["node"]).select(
        F.row_number().over(order).alias("position"), "doc_id", "title", "rank", "in_degree"
    )


def look_up_titles(requests: DataFrame, titles: DataFrame, ranks: DataFrame) -> DataFrame:
    """(request_id, title, doc_ids, rank) for every request, its title cleaned as page titles are.

    Popular titles are requested very often, so documents are gathered once per title
    and then joined to the requests.
    """
    known = titles.join(ranks.select("doc_id", "rank"), "doc_id").groupBy("title").agg(
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"), F.max("rank").alias("rank")
    )
    asked = requests.select("request_id", clean_title(F.col("title")).alias("title"))
    return asked.join(known, "title", "left").select(
        "request_id", "title", F.coalesce("doc_ids", F.array().cast("array<bigint>")).alias("doc_ids"), "rank"
    )


def wanted_pages(links: DataFrame, titles: DataFrame) -> DataFrame:
    """(target, n_links, n_source_docs): non-empty link targets that name no page.

    Links are counted per target, in two steps that combine before they shuffle, and only
    then compared with the titles: one row per target, however often it is linked.
    """
    per_page = links.filter(F.col("dst") != "").groupBy("dst", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    targets = per_page.groupBy(F.col("dst").alias("target")).agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_source_docs")
    )
    return targets.join(titles.select(F.col("title").alias("target")), "target", "left_anti")


def orphan_pages(pages: DataFrame, in_links: DataFrame) -> DataFrame:
    """(doc_id, title): documents whose title no other node links to."""
    linked = in_links.filter(F.col("in_degree") > 0).select(F.col("node").alias("title"))
    return pages.join(linked, "title", "left_anti").select("doc_id", "title")


def rank_contributions(edges: DataFrame, nodes: DataFrame, n_docs: int) -> DataFrame:
    """(node, contribution): link mass received in the first round from the uniform start."""
    degree = nodes.select(F.col("node").alias("src"), "out_degree")
    return (
        edges.join(degree, "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.lit(1.0 / n_docs) / F.col("out_degree")).alias("contribution"))
    )


def dangling_mass(nodes: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row with ``mass``: the total rank held by nodes without out-links (0 if none)."""
    dangling = nodes.filter(F.col("out_degree") == 0).select("node")
    return ranks.join(dangling, "node", "left_semi").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass"))


def rank_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row with ``l1``: the L1 distance between two rank vectors over the same nodes."""
    joined = old.select("node", F.col("rank").alias("a")).join(new.select("node", F.col("rank").alias("b")), "node")
    return joined.agg(F.coalesce(F.sum(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("l1"))


@dataclass
class PageRankResult:
    """Final ranks (node, rank), per-round trace and the state folder that holds them."""

    ranks: DataFrame
    trace: list[dict] = field(default_factory=list)
    state_dir: str = ""

    @property
    def rounds(self) -> int:
        return len(self.trace)

    @property
    def last_delta(self) -> float | None:
        return self.trace[-1]["l1_delta"] if self.trace else None

    def trace_frame(self, spark: SparkSession) -> DataFrame:
        schema = "round int, dangling_mass double, l1_delta double, rank_sum double"
        rows = [(t["round"], t["dangling_mass"], t["l1_delta"], t["rank_sum"]) for t in self.trace]
        return spark.createDataFrame(rows, schema)


def _remove(spark: SparkSession, path: str) -> None:
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def _read_trace(spark: SparkSession, state_dir: str) -> list[dict]:
    path = f"{state_dir}/trace"
    if not path_exists(spark, path):
        return []
    schema = "round int, dangling_mass double, l1_delta double, rank_sum double, next_dangling double, ranks string"
    rows = spark.read.schema(schema).json(path).orderBy("round").collect()
    return [r.asDict() for r in rows]


def _write_trace(spark: SparkSession, state_dir: str, entry: dict) -> None:
    """Record a finished round; written only after the round's rank table is committed."""
    fs, hpath = file_system(spark, f"{state_dir}/trace/round-{entry['round']:04d}.json")
    out = fs.create(hpath, True)
    out.write(bytearray(json.dumps(entry).encode("utf-8")))
    out.close()


EDGES_PER_PARTITION = 2_000_000


def _digest(rows: DataFrame, *columns: str) -> tuple[int, str]:
    """The number of rows, and a text that differs between tables, whatever the order of their rows."""
    row = F.xxhash64(*columns)
    n, first, second = rows.agg(
        F.count(F.lit(1)), F.coalesce(F.bit_xor(row), F.lit(0)), F.coalesce(F.bit_xor(F.xxhash64(row, columns[0])), F.lit(0))
    ).first()
    return n, f"{n}-{first & (2**64 - 1):016x}{second & (2**64 - 1):016x}"


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    n_docs: int,
    damping: float = 0.85,
    tol: float = 0.001,
    max_iter: int = 100,
    state_dir: str | None = None,
    partitions: int | None = None,
    stop_after: int | None = None,
) -> PageRankResult:
    """PageRank until the L1 change of a round is below ``tol`` (at least one round, at most ``max_iter``).

    One round: ``r'(v) = d * sum(r(u) / out(u) for u -> v) + (1 - d) / N + d * S / N``,
    ``S`` being the rank held by nodes without out-links. Returns the ranks of
    the stopping round. Finished rounds are kept in ``state_dir``, in a folder named for
    the graph and the parameters: a later run on the same graph resumes after the last
    finished round with the same result, and another graph starts afresh. ``stop_after``
    ends the run early after that many rounds of this call (for interrupted runs).

    Each round is one Spark job: the new ranks are written to the state folder
    while ``observe`` collects the round's L1 change, next dangling mass and
    rank total from the same pass.
    """
    spark = edges.sparkSession
    state = state_dir or work_dir(spark, "pagerank")
    node_ranks = nodes.select("node", F.col("out_degree").cast("bigint").alias("out_degree"))
    if n_docs == 0:
        return PageRankResult(node_ranks.select("node", F.lit(0.0).alias("rank")).limit(0), [], state)

    shares = edges.join(node_ranks.select(F.col("node").alias("src"), "out_degree"), "src").select(
        "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("share")
    )
    n_edges, edge_digest = _digest(shares, "src", "dst", "share")
    _, node_digest = _digest(node_ranks, "node")  # pages without links stand in no edge
    state = f"{state}/{edge_digest}-{node_digest}-{n_docs}-{damping}-{tol}-{max_iter}"
    n_parts = partitions or max(1, -(-n_edges // EDGES_PER_PARTITION))
    links = shares.repartition(n_parts, "src").sortWithinPartitions("src").checkpoint(eager=True)

    trace = _read_trace(spark, state)
    if trace:
        done = trace[-1]
        current = spark.read.parquet(f"{state}/{done['ranks']}")
        dangling = done["next_dangling"]
        if done["l1_delta"] < tol or done["round"] >= max_iter:
            return PageRankResult(current.select("node", "rank"), trace, state)
    else:
        current = node_ranks.withColumn("rank", F.lit(1.0 / n_docs))
        dangling = current.filter(F.col("out_degree") == 0).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))
        ).first()[0]

    teleport = (1.0 - damping) / n_docs
    written_here: list[str] = []
    run = uuid.uuid4().hex[:12]
    rounds_here = 0
    while True:
        round_no = len(trace) + 1
        spread = F.lit(teleport + damping * dangling / n_docs)
        ranked = current.select("node", "out_degree", "rank")
        received = links.join(ranked.select(F.col("node").alias("src"), F.col("rank").alias("r")), "src").select(
            F.col("dst").alias("node"), (F.col("r") * F.col("share")).alias("mass"),
            F.lit(None).cast("bigint").alias("out_degree"), F.lit(None).cast("double").alias("previous"),
        )
        own = ranked.select("node", F.lit(0.0).alias("mass"), "out_degree", F.col("rank").alias("previous"))
        new = (
            received.unionByName(own)
            .groupBy("node")
            .agg(
                F.sum("mass").alias("mass"),
                F.max("out_degree").alias("out_degree"),
                F.max("previous").alias("previous"),
            )
            .select("node", "out_degree", (F.lit(damping) * F.col("mass") + spread).alias("rank"), "previous")
        )
        observed = Observation(f"pagerank-round-{round_no}")
        new = new.observe(
            observed,
            F.coalesce(F.sum(F.abs(F.col("rank") - F.col("previous"))), F.lit(0.0)).alias("l1"),
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("next_dangling"),
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
        )
        ranks = f"round-{round_no:04d}-{run}"
        path = f"{state}/{ranks}"
        new.select("node", "out_degree", "rank").write.parquet(path)
        stats = observed.get
        current = spark.read.parquet(path)
        entry = {
            "round": round_no,
            "dangling_mass": float(dangling),
            "l1_delta": float(stats["l1"]),
            "rank_sum": float(stats["rank_sum"]),
            "next_dangling": float(stats["next_dangling"]),
            "ranks": ranks,
        }
        _write_trace(spark, state, entry)
        trace.append(entry)
        written_here.append(path)
        for old in written_here[:-2]:
            _remove(spark, old)
        written_here = written_here[-2:]
        dangling = entry["next_dangling"]
        rounds_here += 1
        if entry["l1_delta"] < tol or round_no >= max_iter:
            break
        if stop_after is not None and rounds_here >= stop_after:
            break
    return PageRankResult(current.select("node", "rank"), trace, state)


def pagerank_step(edges: DataFrame, nodes: DataFrame, n_docs: int, damping: float = 0.85) -> DataFrame:
    """(node, rank) after exactly one round from the uniform start."""
    return pagerank(edges, nodes, n_docs, damping=damping, max_iter=1).ranks


def rank_table(ranks: DataFrame, titles: DataFrame) -> DataFrame:
    """(doc_id, title, rank): every page gets its title's node rank."""
    return titles.join(ranks, titles["title"] == ranks["node"]).select("doc_id", "title", "rank")
