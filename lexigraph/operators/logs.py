"""Search-log hygiene and analytics.

The log is redelivered at least once for some rows, so every report starts from
one row per ``query_id``. One monitoring session sends a large share of all
requests with the same short query, so every aggregation here is a hash
aggregate with map-side combining: the hot session or query collapses to one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexigraph.functions.text import normalized_query, utc_day

# The same queries in DuckDB SQL over a view ``search_log``; tests compare the operators with them.
_NORMALIZED_SQL = (
    "array_to_string(list_filter(regexp_split_to_array(lower(coalesce(query, '')), '[ \\t\\n\\v\\f\\r]+'), "
    "lambda x: x <> ''), ' ')"
)
_UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(epoch_us(issued_at) / 86400000000) AS INTEGER))"

DEDUPLICATED_LOG_SQL = """
SELECT query_id, session_id, issued_at, received_at, client, query, clicked_title
FROM search_log
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY received_at) = 1
"""

DAILY_TOP_QUERIES_SQL = f"""
WITH logged AS ({DEDUPLICATED_LOG_SQL}),
counted AS (
  SELECT {_UTC_DAY_SQL} AS day, {_NORMALIZED_SQL} AS normalized_query, count(*) AS n_requests
  FROM logged GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, normalized_query) AS INTEGER) AS rank_no,
       normalized_query, n_requests
FROM counted WHERE normalized_query <> ''
QUALIFY rank_no <= 20
"""

SESSION_SUMMARY_SQL = f"""
WITH logged AS ({DEDUPLICATED_LOG_SQL})
SELECT session_id, count(*) AS n_queries,
       count(DISTINCT CASE WHEN {_NORMALIZED_SQL} <> '' THEN {_NORMALIZED_SQL} END) AS n_distinct_queries,
       min(issued_at) AS first_issued, max(issued_at) AS last_issued,
       count(*) / (SELECT count(*) FROM logged) AS share
FROM logged GROUP BY session_id
"""

LOG_COLUMNS = ("query_id", "session_id", "issued_at", "received_at", "client", "query", "clicked_title")


def dedup_search_log(log: DataFrame) -> DataFrame:
    """One row per query_id: the copy received first (copies agree in the other columns)."""
    first = log.groupBy("query_id").agg(
        F.min(F.struct("received_at", *[c for c in LOG_COLUMNS if c not in ("query_id", "received_at")])).alias("r")
    )
    return first.select("query_id", *[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS if c != "query_id"])


def with_normalized(log: DataFrame) -> DataFrame:
    """Add ``normalized_query`` ('' for null and blank queries) and the UTC ``day``."""
    return log.withColumn("normalized_query", normalized_query(F.col("query"))).withColumn(
        "day", utc_day(F.col("issued_at"))
    )


def popular_queries(log: DataFrame, top: int = 20) -> DataFrame:
    """(day, rank_no, normalized_query, n_requests): the ``top`` most asked queries of each day."""
    counted = (
        with_normalized(log)
        .filter(F.col("normalized_query") != "")
        .groupBy("day", "normalized_query")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    order = Window.partitionBy("day").orderBy(F.desc("n_requests"), F.asc("normalized_query"))
    return (
        counted.withColumn("rank_no", F.row_number().over(order))
        .filter(F.col("rank_no") <= top)
        .select("day", F.col("rank_no").cast("int"), "normalized_query", "n_requests")
    )


def session_activity(log: DataFrame) -> DataFrame:
    """Per session: requests, distinct non-empty queries, first and last request, share of all requests."""
    norm = with_normalized(log)
    total = log.select(F.count(F.lit(1))).scalar()
    return norm.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.countDistinct(F.when(F.col("normalized_query") != "", F.col("normalized_query"))).alias("n_distinct_queries"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    ).withColumn("share", F.col("n_queries") / total.cast("double"))


def zero_result_queries(log: DataFrame, status: DataFrame) -> DataFrame:
    """Normalised queries that found nothing: reason, requests, sessions, first and last asked."""
    failed = with_normalized(log).join(status.filter(F.col("status") != "ok"), "query_id")
    return failed.groupBy("normalized_query").agg(
        F.min("status").alias("status"),
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("session_id").alias("n_sessions"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    )


def unknown_query_terms(qterms: DataFrame, terms: DataFrame, log: DataFrame) -> DataFrame:
    """Query terms found in no page, with the queries and sessions that used them."""
    unknown = qterms.join(terms.select("term"), "term", "left_anti")
    return unknown.join(log.select("query_id", "session_id"), "query_id").groupBy("term").agg(
        F.countDistinct("query_id").alias("n_queries"),
        F.countDistinct("session_id").alias("n_sessions"),
    )


def click_rank_evaluation(log: DataFrame, results: DataFrame) -> DataFrame:
    """Position of the clicked title in each clicked query's top hits (null if absent)."""
    clicked = log.filter(F.col("clicked_title").isNotNull()).select("query_id", "clicked_title")
    hits = results.select("query_id", "position", F.col("title").alias("clicked_title"))
    found = clicked.join(hits, ["query_id", "clicked_title"]).groupBy("query_id").agg(
        F.min("position").alias("click_position")
    )
    return clicked.join(found, "query_id", "left").select(
        "query_id", "clicked_title", F.col("click_position").cast("int")
    )


def search_quality_daily(log: DataFrame, status: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per UTC day: queries, answered queries, clicked queries and mean reciprocal rank of clicks."""
    joined = (
        log.select("query_id", utc_day(F.col("issued_at")).alias("day"), "clicked_title")
        .join(status.select("query_id", "status"), "query_id", "left")
        .join(clicks.select("query_id", "click_position"), "query_id", "left")
    )
    clicked = F.col("clicked_title").isNotNull()
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
        F.count(F.when(clicked, 1)).alias("n_clicked"),
        F.avg(F.when(clicked, F.coalesce(1.0 / F.col("click_position"), F.lit(0.0)))).alias("mrr"),
    )


def traffic_breakdown(log: DataFrame, status: DataFrame) -> DataFrame:
    """Requests, sessions and clicked requests by day, client and status, with every subtotal and the total.

    ``by_day``, ``by_client`` and ``by_status`` say what a row is split by, so a null client that
    was logged differs from a subtotal over all clients. A session is reduced to one row per
    combination before the subtotals are formed.
    """
    splits = ["day", "client", "status"]
    per_session = log.withColumn("day", utc_day(F.col("issued_at"))).join(status.select("query_id", "status"), "query_id").groupBy(
        *splits, "session_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.count("clicked_title").alias("clicked"))
    return per_session.cube(*splits).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in splits],
        F.sum("n").alias("n_requests"), F.countDistinct("session_id").alias("n_sessions"), F.sum("clicked").alias("n_clicked"),
    ).select(*[f"by_{c}" for c in splits], *splits, "n_requests", "n_sessions", "n_clicked")
