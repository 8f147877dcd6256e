"""Source state: dispatch marks, round changes, header refresh and staleness.

Each update is an equi-join of the source table with a small set of keys,
followed by ``when`` expressions; the result is a new source table for the
caller to write to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.operators.planning import first_page_url, priority_order, state_filter, state_in
from crawlframe.operators.records import with_positions
from crawlframe.operators.results import is_object

# Request pseudo-headers a browser reports that must not be replayed as headers.
PSEUDO_HEADERS = (":authority", ":method", ":path", ":scheme")

# Routing keys of list-crawl messages: a key prefix on the direct exchange, or
# the plain queue name on the default exchange.
LIST_KEY_PREFIX = "crawl.list."
LIST_QUEUE = "list"


def body_source_ids(messages: DataFrame) -> DataFrame:
    """Distinct ``source_id`` of message bodies that are JSON objects holding one."""
    doc = F.try_parse_json("body")
    sid = F.try_variant_get(doc, "$.source_id", "string")
    return (messages.select(F.when(is_object(doc), sid).alias("source_id"))
            .filter(F.col("source_id").isNotNull()).distinct())


def _mark(sources: DataFrame, keys: DataFrame, sets: dict[str, Column]) -> DataFrame:
    flagged = sources.join(keys.withColumn("_hit", F.lit(True)), "source_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return flagged.withColumns({k: F.when(hit, v).otherwise(F.col(k)) for k, v in sets.items()}).drop("_hit")


def mark_dispatched(sources: DataFrame, messages: DataFrame, now: datetime) -> DataFrame:
    """State 1 and ``distributed_at`` now on sources whose envelope was published."""
    return _mark(sources, body_source_ids(messages),
                 {"state": F.lit(1), "distributed_at": F.lit(now).cast("timestamp")})


def mark_queued(sources: DataFrame, messages: DataFrame) -> DataFrame:
    """State 3 on every source whose id was sent to the list queue."""
    to_list = F.col("routing_key").startswith(LIST_KEY_PREFIX) | (F.col("routing_key") == LIST_QUEUE)
    return _mark(sources, body_source_ids(messages.filter(to_list)), {"state": F.lit(3)})


def advance_round(sources: DataFrame, open_states: Sequence[int] = (0, 3, -1, 101)) -> DataFrame:
    """Reset every state to 0 and add 1 to every round when no source is still open.

    The test is a global aggregate, evaluated once as a scalar subquery.
    """
    any_open = sources.agg(F.coalesce(F.bool_or(state_in(open_states)), F.lit(False))).scalar()
    go = ~any_open
    return sources.withColumns({
        "state": F.when(go, F.lit(0)).otherwise(F.col("state")),
        "round": F.when(go, F.col("round") + 1).otherwise(F.col("round")),
    })


def dispatch_summary(sources: DataFrame, messages: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Attempted and sent counts per batch of ``batch_size`` pending sources in priority order."""
    pending = sources.filter(state_filter([0])).select("source_id", "priority")
    numbered = with_positions(pending, priority_order(), "_pos")
    sent = body_source_ids(messages).withColumn("_sent", F.lit(True))
    batched = numbered.join(sent, "source_id", "left").withColumn(
        "batch", F.floor((F.col("_pos") - 1) / F.lit(batch_size)).cast("long"))
    return batched.groupBy("batch").agg(
        F.count(F.lit(1)).cast("long").alias("attempted"),
        F.count_if(F.coalesce(F.col("_sent"), F.lit(False))).cast("long").alias("sent"))


def mark_batch_dispatched(sources: DataFrame, batch: DataFrame, sent: DataFrame, now: datetime) -> DataFrame:
    """State 1 and ``distributed_at`` on batch sources that were sent; other rows unchanged."""
    keys = batch.select("source_id").join(sent.select("source_id"), "source_id", "left_semi")
    return _mark(sources, keys, {"state": F.lit(1), "distributed_at": F.lit(now).cast("timestamp")})


def without_pseudo_headers(headers: Column) -> Column:
    return F.map_filter(headers, lambda k, _: ~k.isin(*PSEUDO_HEADERS))


def matched_captures(sources: DataFrame, captures: DataFrame) -> DataFrame:
    """Captures whose landing page and request URL equal a source's landing page and first-page URL."""
    keys = sources.select("source_id", F.col("landing_url").alias("_landing"),
                          first_page_url().alias("_first_url"))
    joined = captures.join(keys, (captures["landing_url"] == F.col("_landing"))
                           & (captures["request_url"] == F.col("_first_url")), "inner")
    return joined.select("capture_id", "source_id", "captured_at",
                         without_pseudo_headers(F.col("headers")).alias("headers"))


def latest_headers(matched: DataFrame) -> DataFrame:
    """Per source, the headers of the latest matching capture (then the greatest id)."""
    return matched.groupBy("source_id").agg(
        F.max_by("headers", F.struct("captured_at", "capture_id")).alias("_new_headers"))


def header_refresh(sources: DataFrame, captures: DataFrame) -> DataFrame:
    """The source table with ``request_params.headers`` replaced where a capture matched.

    Adds ``refreshed``; unmatched sources keep their headers.
    """
    latest = latest_headers(matched_captures(sources, captures))
    joined = sources.join(latest, "source_id", "left")
    refreshed = F.col("_new_headers").isNotNull()
    params = F.col("request_params").withField(
        "headers", F.when(refreshed, F.col("_new_headers")).otherwise(F.col("request_params.headers")))
    return (joined.withColumn("request_params", F.when(F.col("request_params").isNull(), F.col("request_params"))
                              .otherwise(params))
            .withColumn("refreshed", refreshed).drop("_new_headers"))


def stale_sources(sources: DataFrame, fetches: DataFrame, now: datetime,
                  age: timedelta = timedelta(days=7)) -> DataFrame:
    """Dispatched sources (state 1 or 3) older than ``age`` with no page fetched since dispatch.

    No fetch at or after the dispatch time is the same as a latest fetch before
    it, so fetches are reduced to one row per source (map-side) before the join.
    """
    cutoff = F.lit(now - age).cast("timestamp")
    old = sources.filter(state_filter([1, 3]) & (F.col("distributed_at") <= cutoff)) \
        .select("source_id", "distributed_at")
    latest = fetches.groupBy("source_id").agg(F.max("fetched_at").alias("last_fetched_at"))
    out = old.join(latest, "source_id", "left")
    return (out.filter(F.col("last_fetched_at").isNull() | (F.col("last_fetched_at") < F.col("distributed_at")))
            .select("source_id", "distributed_at", "last_fetched_at"))


def first_links(links: DataFrame, seen: DataFrame) -> DataFrame:
    """Links whose key is unseen, keeping the first of each key by ``(source_id, round, page, pos)``.

    One aggregation picks the smallest struct per key, so a key repeated on
    many pages combines map-side instead of travelling as a join.
    """
    keyed = links.filter(F.col("detail_key").isNotNull())  # an item without URL and body is no link
    fresh = keyed.join(seen.select("detail_key"), "detail_key", "left_anti")
    first = F.min(F.struct("source_id", "round", "page", "pos", "detail_url", "detail_body"))
    return (fresh.groupBy("detail_key").agg(first.alias("_first"))
            .select("detail_key", "_first.*"))



def retired_links(seen: DataFrame, links: DataFrame) -> DataFrame:
    """Links fetched before that the newest round of their source no longer yields.

    Only sources whose current crawl yields some link are considered, so a source
    that failed on its first page does not retire its whole history. Both
    joins are keyed on ``(source_id, detail_key)`` or ``source_id`` over
    distinct keys, so no source's links travel to a single task.
    """
    newest = links.groupBy("source_id").agg(F.max("round").alias("round"))
    current = links.join(newest, ["source_id", "round"], "left_semi").select("source_id", "detail_key").distinct()
    crawled = current.select("source_id").distinct()
    return (seen.join(crawled, "source_id", "left_semi")
            .join(current, ["source_id", "detail_key"], "left_anti")
            .select("detail_key", "source_id", "detail_url", "first_seen"))

__all__ = [
    "body_source_ids", "mark_dispatched", "mark_queued", "advance_round", "dispatch_summary",
    "mark_batch_dispatched", "matched_captures", "header_refresh", "latest_headers",
    "stale_sources", "first_links", "retired_links", "PSEUDO_HEADERS", "Window",
]


# DuckDB statements of the state updates. A message names a source when its
# body is a JSON object with a source_id member.
_SENT_SQL = """
SELECT DISTINCT json_extract_string(body, '$.source_id') AS source_id
FROM queue_messages
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""

MARK_QUEUED_SQL = """
WITH sent AS (
  SELECT DISTINCT json_extract_string(body, '$.source_id') AS source_id
  FROM queue_messages
  WHERE (starts_with(routing_key, 'crawl.list.') OR routing_key = 'list')
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
SELECT c.source_id, CASE WHEN s.source_id IS NOT NULL THEN 3 ELSE c.state END AS state
FROM site_configs c LEFT JOIN sent s ON s.source_id = c.source_id
"""

ADVANCE_ROUND_SQL = """
WITH o AS (SELECT coalesce(bool_or(state IN (0, 3, -1, 101)), false) AS still_open FROM site_configs)
SELECT source_id, CASE WHEN o.still_open THEN state ELSE 0 END AS state,
       CASE WHEN o.still_open THEN round ELSE round + 1 END AS round
FROM site_configs, o
"""

DISPATCH_SUMMARY_SQL = """
WITH p AS (
  SELECT source_id, row_number() OVER (ORDER BY coalesce(priority, 0) DESC, source_id) - 1 AS num
  FROM site_configs WHERE state = 0),
sent AS (""" + _SENT_SQL + """)
SELECT CAST(p.num // 1000 AS BIGINT) AS batch, CAST(count(*) AS BIGINT) AS attempted,
       CAST(count(s.source_id) AS BIGINT) AS sent
FROM p LEFT JOIN sent s ON s.source_id = p.source_id
GROUP BY p.num // 1000
"""

STALE_SOURCES_SQL = """
WITH latest AS (SELECT source_id, max(fetched_at) AS last_fetched_at FROM page_fetches GROUP BY source_id)
SELECT c.source_id, c.distributed_at, l.last_fetched_at
FROM site_configs c LEFT JOIN latest l ON l.source_id = c.source_id
WHERE c.state IN (1, 3) AND c.distributed_at <= TIMESTAMPTZ '2024-03-25 00:00:00+00'
  AND (l.last_fetched_at IS NULL OR l.last_fetched_at < c.distributed_at)
"""

# DuckDB statements of capture matching and header refresh: a capture matches
# a source when its landing page and request URL equal the source's landing
# page and first-page URL; the latest match per source replaces its headers.
_MATCHED_SQL = """
WITH keys AS (
  SELECT source_id, landing_url,
         CASE WHEN contains(request_params.api_url, '{0}')
              THEN replace(request_params.api_url, '{0}', CAST(pagination.start AS VARCHAR))
              ELSE request_params.api_url END AS first_url
  FROM site_configs)
SELECT c.capture_id, k.source_id, c.captured_at,
       map_from_entries(list_filter(map_entries(c.headers),
                                    lambda e: e.key NOT IN (':authority', ':method', ':path', ':scheme'))) AS headers
FROM header_captures c JOIN keys k ON c.landing_url = k.landing_url AND c.request_url = k.first_url
"""

MATCHED_CAPTURES_SQL = _MATCHED_SQL

HEADER_REFRESH_SQL = """
WITH matched AS (""" + _MATCHED_SQL + """),
latest AS (
  SELECT source_id, headers FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM matched) WHERE rn = 1)
SELECT s.source_id,
       CASE WHEN l.source_id IS NOT NULL THEN l.headers ELSE s.request_params.headers END AS headers,
       l.source_id IS NOT NULL AS refreshed
FROM site_configs s LEFT JOIN latest l ON l.source_id = s.source_id
"""

MARK_DISPATCHED_SQL = """
WITH sent AS (""" + _SENT_SQL + """)
SELECT c.source_id, CASE WHEN s.source_id IS NOT NULL THEN 1 ELSE c.state END AS state,
       CASE WHEN s.source_id IS NOT NULL THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' ELSE c.distributed_at END
         AS distributed_at
FROM site_configs c LEFT JOIN sent s ON s.source_id = c.source_id
"""
