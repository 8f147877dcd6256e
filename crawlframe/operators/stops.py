"""Where each stored crawl stops, and why.

A crawl walks the pages of one source and round in order and stops at the first
page that is either a *repeat* (a 200 whose body equals the body of the nearest
earlier 200; before the first 200 that body is the empty string) or the n-th
failure in a row (any status other than 200, a missing status included).

The rule is sequential, but a single window over a whole source would put a
large source into one task. The scan is therefore blocked:

1. page rows are hash-partitioned once on ``(source_id, round, block)``, where a
   block spans a fixed range of page numbers, so a large source spreads over
   many tasks;
2. windows inside each block give the running state of every row;
3. a small table with one row per block carries the state from earlier blocks
   (rows before, the last successful body hash, the last success position);
4. joining that carry back yields exact per-row flags with no further shuffle
   of the page rows, whose partitioning already matches the join key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions import EMPTY_MD5

PAGE_KEY = ["source_id", "round", "page"]
CRAWL_KEY = ["source_id", "round"]
BLOCK_KEY = ["source_id", "round", "block"]

# Span of page numbers that one scan block covers. A block is the unit of
# sequential work, so it bounds the rows one window partition can hold.
BLOCK_PAGES = 4096

STOP_REASONS = ("repeated", "failed", "nothing_new", "same_items", "exhausted")


def is_ok(status: Column | None = None) -> Column:
    """A page succeeded only with status 200; a missing status is a failure."""
    return (status if status is not None else F.col("status_code")).eqNullSafe(200)


def with_block(df: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    return df.withColumn("block", F.floor(F.col("page") / F.lit(block_pages)).cast("long"))


def dedup_pages(fetches: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """One row per page key ``(source_id, round, page)``.

    Copies keep the earliest ``fetched_at``, then the lowest status (nulls
    last), then the smallest body. The result is hash-partitioned on
    ``(source_id, round, block)``, the layout the stop scan works in.
    """
    # Rows with a null key belong to no crawl. Filtering them here, on every
    # key column, gives every branch of a plan the same filters above the
    # scan, so the page shuffle is computed once and reused by all of them.
    keyed = with_block(fetches, block_pages).filter(
        F.col("source_id").isNotNull() & F.col("round").isNotNull() & F.col("block").isNotNull())
    blocked = keyed.repartition(*BLOCK_KEY)
    order = Window.partitionBy(*BLOCK_KEY, "page").orderBy(
        F.col("fetched_at").asc_nulls_last(),
        F.col("status_code").asc_nulls_last(),
        F.col("body").asc_nulls_last(),
    )
    return (blocked.withColumn("_copy", F.row_number().over(order))
            .filter(F.col("_copy") == 1).drop("_copy"))


class PageScan(NamedTuple):
    """Flagged page rows and the per-block directory that goes with them."""

    pages: DataFrame
    blocks: DataFrame


def scan_pages(pages: DataFrame, max_consecutive_failures: int = 1) -> PageScan:
    """Flag repeats and failure runs on deduplicated, blocked pages.

    Keeps the page key, ``block``, ``status_code``, ``body`` and ``fetched_at``,
    and adds ``is_ok``, ``body_md5``, ``is_repeated``, ``is_failed``, ``seq`` (1-based
    position of the page within its crawl) and ``ok_before`` (successful pages
    strictly before it).
    """
    n = int(max_consecutive_failures)
    if n < 1:
        raise ValueError("max_consecutive_failures must be at least 1")
    ok = F.col("is_ok")
    # Both passes below need exactly these columns, so they read the same
    # scan and share one page shuffle instead of each reading the pages.
    pages = pages.select(*BLOCK_KEY, "page", "status_code", "body", "fetched_at")
    in_block = Window.partitionBy(*BLOCK_KEY).orderBy("page")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)

    # A null body equals no other body, so it gets a hash of its own.
    body_hash = F.coalesce(F.md5("body"), F.concat(F.lit("null#"), F.col("page").cast("string")))
    rows = (pages.withColumn("is_ok", is_ok())
            .withColumn("body_md5", F.md5("body"))
            .withColumn("_h", body_hash)
            .withColumn("_rn", F.row_number().over(in_block)))
    rows = rows.withColumns({
        "_last_ok_rn": F.max(F.when(ok, F.col("_rn"))).over(upto),
        "_ok_in_block_before": F.coalesce(F.count_if(ok).over(before), F.lit(0)),
        "_prev_h": F.last(F.when(ok, F.col("_h")), ignorenulls=True).over(before),
    })

    blocks = rows.groupBy(*BLOCK_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(ok).alias("_n_ok"),
        F.max(F.when(ok, F.col("_rn"))).alias("_blk_last_ok_rn"),
        F.max_by("_h", F.when(ok, F.col("page"))).alias("_blk_last_h"),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
    )
    earlier = Window.partitionBy(*CRAWL_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks
              .withColumn("_rows_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .withColumn("_ok_rows_before", F.coalesce(F.sum("_n_ok").over(earlier), F.lit(0)))
              .withColumn("_carry_h", F.last("_blk_last_h", ignorenulls=True).over(earlier)))
    blocks = (blocks.withColumn("_blk_last_ok_seq", F.col("_rows_before") + F.col("_blk_last_ok_rn"))
              .withColumn("_carry_last_ok_seq", F.max("_blk_last_ok_seq").over(earlier)))
    carry = blocks.select(*BLOCK_KEY, "_rows_before", "_ok_rows_before", "_carry_h", "_carry_last_ok_seq")

    joined = rows.join(per_block_side(carry), BLOCK_KEY, "inner")
    seq = F.col("_rows_before") + F.col("_rn")
    last_ok_seq = F.coalesce(F.col("_rows_before") + F.col("_last_ok_rn"), F.col("_carry_last_ok_seq"), F.lit(0))
    prev_h = F.coalesce(F.col("_prev_h"), F.col("_carry_h"), F.lit(EMPTY_MD5))
    flagged = joined.withColumns({
        "seq": seq,
        "ok_before": F.col("_ok_rows_before") + F.col("_ok_in_block_before"),
        "is_repeated": ok & (F.col("_h") == prev_h),
        "is_failed": ~ok & ((seq - last_ok_seq) >= F.lit(n)),
    }).drop("_h", "_rn", "_last_ok_rn", "_ok_in_block_before", "_prev_h",
            "_rows_before", "_ok_rows_before", "_carry_h", "_carry_last_ok_seq")
    return PageScan(flagged, blocks.select(*BLOCK_KEY, "first_page", "last_page"))


def stops_from_flags(flagged: DataFrame, extra_flag: str | None = None) -> DataFrame:
    """Stop page, reason and counts per ``(source_id, round)``.

    ``requested`` counts pages up to and including the stop page (all pages
    when there is none); ``accepted`` counts 200 pages strictly before it.
    With ``extra_flag``, that boolean column is a third stop rule, checked after
    repeats and failures; its name is the reason.
    """
    flags = [F.col("is_repeated"), F.col("is_failed")]
    if extra_flag:
        flags.append(F.col(extra_flag))
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    at_flag = F.when(any_flag, F.col("page"))
    aggs = [
        F.min(at_flag).alias("stop_page"),
        F.min_by("is_repeated", at_flag).alias("_rep"),
        F.min_by("is_failed", at_flag).alias("_fail"),
        F.min_by("seq", at_flag).alias("_req"),
        F.min_by("ok_before", at_flag).alias("_acc"),
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("is_ok")).alias("_total_ok"),
    ]
    out = flagged.groupBy(*CRAWL_KEY).agg(*aggs)
    reason = (F.when(F.col("stop_page").isNull(), F.lit("exhausted"))
              .when(F.col("_rep"), F.lit("repeated"))
              .when(F.col("_fail"), F.lit("failed"))
              .otherwise(F.lit(extra_flag)))
    return out.select(
        *CRAWL_KEY,
        "stop_page",
        reason.alias("stop_reason"),
        F.coalesce(F.col("_req"), F.col("_total")).alias("requested"),
        F.coalesce(F.col("_acc"), F.col("_total_ok")).alias("accepted"),
    )


def per_block_side(table: DataFrame) -> DataFrame:
    """Mark a one-row-per-block table as the hash-built side of its join with page rows.

    The page rows are already hash-partitioned on the block key, so the join
    shuffles only this small table. The hint also keeps adaptive execution
    from broadcasting the page rows, bodies included, when a small run makes
    them look small; the per-block table is not broadcast either, as its size
    grows with the number of crawls.
    """
    return table.hint("shuffle_hash")


def stop_directory(blocks: DataFrame, stops: DataFrame) -> DataFrame:
    """One row per block carrying its crawl's stop page, for a co-partitioned join."""
    return blocks.join(stops.select(*CRAWL_KEY, "stop_page", "stop_reason"), CRAWL_KEY, "inner")


def before_stop(stop_page: Column | None = None) -> Column:
    """True for pages strictly before the stop page (all pages when there is none)."""
    sp = stop_page if stop_page is not None else F.col("stop_page")
    return sp.isNull() | (F.col("page") < sp)


def upto_stop(stop_page: Column | None = None) -> Column:
    """True for pages up to and including the stop page."""
    sp = stop_page if stop_page is not None else F.col("stop_page")
    return sp.isNull() | (F.col("page") <= sp)


def crawl_stop_pages(fetches: DataFrame, max_consecutive_failures: int = 1) -> DataFrame:
    """Stop page, stop reason, requested and accepted counts per source and round."""
    scan = scan_pages(dedup_pages(fetches), max_consecutive_failures)
    return stops_from_flags(scan.pages)


def stats_from_scan(scan: PageScan, stops: DataFrame) -> DataFrame:
    """Totals, successes, failed pages and the stop per source and round, from a finished scan.

    ``success`` counts requested 200 pages, so a repeat stop page counts;
    ``fail`` lists the requested non-200 pages in ascending order.
    """
    failures = (scan.pages.filter(~F.col("is_ok")).select(*BLOCK_KEY, "page")
                .join(per_block_side(stop_directory(scan.blocks, stops).select(*BLOCK_KEY, "stop_page")), BLOCK_KEY)
                .filter(upto_stop())
                .groupBy(*CRAWL_KEY)
                .agg(F.sort_array(F.collect_list("page")).alias("fail"), F.max("page").alias("_last_fail")))
    return (stops.join(failures, CRAWL_KEY, "left")
            .select(
                *CRAWL_KEY,
                F.col("requested").alias("total"),
                (F.col("accepted") + F.when(F.col("stop_reason").isin("repeated", "nothing_new", "same_items"), 1).otherwise(0))
                .cast("long").alias("success"),
                F.coalesce(F.col("fail"), F.array().cast("array<bigint>")).alias("fail"),
                F.coalesce(F.col("_last_fail"), F.lit(-1).cast("bigint")).alias("last_fail"),
                "stop_reason",
                "stop_page",
            ))


def crawl_stats(fetches: DataFrame, max_consecutive_failures: int = 1) -> DataFrame:
    """Statistics per source and round of the stored crawl (see :func:`stats_from_scan`)."""
    scan = scan_pages(dedup_pages(fetches), max_consecutive_failures)
    return stats_from_scan(scan, stops_from_flags(scan.pages))


# DuckDB statement of the stop rule with one failure allowed: copies of a page
# key keep the earliest fetch; a crawl stops at its first repeat (a 200 whose
# body equals the nearest earlier 200's, the empty string before the first) or
# failure. Shared by the statements of the stop pages and the statistics.
_STOP_SCAN_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, round, page
                               ORDER BY fetched_at, status_code NULLS LAST, body NULLS LAST) AS copy_no
  FROM page_fetches),
pages AS (
  SELECT source_id, round, page, body, coalesce(status_code = 200, false) AS ok,
         coalesce(md5(body), 'null#' || CAST(page AS VARCHAR)) AS h
  FROM ranked WHERE copy_no = 1),
walked AS (
  SELECT *, row_number() OVER w AS seq,
         coalesce(last_value(CASE WHEN ok THEN h END IGNORE NULLS)
                    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), md5('')) AS prev_h,
         coalesce(count(*) FILTER (WHERE ok) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS ok_before
  FROM pages WINDOW w AS (PARTITION BY source_id, round ORDER BY page)),
flagged AS (SELECT *, ok AND h = prev_h AS is_rep, NOT ok AS is_fail FROM walked),
crawls AS (
  SELECT source_id, round, min(page) FILTER (WHERE is_rep OR is_fail) AS stop_page,
         count(*) AS n_pages, count(*) FILTER (WHERE ok) AS n_ok
  FROM flagged GROUP BY source_id, round),
stopped AS (
  SELECT c.source_id, c.round, c.stop_page,
         CASE WHEN c.stop_page IS NULL THEN 'exhausted' WHEN f.is_rep THEN 'repeated' ELSE 'failed' END
           AS stop_reason,
         CAST(coalesce(f.seq, c.n_pages) AS BIGINT) AS requested,
         CAST(coalesce(f.ok_before, c.n_ok) AS BIGINT) AS accepted
  FROM crawls c LEFT JOIN flagged f
    ON f.source_id = c.source_id AND f.round = c.round AND f.page = c.stop_page)
"""

CRAWL_STOP_PAGES_SQL = _STOP_SCAN_SQL + """
SELECT source_id, round, stop_page, stop_reason, requested, accepted FROM stopped
"""

CRAWL_STATS_SQL = _STOP_SCAN_SQL + """,
fails AS (
  SELECT f.source_id, f.round, list(f.page ORDER BY f.page) AS fail, max(f.page) AS last_fail
  FROM flagged f JOIN stopped s ON s.source_id = f.source_id AND s.round = f.round
  WHERE NOT f.ok AND (s.stop_page IS NULL OR f.page <= s.stop_page)
  GROUP BY f.source_id, f.round)
SELECT s.source_id, s.round, s.requested AS total,
       CAST(s.accepted + CASE WHEN s.stop_reason = 'repeated' THEN 1 ELSE 0 END AS BIGINT) AS success,
       coalesce(x.fail, CAST([] AS BIGINT[])) AS fail,
       CAST(coalesce(x.last_fail, -1) AS BIGINT) AS last_fail,
       s.stop_reason, s.stop_page
FROM stopped s LEFT JOIN fails x ON x.source_id = s.source_id AND x.round = s.round
"""
