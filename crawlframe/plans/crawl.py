"""Whole list-crawl jobs over stored responses.

``list_crawl_replay`` is the batch form of a paginated list crawl: it scans
each source's stored pages once, cuts every crawl at its stop, and from that
single scan writes the archive, the manifest, the statistics and the dead
letters, and returns the detail links. The scanned pages and the accepted ones
are checkpointed, so the outputs do not each recompute the scan or its join.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.extract import (
    LINK_COLUMNS,
    RULE_COLUMNS,
    accepted_from_scan,
    explode_items,
    parse_lists,
    rule_columns,
    with_detail_links,
)
from crawlframe.operators.planning import source_rejects
from crawlframe.operators.state import first_links
from crawlframe.operators.stops import (
    BLOCK_KEY,
    CRAWL_KEY,
    PageScan,
    dedup_pages,
    per_block_side,
    scan_pages,
    stats_from_scan,
    stops_from_flags,
)
from crawlframe.sources.archive import append_new, write_archive, write_dead_letters, write_manifest


@dataclass(frozen=True)
class CrawlRun:
    """Locations a replayed crawl wrote, and its detail links."""

    links: DataFrame
    archive: str
    manifest: str
    stats: str
    dead_letters: str


def list_crawl_replay(spark: SparkSession, sources: DataFrame, fetches: DataFrame, root: str, now: datetime,
                      max_consecutive_failures: int = 1, seen: DataFrame | None = None) -> CrawlRun:
    """Replay a list crawl over stored responses, writing every output under ``root``.

    Only sources present in ``sources`` take part. Invalid configs and pages
    whose body yields no list go to the dead-letter table; the archive is
    written before the manifest; rerunning over the same ``root`` appends no
    archive, manifest or dead-letter row twice. With ``seen`` a crawl also stops
    at its first 200 page without an unseen detail link.
    """
    scan = scan_pages(dedup_pages(fetches), max_consecutive_failures)
    pages = scan.pages.checkpoint()
    # The block directory comes from the checkpointed pages, so no output
    # below reads the stored responses again.
    blocks = pages.groupBy(*BLOCK_KEY).agg(F.min("page").alias("first_page"), F.max("page").alias("last_page"))
    scan = PageScan(pages, blocks)
    found = stops_from_flags(pages) if seen is None else stops_with_nothing_new(scan, sources, seen)
    # Every output starts from the stops, so pages of other sources drop out here,
    # without a join of all bodies on the source, which would put a large one in one task.
    stops = found.join(sources.select("source_id"), "source_id", "left_semi").checkpoint()

    # The bodies are joined with their stops and rules once, for all outputs
    # below. Parsing takes long for its bytes, so the pages stay spread over all
    # shuffle partitions here, which adaptive execution would merge by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = pages.select(*BLOCK_KEY, "page", "is_ok", "body").repartition(tasks, *BLOCK_KEY)
    accepted = (accepted_from_scan(PageScan(spread, blocks), stops, sources)
                .select("source_id", "round", "page", "body", *RULE_COLUMNS).checkpoint())
    archive = write_archive(spark, accepted, root, now)
    manifest = write_manifest(spark, accepted, root, now)

    stats_path = os.path.join(root, "stats")
    append_new(spark, stats_from_scan(scan, stops), stats_path, list(CRAWL_KEY))

    # Bodies are parsed once: the rows hold each link, and one row without a
    # position for a page that has none. They serve both the dead letters and the
    # links, and are dropped when both are written.
    items = parse_lists(accepted).select("source_id", "round", "page", "list_error", "url_path", "params", "postdata",
                                         F.posexplode_outer("items").alias("pos", "item"))
    rows = with_detail_links(items).select(*LINK_COLUMNS, "list_error").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad_pages = (rows.filter(F.col("list_error").isNotNull())
                     .select(F.lit("page").alias("kind"), "source_id", "round", "page",
                             F.col("list_error").alias("error")))
        dead = write_dead_letters(spark, source_rejects(sources).unionByName(bad_pages), root)
        links_path = os.path.join(root, "links")
        links = rows.filter(F.col("pos").isNotNull()).select(*LINK_COLUMNS)
        append_new(spark, links, links_path, ["source_id", "round", "page", "pos"])
    finally:
        rows.unpersist()
    return CrawlRun(spark.read.parquet(links_path), archive, manifest, stats_path, dead)


def page_links(scan: PageScan, sources: DataFrame) -> DataFrame:
    """Detail keys of every 200 page of a scan, with the source's rule (or none).

    The rules reach the pages by block, so a large source stays spread over many tasks.
    """
    ok = scan.pages.filter(F.col("is_ok")).select(*BLOCK_KEY, "page", "body")
    rules = scan.blocks.select(*BLOCK_KEY).join(rule_columns(sources), "source_id", "left")
    items = explode_items(parse_lists(ok.join(per_block_side(rules), BLOCK_KEY)))
    return with_detail_links(items).select(*BLOCK_KEY, "page", "detail_key")


def first_link_pages(scan: PageScan, sources: DataFrame, seen: DataFrame) -> DataFrame:
    """Per crawl, each detail key absent from ``seen`` and the first page that yields it."""
    keys = (page_links(scan, sources).filter(F.col("detail_key").isNotNull())
            .join(seen.select("detail_key"), "detail_key", "left_anti"))
    return keys.groupBy("source_id", "round", "detail_key").agg(F.min("page").alias("page"))


def stops_with_nothing_new(scan: PageScan, sources: DataFrame, seen: DataFrame) -> DataFrame:
    """Stops of scanned pages, with 200 pages that bring no unseen link as a third reason."""
    yielding = (first_link_pages(scan, sources, seen).select("source_id", "round", "page").distinct()
                .withColumn("_new", F.lit(True)))
    narrow = scan.pages.select(*BLOCK_KEY, "page", "is_ok", "is_repeated", "is_failed", "seq", "ok_before")
    flagged = (narrow.join(yielding, ["source_id", "round", "page"], "left")
               .withColumn("nothing_new", F.col("is_ok") & F.col("_new").isNull()))
    return stops_from_flags(flagged, extra_flag="nothing_new")


def nothing_new_stop(fetches: DataFrame, sources: DataFrame, seen: DataFrame) -> DataFrame:
    """Stop pages with a third rule: a 200 page that brings no unseen detail link.

    A key is new on a page when it is absent from ``seen`` and this page is the
    first of the crawl to yield it. Pages of sources without a config yield no
    links, so their first 200 page stops them. The stored pages are read and
    deduplicated once; the links come from the same scan.
    """
    scan = scan_pages(dedup_pages(fetches), 1)
    stops = stops_with_nothing_new(scan, sources, seen)
    return stops.select("source_id", "round", "stop_page", "stop_reason", "accepted")


def round_over_round(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Accepted pages and links per source and round against the round before."""
    from crawlframe.operators.stats import round_over_round as compare

    known = fetches.join(sources.select("source_id"), "source_id", "left_semi")
    scan = scan_pages(dedup_pages(known), 1)
    stops = stops_from_flags(scan.pages)
    accepted = accepted_from_scan(scan, stops, sources)
    links = with_detail_links(explode_items(parse_lists(accepted))).select(*LINK_COLUMNS)
    stored = scan.blocks.select("source_id", "round").distinct()
    return compare(accepted.select("source_id", "round", "page"), links, stored)


def new_detail_links(links: DataFrame, seen: DataFrame) -> DataFrame:
    return first_links(links, seen).select("detail_key", "source_id", "round", "page", "pos",
                                           "detail_url", "detail_body")


__all__ = ["CrawlRun", "list_crawl_replay", "nothing_new_stop", "round_over_round",
           "new_detail_links", "page_links"]
