"""Reports and plans over the stored crawls of every round.

They answer what a crawl team asks between two rounds: which listings exist and
are still listed, which details to fetch next, which parse rules broke, and
which crawls ended early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions import host_of, json_path
from crawlframe.operators.extract import (
    accepted_from_scan,
    accepted_pages,
    explode_items,
    item_members,
    parse_lists,
    with_detail_links,
)
from crawlframe.operators.records import with_positions
from crawlframe.operators.stops import CRAWL_KEY, PAGE_KEY, dedup_pages, scan_pages, stops_from_flags

# Members in which sites report the number of items of a list, in order of preference.
TOTAL_MEMBERS = ("Count", "total")


def listing_catalogue(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per listing (detail key) that any accepted page holds.

    Link, title and city come from the page fetched last; ties go to the
    greatest ``(source_id, round, page, pos)``. ``listed`` is true while some
    source holds the listing in the newest round in which it yielded any, so a
    round without a readable list retires nothing.
    """
    items = explode_items(parse_lists(accepted_pages(fetches, sources)))
    linked = with_detail_links(items).filter(F.col("detail_key").isNotNull())
    named = linked.join(sources.select("source_id", "field_rule"), "source_id").withColumn("_members", item_members(F.col("item")))
    text = {name: F.try_variant_get(F.try_element_at("_members", F.col("field_rule")[name]), "$", "string")
            for name in ("title", "city")}
    # The aggregates below read the links twice, so they are stored once, without bodies.
    links = named.select(*PAGE_KEY, "pos", "fetched_at", "detail_key", "detail_url", "detail_body",
                         *[c.alias(name) for name, c in text.items()]).checkpoint()
    shown = ["source_id", "detail_url", "detail_body", "title", "city"]
    by_source = links.groupBy("detail_key", "source_id").agg(
        F.max_by(F.struct(*shown), F.struct("fetched_at", *PAGE_KEY, "pos")).alias("_latest"),
        F.max(F.struct("fetched_at", *PAGE_KEY, "pos")).alias("_order"),
        F.min("fetched_at").alias("_first"), F.max("round").alias("_round"))
    newest = links.groupBy("source_id").agg(F.max("round").alias("_newest"))
    return (by_source.join(newest, "source_id").groupBy("detail_key").agg(
        F.max_by("_latest", "_order").alias("_latest"), F.min("_first").alias("first_seen_at"),
        F.max("_order.fetched_at").alias("last_seen_at"),
        F.bool_or(F.col("_round") == F.col("_newest")).alias("listed"))
        .select("detail_key", *[F.col(f"_latest.{c}").alias(c) for c in shown],
                "first_seen_at", "last_seen_at", "listed"))


def detail_fetch_plan(fetches: DataFrame, sources: DataFrame, seen: DataFrame, budget: int = 100) -> DataFrame:
    """Every detail request not fetched yet, in cycles of ``budget`` requests per host.

    Requests are numbered by host, URL and body with one range sort, so a host
    with many requests spreads over many tasks. Links without a host are left out.
    """
    if budget < 1:
        raise ValueError("budget must be at least 1")
    links = with_detail_links(explode_items(parse_lists(accepted_pages(fetches, sources))))
    fresh = (links.select("source_id", "url_path", "detail_url", "detail_body", "detail_key")
             .filter(F.col("detail_key").isNotNull())
             .join(seen.select("detail_key"), "detail_key", "left_anti"))
    posts = F.col("detail_url").isNull()
    requests = (fresh.select(F.when(posts, F.col("url_path")).otherwise(F.col("detail_url")).alias("url"),
                             F.col("detail_body").alias("body"), "source_id")
                .groupBy("url", "body").agg(F.min("source_id").alias("source_id"))
                .withColumn("host", host_of("url")).filter(F.col("host").isNotNull()))
    numbered = with_positions(requests, ["host", "url", "body"], "_position")
    starts = numbered.groupBy("host").agg(F.min("_position").alias("_start"))
    method = F.when(F.col("body").isNull(), F.lit("get")).otherwise(F.lit("post"))
    cycle = F.floor((F.col("_position") - F.col("_start")) / F.lit(budget)).cast("long")
    return numbered.join(starts, "host").select("url", "body", method.alias("method"), "host", "source_id",
                                                cycle.alias("cycle"))


def source_drift(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Rounds in which no accepted page has a list, though the source's accepted round before had one."""
    parsed = parse_lists(accepted_pages(fetches, sources))
    rounds = parsed.groupBy(*CRAWL_KEY).agg(
        F.max("list_path").alias("list_path"), F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("items").isNotNull()).alias("_lists"))
    before = Window.partitionBy("source_id").orderBy("round")
    return (rounds.withColumns({"prev_round": F.lag("round").over(before), "prev_lists": F.lag("_lists").over(before)})
            .filter((F.col("_lists") == 0) & (F.col("prev_lists") > 0)).drop("_lists"))


def reported_total(doc: Column, list_path: Column) -> Column:
    """The item total that a parsed page reports beside or above its list; null when there is none.

    The innermost object around the list that holds a whole, non-negative total counts.
    """
    keys = F.split(list_path, r"\.")
    around = F.transform(F.sequence(F.size(keys) - 1, F.lit(0), F.lit(-1)), lambda depth: F.when(
        depth == 0, F.lit("$")).otherwise(json_path(F.array_join(F.slice(keys, F.lit(1), depth), "."))))
    places = F.flatten(F.transform(around, lambda p: F.array(*[F.concat(p, F.lit(f"['{m}']")) for m in TOTAL_MEMBERS])))
    totals = F.transform(places, lambda p: F.when(
        F.schema_of_variant(F.try_variant_get(doc, p, "variant")) == "BIGINT", F.try_variant_get(doc, p, "bigint")))
    return F.get(F.filter(totals, lambda t: t >= 0), F.lit(0))


def crawl_completeness(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct links of each crawl against the greatest item total that its pages reported."""
    known = fetches.join(sources.select("source_id"), "source_id", "left_semi")
    scan = scan_pages(dedup_pages(known), 1)
    stops = stops_from_flags(scan.pages)
    parsed = parse_lists(accepted_from_scan(scan, stops, sources))
    total = F.when(F.col("items").isNotNull(), reported_total(F.col("doc"), F.col("list_path")))
    # Pages with an empty list still report their total.
    items = parsed.withColumn("reported", total).select("*", F.posexplode_outer("items").alias("pos", "item"))
    found = with_detail_links(items).groupBy(*CRAWL_KEY).agg(
        F.max("reported").alias("reported"),
        F.count_distinct(F.when(F.col("pos").isNotNull(), F.col("detail_key"))).alias("links"))
    links = F.coalesce("links", F.lit(0).cast("long"))
    return stops.join(found, CRAWL_KEY, "left").select(
        *CRAWL_KEY, "reported", links.alias("links"),
        F.when(F.col("reported") > 0, links / F.col("reported")).alias("share"), "stop_reason")


def crawl_latency_by_round(fetches: DataFrame) -> DataFrame:
    """Pages, first and last fetch time and pages per minute of each stored crawl.

    A page fetched several times counts once, at its earliest fetch; bodies are not read.
    """
    pages = fetches.groupBy(*PAGE_KEY).agg(F.min("fetched_at").alias("fetched_at"))
    crawls = pages.groupBy(*CRAWL_KEY).agg(
        F.count(F.lit(1)).alias("pages"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    minutes = (F.unix_micros(F.col("last_fetched_at").cast("timestamp"))
               - F.unix_micros(F.col("first_fetched_at").cast("timestamp"))) / F.lit(60e6)
    return crawls.withColumn("pages_per_minute", F.when(minutes > 0, F.col("pages") / minutes))


__all__ = ["listing_catalogue", "detail_fetch_plan", "source_drift", "reported_total", "crawl_completeness",
           "crawl_latency_by_round"]
