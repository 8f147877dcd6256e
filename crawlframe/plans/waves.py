"""Paginated crawling in waves.

A crawl is sequential (the next page is wanted only if this one did not stop
the crawl), but one request at a time per source would leave a cluster idle.
Each wave therefore requests the next ``wave_size`` pages of every source still
crawling, all at once, applies the stop rules to the wave with the state
carried from earlier waves, and drops the sources that stopped. A source asks
for at most ``wave_size - 1`` pages past its stop; those are never reported.
Sources crawled before can start with a wave of their usual length instead
(:func:`usual_pages`), so that most of them end in it with few spare requests.

The per-source state between waves is a small table (one row per live source)
that is written with each wave's pages, so lineage stays one wave long and a
lost executor repeats at most one wave.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.functions import EMPTY_MD5

# A function from a wave of requests (source_id, round, k, page and the config
# columns) to responses keyed by (source_id, round, page) with status_code and body.
Responder = Callable[[DataFrame], DataFrame]

# A function from a wave's 200 pages (their key and body) to the keys of those that bring a new link.
LinkRule = Callable[[DataFrame], DataFrame]

# Pages of one crawl that a growing wave asks for at most; they meet in one window.
LARGEST_WAVE = 4096

PAGE_COLUMNS = ["source_id", "round", "page", "status_code", "accepted", "is_stop"]


def crawlable(sources: DataFrame) -> Column:
    step = F.col("pagination.step")
    return (F.col("request_params.api_url").isNotNull() & F.col("round").isNotNull()
            & F.col("pagination").isNotNull() & F.coalesce(step > 0, F.lit(False)))


def initial_state(sources: DataFrame) -> DataFrame:
    return sources.filter(crawlable(sources)).select(
        "source_id", "round",
        F.col("pagination.start").alias("start"), F.col("pagination.step").alias("step"),
        F.lit(0).cast("long").alias("next_k"),
        F.lit(EMPTY_MD5).alias("prev_h"),
        F.lit(0).cast("long").alias("fail_run"))


def usual_pages(stops: DataFrame, quantile: float = 0.5) -> DataFrame:
    """Pages that a crawl of each source asked for in its earlier rounds, at the given quantile.

    Takes the stops of earlier crawls (``source_id`` and ``requested``, one row per
    round) and returns ``source_id``, ``rounds`` and ``pages``. A higher quantile
    ends more crawls in their first wave, a lower one asks for fewer pages past the stop.
    """
    return (stops.filter(F.col("source_id").isNotNull()).groupBy("source_id")
            .agg(F.count("requested").alias("rounds"),
                 F.ceil(F.percentile("requested", F.lit(quantile))).alias("pages"))
            .filter("rounds > 0"))


def wave_requests(live: DataFrame, max_pages: int | None) -> DataFrame:
    ks = F.sequence(F.col("next_k"), F.least(F.col("next_k") + F.col("wave_size"), F.lit(max_pages)) - 1)
    return (live.select("*", F.explode(ks).alias("k"))
            .withColumn("page", F.col("start") + F.col("k") * F.col("step")))


def flag_wave(wave: DataFrame, n: int) -> DataFrame:
    """Flag repeats and failure runs inside one wave, continuing the carried state."""
    w = Window.partitionBy("source_id", "round").orderBy("k")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ok = F.col("status_code").eqNullSafe(200)
    h = F.coalesce(F.md5("body"), F.concat(F.lit("null#"), F.col("page").cast("string")))
    j = F.col("k") - F.col("next_k") + 1
    flagged = wave.withColumns({"_ok": ok, "_h": h, "_j": j})
    flagged = flagged.withColumns({
        "_prev": F.coalesce(F.last(F.when(F.col("_ok"), F.col("_h")), ignorenulls=True).over(before),
                            F.col("prev_h")),
        "_last_ok_j": F.max(F.when(F.col("_ok"), F.col("_j"))).over(upto),
    })
    run = F.when(F.col("_last_ok_j").isNotNull(), F.col("_j") - F.col("_last_ok_j")) \
        .otherwise(F.col("fail_run") + F.col("_j"))
    return flagged.withColumns({
        "_rep": F.col("_ok") & (F.col("_h") == F.col("_prev")),
        "_fail": ~F.col("_ok") & (run >= n),
        "_run": run,
    })


def crawl_in_waves(spark: SparkSession, sources: DataFrame, respond: Responder, root: str,
                   wave_size: int = 5, max_pages: int | None = None, max_consecutive_failures: int = 1,
                   growth: int = 1, new_links: LinkRule | None = None, keep_bodies: bool = False,
                   first_waves: DataFrame | None = None) -> DataFrame:
    """Crawl every crawlable source in waves; return one row per requested page up to its stop.

    Without ``max_pages`` a crawl ends only at its stop. Each wave asks for
    ``growth`` times as many pages as the one before, up to ``LARGEST_WAVE``.
    With ``new_links`` a 200 page that it does not return stops the crawl too.
    ``keep_bodies`` adds the responses' bodies to the result. ``first_waves``
    (``source_id``, unique, and ``pages``) sizes the first wave of the sources that it lists.
    """
    if wave_size < 1 or growth < 1 or (max_pages is not None and max_pages < 1):
        raise ValueError("wave_size, growth and max_pages must be at least 1")
    n = int(max_consecutive_failures)
    # A folder of its own, so that a crawl started again repeats no page.
    pages_path = os.path.join(root, f"pages-{uuid.uuid4().hex[:8]}")
    key = ["source_id", "round", "page"]
    crawl = Window.partitionBy("source_id", "round")
    live = initial_state(sources).withColumn("wave_size", F.lit(wave_size))
    if first_waves is not None:
        usual = F.when(F.col("pages").isNotNull(), F.greatest(F.lit(1), F.least("pages", F.lit(LARGEST_WAVE)))).cast("int")
        live = (live.join(first_waves.select("source_id", "pages"), "source_id", "left")
                .withColumn("wave_size", F.coalesce(usual, "wave_size")).drop("pages"))
    live = live.checkpoint()
    size, wave_no = wave_size, 0
    while not live.isEmpty():
        wave_no += 1
        requests = wave_requests(live, max_pages)
        responses = respond(requests).select(*key, "status_code", "body")
        wave = flag_wave(requests.join(responses, key, "left"), n).withColumn("_stops", F.col("_rep") | F.col("_fail"))
        if new_links is not None:
            wave = wave.checkpoint()
            fresh = new_links(wave.filter("_ok").select(*key, "body")).withColumn("_fresh", F.lit(True))
            wave = wave.join(fresh, key, "left").withColumn(
                "_stops", F.col("_stops") | (F.col("_ok") & F.col("_fresh").isNull()))
        ended = wave.withColumns({
            "_stop_k": F.min(F.when(F.col("_stops"), F.col("k"))).over(crawl),
            "_last_k": F.max("k").over(crawl),
            "_last_ok_h": F.max_by("_h", F.when(F.col("_ok"), F.col("k"))).over(crawl),
            "_end_run": F.max_by("_run", F.col("k")).over(crawl)})
        is_stop = F.coalesce(F.col("k") == F.col("_stop_k"), F.lit(False))
        path = os.path.join(pages_path, f"wave={wave_no}")
        (ended.filter(F.col("_stop_k").isNull() | (F.col("k") <= F.col("_stop_k")))
         .select(*key, F.col("status_code").cast("int").alias("status_code"),
                 (F.col("_ok") & ~is_stop).alias("accepted"), is_stop.alias("is_stop"),
                 *(["body"] if keep_bodies else []),
                 # What the next wave of a crawl starts from.
                 "start", "step", "k", "_stop_k", "_last_k",
                 F.coalesce("_last_ok_h", "prev_h").alias("prev_h"), F.col("_end_run").cast("long").alias("fail_run"))
         .write.parquet(path))
        more = F.lit(True) if max_pages is None else F.col("_last_k") + 1 < max_pages
        size = max(size, min(size * growth, LARGEST_WAVE))
        live = (spark.read.parquet(path).filter(F.col("_stop_k").isNull() & (F.col("k") == F.col("_last_k")) & more)
                .select("source_id", "round", "start", "step", (F.col("_last_k") + 1).alias("next_k"), "prev_h",
                        "fail_run", F.lit(size).alias("wave_size")))
    if wave_no == 0:
        return spark.createDataFrame([], "source_id string, round int, page bigint, status_code int, "
                                         "accepted boolean, is_stop boolean" + (", body string" if keep_bodies else ""))
    return spark.read.parquet(pages_path).select(*PAGE_COLUMNS, *(["body"] if keep_bodies else []))


def stored_responder(stored: DataFrame) -> Responder:
    """Answer each request with the stored response of its page key, if any."""
    narrow = stored.select("source_id", "round", "page", "status_code", "body")

    def respond(requests: DataFrame) -> DataFrame:
        return narrow.join(requests.select("source_id", "round", "page"), ["source_id", "round", "page"],
                           "left_semi")
    return respond


__all__ = ["crawl_in_waves", "stored_responder", "initial_state", "usual_pages", "wave_requests", "flag_wave", "Responder"]
