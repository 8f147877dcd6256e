"""Jobs that fetch: single fetches, retried fetches, and list crawls in waves.

Live jobs contact the configured sites through a transport (plain HTTP by
default). Every response is written to storage before anything reads it, so
recomputation never repeats a request. ``crawl_waves_replay`` runs the same
wave engine with the stored responses as its transport.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import host_of
from crawlframe.operators.fetch import Transport, fetch, http_transport, json_payload
from crawlframe.operators.planning import (
    DEFAULT_ACCEPT,
    empty_headers,
    method_column,
    render_requests,
    valid_sources,
)
from crawlframe.operators.stops import BLOCK_KEY, CRAWL_KEY, PAGE_KEY, PageScan, dedup_pages, with_block
from crawlframe.plans.crawl import CrawlRun, first_link_pages, list_crawl_replay
from crawlframe.plans.waves import LinkRule, Responder, crawl_in_waves, stored_responder, usual_pages
from crawlframe.session import run_folder
from crawlframe.tables import read_table

# User-Agent of the standard request headers.
USER_AGENT = "Mozilla/5.0 (compatible; crawlframe/1.0)"

# Seconds a single request may take.
REQUEST_TIMEOUT = 10.0

FETCH_COLUMNS = ["task_id", "url", "method", "attempt", "status_code", "success", "error", "response_time",
                 "fetched_epoch", "body"]


def task_requests(tasks: DataFrame) -> DataFrame:
    """One request per task: POST the JSON body when there is one, else GET."""
    payload = json_payload(F.col("body"))
    headers = F.when(F.coalesce(F.col("need_headers"), F.lit(False)),
                     F.create_map(F.lit("User-Agent"), F.lit(USER_AGENT), F.lit("Accept"), F.lit(DEFAULT_ACCEPT),
                                  F.lit("Content-Type"), F.lit("application/json"))) \
        .otherwise(F.create_map(F.lit("Content-Type"), F.lit("application/json")))
    return tasks.select(
        "task_id", host_of(F.col("api_url")).alias("host"),
        F.when(payload.isNotNull(), F.lit("post")).otherwise(F.lit("get")).alias("method"),
        F.col("api_url").alias("url"), headers.alias("headers"), payload.alias("payload"))


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def single_fetch(spark: SparkSession, folder: str, transport: Transport = http_transport,
                 root: str | None = None) -> DataFrame:
    """Fetch every task's URL once; tasks without a URL get an error row and no request."""
    requests = task_requests(read_table(spark, folder, "fetch_tasks"))
    out = os.path.join(root or run_folder(spark, "single_fetch"), "responses")
    return _store(spark, fetch(requests, transport, REQUEST_TIMEOUT), out).select(*FETCH_COLUMNS)


def fetch_with_retry(spark: SparkSession, folder: str, transport: Transport = http_transport,
                     max_attempts: int = 3, backoff: float = 0.05, expect_status: int = 200,
                     root: str | None = None) -> DataFrame:
    """Fetch every task with up to ``max_attempts`` attempts and linear backoff; one row per attempt."""
    requests = task_requests(read_table(spark, folder, "fetch_tasks"))
    attempts = fetch(requests, transport, REQUEST_TIMEOUT, max_attempts=max_attempts, backoff=backoff,
                     success=lambda s: s == expect_status)
    out = os.path.join(root or run_folder(spark, "retry_fetch"), "attempts")
    return _store(spark, attempts, out).select(*FETCH_COLUMNS)


def encoded_body(pairs: Column, body_format: Column) -> Column:
    """The request body of ordered key/value pairs: JSON object or URL-encoded form; null when empty."""
    form = F.array_join(F.transform(pairs, lambda p: F.concat(
        F.url_encode(F.coalesce(p["key"], F.lit(""))), F.lit("="),
        F.url_encode(F.coalesce(p["value"], F.lit(""))))), "&")
    as_json = F.to_json(F.map_from_entries(pairs))
    return F.when(F.coalesce(F.size(pairs) > 0, F.lit(False)),
                  F.when(body_format == "json", as_json).otherwise(form))


def live_responder(spark: SparkSession, sources: DataFrame, transport: Transport, root: str,
                   delay: float = 0.0) -> Responder:
    """Render each wave's requests from the configs, fetch them and store the responses.

    List pages count as successful only with status 200; form bodies are
    form-encoded unless the config asks for JSON. A wave starts ``delay``
    seconds after the one before has ended.
    """
    ended: list[float] = []
    configs = sources.select("source_id", "request_params", "pagination")

    def respond(wave: DataFrame) -> DataFrame:
        rendered = render_requests(wave.select("source_id", "round", "k", "page").join(configs, "source_id"))
        fmt = F.coalesce(F.lower(F.col("request_params.body_format")), F.lit("form"))
        requests = rendered.select(
            "source_id", "round", "page", host_of(F.col("url")).alias("host"),
            method_column("body", F.col("postdata")).alias("method"), "url",
            F.coalesce(F.col("request_params.headers"), empty_headers()).alias("headers"),
            encoded_body(F.col("postdata"), fmt).alias("payload"))
        got = fetch(requests, transport, REQUEST_TIMEOUT, delay=delay, success=lambda s: s == 200)
        path = os.path.join(root, "responses", uuid.uuid4().hex[:8])
        if ended:
            time.sleep(max(0.0, ended[-1] + delay - time.monotonic()))
        got.select("source_id", "round", "page", "status_code", "body", "error", "response_time",
                   "fetched_epoch").write.parquet(path)
        ended.append(time.monotonic())
        return spark.read.parquet(path)
    return respond


def unseen_link_rule(spark: SparkSession, sources: DataFrame, seen: DataFrame, root: str) -> LinkRule:
    """The pages of each wave with a link that is neither in ``seen`` nor on an earlier page of the crawl."""
    found = os.path.join(root, f"found_links-{uuid.uuid4().hex[:8]}")
    waves: list[str] = []

    def with_new_links(pages: DataFrame) -> DataFrame:
        blocked = with_block(pages.withColumn("is_ok", F.lit(True)))
        first = first_link_pages(PageScan(blocked, blocked.select(*BLOCK_KEY).distinct()), sources, seen)
        if waves:
            first = first.join(spark.read.parquet(*waves), [*CRAWL_KEY, "detail_key"], "left_anti")
        path = os.path.join(found, str(len(waves)))
        first.write.parquet(path)
        waves.append(path)
        return spark.read.parquet(path).select(*PAGE_KEY).distinct()
    return with_new_links


def list_crawl_live(spark: SparkSession, sources: DataFrame, root: str, now: datetime,
                    transport: Transport = http_transport, respond: Responder | None = None, n: int = 1,
                    delay: float = 5.0, wave_size: int = 1, growth: int = 1,
                    seen: DataFrame | None = None, earlier_stops: DataFrame | None = None) -> CrawlRun:
    """Crawl every valid source from its site until it stops, and keep what the crawl yields.

    Pages are requested through ``transport``, or answered by ``respond``. Each
    wave asks for the next ``wave_size`` pages of every source; ``delay`` is the
    pause in seconds between two requests to a host. With ``seen`` a source also
    stops at its first page without an unseen detail link. ``earlier_stops``, the
    stops of earlier rounds, let each source start with a wave of its usual length. Archive, manifest,
    statistics, dead letters and links are written under ``root`` as in
    :func:`crawlframe.plans.crawl.list_crawl_replay`.
    """
    valid = valid_sources(sources)
    pages = crawl_in_waves(spark, valid, respond or live_responder(spark, valid, transport, root, delay), root,
                           wave_size, None, n, growth,
                           None if seen is None else unseen_link_rule(spark, valid, seen, root), keep_bodies=True,
                           first_waves=None if earlier_stops is None else usual_pages(earlier_stops))
    return list_crawl_replay(spark, sources, pages.withColumn("fetched_at", F.lit(now).cast("timestamp")), root, now,
                             n, seen)


def crawl_waves_replay(spark: SparkSession, folder: str, wave_size: int = 5, max_pages: int = 60,
                       n: int = 1, root: str | None = None) -> DataFrame:
    """The wave crawl with stored responses (one per page key) as the transport."""
    sources = read_table(spark, folder, "site_configs")
    # Only pages a crawl can request are kept: those on the source's page
    # sequence within its first max_pages. Every wave then searches this
    # bounded table instead of all stored responses.
    paging = sources.select("source_id", F.col("pagination.start").alias("_start"),
                            F.col("pagination.step").alias("_step"))
    offset = F.col("page") - F.col("_start")
    reachable = ((F.col("_step") > 0) & (offset >= 0) & (offset % F.col("_step") == 0)
                 & (offset < F.col("_step") * F.lit(max_pages)))
    stored = (dedup_pages(read_table(spark, folder, "page_fetches")).join(paging, "source_id", "inner")
              .filter(reachable).select("source_id", "round", "page", "status_code", "body").checkpoint())
    out = root or run_folder(spark, "wave_crawl")
    return crawl_in_waves(spark, sources, stored_responder(stored), out, wave_size, max_pages, n)


__all__ = ["single_fetch", "fetch_with_retry", "list_crawl_live", "crawl_waves_replay", "task_requests",
           "live_responder"]
