"""Live list crawls that the executors walk by themselves, page after page.

Each task takes the sources of some hosts, requests a source's pages one after
another and applies the stop rules as it goes, so no page past a stop is requested
and a crawl of any length is one Spark job. Pages are written in small files while
the crawl runs. They are its result and its log alike: a task that is started again
reads what its sources have stored and goes on from there.
"""

from __future__ import annotations

import hashlib
import os
import sys
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import EMPTY_MD5, host_of
from crawlframe.operators.fetch import Transport, http_transport
from crawlframe.operators.planning import empty_headers, method_column, render_requests, valid_sources
from crawlframe.plans.crawl import CrawlRun, list_crawl_replay
from crawlframe.plans.fetching import REQUEST_TIMEOUT, encoded_body
from crawlframe.plans.waves import crawlable

# The walk runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stands for the page number in a rendered request; URL encoding leaves it as it is.
PAGE_TOKEN = "crawledPageNumber"

# A stored file holds at most this many pages, or about this many characters of bodies.
FILE_PAGES, FILE_CHARACTERS = 64, 8 << 20

PAGE_FILE = pa.schema([("source_id", pa.string()), ("round", pa.int32()), ("page", pa.int64()), ("k", pa.int64()),
                       ("status_code", pa.int32()), ("body", pa.string()), ("error", pa.string()),
                       ("response_time", pa.float64()), ("fetched_epoch", pa.float64())])
PAGE_SCHEMA = ("source_id string, round int, page bigint, k bigint, status_code int, body string, error string, "
               "response_time double, fetched_epoch double")


class PageLog:
    """The stored pages of one crawl, in files named by their first page."""

    def __init__(self, folder: str, source_id: str, round_: int) -> None:
        self.files, base = pafs.FileSystem.from_uri(folder)
        self.folder = f"{base}/{hashlib.md5(f'{source_id}|{round_}'.encode()).hexdigest()}"
        self.files.create_dir(self.folder, recursive=True)
        self.waiting: list[dict] = []

    def stored(self) -> Iterator[tuple[int | None, str | None]]:
        """Status and body of every page stored so far, in order."""
        found = self.files.get_file_info(pafs.FileSelector(self.folder))
        for path in sorted(f.path for f in found if f.base_name.startswith("pages-")):
            table = pq.read_table(path, columns=["status_code", "body"], filesystem=self.files)
            yield from zip(*(column.to_pylist() for column in table.columns))

    def add(self, page: dict) -> None:
        self.waiting.append(page)
        if len(self.waiting) >= FILE_PAGES or sum(len(p["body"] or "") for p in self.waiting) >= FILE_CHARACTERS:
            self.write()

    def write(self) -> None:
        """Store the waiting pages; the file gets its name when it is complete."""
        if self.waiting:
            name = f"pages-{self.waiting[0]['k']:012d}.parquet"
            pq.write_table(pa.Table.from_pylist(self.waiting, schema=PAGE_FILE), f"{self.folder}/_{name}", filesystem=self.files)
            self.files.move(f"{self.folder}/_{name}", f"{self.folder}/{name}")
            self.waiting = []


class StopRule:
    """Stops at a 200 page that repeats the one before, or at the n-th failure in a row."""

    def __init__(self, n: int) -> None:
        self.n, self.failures, self.previous = n, 0, EMPTY_MD5

    def stops(self, status: int | None, body: str | None) -> bool:
        if status != 200:
            self.failures += 1
            return self.failures >= self.n
        digest = None if body is None else hashlib.md5(body.encode()).hexdigest()
        repeated, self.failures, self.previous = digest is not None and digest == self.previous, 0, digest
        return repeated


def walk_source(source: dict, folder: str, transport: Transport, n: int, delay: float, timeout: float) -> int:
    """Request a source's pages until it stops, from the first page that isn't stored; returns the number of pages."""
    log, rule, k, stopped = PageLog(folder, source["source_id"], source["round"]), StopRule(n), 0, False
    for status, body in log.stored():
        k, stopped = k + 1, rule.stops(status, body)
    try:
        while not stopped:
            page = source["start"] + k * source["step"]
            request = source["first"] if k == 0 else source["later"]
            url, payload = (None if t is None else t.replace(PAGE_TOKEN, str(page)) for t in (request["url"], request["payload"]))
            started = time.time()
            got = transport(request["method"], url, dict(source["headers"]), None if payload is None else payload.encode(), timeout)
            log.add({"source_id": source["source_id"], "round": source["round"], "page": page, "k": k, "status_code": got.status_code,
                     "body": got.text, "error": got.error, "response_time": time.time() - started, "fetched_epoch": started})
            k, stopped = k + 1, rule.stops(got.status_code, got.text)
            time.sleep(delay)
    finally:
        log.write()
    return k


def walk_requests(sources: DataFrame) -> DataFrame:
    """One row per source that can be crawled, with its first request and the pattern of all later ones."""
    token = F.lit(PAGE_TOKEN)
    shape = F.coalesce(F.lower(F.col("request_params.body_format")), F.lit("form"))
    both = sources.filter(crawlable(sources)).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("k"), token.alias("page"))
    request = F.struct(F.col("url"), method_column("body", F.col("postdata")).alias("method"), encoded_body(F.col("postdata"), shape).alias("payload"))
    return (render_requests(both).withColumn("request", request).groupBy("source_id", "round").agg(
        F.first("pagination.start").alias("start"), F.first("pagination.step").alias("step"),
        F.first(F.map_entries(F.coalesce(F.col("request_params.headers"), empty_headers()))).alias("headers"),
        F.max_by("request", -F.col("k")).alias("first"), F.max_by("request", "k").alias("later"))
        .withColumn("host", F.coalesce(host_of(F.col("later.url")), F.lit(""))))


def walk_sites(spark: SparkSession, sources: DataFrame, folder: str, transport: Transport = http_transport, n: int = 1,
               delay: float = 5.0, timeout: float = REQUEST_TIMEOUT, threads: int = 8) -> DataFrame:
    """Crawl every source from its site into ``folder`` and return the stored pages.

    All sources of a host are crawled by one thread of one task, ``delay`` seconds
    apart. Started again on the same folder, the crawl requests only what is missing.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hosts: dict[str, list[dict]] = {}
        for batch in batches:
            for row in batch.to_dict("records"):
                hosts.setdefault(row["host"], []).append(row)

        def walk(own: list[dict]) -> list[dict]:
            return [{"source_id": s["source_id"], "pages": walk_source(s, folder, transport, n, delay, timeout)} for s in own]
        with ThreadPoolExecutor(threads) as pool:
            for done in pool.map(walk, hosts.values()):
                yield pd.DataFrame(done)

    requests = walk_requests(sources).repartition(spark.sparkContext.defaultParallelism, "host")
    requests.mapInPandas(run, "source_id string, pages bigint").write.format("noop").mode("overwrite").save()
    return spark.read.schema(PAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def list_crawl_walk(spark: SparkSession, sources: DataFrame, root: str, now: datetime, transport: Transport = http_transport,
                    n: int = 1, delay: float = 5.0) -> CrawlRun:
    """Crawl every valid source from its site until it stops, and keep links, archive, manifest and statistics.

    Results are those of :func:`crawlframe.plans.crawl.list_crawl_replay` over the pages
    received. Started again on the same ``root``, a crawl goes on where it was.
    """
    folder = os.path.join(root, "walked")
    files, base = pafs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    pages = walk_sites(spark, valid_sources(sources), folder, transport, n, delay)
    return list_crawl_replay(spark, sources, pages.withColumn("fetched_at", F.timestamp_seconds("fetched_epoch")), root, now, n)


__all__ = ["list_crawl_walk", "walk_sites", "walk_requests", "walk_source"]
