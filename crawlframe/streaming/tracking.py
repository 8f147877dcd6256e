"""Counters and stop decisions of crawls, kept as state while their pages arrive.

Pages may come in any order, in copies, and after any pause. The state holds a few
values for every page, stored in blocks of pages, and counters of the pages walked so far. A page that comes
next in its crawl extends the counters; only one that changes a page already walked
makes the walk start anew. So no page is ever too late, and a restart or an idle time
changes nothing.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from crawlframe.functions import EMPTY_MD5
from crawlframe.streaming.streams import drain, read_stream

# The processor runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = ("source_id string, round int, page bigint, status_code int, body string, fetched_at timestamp, "
               "response_time double, error string")
TRACKED = ("source_id string, round int, total bigint, success bigint, last_fail bigint, stop_reason string, "
           "stop_page bigint, version bigint")

# Keeps state on disk, with an entry of its own for every block of pages.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Page numbers that one block spans. The state is read and written by block, since each access has a cost of its own.
BLOCK_PAGES = 1024

Copy = tuple[int, int | None, str | None]  # fetch time in microseconds, status, hash of the body


def replaces(new: Copy, old: Copy | None) -> bool:
    """Whether a copy of a page counts instead of the one known: earlier fetch, then lower status, then smaller hash."""
    def order(copy: Copy) -> tuple:
        return copy[0], copy[1] is None, copy[1] or 0, copy[2] is None, copy[2] or ""
    return old is None or order(new) < order(old)


def copies_of(stored: str) -> dict[int, Copy]:
    """The pages of a stored block, by page number."""
    return {page: tuple(copy) for page, *copy in json.loads(stored)}


class Walk:
    """A crawl's counters over its first pages, in page order, up to the stop."""

    def __init__(self, **kept) -> None:
        self.total, self.success, self.last_fail, self.previous = 0, 0, -1, EMPTY_MD5
        self.reason: str | None = None
        self.last: int | None = None  # the last page walked, the stop page if there is a reason
        self.__dict__.update(kept)

    def step(self, page: int, status: int | None, body: str | None) -> None:
        """Walk over one more page; a repeat or a failure stops the crawl."""
        self.total, self.last = self.total + 1, page
        if status != 200:
            self.last_fail, self.reason = page, "failed"
            return
        body = body or f"null#{page}"  # a missing body equals no other
        self.success += 1
        self.reason = "repeated" if body == self.previous else None
        self.previous = body


class CrawlTracker(StatefulProcessor):
    """State of one crawl: its ``pages`` in blocks, and the ``walk`` over them with the number of pages known."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getMapState("pages", "block bigint", "copies string")
        self.walk = handle.getValueState("walk", "counters string, known bigint, version bigint")

    def stored(self, block: int) -> dict[int, Copy]:
        """The pages of a block, as they were after the batch before."""
        return copies_of(self.pages.getValue((block,))[0]) if self.pages.containsKey((block,)) else {}

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kept, known, version = self.walk.get() if self.walk.exists() else ("{}", 0, 0)
        walk, fresh, blocks, anew = Walk(**json.loads(kept)), {}, {}, False
        arrived = pd.concat(rows)
        for page, *copy in arrived[["page", "fetched", "status_code", "body_md5"]].itertuples(index=False):
            copy = (int(copy[0]), None if pd.isna(copy[1]) else int(copy[1]), None if pd.isna(copy[2]) else copy[2])
            page = int(page)
            block = page // BLOCK_PAGES
            if block not in blocks:
                blocks[block] = self.stored(block)
            old = blocks[block].get(page)
            if not replaces(copy, old):
                continue
            known += old is None
            anew |= walk.last is not None and page <= walk.last and (old is None or old[1:] != copy[1:])
            fresh[page] = blocks[block][page] = copy
        for block in {page // BLOCK_PAGES for page in fresh}:
            self.pages.updateValue((block,), (json.dumps([(page, *copy) for page, copy in blocks[block].items()]),))
        if anew:
            # Some page already walked has changed or was missing: read all pages again.
            walk, fresh = Walk(), {}
            for _, (copies,) in self.pages.iterator():
                fresh.update(copies_of(copies))
        for page in sorted(fresh):
            if walk.reason:
                break
            if walk.last is None or page > walk.last:
                walk.step(page, *fresh[page][1:])
        self.walk.update((json.dumps(vars(walk)), known, version + 1))
        yield pd.DataFrame([{
            "source_id": key[0], "round": key[1], "total": walk.total, "success": walk.success, "last_fail": walk.last_fail,
            "stop_reason": walk.reason or "exhausted", "stop_page": walk.last if walk.reason else None, "version": version + 1}])

    def close(self) -> None:
        pass


def crawl_tracking_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Counters and stop of every source and round after all pages that have arrived.

    Every change is appended under ``root/crawl_state`` with a version; the
    latest version of a crawl is its current state.
    """
    stream = read_stream(spark, source, PAGE_SCHEMA, max_files_per_trigger)
    narrow = (stream.filter(F.col("source_id").isNotNull() & F.col("round").isNotNull() & F.col("page").isNotNull())
              .select("source_id", "round", "page", F.coalesce(F.unix_micros("fetched_at"), F.lit(2**62)).alias("fetched"),
                      "status_code", F.md5("body").alias("body_md5")))
    tracked = narrow.groupBy("source_id", "round").transformWithStateInPandas(CrawlTracker(), TRACKED, "Append", "None")
    out = os.path.join(root, "crawl_state")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        drain(tracked.writeStream.format("parquet").option("path", out).outputMode("append"),
              os.path.join(root, "checkpoints", "tracking"))
    finally:
        spark.conf.set(STATE_STORE, before)
    updates = spark.read.schema(TRACKED).parquet(out)
    latest = updates.groupBy("source_id", "round").agg(F.max_by(F.struct(*updates.columns), "version").alias("latest"))
    return latest.select("latest.*").drop("version")


__all__ = ["crawl_tracking_stream", "CrawlTracker"]
