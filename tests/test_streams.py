"""Streams equal their batch jobs, and restarting from a checkpoint loses or repeats nothing."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlframe import jobs
from crawlframe.operators import results, stops
from crawlframe.operators.fetch import Response
from crawlframe.streaming import streams, tracking


def stage(data_dir: str, table: str, folder: str, parts: int, upto: int | None = None, scale: str = "sf0.01") -> None:
    """Write the table's rows, in file order, as ``parts`` files; only the first ``upto`` of them."""
    rows = pq.read_table(os.path.join(data_dir, scale, f"{table}.parquet"))
    size = -(-rows.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts if upto is None else upto):
        pq.write_table(rows.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def as_rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_tracking_equals_batch_stats_after_restart(spark, data_dir, scratch_dir, folder):
    source, root = os.path.join(scratch_dir, "pages"), os.path.join(scratch_dir, "tracking")
    stage(data_dir, "page_fetches", source, parts=4, upto=2, scale=folder)
    tracking.crawl_tracking_stream(spark, source, root)
    stage(data_dir, "page_fetches", source, parts=4, scale=folder)
    got = tracking.crawl_tracking_stream(spark, source, root)
    want = jobs.crawl_stats(spark, os.path.join(data_dir, folder), 1).drop("fail")
    assert got.columns == want.columns
    assert as_rows(got) == as_rows(want)


def test_crawl_tracking_goes_on_after_idle_days_and_late_pages(spark, scratch_dir):
    """Made-up pages: a pause of days, a page missing until the end, and a late copy that moves the stop."""
    source, root = os.path.join(scratch_dir, "pages"), os.path.join(scratch_dir, "tracking")

    def send(*pages):
        rows = [(s, 0, page, status, body, datetime(2024, 3, day), None, None) for s, page, status, body, day in pages]
        spark.createDataFrame(rows, tracking.PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        got = tracking.crawl_tracking_stream(spark, source, root)
        assert as_rows(got) == as_rows(stops.crawl_stats(spark.read.parquet(source)).drop("fail"))
        return {r.source_id: (r.total, r.stop_page) for r in got.collect()}
    assert send(("a", 1, 200, "x", 1), ("a", 2, 200, "y", 1), ("b", 3, 200, "z", 1))["a"] == (2, None)
    assert send(("a", 3, 200, "z", 9), ("a", 4, 200, "z", 9), ("b", 1, 200, "x", 2)) == {"a": (4, 4), "b": (2, None)}
    assert send(("a", 2, 500, None, 1), ("b", 2, 404, None, 20)) == {"a": (4, 4), "b": (2, 2)}
    assert send(("a", 2, 404, None, 20), ("a", 3, 500, None, 2))["a"] == (3, 3)


class CountedState(dict):
    """Stands for a tracker's state, and counts how often it is read or written."""

    accesses = 0

    def getMapState(self, *_):
        return self

    def getValueState(self, *_):
        return CountedState()

    def exists(self):
        return "value" in self

    def get(self):
        return self["value"]

    def update(self, value):
        self["value"] = value

    def containsKey(self, key):
        self.accesses += 1
        return key in self

    def getValue(self, key):
        self.accesses += 1
        return self[key]

    def updateValue(self, key, value):
        self.accesses += 1
        self[key] = value

    def iterator(self):
        return iter(self.items())


def test_long_crawls_need_few_accesses_to_their_state():
    """Made-up pages: 5,000 that all differ, then a late failure of page 2,500."""
    tracker, state = tracking.CrawlTracker(), CountedState()
    tracker.init(state)

    def send(*rows):
        arrived = pd.DataFrame(rows, columns=["page", "fetched", "status_code", "body_md5"])
        return next(tracker.handleInputRows(("a", 0), iter([arrived]), None)).iloc[0]
    for first in (0, 2500):
        last = send(*((page, 9, 200, str(page)) for page in range(first, first + 2500)))
    assert (last.total, last.stop_reason) == (5000, "exhausted")
    late = send((2500, 1, 404, None))
    assert (late.total, late.success, late.stop_page, late.stop_reason) == (2501, 2500, 2500, "failed")
    assert state.accesses < 50


def test_record_stream_read_resumes_without_loss_or_repeat(spark, data_dir, scratch_dir):
    source = os.path.join(scratch_dir, "messages")
    root = os.path.join(scratch_dir, "read")
    stage(data_dir, "queue_messages", source, parts=3, upto=1)
    first = streams.record_stream_read(spark, source, root).count()
    stage(data_dir, "queue_messages", source, parts=3)
    out = streams.record_stream_read(spark, source, root)
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "queue_messages.parquet"))
    assert 0 < first < out.count()
    want = table.select("message_id", "routing_key", "redelivered",
                        F.to_json(results.decode_payload(F.col("body"))).alias("p"))
    got = out.select("message_id", "routing_key", "redelivered", F.to_json("payload").alias("p"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_record_stream_write_caps_priority_once(spark, data_dir, scratch_dir):
    source = os.path.join(scratch_dir, "messages")
    root = os.path.join(scratch_dir, "write")
    stage(data_dir, "queue_messages", source, parts=3)
    streams.record_stream_write(spark, source, root)
    out = streams.record_stream_write(spark, source, root)
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "queue_messages.parquet"))
    capped = F.when(F.col("priority").isNotNull(), F.least("priority", F.lit(10)))
    want = table.select("message_id", "routing_key", capped.alias("priority"), "body")
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in want.collect())


def test_redelivery_dedup_keeps_one_row_per_message(spark, data_dir, scratch_dir):
    source = os.path.join(scratch_dir, "messages")
    stage(data_dir, "queue_messages", source, parts=3)
    out = streams.redelivery_dedup(spark, source, os.path.join(scratch_dir, "dedup"))
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "queue_messages.parquet"))
    ids = [r.message_id for r in out.select("message_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.message_id for r in table.select("message_id").distinct().collect()}


def test_result_stream_equals_batch_processing(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    source = os.path.join(scratch_dir, "results")
    root = os.path.join(scratch_dir, "result_stream")
    stage(data_dir, "fetch_results", source, parts=3)
    tasks = spark.read.parquet(os.path.join(folder, "fetch_tasks.parquet"))
    stored, finished = streams.result_stream(spark, source, tasks, root, jobs.DEFAULT_NOW, jobs.DEFAULT_HOST)
    stored, finished = streams.result_stream(spark, source, tasks, root, jobs.DEFAULT_NOW, jobs.DEFAULT_HOST)
    fetch = spark.read.parquet(os.path.join(folder, "fetch_results.parquet"))
    batch = results.result_processing(fetch, tasks, jobs.DEFAULT_NOW, jobs.DEFAULT_HOST)

    def rows(df):
        return Counter(tuple(r) for r in df.select(
            "task_id", "success", F.to_json("data"), F.to_json("parsed_data"), "processed_at").collect())
    assert rows(stored) == rows(batch)
    done = {r.task_id for r in finished.filter(F.col("status") == "completed").collect()}
    want = {r.task_id for r in jobs.mark_completed(spark, folder).filter(F.col("status") == "completed").collect()}
    assert done == want


@pytest.mark.parametrize("pages, want", [
    ({1: [1, 200, "a"], 2: [2, 200, "b"], 3: [3, 200, "b"]}, ("repeated", 3, 3, 3, -1)),
    ({1: [1, 200, "a"], 2: [2, None, None], 3: [3, 200, "c"]}, ("failed", 2, 2, 1, 2)),
    ({0: [1, 200, "d41d8cd98f00b204e9800998ecf8427e"]}, ("repeated", 0, 1, 1, -1)),
    ({0: [1, 200, None], 1: [2, 200, None]}, (None, 1, 2, 2, -1)),
])
def test_walk_stops_at_repeats_and_failures(pages, want):
    walk = tracking.Walk()
    for page, (_, status, body) in pages.items():
        if walk.reason is None:
            walk.step(page, status, body)
    assert (walk.reason, walk.last, walk.total, walk.success, walk.last_fail) == want


def test_task_stream_fetches_details_and_crawls_lists(spark, data_dir, scratch_dir):
    """Made-up messages: one detail page, one source to crawl, and one that is no task."""
    folder, inbox = os.path.join(data_dir, "sf0.01"), os.path.join(scratch_dir, "in")
    sources = spark.read.parquet(os.path.join(folder, "site_configs.parquet"))
    source = jobs.page_requests(spark, folder).filter("method = 'get' and page = 2").orderBy("source_id").first().source_id
    bodies = ['{"detail_url":"https://site.example/job?id=1"}', f'{{"source_id":"{source}","round":1}}', "hello"]
    spark.createDataFrame([(str(i), "", "q", None, None, False, b) for i, b in enumerate(bodies)],
                          streams.MESSAGE_SCHEMA).coalesce(1).write.parquet(inbox)

    def transport(method, url, headers, body, timeout):
        return Response(200, '{"id":1}' if "site.example" in url else '{"jobs":[]}', None)
    rows = streams.task_stream(spark, inbox, sources, scratch_dir, transport, wave_size=2).collect()
    details, pages = [r for r in rows if r.kind == "detail"], sorted((r for r in rows if r.kind == "list"), key=lambda r: r.page)
    assert [(r.task_key, r.url, r.status_code, r.success, r.data.toPython()) for r in details] == [
        ("0", "https://site.example/job?id=1", 200, True, {"id": 1})]
    assert [(r.task_key, r.success, r.error) for r in pages] == [(source, True, None), (source, False, "stop")]
