"""Fetching through a made-up in-process transport: no network is touched."""

from __future__ import annotations

import json
import os
import sys
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import functions as F

from crawlframe.operators.fetch import Response, fetch
from crawlframe.plans import fetching

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def echo_transport(method, url, headers, body, timeout):
    """A made-up site: answers 200 with what it was sent, 404 under /missing."""
    if "/missing" in url:
        return Response(404, "not here", "HTTP 404")
    return Response(200, json.dumps({"method": method, "url": url, "body": None if body is None else body.decode()}),
                    None)


class FlakyTransport:
    """A made-up site that fails the first ``failures`` calls of every URL with 503."""

    def __init__(self, failures: int):
        self.failures = failures
        self.calls: Counter = Counter()

    def __call__(self, method, url, headers, body, timeout):
        self.calls[url] += 1
        if self.calls[url] <= self.failures:
            return Response(503, "busy", "HTTP 503")
        return Response(200, "ok", None)


def test_single_fetch_posts_json_bodies_and_gets_the_rest(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    tasks = spark.read.parquet(os.path.join(folder, "fetch_tasks.parquet"))
    got = fetching.single_fetch(spark, folder, transport=echo_transport, root=scratch_dir)
    assert got.count() == tasks.count()
    rows = {r.task_id: r for r in got.collect()}
    for t in tasks.collect():
        r = rows[t.task_id]
        if not t.api_url:
            assert r.error == "no_url" and r.status_code is None and not r.success
            continue
        sent = json.loads(r.body)
        assert r.method == ("post" if t.body else "get") == sent["method"]
        assert sent["url"] == t.api_url
        assert sent["body"] == (t.body or None)
        assert r.success and r.status_code == 200 and r.attempt == 1


def test_retry_stops_at_expected_status(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    attempts = fetching.fetch_with_retry(spark, folder, transport=FlakyTransport(2), max_attempts=3,
                                         backoff=0.0, root=os.path.join(scratch_dir, "a"))
    with_url = attempts.filter(F.col("attempt") > 0)
    per_task = with_url.groupBy("task_id").agg(F.count(F.lit(1)).alias("n"), F.max("attempt").alias("last"),
                                               F.max_by("status_code", "attempt").alias("final"))
    assert per_task.filter((F.col("n") != 3) | (F.col("last") != 3) | (F.col("final") != 200)).count() == 0
    failing = fetching.fetch_with_retry(spark, folder, transport=FlakyTransport(5), max_attempts=2,
                                        backoff=0.0, root=os.path.join(scratch_dir, "b"))
    assert failing.filter(F.col("success")).count() == 0
    assert failing.filter(F.col("attempt") > 2).count() == 0


def test_failed_requests_wait_for_their_next_attempt_together(spark):
    requests = spark.range(60).select(
        "id", F.lit("made-up.example").alias("host"), F.lit("get").alias("method"),
        F.format_string("https://made-up.example/missing/%d", "id").alias("url"),
        F.create_map(F.lit("Accept"), F.lit("*/*")).alias("headers"), F.lit(None).cast("string").alias("payload"))
    rows = fetch(requests, echo_transport, max_attempts=3, backoff=0.5, partitions=1).collect()
    times = {(r.id, r.attempt): r.fetched_epoch for r in rows}
    assert len(rows) == len(times) == 180
    assert all(times[i, 2] - times[i, 1] >= 0.49 and times[i, 3] - times[i, 2] >= 0.99 for i in range(60))
    assert max(times.values()) - min(times.values()) < 15  # one after another, the waits would take 90 seconds
