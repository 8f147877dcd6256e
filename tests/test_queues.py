"""Topic routing, delivery order, retried messages and HTML items against plain Python versions."""

from __future__ import annotations

import itertools
import json
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlframe import jobs
from crawlframe.operators.html_items import html_items, page_links
from crawlframe.streaming.retries import message_retry_stream
from tests import crawl_model as model


def fits(pattern: list[str], words: list[str]) -> bool:
    if not pattern:
        return not words
    if pattern[0] == "#":
        return any(fits(pattern[1:], words[i:]) for i in range(len(words) + 1))
    return bool(words) and pattern[0] in ("*", words[0]) and fits(pattern[1:], words[1:])


def split(key: str) -> list[str]:
    return key.split(".") if key else []


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def test_delivery_order_matches_model(spark, folder):
    messages = model.read(folder, "queue_messages")
    consumed = set(messages[messages.redelivered.fillna(False).astype(bool)].message_id)
    bound = defaultdict(set)
    for b in model.read(folder, "queue_bindings").itertuples(index=False):
        bound[(b.exchange, b.routing_key)].add(b.queue)
    waiting = defaultdict(dict)
    for m in messages.itertuples(index=False):
        if m.message_id not in consumed:
            priority = min(int(model._nan_to_none(m.priority) or 0), 10)
            for queue in {m.routing_key} if m.exchange == "" else bound[(m.exchange, m.routing_key)]:
                waiting[queue][m.message_id] = (-priority, m.ts, m.message_id)
    want = {(queue, order[2]): (-order[0], place + 1) for queue, own in waiting.items() for place, order in enumerate(sorted(own.values()))}
    rows = jobs.delivery_order(spark, folder).collect()
    assert len(rows) == len(want)
    assert {(r.queue, r.message_id): (r.priority, r.position) for r in rows} == want


def test_failing_messages_are_retried_and_set_aside(spark, scratch_dir):
    """Made-up messages, some failing for good, handled across a restart."""
    source, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    schema = "message_id string, exchange string, routing_key string, priority int, ts timestamp, redelivered boolean, body string"

    def send(rows):
        spark.createDataFrame([(i, "", "q", 3, None, again, b) for i, b, again in rows], schema).coalesce(1).write.mode("append").parquet(source)
    send([("a", '{"x":1}', False), ("b", "plain", False), ("c", '{"success":false}', False), ("a", '{"x":1}', True)])
    assert message_retry_stream(spark, source, root).count() == 3
    send([("b", "plain", True), ("a", "[1]", False), ("d", '{"success":true}', False)])
    got = message_retry_stream(spark, source, root).collect()
    assert Counter(map(tuple, got)) == Counter([
        ("a", '{"x":1}', "done", 1), ("b", "plain", "set_aside", 3), ("c", '{"success":false}', "done", 2),
        ("a", "[1]", "set_aside", 3), ("d", '{"success":true}', "done", 1)])
    aside = spark.read.parquet(os.path.join(root, "set_aside"))
    assert {(r.message_id, r.routing_key, r.priority) for r in aside.collect()} == {("b", "q", 3), ("a", "q", 3)}
    assert aside.filter(F.col("error").isNull()).isEmpty()


def test_a_stopped_stream_goes_on_without_losing_attempts(spark, scratch_dir):
    """The handler's process dies in the second round; after a restart the first round isn't repeated."""
    source, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    log, broken = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "broken")
    schema = "message_id string, exchange string, routing_key string, priority int, ts timestamp, redelivered boolean, body string"
    spark.createDataFrame([("m", "", "q", None, None, False, "{}")], schema).coalesce(1).write.parquet(source)

    def handler(message_id, body, attempt):
        with open(log, "a") as out:
            out.write(f"{attempt}\n")
        if attempt == 2 and not os.path.exists(broken):
            open(broken, "w").close()
            raise SystemExit("stopped")
        return attempt > 2
    with pytest.raises(Exception):
        message_retry_stream(spark, source, root, handler, k=4)
    assert [tuple(r) for r in message_retry_stream(spark, source, root, handler, k=4).collect()] == [("m", "{}", "done", 3)]
    assert open(log).read().split() == ["1", "2", "2", "3"]


PAGE = """<A HREF='/one?a=1&amp;b=2' class=x> First <b>bo</b>ld&nbsp;\n item &lt;1&gt;</A><a name="top">no link</a>
<!-- <a href="/hidden">hidden</a> --><script>var s = '<a href="/s">s</a>';</script><a href=two.html>open <i>two
<a href=" http://other.example/x ">x<script>no text</script><style>nor this</style>y</a><a href="">empty</a><a href="  ">blank</a>
<a href="//cdn.example/é">é</a><a href="/one?a=1&amp;b=2"></a><a href="?q">last"""


def test_html_items(spark):
    pages = spark.createDataFrame([(1, "https://site.example/jobs/list.html", PAGE), (2, None, '<a href="/x">x</a>'), (3, "nowhere", "<a href=y>y"),
                                   (4, "https://site.example", None), (5, "https://site.example", "")], "page_id long, url string, html string")
    got = [tuple(r) for r in html_items(pages).orderBy("page_id", "pos").collect()]
    site = "https://site.example"
    assert got == [(1, 0, "First bold item <1>", f"{site}/one?a=1&b=2"), (1, 1, "open two", f"{site}/jobs/two.html"),
                   (1, 2, "xy", "http://other.example/x"), (1, 3, "é", "https://cdn.example/é"), (1, 4, "", f"{site}/one?a=1&b=2"),
                   (1, 5, "last", f"{site}/jobs/list.html?q"), (2, 0, "x", "/x"), (3, 0, "y", "y")]


def test_html_items_hold_the_links_of_html_links(spark, folder):
    found = {(r.page_id, r.detail_url) for r in jobs.html_items(spark, folder).collect()}
    links = {(r.page_id, r.detail_url) for r in jobs.html_links(spark, folder).collect() if r.detail_url}
    assert len(found & links) > 0.5 * len(links) > 0
    assert json.dumps(sorted(found)[0])


def test_links_leave_the_scanner_in_small_batches():
    pages = pa.record_batch({"page_id": list(range(300)), "url": ["https://site.example"] * 300,
                             "html": ["<a href=x>made up</a>" * 100] * 300})
    sizes = [found.num_rows for found in page_links(iter([pages]))]
    assert sum(sizes) == 30_000 and max(sizes) <= 5_100
