"""Reports over all rounds, live crawls and list tasks, against a sequential model of the crawl."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crawlframe import jobs
from crawlframe.operators import records, results
from crawlframe.operators.planning import valid_sources
from crawlframe.operators.stops import dedup_pages
from crawlframe.plans import fetching, reports
from crawlframe.plans.waves import stored_responder
from crawlframe.streaming import streams
from tests import crawl_model as model

NOW = datetime(2024, 4, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def both_rounds(folder):
    return pd.concat([model.read(folder, "page_fetches"), model.read(folder, "recrawl_fetches")], ignore_index=True)


def accepted_pages(fetches, folder):
    """(source_id, round, page, body, rule) of each accepted page of a known source."""
    rules = model.rules(folder)
    return [(s, r, page, body, rules[s]) for (s, r), pages in model.crawls(model.dedup_pages(fetches)).items()
            if s in rules for page, body in model.walk(pages)["accepted"]]


def test_catalogue_keeps_the_latest_link_of_each_listing(spark, folder, both_rounds):
    fetched = both_rounds.groupby(["source_id", "round", "page"])["fetched_at"].min().to_dict()
    fields = {r.source_id: dict(r.field_rule or []) for r in model.read(folder, "site_configs").itertuples()}
    found, newest = defaultdict(list), {}
    for s, r, page, body, rule in accepted_pages(both_rounds, folder):
        for pos, item in enumerate(model.follow(body, rule["list_path"]) or []):
            url, post = model.link_of(item, rule)
            key = model.md5(url if url is not None else post)
            if key is not None:
                newest[s] = max(newest.get(s, r), r)
                title = item.get(fields[s].get("title")) if isinstance(item, dict) else None
                found[key].append(((fetched[s, r, page], s, r, page, pos), url, post, title))
    micros = {c: F.unix_micros(c) for c in ("first_seen_at", "last_seen_at")}
    got = {r.detail_key: r for r in jobs.listing_catalogue(spark, folder).withColumns(micros).collect()}
    assert got.keys() == found.keys()
    for key, links in found.items():
        order, url, post, title = max(links, key=lambda x: x[0])
        row = got[key]
        assert (row.source_id, row.detail_url, row.detail_body) == (order[1], url, post)
        if isinstance(title, str):
            assert row.title == title
        assert row.last_seen_at == order[0].value // 1000
        assert row.first_seen_at == min(x[0][0] for x in links).value // 1000
        assert row.listed == any(x[0][2] == newest[x[0][1]] for x in links)


def test_detail_plan_fills_every_cycle_but_the_last(spark, folder):
    seen, rules, want = set(model.read(folder, "seen_details")["detail_key"]), model.rules(folder), {}
    for s, _, _, _, _, url, post in model.detail_links(folder):
        target = url if url is not None else rules[s]["url_path"]
        key = model.md5(url if url is not None else post)
        if key is not None and key not in seen and target and urlsplit(target).hostname:
            want[target, post] = min(want.get((target, post), s), s)
    rows = jobs.detail_fetch_plan(spark, folder, budget=7).collect()
    assert {(r.url, r.body): r.source_id for r in rows} == want and len(rows) == len(want)
    assert all(r.host == urlsplit(r.url).hostname and r.method == ("get" if r.body is None else "post") for r in rows)
    cycles = defaultdict(Counter)
    for r in rows:
        cycles[r.host][r.cycle] += 1
    for sizes in cycles.values():
        assert sorted(sizes) == list(range(len(sizes)))
        assert all(sizes[c] == 7 for c in range(len(sizes) - 1)) and 1 <= sizes[len(sizes) - 1] <= 7


def test_drift_names_rounds_that_lost_their_list(spark, folder, both_rounds):
    lists = defaultdict(lambda: defaultdict(list))
    for s, r, _, body, rule in accepted_pages(both_rounds, folder):
        lists[s][r].append(model.follow(body, rule["list_path"]) is not None)
    want = {(s, r, len(rounds[r]), before, sum(rounds[before]))
            for s, rounds in lists.items() for before, r in zip(sorted(rounds), sorted(rounds)[1:])
            if any(rounds[before]) and not any(rounds[r])}
    got = {(r.source_id, r.round, r.pages, r.prev_round, r.prev_lists) for r in jobs.source_drift(spark, folder).collect()}
    assert want and got == want


def test_completeness_reads_the_innermost_total(spark):
    # Made-up pages: totals beside and above the list, as text, negative, or in another letter case.
    bodies = {
        "inner": '{"total": 9, "d": {"Count": 4, "total": 5, "l": [{"id": 1}, {"id": 1}]}}',
        "outer": '{"total": 9, "d": {"Count": "4", "total": -1, "l": [{"id": 1}, {"id": 2}, {"id": 3}]}}',
        "empty": '{"d": {"total": 0, "l": []}}',
        "none": '{"Total": 9, "d": {"count": 4, "l": [{"id": 1}]}}',
        "no_list": '{"total": 9, "d": {"Count": 4}}',
    }
    pairs = "array<struct<key:string,value:string>>"
    sources = spark.createDataFrame(
        [(s, ("d.l", "http://a.example/x", [("id", "id")], None)) for s in bodies],
        f"source_id string, list_rule struct<list_path:string,url_path:string,params:{pairs},postdata:{pairs}>")
    pages = spark.createDataFrame([(s, 1, 1, 200, b, NOW) for s, b in bodies.items()],
                                  "source_id string, round int, page bigint, status_code int, body string, fetched_at timestamp")
    got = {r.source_id: (r.reported, r.links, r.share, r.stop_reason) for r in reports.crawl_completeness(pages, sources).collect()}
    assert got == {"inner": (4, 1, 0.25, "exhausted"), "outer": (9, 3, 3 / 9, "exhausted"),
                   "empty": (0, 0, None, "exhausted"), "none": (None, 1, None, "exhausted"),
                   "no_list": (None, 0, None, "exhausted")}


def test_latency_counts_a_refetched_page_once(spark):
    rows = [("a", 1, 1, NOW), ("a", 1, 1, NOW + timedelta(hours=1)), ("a", 1, 2, NOW + timedelta(seconds=90)), ("b", 1, 1, NOW)]
    pages = spark.createDataFrame(rows, "source_id string, round int, page bigint, fetched_at timestamp")
    got = {r.source_id: (r.pages, r.pages_per_minute) for r in reports.crawl_latency_by_round(pages).collect()}
    assert got == {"a": (2, 2 / 1.5), "b": (1, None)}


def test_only_tasks_without_any_success_are_sent_again(spark):
    tasks = spark.createDataFrame([(t, u, None, True) for t, u in [("a", "http://a"), ("b", "http://b"), ("c", ""), ("d", "http://d")]],
                                  "task_id string, api_url string, body string, need_headers boolean")
    rows = [("a", 1.0, False, 500), ("a", 2.0, False, None), ("a", 2.0, False, 404), ("b", 1.0, True, 200),
            ("b", 2.0, False, 500), ("c", 1.0, False, 500), (None, 1.0, False, 500)]
    fetched = spark.createDataFrame(rows, "task_id string, fetched_epoch double, success boolean, status_code int")
    assert [(r.task_id, r.last_status) for r in results.tasks_to_requeue(tasks, fetched).collect()] == [("a", 404)]


def test_nested_updates_create_missing_parents(spark):
    df = spark.createDataFrame(
        [(1, ("get", {"accept": "a", "x": "y"})), (1, None), (0, ("get", None)), (None, None)],
        "state int, params struct<method:string,headers:map<string,string>>")
    values = {"params.method": "post", "params.headers.accept": "*/*"}
    got = [r.params for r in records.update_nested_fields(df, F.col("state") == 1, values).collect()]
    assert got == [("post", {"x": "y", "accept": "*/*"}), ("post", {"accept": "*/*"}), ("get", None), None]
    for bad in ({"params.Verb": "x"}, {"other": 1}, {"params": None, "params.method": "x"}, {"state.x": 1}):
        with pytest.raises(ValueError):
            records.update_nested_fields(df, F.col("state") == 1, bad)
    with pytest.raises(ValueError):
        records.update_nested_fields(df, None, values)


@pytest.mark.parametrize("n, with_seen", [(1, False), (2, False), (1, True)])
def test_live_crawl_yields_what_a_replay_does(spark, folder, scratch_dir, n, with_seen):
    sources = spark.read.parquet(f"{folder}/site_configs.parquet")
    seen = spark.read.parquet(f"{folder}/seen_details.parquet") if with_seen else None
    valid = valid_sources(sources).select("source_id", "round")
    fetches = spark.read.parquet(f"{folder}/page_fetches.parquet").join(valid, ["source_id", "round"], "left_semi")
    run = fetching.list_crawl_live(spark, sources, os.path.join(scratch_dir, "live"), NOW, n=n, wave_size=2, growth=3,
                                   respond=stored_responder(dedup_pages(fetches)), seen=seen)
    want = fetching.list_crawl_replay(spark, sources, fetches, os.path.join(scratch_dir, "replay"), NOW, n, seen)
    for part in ("archive", "manifest", "dead_letters"):
        a, b = (spark.read.parquet(getattr(x, part)) for x in (run, want))
        if part != "dead_letters":
            assert a.count() == b.count() > 0
    assert run.links.count() > 0
    assert run.links.exceptAll(want.links).isEmpty() and want.links.exceptAll(run.links).isEmpty()


def test_list_tasks_are_crawled_once(spark, folder, scratch_dir):
    sources, fetches = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("site_configs", "page_fetches"))
    messages = spark.read.parquet(f"{folder}/queue_messages.parquet")
    inbox, root = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    messages.limit(300).write.parquet(inbox)
    streams.list_task_stream(spark, inbox, sources, fetches, root, NOW, 10)
    # All messages arrive, the first ones for the second time.
    messages.write.mode("append").parquet(inbox)
    got = streams.list_task_stream(spark, inbox, sources, fetches, root, NOW, 10)
    want = jobs.list_crawl_replay(spark, folder).join(streams.list_tasks(messages), ["source_id", "round"], "left_semi")
    want = want.select(*got.columns)
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


# Pages made up for the tests below.
PAGES = [(s, 1, p, 200, '{"list": [{"id": %d}]}' % p, NOW) for s in ("a", "b", "c") for p in (1, 2)]
PAGE_SCHEMA = "source_id string, round int, page bigint, status_code int, body string, fetched_at timestamp"


def test_stored_bodies_are_not_shuffled_to_find_the_pages_of_tasks(spark):
    fetches = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    tasks = spark.createDataFrame([("a", 1), ("c", 1), ("c", 2)], "source_id string, round int").checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tasks that Spark takes to be large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pages = streams.pages_of_tasks(fetches, tasks)
        plan = pages._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert Counter(r.source_id for r in pages.collect()) == {"a": 2, "c": 2}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pages_without_a_config_leave_nothing_in_a_replay(spark, folder, scratch_dir):
    schema = spark.read.parquet(f"{folder}/site_configs.parquet").schema
    rule = {"list_path": "list", "url_path": "http://b.example/item", "params": [{"key": "id", "value": "id"}]}
    sources = spark.createDataFrame([{"source_id": "b", "round": 1, "list_rule": rule}], schema)
    run = fetching.list_crawl_replay(spark, sources, spark.createDataFrame(PAGES, PAGE_SCHEMA), scratch_dir, NOW)
    assert [r.source_id for r in spark.read.parquet(run.stats).collect()] == ["b"]
    assert [r.source_id for r in spark.read.parquet(run.manifest).collect()] == ["b", "b"]
    assert {(r.source_id, r.detail_url) for r in run.links.collect()} == {("b", f"http://b.example/item?id={p}") for p in (1, 2)}
