"""The crawl jobs equal a sequential Python model of the crawl, on two table folders."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from crawlframe import jobs
from crawlframe.operators import stops
from tests import crawl_model as model

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_detail_links_match_model(spark, folder):
    want = Counter((s, r, p, pos, url, post, model.md5(url if url is not None else post))
                   for s, r, p, pos, _, url, post in model.detail_links(folder))
    got = Counter(tuple(row) for row in jobs.detail_links(spark, folder).collect())
    assert sum(want.values()) > 0
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def canonical(value) -> str:
    """JSON text with sorted keys and integral numbers written as integers.

    Parsing into VARIANT stores 3.0 as the decimal 3, so numbers compare by value.
    """
    def norm(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v
    return json.dumps(norm(value), sort_keys=True)


def test_list_items_match_model(spark, folder):
    want = Counter((s, r, p, pos, canonical(item))
                   for s, r, p, pos, item, _, _ in model.detail_links(folder))
    rows = jobs.list_items(spark, folder).select("source_id", "round", "page", "pos",
                                                 F.to_json("item").alias("item")).collect()
    got = Counter((r.source_id, r.round, r.page, r.pos, canonical(json.loads(r.item)))
                  for r in rows)
    assert got == want


def test_post_bodies_match_model(spark, folder):
    want = Counter((s, r, p, pos, post) for s, r, p, pos, _, _, post in model.detail_links(folder)
                   if post is not None)
    got = Counter(tuple(row) for row in jobs.detail_post_bodies(spark, folder).collect())
    assert sum(want.values()) > 0
    assert got == want


@pytest.mark.parametrize("n", [1, 2, 3])
def test_stop_pages_match_model(spark, folder, n):
    pages = model.crawls(model.dedup_pages(model.read(folder, "page_fetches")))
    want = set()
    for (s, r), crawl in pages.items():
        w = model.walk(crawl, n)
        want.add((s, r, w["stop_page"], w["reason"], w["requested"], len(w["accepted"])))
    got = set(tuple(row) for row in jobs.crawl_stop_pages(spark, folder, n).collect())
    assert got == want


@pytest.mark.parametrize("block_pages", [1, 3, 7])
def test_block_scan_does_not_change_stops(spark, folder, block_pages):
    fetches = spark.read.parquet(os.path.join(folder, "page_fetches.parquet"))
    for n in (1, 2):
        scan = stops.scan_pages(stops.dedup_pages(fetches, block_pages=block_pages), n)
        blocked = set(tuple(r) for r in stops.stops_from_flags(scan.pages).collect())
        whole = set(tuple(r) for r in stops.crawl_stop_pages(fetches, n).collect())
        assert blocked == whole


def test_crawl_stats_match_model(spark, folder):
    pages = model.crawls(model.dedup_pages(model.read(folder, "page_fetches")))
    want = set()
    for (s, r), crawl in pages.items():
        w = model.walk(crawl, 2)
        success = len(w["accepted"]) + (w["reason"] == "repeated")
        fails = tuple(w["fail"])
        want.add((s, r, w["requested"], success, fails, max(fails) if fails else -1, w["reason"],
                  w["stop_page"]))
    got = set((r.source_id, r.round, r.total, r.success, tuple(r.fail), r.last_fail, r.stop_reason, r.stop_page)
              for r in jobs.crawl_stats(spark, folder, 2).collect())
    assert got == want


def test_new_detail_links_match_model(spark, folder):
    seen = set(model.read(folder, "seen_details")["detail_key"])
    first = {}
    for s, r, p, pos, _, url, post in sorted(model.detail_links(folder), key=lambda x: x[:4]):
        key = model.md5(url if url is not None else post)
        if key is not None and key not in seen and key not in first:
            first[key] = (key, s, r, p, pos, url, post)
    got = [tuple(row) for row in jobs.new_detail_links(spark, folder).collect()]
    assert len(got) == len(set(r[0] for r in got))
    assert set(got) == set(first.values())


def test_nothing_new_stop_matches_model(spark, folder):
    seen = set(model.read(folder, "seen_details")["detail_key"])
    ruled = model.rules(folder)
    want = set()
    for (s, r), crawl in model.crawls(model.dedup_pages(model.read(folder, "page_fetches"))).items():
        rule = ruled.get(s)
        found = set()

        def nothing_new(page, body):
            items = model.follow(body, rule["list_path"]) if rule is not None else None
            keys = set()
            for item in items or []:
                url, post = model.link_of(item, rule)
                key = model.md5(url if url is not None else post)
                if key is not None and key not in seen and key not in found:
                    keys.add(key)
            found.update(keys)
            return not keys

        w = model.walk(crawl, 1, extra=nothing_new)
        want.add((s, r, w["stop_page"], w["reason"], len(w["accepted"])))
    got = set(tuple(row) for row in jobs.nothing_new_stop(spark, folder).collect())
    assert got == want


def test_page_manifest_matches_model(spark, folder, tmp_path):
    now = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)
    want = set()
    for (s, r), crawl in model.crawls(model.dedup_pages(model.read(folder, "page_fetches"))).items():
        for page, body in model.walk(crawl)["accepted"]:
            want.add((s, r, page, f"2024/01/31/{r}/{s}_{model.md5(body or '')}.txt"))
    got = jobs.page_manifest(spark, folder, now=now, root=str(tmp_path / "run"))
    rows = got.collect()
    assert set((x.source_id, x.round, x.page, x.filepath) for x in rows) == want
    assert len(rows) == len(want)
    assert all(x.insert_time is not None for x in rows)


def test_retired_links_match_model(spark, folder):
    links = model.detail_links(folder)
    newest = {}
    for s, round_, *_ in links:
        newest[s] = max(round_, newest.get(s, round_))
    current = {(s, model.md5(url if url is not None else post)) for s, round_, _, _, _, url, post in links
               if round_ == newest[s]}
    crawled = {s for s, _ in current}
    seen = model.read(folder, "seen_details")
    want = {(r.detail_key, r.source_id) for r in seen.itertuples(index=False)
            if r.source_id in crawled and (r.source_id, r.detail_key) not in current}
    got = [(r.detail_key, r.source_id) for r in jobs.retired_links(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


@pytest.mark.parametrize("n, wave, max_pages", [(1, 5, 60), (2, 3, 7)])
def test_crawl_waves_replay_matches_model(spark, folder, tmp_path, n, wave, max_pages):
    from crawlframe.plans import fetching
    stored = model.dedup_pages(model.read(folder, "page_fetches"))
    want = set()
    for r in model.read(folder, "site_configs").itertuples(index=False):
        pag = r.pagination
        rnd = model._nan_to_none(r.round)
        if r.request_params["api_url"] is None or rnd is None or pag is None:
            continue
        if pag["step"] is None or model._nan_to_none(pag["step"]) is None or pag["step"] <= 0:
            continue
        rnd, start, step = int(rnd), int(pag["start"]), int(pag["step"])
        crawl = [(start + k * step, *stored.get((r.source_id, rnd, start + k * step), (None, None)))
                 for k in range(max_pages)]
        w = model.walk(crawl, n)
        accepted = {p for p, _ in w["accepted"]}
        for page, status, _ in crawl[:w["requested"]]:
            want.add((r.source_id, rnd, page, status, page in accepted, page == w["stop_page"]))
    got = {tuple(x) for x in fetching.crawl_waves_replay(spark, folder, wave_size=wave, max_pages=max_pages, n=n,
                                                         root=str(tmp_path / "run")).collect()}
    assert len(want) > 0
    assert got == want
