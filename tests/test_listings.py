"""Jobs over the items of stored pages against plain Python versions of them."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from crawlframe import jobs
from crawlframe.operators.stops import crawl_stop_pages
from crawlframe.plans.dispatch import worker_plan
from tests import crawl_model as model


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def plain(value):
    """A JSON value in which equal numbers are written alike and keys are sorted."""
    if isinstance(value, dict):
        return {k: plain(value[k]) for k in sorted(value)}
    if isinstance(value, list):
        return [plain(v) for v in value]
    return int(value) if isinstance(value, float) and value == int(value) else value


def text(value) -> str:
    return json.dumps(plain(value), ensure_ascii=False)


def rounds_of(folder: str) -> dict:
    stored = pd.concat([model.read(folder, name) for name in ("page_fetches", "recrawl_fetches")])
    return {key: model.walk(pages)["accepted"] for key, pages in model.crawls(model.dedup_pages(stored)).items()}


def test_same_items_stop_matches_model(spark, folder):
    ruled, want = model.rules(folder), {}
    for (source, round_), pages in model.crawls(model.dedup_pages(model.read(folder, "page_fetches"))).items():
        last = []

        def listed_before(page, body):
            items = model.follow(body, ruled[source]["list_path"]) if source in ruled else None
            if items is None:
                return False
            before, last[:] = list(last), [{text(i) for i in items}]
            return before == last
        end = model.walk(pages, extra=listed_before)
        reason = "same_items" if end["reason"] == "nothing_new" else end["reason"]
        want[(source, round_)] = (end["stop_page"], reason, len(end["accepted"]))
    got = {(r.source_id, r.round): (r.stop_page, r.stop_reason, r.accepted) for r in jobs.same_items_stop(spark, folder).collect()}
    assert got == want


def test_listing_changes_match_model(spark, folder, scratch_dir):
    ruled, listings = model.rules(folder), defaultdict(dict)
    for (source, round_), pages in rounds_of(folder).items():
        for _, body in pages if source in ruled else []:
            for item in model.follow(body, ruled[source]["list_path"]) or []:
                url, post = model.link_of(item, ruled[source])
                if url or post:
                    listings[(source, round_)].setdefault(model.md5(url or post), item)
    want = {}
    for source, round_ in listings:
        before = max((r for s, r in listings if s == source and r < round_), default=None)
        if before is None:
            continue
        new, old = listings[(source, round_)], listings[(source, before)]
        for key in new.keys() | old.keys():
            a, b = new.get(key), old.get(key)
            if key in new and key in old:
                if text(a) != text(b):
                    fields = sorted(k for k in a.keys() | b.keys() if k not in a or k not in b or text(a[k]) != text(b[k]))
                    want[(source, round_, key)] = (before, "changed", fields, text(a))
            else:
                want[(source, round_, key)] = (before, "added" if key in new else "removed", None, text(a if key in new else b))
    jobs.listing_changes(spark, folder, root=scratch_dir)
    rows = jobs.listing_changes(spark, folder, root=scratch_dir).selectExpr("*", "to_json(item) as written").collect()
    got = {(r.source_id, r.round, r.detail_key): (r.prev_round, r.change, r.fields, text(json.loads(r.written))) for r in rows}
    assert len(rows) == len(got) and {c for _, c, _, _ in want.values()} >= {"added", "removed"}
    assert got == want


def test_round_over_round_matches_model(spark, folder):
    ruled, links = model.rules(folder), defaultdict(list)
    for source, round_, _, _, _, url, post in model.detail_links(folder):
        links[(source, round_)].append(model.md5(url or post))
    rounds = {key: len(model.walk(pages)["accepted"]) for key, pages in model.crawls(model.dedup_pages(model.read(folder, "page_fetches"))).items()
              if key[0] in ruled}
    want = {}
    for (source, round_), accepted in rounds.items():
        earlier = sorted(r for s, r in rounds if s == source and r < round_)
        before = {key for r in earlier for key in links[(source, r)]}
        want[(source, round_)] = (accepted, len(links[(source, round_)]), earlier[-1] if earlier else None,
                                  len(links[(source, earlier[-1])]) if earlier else None,
                                  len(set(links[(source, round_)]) - before - {None}))
    got = {(r.source_id, r.round): tuple(r)[2:] for r in jobs.round_over_round(spark, folder).collect()}
    assert got == want and any(v[2] is not None for v in want.values())


def test_repaired_rules_match_model(spark, folder, scratch_dir):
    ruled, rounds = model.rules(folder), rounds_of(folder)
    want = {}
    for r in jobs.source_drift(spark, folder).collect():
        path = ruled[r.source_id]["list_path"]
        old = [i for _, body in rounds[(r.source_id, r.prev_round)] for i in model.follow(body, path) or [] if isinstance(i, dict)]
        shape = set.intersection(*map(set, old)) if old else None
        found = Counter()

        def search(value, at):
            if isinstance(value, dict):
                for key, member in value.items():
                    if "." not in key:
                        search(member, [*at, key])
            elif isinstance(value, list) and at and old:
                found[".".join(at)] += sum(isinstance(i, dict) and shape <= set(i) for i in value)
        for _, body in rounds[(r.source_id, r.round)]:
            try:
                search(json.loads(body or ""), [])
            except ValueError:
                pass
        best = min(((-n, p) for p, n in found.items() if n), default=(0, None))
        want[(r.source_id, r.round)] = (path, best[1], -best[0])
    got = {(r.source_id, r.round): (r.list_path, r.new_path, r.matches) for r in jobs.repair_list_rules(spark, folder, root=scratch_dir).collect()}
    assert got == want and want
    links = spark.read.parquet(os.path.join(scratch_dir, "links"))
    assert {(r.source_id, r.round) for r in links.select("source_id", "round").distinct().collect()} == {k for k, v in want.items() if v[1]}


def test_url_rules_match_model(spark, folder):
    held = defaultdict(set)
    for source, _, _, _, item, _, _ in model.detail_links(folder):
        for key, value in (item.items() if isinstance(item, dict) else ()):
            if value is not None:
                held[(source, key)].add(model.python_text(plain(value)))
    seen, known = defaultdict(set), set(model.rules(folder))
    for r in model.read(folder, "seen_details").itertuples(index=False):
        path, _, query = r.detail_url.partition("#")[0].partition("?")
        for part in query.split("&"):
            key, equals, value = part.partition("=")
            if equals and r.source_id in known:
                seen[(r.source_id, path, key)].add(value)
    want = {}
    for parameter, values in seen.items():
        fits = [(-len(values & own), key) for (source, key), own in held.items() if source == parameter[0] and values & own]
        best = min(fits, default=(0, None))
        want[parameter] = (best[1], len(values), -best[0])
    got = {(r.source_id, r.url_path, r.url_key): (r.item_key, r.seen, r.matched) for r in jobs.infer_url_rules(spark, folder).collect()}
    assert got == want and any(v[2] for v in want.values())


@pytest.mark.parametrize("workers", [1, 5, 40])
def test_worker_plan_is_even_and_repeatable(spark, folder, workers):
    sources, fetches = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("site_configs", "page_fetches"))
    rows = worker_plan(sources, fetches, workers).collect()
    last = {}
    for r in crawl_stop_pages(fetches).collect():
        last[r.source_id] = max(last.get(r.source_id, (-1, 0)), (r.round, r.requested))
    assert {r.source_id: r.load for r in rows} == {
        r.source_id: last.get(r.source_id, (0, 1))[1] for r in jobs.pending_sources(spark, folder).collect()}
    shares = Counter()
    for r in rows:
        assert 0 <= r.worker < workers
        shares[r.worker] += r.load
    assert max(shares.values()) <= sum(shares.values()) / workers + max(r.load for r in rows)
    assert Counter(worker_plan(sources.repartition(7), fetches, workers).collect()) == Counter(rows)
