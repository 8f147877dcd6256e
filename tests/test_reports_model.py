"""Imports, dead letters, link reports and HTML links against plain-Python models."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict
from urllib.parse import urljoin

import pytest

from crawlframe import jobs
from tests import crawl_model as model
from tests.test_planning_model import is_valid, model_host

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    return v if isinstance(v, int) else None


def config_model(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    raw_id = doc.get("_id")
    source_id = raw_id.get("$oid") if isinstance(raw_id, dict) else _text(raw_id)
    landing = next((doc[k] for k in ("social_index_url", "jump_from_url", "url") if doc.get(k) is not None), None)
    params = doc.get("request_params") if isinstance(doc.get("request_params"), dict) else {}
    form = params.get("postdata") if isinstance(params.get("postdata"), dict) else None
    if form is None:
        form = params.get("data") if isinstance(params.get("data"), dict) else None
    postdata = None if form is None else tuple((k, _text(v)) for k, v in form.items())
    pag = doc.get("pagination") if isinstance(doc.get("pagination"), list) else []
    start = _int(pag[0]) if len(pag) > 0 else None
    step = _int(pag[1]) if len(pag) > 1 else None
    rule = doc.get("parse_rule")
    page_rule = rule.get("list_page") if isinstance(rule, dict) else None
    list_path = _text(page_rule.get("list_data")) if isinstance(page_rule, dict) else None
    schedule = doc.get("schedule")
    rnd = _int(schedule.get("round")) if isinstance(schedule, dict) else None
    return (source_id, landing, _text(params.get("api_url")), postdata, 1 if start is None else start,
            1 if step is None else step, list_path, rnd, _int(doc.get("state")))


def test_config_import_matches_model(spark, folder, tmp_path):
    docs = model.read(folder, "config_docs")
    want = Counter(filter(None, (config_model(t) for t in docs["doc"])))
    rows = jobs.config_import(spark, folder, root=str(tmp_path / "run")).collect()
    got = Counter((r.source_id, r.landing_url, r.api_url,
                   None if r.postdata is None else tuple((p.key, p.value) for p in r.postdata),
                   r.page_start, r.page_step, r.list_path, r.round, r.state) for r in rows)
    assert sum(want.values()) > 0
    assert got == want
    quarantined = spark.read.parquet(str(tmp_path / "run" / "quarantine")).count()
    assert quarantined == len(docs) - sum(want.values())


def test_dead_letters_match_model(spark, folder, tmp_path):
    sources = model.read(folder, "site_configs")
    want = set()
    for r in sources.itertuples(index=False):
        if not is_valid(r):
            rnd = model._nan_to_none(r.round)
            want.add(("source", r.source_id, None if rnd is None else int(rnd), None))
    rules = model.rules(folder)
    for (s, rnd, page), (status, body) in model.dedup_pages(model.read(folder, "page_fetches")).items():
        if status != 200 or s not in rules:
            continue
        try:
            json.loads(body)
            parsed = True
        except (TypeError, ValueError):
            parsed = False
        if not parsed:
            want.add(("page", s, rnd, page, "bad_json"))
        elif model.follow(body, rules[s]["list_path"]) is None:
            want.add(("page", s, rnd, page, "no_list"))
    got = set()
    for r in jobs.dead_letters(spark, folder, root=str(tmp_path / "run")).collect():
        got.add((r.kind, r.source_id, r.round, r.page) if r.kind == "source"
                else (r.kind, r.source_id, r.round, r.page, r.error))
    assert got == want


def hosts(folder):
    return {r.source_id: model_host(r.request_params["api_url"])
            for r in model.read(folder, "site_configs").itertuples(index=False)}


def test_source_yield_ranking_matches_model(spark, folder):
    links = defaultdict(list)
    for s, _, _, _, _, url, post in model.detail_links(folder):
        links[s].append(model.md5(url if url is not None else post))
    ranked = sorted(links.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:5]
    want = {(s, i + 1, len(keys), len({k for k in keys if k is not None})) for i, (s, keys) in enumerate(ranked)}
    got = {tuple(r) for r in jobs.source_yield_ranking(spark, folder, k=5).collect()}
    assert got == want


def test_distinct_links_approx_within_bounds(spark, folder):
    host_of = hosts(folder)
    exact = defaultdict(set)
    for s, _, _, _, _, url, post in model.detail_links(folder):
        if host_of.get(s):
            exact[host_of[s]].add(model.md5(url if url is not None else post))
    got = {r.host: r.approx_links for r in jobs.distinct_links_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for host, keys in exact.items():
        assert abs(got[host] - len(keys)) <= max(1, 0.05 * len(keys)), host


def test_latency_percentiles_within_rank_bounds(spark, folder):
    host_of = hosts(folder)
    times = defaultdict(list)
    for r in model.read(folder, "page_fetches").itertuples(index=False):
        t = model._nan_to_none(r.response_time)
        if t is not None and host_of.get(r.source_id):
            times[host_of[r.source_id]].append(t)
    rows = {r.host: r for r in jobs.latency_percentiles(spark, folder).collect()}
    assert set(rows) == set(times)
    for host, ts in times.items():
        ts.sort()
        n = len(ts)
        assert rows[host].n == n
        for q, value in ((0.5, rows[host].p50), (0.95, rows[host].p95)):
            exact_rank = max(1, math.ceil(q * n))
            lo = sum(1 for t in ts if t < value) + 1
            hi = sum(1 for t in ts if t <= value)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (host, q)


def test_project_items_match_model(spark, folder):
    fields = {r.source_id: dict(r.field_rule) if r.field_rule is not None else {}
              for r in model.read(folder, "site_configs").itertuples(index=False)}

    def as_string(item, key):
        if not isinstance(item, dict) or key is None or key not in item:
            return None
        v = item[key]
        if v is None or isinstance(v, (dict, list)):
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else None

    want = {}
    for s, rnd, p, pos, item, _, _ in model.detail_links(folder):
        rule = fields.get(s, {})
        want[(s, rnd, p, pos)] = (as_string(item, rule.get("title")), as_string(item, rule.get("city")))
    got = {(r.source_id, r.round, r.page, r.pos): (r.title, r.city)
           for r in jobs.project_items(spark, folder).collect()}
    assert set(got) == set(want)
    strings = [k for k, v in want.items() if v != got[k] and all(x is None or isinstance(x, str) for x in v)]
    assert not strings, strings[:3]


def test_html_links_match_urljoin(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    want = set()
    for r in model.read(folder, "pages").itertuples(index=False):
        found = [m for m in re.findall(r'href="([^"]*)"', r.html or "") if m != ""]
        for pos, link in enumerate(found):
            want.add((int(r.page_id), pos, urljoin(r.url, link)))
    got = {tuple(r) for r in jobs.html_links(spark, folder).collect()}
    assert len(want) > 0
    missing = want - got
    assert not missing, sorted(missing)[:5]
