"""Request planning and header refresh against plain-Python models, on two table folders."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timezone

import pytest

from crawlframe import jobs
from tests import crawl_model as model

FOLDERS = ["sf0.01", "odd"]
ACCEPT = "application/json, text/plain, */*"
PSEUDO = {":authority", ":method", ":path", ":scheme"}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def as_map(v) -> dict:
    if v is None:
        return {}
    return dict(v)


def pairs(v) -> list:
    return [] if v is None else [(p["key"], p["value"]) for p in v]


def is_valid(r) -> bool:
    params = r.request_params
    url = params["api_url"]
    post = pairs(params["postdata"])
    marker = (url is not None and "{0}" in url) or any(v is not None and "{0}" in v for _, v in post)
    pag = r.pagination
    step = None if pag is None else pag["step"]
    rnd = model._nan_to_none(r.round)
    return bool(url) and marker and rnd is not None and step is not None and step > 0


def test_page_requests_match_model(spark, folder):
    m = 5
    want = set()
    for r in model.read(folder, "site_configs").itertuples(index=False):
        if not is_valid(r):
            continue
        params = r.request_params
        url_t = params["api_url"]
        post_t = pairs(params["postdata"])
        in_url = "{0}" in url_t
        marked = next((i for i, (_, v) in enumerate(post_t) if v is not None and "{0}" in v), None)
        for k in range(m):
            page = int(r.pagination["start"]) + k * int(r.pagination["step"])
            url = url_t.replace("{0}", str(page)) if in_url else url_t
            post = [(key, v.replace("{0}", str(page)) if (not in_url and i == marked) else v)
                    for i, (key, v) in enumerate(post_t)]
            if k == 0 and params["index_api_url"]:
                url = params["index_api_url"]
            if k == 0 and pairs(params["index_postdata"]):
                post = pairs(params["index_postdata"])
            method = "post" if post else "get"
            host = model_host(url)
            headers = tuple(sorted(as_map(params["headers"]).items()))
            want.add((r.source_id, int(r.round), page, host, method, url, tuple(post), headers))
    got = set()
    for row in jobs.page_requests(spark, folder, m).collect():
        got.add((row.source_id, row.round, row.page, row.host, row.method, row.url,
                 tuple((p.key, p.value) for p in row.postdata), tuple(sorted(row.headers.items()))))
    assert len(want) > 0
    assert got == want


def model_host(url: str | None) -> str | None:
    from urllib.parse import urlsplit
    if not url or "://" not in url:
        return None
    netloc = url.split("://", 1)[1].split("/", 1)[0].split("?", 1)[0].split("#", 1)[0]
    netloc = netloc.rsplit("@", 1)[-1]
    if netloc.startswith("["):
        host = netloc[:netloc.index("]") + 1]
    else:
        host = netloc.split(":", 1)[0]
    del urlsplit
    return host.lower() or None


def test_default_headers_match_model(spark, folder):
    want = {(r.source_id, tuple(sorted({"User-Agent": "UA", "Accept": ACCEPT}.items())) if r.need_headers is True
             else ()) for r in model.read(folder, "site_configs").itertuples(index=False)}
    got = {(r.source_id, tuple(sorted(r.headers.items())))
           for r in jobs.default_headers(spark, folder, user_agent="UA").collect()}
    assert got == want


def test_task_envelopes_match_model(spark, folder):
    now = datetime(2024, 3, 15, tzinfo=timezone.utc)
    want = set()
    for r in model.read(folder, "site_configs").itertuples(index=False):
        state = model._nan_to_none(r.state)
        url = r.request_params["api_url"]
        if state != 0 or not url:
            continue
        prio = model._nan_to_none(r.priority)
        rnd = model._nan_to_none(r.round)
        body = {"source_id": r.source_id, "round": None if rnd is None else int(rnd), "api_url": url,
                "list_path": r.list_rule["list_path"], "url_path": r.list_rule["url_path"]}
        want.add((r.source_id, min(int(prio or 0), 10), json.dumps(body, separators=(",", ":"))))
    rows = jobs.task_envelopes(spark, folder, now=now).collect()
    got = {(r.task_id, r.priority, json.dumps(json.loads(r.body), separators=(",", ":"))) for r in rows}
    assert got == want
    assert all(r.dispatched_at == now.replace(tzinfo=None) or r.dispatched_at.timestamp() == now.timestamp()
               for r in rows)
    assert all(list(json.loads(r.body)) == ["source_id", "round", "api_url", "list_path", "url_path"]
               for r in rows)


def captures_model(folder):
    keys = {}
    for r in model.read(folder, "site_configs").itertuples(index=False):
        url = r.request_params["api_url"]
        start = r.pagination["start"] if r.pagination is not None else None
        if url is None or r.landing_url is None or (start is None and "{0}" in url):
            continue
        keys.setdefault((r.landing_url, url if start is None else url.replace("{0}", str(int(start)))), []).append(r.source_id)
    out = []
    for c in model.read(folder, "header_captures").itertuples(index=False):
        for source_id in keys.get((c.landing_url, c.request_url), []):
            headers = {k: v for k, v in as_map(c.headers).items() if k not in PSEUDO}
            out.append((c.capture_id, source_id, c.captured_at, headers))
    return out


def test_matched_captures_match_model(spark, folder):
    want = {(cid, sid, tuple(sorted(h.items()))) for cid, sid, _, h in captures_model(folder)}
    got = {(r.capture_id, r.source_id, tuple(sorted(r.headers.items())))
           for r in jobs.matched_captures(spark, folder).collect()}
    assert len(want) > 0
    assert got == want


def test_header_refresh_matches_model(spark, folder, tmp_path):
    latest = {}
    for cid, sid, at, headers in captures_model(folder):
        if sid not in latest or (at, cid) > latest[sid][0]:
            latest[sid] = ((at, cid), headers)
    want = set()
    for r in model.read(folder, "site_configs").itertuples(index=False):
        if r.source_id in latest:
            want.add((r.source_id, tuple(sorted(latest[r.source_id][1].items())), True))
        else:
            headers = r.request_params["headers"]
            want.add((r.source_id, None if headers is None else tuple(sorted(as_map(headers).items())), False))
    got = {(r.source_id, None if r.headers is None else tuple(sorted(r.headers.items())), r.refreshed)
           for r in jobs.header_refresh(spark, folder, root=str(tmp_path / "run")).collect()}
    assert got == want


def test_pages_from_total_match_model(spark, folder):
    rules = {r.source_id: r for r in model.read(folder, "site_configs").itertuples(index=False)}
    want = set()
    for (s, rnd, page), (status, body) in model.dedup_pages(model.read(folder, "page_fetches")).items():
        r = rules.get(s)
        if r is None or r.pagination is None or page != r.pagination["start"] or status != 200:
            continue
        if r.pagination["step"] is None or math.isnan(r.pagination["step"]):
            continue
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        parent = r.list_rule["list_path"].split(".")[:-1] if r.list_rule["list_path"] else None
        if parent is None:
            continue
        node = doc
        for key in parent:
            node = node.get(key) if isinstance(node, dict) else None
        if not isinstance(node, dict):
            continue
        key = next((k for k in ("Count", "total") if k in node), None)
        total = None if key is None else node[key]
        if isinstance(total, float) and total.is_integer():
            total = int(total)
        if isinstance(total, bool) or not isinstance(total, int) or total < 0:
            continue
        pages = max(math.ceil(total / 10), 1)
        for k in range(pages):
            want.add((s, rnd, page + k * int(r.pagination["step"])))
    got = {tuple(row) for row in jobs.pages_from_total(spark, folder).collect()}
    assert len(want) > 0 or folder.endswith("odd")
    assert got == want
