"""A plain-Python model of the list crawl, row by row, for checking the Spark plans.

It reads the tables with pandas and walks every crawl sequentially, the way a
single crawler would, so it is only meant for small table folders.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
from collections import defaultdict

import pandas as pd


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _nan_to_none(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def dedup_pages(fetches: pd.DataFrame) -> dict:
    """{(source_id, round, page): (status_code, body)} keeping the earliest fetch of each key."""
    best = {}
    for r in fetches.itertuples(index=False):
        status = _nan_to_none(r.status_code)
        status = None if status is None else int(status)
        rank = (r.fetched_at, status is None, status if status is not None else 0,
                r.body is None, r.body if r.body is not None else "")
        key = (r.source_id, int(r.round), int(r.page))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, status, r.body)
    return {k: (v[1], v[2]) for k, v in best.items()}


def crawls(pages: dict) -> dict:
    """{(source_id, round): [(page, status, body), ...] in page order}."""
    out = defaultdict(list)
    for (s, rnd, p), (status, body) in pages.items():
        out[(s, rnd)].append((p, status, body))
    for v in out.values():
        v.sort(key=lambda x: x[0])
    return out


def walk(pages: list, n: int = 1, extra=None) -> dict:
    """Stop page, reason, requested, accepted pages and failed pages of one crawl.

    ``extra(page, body)`` is an optional third rule checked on 200 pages that
    are not repeats.
    """
    prev = ""
    run = 0
    accepted = []
    fails = []
    for i, (page, status, body) in enumerate(pages):
        ok = status == 200
        if ok:
            run = 0
            if body is not None and body == prev:
                return {"stop_page": page, "reason": "repeated", "requested": i + 1,
                        "accepted": accepted, "fail": fails}
            if extra is not None and extra(page, body):
                return {"stop_page": page, "reason": "nothing_new", "requested": i + 1,
                        "accepted": accepted, "fail": fails}
            prev = body
            accepted.append((page, body))
        else:
            run += 1
            fails.append(page)
            if run >= n:
                return {"stop_page": page, "reason": "failed", "requested": i + 1,
                        "accepted": accepted, "fail": fails}
    return {"stop_page": None, "reason": "exhausted", "requested": len(pages), "accepted": accepted,
            "fail": fails}


def follow(body, list_path):
    """The item list at a dotted path of a JSON body, or None."""
    if body is None or list_path is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    for key in list_path.split("."):
        if not isinstance(doc, dict) or key not in doc:
            return None
        doc = doc[key]
    return doc if isinstance(doc, list) else None


def python_text(v) -> str:
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def pairs(v) -> list:
    if v is None:
        return []
    return [(p["key"], p["value"]) for p in v]


def link_of(item, rule) -> tuple:
    members = item if isinstance(item, dict) else {}
    post = pairs(rule["postdata"])
    if post:
        body = {("None" if out is None else out): members.get(key) for key, out in post}
        text = json.dumps(body, separators=(",", ":"), ensure_ascii=False)
        return None, text
    url_path = rule["url_path"]
    params = pairs(rule["params"])
    if url_path is None:
        return None, None
    if not params:
        return url_path, None
    query = "&".join(f"{'None' if out is None else out}={python_text(members.get(key))}" for key, out in params)
    return f"{url_path}?{query}", None


def md5(text: str | None) -> str | None:
    return None if text is None else hashlib.md5(text.encode("utf-8")).hexdigest()


def rules(folder: str) -> dict:
    return {r.source_id: r.list_rule for r in read(folder, "site_configs").itertuples(index=False)}


def detail_links(folder: str) -> list:
    """(source_id, round, page, pos, item, detail_url, detail_body) of every accepted item."""
    ruled = rules(folder)
    out = []
    for (s, rnd), pages in crawls(dedup_pages(read(folder, "page_fetches"))).items():
        if s not in ruled:
            continue
        rule = ruled[s]
        for page, body in walk(pages)["accepted"]:
            items = follow(body, rule["list_path"])
            for pos, item in enumerate(items or []):
                url, post = link_of(item, rule)
                out.append((s, rnd, page, pos, item, url, post))
    return out
