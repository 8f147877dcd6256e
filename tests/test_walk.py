"""Live crawls walked by the executors, against replays of the same pages. Sites are made up and answer from the tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from crawlframe.operators.fetch import Response
from crawlframe.operators.planning import valid_sources
from crawlframe.operators.stops import dedup_pages
from crawlframe.plans.crawl import list_crawl_replay
from crawlframe.plans.walk import PAGE_TOKEN, list_crawl_walk, walk_requests

NOW = datetime(2024, 4, 1, tzinfo=timezone.utc)


def sites_of(spark, folder: str):
    """Sources whose requests tell them apart, their stored pages, and answers by URL and payload."""
    sources = spark.read.parquet(os.path.join(folder, "site_configs.parquet"))
    fetches = spark.read.parquet(os.path.join(folder, "page_fetches.parquet")).join(sources.select("source_id", "round"), ["source_id", "round"])
    stored = {(r.source_id, r.page): (r.status_code, r.body) for r in dedup_pages(fetches).collect()}
    requests = {r.source_id: r for r in walk_requests(valid_sources(sources)).collect()}
    answers, owners = {}, {}
    for (source, page), answer in stored.items():
        if source in requests:
            r = requests[source]
            request = r.first if page == r.start else r.later
            asked = tuple((t or "").replace(PAGE_TOKEN, str(page)) for t in (request.url, request.payload))
            owners.setdefault(asked, set()).add((source, page))
            answers[asked] = answer
    unclear = {source for own in owners.values() if len(own) > 1 for source, _ in own}
    usable = [s for s in requests if s not in unclear]
    return sources.filter(sources.source_id.isin(usable)), fetches.filter(fetches.source_id.isin(usable)), answers


@pytest.mark.parametrize("n", [1, 2])
def test_walked_crawl_equals_replay_and_resumes(spark, data_dir, scratch_dir, n):
    sources, fetches, answers = sites_of(spark, os.path.join(data_dir, "sf0.01"))
    log, down = os.path.join(scratch_dir, "requests"), os.path.join(scratch_dir, "down")
    os.makedirs(log)

    def transport(method, url, headers, body, timeout):
        asked = (url, (body or b"").decode())
        with open(os.path.join(log, str(os.getpid())), "a") as out:
            out.write(repr(asked) + "\n")
        if n == 1 and hash(asked) % 50 == 0 and not os.path.exists(down):
            open(down, "w").close()
            raise SystemExit("worker lost")
        status, text = answers.get(asked, (404, None))
        return Response(status, text, None)

    def crawl():
        return list_crawl_walk(spark, sources, os.path.join(scratch_dir, "live"), NOW, transport, n, delay=0)
    if n == 1:
        with pytest.raises(Exception):
            crawl()
    run = crawl()
    want = list_crawl_replay(spark, sources, fetches, os.path.join(scratch_dir, "replay"), NOW, n)
    assert Counter(run.links.collect()) == Counter(want.links.collect()) and run.links.count() > 100
    asked = Counter(line for name in os.listdir(log) for line in open(os.path.join(log, name)))
    # The lost request is sent again, and no other.
    assert sum(times - 1 for times in asked.values()) <= (1 if n == 1 else 0)
