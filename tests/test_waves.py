"""Wave sizes learned from earlier crawls: the same pages as with fixed or growing waves, with fewer requests. Sites are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crawlframe.plans.waves import crawl_in_waves, stored_responder, usual_pages

SOURCES = "source_id string, round int, request_params struct<api_url:string>, pagination struct<start:bigint,step:bigint>"


def test_usual_pages_are_a_quantile_of_earlier_rounds(spark):
    stops = spark.createDataFrame([("a", 1, 4), ("a", 2, 9), ("a", 3, 5), ("b", 1, 7), ("b", 2, 8), ("c", 1, None), (None, 1, 3)],
                                  "source_id string, round int, requested long")
    assert sorted(map(tuple, usual_pages(stops).collect())) == [("a", 3, 5), ("b", 2, 8)]
    assert sorted(map(tuple, usual_pages(stops, 1.0).collect())) == [("a", 3, 9), ("b", 2, 8)]
    assert usual_pages(stops.limit(0)).count() == 0


def test_learned_waves_accept_the_same_pages_with_fewer_requests(spark, scratch_dir):
    lengths = {"a": 3, "b": 17, "c": 40, "new": 6, "shrunk": 2, "grown": 25}
    sources = spark.createDataFrame([(s, 5, ("https://example.org/{0}",), (1, 1)) for s in lengths], SOURCES)
    pages = spark.createDataFrame([(s, 5, page, 200, f"{s} {page}") for s, n in lengths.items() for page in range(1, n + 1)],
                                  "source_id string, round int, page long, status_code int, body string")
    # A crawl asks for one page more than the site has, which ends it.
    before = {"a": 4, "b": 18, "c": 41, "shrunk": 6, "grown": 20}
    stops = spark.createDataFrame([(s, r, n) for s, n in before.items() for r in (3, 4)], "source_id string, round int, requested long")
    stored = stored_responder(pages)

    def crawl(name: str, **options):
        asked = []

        def respond(requests):
            asked.append(requests.count())
            return stored(requests)
        found = crawl_in_waves(spark, sources, respond, os.path.join(scratch_dir, name), **options)
        return sorted(map(tuple, found.collect())), sum(asked), len(asked)
    grown = crawl("grown", wave_size=2, growth=2)
    learned = crawl("learned", wave_size=2, growth=2, first_waves=usual_pages(stops))
    assert learned[0] == grown[0] and len(grown[0]) == sum(lengths.values()) + len(lengths)
    assert learned[1] < grown[1] and learned[2] < grown[2]
    limited = crawl("limited", wave_size=2, max_pages=10, first_waves=usual_pages(stops).withColumn("pages", F.lit(None).cast("long")))
    assert limited[0] == crawl("fixed", wave_size=2, max_pages=10)[0]
