"""Cases at the edge of the rules, with results written by hand. All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime
from urllib.parse import urljoin

from pyspark.sql import functions as F

from crawlframe.functions import json_path
from crawlframe.operators.extract import resolve_url
from crawlframe.operators.planning import first_page_url
from crawlframe.operators.records import change_counts, update_where
from crawlframe.operators.results import decode_payload
from crawlframe.operators.state import first_links, retired_links
from crawlframe.streaming import streams


def test_links_resolve_by_standard_rules(spark):
    base = "http://h.example/a/b/c/d?q=1#f"
    links = ["../../../../../../x", "././x", "..", ".", "/a/../b", "a?u=/./b", "x/../../y", "?z=2", "#g", "//other/p", "http://k/x", "e/"]
    rows = spark.createDataFrame([(link,) for link in links], "link string")
    found = {r[0]: r[1] for r in rows.select("link", resolve_url(F.lit(base), F.col("link"))).collect()}
    assert found == {link: urljoin(base, link) for link in links}


def test_quotes_in_a_json_path_are_followed(spark):
    rows = spark.createDataFrame([('{"it\'s": {"n": 1}}', "it's.n"), ('{"n": 2}', "n"), ('{"n": 3}', "a'b\"c")], "doc string, path string")
    value = F.try_variant_get(F.try_parse_json("doc"), json_path("path"), "int")
    assert [r[0] for r in rows.select(value).collect()] == [1, 2, None]


def test_first_page_url_without_marker_needs_no_pagination(spark):
    rows = spark.sql("""SELECT named_struct('api_url', url) AS request_params, named_struct('start', start) AS pagination
                        FROM VALUES ('http://a/list', CAST(NULL AS INT)), ('http://a/{0}', 3) AS t(url, start)""")
    assert [r[0] for r in rows.select(first_page_url()).collect()] == ["http://a/list", "http://a/3"]


def test_only_the_newest_round_keeps_links(spark):
    links = spark.createDataFrame([("s", 1, "old"), ("s", 1, "both"), ("s", 2, "both")], "source_id string, round int, detail_key string")
    seen = spark.createDataFrame([("old", "s"), ("both", "s"), ("x", "other")], "detail_key string, source_id string") \
        .withColumns({"detail_url": F.lit("u"), "first_seen": F.lit(datetime(2024, 1, 1))})
    assert [r.detail_key for r in retired_links(seen, links).collect()] == ["old"]


def test_items_without_url_and_body_are_no_links(spark):
    links = spark.createDataFrame([("s", 1, 1, 0, None, None, None), ("s", 1, 1, 1, "u", None, "k")],
                                  "source_id string, round int, page long, pos int, detail_url string, detail_body string, detail_key string")
    seen = spark.createDataFrame([], "detail_key string")
    assert [r.detail_key for r in first_links(links, seen).collect()] == ["k"]


def test_late_messages_are_kept_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "messages")
    for day, ids in ((20, ["a", "b"]), (1, ["c", "c", "a"]), (21, ["d"])):
        rows = [(i, "x", "k", "body", False, None, datetime(2024, 3, day)) for i in ids]
        frame = spark.createDataFrame(rows, "message_id string, exchange string, routing_key string, body string, redelivered boolean, "
                                            "priority int, ts timestamp")
        frame.coalesce(1).write.mode("append").parquet(source)
    kept = streams.redelivery_dedup(spark, source, os.path.join(scratch_dir, "dedup"))
    assert sorted(r.message_id for r in kept.collect()) == ["a", "b", "c", "d"]


def test_last_value_of_a_repeated_json_key_counts(spark):
    rows = spark.createDataFrame([('{"a": 1, "b": {"c": 1, "c": 2}, "a": 3}',)], "data string")
    assert rows.select(F.to_json(decode_payload(F.col("data")))).first()[0] == '{"a":3,"b":{"c":2}}'


def test_updates_reach_fields_of_structs(spark):
    rows = spark.createDataFrame([(1, ("GET", "old")), (2, ("GET", "kept")), (3, None), (4, ("PUT", "new"))],
                                 "id int, params struct<method: string, headers: string>")
    values = {"params.headers": "new", "params.method": "PUT"}
    found = {r.id: r.params and tuple(r.params) for r in update_where(rows, F.col("id") != 2, values).collect()}
    assert found == {1: ("PUT", "new"), 2: ("GET", "kept"), 3: None, 4: ("PUT", "new")}
    assert change_counts(rows, F.col("id") != 2, values).first() == (3, 1)
