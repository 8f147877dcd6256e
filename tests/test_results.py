"""Result cleaning on small built rows, checked against a plain-Python model."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from crawlframe import jobs
from crawlframe.operators import results
from tests import crawl_model as model

NOW = datetime(2024, 4, 1, tzinfo=timezone.utc)


def clean_model(value):
    """Empty-string members become None in nested objects; lists are not entered."""
    if isinstance(value, dict):
        return {k: (None if v == "" else clean_model(v)) for k, v in value.items()}
    return value


PAYLOADS = [
    '{"a": "", "b": " ", "c": 0, "d": false, "e": null}',
    '{"a": {"b": "", "c": {"d": ""}}, "l": ["", {"x": ""}]}',
    '[{"a": ""}, ""]',
    '""',
    '" "',
    '{"k": "a\\":\\"\\"", "m": "", "n": [1, {"o": ""}], "p": {"q": ""}}',
    '{"id": 1234567890123456789, "price": 1.50, "t": "東京", "x": {"": ""}}',
    "<html>not json</html>",
    None,
]


@pytest.mark.parametrize("text", [p for p in PAYLOADS if p is not None and p.startswith(("{", "["))])
def test_scanner_matches_model(text):
    compact = json.dumps(json.loads(text), separators=(",", ":"), ensure_ascii=False)
    got = json.loads(results.null_blank_members(compact))
    want = clean_model(json.loads(text))
    assert got == want


def test_blank_to_null_rows(spark):
    rows = [(f"t{i}", "" if i % 2 else "boom", p) for i, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "task_id string, error string, data string")
    got = {r.task_id: r for r in results.blank_to_null(df).select(
        "task_id", "error", F.to_json("data").alias("d")).collect()}
    for task_id, error, text in rows:
        r = got[task_id]
        assert r.error == (None if error == "" else error)
        if text is None:
            assert r.d is None
            continue
        try:
            value = json.loads(text)
        except ValueError:
            value = text
        want = None if value == "" else clean_model(value)
        assert (None if r.d is None else json.loads(r.d)) == want, text


def test_numbers_stay_exact(spark):
    df = spark.createDataFrame([("t", None, '{"id": 1234567890123456789, "a": ""}')],
                               "task_id string, error string, data string")
    text = results.blank_to_null(df).select(F.to_json("data")).first()[0]
    assert "1234567890123456789" in text


def test_result_processing_cleans_parsed_fields(spark):
    res = spark.createDataFrame(
        [("t1", "w", 1.0, True, None, 200, 0.5, '{"title": "", "price": 3, "deep": {"a": ""}, "l": [{"b": ""}]}'),
         ("t2", "w", 2.0, False, "timeout", None, None, None),
         ("", "w", 3.0, True, None, 200, 0.1, '{"title": "x"}')],
        "task_id string, worker_id string, fetched_epoch double, success boolean, error string, "
        "status_code int, response_time double, data string")
    tasks = spark.createDataFrame(
        [("t1", {"title": "title", "price": "price", "deep": "deep", "l": "l", "none": "missing"}),
         ("t2", {"title": "title"})],
        "task_id string, field_rule map<string,string>")
    out = {r.task_id: r for r in results.result_processing(res, tasks, NOW, "h").select(
        "task_id", F.to_json("data").alias("d"), F.to_json("parsed_data").alias("p"), "processed_at",
        "metadata").collect()}
    assert json.loads(out["t1"].d) == {"title": None, "price": 3, "deep": {"a": None}, "l": [{"b": ""}]}
    assert json.loads(out["t1"].p) == {"title": None, "price": 3, "deep": {"a": None}, "l": [{"b": ""}]}
    assert out["t2"].p is None and out["t2"].d is None
    assert out[""].p is None
    assert out["t1"].metadata.duration == 0.5 and out["t2"].metadata.duration == 0.0
    assert out["t1"].metadata.version == "1.0" and out["t1"].metadata.host == "h"


def test_extract_fields_literal_and_dotted(spark):
    res = spark.createDataFrame(
        [("t1", True, '{"a": {"b": 1}, "c": null}'), ("t2", False, '{"a": 1}'), ("t3", True, "[1]")],
        "task_id string, success boolean, data string")
    tasks = spark.createDataFrame([("t1", {"x": "a.b", "y": "c", "z": "nope"}), ("t2", {"x": "a"}),
                                   ("t3", {"x": "a"})], "task_id string, field_rule map<string,string>")
    flat = {r.task_id: r.p for r in results.extract_fields(res, tasks).select(
        "task_id", F.to_json("parsed_data").alias("p")).collect()}
    assert json.loads(flat["t1"]) == {"y": None}
    assert flat["t2"] is None and flat["t3"] is None
    dotted = {r.task_id: r.p for r in results.extract_fields(res, tasks, dotted=True).select(
        "task_id", F.to_json("parsed_data").alias("p")).collect()}
    assert json.loads(dotted["t1"]) == {"x": 1, "y": None}


def test_decoded_and_promoted_results_match_model(spark, data_dir):
    """Whether payloads are JSON, and the title and price that they promote."""
    folder = os.path.join(data_dir, "sf0.01")

    def value(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return text
    raw = model.read(folder, "fetch_results")
    want = Counter((model._nan_to_none(r.task_id), r.data is not None and not isinstance(value(r.data), str)) for r in raw.itertuples(index=False))
    assert Counter((r.task_id, r.is_json) for r in jobs.decode_results(spark, folder).collect()) == want
    rules = {r.task_id: r.field_rule for r in model.read(folder, "fetch_tasks").itertuples(index=False)}
    wanted = Counter()
    for r in raw.itertuples(index=False):
        data, rule = value(r.data), dict(rules.get(r.task_id) or ())
        picked = data.get(rule.get("title")) if r.success and isinstance(data, dict) and "title" in rule else None
        wanted[(model._nan_to_none(r.task_id), json.dumps(picked) if picked is not None else None)] += 1
    got = Counter((r.task_id, None if r.t in (None, "null") else json.dumps(json.loads(r.t)))
                  for r in jobs.promote_parsed(spark, folder).selectExpr("task_id", "to_json(title) as t").collect())
    assert got == wanted


def test_attached_rules_match_model(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rules = model.rules(folder)
    want = Counter((r.source_id, r.round, r.page, rules[r.source_id]["list_path"], rules[r.source_id]["url_path"])
                   for r in model.read(folder, "page_fetches").itertuples(index=False) if r.source_id in rules)
    assert Counter(tuple(r)[:5] for r in jobs.attach_rules(spark, folder).collect()) == want
