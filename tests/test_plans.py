"""Physical plans: one scan of the stored pages, pruned columns, pushed filters, no Python."""

from __future__ import annotations

import os
import re

import pytest

from crawlframe import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def static_plan(spark, df) -> str:
    """The physical plan text with adaptive execution off, so reuse shows as ReusedExchange."""
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)


def scans_of(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize("name", ["crawl_stop_pages", "crawl_stats", "detail_links", "list_items",
                                  "nothing_new_stop", "round_over_round", "new_detail_links"])
def test_stored_pages_are_scanned_once_without_python(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    plan = static_plan(spark, getattr(jobs, name)(spark, folder))
    assert len(scans_of(plan, "page_fetches")) == 1, name
    assert not any(node in plan for node in PYTHON_NODES), name


def test_stop_scan_reads_only_the_columns_it_uses(spark, data_dir):
    plan = static_plan(spark, jobs.crawl_stop_pages(spark, os.path.join(data_dir, "sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^ ]*>)", scans_of(plan, "page_fetches")[0]).group(1)
    assert "response_time" not in schema and "error" not in schema
    assert "body" in schema


def test_source_filters_reach_the_scan(spark, data_dir):
    plan = static_plan(spark, jobs.pending_sources(spark, os.path.join(data_dir, "sf0.01")))
    scan = scans_of(plan, "site_configs")[0]
    assert "PushedFilters: [In(state" in scan or "PushedFilters: [Or(" in scan, scan


def test_page_rows_are_never_broadcast(spark, data_dir):
    plan = static_plan(spark, jobs.detail_links(spark, os.path.join(data_dir, "sf0.01")))
    for block in plan.split("BroadcastExchange")[1:]:
        head = block.split("\n+- ")[0]
        assert "body#" not in head.splitlines()[0]


@pytest.mark.parametrize("name", ["nothing_new_stop", "detail_links", "round_over_round"])
def test_page_bodies_are_shuffled_by_block_only(spark, data_dir, name):
    plan = static_plan(spark, getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    lines = plan.splitlines()
    moved = [line for line, below in zip(lines, lines[1:]) if " Exchange hashpartitioning" in line and "body#" in below]
    assert moved and all("block#" in line for line in moved), moved
