"""Writing jobs: keys, reruns that add nothing, table appends and archive reads."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from crawlframe import jobs
from crawlframe.functions import plain_number_text
from tests import crawl_model as model


def test_plain_number_text_matches_python(spark):
    values = [1711686583.872038, 1711686583.0, 123456789012345.6, 15000000.0, 12345678.25, -1711686583.5,
              0.5, 1234.5, 0.001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(plain_number_text("x")).collect()] == [str(v) for v in values]


def test_append_results_keys_and_rerun(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = model.read(folder, "fetch_results")

    def key(r):
        epoch = model._nan_to_none(r.fetched_epoch)
        text = f"{r.task_id or ''}|{r.worker_id or ''}|{'' if epoch is None else str(epoch)}"
        return hashlib.md5(text.encode("utf-8")).hexdigest()
    want = {key(r) for r in raw.itertuples(index=False)}
    first = jobs.append_results(spark, folder, root=scratch_dir)
    keys = [r.result_key for r in first.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == want
    assert jobs.append_results(spark, folder, root=scratch_dir).count() == 0


def test_result_processing_appends_only_new_results(spark, data_dir, scratch_dir):
    folder, given = os.path.join(data_dir, "sf0.001"), os.path.join(scratch_dir, "tables")
    spark.read.parquet(os.path.join(folder, "fetch_tasks.parquet")).write.parquet(os.path.join(given, "fetch_tasks.parquet"))
    raw = spark.read.parquet(os.path.join(folder, "fetch_results.parquet"))
    path, root = os.path.join(given, "fetch_results.parquet"), os.path.join(scratch_dir, "store")
    raw.write.parquet(path)
    assert jobs.result_processing(spark, given, root=root).count() == raw.count()
    assert jobs.result_processing(spark, given, root=root).count() == 0
    raw.limit(1).withColumn("worker_id", F.lit("another worker")).write.mode("append").parquet(path)
    assert jobs.result_processing(spark, given, root=root).count() == 1
    assert spark.read.parquet(os.path.join(root, "results")).count() == raw.count() + 1


def test_dispatch_cycle_marks_sent_batch_sources_once(spark, data_dir, scratch_dir):
    import json as _json
    from crawlframe.plans.dispatch import dispatch_cycle
    folder = os.path.join(data_dir, "sf0.01")
    now = datetime(2024, 3, 20, tzinfo=timezone.utc)
    sources = spark.read.parquet(os.path.join(folder, "site_configs.parquet"))
    messages = spark.read.parquet(os.path.join(folder, "queue_messages.parquet"))
    pending = sorted(((-(model._nan_to_none(r.priority) or 0), r.source_id)
                      for r in model.read(folder, "site_configs").itertuples(index=False)
                      if model._nan_to_none(r.state) == 0))
    batch = {sid for _, sid in pending[:20]}
    sent = set()
    for body in model.read(folder, "queue_messages")["body"]:
        try:
            doc = _json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get("source_id") is not None:
            sent.add(doc["source_id"])
    out = dispatch_cycle(spark, sources, messages, os.path.join(scratch_dir, "one"), now, n=20)
    rows = {r.source_id: r for r in out.collect()}
    assert len(rows) == sources.count()
    marked = {sid for sid, r in rows.items() if r.state == 1 and r.distributed_at is not None
              and r.distributed_at.timestamp() == now.timestamp()}
    assert marked == batch & sent
    outbox = spark.read.json(os.path.join(scratch_dir, "one", "outbox"))
    assert {r.task_id for r in outbox.collect()} == batch
    summary = spark.read.json(os.path.join(scratch_dir, "one", "summary")).first()
    assert (summary.attempted, summary.sent) == (len(batch), len(batch & sent))
    again = dispatch_cycle(spark, out, messages, os.path.join(scratch_dir, "two"), now, n=20)
    second = {r.task_id for r in spark.read.json(os.path.join(scratch_dir, "two", "outbox")).collect()}
    assert not second & marked
    assert again.count() == len(rows)
