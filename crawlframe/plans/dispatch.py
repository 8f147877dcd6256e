"""Handing out work: one dispatch cycle, and an even plan for the crawl workers.

A cycle picks a batch, publishes its envelopes and marks what was sent.

Publishing writes one JSON envelope per batch source to an outbox folder (the
queue's durable input). Whether a source counts as sent is read from the
broker's own traffic, so a source whose envelope never reached the broker is
not marked and is picked again by the next cycle.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.operators.planning import dispatch_batch, pending_sources, task_envelopes
from crawlframe.operators.state import body_source_ids, mark_batch_dispatched
from crawlframe.operators.stops import crawl_stop_pages
from crawlframe.sources.archive import write_dead_letters


def dispatch_cycle(spark: SparkSession, sources: DataFrame, messages: DataFrame, root: str, now: datetime,
                   n: int = 1000) -> DataFrame:
    """Run one cycle under ``root`` and return the updated source table.

    Writes ``outbox`` (envelopes), ``site_configs`` (the new table),
    ``summary`` (attempted and sent counts) and dead letters for batch
    sources that were not published.
    """
    batch = dispatch_batch(sources, n, states=[0]).checkpoint()
    picked = sources.join(batch.select("source_id"), "source_id", "left_semi")
    task_envelopes(picked, now, states=[0], require_url=False).write.mode("append").json(os.path.join(root, "outbox"))

    sent = body_source_ids(messages).join(batch.select("source_id"), "source_id", "left_semi").checkpoint()
    updated = mark_batch_dispatched(sources, batch, sent, now)
    table = os.path.join(root, "site_configs")
    updated.write.mode("error").parquet(table)

    summary = batch.join(sent.withColumn("_sent", F.lit(True)), "source_id", "left").agg(
        F.count(F.lit(1)).cast("long").alias("attempted"),
        F.count_if(F.col("_sent").isNotNull()).cast("long").alias("sent"))
    summary.write.mode("error").json(os.path.join(root, "summary"))

    unsent = (batch.join(sent, "source_id", "left_anti")
              .join(sources.select("source_id", "round"), "source_id")
              .select(F.lit("dispatch").alias("kind"), "source_id", "round",
                      F.lit(None).cast("bigint").alias("page"), F.lit("not_published").alias("error")))
    write_dead_letters(spark, unsent, root)
    return spark.read.parquet(table)


__all__ = ["dispatch_cycle"]


def worker_plan(sources: DataFrame, fetches: DataFrame, workers: int = 5, states: Sequence[int] = (0, -1)) -> DataFrame:
    """Give every due source to one worker, so that the workers get equally many pages.

    A source's ``load`` is the number of pages that its last stored crawl requested,
    or one. Sources are laid end to end by id, and the line is cut into equal parts;
    a source belongs to the part in which it starts. So no worker gets more than an
    equal share and one source's load.
    """
    if workers < 1:
        raise ValueError("workers must be at least 1")
    due = pending_sources(sources, states).select("source_id")
    last = (crawl_stop_pages(fetches.join(due, "source_id", "left_semi"))
            .groupBy("source_id").agg(F.max_by("requested", "round").alias("load")))
    loads = due.join(last, "source_id", "left").select("source_id", F.coalesce("load", F.lit(1)).cast("long").alias("load"))
    # Each sorted partition sums up its own sources; one row per partition tells where it starts.
    line = loads.orderBy("source_id").withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = line.groupBy("_part").agg(F.sum("load").alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
                          F.sum("_sum").over(Window.partitionBy(F.lit(0))).alias("_total"))
    inside = Window.partitionBy("_part").orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_start") + F.coalesce(F.sum("load").over(inside), F.lit(0))
    return line.join(F.broadcast(starts), "_part").select(
        "source_id", F.floor(start * workers / F.col("_total")).cast("int").alias("worker"), "load")
