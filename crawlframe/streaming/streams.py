"""Structured Streaming jobs: queue traffic in, results and crawl state out.

Every stream reads a folder of Parquet files as they arrive (bounded by
``maxFilesPerTrigger``), keeps its progress in a checkpoint folder, and writes
to a file sink or through ``foreachBatch`` with writes keyed by batch id, so a
restarted query neither loses nor repeats rows. ``drain`` runs a query with an
``availableNow`` trigger: everything present is processed, then it stops.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.operators.planning import capped_priority
from crawlframe.operators.fetch import Transport, fetch, http_transport
from crawlframe.operators.results import (
    clean_results,
    decode_payload,
    mark_completed,
    result_records,
    saved_tasks,
)
from crawlframe.plans.crawl import list_crawl_replay
from crawlframe.sources.archive import path_exists

MESSAGE_SCHEMA = ("message_id string, exchange string, routing_key string, priority int, ts timestamp, "
                  "redelivered boolean, body string")


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, at most ``max_files_per_trigger`` new files per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def drain(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run a query until every available input is processed, resuming from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def record_stream_read(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Consume queue messages, decoding JSON bodies and keeping text bodies as JSON strings."""
    stream = read_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger)
    decoded = stream.select("message_id", "routing_key", "redelivered",
                            decode_payload(F.col("body")).alias("payload"))
    out = os.path.join(root, "messages")
    drain(decoded.writeStream.format("parquet").option("path", out), os.path.join(root, "checkpoints", "read"))
    return spark.read.parquet(out)


def record_stream_write(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Publish messages durably as JSON lines with routing key and priority capped at the broker's limit."""
    stream = read_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger)
    priority = F.when(F.col("priority").isNotNull(), capped_priority(F.col("priority")))
    records = stream.select("message_id", "exchange", "routing_key", priority.alias("priority"), "body")
    out = os.path.join(root, "published")
    drain(records.writeStream.format("json").option("path", out), os.path.join(root, "checkpoints", "write"))
    return spark.read.schema("message_id string, exchange string, routing_key string, priority int, body string") \
        .json(out).select("message_id", "routing_key", "priority", "body")


def redelivery_dedup(spark: SparkSession, source: str, root: str, delay: timedelta = timedelta(hours=1),
                     max_files_per_trigger: int = 1, lateness: timedelta = timedelta(days=31)) -> DataFrame:
    """Keep the first arriving copy of each message id within ``delay`` of event time.

    Messages may arrive up to ``lateness`` behind the newest one; older ones are
    lost. Ids are remembered for the longer of the two times.
    """
    stream = read_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger)
    seconds = int(max(delay, lateness).total_seconds())
    deduped = (stream.withWatermark("ts", f"{seconds} seconds")
               .dropDuplicatesWithinWatermark(["message_id"])
               .select("message_id", "routing_key", "ts"))
    out = os.path.join(root, "deduplicated")
    drain(deduped.writeStream.format("parquet").option("path", out).outputMode("append"),
          os.path.join(root, "checkpoints", "dedup"))
    return spark.read.parquet(out)


def batch_done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def write_batch_once(df: DataFrame, path: str) -> None:
    """Write one micro-batch to its own folder unless a finished write is already there."""
    if not batch_done(df.sparkSession, path):
        df.write.mode("append").parquet(path)


RESULT_SCHEMA = ("task_id string, worker_id string, fetched_epoch double, success boolean, error string, "
                 "status_code int, response_time double, data string")


def result_stream(spark: SparkSession, source: str, tasks: DataFrame, root: str, now: datetime, host: str,
                  max_files_per_trigger: int = 1) -> tuple[DataFrame, DataFrame]:
    """Clean arriving results, append them per micro-batch, and record which tasks completed.

    Each batch writes ``results/batch=<id>`` and ``completed/batch=<id>`` once;
    a batch replayed after a restart finds its folders finished and writes
    nothing. Returns the stored results and the task table with completions
    applied.
    """
    rules = tasks.select("task_id", "field_rule")

    def save(batch: DataFrame, batch_id: int) -> None:
        cleaned = result_records(clean_results(batch, rules, now, host))
        write_batch_once(cleaned, os.path.join(root, "results", f"batch={batch_id}"))
        write_batch_once(saved_tasks(batch), os.path.join(root, "completed", f"batch={batch_id}"))

    stream = read_stream(spark, source, RESULT_SCHEMA, max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(save), os.path.join(root, "checkpoints", "results"))
    stored = spark.read.parquet(os.path.join(root, "results"))
    done = spark.read.parquet(os.path.join(root, "completed")).select("task_id").distinct()
    finished = mark_completed(tasks, done.withColumn("success", F.lit(True)), now)
    return stored, finished


# --- task stream -------------------------------------------------------------

TASK_RESULT_COLUMNS = ["kind", "task_key", "source_id", "round", "page", "url", "status_code", "success", "error",
                       "response_time", "data"]


def task_stream(spark: SparkSession, source: str, sources: DataFrame, root: str,
                transport: Transport = http_transport, wave_size: int = 5, max_pages: int | None = None,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Run each arriving task: fetch and decode a detail page, or crawl a source's list pages.

    Detail tasks carry ``detail_url``; list tasks carry ``source_id`` and are
    crawled in waves from their config in ``sources``, until they stop or reach
    ``max_pages``. Each micro-batch's results are written once under its batch
    id; a batch that is replayed crawls into a new folder.
    """
    from crawlframe.plans.fetching import live_responder
    from crawlframe.plans.waves import crawl_in_waves

    configs = sources

    def run(batch: DataFrame, batch_id: int) -> None:
        out = os.path.join(root, "results", f"batch={batch_id}")
        if batch_done(batch.sparkSession, out):
            return
        doc = F.try_parse_json("body")
        tasks = batch.select("message_id", F.try_variant_get(doc, "$.detail_url", "string").alias("url"),
                             F.try_variant_get(doc, "$.source_id", "string").alias("source_id"),
                             F.try_variant_get(doc, "$.round", "int").alias("round")).checkpoint()
        details = tasks.filter(F.col("url").isNotNull()).select(
            "message_id", F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]*)", 1)).alias("host"),
            F.lit("get").alias("method"), "url", F.create_map().cast("map<string,string>").alias("headers"),
            F.lit(None).cast("string").alias("payload"))
        fetched = fetch(details, transport).select(
            F.lit("detail").alias("kind"), F.col("message_id").alias("task_key"),
            F.lit(None).cast("string").alias("source_id"), F.lit(None).cast("int").alias("round"),
            F.lit(None).cast("bigint").alias("page"), "url", "status_code", "success", "error",
            "response_time", decode_payload(F.col("body")).alias("data"))
        wanted = tasks.filter(F.col("source_id").isNotNull()).select("source_id").distinct()
        picked = configs.join(wanted, "source_id", "left_semi")
        crawl_root = os.path.join(root, "crawls", f"batch={batch_id}-{uuid.uuid4().hex[:8]}")
        pages = crawl_in_waves(batch.sparkSession, picked, live_responder(batch.sparkSession, picked, transport,
                                                                          crawl_root),
                               crawl_root, wave_size, max_pages)
        crawled = pages.select(
            F.lit("list").alias("kind"), F.col("source_id").alias("task_key"), "source_id", "round", "page",
            F.lit(None).cast("string").alias("url"), "status_code", F.col("accepted").alias("success"),
            F.when(F.col("is_stop"), F.lit("stop")).alias("error"),
            F.lit(None).cast("double").alias("response_time"), F.lit(None).cast("variant").alias("data"))
        fetched.unionByName(crawled).write.mode("append").parquet(out)

    stream = read_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(run), os.path.join(root, "checkpoints", "tasks"))
    return spark.read.parquet(os.path.join(root, "results")).select(*TASK_RESULT_COLUMNS)


def list_tasks(messages: DataFrame) -> DataFrame:
    """Source and round named by each message whose body is a list task; other messages are left out."""

    def member(name: str, kind: str, dtype: str) -> Column:
        value = F.try_variant_get("doc", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", dtype)).alias(name)
    # A filter on plain columns would move below them and parse each body several times; it stays above ``inline``.
    named = F.inline(F.array(F.struct(member("source_id", "STRING", "string"), member("round", "BIGINT", "int"))))
    return (messages.select(F.try_parse_json("body").alias("doc")).select(named)
            .filter(F.col("source_id").isNotNull() & F.col("round").isNotNull()).distinct())


# So many tasks of a micro-batch are sent to every executor at most, about 100 bytes each.
MAX_BROADCAST_TASKS = 1_000_000


def pages_of_tasks(fetches: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stored pages of the crawls that the tasks name.

    The tasks go to the pages, since otherwise each micro-batch would shuffle
    every stored body. Only for very many tasks is the join left to Spark.
    """
    few = tasks.count() <= MAX_BROADCAST_TASKS
    return fetches.join(F.broadcast(tasks) if few else tasks, ["source_id", "round"], "left_semi")


def list_task_stream(spark: SparkSession, source: str, sources: DataFrame, fetches: DataFrame, root: str,
                     now: datetime, max_files_per_trigger: int = 1) -> DataFrame:
    """Crawl the source and round that each arriving list task names, over stored responses.

    Every output is appended by its key and finished tasks are remembered, so
    repeated tasks and repeated batches add nothing.
    """
    finished, links = os.path.join(root, "finished_tasks"), os.path.join(root, "links")

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tasks = list_tasks(batch)
        if path_exists(session, finished):
            tasks = tasks.join(session.read.parquet(finished), ["source_id", "round"], "left_anti")
        tasks = tasks.checkpoint()
        if tasks.isEmpty() and path_exists(session, links):
            return
        wanted = pages_of_tasks(fetches, tasks)
        named = sources.join(tasks.select("source_id").distinct(), "source_id", "left_semi")
        list_crawl_replay(session, named, wanted, root, now)
        tasks.write.mode("append").parquet(finished)

    stream = read_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(run), os.path.join(root, "checkpoints", "list_tasks"))
    return spark.read.parquet(links)


__all__ = [
    "read_stream", "drain", "record_stream_read", "record_stream_write", "redelivery_dedup", "result_stream",
    "write_batch_once", "batch_done", "task_stream", "list_task_stream",
]
