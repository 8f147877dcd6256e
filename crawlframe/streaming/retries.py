"""Handling queue messages as a stream in which no message is lost and none blocks the others.

A message that its handler fails goes back for another attempt, and one that
keeps failing is set aside with its last error. Every round of attempts is a job
of its own, whose outcome is stored before the next round begins. A restart goes on
with the first round that isn't stored, so it forgets neither messages nor the
attempts that they have used.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.streaming.streams import MESSAGE_SCHEMA, batch_done, drain, read_stream, write_batch_once

# Handlers run in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes message id, body and the number of this attempt (from 1). Returning False or
# raising an error fails the attempt.
Handler = Callable[[str, str, int], bool | None]

DONE, FAILED, SET_ASIDE = "done", "failed", "set_aside"
MESSAGE_COLUMNS = ["message_id", "exchange", "routing_key", "priority", "body"]
ATTEMPT_SCHEMA = ("message_id string, exchange string, routing_key string, priority int, body string, "
                  "attempts int, outcome string, error string")


def result_handler(message_id: str, body: str, attempt: int) -> bool:
    """Accept JSON objects; one whose ``success`` is false is accepted from the second attempt on."""
    value = json.loads(body)
    if not isinstance(value, dict):
        raise ValueError("the body is not a JSON object")
    return value.get("success") is not False or attempt > 1


def attempt_messages(messages: DataFrame, handler: Handler, attempt: int, most: int) -> DataFrame:
    """Let the handler try every message once; the last attempt that fails sets a message aside."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            outcomes, errors = [], []
            for message_id, body in zip(batch["message_id"], batch["body"]):
                try:
                    error = "not accepted" if handler(message_id, body, attempt) is False else None
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                errors.append(error)
                outcomes.append(DONE if error is None else SET_ASIDE if attempt >= most else FAILED)
            yield batch.assign(attempts=attempt, outcome=outcomes, error=errors)
    return messages.select(*MESSAGE_COLUMNS).mapInPandas(run, ATTEMPT_SCHEMA)


def message_retry_stream(spark: SparkSession, source: str, root: str, handler: Handler = result_handler, k: int = 3,
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Try every message until the handler accepts it or ``k`` attempts have failed.

    Rows equal in id and body are copies of one message, however late they come;
    a hash of each is remembered. Returns ``message_id``, ``body``, ``outcome``
    (``done`` or ``set_aside``) and ``attempts``. Messages set aside lie under
    ``root/set_aside`` with their exchange, key, priority and last error, to be sent again.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    attempts, aside = os.path.join(root, "attempts"), os.path.join(root, "set_aside")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, waiting = batch.sparkSession, batch
        if batch_done(session, os.path.join(attempts, f"batch={batch_id}", "attempt=1")):
            # A repeated batch still has to be read, or the stream couldn't store which messages it has seen.
            batch.write.format("noop").mode("overwrite").save()
        for attempt in range(1, k + 1):
            path = os.path.join(attempts, f"batch={batch_id}", f"attempt={attempt}")
            write_batch_once(attempt_messages(waiting, handler, attempt, k), path)
            tried = session.read.schema(ATTEMPT_SCHEMA).parquet(path)
            waiting = tried.filter(F.col("outcome") == FAILED)
            if attempt == k or waiting.isEmpty():
                break
        write_batch_once(tried.filter(F.col("outcome") == SET_ASIDE).drop("outcome"), os.path.join(aside, f"batch={batch_id}"))

    stream = read_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger)
    messages = stream.withColumn("digest", F.md5("body")).dropDuplicates(["message_id", "digest"])
    drain(messages.writeStream.foreachBatch(handle), os.path.join(root, "checkpoints", "retries"))
    stored = spark.read.schema(ATTEMPT_SCHEMA).option("recursiveFileLookup", "true").parquet(attempts)
    return stored.filter(F.col("outcome") != FAILED).select("message_id", "body", "outcome", "attempts")


__all__ = ["message_retry_stream", "attempt_messages", "result_handler"]
