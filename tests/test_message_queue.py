"""Messages from a queue folder arrive once, by priority, in batches of bounded size."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlframe.operators.results import decode_payload
from crawlframe.streaming import message_queue
from crawlframe.streaming.streams import MESSAGE_SCHEMA


def messages(spark, *rows):
    """Made-up messages, from pairs of id and priority, with one file for each priority."""
    return spark.createDataFrame([(i, "", "q", p, None, False, "{}") for i, p in rows], MESSAGE_SCHEMA).coalesce(1)


def batches(df):
    got = {}
    for r in df.collect():
        got.setdefault(r.batch, set()).add(r.message_id)
    return [got[b] for b in sorted(got)]


def test_urgent_messages_overtake_and_restarts_repeat_nothing(spark, scratch_dir):
    queue, root = os.path.join(scratch_dir, "queue"), os.path.join(scratch_dir, "root")
    message_queue.publish(messages(spark, ("a", 1), ("b", None), ("c", 9), ("d", 15), ("e", 1), ("f", -3)), queue, 0)
    first = [{"c", "d"}, {"a", "e"}, {"b", "f"}]
    assert batches(message_queue.priority_stream(spark, queue, root, 2)) == first
    assert batches(message_queue.priority_stream(spark, queue, root, 2)) == first
    message_queue.publish(messages(spark, ("g", 0), ("h", 0)), queue, 1)
    message_queue.publish(messages(spark, ("i", 0), ("j", 10)), queue, 2)
    assert batches(message_queue.priority_stream(spark, queue, root, 2)) == first + [{"j", "g"}, {"h", "i"}]


def test_a_stopped_stream_takes_new_urgent_messages_before_old_ones(spark, scratch_dir):
    queue, root = os.path.join(scratch_dir, "queue"), os.path.join(scratch_dir, "root")
    message_queue.publish(messages(spark, *[(str(i), 1) for i in range(4)]), queue, 0)
    seen = []

    def take(batch, batch_id):
        seen.append({r.message_id for r in batch.collect()})

    def run_one_batch():
        query = (message_queue.queued_messages(spark, queue, 3).writeStream.foreachBatch(take)
                 .option("checkpointLocation", root).trigger(availableNow=True).start())
        query.awaitTermination()
    run_one_batch()
    message_queue.publish(messages(spark, ("urgent", 5), ("late", 1)), queue, 1)
    run_one_batch()
    assert seen == [{"0", "1", "2"}, {"urgent", "3", "late"}]


def test_unfinished_attempts_are_not_read_and_finished_ones_not_repeated(spark, scratch_dir):
    queue, root = os.path.join(scratch_dir, "queue"), os.path.join(scratch_dir, "root")
    left_over = os.path.join(message_queue.publication_path(queue, 0), "attempt-0", "lane=3")
    messages(spark, ("broken", 3)).write.parquet(left_over)
    os.rename(os.path.join(left_over, "_SUCCESS"), os.path.join(scratch_dir, "moved"))
    assert message_queue.publication_files(queue, 0) is None
    for _ in range(2):
        message_queue.publish(messages(spark, ("a", 3)), queue, 0)
    assert batches(message_queue.priority_stream(spark, queue, root)) == [{"a"}]


def test_an_empty_publication_is_passed_over(spark, scratch_dir):
    queue, root = os.path.join(scratch_dir, "queue"), os.path.join(scratch_dir, "root")
    message_queue.publish(messages(spark, ("a", 3)).filter("false"), queue, 0)
    message_queue.publish(messages(spark, ("a", 3)), queue, 1)
    assert batches(message_queue.priority_stream(spark, "file:" + queue, root)) == [{"a"}]


def test_a_queue_without_messages_gives_an_empty_result(spark, scratch_dir):
    queue, root = os.path.join(scratch_dir, "queue"), os.path.join(scratch_dir, "root")
    assert batches(message_queue.priority_stream(spark, queue, root)) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_messages_of_many_files_arrive_once(spark, data_dir, scratch_dir, folder):
    queue, root = os.path.join(scratch_dir, "queue"), os.path.join(scratch_dir, "root")
    table = spark.read.parquet(os.path.join(data_dir, folder, "queue_messages.parquet"))
    message_queue.publish(table.repartition(5), queue, 0)
    most = -(-table.count() // 6)
    got = message_queue.priority_stream(spark, queue, root, most)
    want = table.select("message_id", "routing_key", "priority", F.to_json(decode_payload(F.col("body"))))

    def rows(df):
        return Counter(tuple(r) for r in df.collect())
    assert rows(got.select("message_id", "routing_key", "priority", F.to_json("payload"))) == rows(want)
    lane = F.greatest(F.least(F.coalesce("priority", F.lit(0)), F.lit(10)), F.lit(0))
    taken = got.groupBy("batch").agg(F.count("*").alias("n"), F.min(lane).alias("low"), F.max(lane).alias("high")).orderBy("batch").collect()
    assert len(taken) == 6 and all(b.n <= most for b in taken)
    assert all(a.low >= b.high for a, b in zip(taken, taken[1:]))
