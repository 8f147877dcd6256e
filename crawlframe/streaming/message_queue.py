"""A message queue kept in a shared folder, and its source for Structured Streaming.

Many tasks write the messages of a publication, into files by priority. Streams take
them in batches of bounded size: of what waits, the highest priority first, and within
a priority in the order of publications, files and rows. A stream's offset is its
place within each priority, so urgent messages overtake a long queue, and a restarted
stream neither loses nor repeats one.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe.operators.planning import BROKER_MAX_PRIORITY, capped_priority
from crawlframe.operators.results import decode_payload
from crawlframe.streaming.streams import MESSAGE_SCHEMA, write_batch_once

# The source runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_COLUMNS = [field.split()[0] for field in MESSAGE_SCHEMA.split(", ")]
START = {"publication": 0, "file": 0, "row": 0}


def file_system(queue: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return pa.fs.FileSystem.from_uri(queue) if ":/" in queue else (pa.fs.LocalFileSystem(), queue)


def publication_path(queue: str, number: int) -> str:
    return os.path.join(queue, f"publication={number:012d}")


def publication_files(queue: str, number: int) -> dict[int, list[str]] | None:
    """The files of each priority in a publication, in order, or None while it isn't finished."""
    fs, path = file_system(queue)
    found = fs.get_file_info(pa.fs.FileSelector(publication_path(path, number), recursive=True, allow_not_found=True))
    done = sorted(os.path.dirname(f.path) for f in found if f.base_name == "_SUCCESS")
    if not done:
        return None
    files: dict[int, list[str]] = {}
    for name in sorted(f.path for f in found if f.extension == "parquet" and f.path.startswith(f"{done[0]}/lane=")):
        files.setdefault(int(os.path.dirname(name).rpartition("=")[2]), []).append(name)
    return files


def publish(messages: DataFrame, queue: str, number: int) -> None:
    """Add messages to the queue as its publication ``number``, counted from 0 without gaps.

    Does nothing if that publication is finished, so a publisher that failed can
    repeat it; what an unfinished attempt left behind is never read. A queue has one
    publisher at a time. For the order of delivery, priorities are capped at the
    broker's limit, and no priority counts as 0; the messages stay as they are.
    """
    if publication_files(queue, number) is None:
        attempt = os.path.join(publication_path(queue, number), f"attempt-{uuid.uuid4().hex}")
        lane = F.greatest(capped_priority(F.col("priority")), F.lit(0))
        messages.select(*MESSAGE_COLUMNS, lane.alias("lane")).write.partitionBy("lane").parquet(attempt)


@dataclass
class Rows(InputPartition):
    """Rows ``first`` to ``last`` (exclusive) of one file."""

    path: str
    first: int
    last: int


class QueueReader(DataSourceStreamReader):
    """Plans batches of at most ``most`` messages; a batch's files are read by its tasks."""

    def __init__(self, queue: str, most: int, schema: StructType) -> None:
        self.queue, self.most, self.schema = queue, most, schema
        self.place: dict[str, dict[str, int]] | None = None

    def ahead(self, lane: int, place: dict[str, int], known: dict) -> Iterator[tuple[dict[str, int], Rows]]:
        """Files with messages of one priority from a place on, each with the place where it begins."""
        number, skip, row = place["publication"], place["file"], place["row"]
        fs, _ = file_system(self.queue)
        while True:
            if number not in known:
                known[number] = publication_files(self.queue, number)
            if known[number] is None:
                return
            for i, path in enumerate(known[number].get(lane, [])[skip:], skip):
                with fs.open_input_file(path) as file:
                    yield {"publication": number, "file": i, "row": row}, Rows(path, row, pq.read_metadata(file).num_rows)
                row = 0
            number, skip, row = number + 1, 0, 0

    def initialOffset(self) -> dict:
        return {str(lane): START for lane in range(BROKER_MAX_PRIORITY + 1)}

    def latestOffset(self) -> dict:
        place, left, known = dict(self.place or self.initialOffset()), self.most, {}
        for lane in range(BROKER_MAX_PRIORITY, -1, -1):
            for at, rows in self.ahead(lane, place[str(lane)], known):
                if left == 0:
                    break
                taken = min(left, rows.last - rows.first)
                left -= taken
                place[str(lane)] = {**at, "row": rows.first + taken}
        self.place = place
        return place

    def partitions(self, start: dict, end: dict) -> list[Rows]:
        # A restarted stream first plans its last batch again, and goes on from there.
        self.place = self.place or end
        planned, known = [], {}
        for lane, stop in end.items():
            if start[lane] == stop:
                continue
            for at, rows in self.ahead(int(lane), start[lane], known):
                last = (at["publication"], at["file"]) == (stop["publication"], stop["file"])
                rows.last = stop["row"] if last else rows.last
                if rows.first < rows.last:
                    planned.append(rows)
                if last:
                    break
        return planned

    def read(self, partition: Rows) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        fs, _ = file_system(self.queue)
        with fs.open_input_file(partition.path) as source:
            file, begin = pq.ParquetFile(source), 0
            for group in range(file.num_row_groups):
                end = begin + file.metadata.row_group(group).num_rows
                first, last = max(begin, partition.first), min(end, partition.last)
                if first < last:
                    rows = file.read_row_group(group, columns=schema.names).slice(first - begin, last - first)
                    yield from rows.cast(schema).to_batches(max_chunksize=10_000)
                begin = end


class QueueSource(DataSource):
    """``spark.readStream.format("message_queue")`` with the options ``path`` and ``maxMessages``."""

    @classmethod
    def name(cls) -> str:
        return "message_queue"

    def schema(self) -> str:
        return MESSAGE_SCHEMA

    def streamReader(self, schema: StructType) -> QueueReader:
        return QueueReader(self.options["path"], int(self.options["maxMessages"]), schema)


def queued_messages(spark: SparkSession, queue: str, max_messages: int = 100_000) -> DataFrame:
    """The queue's messages as a stream, at most ``max_messages`` per batch, the highest priority first."""
    if max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    spark.dataSource.register(QueueSource)
    return spark.readStream.format("message_queue").option("path", queue).option("maxMessages", max_messages).load()


def priority_stream(spark: SparkSession, queue: str, root: str, max_messages: int = 100_000) -> DataFrame:
    """Take all messages that wait in a queue, and store each batch under its number.

    Returns one row per message row: ``batch``, ``message_id``, ``routing_key``,
    ``priority`` as published, and ``payload``, the parsed body or its text. Started
    again on the same ``root``, it takes only what came since.
    """
    delivered = os.path.join(root, "delivered")

    def save(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("message_id", "routing_key", "priority", decode_payload(F.col("body")).alias("payload"))
        write_batch_once(rows, os.path.join(delivered, f"batch={batch_id}"))

    # An availableNow trigger would end after the first bounded batch.
    query = (queued_messages(spark, queue, max_messages).writeStream.foreachBatch(save)
             .option("checkpointLocation", os.path.join(root, "checkpoints", "delivery")).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    schema = "message_id string, routing_key string, priority int, payload variant, batch long"
    return spark.read.schema(schema).parquet(delivered).select("batch", "message_id", "routing_key", "priority", "payload")


__all__ = ["publish", "queued_messages", "priority_stream", "QueueSource"]
