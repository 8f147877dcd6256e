"""Removing byte strings that a corpus holds more than once, by anchored fingerprints.

A suffix array would hold and sort one entry per byte. Here no suffixes are
sorted; hashes of sampled runs of bytes take their place, since only equality
matters for finding repeats. Every string of ``length`` bytes chooses one of its own short substrings
as its anchor (the one with the smallest hash), so equal strings have equal
anchors at equal offsets, and neighbouring strings mostly share one. An entry is
an anchor with the run of strings that chose it.

1. Entries are range-partitioned at sampled splitters by a hash of the anchor,
   then by a hash of the whole run, then by position, and each bucket is sorted. An entry
   equal to the one before it repeats that entry's whole run. Position is part of
   the order, so entries of a passage that occurs everywhere fill several buckets.
2. Where runs share an anchor but not all bytes, as beside an edit, the first run
   of each kind is divided into groups of neighbouring strings. The bytes common
   to a group's strings are its anchor, and groups are sorted like runs. Only the
   few groups that still differ around equal bytes are compared string by string.
   Runs at the edge of a bucket take part too, which settles comparisons across
   bucket boundaries.
3. Each document then loses the bytes that repeated strings cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.batches import map_texts, ship_by_value
from crawlframe.llm.jaccard_join import mixed, powers
from crawlframe.llm.storage import shuffle_partitions, stored, stored_by_key
from crawlframe.tables import read_table

ship_by_value(__name__)

ANCHOR = 32
GROUP = 8
ORDER = ["anchor", "run", "doc_id", "place"]


def substring_hashes(data: bytes):
    """A function that hashes many substrings of ``data`` at once, given their starts and ends."""
    chars = np.frombuffer(data, dtype=np.uint8)
    up, down = powers(1 << max(16, len(chars)).bit_length())
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:len(chars)], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * down[starts])


def packed(first: np.ndarray, count: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """The place of runs as one number each: first start, number of strings, and way from the first start to the anchor."""
    return first << 24 | count << 12 | offset


def unpacked(places: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers = np.array(places, dtype=np.int64)
    return numbers >> 24, numbers >> 12 & 4095, numbers & 4095


def run_entries(hashed, anchors: np.ndarray, first: np.ndarray, count: np.ndarray, offset: np.ndarray, length: int):
    """Anchor, run hash and place of runs. Equal hashes mean equal strings at equal offsets from the anchor."""
    run = hashed(first, first + count - 1 + length) + mixed((offset * length + count).astype(np.uint64))
    return (anchors >> np.uint64(16)).astype(np.int64), run.view(np.int64), packed(first, count, offset)


def anchored_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of all runs of strings with one anchor."""
    strings = len(data) - length + 1
    if strings < 1:
        nothing = np.zeros(0, dtype=np.int64)
        return nothing, nothing, nothing
    hashed = substring_hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    anchors = hashed(places, places + ANCHOR)
    # Minimum over each string's substrings, by doubling; positions in the low bits make ties go left.
    bits = np.uint64(max(1, len(data)).bit_length())
    least = (anchors >> bits << bits) | places.astype(np.uint64)
    span, wanted = 1, length - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
    count = np.diff(np.append(first, strings))
    at = chosen[first]
    return run_entries(hashed, anchors[at], first, count, at - first, length)


def group_entries(data: bytes, places: list[int], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of groups of up to ``GROUP`` neighbouring strings within the given runs.

    Groups are cut by the offset from the run's anchor, so equal strings are in
    the same group. Its anchor here is what all strings of a full group share.
    """
    first, count, offset = unpacked(places)
    least = offset - count + 1
    groups = offset // GROUP - least // GROUP + 1
    run = np.repeat(np.arange(len(first)), groups)
    group = (offset // GROUP)[run] - np.arange(len(run)) + (np.cumsum(groups) - groups)[run]
    at, near = (first + offset)[run], group * GROUP
    far = np.minimum(near + GROUP - 1, offset[run])
    hashed = substring_hashes(data)
    shared = hashed(at - near, at - near - GROUP + 1 + length)
    return run_entries(hashed, shared, at - far, far - np.maximum(near, least[run]) + 1, far, length)


def settle_sorted(batches):
    """Of sorted entries keep those that repeat the one before, and first entries that share their anchor with others.

    The first and the last kind of run in a bucket may continue in the next
    bucket, so they count as shared.
    """
    names = ["doc_id", "place", "repeated"]
    last_run, last_anchor, waiting, waiting_shared = None, None, None, True
    for batch in batches:
        anchor, run, doc, place = (batch.column(i).to_numpy() for i in range(4))
        if not len(anchor):
            continue
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])
        new[0] = (anchor[0], run[0]) != (last_anchor, last_run)
        last_anchor, last_run = anchor[-1], run[-1]
        docs, places, repeated = [doc[~new]], [place[~new]], [np.ones((~new).sum(), dtype=bool)]
        firsts = np.flatnonzero(new)
        if len(firsts):
            anchors = anchor[firsts]
            before = np.concatenate([[waiting[0] if waiting else anchors[0]], anchors[:-1]]) == anchors
            after = np.append(anchors[1:] == anchors[:-1], False)
            if waiting and (waiting_shared or waiting[0] == anchors[0]):
                docs.append([waiting[1]]), places.append([waiting[2]]), repeated.append([False])
            shared = firsts[:-1][(before | after)[:-1]]
            docs.append(doc[shared]), places.append(place[shared]), repeated.append(np.zeros(len(shared), dtype=bool))
            waiting, waiting_shared = (anchors[-1], doc[firsts[-1]], place[firsts[-1]]), bool(before[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
            [np.asarray(d, dtype=np.int64) for d in docs], [np.asarray(p, dtype=np.int64) for p in places],
            [np.asarray(r, dtype=bool) for r in repeated])], names=names)
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array([int(waiting[1])], pa.int64()), pa.array([int(waiting[2])], pa.int64()),
                                          pa.array([False])], names=names)


def settled_entries(texts: DataFrame, entries, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sort the entries that a function finds in each text, and keep those that repeat others or remain doubtful."""
    def find():
        def apply(*columns):
            found = [entries((text or "").encode(), *more) for text, *more in zip(*columns)]
            return [f[0] for f in found], [f[1] for f in found], [f[2] for f in found]
        return apply

    split = map_texts(texts, "anchors array<long>, runs array<long>, places array<long>", find, extra=extra)
    rows = split.select("doc_id", F.explode(F.arrays_zip("anchors", "runs", "places")).alias("e")).select(
        F.col("e.anchors").alias("anchor"), F.col("e.runs").alias("run"), "doc_id", F.col("e.places").alias("place"))
    return stored(rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                  .mapInArrow(settle_sorted, "doc_id long, place long, repeated boolean"), name)


def with_places(texts: DataFrame, entries: DataFrame, how: str = "inner") -> DataFrame:
    """Texts with the places of their entries; only the entries are shuffled."""
    places = entries.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list("place").alias("places"))
    return texts.join(places.hint("shuffle_hash"), F.col("doc_id") == F.col("of_doc"), how).drop("of_doc")


def removed_spans(size: int, length: int, places: list[int]) -> list[tuple[int, int]]:
    """Removed spans of a document: bytes covered by the strings of the given runs."""
    first, count, _ = unpacked(places)
    edges = np.bincount(first, minlength=size + 1) - np.bincount(first + count - 1 + length, minlength=size + 1)
    covered = np.concatenate([[False], edges.cumsum() > 0])
    turns = np.flatnonzero(covered[1:] != covered[:-1])
    return list(zip(turns[::2].tolist(), turns[1::2].tolist()))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` (a whole number), or
    further left in the same one. Texts are taken as UTF-8, and strings are
    judged on the input, not on what is left. Returns ``doc_id``, ``n_bytes``,
    ``removed`` (start and end of each maximal removed span) and ``kept``
    (binary: the remaining bytes). Null texts count as empty; texts shorter than
    ``length`` stay whole. Rows with the same id are one document, with the
    smallest of their texts; rows without an id are left out. ``length`` is above
    32 and below 4096.
    """
    texts = stored_by_key(
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartition(shuffle_partitions(docs.sparkSession), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")),
        "doc_id", "texts")
    runs = settled_entries(texts, lambda data: anchored_runs(data, length), "runs")
    groups = settled_entries(with_places(texts, runs.where("not repeated")),
                             lambda data, places: group_entries(data, places, length), "groups", extra=("places",))

    def single_strings():
        def apply(texts, places):
            starts, hashes = [], []
            for text, packed_runs in zip(texts, places):
                first, count, _ = unpacked(packed_runs)
                each = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                starts.append(each)
                hashes.append(substring_hashes(text.encode())(each, each + length).view(np.int64))
            return starts, hashes
        return apply

    singles = stored(
        map_texts(with_places(texts, groups.where("not repeated")), "starts array<long>, hashes array<long>", single_strings,
                  extra=("places",))
        .select("doc_id", F.explode(F.arrays_zip("starts", "hashes")).alias("s")).select("doc_id", "s.starts", "s.hashes"), "strings")
    earliest = singles.groupBy("hashes").agg(F.min(F.struct("doc_id", "starts")).alias("earliest"), F.count("*").alias("times"))
    again = (singles.join(earliest.where("times > 1"), "hashes").where(F.struct("doc_id", "starts") != F.col("earliest"))
             .select("doc_id", F.expr("shiftleft(starts, 24) + shiftleft(1L, 12)").alias("place")))
    repeated = runs.where("repeated").union(groups.where("repeated")).select("doc_id", "place").union(again)

    def cut():
        def apply(texts, places):
            sizes, spans, kept = [], [], []
            for text, packed_runs in zip(texts, places):
                data = (text or "").encode()
                gone = removed_spans(len(data), length, packed_runs) if packed_runs else []
                edges = [0, *(edge for span in gone for edge in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            return sizes, spans, kept
        return apply

    return map_texts(with_places(texts, repeated, "left"), "n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
                     cut, extra=("places",))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of what every document loses to repeated 100-byte strings, and a digest of what it keeps."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
