"""Exact similarity join of documents by the Jaccard distance of their word n-grams.

The number of elements in which two sets differ is a metric, so pivots can divide
the documents: if two texts are within the limit of each other, their distances to
any pivot differ by no more than the limit. Unrelated texts all lie far from
everything, though, so pivots alone would leave almost all documents in one region.
The join therefore first brings together documents that can be similar at all:

1. The hash range is cut into more classes than two similar sets can have
   differences. Similar sets then agree exactly in some class, so documents
   meet by the contents of their classes. Equal sets are one set from here on.
2. In every such meeting one set is the pivot. Distances to it are measured on
   bitmaps of about a bit per element. Two bitmaps differ in no more places than their
   sets do, so they rule out most meetings without a look at the elements. Sets that
   can be similar to their pivot are compared with it exactly, and linked if they are.
3. The sets that met a pivot, where still unconnected, are divided into rings by
   distance to it. Each region holds two neighbouring rings, so sets at a boundary
   are in both regions, and every pair within the limit shares a region. Regions are
   divided again, in blocks of bounded size, into clusters of sets whose bitmaps
   allow a link, and the clusters are compared exactly.

The result is each document's component under the links, so pairs that are
already connected need no comparison, and no list of pairs is ever produced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crawlframe.llm.batches import map_texts, ship_by_value
from crawlframe.llm.components import connected_components
from crawlframe.llm.storage import stored
from crawlframe.tables import read_table

ship_by_value(__name__)

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BLOCK_WEIGHT, BLOCK_SETS = 400_000, 2048


def remembered(make):
    """Keep the results of a function of one number for the rest of a task."""
    known = {}

    def get(number: int):
        if number not in known:
            if len(known) > 4096:
                known.clear()
            known[number] = make(number)
        return known[number]
    return get


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@remembered
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    def row(factor: int) -> np.ndarray:
        out = np.full(size, factor, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return row(BASE), row(INVERSE)


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word between ASCII white space, the same in every process."""
    chars = np.frombuffer(data, dtype=np.uint8)
    word = np.zeros(len(chars) + 2, dtype=bool)
    word[1:-1] = (chars != 32) & ((chars < 9) | (chars > 13))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(16, len(chars)).bit_length())
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:len(chars)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, ascending; a shorter text is one run.

    Letters A to Z count as lower case.
    """
    found = word_hashes(text.encode().lower()) if text else np.zeros(0, dtype=np.uint64)
    if not len(found):
        return found
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(BASE) + found[i:len(found) - size + 1 + i]
    return np.unique(mixed(runs))


@remembered
def size_levels(percent: int) -> np.ndarray:
    """First set size of each level; similar sets are in the same level or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@remembered
def class_starts(classes: int) -> np.ndarray:
    return np.array([-(-(i << 64) // classes) for i in range(classes)], dtype=np.uint64)


def meeting_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a set meets every set similar to it; their last bit says whether the level is odd.

    A set of a level has at most ``most`` differences to a similar one, so with
    more than ``most`` occupied classes one of them is equal in both. Sets that
    occupy fewer meet by the first elements instead, of which similar sets share
    at least one.
    """
    size, keys = len(found), []
    if not size:
        return found
    starts = size_levels(percent)
    own = int(np.searchsorted(starts, size, side="right")) - 1
    for level in {own, max(0, own - 1)}:
        most = int(starts[level + 1] - 1) * (100 - percent) // percent
        classes = most + 1 + (2 + most // 16 if most else 0)
        at = np.searchsorted(found, class_starts(classes))
        ends = np.append(at[1:], size)
        occupied = np.flatnonzero(ends > at)
        tag = np.uint64((level + 1) * 0x632BE59BD9B4E019 & 2**64 - 1)
        sums = np.add.reduceat(found, at[occupied])
        of_level = [mixed(sums ^ mixed(occupied.astype(np.uint64) + tag))]
        if len(occupied) <= most:
            first = size - -(-size * percent // 100) + 1
            of_level.append(mixed(found[:first] ^ ~tag))
        keys += [key & ~np.uint64(1) | np.uint64(level % 2) for key in of_level]
    return np.concatenate(keys)


def bitmaps(found: np.ndarray, percent: int) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Bitmaps of a set for its meetings on an even and on an odd level, as 64-bit numbers.

    All sets that meet on a level have bitmaps of the same length there.
    """
    out, starts = [None, None], size_levels(percent)
    own = int(np.searchsorted(starts, len(found), side="right")) - 1
    for level in {own, max(0, own - 1)} if len(found) else ():
        size = 1 << max(6, int(starts[level + 2] - 1).bit_length())
        marks = np.zeros(size, dtype=bool)
        marks[(found & np.uint64(size - 1)).astype(np.int64)] = True
        out[level % 2] = np.packbits(marks).view(np.int64)
    return out[0], out[1]


def set_id(found: np.ndarray) -> int | None:
    """One number for equal sets; none for the empty set."""
    return int(mixed(mixed(found).sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0]) if len(found) else None


def smallest_of_group(pairs: np.ndarray) -> np.ndarray:
    """For each row of a symmetric 0/1 matrix, the lowest row that it is connected with."""
    lowest = np.arange(len(pairs))
    while True:
        reached = np.minimum(lowest, np.where(pairs, lowest, len(pairs)).min(axis=1, initial=len(pairs)))
        reached = reached[reached]
        if (reached == lowest).all():
            return lowest
        lowest = reached


def cluster_region(sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Divide the sets of one block of a region into clusters between which bitmaps allow no link.

    Clusters of a single set, or of sets that are connected already, are left out.
    A cluster is named by the sum of its sets, so one found in many regions is compared once.
    """
    marks, sizes = np.stack(sets["bits"].to_numpy()).view(np.uint64), sets["size"].to_numpy()
    apart = np.zeros((len(sets), len(sets)), dtype=np.int32)
    for word in marks.T:
        apart += np.bitwise_count(word[:, None] ^ word[None, :])
    near = smallest_of_group((100 + percent) * apart <= (100 - percent) * (sizes[:, None] + sizes[None, :]))
    by_cluster = sets.groupby(near)
    named = sets.assign(cluster=by_cluster["set_id"].transform("sum"))
    return named[by_cluster["grouped"].transform("nunique") > 1][["cluster", "set_id"]]


def link_region(sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect all similar sets of one cluster, at most one per set.

    The sets' common elements form a 0/1 matrix, whose product with itself
    counts intersections, a strip of rows at a time.
    """
    arrays, sizes = sets["elements"].tolist(), sets["size"].to_numpy()
    elements, column, seen = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
    shared = seen > 1
    number = np.cumsum(shared) - 1
    from_rows, columns = np.repeat(np.arange(len(arrays)), sizes), column
    keep = shared[columns]
    from_rows, columns = from_rows[keep], number[columns[keep]]
    order = np.argsort(columns, kind="stable")
    group = list(range(len(arrays)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    common = np.zeros((len(arrays), len(arrays)), dtype=np.float32)
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(columns[order], [low, low + 2048])
        part = np.zeros((len(arrays), 2048), dtype=np.float32)
        part[from_rows[order[a:b]], columns[order[a:b]] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    for i, j in zip(*np.nonzero(np.triu(100 * common >= percent * union, 1))):
        a, b = root(int(i)), root(int(j))
        group[max(a, b)] = min(a, b)
    ids = sets["set_id"].to_numpy()
    linked = [i for i in range(len(ids)) if root(i) != i]
    return pd.DataFrame({"a": ids[linked], "b": ids[[root(i) for i in linked]]}, dtype="int64")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of ``words``-word runs.

    Two documents link when ``100 * intersection >= percent * union``. Returns
    one row per document: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest ``doc_id`` reachable by links. Texts that are
    null or hold no word have empty sets and link with nothing, not even each
    other. Repeated ids are one document.
    """
    def describe():
        def apply(texts):
            sets = [shingle_set(text, words) for text in texts]
            return list(map(len, sets)), list(map(set_id, sets)), *zip(*(bitmaps(found, percent) for found in sets))
        return apply

    def keys():
        def apply(texts):
            sets = [shingle_set(text, words) for text in texts]
            return list(map(set_id, sets)), [meeting_keys(found, percent).view(np.int64) for found in sets]
        return apply

    def elements():
        return lambda texts: ([shingle_set(text, words).view(np.int64) for text in texts],)

    sized = stored(map_texts(docs, "n_shingles long, set_id long, even array<long>, odd array<long>", describe), "sets")
    first = stored(sized.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("even").alias("even"),
        F.first("odd").alias("odd")), "distinct_sets")

    def with_elements(sets: DataFrame) -> DataFrame:
        """The given sets (column ``set_id``) with their elements, read from the texts again."""
        wanted = first.join(sets.distinct(), "set_id", "left_semi").select("set_id", "doc_id", "size")
        read = map_texts(docs.join(wanted.select("doc_id"), "doc_id", "left_semi"), "elements array<long>", elements)
        return stored(read.dropDuplicates(["doc_id"]).join(wanted, "doc_id").select("set_id", "size", "elements"), "elements")

    # Meetings of two or more different sets, each with its smallest set as pivot.
    met = map_texts(docs, "set_id long, keys array<long>", keys).select("set_id", F.explode("keys").alias("key"))
    by_key = W.partitionBy("key")
    meetings = stored(
        met.repartition("key").dropDuplicates(["key", "set_id"]).withColumn("pivot", F.min("set_id").over(by_key))
        .where("set_id != pivot").select("set_id", "pivot", (F.col("key") % 2 != 0).alias("is_odd")).distinct(), "meetings")

    bits = F.when(F.col("is_odd"), F.col("odd")).otherwise(F.col("even"))
    sides = meetings.join(first.select("set_id", "size", "even", "odd"), "set_id").select(
        "set_id", "pivot", "is_odd", "size", bits.alias("bits")).join(
        first.select(F.col("set_id").alias("pivot"), F.col("size").alias("pivot_size"), "even", "odd"), "pivot")
    apart = F.aggregate(F.zip_with("bits", bits, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, more: n + more)
    most = F.lit(2 * (100 - percent)) * 64 * F.size("bits") / (100 + percent)  # differences that a link on this level can have
    measured = stored(sides.withColumn("apart", apart).select(
        "set_id", "pivot", "is_odd", "size", F.floor(F.col("apart") / most).alias("ring"),
        ((100 + percent) * F.col("apart") <= (100 - percent) * (F.col("size") + F.col("pivot_size"))).alias("possible")), "measured")

    possible = stored(measured.where("possible").select("set_id", "pivot").distinct(), "possible")
    sets = with_elements(possible.select("set_id").union(possible.select("pivot")))
    common = F.size(F.array_intersect("elements", "pivot_elements"))
    union = F.col("size") + F.col("pivot_size") - common
    links = stored(possible.join(sets, "set_id").join(sets.toDF("pivot", "pivot_size", "pivot_elements"), "pivot")
                   .where(100 * common >= percent * union).select(F.col("set_id").alias("a"), F.col("pivot").alias("b")), "pivot_links")
    group_of = stored(connected_components(links), "pivot_groups")

    # Rings around each pivot, over all sets that met it, where these are not yet connected as a whole.
    ringed = (measured.join(group_of.withColumnRenamed("id", "set_id"), "set_id", "left")
              .withColumn("grouped", F.coalesce("component_id", "set_id"))
              .select("pivot", "is_odd", "set_id", "size", "grouped", F.explode(F.array("ring", F.col("ring") - 1)).alias("region")))
    region = ["pivot", "is_odd", "region"]
    blocks = F.ceil(F.greatest(F.sum("size") / BLOCK_WEIGHT, F.count("*") / BLOCK_SETS)).cast("int")
    open_regions = stored(ringed.groupBy(*region).agg(F.min("grouped").alias("low"), F.max("grouped").alias("high"), blocks.alias("blocks"))
                          .where("low != high").drop("low", "high"), "regions")
    block = F.pmod(F.hash("set_id"), "blocks")
    paired = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda other: F.struct(F.least(other, block).alias("i"), F.greatest(other, block).alias("j")))
    clusters = stored(
        ringed.join(open_regions, region).withColumn("pair", F.explode(paired))
        .join(first.select("set_id", "even", "odd"), "set_id")
        .select(*region, "pair", "set_id", "size", "grouped", bits.alias("bits"))
        .groupBy(*region, "pair").applyInPandas(lambda sets: cluster_region(sets, percent), "cluster long, set_id long").distinct(),
        "clusters")
    compared = (clusters.join(with_elements(clusters.select("set_id")), "set_id").groupBy("cluster")
                .applyInPandas(lambda sets: link_region(sets, percent), "a long, b long"))
    groups = connected_components(links.union(compared))

    doc_of = first.select(F.col("set_id").alias("id"), "doc_id")
    labels = groups.join(doc_of, "id")
    least = labels.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    labelled = labels.join(least, "component_id").select(F.col("id").alias("set_id"), "least")
    return (sized.dropDuplicates(["doc_id"]).join(first.select("set_id", F.col("doc_id").alias("first_doc")), "set_id", "left")
            .join(labelled, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "first_doc", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of similar documents, with all its columns."""
    others = similar_documents(docs, words, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links at 85 percent of common four-word runs."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)
