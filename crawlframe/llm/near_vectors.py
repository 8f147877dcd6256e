"""Near-duplicate embeddings, found by counting collisions on one-dimensional projections.

Close vectors stay close on every line they are projected onto, while others
are close on some lines only. Within a cell of vectors, each vector looks at the
window around its own value on a fixed set of random lines, and a pair seen
together in enough windows is verified exactly.

Cells come from projections too. Each of several divisions cuts the vectors of a
label at zero on a few lines of its own, so that a cell holds vectors on the same
side of all of them. More vectors are cut on more lines, and divided more often
to make up for pairs that a cut separates. Cells thus keep their size, and the
work per vector grows with the number of divisions only. A link found in several
divisions counts in the first.

Windows, counts and divisions are set so that a pair right at the limit is missed
about twice in a hundred thousand times; closer pairs are missed less often. A
cell with a great many close vectors is compared in pairs of blocks of bounded
size. Equal vectors are compared once and counted with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log1p, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.llm.batches import ship_by_value
from crawlframe.llm.components import connected_components
from crawlframe.llm.storage import stored
from crawlframe.tables import read_table

ship_by_value(__name__)

LINES = 32
BLOCK = 2048
STRIP = 256
SMALLEST_CELL = 512


def calibrate(cosine: float, missed: float = 1e-5) -> tuple[float, int]:
    """Half-width of the windows, and the least count at which a pair is verified.

    On a random line, two unit vectors at this cosine differ by a normal value
    of spread ``sqrt(2 - 2 * cosine)``. The window takes two spreads; the count
    is the highest that such a pair misses with at most the given probability.
    """
    seen = erf(2 / sqrt(2))
    below, count = 0.0, 0
    while count < LINES:
        below += comb(LINES, count) * seen**count * (1 - seen)**(LINES - count)
        if below > missed:
            break
        count += 1
    return 2 * sqrt(max(2 - 2 * cosine, 1e-12)), count


def divide(vectors: int, cosine: float, missed: float = 1e-5) -> tuple[int, int]:
    """Lines that cut each division of so many vectors, and the number of divisions, at the least work.

    A line separates two vectors with a probability of their angle over pi. The
    divisions suffice for a pair at this cosine to share a cell in one of them,
    but for the given probability. Moving a vector costs about as much as 300
    comparisons.
    """
    together = 1 - acos(max(-1.0, min(1.0, cosine))) / pi
    best = (vectors + 300.0, 0, 1)
    lines = 1
    while vectors >> lines >= SMALLEST_CELL:
        share = together**lines
        divisions = 1 if share == 1 else ceil(log(missed) / log1p(-share))
        best = min(best, (divisions * (vectors / 2**lines + 300), lines, divisions))
        lines += 1
    return best[1:]


def unit_vectors(embeddings: pd.Series) -> np.ndarray:
    data = np.stack(embeddings.to_numpy()).astype(np.float64)
    data /= np.abs(data).max(axis=1, keepdims=True)  # squares of tiny and huge values stay finite
    return data / np.sqrt((data**2).sum(axis=1, keepdims=True))


def add_cells(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Add the cell of each vector in each division of its label."""
    for batch in batches:
        for (width, vectors), part in batch.groupby(["width", "vectors"]):
            lines, divisions = divide(int(vectors), cosine)
            cuts = np.random.default_rng(11).normal(size=(int(width), divisions * lines))
            sides = (unit_vectors(part["embedding"]) @ cuts > 0).reshape(len(part), divisions, lines)
            cells = (sides * (1 << np.arange(lines, dtype=np.int64))).sum(axis=2, dtype=np.int64)
            yield part.assign(cells=list(cells))


def link_blocks(vectors: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of each vector of one pair of blocks, and a vector that it is connected with.

    A block paired with itself compares its own vectors; two different blocks
    compare across only. Links of vectors that share a cell of an earlier
    division are left to that cell.
    """
    width, count = calibrate(cosine)
    data = unit_vectors(vectors["embedding"])
    earlier = np.stack(vectors["cells"].to_numpy())[:, :vectors["division"].iloc[0]]
    lines = np.random.default_rng(5).normal(size=(data.shape[1], LINES))
    order = np.argsort(data @ lines[:, 0])
    data, ids, earlier = data[order], vectors["first_id"].to_numpy()[order], earlier[order]
    weight, side = vectors["copies"].to_numpy()[order], vectors["block"].to_numpy()[order]
    on_lines, across = (data @ lines).astype(np.float32), len(np.unique(side)) > 1
    n_links, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for start in range(0, len(ids), STRIP):
        own = on_lines[start:start + STRIP]
        together = np.zeros((len(own), len(ids) - start), dtype=np.int8)
        for line in range(LINES):
            together += np.abs(own[:, line, None] - on_lines[None, start:, line]) <= width
        a, b = np.nonzero(together >= count)
        a, b = a + start, b + start
        keep = (a < b) & ((side[a] != side[b]) | (not across))
        a, b = a[keep], b[keep]
        for low in range(0, len(a), 100_000):
            i, j = a[low:low + 100_000], b[low:low + 100_000]
            near = np.einsum("ij,ij->i", data[i], data[j]) >= cosine
            i, j = i[near], j[near]
            new = ~(earlier[i] == earlier[j]).any(axis=1)
            i, j = i[new], j[new]
            n_links += np.bincount(i, weight[j], len(ids)).astype(np.int64) + np.bincount(j, weight[i], len(ids)).astype(np.int64)
            while len(i):  # join the groups of each linked pair, smallest number first
                roots = np.minimum(group[i], group[j])
                before = group.copy()
                np.minimum.at(group, before[i], roots)
                np.minimum.at(group, before[j], roots)
                group = group[group]
                apart = group[i] != group[j]
                i, j = i[apart], j[apart]
    while (group != group[group]).any():
        group = group[group]
    found = n_links > 0
    return pd.DataFrame({"first_id": ids[found], "links": n_links[found], "near_id": ids[group[found]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links and components of vectors of equal label at a cosine of at least ``cosine``.

    Needs ``vec_id``, ``embedding`` and ``label``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable by links, itself included) and ``kept`` (whether
    that is itself). Vectors that are null, empty, zero or hold null or
    non-finite components, and vectors without a label or id, link with nothing; so
    do vectors of different length. A row that repeats both id and vector of
    another is no link of it.
    """
    sound = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    given = stored(vectors.select("vec_id", "label", "embedding", sound.alias("sound")), "vectors")
    same = [F.col("label"), F.xxhash64("embedding").alias("digest"), F.col("embedding")]
    distinct = stored(given.where("sound").groupBy(*same).agg(
        F.min("vec_id").alias("first_id"), F.count_distinct("vec_id").alias("copies")), "distinct_vectors")
    sizes = distinct.groupBy("label", F.size("embedding").alias("width")).agg(F.count("*").alias("vectors"))
    sized = (distinct.select("label", F.size("embedding").alias("width"), "first_id", "copies", "embedding")
             .join(sizes, ["label", "width"]))
    cells = stored(sized.mapInPandas(lambda batches: add_cells(batches, cosine),
                                     T.StructType([*sized.schema, T.StructField("cells", T.ArrayType(T.LongType()))])), "cells")
    cell = ["label", "width", "division", "cell"]
    placed = cells.select("*", F.posexplode("cells").alias("division", "cell"))
    large = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    placed = (placed.join(large, cell, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.hash("first_id"), "blocks")))
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j"))))
    linked = stored(placed.withColumn("pair", pair)
                    .select(*cell, "pair", "block", "first_id", "copies", "embedding", "cells")
                    .groupBy(*cell, "pair")
                    .applyInPandas(lambda part: link_blocks(part, cosine), "first_id long, links long, near_id long"), "links")
    groups = connected_components(linked.select(F.col("first_id").alias("a"), F.col("near_id").alias("b")))
    of_first = (distinct.join(linked.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
                .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
                .select("first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", "first_id").alias("component_id"), *distinct.columns[:3]))
    keys = given.where("sound").select("vec_id", *same)
    component = F.coalesce("component_id", "vec_id")
    found = keys.join(of_first, ["label", "digest", "embedding"]).select("vec_id", "n_links", "component_id").union(
        given.where("not sound").select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))
    return found.select("vec_id", F.col("n_links").cast("long"), component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.93."""
    return near_vectors(read_table(spark, folder, "embeddings"))
