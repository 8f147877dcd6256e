"""Nearest neighbours by inner product, found with a multi-index over binary codes.

Vectors are rotated so that the signs of their coordinates keep as much of them
as possible, and the signs form a code of 256 bits. The code is split into
substrings of 16 bits, each with an index of its own. If two codes differ in fewer
than twice as many bits as there are substrings, some substring differs in one bit
at most. Probing every substring and its one-bit neighbours therefore finds every code
within that radius, and the vectors found are ranked by their true inner products.
A query whose neighbours lie farther away widens its radius to what was measured on
a sample to hold them.

Queries and rows meet in pairs of blocks of bounded size, and each pair returns
only the best rows of each query. Of equal vectors only as many are searched as a
result can hold, so a vector that makes up most of the table costs no more than others.
"""

from __future__ import annotations

from math import pi, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crawlframe.llm.batches import ship_by_value
from crawlframe.llm.storage import sample_rows, stored
from crawlframe.tables import read_table

ship_by_value(__name__)

BITS = 256
PARTS = BITS // 16
PROBES = np.array([0, *(1 << i for i in range(16))], dtype=np.uint16)
RADIUS = 2 * PARTS - 1  # every code this near agrees in some substring but for one bit
BLOCK_VALUES = 1 << 21
STRIP = 64


class Codes(NamedTuple):
    """How vectors become codes: the largest norm, planes whose sides give the bits, and the spare radius."""

    norm: float
    planes: np.ndarray
    spare: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(lifted(vectors, self.norm) @ self.planes > 0, axis=1).view(np.uint64)


def lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors of length one, by one more coordinate: their angles to a query then rank them by inner product."""
    scaled = vectors / norm
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
    return np.hstack([scaled, rest])


def distances(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Number of bits in which each code differs from each other code."""
    out = np.zeros((len(codes), len(others)), dtype=np.uint16)
    for word in range(codes.shape[1]):
        out += np.bitwise_count(codes[:, word, None] ^ others[None, :, word])
    return out


def learn_codes(sample: np.ndarray, norm: float, k: int, recall: float = 0.99) -> Codes:
    """Fit rotations to a sample, and measure by how many bits true neighbours exceed the k-th nearest code.

    Each rotation alternates between the signs of the rotated sample and the
    rotation that brings the sample closest to them.
    """
    rng, points = np.random.default_rng(3), lifted(sample, norm)
    axes = np.linalg.svd(points, full_matrices=False)[2][:BITS].T
    flat, planes = points @ axes, []
    for _ in range(-(-BITS // axes.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1], axes.shape[1])))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
            turn = left @ right
        planes.append(axes @ turn)
    codes = Codes(norm, np.hstack(planes)[:, :BITS], 0)
    queries, k = sample[:200], min(k, len(sample) - 1)
    if k < 1:
        return codes
    apart, scores = distances(codes.of(queries), codes.of(sample)).astype(int), queries @ sample.T
    nearest = np.take_along_axis(apart, np.argpartition(-scores, k, axis=1)[:, :k + 1], axis=1)
    beyond = nearest - np.partition(apart, k, axis=1)[:, k, None]
    return codes._replace(spare=max(0, int(np.quantile(beyond, recall))) + 1)


def probe(codes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a code and another code within ``RADIUS``, by the indexes of their substrings."""
    found = []
    for part in range(PARTS):
        values = others.view(np.uint16)[:, part]
        order = np.argsort(values, kind="stable")
        wanted = (codes.view(np.uint16)[:, part, None] ^ PROBES).ravel()
        starts = np.searchsorted(values[order], wanted, side="left")
        sizes = np.searchsorted(values[order], wanted, side="right") - starts
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        query, row = np.repeat(np.arange(len(wanted)) // len(PROBES), sizes), order[at]
        near = np.bitwise_count(codes[query] ^ others[row]).sum(axis=1) <= RADIUS
        found.append(query[near] * len(others) + row[near])
    return np.divmod(np.unique(np.concatenate(found)), len(others))


def search_block(part: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The best rows of one block for each query of another, at most ``k`` each."""
    rows, queries = part[~part["is_query"]], part[part["is_query"]]
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    data, wanted = (np.stack(p["embedding"].to_numpy()).astype(np.float64) for p in (rows, queries))
    row_codes, query_codes = codes.of(data), codes.of(wanted * (codes.norm / np.linalg.norm(wanted, axis=1, keepdims=True)))
    # The score at which neighbours are so close that the probed radius holds all better ones.
    share = next(p for p in np.arange(0.2, -0.01, -0.005) if BITS * p + 2 * sqrt(BITS * max(p, 0) * (1 - p)) <= RADIUS)
    enough = np.cos(pi * share) * codes.norm * np.linalg.norm(wanted, axis=1)
    best = []

    def ranked(query: np.ndarray, row: np.ndarray) -> pd.DataFrame:
        other = query_ids[query] != ids[row]
        query, row = query[other], row[other]
        scores = np.concatenate([np.einsum("ij,ij->i", wanted[query[i:i + 65536]], data[row[i:i + 65536]])
                                 for i in range(0, len(query), 65536)] or [np.zeros(0)])
        order = np.lexsort((ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return pd.DataFrame({"query": query, "vec_id": ids[row], "score": scores, "place": place})[place < k]

    for start in range(0, len(wanted), STRIP):
        own = slice(start, start + STRIP)
        query, row = probe(query_codes[own], row_codes)
        near = ranked(query + start, row)
        last = near[near["place"] == k - 1]
        settled = last["query"][last["score"].to_numpy() >= enough[last["query"]]]
        best.append(near[near["query"].isin(settled)])
        open_ones = np.setdiff1d(np.arange(start, min(start + STRIP, len(wanted))), settled)
        if len(open_ones):
            apart = distances(query_codes[open_ones], row_codes)
            at = min(k, len(ids) - 1)
            radius = np.partition(apart, at, axis=1)[:, at, None] + codes.spare
            query, row = np.nonzero(apart <= radius)
            best.append(ranked(open_ones[query], row))
    out = pd.concat(best)
    return pd.DataFrame({"query_id": query_ids[out["query"]], "vec_id": out["vec_id"], "score": out["score"]})


def is_sound(embedding: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, sample: int = 10_000) -> DataFrame:
    """The ``k`` other rows of largest inner product for every row of ``vectors`` that ``is_query`` selects.

    Needs ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score`` (inner product in double precision), ties to the smaller id;
    fewer rows where the table has fewer. Vectors that are null, empty, zero or hold
    null or non-finite components take no part, nor do those of another length than
    most. A repeated id counts once, with its smallest vector. Codes are fitted to
    at most ``sample`` vectors; every vector is indexed.
    """
    given = stored(vectors.where(is_sound(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                   .withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    widths = given.groupBy(F.size("embedding").alias("width")).agg(
        F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.max(norm).alias("norm"))
    usual = widths.orderBy(F.desc("rows"), "width").first()
    if usual is None:
        return given.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    given = given.where(F.size("embedding") == usual.width)
    points = [r.embedding for r in sample_rows(given.select("vec_id", "embedding"), ["vec_id"], sample, usual.rows)]
    codes = learn_codes(np.array(points, dtype=np.float64), usual.norm, k)
    sent = given.sparkSession.sparkContext.broadcast(codes)

    # A result holds at most k of any equal vectors, those with the smallest ids.
    copies = W.partitionBy("embedding").orderBy("vec_id")
    rows = given.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    size = max(256, BLOCK_VALUES // usual.width)
    row_blocks, query_blocks = -(-usual.rows // size), -(-usual.queries // size) or 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    met = rows.select("vec_id", "embedding", F.lit(False).alias("is_query"), own(row_blocks).alias("of_rows"),
                      every(query_blocks).alias("of_queries")).union(
        given.where("is_query").select("vec_id", "embedding", F.lit(True), every(row_blocks), own(query_blocks)))
    id_type = given.schema["vec_id"].dataType.simpleString()
    found = met.groupBy("of_rows", "of_queries").applyInPandas(
        lambda part: search_block(part, sent.value, k), f"query_id {id_type}, vec_id {id_type}, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, among all."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
