"""Mixing sources to target weights without losing a document.

A corpus dominated by one source is evened out by temperature: each source's
share of the tokens is raised to an exponent below one and normalised. The
exponent is found by bisection, as the strongest evening-out within a limit on
how often the smallest source repeats, or at a wanted entropy. The weights are
then realised in passes: every source is read whole as often as its weight
allows, and the rest of its budget is filled with blocks of documents in
permuted order, the last block cut at the document that fills the budget.

All of it is DataFrame operations. Sources are only ever summed up, and
documents are ordered inside blocks of bounded size, so one source may hold any
share of the rows.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crawlframe.llm.storage import stored
from crawlframe.tables import read_table

SECTIONS = 16
ADDED = ("mix_pass", "mix_tokens", "mix_place")
WHOLE, NOTHING = 2**63 - 1, -(2**63)


def choose_exponent(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent for the token shares of ``sources`` (column ``tokens``), between 0 (even) and 1 (as they are).

    With ``max_repeats``, the smallest exponent at which no source is read more
    often than that while the largest is read once. With ``entropy`` (in nats),
    the largest exponent that reaches it, or 0 where none does. Every step
    measures a row of exponents in one pass over the sources and narrows the
    interval to one section.
    """
    counted = sources.where("tokens > 0")
    whole, least, most = counted.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not whole:
        return 1.0
    share, low, high = F.col("tokens") / F.lit(float(whole)), 0.0, 1.0
    for _ in range(6):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        if entropy is None:
            above = [(most / least) ** (1 - a) <= max_repeats for a in tried]
        else:
            powers = [F.pow(share, F.lit(a)) for a in tried]
            sums = counted.agg(*map(F.sum, powers), *(F.sum(p * F.ln(share)) for p in powers)).first()
            above = [log(sums[i]) - a * sums[i + len(tried)] / sums[i] < entropy for i, a in enumerate(tried)]
        first = above.index(True) if True in above else SECTIONS
        low, high = tried[max(0, first - 1)], tried[first]
    return high if entropy is None else low


def plan_sources(sources: DataFrame, exponent: float, budget: float | None, block_tokens: int) -> DataFrame:
    """How each source is read: ``target`` tokens, ``full`` passes, tokens ``left`` for a last part, and ``blocks``.

    Without a budget the corpus grows just enough for every source to be read
    at least once.
    """
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    powers, passes = sources.agg(F.sum(power), F.max(F.when(F.col("tokens") > 0, F.col("tokens") / power))).first()
    scale = budget / powers if budget and powers else passes or 0.0
    full = F.when(F.col("tokens") > 0, F.floor(F.col("target") / F.col("tokens") + 1e-9)).otherwise(1)
    return (sources.withColumn("target", power * scale).withColumn("full", full)
            .withColumn("left", F.greatest(F.lit(0.0), F.round(F.col("target") - F.col("full") * F.col("tokens"), 3)))
            .withColumn("blocks", F.ceil(F.col("tokens") / block_tokens) + 1))


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, budget: float | None = None,
                block_tokens: int = 100_000, seed: int = 1) -> DataFrame:
    """Repeat documents so that their sources reach target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a null source is a source
    of its own. Returns the rows of ``docs`` once per reading, with ``mix_pass``
    (0 for the first reading), ``mix_tokens`` (white-space separated words; 0 for
    null texts) and ``mix_place``, between 0 and 1: sorted by it, every stretch of
    the output holds the sources at their weights. Without a ``budget`` in tokens
    no document is left out. Rows with equal ids are read alike. Columns of ``docs``
    with the names of the new ones are replaced.
    """
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    sized = stored(docs.select("source", draw.alias("draw"), tokens.alias("tokens")), "sizes")
    sources = stored(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = choose_exponent(sources, max_repeats, entropy)
    plan = stored(plan_sources(sources, exponent, budget, block_tokens)
                  .withColumnsRenamed({"source": "of_source", "tokens": "source_tokens"}), "plan")
    of_source, block = F.col("source").eqNullSafe(F.col("of_source")), F.pmod("draw", "blocks")

    # Blocks are read in permuted order; those before the end of the last part are read once more.
    order = W.partitionBy("of_source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    blocks = stored(
        sized.join(plan, of_source).withColumn("block", block)
        .groupBy("of_source", "block", "left").agg(F.sum("tokens").alias("block_tokens"))
        .withColumn("before", F.sum("block_tokens").over(order) - F.col("block_tokens")), "blocks")
    cut_blocks = blocks.where("before < left and before + block_tokens > left").select("of_source", "block", "before", "left")
    within = W.partitionBy("of_source", "block").orderBy("draw")
    cuts = (sized.join(plan.select("of_source", "blocks"), of_source).withColumn("block", block).drop("blocks")
            .join(cut_blocks.withColumnsRenamed({"of_source": "cut_source", "block": "cut_block"}),
                  F.col("of_source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")))
            .withColumn("reached", F.col("before") + F.sum("tokens").over(within))
            .where("reached <= left").groupBy("cut_source", "cut_block").agg(F.max("draw").alias("cut")))
    last_part = stored(
        blocks.join(cuts, F.col("of_source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")), "left")
        .select(F.col("of_source").alias("block_source"), "block", "before", "block_tokens",
                F.when(F.col("before") + F.col("block_tokens") <= F.col("left"), F.lit(WHOLE))
                .otherwise(F.coalesce("cut", F.lit(NOTHING))).alias("read_up_to")), "last_part")

    # Documents meet only these small tables; their texts are not shuffled while those can be broadcast.
    read = (docs.withColumnsRenamed({c: f"doc.{c}" for c in docs.columns})
            .withColumns({"source": F.col("`doc.source`"), "draw": F.xxhash64(F.lit(seed), F.col("`doc.doc_id`")),
                          "tokens": F.coalesce(F.regexp_count("`doc.text`", F.lit(r"\S+")), F.lit(0)).cast("long")})
            .join(plan, of_source).withColumn("in_block", block)
            .join(last_part, F.col("source").eqNullSafe(F.col("block_source")) & (F.col("in_block") == F.col("block"))))
    again = F.when(F.col("draw") <= F.col("read_up_to"), 1).otherwise(0)
    position = F.col("before") + F.col("block_tokens") * F.pmod(F.xxhash64("draw"), F.lit(1_000_003)) / 1_000_003
    passes = F.sequence(F.lit(0), (F.col("full") + again - 1).cast("int"))
    return (read.where(F.col("full") + again > 0)
            .select("*", F.explode(passes).alias("mix_pass"))
            .select(*(F.col(f"`doc.{c}`").alias(c) for c in docs.columns if c not in ADDED), "mix_pass", F.col("tokens").alias("mix_tokens"),
                    F.coalesce(F.least(F.lit(1.0), (F.col("mix_pass") * F.col("source_tokens") + position)
                                       / F.nullif(F.col("target"), F.lit(0.0))), F.lit(0.0)).alias("mix_place")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of every document in the evened-out mixture, without the texts."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_tokens", "mix_place")
