"""Grouping of spelling variants over the vocabulary of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit leaves the first or the second half of a word as it is,
so near words meet under an equal half. Words that meet are searched with a
bit-sliced index: for every position and letter it holds one bit per word that
has the letter there. A recurrence over the letters of the searched words then
updates, for 64 words at a time, the set that matches so far without an error
and the sets that match with one replaced, missing or extra letter.

Only counted words are shuffled, never texts. Words under a frequent half are
split into blocks that are compared pair by pair, so no half is one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import ship_by_value
from crawlframe.llm.storage import stored

ship_by_value(__name__)

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = 4096  # words compared at a time, fewer if they are long
BLOCK_LETTERS = 1 << 22
STRIP = 1024


def word_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id and ``word``) per run of Latin letters of every whole text, A to Z lower-cased. Null texts have none."""
    lowered = F.translate(F.col(text_col), CAPITALS, SMALL)
    return docs.select(F.col(id_col), F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))


def letter_bits(codes: np.ndarray, letters: int) -> np.ndarray:
    """For each letter, the set of words whose code is that letter, as 64-bit numbers."""
    found = np.packbits(codes == np.arange(letters)[:, None], axis=1, bitorder="little")
    return np.pad(found, ((0, 0), (0, -found.shape[1] % 8))).view(np.uint64)


def near_in_bucket(part: pd.DataFrame) -> pd.DataFrame:
    """For each word of a bucket, the number of near words in it and the most frequent of them.

    A bucket holds words of length ``level`` and one more. Words are numbered by
    falling frequency, so the lowest bit of a set is its most frequent word. Pairs with
    an equal first half count on side 0 and all others on side 1, so none counts twice.
    """
    part = part.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    level, side = int(part["level"].iloc[0]), int(part["side"].iloc[0])
    raw = b"".join(word.encode("latin-1").ljust(level + 1, b"\0") for word in part["word"])
    letters, codes = np.unique(np.frombuffer(raw, dtype=np.uint8), return_inverse=True)
    codes = codes.reshape(len(part), level + 1)
    is_long = part["word"].str.len().to_numpy() > level
    long_words, short_words = letter_bits(is_long.astype(int), 2)[[1, 0]]
    blocks, block = np.unique(part["block"], return_inverse=True)
    allowed = ~letter_bits(block, 2)[block] if len(blocks) > 1 else None
    positions = [letter_bits(codes[:, i], len(letters)) for i in range(level + 1)]
    nowhere = np.zeros_like(positions[0])
    near, best = np.zeros(len(part), dtype=np.int64), np.zeros(len(part), dtype=np.int64)
    for start in range(0, len(part), STRIP):
        own = codes[start:start + STRIP]
        exact = np.full((len(own), len(short_words)), ~np.uint64(0))
        replaced, longer, shorter = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
        for i in range(level + 1):
            letter = own[:, i]
            here = positions[i][letter]
            replaced = replaced & here | exact & ~here
            longer = (longer | exact) & (positions[i + 1] if i < level else nowhere)[letter]
            shorter = shorter & (positions[i - 1] if i else nowhere)[letter] | exact
            exact = exact & here
            if i + 1 == level // 2:
                same_half = exact
            if i + 1 == level:
                of_short = replaced & short_words | (longer | exact) & long_words
        found = np.where(is_long[start:start + STRIP, None], shorter & short_words, of_short)
        found &= same_half if side == 0 else ~same_half
        if allowed is not None:
            found &= allowed[start:start + STRIP]
        near[start:start + STRIP] = np.bitwise_count(found).sum(axis=1)
        first = (found != 0).argmax(axis=1)
        bits = found[np.arange(len(own)), first]
        lowest = np.bitwise_count((bits & -bits) - np.uint64(1))
        best[start:start + STRIP] = np.where(bits != 0, first * 64 + lowest, 0)
    hit = near > 0
    return pd.DataFrame({"word": part["word"][hit], "near": near[hit], "near_n": part["n"].to_numpy()[best[hit]],
                         "near_word": part["word"].to_numpy()[best[hit]]})


def near_words(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (frequency and text of the most frequent near word) for words that have one."""
    length = F.char_length("word")
    levels = F.filter(F.array(length, length - 1), lambda level: level >= min_length)
    half = F.floor(F.col("level") / 2).cast("int")
    places = (vocabulary.select("word", "n", F.explode(levels).alias("level"))
              .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
              .withColumn("half", F.when(F.col("side") == 0, F.left("word", half)).otherwise(F.right("word", F.col("level") - half))))
    size = F.greatest(F.lit(64), F.least(F.lit(BLOCK), F.floor(F.lit(BLOCK_LETTERS) / F.col("level"))))
    shared = stored(places.groupBy("level", "side", "half").agg(F.count("*").alias("members"))
                    .where("members > 1").withColumn("blocks", F.ceil(F.col("members") / size).cast("int")), "halves")
    buckets = shared.where("blocks = 1").groupBy("level", "side").agg(F.ceil(F.sum("members") / size).alias("buckets"))
    # Rare halves share a bucket; a half with more words than a block has buckets of its own, one per pair of blocks.
    bucket = F.when(F.col("blocks") > 1, F.col("half")).otherwise(F.pmod(F.xxhash64("half"), "buckets").cast("string"))
    block = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, block).alias("i"), F.greatest(other, block).alias("j")))
    found = (places.join(shared, ["level", "side", "half"]).join(buckets, ["level", "side"], "left")
             .select("word", "n", "level", "side", bucket.alias("bucket"), block.alias("block"), F.explode(pairs).alias("pair"))
             .groupBy("level", "side", "bucket", "pair")
             .applyInPandas(near_in_bucket, "word string, near long, near_n long, near_word string"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near_word")).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form reached from each ``word`` by following ``form``, as ``root``. Every step doubles the distance followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Spelling variants of the words in column ``word``, one row per occurrence.

    Words are Latin letters up to U+00FF, as :func:`word_occurrences` gives them.
    Those of at least ``min_length`` letters and ``min_count`` occurrences are
    returned once each, with ``n`` (occurrences), ``n_near`` (near words), ``form``
    (the near word of largest ``n``, ties by code points, if it is ``ratio`` times
    as frequent; else null), ``form_n`` (its ``n``) and ``root`` (the last word
    reached by following forms; the word itself without one). Null words count
    as none.
    """
    vocabulary = stored(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary, min_length)
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near_word")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
