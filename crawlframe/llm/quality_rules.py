"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits prose in one language rejects good text in another.
Here every rule reads its limits from quantile sketches: one sketch per
language and source, merged into one per language where a source has too few
documents to judge. Sketches merge, so a source with a third of all documents
is summarised by many tasks. The limits, one row per source, are then joined to
the documents' counts, never to their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.storage import stored
from crawlframe.llm.text_stats import document_stats
from crawlframe.tables import read_table

# For each rule: the measure, the least distance from the median that counts as
# unusual, for groups where nearly all documents measure alike, and the sides on
# which a defect lies. Distinct words are compared by logarithms, because their
# plain share falls as texts get longer.
RULES: dict[str, tuple[str, float, tuple[str, ...]]] = {
    "symbols": ("n_symbols / n_words", 0.1, ("high",)),
    "capitals": ("n_capitals / word_chars", 0.2, ("high",)),
    "marks": ("n_marks / n_words", 0.1, ("high",)),
    "dup_lines": ("n_dup_lines / n_lines", 0.4, ("high",)),
    "repeats": ("n_repeat_words / n_words", 0.2, ("high",)),
    "distinct": ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.15, ("low",)),
    "word_length": ("word_chars / n_words", 1.5, ("low", "high")),
}


def adaptive_limits(measured: DataFrame, spread: float, min_rows: int) -> DataFrame:
    """Lowest and highest usual value of every rule, per language and source.

    A limit lies ``spread`` times as far from the median as the quartile on the
    other side, where no defects are, so defects do not widen it. A source's limit
    is no wider than its language's, unless three quarters of its documents lie
    beyond that: such a source is written differently as a whole. Sides without
    defects have no limit. Sources with fewer than ``min_rows`` measured documents
    take their language's limits.
    """
    by_source = stored(measured.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(rule).alias(rule) for rule in RULES)), "sketches")
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(rule).alias(f"lang_{rule}") for rule in RULES))
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    quartiles, limits = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), []
    for rule, (_, least, sides) in RULES.items():
        own, lang = (F.kll_sketch_get_quantile_double(name, quartiles) for name in (rule, f"lang_{rule}"))
        enough, ends = F.col("rows") >= min_rows, {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
        if "low" in sides:
            low, lang_low = (q[1] - F.greatest(F.lit(least), spread * (q[2] - q[1])) for q in (own, lang))
            ends["low"] = F.when(~enough, lang_low).when(own[2] < lang_low, low).otherwise(F.greatest(low, lang_low))
        if "high" in sides:
            high, lang_high = (q[1] + F.greatest(F.lit(least), spread * (q[1] - q[0])) for q in (own, lang))
            ends["high"] = F.when(~enough, lang_high).when(own[0] > lang_high, high).otherwise(F.least(high, lang_high))
        limits.append(F.struct(*(end.alias(side) for side, end in ends.items())).alias(f"{rule}_limits"))
    return stored(both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits), "limits")


def apply_quality_rules(docs: DataFrame, spread: float = 5.0, min_rows: int = 200, min_words: int = 20,
                        max_repeat_percent: int = 30) -> DataFrame:
    """Judge every document by base rules and by its source's adaptive limits.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``. Returns one row per
    document: its counts, ``base_failed`` (too few words, or too many inside
    repeated passages), ``kept``, and ``broken_rules``, the names of the adaptive
    rules it breaks. Null and empty texts have no words and fail; null languages
    and sources form groups of their own.
    """
    stats = stored(document_stats(docs, extra=("lang", "source")), "stats").withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    passed = stats.where(~F.col("base_failed")).select(
        "lang", "source", *(F.expr(share).alias(rule) for rule, (share, *_) in RULES.items()))
    limits = adaptive_limits(passed, spread, min_rows)
    judged = stats.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                        & F.col("source").eqNullSafe(F.col("of_source")), "left")
    broken = F.array_compact(F.array(*(
        F.when(~F.when(F.col("n_words") > 0, F.expr(share)).between(
            F.col(f"{rule}_limits.low"), F.col(f"{rule}_limits.high")), F.lit(rule))
        for rule, (share, *_) in RULES.items())))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
