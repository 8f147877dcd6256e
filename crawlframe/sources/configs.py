"""Site-config documents of three layouts, normalised into one source row each.

Configs arrive as JSON text in three layouts: a documented one (``jump_from_url``,
``request_params.data``), a historical one (``url``, ``marked_fields``) and the
current one (``social_index_url``, ``postdata``, ``parse_rule.list_page``).
Scalar fields are read from the parsed ``VARIANT``; ordered form bodies are read
with ``from_json`` into a map, which keeps document order (a variant object
sorts its keys).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.results import is_object
from crawlframe.sources.archive import append_new

_FORM_SCHEMA = "struct<request_params:struct<postdata:map<string,string>,data:map<string,string>>>"


def _get(doc: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(doc, path, dtype)


def source_id_of(doc: Column) -> Column:
    """``_id`` as text, or ``_id.$oid`` when ``_id`` is an object."""
    raw = _get(doc, "$._id", "variant")
    return F.when(is_object(raw), _get(raw, "$['$oid']", "string")).otherwise(_get(raw, "$", "string"))


def normalise_configs(docs: DataFrame) -> DataFrame:
    """One normalised row per document that is a JSON object (see module docs)."""
    doc = F.try_parse_json("doc")
    parsed = docs.select("doc_id", "doc", doc.alias("_v")).filter(is_object(F.col("_v")))
    v = F.col("_v")
    forms = F.from_json(F.col("doc"), _FORM_SCHEMA)
    pairs = F.coalesce(forms["request_params"]["postdata"], forms["request_params"]["data"])
    return parsed.select(
        source_id_of(v).alias("source_id"),
        F.coalesce(_get(v, "$.social_index_url", "string"), _get(v, "$.jump_from_url", "string"),
                   _get(v, "$.url", "string")).alias("landing_url"),
        _get(v, "$.request_params.api_url", "string").alias("api_url"),
        F.map_entries(pairs).cast("array<struct<key:string,value:string>>").alias("postdata"),
        F.coalesce(_get(v, "$.pagination[0]", "bigint"), F.lit(1).cast("long")).alias("page_start"),
        F.coalesce(_get(v, "$.pagination[1]", "bigint"), F.lit(1).cast("long")).alias("page_step"),
        _get(v, "$.parse_rule.list_page.list_data", "string").alias("list_path"),
        _get(v, "$.schedule.round", "int").alias("round"),
        _get(v, "$.state", "int").alias("state"),
    )


def unreadable_configs(docs: DataFrame) -> DataFrame:
    """Documents that are not JSON objects, with a reason, for quarantine."""
    doc = F.try_parse_json("doc")
    return (docs.select("doc_id", "loaded_at", doc.alias("_v"))
            .filter(~is_object(F.col("_v")))
            .select("doc_id", "loaded_at",
                    F.when(F.col("_v").isNull(), F.lit("bad_json")).otherwise(F.lit("not_object")).alias("error")))


def config_import(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add quarantined documents and the normalised sources to those under ``root``; return all sources.

    What an earlier import stored is not added again.
    """
    append_new(spark, unreadable_configs(docs), os.path.join(root, "quarantine"), ["doc_id", "error"])
    path = os.path.join(root, "sources")
    keyed = normalise_configs(docs).withColumn("_digest", F.md5(F.to_json(F.struct("*"))))
    append_new(spark, keyed, path, ["_digest"])
    return spark.read.parquet(path).drop("_digest")


__all__ = ["normalise_configs", "unreadable_configs", "config_import", "source_id_of"]
