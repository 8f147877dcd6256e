"""Single-fetch results: decode, pick fields, clean, promote, stamp, save, complete.

A fetch worker reports one row per fetch; the payload may be a JSON object, a
JSON array, plain HTML text or nothing. Payloads become ``VARIANT`` values and
every step is a column expression, so the whole job is one Spark plan with a
single join to the task table for the field rules.
"""

from __future__ import annotations

import sys
from datetime import datetime

import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crawlframe.functions import json_path, plain_number_text
from crawlframe.operators.records import holds

# Blanks are cleaned inside Python workers; by value, so that nodes need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Version tag written into every result's metadata.
METADATA_VERSION = "1.0"

# An object member whose value is the empty string, in compact JSON text.
# Quotes inside string literals are escaped, so a colon followed by two bare
# quotes can only be a member separator followed by an empty value.
_BLANK_MEMBER = ':""'


def null_blank_members(text: str) -> str:
    """Compact JSON text with every empty-string object member outside arrays set to null.

    Members of objects nested in an array keep their empty strings, as do the
    array's own strings. Number and string text is copied unchanged.
    """
    out = []
    in_lists = 0
    stack = []
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if c == '"':
            j = i + 1
            while text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            out.append(text[i:j + 1])
            i = j + 1
            continue
        if c in "{[":
            stack.append(c)
            in_lists += c == "["
        elif c in "}]":
            in_lists -= stack.pop() == "["
        elif c == ":" and not in_lists and text.startswith('""', i + 1):
            out.append(":null")
            i += 3
            continue
        out.append(c)
        i += 1
    return "".join(out)


@F.pandas_udf(StringType())
def _null_blank_members_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: t if t is None else null_blank_members(t))


def decode_payload(text: Column) -> Column:
    """The parsed JSON value of ``text``, else the text as a JSON string, else null."""
    return F.coalesce(F.try_parse_json(text), text.cast("variant"))


def decode_results(results: DataFrame) -> DataFrame:
    return results.select("task_id", F.try_parse_json("data").isNotNull().alias("is_json"),
                          decode_payload(F.col("data")).alias("data"))


def blank_to_null_variant(v: Column) -> Column:
    """Empty-string object members become JSON null at any depth of nested objects.

    Arrays are left alone, objects inside them included. A top-level empty
    string becomes SQL null. The value round-trips through compact JSON text,
    which keeps numbers exact. Text holding no array is rewritten with one
    JVM string replace; only values holding both an array and a blank member
    go through the Arrow-batched scanner, the rest pass it as nulls.
    """
    text = F.to_json(v)
    blank_member = text.contains(_BLANK_MEMBER)
    has_list = text.contains("[")
    scanned = _null_blank_members_udf(F.when(blank_member & has_list, text))
    replaced = F.replace(text, F.lit(_BLANK_MEMBER), F.lit(":null"))
    is_blank_string = F.schema_of_variant(v) == "STRING"
    top_blank = is_blank_string & (F.try_variant_get(v, "$", "string") == "")
    return (F.when(v.isNull() | top_blank, F.lit(None).cast("variant"))
            .when(blank_member & has_list, F.parse_json(scanned))
            .when(blank_member, F.parse_json(replaced))
            .otherwise(v))


def blank_to_null(results: DataFrame) -> DataFrame:
    return results.select("task_id", F.nullif(F.col("error"), F.lit("")).alias("error"),
                          blank_to_null_variant(decode_payload(F.col("data"))).alias("data"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def pick_fields(data: Column, field_rule: Column, dotted: bool = False) -> Column:
    """Map of output name to the value its selector finds in ``data``; null when nothing matches.

    Selectors are literal top-level keys, or ``.``-separated paths when
    ``dotted``. A member holding JSON null is present and kept.
    """
    if dotted:
        def lookup(sel: Column) -> Column:
            return F.try_variant_get(data, json_path(sel), "variant")
    else:
        members = F.try_variant_get(data, "$", "map<string,variant>")

        def lookup(sel: Column) -> Column:
            return F.try_element_at(members, sel)
    found = F.transform(F.map_entries(field_rule),
                        lambda e: F.struct(e["key"].alias("key"), lookup(e["value"]).alias("value")))
    kept = F.filter(found, lambda e: e["value"].isNotNull())
    return F.when(F.size(kept) > 0, F.map_from_entries(kept))


def field_rules(tasks: DataFrame) -> DataFrame:
    """``task_id`` and ``field_rule`` of the tasks, for joining to results."""
    return tasks.select(F.col("task_id").alias("_rule_task_id"), F.col("field_rule").alias("_field_rule"))


def with_field_rules(results: DataFrame, tasks: DataFrame) -> DataFrame:
    """Left join of results to their task's rule; null or empty ids find none."""
    key = F.nullif(F.col("task_id"), F.lit(""))
    return results.join(field_rules(tasks), key == F.col("_rule_task_id"), "left").drop("_rule_task_id")


def parsed_data_column(data: Column, dotted: bool = False) -> Column:
    eligible = holds(F.col("success")) & is_object(data)
    return F.when(eligible, pick_fields(data, F.col("_field_rule"), dotted))


def extract_fields(results: DataFrame, tasks: DataFrame, dotted: bool = False) -> DataFrame:
    joined = with_field_rules(results, tasks)
    data = decode_payload(F.col("data"))
    return joined.select("task_id", parsed_data_column(data, dotted).alias("parsed_data"))


def promoted(name: str, parsed: Column, own: Column | None) -> Column:
    """The parsed value under ``name`` when the key is present, else the row's own field."""
    fallback = own if own is not None else F.lit(None).cast("variant")
    return F.when(F.coalesce(F.map_contains_key(parsed, F.lit(name)), F.lit(False)),
                  F.element_at(parsed, F.lit(name))).otherwise(fallback)


def promote_parsed(results: DataFrame, tasks: DataFrame, fields: list[str]) -> DataFrame:
    joined = with_field_rules(results, tasks)
    data = decode_payload(F.col("data"))
    parsed = joined.withColumn("parsed_data", parsed_data_column(data))
    cols = [promoted(name, F.col("parsed_data"),
                     F.col(name).cast("variant") if name in results.columns else None).alias(name)
            for name in fields]
    return parsed.select("task_id", *cols)


def metadata_column(host: str) -> Column:
    return F.struct(F.lit(METADATA_VERSION).alias("version"), F.lit(host).alias("host"),
                    F.coalesce(F.col("response_time"), F.lit(0.0)).cast("double").alias("duration"))


def stamp_metadata(results: DataFrame, now: datetime, host: str) -> DataFrame:
    return results.select("task_id", F.lit(now).cast("timestamp").alias("processed_at"),
                          metadata_column(host).alias("metadata")).select(
        "task_id", "processed_at", "metadata.version", "metadata.host", "metadata.duration")


def clean_results(results: DataFrame, tasks: DataFrame, now: datetime, host: str) -> DataFrame:
    """Decode, pick fields, blank to null, stamp; all result columns are kept.

    Adds ``data`` (cleaned variant), ``parsed_data`` (cleaned map),
    ``processed_at`` and ``metadata``. Keys of ``parsed_data`` are the fields a
    stored record carries at its top level (see :func:`result_records`).
    """
    joined = with_field_rules(results, tasks)
    raw = decode_payload(F.col("data"))
    out = joined.withColumns({
        "_raw": raw,
        "error": F.nullif(F.col("error"), F.lit("")),
    })
    # Fields are picked from the cleaned payload: selectors only walk through
    # objects, so each picked value is already cleaned as a member would be.
    out = out.withColumn("data", blank_to_null_variant(F.col("_raw")))
    out = out.withColumns({
        "parsed_data": parsed_data_column(F.col("data")),
        "processed_at": F.lit(now).cast("timestamp"),
        "metadata": metadata_column(host),
    })
    return out.drop("_raw", "_field_rule")


RESULT_COLUMNS = ["task_id", "success", "data", "parsed_data", "processed_at", "metadata"]


def result_processing(results: DataFrame, tasks: DataFrame, now: datetime, host: str) -> DataFrame:
    return clean_results(results, tasks, now, host).select(*RESULT_COLUMNS)


def result_records(cleaned: DataFrame) -> DataFrame:
    """Stored form of cleaned results: the columns plus ``record``, the whole top-level object.

    ``record`` holds every column and, on top, each ``parsed_data`` entry as a
    top-level member, overwriting a clash even with null.
    """
    base_cols = [c for c in cleaned.columns if c not in ("parsed_data",)]
    own = F.map_from_entries(F.array(*[
        F.struct(F.lit(c).alias("key"), F.to_json(F.struct(F.col(c).alias("v")), {"ignoreNullFields": "false"})
                 .alias("value"))
        for c in base_cols]))
    parsed = F.transform_values(F.coalesce(F.col("parsed_data"), F.create_map().cast("map<string,variant>")),
                                lambda _, v: F.to_json(F.struct(v.alias("v")), {"ignoreNullFields": "false"}))
    merged = F.map_concat(F.map_filter(own, lambda k, _: ~F.map_contains_key(parsed, k)), parsed)
    # Each value is {"v": <json>}; unwrap when building the object text.
    members = F.transform(F.map_entries(merged), lambda e: F.concat(
        F.to_json(F.array(e["key"])).substr(F.lit(2), F.length(F.to_json(F.array(e["key"]))) - 2),
        F.lit(":"), F.regexp_extract(e["value"], r'^\{"v":(.*)\}$', 1)))
    record = F.parse_json(F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")))
    return cleaned.withColumn("record", record)


def result_key() -> Column:
    """MD5 of ``task_id|worker_id|fetched_epoch`` (null as empty): a saved result's key.

    The epoch is written in plain decimal notation, so the key equals one
    computed from the same values outside Spark.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("task_id", "worker_id")]
    epoch = F.coalesce(plain_number_text("fetched_epoch"), F.lit(""))
    return F.md5(F.concat_ws("|", *parts, epoch))


def new_results(results: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """Rows whose key is not stored yet, one per key."""
    keyed = results.withColumn("result_key", result_key()).dropDuplicates(["result_key"])
    if stored_keys is not None:
        keyed = keyed.join(stored_keys.select("result_key"), "result_key", "left_anti")
    return keyed


def saved_tasks(results: DataFrame, only_success: bool = False) -> DataFrame:
    ok = F.col("task_id").isNotNull() & (F.col("task_id") != "")
    if only_success:
        ok = ok & holds(F.col("success"))
    return results.filter(ok).select("task_id").distinct()


def mark_completed(tasks: DataFrame, results: DataFrame, now: datetime, only_success: bool = False) -> DataFrame:
    """Tasks with a saved result get status ``completed`` and ``completed_at`` now."""
    saved = saved_tasks(results, only_success).withColumn("_saved", F.lit(True))
    joined = tasks.join(saved, "task_id", "left")
    done = F.coalesce(F.col("_saved"), F.lit(False))
    return joined.withColumns({
        "status": F.when(done, F.lit("completed")).otherwise(F.col("status")),
        "completed_at": F.when(done, F.lit(now).cast("timestamp")).otherwise(F.col("completed_at")),
    }).drop("_saved")


def latency_report(results: DataFrame) -> DataFrame:
    ok = holds(F.col("success"))
    t = F.when(ok, F.col("response_time"))
    attempts = F.count(F.lit(1))
    successes = F.count_if(ok)
    return results.groupBy("worker_id").agg(
        attempts.cast("long").alias("attempts"),
        successes.cast("long").alias("successes"),
        (F.lit(100.0) * successes / attempts).alias("success_pct"),
        F.avg(t).alias("mean_time"), F.min(t).alias("min_time"), F.max(t).alias("max_time"),
    )


def retry_stats(attempts: DataFrame) -> DataFrame:
    """Per request: attempts, whether any succeeded, time spent and the last status."""
    rows = attempts.filter(F.col("task_id").isNotNull() & (F.col("task_id") != ""))
    last = F.struct(F.col("fetched_epoch"), F.coalesce(F.col("status_code").isNotNull(), F.lit(False)),
                    F.col("status_code"))
    return rows.groupBy("task_id").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.bool_or(holds(F.col("success"))).alias("succeeded"),
        F.sum(F.coalesce(F.col("response_time"), F.lit(0.0))).alias("elapsed"),
        F.max_by(F.col("status_code"), last).alias("last_status"),
    )


def tasks_to_requeue(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Tasks with a URL whose every stored result failed, with the status of the latest one."""
    outcome = results.groupBy("task_id").agg(
        F.bool_or("success").alias("_reached"),
        F.max_by("status_code", F.struct("fetched_epoch", "status_code")).alias("last_status"))
    failed = outcome.filter(~F.coalesce("_reached", F.lit(False))).drop("_reached")
    return (tasks.filter(F.col("api_url") != "").select("task_id", "api_url", "body", "need_headers")
            .join(failed, "task_id"))


__all__ = ["tasks_to_requeue", 
    "decode_payload", "decode_results", "blank_to_null_variant", "blank_to_null", "pick_fields",
    "extract_fields", "promote_parsed", "stamp_metadata", "clean_results", "result_processing",
    "result_records", "result_key", "new_results", "saved_tasks", "mark_completed", "latency_report",
    "retry_stats", "with_field_rules", "is_object",
]


# DuckDB statements of the result reports; the completion time is the jobs'
# default time stamp.
LATENCY_REPORT_SQL = """
SELECT worker_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS successes,
       100.0 * count(*) FILTER (WHERE success) / count(*) AS success_pct,
       avg(response_time) FILTER (WHERE success) AS mean_time,
       min(response_time) FILTER (WHERE success) AS min_time,
       max(response_time) FILTER (WHERE success) AS max_time
FROM fetch_results GROUP BY worker_id
"""

RETRY_STATS_SQL = """
SELECT task_id, CAST(count(*) AS BIGINT) AS attempts, bool_or(coalesce(success, false)) AS succeeded,
       sum(coalesce(response_time, 0.0)) AS elapsed,
       first(status_code ORDER BY fetched_epoch DESC, status_code DESC NULLS LAST) AS last_status
FROM fetch_results WHERE task_id IS NOT NULL AND task_id <> ''
GROUP BY task_id
"""

MARK_COMPLETED_SQL = """
WITH saved AS (SELECT DISTINCT task_id FROM fetch_results WHERE task_id IS NOT NULL AND task_id <> '')
SELECT t.task_id,
       CASE WHEN s.task_id IS NOT NULL THEN 'completed' ELSE t.status END AS status,
       CASE WHEN s.task_id IS NOT NULL THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' ELSE t.completed_at END
         AS completed_at
FROM fetch_tasks t LEFT JOIN saved s ON s.task_id = t.task_id
"""

# DuckDB statement of the metadata stamp with the jobs' default time and host.
STAMP_METADATA_SQL = """
SELECT task_id, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_at, '1.0' AS version, 'crawlframe' AS host,
       coalesce(response_time, 0.0) AS duration
FROM fetch_results
"""
