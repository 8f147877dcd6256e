"""From site configs to validated sources, page requests and dispatch batches.

Each source row carries its own request template, so every function here is a
column expression over the config table: one plan serves all sites, and the
only data-dependent fan-out is the bounded page expansion.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions import fill_page, host_of, json_path, variant_member
from crawlframe.functions.columns import PAGE_MARKER
from crawlframe.operators.stops import dedup_pages

# Accept header sent with the standard request headers.
DEFAULT_ACCEPT = "application/json, text/plain, */*"

# Sibling keys that hold the item total next to a list, tried in this order.
TOTAL_KEYS = ("Count", "total")

# Highest priority the message broker honours.
BROKER_MAX_PRIORITY = 10

PAIRS_TYPE = "array<struct<key:string,value:string>>"


def _api_url() -> Column:
    return F.col("request_params.api_url")


def _postdata() -> Column:
    return F.col("request_params.postdata")


def url_has_marker(url: Column) -> Column:
    return F.coalesce(url.contains(PAGE_MARKER), F.lit(False))


def form_has_marker(pairs: Column) -> Column:
    return F.coalesce(F.exists(pairs, lambda p: F.coalesce(p["value"].contains(PAGE_MARKER), F.lit(False))),
                      F.lit(False))


def has_pairs(pairs: Column) -> Column:
    return F.coalesce(F.size(pairs) > 0, F.lit(False))


def validation_errors() -> Column:
    """Reasons a config cannot be crawled, in a fixed order; empty when valid."""
    url = _api_url()
    step = F.col("pagination.step")
    return F.array_compact(F.array(
        F.when(url.isNull() | (url == ""), F.lit("no_url")),
        F.when(~(url_has_marker(url) | form_has_marker(_postdata())), F.lit("no_page_marker")),
        F.when(F.col("round").isNull(), F.lit("no_round")),
        F.when(F.col("pagination").isNull() | step.isNull() | (step <= 0), F.lit("bad_pagination")),
    ))


def source_validation(sources: DataFrame) -> DataFrame:
    """``source_id``, ``valid`` and the list of ``errors`` for every config row."""
    return (sources.select("source_id", validation_errors().alias("errors"))
            .select("source_id", (F.size("errors") == 0).alias("valid"), "errors"))


def valid_sources(sources: DataFrame) -> DataFrame:
    return sources.filter(F.size(validation_errors()) == 0)


def source_rejects(sources: DataFrame) -> DataFrame:
    """Invalid configs in dead-letter shape: kind, source_id, round, page, error."""
    return (sources.select("source_id", "round", validation_errors().alias("errors"))
            .filter(F.size("errors") > 0)
            .select(F.lit("source").alias("kind"), "source_id", "round",
                    F.lit(None).cast("bigint").alias("page"),
                    F.array_join("errors", ",").alias("error")))


def method_column(mode: str = "body", pairs: Column | None = None) -> Column:
    """``post`` when the form body has a pair, else ``get``; or the declared method, lower-cased."""
    if mode == "body":
        body = pairs if pairs is not None else _postdata()
        return F.when(has_pairs(body), F.lit("post")).otherwise(F.lit("get"))
    if mode == "declared":
        return F.lower(F.col("request_params.method"))
    raise ValueError(f"unknown method mode {mode!r}")


def request_method(sources: DataFrame, mode: str = "body") -> DataFrame:
    return sources.select("source_id", method_column(mode).alias("method"))


def page_field() -> tuple[Column, Column]:
    """Where the page number goes: ``('url', null)``, ``('form', key)`` or nulls."""
    first_form = F.get(F.filter(_postdata(), lambda p: F.coalesce(p["value"].contains(PAGE_MARKER),
                                                                    F.lit(False))), 0)
    in_url = url_has_marker(_api_url())
    in_form = first_form.isNotNull()
    location = F.when(in_url, F.lit("url")).when(in_form, F.lit("form"))
    field = F.when(~in_url & in_form, first_form["key"])
    return location, field


def page_field_location(sources: DataFrame) -> DataFrame:
    location, field = page_field()
    return sources.select("source_id", location.alias("location"), field.alias("field"))


def standard_headers(user_agent: str) -> Column:
    return F.create_map(F.lit("User-Agent"), F.lit(user_agent), F.lit("Accept"), F.lit(DEFAULT_ACCEPT))


def empty_headers() -> Column:
    return F.create_map().cast("map<string,string>")


def default_headers(sources: DataFrame, user_agent: str) -> DataFrame:
    """Standard headers where ``need_headers`` is true, an empty map otherwise."""
    headers = F.when(F.coalesce(F.col("need_headers"), F.lit(False)), standard_headers(user_agent)) \
        .otherwise(empty_headers())
    return sources.select("source_id", headers.alias("headers"))


def state_in(states: Sequence[int]) -> Column:
    """True where ``state`` is one of ``states``; false, not null, for a missing state."""
    return F.coalesce(state_filter(states), F.lit(False))


def state_filter(states: Sequence[int]) -> Column:
    """The membership test for filters: a missing state drops the row, and the
    bare ``IN`` reaches the Parquet scan as a pushed filter."""
    return F.col("state").isin(list(states))


def pending_sources(sources: DataFrame, states: Sequence[int] = (0, -1)) -> DataFrame:
    return sources.filter(state_filter(states)).select("source_id", "state", "priority", "round")


def expand_pages(sources: DataFrame, max_pages: int) -> DataFrame:
    """One row per source and ``k`` in ``0..max_pages-1`` with ``page = start + k*step``."""
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    ks = F.sequence(F.lit(0).cast("long"), F.lit(max_pages - 1).cast("long"))
    out = sources.select("*", F.explode(ks).alias("k"))
    return out.withColumn("page", F.col("pagination.start") + F.col("k") * F.col("pagination.step"))


def render_requests(expanded: DataFrame) -> DataFrame:
    """Fill the page number into the located field of each expanded row.

    The template is never overwritten, so every page renders from it. On
    ``k = 0`` a configured index URL or index form body replaces the rendered
    one, each only when set.
    """
    location, _ = page_field()
    page_text = F.col("page")
    url = F.when(location == "url", fill_page(_api_url(), page_text)).otherwise(_api_url())
    # 1-based position of the first form pair holding the marker.
    marked = F.array_position(
        F.transform(_postdata(), lambda p: F.coalesce(p["value"].contains(PAGE_MARKER), F.lit(False))), True)
    form = F.when(
        location == "form",
        F.transform(_postdata(), lambda p, i: F.struct(
            p["key"].alias("key"),
            F.when(i + 1 == marked, fill_page(p["value"], page_text)).otherwise(p["value"]).alias("value"))),
    ).otherwise(_postdata())
    first = F.col("k") == 0
    index_url = F.col("request_params.index_api_url")
    index_form = F.col("request_params.index_postdata")
    url = F.when(first & F.coalesce(index_url != "", F.lit(False)), index_url).otherwise(url)
    form = F.when(first & has_pairs(index_form), index_form).otherwise(form)
    return expanded.withColumns({"url": url, "postdata": form.cast(PAIRS_TYPE)})


def page_requests(sources: DataFrame, max_pages: int = 5) -> DataFrame:
    """The first ``max_pages`` requests of every valid source."""
    rendered = render_requests(expand_pages(valid_sources(sources), max_pages))
    headers = F.coalesce(F.col("request_params.headers"), empty_headers())
    return rendered.select(
        "source_id", "round", "page",
        host_of(F.col("url")).alias("host"),
        method_column("body", F.col("postdata")).alias("method"),
        "url", "postdata",
        headers.alias("headers"),
    )


def first_page_url() -> Column:
    """The API URL rendered for the first page: every ``{0}`` replaced by the start, where there is any."""
    return F.when(_api_url().contains(PAGE_MARKER), fill_page(_api_url(), F.col("pagination.start"))).otherwise(_api_url())


def priority_order() -> list[Column]:
    return [F.coalesce(F.col("priority"), F.lit(0)).desc(), F.col("source_id").asc()]


def dispatch_batch(sources: DataFrame, n: int = 1000, states: Sequence[int] = (0, -1)) -> DataFrame:
    """The ``n`` pending sources of highest priority, ranked from 1.

    The limit is taken with a top-k sort, so at most ``n`` rows ever meet in
    one task for the ranking.
    """
    top = (sources.filter(state_filter(states)).select("source_id", "priority")
           .orderBy(*priority_order()).limit(n))
    rank = F.row_number().over(Window.orderBy(*priority_order()))
    return top.select("source_id", rank.cast("long").alias("rank"), "priority")


def envelope_body() -> Column:
    """Compact JSON task body; null members are written as ``null``."""
    payload = F.struct(
        F.col("source_id"), F.col("round"), _api_url().alias("api_url"),
        F.col("list_rule.list_path").alias("list_path"), F.col("list_rule.url_path").alias("url_path"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def capped_priority(priority: Column) -> Column:
    return F.least(F.coalesce(priority, F.lit(0)), F.lit(BROKER_MAX_PRIORITY)).cast("int")


def task_envelopes(sources: DataFrame, now: datetime, states: Sequence[int] = (0,),
                   require_url: bool = True) -> DataFrame:
    """Queue envelopes for dispatchable sources, stamped ``now``.

    With ``require_url``, sources without an API URL get no envelope.
    """
    url = _api_url()
    keep = state_filter(states) & (url.isNotNull() & (url != "") if require_url else F.lit(True))
    return (sources.filter(keep)
            .select(F.col("source_id").alias("task_id"),
                    F.lit(now).cast("timestamp").alias("dispatched_at"),
                    capped_priority(F.col("priority")).alias("priority"),
                    envelope_body().alias("body")))


def total_paths(list_path: Column) -> list[Column]:
    """Variant paths of the total next to the list, one per candidate key."""
    parent = F.regexp_extract(list_path, r"^(.*)\.[^.]*$", 1)
    return [F.when(parent == "", F.lit(f"$['{key}']"))
            .otherwise(F.concat(json_path(parent), F.lit(f"['{key}']"))) for key in TOTAL_KEYS]


INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _integer_value(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    is_int = kind.isin(*INTEGER_KINDS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(is_int, F.try_variant_get(value, "$", "decimal(38,0)"))


def pages_from_total(sources: DataFrame, fetches: DataFrame, page_size: int = 10) -> DataFrame:
    """Pages to crawl, planned from the item total on each crawl's first stored page."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    rules = sources.select("source_id", F.col("pagination.start").alias("start"),
                           F.col("pagination.step").alias("step"),
                           F.col("list_rule.list_path").alias("list_path"))
    # Other pages than each crawl's first are left out before any are sorted.
    first_keys = rules.select("source_id", F.col("start").alias("page"))
    firsts = (dedup_pages(fetches.join(first_keys, ["source_id", "page"], "left_semi")).join(rules, "source_id", "inner")
              .filter(F.col("status_code").eqNullSafe(200)))
    doc = F.try_parse_json("body")
    paths = total_paths(F.col("list_path"))
    total = _integer_value(F.coalesce(*[F.try_variant_get(doc, p, "variant") for p in paths]))
    planned = (firsts.select("source_id", "round", "start", "step", total.alias("total"))
               .filter(F.col("total") >= 0)
               .withColumn("pages", F.greatest(F.ceil(F.col("total") / F.lit(page_size)), F.lit(1)).cast("long")))
    ks = F.sequence(F.lit(0).cast("long"), F.col("pages") - 1)
    return (planned.select("source_id", "round", "start", "step", F.explode(ks).alias("k"))
            .select("source_id", "round", (F.col("start") + F.col("k") * F.col("step")).alias("page")))


__all__ = [
    "source_validation", "valid_sources", "source_rejects", "request_method", "page_field_location",
    "default_headers", "pending_sources", "expand_pages", "render_requests", "page_requests",
    "first_page_url", "dispatch_batch", "task_envelopes", "pages_from_total", "state_in",
    "capped_priority", "variant_member",
]


# DuckDB statements of the config checks and the dispatch batch.
SOURCE_VALIDATION_SQL = """
SELECT source_id, len(errs) = 0 AS valid, errs AS errors FROM (
  SELECT source_id, list_filter([
    CASE WHEN request_params.api_url IS NULL OR request_params.api_url = '' THEN 'no_url' END,
    CASE WHEN NOT (coalesce(contains(request_params.api_url, '{0}'), false)
                   OR coalesce(len(list_filter(request_params.postdata, lambda p: contains(p.value, '{0}'))) > 0, false))
         THEN 'no_page_marker' END,
    CASE WHEN round IS NULL THEN 'no_round' END,
    CASE WHEN pagination IS NULL OR pagination.step IS NULL OR pagination.step <= 0 THEN 'bad_pagination' END
  ], lambda x: x IS NOT NULL) AS errs
  FROM site_configs)
"""

PENDING_SOURCES_SQL = """
SELECT source_id, state, priority, round FROM site_configs WHERE state IN (0, -1)
"""

REQUEST_METHOD_SQL = """
SELECT source_id, CASE WHEN coalesce(len(request_params.postdata) > 0, false) THEN 'post' ELSE 'get' END AS method
FROM site_configs
"""

PAGE_FIELD_LOCATION_SQL = """
SELECT source_id,
       CASE WHEN in_url THEN 'url' WHEN len(marked) > 0 THEN 'form' END AS location,
       CASE WHEN NOT in_url AND len(marked) > 0 THEN marked[1].key END AS field
FROM (SELECT source_id, coalesce(contains(request_params.api_url, '{0}'), false) AS in_url,
             coalesce(list_filter(request_params.postdata, lambda p: coalesce(contains(p.value, '{0}'), false)), [])
               AS marked
      FROM site_configs)
"""

DISPATCH_BATCH_SQL = """
SELECT source_id, rank, priority FROM (
  SELECT source_id, priority,
         CAST(row_number() OVER (ORDER BY coalesce(priority, 0) DESC, source_id) AS BIGINT) AS rank
  FROM site_configs WHERE state IN (0, -1))
WHERE rank <= 1000
"""


# DuckDB statement of the task envelopes for pending sources (state 0) with an
# API URL, stamped with the jobs' default time: priority capped at the broker's
# limit, body the compact JSON of five fields in order, nulls written as null.
TASK_ENVELOPES_SQL = """
SELECT source_id AS task_id, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS dispatched_at,
       CAST(least(coalesce(priority, 0), 10) AS INTEGER) AS priority,
       CAST(json_object('source_id', source_id, 'round', "round", 'api_url', request_params.api_url,
                        'list_path', list_rule.list_path, 'url_path', list_rule.url_path) AS VARCHAR) AS body
FROM site_configs
WHERE state = 0 AND request_params.api_url IS NOT NULL AND request_params.api_url <> ''
"""


# DuckDB statement of the first five page requests of every valid source: the
# page goes into the URL when it holds the marker, else into the first form
# value holding it; the first page takes the index URL or form when set.
PAGE_REQUESTS_SQL = r"""
WITH valid AS (
  SELECT * FROM site_configs
  WHERE request_params.api_url IS NOT NULL AND request_params.api_url <> ''
    AND (contains(request_params.api_url, '{0}')
         OR coalesce(list_bool_or(list_transform(request_params.postdata,
                                                 lambda p: coalesce(contains(p.value, '{0}'), false))), false))
    AND "round" IS NOT NULL AND pagination IS NOT NULL AND pagination.step > 0),
expanded AS (
  SELECT v.*, t.k, v.pagination.start + t.k * v.pagination.step AS page,
         contains(v.request_params.api_url, '{0}') AS in_url,
         list_position(list_transform(v.request_params.postdata,
                                      lambda p: coalesce(contains(p.value, '{0}'), false)), true) AS marked
  FROM valid v CROSS JOIN range(5) AS t(k)),
rendered AS (
  SELECT source_id, "round", page, k, request_params,
         CASE WHEN k = 0 AND coalesce(request_params.index_api_url <> '', false) THEN request_params.index_api_url
              WHEN in_url THEN replace(request_params.api_url, '{0}', CAST(page AS VARCHAR))
              ELSE request_params.api_url END AS url,
         CASE WHEN k = 0 AND coalesce(len(request_params.index_postdata) > 0, false) THEN request_params.index_postdata
              WHEN NOT in_url AND marked IS NOT NULL THEN
                list_transform(request_params.postdata, lambda p, i: {'key': p.key, 'value':
                  CASE WHEN i = marked THEN replace(p.value, '{0}', CAST(page AS VARCHAR)) ELSE p.value END})
              ELSE request_params.postdata END AS postdata
  FROM expanded)
SELECT source_id, "round", page,
       nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)', 1)), '')
         AS host,
       CASE WHEN coalesce(len(postdata) > 0, false) THEN 'post' ELSE 'get' END AS method,
       url, postdata,
       coalesce(request_params.headers, map([]::VARCHAR[], []::VARCHAR[])) AS headers
FROM rendered
"""
