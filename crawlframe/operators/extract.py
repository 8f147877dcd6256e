"""From stored list pages to items, detail links and POST bodies.

Every source carries its own parse rule, so one response table holds many JSON
shapes. Bodies are parsed into ``VARIANT`` and followed with a path column, so
one plan serves every site and nothing loops over sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import (
    compact_json_object,
    json_path,
    json_string,
    python_text,
)
from crawlframe.operators.stops import (
    BLOCK_KEY,
    PageScan,
    before_stop,
    dedup_pages,
    per_block_side,
    scan_pages,
    stop_directory,
    stops_from_flags,
    with_block,
)

RULE_COLUMNS = ["list_path", "url_path", "params", "postdata"]


def attach_rules(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Pair each response with its source's list rule (inner equi-join on source_id).

    Only the rule columns of the sources are carried, so wide config columns
    such as cookies never enter the join; adaptive execution broadcasts the
    rule side when it is small.
    """
    return responses.join(rule_columns(sources), "source_id", "inner")


def rule_columns(sources: DataFrame) -> DataFrame:
    """``source_id`` and the list-rule fields, without the wide config columns."""
    return sources.select("source_id", *[F.col(f"list_rule.{c}").alias(c) for c in RULE_COLUMNS])


def accepted_from_scan(scan: PageScan, stops: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """200 pages strictly before each crawl's stop, from a finished scan.

    The stop page (and the source's list rule, when ``sources`` is given)
    travel to the page rows through the small per-block directory, so the join
    keeps the page rows' ``(source_id, round, block)`` partitioning and a
    large source stays spread over many tasks. With ``sources``, pages of
    sources missing from it drop out.
    """
    directory = stop_directory(scan.blocks, stops)
    if sources is not None:
        directory = directory.join(rule_columns(sources), "source_id", "inner")
    return (scan.pages.join(per_block_side(directory.drop("first_page", "last_page")), BLOCK_KEY, "inner")
            .filter(F.col("is_ok") & before_stop()))


def accepted_pages(fetches: DataFrame, sources: DataFrame | None, max_consecutive_failures: int = 1,
                   block_pages: int | None = None) -> DataFrame:
    """200 pages strictly before each crawl's stop, with the source's list rule when given.

    Page rows are shuffled once, on ``(source_id, round, block)``.
    """
    kw = {} if block_pages is None else {"block_pages": block_pages}
    scan = scan_pages(dedup_pages(fetches, **kw), max_consecutive_failures)
    return accepted_from_scan(scan, stops_from_flags(scan.pages), sources)


def parse_lists(pages: DataFrame) -> DataFrame:
    """Parse bodies and follow ``list_path`` to the item array.

    Adds ``doc`` (the parsed body), ``items`` (``array<variant>``) and
    ``list_error``: ``bad_json`` when the body is not JSON, ``no_list`` when no
    array sits at the path (keys are case-sensitive), else null.
    """
    doc = F.try_parse_json("body")
    parsed = pages.withColumn("doc", doc)
    items = F.try_variant_get(F.col("doc"), json_path(F.col("list_path")), "array<variant>")
    parsed = parsed.withColumn("items", items)
    return parsed.withColumn(
        "list_error",
        F.when(F.col("doc").isNull(), F.lit("bad_json")).when(F.col("items").isNull(), F.lit("no_list")),
    )


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per list item, ``pos`` counting from 0 in array order."""
    return parsed.select("*", F.posexplode("items").alias("pos", "item")).drop("items", "doc")


def item_members(item: Column) -> Column:
    """The item as a map of member name to value; null when it is not an object."""
    return F.try_variant_get(item, "$", "map<string,variant>")


def detail_url(members: Column, url_path: Column, params: Column) -> Column:
    """``url_path?k=v&...`` with Python-style values, unescaped; bare path with no params."""
    pairs = F.transform(
        params,
        lambda p: F.concat(F.coalesce(p["value"], F.lit("None")), F.lit("="),
                           python_text(F.try_element_at(members, p["key"]))),
    )
    has_params = F.coalesce(F.size(params) > 0, F.lit(False))
    return F.when(has_params, F.concat(url_path, F.lit("?"), F.array_join(pairs, "&"))).otherwise(url_path)


def detail_body(members: Column, postdata: Column) -> Column:
    """Compact JSON object of renamed item members, in rule order; missing keys give null."""
    entries = F.transform(
        postdata,
        lambda p: F.struct(F.coalesce(p["value"], F.lit("None")).alias("name"),
                           F.to_json(F.try_element_at(members, p["key"])).alias("json")),
    )
    return compact_json_object(entries)


def posts_details(postdata: Column) -> Column:
    """True when the rule builds POST bodies rather than URLs."""
    return F.coalesce(F.size(postdata) > 0, F.lit(False))


def with_detail_links(items: DataFrame) -> DataFrame:
    """Add ``detail_url``, ``detail_body`` and ``detail_key`` (MD5 of whichever is set).

    The item is turned into a member map once per row, in its own column, so
    the per-pair lambdas only look members up.
    """
    post = posts_details(F.col("postdata"))
    out = items.withColumn("_members", item_members(F.col("item")))
    out = out.withColumns({
        "detail_url": F.when(~post, detail_url(F.col("_members"), F.col("url_path"), F.col("params"))),
        "detail_body": F.when(post, detail_body(F.col("_members"), F.col("postdata"))),
    }).drop("_members")
    return out.withColumn("detail_key", F.md5(F.coalesce(F.col("detail_url"), F.col("detail_body"))))


LINK_COLUMNS = ["source_id", "round", "page", "pos", "detail_url", "detail_body", "detail_key"]


def list_items(fetches: DataFrame, sources: DataFrame, max_consecutive_failures: int = 1) -> DataFrame:
    """Every item of every accepted page with its position."""
    items = explode_items(parse_lists(accepted_pages(fetches, sources, max_consecutive_failures)))
    return items.select("source_id", "round", "page", "pos", "item")


def detail_links(fetches: DataFrame, sources: DataFrame, max_consecutive_failures: int = 1) -> DataFrame:
    """Detail URL or POST body, and its key, for every item of every accepted page."""
    items = explode_items(parse_lists(accepted_pages(fetches, sources, max_consecutive_failures)))
    return with_detail_links(items).select(*LINK_COLUMNS)


def detail_post_bodies(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """POST bodies for the items of sources whose detail rule posts fields."""
    posting = sources.filter(posts_details(F.col("list_rule.postdata")))
    # Only the pages of these sources are sorted and scanned for their stop.
    theirs = fetches.join(posting.select("source_id"), "source_id", "left_semi")
    items = explode_items(parse_lists(accepted_pages(theirs, posting)))
    members = items.withColumn("_members", item_members(F.col("item")))
    return members.select("source_id", "round", "page", "pos",
                          detail_body(F.col("_members"), F.col("postdata")).alias("body"))


def page_dead_letters(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Deduplicated 200 pages of known sources whose body yields no list."""
    pages = dedup_pages(fetches).filter(F.col("status_code").eqNullSafe(200))
    # Rules travel through a table with a row per block, so that bodies stay where they are.
    blocks = with_block(fetches).select(*BLOCK_KEY).distinct().join(rule_columns(sources), "source_id")
    parsed = parse_lists(pages.join(per_block_side(blocks), BLOCK_KEY))
    return (parsed.filter(F.col("list_error").isNotNull())
            .select(F.lit("page").alias("kind"), "source_id", "round", "page",
                    F.col("list_error").alias("error")))


def project_items(items_with_rules: DataFrame, fields: dict[str, tuple[Column | str, str]]) -> DataFrame:
    """Typed columns from item members: ``{out: (item key, type)}``.

    A missing key or a value that does not cast gives null.
    """
    members = F.try_variant_get(F.col("item"), "$", "map<string,variant>")
    cols = []
    for name, (key, dtype) in fields.items():
        k = F.lit(key) if isinstance(key, str) else key
        cols.append(F.try_variant_get(F.try_element_at(members, k), "$", dtype).alias(name))
    return items_with_rules.select("source_id", "round", "page", "pos", *cols)


def items_with_field_rule(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """List items joined with their source's ``field_rule``."""
    items = explode_items(parse_lists(accepted_pages(fetches, sources)))
    return items.join(sources.select("source_id", "field_rule"), "source_id", "inner")


# --- HTML list pages -------------------------------------------------------

HREF_PATTERN = r'href="([^"]*)"'
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def resolve_url(base: Column, ref: Column) -> Column:
    """Resolve a link against its page URL.

    Absolute links stay; ``//host`` takes the page's scheme; ``?q`` and ``#f``
    replace the query or fragment; other links are paths, from the root or from
    the page's folder, whose ``.`` and ``..`` segments are followed. Queries and
    fragments are left as they are.
    """
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    no_fragment = F.regexp_extract(base, r"^([^#]*)", 1)
    no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    folder = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(/[^?#]*/|/)", 1)
    folder = F.when(folder == "", F.lit("/")).otherwise(folder)
    own_path, rest = F.regexp_extract(ref, r"^([^?#]*)", 1), F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    path = F.when(own_path.startswith("/"), own_path).otherwise(F.concat(folder, own_path))
    segments = F.split(F.regexp_replace(path, "^/", ""), "/")
    followed = F.aggregate(segments, F.array().cast("array<string>"), lambda kept, segment: (
        F.when(segment == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))))
        .when(segment == ".", kept).otherwise(F.concat(kept, F.array(segment)))))
    ends_in_folder = F.when(F.element_at(segments, -1).isin(".", "..") & (F.size(followed) > 0), F.lit("/")).otherwise("")
    cleaned = F.concat(F.lit("/"), F.array_join(followed, "/"), ends_in_folder)
    return (F.when(ref.rlike(_SCHEME), ref)
            .when(ref.startswith("//"), F.concat(scheme, F.lit(":"), ref))
            .when(ref.startswith("?"), F.concat(no_query, ref))
            .when(ref.startswith("#"), F.concat(no_fragment, ref))
            .otherwise(F.concat(origin, cleaned, rest)))


def html_links(pages: DataFrame, pattern: str = HREF_PATTERN) -> DataFrame:
    """Links matched in HTML list pages, made absolute against the page URL.

    ``pattern`` is a regular expression with one group. Empty matches are
    dropped before positions are counted.
    """
    matches = F.filter(F.regexp_extract_all(F.col("html"), F.lit(pattern), 1), lambda m: m != "")
    exploded = pages.select("page_id", "url", F.posexplode(matches).alias("pos", "link"))
    return exploded.select("page_id", "pos", resolve_url(F.col("url"), F.col("link")).alias("detail_url"))


__all__ = [
    "attach_rules", "accepted_pages", "accepted_from_scan", "rule_columns", "parse_lists", "explode_items", "detail_url", "detail_body",
    "with_detail_links", "list_items", "detail_links", "detail_post_bodies", "page_dead_letters",
    "project_items", "items_with_field_rule", "html_links", "resolve_url", "json_string",
]
