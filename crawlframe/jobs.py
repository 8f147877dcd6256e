"""Ready-to-run jobs over a folder of crawl tables.

Each job takes a session and the folder holding the tables (one Parquet file
or folder per table, named after it) and returns a DataFrame. Jobs that store
results write them under a fresh folder inside the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.

Jobs stamp rows with ``DEFAULT_NOW`` unless given ``now``, so reruns over
the same tables give the same rows; a scheduler passes the run time instead.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import extract, planning, queues, records, results, state, stats, stops
from crawlframe.operators import html_items as html
from crawlframe.plans import crawl, dispatch, listings, reports, waves
from crawlframe.session import run_folder
from crawlframe.sources import archive, configs, files
from crawlframe.tables import read_table

# Default time stamp of jobs: the end of the stored crawl month, in UTC.
DEFAULT_NOW = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Host name written into result metadata by default.
DEFAULT_HOST = "crawlframe"

# User-Agent sent with the standard request headers.
DEFAULT_USER_AGENT = "Mozilla/5.0 (compatible; crawlframe/1.0)"

# DuckDB statement of default_headers with the default User-Agent: standard
# headers where need_headers is true, an empty map otherwise.
DEFAULT_HEADERS_SQL = f"""
SELECT source_id,
       CASE WHEN coalesce(need_headers, false)
            THEN MAP {{'User-Agent': '{DEFAULT_USER_AGENT}', 'Accept': 'application/json, text/plain, */*'}}
            ELSE map([]::VARCHAR[], []::VARCHAR[]) END AS headers
FROM site_configs
"""


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _now(now: datetime | None) -> datetime:
    return now or DEFAULT_NOW


# --- list crawl -------------------------------------------------------------

def list_crawl_replay(spark: SparkSession, folder: str, n: int = 1, now: datetime | None = None,
                      root: str | None = None) -> DataFrame:
    run = crawl.list_crawl_replay(spark, _t(spark, folder, "site_configs"), _t(spark, folder, "page_fetches"),
                                  root or run_folder(spark, "list_crawl"), _now(now), n)
    return run.links


def crawl_stop_pages(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    return stops.crawl_stop_pages(_t(spark, folder, "page_fetches"), n)


def usual_pages(spark: SparkSession, folder: str, quantile: float = 0.5) -> DataFrame:
    """Pages that a crawl of each source usually asks for, to size the first wave of its next one."""
    return waves.usual_pages(crawl_stop_pages(spark, folder), quantile)


def crawl_stats(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    return stops.crawl_stats(_t(spark, folder, "page_fetches"), n)


def detail_links(spark: SparkSession, folder: str) -> DataFrame:
    return extract.detail_links(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"))


def detail_post_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return extract.detail_post_bodies(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"))


def new_detail_links(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.new_detail_links(detail_links(spark, folder), _t(spark, folder, "seen_details"))


def retired_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links fetched before that their source's stored crawl no longer yields."""
    return state.retired_links(_t(spark, folder, "seen_details"), detail_links(spark, folder))


def nothing_new_stop(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.nothing_new_stop(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"),
                                  _t(spark, folder, "seen_details"))


def same_items_stop(spark: SparkSession, folder: str) -> DataFrame:
    return listings.same_items_stop(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"))


def page_manifest(spark: SparkSession, folder: str, now: datetime | None = None,
                  root: str | None = None) -> DataFrame:
    """Write the archive, then the manifest, of every accepted page; return the manifest."""
    accepted = extract.accepted_pages(_t(spark, folder, "page_fetches"), None)
    out = root or run_folder(spark, "manifest")
    archive.write_archive(spark, accepted, out, _now(now))
    path = archive.write_manifest(spark, accepted, out, _now(now))
    return spark.read.parquet(path)


def archive_pages(spark: SparkSession, folder: str, now: datetime | None = None,
                  root: str | None = None) -> DataFrame:
    accepted = extract.accepted_pages(_t(spark, folder, "page_fetches"), None)
    path = archive.write_archive(spark, accepted, root or run_folder(spark, "archive"), _now(now))
    return spark.read.parquet(path).select("filepath", "body", "n_bytes")


def list_items(spark: SparkSession, folder: str) -> DataFrame:
    return extract.list_items(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"))


def project_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item title and city as text, read with each source's own ``title`` and ``city`` selectors."""
    items = extract.items_with_field_rule(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"))
    fields = {"title": (F.col("field_rule")["title"], "string"), "city": (F.col("field_rule")["city"], "string")}
    return extract.project_items(items, fields)


def html_links(spark: SparkSession, folder: str) -> DataFrame:
    return extract.html_links(_t(spark, folder, "pages"))


def html_items(spark: SparkSession, folder: str) -> DataFrame:
    return html.html_items(_t(spark, folder, "pages"))


def attach_rules(spark: SparkSession, folder: str) -> DataFrame:
    joined = extract.attach_rules(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"))
    return joined.select("source_id", "round", "page", "list_path", "url_path", "params")


# DuckDB statement of the dead letters: invalid configs with their reasons, and
# deduplicated 200 pages of known sources whose body is not JSON or holds no
# array at the source's list path.
DEAD_LETTERS_SQL = """
WITH checked AS (""" + planning.SOURCE_VALIDATION_SQL + """),
rejects AS (
  SELECT 'source' AS kind, c.source_id, s."round", CAST(NULL AS BIGINT) AS page,
         array_to_string(c.errors, ',') AS error
  FROM checked c JOIN site_configs s ON s.source_id = c.source_id
  WHERE NOT c.valid),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, "round", page
                               ORDER BY fetched_at, status_code NULLS LAST, body NULLS LAST) AS copy_no
  FROM page_fetches),
pages AS (
  SELECT r.source_id, r."round", r.page, r.body, s.list_rule.list_path AS list_path
  FROM ranked r JOIN site_configs s ON s.source_id = r.source_id
  WHERE r.copy_no = 1 AND r.status_code = 200),
checked_pages AS (
  SELECT *,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
              WHEN coalesce(json_type(json_extract(body, '$.' || array_to_string(
                     list_transform(string_split(list_path, '.'), lambda k: '"' || k || '"'), '.'))) = 'ARRAY',
                   false) THEN NULL
              ELSE 'no_list' END AS error
  FROM pages)
SELECT * FROM rejects
UNION ALL
SELECT 'page' AS kind, source_id, "round", page, error FROM checked_pages WHERE error IS NOT NULL
"""


def dead_letters(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    sources = _t(spark, folder, "site_configs")
    rejects = planning.source_rejects(sources).unionByName(
        extract.page_dead_letters(_t(spark, folder, "page_fetches"), sources))
    path = archive.write_dead_letters(spark, rejects, root or run_folder(spark, "dead_letters"))
    return spark.read.parquet(path).select(*archive.DEAD_LETTER_KEY)


# --- crawl reports ------------------------------------------------------------

def host_crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    return stats.host_crawl_health(_t(spark, folder, "site_configs"), _t(spark, folder, "page_fetches"))


def source_yield_ranking(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return stats.source_yield_ranking(detail_links(spark, folder), k)


def duplicate_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return stats.duplicate_bodies(_t(spark, folder, "page_fetches"))


def round_over_round(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.round_over_round(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"))


def distinct_links_approx(spark: SparkSession, folder: str) -> DataFrame:
    return stats.distinct_links_approx(detail_links(spark, folder),
                                       stats.source_hosts(_t(spark, folder, "site_configs")))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.latency_percentiles(_t(spark, folder, "page_fetches"),
                                     stats.source_hosts(_t(spark, folder, "site_configs")))


def message_volume(spark: SparkSession, folder: str) -> DataFrame:
    return stats.message_volume(_t(spark, folder, "queue_messages"))


def message_routing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    routed = stats.message_routing(_t(spark, folder, "queue_messages"), _t(spark, folder, "queue_bindings"))
    path = os.path.join(root or run_folder(spark, "routed"), "messages")
    routed.write.mode("error").partitionBy("queue").parquet(path)
    return (spark.read.schema("message_id string, ts timestamp, queue string").parquet(path)
            .select("queue", "message_id", "ts"))


# Exchange types of the crawl's broker, and queues that listen to more than one routing key.
EXCHANGE_TYPES = {"crawl.direct": queues.TOPIC, "crawl.fanout": queues.FANOUT}
LISTENERS = (("all_lists", "crawl.direct", "crawl.list.*"), ("everything", "crawl.direct", "crawl.#"),
             ("results", "crawl.direct", "#.result"))


def topic_routing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Route messages by the types of their exchanges; write them partitioned by queue and return them."""
    listeners = spark.createDataFrame(LISTENERS, "queue string, exchange string, routing_key string")
    bindings = _t(spark, folder, "queue_bindings").select(*listeners.columns).unionByName(listeners)
    path = os.path.join(root or run_folder(spark, "topics"), "messages")
    queues.topic_routing(_t(spark, folder, "queue_messages"), bindings, EXCHANGE_TYPES).write.partitionBy("queue").parquet(path)
    return (spark.read.schema("message_id string, ts timestamp, queue string").parquet(path)
            .select("queue", "message_id", "ts"))


def delivery_order(spark: SparkSession, folder: str) -> DataFrame:
    return queues.delivery_order(_t(spark, folder, "queue_messages"), _t(spark, folder, "queue_bindings"))


def queue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return stats.queue_backlog(_t(spark, folder, "queue_messages"), _t(spark, folder, "queue_bindings"))


def _stored_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages of the first crawls and of the crawls repeated later."""
    return _t(spark, folder, "page_fetches").unionByName(_t(spark, folder, "recrawl_fetches"))


def listing_catalogue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the catalogue of all listings to a new folder and return it."""
    path = os.path.join(root or run_folder(spark, "catalogue"), f"listings-{uuid.uuid4().hex[:8]}")
    reports.listing_catalogue(_stored_rounds(spark, folder), _t(spark, folder, "site_configs")).write.parquet(path)
    return spark.read.parquet(path)


def detail_fetch_plan(spark: SparkSession, folder: str, budget: int = 100, root: str | None = None) -> DataFrame:
    """Write the requests of the next detail crawl, by cycle, to a new folder and return them."""
    path = os.path.join(root or run_folder(spark, "detail_plan"), f"requests-{uuid.uuid4().hex[:8]}")
    reports.detail_fetch_plan(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"),
                              _t(spark, folder, "seen_details"), budget).write.parquet(path)
    return spark.read.parquet(path)


def source_drift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_drift(_stored_rounds(spark, folder), _t(spark, folder, "site_configs"))


def listing_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the changes of every round to the change feed, each once, and return the feed."""
    path = os.path.join(root or run_folder(spark, "changes"), "listing_changes")
    changes = listings.listing_changes(_stored_rounds(spark, folder), _t(spark, folder, "site_configs"))
    archive.append_new(spark, changes, path, ["source_id", "round", "detail_key"])
    return spark.read.schema(changes.schema).parquet(path)


def repair_list_rules(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the links that repaired rules recover to a new folder, and return the repairs."""
    repaired, links = listings.repair_list_rules(_stored_rounds(spark, folder), _t(spark, folder, "site_configs"))
    links.write.parquet(os.path.join(root or run_folder(spark, "repairs"), "links"))
    return repaired


def infer_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    return listings.infer_url_rules(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"),
                                    _t(spark, folder, "seen_details"))


def worker_plan(spark: SparkSession, folder: str, workers: int = 5) -> DataFrame:
    return dispatch.worker_plan(_t(spark, folder, "site_configs"), _t(spark, folder, "page_fetches"), workers)


def crawl_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.crawl_completeness(_t(spark, folder, "page_fetches"), _t(spark, folder, "site_configs"))


def crawl_latency_by_round(spark: SparkSession, folder: str) -> DataFrame:
    return reports.crawl_latency_by_round(_t(spark, folder, "page_fetches"))


# --- configs and planning -------------------------------------------------------

def config_import(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return configs.config_import(spark, _t(spark, folder, "config_docs"), root or run_folder(spark, "configs"))


def source_validation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    sources = _t(spark, folder, "site_configs")
    archive.write_dead_letters(spark, planning.source_rejects(sources), root or run_folder(spark, "validation"))
    return planning.source_validation(sources)


def pending_sources(spark: SparkSession, folder: str) -> DataFrame:
    return planning.pending_sources(_t(spark, folder, "site_configs"))


def page_requests(spark: SparkSession, folder: str, max_pages: int = 5) -> DataFrame:
    return planning.page_requests(_t(spark, folder, "site_configs"), max_pages)


def request_method(spark: SparkSession, folder: str, mode: str = "body") -> DataFrame:
    return planning.request_method(_t(spark, folder, "site_configs"), mode)


def page_field_location(spark: SparkSession, folder: str) -> DataFrame:
    return planning.page_field_location(_t(spark, folder, "site_configs"))


def default_headers(spark: SparkSession, folder: str, user_agent: str = DEFAULT_USER_AGENT) -> DataFrame:
    return planning.default_headers(_t(spark, folder, "site_configs"), user_agent)


def pages_from_total(spark: SparkSession, folder: str, page_size: int = 10) -> DataFrame:
    return planning.pages_from_total(_t(spark, folder, "site_configs"), _t(spark, folder, "page_fetches"),
                                     page_size)


def dispatch_batch(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return planning.dispatch_batch(_t(spark, folder, "site_configs"), n)


def task_envelopes(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    return planning.task_envelopes(_t(spark, folder, "site_configs"), _now(now))


# --- records --------------------------------------------------------------------

TASK_ORDER = ["created_at", "task_id"]


def find_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.find_records(_t(spark, folder, "fetch_tasks"),
                                [("status", "!=", "completed"), ("need_headers", "=", True)],
                                ["task_id", "status"])


def where_equal(spark: SparkSession, folder: str) -> DataFrame:
    out = records.where_equal(_t(spark, folder, "site_configs"), {"state": 0, "round": 1})
    return out.select("source_id", "state", "round")


def find_one(spark: SparkSession, folder: str) -> DataFrame:
    one = records.find_one(_t(spark, folder, "fetch_tasks"), F.col("status") == "pending",
                           [F.col(c).asc() for c in TASK_ORDER])
    return one.select("task_id", "created_at")


def page_of(spark: SparkSession, folder: str, offset: int = 20, limit: int | None = 50) -> DataFrame:
    page = records.page_of(_t(spark, folder, "fetch_tasks"), TASK_ORDER, offset, limit)
    return page.select("task_id", "created_at", "position")


def count_where(spark: SparkSession, folder: str) -> DataFrame:
    return records.count_where(_t(spark, folder, "site_configs"), F.col("state").isin(0, -1))


def update_where(spark: SparkSession, folder: str, mode: str = "first", root: str | None = None) -> DataFrame:
    """Set status 'running' on pending tasks; write the new table and the change counts."""
    tasks = _t(spark, folder, "fetch_tasks")
    where = F.col("status") == "pending"
    values = {"status": "running"}
    out = root or run_folder(spark, "update")
    updated = records.update_where(tasks, where, values, mode, TASK_ORDER)
    updated.write.mode("error").parquet(os.path.join(out, "fetch_tasks"))
    if mode == "all":
        counts = records.change_counts(tasks, where, values)
    else:
        first = records.first_match_flag(tasks, where, TASK_ORDER)
        counts = records.change_counts(first, F.col("_selected"), values)
    counts.write.mode("error").json(os.path.join(out, "counts"))
    return spark.read.parquet(os.path.join(out, "fetch_tasks")).select("task_id", "status")


# Fields that a crawl's source configs are given when they are queued again.
QUEUED_SOURCE_FIELDS = {"request_params.method": "post", "request_params.headers.accept": "*/*", "pagination.step": 1}


def update_nested_fields(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Set request and paging fields of queued sources; write the new table and return the fields."""
    updated = records.update_nested_fields(_t(spark, folder, "site_configs"), F.col("state") == 3, QUEUED_SOURCE_FIELDS)
    path = os.path.join(root or run_folder(spark, "nested_update"), "site_configs")
    updated.write.mode("error").parquet(path)
    return spark.read.parquet(path).select("source_id", "request_params.api_url", "request_params.method",
                                           "request_params.headers", "pagination")


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    return records.delete_where(_t(spark, folder, "fetch_tasks"), F.col("api_url") == "").select("task_id", "api_url")


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return records.change_counts(_t(spark, folder, "fetch_tasks"), F.col("status") == "pending",
                                 {"status": "running"})


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    new = _t(spark, folder, "fetch_tasks").select("task_id", "created_at")
    existing = _t(spark, folder, "header_captures").select("capture_id")
    return records.assign_ids(new, existing, TASK_ORDER).select("task_id", "id", "last_id")


PRIORITY_ABOVE_SQL = "SELECT source_id, priority FROM site_configs WHERE priority > :p"


def sql_query(spark: SparkSession, folder: str, p: int = 10) -> DataFrame:
    return records.sql_query(spark, PRIORITY_ABOVE_SQL, {"site_configs": _t(spark, folder, "site_configs")},
                             {"p": p})


def append_table(spark: SparkSession, folder: str, table: str | None = None,
                 root: str | None = None) -> DataFrame:
    """Append completed tasks to a catalog table stored under the run folder."""
    done = _t(spark, folder, "fetch_tasks").filter(F.col("status") == "completed") \
        .select("task_id", "status", "completed_at")
    name = table or f"completed_tasks_{uuid.uuid4().hex[:8]}"
    location = os.path.join(root or run_folder(spark, "tables"), name)
    return files.append_table(spark, done, name, location)


def export_json(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    path = os.path.join(root or run_folder(spark, "export"), "sources")
    files.export_json(_t(spark, folder, "site_configs"), path, F.col("state") == 3,
                      ["source_id", "landing_url", "round"])
    return spark.read.schema("source_id string, landing_url string, round int").json(path)


# --- results --------------------------------------------------------------------

def decode_results(spark: SparkSession, folder: str) -> DataFrame:
    return results.decode_results(_t(spark, folder, "fetch_results"))


def extract_fields(spark: SparkSession, folder: str, dotted: bool = False) -> DataFrame:
    return results.extract_fields(_t(spark, folder, "fetch_results"), _t(spark, folder, "fetch_tasks"), dotted)


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return results.blank_to_null(_t(spark, folder, "fetch_results"))


def promote_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return results.promote_parsed(_t(spark, folder, "fetch_results"), _t(spark, folder, "fetch_tasks"),
                                  ["title", "price"])


def stamp_metadata(spark: SparkSession, folder: str, now: datetime | None = None,
                   host: str = DEFAULT_HOST) -> DataFrame:
    return results.stamp_metadata(_t(spark, folder, "fetch_results"), _now(now), host)


def latency_report(spark: SparkSession, folder: str) -> DataFrame:
    return results.latency_report(_t(spark, folder, "fetch_results"))


def retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    return results.retry_stats(_t(spark, folder, "fetch_results"))


def mark_completed(spark: SparkSession, folder: str, now: datetime | None = None,
                   only_success: bool = False) -> DataFrame:
    marked = results.mark_completed(_t(spark, folder, "fetch_tasks"), _t(spark, folder, "fetch_results"),
                                    _now(now), only_success)
    return marked.select("task_id", "status", "completed_at")


def append_results(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append results not stored yet to the results location; return the rows appended."""
    path = os.path.join(root or run_folder(spark, "results"), "results")
    before = spark.read.parquet(path).select("result_key") if archive.path_exists(spark, path) else None
    fresh = results.new_results(_t(spark, folder, "fetch_results"), before)
    batch = f"append-{uuid.uuid4().hex[:8]}"
    fresh.withColumn("_batch", F.lit(batch)).write.mode("append").parquet(path)
    return (spark.read.parquet(path).filter(F.col("_batch") == batch)
            .select("result_key", "task_id", "worker_id", "fetched_epoch"))


def result_processing(spark: SparkSession, folder: str, now: datetime | None = None, host: str = DEFAULT_HOST,
                      root: str | None = None) -> DataFrame:
    """Clean results, append them to the results store, and mark their tasks completed.

    Results that an earlier run on ``root`` stored are not appended again. Each
    run writes the marked tasks to its own folder under ``tasks``, named by time.
    Returns the rows appended.
    """
    out = root or run_folder(spark, "result_job")
    fetch = _t(spark, folder, "fetch_results")
    tasks = _t(spark, folder, "fetch_tasks")
    cleaned = results.clean_results(fetch, tasks, _now(now), host)
    batch = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    keyed = results.result_records(cleaned).withColumns({"result_key": results.result_key(), "_batch": F.lit(batch)})
    stored = os.path.join(out, "results")
    archive.append_new(spark, keyed, stored, ["result_key"])
    saved = spark.read.schema(keyed.schema).parquet(stored)
    results.mark_completed(tasks, saved, _now(now)).write.mode("error").parquet(os.path.join(out, "tasks", batch))
    return saved.where(F.col("_batch") == batch).select(*results.RESULT_COLUMNS)


def requeue_failed_tasks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish tasks whose every fetch failed again, and write the task table with them pending."""
    tasks = _t(spark, folder, "fetch_tasks")
    out = root or run_folder(spark, "requeue")
    messages = os.path.join(out, "outbox")
    due = results.tasks_to_requeue(tasks, _t(spark, folder, "fetch_results"))
    due.write.mode("error").parquet(messages)
    due = spark.read.parquet(messages)
    again = due.select("task_id", F.lit(True).alias("_again"))
    status = F.when(F.col("_again"), F.lit("pending")).otherwise(F.col("status"))
    (tasks.join(again, "task_id", "left").withColumn("status", status).drop("_again")
     .write.mode("error").parquet(os.path.join(out, "fetch_tasks")))
    return due


# --- source state -----------------------------------------------------------------

def mark_dispatched(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    marked = state.mark_dispatched(_t(spark, folder, "site_configs"), _t(spark, folder, "queue_messages"), _now(now))
    return marked.select("source_id", "state", "distributed_at")


def mark_queued(spark: SparkSession, folder: str) -> DataFrame:
    return state.mark_queued(_t(spark, folder, "site_configs"), _t(spark, folder, "queue_messages")) \
        .select("source_id", "state")


def advance_round(spark: SparkSession, folder: str) -> DataFrame:
    return state.advance_round(_t(spark, folder, "site_configs")).select("source_id", "state", "round")


def dispatch_summary(spark: SparkSession, folder: str, batch_size: int = 1000) -> DataFrame:
    return state.dispatch_summary(_t(spark, folder, "site_configs"), _t(spark, folder, "queue_messages"), batch_size)


def dispatch_sources(spark: SparkSession, folder: str, now: datetime | None = None, n: int = 1000,
                     root: str | None = None) -> DataFrame:
    """One dispatch cycle; see :func:`crawlframe.plans.dispatch.dispatch_cycle`."""
    from crawlframe.plans.dispatch import dispatch_cycle

    cycle = dispatch_cycle(spark, _t(spark, folder, "site_configs"), _t(spark, folder, "queue_messages"),
                           root or run_folder(spark, "dispatch"), _now(now), n)
    return cycle.select("source_id", "state", "distributed_at")


def header_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    refreshed = state.header_refresh(_t(spark, folder, "site_configs"), _t(spark, folder, "header_captures"))
    path = os.path.join(root or run_folder(spark, "headers"), "site_configs")
    refreshed.write.mode("error").parquet(path)
    return spark.read.parquet(path).select("source_id", F.col("request_params.headers").alias("headers"),
                                           "refreshed")


def matched_captures(spark: SparkSession, folder: str) -> DataFrame:
    return state.matched_captures(_t(spark, folder, "site_configs"), _t(spark, folder, "header_captures"))


def stale_sources(spark: SparkSession, folder: str, now: datetime | None = None,
                  age: timedelta = timedelta(days=7)) -> DataFrame:
    return state.stale_sources(_t(spark, folder, "site_configs"), _t(spark, folder, "page_fetches"), _now(now), age)

