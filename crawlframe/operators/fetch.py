"""Fetching requests on the executors.

A table of requests becomes a table of responses through ``mapInPandas``:
requests are hash-partitioned by host, so each host is fetched by one task,
which keeps a per-host delay meaningful; inside a task, different hosts run on a
small thread pool. The transport is an argument, so tests run without network.

A fetch is a side effect. Callers write responses to storage before reading
them (a retried or recomputed task would fetch again), and the session keeps
speculative execution off.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


# Functions of this module run inside Python workers. Shipping them by value
# lets executors run them without the package installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Response:
    status_code: int | None
    text: str | None
    error: str | None


Transport = Callable[[str, str, dict, "bytes | None", float], Response]


def http_transport(method: str, url: str, headers: dict, body: bytes | None, timeout: float) -> Response:
    """Plain HTTP with the standard library; errors become a response with ``error`` set."""
    req = urllib.request.Request(url, data=body, method=method.upper(), headers=headers or {})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            raw = resp.read()
            charset = resp.headers.get_content_charset() or "utf-8"
            return Response(resp.status, raw.decode(charset, errors="replace"), None)
    except urllib.error.HTTPError as e:
        text = e.read().decode("utf-8", errors="replace") if e.fp else None
        return Response(e.code, text, f"HTTP {e.code}")
    except Exception as e:  # a transport error has no status
        return Response(None, None, f"{type(e).__name__}: {e}")


def encode_body(pairs: list | None, body_format: str) -> bytes | None:
    """Form- or JSON-encode key/value pairs in order; ``None`` when there are none."""
    if pairs is None or len(pairs) == 0:
        return None
    items = [(p["key"], p["value"]) for p in pairs]
    if body_format == "json":
        return json.dumps(dict(items), ensure_ascii=False).encode("utf-8")
    return urllib.parse.urlencode(items).encode("utf-8")


RESPONSE_FIELDS = [
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
    StructField("success", BooleanType()),
    StructField("error", StringType()),
    StructField("response_time", DoubleType()),
    StructField("fetched_epoch", DoubleType()),
    StructField("attempt", IntegerType()),
]


def _request_rows(pdf: pd.DataFrame) -> list[dict]:
    return pdf.to_dict("records")


def _answer(row: dict, attempt: int, transport: Transport, timeout: float,
            success: Callable[[int | None], bool]) -> dict:
    """One request and its response; a row without a URL gets an error and no request."""
    url = row.get("url")
    if not url:
        return {**row, "status_code": None, "body": None, "success": False,
                "error": "no_url", "response_time": None, "fetched_epoch": time.time(), "attempt": 0}
    headers = row.get("headers") or {}
    if isinstance(headers, list):
        headers = dict(headers)
    body = row.get("payload")
    data = body.encode("utf-8") if isinstance(body, str) else None
    started = time.time()
    resp = transport(row.get("method") or ("post" if data else "get"), url, headers, data, timeout)
    elapsed = time.time() - started
    ok = success(resp.status_code)
    return {**row, "status_code": resp.status_code, "body": resp.text, "success": ok,
            "error": None if ok else (resp.error or f"status {resp.status_code}"),
            "response_time": elapsed, "fetched_epoch": started, "attempt": attempt}


def _fetch_host(waiting: list[tuple[dict, float]], attempt: int, delay: float,
                answer: Callable[[dict, int], dict]) -> tuple[list[dict], list[tuple[dict, float]]]:
    """One attempt at each request to a host, none before its time; also the failed ones, with the time each ended."""
    out, failed = [], []
    for i, (row, due) in enumerate(waiting):
        pause = delay if i or attempt > 1 else 0.0
        time.sleep(max(0.0, pause, due - time.monotonic()))
        out.append(answer(row, attempt))
        if not out[-1]["success"] and out[-1]["attempt"]:
            failed.append((row, time.monotonic()))
    return out, failed


def fetch(requests: DataFrame, transport: Transport = http_transport, timeout: float = 10.0,
          delay: float = 0.0, max_attempts: int = 1, backoff: float = 1.0,
          success: Callable[[int | None], bool] | None = None, threads: int = 8,
          partitions: int | None = None) -> DataFrame:
    """Fetch every request row; one output row per attempt.

    ``requests`` needs ``host``, ``method``, ``url``, ``headers`` (map) and
    ``payload`` (encoded body text or null) and may carry any key columns,
    which are passed through. ``success`` decides from the status code
    (default: below 400). Attempts stop at the first success. A failed request
    is tried again ``backoff * attempt`` seconds later at the earliest; other
    requests go on meanwhile, so that a task waits once per attempt, not once per
    failure. Between two requests to one host the task waits ``delay`` seconds.
    """
    ok = success or (lambda s: s is not None and s < 400)
    in_fields = [f for f in requests.schema.fields]
    schema = StructType(in_fields + [f for f in RESPONSE_FIELDS if f.name not in requests.columns])

    def answer(row: dict, attempt: int) -> dict:
        return _answer(row, attempt, transport, timeout, ok)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One Arrow batch of requests at a time, so a task holds the response
        # bodies of one batch, not of its whole partition.
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for pdf in batches:
                by_host: dict[str, list[tuple[dict, float]]] = {}
                for r in _request_rows(pdf):
                    by_host.setdefault(r.get("host") or "", []).append((r, 0.0))
                hosts, responses = list(by_host.values()), []
                for attempt in range(1, max_attempts + 1):
                    hosts_left = []
                    for out, failed in pool.map(lambda rs: _fetch_host(rs, attempt, delay, answer), hosts):
                        responses += out
                        if failed:
                            hosts_left.append([(r, ended + backoff * attempt) for r, ended in failed])
                    hosts = hosts_left
                frame = pd.DataFrame(responses, columns=[f.name for f in schema.fields])
                for f in schema.fields:
                    if isinstance(f.dataType, (IntegerType, LongType)):
                        frame[f.name] = frame[f.name].astype("Int64")
                yield frame

    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    # Only a delay needs all requests to a host in one task.
    return requests.repartition(n, "host" if delay else "url").mapInPandas(run, schema)


def json_payload(body: Column) -> Column:
    """A JSON request body as text; empty or missing bodies send nothing."""
    return F.when(F.coalesce(F.length(body) > 0, F.lit(False)), body)


__all__ = ["Response", "Transport", "http_transport", "encode_body", "fetch", "json_payload"]
