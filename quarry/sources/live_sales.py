"""Fetching the live sales service from the executors.

A DataFrame of requests ``(store_id, sale_date)`` is spread over tasks; each
task pages through its requests one after the other (a day's page count is
only known when a page comes back empty) while many days are fetched in
parallel across tasks. Each response becomes a row ``store_id, sale_date,
page, status, body`` — the same shape as a recorded service table — and the
request stops at the first page that ends paging, so no page beyond it is
ever requested.

The credential is read on the executors from an environment variable whose
*name* is passed in (set it with ``spark.executorEnv.<name>``); the token
itself never appears in a plan, a closure or a log. Every request has a timeout
and is tried again after a failure or a server error; one that keeps failing is
recorded as a missing response (status null), which ends paging for that day.

:func:`replay_responses` pages through recorded exchanges in the same way, to see
what an extraction would have fetched under other timeouts or retries.
"""

from __future__ import annotations

import importlib
import itertools
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_DDL = "store_id bigint, sale_date string, page int, status int, body string, attempts int"
TOKEN_ENV = "SALES_API_TOKEN"
TIMEOUT, ATTEMPTS, PAUSE = 30.0, 3, 0.5  # seconds, tries of one page, seconds before the second try

Fetcher = Callable[[str, int, str, int, str, float], tuple]


def http_fetch(base_url: str, store_id: int, sale_date: str, page: int, token: str,
               timeout: float) -> tuple[int | None, str | None]:
    """GET ``<base_url>/sales?date=&page=`` with the token as ``Authorization``; ``(status, body)``."""
    query = urllib.parse.urlencode({"date": sale_date, "page": page, "store": store_id})
    req = urllib.request.Request(f"{base_url.rstrip('/')}/sales?{query}", headers={"Authorization": token})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace") if e.fp else None
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def ends_paging(status: int | None, body: str | None) -> bool:
    """The stop rule: no response, a non-200 status, no or invalid JSON, or an empty/false value."""
    if status != 200 or body is None:
        return True
    try:
        return not json.loads(body)
    except ValueError:
        return True


def worth_another_try(status: int | None) -> bool:
    """No response, too many requests or an error of the server."""
    return status is None or status == 429 or status >= 500


def page_through(store_id: int, sale_date: str, get: Callable[[int], tuple], attempts: int, pause: float) -> Iterator[tuple]:
    """A day's responses, page by page up to the one that ends paging; ``get(page)`` gives status and body."""
    for page in itertools.count(1):
        for attempt in range(1, attempts + 1):
            status, body = get(page)
            if attempt == attempts or not worth_another_try(status):
                break
            time.sleep(pause * 2 ** (attempt - 1))
        yield store_id, sale_date, page, status, body, attempt
        if ends_paging(status, body):
            return


def response_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int32()))],
        ["store_id", "sale_date", "page", "status", "body", "attempts"])


def _resolve(fetcher: str | None) -> Fetcher:
    if not fetcher:
        return http_fetch
    module, _, name = fetcher.partition(":")
    return getattr(importlib.import_module(module), name)


def fetch_responses(requests: DataFrame, base_url: str, token_env: str = TOKEN_ENV, timeout: float = TIMEOUT,
                    fetcher: str | None = None, tasks: int | None = None, attempts: int = ATTEMPTS, pause: float = PAUSE) -> DataFrame:
    """Responses of the live service for every request, fetched on the executors.

    ``fetcher`` optionally names a ``module:function`` with the signature of
    :func:`http_fetch`, for services reached another way.
    """
    spark = requests.sparkSession
    parts = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    env_name = token_env

    def fetch(batches):
        token = os.environ.get(env_name)
        if not token:
            raise RuntimeError(f"service token variable {env_name} is not set on the executor")
        get = _resolve(fetcher)
        for batch in batches:
            for store_id, sale_date in zip(*(batch.column(c).to_pylist() for c in ("store_id", "sale_date"))):
                ask = lambda page: get(base_url, store_id, sale_date, page, token, timeout)
                for row in page_through(store_id, sale_date, ask, attempts, pause):
                    yield response_rows([row])

    return requests.select("store_id", "sale_date").repartition(parts).mapInArrow(fetch, RESPONSE_DDL)


def replay_responses(exchanges: DataFrame, timeout: float = TIMEOUT, attempts: int = ATTEMPTS) -> DataFrame:
    """The responses that paging through recorded exchanges gives, each day's in one task.

    ``exchanges``: ``store_id, sale_date, base_url, url, status, body, latency_ms, failure``,
    one row per URL. An exchange that failed, took longer than ``timeout`` or wasn't recorded
    is a missing response, at every attempt.
    """
    days = exchanges.groupBy("store_id", "sale_date", "base_url").agg(
        F.collect_list(F.struct("url", "status", "body", "latency_ms", "failure")).alias("recorded"))

    def replay(batches):
        for batch in batches:
            for day in batch.to_pylist():
                recorded = {r["url"]: r for r in day["recorded"]}

                def ask(page):
                    found = recorded.get(f"{day['base_url']}/sales?date={day['sale_date']}&page={page}")
                    if found is None or found["failure"] is not None or found["latency_ms"] > 1000 * timeout:
                        return None, None
                    return found["status"], found["body"]

                yield response_rows([*page_through(day["store_id"], day["sale_date"], ask, attempts, 0)])

    return days.mapInArrow(replay, RESPONSE_DDL)


def live_extract(spark: SparkSession, requests: DataFrame, base_url: str, raw_root: str,
                 token_env: str = TOKEN_ENV, timeout: float = TIMEOUT, fetcher: str | None = None) -> DataFrame:
    """Fetch every request once, keep the responses, then run the raw extraction over them."""
    from quarry.plans.sales import extract_sales
    from quarry.session import apply_runtime_settings, work_dir

    token = os.environ.get(token_env)
    if not token:
        raise ValueError(f"missing service token: set {token_env}")
    apply_runtime_settings(spark)
    path = f"{work_dir(spark, 'fetch')}/responses"
    fetch_responses(requests, base_url, token_env, timeout, fetcher).write.parquet(path)
    return extract_sales(spark, spark.read.parquet(path), raw_root, token, requests)
