"""Paging through recorded exchanges against a plain loop over their table."""

from __future__ import annotations

import json

import pytest

from quarry.plans import sales_jobs
from quarry.sources import live_sales, storage
from tests.compare import plan_text


@pytest.mark.parametrize("timeout", [30.0, 0.3])
def test_replayed_pages_equal_a_plain_loop(spark, sf001, timeout):
    table = spark.read.parquet(f"{sf001}/sale_exchanges.parquet").collect()
    answers, want = {r["url"]: r for r in table}, {}
    for base, day in {(r["base_url"], r["sale_date"]) for r in table}:
        page, requests = 1, 0
        while True:
            r = answers.get(f"{base}/sales?date={day}&page={page}")
            failed = r is None or r["failure"] or r["latency_ms"] > 1000 * timeout
            status = None if failed else r["status"]
            requests += 3 if failed or status >= 500 else 1
            try:
                more = status == 200 and bool(json.loads(r["body"]))
            except ValueError:
                more = False
            if not more:
                break
            page += 1
        want[int("".join(c for c in base if c.isdigit())), day] = page - 1, status, requests
    rows = sales_jobs.live_sales_extract(spark, sf001, timeout).collect()
    assert {(r["store_id"], r["sale_date"]): (r["pages_saved"], r["last_status"], r["requests"]) for r in rows} == want
    saved = next(r for r in rows if r["pages_saved"])
    assert len(storage.list_files(saved["output_path"])) == saved["pages_saved"]


def test_a_failing_page_is_tried_again():
    answers = iter([(None, None), (503, "busy"), (200, "[1]"), (200, "[]")])
    rows = list(live_sales.page_through(1, "d", lambda page: next(answers), attempts=3, pause=0))
    assert [(r[2], r[3], r[5]) for r in rows] == [(1, 200, 3), (2, 200, 1)]


def test_the_token_is_not_in_the_plan(spark, monkeypatch):
    monkeypatch.setenv(live_sales.TOKEN_ENV, "made-up-for-this-test")
    requests = spark.createDataFrame([(1, "d")], "store_id long, sale_date string")
    assert "made-up-for-this-test" not in plan_text(live_sales.fetch_responses(requests, "http://service.invalid"), "extended")
