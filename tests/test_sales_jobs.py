"""Extraction, staging, backfill and streaming of sales pages on small service tables.

All client names, products and response bodies below are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from quarry.plans import sales
from quarry.sources import raw_zone, sales_service, storage, zones

TOKEN = "test-token"  # made-up credential for the tests
DDL = "store_id bigint, sale_date string, page int, status int, body string"

BASIC = [{"client": "Marek Vydra", "purchase_date": "2022-08-09", "product": "Desk lamp", "price": 640},
         {"client": "Odile Ferrand", "purchase_date": "2022-08-08", "product": "Oak shelf", "price": 71}]


def service(spark, rows):
    return spark.createDataFrame(rows, DDL)


def page(records, indent=None):
    return json.dumps(records, indent=indent)


def day_folder(spark, root, zone, store, day):
    """The folder that readers are sent to for this day."""
    days = spark.createDataFrame([(store, day)], raw_zone.DAY_DDL)
    return raw_zone.day_folders(spark, root, zone, days).first()["folder"]


def day_files(spark, root, zone, store, day):
    return sorted(os.path.basename(p) for p in storage.list_files(day_folder(spark, root, zone, store, day)))


def test_extract_rejects_missing_token_before_writing(spark, scratch_dir):
    resp = service(spark, [(1, "2022-08-09", 1, 200, page(BASIC))])
    for token in (None, ""):
        with pytest.raises(ValueError):
            sales.extract_sales(spark, resp, scratch_dir, token)
    with pytest.raises(ValueError):
        sales.extract_sales(spark, resp, "", TOKEN)
    assert storage.list_files(scratch_dir, recursive=True) == []


def test_extract_rejects_missing_date(spark, scratch_dir):
    resp = service(spark, [(1, "2022-08-09", 1, 200, page(BASIC))])
    requests = spark.createDataFrame([(1, None)], "store_id bigint, sale_date string")
    with pytest.raises(ValueError):
        sales.extract_sales(spark, resp, scratch_dir, TOKEN, requests)


def test_extract_pages_until_empty_and_replaces_day(spark, scratch_dir):
    old = zones.day_dir(scratch_dir, zones.RAW, 1, "2022-08-09")
    storage.write_text(f"{old}/earlier_run.json", "[]")
    untouched = zones.day_dir(scratch_dir, zones.RAW, 9, "2022-01-01")
    storage.write_text(f"{untouched}/keep.json", "[]")
    resp = service(spark, [
        (1, "2022-08-09", 1, 200, page([BASIC[0]])),
        (1, "2022-08-09", 2, 200, page([BASIC[1]], indent=2)),
        (1, "2022-08-09", 3, 200, page([{"client": "Ruta Salna", "purchase_date": "2022-08-09",
                                          "product": "Tea tin", "price": 18}])),
        (1, "2022-08-09", 4, 200, "[]"),
        (1, "2022-08-09", 5, 200, page(BASIC)),  # served after the end: never requested
    ])
    out = {r["sale_date"]: r for r in sales.extract_sales(spark, resp, scratch_dir, TOKEN).collect()}
    row = out["2022-08-09"]
    assert row["pages_saved"] == 3 and row["success"]
    assert row["message"] == f"Data saved to {row['output_path']}"
    assert day_files(spark, scratch_dir, zones.RAW, 1, "2022-08-09") == [
        "sales_2022-08-09_1.json", "sales_2022-08-09_2.json", "sales_2022-08-09_3.json"]
    assert row["output_path"] == day_folder(spark, scratch_dir, zones.RAW, 1, "2022-08-09")
    content = storage.read_bytes(f"{row['output_path']}/sales_2022-08-09_2.json").decode()
    assert json.loads(content) == [BASIC[1]]
    assert storage.exists(f"{untouched}/keep.json")


def test_extract_keeps_good_pages_before_an_error_and_reports_empty_days(spark, scratch_dir):
    resp = service(spark, [
        (1, "2022-08-09", 1, 200, page(BASIC)),
        (1, "2022-08-09", 2, 500, "backend is down"),
        (1, "2022-08-10", 1, 200, "[]"),
        (2, "2022-08-09", 1, 200, '{"wrapped": []}'),
        (2, "2022-08-09", 2, 200, "0"),
    ])
    out = {(r["store_id"], r["sale_date"]): r for r in sales.extract_sales(spark, resp, scratch_dir, TOKEN).collect()}
    assert out[(1, "2022-08-09")]["pages_saved"] == 1
    assert out[(1, "2022-08-10")]["pages_saved"] == 0
    assert out[(1, "2022-08-10")]["message"] == "No data found"
    assert out[(2, "2022-08-09")]["pages_saved"] == 1  # a JSON object is saved as it is
    assert out[(2, "2022-08-10")]["pages_saved"] == 0  # no response at all
    assert day_files(spark, scratch_dir, zones.RAW, 1, "2022-08-10") == []


@pytest.mark.parametrize("body,status,reason", [
    (None, 200, "bad_json"), ('[{"client": "', 200, "bad_json"), ("null", 200, "empty"), ("{}", 200, "empty"),
    ('""', 200, "empty"), ("false", 200, "empty"), ("0", 200, "empty"), ("[]", 200, "empty"),
    ('{"message": "nothing here"}', 404, "status_404"), (None, 503, "status_503"),
])
def test_stop_reasons(spark, body, status, reason):
    from quarry.sources.sales_service import paginated_scan_of
    resp = service(spark, [(1, "d", 1, 200, page(BASIC)), (1, "d", 2, status, body)])
    got = {r["page"]: r["stop_reason"] for r in paginated_scan_of(resp).collect()}
    assert got == {1: None, 2: reason}


def test_missing_page_stops_with_no_response(spark):
    from quarry.sources.sales_service import page_stop_report_of
    resp = service(spark, [(1, "d", 1, 200, page(BASIC)), (1, "d", 3, 200, page(BASIC)), (1, "d", 4, 200, "[]")])
    row = page_stop_report_of(resp).collect()[0]
    assert (row["pages_saved"], row["stop_reason"], row["unfetched_pages"], row["suspect"]) == (
        1, "no_response", 2, True)


def stage_zone(spark, root, rows):
    resp = service(spark, rows)
    sales.extract_sales(spark, resp, root, TOKEN)
    return sales.stage_sales(spark, root, root)


@pytest.mark.parametrize("bad,reason", [
    ({"client": "A", "purchase_date": "d", "product": "p", "price": 1.5}, "type_price"),
    ({"client": "A", "purchase_date": "d", "product": "p", "price": 1.0}, "type_price"),
    ({"client": "A", "purchase_date": "d", "product": "p", "price": "1"}, "type_price"),
    ({"client": "A", "purchase_date": "d", "product": "p", "price": 2147483648}, "range_price"),
    ({"client": 7, "purchase_date": "d", "product": "p", "price": 1}, "type_client"),
    ({"client": None, "purchase_date": "d", "product": "p", "price": 1}, "null_client"),
    ({"purchase_date": "d", "product": "p", "price": 1}, "missing_client"),
    ({"client": "A", "purchase_date": "d", "price": 1}, "missing_product"),
    ("text", "not_object"),
])
def test_invalid_element_fails_the_day_and_keeps_old_files(spark, scratch_dir, bad, reason):
    stage_zone(spark, scratch_dir, [(1, "2022-08-09", 1, 200, page(BASIC))])
    before = day_files(spark, scratch_dir, zones.STG, 1, "2022-08-09")
    summary = stage_zone(spark, scratch_dir, [(1, "2022-08-09", 1, 200, page(BASIC + [bad]))]).collect()
    assert [(r["success"], r["files_converted"], r["staged_records"]) for r in summary] == [(False, 0, 0)]
    assert day_files(spark, scratch_dir, zones.STG, 1, "2022-08-09") == before
    quarantine = spark.read.parquet(f"{scratch_dir}/_quarantine/*").collect()
    assert [(r["page"], r["position"], r["reason"]) for r in quarantine] == [(1, 3, reason)]


def test_stage_reads_only_json_names_and_replaces_old_output(spark, scratch_dir):
    day = zones.day_dir(scratch_dir, zones.RAW, 1, "2022-08-09")
    storage.write_text(f"{day}/sales_2022-08-09_1.json", page(BASIC))
    storage.write_text(f"{day}/readme.txt", "not data")
    storage.write_text(f"{day}/data.csv", "a,b")
    storage.write_text(f"{day}/upper.JSON", "[1]")
    storage.write_text(f"{zones.day_dir(scratch_dir, zones.STG, 1, '2022-08-09')}/earlier_run.avro", "x")
    days = spark.createDataFrame([(1, "2022-08-09")], "store_id bigint, sale_date string")
    summary = sales.stage_sales(spark, scratch_dir, scratch_dir, days).collect()
    assert summary[0]["files_converted"] == 1
    assert day_files(spark, scratch_dir, zones.STG, 1, "2022-08-09") == ["sales_2022-08-09_1.avro"]


def test_stage_day_without_pages_succeeds_empty(spark, scratch_dir):
    storage.write_text(f"{zones.day_dir(scratch_dir, zones.STG, 1, '2022-08-09')}/earlier_run.avro", "x")
    sales.extract_sales(spark, service(spark, [(1, "2022-08-09", 1, 200, "[]")]), scratch_dir, TOKEN)
    days = spark.createDataFrame([(1, "2022-08-09")], "store_id bigint, sale_date string")
    summary = sales.stage_sales(spark, scratch_dir, scratch_dir, days).collect()
    assert [(r["success"], r["files_converted"], r["staged_records"]) for r in summary] == [(True, 0, 0)]
    assert day_files(spark, scratch_dir, zones.STG, 1, "2022-08-09") == []


def test_stage_rejects_missing_and_overlapping_roots(spark, scratch_dir):
    with pytest.raises(ValueError):
        sales.stage_sales(spark, None, scratch_dir)
    with pytest.raises(ValueError):
        sales.stage_sales(spark, scratch_dir, "")
    with pytest.raises(ValueError):
        sales.stage_sales(spark, scratch_dir, f"{scratch_dir}/inner")


def test_rerun_changes_nothing(spark, scratch_dir):
    rows = [(1, "2022-08-09", 1, 200, page(BASIC)), (1, "2022-08-09", 2, 200, page(BASIC)),
            (2, "2022-08-10", 1, 200, page(BASIC))]
    first = sorted(map(tuple, sales.daily_run(spark, service(spark, rows), scratch_dir, TOKEN).collect()))
    contents = lambda: {(store, zone, os.path.basename(p)): storage.read_bytes(p) for store in (1, 2) for zone in (zones.RAW, zones.STG)
                        for day in ("2022-08-09", "2022-08-10") for p in storage.list_files(day_folder(spark, scratch_dir, zone, store, day))}
    files1 = contents()
    second = sorted(map(tuple, sales.daily_run(spark, service(spark, rows), scratch_dir, TOKEN).collect()))
    assert first == second and len(files1) == 6 and files1 == contents()
    assert first == [(1, "2022-08-09", 2, True, 2, 4), (1, "2022-08-10", 0, True, 0, 0),
                     (2, "2022-08-09", 0, True, 0, 0), (2, "2022-08-10", 1, True, 1, 2)]


def test_response_is_parsed_once_for_all_rules(spark):
    """Telling text after the first value takes two readings of a body; the rules take no more."""
    judged = sales_service.classify_responses(service(spark, [(1, "2022-08-09", 1, 200, page(BASIC))]).repartition(2))
    assert judged._jdf.queryExecution().executedPlan().toString().count("parseJson(") == 2


def test_backfill_resumes_after_interruption(spark, scratch_dir):
    rows = [(1, f"2022-08-{d:02d}", 1, 200, page(BASIC)) for d in range(1, 6)]
    resp = service(spark, rows)

    def stop_after_first(chunk):
        if chunk == 0:
            raise KeyboardInterrupt("stopped")

    with pytest.raises(KeyboardInterrupt):
        sales.backfill(spark, resp, scratch_dir, TOKEN, days_per_chunk=2, after_chunk=stop_after_first)
    assert spark.read.parquet(f"{scratch_dir}/_backfill/backfill/done").count() == 2
    done = sales.backfill(spark, resp, scratch_dir, TOKEN, days_per_chunk=2)
    assert sorted((r["sale_date"], r["staged_records"]) for r in done.collect()) == [
        (f"2022-08-{d:02d}", 2) for d in range(1, 6)]
    reference = sales.daily_run(spark, resp, f"{scratch_dir}-reference", TOKEN)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, reference.collect()))


def test_streaming_staging_equals_batch_across_restart(spark, scratch_dir, tmp_path):
    from quarry.streaming.sales import close_days, start_sales_staging_stream
    rows = [(1, "2022-08-09", 1, 200, page(BASIC)), (1, "2022-08-09", 2, 200, page(BASIC)),
            (1, "2022-08-09", 3, 200, "[]"), (1, "2022-08-10", 1, 200, page(BASIC)),
            (1, "2022-08-10", 2, 500, "backend is down"), (2, "2022-08-09", 1, 200, page(BASIC + ["x"])),
            (1, "2022-08-09", 2, 200, page(BASIC)),  # a repeated response row
            (3, "2022-08-11", 1, 200, page(BASIC))]  # its last page never comes
    ddl = DDL + ", served_at timestamp_ntz"
    source = str(tmp_path / "source")
    zone = str(tmp_path / "zone")
    checkpoint = str(tmp_path / "checkpoint")
    # Arrival order differs from page order; the day of store 1 completes only in the second part.
    parts = [[rows[1], rows[5]], [rows[0], rows[3], rows[4]], [rows[2], rows[6], rows[7]]]
    for i, part in enumerate(parts):
        spark.createDataFrame([r + (None,) for r in part], ddl).coalesce(1).write.parquet(f"{source}/part{i}")
        query = start_sales_staging_stream(spark, f"{source}/*", zone, checkpoint, TOKEN,
                                           trigger={"availableNow": True})
        query.awaitTermination()
        # Two pages of the first day are there after the second part, but not its end.
        seen = {(r["store_id"], r["sale_date"]) for r in sales.read_staged(spark, zone).collect()}
        assert seen == [set(), {(1, "2022-08-10")}, {(1, "2022-08-09"), (1, "2022-08-10")}][i]
    close_days(spark, zone, before="2022-08-11")
    assert sales.read_staged(spark, zone).filter("store_id = 3").count() == 0
    close_days(spark, zone)
    close_days(spark, zone)
    streamed = sorted(map(tuple, sales.staged_rows(sales.read_staged(spark, zone)).collect()))
    batch_zone = str(tmp_path / "batch")
    sales.extract_sales(spark, service(spark, rows), batch_zone, TOKEN)
    sales.stage_sales(spark, batch_zone, batch_zone)
    batch = sorted(map(tuple, sales.staged_rows(sales.read_staged(spark, batch_zone)).collect()))
    assert streamed == batch and len(batch) == 8


def test_raw_read_keeps_positions_and_drops_wrong_types(spark, scratch_dir):
    day = zones.day_dir(scratch_dir, zones.RAW, 1, "2022-08-09")
    storage.write_text(f"{day}/sales_2022-08-09_1.json",
                       '[{"client": "A", "purchase_date": "d", "product": "p", "price": 1.0, "x": 1}, 5]')
    storage.write_text(f"{day}/sales_2022-08-09_2.json", '{"a": 1}')
    got = sorted(map(tuple, raw_zone.raw_sales_read_of(raw_zone.read_raw_files(spark, scratch_dir)).collect()))
    assert got == [(1, "2022-08-09", "sales_2022-08-09_1.json", 1, "A", "d", "p", None),
                   (1, "2022-08-09", "sales_2022-08-09_1.json", 2, None, None, None, None),
                   (1, "2022-08-09", "sales_2022-08-09_2.json", 0, None, None, None, None)]


def test_extract_can_fail_on_error_pages_before_writing(spark, scratch_dir):
    resp = service(spark, [(1, "2022-08-09", 1, 200, page(BASIC)), (1, "2022-08-09", 2, 503, None)])
    with pytest.raises(RuntimeError, match="status_503"):
        sales.extract_sales(spark, resp, scratch_dir, TOKEN, on_error="fail")
    assert storage.list_files(scratch_dir, recursive=True) == []


def test_page_sink_writes_only_page_files(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "2022-08-09", 1, page(BASIC)), (1, "2022-08-09", 2, '{"a": [1]}'),
                                   (3, "2022-08-10", 1, page(BASIC, indent=4))],
                                  "store_id bigint, sale_date string, page int, payload string")
    got = sorted(map(tuple, sales.json_page_sink(spark, pages, scratch_dir).collect()))
    assert got == [(1, "2022-08-09", "sales_2022-08-09_1.json", 2), (1, "2022-08-09", "sales_2022-08-09_2.json", None),
                   (3, "2022-08-10", "sales_2022-08-10_1.json", 2)]
    for store, day, pages in ((1, "2022-08-09", 2), (3, "2022-08-10", 1)):
        folder = day_folder(spark, scratch_dir, zones.RAW, store, day)
        assert storage.list_files(f"{scratch_dir}/store_{store}", recursive=True) == [f"{folder}/sales_{day}_{n}.json" for n in range(1, pages + 1)]


def test_live_fetch_pages_until_the_stop(spark, scratch_dir, monkeypatch):
    from quarry.sources.live_sales import fetch_responses
    # Executors see variables set as spark.executorEnv.*, which the context keeps in `environment`.
    monkeypatch.setitem(spark.sparkContext.environment, "SALES_API_TOKEN", TOKEN)
    requests = spark.createDataFrame([(1, "2022-08-09"), (2, "2022-08-09")], "store_id bigint, sale_date string")
    got = fetch_responses(requests, "http://service.invalid", fetcher="tests.fake_service:fetch").collect()
    assert sorted((r["store_id"], r["page"], r["status"]) for r in got) == [
        (1, 1, 200), (1, 2, 200), (1, 3, 200), (2, 1, 503)]
