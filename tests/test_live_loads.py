"""Streamed file loads and the dashboard that follows them. All file contents are made up for the tests."""

import csv
import hashlib
import io
import math
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from listwise.sources.tables import read_states, table_stream
from listwise.streaming import dashboard, feeds, uploads


def expected_registry(files):
    found = set()
    for f in files:
        status, count = "PROCESSED", 0
        try:
            header, *records = [r for r in csv.reader(io.StringIO(bytes(f["content"]).decode("utf-8-sig"), newline="")) if r] or [[]]
            count = len(records)
            if any(len(r) > len(header) for r in records):
                status, count = "ERROR", 0
        except UnicodeDecodeError:
            status = "ERROR"
        stamp = f["uploaded_at"].astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        found.add((f["upload_id"], f["file_name"], status, count, hashlib.md5(f"{f['upload_id']}:{stamp}".encode()).hexdigest()))
    return found


def test_registry_of_all_files(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = uploads.upload_load_registry(spark, folder).collect()
        assert {tuple(r)[:5] for r in rows} == expected_registry(spark.read.parquet(f"{folder}/csv_files.parquet").collect())
        assert all((r["status"] == "ERROR") == bool(r["error_message"]) for r in rows)


def test_a_bad_file_stops_no_other_and_nothing_loads_twice(spark, tmp_path):
    contents = {1: b"a,b\r\n1,2\r\n\r\n\"x\ny\",\r\n", 2: b"a\n1,2\n", 3: b"\xff\xfe", 4: b"", 5: b"a\n"}
    table = f"{tmp_path}/csv_files.parquet"

    def arrive(ids):
        spark.createDataFrame([(i, f"f{i}.csv", datetime(2025, 1, i), bytearray(contents[i])) for i in ids],
                              "upload_id long, file_name string, uploaded_at timestamp, content binary").coalesce(1).write.mode("append").parquet(table)
        uploads.load_uploads(table_stream(spark, str(tmp_path), "csv_files", max_files=1), f"{tmp_path}/store")

    for ids in ([1, 2], [3, 4, 1], [5], []):
        arrive(ids)
    stored = lambda t, *columns: sorted(map(tuple, uploads.stored(spark, f"{tmp_path}/store", t).select(*columns).collect()))
    assert stored("registry", "upload_id", "status", "last_processed_row") == [
        (1, "PROCESSED", 2), (2, "ERROR", 0), (3, "ERROR", 0), (4, "PROCESSED", 0), (5, "PROCESSED", 0)]
    assert stored("records", "upload_id", "record_no", "fields") == [(1, 1, ["1", "2"]), (1, 2, ["x\ny", ""])]
    assert stored("dead_letters", "file_name", "error") == [("f2.csv", "record 1 has 2 fields, the header 1"), ("f3.csv", "not valid UTF-8 at byte 0")]


def expected_log(rows, every):
    files = {}
    for r in sorted(rows, key=lambda r: r["raw_id"]):
        files.setdefault(r["file_id"], []).append(r)
    files = list(files.values())
    log = []
    for no in range(1, math.ceil(len(files) / every) + 1):
        loaded = [r for f in files[:no * every] for r in f]
        count = lambda c: len({r[c] for r in loaded if r[c] is not None})
        log.append((no, min(no * every, len(files)), len(loaded), count("state"), count("category")))
    return log


def test_refresh_log(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(f"{folder}/feed_listings.parquet").select("file_id", "raw_id", "state", "category").collect()
        assert sorted(map(tuple, dashboard.dashboard_refresh_log(spark, folder).collect())) == expected_log(rows, 50)


def test_refreshes_are_due_after_files_or_time_and_survive_restarts(spark, tmp_path):
    store = str(tmp_path)
    dashboard.open_store(spark, store)
    batch = lambda files, first: spark.createDataFrame([(f"f{i}", "s", None, first + i) for i in files], "file_id string, state string, category string, raw_id long")
    summary = lambda: dict(dashboard.stored_summary(spark, store).groupBy("state").agg(F.sum("total")).collect())
    assert not dashboard.refresh(spark, store, now=0.0)
    for batch_id, (files, now, due) in enumerate([(range(3), 1000.0, True), (range(10), 1100.0, False), (range(60), 1200.0, True), (range(2), 1300.0, False),
                                                  (range(2), 1500.0, True)]):
        before = summary()
        dashboard.add_counts(batch(files, batch_id * 1000), batch_id, store)
        assert dashboard.refresh(spark, store, now=now) == due
        assert (summary() != before) == due
    assert summary() == {"s": 77}
    log = dashboard.refresh_log(dashboard.stored_counts(spark, store)).collect()
    assert sorted(map(tuple, log)) == [(1, 50, 67, 1, 0), (2, 60, 77, 1, 0)]


def test_ingest_keeps_the_summary_and_reports_bad_files(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/feed_listings.parquet").where("raw_id % 5 = 0")
    bad = feed.limit(1).withColumns({"raw_id": F.lit(None).cast("long"), "file_id": F.lit("broken")})
    for part in (feed.where("raw_id < 6000"), feed.where("raw_id >= 6000").union(bad)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_listings.parquet")
        feeds.run_ingest(table_stream(spark, str(tmp_path), "feed_listings", max_files=1), read_states(spark, sf001), f"{tmp_path}/tiers")
    raw = Counter(tuple(r) for r in spark.read.parquet(f"{tmp_path}/tiers/raw").select("state", "category").collect())
    assert {(r["state"], r["category"]): r["total"] for r in dashboard.stored_summary(spark, f"{tmp_path}/tiers").collect()} == raw
    statuses = dict(spark.read.parquet(f"{tmp_path}/tiers/registry").select("file_id", "status").distinct().collect())
    assert statuses.pop("broken") == "ERROR" and set(statuses.values()) == {"PROCESSED"}
    assert spark.read.parquet(f"{tmp_path}/tiers/dlq").select("file_id").collect() == [("broken",)]
