"""What jobs leave behind: tables that a second run extends or leaves as they are, and files for other programs."""

import csv
from pathlib import Path

import pytest

from listwise.operators.writes import stored_table
from listwise.plans import files, items, master_load, quality_reports, raw_reports
from listwise.sources.tables import read_table


def rows_of(df):
    return sorted(map(repr, df.collect()))


def csv_rows(folder):
    found = []
    for path in sorted(Path(folder).glob("*.csv")):
        with open(path, newline="") as file:
            found += list(csv.DictReader(file))
    return found


def test_master_table_grows_by_new_businesses_only(spark, sf001, tmp_path):
    feed, store = read_table(spark, sf001, "master_feed"), str(tmp_path)
    earlier = feed.where("crc32(cast(global_business_id as binary)) % 2 = 0")
    part = rows_of(master_load.load_master(earlier, store))
    whole = rows_of(master_load.load_master(feed, store))
    assert set(part) < set(whole) and whole == rows_of(master_load.master_upsert(feed))
    assert rows_of(master_load.load_master(feed, store)) == whole
    assert spark.read.parquet(f"{store}/reports").count() == 3


def test_dispatched_files_are_pending(spark, sf001):
    registry = read_table(spark, sf001, "load_registry")
    plan = files.dispatch_plan(read_table(spark, sf001, "drive_files"), registry)
    sent = {r["file_id"]: r["file_hash"] for r in plan.where("action = 'dispatch'").collect()}
    before = {r["file_id"]: r.asDict() for r in registry.collect()}
    after = {r["file_id"]: r.asDict() for r in files.registry_after_dispatch(registry, plan).collect()}
    assert sent and set(after) == set(before) | set(sent)
    for file_id, row in after.items():
        if file_id in sent:
            assert (row["status"], row["file_hash"]) == ("PENDING", sent[file_id])
        else:
            assert row == before[file_id]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejects_are_apart(spark, request, tmp_path, folder):
    records = raw_reports.record_contract(read_table(spark, request.getfixturevalue(folder), "feed_listings"))
    assert rows_of(raw_reports.split_records(records, f"{tmp_path}/records")) == rows_of(records)
    rejects = spark.read.parquet(f"{tmp_path}/records/accepted=false")
    assert rejects.count() == records.where("NOT accepted").count() > 0


def test_audit_writes_both_reports(spark, tmp_path):
    # Made-up businesses: one twice, one in two cities.
    columns = ["raw_id", "name", "phone_number", "city", "category"]
    master = spark.createDataFrame([(1, "A", "1", "x", "c"), (2, "A", "1", "x", "c"), (3, "B", "2", "x", "c"), (4, "B", "2", "y", "c")], columns)
    quality_reports.write_audit_reports(master, str(tmp_path))
    assert [r["ids"] for r in spark.read.parquet(f"{tmp_path}/duplicate_audit").collect()] == ["1,2"]
    assert [r["cities"] for r in spark.read.parquet(f"{tmp_path}/multi_city_businesses").collect()] == ["x | y"]


def test_nothing_stored_yet(spark, tmp_path):
    assert stored_table(spark, f"{tmp_path}/none") is None
