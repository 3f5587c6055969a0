"""Listing files of the drive and of uploads in one load. File contents written here are made up for the tests."""

import csv
import io
from datetime import timedelta

from pyspark.sql import functions as F

from listwise.plans import folder_ingest as ingest
from listwise.plans.file_names import city_and_category


def tables(spark, folder):
    drive, feed, uploads, names = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("drive_files", "feed_listings", "csv_files", "header_names"))
    return drive, feed, uploads.where("form = 'listing'"), names


def expected_rows(drive, feed, uploads, names):
    names = {r["header"]: r for r in names.collect()}
    files, records = [], {}
    for f in drive.collect():
        if not f["trashed"] and f["file_name"].lower().endswith(".csv"):
            files.append((f["file_id"], f["folder_path"], f["folder_name"], f["file_name"], f["modified_at"]))
            records[f["file_id"]] = []
    for r in feed.collect():
        if r["file_id"] in records:
            records[r["file_id"]].append((r["raw_id"], *("" if r[c] is None else r[c] for c in ingest.LISTING_COLUMNS)))
    for f in uploads.collect():
        file_id = str(f["upload_id"])
        files.append((file_id, f["folder_path"], "", f["file_name"], f["uploaded_at"]))
        records[file_id] = []
        try:
            header, *rows = [r for r in csv.reader(io.StringIO(bytes(f["content"]).decode("utf-8-sig"), newline="")) if r] or [[]]
        except UnicodeDecodeError:
            continue
        if all(len(r) <= len(header) for r in rows):
            known = [(names[k]["pos"], at, names[k]["column_name"]) for at, h in enumerate(header) if (k := h.strip().lower()) in names]
            at = {c: min(k for k in known if k[2] == c)[1] for c in {k[2] for k in known}}
            records[file_id] = [(n, *(r[at[c]] if c in at and at[c] < len(r) else "" for c in ingest.LISTING_COLUMNS)) for n, r in enumerate(rows, 1)]
    top = lambda f: f[1].split("/")[0]
    newest = {}
    for f in files:
        newest[top(f)] = max(newest.get(top(f), f[4]), f[4])
    files.sort(key=lambda f: (-newest[top(f)].timestamp(), top(f), -f[4].timestamp(), f[0]))
    return sorted((f[0], *r, *city_and_category([*f[1].split("/"), f[2]], f[3]), order) for order, f in enumerate(files, 1) for r in records[f[0]])


def test_all_files_in_order(spark, sf001, odd):
    for folder in (sf001, odd):
        assert sorted(map(tuple, ingest.smart_folder_ingest(spark, folder).collect())) == expected_rows(*tables(spark, folder))


def test_later_runs_load_what_is_new_or_changed(spark, sf001, tmp_path):
    drive, feed, uploads, names = tables(spark, sf001)
    times = sorted(r[0] for r in drive.select(F.greatest("created_at", "modified_at")).collect())
    middle, store = times[len(times) // 2], str(tmp_path)
    changed = F.greatest("created_at", "modified_at")
    counts = []
    for part, files in ((drive.where(changed <= middle), uploads.where(F.col("uploaded_at") <= middle)), (drive, uploads), (drive, uploads)):
        ingest.ingest_folders(part, feed, files, names, store)
        counts.append(ingest.stored(spark, store, "rows").count())
    assert 0 < counts[0] < counts[1] == counts[2] == ingest.smart_folder_ingest(spark, sf001).count()
    refused = ingest.stored(spark, store, "refused").count()
    assert refused == ingest.stored(spark, store, "files").where("status = 'REFUSED'").count() > 0
    # A changed file replaces its rows.
    last = uploads.orderBy(F.desc("uploaded_at")).limit(1).withColumns(
        {"uploaded_at": F.lit(max(times) + timedelta(days=900)), "content": F.lit("name,city\nTea House,Goa\n").cast("binary")})
    ingest.ingest_folders(drive, feed, last, names, store)
    rows = ingest.stored(spark, store, "rows").join(last.select(F.col("upload_id").cast("string").alias("file_id")), "file_id").collect()
    assert [(r["name"], r["city"], r["state"]) for r in rows] == [("Tea House", "Goa", "")]
