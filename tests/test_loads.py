"""Master CSV upsert, load report and product loads against plain-Python statements."""

import json
import re

import reference_rules as R
from listwise.plans import files, master_load


def dec(v):
    """A spreadsheet number as text: no '.0' at the end, no single leading zero; nothing for a blank."""
    number = re.fullmatch(r"\s*(.*?)\s*(?:\.0\s*)?", v or "", re.S)[1]
    return None if number in ("", "nan", "None") else re.sub(r"^0(?=.)", "", number, flags=re.S)


UPDATED = ("business_name", "business_category", "ratings", "primary_phone", "email", "address", "city", "state")


def test_master_upsert_and_report(spark, sf001):
    rows = sorted(R.read_rows(sf001, "master_feed"), key=lambda r: (r["file_name"], r["line_no"]))
    table = {}
    for r in rows:
        gid = r["global_business_id"]
        if not gid:
            continue
        v = dict(r)
        for c in ("ratings", "pincode", "primary_phone", "secondary_phone", "other_phones", "virtual_phone", "whatsapp_phone"):
            v[c] = dec(v[c])
        v["state"] = v["state"] or "Unknown"
        v["country"] = v["country"] or "India"
        if gid in table:
            for c in UPDATED:
                table[gid][c] = v[c]
        else:
            table[gid] = v
    got = {r["global_business_id"]: r.asDict() for r in master_load.master_csv_upsert(spark, sf001).collect()}
    assert got.keys() == table.keys()
    for gid, v in table.items():
        for c in master_load.MASTER_COLUMNS:
            assert got[gid][c] == v[c], (gid, c)
    sent = [r for r in rows if r["global_business_id"]]
    seen, matched, unmatched = set(), 0, 0
    for r in sent:
        if r["city"]:
            k = r["city"].lower().strip()
            matched, unmatched = (matched + 1, unmatched) if k in seen else (matched, unmatched + 1)
            seen.add(k)
    rep = master_load.master_load_report(spark, sf001).collect()[0]
    assert (rep["total_processed"], rep["inserted"]) == (len(rows), len(sent))
    assert rep["missing_phone"] == sum(1 for r in sent if dec(r["primary_phone"]) is None)
    assert (rep["city_matched"], rep["city_unmatched"]) == (matched, unmatched)
    assert rep["unique_cities"] == len({r["city"] for r in sent if r["city"]})


def test_late_rows_count_for_the_load_duration(spark):
    """One file loads for 30 hours, the rows of another all come two days after its upload."""
    feed = spark.sql("""SELECT file_id, TIMESTAMP'2024-01-01 00:00:00' AS uploaded_at,
        TIMESTAMP'2024-01-01 00:00:00' + make_dt_interval(0, hours) AS loaded_at
        FROM VALUES ('long', 0), ('long', 30), ('late', 48), ('late', 50) AS t(file_id, hours)""")
    rows = files.run_metrics(feed, spark.sql("SELECT 'ERROR' AS status")).where("le IS NOT NULL AND le != '+Inf'").collect()
    counts = {float(r["le"]) / 3600: r["value"] for r in rows}
    assert (counts[1], counts[3], counts[24], counts[72]) == (0, 1, 1, 2)
