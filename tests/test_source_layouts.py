"""Files of directory and product sources. The file contents written here are made up for the tests."""

import ast
import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import datetime

from listwise.sources import catalogue

MISSING = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}


def expected_tables(files, columns):
    """Each layout's stored rows, file by file and record by record."""
    layouts, tables, loose = defaultdict(list), defaultdict(dict), defaultdict(list)
    for c in sorted(columns, key=lambda c: c["column_no"]):
        layouts[c["layout"]].append(c)
    for f in sorted(files, key=lambda f: (f["uploaded_at"], f["file_id"])):
        try:
            header, *records = [r for r in csv.reader(io.StringIO(bytes(f["content"]).decode("utf-8-sig"), newline="")) if r] or [[]]
        except UnicodeDecodeError:
            continue
        if any(len(r) > len(header) for r in records):
            continue
        header = [h.strip().replace(" ", "_") for h in header]
        for record in records:
            row = {}
            for c in layouts[f["layout"]]:
                at = [i for i, h in enumerate(header) if h == c["header"]][c["nth"] - 1:][:1]
                text = record[at[0]] if at and at[0] < len(record) else None
                text = None if text in MISSING else text
                if text is not None and c["cleaner"] == "json":
                    try:
                        text = json.dumps(ast.literal_eval(text))
                    except (ValueError, SyntaxError):
                        text = None
                elif text is not None and c["cleaner"] == "decimal":
                    text = re.sub("\\.0$", "", text.strip()).strip()
                    text = None if text in ("", "nan", "None") else text[1:] if re.match("0.", text) else text
                row[c["column_name"]] = text
            key = tuple(row[c["column_name"]] for c in layouts[f["layout"]] if c["in_key"])
            if None in key:
                loose[f["layout"]].append(row)
            else:
                old = tables[f["layout"]].setdefault(key, row)
                old.update({c["column_name"]: row[c["column_name"]] for c in layouts[f["layout"]] if not c["in_key"] and not c["keeps_first"]})
    return {layout: [*tables[layout].values(), *loose[layout]] for layout in layouts}, layouts


def expected_listings(tables, layouts):
    number = re.compile("[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]{1,3})?")
    for layout, rows in tables.items():
        names = {c["listing_column"]: c["column_name"] for c in layouts[layout] if c["listing_column"]}
        for row in rows:
            value = lambda c: row.get(names.get(c))
            if (value("business_name") or "").strip():
                floats = [float(x) if (x := (value(c) or "").strip()) and number.fullmatch(x) else None for c in catalogue.LISTING_NUMBERS]
                digits = re.search("[0-9]+", value("review_count") or "")
                yield (layout, value("business_name"), *map(value, catalogue.LISTING_TEXTS), *floats, digits and int(digits[0]),
                       value("listing_url"), value("description"))


def test_all_layouts_load_every_column(spark, sf001, odd):
    for folder in (sf001, odd):
        files, columns = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("source_files", "source_columns"))
        tables, layouts = expected_tables(files, columns)
        store, specs = catalogue.loaded_store(spark, folder)
        found = defaultdict(list)
        for r in catalogue.stored_rows(spark, store).collect():
            found[r["layout"]].append(json.dumps(r["values"], sort_keys=True))
        assert {k: sorted(v) for k, v in found.items()} == {k: sorted(json.dumps(r, sort_keys=True) for r in v) for k, v in tables.items() if v}
        assert Counter(map(tuple, catalogue.listing_rows(catalogue.stored_rows(spark, store), specs).collect())) == Counter(expected_listings(tables, layouts))
    assert len(catalogue.source_table(spark, store, "google_map", specs["google_map"]).columns) == len(layouts["google_map"]) > 50


def test_load_report(spark, sf001):
    report = {r["layout"]: r for r in catalogue.source_catalogue_load(spark, sf001).collect()}
    assert len(report) == 24 and all(r["rows_stored"] <= r["rows_read"] for r in report.values())
    assert report["heyplaces"]["update_key"] == "name,address,city"


def test_updates_lists_and_refused_files(spark, tmp_path):
    columns = [(1, "shop", "Shop_Name", 1, "name", True, False, None, "business_name"), (2, "shop", "Tel", 1, "tel", False, False, "json", "mobile"),
               (3, "shop", "Tel", 2, "fax", False, True, None, None)]
    specs = catalogue.column_specs(spark.createDataFrame(columns, "column_no int, layout string, header string, nth int, column_name string, in_key boolean, "
                                                                  "keeps_first boolean, cleaner string, listing_column string"))
    contents = ["Shop Name,Tel,Tel\nA,\"['1', '2']\",7\nB,['1',5\nnan,3.0,\n", "Tel,Shop Name\n(4),A\n", "Shop Name\nC,1\n", "Shop Name\nD\n"]
    files = [("shop" if i < 3 else "other", i, datetime(2025, 1, 1 + i), bytearray(c.encode())) for i, c in enumerate(contents)]
    catalogue.load_sources(spark.createDataFrame(files, "layout string, file_id long, uploaded_at timestamp, content binary"), specs, str(tmp_path))
    rows = catalogue.source_table(spark, str(tmp_path), "shop", specs["shop"]).collect()
    assert sorted(map(str, map(tuple, rows))) == ["('A', '4', '7')", "('B', None, '5')", "(None, '3.0', None)"]
    assert dict(spark.read.parquet(f"{tmp_path}/refused").select("file_id", "error").collect()) == {
        2: "record 1 has 2 fields, the header 1", 3: "unknown layout"}
