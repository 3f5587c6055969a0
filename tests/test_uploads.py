"""Uploaded CSV files and file names. All file contents here are made up for the tests."""

import pytest

from listwise.plans.file_names import city_and_category
from listwise.sources import uploads


def test_encodings():
    assert uploads.decode_file("नाम,café".encode()) == ("UTF-8", "नाम,café", 0)
    assert uploads.decode_file("﻿a,b".encode()) == ("UTF-8", "a,b", 0)
    assert uploads.decode_file("café,b".encode("latin-1")) == ("ISO-8859-1", "café,b", 0)
    assert uploads.decode_file("a,ü".encode("utf-16")) == ("UTF-16", "a,ü", 0)
    assert uploads.decode_file("नाम".encode() + b"\xff")[::2] == ("UTF-8", 1)


@pytest.mark.parametrize("header, expected", [
    (["Full Address", " Shop name ", "URL"], {"address": 0, "name": 1, "website": 2}),
    (["फ़ोन", "शहर", "x"], {"phone_number": 0, "city": 1}),
    (["Reviews", "Total Reviews", "rating "], {"reviews_count": 0, "reviews_average": 2}),
    (["city", "City", "", "sub category"], {"city": 0, "subcategory": 3})])
def test_headers(header, expected):
    assert uploads.match_headers(header) == expected


def test_item_files(spark, tmp_path):
    good = '﻿pincode,name,ratings,name,odd\r\n380001.5,"Tea ""House""\nnorth", 4.5 ,second,1\r\n\r\n1e3,N/A\r\n"1,200",nan,x\r\n'
    files = [(1, bytearray(good.encode())), (2, bytearray("name\ncafé\n".encode("latin-1"))), (3, bytearray(b"name,city\na,b\na,b,c\n")), (4, bytearray(b""))]
    frame = spark.createDataFrame(files, "upload_id long, content binary")
    uploads.load_item_files(frame, f"{tmp_path}/items", f"{tmp_path}/refused")
    rows = spark.read.parquet(f"{tmp_path}/items").orderBy("record_no").collect()
    assert [(r["upload_id"], r["record_no"], r["name"], r["ratings"], r["pincode"], r["city"]) for r in rows] == [
        (1, 1, 'Tea "House"\nnorth', 4.5, 380002, ""), (1, 2, "", 0.0, 1000, ""), (1, 3, "", 0.0, 0, "")]
    refused = {r["upload_id"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/refused").collect()}
    assert refused == {2: "not valid UTF-8 at byte 8", 3: "record 2 has 3 fields, the header 2"}


def test_each_file_becomes_a_table_of_texts_once(spark, sf001, tmp_path):
    contents = {1: "Full name,Tel.,Tel.,\nA,007,8,x\nB\n", 2: "a\n1,2,3\n", 3: "only,header\n"}
    files = spark.createDataFrame([(i, f"My file {i % 2}.csv", bytearray(c.encode())) for i, c in contents.items()],
                                  "upload_id long, file_name string, content binary")
    for part in (files.where("upload_id < 3"), files, files):
        uploads.load_any_files(part, str(tmp_path))
    first = uploads.uploaded_table(spark, str(tmp_path), "my_file_1_1")
    assert first.columns == ["full_name", "tel", "tel_2", "column_4"]
    assert sorted(map(tuple, first.collect())) == [("A", "007", "8", "x"), ("B", None, None, None)]
    header_only = uploads.uploaded_table(spark, str(tmp_path), "my_file_1_3")
    assert (header_only.columns, header_only.collect()) == (["only", "header"], [])
    rejected = uploads.uploaded_records(spark, str(tmp_path)).where("upload_id = 2").first()
    assert (rejected["record"], rejected["complete"]) == ({"a": "1", "rejected": '["2", "3"]'}, False)
    records = uploads.dynamic_csv_upload(spark, sf001)
    assert records.count() == records.select("upload_id", "record_no").distinct().count() > 0


@pytest.mark.parametrize("folders, name, expected", [
    (["Goa", "Margao - pet shop"], "x.csv", ("Margao", "Pet Shop")),
    (["Anantnag"], "Doctor.csv", ("Anantnag", "Doctor")),
    (["Car Services"], "car_services_rajkot.csv", ("Rajkot", "Car Services")),
    (["Kerala", "Kochi"], "hotels_kochi_kerala.CSV", ("Kochi", "Hotels")),
    (["cleaned_2024", "latest"], "cafe_new_delhi.csv", ("New Delhi", "Cafe")),
    ([], "surat.csv", ("Surat", "General")), ([], "data.csv", ("Unknown", "General"))])
def test_city_and_category(folders, name, expected):
    assert city_and_category(folders, name) == expected
