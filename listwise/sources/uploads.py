"""CSV files as users upload them: encodings, headers in any language, and loads into tables.

The files come as rows of a table with their bytes (``csv_files``: upload_id, form, folder_path,
file_name, uploaded_at, content). Each file is decoded and split into records by the worker that
reads its row; everything after that is DataFrame work. Nothing is fetched to the driver.
"""

from __future__ import annotations

import codecs
import csv
import io
import json
import re
import unicodedata
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .tables import read_table

csv.field_size_limit(2 ** 31 - 1)

#: Words for each listing column in English, Hindi, Gujarati, Tamil, Telugu, Kannada and Bengali.
COLUMN_WORDS = {
    "name": "name title नाम નામ பெயர் పేరు ಹೆಸರು নাম",
    "address": "address street पता સરનામું முகவரி చిరునామా ವಿಳಾಸ ঠিকানা",
    "phone_number": "phone mobile telephone contact number फोन मोबाइल ફોન મોબાઇલ தொலைபேசி ఫోన్ ಫೋನ್ ফোন",
    "city": "city town शहर नगर શહેર நகரம் నగరం ನಗರ শহর",
    "state": "state province राज्य રાજ્ય மாநிலம் రాష్ట్రం ರಾಜ್ಯ রাজ্য",
    "category": "category type श्रेणी શ્રેણી வகை వర్గం ವರ್ಗ বিভাগ",
    "subcategory": "sub subcategory category उपश्रेणी પેટાશ્રેણી",
    "website": "website web site url link वेबसाइट વેબસાઇટ இணையதளம்",
    "reviews_count": "reviews review count total समीक्षाएँ સમીક્ષાઓ",
    "reviews_average": "reviews rating ratings average avg stars रेटिंग રેટિંગ",
    "area": "area locality क्षेत्र વિસ્તાર பகுதி",
}
#: Words that say whose column it is, not what it holds.
OWNER_WORDS = {"business", "shop", "store", "company", "full"}


def header_words(text: str) -> set[str]:
    """Lower-case words of a header, without accents and dots below letters."""
    plain = unicodedata.normalize("NFKD", text).casefold()
    return set(re.split(r"[\s_./()-]+", re.sub("[\u0300-\u036f\u093c\u0abc]", "", plain))) - {""}


VOCABULARY = {column: set().union(*map(header_words, words.split())) for column, words in COLUMN_WORDS.items()}


def match_headers(header: list[str]) -> dict[str, int]:
    """For each listing column the position of the header that names it best, if any does.

    A header names a column as well as the share of its words that the column's vocabulary
    has. It goes to the column it names best; of several headers for a column the best counts,
    then the first.
    """
    found: dict[str, tuple[float, int]] = {}
    for at, text in enumerate(header):
        words = header_words(text)
        words = words - OWNER_WORDS or words
        if not words:
            continue
        fits = {column: len(words & known) / len(words) for column, known in VOCABULARY.items()}
        column = max(fits, key=fits.__getitem__)
        if fits[column] >= 0.5 and fits[column] > found.get(column, (0, 0))[0]:
            found[column] = (fits[column], at)
    return {column: at for column, (_, at) in found.items()}


def decode_file(content: bytes) -> tuple[str, str, int]:
    """(encoding, text, bytes that could not be read).

    A byte-order mark decides; then valid UTF-8. Of other files, those with more whole UTF-8
    characters than stray bytes are UTF-8 with damage, the rest is Latin-1.
    """
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        text = content.decode("utf-16", "replace")
        return "UTF-16", text, text.count("�")
    try:
        return "UTF-8", content.decode("utf-8-sig"), 0
    except UnicodeDecodeError:
        text = content.decode("utf-8-sig", "replace")
        bad = text.count("�")
        if sum(c > "\x7f" for c in text) - bad > bad:
            return "UTF-8", text, bad
        return "ISO-8859-1", content.decode("latin-1"), 0


def csv_records(text: str) -> Iterator[list[str]]:
    """Header and records of a file; empty lines are no records."""
    return (row for row in csv.reader(io.StringIO(text, newline="")) if row)


def checked_records(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Header and records of a file in UTF-8; ValueError says why a file can't be read.

    One record with more fields than the header makes the whole file unreadable.
    """
    try:
        records = csv_records(content.decode("utf-8-sig"))
    except UnicodeDecodeError as error:
        raise ValueError(f"not valid UTF-8 at byte {error.start}") from error
    header, rows = next(records, []), []
    for number, record in enumerate(records, 1):
        if len(record) > len(header):
            raise ValueError(f"record {number} has {len(record)} fields, the header {len(header)}")
        rows.append(record)
    return header, rows


def encoding_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file its encoding, the bytes that could not be read, its length and header."""
    def triage(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i, *decode_file(bytes(c))) for i, c in zip(frame["upload_id"], frame["content"])]
            yield pd.DataFrame([(i, kind, bad, len(text), text.split("\n", 1)[0].rstrip("\r")) for i, kind, text, bad in rows],
                               columns=["upload_id", "encoding", "bad_bytes", "chars", "header"])

    return read_table(spark, base_dir, "csv_files").select("upload_id", "content") \
        .mapInPandas(triage, "upload_id long, encoding string, bad_bytes long, chars long, header string")


def csv_header_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing file and column: the header that feeds it, NULL if the file has none."""
    def resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for i, content in zip(frame["upload_id"], frame["content"]):
                header = next(csv_records(decode_file(bytes(content))[1]), [])
                at = match_headers(header)
                rows += [(i, column, header[at[column]] if column in at else None) for column in COLUMN_WORDS]
            yield pd.DataFrame(rows, columns=["upload_id", "column", "header"])

    return read_table(spark, base_dir, "csv_files").where("form = 'listing'").select("upload_id", "content") \
        .mapInPandas(resolve, "upload_id long, column string, header string")


# ---- combined directory listings -------------------------------------------------------------

ITEM_TEXTS = ("category", "city", "name", "area", "address", "phone_no_1", "phone_no_2", "phone_no_3", "virtual_phone_no",
              "whatsapp_no", "source", "sub_category", "state", "country", "email", "reviews", "facebook_url",
              "linkedin_url", "twitter_url", "description")
ITEM_DECIMALS = ("ratings", "latitude", "longitude")
ITEM_INTEGERS = ("avg_spent", "cost_for_two", "pincode")
NO_VALUE = {"NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?")


def item_number(text: str, whole: bool) -> float | int:
    """The decimal number in a field, halves rounded up if it must be whole; 0 if it holds none."""
    text = text.strip()
    if not NUMBER.fullmatch(text):
        return 0
    if not whole:
        value = float(text)
        return value if abs(value) < float("inf") else 0.0
    value = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
    return value if abs(value) < 2 ** 63 else 0


def item_rows(content: bytes) -> list[tuple]:
    """Rows of one file; ValueError says why a file is refused."""
    header, records = checked_records(content)
    at, rows = {name: i for i, name in reversed(list(enumerate(header)))}, []
    for number, record in enumerate(records, 1):
        field = lambda name: record[at[name]] if at.get(name, len(record)) < len(record) else ""
        rows.append((number, *("" if (x := field(c)) in NO_VALUE else x for c in ITEM_TEXTS),
                     *(float(item_number(field(c), False)) for c in ITEM_DECIMALS),
                     *(item_number(field(c), True) for c in ITEM_INTEGERS)))
    return rows


def load_item_files(files: DataFrame, item_table: str, refused_table: str) -> None:
    """Append the rows of combined listing files to one table, refused files with reasons to another."""
    columns = ["upload_id", "reason", "record_no", *ITEM_TEXTS, *ITEM_DECIMALS, *ITEM_INTEGERS]
    schema = ", ".join(["upload_id long, reason string, record_no long", *(f"{c} string" for c in ITEM_TEXTS),
                        *(f"{c} double" for c in ITEM_DECIMALS), *(f"{c} long" for c in ITEM_INTEGERS)])
    empty = ("",) * len(ITEM_TEXTS) + (0.0,) * len(ITEM_DECIMALS) + (0,) * len(ITEM_INTEGERS)

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, content in zip(frame["upload_id"], frame["content"]):
                try:
                    rows = [(i, None, *row) for row in item_rows(bytes(content))]
                except ValueError as error:
                    rows = [(i, str(error), 0, *empty)]
                yield pd.DataFrame(rows, columns=columns)

    folder = run_folder(files.sparkSession, "item-files") + "/parsed"
    files.select("upload_id", "content").mapInPandas(parsed, schema).write.parquet(folder)
    found = files.sparkSession.read.parquet(folder)
    found.where("reason IS NULL").drop("reason").write.mode("append").parquet(item_table)
    found.where("reason IS NOT NULL").select("upload_id", "reason").write.mode("append").parquet(refused_table)


def item_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item table after loading all uploaded files of combined directory listings."""
    folder = run_folder(spark, "item-load")
    load_item_files(read_table(spark, base_dir, "csv_files").where("form = 'item'"), f"{folder}/items", f"{folder}/refused")
    return spark.read.parquet(f"{folder}/items")


# ---- any other file --------------------------------------------------------------------------

def clean_names(header: list[str]) -> list[str]:
    """Column names of letters, digits and '_'; equal ones are numbered, blank ones named by place."""
    names: list[str] = []
    for at, text in enumerate(header, 1):
        name = base = re.sub(r"\W+", "_", text.strip().lower()).strip("_") or f"column_{at}"
        copy = 1
        while name in names:
            copy += 1
            name = f"{base}_{copy}"
        names.append(name)
    return names


ANY_SCHEMAS = {"columns": "upload_id long, table_name string, columns array<string>",
               "tables": "upload_id long, record_no long, record map<string,string>, complete boolean, table_name string"}


def load_any_files(files: DataFrame, store: str) -> None:
    """Load files with any layout, each into its own table of texts; files that the store has are left alone.

    A table has the file's name and upload_id. ``columns`` lists its columns and is written last: a load that
    stopped before is repeated and replaces the tables that it had written. A record with more fields than
    the header keeps the surplus under "rejected", and ``complete`` is false.
    """
    spark = files.sparkSession
    for table, schema in ANY_SCHEMAS.items():  # tables of a new store are there, but empty
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{store}/{table}")

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, name, content in zip(frame["upload_id"], frame["file_name"], frame["content"]):
                records = csv_records(decode_file(bytes(content))[1])
                columns = clean_names(next(records, []))
                table = f"{clean_names([re.sub(r'[.][^.]*$', '', name)])[0]}_{i}"
                rows = [(i, table, None, None, None, columns)]
                rows += [(i, table, n, dict(zip(columns, r)) | ({"rejected": json.dumps(r[len(columns):], ensure_ascii=False)} if len(r) > len(columns) else {}),
                          len(r) <= len(columns), None) for n, r in enumerate(records, 1)]
                yield pd.DataFrame(rows, columns=["upload_id", "table_name", "record_no", "record", "complete", "columns"])

    stored = spark.read.schema(ANY_SCHEMAS["columns"]).parquet(f"{store}/columns")
    folder = run_folder(spark, "any-files") + "/parsed"
    files.join(stored.select("upload_id"), "upload_id", "left_anti").select("upload_id", "file_name", "content").mapInPandas(
        parsed, "upload_id long, table_name string, record_no long, record map<string,string>, complete boolean, columns array<string>") \
        .write.parquet(folder)
    found = spark.read.parquet(folder)
    found.where("record_no IS NOT NULL").select("upload_id", "record_no", "record", "complete", "table_name") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name").parquet(f"{store}/tables")
    found.where("record_no IS NULL").select("upload_id", "table_name", "columns").write.mode("append").parquet(f"{store}/columns")


def uploaded_records(spark: SparkSession, store: str) -> DataFrame:
    """The records of all uploaded tables."""
    return spark.read.schema(ANY_SCHEMAS["tables"]).parquet(f"{store}/tables").where("record_no IS NOT NULL")


def uploaded_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """One uploaded table with its own all-text columns."""
    columns = spark.read.schema(ANY_SCHEMAS["columns"]).parquet(f"{store}/columns").where(F.col("table_name") == table).first()["columns"]
    return uploaded_records(spark, store).where(F.col("table_name") == table).select(*(F.col("record")[c].alias(c) for c in columns))


def dynamic_csv_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records of files with any layout, each under the table and the columns that its file names, as JSON."""
    store = run_folder(spark, "any-tables")
    load_any_files(read_table(spark, base_dir, "csv_files").where("form = 'other'"), store)
    return uploaded_records(spark, store).select("upload_id", "table_name", "record_no", F.to_json("record").alias("record"), "complete")
