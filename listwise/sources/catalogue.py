"""CSV files of directory and product sources, each source in its own layout.

The table ``source_columns`` describes the layouts: which header fills which column, how its texts are cleaned, which
columns are the key by which later records update earlier ones, and which column of the combined listing
master each one fills. All layouts load in one job. A stored row keeps its columns in a map, stored by
layout; ``source_table`` reads one layout as a table with its own columns.

A file that isn't valid UTF-8, or has a record with more fields than its header, is refused whole. Blank fields and
words for a missing value are NULL. A record with NULL in its key updates nothing and is never updated.
"""

from __future__ import annotations

import ast
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import MAX_LOOKUP_ROWS, first_count
from ..functions.text import py_strip
from ..session import run_folder
from .tables import read_table
from .uploads import NO_VALUE, NUMBER, checked_records

RECORDS_AT_ONCE = 5000
LISTING_TEXTS = ("category", "sub_category", "mobile", "phone", "email", "website", "address", "city", "state", "pincode", "area")
LISTING_NUMBERS = ("latitude", "longitude", "rating")


def list_as_json(text: str) -> str | None:
    """A list, number or other value written as in Python, as JSON; NULL if it is cut off or plain text."""
    try:
        return json.dumps(ast.literal_eval(text))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def number_as_text(text: str) -> str | None:
    """A number that a spreadsheet wrote, without its '.0' and one leading zero."""
    text = text.strip().removesuffix(".0").strip()
    if text in ("", "nan", "None"):
        return None
    return text[1:] if len(text) > 1 and text[0] == "0" else text


CLEANERS = {None: lambda text: text, "json": list_as_json, "decimal": number_as_text}


def column_specs(columns: DataFrame) -> dict[str, list[dict]]:
    """The columns of each layout, in their order."""
    rows = columns.limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError("source_columns is larger than a description of layouts may be")
    specs: dict[str, list[dict]] = {}
    for row in sorted(rows, key=lambda r: r["column_no"]):
        specs.setdefault(row["layout"], []).append(row.asDict())
    return specs


def column_places(header: list[str], spec: list[dict]) -> dict[str, int]:
    """Where a file has each column of its layout; of equal headers the layout says which one counts."""
    seen: dict[str, int] = {}
    places = {}
    for at, text in enumerate(header):
        name = text.strip().replace(" ", "_")
        seen[name] = seen.get(name, 0) + 1
        places[name, seen[name]] = at
    return {c["column_name"]: places[c["header"], c["nth"]] for c in spec if (c["header"], c["nth"]) in places}


def source_records(files: DataFrame, specs: dict[str, list[dict]]) -> DataFrame:
    """The records of all files, and one row without a record number for each refused file.

    ``kept`` has the columns that stay as the first record of a key has them, ``updated`` the others.
    """
    names = ["layout", "file_id", "uploaded_at", "record_no", "key", "kept", "updated", "error"]

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for layout, file_id, when, content in frame.itertuples(index=False):
                spec = specs.get(layout)
                try:
                    if spec is None:
                        raise ValueError("unknown layout")
                    header, records = checked_records(bytes(content))
                except ValueError as error:
                    yield pd.DataFrame([(layout, file_id, when, None, None, None, None, str(error))], columns=names)
                    continue
                at, rows = column_places(header, spec), []
                for number, record in enumerate(records, 1):
                    kept, updated = {}, {}
                    for column in spec:
                        place = at.get(column["column_name"], len(record))
                        text = record[place] if place < len(record) else ""
                        value = None if text == "" or text in NO_VALUE else CLEANERS[column["cleaner"]](text)
                        (kept if column["in_key"] or column["keeps_first"] else updated)[column["column_name"]] = value
                    key = [kept[c["column_name"]] for c in spec if c["in_key"]]
                    rows.append((layout, file_id, when, number, None if None in key else json.dumps(key), kept, updated, None))
                for first in range(0, len(rows), RECORDS_AT_ONCE):
                    yield pd.DataFrame(rows[first:first + RECORDS_AT_ONCE], columns=names)

    return files.select("layout", "file_id", "uploaded_at", "content").mapInPandas(
        parsed, "layout string, file_id long, uploaded_at timestamp, record_no long, key string, "
                "kept map<string,string>, updated map<string,string>, error string")


def upserted(records: DataFrame) -> DataFrame:
    """layout and values of the stored rows: one for each key, updated by later files and records."""
    order = F.struct("uploaded_at", "file_id", "record_no")
    keyed = records.where("key IS NOT NULL").groupBy("layout", "key") \
        .agg(F.min_by("kept", order).alias("kept"), F.max_by("updated", order).alias("updated"))
    values = F.map_concat("kept", "updated").alias("values")
    return keyed.select("layout", values).union(records.where("key IS NULL").select("layout", values))


def load_sources(files: DataFrame, specs: dict[str, list[dict]], store: str) -> None:
    """Load all files into a new store: ``records`` as read, ``refused`` files with reasons, and ``tables`` by layout."""
    spark = files.sparkSession
    source_records(files, specs).write.parquet(f"{store}/records")
    records = spark.read.parquet(f"{store}/records")
    records.where("record_no IS NULL").select("layout", "file_id", "error").write.parquet(f"{store}/refused")
    upserted(records.where("record_no IS NOT NULL")).write.partitionBy("layout").parquet(f"{store}/tables")


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("values map<string,string>, layout string").parquet(f"{store}/tables")


def source_table(spark: SparkSession, store: str, layout: str, spec: list[dict]) -> DataFrame:
    """One source's table with its own columns."""
    return stored_rows(spark, store).where(F.col("layout") == layout) \
        .select(*(F.col("values")[c["column_name"]].alias(c["column_name"]) for c in spec))


def loaded_store(spark: SparkSession, base_dir: str) -> tuple[str, dict[str, list[dict]]]:
    """A new store with all source files of a warehouse."""
    store, specs = run_folder(spark, "source-tables"), column_specs(read_table(spark, base_dir, "source_columns"))
    load_sources(read_table(spark, base_dir, "source_files"), specs, store)
    return store, specs


def source_catalogue_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each source: files read and refused, records read, rows in its table, and the key of updates."""
    store, specs = loaded_store(spark, base_dir)
    records = spark.read.parquet(f"{store}/records").groupBy("layout") \
        .agg(F.countDistinct("file_id").alias("files"), F.count("error").alias("files_refused"), F.count("record_no").alias("rows_read"))
    stored = stored_rows(spark, store).groupBy("layout").agg(F.count(F.lit(1)).alias("rows_stored"))
    keys = spark.createDataFrame([(layout, ",".join(c["column_name"] for c in spec if c["in_key"])) for layout, spec in specs.items()],
                                 "layout string, update_key string")
    return keys.join(records, "layout", "left").join(stored, "layout", "left") \
        .fillna(0, ["files", "files_refused", "rows_read", "rows_stored"]) \
        .select("layout", "files", "files_refused", "rows_read", "rows_stored", "update_key")


def listing_rows(stored: DataFrame, specs: dict[str, list[dict]]) -> DataFrame:
    """Stored rows of all sources as rows of the combined listing master; rows without a business name add none."""
    spark = stored.sparkSession
    names = spark.createDataFrame([(layout, {c["listing_column"]: c["column_name"] for c in reversed(spec) if c["listing_column"]})
                                   for layout, spec in specs.items()], "layout string, names map<string,string>")
    rows = stored.join(F.broadcast(names), "layout")
    value = lambda column: F.try_element_at("values", F.try_element_at("names", F.lit(column)))

    def number(column: str) -> Column:
        text = py_strip(value(column))
        found = F.when(text.rlike(f"^(?:{NUMBER.pattern})$"), text.try_cast("double"))
        return F.when(F.abs(found) < float("inf"), found)

    return rows.where(py_strip(value("business_name")) != "").select(
        F.col("layout").alias("source"), value("business_name").alias("business_name"),
        *(value(c).alias(c) for c in LISTING_TEXTS), *(number(c).alias(c) for c in LISTING_NUMBERS),
        first_count(value("review_count")).alias("review_count"),
        value("listing_url").alias("listing_url"), value("description").alias("description"))


def listing_master_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The combined listing master with the businesses of all directory sources."""
    store, specs = loaded_store(spark, base_dir)
    listing_rows(stored_rows(spark, store), specs).write.parquet(f"{store}/listing_master")
    return spark.read.parquet(f"{store}/listing_master")
