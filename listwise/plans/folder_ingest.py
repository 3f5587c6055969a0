"""Loading listing files folder by folder, the newest first.

Listing files come from the drive, with records that the feed has already, and as uploads with their bytes. Both are
numbered in one order: top folders by their newest file, inside them files by their time.

A store has the tables ``rows``, ``refused`` (files that can't be read, with reasons) and ``files`` (loaded files with
their city and category), which each run extends by its own part. ``files`` is written last; rows
of a run without it are never read. The newest time in ``files`` is the watermark: a later run loads files
that were created or changed since then and are not in the store as they are now.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import ranked_within
from ..operators.writes import materialize
from ..session import run_folder
from ..sources.tables import read_table
from ..sources.uploads import checked_records
from .file_names import city_and_category
from .files import live_csv_files

LISTING_COLUMNS = ("name", "address", "website", "phone_number", "reviews_count", "reviews_average", "category", "subcategory",
                   "city", "state", "area")
ROWS_AT_ONCE = 5000
FILE_SCHEMA = "file_id string, source_city string, source_category string, load_order long, changed_at timestamp, status string, run string"
ROW_SCHEMA = "file_id string, record_no long, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS) \
    + ", source_city string, source_category string, load_order long, run string"
SCHEMAS = {"files": FILE_SCHEMA, "rows": ROW_SCHEMA, "refused": "file_id string, reason string, run string"}


def stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table's rows from finished runs; of a file that was loaded again after a change only the newest state."""
    read = lambda name: spark.read.schema(SCHEMAS[name]).option("basePath", f"{store}/{name}").parquet(f"{store}/{name}")
    newest = read("files").groupBy("file_id").agg(F.max_by(F.struct("*"), F.struct("changed_at", "run")).alias("file")).select("file.*")
    return newest if table == "files" else read(table).join(newest.select("file_id", "run"), ["file_id", "run"], "left_semi")


def listing_files(drive: DataFrame, uploads: DataFrame) -> DataFrame:
    """All listing files with their folders and times; ``upload_id`` is NULL for those of the drive."""
    return live_csv_files(drive).select("file_id", "folder_path", "folder_name", "file_name", "modified_at",
                                        F.greatest("created_at", "modified_at").alias("changed_at"), F.lit(None).cast("long").alias("upload_id")) \
        .union(uploads.select(F.col("upload_id").cast("string"), "folder_path", F.lit(""), "file_name", "uploaded_at", "uploaded_at", "upload_id"))


def in_load_order(files: DataFrame) -> DataFrame:
    """The files with their city, category and ``load_order`` from 1."""
    @F.pandas_udf("source_city string, source_category string")
    def named(path: pd.Series, folder: pd.Series, name: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([city_and_category([*(p or "").split("/"), f or ""], n) for p, f, n in zip(path, folder, name)],
                            columns=["source_city", "source_category"])

    files = files.withColumn("top", F.substring_index("folder_path", "/", 1))
    newest = files.groupBy("top").agg(F.max("modified_at").alias("newest"))
    order = [F.desc("newest"), F.col("top"), F.desc("modified_at"), F.col("file_id")]
    return ranked_within(files.join(newest, "top"), [], order, name="load_order") \
        .withColumn("named", named("folder_path", "folder_name", "file_name")) \
        .select("file_id", "upload_id", "changed_at", F.col("load_order").cast("long").alias("load_order"), "named.*")


def column_places(header: list[str], names: dict[str, tuple[int, str]]) -> dict[str, int]:
    """For each listing column the field that fills it: the header that ``names`` has first, then the leftmost."""
    found: dict[str, tuple[int, int]] = {}
    for at, text in enumerate(header):
        if (known := names.get(text.strip().lower())) and (known[0], at) < found.get(known[1], (known[0] + 1, 0)):
            found[known[1]] = (known[0], at)
    return {column: at for column, (_, at) in found.items()}


def uploaded_rows(uploads: DataFrame, names: dict[str, tuple[int, str]]) -> DataFrame:
    """The records of uploaded files on the listing columns; a file that can't be read gives one row with the reason."""
    columns = ["file_id", "record_no", *LISTING_COLUMNS, "reason"]

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, content in zip(frame["upload_id"], frame["content"]):
                try:
                    header, records = checked_records(bytes(content))
                except ValueError as error:
                    yield pd.DataFrame([(str(i), None, *[None] * len(LISTING_COLUMNS), str(error))], columns=columns)
                    continue
                at = column_places(header, names)
                for first in range(0, len(records), ROWS_AT_ONCE):
                    yield pd.DataFrame([(str(i), n, *(r[at[c]] if at.get(c, len(r)) < len(r) else "" for c in LISTING_COLUMNS), None)
                                        for n, r in enumerate(records[first:first + ROWS_AT_ONCE], first + 1)], columns=columns)

    return uploads.select("upload_id", "content").mapInPandas(
        parsed, "file_id string, record_no long, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS) + ", reason string")


def ingest_folders(drive: DataFrame, feed: DataFrame, uploads: DataFrame, header_names: DataFrame, store: str) -> None:
    """Load all files that are new or changed since the last run."""
    spark, run = drive.sparkSession, uuid.uuid4().hex
    for table, schema in SCHEMAS.items():  # tables of a new store are there, but empty
        spark.createDataFrame([], schema).drop("run").write.mode("ignore").parquet(f"{store}/{table}/run=none")
    names = {r["header"]: (r["pos"], r["column_name"]) for r in header_names.limit(10_000).collect()}

    loaded = stored(spark, store, "files")
    watermark = loaded.agg(F.max("changed_at")).first()[0]
    files = listing_files(drive, uploads)
    if watermark is not None:
        files = files.where(F.col("changed_at") >= F.lit(watermark)).join(loaded.select("file_id", "changed_at"), ["file_id", "changed_at"], "left_anti") \
            .select(*files.columns)
    files = materialize(in_load_order(files))

    described = files.select("file_id", "upload_id", "source_city", "source_category", "load_order")
    new_uploads = uploads.join(files.select("upload_id"), "upload_id", "left_semi")
    parsed = materialize(uploaded_rows(new_uploads, names))
    from_drive = feed.select("file_id", F.col("raw_id").alias("record_no"), *(F.coalesce(c, F.lit("")).alias(c) for c in LISTING_COLUMNS)) \
        .join(described.where("upload_id IS NULL"), "file_id")
    from_uploads = parsed.where("reason IS NULL").drop("reason").join(described.where("upload_id IS NOT NULL"), "file_id")
    from_drive.union(from_uploads.select(*from_drive.columns)).drop("upload_id").write.parquet(f"{store}/rows/run={run}")
    refused = parsed.where("reason IS NOT NULL").select("file_id", "reason")
    refused.write.parquet(f"{store}/refused/run={run}")
    files.join(refused.select(F.col("file_id").cast("long").alias("upload_id"), "reason"), "upload_id", "left") \
        .select("file_id", "source_city", "source_category", "load_order", "changed_at",
                F.when(F.col("reason").isNull(), "LOADED").otherwise("REFUSED").alias("status")) \
        .write.parquet(f"{store}/files/run={run}")


def smart_folder_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of all listing files of the drive and of uploads, with each file's city, category and place in the order."""
    store = run_folder(spark, "folders")
    drive, feed, uploads, names = (read_table(spark, base_dir, t) for t in ("drive_files", "feed_listings", "csv_files", "header_names"))
    ingest_folders(drive, feed, uploads.where("form = 'listing'"), names, store)
    return stored(spark, store, "rows").drop("run") \
        .select("file_id", "record_no", *LISTING_COLUMNS, "source_city", "source_category", "load_order")
