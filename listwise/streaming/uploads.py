"""Loading uploaded CSV files as a stream, with a registry row for every file.

A store is a folder with three tables, which each micro-batch extends by its own part, and the
stream's checkpoint:

records       the records of readable files, as lists of fields
dead_letters  unreadable files with the error
registry      one row per file: its status and how far it was loaded; written last

Records count only if the registry knows their file, so a file's records and its registry row appear
together. A batch that stopped halfway is repeated and overwrites its own parts. A file that
the registry has is not loaded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.files import change_hash
from ..session import run_folder
from ..sources.tables import table_stream
from ..sources.uploads import checked_records

RECORDS_AT_ONCE = 5000
ERROR_TEXT_LIMIT = 2000
SCHEMAS = {"records": "upload_id long, record_no long, fields array<string>, batch long",
           "dead_letters": "upload_id long, file_name string, error string, retries int, failed_at timestamp, batch long",
           "registry": "upload_id long, file_name string, status string, last_processed_row long, file_hash string, "
                       "error_message string, processed_at timestamp, batch long"}


def stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table's rows from finished batches."""
    rows = spark.read.schema(SCHEMAS[table]).option("basePath", f"{store}/{table}").parquet(f"{store}/{table}")
    if table == "registry":
        return rows
    return rows.join(stored(spark, store, "registry").select("upload_id", "batch"), ["upload_id", "batch"], "left_semi")


def parsed_files(files: DataFrame) -> DataFrame:
    """The records of each file, and one row without a record number that counts them or has the error."""
    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["upload_id", "record_no", "fields", "records", "error"]
        for frame in frames:
            for i, content in zip(frame["upload_id"], frame["content"]):
                try:
                    _, records = checked_records(bytes(content))
                except ValueError as error:
                    yield pd.DataFrame([(i, None, None, 0, str(error)[:ERROR_TEXT_LIMIT])], columns=columns)
                    continue
                for first in range(0, len(records), RECORDS_AT_ONCE):
                    part = records[first:first + RECORDS_AT_ONCE]
                    yield pd.DataFrame({"upload_id": i, "record_no": range(first + 1, first + 1 + len(part)), "fields": part,
                                        "records": None, "error": None})
                yield pd.DataFrame([(i, None, None, len(records), None)], columns=columns)

    return files.select("upload_id", "content") \
        .mapInPandas(parsed, "upload_id long, record_no long, fields array<string>, records long, error string")


def load_uploads(stream: DataFrame, store: str) -> None:
    """Load all files that the stream has now. Run again, it goes on with those that came since."""
    spark = stream.sparkSession
    for table, schema in SCHEMAS.items():  # tables of a new store are there, but empty
        spark.createDataFrame([], schema).drop("batch").write.mode("ignore").parquet(f"{store}/{table}/batch=-1")

    def each(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        known = stored(spark, store, "registry").where(F.col("batch") != batch_id)
        new = batch.join(known.select("upload_id"), "upload_id", "left_anti")
        parsed_files(new).write.mode("overwrite").parquet(f"{store}/parsed/{part}")
        parsed = spark.read.parquet(f"{store}/parsed/{part}")
        parsed.where("record_no IS NOT NULL").select("upload_id", "record_no", "fields").write.mode("overwrite").parquet(f"{store}/records/{part}")
        files = new.select("upload_id", "file_name", change_hash(F.col("upload_id").cast("string"), F.col("uploaded_at")).alias("file_hash")) \
            .join(parsed.where("record_no IS NULL"), "upload_id")
        files.where("error IS NOT NULL") \
            .select("upload_id", "file_name", "error", F.lit(0).alias("retries"), F.current_timestamp().alias("failed_at")) \
            .write.mode("overwrite").parquet(f"{store}/dead_letters/{part}")
        files.select("upload_id", "file_name", F.when(F.col("error").isNull(), "PROCESSED").otherwise("ERROR").alias("status"),
                     F.col("records").alias("last_processed_row"), "file_hash", F.col("error").alias("error_message"),
                     F.current_timestamp().alias("processed_at")) \
            .write.mode("overwrite").parquet(f"{store}/registry/{part}")

    stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{store}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()


def upload_load_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry after all uploaded files were loaded, unreadable ones included."""
    store = run_folder(spark, "uploads")
    load_uploads(table_stream(spark, base_dir, "csv_files"), store)
    return stored(spark, store, "registry") \
        .select("upload_id", "file_name", "status", "last_processed_row", "file_hash", "error_message")
