"""Structured Streaming jobs over arriving listing files.

* ``daily_load_trend``: rows, files and late rows per arrival day. Each micro-batch is
  folded to partial counts per (day, file) and written under its batch id; the final
  report sums the partials. A batch that is re-run after a failure overwrites its own
  partials, and the checkpoint makes a restart continue where it stopped, so nothing is
  counted twice and no state store grows with the stream.
* ``ingest_to_raw``: file rows into the raw tier with the raw-tier normalisation and an
  insert-ignore on the row signature against everything already stored; a registry row per
  file (status and last row) and dead letters for files that fail.

Files are expected to arrive in load order (raw_id follows arrival), so "the lowest raw_id
per signature" is the first stored one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.normalize import StateNames
from ..operators.dedupe import first_per_key
from ..operators.writes import existing_table
from ..plans.tiers import raw_rows
from ..session import run_folder
from ..sources.tables import read_states, table_stream
from . import dashboard

LATE_AFTER = "INTERVAL 1 DAY"
ERROR_TEXT_LIMIT = 2000


def _partials_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(F.to_date("loaded_at").alias("load_date"), "file_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("loaded_at") > F.col("uploaded_at") + F.expr(LATE_AFTER)).alias("late_rows"))
        partial.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return write


def run_daily_load_partials(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run the stream to the end of the available files, writing per-batch partial counts."""
    q = (stream.select("file_id", "uploaded_at", "loaded_at").writeStream
         .foreachBatch(_partials_writer(out_path))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def daily_report(spark: SparkSession, out_path: str) -> DataFrame:
    """Final per-day report from the stored partials."""
    p = spark.read.parquet(out_path)
    return p.groupBy("load_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.countDistinct("file_id").cast("bigint").alias("files"),
        F.sum("late_rows").cast("bigint").alias("late_rows"))


def daily_load_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily arrival counts of the feed, computed by streaming it."""
    folder = run_folder(spark, "daily_load_trend")
    run_daily_load_partials(table_stream(spark, base_dir, "feed_listings"), f"{folder}/partials",
                            f"{folder}/checkpoint")
    return daily_report(spark, f"{folder}/partials")


DAILY_LOAD_TREND_SQL = """
select cast(timezone('UTC', loaded_at) as date) as load_date, count(*) as rows, count(distinct file_id) as files,
       count(*) filter (where loaded_at > uploaded_at + interval 1 day) as late_rows
from feed_listings group by 1
"""


# ---- raw-tier ingest -----------------------------------------------------------------------

REGISTRY_SCHEMA = T.StructType([
    T.StructField("file_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("last_processed_row", T.IntegerType()), T.StructField("rows_inserted", T.LongType()),
    T.StructField("batch_id", T.LongType()), T.StructField("processed_at", T.TimestampType()),
])


def _existing(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Stored rows of earlier batches (a re-run batch never sees its own partial output)."""
    df = existing_table(spark, path)
    return None if df is None else df.where(F.col("batch_id") != batch_id)


def ingest_batch(batch: DataFrame, batch_id: int, states: StateNames, raw_path: str,
                 registry_path: str, dlq_path: str) -> None:
    """One micro-batch: normalise, insert-ignore on the signature, registry and dead letters."""
    spark = batch.sparkSession
    bad = batch.where(F.col("raw_id").isNull() | F.col("file_id").isNull())
    good = batch.where(F.col("raw_id").isNotNull() & F.col("file_id").isNotNull())
    first = first_per_key(raw_rows(good, states), {"row_signature": F.col("row_signature")})
    stored = _existing(spark, raw_path, batch_id)
    if stored is not None:
        first = first.join(stored.select("row_signature"), "row_signature", "left_anti")
    out = f"{raw_path}/batch_id={batch_id}"
    first.write.mode("overwrite").parquet(out)
    new_rows = spark.read.parquet(out)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    inserted = new_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    # A file with rows that can't be loaded is an error; its good rows stay.
    registry = batch.where("file_id IS NOT NULL").groupBy("file_id") \
        .agg(F.coalesce(F.max(F.when(F.col("raw_id").isNotNull(), F.col("line_no"))), F.lit(0)).cast("int").alias("last_processed_row"),
             F.when(F.count("raw_id") < F.count(F.lit(1)), "ERROR").otherwise("PROCESSED").alias("status")) \
        .join(inserted, "file_id", "left") \
        .select("file_id", "status", "last_processed_row",
                F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
                F.lit(now).cast("timestamp").alias("processed_at"))
    registry.write.mode("overwrite").parquet(f"{registry_path}/batch_id={batch_id}")
    dead = bad.groupBy(F.coalesce("file_id", F.lit("")).alias("file_id")).agg(
        F.count(F.lit(1)).alias("bad_rows")).select(
        "file_id", F.substring(F.concat(F.lit("rows without raw id or file id: "), F.col("bad_rows").cast("string")),
                               1, ERROR_TEXT_LIMIT).alias("error"),
        F.lit(batch_id).cast("long").alias("task_batch"), F.lit(now).cast("timestamp").alias("failed_at"))
    dead.write.mode("overwrite").parquet(f"{dlq_path}/batch_id={batch_id}")


def run_ingest(stream: DataFrame, states: StateNames, folder: str) -> None:
    """Run the raw-tier ingest stream over the available files (restartable).

    The dashboard summary in the same folder follows the raw tier while files load.
    """
    spark = stream.sparkSession
    dashboard.open_store(spark, folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, states, f"{folder}/raw", f"{folder}/registry", f"{folder}/dlq")
        dashboard.add_counts(spark.read.parquet(f"{folder}/raw/batch_id={batch_id}"), batch_id, folder)
        dashboard.refresh(spark, folder)
    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    dashboard.refresh(spark, folder, always=True)


RAW_COLUMNS = ("raw_id", "file_id", "name", "address", "website", "phone_number", "reviews_count",
               "reviews_average", "category", "subcategory", "city", "state", "area", "row_signature")


def ingest_feed_to_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw tier built by streaming the feed with insert-ignore of exact business copies."""
    folder = run_folder(spark, "ingest_feed_to_raw")
    run_ingest(table_stream(spark, base_dir, "feed_listings"), read_states(spark, base_dir), folder)
    return spark.read.parquet(f"{folder}/raw").select(*RAW_COLUMNS)
