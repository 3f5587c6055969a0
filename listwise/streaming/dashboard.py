"""Dashboard figures that keep up while files load.

Each micro-batch is folded to rows per file, state and category (``counts``). The stored summary has
the rows per state and category; a refresh adds the counts of the batches that came since, so its
work does not grow with what is loaded already. It is due after ``EVERY_FILES`` files or ``EVERY_SECONDS``,
measured from the stored summary, so a restart does not lose count.

The log has one row for every ``EVERY_FILES`` files in the order of their first rows. It follows from the
counts alone: batches of another size, late rows and restarts leave it as it is.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import ranked_within
from ..operators.writes import newest_version
from ..session import run_folder
from ..sources.tables import table_stream

EVERY_FILES = 50
EVERY_SECONDS = 300
COUNTS_SCHEMA = "file_id string, state string, category string, total long, first_id long, batch long"
SUMMARY_SCHEMA = "state string, category string, total long, last_batch long, refreshed_at double"


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).option("basePath", f"{store}/counts").parquet(f"{store}/counts")


def stored_summary(spark: SparkSession, store: str) -> DataFrame:
    """Rows per state and category as of the last refresh."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{store}/summary/version={newest_version(spark, f'{store}/summary')}")


def open_store(spark: SparkSession, store: str) -> None:
    """Tables of a new store are there, but empty."""
    spark.createDataFrame([], COUNTS_SCHEMA).drop("batch").write.mode("ignore").parquet(f"{store}/counts/batch=-1")
    spark.createDataFrame([], SUMMARY_SCHEMA).write.mode("ignore").parquet(f"{store}/summary/version=0")


def add_counts(rows: DataFrame, batch_id: int, store: str) -> None:
    """Count a batch's rows; a repeated batch replaces its own counts."""
    rows.groupBy("file_id", "state", "category").agg(F.count(F.lit(1)).alias("total"), F.min("raw_id").alias("first_id")) \
        .write.mode("overwrite").parquet(f"{store}/counts/batch={batch_id}")


def refresh(spark: SparkSession, store: str, now: float | None = None, always: bool = False) -> bool:
    """Bring the stored summary up to date if that is due; says whether it was."""
    now = time.time() if now is None else now
    summary = stored_summary(spark, store)
    last_batch, refreshed_at = summary.agg(F.coalesce(F.max("last_batch"), F.lit(-1)), F.max("refreshed_at")).first()
    new = stored_counts(spark, store).where(F.col("batch") > last_batch)
    files, newest = new.agg(F.countDistinct("file_id"), F.max("batch")).first()
    due = always or files >= EVERY_FILES or refreshed_at is None or now - refreshed_at >= EVERY_SECONDS
    if not files or not due:
        return False
    summary.select("state", "category", "total").union(new.select("state", "category", "total")) \
        .groupBy("state", "category").agg(F.sum("total").alias("total")) \
        .select("*", F.lit(newest).cast("long").alias("last_batch"), F.lit(now).alias("refreshed_at")) \
        .write.parquet(f"{store}/summary/version={newest_version(spark, f'{store}/summary') + 1}")
    return True


def refresh_log(counts: DataFrame, every_files: int = EVERY_FILES) -> DataFrame:
    """One row for every ``every_files`` files: files, rows, states and categories loaded up to then."""
    files = counts.groupBy("file_id").agg(F.min("first_id").alias("first_id"), F.sum("total").alias("total"))
    files = ranked_within(files, [], [F.col("first_id"), F.col("file_id")], name="file_no") \
        .withColumn("refresh_no", F.ceil(F.col("file_no") / every_files))
    log = files.groupBy("refresh_no").agg(F.count(F.lit(1)).alias("total_csvs"), F.sum("total").alias("total_records"))
    placed = counts.join(files.select("file_id", "refresh_no"), "file_id")
    for column, name in (("state", "total_states"), ("category", "total_categories")):
        new = placed.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("refresh_no").alias("refresh_no")) \
            .groupBy("refresh_no").agg(F.count(F.lit(1)).alias(name))
        log = log.join(new, "refresh_no", "left")
    # One row for each refresh, so the running totals need no further split.
    before = Window.orderBy("refresh_no")
    return log.select("refresh_no", *(F.coalesce(F.sum(c).over(before), F.lit(0)).cast("long").alias(c)
                                      for c in ("total_csvs", "total_records", "total_states", "total_categories")))


def run_dashboard(stream: DataFrame, store: str) -> None:
    """Count all rows that the stream has now and keep the summary up to date on the way."""
    spark = stream.sparkSession
    open_store(spark, store)

    def each(batch: DataFrame, batch_id: int) -> None:
        add_counts(batch, batch_id, store)
        refresh(spark, store)

    stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{store}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    refresh(spark, store, always=True)


def dashboard_refresh_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The figures at each refresh while the feed's files load."""
    store = run_folder(spark, "dashboard")
    run_dashboard(table_stream(spark, base_dir, "feed_listings").select("file_id", "state", "category", "raw_id"), store)
    return refresh_log(stored_counts(spark, store))
