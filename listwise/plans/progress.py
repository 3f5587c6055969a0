"""How far the files of the drive have been loaded since the last look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.writes import write_version
from ..sources.tables import read_table


def load_progress(before: DataFrame, rows: DataFrame, drive: DataFrame) -> DataFrame:
    """One row per file of the registry ``before`` or of the loaded ``rows``, with what became of it.

    A file that the drive lacks or has in its bin has vanished; else it is new, finished, moved on or stalled.
    """
    after = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_after"))
    present = drive.where("NOT trashed").select("file_id", F.lit(True).alias("present"))
    files = before.select("file_id", "status", F.col("last_processed_row").cast("long").alias("rows_before"), F.lit(True).alias("known")) \
        .join(after, "file_id", "full_outer").join(present, "file_id", "left").fillna(0, ["rows_before", "rows_after"])
    outcome = F.when(F.col("present").isNull(), "vanished").when(F.col("known").isNull(), "new") \
        .when(F.col("status") == "PROCESSED", "finished").when(F.col("rows_after") > F.col("rows_before"), "moved").otherwise("stalled")
    return files.select("file_id", "status", "rows_before", "rows_after", outcome.alias("outcome"))


def store_progress(progress: DataFrame, store: str) -> str:
    """Store the later state as the next version of a registry, for the next run to compare with."""
    return write_version(progress.where("outcome != 'vanished' OR rows_after > 0")
                         .select("file_id", "status", F.col("rows_after").alias("last_processed_row")), store)


def load_progress_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of each file between the stored load registry and the rows that are loaded now."""
    return load_progress(*(read_table(spark, base_dir, t) for t in ("load_registry", "feed_listings", "drive_files")))


LOAD_PROGRESS_REPORT_SQL = """
with loaded as (select file_id, count(*) as n from feed_listings group by 1)
select coalesce(r.file_id, l.file_id) as file_id, r.status, coalesce(r.last_processed_row, 0) as rows_before, coalesce(l.n, 0) as rows_after,
       case when d.file_id is null then 'vanished' when r.file_id is null then 'new' when r.status = 'PROCESSED' then 'finished'
            when coalesce(l.n, 0) > r.last_processed_row then 'moved' else 'stalled' end as outcome
from load_registry r full join loaded l on r.file_id = l.file_id
left join (select file_id from drive_files where not trashed) d on d.file_id = coalesce(r.file_id, l.file_id)
"""
