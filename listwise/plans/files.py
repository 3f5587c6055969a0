"""Drive files, the load registry and file-level reconciliation.

The drive listing (one row per file) and the registry (one row per loaded file) are
control tables; the feed rows are joined to them only after being folded to one row per
file, so the row-level table is shuffled by nothing wider than a file id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import pct_half_up
from ..operators.ordering import ranked_within
from ..operators.writes import coalesce_upsert, replace_stored
from ..session import run_folder
from ..sources.tables import read_table

MAX_FOLDER_DEPTH = 10


def is_csv_name(c: Column) -> Column:
    """File name ending in .csv in any case."""
    return F.lower(c).endswith(".csv")


def live_csv_files(drive: DataFrame) -> DataFrame:
    """Drive rows that are CSV files and not trashed."""
    return drive.where(~F.coalesce(F.col("trashed"), F.lit(False)) & is_csv_name(F.col("file_name")))


def registry_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load registry newest first: position by processed_at desc (NULL last), file_id."""
    reg = read_table(spark, base_dir, "load_registry").select(
        "file_id", "file_name", "status", "processed_at")
    return ranked_within(reg, [], [F.col("processed_at").desc_nulls_last(), F.col("file_id").asc()],
                         name="position")


REGISTRY_LISTING_SQL = """
select file_id, file_name, status, processed_at,
       cast(row_number() over (order by processed_at desc nulls last, file_id) as integer) as position
from load_registry
"""


def changed_files_since(spark: SparkSession, base_dir: str,
                        since: datetime | str = "2025-07-01 00:00:00") -> DataFrame:
    """CSV files created or modified since ``since``, ranked newest first per top folder."""
    ts = F.lit(since).cast("timestamp")
    drive = read_table(spark, base_dir, "drive_files")
    picked = live_csv_files(drive).where(
        ((F.col("modified_at") >= ts) | (F.col("created_at") >= ts))
        & (F.size(F.split(F.col("folder_path"), "/")) <= MAX_FOLDER_DEPTH))
    picked = picked.select("file_id", "file_name",
                           F.element_at(F.split(F.col("folder_path"), "/"), 1).alias("top_folder"),
                           "modified_at")
    ranked = ranked_within(picked, ["top_folder"], [F.col("modified_at").desc(), F.col("file_id").asc()])
    return ranked.crossJoin(F.broadcast(picked.agg(F.max("modified_at").alias("new_watermark")))) \
        .select("file_id", "file_name", "top_folder", "modified_at", "rank", "new_watermark")


CHANGED_FILES_SINCE_SQL = """
with p as (
  select file_id, file_name, split_part(folder_path, '/', 1) as top_folder, modified_at
  from drive_files
  where not coalesce(trashed, false) and lower(file_name) like '%.csv'
    and (modified_at >= timestamptz '2025-07-01 00:00:00+00' or created_at >= timestamptz '2025-07-01 00:00:00+00')
    and len(string_split(folder_path, '/')) <= 10)
select file_id, file_name, top_folder, modified_at,
       cast(row_number() over (partition by top_folder order by modified_at desc, file_id) as integer) as rank,
       max(modified_at) over () as new_watermark
from p
"""


def new_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live CSV files the registry has never seen."""
    drive = live_csv_files(read_table(spark, base_dir, "drive_files"))
    reg = read_table(spark, base_dir, "load_registry").select("file_id")
    return drive.join(reg, "file_id", "left_anti").select("file_id", "folder_id", "file_name", "modified_at")


NEW_CSV_FILES_SQL = """
select file_id, folder_id, file_name, modified_at from drive_files d
where not coalesce(trashed, false) and lower(file_name) like '%.csv'
  and not exists (select 1 from load_registry r where r.file_id = d.file_id)
"""


def change_hash(file_id: Column, modified: Column) -> Column:
    """md5 of 'file_id:YYYY-MM-DDTHH:MM:SS.000Z' (UTC, milliseconds written as 000)."""
    stamp = F.date_format(modified, "yyyy-MM-dd'T'HH:mm:ss'.000Z'")
    return F.md5(F.concat(file_id, F.lit(":"), stamp))


def dispatch_plan(drive: DataFrame, registry: DataFrame) -> DataFrame:
    """Per live CSV file: its change hash, registry status and the load action."""
    files = live_csv_files(drive).select("file_id", "file_name",
                                         change_hash(F.col("file_id"), F.col("modified_at")).alias("file_hash"))
    reg = registry.select("file_id", F.col("status"), F.col("file_hash").alias("_old_hash"))
    j = files.join(reg, "file_id", "left")
    action = (F.when(F.col("status") == "PROCESSED", "skip_processed")
              .when(F.col("status").isin("IN_PROGRESS", "ERROR") & (F.col("_old_hash") == F.col("file_hash")),
                    "skip_same_hash")
              .otherwise("dispatch"))
    return j.select("file_id", "file_name", "status", "file_hash", action.alias("action"))


def file_dispatch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load decision for each live drive CSV file; the registry's next version has the dispatched files as PENDING."""
    registry = read_table(spark, base_dir, "load_registry")
    plan = dispatch_plan(read_table(spark, base_dir, "drive_files"), registry)
    replace_stored(registry_after_dispatch(registry, plan), f"{run_folder(spark, 'dispatch')}/registry")
    return plan


FILE_DISPATCH_PLAN_SQL = """
with f as (
  select file_id, file_name,
         md5(file_id || ':' || strftime(modified_at at time zone 'UTC', '%Y-%m-%dT%H:%M:%S') || '.000Z') as file_hash
  from drive_files where not coalesce(trashed, false) and lower(file_name) like '%.csv')
select f.file_id, f.file_name, r.status, f.file_hash,
       case when r.status = 'PROCESSED' then 'skip_processed'
            when r.status in ('IN_PROGRESS', 'ERROR') and r.file_hash = f.file_hash then 'skip_same_hash'
            else 'dispatch' end as action
from f left join load_registry r on r.file_id = f.file_id
"""


def registry_after_dispatch(registry: DataFrame, plan: DataFrame) -> DataFrame:
    """Registry upserted for dispatched files: PENDING with the new hash (NULL keeps the old)."""
    sent = plan.where(F.col("action") == "dispatch").select(
        "file_id", "file_name", F.lit("PENDING").alias("status"), "file_hash")
    return coalesce_upsert(registry, sent, "file_id", registry.columns)


def file_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry files whose loaded row count exceeds the recorded last row."""
    counts = read_table(spark, base_dir, "feed_listings").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("actual"))
    reg = read_table(spark, base_dir, "load_registry").select(
        "file_id", "file_name", F.col("last_processed_row").alias("expected"))
    return reg.join(counts, "file_id", "inner").where(F.col("actual") > F.col("expected")) \
        .select("file_id", "file_name", "expected", "actual")


FILE_COUNT_MISMATCH_SQL = """
select r.file_id, r.file_name, r.last_processed_row as expected, c.actual
from load_registry r join (select file_id, count(*) as actual from feed_listings group by file_id) c
  on c.file_id = r.file_id
where c.actual > r.last_processed_row
"""


def file_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drive CSVs versus loaded files: counts both ways and coverage percentage."""
    d = live_csv_files(read_table(spark, base_dir, "drive_files")).select("file_id").distinct() \
        .withColumn("_in_d", F.lit(True))
    l_ = read_table(spark, base_dir, "feed_listings").select("file_id").distinct() \
        .withColumn("_in_l", F.lit(True))
    both = d.join(l_, "file_id", "full_outer")
    a = both.agg(F.count_if(F.col("_in_d")).alias("drive_csvs"),
                 F.count_if(F.col("_in_l")).alias("loaded_files"),
                 F.count_if(F.col("_in_d") & F.col("_in_l").isNull()).alias("missing"),
                 F.count_if(F.col("_in_l") & F.col("_in_d").isNull()).alias("extra"))
    return a.select(*[F.col(c).cast("bigint") for c in ("drive_csvs", "loaded_files", "missing", "extra")],
                    pct_half_up(F.col("loaded_files"), F.col("drive_csvs"), 1).alias("coverage_pct"))


FILE_COVERAGE_SQL = """
with d as (select distinct file_id from drive_files where not coalesce(trashed, false) and lower(file_name) like '%.csv'),
l as (select distinct file_id from feed_listings),
c as (select (select count(*) from d) as dn, (select count(*) from l) as ln,
             (select count(*) from d where file_id not in (select file_id from l)) as m,
             (select count(*) from l where file_id not in (select file_id from d)) as e)
select cast(dn as bigint) as drive_csvs, cast(ln as bigint) as loaded_files, cast(m as bigint) as missing,
       cast(e as bigint) as extra,
       case when dn = 0 then 0.0 else cast(((2000 * ln + dn) // (2 * dn)) as double) / 10 end as coverage_pct
from c
"""


def file_load_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and latest upload per file name, merging same-named files in different folders."""
    per_file = read_table(spark, base_dir, "feed_listings").groupBy("file_id", "file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max("uploaded_at").alias("last_upload"))
    drive = read_table(spark, base_dir, "drive_files").select("file_id", "folder_path")
    groups = per_file.join(drive, "file_id", "left").groupBy("file_name", "folder_path").agg(
        F.sum("rows").alias("rows"), F.max("last_upload").alias("last_upload"))
    pick = F.struct((-F.unix_micros("last_upload")).alias("t"),
                    F.col("folder_path").isNull().alias("n"), F.col("folder_path").alias("p"))
    return groups.groupBy("file_name").agg(
        F.min_by("rows", pick).cast("bigint").alias("rows"),
        F.max("last_upload").alias("last_upload"),
        F.count(F.lit(1)).cast("bigint").alias("paths"))


# Upper bounds (seconds) of the per-file duration histogram; counts are cumulative.
# From a quarter of an hour to a year, as late rows count too.
DURATION_BOUNDS = tuple(3600 * hours for hours in (0.25, 1.0, 3.0, 6.0, 12.0, 24.0, 72.0, 168.0, 720.0, 2160.0, 8760.0))


def run_metrics(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Run counters and a cumulative histogram of per-file load durations.

    A file's duration is the span between the first and last arrival of all its rows. Output rows are
    (metric, le, value): counters files_loaded, rows_loaded, dead_letters (le NULL), then
    file_duration_seconds per bound, '+Inf' bound last.
    """
    per_file = feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.unix_micros(F.max("loaded_at")) - F.unix_micros(F.min("loaded_at"))).alias("_us"))
    per_file = per_file.withColumn("sec", F.col("_us") / F.lit(1_000_000.0))
    aggs = [F.count(F.lit(1)).alias("files_loaded"), F.sum("rows").alias("rows_loaded")]
    aggs += [F.count_if(F.col("sec") <= b).alias(f"le_{i}") for i, b in enumerate(DURATION_BOUNDS)]
    a = per_file.agg(*aggs)
    dead = registry.agg(F.count_if(F.col("status") == "ERROR").alias("dead_letters"))
    one = a.crossJoin(dead)
    rows = [F.struct(F.lit("files_loaded").alias("metric"), F.lit(None).cast("string").alias("le"),
                     F.col("files_loaded").cast("bigint").alias("value")),
            F.struct(F.lit("rows_loaded").alias("metric"), F.lit(None).cast("string").alias("le"),
                     F.col("rows_loaded").cast("bigint").alias("value")),
            F.struct(F.lit("dead_letters").alias("metric"), F.lit(None).cast("string").alias("le"),
                     F.col("dead_letters").cast("bigint").alias("value"))]
    rows += [F.struct(F.lit("file_duration_seconds").alias("metric"), F.lit(str(b)).alias("le"),
                      F.col(f"le_{i}").cast("bigint").alias("value")) for i, b in enumerate(DURATION_BOUNDS)]
    rows += [F.struct(F.lit("file_duration_seconds").alias("metric"), F.lit("+Inf").alias("le"),
                      F.col("files_loaded").cast("bigint").alias("value"))]
    return one.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def run_metrics_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run counters of files, rows and dead letters with cumulative duration buckets."""
    return run_metrics(read_table(spark, base_dir, "feed_listings"), read_table(spark, base_dir, "load_registry"))
