"""Reports over the quality tiers and the batch log.

The reports read the tiers that ``listwise.plans.quality_sync`` has written.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.normalize import StateNames, trailing_state
from ..functions.numbers import pct_half_up
from ..functions.text import py_strip
from ..operators.ordering import offset_page, top_k
from ..operators.writes import replace_stored
from ..session import run_folder
from ..sources.tables import read_states, read_table
from . import quality_sync, tiers


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_sync.clean_listings(spark, base_dir)


def _master(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_sync.master_listings(spark, base_dir)


def clean_listing_page(spark: SparkSession, base_dir: str, page: int = 3, limit: int = 50) -> DataFrame:
    """One offset page of the clean tier, newest raw_id first, with total rows and pages."""
    clean = _clean(spark, base_dir)
    rows = offset_page(clean.select("raw_id", "name", "city", "validation_status"),
                       [F.desc("raw_id")], page, limit)
    totals = clean.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("pages"))
    return rows.crossJoin(totals)


def keyset_page(df: DataFrame, cursor: int | None, limit: int) -> DataFrame:
    """Rows below ``cursor`` (all when None), newest first, with has_next and next_cursor.

    Only limit+1 rows are taken (a top-k), so the numbering below runs on at most 51 rows.
    """
    limit = max(1, min(limit, 50))
    cand = df if cursor is None else df.where(F.col("raw_id") < F.lit(cursor))
    head = cand.orderBy(F.desc("raw_id")).limit(limit + 1)
    w = Window.orderBy(F.desc("raw_id"))
    numbered = head.withColumn("_rn", F.row_number().over(w)) \
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    page = numbered.where(F.col("_rn") <= limit)
    has_next = F.col("_n") > limit
    last = F.min("raw_id").over(Window.partitionBy(F.lit(1)))
    return page.select("raw_id", "name", "city", has_next.alias("has_next"),
                       F.when(has_next, last).alias("next_cursor"))


def master_keyset_page(spark: SparkSession, base_dir: str, cursor: int | None = None,
                       limit: int = 20) -> DataFrame:
    """Keyset page of the master tier."""
    return keyset_page(_master(spark, base_dir), cursor, limit)


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-tier rows per (validation_status, cleaning_status)."""
    return _clean(spark, base_dir).groupBy("validation_status", "cleaning_status").agg(
        F.count(F.lit(1)).alias("rows"))


def duplicates_by_state(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """States with most DUPLICATE rows over all feed rows (before the business-key dedupe)."""
    counts = quality_sync.current(spark, base_dir, "audit").groupBy("state").agg(F.count(F.lit(1)).alias("duplicates"))
    return top_k(counts, [F.desc("duplicates"), F.asc("state")], k)


def quality_sync_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: tier sizes, logged batch sums, pending rows and rates."""
    feed = read_table(spark, base_dir, "feed_listings")
    log = read_table(spark, base_dir, "batch_log")
    sums = log.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(o) for c, o in (
        ("total_processed", "processed"), ("missing_count", "missing"), ("valid_count", "valid"),
        ("duplicate_count", "duplicate"), ("cleaned_count", "cleaned"))],
        F.coalesce(F.max("last_id"), F.lit(0)).cast("bigint").alias("last_id"))
    clean_rows = _clean(spark, base_dir).agg(F.count(F.lit(1)).alias("clean_rows"))
    j = feed.select("raw_id").crossJoin(F.broadcast(sums.select("last_id")))
    feed_counts = j.agg(F.count(F.lit(1)).alias("raw_rows"),
                        F.count_if(F.col("raw_id") > F.col("last_id")).alias("pending"))
    a = feed_counts.crossJoin(clean_rows).crossJoin(sums)
    p = F.col("processed")
    return a.select(
        F.col("raw_rows").cast("bigint"), F.col("clean_rows").cast("bigint"), "processed", "missing",
        "valid", "duplicate", "cleaned", "last_id", F.col("pending").cast("bigint"),
        pct_half_up(F.col("valid"), p, 2).alias("valid_pct"),
        pct_half_up(F.col("missing"), p, 2).alias("missing_pct"),
        pct_half_up(F.col("duplicate"), p, 2).alias("duplicate_pct"),
        pct_half_up(F.col("cleaned"), p, 1).alias("pass_rate"))


def quality_report_by_state(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Per state of the clean tier: rows, valid/missing/invalid counts and accuracy; top k."""
    c = _clean(spark, base_dir)
    s = F.col("validation_status")
    g = c.groupBy("state").agg(F.count(F.lit(1)).alias("rows"),
                               F.count_if(s == "VALID").cast("bigint").alias("valid"),
                               F.count_if(s == "MISSING").cast("bigint").alias("missing"),
                               F.count_if(s == "INVALID").cast("bigint").alias("invalid"))
    g = g.withColumn("accuracy_pct", pct_half_up(F.col("valid"), F.col("rows"), 2))
    return top_k(g, [F.desc("rows"), F.asc("state")], k)


def unknown_state_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master-tier cities whose state is still 'unknown', with counts and the overall total."""
    m = _master(spark, base_dir).where(F.col("state") == "unknown")
    per_city = m.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    total = per_city.agg(F.sum("rows").cast("bigint").alias("total_unknown"))
    return per_city.crossJoin(F.broadcast(total))


def tier_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and highest raw_id per tier (feed, raw, clean, master) and the gap to the feed."""
    tiers_by_name = {
        "feed": read_table(spark, base_dir, "feed_listings"),
        "raw": tiers.raw_tier_job(spark, base_dir),
        "clean": _clean(spark, base_dir),
        "master": _master(spark, base_dir),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.max("raw_id").alias("max_raw_id"))
             .select(F.lit(name).alias("tier"), "rows", "max_raw_id")
             for name, df in tiers_by_name.items()]
    allt = parts[0]
    for p in parts[1:]:
        allt = allt.unionByName(p)
    feed_max = parts[0].select(F.col("max_raw_id").alias("_feed_max"))
    return allt.crossJoin(F.broadcast(feed_max)).select(
        "tier", F.col("rows").cast("bigint"), "max_raw_id",
        (F.col("_feed_max") - F.col("max_raw_id")).alias("gap"))


def multi_city_businesses(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    """Top name+phone pairs of the master tier found in more than one city.

    Distinct cities are counted first; the city lists are gathered only for the k winners.
    """
    m = _master(spark, base_dir)
    return multi_city_report(m, k)


def multi_city_report(master: DataFrame, k: int = 30) -> DataFrame:
    pairs = master.groupBy("name", "phone_number", "city").agg(F.count(F.lit(1)).alias("n"))
    g = pairs.groupBy("name", "phone_number").agg(F.count(F.lit(1)).alias("city_count"),
                                                  F.sum("n").cast("bigint").alias("listings"))
    top = top_k(g.where(F.col("city_count") > 1),
                [F.desc("city_count"), F.desc("listings"), F.asc("name"), F.asc("phone_number")], k)
    cities = pairs.join(F.broadcast(top.select("name", "phone_number")), ["name", "phone_number"], "left_semi") \
        .groupBy("name", "phone_number").agg(F.array_join(F.sort_array(F.collect_list("city")), " | ")
                                             .alias("cities"))
    return top.join(cities, ["name", "phone_number"]).select(
        "name", "phone_number", F.col("city_count").cast("bigint"), "listings", "cities")


def duplicate_audit(master: DataFrame, k: int = 30) -> DataFrame:
    """Top k exact duplicate groups on (name, phone, city, category), ids and overall totals."""
    keys = ["name", "phone_number", "city", "category"]
    g = master.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    totals = g.agg(F.count(F.lit(1)).alias("all_groups"),
                   F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("all_extra"))
    top = top_k(g, [F.desc("copies")] + [F.asc(c) for c in keys], k)
    ids = master.join(F.broadcast(top.select(*keys)), keys, "left_semi").groupBy(*keys).agg(
        F.array_join(F.sort_array(F.collect_list("raw_id")).cast("array<string>"), ",").alias("ids"))
    return top.join(ids, keys).crossJoin(F.broadcast(totals)).select(
        *keys, F.col("copies").cast("bigint"), "ids", F.col("all_groups").cast("bigint"), "all_extra")


def write_audit_reports(master: DataFrame, out_dir: str) -> None:
    """Write the duplicate audit and the multi-city report of one master tier."""
    duplicate_audit(master).write.parquet(f"{out_dir}/duplicate_audit")
    multi_city_report(master).write.parquet(f"{out_dir}/multi_city_businesses")


def duplicate_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master-tier audit of exact duplicate groups; the multi-city report is written beside it."""
    out_dir = run_folder(spark, "master-audit")
    write_audit_reports(_master(spark, base_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/duplicate_audit")


def summary_by_state_category(raw: DataFrame) -> DataFrame:
    """Dashboard summary: rows per (state, category) of the raw tier (full replace)."""
    return raw.groupBy("state", "category").agg(F.count(F.lit(1)).alias("total"))


def dashboard_summary_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard summary rebuilt from the raw tier; readers see the old one until the new one is whole."""
    return replace_stored(summary_by_state_category(tiers.raw_tier_job(spark, base_dir)), f"{run_folder(spark, 'dashboard-summary')}/summary")


def watermark_resume_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the quality job resumes: last_id of the newest log row that has one, else 0."""
    log = read_table(spark, base_dir, "batch_log")
    return log.agg(
        F.coalesce(F.max_by("last_id", F.when(F.col("last_id").isNotNull(), F.col("log_id"))),
                   F.lit(0)).cast("bigint").alias("last_id"),
        F.count(F.lit(1)).cast("bigint").alias("batches"))


WATERMARK_RESUME_POINT_SQL = """
select coalesce((select last_id from batch_log where last_id is not null order by log_id desc limit 1), 0) as last_id,
       (select count(*) from batch_log) as batches
"""


def seven_day_trend(spark: SparkSession, base_dir: str,
                    now: datetime | str = "2026-01-01 00:00:00") -> DataFrame:
    """Daily batch-log sums over the seven days before ``now``."""
    log = read_table(spark, base_dir, "batch_log")
    since = F.lit(now).cast("timestamp") - F.expr("INTERVAL 7 DAYS")
    recent = log.where(F.col("logged_at") >= since)
    return recent.groupBy(F.to_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("total_processed").cast("bigint").alias("processed"),
        F.sum("valid_count").cast("bigint").alias("valid"),
        F.sum("missing_count").cast("bigint").alias("missing"),
        F.sum("duplicate_count").cast("bigint").alias("duplicate"))


SEVEN_DAY_TREND_SQL = """
select cast(timezone('UTC', logged_at) as date) as day, count(*) as batches,
       cast(sum(total_processed) as bigint) as processed, cast(sum(valid_count) as bigint) as valid,
       cast(sum(missing_count) as bigint) as missing, cast(sum(duplicate_count) as bigint) as duplicate
from batch_log where logged_at >= timestamptz '2026-01-01 00:00:00+00' - interval 7 days
group by 1
"""


def today_counts(spark: SparkSession, base_dir: str, today: date | str = "2025-12-31") -> DataFrame:
    """Batches and rows processed on one UTC day."""
    day = F.lit(today).cast("date").cast("timestamp")
    log = read_table(spark, base_dir, "batch_log").where((F.col("logged_at") >= day) & (F.col("logged_at") < day + F.expr("INTERVAL 1 DAY")))
    return log.agg(F.count(F.lit(1)).alias("batches"),
                   F.coalesce(F.sum("total_processed"), F.lit(0)).cast("bigint").alias("processed"),
                   F.coalesce(F.sum("valid_count"), F.lit(0)).cast("bigint").alias("valid"))


TODAY_COUNTS_SQL = """
select count(*) as batches, cast(coalesce(sum(total_processed), 0) as bigint) as processed,
       cast(coalesce(sum(valid_count), 0) as bigint) as valid
from batch_log where cast(timezone('UTC', logged_at) as date) = date '2025-12-31'
"""


# ---- repair of the clean tier --------------------------------------------------------------

def repair_city_state(clean: DataFrame, states: StateNames) -> DataFrame:
    """Drop digit-only addresses, drop rows that would collide once a state is moved out of the
    city, then move it (longest matching name wins, matching ignores case)."""
    kept = clean.where(~F.coalesce(F.col("address").rlike("^[0-9 ]+$"), F.lit(False)))
    hit = trailing_state(F.col("city"), states.full_names, case_sensitive=False, longest_first=True)
    tagged = kept.withColumn("_hit", F.when(F.col("state") == "unknown", hit))
    tagged = tagged.withColumn("_city2", F.when(F.col("_hit").isNotNull(),
                                                py_strip(F.left(F.col("city"), F.length("city") - F.length(F.col("_hit.name")) - 1))))
    movers = tagged.where(F.col("_hit").isNotNull())
    others = kept.select(F.col("name").alias("_n"), F.col("phone_number").alias("_p"),
                         F.col("address").alias("_a"), F.col("city").alias("_c"))
    clash = movers.join(others, (F.col("name") == F.col("_n")) & (F.col("phone_number") == F.col("_p"))
                        & (F.col("address") == F.col("_a")) & (F.col("_city2") == F.col("_c")), "left_semi")
    survivors = tagged.join(clash.select("raw_id"), "raw_id", "left_anti")
    return survivors.select(
        "raw_id", "name", "address", "phone_number",
        F.when(F.col("_hit").isNotNull(), F.col("_city2")).otherwise(F.col("city")).alias("city"),
        F.when(F.col("_hit").isNotNull(), F.col("_hit.state")).otherwise(F.col("state")).alias("state"),
        "validation_status")


def repair_city_state_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean tier after the city/state repair, stored as its next version."""
    return replace_stored(repair_city_state(_clean(spark, base_dir), read_states(spark, base_dir)), f"{run_folder(spark, 'clean-repair')}/clean")
