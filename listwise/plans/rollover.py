"""Putting the quality sync's rules into force on tiers that the phase job has filled.

A store has three tables: ``clean`` holds the clean tier in parts, ``statuses`` the validation tier in versions, and
``control`` says in one row which of them count and up to which raw_id all rows are checked. A new
control row is written last and as one file, so a run either counts as a whole or changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import StateNames
from ..operators.writes import insert_first, newest_version, staged, write_version
from ..session import run_folder
from ..sources.tables import read_states, read_table
from .phase import PHASE_COLUMNS, phase_business_key, phase_clean_rows, phase_strict_statuses
from .tiers import quality_statuses

#: Both jobs' rows have these columns as texts; numbers are written as read or as parsed.
TIER_COLUMNS = PHASE_COLUMNS


def read_control(spark: SparkSession, store: str) -> dict:
    return spark.read.parquet(f"{store}/control/version={newest_version(spark, f'{store}/control')}").first().asDict()


def write_control(spark: SparkSession, store: str, clean: list[str], statuses: str | None, watermark: int) -> None:
    write_version(spark.createDataFrame([(clean, statuses, watermark)], "clean array<string>, statuses string, watermark long").coalesce(1),
                  f"{store}/control")


def write_part(rows: DataFrame, store: str, table: str) -> str:
    path = f"{store}/{table}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return path


def open_tiers(clean: DataFrame, statuses: DataFrame, store: str) -> None:
    """Start a store with the tiers as another job left them."""
    spark = clean.sparkSession
    spark.createDataFrame([], "clean array<string>").write.mode("ignore").parquet(f"{store}/control/version=0")
    last = statuses.agg(F.coalesce(F.max("raw_id"), F.lit(0))).first()[0]
    write_control(spark, store, [write_part(clean.select(*TIER_COLUMNS), store, "clean")], write_part(statuses, store, "statuses"), last)


def reset_validation(spark: SparkSession, store: str) -> None:
    """Clear the validation tier and go back to the first row; the clean tier stays."""
    write_control(spark, store, read_control(spark, store)["clean"], None, 0)


def check_again(feed: DataFrame, states: StateNames, store: str) -> None:
    """Check all rows above the watermark by the quality sync's rules and add what the clean tier lacks."""
    spark = feed.sparkSession
    control = read_control(spark, store)
    checked = staged(quality_statuses(feed, states).withColumnRenamed("reviews_avg", "reviews_average"))
    new = checked.where(F.col("raw_id") > control["watermark"])
    rows = new.select(*(F.col(c) if c == "raw_id" else F.col(c).cast("string").alias(c) for c in TIER_COLUMNS))
    clean = spark.read.parquet(*control["clean"])
    candidates = rows.join(clean.select("raw_id"), "raw_id", "left_anti").select(*TIER_COLUMNS)
    added = write_part(insert_first(clean, candidates, phase_business_key()), store, "clean")
    statuses = new.select("raw_id", "validation_status")
    if control["statuses"]:
        statuses = spark.read.parquet(control["statuses"]).select("raw_id", "validation_status").union(statuses)
    last = checked.agg(F.coalesce(F.max("raw_id"), F.lit(0))).first()[0]
    write_control(spark, store, [*control["clean"], added], write_part(statuses, store, "statuses"), max(last, control["watermark"]))


def clean_tier_rollover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and place in the clean tier of every row, before and after the new rules."""
    feed, store = read_table(spark, base_dir, "feed_listings"), run_folder(spark, "rollover")
    old = phase_strict_statuses(feed)
    open_tiers(phase_clean_rows(old), old.select("raw_id", "validation_status"), store)
    tiers = [read_control(spark, store)]
    reset_validation(spark, store)
    check_again(feed, read_states(spark, base_dir), store)
    tiers.append(read_control(spark, store))
    report = feed.select("raw_id")
    for when, name, tier in zip(("before", "after"), ("old", "new"), tiers):
        kept = spark.read.parquet(*tier["clean"]).select("raw_id", F.lit(True).alias(f"clean_{when}"))
        report = report.join(kept, "raw_id", "left").fillna(False, [f"clean_{when}"]) \
            .join(spark.read.parquet(tier["statuses"]).select("raw_id", F.col("validation_status").alias(f"{name}_status")), "raw_id", "left")
    return report.select("raw_id", "old_status", "new_status", "clean_before", "clean_after")
