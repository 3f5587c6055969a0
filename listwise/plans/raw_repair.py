"""Repairing the stored raw tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import later_copies
from ..operators.writes import newest_version, write_version
from ..sources.tables import read_table
from .raw_reports import coalesced, fixed_state

#: Columns that tiers written by older loads lack.
LOAD_COLUMNS = {"etl_version": "string", "processed_at": "timestamp", "task_id": "string", "file_hash": "string"}


def repaired_raw_tier(tier: DataFrame, keys: dict[str, Column] | None = None) -> DataFrame:
    """The tier with corrected state spellings and without later copies of a key."""
    copies = later_copies(tier, keys or coalesced("name", "phone_number", "city", "address")).select("raw_id")
    return tier.withColumn("state", fixed_state(F.col("state"))).join(copies, "raw_id", "left_anti").select(*tier.columns)


def rewrite_raw_tier(spark: SparkSession, store: str, keys: dict[str, Column] | None = None) -> DataFrame:
    """Repair the newest version of a stored tier; returns how many rows were corrected, deleted and kept.

    The repaired tier becomes the next version, so a failed run leaves the old tier whole.
    """
    newest = newest_version(spark, store)
    tier = spark.read.parquet(f"{store}/version={newest}")
    for name, kind in LOAD_COLUMNS.items():
        if name not in tier.columns:
            tier = tier.withColumn(name, F.lit(None).cast(kind))
    kept = spark.read.parquet(write_version(repaired_raw_tier(tier, keys), store)).agg(F.count(F.lit(1)).alias("kept"))
    changed = ~F.col("state").eqNullSafe(fixed_state(F.col("state")))
    return tier.agg(F.count_if(changed).alias("corrected"), F.count(F.lit(1)).alias("rows")).crossJoin(kept) \
        .select("corrected", (F.col("rows") - F.col("kept")).alias("deleted"), "kept")


def raw_tier_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw tier with states corrected and each business location left once."""
    return repaired_raw_tier(read_table(spark, base_dir, "feed_listings"))
