"""Versions of the businesses in the master table over successive CSV loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .master_load import UPDATED_ON_CONFLICT, prepared_master_rows

HISTORY_COLUMNS = ("global_business_id", "version", "file_name", "line_no", "changed", *UPDATED_ON_CONFLICT, "current")


def business_versions(feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The versions that the rows of ``feed`` make; with ``stored`` they follow its current versions.

    A row makes a version if it differs from the row before in one of the columns that an upsert changes.
    """
    rows = prepared_master_rows(feed).select("global_business_id", *UPDATED_ON_CONFLICT, "_seq", F.lit(0).cast("long").alias("_stored"))
    if stored is not None:
        rows = rows.unionByName(stored.where("current").select("global_business_id", *UPDATED_ON_CONFLICT, F.col("version").alias("_stored"),
                                                               F.struct(F.lit("").alias("file_name"), F.lit(-1).alias("line_no")).alias("_seq")))
    order = Window.partitionBy("global_business_id").orderBy(F.col("_stored").desc(), "_seq")
    before = F.lag(F.struct(*UPDATED_ON_CONFLICT)).over(order)
    changed = F.filter(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in UPDATED_ON_CONFLICT)), lambda c: c.isNotNull())
    rows = rows.withColumn("_before", before) \
        .withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed)) \
        .where("_before IS NULL OR size(changed) > 0")
    return rows.withColumn("version", F.first("_stored").over(order) + F.row_number().over(order) - F.when(F.first("_stored").over(order) > 0, 1).otherwise(0)) \
        .withColumn("current", F.lead("version").over(order).isNull()) \
        .where("_stored = 0").select("global_business_id", F.col("version").cast("long"), "_seq.*", "changed", *UPDATED_ON_CONFLICT, "current")


def extended_history(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """The stored history and what a later load adds; stored versions stay, but may no longer be current."""
    added = business_versions(feed, stored)
    renewed = added.where("current").select("global_business_id", F.lit(True).alias("renewed"))
    old = stored.join(renewed, "global_business_id", "left").withColumn("current", F.col("current") & F.col("renewed").isNull())
    return old.select(*HISTORY_COLUMNS).unionByName(added)


def master_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every business in the master CSV rows, and which columns changed."""
    return business_versions(read_table(spark, base_dir, "master_feed"))
