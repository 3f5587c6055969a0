"""Ranking and paging without pulling a group or a whole table into one task.

``ranked_within`` numbers rows inside groups (or over the whole frame) in a given order.
A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` would place a whole group in one
task; a group may hold a third of all rows, so instead:

1. range-partition and sort by (group, order) - a hot group is spread over many tasks;
2. the position of a row inside its partition comes from ``monotonically_increasing_id``
   (consecutive within a partition, in sorted order), plus the row count of all earlier
   partitions (a table with one row per partition, broadcast); the tagged rows are
   checkpointed once so both uses see the same partition boundaries;
3. the global position of each group's first row comes from a partial aggregation, joined
   back on the group key (adaptive execution splits a skewed join partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .writes import materialize


def ranked_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group under ``order``.

    ``order`` must make the order total (end it with a unique column) for a stable result.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Partition sizes and positions must come from one evaluation of the range partitioning:
    # the sampled range bounds of two evaluations need not agree. A reliable checkpoint (in
    # the cluster's checkpoint folder) pins it.
    tagged = materialize(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    gpos = tagged.join(F.broadcast(offsets), "_pid", "left") \
        .withColumn("_gpos", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
    if not group_cols:
        out = gpos.withColumn(name, (F.col("_gpos") + 1).cast("int"))
    else:
        firsts = gpos.groupBy(*group_cols).agg(F.min("_gpos").alias("_first"))
        joined = gpos.join(firsts.select(*[F.col(g).alias(f"_fg_{g}") for g in group_cols], "_first"),
                           [gpos[g].eqNullSafe(F.col(f"_fg_{g}")) for g in group_cols], "inner")
        out = joined.withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("int")) \
            .drop(*[f"_fg_{g}" for g in group_cols])
    return out.drop("_pid", "_mid", "_local", "_offset", "_gpos", "_first")


def offset_page(df: DataFrame, order: list[Column], page: int, limit: int) -> DataFrame:
    """Rows (page-1)*limit+1 .. page*limit of the order; a top-(page*limit), not a full sort."""
    start = max(page - 1, 0) * limit
    return df.orderBy(*order).offset(start).limit(limit)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of an order (TakeOrdered: per-task heaps, no full sort)."""
    return df.orderBy(*order).limit(k)


def stored_positions(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of rows read from Parquet files, and each row's ``position`` (0, 1, ...) in the files.

    A sorted write numbers its files in the order of the sort, so the position keeps that order.
    """
    place = rows.metadataColumn("_metadata")
    placed = rows.select(*columns, place["file_name"].alias("_file"), place["row_index"].alias("_row"))
    sizes = placed.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    # One row for each file. From 100,000 files on, their numbers have more digits.
    before = sizes.selectExpr("_file", "sum(_rows) OVER (ORDER BY length(_file), _file) - _rows AS _before")
    return placed.join(F.broadcast(before), "_file").select(*columns, (F.col("_before") + F.col("_row")).alias("position"))
