"""Mixing sources to target weights along a curriculum.

Every source gets a share of the training words by its weight. A source can be repeated at
most ``MAX_EPOCHS`` times: what it cannot supply is shared out among the others by weight.

The weight of a source also varies over the run. It changes linearly from ``start`` to ``end``
between training times 0 and 1; its integral says how much of the source is due by each time.
A document covers a stretch of its source's words (in a fixed pseudo-random order, one pass
after the other). Inverting the integral at the middle of the stretch gives the time at which
the document is trained on. Stretches beyond the source's target are not taken. Documents
sorted by this position are the training order.

The running sums use one row per source and hash bucket, so no task sees a whole source.

Edge cases: a null text has no words and is taken with none; a null source is a source of its
own, last in order. Repeated rows are separate documents. A source without words has target 0.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: Start and end of the schedule for each weight: light sources come early, heavy ones late.
SCHEDULE = {1: (1.5, 0.5), 2: (1.0, 1.0), 3: (0.5, 1.5)}
BUCKETS = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add weight and target to one row per source (source, source_size).

    With capped sources at max_epochs * size, the others get level * weight, where the level
    makes all targets add up to all sizes. In the order of capacity per weight the capped
    sources come first, so running sums find the level without iterating.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS)) + 1)
    rows = sizes.withColumn("weight", weight) \
        .withColumn("cap", F.lit(max_epochs) * F.col("source_size")) \
        .withColumn("total", F.sum("source_size").over(everything))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    rows = rows.withColumn("level", level)
    fits = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    rows = rows.withColumn("level", F.max(fits).over(everything))
    return rows.select("source", "source_size", "weight",
                       F.least(F.col("cap").cast("double"),
                               F.coalesce(F.col("level") * F.col("weight"), F.col("cap").cast("double"))).alias("target"))


def time_of_share(share: Column, start: Column, end: Column) -> Column:
    """The time t in 0..1 by which ``share`` of a source is due.

    The integral of start + (end - start) * t, over its value at 1, equals the share.
    """
    slope = end - start
    total = (start + end) / 2
    return F.when(slope == 0, share).otherwise(
        (F.sqrt(start * start + 2 * slope * total * share) - start) / slope)


def curriculum(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add source_size, target, taken and positions to rows with doc_id, source and size.

    ``positions`` holds one training time for each time that the document is taken.
    """
    rows = rows.withColumn("_order", F.xxhash64("doc_id", "size")) \
        .withColumn("_bucket", F.pmod(F.col("_order"), F.lit(buckets)))
    parts = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    parts = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))) \
        .select(F.col("p.source").alias("_source"), F.col("_bucket").alias("_part"),
                "_offset", "source_size", "weight", "target")

    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(parts, rows["source"].eqNullSafe(parts["_source"]) & (rows["_bucket"] == parts["_part"]))

    middle = F.col("_offset") + F.col("_before") + F.col("size") / 2
    copies = F.when(F.col("size") == 0, F.when(F.col("target") > 0, 1).otherwise(0)).otherwise(
        F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size")))).cast("int")
    start, end = (F.element_at(F.create_map(*[F.lit(x) for w, ends in SCHEDULE.items() for x in (w, ends[i])]),
                               F.col("weight")) for i in (0, 1))
    rows = rows.withColumn("_copies", copies).withColumn("_middle", middle) \
        .withColumn("_start", start).withColumn("_end", end)
    passes = F.when(F.col("_copies") > 0, F.sequence(F.lit(0), F.col("_copies") - 1)) \
        .otherwise(F.array().cast("array<int>"))
    share = lambda k: F.least(F.lit(1.0), (k * F.col("source_size") + F.col("_middle")) / F.col("target"))
    return rows.withColumn("taken", F.col("size") * F.col("_copies")) \
        .withColumn("positions", F.transform(passes, lambda k: time_of_share(share(k), F.col("_start"), F.col("_end")))) \
        .drop("_order", "_bucket", "_before", "_source", "_part", "_offset", "_copies", "_middle", "_start", "_end",
              "weight")


def training_order(docs: DataFrame) -> DataFrame:
    """The documents as the run reads them: each as often as it is taken, sorted by position."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    return curriculum(rows).select("doc", "doc_id", F.explode("positions").alias("position")) \
        .orderBy("position", "doc_id").select("doc.*")


def curriculum_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and when, for all documents.

    Sorted by the first position; documents that the mix leaves out come first.
    """
    docs = read_table(spark, base_dir, "documents")
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return curriculum(rows) \
        .select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"),
                "positions") \
        .orderBy("position", "doc_id")
