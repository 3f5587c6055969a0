"""Assigning records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the shard's number;
the record goes to the shard with the highest score. A shard of weight w wins a share of
w / (sum of weights). Scores of the other shards do not change when a shard is added, so the
new shard takes its share and no record moves between the old ones.

Inside a shard every record gets a slot, gapless from 0: records are numbered within hash
buckets, and each bucket starts where the one before it ended. No task sees a whole shard.

Edge cases: all records with a null key, and all with one key, share a shard. Repeated rows get
slots of their own. A null text has only the fixed overhead as its size. An empty table gives
an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

SHARDS = 40
ROW_OVERHEAD = 16
SLOT_BUCKETS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, 0 to len(weights) - 1, that wins ``key``.

    -weight / ln(u) with u uniform in (0, 1) gives each shard its weighted share.
    """
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])

    def score(s: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((-s["weight"] / F.ln(u)).alias("score"), s["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def assign_slots(rows: DataFrame, group: str, order: Sequence[str], buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Add ``slot``: the rows of each ``group`` numbered from 0 without gaps.

    The offsets table has one row per group and bucket, so its size does not follow the rows.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n")) \
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return rows.withColumn("_row", F.row_number().over(within)) \
        .join(offsets, [group, "_bucket"]) \
        .withColumn("slot", F.col("_offset") + F.col("_row") - 1) \
        .drop("_bucket", "_row", "_offset")


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS,
                    next_weight: float = 1.0) -> DataFrame:
    """Shard and slot of every document, and its shard once one more shard is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, next_weight]).alias("grown_shard"))
    return assign_slots(rows, "shard", ["doc_id", "text_crc32", "size"]) \
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of equal weight by their doc_id."""
    return shard_documents(read_table(spark, base_dir, "documents"))
