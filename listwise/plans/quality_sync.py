"""The quality sync as a job that writes its tiers and goes on where it stopped.

A store is a folder with these Parquet tables; every run adds one ``batch=<highest raw_id>`` part:

signatures  signatures seen so far with their first rows, which tell duplicates in later batches
tiers       the rows of three tiers. Each row is stored once and says which of them hold it:
            in_clean   one row per business key, whatever its status
            in_master  the first VALID row of each business key
            in_audit   rows found to be duplicates
log         one row per batch: its counts and highest raw_id, written last

Which rows go where is found on their ids and key digests alone; whole rows are shuffled once, to be written.

Rows above the log's highest raw_id are the next batch. A run that stopped before its log row is
repeated and overwrites its own parts; parts without a log row are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import StateNames
from ..session import run_folder
from ..sources.tables import read_states, read_table
from .tiers import (CLEAN_COLUMNS, MASTER_COLUMNS, business_digest, first_of_signature, joined_by_id, normalized_rows, validation_status,
                    with_problems, with_statuses)

LOG_SCHEMA = ("total_processed long, missing_count long, valid_count long, duplicate_count long, cleaned_count long, "
              "last_id long, batch long")
TIER_SCHEMA = ", ".join(f"{c} {'long' if c == 'raw_id' else 'int' if c == 'reviews_count' else 'double' if c == 'reviews_avg' else 'string'}"
                        for c in CLEAN_COLUMNS) + ", batch long"
TIERS = ("clean", "master", "audit")
#: What a batch finds out about a row: first of its signature, new in the clean tier, new in the master tier.
FIRST, CLEAN, MASTER = 1, 2, 4
SCHEMAS = {"log": LOG_SCHEMA, "signatures": "signature_hash string, first_id long, batch long",
           "tiers": TIER_SCHEMA + ", " + ", ".join(f"in_{tier} boolean" for tier in TIERS)}


def stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Rows of finished batches: of a table, or of one of the tiers."""
    read = lambda name: spark.read.schema(SCHEMAS[name]).option("basePath", store).option("pathGlobFilter", "*.parquet") \
        .parquet(f"{store}/{name}*")
    if table == "log":
        return read("log")
    rows = read("tiers").where(f"in_{table}").select(*CLEAN_COLUMNS, "batch") if table in TIERS else read(table)
    return rows.join(F.broadcast(read("log").select("batch")), "batch", "left_semi")


def new_in_tiers(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    """The ids of rows to add to either tier (``clean``, ``master``): the first of every business key that the stored tier lacks."""
    valid_id = F.when(F.col("validation_status") == "VALID", F.col("raw_id"))
    known = stored(spark, store, "tiers").where("in_clean OR in_master").groupBy(business_digest().alias("business")) \
        .agg(F.max("in_clean").alias("in_clean"), F.max("in_master").alias("in_master"))
    firsts = keys.groupBy("business").agg(F.min("raw_id").alias("clean"), F.min(valid_id).alias("master")) \
        .join(known.hint("shuffle_hash"), "business", "left")
    return firsts.select(*[F.when(~F.coalesce(f"in_{tier}", F.lit(False)), F.col(tier)).alias(tier) for tier in ("clean", "master")])


def sync_quality(feed: DataFrame, states: StateNames, store: str) -> int | None:
    """Run one batch: all rows above the stored watermark. Returns its highest raw_id, if there is any."""
    spark = feed.sparkSession
    for table, schema in SCHEMAS.items():  # tables of a new store are there, but empty
        spark.createDataFrame([], schema).drop("batch").write.mode("ignore").parquet(f"{store}/{table}/batch=-1")
    done = stored(spark, store, "log").agg(F.max("last_id")).first()[0]
    batch = feed if done is None else feed.where(F.col("raw_id") > done)
    last = batch.agg(F.max("raw_id")).first()[0]
    if last is None:
        return None

    def write(table: str, part: DataFrame) -> str:
        path = f"{store}/{table}/batch={last}"
        part.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path

    rows = normalized_rows(batch, states)
    known = stored(spark, store, "signatures").select("signature_hash")
    signatures = write("signatures", first_of_signature(rows).join(known.hint("shuffle_hash"), "signature_hash", "left_anti"))
    firsts = spark.read.schema("first_id long").parquet(signatures).select(F.col("first_id").alias("raw_id"), F.lit(FIRST).alias("mark"))

    keys = joined_by_id(with_problems(rows).select("raw_id", business_digest().alias("business"), "missing_fields", "invalid_format_fields"), firsts)
    new = new_in_tiers(spark, store, keys.withColumn("validation_status", validation_status(F.col("mark").isNotNull())))
    places = new.select(F.inline(F.array(*[F.struct(F.col(tier).alias("raw_id"), F.lit(mark).alias("mark"))
                                           for tier, mark in (("clean", CLEAN), ("master", MASTER))]))).where("raw_id IS NOT NULL")
    marks = firsts.union(places).groupBy("raw_id").agg(F.bit_or("mark").alias("mark"))
    has = lambda mark: F.coalesce(F.col("mark").bitwiseAND(mark) != 0, F.lit(False))
    status, counted = F.col("validation_status"), Observation()
    placed = with_statuses(joined_by_id(rows, marks), has(FIRST)).withColumns(
        {"in_clean": has(CLEAN), "in_master": has(MASTER), "in_audit": status == "DUPLICATE"}).drop("mark")
    counts = [F.count_if(status == s).alias(f"{s.lower()}_count") for s in ("MISSING", "VALID", "DUPLICATE")]
    write("tiers", placed.observe(counted, F.count(F.lit(1)).alias("total_processed"), *counts).where("in_clean OR in_master OR in_audit"))
    row = {**counted.get, "cleaned_count": counted.get["valid_count"], "last_id": last}
    write("log", spark.createDataFrame([row], LOG_SCHEMA.removesuffix(", batch long")))
    return last


_STORES: dict[tuple, str] = {}


def current(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A table of the store that this application keeps for a warehouse folder.

    The sync runs once for each state of the feed's files; all reports read what it has written.
    """
    feed = read_table(spark, base_dir, "feed_listings")
    state = feed.agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
    key = (spark.sparkContext.applicationId, base_dir, *state)
    if key not in _STORES:
        store = run_folder(spark, "quality-tiers")
        sync_quality(feed, read_states(spark, base_dir), store)
        _STORES[key] = store
    return stored(spark, _STORES[key], table).drop("batch")


def clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored clean tier: validated rows, one per business key."""
    return current(spark, base_dir, "clean")


def master_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored master tier: the first VALID row of each business key."""
    return current(spark, base_dir, "master").select(*MASTER_COLUMNS)


def quality_sync_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tiers after a sync of all rows above the logged watermark, with what that sync has added."""
    feed, states, store = read_table(spark, base_dir, "feed_listings"), read_states(spark, base_dir), run_folder(spark, "quality-sync")
    mark = F.lit(read_table(spark, base_dir, "batch_log").agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0])
    sync_quality(feed.where(F.col("raw_id") <= mark), states, store)
    sync_quality(feed, states, store)
    columns = ["raw_id", "signature_hash", "validation_status", "cleaning_status"]
    tiers = [stored(spark, store, t).select(*columns, F.lit(t == "clean").alias("in_clean"), F.lit(t == "master").alias("in_master"))
             for t in ("clean", "master")]
    return tiers[0].union(tiers[1]).groupBy(*columns).agg(F.max("in_clean").alias("in_clean"), F.max("in_master").alias("in_master")) \
        .withColumn("added", F.col("raw_id") > mark)
