"""Written tiers and merged records. Rows that are not from the tables are made up for the tests."""

from pyspark.sql import functions as F

from listwise.plans import  quality_sync, raw_repair, tiers
from listwise.sources.tables import read_states, read_table


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=lambda r: r[0])


def test_batches_give_the_same_tiers_as_one_run(spark, sf001, tmp_path):
    feed, states, store = read_table(spark, sf001, "feed_listings"), read_states(spark, sf001), str(tmp_path)
    for limit in (4000, 9000):
        quality_sync.sync_quality(feed.where(F.col("raw_id") <= limit), states, store)
    # A batch that stopped before its log row leaves parts that nobody reads.
    feed.limit(5).select(F.lit("x").alias("signature_hash")).write.parquet(f"{store}/signatures/batch=12345678")
    last = quality_sync.sync_quality(feed, states, store)
    assert last == feed.agg(F.max("raw_id")).first()[0]
    assert quality_sync.sync_quality(feed, states, store) is None
    statuses = tiers.quality_statuses(feed, states)
    columns = ("raw_id", "signature_hash", "validation_status", "cleaning_status")
    assert rows_of(quality_sync.stored(spark, store, "clean"), *columns) == rows_of(tiers.clean_tier(statuses), *columns)
    assert rows_of(quality_sync.stored(spark, store, "master"), "raw_id") == rows_of(tiers.master_tier(statuses), "raw_id")
    duplicates = statuses.where("validation_status = 'DUPLICATE'")
    assert rows_of(quality_sync.stored(spark, store, "audit"), "raw_id") == rows_of(duplicates, "raw_id")
    log = quality_sync.stored(spark, store, "log").agg(F.sum("total_processed"), F.sum("duplicate_count"), F.count("last_id")).first()
    assert tuple(log) == (feed.count(), duplicates.count(), 3)


def test_reports_read_the_stored_tiers(spark, sf001):
    assert rows_of(quality_sync.clean_listings(spark, sf001), *tiers.CLEAN_COLUMNS) == \
        rows_of(tiers.quality_sync_clean_master(spark, sf001), *tiers.CLEAN_COLUMNS)
    assert len({path for key, path in quality_sync._STORES.items() if key[1] == sf001}) == 1


def test_tiers_are_filled_without_folding_whole_rows(spark, sf001):
    feed, states = read_table(spark, sf001, "feed_listings"), read_states(spark, sf001)
    for rows in (tiers.raw_tier(feed, states), tiers.quality_statuses(feed, states)):
        plan = rows._jdf.queryExecution().toString()
        assert "SortAggregate" not in plan and "Scan ExistingRDD" not in plan


def test_rows_are_stored_once_and_their_marks_never_broadcast(spark, sf001, tmp_path):
    feed, states = read_table(spark, sf001, "feed_listings"), read_states(spark, sf001)
    quality_sync.sync_quality(feed, states, str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/tiers")
    assert kept.count() == kept.select("raw_id").distinct().count()
    assert "BroadcastHashJoin" not in tiers.quality_statuses(feed, states)._jdf.queryExecution().executedPlan().toString()


def test_rows_move_without_digests(spark, sf001, tmp_path):
    feed, states = read_table(spark, sf001, "feed_listings"), read_states(spark, sf001)
    quality_sync.sync_quality(feed, states, str(tmp_path))
    assert "business" not in spark.read.parquet(f"{tmp_path}/tiers").columns
    assert not {"business", "signature_hash"} & set(tiers.normalized_rows(feed, states).columns)


def test_raw_tier_reads_no_stored_signature(spark, sf001):
    rows = tiers.raw_tier(read_table(spark, sf001, "feed_listings"), read_states(spark, sf001))
    assert "row_signature" in rows.columns and all("row_signature" not in spark.read.parquet(f).columns for f in rows.inputFiles()[:1])


def test_raw_tier_is_repaired_once(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "feed_listings")
    feed.write.parquet(f"{tmp_path}/version=1")
    corrected, deleted, kept = raw_repair.rewrite_raw_tier(spark, str(tmp_path)).first()
    assert corrected and deleted and deleted + kept == feed.count()
    assert tuple(raw_repair.rewrite_raw_tier(spark, str(tmp_path)).first()) == (0, 0, kept)
    assert set(raw_repair.LOAD_COLUMNS) < set(spark.read.parquet(f"{tmp_path}/version=3").columns)
