"""Streaming jobs: restarts continue without double counting; a second ingest adds nothing."""

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from listwise.functions.normalize import StateNames
from listwise.streaming import feeds


def _split_feed(spark, base, parts):
    folder = tempfile.mkdtemp(prefix="listwise-feed-")
    feed = spark.read.parquet(f"{base}/feed_listings.parquet")
    for i in range(parts):
        feed.where(F.pmod(F.col("raw_id"), F.lit(parts)) == i).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part{i}")
    return folder, feed


def test_daily_trend_restart_counts_once(spark, sf001):
    folder, feed = _split_feed(spark, sf001, 4)
    src = folder + "/incoming"
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = feed.schema
    for i in range(4):
        spark.read.parquet(f"{folder}/part{i}").write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        feeds.run_daily_load_partials(stream, out, ckpt)
    got = {r["load_date"]: (r["rows"], r["files"], r["late_rows"]) for r in feeds.daily_report(spark, out).collect()}
    want = {r["d"]: (r["rows"], r["files"], r["late"]) for r in feed.groupBy(F.to_date("loaded_at").alias("d")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_id").alias("files"),
        F.count_if(F.col("loaded_at") > F.col("uploaded_at") + F.expr("INTERVAL 1 DAY")).alias("late")).collect()}
    assert got == want


def test_ingest_second_run_adds_nothing(spark, sf001):
    rows = pq.read_table(f"{sf001}/state_lookup.parquet").to_pylist()
    states = StateNames.from_table(spark.createDataFrame(rows))
    folder = tempfile.mkdtemp(prefix="listwise-ingest-")
    feed = spark.read.parquet(f"{sf001}/feed_listings.parquet")
    src = folder + "/incoming"
    feed.where("raw_id <= 6000").write.mode("overwrite").parquet(src)

    def stream():
        return spark.readStream.schema(feed.schema).parquet(src)
    feeds.run_ingest(stream(), states, folder)
    first = spark.read.parquet(f"{folder}/raw").count()
    feed.where("raw_id > 6000").write.mode("append").parquet(src)
    feeds.run_ingest(stream(), states, folder)
    second = spark.read.parquet(f"{folder}/raw")
    feeds.run_ingest(stream(), states, folder)
    third = spark.read.parquet(f"{folder}/raw").count()
    assert second.count() == third
    assert first < second.count()
    from listwise.plans.tiers import raw_tier
    batch = raw_tier(feed, states)
    assert {r[0] for r in second.select("raw_id").collect()} == {r[0] for r in batch.select("raw_id").collect()}


def test_tables_of_many_files_stream_like_one_file(spark, sf001, tmp_path):
    for table, files in (("feed_listings", 5), ("state_lookup", 1)):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(files).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(feeds.daily_load_trend(spark, str(tmp_path))) == rows(feeds.daily_load_trend(spark, sf001))
    ids = lambda folder: rows(feeds.ingest_feed_to_raw(spark, folder).select("raw_id"))
    assert ids(str(tmp_path)) == ids(sf001)
