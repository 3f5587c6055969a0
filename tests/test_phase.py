"""Phase checks over several runs and against a plain statement of the duplicate rule."""

import re

import pytest
from pyspark.sql import functions as F

from listwise.functions.normalize import normalize_phone
from listwise.plans import phase
from listwise.sources.tables import read_states, read_table


def test_strict_duplicates_begin_like_the_address(spark, sf001):
    """A duplicate has an earlier passing row with its name and phone whose address begins with its own."""
    feed = {r["raw_id"]: r for r in read_table(spark, sf001, "feed_listings").collect()}
    statuses = {r["raw_id"]: r["validation_status"] for r in phase.phase_validate_strict(spark, sf001).collect()}
    earlier, expected = {}, {}
    for raw_id in sorted(i for i, s in statuses.items() if s in ("STRUCTURED", "DUPLICATE")):
        r = feed[raw_id]
        group = earlier.setdefault((r["name"].strip(), re.sub("[^0-9]", "", r["phone_number"])), [])
        address = r["address"].strip()
        expected[raw_id] = "DUPLICATE" if any(a.startswith(address) for a in group) else "STRUCTURED"
        group.append(address)
    assert "DUPLICATE" in expected.values()
    assert expected == {i: statuses[i] for i in expected}


@pytest.mark.parametrize("city_first", [False, True])
def test_several_runs_give_the_tiers_of_one(spark, sf001, tmp_path, city_first):
    feed, states = read_table(spark, sf001, "feed_listings"), read_states(spark, sf001) if city_first else None
    tiers = lambda store: [sorted(map(repr, spark.read.parquet(f"{store}/{tier}").collect())) for tier in ("validation", "clean")]
    phase.store_phase(feed.where("raw_id <= 7000"), f"{tmp_path}/store", states)
    first = tiers(f"{tmp_path}/store")
    # A run that stopped after the clean tier was written.
    stored = [spark.read.parquet(f"{tmp_path}/store/{tier}") for tier in ("validation", "clean")]
    phase.run_phase(feed, *stored, states)[1].write.mode("append").parquet(f"{tmp_path}/store/clean")
    for _ in range(2):
        phase.store_phase(feed, f"{tmp_path}/store", states)
    both = tiers(f"{tmp_path}/store")
    assert both == tiers(phase.stored_phase(spark, sf001, states))
    assert all(set(a) < set(b) for a, b in zip(first, both))


def test_phase_clean_tier_holds_each_business_once(spark, sf001):
    rows = phase.phase_clean_tier(spark, sf001)
    key = [F.rtrim(F.lower(F.left(c, F.lit(n)))) for c, n in (("name", 100), ("phone_number", 99), ("city", 50), ("address", 100))]
    assert rows.select(*key).distinct().count() == rows.count() > 0
    assert rows.where("website NOT LIKE 'http%' OR phone_number RLIKE '[^0-9]'").count() == 0


def test_clean_rows_are_found_without_folding_whole_rows(spark, sf001):
    clean = phase.phase_clean_rows(phase.phase_strict_statuses(read_table(spark, sf001, "feed_listings").where("raw_id <= 500")))
    assert "SortAggregate" not in clean._jdf.queryExecution().toString()


def test_a_phone_number_is_parsed_once(spark, sf001):
    feed = read_table(spark, sf001, "feed_listings")
    parsings = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("^0+")
    assert parsings(phase._checks(feed, False).select("invalid_format_fields")) == parsings(feed.select(normalize_phone("phone_number").alias("phone")))
