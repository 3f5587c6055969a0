"""Giving listings without a known state or city their place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import StateNames, normalized_listing_columns
from ..functions.text import py_strip
from ..operators.writes import materialize
from ..sources.tables import read_states, read_table


def filled_places(listings: DataFrame, states: StateNames) -> DataFrame:
    """raw_id, city, state and where the state comes from: 'row', 'home' or 'name'.

    The home of a city is the known state that most of its listings have. A blank city is looked for in the
    address, from the end. A city without a home may hold the name of a state.
    """
    known = F.col("state").isin(sorted(set(states.alias.values())))
    rows = materialize(listings.select("raw_id", F.lower("city").alias("city"), F.when(known, F.col("state")).alias("state"), "address"))
    homes = rows.where("city != '' AND state IS NOT NULL").groupBy("city", "state").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(F.col("city").alias("home_city")).agg(F.min_by("state", F.struct(-F.col("n"), "state")).alias("home"))
    parts = rows.where("city = ''").select("raw_id", F.posexplode(F.split("address", ",")).alias("at", "part")) \
        .withColumn("part", F.lower(py_strip(F.col("part"))))
    named = parts.join(homes, F.col("part") == F.col("home_city")).groupBy("raw_id").agg(F.max_by("part", "at").alias("found"))
    placed = rows.join(named, "raw_id", "left").withColumn("city", F.when(F.col("city") != "", F.col("city")).otherwise(F.col("found")))
    placed = placed.join(homes, F.col("city") == F.col("home_city"), "left")
    by_name = reduce(lambda found, name: F.when(F.col("city").contains(name.lower()), name).otherwise(found),
                     [state for _, state in reversed(states.full_names)], F.lit(None).cast("string"))
    source = F.when(F.col("state").isNotNull(), "row").when(F.col("home").isNotNull(), "home").when(by_name.isNotNull(), "name")
    return placed.select("raw_id", "city", F.coalesce("state", "home", by_name).alias("state"), source.alias("state_from"))


def missing_place_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and state of every listing, filled in from its address and from other listings where it has none."""
    states = read_states(spark, base_dir)
    return filled_places(normalized_listing_columns(read_table(spark, base_dir, "feed_listings"), states), states)
