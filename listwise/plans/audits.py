"""Reports that explain what is odd in the feed: why businesses repeat, how cities are spelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.normalize import StateNames, alias_key, extract_state_from_city, normalize_state, state_in_text
from ..functions.text import collapse_space, is_blank, is_null_or_empty
from ..operators.ordering import top_k
from ..operators.writes import materialize
from ..sources.tables import read_states, read_table

BUSINESS = ("name", "phone_number", "city")
DETAILS = ("address", "category", "subcategory", "area", "state", "website", "reviews_count", "reviews_average")


def explained_duplicates(listings: DataFrame, k: int = 30) -> DataFrame:
    """All rows of the ``k`` businesses with the most rows, each compared with the first one.

    A business is a name, phone number and city; rows without a name or number are no business. ``origin`` tells where a
    row comes from: the 'first' one, the 'same line' of the same file loaded again, the 'same file' or an 'other file'.
    ``differs`` lists the columns with another value than the first row.
    """
    rows = listings.where(~is_null_or_empty("name") & ~is_null_or_empty("phone_number")).withColumn("city", F.coalesce("city", F.lit("")))
    groups = rows.groupBy(*BUSINESS).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    order = [F.desc("copies"), *BUSINESS]
    # At most k rows are left to number.
    top = materialize(top_k(groups, order, k).withColumn("group_no", F.row_number().over(Window.orderBy(*order))))
    members = rows.join(F.broadcast(top), list(BUSINESS))
    first = members.groupBy("group_no").agg(F.min_by(F.struct("raw_id", "file_id", "line_no", *DETAILS), "raw_id").alias("first"))
    same = lambda c: F.col(c).eqNullSafe(F.col(f"first.{c}"))
    origin = F.when(same("raw_id"), "first").when(same("file_id") & same("line_no"), "same line") \
        .when(same("file_id"), "same file").otherwise("other file")
    return members.join(F.broadcast(first), "group_no").select(
        "group_no", *BUSINESS, "copies", "raw_id", "file_name", "line_no", origin.alias("origin"),
        F.array_join(F.array_compact(F.array(*(F.when(~same(c), F.lit(c)) for c in DETAILS))), ",").alias("differs"))


def duplicate_group_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the feed's most repeated businesses side by side, with where they come from and how they differ."""
    return explained_duplicates(read_table(spark, base_dir, "feed_listings"))


DUPLICATE_GROUP_DETAILS_SQL = """
with r as (select * replace (coalesce(city, '') as city) from feed_listings where name <> '' and phone_number <> ''),
g as (select name, phone_number, city, count(*) as copies from r group by name, phone_number, city having count(*) > 1),
top as (select *, row_number() over (order by copies desc, name, phone_number, city) as group_no from g order by group_no limit 30),
m as (select group_no, copies, r.* from r join top using (name, phone_number, city)),
f as (select * from m qualify row_number() over (partition by group_no order by raw_id) = 1)
select group_no, m.name, m.phone_number, m.city, m.copies, m.raw_id, m.file_name, m.line_no,
       case when m.raw_id = f.raw_id then 'first' when m.file_id = f.file_id and m.line_no = f.line_no then 'same line'
            when m.file_id = f.file_id then 'same file' else 'other file' end as origin,
       concat_ws(',', case when m.address is distinct from f.address then 'address' end,
                 case when m.category is distinct from f.category then 'category' end,
                 case when m.subcategory is distinct from f.subcategory then 'subcategory' end,
                 case when m.area is distinct from f.area then 'area' end,
                 case when m.state is distinct from f.state then 'state' end,
                 case when m.website is distinct from f.website then 'website' end,
                 case when m.reviews_count is distinct from f.reviews_count then 'reviews_count' end,
                 case when m.reviews_average is distinct from f.reviews_average then 'reviews_average' end) as differs
from m join f using (group_no)
"""


def city_spellings(listings: DataFrame, states: StateNames) -> DataFrame:
    """For each state and city: its rows, its spellings from the most used one on, and how rows share addresses.

    Cities are the same if their letters and digits are, whatever the case; a city in another script is its own spelling.
    A state missing in a row may stand in its city text. ``busiest_address`` has the most rows; blank addresses don't count.
    """
    # The texts are worked on once for each different place, not once for each row.
    places = listings.groupBy("city", "state", "address").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("_place", extract_state_from_city("city", "state", states)) \
        .withColumn("spelling", collapse_space("_place.city_out")).withColumn("_state", normalize_state("_place.state_out", states))
    missing = F.col("_state").isin("", "unknown")
    places = places.select(
        F.when(missing, F.coalesce(state_in_text("spelling", states), F.lit("unknown"))).otherwise(F.col("_state")).alias("state"),
        F.when(alias_key("spelling") != "", alias_key("spelling")).otherwise(F.col("spelling")).alias("city"),
        "spelling", "address", "n")
    key = ["state", "city"]
    spelled = places.groupBy(*key, "spelling").agg(F.sum("n").alias("n")).groupBy(*key).agg(
        F.sum("n").alias("rows"), F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "spelling"))),
                                              lambda s: s["spelling"]).alias("spellings"))
    addressed = places.where(~is_blank("address")).groupBy(*key, "address").agg(F.sum("n").alias("n")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("addresses"), F.min_by("address", F.struct(-F.col("n"), "address")).alias("busiest_address"),
        F.max("n").alias("busiest_rows"))
    return spelled.join(addressed, key, "left").fillna(0, ["addresses", "busiest_rows"])


def city_spelling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the feed spells each city, and its most crowded address."""
    return city_spellings(read_table(spark, base_dir, "feed_listings"), read_states(spark, base_dir))
