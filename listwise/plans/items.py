"""Jobs over the combined item listings of the directory sources.

Completeness rules, search, duplicate listing and the multi-source business reports that
the listing dashboards show. Group-wise reports fold rows with partial aggregation first;
per-group lists are only ever lists of the few distinct sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import mean_half_up
from ..functions.text import contains_ci, is_null_or_empty
from ..operators.dedupe import as_stored, later_copies
from ..session import run_folder
from ..sources.tables import read_table

PHONE_COLUMNS = ("phone_no_1", "phone_no_2", "phone_no_3", "virtual_phone_no", "whatsapp_no")
ITEM_DUPLICATE_KEYS = ("name", "category", "sub_category", "email", "city", "area", "address")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_listings")


def _all(cs: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cs)


def _any(cs: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cs)


def is_complete_item() -> Column:
    """Name, category, sub_category, area and city present and at least one phone present."""
    required = [~is_null_or_empty(c) for c in ("name", "category", "sub_category", "area", "city")]
    return _all(required) & _any([~is_null_or_empty(p) for p in PHONE_COLUMNS])


def item_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item listing with its complete flag."""
    return _items(spark, base_dir).select("id", is_complete_item().alias("complete"))


ITEM_COMPLETENESS_SQL = """
select id,
  (coalesce(name, '') <> '' and coalesce(category, '') <> '' and coalesce(sub_category, '') <> ''
   and coalesce(area, '') <> '' and coalesce(city, '') <> ''
   and (coalesce(phone_no_1, '') <> '' or coalesce(phone_no_2, '') <> '' or coalesce(phone_no_3, '') <> ''
        or coalesce(virtual_phone_no, '') <> '' or coalesce(whatsapp_no, '') <> '')) as complete
from item_listings
"""


def is_incomplete_for_export() -> Column:
    """Export rule: a required text blank, no phone at all, or address and area missing alike."""
    blank_text = _any([is_null_or_empty(c) for c in ("name", "category", "sub_category", "city")])
    no_phone = _all([is_null_or_empty(p) for p in PHONE_COLUMNS])
    place = ((F.col("address").isNull() & F.col("area").isNull())
             | ((F.col("address") == "") & (F.col("area") == "")))
    return blank_text | no_phone | F.coalesce(place, F.lit(False))


def item_incomplete_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incomplete item listings; the whole rows are written as CSV."""
    export_incomplete_items(_items(spark, base_dir), f"{run_folder(spark, 'incomplete-items')}/csv")
    return _items(spark, base_dir).where(is_incomplete_for_export()).select(
        "id", "name", "category", "sub_category", "city", "area", "address")


ITEM_INCOMPLETE_EXPORT_SQL = """
select id, name, category, sub_category, city, area, address from item_listings
where coalesce(name, '') = '' or coalesce(category, '') = '' or coalesce(sub_category, '') = ''
   or coalesce(city, '') = ''
   or (coalesce(phone_no_1, '') = '' and coalesce(phone_no_2, '') = '' and coalesce(phone_no_3, '') = ''
       and coalesce(virtual_phone_no, '') = '' and coalesce(whatsapp_no, '') = '')
   or (address is null and area is null) or (address = '' and area = '')
"""


def export_incomplete_items(items: DataFrame, out_path: str) -> None:
    """Write the incomplete item listings, every item column, as CSV with a header row."""
    items.where(is_incomplete_for_export()).write.option("header", True).option("escape", '"').csv(out_path)


def listing_search(spark: SparkSession, base_dir: str, q: str = "tiffin") -> DataFrame:
    """Case-insensitive literal search in name, address, category or city."""
    hit = _any([F.coalesce(contains_ci(c, q), F.lit(False)) for c in ("name", "address", "category", "city")])
    return _items(spark, base_dir).where(hit).select("id", "name", "city", "category")


LISTING_SEARCH_SQL = """
select id, name, city, category from item_listings
where contains(lower(name), 'tiffin') or contains(lower(address), 'tiffin')
   or contains(lower(category), 'tiffin') or contains(lower(city), 'tiffin')
"""


def typed_location_search(spark: SparkSession, base_dir: str, kind: str = "cafe",
                          q: str = "pune") -> DataFrame:
    """Listings of one category whose city or name contains the keyword."""
    hit = F.coalesce(contains_ci("city", q), F.lit(False)) | F.coalesce(contains_ci("name", q), F.lit(False))
    return _items(spark, base_dir).where((F.col("category") == kind) & hit).select("id", "name", "city")


TYPED_LOCATION_SEARCH_SQL = """
select id, name, city from item_listings
where category = 'cafe' and (contains(lower(city), 'pune') or contains(lower(name), 'pune'))
"""


def distinct_value_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-blank categories and cities for filter menus."""
    items = _items(spark, base_dir)
    parts = [items.select(F.lit(k).alias("kind"), F.col(c).alias("value")).where(~is_null_or_empty(c))
             for k, c in (("category", "category"), ("city", "city"))]
    return parts[0].unionByName(parts[1]).distinct()


DISTINCT_VALUE_LISTS_SQL = """
select distinct 'category' as kind, category as value from item_listings where coalesce(category, '') <> ''
union all
select distinct 'city' as kind, city as value from item_listings where coalesce(city, '') <> ''
"""


def item_duplicate_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every repeat of an earlier listing on seven fields, with its group's first id."""
    items = _items(spark, base_dir)
    pairs = later_copies(items, as_stored(*ITEM_DUPLICATE_KEYS), id_col="id", null_safe=True,
                         out_id="id").withColumnRenamed("keep_id", "first_id")
    rows = pairs.join(items.select("id", "name", "city"), "id")
    total = pairs.agg(F.count(F.lit(1)).alias("total_duplicates"))
    return rows.crossJoin(F.broadcast(total)).select("id", "first_id", "name", "city", "total_duplicates")


ITEM_DUPLICATE_EXTRAS_SQL = """
with r as (select id, name, city,
                  min(id) over (partition by name, category, sub_category, email, city, area, address) as first_id
           from item_listings)
select id, first_id, name, city, count(*) over () as total_duplicates from r where id <> first_id
"""


def source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per source and the distinct non-blank cities and categories each covers."""
    items = _items(spark, base_dir)
    city = F.when(~is_null_or_empty("city"), F.col("city"))
    cat = F.when(~is_null_or_empty("category"), F.col("category"))
    return items.groupBy("source").agg(F.count(F.lit(1)).alias("listings"),
                                       F.countDistinct(city).alias("cities"),
                                       F.countDistinct(cat).alias("categories"))


SOURCE_COUNTS_SQL = """
select source, count(*) as listings,
       count(distinct case when coalesce(city, '') <> '' then city end) as cities,
       count(distinct case when coalesce(category, '') <> '' then category end) as categories
from item_listings group by source
"""


def business_sources(items: DataFrame) -> DataFrame:
    """Per (name, category): listings, distinct sources and their sorted list."""
    return items.groupBy("name", "category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sort_array(F.collect_set("source")).alias("source_list"))


def multi_source_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses by name and category with listing count and the sources carrying them."""
    g = business_sources(_items(spark, base_dir))
    return g.select("name", "category", "listings",
                    F.size("source_list").cast("bigint").alias("source_count"),
                    F.array_join("source_list", ",").alias("sources"))


MULTI_SOURCE_BUSINESSES_SQL = """
select name, category, count(*) as listings, count(distinct source) as source_count,
       string_agg(distinct source, ',' order by source) as sources
from item_listings group by name, category
"""


def source_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique businesses, listings, multi-source count and the dominant source."""
    g = business_sources(_items(spark, base_dir))
    head = g.agg(F.count(F.lit(1)).alias("unique_businesses"),
                 F.coalesce(F.sum("listings"), F.lit(0)).cast("bigint").alias("total_listings"),
                 F.count_if(F.size("source_list") >= 2).cast("bigint").alias("multi_source"))
    per_source = g.select(F.explode("source_list").alias("source")).groupBy("source").agg(
        F.count(F.lit(1)).alias("groups"))
    dominant = per_source.agg(
        F.min_by(F.struct(F.col("source").alias("dominant_source"), F.col("groups").alias("dominant_groups")),
                 F.struct((-F.col("groups")).alias("g"), F.col("source").alias("s"))).alias("d"))
    return head.crossJoin(dominant).select("unique_businesses", "total_listings", "multi_source",
                                           "d.dominant_source", "d.dominant_groups")


SOURCE_KPIS_SQL = """
with g as (select name, category, count(*) as listings, count(distinct source) as sc
           from item_listings group by name, category),
s as (select source, count(*) as groups from (select distinct name, category, source from item_listings) x
      group by source),
d as (select source, groups from s order by groups desc, source limit 1)
select (select count(*) from g) as unique_businesses, (select cast(coalesce(sum(listings), 0) as bigint) from g) as total_listings,
       (select count(*) from g where sc >= 2) as multi_source, d.source as dominant_source, d.groups as dominant_groups
from d
"""


def category_source_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: businesses, mean sources per business, verified (3+) and single-source counts."""
    g = business_sources(_items(spark, base_dir)).withColumn("sc", F.size("source_list"))
    a = g.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"),
                                  F.sum("sc").alias("_sum"),
                                  F.count_if(F.col("sc") >= 3).cast("bigint").alias("verified"),
                                  F.count_if(F.col("sc") == 1).cast("bigint").alias("single"))
    return a.select("category", "businesses",
                    mean_half_up(F.col("_sum"), F.col("businesses"), 1).alias("avg_sources"),
                    "verified", "single")


CATEGORY_SOURCE_BREAKDOWN_SQL = """
with g as (select name, category, count(distinct source) as sc from item_listings group by name, category)
select category, count(*) as businesses,
       cast(((20 * sum(sc) + count(*)) // (2 * count(*))) as double) / 10 as avg_sources,
       count(*) filter (where sc >= 3) as verified, count(*) filter (where sc = 1) as single
from g group by category
"""


def city_category_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """City x category counts as a map per city, with per-city totals and a grand-total row."""
    items = _items(spark, base_dir)
    city = F.when(is_null_or_empty("city"), "Unknown").otherwise(F.col("city"))
    cat = F.when(is_null_or_empty("category"), "Uncategorized").otherwise(F.col("category"))
    cells = items.groupBy(city.alias("city"), cat.alias("category")).agg(F.count(F.lit(1)).alias("n"))
    per_city = cells.groupBy("city").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("counts"),
        F.sum("n").cast("bigint").alias("total"))
    per_cat = cells.groupBy("category").agg(F.sum("n").cast("bigint").alias("n"))
    grand = per_cat.agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("counts"),
                        F.sum("n").cast("bigint").alias("total")) \
        .select(F.lit(None).cast("string").alias("city"), "counts", "total")
    return per_city.unionByName(grand)


def category_counts_for_city(spark: SparkSession, base_dir: str, city: str = "Rajkot") -> DataFrame:
    """Rows per category for one city (or 'All'), keeping categories with no rows."""
    items = _items(spark, base_dir)
    cats = items.where(~is_null_or_empty("category")).select("category").distinct()
    scoped = items if city == "All" else items.where(F.col("city") == city)
    counts = scoped.where(~is_null_or_empty("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"))
    label = "All Cities" if city == "All" else city
    return cats.join(counts, "category", "left").select(
        "category", F.lit(label).alias("city_label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))


CATEGORY_COUNTS_FOR_CITY_SQL = """
with c as (select distinct category from item_listings where coalesce(category, '') <> '')
select c.category, 'Rajkot' as city_label,
       cast((select count(*) from item_listings i where i.category = c.category and i.city = 'Rajkot') as bigint) as count
from c
"""
