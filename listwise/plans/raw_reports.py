"""Reports and duplicate jobs over the loaded feed rows (the raw listing tier as loaded).

Each job takes a SparkSession and the warehouse folder and returns a DataFrame; the
operators they compose live in ``listwise.operators``. SQL constants beside a job state the
same result in portable SQL over the tables registered as views under their own names;
the test-suite runs them in DuckDB to cross-check the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import pct_half_up
from ..functions.text import is_blank, py_strip
from ..operators.dedupe import (as_stored, coalesced, duplicate_counts, duplicate_groups,
                                later_copies)
from ..session import run_folder
from ..sources.tables import read_states, read_table

FOUR_KEYS = ("name", "phone_number", "city", "address")
ELEVEN_FIELDS = ("name", "address", "website", "phone_number", "reviews_count",
                 "reviews_average", "category", "subcategory", "city", "state", "area")


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_listings")


# ---- browsing ------------------------------------------------------------------------------

def latest_listings(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The n most recently loaded rows (highest raw_id); a top-k, not a full sort."""
    return (_feed(spark, base_dir)
            .select("raw_id", "name", "city", "state", "category", "loaded_at")
            .orderBy(F.desc("raw_id")).limit(n))


LATEST_LISTINGS_SQL = """
select raw_id, name, city, state, category, loaded_at from feed_listings
order by raw_id desc limit 100
"""


def top_files_by_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n files contributing most rows, ties by file_id."""
    per_file = _feed(spark, base_dir).groupBy("file_id").agg(
        F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("rows"))
    return per_file.orderBy(F.desc("rows"), "file_id").limit(n)


TOP_FILES_BY_ROWS_SQL = """
select file_id, min(file_name) as file_name, count(*) as rows from feed_listings
group by file_id order by rows desc, file_id limit 20
"""


def city_from_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """City taken as the second-last comma part of the address, '-' when under 3 parts."""
    parts = F.split(F.coalesce(F.col("address"), F.lit("")), ",")
    derived = F.when(F.size(parts) > 2, py_strip(F.element_at(parts, -2))).otherwise(F.lit("-"))
    return _feed(spark, base_dir).select("raw_id", derived.alias("derived_city"))


# ---- duplicate measurement -----------------------------------------------------------------

def duplicate_groups_four_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate groups and surplus rows on (name, phone, city, address) as stored."""
    return duplicate_counts(_feed(spark, base_dir), as_stored(*FOUR_KEYS)).select(
        "total_rows", "dup_groups", "extra_rows")


DUPLICATE_GROUPS_FOUR_KEYS_SQL = """
with g as (select count(*) as n from feed_listings group by name, phone_number, city, address)
select cast(coalesce(sum(n), 0) as bigint) as total_rows,
       cast(count(*) filter (where n > 1) as bigint) as dup_groups,
       cast(coalesce(sum(n - 1) filter (where n > 1), 0) as bigint) as extra_rows
from g
"""


def duplicate_rate_full_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-content duplication over the eleven business fields as stored."""
    c = duplicate_counts(_feed(spark, base_dir), as_stored(*ELEVEN_FIELDS))
    return c.select(
        "total_rows", F.col("distinct_keys").alias("distinct_rows"),
        (F.col("total_rows") - F.col("distinct_keys")).alias("extra_rows"), "dup_groups",
        pct_half_up(F.col("total_rows") - F.col("distinct_keys"), F.col("total_rows"), 2).alias("dup_pct"))


DUPLICATE_RATE_FULL_SIGNATURE_SQL = """
with g as (select count(*) as n from feed_listings
           group by name, address, website, phone_number, reviews_count, reviews_average,
                    category, subcategory, city, state, area),
a as (select cast(coalesce(sum(n), 0) as bigint) as t, cast(count(*) as bigint) as d,
             cast(count(*) filter (where n > 1) as bigint) as g2 from g)
select t as total_rows, d as distinct_rows, t - d as extra_rows, g2 as dup_groups,
       case when t = 0 then 0.0 else cast(((20000 * (t - d) + t) // (2 * t)) as double) / 100 end as dup_pct
from a
"""


def duplicate_rate_name_phone_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplication rate on (name, phone, city) with NULL read as ''."""
    c = duplicate_counts(_feed(spark, base_dir), coalesced("name", "phone_number", "city"))
    return c.select(
        "total_rows", F.col("distinct_keys").alias("unique_keys"), "dup_groups",
        (F.col("total_rows") - F.col("distinct_keys")).alias("extra_rows"),
        pct_half_up(F.col("total_rows") - F.col("distinct_keys"), F.col("total_rows"), 2)
        .alias("duplication_rate"))


DUPLICATE_RATE_NAME_PHONE_CITY_SQL = """
with g as (select count(*) as n from feed_listings
           group by coalesce(name, ''), coalesce(phone_number, ''), coalesce(city, '')),
a as (select cast(coalesce(sum(n), 0) as bigint) as t, cast(count(*) as bigint) as d,
             cast(count(*) filter (where n > 1) as bigint) as g2 from g)
select t as total_rows, d as unique_keys, g2 as dup_groups, t - d as extra_rows,
       case when t = 0 then 0.0 else cast(((20000 * (t - d) + t) // (2 * t)) as double) / 100 end as duplication_rate
from a
"""


def approx_duplicate_rate(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Duplicate-rate estimate on name+phone from a HyperLogLog++ sketch (no exact distinct)."""
    key = F.concat(F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("phone_number"), F.lit("")))
    a = _feed(spark, base_dir).agg(F.count(F.lit(1)).alias("total_rows"),
                                   F.approx_count_distinct(key, rsd).cast("double").alias("est_unique"))
    return a.select("total_rows", "est_unique",
                    F.when(F.col("total_rows") > 0,
                           F.lit(100.0) * (F.col("total_rows") - F.col("est_unique")) / F.col("total_rows"))
                    .otherwise(F.lit(0.0)).alias("est_dup_rate"))


def duplicate_id_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each duplicate group on the four keys as stored, with its size and ordered ids."""
    return duplicate_groups(_feed(spark, base_dir), as_stored(*FOUR_KEYS)).select(
        *FOUR_KEYS, "copies", "ids")


DUPLICATE_ID_LISTS_SQL = """
select name, phone_number, city, address, count(*) as copies,
       string_agg(cast(raw_id as varchar), ',' order by raw_id) as ids
from feed_listings group by name, phone_number, city, address having count(*) > 1
"""


# ---- duplicate removal ---------------------------------------------------------------------

def dedupe_raw_keep_lowest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to delete: later copies on the four keys with NULL as ''; keep_id is the lowest id."""
    return later_copies(_feed(spark, base_dir), coalesced(*FOUR_KEYS))


DEDUPE_RAW_KEEP_LOWEST_SQL = """
select raw_id, keep_id from (
  select raw_id, min(raw_id) over (partition by coalesce(name, ''), coalesce(phone_number, ''),
                                   coalesce(city, ''), coalesce(address, '')) as keep_id
  from feed_listings) where raw_id <> keep_id
"""


def dedupe_raw_null_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to delete: later copies on the four keys as stored (NULL matches only NULL)."""
    return later_copies(_feed(spark, base_dir), as_stored(*FOUR_KEYS), null_safe=True)


DEDUPE_RAW_NULL_GROUPED_SQL = """
select raw_id, keep_id from (
  select raw_id, min(raw_id) over (partition by name, phone_number, city, address) as keep_id
  from feed_listings) where raw_id <> keep_id
"""


def dedupe_raw_case_insensitive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to delete: later copies on the four keys stripped and lower-cased."""
    keys = {k: F.lower(py_strip(F.coalesce(F.col(k), F.lit("")))) for k in FOUR_KEYS}
    return later_copies(_feed(spark, base_dir), keys)


def dedupe_raw_prefix_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to delete: later copies on name(100), phone(50), city(50), address(100)."""
    widths = {"name": 100, "phone_number": 50, "city": 50, "address": 100}
    keys = {k: F.left(F.coalesce(F.col(k), F.lit("")), F.lit(w)) for k, w in widths.items()}
    return later_copies(_feed(spark, base_dir), keys)


DEDUPE_RAW_PREFIX_KEYS_SQL = """
select raw_id, keep_id from (
  select raw_id, min(raw_id) over (partition by left(coalesce(name, ''), 100), left(coalesce(phone_number, ''), 50),
                                   left(coalesce(city, ''), 50), left(coalesce(address, ''), 100)) as keep_id
  from feed_listings) where raw_id <> keep_id
"""


def dedupe_named_state_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to delete: later copies on (name, phone, city, state); rows without a name stay."""
    named = _feed(spark, base_dir).where(F.col("name").isNotNull())
    return later_copies(named, as_stored("name", "phone_number", "city", "state"), null_safe=True)


DEDUPE_NAMED_STATE_KEYS_SQL = """
select raw_id, keep_id from (
  select raw_id, min(raw_id) over (partition by name, phone_number, city, state) as keep_id
  from feed_listings where name is not null) where raw_id <> keep_id
"""


def dedupe_within_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to delete: later copies inside one file on the four keys with NULL as ''."""
    keys = {"file_id": F.col("file_id"), **coalesced(*FOUR_KEYS)}
    return later_copies(_feed(spark, base_dir), keys)


DEDUPE_WITHIN_FILE_SQL = """
select raw_id, keep_id from (
  select raw_id, min(raw_id) over (partition by file_id, coalesce(name, ''), coalesce(phone_number, ''),
                                   coalesce(city, ''), coalesce(address, '')) as keep_id
  from feed_listings) where raw_id <> keep_id
"""


def dedupe_within_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to delete: later copies inside each city (NULL city = '') on name, phone, address.

    ``raw_repair.rewrite_raw_tier`` takes these keys to delete the rows from a stored tier.
    """
    keys = {"city": F.coalesce(F.col("city"), F.lit("")),
            **coalesced("name", "phone_number", "address")}
    return later_copies(_feed(spark, base_dir), keys)


# ---- state fixes ---------------------------------------------------------------------------

# State spellings written without spaces and their proper names (whole value, any case).
STATE_SPELLING_FIXES = {
    "andhrapradesh": "Andhra Pradesh",
    "arunachalpradesh": "Arunachal Pradesh",
    "uttarpradesh": "Uttar Pradesh",
    "madhyapradesh": "Madhya Pradesh",
    "himachalpradesh": "Himachal Pradesh",
    "westbengal": "West Bengal",
    "tamilnadu": "Tamil Nadu",
}
# Any value starting with this text (any case) is Arunachal Pradesh.
STATE_PREFIX_FIX = ("arunachalpradesh", "Arunachal Pradesh")


def fixed_state(c: Column) -> Column:
    """The corrected spelling of a state value, or the value itself."""
    low = F.lower(c)
    expr = None
    for k, v in STATE_SPELLING_FIXES.items():
        expr = F.when(low == k, F.lit(v)) if expr is None else expr.when(low == k, F.lit(v))
    prefix, target = STATE_PREFIX_FIX
    return expr.when(low.startswith(prefix), F.lit(target)).otherwise(c)


def state_value_fix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose state spelling is corrected: raw_id, old_state, new_state."""
    f = _feed(spark, base_dir).select("raw_id", F.col("state").alias("old_state"),
                                      fixed_state(F.col("state")).alias("new_state"))
    return f.where(F.col("old_state").isNotNull() & (F.col("old_state") != F.col("new_state")))


STATE_VALUE_FIX_SQL = """
select raw_id, state as old_state,
  case when lower(state) = 'andhrapradesh' then 'Andhra Pradesh'
       when lower(state) = 'arunachalpradesh' then 'Arunachal Pradesh'
       when lower(state) = 'uttarpradesh' then 'Uttar Pradesh'
       when lower(state) = 'madhyapradesh' then 'Madhya Pradesh'
       when lower(state) = 'himachalpradesh' then 'Himachal Pradesh'
       when lower(state) = 'westbengal' then 'West Bengal'
       when lower(state) = 'tamilnadu' then 'Tamil Nadu'
       when starts_with(lower(state), 'arunachalpradesh') then 'Arunachal Pradesh' end as new_state
from feed_listings
where lower(state) in ('andhrapradesh', 'arunachalpradesh', 'uttarpradesh', 'madhyapradesh',
                       'himachalpradesh', 'westbengal', 'tamilnadu')
   or starts_with(lower(state), 'arunachalpradesh')
"""


def detect_state_in_city(spark: SparkSession, base_dir: str, names_used: int = 28) -> DataFrame:
    """For cities of rows with an unknown state: the first state name the city contains.

    The theta test runs once per distinct city after a partial aggregation, never per row.
    """
    states = read_states(spark, base_dir)
    names = [state for _, state in states.first(names_used)]
    unknown = _feed(spark, base_dir).where(F.lower(py_strip(F.col("state"))) == "unknown")
    cities = unknown.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    low = F.lower(F.col("city"))
    detected = None
    for n in names:
        cond = low.contains(n.lower())
        detected = F.when(cond, F.lit(n)) if detected is None else detected.when(cond, F.lit(n))
    return (cities.select("city", detected.alias("detected"), "rows")
            .where(F.col("detected").isNotNull()))


# ---- profiles and counts -------------------------------------------------------------------

def file_content_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (file_name, city, state, category) as stored."""
    return (_feed(spark, base_dir).groupBy("file_name", "city", "state", "category")
            .agg(F.count(F.lit(1)).alias("rows")))


FILE_CONTENT_COUNTS_SQL = """
select file_name, city, state, category, count(*) as rows from feed_listings
group by file_name, city, state, category
"""


def listing_overview_counts(spark: SparkSession, base_dir: str, state: str | None = None,
                            category: str | None = None, file_name: str | None = None) -> DataFrame:
    """Headline counts, optionally filtered; a filtered column reports 1 (or 0 when empty)."""
    f = _feed(spark, base_dir)
    filters = {"state": state, "category": category, "file_name": file_name}
    for col, value in filters.items():
        if value is not None:
            f = f.where(F.col(col) == value)
    a = f.agg(F.count(F.lit(1)).alias("total"),
              *[F.countDistinct(c).alias(f"_d_{c}") for c in filters])
    outs = []
    for col, out in (("state", "states"), ("category", "categories"), ("file_name", "files")):
        if filters[col] is not None:
            outs.append(F.when(F.col("total") > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(out))
        else:
            outs.append(F.col(f"_d_{col}").cast("bigint").alias(out))
    return a.select(F.col("total").cast("bigint"), *outs)


LISTING_OVERVIEW_COUNTS_SQL = """
select cast(count(*) as bigint) as total, cast(count(distinct state) as bigint) as states,
       cast(count(distinct category) as bigint) as categories, cast(count(distinct file_name) as bigint) as files
from feed_listings
"""


def approx_overview_distinct(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Headline distinct counts from HyperLogLog++ sketches (one pass, no exact distinct)."""
    business = F.when(F.col("name").isNotNull() & F.col("phone_number").isNotNull(),
                      F.struct("name", "phone_number"))
    return _feed(spark, base_dir).agg(
        F.count(F.lit(1)).alias("total"),
        F.approx_count_distinct("state", rsd).cast("double").alias("est_states"),
        F.approx_count_distinct("category", rsd).cast("double").alias("est_categories"),
        F.approx_count_distinct("file_id", rsd).cast("double").alias("est_files"),
        F.approx_count_distinct(business, rsd).cast("double").alias("est_businesses"))


def state_category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state label: total rows and a category-label -> count map."""
    f = _feed(spark, base_dir)
    state = F.when(F.col("state").isNull() | (F.col("state") == ""), "Unknown").otherwise(F.col("state"))
    cat = F.when(F.col("category").isNull() | (F.col("category") == ""), "General").otherwise(F.col("category"))
    pairs = f.groupBy(state.alias("state"), cat.alias("category")).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("state").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("categories"))


# ---- typed record contract -----------------------------------------------------------------

RECORD_RATING_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def record_contract(feed: DataFrame) -> DataFrame:
    """Per row: stripped name, parsed rating and reviews, accepted flag and error list."""
    name = py_strip(F.col("name"))
    rating_text = py_strip(F.col("reviews_average"))
    rating = F.when(rating_text.rlike(RECORD_RATING_PATTERN), rating_text.try_cast("double"))
    count_text = py_strip(F.col("reviews_count"))
    count = F.when(count_text.rlike("^[+-]?[0-9]+$"), count_text.try_cast("int"))
    reviews = F.when(count.isNull() | (count < 0), F.lit(0)).otherwise(count)
    phone = py_strip(F.col("phone_number"))
    errors = F.filter(F.array(
        F.when(is_blank(F.col("name")), F.lit("name")),
        F.when(rating.isNotNull() & ((rating < 0) | (rating > 5)), F.lit("rating")),
        F.when(phone.isNotNull() & (phone != "") & (F.length(phone) < 10), F.lit("phone_number")),
    ), lambda x: x.isNotNull())
    return feed.select("raw_id", name.alias("name"), rating.alias("rating"),
                       reviews.cast("int").alias("reviews"),
                       (F.size(errors) == 0).alias("accepted"), errors.alias("errors"))


def record_contract_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row judged under the typed record contract, rejects stored apart from accepted rows."""
    return split_records(record_contract(_feed(spark, base_dir)), f"{run_folder(spark, 'record-contract')}/records")


def split_records(records: DataFrame, path: str) -> DataFrame:
    """Write accepted records and rejects (with their errors) to folders of their own, and read both."""
    records.write.partitionBy("accepted").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path).select(*records.columns)
