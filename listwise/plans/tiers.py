"""The three listing tiers: raw, clean and master.

raw     every loaded row once per exact business content (row signature), lightly normalised.
clean   every row validated and given a quality status, one row per business key.
master  the first VALID row of each business key.

The functions here say what the tiers hold; ``listwise.plans.quality_sync`` and the streaming
ingest in ``listwise.streaming`` write the same rows batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import (StateNames, extract_state_from_city, first_float,
                                   first_int, is_numerical_address, normalized_listing_columns)
from ..functions.text import clean_text, py_strip
from ..operators.dedupe import first_per_key, key_digest
from ..operators.writes import insert_first, staged
from ..sources.tables import read_states, read_table, spread_for_cpu

BUSINESS_FIELDS = ("name", "address", "website", "phone_number", "reviews_count",
                   "reviews_average", "category", "subcategory", "city", "state", "area")
TEXT_FIELDS = ("name", "address", "website", "phone_number", "category", "subcategory",
               "city", "state", "area")
MANDATORY_FIELDS = ("name", "address", "phone_number", "city", "state", "category")
RAW_TEXT_LIMIT = 500


def python_float_text(x: Column) -> Column:
    """A double written the way Python's repr writes it (4.6, 5.0, 0.0, 12345678.0, 1e+16).

    Spark writes the same shortest digits but switches to exponent form at 1e7 and below
    1e-3, where Python does so from 1e16 and below 1e-4; this rewrites those ranges.
    """
    s = F.abs(x).cast("string")
    has_exp = s.contains("E")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    digits = F.regexp_replace(mant, "\\.", "")
    n = F.length(digits)
    plain_big = F.when(n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))) \
        .otherwise(F.concat(F.left(digits, exp + 1), F.lit("."), digits.substr(exp + 2, n)))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), F.regexp_replace(digits, "0+$", ""))
    short_mant = F.regexp_replace(mant, "\\.0$", "")
    sci_big = F.concat(short_mant, F.lit("e+"), exp.cast("string"))
    sci_small = F.concat(short_mant, F.lit("e-"), F.lpad((-exp).cast("string"), 2, "0"))
    body = (F.when(~has_exp, s)
            .when((exp >= 7) & (exp < 16), plain_big)
            .when(exp >= 16, sci_big)
            .when(exp == -4, plain_small)
            .otherwise(sci_small))
    return F.when(x < 0, F.concat(F.lit("-"), body)).otherwise(body)


def row_signature(df: DataFrame) -> Column:
    """md5 of the 11 business fields joined by '|', text lower-cased and stripped, NULL as ''."""
    parts = []
    for f in BUSINESS_FIELDS:
        if f == "reviews_count":
            parts.append(F.coalesce(F.col(f), F.lit(0)).cast("string"))
        elif f == "reviews_average":
            parts.append(python_float_text(F.coalesce(F.col(f), F.lit(0.0))))
        else:
            parts.append(py_strip(F.lower(F.coalesce(F.col(f), F.lit("")))))
    return F.md5(F.concat_ws("|", *parts))


def raw_fields(feed: DataFrame, states: StateNames) -> DataFrame:
    """Raw-tier fields of each feed row.

    name cleaned; state moved out of the city (both stripped); review numbers parsed;
    other business fields as read; text cut to 500 characters.
    """
    moved = spread_for_cpu(feed).withColumn("_m", extract_state_from_city("city", "state", states))
    shaped = moved.select(
        "raw_id", "file_id",
        clean_text("name").alias("name"),
        "address", "website", "phone_number",
        first_int("reviews_count").alias("reviews_count"),
        first_float("reviews_average").alias("reviews_average"),
        "category", "subcategory",
        F.col("_m.city_out").alias("city"),
        F.col("_m.state_out").alias("state"),
        "area",
    )
    return shaped.select(*[F.left(F.col(c), F.lit(RAW_TEXT_LIMIT)).alias(c) if c in TEXT_FIELDS
                           else F.col(c) for c in shaped.columns])


def raw_rows(feed: DataFrame, states: StateNames) -> DataFrame:
    """Raw-tier form of each feed row (before insert-ignore on the signature): its fields and their row_signature."""
    fields = raw_fields(feed, states)
    return fields.withColumn("row_signature", row_signature(fields))


def raw_tier(feed: DataFrame, states: StateNames) -> DataFrame:
    """Insert-ignore of exact business copies: the lowest raw_id of each row signature."""
    fields = staged(raw_fields(feed, states))
    return insert_first(None, fields.withColumn("row_signature", row_signature(fields)), {"row_signature": F.col("row_signature")})


def business_key(name="name", phone="phone_number", city="city", address="address") -> dict[str, Column]:
    """Clean/master uniqueness: name(100), phone, city(50), address(100), case-insensitive."""
    return {
        "bk_name": F.lower(F.left(F.col(name), F.lit(100))),
        "bk_phone": F.lower(F.col(phone)),
        "bk_city": F.lower(F.left(F.col(city), F.lit(50))),
        "bk_address": F.lower(F.left(F.col(address), F.lit(100))),
    }


def listed(*problems: tuple[Column, str]) -> Column:
    """The names whose condition holds, joined by ',', or NULL if there is none."""
    names = F.concat_ws(",", *[F.when(condition, F.lit(name)) for condition, name in problems])
    return F.when(names != "", names)


def signature() -> Column:
    """Rows with the same phone, name, address and city have the same signature."""
    return F.md5(F.concat_ws("|", F.col("phone_number"), F.lower("name"), F.lower("address"), F.lower("city")))


def with_problems(rows: DataFrame) -> DataFrame:
    """Add the problem lists to the rows of ``normalized_rows``.

    missing: mandatory fields that are ''. invalid: phone not 8-18 digits, numeric-junk
    address, website without a dot.
    """
    return rows.withColumns({
        "missing_fields": listed(*[(F.col(f) == "", f) for f in MANDATORY_FIELDS]),
        "invalid_format_fields": listed(((F.col("phone_number") != "") & ~F.col("phone_number").rlike("^[0-9]{8,18}$"), "phone_number"),
                                        (is_numerical_address("address"), "address"),
                                        ((F.col("website") != "") & ~F.col("website").contains("."), "website"))})


def normalized_rows(feed: DataFrame, states: StateNames) -> DataFrame:
    """Every feed row, normalised and stored once.

    Problems, signatures and key digests are worked out by the steps that need them: one expression over everything
    would be too long for the JVM to compile, and digests hardly compress, so that rows are moved without them.
    """
    return staged(normalized_listing_columns(feed, states).withColumnRenamed("reviews_average", "reviews_avg"))


def business_digest() -> Column:
    """A digest of the business key."""
    return key_digest(business_key())


def validation_status(is_first: Column) -> Column:
    """Status precedence MISSING > DUPLICATE > INVALID > VALID; ``is_first`` tells the first row of each signature."""
    return (F.when(F.col("missing_fields").isNotNull(), "MISSING")
            .when(~is_first, "DUPLICATE")
            .when(F.col("invalid_format_fields").isNotNull(), "INVALID")
            .otherwise("VALID"))


def with_statuses(rows: DataFrame, is_first: Column) -> DataFrame:
    """Rows of ``normalized_rows`` with their signature, problem lists and both statuses."""
    checked = with_problems(rows).withColumn("signature_hash", signature())
    return checked.withColumn("validation_status", validation_status(is_first)).withColumn(
        "cleaning_status", F.when(F.col("validation_status") == "VALID", "CLEANED")
        .when(F.col("validation_status") == "DUPLICATE", "DUPLICATE_FOUND")
        .otherwise("FAILED_VALIDATION"))


def first_of_signature(rows: DataFrame) -> DataFrame:
    """The lowest raw_id (``first_id``) of each signature."""
    return rows.groupBy(signature().alias("signature_hash")).agg(F.min("raw_id").alias("first_id"))


def joined_by_id(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows with what ``marks`` has for their raw_id, if anything.

    Marks grow with the rows, so they are never broadcast. Only they are held in memory; wide rows are not sorted.
    """
    return rows.join(marks.hint("shuffle_hash"), "raw_id", "left")


def quality_statuses(feed: DataFrame, states: StateNames) -> DataFrame:
    """Every feed row, normalised, with its signature, problem lists and quality status.

    DUPLICATE means that a lower raw_id has the same signature (phone|name|address|city).
    """
    rows = normalized_rows(feed, states)
    firsts = first_of_signature(rows).select(F.col("first_id").alias("raw_id"), F.lit(True).alias("is_first"))
    return with_statuses(joined_by_id(rows, firsts), F.col("is_first").isNotNull()).select(*CLEAN_COLUMNS)


CLEAN_COLUMNS = ("raw_id", "signature_hash", "name", "address", "website", "phone_number",
                 "reviews_count", "reviews_avg", "category", "subcategory", "city", "state",
                 "area", "validation_status", "cleaning_status", "missing_fields",
                 "invalid_format_fields")
MASTER_COLUMNS = ("raw_id", "name", "address", "website", "phone_number", "reviews_count",
                  "reviews_avg", "category", "subcategory", "city", "state", "area")


def clean_tier(statuses: DataFrame) -> DataFrame:
    """One row per business key: the lowest raw_id, whatever its status."""
    return first_per_key(statuses, business_key()).select(*CLEAN_COLUMNS)


def master_tier(statuses: DataFrame) -> DataFrame:
    """One row per business key among VALID rows: the lowest VALID raw_id."""
    valid = statuses.where(F.col("validation_status") == "VALID")
    return first_per_key(valid, business_key()).select(*MASTER_COLUMNS)


# ---- jobs over a warehouse folder -------------------------------------------------------

def _feed_and_states(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "feed_listings"), read_states(spark, base_dir)


def normalize_listing_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row in its clean-tier field forms."""
    feed, states = _feed_and_states(spark, base_dir)
    return normalized_listing_columns(feed, states)


def extract_state_from_city_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed row: city and state after moving a trailing state name out of the city."""
    feed, states = _feed_and_states(spark, base_dir)
    m = extract_state_from_city("city", "state", states)
    return feed.select("raw_id", m.alias("m")).select(
        "raw_id", F.col("m.city_out").alias("city_out"), F.col("m.state_out").alias("state_out"),
        F.col("m.moved").alias("moved"))


def statuses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feed, states = _feed_and_states(spark, base_dir)
    return quality_statuses(feed, states)


def quality_sync_clean_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean tier: validated rows, one per business key."""
    return clean_tier(statuses_job(spark, base_dir))


def master_listing_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master tier: the first VALID row of each business key."""
    return master_tier(statuses_job(spark, base_dir))


def raw_tier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feed, states = _feed_and_states(spark, base_dir)
    return raw_tier(feed, states)
