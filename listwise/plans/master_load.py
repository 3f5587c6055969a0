"""Master-listing CSV loads: upsert by global business id, the load report and profiles.

Rows are applied in (file_name, line_no) order. The upsert is one aggregation per id:
eight columns take the id's last row, the others its first row (``upsert_first_last``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import decimal_text
from ..functions.text import is_null_or_empty, py_strip
from ..operators.ordering import top_k
from ..operators.writes import replace_stored, stored_table, upsert_first_last
from ..session import run_folder
from ..sources.tables import read_table

MASTER_COLUMNS = ("global_business_id", "business_id", "business_name", "business_category",
                  "business_subcategory", "ratings", "primary_phone", "secondary_phone",
                  "other_phones", "virtual_phone", "whatsapp_phone", "email", "website_url",
                  "address", "area", "city", "state", "pincode", "country")
DECIMAL_COLUMNS = ("ratings", "pincode", "primary_phone", "secondary_phone", "other_phones",
                   "virtual_phone", "whatsapp_phone")
UPDATED_ON_CONFLICT = ("business_name", "business_category", "ratings", "primary_phone", "email",
                       "address", "city", "state")


def prepared_master_rows(feed: DataFrame) -> DataFrame:
    """Rows that load (non-blank id), cleaned as the master table stores them, with a sequence."""
    rows = feed.where(~is_null_or_empty("global_business_id"))
    out = []
    for c in MASTER_COLUMNS:
        if c in DECIMAL_COLUMNS:
            out.append(decimal_text(c).alias(c))
        elif c == "state":
            out.append(F.when(is_null_or_empty(c), "Unknown").otherwise(F.col(c)).alias(c))
        elif c == "country":
            out.append(F.when(is_null_or_empty(c), "India").otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out, F.struct("file_name", "line_no").alias("_seq"))


def master_upsert(feed: DataFrame) -> DataFrame:
    """The master table after loading ``feed`` into an empty table."""
    rows = prepared_master_rows(feed)
    kept = [c for c in MASTER_COLUMNS if c not in UPDATED_ON_CONFLICT and c != "global_business_id"]
    merged = upsert_first_last(rows, "global_business_id", F.col("_seq"), list(UPDATED_ON_CONFLICT), kept)
    return merged.select(*MASTER_COLUMNS, F.lit("CSV").alias("data_source"))


def upsert_into(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert a new load into an existing master table (stored rows come first in order)."""
    rows = prepared_master_rows(feed)
    old = existing.select(*MASTER_COLUMNS, F.struct(F.lit("").alias("file_name"),
                                                    F.lit(-1).alias("line_no")).alias("_seq"))
    kept = [c for c in MASTER_COLUMNS if c not in UPDATED_ON_CONFLICT and c != "global_business_id"]
    merged = upsert_first_last(old.unionByName(rows), "global_business_id", F.col("_seq"),
                               list(UPDATED_ON_CONFLICT), kept)
    return merged.select(*MASTER_COLUMNS, F.lit("CSV").alias("data_source"))


def load_master(feed: DataFrame, store: str) -> DataFrame:
    """Load CSV rows into a stored master table and read it; ``reports`` gets a row about the load."""
    stored = stored_table(feed.sparkSession, f"{store}/master")
    load_report(feed).withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{store}/reports")
    return replace_stored(master_upsert(feed) if stored is None else upsert_into(stored, feed), f"{store}/master")


def master_csv_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master table after all master CSV rows were loaded into a new store."""
    return load_master(read_table(spark, base_dir, "master_feed"), run_folder(spark, "master-load"))


def _present(c: str):
    return F.when(~is_null_or_empty(c), F.col(c))


def load_report(feed: DataFrame) -> DataFrame:
    """One-row report of a master load into an empty table."""
    sent = ~is_null_or_empty("global_business_id")
    city_key = F.when(sent & ~is_null_or_empty("city"), F.lower(py_strip(F.col("city"))))
    a = feed.agg(
        F.count(F.lit(1)).alias("total_processed"),
        F.count_if(sent).alias("inserted"),
        F.count_if(sent & decimal_text("primary_phone").isNull()).alias("missing_phone"),
        F.count_if(sent & is_null_or_empty("email")).alias("missing_email"),
        F.count_if(sent & is_null_or_empty("address")).alias("missing_address"),
        F.countDistinct(F.when(sent, _present("city"))).alias("unique_cities"),
        F.countDistinct(F.when(sent, _present("area"))).alias("unique_areas"),
        F.countDistinct(F.when(sent, _present("business_category"))).alias("unique_categories"),
        F.count(city_key).alias("_with_city"),
        F.countDistinct(city_key).alias("city_unmatched"),
    )
    return a.select(*[F.col(c).cast("bigint") for c in (
        "total_processed", "inserted", "missing_phone", "missing_email", "missing_address",
        "unique_cities", "unique_areas", "unique_categories")],
        (F.col("_with_city") - F.col("city_unmatched")).cast("bigint").alias("city_matched"),
        F.col("city_unmatched").cast("bigint"))


def master_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows seen and sent, missing contacts, distinct places and new-versus-known cities.

    A city is new on the first row (in load order) of its lower-cased, stripped spelling and
    known on every later one, so the new cities are exactly the distinct spellings.
    """
    return load_report(read_table(spark, base_dir, "master_feed"))


def master_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the loaded master table."""
    m = master_csv_upsert(spark, base_dir)
    a = m.agg(F.count(F.lit(1)).alias("total_records"),
              F.countDistinct("city").alias("total_cities"),
              F.countDistinct("area").alias("total_areas"),
              F.countDistinct("business_category").alias("total_categories"),
              F.count("city").alias("matched"),
              F.count_if(is_null_or_empty("primary_phone")).alias("missing_phone"),
              F.count_if(is_null_or_empty("email")).alias("missing_email"),
              F.count_if(is_null_or_empty("address")).alias("missing_address"))
    return a.select(*[F.col(c).cast("bigint") for c in ("total_records", "total_cities", "total_areas",
                                                          "total_categories", "matched")],
                    (F.col("total_records") - F.col("matched")).cast("bigint").alias("unmatched"),
                    *[F.col(c).cast("bigint") for c in ("missing_phone", "missing_email", "missing_address")])


def top_categories(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent categories and cities of the master table."""
    m = master_csv_upsert(spark, base_dir)
    parts = []
    for kind, col in (("category", "business_category"), ("city", "city")):
        counts = m.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"))
        parts.append(top_k(counts, [F.desc("rows"), F.asc("value")], k)
                     .select(F.lit(kind).alias("kind"), "value", "rows"))
    return parts[0].unionByName(parts[1])
