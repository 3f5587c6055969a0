"""Call sheets: the listings of one city and category as one CSV file that people open in a spreadsheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import first_count
from ..functions.text import is_null_or_empty
from ..operators.ordering import ranked_within
from ..sources.tables import read_table
from .items import PHONE_COLUMNS


def file_name_of(text: Column) -> Column:
    """A text as part of a file name: whatever is no letter, digit, '_' or '-' becomes '_'."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}_-]", "_")


def is_email(c: str) -> Column:
    """Looks like an address: a name, '@' and a host with a dot."""
    return F.coalesce(F.col(c).rlike(r"^[\w.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+$"), F.lit(False))


def call_sheets(items: DataFrame) -> DataFrame:
    """Listings by sheet, in the order of their names whatever the case, those without a name first.

    ``phone`` is the first number that a listing has. E-mail addresses that can't be right are left out. Cities and
    categories that differ only in case or in signs share a sheet.
    """
    sheet = file_name_of(F.lower(F.concat_ws("-", *(F.when(is_null_or_empty(c), F.lit("other")).otherwise(F.col(c))
                                                    for c in ("city", "category")))))
    rows = items.select(sheet.alias("sheet"), "id", "name", F.coalesce(*(F.when(F.col(c) != "", F.col(c)) for c in PHONE_COLUMNS)).alias("phone"),
                        F.when(is_email("email"), F.col("email")).alias("email"), "address", first_count("reviews").alias("reviews"), "ratings")
    return ranked_within(rows, ["sheet"], [F.lower(F.coalesce("name", F.lit(""))), F.col("id")], name="row_no")


def write_sheets(sheets: DataFrame, path: str) -> None:
    """One folder of CSV files for each sheet; a large sheet is cut into several files, in its order."""
    sheets.repartitionByRange("sheet", "row_no").sortWithinPartitions("sheet", "row_no") \
        .write.partitionBy("sheet").option("header", True).option("escape", '"').csv(path)


def listing_call_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of all call sheets."""
    return call_sheets(read_table(spark, base_dir, "item_listings"))


LISTING_CALL_SHEETS_SQL = r"""
with s as (
  select regexp_replace(lower(concat(coalesce(nullif(city, ''), 'other'), '-', coalesce(nullif(category, ''), 'other'))),
                        '[^\p{L}\p{N}_-]', '_', 'g') as sheet, id, name,
         coalesce(nullif(phone_no_1, ''), nullif(phone_no_2, ''), nullif(phone_no_3, ''), nullif(virtual_phone_no, ''),
                  nullif(whatsapp_no, '')) as phone,
         case when regexp_full_match(email, '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+') then email end as email, address,
         try_cast(nullif(regexp_extract(reviews, '[0-9]+'), '') as bigint) as reviews, ratings
  from item_listings)
select *, row_number() over (partition by sheet order by lower(coalesce(name, '')), id) as row_no from s
"""
