"""Phase pipelines: pending raw rows -> validation tier -> clean tier, under strict rules.

Two rule-sets share one implementation:

* strict: placeholders count as missing; phone 10-15 digits; website needs a dot; average
  rating a number in [0, 5]. A row repeats an earlier one when a lower raw_id that passes
  the checks has the same stripped name, the same phone digits and a stripped address that
  starts with this row's address.
* city-first: the state is first moved out of the city; digit-only addresses are invalid;
  a website with a scheme is not checked for a dot; repeats need equal name, phone, city
  and address.

The prefix test of the strict set is an equi-join on (name, phone, address prefix): every
passing row contributes one key per prefix of its address, folded to the lowest raw_id per
key before the shuffle. The work grows with total address length, never with the square of
a group (a chain sharing one name and phone across thousands of branches stays linear).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import StateNames, digits_only, extract_state_from_city, normalize_phone
from ..functions.text import py_strip
from ..operators.dedupe import flag_later, key_digest
from ..operators.writes import existing_table, insert_first, staged
from ..session import run_folder
from ..sources.tables import read_states, read_table, spread_for_cpu
from .tiers import listed

PLACEHOLDERS = ("n/a", "none", "null", "placeholder", "unknown")
PHASE_COLUMNS = ("raw_id", "name", "address", "website", "phone_number", "reviews_count", "reviews_average", "category",
                 "subcategory", "city", "state", "area")
STRICT_REQUIRED = ("name", "address", "category", "city", "state", "phone_number")
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _is_missing(c: str) -> Column:
    return F.coalesce(F.lower(py_strip(F.col(c))).isin("", *PLACEHOLDERS), F.lit(True))


def _rating() -> Column:
    """The average rating as a number, 0 if it is blank and NULL if it is no number."""
    t = F.coalesce(F.nullif(py_strip(F.col("reviews_average")), F.lit("")), F.lit("0"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _checks(df: DataFrame, city_first: bool) -> DataFrame:
    missing = listed(*[(_is_missing(c), c) for c in STRICT_REQUIRED])
    # What several rules look at has a column of its own, so that it is worked out once.
    parsed = {"_digits": normalize_phone("phone_number"), "_site": F.lower(py_strip(F.col("website"))), "_stars": _rating()}
    web, stars = F.col("_site"), F.col("_stars")
    web_present = web.isNotNull() & (web != "")
    web_bad = web_present & ~web.contains(".")
    if city_first:
        web_bad = web_bad & ~(web.startswith("http://") | web.startswith("https://"))
    rules = [(~F.length("_digits").between(10, 15), "phone_number")]
    if city_first:
        addr = py_strip(F.col("address"))
        rules.append((F.coalesce(addr.rlike("^[0-9]+$"), F.lit(False)), "address"))
    rules += [(web_bad, "website"), (stars.isNull() | (stars < 0) | (stars > 5), "reviews_avg")]
    return df.withColumns(parsed).withColumn("missing_fields", missing) \
        .withColumn("invalid_format_fields", F.when(F.col("missing_fields").isNull(), listed(*rules))) \
        .withColumn("_passes", F.col("missing_fields").isNull() & F.col("invalid_format_fields").isNull()) \
        .drop(*parsed)


def _status(df: DataFrame, dup_col: str) -> DataFrame:
    return df.withColumn("validation_status", F.when(F.col("missing_fields").isNotNull(), "UNSTRUCTURED")
                         .when(F.col("invalid_format_fields").isNotNull(), "INVALID")
                         .when(F.col(dup_col), "DUPLICATE")
                         .otherwise("STRUCTURED"))


def _prefix_repeats(checked: DataFrame) -> DataFrame:
    """Flag passing rows for which a lower passing raw_id has the same name and phone and an
    address starting with this row's address."""
    base = checked.where("_passes").select(
        "raw_id", key_digest({"name": py_strip("name"), "phone": digits_only("phone_number")}).alias("_who"), py_strip("address").alias("_ad"))
    # Only names and phones that repeat can hold duplicates, and only beginnings as long as some
    # address of the same name and phone can equal one.
    repeated = base.groupBy("_who").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_who")
    base = staged(base.join(repeated, "_who", "left_semi"))
    lengths = base.select("_who", F.length("_ad").alias("_length")).distinct().groupBy("_who").agg(F.collect_list("_length").alias("_lengths"))
    prefixes = base.join(lengths, "_who").select(
        "raw_id", "_who", F.explode(F.filter("_lengths", lambda n: n <= F.length("_ad"))).alias("_n"), "_ad") \
        .select("raw_id", "_who", F.unhex(F.md5(F.left("_ad", F.col("_n")))).alias("_pfx"))
    owners = prefixes.groupBy("_who", "_pfx").agg(F.min("raw_id").alias("_first"))
    probe = base.select("raw_id", "_who", F.unhex(F.md5("_ad")).alias("_pfx"))
    hits = probe.join(owners, ["_who", "_pfx"], "inner").where(F.col("_first") < F.col("raw_id"))
    return staged(hits.select("raw_id", F.lit(True).alias("_dup")))


def phase_strict_statuses(feed: DataFrame) -> DataFrame:
    checked = staged(_checks(spread_for_cpu(feed.select(*PHASE_COLUMNS)), city_first=False))
    dups = _prefix_repeats(checked)
    flagged = checked.join(dups, "raw_id", "left").withColumn("_dup", F.coalesce("_dup", F.lit(False)))
    return _status(flagged, "_dup")


def phase_validate_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict validation status of every feed row."""
    st = spark.read.parquet(f"{stored_phase(spark, base_dir)}/validation")
    return st.select("raw_id", "validation_status", "missing_fields", "invalid_format_fields")


def repaired_city_state(feed: DataFrame, states: StateNames) -> DataFrame:
    """City and state after moving a state out of the city when the state is exactly 'unknown'.

    Old names (Pondicherry) are kept as written; rows that do not move keep their values.
    """
    m = extract_state_from_city("city", "state", states, keep_old_name=True, only_unknown=True)
    moved = feed.withColumn("_m", m)
    return moved.withColumn("city", F.when(F.col("_m.moved"), F.col("_m.city_out")).otherwise(F.col("city"))) \
        .withColumn("state", F.when(F.col("_m.moved"), F.col("_m.state_out")).otherwise(F.col("state"))) \
        .drop("_m")


def phase_city_first_statuses(feed: DataFrame, states: StateNames) -> DataFrame:
    repaired = repaired_city_state(spread_for_cpu(feed.select(*PHASE_COLUMNS)), states)
    checked = staged(_checks(repaired, city_first=True).withColumn("_phone", normalize_phone("phone_number")))
    keys = {"name": F.col("name"), "phone": F.col("_phone"), "city": F.col("city"), "address": F.col("address")}
    passing = flag_later(checked.where("_passes").select("raw_id", *[c.alias(k) for k, c in keys.items()]),
                         {k: F.col(k) for k in keys}, flag="_dup").select("raw_id", "_dup")
    flagged = checked.join(passing, "raw_id", "left").withColumn("_dup", F.coalesce("_dup", F.lit(False)))
    return _status(flagged, "_dup")


def phase_validate_city_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """City-first validation status of every feed row, with the repaired city and state."""
    st = spark.read.parquet(f"{stored_phase(spark, base_dir, read_states(spark, base_dir))}/validation")
    return st.select("raw_id", "city", "state", "validation_status", "missing_fields", "invalid_format_fields")


# ---- tier writes ---------------------------------------------------------------------------

def pending_rows(feed: DataFrame, validation_tier: DataFrame | None) -> DataFrame:
    """Raw rows not yet in the validation tier (they enter as PENDING)."""
    if validation_tier is None:
        return feed
    return feed.join(validation_tier.select("raw_id"), "raw_id", "left_anti")


def phase_business_key() -> dict[str, Column]:
    """The start of name, city and address and the phone number, whatever their case and trailing spaces."""
    part = lambda c, n: F.rtrim(F.lower(F.left(F.coalesce(F.col(c), F.lit("")), F.lit(n))))
    return {"k_name": part("name", 100), "k_phone": F.col("phone_number"), "k_city": part("city", 50), "k_address": part("address", 100)}


def phase_clean_rows(statuses: DataFrame) -> DataFrame:
    """Structured rows in cleaned form, the first of each business key."""
    site = F.lower(py_strip(F.col("website")))  # given a scheme if it has none
    site = F.when((site != "") & ~site.startswith("http://") & ~site.startswith("https://"), F.concat(F.lit("https://"), site)).otherwise(site)
    rows = statuses.where("validation_status = 'STRUCTURED'").select(*PHASE_COLUMNS) \
        .withColumns({"name": py_strip(F.col("name")), "address": py_strip(F.col("address")), "phone_number": digits_only("phone_number"),
                      "website": F.when(F.col("website") != "", site)})
    return insert_first(None, rows, phase_business_key()).select(*PHASE_COLUMNS)


def phase_clean_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean tier as one full run of the phase job fills it."""
    return spark.read.parquet(f"{stored_phase(spark, base_dir)}/clean")


def run_phase(feed: DataFrame, validation_tier: DataFrame | None, clean_tier: DataFrame | None,
              states: StateNames | None = None) -> tuple[DataFrame, DataFrame]:
    """One phase run: new validation rows, and the rows to add to the stored clean tier.

    New rows are compared with all earlier ones, so several runs give the statuses of one.
    """
    st = phase_city_first_statuses(feed, states) if states is not None else phase_strict_statuses(feed)
    st = pending_rows(st, validation_tier)
    validation_rows = st.select("raw_id", "city", "state", "validation_status", "missing_fields", "invalid_format_fields",
                                F.when(F.col("validation_status") == "STRUCTURED", "CLEANED")
                                .otherwise("NOT_STARTED").alias("cleaning_status"))
    candidates = phase_clean_rows(st)
    if clean_tier is not None:
        candidates = candidates.join(clean_tier.select("raw_id"), "raw_id", "left_anti").select(*PHASE_COLUMNS)
    return validation_rows, insert_first(clean_tier, candidates, phase_business_key()) if clean_tier is not None else candidates


def store_phase(feed: DataFrame, store: str, states: StateNames | None = None) -> None:
    """One phase run over the tiers ``clean`` and ``validation`` in a folder.

    Only rows that the validation tier lacks enter. It is written last, so a run that stopped halfway can be repeated.
    """
    tiers = (existing_table(feed.sparkSession, f"{store}/{tier}") for tier in ("validation", "clean"))
    validation_rows, clean_rows = run_phase(feed, *tiers, states)
    clean_rows.write.mode("append").parquet(f"{store}/clean")
    validation_rows.write.mode("append").parquet(f"{store}/validation")


def stored_phase(spark: SparkSession, base_dir: str, states: StateNames | None = None) -> str:
    """A new folder with the tiers of one run over the whole feed; with ``states`` city and state are repaired first."""
    store = run_folder(spark, "phase")
    store_phase(read_table(spark, base_dir, "feed_listings"), store, states)
    return store
