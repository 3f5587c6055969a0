"""Canonical categories and display states for dashboards.

Raw category texts are matched to the fixed master category list once per distinct text:
the distinct texts come from a partial aggregation of the feed, and the master list (a
fixed dimension, size-checked) is embedded as a literal array, so matching is a set of
higher-order array expressions evaluated in the JVM - no join and no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import MAX_LOOKUP_ROWS, alias_key, normalize_state, state_in_text
from ..functions.text import EMPTY_SENTINELS, PY_SPACE_CLASS, py_strip
from ..sources.tables import read_states, read_table


def clean_category_text(c: Column) -> Column:
    """lower; commas removed; . _ ! ? ; : become spaces; & becomes 'and'; spaces collapsed; stripped."""
    s = F.lower(c)
    s = F.regexp_replace(s, ",", "")
    s = F.regexp_replace(s, "[._!?;:]", " ")
    s = F.regexp_replace(s, "&", "and")
    s = F.regexp_replace(s, f"{PY_SPACE_CLASS}+", " ")
    return py_strip(s)


def singular(w: Column) -> Column:
    """'ies' -> 'y', else drop a trailing 'es', else a trailing 's'."""
    n = F.length(w)
    return (F.when(w.endswith("ies"), F.concat(F.left(w, n - 3), F.lit("y")))
            .when(w.endswith("es"), F.left(w, n - 2))
            .when(w.endswith("s"), F.left(w, n - 1))
            .otherwise(w))


def _python_clean(text: str) -> str:
    import re
    s = text.lower().replace(",", "")
    s = re.sub(r"[._!?;:]", " ", s).replace("&", "and")
    return " ".join(s.split())


def master_array(category_master: DataFrame) -> tuple[Column, Column]:
    """Two literal arrays of struct(pos, category, cl): in list order and by cl length desc."""
    rows = category_master.select("pos", "category").limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError("category_master is larger than a fixed dimension may be")
    entries = [(r["pos"], r["category"], _python_clean(r["category"])) for r in rows]
    by_pos = sorted(entries, key=lambda e: e[0])
    by_len = sorted(entries, key=lambda e: (-len(e[2]), e[0]))

    def lit_array(es):
        return F.array(*[F.struct(F.lit(p).alias("pos"), F.lit(c).alias("category"), F.lit(k).alias("cl"))
                         for p, c, k in es])
    return lit_array(by_pos), lit_array(by_len)


def match_category(raw: Column, by_pos: Column, by_len: Column) -> Column:
    """Master category for one raw category text (exact, prefix, singular or leading words)."""
    k = clean_category_text(raw)
    exact = F.filter(by_pos, lambda m: m["cl"] == k)
    kw = F.transform(F.split(k, " "), singular)

    def fuzzy(m: Column) -> Column:
        mw = F.transform(F.split(m["cl"], " "), singular)
        n = F.least(F.size(kw), F.size(mw))
        return (k.startswith(m["cl"]) | m["cl"].startswith(k) | (singular(k) == singular(m["cl"]))
                | (F.slice(kw, 1, n) == F.slice(mw, 1, n)))
    loose = F.filter(by_len, fuzzy)
    picked = F.coalesce(F.try_element_at(exact, F.lit(1))["category"],
                        F.try_element_at(loose, F.lit(1))["category"], F.lit("OTHER"))
    return F.when((k == "") | (k == "null"), F.lit("OTHER")).otherwise(picked)


def canonical_category_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw category text with its master category."""
    by_pos, by_len = master_array(read_table(spark, base_dir, "category_master"))
    cats = read_table(spark, base_dir, "feed_listings").where(F.col("category").isNotNull()) \
        .select("category").distinct()
    return cats.select("category", match_category(F.col("category"), by_pos, by_len).alias("master"))


def display_state(state: Column, states) -> Column:
    """Upper-case display state: canonical name when the spelling is known, 'UNKNOWN' when blank."""
    canon = normalize_state(state, states)
    key = alias_key(canon)
    return (F.when((canon == "") | (canon == "unknown"), F.lit("UNKNOWN"))
            .otherwise(F.upper(F.coalesce(F.try_element_at(
                F.create_map(*[x for k, v in sorted(states.alias.items()) for x in (F.lit(k), F.lit(v))]),
                key), canon))))


def canonical_state_category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts re-aggregated onto display states and master categories, with the raw spellings.

    Raw (state, category) pairs are counted first; the canonical forms are computed on those
    pairs only. Rows without a known state are counted by city too, as its text may name the state.
    Totals are preserved: the sum of ``rows`` equals the number of feed rows.
    OTHER sorts last within a state.
    """
    states = read_states(spark, base_dir)
    by_pos, by_len = master_array(read_table(spark, base_dir, "category_master"))
    feed = read_table(spark, base_dir, "feed_listings")
    nameless = F.coalesce(F.lower(py_strip("state")), F.lit("")).isin("", "unknown", "null", *EMPTY_SENTINELS)
    pairs = feed.groupBy("state", "category", F.when(nameless, F.col("city")).alias("city")).agg(F.count(F.lit(1)).alias("n"))
    from_city = F.when(nameless, F.coalesce(F.upper(state_in_text("city", states)), F.lit("UNKNOWN")))
    mapped = pairs.select(
        F.coalesce(from_city, display_state(F.col("state"), states)).alias("display_state"),
        F.when(F.col("category").isNull(), F.lit("OTHER"))
        .otherwise(match_category(F.col("category"), by_pos, by_len)).alias("master_category"),
        "state", "category", "n")
    out = mapped.groupBy("display_state", "master_category").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.array_sort(F.collect_set(F.coalesce(F.col("state"), F.lit("")))).alias("raw_states"),
        F.array_sort(F.collect_set(F.coalesce(F.col("category"), F.lit("")))).alias("raw_categories"))
    return out.select("display_state", "master_category", "rows", "raw_states", "raw_categories",
                      (F.col("master_category") == "OTHER").alias("is_other")) \
        .orderBy("display_state", "is_other", "master_category")
