"""Duplicate detection and removal on arbitrary keys.

Two shapes cover every duplicate job:

* ``first_per_key`` keeps one whole row per key (the lowest id). It is one hash
  aggregation with ``min_by``; the partial (map-side) aggregation collapses a hot key
  before the shuffle, so a key holding a third of all rows costs no more than any other.
* ``later_copies`` lists every removed row with the id that was kept. Group minima are
  computed by a partial aggregation; rows are then joined back to the (usually much
  smaller) set of keys that repeat. Adaptive execution splits a skewed join partition,
  so a hot key is spread over many tasks instead of one.

Neither shape uses a window over the key (that would put a whole group into one task) or a
self-join on the key (that would emit all pairs inside a group).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_of


def _key_frame(df: DataFrame, keys: dict[str, Column], id_col: str,
               extra: list[str] | None = None) -> DataFrame:
    return df.select(F.col(id_col).alias("_id"), *[c.alias(k) for k, c in keys.items()],
                     *(extra or []))


def _join_cond(left: DataFrame, right: DataFrame, names: list[str], null_safe: bool) -> Column:
    conds = [left[n].eqNullSafe(right[n]) if null_safe else left[n] == right[n] for n in names]
    return reduce(lambda a, b: a & b, conds)


def key_minima(df: DataFrame, keys: dict[str, Column], id_col: str = "raw_id",
               repeated_only: bool = True) -> DataFrame:
    """Per key: lowest id (``keep_id``) and row count (``copies``)."""
    kf = _key_frame(df, keys, id_col)
    g = kf.groupBy(*keys.keys()).agg(F.min("_id").alias("keep_id"),
                                     F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1) if repeated_only else g


def later_copies(df: DataFrame, keys: dict[str, Column], id_col: str = "raw_id",
                 null_safe: bool = False, out_id: str = "raw_id") -> DataFrame:
    """One row per removed row: (out_id, keep_id), keep_id being the lowest id of its key.

    With ``null_safe`` NULL key parts match each other (SQL GROUP BY semantics); keys
    built with coalesce never hold NULL and can use a plain equi-join.
    """
    kf = _key_frame(df, keys, id_col).alias("r")
    minima = key_minima(df, keys, id_col).drop("copies").alias("m")
    cond = _join_cond(kf, minima, list(keys), null_safe)
    joined = kf.join(minima, cond, "inner")
    return (joined.where(F.col("r._id") != F.col("m.keep_id"))
            .select(F.col("r._id").alias(out_id), F.col("m.keep_id").alias("keep_id")))


def first_per_key(df: DataFrame, keys: dict[str, Column], id_col: str = "raw_id",
                  order: Column | None = None) -> DataFrame:
    """The whole row with the lowest id (or lowest ``order`` value) per key, in one aggregation."""
    cols = df.columns
    packed = df.select(*[c.alias(f"_k_{k}") for k, c in keys.items()],
                       (order if order is not None else F.col(id_col)).alias("_order"),
                       F.struct(*cols).alias("_row"))
    kept = packed.groupBy(*[f"_k_{k}" for k in keys]).agg(
        F.min_by("_row", "_order").alias("_row"))
    return kept.select("_row.*")


def key_digest(keys: dict[str, Column]) -> Column:
    """16 bytes that stand for a key of any length; NULL parts equal each other.

    The lengths come first, so that no two keys are written the same way.
    """
    sizes = [F.coalesce(F.length(c), F.lit(-1)).cast("string") for c in keys.values()]
    return F.unhex(F.md5(F.concat_ws(" ", *sizes, *[F.coalesce(c, F.lit("")) for c in keys.values()])))


def flag_later(df: DataFrame, keys: dict[str, Column], id_col: str = "raw_id",
               flag: str = "is_later", null_safe: bool = False) -> DataFrame:
    """Add a boolean column: true when a lower id carries the same key."""
    names = [f"_fk_{k}" for k in keys]
    kf = df.select("*", *[c.alias(f"_fk_{k}") for k, c in keys.items()])
    minima = kf.groupBy(*names).agg(F.min(id_col).alias("_first_id"))
    if null_safe:
        m = minima.select(*[F.col(n).alias(n + "_m") for n in names], "_first_id")
        cond = reduce(lambda a, b: a & b, [kf[n].eqNullSafe(m[n + "_m"]) for n in names])
        joined = kf.join(m, cond, "left").drop(*[n + "_m" for n in names])
    else:
        joined = kf.join(minima, on=names, how="left")
    out = joined.withColumn(flag, F.coalesce(F.col(id_col) > F.col("_first_id"), F.lit(False)))
    return out.drop(*names, "_first_id")


def duplicate_counts(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """One row: total_rows, distinct keys, dup_groups (keys on more than one row), extra_rows."""
    kf = df.select(*[c.alias(k) for k, c in keys.items()])
    per_key = kf.groupBy(*keys.keys()).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("dup_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def duplicate_groups(df: DataFrame, keys: dict[str, Column], id_col: str = "raw_id") -> DataFrame:
    """Each key held by more than one row: the key, copies and the ids ascending joined by ','.

    Group sizes are found first by a partial aggregation; ids are gathered only for the
    keys that repeat. A group's id list is part of the requested output, so its size is
    that of the answer itself.
    """
    kf = _key_frame(df, keys, id_col)
    repeated = key_minima(df, keys, id_col).drop("keep_id")
    names = list(keys)
    members = kf.join(repeated, _join_cond(kf, repeated, names, True), "left_semi")
    lists = members.groupBy(*names).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_join(F.sort_array(F.collect_list("_id")).cast("array<string>"), ",").alias("ids"))
    return lists


def coalesced(*names: str) -> dict[str, Column]:
    """Key parts with NULL read as ''."""
    return {n: F.coalesce(F.col(n), F.lit("")) for n in names}


def as_stored(*names: str) -> dict[str, Column]:
    """Key parts exactly as stored (NULL stays NULL)."""
    return {n: col_of(n) for n in names}
