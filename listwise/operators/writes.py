"""The write algebra of the tiers: append, insert-ignore, upsert and deletes.

Plain Parquet has no MERGE, so each write is expressed as a DataFrame over the current
target and the incoming batch; the caller appends or overwrites the result. Reading and
overwriting the same table in one job needs a lineage cut first (``materialize``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .dedupe import first_per_key, key_digest


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage through the cluster's checkpoint folder.

    Used where one expensive intermediate feeds several branches of a plan (a self-join
    would otherwise evaluate it once per branch). Never a local checkpoint: the data stays
    readable when an executor is lost.
    """
    from ..session import work_root
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(rows: DataFrame) -> DataFrame:
    """Write a wide frame once as a Parquet table in the shared working folder and read it.

    Unlike ``materialize``, steps that need a few columns read only those, and the files are compressed.
    """
    from ..session import run_folder
    path = f"{run_folder(rows.sparkSession, 'staged')}/rows"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def newest_version(spark: SparkSession, store: str) -> int:
    """Number of the newest whole version of a stored table, 0 if there is none.

    Versions are folders ``<store>/version=<n>``. Spark shows the files of a write only when all
    are there, so a failed write leaves the version before it the newest.
    """
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    number = F.regexp_extract("path", "/version=([0-9]+)/[^/]*$", 1)
    return files.agg(F.coalesce(F.max(number.try_cast("int")), F.lit(0))).first()[0]


def write_version(rows: DataFrame, store: str) -> str:
    """Write the next version of a stored table; readers keep the old one until it is whole."""
    path = f"{store}/version={newest_version(rows.sparkSession, store) + 1}"
    rows.write.mode("overwrite").parquet(path)
    return path


def replace_stored(rows: DataFrame, store: str) -> DataFrame:
    """Make ``rows`` the newest version of a stored table and read it."""
    return rows.sparkSession.read.parquet(write_version(rows, store))


def stored_table(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest version of a stored table, None if nothing was stored yet."""
    newest = newest_version(spark, store)
    return spark.read.parquet(f"{store}/version={newest}") if newest else None


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that earlier runs have appended to, None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_new(rows: DataFrame, path: str, keys: dict[str, Column], id_col: str) -> DataFrame:
    """Append the rows whose key a stored table lacks, the first of each key, and read the table."""
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(path)  # a new table is there, but empty
    table = spark.read.schema(rows.schema).parquet(path)
    insert_ignore(table, rows, keys, id_col).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: dict[str, Column],
                  id_col: str) -> DataFrame:
    """Rows of ``batch`` to append: the first row (lowest id) of each key, minus keys in target.

    A row whose key has a NULL part never conflicts (SQL unique-index semantics), so such
    rows bypass the key aggregation and the anti-join.
    """
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in keys.values()])
    nullish = batch.where(any_null)
    keyed = batch.where(~any_null)
    first = first_per_key(keyed, keys, id_col)
    if target is not None:
        t = target.select(*[c.alias(f"_t_{k}") for k, c in keys.items()]).distinct()
        cond = reduce(lambda a, b: a & b,
                      [c == F.col(f"_t_{k}") for k, c in keys.items()])
        first = first.join(t, cond, "left_anti")
    return first.unionByName(nullish)


def insert_first(target: DataFrame | None, batch: DataFrame, keys: dict[str, Column], id_col: str = "raw_id") -> DataFrame:
    """The first row (lowest id) of each key in ``batch``, minus keys in target, for wide rows with unique ids.

    First rows are found on ids and key digests, so whole rows are moved once. ``batch`` is read
    twice and should be stored or cheap. NULL key parts equal each other.
    """
    firsts = batch.select(id_col, key_digest(keys).alias("_key")).groupBy("_key").agg(F.min(id_col).alias(id_col))
    if target is not None:
        firsts = firsts.join(target.select(key_digest(keys).alias("_key")), "_key", "left_anti")
    return batch.join(firsts.select(id_col), id_col, "left_semi")


def upsert_first_last(rows: DataFrame, key: str, seq: Column, updated: list[str],
                      kept: list[str]) -> DataFrame:
    """INSERT ... ON DUPLICATE KEY UPDATE over a whole load.

    One row per key: ``updated`` columns take the value of the key's last row in ``seq``
    order, ``kept`` columns the value of its first row. One aggregation with partial
    (map-side) combining, so a key repeated on many rows is folded before the shuffle.
    """
    agg = rows.groupBy(key).agg(
        F.min_by(F.struct(*kept), seq).alias("_first"),
        F.max_by(F.struct(*updated), seq).alias("_last"))
    return agg.select(key, "_first.*", "_last.*")


def coalesce_upsert(target: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Upsert where a NULL incoming value keeps the stored one (COALESCE(new, old))."""
    t = target.alias("t")
    u = updates.alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    out = [F.coalesce(F.col(f"u.{key}"), F.col(f"t.{key}")).alias(key)]
    for c in columns:
        if c == key:
            continue
        if c in updates.columns and c in target.columns:
            out.append(F.coalesce(F.col(f"u.{c}"), F.col(f"t.{c}")).alias(c))
        elif c in updates.columns:
            out.append(F.col(f"u.{c}").alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)

