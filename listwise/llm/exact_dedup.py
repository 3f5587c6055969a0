"""Exact deduplication of texts that stays balanced when one text fills much of the corpus.

Two texts are equal when they are identical after each run of ASCII white space became one
space. Equal texts meet in three steps, and every step compares the full content, not only
its digest:

1. each task merges the copies it has read itself (partial aggregation);
2. what is left is merged per digest and salt, so that a text held by a third of all rows is
   spread over many tasks;
3. the few winners of the salts are merged per digest.

Edge cases: a null text counts as empty; empty texts are equal to each other. Among equal rows
with one doc_id a single one is kept. A null doc_id is kept only when no equal text has an id.
An empty table gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.writes import materialize
from ..sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 32


def exact_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    content = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select("doc_id", content.alias("content")) \
        .withColumn("digest", F.unhex(F.sha2("content", 256)))

    salted = rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "content") \
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    contents = salted.repartition("digest").groupBy("digest", "content") \
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    # The full contents have been compared, so from here a digest names its text. Should two
    # texts ever share one, the job stops instead of merging them.
    groups = contents.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"),
        F.count(F.lit(1)).alias("n_contents"))
    groups = groups.select(
        "digest", "keep_id",
        F.when(F.col("n_contents") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long"))
        .alias("group_size"))
    # Written out, the groups get an exchange of their own in the join, and adaptive execution
    # can then split the rows of a text that many documents share.
    groups = materialize(groups)

    members = rows.groupBy("doc_id", "digest").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return members.join(groups, "digest") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for all documents."""
    return exact_groups(read_table(spark, base_dir, "documents"))


#: The same result for DuckDB; RE2's \s lacks the vertical tab, so the class is spelled out.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER (PARTITION BY text_sha256)
         AND row_number() OVER (PARTITION BY text_sha256, doc_id) = 1 AS kept,
       text_sha256
FROM t
"""
