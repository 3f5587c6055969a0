"""Operators on small made-up rows, including NULL keys, blanks and repeated keys."""

from pyspark.sql import functions as F

from listwise.operators.dedupe import (as_stored, coalesced, duplicate_counts, first_per_key,
                                       later_copies)
from listwise.operators.ordering import ranked_within
from listwise.operators.writes import coalesce_upsert, insert_ignore, upsert_first_last


def _rows(spark):
    data = [(1, "a", None), (2, "a", None), (3, "a", ""), (4, "b", "x"), (5, "b", "x"),
            (6, None, None), (7, None, None), (8, "A", None), (9, "a ", None)]
    return spark.createDataFrame(data, "raw_id long, name string, phone string")


def test_later_copies_null_semantics(spark):
    df = _rows(spark)
    coal = {tuple(r) for r in later_copies(df, coalesced("name", "phone")).collect()}
    assert coal == {(2, 1), (3, 1), (5, 4), (7, 6)}
    stored = {tuple(r) for r in later_copies(df, as_stored("name", "phone"), null_safe=True).collect()}
    assert stored == {(2, 1), (5, 4), (7, 6)}


def test_removed_plus_kept_is_all(spark):
    df = _rows(spark)
    removed = later_copies(df, coalesced("name", "phone"))
    kept = first_per_key(df, coalesced("name", "phone"))
    assert removed.count() + kept.count() == df.count()
    assert kept.join(removed, "raw_id", "left_semi").count() == 0


def test_duplicate_counts(spark):
    c = duplicate_counts(_rows(spark), as_stored("name", "phone")).collect()[0]
    assert (c["total_rows"], c["distinct_keys"], c["dup_groups"], c["extra_rows"]) == (9, 6, 3, 3)


def test_hot_key_is_exact(spark):
    hot = spark.range(0, 20000).select(F.col("id").alias("raw_id"),
                                       F.when(F.col("id") % 3 == 0, F.lit("chain")).otherwise(
                                           F.concat(F.lit("b"), (F.col("id") % 5000).cast("string"))).alias("name"))
    removed = later_copies(hot, coalesced("name"))
    exp_hot = 20000 // 3 + 1 - 1
    got_hot = removed.where(F.col("keep_id") == 0).count()
    assert got_hot == exp_hot


def test_insert_ignore_null_keys_never_conflict(spark):
    target = spark.createDataFrame([(1, "a", "p")], "raw_id long, name string, phone string")
    batch = spark.createDataFrame([(2, "a", "p"), (3, "b", "q"), (4, "b", "q"), (5, None, "q"), (6, None, "q")],
                                  "raw_id long, name string, phone string")
    out = {r["raw_id"] for r in insert_ignore(target, batch, as_stored("name", "phone"), "raw_id").collect()}
    assert out == {3, 5, 6}


def test_upsert_first_last(spark):
    rows = spark.createDataFrame([("g1", 1, "n1", "c1"), ("g1", 2, "n2", "c2"), ("g2", 1, "m", "d")],
                                 "gid string, seq int, name string, created string")
    out = {r["gid"]: (r["name"], r["created"]) for r in
           upsert_first_last(rows, "gid", F.col("seq"), ["name"], ["created"]).collect()}
    assert out == {"g1": ("n2", "c1"), "g2": ("m", "d")}


def test_coalesce_upsert_keeps_old_on_null(spark):
    t = spark.createDataFrame([("f1", "PROCESSED", "h1"), ("f2", "ERROR", "h2")], "file_id string, status string, file_hash string")
    u = spark.createDataFrame([("f2", "PENDING", None), ("f3", "PENDING", "h3")], "file_id string, status string, file_hash string")
    out = {r["file_id"]: (r["status"], r["file_hash"]) for r in coalesce_upsert(t, u, "file_id", t.columns).collect()}
    assert out == {"f1": ("PROCESSED", "h1"), "f2": ("PENDING", "h2"), "f3": ("PENDING", "h3")}


def test_ranked_within_equals_window(spark):
    from pyspark.sql import Window
    df = spark.range(0, 5000).select(
        F.col("id"), F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"))
    got = {(r["id"], r["rank"]) for r in ranked_within(df, ["g"], [F.desc("v"), F.asc("id")]).collect()}
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc("id"))
    want = {(r["id"], r["rank"]) for r in df.select("id", F.row_number().over(w).alias("rank")).collect()}
    assert got == want
    glob = {(r["id"], r["rank"]) for r in ranked_within(df, [], [F.asc("v"), F.asc("id")], partitions=5).collect()}
    w2 = Window.orderBy(F.asc("v"), F.asc("id"))
    assert glob == {(r["id"], r["rank"]) for r in df.select("id", F.row_number().over(w2).alias("rank")).collect()}


def test_first_rows_are_found_on_ids_and_digests(spark):
    """Whole rows are neither sorted nor folded to find the first of each key."""
    from listwise.operators.writes import insert_first
    rows = [(1, "a", "b c"), (2, "a b", "c"), (3, "a", "b c"), (4, None, "x"), (5, None, "x"), (6, "", "x"), (7, "old", "x")]
    batch = spark.createDataFrame(rows, "raw_id long, name string, phone string")
    target = spark.createDataFrame([("old", "x")], "name string, phone string")
    first = insert_first(target, batch, as_stored("name", "phone"))
    assert sorted(r["raw_id"] for r in first.collect()) == [1, 2, 4, 6]
    assert "SortAggregate" not in first._jdf.queryExecution().toString()


def test_strip_and_collapse_follow_python(spark):
    from listwise.functions.text import PY_SPACES, collapse_space, py_strip
    assert set(PY_SPACES) == {chr(i) for i in range(0x11000) if chr(i).isspace()}
    texts = ["", " ", " a  b ", "a b", "\u3000a\xa0b\n", "\u200ba\u200b ", "a\tb", "\x1c\U0001F600 \r\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", py_strip("t").alias("s"), collapse_space("t").alias("c"))
    assert [(r["s"], r["c"]) for r in df.collect()] == [(t.strip(), " ".join(t.split())) for t in texts]
