"""Finding training documents that hold benchmark items, also edited or paraphrased ones.

1. Runs of ``SEED_WORDS`` words (seeds) stand for an item if at most ``RARE_ITEMS`` items have them.
   Where a stretch of an item has no such run, the rarest there take their place. So a phrase that most
   items share pairs none of them with the documents that use it too.
2. The seeds are looked up in all documents. A bitmap of fixed size (``BITMAP_BITS``) keeps other runs
   out of the shuffle. Every seed that a document shares with an item joins the two: an edited copy
   is found by the seeds that the edit left whole, whatever copies other documents hold.
3. Around each hit, a Smith-Waterman alignment scores how much of the item is there: matching
   words add 2, changed, missing and added words take 1 off. The score is divided by that of a
   full copy; ``MIN_SCORE`` and above is a leak. Where too few of the item's words lie around a
   hit for that score, as with phrases that are common everywhere, nothing is aligned.

Words compare in lower case, without punctuation around them; tokens of punctuation are skipped.

Edge cases: null and empty texts hold nothing. An item with fewer words than a seed is one seed as a
whole. Rows are told apart by id and text, so null and shared ids are searched and reported like
any other; repeated rows are reported once. Empty tables give an empty result.
Other columns of the inputs are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.writes import materialize
from ..sources.tables import read_table
from .simhash import row_key
from .words import split_words

SEED_WORDS = 3
RARE_ITEMS = 10
#: Seeds on each side among which the rarest stand in for rare ones.
STRETCH = 8
BITMAP_BITS = 1 << 25
MIN_SCORE = 0.45
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the normalised words of all texts, and the bounds of each text."""
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, plain.cast(pa.binary()).to_pylist()), np.uint64, len(plain))
    real = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[words.codes]
    kept = np.concatenate([[0], np.cumsum(real)])
    return hashes[words.codes[real]], kept[words.bounds]


def seeds_of(hashes: np.ndarray, bounds: np.ndarray, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside a text: its hash, the text's number and the run's position there."""
    n = max(0, len(hashes) - size + 1)
    runs = sum((hashes[i:i + n] * m for i, m in enumerate(MULTIPLIERS[:size])), np.zeros(n, np.uint64))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    at = np.arange(n) - bounds[text]
    inside = np.arange(n) + size <= bounds[text + 1]
    return runs[inside], text[inside], at[inside]


def item_seeds(items: DataFrame) -> DataFrame:
    """seed, item_key, item_at and size of the runs that stand for each item."""
    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(1))
            for size in range(1, SEED_WORDS + 1):
                runs, text, at = seeds_of(hashes, bounds, size)
                own = (size == SEED_WORDS) | (np.diff(bounds)[text] == size)
                yield pa.record_batch([pa.array(runs[own].view(np.int64)), batch.column(0).take(pa.array(text[own])), pa.array(at[own]),
                                       pa.repeat(pa.scalar(size, pa.int32()), int(own.sum()))], ["seed", "item_key", "item_at", "size"])

    runs = materialize(items.select("item_key", "text").mapInArrow(runs_of, "seed long, item_key long, item_at long, size int"))
    near = Window.partitionBy("item_key").orderBy("item_at").rangeBetween(-STRETCH, STRETCH)
    return runs.join(runs.groupBy("seed").agg(F.countDistinct("item_key").alias("n")), "seed").withColumn("lowest", F.min("n").over(near)) \
        .where((F.col("n") <= RARE_ITEMS) | (F.col("n") == F.col("lowest"))).select("seed", "item_key", "item_at", "size")


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of ``item`` in ``words``, and where the aligned part ends."""
    steps = np.arange(len(words) + 1)
    row, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, 2, -1))
        # A run of added words takes 1 off for each: a running maximum of score + position.
        row = np.maximum.accumulate(new + steps) - steps
        if (top := int(row.argmax())) and row[top] > best:
            best, end = int(row[top]), top
    return best, end


def stretches(starts: list[int], length: int, n_words: int) -> list[tuple[int, int]]:
    """Parts of a document where copies that begin near ``starts`` lie; parts that touch are merged."""
    slack, out = length // 3 + 5, []
    for start in sorted(starts):
        a, b = max(0, start - slack), min(n_words, start + length + slack)
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def best_alignment(item: np.ndarray, words: np.ndarray, starts: list[int], min_score: float) -> tuple[float, int]:
    """Best score of ``item`` near ``starts``, as a share of a full copy's, and where that part ends.

    The share of the item's words that a part holds is the most it can score; parts where this is
    under ``min_score`` are passed over.
    """
    best = (0.0, 0)
    for a, b in stretches(starts, len(item), len(words)):
        if np.isin(item, words[a:b]).mean() >= min_score:
            score, end = alignment(item, words[a:b])
            best = max(best, (score / (2 * len(item)), a + end))
    return best


def contaminated_rows(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(row_key, item_key, doc_id, item_id, score, end_word) for each document and item that it holds."""
    spark, docs = docs.sparkSession, docs.select(row_key(), "text", "doc_id")
    id_type, item_type = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType

    def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
                                  ["item_key", "words"])

    items = items.select(F.xxhash64("item_id", "text").alias("item_key"), "text", "item_id").dropDuplicates(["item_key"])
    texts = items.select("item_key", "text")
    words = texts.mapInArrow(item_rows, "item_key long, words array<long>").join(items.select("item_key", "item_id"), "item_key")
    seeds = materialize(item_seeds(texts))
    sizes = [r["size"] for r in seeds.select("size").distinct().collect()]

    # One row for each of the bitmap's 4096 pages that has a bit set, whatever the number of items.
    pages = seeds.select(F.pmod("seed", F.lit(BITMAP_BITS)).alias("bit")).distinct() \
        .groupBy(F.expr(f"bit div {BITMAP_BITS // 4096}").alias("page")).agg(F.collect_list("bit").alias("bits")).toLocalIterator()
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for page in pages:
        bits = np.array(page["bits"], np.int64)
        np.bitwise_or.at(bitmap, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    shared = spark.sparkContext.broadcast(bitmap)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(1))
            for size in sizes:
                runs, text, at = seeds_of(hashes, bounds, size)
                bits = runs & np.uint64(BITMAP_BITS - 1)
                hit = (shared.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
                yield pa.record_batch([pa.array(runs[hit].view(np.int64)), batch.column(0).take(pa.array(text[hit])), pa.array(at[hit])],
                                      ["seed", "found_key", "doc_at"])

    hits = docs.select("row_key", "text").mapInArrow(found, "seed long, found_key long, doc_at long")
    # One row for each document, so that its text is read once for all items.
    pairs = hits.join(seeds.drop("size"), "seed").groupBy("found_key", "item_key") \
        .agg(F.collect_set(F.col("doc_at") - F.col("item_at")).alias("starts")) \
        .join(words, "item_key").groupBy("found_key") \
        .agg(F.collect_list(F.struct("item_key", "item_id", "starts", "words")).alias("items"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(1))
            rows = []
            for i, (key, doc_id, found_items) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)))):
                text = hashes[bounds[i]:bounds[i + 1]]
                for item in found_items:
                    sought = np.array(item["words"], np.int64).view(np.uint64)
                    score, end = best_alignment(sought, text, item["starts"], min_score)
                    if score >= min_score:
                        rows.append((key, item["item_key"], doc_id, item["item_id"], score, end))
            kinds = [pa.int64(), pa.int64(), batch.column(2).type, batch.column(3).type.value_type.field("item_id").type,
                     pa.float64(), pa.int64()]
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                  ["row_key", "item_key", "doc_id", "item_id", "score", "end_word"])

    schema = T.StructType([T.StructField("row_key", T.LongType()), T.StructField("item_key", T.LongType()),
                           T.StructField("doc_id", id_type), T.StructField("item_id", item_type),
                           T.StructField("score", T.DoubleType()), T.StructField("end_word", T.LongType())])
    return docs.join(pairs, docs["row_key"] == pairs["found_key"]) \
        .select("row_key", "text", "doc_id", "items").mapInArrow(scored, schema).dropDuplicates(["row_key", "item_key"])


def contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score, end_word) for each document and item that it holds."""
    return contaminated_rows(docs, items, min_score).select("doc_id", "item_id", "score", "end_word")


def drop_contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = contaminated_rows(docs, items, min_score).select("row_key").distinct()
    return docs.select(F.struct("*").alias("doc"), row_key()).join(leaks, "row_key", "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark table, with the best alignment of each item."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
