"""Phrases whose words belong together, by stripes: each phrase keys a counter of its next words.

Texts are cut at punctuation and line ends into pieces, pieces at spaces into words. Three passes count
what follows phrases of one, two and three words. A stripe tells three things at once: its entries are the
phrases one word longer, its sum is the phrase's own count, and its largest entry says whether a longer
phrase occurs nearly as often and makes this one needless.

Passes look only at phrases that the pass before found at least ``MIN_COUNT`` times. A task sends one stripe per phrase;
stripes are then merged entry by entry. Those of very frequent words are cut into parts by next word,
so that no task has to merge more than its share.

A phrase is cut into two parts where its count says least about them: score = 2,000,000 a / (l + r),
rounded down, with the counts a of the phrase and l, r of its parts. The lowest score counts.

Edge cases: a null text is empty, a null lang is 'und'. Repeated rows count again. An empty table gives
an empty result. Other columns of the input are ignored. Very long texts are cut into words one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from .frequent import frequent_bits, is_frequent
from .words import packed, slices, translated, unpacked, word_groups

MIN_COUNT = 30
MAX_WORDS = 4
#: A phrase is dropped if a longer one has this share of its occurrences, in percent.
SUBSUMED = 80
TOP_PHRASES = 2000
#: Stripes are cut into parts if each word of the phrase makes up one word in this many, or more.
HOT_SHARE = 1000
PARTS = 32
#: A-Z in lower case, a tab as a space, and all ends of pieces as a full stop.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def write_word_blocks(docs: DataFrame, path: str) -> None:
    """Store the texts as numbers of words: one row for many texts of one lang, -1 ends a piece."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size in slices(batch.column(1), 8 << 20):
                part = batch.slice(first, size)
                texts = pc.replace_substring(translated(part.column(1), PIECE_BYTES), ".", " . ")
                for group in word_groups(texts, [part.column(0)]):
                    end = pc.index(group.vocabulary, ".").as_py()
                    codes = np.insert(group.codes, np.cumsum(group.sizes), -1)
                    n_words = len(group.codes)
                    if end >= 0:
                        n_words -= int((codes == end).sum())
                        codes[codes == end] = -1
                    yield pa.record_batch([pa.array(group.keys, pa.string()), pa.array([n_words]),
                                           pa.array([packed(group.vocabulary)]),
                                           pa.array([codes.astype(np.int32).tobytes()], pa.binary())],
                                          ["lang", "n_words", "words", "codes"])

    docs.mapInArrow(blocks, "lang string, n_words long, words string, codes binary") \
        .write.option("compression", "zstd").parquet(path)


def word_hashes(lang: str, words: list[str]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def phrase_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their first, second, ... words."""
    found = parts[0]
    for part in parts[1:]:
        found = found * MIX + part
    return found


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """lang, words, their hashes and the codes of every block."""
    for batch in batches:
        for i in range(len(batch)):
            lang, words = batch["lang"][i].as_py(), unpacked(batch["words"][i])
            yield lang, words, word_hashes(lang, words.to_pylist()), np.frombuffer(batch["codes"][i].as_py(), np.int32)


def stripes(blocks: DataFrame, length: int, frequent: dict, min_count: int) -> DataFrame:
    """lang, phrase of ``length`` words, total and its frequent next words, in parts.

    Next words that a task has equally often travel as one text, which takes less room than a list.
    ``frequent`` has the broadcast bits of frequent words (1), phrases of two words (2), ... and hot words (0).
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, hashes, codes in block_rows(batches):
            n, known = len(words), np.append(is_frequent(frequent[1].value, hashes), False)[codes]
            # Where a frequent phrase of this length begins.
            begins = known[:len(known) - length + 1].copy()
            for i in range(1, length):
                begins &= known[i:len(known) - length + 1 + i]
            at = np.flatnonzero(begins)
            if length > 1:
                at = at[is_frequent(frequent[length].value, phrase_hashes([hashes[codes[at + i]] for i in range(length)]))]
            if not len(at):
                continue
            begins = np.zeros(len(codes) + 1, bool)
            begins[at] = True
            follows = np.where(begins[at + 1], codes[np.minimum(at + length, len(codes) - 1)], n).astype(np.int64)
            phrase = codes[at].astype(np.int64)
            for i in range(1, length):
                phrase = np.unique(phrase * n + codes[at + i], return_inverse=True)[1]
            _, first, phrase = np.unique(phrase, return_index=True, return_inverse=True)
            texts = [words.take(pa.array(codes[at[first] + i])) for i in range(length)]
            texts = pc.binary_join_element_wise(*texts, " ")

            pairs, times = np.unique(phrase * (n + 1) + follows, return_counts=True)
            phrase, follows = pairs // (n + 1), pairs % (n + 1)
            hot = np.append(is_frequent(frequent[0].value, hashes), False)
            is_hot = np.logical_and.reduce([hot[codes[at[first] + i]] for i in range(length)])
            part = np.where(is_hot[phrase] & (follows < n), np.append(hashes % np.uint64(PARTS), np.uint64(0)).astype(np.int64)[follows], 0)
            order = np.lexsort((times, part, phrase))
            phrase, follows, times, part = (x[order] for x in (phrase, follows, times, part))
            starts = np.flatnonzero((np.diff(phrase * PARTS + part, prepend=-1) != 0) | (np.diff(times, prepend=0) != 0))
            entries = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(phrase)), pa.int32()),
                                                              pa.concat_arrays([words, pa.array([""])]).take(pa.array(follows))), "\n")
            yield pa.record_batch([pa.repeat(lang, len(starts)), texts.take(pa.array(phrase[starts])), pa.array(part[starts], pa.int32()),
                                   pa.array(times[starts]), entries], ["lang", "phrase", "part", "n", "next"])

    key = ["lang", "phrase", "part"]
    often = (F.col("next") != "") & (F.col("n") >= min_count)
    return blocks.mapInArrow(counted, "lang string, phrase string, part int, n long, next string") \
        .repartition(*key).select(*key, "n", F.explode(F.split("next", "\n")).alias("next")) \
        .groupBy(*key, "next").agg(F.sum("n").alias("n")) \
        .groupBy(*key).agg(F.sum("n").alias("total"), F.collect_list(F.when(often, F.struct("next", "n"))).alias("extensions"))


def hashed_phrases(phrases: DataFrame) -> DataFrame:
    """hash and n of phrases given by lang, phrase and n."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [phrase_hashes(list(word_hashes(lang, phrase.split(" ")).reshape(-1, 1)))[0]
                     for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())]
            yield pa.record_batch([pa.array(np.array(found, np.uint64).view(np.int64)), batch["n"]], ["hash", "n"])

    return phrases.select("lang", "phrase", "n").mapInArrow(hashed, "hash long, n long")


def longer_phrases(found: DataFrame) -> DataFrame:
    """The entries of stripes as phrases with their counts."""
    return found.select("lang", "phrase", F.inline("extensions")).select("lang", F.concat_ws(" ", "phrase", "next").alias("phrase"), "n")


def frequent_phrases(blocks: DataFrame, folder: str, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """lang, phrase, its count n and that of its most frequent extension to the right, for all frequent phrases."""
    spark = blocks.sparkSession

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, hashes, codes in block_rows(batches):
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(np.bincount(codes[codes >= 0], minlength=len(words)))], ["hash", "n"])

    blocks.mapInArrow(word_counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    hot = (words.agg(F.sum("n")).first()[0] or 0) // HOT_SHARE + 1
    frequent = {0: spark.sparkContext.broadcast(frequent_bits(words, "n", hot)),
                1: spark.sparkContext.broadcast(frequent_bits(words, "n", min_count))}
    phrases = []
    for length in range(1, max_words):
        stripes(blocks, length, frequent, min_count).write.parquet(f"{folder}/stripes-{length}")
        found = spark.read.parquet(f"{folder}/stripes-{length}")
        longest = F.coalesce(F.array_max(F.transform("extensions", lambda x: x["n"])), F.lit(0))
        phrases.append(found.groupBy("lang", "phrase").agg(F.sum("total").alias("n"), F.max(longest).alias("extended"))
                       .where(F.col("n") >= min_count))
        longer = longer_phrases(found)
        if length + 1 < max_words:
            frequent[length + 1] = spark.sparkContext.broadcast(frequent_bits(hashed_phrases(longer), "n", min_count))
    phrases.append(longer.withColumn("extended", F.lit(0).cast("long")))
    result = phrases[0]
    for more in phrases[1:]:
        result = result.union(more)
    return result


def collocations(docs: DataFrame, top: int = TOP_PHRASES, min_count: int = MIN_COUNT) -> DataFrame:
    """The best phrases of two to four words of each lang.

    lang, rank, phrase, a (its count), l and r (the counts of its two parts), n (all words of the lang), score.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    write_word_blocks(docs, f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    frequent_phrases(blocks, folder, min_count).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    n_words = F.size(F.split("phrase", " "))
    rest = lambda first: F.expr(f"substring(phrase, length({first}) + 2)")
    longer = phrases.where(n_words > 1)
    before = longer.groupBy("lang", rest("substring_index(phrase, ' ', 1)").alias("phrase")).agg(F.max("n").alias("preceded"))
    kept = longer.join(before, ["lang", "phrase"], "left") \
        .where(100 * F.greatest("extended", F.coalesce("preceded", F.lit(0))) < SUBSUMED * F.col("n"))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut")) \
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("second", rest("first"))
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    # Decimals keep the product exact.
    score = F.expr("cast(2000000 * cast(a AS decimal(20, 0)) AS decimal(38, 0)) div cast(l + r AS decimal(20, 0))").alias("score")
    scored = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("second", "r"), ["lang", "second"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest")) \
        .select("lang", "phrase", "a", "weakest.*")
    # The best of each part of a lang's phrases hold the best of the lang, so no task ranks them all.
    order, part = [F.desc("score"), F.desc("a"), "phrase"], F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top) \
        .join(blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of all documents."""
    return collocations(read_table(spark, base_dir, "documents"))
