"""How the sources of a language differ in their words.

A term counts if at least ``MIN_DOCUMENTS`` documents of its language hold it. Most terms of a large
corpus do not, so they are found without counting them all: the documents behind a term also stand
behind each of its prefixes. Prefixes of growing length (``PREFIX_BYTES``) are counted one length
after the other, each only below prefixes that are frequent enough, and complete terms come last.

Each source of a language gives every kept term a share in billionths, smoothed by one occurrence.
Two shares p and q differ by (p - q)^2 / q, rounded down. The audit reports for each source its distance to
every other source of the language, and the terms that it uses most above the language as a whole.

Edge cases: null text, lang and source are read as ''. A text without terms still makes its source
known. Repeated rows count as documents of their own. An empty table gives an empty result. Other
columns of the input are ignored. Very long texts are cut into terms one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from .frequent import frequent_bits, is_frequent
from .words import packed, slices, translated, unpacked, word_groups

MIN_DOCUMENTS = 3
PREFIX_BYTES = (2, 4, 8)
TOP_TERMS = 200
SHARES = 1_000_000_000
#: Letters stay, A-Z in lower case; all other ASCII characters separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def write_term_blocks(docs: DataFrame, path: str) -> None:
    """Store which terms stand in which texts: one row for many texts of one lang.

    ``terms`` are in the order of bytes. ``held`` has the terms of each text by number, ascending, ``times``
    how often it has each, and ``sizes`` how many terms are a text's own. ``sources`` names the texts' sources.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size in slices(batch.column(2)):
                part = batch.slice(first, size)
                for group in word_groups(translated(part.column(2), TERM_BYTES), [part.column(0)]):
                    n, text = max(1, len(group.vocabulary)), np.repeat(np.arange(len(group.sizes)), group.sizes)
                    pairs, times = np.unique(text * n + group.codes, return_counts=True)
                    sizes = np.bincount(pairs // n, minlength=len(group.sizes))
                    yield pa.record_batch([pa.array(group.keys, pa.string()), pa.array([part.column(1).take(pa.array(group.texts)).to_pylist()]),
                                           pa.array([packed(group.vocabulary)]),
                                           *(pa.array([x.astype(np.int32).tobytes()]) for x in (pairs % n, times, sizes))],
                                          ["lang", "sources", "terms", "held", "times", "sizes"])

    docs.mapInArrow(blocks, "lang string, sources array<string>, terms string, held binary, times binary, sizes binary").write.parquet(path)


def prefix_hashes(lang: str, terms: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct prefixes, and which one each term has; a short term is its own prefix."""
    ended = pc.binary_join_element_wise(terms.cast(pa.binary()), b"\0", b"")
    prefixes = pc.binary_slice(ended, 0, length).dictionary_encode()
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(p, seed) for p in prefixes.dictionary.to_pylist()), np.uint64, len(prefixes.dictionary))
    return hashes, prefixes.indices.to_numpy(zero_copy_only=False)


def kept_terms(blocks: DataFrame, min_documents: int = MIN_DOCUMENTS, prefix_bytes: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """lang, term and its occurrences by source, for terms in at least ``min_documents`` texts of the lang."""
    context, table, shorter = blocks.sparkSession.sparkContext, None, 0

    def surviving(lang: str, terms: pa.Array, shared, shorter: int) -> np.ndarray:
        """Which terms of a block have a frequent prefix of the length before."""
        if shared is None:
            return np.ones(len(terms), bool)
        hashes, prefix = prefix_hashes(lang, terms, shorter)
        return is_frequent(shared.value, hashes)[prefix]

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """lang, terms, and for each term of each text the term, its text, how often it occurs; the texts' sources."""
        for batch in batches:
            for i in range(len(batch)):
                held, times, sizes = (np.frombuffer(batch[c][i].as_py(), np.int32) for c in ("held", "times", "sizes"))
                yield batch["lang"][i].as_py(), unpacked(batch["terms"][i]), held, np.repeat(np.arange(len(sizes)), sizes), times, batch["sources"][i].values

    for length in prefix_bytes:
        def counted(batches: Iterator[pa.RecordBatch], shared=table, shorter=shorter, length=length) -> Iterator[pa.RecordBatch]:
            for lang, terms, held, text, _, _ in rows_of(batches):
                hashes, prefix = prefix_hashes(lang, terms, length)
                alive = np.bincount(prefix[surviving(lang, terms, shared, shorter)], minlength=len(hashes)) > 0
                # Terms are in order, so those of a text that share a prefix are neighbours.
                found = prefix[held]
                new = (np.diff(found, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
                documents = np.bincount(found[new], minlength=len(hashes))
                yield pa.record_batch([pa.array(hashes[alive].view(np.int64)), pa.array(documents[alive])], ["hash", "documents"])

        table = context.broadcast(frequent_bits(blocks.mapInArrow(counted, "hash long, documents long"), "documents", min_documents))
        shorter = length

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, terms, held, text, times, sources in rows_of(batches):
            sources = sources.dictionary_encode()
            alive = surviving(lang, terms, table, shorter)[held]
            keys = sources.indices.to_numpy()[text[alive]].astype(np.int64) * max(1, len(terms)) + held[alive]
            keys, use, documents = np.unique(keys, return_inverse=True, return_counts=True)
            n = np.bincount(use, times[alive], len(keys)).astype(np.int64)
            yield pa.record_batch([pa.repeat(lang, len(keys)), sources.dictionary.take(pa.array(keys // max(1, len(terms)))),
                                   terms.take(pa.array(keys % max(1, len(terms)))), pa.array(n), pa.array(documents)],
                                  ["lang", "source", "term", "n", "documents"])

    return blocks.mapInArrow(complete, "lang string, source string, term string, n long, documents long") \
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")) \
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("by_source")) \
        .where(F.col("documents") >= min_documents).select("lang", "term", "by_source")


def share(count: str, total: str) -> Column:
    """A term's smoothed share in billionths; decimals keep the product exact."""
    return F.expr(f"1 + cast({SHARES} * cast({count} + 1 AS decimal(20, 0)) AS decimal(38, 0)) div cast({total} + terms AS decimal(20, 0))")


def distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def source_distances(terms: DataFrame) -> DataFrame:
    """lang, a, b and the distance of source number a to number b over all terms.

    ``terms`` has for each term its shares in the sources that use it (no, p) and the share ``unused`` that
    each source of the lang gives a term it lacks. A task adds up its terms and hands on one row for a pair.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pc.equal(langs.indices, code))
                shares = rows["unused"].flatten().to_numpy().reshape(len(rows), -1).copy()
                used = rows["used"].flatten()
                row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["used"]).to_numpy())
                shares[row, used.field("no").to_numpy()] = used.field("p").to_numpy()
                total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
                for a in range(len(total)):
                    apart = shares[:, a:a + 1] - shares
                    total[a] += (apart * apart // shares).sum(0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.repeat(lang, len(a)), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total.ravel())],
                                  ["lang", "a", "b", "value"])

    return terms.select("lang", "used", "unused").mapInArrow(summed, "lang string, a int, b int, value long") \
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part ('pair' or 'term'), item (other source or term), value and rank."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "source-divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    write_term_blocks(docs, f"{folder}/blocks")
    kept_terms(spark.read.parquet(f"{folder}/blocks")).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    # One row for each source of a lang, with its number, its size and the lang's size and terms.
    uses = terms.select("lang", "term", F.inline("by_source"))
    sizes = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = Window.partitionBy("lang")
    sources = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["total"]) \
        .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, ["terms"]) \
        .withColumns({"lang_total": F.sum("total").over(whole), "no": F.row_number().over(whole.orderBy("source")) - 1})
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    shares = terms.select("lang", "term", F.aggregate("by_source", F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("lang_n"),
                          F.inline("by_source")) \
        .join(sources, ["lang", "source"]) \
        .select("lang", "source", "term", "no", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    most_used = ranked(shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                    distance("p", "q").alias("value"))).where(F.col("rank") <= top_terms)

    unused = sources.where("terms > 0").groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("no", share("0", "total").alias("p")))),
                                                     lambda x: x["p"]).alias("unused"))
    apart = source_distances(shares.groupBy("lang", "term").agg(F.collect_list(F.struct("no", "p")).alias("used")).join(unused, "lang"))
    pairs = sources.select("lang", "source", F.col("no").alias("a")) \
        .join(sources.select("lang", F.col("source").alias("item"), F.col("no").alias("b")), "lang").where("a != b") \
        .join(apart, ["lang", "a", "b"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    return ranked(pairs).unionByName(most_used)


def source_divergence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(read_table(spark, base_dir, "documents"))
