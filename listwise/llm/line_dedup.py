"""Removing lines that many documents share, with two Bloom filters in front of the shuffle.

Lines compare by key: stripped of ASCII white space at both ends, A-Z in lower case. A key of
at least ``MIN_CHARS`` characters found in at least ``MIN_DOCUMENTS`` documents loses all its
lines, except in the document with the largest doc_id that holds it.

1. The 64-bit hashes of the keys fill two Bloom filters: one for hashes seen once, one for
   hashes seen again. Slices of the hash space are filled in parallel.
2. The second filter is broadcast. Its size is fixed (``FILTER_BITS``), so it does not grow with
   the corpus; a filter too small for a corpus lets more lines through, never fewer.
3. Only lines that the filter suspects are shuffled. Grouping them by the full key confirms the
   repeats exactly and finds the document that keeps each one.

Edge cases: a null or empty text is one empty line, which is too short to be dropped. A null
doc_id is smaller than any other. Repeated rows count as documents of their own. An empty table
gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .twice_seen import FILTER_BITS, filter_repeated, may_repeat

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BLANKS = " \t\n\v\f\r"


def line_lists(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The lines of each text, and the keys of all lines one after the other."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    return lines, pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=BLANKS))


def distinct_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each long key of each text once: positions of text and key, and the keys."""
    lines, keys = line_lists(texts)
    enough = pc.greater_equal(pc.utf8_length(keys), min_chars)
    encoded = keys.filter(enough).dictionary_encode()
    text = pc.list_parent_indices(lines).filter(enough).to_numpy(zero_copy_only=False).astype(np.int64)
    n = max(1, len(encoded.dictionary))
    pairs = np.unique(text * n + encoded.indices.to_numpy(zero_copy_only=False))
    return pairs // n, pairs % n, encoded.dictionary


def hashes_of(keys: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys.cast(pa.binary()).to_pylist()), np.uint64, len(keys))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        filter_bits: int = FILTER_BITS) -> DataFrame:
    """doc_id, text without the dropped lines, n_lines before dropping and n_dropped."""
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType

    def key_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, key, keys = distinct_keys(batch.column(0), min_chars)
        return hashes_of(keys), np.bincount(key, minlength=len(keys))

    shared = docs.sparkSession.sparkContext.broadcast(filter_repeated(docs.select("text"), key_hashes, filter_bits))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, key, keys = distinct_keys(batch.column(1), min_chars)
            hit = may_repeat(shared.value, hashes_of(keys))
            chosen = hit[key] if len(key) else np.zeros(0, bool)
            yield pa.record_batch([batch.column(0).take(pa.array(text[chosen])), keys.take(pa.array(key[chosen]))],
                                  ["doc_id", "key"])

    suspects = docs.mapInArrow(suspected, T.StructType([T.StructField("doc_id", id_type), T.StructField("key", T.StringType())]))
    repeats = suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")) \
        .where(F.col("n") >= min_documents)
    dropped = suspects.join(repeats, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))) \
        .groupBy(F.col("doc_id").alias("dropped_id")).agg(F.collect_set("key").alias("keys"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            n_lines = pc.add(pc.count_substring(texts, "\n"), 1).cast(pa.int64())
            n_dropped = np.zeros(len(texts), np.int64)
            changed = np.flatnonzero(pc.is_valid(batch.column(2)).to_numpy(zero_copy_only=False))
            if len(changed):
                out = texts.to_pylist()
                lists, keys = line_lists(texts.take(pa.array(changed)))
                keys, start = keys.to_pylist(), 0
                for i, lines, gone in zip(changed, lists.to_pylist(), batch.column(2).take(pa.array(changed)).to_pylist()):
                    gone = set(gone)
                    left = [x for x, k in zip(lines, keys[start:start + len(lines)]) if k not in gone]
                    start += len(lines)
                    n_dropped[i] = len(lines) - len(left)
                    out[i] = "\n".join(left)
                texts = pa.array(out, pa.string())
            yield pa.record_batch([batch.column(0), texts, n_lines, pa.array(n_dropped)],
                                  ["doc_id", "text", "n_lines", "n_dropped"])

    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("text", T.StringType()),
                           T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]), "left") \
        .select("doc_id", "text", "keys").mapInArrow(kept, schema)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
