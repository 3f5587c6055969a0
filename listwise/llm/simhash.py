"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A text is put in lower case (A-Z) and cut into shingles of ``SHINGLE_WORDS`` words. A fingerprint
bit is set if it is set in over half of the shingles' XXH64 hashes. Fingerprints that differ in
at most ``RADIUS`` bits are linked, and linked documents form a component.

Fingerprints within the radius agree in at least ``BLOCKS`` - ``RADIUS`` of ``BLOCKS`` blocks of bits.
Every choice of that many blocks, with the bits in them, names a shard. In a shard the
fingerprints form a BK-tree: each child hangs on the edge that says how many bits it differs
from its parent. By the triangle inequality, a search only follows edges within the radius of
the distance to the node at hand. The shards grow in number with the corpus, so their trees
are not broadcast: fingerprints travel to the shards.

A shard returns no pairs but a chain of links that holds each of its groups together, so a
group of n fingerprints gives at most n - 1 links. Documents with one fingerprint are merged
before the search.

Edge cases: texts with fewer words than a shingle form a single one; texts without words, null
ones included, have the fingerprint zero and are linked like any other. A null doc_id never names
a component. Repeated doc_ids share a component with all that either row is linked to. An empty
table gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ..operators.writes import materialize
from ..sources.tables import read_table
from ..operators.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
BLOCKS = 5
SEED = 42


def shingle_hashes(text: bytes, ends: np.ndarray, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words; ``ends`` are the ends of the words in ``text``."""
    if len(ends) <= size:
        return np.array([xxh64_intdigest(text, SEED)] if len(ends) else [], np.uint64)
    starts = np.concatenate([[0], ends[:-size] + 1]).tolist()
    return np.fromiter([xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())],
                       np.uint64, len(starts))


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 255 * 64):
        bits = np.unpackbits(hashes[first:first + 255 * 64].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // 255 * 255
        # Up to 255 ones fit a byte, and numpy adds bytes fastest.
        counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def row_key() -> Column:
    """Tells rows apart that share a doc_id."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, fingerprint) for every row, the fingerprint as a signed 64-bit integer."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(batch.column(1), ""))))
            lengths = pc.binary_length(lists.flatten()).to_numpy(zero_copy_only=False).astype(np.int64)
            joined, bounds, values = pc.binary_join(lists, " "), np.concatenate([[0], np.cumsum(pc.list_value_length(lists))]), []
            for text, a, b in zip(joined.cast(pa.binary()), bounds[:-1], bounds[1:]):
                text = text.as_py()
                ends = np.cumsum(lengths[a:b] + 1) - 1 if text else np.zeros(0, np.int64)
                values.append(majority_bits(shingle_hashes(text, ends, shingle_words)))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(np.array(values, np.uint64).view(np.int64))],
                                  ["doc_id", "row_key", "fingerprint"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("row_key", T.LongType()), T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text", row_key()).mapInArrow(hashed, schema)


class BKTree:
    """Fingerprints by Hamming distance; equal distances to a parent share an edge."""

    def __init__(self, radius: int):
        self.radius = radius
        self.root: list | None = None
        self.leader: dict[int, int] = {}

    def find(self, x: int) -> int:
        while self.leader[x] != x:
            self.leader[x] = x = self.leader[self.leader[x]]
        return x

    def add(self, x: int) -> list[int]:
        """Insert x; returns one fingerprint within the radius from each group that x joins."""
        self.leader[x] = x
        if self.root is None:
            self.root = [x, {}]
            return []
        joined, radius, todo = [], self.radius, [self.root]
        while todo:
            value, children = todo.pop()
            far = (value ^ x).bit_count()
            if far <= radius and (group := self.find(value)) != x:
                joined.append(value)
                self.leader[group] = x
            for edge, child in children.items():
                if -radius <= edge - far <= radius:
                    todo.append(child)
        node = self.root
        while (edge := (node[0] ^ x).bit_count()) in node[1]:
            node = node[1][edge]
        node[1][edge] = [x, {}]
        return joined


def near_links(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within the radius into groups."""
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum(((1 << int(edges[i + 1])) - (1 << int(edges[i]))) for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                                 for i, m in enumerate(signed)]))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, None
        for batch in batches:
            left, right = [], []
            for key, x in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), batch.column(2).to_pylist()):
                if key != shard:
                    shard, tree = key, BKTree(radius)
                for y in tree.add(x & 0xFFFFFFFFFFFFFFFF):
                    left.append(x)
                    right.append(y - (1 << 64) if y >> 63 else y)
            yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    rows = prints.select("fingerprint").distinct().select(shards.alias("shard"), "fingerprint") \
        .select("shard.choice", "shard.bits", "fingerprint")
    # A fingerprint that is alone in its shard has no neighbour there.
    return rows.repartition("choice", "bits").sortWithinPartitions("choice", "bits", "fingerprint") \
        .mapInArrow(linked, "a long, b long").distinct()


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, row_key, fingerprint, component, component_id) for every row.

    ``component`` is a fingerprint that names the group, ``component_id`` its smallest doc_id.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = near_links(prints, radius)
    # Rows with one doc_id but different texts belong together as well.
    same_id = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")) \
        .where("doc_id IS NOT NULL AND a <> b").select("doc_id", "a")
    links = links.union(prints.join(same_id, "doc_id").select("a", F.col("fingerprint").alias("b")))
    groups = connected_components(links)
    groups = firsts.join(groups, firsts["fingerprint"] == groups["id"], "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "row_key", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest doc_id.

    A document with a null doc_id stays only where no other in its component has an id.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = near_duplicate_components(docs, shingle_words, radius).groupBy("component").agg(first.alias("row_key")) \
        .select("row_key")
    packed = docs.select(F.struct("*").alias("doc"), row_key())
    # Rows that are copies of the one that stays have its key as well.
    copies = Window.partitionBy("row_key").orderBy("row_key")
    return packed.join(kept, "row_key", "left_semi") \
        .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("doc.*")


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, base_dir, "documents")) \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
