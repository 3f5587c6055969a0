"""Removing long passages that occur more than once, byte by byte, with a sparse suffix array.

A byte goes if it lies in any string of ``SPAN`` bytes that also starts anywhere else, in the same
text or another one. All copies go, the first one included.

A suffix array of every position would hold many times the corpus, so suffixes are sampled. In
each string of ``SPAN`` bytes, the ``LEAD`` bytes with the smallest hash are its anchor. Equal
strings have equal anchors at equal places, so only strings with the same anchor need comparing.
Neighbouring strings mostly share an anchor; such a run is one suffix with some text before it.

1. Runs are counted by anchor and by content. Anchors that occur once are unique text; two Bloom
   filters keep most of them out of the shuffle. Runs with equal content are repeated as a whole.
2. What is left are runs with a common anchor but different text around it. They are
   range-partitioned by the anchor's bytes, with splitters that Spark samples, and by content, so
   that a passage which a third of all texts quote is cut into many buckets.
3. Each bucket sorts its strings, by fingerprint, and compares neighbours. The first and the last
   anchor of a bucket may go on in the next ones: one of each of their different strings is
   compared once more, across the boundaries.

Edge cases: null texts are empty; texts shorter than ``SPAN`` bytes lose nothing. Very long texts are
searched in blocks that overlap, with the same result as in one piece. Repeated rows
are copies of each other. An empty table gives an empty result. Other columns of the input are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ..operators.writes import materialize
from ..session import run_folder
from ..sources.tables import read_table
from .twice_seen import filter_repeated, may_repeat

SPAN = 400
LEAD = 32
#: Bytes of text looked at together: few enough to stay in a processor's cache.
BLOCK_BYTES = 1 << 18
#: Bytes of runs that a bucket compares together.
BUCKET_BYTES = 1 << 21
#: Runs of an open anchor that are compared together, and bits that name a slice of their strings.
OPEN_RUNS = 3000
SLICE_BITS = 10
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


def lead_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``LEAD`` bytes from each position on."""
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    n = len(data) - LEAD + 1
    hashes = mixed(words[:n])
    for offset in range(8, LEAD, 8):
        hashes = mixed(hashes ^ words[offset:offset + n])
    return hashes


def anchor_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor, in texts data[bounds[i]:bounds[i + 1]] of ``SPAN`` bytes or more.

    Returns the first position of each run, its number of strings, its anchor's position and hash.
    """
    hashes, width = lead_hashes(data), SPAN - LEAD + 1
    # Low bits with the position make the leftmost of equal hashes the smallest.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.concatenate([keys, np.full(-len(keys) % width, 2 ** 64 - 1, np.uint64)]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - SPAN + 1
    anchors = (np.minimum(after[:n], before[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings that start in the last bytes of a text would reach into the next one.
    new = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    new[bounds[:-1]] = True
    stops = bounds[1:-1] - SPAN + 1
    new[stops] = True
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, n))
    text = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + SPAN <= bounds[text + 1]
    starts, sizes = starts[inside], sizes[inside]
    return starts, sizes, anchors[starts], hashes[anchors[starts]]


def block_runs(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor_runs`` with the digest of each run's content."""
    starts, sizes, anchors, leads = anchor_runs(np.frombuffer(data, np.uint8), bounds)
    digests = np.fromiter([xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), (starts + sizes + SPAN - 1).tolist())],
                          np.uint64, len(starts))
    return starts, sizes, anchors - starts, leads, digests


def long_text_runs(text: bytes, block_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of one text, of which only ``block_bytes`` are looked at together."""
    at, ended = 0, False
    while not ended:
        block = text[at:at + block_bytes]
        ended = at + len(block) == len(text)
        starts, *rest = block_runs(block, np.array([0, len(block)]))
        # The last run may go on behind the block, so the next block begins with it.
        whole = slice(None if ended else -1)
        yield starts[whole] + at, *(x[whole] for x in rest)
        at += int(starts[-1])


def text_runs(texts: list[bytes], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of texts: text number, start in the text, size, anchor, lead hash and content digest of runs."""
    long, first = [i for i, x in enumerate(texts) if len(x) >= SPAN], 0
    while first < len(long):
        last, size = first, 0
        while last < len(long) and size + len(texts[long[last]]) <= block_bytes:
            size += len(texts[long[last]])
            last += 1
        if last == first:
            for starts, *rest in long_text_runs(texts[long[first]], block_bytes):
                yield np.full(len(starts), long[first]), starts, *rest
            first += 1
            continue
        data = b"".join(texts[i] for i in long[first:last])
        bounds = np.cumsum([0] + [len(texts[i]) for i in long[first:last]])
        starts, *rest = block_runs(data, bounds)
        text = np.searchsorted(bounds, starts, side="right") - 1
        yield np.array(long[first:last])[text], starts - bounds[text], *rest
        first = last


def fingerprints(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A fingerprint of the ``SPAN`` bytes from each start: a polynomial over the bytes' hashes."""
    n = len(data) + 1
    power, inverse = np.full(n, MIX), np.full(n, np.uint64(pow(int(MIX), -1, 2 ** 64)))
    power[0] = inverse[0] = 1
    power, inverse = np.cumprod(power), np.cumprod(inverse)
    table = mixed(np.arange(1, 257, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * power[:-1])])
    return mixed((sums[starts + SPAN] - sums[starts]) * inverse[starts])


def run_strings(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, start in the text and fingerprint of every string of some runs."""
    data = b"".join(r["content"] for r in rows)
    ends = np.cumsum([len(r["content"]) for r in rows])
    sizes = np.array([len(r["content"]) - SPAN + 1 for r in rows])
    row = np.repeat(np.arange(len(rows)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begins = ends - sizes - SPAN + 1
    return row, np.array([r["start"] for r in rows])[row] + within, fingerprints(np.frombuffer(data, np.uint8), begins[row] + within)


def repeats(prints: np.ndarray) -> np.ndarray:
    """Which fingerprints occur more than once: neighbours in sorted order that are equal."""
    order = np.argsort(prints, kind="stable")
    same = prints[order][1:] == prints[order][:-1]
    found = np.zeros(len(prints), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def string_runs(keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Strings as (row_key, start, size), with those that follow each other in a text as one row."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] - starts[:-1] > 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys)) - 1
    size = starts[last] - starts[first] + 1 if len(keys) else first
    return pa.record_batch([pa.array(keys[first]), pa.array(starts[first]), pa.array(size.astype(np.int64)),
                            pa.nulls(len(first), pa.int32()), pa.nulls(len(first), pa.binary())], BUCKET_COLUMNS)


BUCKET_COLUMNS = ["row_key", "start", "size", "slice", "strings"]
BUCKET_SCHEMA = "row_key long, start long, size long, slice int, strings binary"


def compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of sorted runs; strings to compare across boundaries are packed by slice."""
    def settled(rows: list[dict], is_open: bool = False) -> Iterator[pa.RecordBatch]:
        if not rows:
            return
        row, start, prints = run_strings(rows)
        keys, repeated = np.array([r["row_key"] for r in rows], np.int64)[row], repeats(prints)
        yield string_runs(keys[repeated], start[repeated])
        if is_open:
            # A string that is known to repeat still tells its copies elsewhere; one of it will do.
            prints, one = np.unique(prints, return_index=True)
            packed = np.column_stack([prints.view(np.int64), keys[one], start[one]])
            slices = (prints >> np.uint64(64 - SLICE_BITS)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(slices)) + 1
            parts = np.split(packed, cuts)
            none = pa.nulls(len(parts), pa.int64())
            yield pa.record_batch([none, none, none, pa.array(slices[np.concatenate([[0], cuts])]),
                                   pa.array([p.tobytes() for p in parts], pa.binary())], BUCKET_COLUMNS)

    first, held, size, mark = None, [], 0, 0
    rows = (r for batch in batches for r in batch.to_pylist())
    for anchor, group in groupby(rows, key=lambda r: r["anchor_bytes"]):
        if first is None:
            first = anchor
            while part := list(islice(group, OPEN_RUNS)):  # one anchor may fill the bucket
                yield from settled(part, is_open=True)
            continue
        if size > BUCKET_BYTES:
            yield from settled(held)
            held, size = [], 0
        last, mark = list(group), len(held)
        held += last
        size += sum(len(r["content"]) for r in last)
    yield from settled(held[:mark])
    yield from settled(held[mark:], is_open=True)


def compare_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among those that several buckets have left open."""
    parts = [np.frombuffer(x, np.int64).reshape(-1, 3) for batch in batches for x in batch.column(0).to_pylist()]
    if parts:
        strings = np.concatenate(parts)
        strings = strings[repeats(strings[:, 0])]
        yield string_runs(strings[:, 1], strings[:, 2]).select(BUCKET_COLUMNS[:3])


def repeated_strings(texts: DataFrame) -> DataFrame:
    """(row_key, start, size): runs of ``size`` repeated strings in rows of (row_key, data)."""
    spark = texts.sparkSession

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for text, start, size, anchor, lead, digest in text_runs(batch.column(1).to_pylist()):
                yield pa.record_batch([pa.array(keys[text]), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int16)),
                                       pa.array(anchor.astype(np.int16)), pa.array(lead.view(np.int64)), pa.array(digest.view(np.int64))],
                                      ["row_key", "start", "size", "anchor", "lead", "digest"])

    path = run_folder(spark, "suffix-runs") + "/runs"
    texts.mapInArrow(runs, "row_key long, start int, size short, anchor short, lead long, digest long") \
        .write.option("compression", "zstd").parquet(path)
    found = spark.read.parquet(path)
    lead_prints = lambda column: mixed(column.to_numpy(zero_copy_only=False).view(np.uint64))
    shared = spark.sparkContext.broadcast(filter_repeated(
        found.select("lead"), lambda batch: np.unique(lead_prints(batch.column(0)), return_counts=True)))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_repeat(shared.value, lead_prints(batch.column("lead")))))

    found = found.mapInArrow(suspected, found.schema)
    place = F.xxhash64("row_key", "start")
    contents = found.groupBy("lead", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("sample"))
    leads = contents.groupBy("lead").agg(F.sum("copies").alias("runs"), F.count(F.lit(1)).alias("contents")).where("runs > 1")
    contents = contents.join(leads, "lead").select("lead", "digest", "copies", "sample", "contents")
    marked = materialize(found.join(contents, ["lead", "digest"]).select(
        "row_key", "start", "size", "anchor", "digest", "copies",
        ((F.col("contents") > 1) & (place == F.col("sample"))).alias("compare")).where("copies > 1 OR compare"))
    whole = marked.where("copies > 1").select("row_key", F.col("start").cast("long"), F.col("size").cast("long"))

    def contents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                   ["anchor_bytes", "digest", "row_key", "start", "content"])

        for batch in batches:
            rows, size = [], 0
            for key, text, parts in zip(*(c.to_pylist() for c in batch.columns)):
                for p in parts:
                    at = p["start"] + p["anchor"]
                    rows.append((text[at:at + LEAD], p["digest"], key, p["start"], text[p["start"]:p["start"] + p["size"] + SPAN - 1]))
                    size += p["size"] + SPAN
                    if size > BUCKET_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
            yield packed(rows)

    wanted = marked.where("compare").groupBy("row_key").agg(F.collect_set(F.struct("start", "size", "anchor", "digest")).alias("parts"))
    pieces = texts.join(wanted, "row_key").select("row_key", "data", "parts").mapInArrow(
        contents_of, "anchor_bytes binary, digest long, row_key long, start long, content binary")
    compared = materialize(pieces.repartitionByRange("anchor_bytes", "digest").sortWithinPartitions("anchor_bytes", "digest")
                           .mapInArrow(compare_bucket, BUCKET_SCHEMA))
    inside = compared.where("slice IS NULL").select("row_key", "start", "size")
    across = compared.where("slice IS NOT NULL").repartition("slice").select("strings") \
        .mapInArrow(compare_across, "row_key long, start long, size long")
    return whole.union(inside).union(across)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes before, n_removed and n_spans of every row."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("data")).withColumn("row_key", F.xxhash64("doc_id", "data"))
    # Copies of a row have one key and one result, but each counts as a place where its strings start.
    spans = repeated_strings(texts.select("row_key", "data")) \
        .groupBy("row_key").agg(F.collect_set(F.struct("start", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[list[int]] = []
                for a, b in sorted((s["start"], s["start"] + s["size"] + SPAN - 1) for s in spans or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                cuts = [0, *(x for ab in merged for x in ab), len(text)]
                rows.append((b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), len(text), sum(b - a for a, b in merged), len(merged)))
            yield pa.record_batch([batch.column(0), *(pa.array([r[i] for r in rows], k) for i, k in
                                                      enumerate([pa.binary(), pa.int64(), pa.int64(), pa.int64()]))],
                                  ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return texts.join(spans, "row_key", "left").select("doc_id", "data", "spans").mapInArrow(cut, schema)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left."""
    return drop_repeated_passages(read_table(spark, base_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
